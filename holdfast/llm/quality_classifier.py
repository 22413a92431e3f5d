"""Document quality scoring with a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.blocks import split_batches_by_bytes
from holdfast.llm.convnet import ByteNetwork, NetworkShape, AdamTrainer
from holdfast.llm.corpus import sample_labelled_documents, text_bytes


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 2**25,
    shape: NetworkShape = NetworkShape(),
    trainer: AdamTrainer = AdamTrainer(),
) -> ByteNetwork:
    """Train the network on a bounded random sample of the labelled documents.

    Text is the only input feature, and sampling is independent of partitioning. If there are no
    usable labels, the network predicts 0.5 for every text.

    Args:
        labels: Rows of ``doc_id`` and ``label``, where 1 means high quality. Null labels are ignored,
            and duplicate IDs count once.
        max_examples: Maximum number of documents in the sample.
        max_bytes: Maximum total text size of the sample. Documents over a tenth of this are excluded.
    """
    sample = (
        sample_labelled_documents(documents, labels, max_examples, trainer.seed)
        .filter(F.length("text") <= max_bytes // 10)
        .withColumn(
            "bytes_so_far", F.sum(F.length("text")).over(Window.orderBy("draw"))
        )
        .filter(F.col("bytes_so_far") <= max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    return trainer.fit(shape, sample["text"].to_pylist(), sample["label"].to_numpy())


def quality_score(network: ByteNetwork) -> Column:
    """Return the probability that a row's full ``text`` is high quality. Null text is scored as an empty string."""

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [network.probabilities(batch["text"].to_pylist()) for batch in batches]
            )
        )

    return predict_proba(text_bytes())


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving duplicates and all columns."""
    return documents.filter(quality_score(network) >= threshold)
