"""Score documents with a context-tree language model and a unigram baseline trained on the corpus."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.blocks import TextBlock, build_byte_mask
from holdfast.llm.context_tree import DEPTHS, byte_grams, compute_code_lengths
from holdfast.llm.corpus import WHITESPACE_WORD_PATTERN
from holdfast.llm.unit_tables import (
    MAX_COMMON_UNITS,
    UnitTable,
    count_units,
    sum_over_units,
)

_WORD_BYTES = build_byte_mask(WHITESPACE_WORD_PATTERN)
_END_TOKEN = 0


def word_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's lowercased words plus an end token, and the token count per text."""
    block = TextBlock(texts, lower=True)
    words = block.runs(_WORD_BYTES)
    return (
        np.insert(
            block.hashes(words).view(np.int64), np.cumsum(words.counts), _END_TOKEN
        ),
        words.counts + 1,
    )


def score_texts(
    documents: DataFrame,
    training: Column,
    depth: int = 4,
    max_broadcast_entries: int = MAX_COMMON_UNITS,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    To score one corpus with a model trained on another, pass their union. A-Z is lowercased. A null
    or empty text contains only the end token, and duplicate rows are counted each time. With no
    training rows, the tree assigns eight bits to every byte and the baseline scores 0.

    Args:
        depth: Maximum context length, in bytes.
        max_broadcast_entries: Maximum number of entries to broadcast per model. Does not affect results.

    Returns:
        ``doc_id``; the tree's ``score`` (log10 probability of the bytes and end token) and
        ``bits_per_byte``; and the baseline's ``n_tokens`` (words plus end token), ``n_known`` (tokens seen
        in training), ``train_tokens`` and ``base_score`` (log10 probability with add-one smoothing).
    """
    if depth not in DEPTHS:
        raise ValueError(f"the depth must be between {DEPTHS[0]} and {DEPTHS[-1]}")
    extract_ngrams = partial(byte_grams, depth=depth)
    code_lengths = compute_code_lengths(
        count_units(documents, training, extract_ngrams), depth
    )

    word_counts = count_units(documents, training, word_tokens)
    n_train_tokens, vocab_size = word_counts.agg(
        F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 0)
    ).first()
    smoothed_log_prob = F.log10(
        (F.col("count") + 1) / (n_train_tokens + vocab_size + 1)
    )

    tables = {
        "byte": UnitTable(
            extract_ngrams, code_lengths.withColumnRenamed("bits", "value")
        ),
        "word": UnitTable(
            word_tokens, word_counts.withColumn("value", smoothed_log_prob)
        ),
    }
    return sum_over_units(documents, tables, max_broadcast_entries).select(
        "doc_id",
        F.col("word_units").alias("n_tokens"),
        F.col("word_known").alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        F.col("word_total").alias("base_score"),
        (-math.log10(2) * F.col("byte_total")).alias("score"),
        (F.col("byte_total") / F.col("byte_units")).alias("bits_per_byte"),
    )
