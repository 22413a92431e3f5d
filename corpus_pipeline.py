"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

``sf_dir`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the full output of the previous stage and preserves its columns, including any extra ones.
Empty input produces empty output, null text is treated as an empty string, and text is never truncated.
Rows with null or duplicate ids are evaluated individually on their own text.

    spark-submit corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER [--work-dir FOLDER]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.jaccard_join import drop_near_duplicates
from holdfast.llm.mixing import SourceMixer
from holdfast.llm.quality_classifier import filter_by_quality, train_classifier
from holdfast.llm.queries import (
    MIX_BUDGET,
    read_quality_labels,
    read_documents,
    read_table,
    standard_mix_plan,
)
from holdfast.llm.secret_scan import redact_secrets
from holdfast.llm.staging import compute_input_digest, run_stages
from holdfast.session import build_session
from holdfast.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop rows scoring below 0.5. No-op without labels."""
    classifier = train_classifier(
        read_table(spark, sf_dir, "documents"), read_quality_labels(spark, sf_dir)
    )
    return filter_by_quality(docs, classifier)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Matching uses a Jaccard threshold of 0.8 on five-word shingles. Documents without words never match.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials unless widely duplicated. Keeps all rows and leaves hashes and numbers intact."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times to match the standard source weights, treating null as a source."""
    mixer = SourceMixer.of(docs)
    return mixer.mix(standard_mix_plan(mixer), MIX_BUDGET)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages in order, materializing each output, by default in the checkpoint directory.

    With ``work_dir``, outputs persist across applications and a rerun on unchanged inputs skips completed stages.
    """
    documents = read_documents(spark, sf_dir)
    if work_dir is None:
        return run_stages(STAGES, documents, sf_dir, Warehouse.scratch(spark))
    digest = compute_input_digest(
        spark,
        [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")],
    )
    return run_stages(STAGES, documents, sf_dir, Warehouse(spark, work_dir), digest)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the mixed documents")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages' rows, from which a failed run goes on",
    )
    options = parser.parse_args()
    run(
        build_session("corpus-pipeline"), options.source, options.work_dir
    ).write.parquet(options.target)
