"""Detect and remove documents that contain benchmark passages."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    ALPHANUMERIC_WORD_PATTERN,
    ascii_lower,
    stored,
    text_or_empty,
    exclude_documents,
)
from holdfast.llm.positional_index import build_index, search_phrases
from holdfast.llm.spans import total_span_length, merged, span


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated when exact matches of benchmark windows cover at least ``min_share`` of its words.

    A window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if shorter.
    Near matches with up to ``slop`` intervening words are reported but do not count as contamination.
    """

    window_words: int = 13
    min_share: float = 0.05
    slop: int = 3

    def __post_init__(self) -> None:
        if self.window_words < 1 or not 0 <= self.min_share <= 1:
            raise ValueError(
                "a window needs a word, and the share must lie between 0 and 1"
            )


def build_contamination_report(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure the benchmark overlap of each document in an index created by ``build_index``.

    Null and empty texts, in either input, have no words and are treated as clean. Duplicate documents
    each get a row; duplicate items count once. An item with a null id adds to ``n_hit`` but is not listed.

    Returns:
        A DataFrame with ``doc_id``, ``doc_key``, ``n_words``, ``n_hit`` (words covered by exact
        matches), ``items`` (sorted ids of items with an exact match), ``near_items`` (sorted ids of
        items with only near matches) and ``contaminated``.
    """
    words = F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(ALPHANUMERIC_WORD_PATTERN), 0
    )
    queries = benchmark.select(F.col("item_id").alias("query_id"), words.alias("words"))
    matches = search_phrases(index, queries, rule.slop, rule.window_words)
    is_exact = F.col("exact")
    hits = matches.groupBy("doc_key").agg(
        F.collect_set(F.when(is_exact, span(F.col("start"), F.col("end")))).alias(
            "spans"
        ),
        F.sort_array(F.collect_set(F.when(is_exact, F.col("query_id")))).alias("items"),
        F.sort_array(F.collect_set("query_id")).alias("all_items"),
    )
    min_share = Fraction(str(rule.min_share))
    n_hit = F.col("n_hit")
    return (
        index.select(F.inline("documents"))
        .join(stored(hits), "doc_key", "left")
        .select(
            "doc_key.doc_id",
            "doc_key",
            "n_words",
            total_span_length(merged(F.col("spans"))).alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
            F.coalesce(F.array_except("all_items", "items"), F.array()).alias(
                "near_items"
            ),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0)
            & (n_hit * min_share.denominator >= F.col("n_words") * min_share.numerator),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents flagged by ``build_contamination_report``, preserving all columns."""
    report = build_contamination_report(build_index(documents), benchmark, rule)
    return exclude_documents(documents, report.filter("contaminated"))
