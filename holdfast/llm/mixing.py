"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document has a deterministic sampling hash (``draw``). A source is repeated for as many full
epochs as its target allows, and documents whose hash is below a threshold are included once more.
A histogram of word counts by the hash's leading bits locates the bucket containing the threshold,
and only that bucket is refined using further bits. All budgets use the same hashes, so a smaller
mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    WHITESPACE_WORD_PATTERN,
    document_key,
    stored,
    text_or_empty,
)
from holdfast.operators.ranking import with_row_rank
from holdfast.operators.skew import salted_join

_DRAW_BITS, _BUCKET_BITS = 60, 12


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), document_key()), 64 - _DRAW_BITS
    ).alias("draw")


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> Column:
    """Allocate the word budget by weight, redistributing the excess from capped sources (water-filling)."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_budget = budget * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return F.least(cap, words_per_weight * weight)
        words_per_weight = next_words_per_weight


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per ``stratum`` and ``budget`` whose sampled word count is closest to ``missing``."""
    keys, resolved = ["stratum", "budget"], []
    unresolved = targets.filter("missing > 0").select(
        *keys, "missing", F.lit(0).cast("long").alias("prefix")
    )
    candidates = doc_sizes.filter("size > 0")
    for shift in reversed(range(0, _DRAW_BITS, _BUCKET_BITS)):
        bucketed = candidates.withColumn("bucket", F.shiftright("draw", shift))
        histogram = (
            bucketed.groupBy("stratum", "bucket")
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("prefix", F.shiftright("bucket", _BUCKET_BITS))
            .join(unresolved, ["stratum", "prefix"])
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy(*keys).orderBy("bucket")
        ) - F.col("words")
        boundary = histogram.withColumn(
            "missing", F.col("missing") - preceding_words
        ).filter("0 <= missing AND missing < words")
        boundary = stored(boundary)
        threshold_expr = "lowest + int(2 * missing > words) AS threshold"
        resolved.append(
            boundary.filter("lowest = highest").selectExpr(*keys, threshold_expr)
        )
        unresolved = boundary.filter("lowest < highest").selectExpr(
            *keys, "missing", "bucket AS prefix"
        )
        if unresolved.isEmpty():
            break
        candidates = bucketed.join(
            boundary.select("stratum", "bucket"), ["stratum", "bucket"], "left_semi"
        )
    return reduce(DataFrame.union, resolved)


@dataclass(frozen=True)
class SourceMixer:
    """Build weighted mixes of a corpus with a ``source`` column, computing word counts only once.

    A document's size is its word count, or 0 for a null text. A null source is treated as a separate
    source. Rows with the same id and text share a hash and are included or excluded together. The
    same rows and seed produce the same mix regardless of partitioning.
    """

    documents: DataFrame
    sized: DataFrame
    sources: DataFrame
    seed: int

    @classmethod
    def of(cls, documents: DataFrame, seed: int = 42) -> SourceMixer:
        word_count = (
            F.regexp_count(text_or_empty(), F.lit(WHITESPACE_WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        doc_sizes = stored(
            documents.select(
                "doc_id", _null_safe_source_key(), word_count, _sampling_hash(seed)
            )
        )
        sources = doc_sizes.groupBy("stratum").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("count")
        )
        return cls(documents, doc_sizes, stored(sources), seed)

    def _with_copies(self, df: DataFrame, plan: DataFrame) -> DataFrame:
        planned = salted_join(df, plan, ["stratum"], "draw", key_counts=self.sources)
        return planned.withColumn(
            "copies",
            F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long"),
        )

    def weights_in_turn(self, weights: Sequence[float]) -> DataFrame:
        """Assign ``weights`` round-robin to the sources in code-point order, nulls last."""
        source_names = self.sources.select("stratum.source").withColumn(
            "unnamed", F.isnull("source")
        )
        weight_index = ((F.col("row_rank") - 1) % len(weights)).cast("int")
        ranked = with_row_rank(source_names, [], ["unnamed", "source"])
        return ranked.select(
            "source",
            F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )

    def plan(
        self,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: float = 1.0,
    ) -> DataFrame:
        """Compute how much of each source to sample for each budget.

        The sampled word count is within half a document of its target. Rows with the same id and text
        count as one document of their combined size, so deduplicate first if there may be many.

        Args:
            weights: ``source`` and ``weight`` columns. Sources without a positive weight are excluded.
            budgets: The size of each mix as a multiple of the corpus word count.
            max_epochs: Caps each target at this multiple of the source's word count. Any shortfall is
                redistributed by weight among the other sources, up to their own caps.

        Returns:
            Per source and ``budget``: ``source_size``, ``target``, full ``epochs`` and ``threshold``.
        """
        source_weights = (
            weights.filter("weight > 0")
            .groupBy(_null_safe_source_key())
            .agg(F.max("weight").cast("double").alias("weight"))
        )
        sources = stored(
            self.sources.join(source_weights, "stratum", "left").fillna({"weight": 0.0})
        )
        budget_targets = [
            F.struct(
                F.lit(float(budget)).alias("budget"),
                _allocate_word_budget(sources, budget, max_epochs).alias("target"),
            )
            for budget in sorted(set(budgets))
        ]
        targets = sources.select(
            "stratum", "source_size", F.inline(F.array(*budget_targets))
        ).selectExpr(
            "*",
            "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS missing",
        )
        planned = targets.join(
            _compute_sampling_thresholds(self.sized, targets),
            ["stratum", "budget"],
            "left",
        )
        return stored(planned.fillna({"threshold": 0}).drop("missing"))

    def allocation(self, plan: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row and ``budget``."""
        columns = [
            "doc_id",
            "stratum.source",
            "budget",
            "size",
            "source_size",
            "target",
            "copies",
        ]
        return self._with_copies(self.sized, plan).select(*columns)

    def mix(self, plan: DataFrame, budget: float) -> DataFrame:
        """Return the documents sampled for one planned budget, with all columns and one row per copy."""
        keyed_docs = self.documents.select(
            _null_safe_source_key(),
            _sampling_hash(self.seed),
            F.struct("*").alias("row"),
        )
        planned = self._with_copies(keyed_docs, plan.filter(F.col("budget") == budget))
        return planned.select(
            F.inline(F.array_repeat("row", F.col("copies").cast("int")))
        )
