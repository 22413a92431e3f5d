"""Quality filtering on document statistics: two fixed rules, then gradient-boosted trees trained on labels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.blocks import (
    TextBlock,
    build_byte_mask,
    mark_run_starts,
    owners,
    splitmix64,
    split_batches_by_bytes,
    hash_word_windows,
)
from holdfast.llm.boosting import GradientBoosting, Forest
from holdfast.llm.corpus import (
    WHITESPACE_WORD_PATTERN,
    sample_labelled_documents,
    text_bytes,
)

_WORD_BYTES = build_byte_mask(WHITESPACE_WORD_PATTERN)
_LINE_BYTES = build_byte_mask(r"[^\n]")

# Byte masks for character counts. A non-ASCII character is counted by its leading byte and treated as a letter.
_CHARACTER_CLASSES = {
    "word_chars": build_byte_mask(r"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": build_byte_mask(r"[#*$%&|<>]"),
    "n_letters": build_byte_mask(r"[A-Za-z\xC0-\xFF]"),
    "n_capitals": build_byte_mask(r"[A-Z]"),
    "n_digits": build_byte_mask(r"[0-9]"),
    "n_stops": build_byte_mask(r"[.!?]"),
}
STATISTICS = (
    "n_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

_REPEAT_WINDOW = 3


class Feature(NamedTuple):
    """A statistic or a ratio of two, with an optional monotonic constraint: increasing (1) or decreasing (-1)."""

    statistic: str
    per: str | None = None
    direction: int = 0


FEATURES = (
    Feature("n_words"),
    Feature("word_chars", "n_words"),
    Feature("n_words", "n_lines"),
    Feature("n_stops", "n_words"),
    Feature("n_letters", "word_chars", 1),
    Feature("n_symbols", "word_chars", -1),
    Feature("n_digits", "word_chars", -1),
    Feature("n_capitals", "n_letters", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_echo_words", "n_words", -1),
    Feature("n_repeat_words", "n_words", -1),
)


def _find_repeat_pairs(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of duplicate hashes within a text, linking each hash's occurrences in a chain."""
    keys = hashes ^ splitmix64(text_idx)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~mark_run_starts(keys[order]))
    return order[duplicate_idx - 1], order[duplicate_idx]


def _compute_text_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    block = TextBlock(texts)
    words = block.runs(_WORD_BYTES)
    lines = block.runs(_LINE_BYTES)
    word_hashes = block.hashes(words)
    word_text_idx = owners(words.counts)

    window_hashes, remaining_words = hash_word_windows(
        word_hashes, words.counts, _REPEAT_WINDOW
    )
    complete_windows = np.flatnonzero(remaining_words >= _REPEAT_WINDOW)
    repeat_starts = complete_windows[
        np.concatenate(
            _find_repeat_pairs(
                window_hashes[complete_windows], word_text_idx[complete_windows]
            )
        )
    ]
    in_repeat = np.zeros(len(word_hashes), bool)
    in_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True

    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.starts + lines.lengths
    )
    line_text_idx = owners(lines.counts)[has_words]
    _, duplicate_lines = _find_repeat_pairs(
        block.hashes(lines)[has_words], line_text_idx
    )

    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts))

    return {
        "n_words": words.counts,
        "n_echo_words": count_per_text(
            word_text_idx[
                ~(mark_run_starts(word_hashes) | mark_run_starts(word_text_idx))
            ]
        ),
        "n_repeat_words": count_per_text(word_text_idx[in_repeat]),
        "n_lines": count_per_text(line_text_idx),
        "n_dup_lines": count_per_text(line_text_idx[duplicate_lines]),
        **{
            name: np.add.reduceat(block.marks(mask), block.offsets[:-1])
            for name, mask in _CHARACTER_CLASSES.items()
        },
    }


def compute_document_statistics(
    documents: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns`` and the ``STATISTICS`` of each full text. Statistics are 0 for null or empty text.

    Words are whitespace-delimited and case-sensitive. ``n_echo_words`` counts words equal to the
    previous word, and ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            counts = _compute_text_statistics(batch["text"].to_pylist())
            columns = [
                *(batch[name] for name in keep_columns),
                *(counts[name] for name in STATISTICS),
            ]
            yield pa.record_batch(columns, [*keep_columns, *STATISTICS])

    schema = ", ".join(
        [
            documents.select(*keep_columns).schema.toDDL(),
            *(f"{name} long" for name in STATISTICS),
        ]
    )
    return documents.select(*keep_columns, text_bytes().alias("text")).mapInArrow(
        compute_statistics, schema
    )


def _feature_vector(features: Sequence[Feature]) -> Column:
    return F.array(
        *[
            F.col(name) / (F.greatest(denominator, F.lit(1)) if denominator else 1)
            for name, denominator, _ in features
        ]
    )


def _to_feature_matrix(
    vectors: pa.ListArray, features: Sequence[Feature]
) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(features))


@dataclass(frozen=True)
class LearnedRules:
    features: Sequence[Feature]
    forest: Forest

    def score(self) -> Column:
        """Return the probability that a document is high quality, given its ``compute_document_statistics`` row."""

        @F.arrow_udf("double")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            return pa.array(
                self.forest.probabilities(_to_feature_matrix(vectors, self.features))
            )

        return predict_proba(_feature_vector(self.features))


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    features: Sequence[Feature] = FEATURES,
    max_examples: int = 20_000,
    trainer: GradientBoosting = GradientBoosting(),
    seed: int = 42,
) -> LearnedRules:
    """Train boosted trees on the statistics of up to ``max_examples`` randomly sampled labelled documents.

    ``labels`` has ``doc_id`` and ``label``, where 1 means high quality. Null labels are ignored and
    duplicate IDs count once. With no usable labels, every score is 0.5 and passes the default threshold.
    """
    stats_df = compute_document_statistics(
        sample_labelled_documents(documents, labels, max_examples, seed),
        ["label", "draw"],
    )
    sample = (
        stats_df.select("label", "draw", _feature_vector(features).alias("row"))
        .toArrow()
        .sort_by("draw")
    )
    monotonic_constraints = np.array([feature.direction for feature in features])
    feature_matrix = _to_feature_matrix(sample["row"].combine_chunks(), features)
    return LearnedRules(
        features,
        trainer.fit(feature_matrix, sample["label"].to_numpy(), monotonic_constraints),
    )


def apply_rules(
    documents: DataFrame,
    rules: LearnedRules,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    threshold: float = 0.5,
) -> DataFrame:
    """Evaluate the quality rules on each row independently. Null or empty text counts as too short.

    Returns:
        ``doc_id``, the ``STATISTICS``, ``base_failed`` (fewer than ``min_words`` words, or more than
        ``max_repeat_percent`` of them in repeated trigrams), the model's ``score``, and ``kept``
        (passes the fixed rules and scores at least ``threshold``).
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_df = compute_document_statistics(documents).withColumns(
        {"base_failed": base_failed, "score": rules.score()}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold)
    )
