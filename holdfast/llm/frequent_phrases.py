"""Exact counts of all frequent phrases, without counting every phrase in the corpus.

Candidates are the phrases that meet a lowered threshold in a sample. Their *negative border* is the
set of non-candidates whose prefix and suffix (the phrase minus its last or first word) are both
candidates. A full pass counts both sets. If no border phrase is frequent, no phrase beyond the border
can be. Otherwise the frequent border phrases become candidates too, and another pass counts only the
new part of the border. See Toivonen, "Sampling large databases for association rules" (1996).

The border is never materialized; each pass detects its phrases while scanning. Candidates are
broadcast as size-bounded Bloom filters, whose false positives only cause extra phrases to be counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.blocks import (
    TextBlock,
    build_byte_mask,
    lengths_to_offsets,
    owners,
    splitmix64,
    split_batches_by_bytes,
)
from holdfast.llm.bloom import (
    MATCH_ALL_FILTER,
    build_filter,
    find_first_matching_filter,
)
from holdfast.llm.corpus import document_key, stored, text_bytes
from holdfast.llm.phrase_totals import (
    PACKED_SCHEMA,
    bucket_count,
    aggregate_frequent_phrases,
    pack_phrase_counts,
)

# Language code for documents with a null language.
UNDETERMINED_LANG = "und"

# Bytes of text per block. Phrase counts are pre-aggregated per block before the shuffle.
_BLOCK_BYTES = 2**22

_BREAK_BYTES = build_byte_mask(r"[.,;:!?\x0A-\x0D]")
_WORD_BYTES = build_byte_mask(r"[^.,;:!?\x20\x09-\x0D]")

_SAMPLING_BUCKETS = 2**20


@dataclass(frozen=True)
class SamplingConfig:
    """Candidate generation settings. They affect the cost of the passes, never the phrases found.

    Attributes:
        fraction: Fraction of documents to sample.
        lowering: Factor that lowers the sample threshold to ``lowering * fraction * min_count``.
        filter_bytes: Maximum size of the Bloom filter that each pass adds to the broadcast.
    """

    fraction: float = 0.05
    lowering: float = 0.8
    filter_bytes: int = 2**25
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1 or self.lowering <= 0:
            raise ValueError(
                "the fraction must lie between 0 and 1, and the lowering above 0"
            )


def _factorize(keys: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the keys, returning each element's code and the index of one occurrence of each code."""
    if isinstance(keys, pa.Array):
        codes = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    else:
        _, codes = np.unique(keys, return_inverse=True)
    unique_idx = np.empty(codes.max(initial=-1) + 1, np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _find_candidate_positions(
    seeds: np.ndarray,
    word_hashes: np.ndarray,
    segment_ids: np.ndarray,
    candidate_filter: np.ndarray,
    max_words: int,
) -> np.ndarray:
    """Return the positions of all words in segments that may contain a candidate phrase."""
    hashes = seeds
    has_match = np.zeros(segment_ids.max(initial=0) + 1, bool)
    for length in range(1, max_words):
        hashes = splitmix64(
            hashes[: len(word_hashes[length - 1 :])] + word_hashes[length - 1 :]
        )
        has_match[
            segment_ids[
                np.flatnonzero(
                    find_first_matching_filter(
                        [candidate_filter], hashes.view(np.int64)
                    )
                    == 0
                )
            ]
        ] = True
    return np.flatnonzero(has_match[segment_ids])


def _iter_pass_candidates(
    batch: pa.RecordBatch, filters: list[np.ndarray], max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the phrases that the last filter adds to the candidates or their border, with hashes and counts.

    Phrases are yielded by increasing length, prefixed with their language ``tag`` and a space. Each
    is counted in the first pass in which all of its shorter subphrases are candidates.
    """
    block = TextBlock(batch["text"].to_pylist(), lower=True)
    current_pass = len(filters) - 1
    runs, words = block.words(_WORD_BYTES)
    segment_offsets = np.searchsorted(
        runs.starts, np.flatnonzero(block.marks(_BREAK_BYTES))
    )
    segment_ids = owners(np.diff(segment_offsets))
    word_ids, unique_idx = _factorize(words)
    vocab = words.take(unique_idx)
    word_hashes = block.hashes(
        runs._replace(starts=runs.starts[unique_idx], lengths=runs.lengths[unique_idx])
    )
    text_lang_ids, unique_idx = _factorize(batch["tag"])
    tags = batch["tag"].take(unique_idx)
    lang_ids = np.repeat(text_lang_ids, runs.counts)
    hashes = batch["lang_hash"].to_numpy()[unique_idx].view(np.uint64)
    if current_pass == 0:
        positions = np.arange(len(word_ids))
        yield pc.binary_join_element_wise(tags, b"", b" "), hashes, np.bincount(
            lang_ids, minlength=len(tags)
        )
    else:
        positions = _find_candidate_positions(
            hashes[lang_ids], word_hashes[word_ids], segment_ids, filters[-1], max_words
        )

    phrase_ids = lang_ids[positions]
    count_pass = np.zeros(len(positions), np.int16)
    for length in range(1, max_words + 1):
        prefix_ids, (phrase_ids, unique_idx) = phrase_ids, _factorize(
            phrase_ids << 32 | word_ids[positions + length - 1]
        )
        starts, selected = positions[unique_idx], np.flatnonzero(
            count_pass[unique_idx] == current_pass
        )
        hashes = splitmix64(
            hashes[prefix_ids[unique_idx]] + word_hashes[word_ids[starts + length - 1]]
        )
        starts = starts[selected]
        parts = [
            tags.take(lang_ids[starts]),
            *(vocab.take(word_ids[starts + offset]) for offset in range(length)),
        ]
        yield pc.binary_join_element_wise(*parts, b" "), hashes[selected], np.bincount(
            phrase_ids
        )[selected]
        if length < max_words:
            candidate_pass = np.maximum(
                count_pass,
                find_first_matching_filter(filters, hashes.view(np.int64))[phrase_ids],
            )
            count_pass = np.maximum(candidate_pass[:-1], candidate_pass[1:])
            extendable = np.flatnonzero(
                (count_pass <= current_pass)
                & (np.diff(positions) == 1)
                & (np.diff(segment_ids[positions]) == 0)
            )
            positions = positions[extendable]
            phrase_ids = phrase_ids[extendable]
            count_pass = count_pass[extendable]


def _run_count_pass(
    texts: DataFrame, filters: list[np.ndarray], max_words: int, min_count: int
) -> DataFrame:
    """Count this pass's phrases and return ``lang``, ``phrase`` and ``count`` for those that reach ``min_count``."""
    filters_bc = texts.sparkSession.sparkContext.broadcast(filters)
    n_buckets = bucket_count(texts.sparkSession)

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BLOCK_BYTES):
            phrases, hashes, counts = zip(
                *_iter_pass_candidates(batch, filters_bc.value, max_words), strict=True
            )
            yield pack_phrase_counts(
                pa.concat_arrays(phrases),
                np.concatenate(hashes),
                np.concatenate(counts),
                n_buckets,
            )

    tagged_counts = aggregate_frequent_phrases(
        texts.mapInArrow(count_phrases, PACKED_SCHEMA), min_count
    )
    tag = F.substring_index(F.col("phrase").cast("string"), " ", 1)
    parsed_columns = [
        F.unhex(tag).cast("string").alias("lang"),
        F.substr("phrase", F.length(tag) + 2).alias("phrase"),
    ]
    frequent = stored(tagged_counts.select(*parsed_columns, "count"))
    filters_bc.destroy()
    return frequent


def _get_unproposed_hashes(
    phrases: DataFrame, filters: list[np.ndarray], max_words: int
) -> DataFrame:
    """Return the ``hash`` of each non-empty phrase that matches no filter and is short enough to be a subphrase."""
    filters_bc = phrases.sparkSession.sparkContext.broadcast(filters)

    def find_unmatched_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, column="phrase"):
            block = TextBlock(batch["phrase"].to_numpy(False))
            runs = block.runs(_WORD_BYTES)
            hashes = batch["lang_hash"].to_numpy().astype(np.uint64)
            word_hashes = block.hashes(runs)
            offsets = lengths_to_offsets(runs.counts)
            for position in range(max_words - 1):
                active = np.flatnonzero(runs.counts > position)
                hashes[active] = splitmix64(
                    hashes[active] + word_hashes[offsets[active] + position]
                )
            hashes = hashes.view(np.int64)[
                (runs.counts > 0) & (runs.counts < max_words)
            ]
            yield pa.record_batch(
                {
                    "hash": hashes[
                        find_first_matching_filter(filters_bc.value, hashes)
                        == len(filters_bc.value)
                    ]
                }
            )

    unmatched = stored(
        phrases.selectExpr("phrase", "xxhash64(lang) AS lang_hash").mapInArrow(
            find_unmatched_hashes, "hash long"
        )
    )
    filters_bc.destroy()
    return unmatched


def find_frequent_phrases(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Find all phrases of up to ``max_words`` words that occur at least ``min_count`` times within a ``lang``.

    ASCII letters are lowercased. Phrases never span a line break or any of ``.,;:!?``; words are
    delimited by those, spaces and tabs. Overlapping occurrences and duplicate rows all count. A null
    text has no words, and a null ``lang`` becomes ``und``. Runs at most ``max_words`` full passes.

    Returns:
        A DataFrame with ``lang``, the space-joined ``phrase``, its exact ``count``, and the 1-based
        ``pass`` that found it. The empty phrase holds the language's total word count.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("a frequent phrase needs an occurrence and a word")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))
    columns = [
        F.hex(lang).cast("binary").alias("tag"),
        F.xxhash64(lang).alias("lang_hash"),
        text_bytes().alias("text"),
    ]
    sample_bucket = F.pmod(
        F.xxhash64(F.lit(sampling.seed), document_key()), F.lit(_SAMPLING_BUCKETS)
    )
    sample = documents.filter(
        sample_bucket < sampling.fraction * _SAMPLING_BUCKETS
    ).select(*columns)
    sample_min_count = math.ceil(sampling.lowering * sampling.fraction * min_count)
    candidates = _get_unproposed_hashes(
        _run_count_pass(sample, [MATCH_ALL_FILTER], max_words - 1, sample_min_count),
        [],
        max_words,
    )

    filters, pass_results = [], []
    while not filters or not candidates.isEmpty():
        filters.append(build_filter(candidates, sampling.filter_bytes))
        frequent = _run_count_pass(
            documents.select(*columns), filters, max_words, min_count
        )
        pass_results.append(frequent.withColumn("pass", F.lit(len(filters))))
        candidates = _get_unproposed_hashes(frequent, filters, max_words)
    return reduce(DataFrame.union, pass_results).withColumn(
        "phrase", F.col("phrase").cast("string")
    )
