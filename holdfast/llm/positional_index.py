"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document into segments. This bounds each posting list by the segment
size, regardless of term frequency, and allows segments to be searched independently.

A search scans the index three times, regardless of the number of phrases, and never collects
phrases to the driver. The first scan computes the frequencies of the query terms. The second joins
each phrase's two rarest terms to the segments and intersects their posting lists. The third fetches
the remaining posting lists, but only from segments that still have a candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.blocks import (
    TextBlock,
    build_byte_mask,
    iter_key_groups,
    lengths_to_offsets,
    owners,
    slice_by_weight,
    expand_ranges,
    split_batches_by_bytes,
)
from holdfast.llm.corpus import (
    DOC_KEY_TYPE,
    ALPHANUMERIC_WORD_PATTERN,
    materialize_for_join,
    select_keyed_bytes,
    stored,
    materialize_result,
)
from holdfast.operators.skew import JoinKeyDistribution, grid_join

SEGMENT_BYTES = 2**23

# Prefixed to the segment ID to form the term of the segment's document directory row. Never occurs in a word.
_DIRECTORY_TERM = "#"

_INDEX_SCHEMA = f"""
    segment long, term binary, count long, positions array<int>,
    documents array<struct<doc_key: {DOC_KEY_TYPE}, n_words: bigint>>
"""
_MATCH_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, query_id string, start long, end long, exact boolean"
)

# A phrase's rarest term, its second-rarest term, and the word offset of the second from the first.
_PROBE_COLUMNS = ["rarest", "second", "gap"]

_WORD_BYTES = build_byte_mask(ALPHANUMERIC_WORD_PATTERN)


def _build_posting_lists(
    texts: list[bytes],
) -> tuple[pa.Array, pa.ListArray, np.ndarray]:
    """Return the distinct terms, their word positions across all texts, and the word count of each text."""
    runs, tokens = TextBlock(texts, lower=True).words(_WORD_BYTES)
    encoded = tokens.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    return (
        encoded.dictionary,
        pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(term_ids)), positions),
        runs.counts,
    )


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build a positional index of all documents and materialize it in the shared checkpoint directory.

    Words are runs of letters and digits, with A-Z lowercased. The index has one row per ``segment``
    and ``term``, holding the term's ``count`` and word ``positions`` within the segment. Each segment
    also has one directory row that lists its ``documents`` in order.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            split_batches_by_bytes(batches, segment_bytes), first_segment_id
        ):
            terms, positions, n_words = _build_posting_lists(batch["text"].to_pylist())
            entries = pa.StructArray.from_arrays(
                [batch["doc_key"], pa.array(n_words)], ["doc_key", "n_words"]
            )
            counts = positions.value_lengths().cast(pa.int64())
            postings = pa.table(
                {"term": terms, "count": counts, "positions": positions}
            )
            doc_list = pa.ListArray.from_arrays([0, len(entries)], entries)
            directory = pa.table(
                {
                    "term": [f"{_DIRECTORY_TERM}{segment_id}".encode()],
                    "documents": doc_list,
                }
            )
            rows = pa.concat_tables([postings, directory], promote_options="default")
            yield from rows.add_column(
                0, "segment", [np.full(len(rows), segment_id)]
            ).to_batches()

    return stored(
        select_keyed_bytes(documents).mapInArrow(index_partition, _INDEX_SCHEMA)
    )


def save_index(index: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Save the index as a new catalog table, bucketed and sorted by term.

    Bucketing avoids shuffling the postings when a search has too many terms to broadcast.
    """
    writer = (
        index.hint("rebalance", buckets, "term")
        .write.bucketBy(buckets, "term")
        .sortBy("term")
    )
    writer.saveAsTable(table, "parquet", path=path, compression="zstd")
    return index.sparkSession.table(table)


class _EncodedPhrases(NamedTuple):
    """Phrases as a flat array of term IDs. ``by_rarity`` holds each phrase's term offsets, rarest first."""

    terms: np.ndarray
    by_rarity: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    queries: np.ndarray


class _Segment:
    """One segment's posting lists, packed into sorted (term, position) integers with a sentinel at each end."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.terms = rows["term"].combine_chunks()
        self.counts = np.append(
            pc.list_value_length(rows["positions"]).fill_null(0).to_numpy(), 0
        )
        packed_postings = (
            owners(self.counts) << 32 | pc.list_flatten(rows["positions"]).to_numpy()
        )
        self.places = np.concatenate([[-(2**62)], packed_postings, [2**62]])

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Map words to term IDs. Words missing from the segment get the last ID, whose posting list is empty."""
        return (
            pc.index_in(words, self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
            .astype(np.int64)
        )

    def occurrences(
        self, term_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all occurrences of the terms in bounded chunks of (indices into ``term_ids``, positions)."""
        starts = np.searchsorted(self.places, term_ids << 32)
        counts = self.counts[term_ids]
        for chunk in slice_by_weight(counts, 2**18):
            yield chunk.start + owners(counts[chunk]), self.places[
                expand_ranges(starts[chunk], counts[chunk])
            ] & 0xFFFFFFFF

    def next_at(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value far past the segment if none."""
        return self.places[
            np.searchsorted(self.places, (term_ids << 32) + positions)
        ] - (term_ids << 32)

    def last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.places[
            np.searchsorted(self.places, (term_ids << 32) + positions) - 1
        ] - (term_ids << 32)

    def candidates(
        self, phrases: _EncodedPhrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase indices and rarest-term positions where every other term is within ``slop`` of its offset."""
        anchor_offsets = phrases.by_rarity[phrases.firsts]
        for phrase_idx, positions in self.occurrences(
            phrases.terms[phrases.firsts + anchor_offsets]
        ):
            for rank in range(1, phrases.lengths[phrase_idx].max(initial=0)):
                starts = phrases.firsts[phrase_idx]
                offsets = phrases.by_rarity[
                    starts + np.minimum(rank, phrases.lengths[phrase_idx] - 1)
                ]
                expected = positions + offsets - anchor_offsets[phrase_idx]
                within_slop = (
                    self.next_at(phrases.terms[starts + offsets], expected - slop)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                positions = positions[within_slop]
            yield phrase_idx, positions

    def matches(self, phrases: _EncodedPhrases, slop: int) -> Iterator[np.ndarray]:
        """Yield stacked phrase indices, first and last positions for candidates matching in order within ``slop``."""
        for phrase_idx, positions in self.candidates(phrases, slop):
            spans = np.stack([phrase_idx, positions, positions])
            for step in range(1, phrases.lengths[phrase_idx].max(initial=0)):
                phrase_idx, left, right = spans
                starts = phrases.firsts[phrase_idx]
                lengths = phrases.lengths[phrase_idx]
                anchor_offsets = phrases.by_rarity[starts]
                has_left = anchor_offsets >= step
                has_right = anchor_offsets + step < lengths
                left[has_left] = self.last_before(
                    phrases.terms[(starts + anchor_offsets - step)[has_left]],
                    left[has_left],
                )
                right[has_right] = self.next_at(
                    phrases.terms[(starts + anchor_offsets + step)[has_right]],
                    right[has_right] + 1,
                )
                spans = spans[:, right - left < lengths + slop]
            yield spans


def _match_phrases(
    segment: _Segment, doc_offsets: np.ndarray, phrases: _EncodedPhrases, slop: int
) -> tuple[np.ndarray, ...]:
    """Return each match's document index, query index, start, end and exact flag, merging overlaps per query and flag."""
    starts = ends = np.empty(0, np.int64)
    for phrase_idx, first, last in segment.matches(phrases, slop):
        within_doc = (
            last < doc_offsets[np.searchsorted(doc_offsets, first, side="right")]
        )
        group_key = (
            2 * phrases.queries[phrase_idx]
            + (last - first + 1 == phrases.lengths[phrase_idx])
        ) << 32
        starts = np.sort(np.append(starts, (group_key + first)[within_doc]))
        ends = np.sort(np.append(ends, (group_key + last + 1)[within_doc]))
        overlaps = np.flatnonzero(starts[1:] < ends[:-1])
        starts = np.delete(starts, overlaps + 1)
        ends = np.delete(ends, overlaps)
    group_key, first = np.divmod(starts, 2**32)
    doc_idx = np.searchsorted(doc_offsets, first, side="right") - 1
    start_in_doc = first - doc_offsets[doc_idx]
    return (
        doc_idx,
        group_key // 2,
        start_in_doc,
        start_in_doc + ends - starts,
        group_key % 2 == 1,
    )


def _query_segments(
    postings: DataFrame,
    queries: DataFrame,
    query_fn: Callable[[_Segment, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Stream each segment's ``queries`` through ``query_fn``, so a task holds only its ``postings`` in memory."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_query), group_batches in iter_key_groups(batches, "segment", "asks"):
            if not is_query:
                segment = _Segment(pa.Table.from_batches(group_batches))
            else:
                yield from (query_fn(segment, batch) for batch in group_batches)

    combined_df = postings.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True)), True
    )
    sorted_df = combined_df.repartition("segment").sortWithinPartitions(
        "segment", "asks", *queries.drop("segment").columns
    )
    return sorted_df.mapInArrow(search_partition, schema)


def _lookup_posting_lists(index: DataFrame, terms: DataFrame) -> DataFrame:
    return index.join(
        materialize_for_join(terms.toDF("term").distinct()), "term", "left_semi"
    )


def _build_query_windows(
    index: DataFrame, phrases: DataFrame, window_words: int | None
) -> DataFrame:
    """Return ``query_id``, ``words`` and the probe columns for each window whose words all occur in the corpus."""
    distinct_phrases = phrases.select(
        F.col("query_id").cast("string"), F.col("words").cast("array<binary>")
    ).distinct()
    keyed_phrases = stored(
        distinct_phrases.withColumns(
            {"phrase": F.monotonically_increasing_id(), "length": F.array_size("words")}
        )
    )
    window_size = window_words or keyed_phrases.agg(F.max("length")).first()[0] or 1
    phrase_terms = keyed_phrases.select(
        "query_id", "phrase", "length", F.posexplode("words").alias("place", "term")
    )
    query_terms = materialize_for_join(
        phrase_terms.groupBy("term").agg(F.count("*").alias("uses"))
    )
    term_freqs = stored(
        index.join(query_terms, "term")
        .groupBy("term", "uses")
        .agg(F.sum("count").alias("frequency"))
    )
    matched_terms = JoinKeyDistribution.of(term_freqs, "term", "uses").join(
        phrase_terms, term_freqs.drop("uses"), "term", spread_by="phrase"
    )

    window_spec = (
        Window.partitionBy("phrase").orderBy("place").rangeBetween(0, window_size - 1)
    )
    windows = matched_terms.withColumn(
        "window",
        F.collect_list(F.struct("frequency", "place", "term")).over(window_spec),
    )
    by_rarity = F.sort_array("window")
    rarest = by_rarity[0]
    second = F.coalesce(F.get(by_rarity, 1), by_rarity[0])
    probe_exprs = dict(
        zip(
            _PROBE_COLUMNS,
            [rarest["term"], second["term"], second["place"] - rarest["place"]],
            strict=True,
        )
    )
    complete_windows = windows.filter(
        F.size("window") == F.least("length", F.lit(window_size))
    )
    return (
        complete_windows.withColumns(probe_exprs)
        .selectExpr("query_id", "window.term AS words", *_PROBE_COLUMNS)
        .distinct()
    )


def _find_candidate_segments(
    index: DataFrame, probes: DataFrame, slop: int
) -> DataFrame:
    """Pair each probe with every ``segment`` where its two terms occur ``gap`` words apart, plus or minus ``slop``."""

    def intersect_postings(segment: _Segment, batch: pa.RecordBatch) -> pa.RecordBatch:
        second_ids = segment.numbers(batch["second"])
        gaps = batch["gap"].to_numpy()
        has_match = np.zeros(len(batch), bool)
        for probe_idx, positions in segment.occurrences(
            segment.numbers(batch["rarest"])
        ):
            expected = positions + gaps[probe_idx]
            has_match[
                probe_idx[
                    segment.next_at(second_ids[probe_idx], expected - slop)
                    <= expected + slop
                ]
            ] = True
        return batch.select(["segment", *_PROBE_COLUMNS]).filter(has_match)

    terms = probes.select(F.explode(F.array("rarest", "second")))
    postings = stored(
        _lookup_posting_lists(index, terms).select("segment", "term", "positions")
    )
    segment_probes = grid_join(
        postings.selectExpr("segment", "term AS rarest"), probes, ["rarest"]
    )
    return _query_segments(
        postings,
        segment_probes,
        intersect_postings,
        "segment long, rarest binary, second binary, gap int",
    )


def _verified(index: DataFrame, candidates: DataFrame, slop: int) -> DataFrame:
    """Verify the candidate windows of each ``segment`` against its posting lists and return the matching spans."""

    def match_batch(segment: _Segment, batch: pa.RecordBatch) -> pa.RecordBatch:
        term_ids = segment.numbers(batch["words"].flatten())
        lengths = batch["words"].value_lengths().to_numpy()
        by_rarity = expand_ranges(0, lengths)[
            np.lexsort((segment.counts[term_ids], owners(lengths)))
        ]
        query_ids = batch["query_id"].dictionary_encode(null_encoding="encode")
        phrases = _EncodedPhrases(
            term_ids,
            by_rarity,
            lengths_to_offsets(lengths)[:-1],
            lengths,
            query_ids.indices.to_numpy().astype(int),
        )
        doc_keys, n_words = (
            pc.list_flatten(segment.rows["documents"]).combine_chunks().flatten()
        )
        doc_idx, query_idx, *spans = _match_phrases(
            segment, lengths_to_offsets(n_words.to_numpy()), phrases, slop
        )
        columns = [doc_keys.take(doc_idx), query_ids.dictionary.take(query_idx), *spans]
        return pa.record_batch(
            columns, ["doc_key", "query_id", "start", "end", "exact"]
        )

    segments = materialize_for_join(candidates.select("segment").distinct())
    directory_terms = segments.select(
        F.concat(F.lit(_DIRECTORY_TERM), F.col("segment").cast("string")).cast("binary")
    )
    postings = _lookup_posting_lists(
        index, candidates.select(F.explode("words")).union(directory_terms)
    )
    return _query_segments(
        postings.join(segments, "segment", "left_semi"),
        candidates,
        match_batch,
        _MATCH_SCHEMA,
    )


def search_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, window_words: int | None = None
) -> DataFrame:
    """Find every span where a phrase's words occur in order within a single document.

    Matching starts from the posting list of the phrase's rarest term and intersects it with the other
    terms' posting lists, shifted by their offsets, in ascending order of frequency.

    Args:
        phrases: Rows of ``query_id`` and ``words``. A query may have many phrases; empty ones never match.
        slop: Maximum total number of extra words allowed between the phrase's words.
        window_words: If set, search longer phrases as sliding windows of this many words.

    Returns:
        Matching spans with ``doc_key``, ``query_id`` as a string, the word offsets ``start`` and ``end``
        (exclusive), and ``exact``, true if there are no extra words. A query's overlapping matches may be merged.
    """
    if slop < 0:
        raise ValueError("the slop cannot be negative")

    def run_search() -> DataFrame:
        windows = stored(_build_query_windows(index, phrases, window_words))
        candidate_segments = stored(
            _find_candidate_segments(
                index, stored(windows.select(*_PROBE_COLUMNS).distinct()), slop
            )
        )
        return _verified(
            index,
            stored(
                grid_join(candidate_segments, windows, _PROBE_COLUMNS).drop(
                    *_PROBE_COLUMNS
                )
            ),
            slop,
        )

    return materialize_result(index.sparkSession, run_search)
