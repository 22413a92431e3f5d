"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

Repeats are found with suffix arrays, one bounded shard at a time, so identical windows must land in
the same shard. Each window is therefore keyed by its anchor (minimizer), the minimum hash of its
fixed-width substrings. Adjacent windows usually share an anchor and are shuffled as one piece of
text. Pieces whose anchor occurs once in the corpus are filtered out, and the rest are deduplicated
by 128-bit digest before their text is fetched. A piece's spans are merged into one row before being
joined back to its positions, so no join produces more rows than there are positions. Joins on
anchors and digests are salted by key frequency, since one passage can appear in a large share of
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.blocks import (
    mark_run_starts,
    lengths_to_offsets,
    owners,
    batch_key_groups,
    slice_by_weight,
    sum_ranges,
    expand_ranges,
    splitmix64,
    split_batches_by_bytes,
)
from holdfast.llm.corpus import (
    select_keyed_bytes,
    bind_once,
    apply_join_hint,
    stored,
    materialize_result,
)
from holdfast.llm.spans import SPANS_TYPE, replace_spans, merged, span
from holdfast.llm.suffix_array import find_repeated_runs
from holdfast.operators.skew import JoinKeyDistribution
from holdfast.sources.storage import repartition_for_fanout

SHARD_BYTES = 2**20

# Long texts are anchored in chunks of this many windows, which bounds memory use and piece length.
_WINDOWS_PER_CHUNK = 2**14

# Anchors whose home positions share a 4 KB range go to one task, so overlapping text is sorted only once.
_NEIGHBOURHOOD_BITS = 12

# Hashing uses about 32 bytes per byte of text, and this working set should fit in the CPU cache.
_HASH_BATCH_SIZE = 2**15
_HASH_FACTORS = splitmix64(np.arange(1, 65)) | 1


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``width`` by doubling; the last may overlap."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _find_block_anchor_runs(
    texts: Sequence[bytes], length: int, width: int
) -> tuple[np.ndarray, ...]:
    hashes = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    for factor, step in zip(_HASH_FACTORS, _doubling_shifts(width)):
        left_hashes = hashes[:-step] * factor
        hashes = np.add(left_hashes, hashes[step:], out=left_hashes)
    anchors = hashes = splitmix64(hashes).view(np.int64)
    for step in _doubling_shifts(length - width + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    offsets = lengths_to_offsets([len(text) for text in texts])
    window_limits = offsets[1:] - length + 1
    is_boundary = np.append(mark_run_starts(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[window_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    # If the anchor slides out of a window but the next window has the same anchor, it has occurred again.
    recurrences = sum_ranges(
        (hashes[: len(anchors)] == anchors) & ~is_boundary[1:], boundaries
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    start = boundaries[:-1] - offsets[text_idx]
    end = boundaries[1:] - 1 + length - offsets[text_idx]
    in_bounds = boundaries[:-1] < window_limits[text_idx]
    return tuple(
        column[in_bounds]
        for column in (text_idx, anchors[boundaries[:-1]], start, end, 1 + recurrences)
    )


def _find_anchor_runs(
    texts: Sequence[bytes], length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor, start, end and anchor count of each run of windows sharing an anchor.

    Every text must contain at least one window.
    """
    results = []
    for block in slice_by_weight(
        np.array([len(text) for text in texts]), _HASH_BATCH_SIZE
    ):
        text_idx, *runs = _find_block_anchor_runs(texts[block], length, width)
        results.append((text_idx + block.start, *runs))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _split_by_anchor(strings: DataFrame, length: int, width: int) -> DataFrame:
    """Split strings into pieces, returning each piece's position, digest, anchor and anchor count (``times``)."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            texts = batch["text"].to_pylist()
            text_idx, anchors, start, end, counts = _find_anchor_runs(
                texts, length, width
            )
            positions = zip(
                text_idx.tolist(), start.tolist(), end.tolist(), strict=True
            )
            digests = [
                blake2b(texts[i][lo:hi], digest_size=16).digest()
                for i, lo, hi in positions
            ]
            offset, copies = (
                batch[name].to_numpy()[text_idx] for name in ("offset", "copies")
            )
            columns = [
                batch["key"].take(text_idx),
                start + offset,
                end + offset,
                digests,
                copies,
                anchors,
                counts * copies,
            ]
            yield pa.record_batch(
                columns, ["key", "start", "end", "piece", "copies", "anchor", "times"]
            )

    def split_into_chunks(text: Column) -> Column:
        offsets = F.sequence(
            F.lit(0), F.length(text) - length, F.lit(_WINDOWS_PER_CHUNK)
        )
        size = F.lit(_WINDOWS_PER_CHUNK + length - 1)
        return F.transform(
            offsets,
            lambda pos: F.struct(
                pos.alias("offset"), text.substr(pos + 1, size).alias("text")
            ),
        )

    chunks = strings.filter(F.length("text") >= length).select(
        "key", "copies", F.inline(bind_once(F.col("text"), split_into_chunks))
    )
    piece_schema = (
        "start long, end long, piece binary, copies long, anchor long, times long"
    )
    return chunks.mapInArrow(
        compute_anchors, f"{strings.select('key').schema.toDDL()}, {piece_schema}"
    )


def _find_candidate_positions(strings: DataFrame, length: int, width: int) -> DataFrame:
    """Return the positions of pieces whose anchor occurs more than once."""
    positions = stored(_split_by_anchor(strings, length, width))
    anchor_counts = positions.groupBy("anchor").agg(
        F.sum("times").alias("times"), F.count("*").alias("places")
    )
    repeated_anchors = stored(anchor_counts.filter("times > 1").drop("times"))
    distribution = JoinKeyDistribution.of(repeated_anchors, "anchor", "places")
    return distribution.join(
        positions.drop("times"),
        repeated_anchors.drop("places"),
        "anchor",
        spread_by="key",
    )


def _deduplicate_pieces(positions: DataFrame) -> DataFrame:
    """Return one row per piece with its first position, position count (``places``) and total ``copies``."""
    pieces = positions.groupBy("piece", "anchor").agg(
        F.count("*").alias("places"),
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "end")).alias("first"),
    )
    return pieces.select("piece", "anchor", "places", "copies", "first.*")


def _with_anchor_group_flags(
    pieces: DataFrame, shard_bytes: int, can_split: bool
) -> DataFrame:
    """Flag anchor groups whose pieces are all duplicated (``all_copied``) or exceed a shard (``crowded``).

    Also adds ``home``, the anchor's position in one of its strings, chosen by hash. Consecutive
    anchors from the same strings get nearby ``home`` values.
    """
    position = F.shiftleft(F.xxhash64("key"), 32).bitwiseOR(F.col("start"))
    groups = pieces.groupBy("anchor").agg(
        F.count("*").alias("pieces"),
        F.min(position).alias("home"),
        (F.min("copies") > 1).alias("all_copied"),
        ((F.sum(F.col("end") - F.col("start")) > shard_bytes) & F.lit(can_split)).alias(
            "crowded"
        ),
    )
    groups = stored(groups)
    return JoinKeyDistribution.of(groups, "anchor", "pieces").join(
        pieces, groups.drop("pieces"), "anchor", spread_by="piece"
    )


def _slice_from_texts(pieces: DataFrame, strings: DataFrame) -> DataFrame:
    """Add each piece's ``text``. A string may be long or duplicated, so it is read once for all its pieces."""
    pieces_by_key = stored(
        pieces.groupBy("key").agg(
            F.collect_list(F.struct(*pieces.drop("key").columns)).alias("wanted")
        )
    )

    def extract_pieces(text: Column) -> Column:
        return F.transform(
            "wanted",
            lambda p: p.withField("text", text.substr(p.start + 1, p.end - p.start)),
        )

    matched_strings = strings.join(
        apply_join_hint(pieces_by_key.select("key")), "key", "left_semi"
    )
    sources = (
        matched_strings.groupBy("key")
        .agg(F.first("text").alias("text"))
        .join(pieces_by_key.hint("merge"), "key")
    )
    return sources.select(F.inline(bind_once(F.col("text"), extract_pieces)))


def _slice_from_pieces(pieces: DataFrame, strings: DataFrame) -> DataFrame:
    """Add each piece's ``text`` when the source strings are themselves pieces, and thus short and distinct."""
    sources = pieces.join(strings.select("key", "text"), "key")
    return sources.withColumn("text", F.expr("substr(text, start + 1, end - start)"))


def _find_shard_repeats(
    texts: list[bytes], copies: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index, start and end of each repeat in a shard.

    A window can only repeat if an anchor of nearly its full width also repeats, so each piece is
    first trimmed to the segment from its first such window to its last.
    """
    piece_idx, anchors, start, end, anchor_counts = _find_anchor_runs(
        texts, length, length - length // 16
    )
    _, anchor_ids = np.unique(anchors, return_inverse=True)
    is_repeated = (np.bincount(anchor_ids, anchor_counts * copies[piece_idx]) > 1)[
        anchor_ids
    ]
    piece_idx = piece_idx[is_repeated]
    start = start[is_repeated]
    end = end[is_repeated]
    is_first = mark_run_starts(piece_idx)
    piece_idx = piece_idx[is_first]
    start = start[is_first]
    end = end[np.roll(is_first, -1)]

    # Deduplicate pieces that are identical after trimming, so they are sorted only once.
    segment_to_id: dict[bytes, int] = {}
    positions = zip(piece_idx.tolist(), start.tolist(), end.tolist(), strict=True)
    segment_ids = np.array(
        [
            segment_to_id.setdefault(texts[i][lo:hi], len(segment_to_id))
            for i, lo, hi in positions
        ],
        int,
    )
    run_segment_ids, run_starts, run_ends = find_repeated_runs(
        list(segment_to_id), np.bincount(segment_ids, copies[piece_idx]), length
    )
    run_counts = np.bincount(run_segment_ids, minlength=len(segment_to_id))
    run_idx = expand_ranges(
        lengths_to_offsets(run_counts)[segment_ids], run_counts[segment_ids]
    )
    row_idx = owners(run_counts[segment_ids])
    return (
        piece_idx[row_idx],
        start[row_idx] + run_starts[run_idx],
        start[row_idx] + run_ends[run_idx],
    )


def _search_shards(pieces: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Pack whole anchor groups into shards and find each shard's repeated spans with a suffix array."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_key_groups(batches, "anchor", shard_bytes):
            copies = np.array([row["copies"] for row in rows])
            piece_idx, start, end = _find_shard_repeats(
                [row["text"] for row in rows], copies, length
            )
            keys = pa.array([row["key"] for row in rows], pa.binary())
            yield pa.record_batch(
                {"key": keys.take(piece_idx), "start": start, "end": end}
            )

    bucketed = pieces.withColumn(
        "neighbourhood", F.shiftright("home", _NEIGHBOURHOOD_BITS)
    )
    partitioned = repartition_for_fanout(
        bucketed, "neighbourhood"
    ).sortWithinPartitions("home", "anchor")
    return partitioned.mapInArrow(search_partition, "key binary, start long, end long")


def _merge_spans_by_key(span_rows: DataFrame) -> DataFrame:
    """Merge (``start``, ``end``) rows into one row of maximal ``spans`` per ``key``."""
    spans_by_key = span_rows.groupBy("key").agg(
        F.collect_set(span(F.col("start"), F.col("end"))).alias("spans")
    )
    return spans_by_key.withColumn("spans", merged(F.col("spans")))


def _anchor_widths(length: int) -> list[int]:
    return sorted({length - slack for slack in (3 * length // 4, length // 8, 0)})


def _find_maximal_spans(
    strings: DataFrame, length: int, shard_bytes: int, level: int = 0
) -> DataFrame:
    """Return the ``key`` and maximal repeated ``spans`` of each (``key``, ``text``, ``copies``) row with repeats."""
    spark, (width, *remaining_widths) = (
        strings.sparkSession,
        _anchor_widths(length)[level:],
    )
    positions = materialize_result(
        spark, lambda: _find_candidate_positions(strings, length, width)
    )
    distinct_pieces = stored(_deduplicate_pieces(positions))
    pieces = _with_anchor_group_flags(
        distinct_pieces.drop("places"), shard_bytes, can_split=bool(remaining_widths)
    )

    # If every piece in a group is duplicated, all its windows repeat and no search is needed.
    full_span = F.array(span(F.lit(0), F.col("end") - F.col("start")))
    duplicated = pieces.filter("all_copied").select("piece", full_span.alias("spans"))
    pieces_with_text = (_slice_from_pieces if level else _slice_from_texts)(
        pieces.filter("NOT all_copied"), strings
    )
    candidates = stored(
        pieces_with_text.selectExpr(
            "piece AS key", "text", "copies", "anchor", "home", "crowded"
        )
    )
    piece_spans = duplicated.union(
        _merge_spans_by_key(
            _search_shards(candidates.filter("NOT crowded"), length, shard_bytes)
        )
    )
    if not (oversized := candidates.filter("crowded")).isEmpty():
        piece_spans = piece_spans.union(
            _find_maximal_spans(oversized, length, shard_bytes, level + 1)
        )
    offsets = positions.select("piece", "key", F.col("start").alias("offset"))
    spans_with_offsets = JoinKeyDistribution.of(
        distinct_pieces, "piece", "places"
    ).join(offsets, stored(piece_spans), "piece", spread_by="key")
    span_rows = spans_with_offsets.select("key", "offset", F.inline("spans"))
    return _merge_spans_by_key(
        span_rows.selectExpr("key", "offset + start AS start", "offset + end AS end")
    )


def _refine_spans(
    texts: DataFrame, shorter_repeats: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Find repeats of ``length`` bytes within the spans of ``shorter_repeats``, which contain every occurrence."""
    candidate_spans = F.filter("spans", lambda s: s.end - s.start >= length)
    candidates = shorter_repeats.withColumn("spans", candidate_spans).filter(
        "size(spans) > 0"
    )

    def extract_passages(text: Column) -> Column:
        def build_passage(bounds: Column) -> Column:
            key = F.struct(F.col("key").alias("whole"), bounds.start.alias("offset"))
            return F.struct(
                key.alias("key"),
                text.substr(bounds.start + 1, bounds.end - bounds.start).alias("text"),
                "copies",
            )

        return F.transform("spans", build_passage)

    passages = texts.join(apply_join_hint(candidates), "key").select(
        F.inline(bind_once(F.col("text"), extract_passages))
    )
    span_rows = _find_maximal_spans(stored(passages), length, shard_bytes).select(
        "key.*", F.inline("spans")
    )
    return _merge_spans_by_key(
        span_rows.selectExpr(
            "whole AS key", "offset + start AS start", "offset + end AS end"
        )
    )


def find_repeated_spans(
    documents: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    passage_length: int | None = None,
) -> DataFrame:
    """Return the ``doc_key`` and maximal byte ``spans`` and ``passages`` of documents with repeated substrings.

    Args:
        length: A byte is repeated if it is covered by a substring of this many bytes that also starts
            elsewhere, in any document, overlapping or not. Substrings never cross document boundaries.
        shard_bytes: Approximate text size per suffix array; does not affect results. Larger anchor
            groups are split by progressively wider anchors, up to the full window width.
        passage_length: A shorter length whose repeats are reported as ``passages``, which by default
            equal ``spans``. If set, the search for longer repeats is limited to those passages.
    """
    min_length = length if passage_length is None else passage_length
    if not 1 <= min_length <= length:
        raise ValueError(
            "a repeated string has at least one byte, and a passage no more than it"
        )
    spark = documents.sparkSession
    texts = select_keyed_bytes(documents).selectExpr(
        "doc_key AS key", "text", "1L AS copies"
    )
    passages = materialize_result(
        spark, lambda: _find_maximal_spans(texts, min_length, shard_bytes)
    )
    if min_length == length:
        return apply_join_hint(
            passages.selectExpr("key AS doc_key", "spans", "spans AS passages")
        )

    def build_spans_and_passages() -> DataFrame:
        longer_repeats = _refine_spans(texts, passages, length, shard_bytes)
        joined = passages.withColumnRenamed("spans", "passages").join(
            longer_repeats, "key", "left"
        )
        return joined.select(
            F.col("key").alias("doc_key"), _spans_or_empty("spans"), "passages"
        )

    return apply_join_hint(materialize_result(spark, build_spans_and_passages))


def _spans_or_empty(column_name: str) -> Column:
    return F.coalesce(column_name, F.array().cast(SPANS_TYPE)).alias(column_name)


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    passage_length: int | None = None,
) -> DataFrame:
    """Remove every occurrence of the spans that ``find_repeated_spans`` detects in the original input.

    Null text is treated as empty, and text shorter than ``length`` bytes is unchanged. Duplicate
    rows count as repeats of each other, and each produces an output row.

    Returns:
        ``doc_id``, ``n_bytes``, the removed ``spans``, the ``passages`` (reported only) and the
        ``kept`` bytes. A span may end inside a multi-byte character, so use ``make_valid_utf8``
        to read the bytes as text.
    """
    return (
        select_keyed_bytes(documents)
        .join(
            find_repeated_spans(documents, length, shard_bytes, passage_length),
            "doc_key",
            "left",
        )
        .select(
            "doc_key.doc_id",
            "text",
            _spans_or_empty("spans"),
            _spans_or_empty("passages"),
        )
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            "passages",
            replace_spans(F.col("text"), F.col("spans")).alias("kept"),
        )
    )
