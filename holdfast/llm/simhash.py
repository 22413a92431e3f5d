"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

A fingerprint is split into three segments. For a small Hamming distance, the pigeonhole principle
guarantees that some segments match exactly and some others differ by at most two bits in total. A
join key stores the former verbatim and the latter as codeword indices. Each fingerprint also emits
the few distinct keys of its one-bit neighbours, so two matching fingerprints share the key of a
point between them.

Identical fingerprints are deduplicated first. Hot keys are split by the bits that decoding
discarded, and tasks emit only spanning edges rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.blocks import (
    mark_run_starts,
    owners,
    split_batches_by_bytes,
    union_components,
)
from holdfast.llm.corpus import (
    document_key,
    materialize_for_join,
    keep_first_per_group,
    doc_id_sort_key,
    stored,
    materialize_result,
    text_bytes,
)
from holdfast.llm.golay import find_nearby_codeword_indices
from holdfast.operators.graph import connected_components
from holdfast.operators.skew import JoinKeyDistribution, salted_join

BUCKET_SIZE = 64
MAX_DISTANCE = 8

_SEED = 42
_VOTE_BATCH_SIZE = 2**15

# The (bit offset, bit width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class KeyLayout(NamedTuple):
    """Join key layout for pairs that match in the ``exact`` segments and differ by at most two bits in the ``fuzzy`` ones."""

    exact: tuple[tuple[int, int], ...]
    fuzzy: tuple[tuple[int, int], ...]

    @property
    def mask(self) -> int:
        return int(_single_bit_masks(self.exact + self.fuzzy).sum())

    @property
    def flips(self) -> list[int]:
        return [0, *_single_bit_masks(self.fuzzy).tolist()]

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's distinct keys and a parallel array of fingerprint indices."""
        base_keys = fingerprints & _single_bit_masks(self.exact).sum()
        deltas = []
        for offset, width in self.fuzzy:
            indices = (
                find_nearby_codeword_indices(
                    fingerprints >> offset & (2**width - 1), width
                )
                << offset
            )
            base_keys |= indices[:, 0]
            deltas.append(indices ^ indices[:, :1])
        keys = np.sort(base_keys[:, None] ^ np.hstack(deltas))
        fingerprint_idx = owners(np.full(len(keys), keys.shape[1]))
        is_distinct = mark_run_starts(keys.ravel()) | mark_run_starts(fingerprint_idx)
        return keys.ravel()[is_distinct], fingerprint_idx[is_distinct]


def _single_bit_masks(segments: Sequence[tuple[int, int]]) -> np.ndarray:
    return 1 << np.array(
        [offset + bit for offset, width in segments for bit in range(width)], np.int64
    )


def build_key_layouts(max_distance: int) -> list[KeyLayout]:
    """Build layouts that together cover all pairs within ``max_distance``. Evenly spread errors are the worst case."""
    errors = [(max_distance + i) // len(_SEGMENTS) for i in range(len(_SEGMENTS))]
    num_exact = errors.count(0)
    num_usable = sum(total <= 2 for total in accumulate(errors))
    return [
        KeyLayout(exact, tuple(segment for segment in selected if segment not in exact))
        for selected in combinations(_SEGMENTS, num_usable)
        for exact in combinations(selected, num_exact)
    ]


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[offset:] for offset in range(min(width, len(words)))])
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half the hashes of each consecutive group, with sizes given by ``counts``."""
    text_idx = owners(counts)
    votes = np.zeros((len(counts), 64), np.int64)
    for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
        batch = slice(offset, offset + _VOTE_BATCH_SIZE)
        starts = np.flatnonzero(mark_run_starts(text_idx[batch]))
        # Add four 16-bit counters as one uint64; a batch has too few votes to overflow them.
        bits = (
            np.unpackbits(hashes[batch].view(np.uint8))
            .astype(np.uint16)
            .reshape(-1, 64)
        )
        votes[text_idx[batch][starts]] += np.add.reduceat(
            bits.view(np.uint64), starts
        ).view(np.uint16)
    return np.packbits(2 * votes > counts[:, None]).view(np.int64)


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of a row's full ``text`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. Every shingle, including duplicates,
    votes with the XXH64 of its space-joined words, and tied bits are 0. Text shorter than a
    shingle is treated as one shingle; null text or text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = []
        for block in split_batches_by_bytes([pa.record_batch({"text": texts})]):
            hashes = [
                _hash_shingles(text, shingle_words)
                for text in block["text"].to_pylist()
            ]
            fingerprints.append(
                _majority_bits(
                    np.concatenate(hashes),
                    np.array([len(text_hashes) for text_hashes in hashes]),
                )
            )
        return pa.array(np.concatenate(fingerprints))

    return simhash(text_bytes())


def _build_postings(fingerprints: DataFrame, layouts: Sequence[KeyLayout]) -> DataFrame:
    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for layout_id, layout in enumerate(layouts):
                keys, fingerprint_idx = layout.keys(values)
                layout_ids = np.full(len(keys), layout_id, np.int32)
                yield pa.record_batch(
                    {
                        "fingerprint": values[fingerprint_idx],
                        "layout": layout_ids,
                        "key": keys,
                    }
                )

    return fingerprints.select("fingerprint").mapInArrow(
        generate_postings, "fingerprint long, layout int, key long"
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose key occurs more than once, adding the key's count as ``holders``."""
    counts = stored(
        postings.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    return stored(
        JoinKeyDistribution.of(counts, "key", "holders").join(
            postings, counts, "key", spread_by="fingerprint"
        )
    )


def _split_hot_keys(
    hot_postings: DataFrame, layouts: Sequence[KeyLayout], bucket_size: int
) -> DataFrame:
    """Split hot keys by rekeying their fingerprints on undecoded one-bit neighbours.

    If a layout covers all bits, each new key has at most one fingerprint per bit. Otherwise its
    fingerprints are hashed into buckets, and each pair of buckets gets its own key.
    """
    flips = F.array(*[F.lit(layout.flips).cast("array<long>") for layout in layouts])[
        F.col("layout")
    ]
    mask = F.lit([layout.mask for layout in layouts])[F.col("layout")]
    neighbour = F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(mask)
    exploded = (
        hot_postings.select("fingerprint", "layout")
        .distinct()
        .withColumn("flip", F.explode(flips))
    )
    rekeyed = _filter_shared_postings(
        exploded.select("fingerprint", F.xxhash64("layout", neighbour).alias("key"))
    )

    num_buckets = F.ceil(F.col("holders") / bucket_size)
    bucket = F.pmod(F.xxhash64("fingerprint"), num_buckets)
    paired = rekeyed.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
    )
    pair_key = F.xxhash64(
        "key", F.least(bucket, "partner"), F.greatest(bucket, "partner")
    )
    return paired.select("fingerprint", pair_key.alias("key"))


def _find_spanning_edges(
    fingerprints: np.ndarray, keys: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs in each run of equal keys, and link each fingerprint to the smallest in its component."""
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    left = np.flatnonzero(keys[1:] == keys[:-1])
    lag = 1
    while len(left):
        matched = left[np.bitwise_count(bits[left] ^ bits[left + lag]) <= max_distance]
        union_components(roots, node_idx[matched], node_idx[matched + lag])
        lag += 1
        left = left[left + lag < len(keys)]
        left = left[keys[left] == keys[left + lag]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"source": nodes[is_non_root], "target": nodes[roots][is_non_root]}
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint`` within ``max_distance`` bits of another.

    Args:
        max_distance: Maximum Hamming distance. Keys have at least 45 bits up to a distance of 2, 24 bits up
            to 4 and 12 bits up to 8. Unrelated fingerprints start to collide once they outnumber the possible keys.
        bucket_size: Keys with more postings than this are split; does not affect results.
    """
    if not 1 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 1 and {MAX_DISTANCE}")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((2, 0), np.int64)
        for batch in batches:
            # Carry over the rows of the previous batch's last key, which may continue in this batch.
            rows = np.hstack(
                [
                    rows[:, rows[1] == rows[1, -1:]],
                    [column.to_numpy() for column in batch.columns],
                ]
            )
            yield _find_spanning_edges(*rows, max_distance)

    layouts = build_key_layouts(max_distance)
    shared_postings = _filter_shared_postings(_build_postings(fingerprints, layouts))
    buckets = shared_postings.filter(F.col("holders") <= bucket_size).select(
        "fingerprint", "key"
    )
    if not (
        hot_postings := shared_postings.filter(F.col("holders") > bucket_size)
    ).isEmpty():
        buckets = buckets.union(_split_hot_keys(hot_postings, layouts, bucket_size))
    edges = (
        buckets.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(generate_edges, "source long, target long")
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicate fingerprints.

    Null texts and texts without words have ``fingerprint`` 0 and are matched like any other.
    ``max_distance`` is inclusive. Duplicate rows each produce an output row.

    Returns:
        ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` (the group's smallest id; null
        only if all its ids are null) and ``is_first``, which flags the document with that id.
    """
    doc_fingerprints = stored(
        documents.select(
            document_key().alias("doc_key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = stored(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(doc_id_sort_key()).alias("first"), F.count("*").alias("copies")
        )
    )
    components = materialize_result(
        doc_fingerprints.sparkSession,
        lambda: find_fingerprint_components(
            distinct_fingerprints, max_distance, bucket_size
        ),
    )

    members = stored(distinct_fingerprints.join(components, "fingerprint"))
    component_stats = stored(
        members.groupBy("component").agg(
            F.min("first").alias("eldest"), F.count("*").alias("members")
        )
    )
    grouped = JoinKeyDistribution.of(component_stats, "component", "members").join(
        members, component_stats, "component", spread_by="fingerprint"
    )
    representatives = distinct_fingerprints.join(
        grouped.select("fingerprint", "eldest"), "fingerprint", "left"
    )
    representatives = representatives.select(
        "fingerprint", F.coalesce("eldest", "first")["doc_key"].alias("first_key")
    )
    return (
        JoinKeyDistribution.of(distinct_fingerprints, "fingerprint", "copies")
        .join(doc_fingerprints, representatives, "fingerprint", spread_by="doc_key")
        .select(
            "doc_key.doc_id",
            "doc_key",
            "fingerprint",
            F.col("first_key.doc_id").alias("component_id"),
            (F.col("first_key") == F.col("doc_key")).alias("is_first"),
        )
    )


def drop_simhash_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_simhash_groups``, preserving all columns."""
    return keep_first_per_group(
        documents, find_simhash_groups(documents, shingle_words, max_distance)
    )


def _find_connected_to_known(
    known: DataFrame, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return the known fingerprints that share a key with the distinct ``fingerprints``, plus those connected to them.

    A path can stop at its first known fingerprint, so the remaining known fingerprints need not be grouped.
    """
    layouts = build_key_layouts(max_distance)
    keys = materialize_for_join(
        _build_postings(fingerprints, layouts).select("key").distinct()
    )
    matched_postings = _build_postings(
        known.select("fingerprint").dropna().distinct(), layouts
    ).join(keys, "key", "left_semi")
    known_candidates = stored(matched_postings.select("fingerprint").distinct())
    components = stored(
        find_fingerprint_components(
            stored(known_candidates.union(fingerprints).distinct()), max_distance
        )
    )
    known_components = stored(
        components.join(known_candidates, "fingerprint").select("component").distinct()
    )
    return (
        salted_join(components, known_components, ["component"], "fingerprint")
        .select("fingerprint")
        .union(known_candidates)
        .distinct()
    )


def drop_known_duplicates(
    documents: DataFrame,
    known: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Apply ``drop_simhash_duplicates`` incrementally to a new batch, without reading the text of earlier batches.

    A group is dropped entirely if it is connected to a ``fingerprint`` in ``known``, where nulls are ignored
    and duplicates count once. If ``known`` covers all earlier documents, including dropped ones, this keeps
    the same new rows as a full deduplication in which the earlier documents have the smaller ids.
    """
    spark = documents.sparkSession
    groups = materialize_result(
        spark, lambda: find_simhash_groups(documents, shingle_words, max_distance)
    )
    fingerprint_counts = stored(groups.groupBy("fingerprint").count())
    connected = materialize_result(
        spark,
        lambda: _find_connected_to_known(
            known, fingerprint_counts.drop("count"), max_distance
        ),
    )
    flagged = JoinKeyDistribution.of(fingerprint_counts, "fingerprint", "count").join(
        groups,
        connected.withColumn("is_known", F.lit(True)),
        "fingerprint",
        spread_by="doc_key",
        how="left",
    )
    return keep_first_per_group(
        documents,
        flagged.withColumn("is_first", F.col("is_first") & F.isnull("is_known")),
    )
