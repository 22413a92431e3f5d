"""Tests for SimHash fingerprints and near-duplicate groups against bitwise and all-pairs references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from holdfast.llm.golay import find_nearby_codeword_indices
from holdfast.llm.queries import fingerprint_groups
from holdfast.llm.simhash import (
    drop_known_duplicates,
    drop_simhash_duplicates,
    find_fingerprint_components,
    build_key_layouts,
    find_simhash_groups,
)
from tests.llm.support import (
    label_connected_components,
    documents,
    replace_random_words,
    lowered,
    generate_prose,
    read_sample_rows,
    split_words,
    with_edge_case_rows,
)
from tests.support import collect_by_key, table, collect_sorted_tuples


def simhash(text):
    words = split_words(lowered(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_hamming_components(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return label_connected_components(
        len(fingerprints),
        ((i, j) for (i, x), (j, y) in pairs if (x ^ y).bit_count() <= max_distance),
    )


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def flipped(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def test_golay_lookup_returns_one_or_six_indices_and_covers_all_codewords():
    indices = find_nearby_codeword_indices(
        np.random.default_rng(0).integers(0, 2**23, 100_000)
    )
    assert {len(set(row)) for row in indices[:2_000].tolist()} == {1, 6}
    assert np.unique(indices[:, 0]).tolist() == [*range(4_096)]


@pytest.mark.parametrize("distance", range(1, 9))
def test_fingerprints_within_hamming_distance_share_a_bucket_key(distance):
    rng = random.Random(distance)
    flip_patterns = [rng.sample(range(64), distance) for _ in range(2_000)]
    flip_patterns += combinations(range(64), min(distance, 2))
    fingerprints = [rng.getrandbits(64) for _ in flip_patterns]
    sides = [
        to_signed_int64(fingerprints),
        to_signed_int64([*map(flipped, fingerprints, flip_patterns)]),
    ]
    matched_pairs = set()
    for layout in build_key_layouts(distance):
        left, right = (
            set(zip(*map(list, layout.keys(side)), strict=True)) for side in sides
        )
        assert len(left) <= 11 * len(fingerprints)
        matched_pairs |= {pair for _, pair in left & right}
    assert len(matched_pairs) == len(flip_patterns)


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 8), (3, 3)])
def test_splitting_dense_clusters_preserves_connected_components(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    neighbours = (
        flipped(rng.choice(centres), rng.sample(range(0, 64, 3), rng.randint(0, 7)))
        for _ in range(700)
    )
    fingerprints = sorted(set(neighbours))
    signed_fingerprints = to_signed_int64(fingerprints).tolist()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        components = find_fingerprint_components(
            table("fingerprint long", zip(signed_fingerprints)), distance, bucket_size
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    component_by_fingerprint = collect_by_key(components, "fingerprint", "component")
    first_indices = {}
    labels = [
        first_indices.setdefault(
            component_by_fingerprint.get(fingerprint, fingerprint), i
        )
        for i, fingerprint in enumerate(signed_fingerprints)
    ]
    assert labels == reference_hamming_components(fingerprints, distance) and 3 < len(
        set(labels)
    ) < len(labels)


@pytest.mark.usefixtures("plain_and_salted_joins")
def test_sample_corpus_and_edge_cases_match_all_pairs_reference(
    spark, data_root, tmp_path
):
    base_text = generate_prose(1, 1_500)
    texts = [
        *[replace_random_words(base_text, seed, seed % 5) for seed in range(30)],
        *[
            "One",
            "one\x0b",
            "Two  Words",
            "a tie of four",
            "É é\x1c\xa0x",
            "la " * 100,
            generate_prose(2, 40_000),
        ],
    ]
    rows = with_edge_case_rows(texts) + read_sample_rows(
        f"{data_root}/sf0.001", "documents", "doc_id", "text"
    )
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [simhash(text) for _, text in rows]
    ids_by_label = {}
    labels = reference_hamming_components(fingerprints, 2)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label.setdefault(label, set()).update({doc_id} - {None})
    expected = [
        (row[0], f"{fingerprints[i]:016x}", min(ids_by_label[labels[i]], default=None))
        for i, row in enumerate(rows)
    ]
    assert Counter(
        collect_sorted_tuples(fingerprint_groups(spark, str(tmp_path)))
    ) == Counter(expected)
    assert len(set(labels)) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group_with_all_columns():
    text = generate_prose(1, 80)
    expected_rows = [
        (2, text, "a"),
        (None, generate_prose(2, 80), None),
        (4, None, "a"),
    ]
    duplicate_rows = [
        (2, text, "b"),
        (3, text.replace(" ", "\n"), "a"),
        (5, " ", "a"),
        (None, text, "a"),
    ]
    assert collect_sorted_tuples(
        drop_simhash_duplicates(documents(duplicate_rows + expected_rows))
    ) == collect_sorted_tuples(documents(expected_rows))


def test_incremental_deduplication_matches_full_recompute():
    clusters = [
        [
            replace_random_words(generate_prose(cluster, 900), seed, seed % 4)
            for seed in range(12)
        ]
        for cluster in range(4)
    ]
    known_fingerprints = [
        *map(
            simhash,
            [
                clusters[0][3],
                *clusters[1][:2],
                generate_prose(8, 50),
                generate_prose(9, 50),
                None,
            ],
        )
    ] * 2
    rows = with_edge_case_rows(
        [
            *clusters[0][:3],
            *clusters[0][4:],
            *clusters[1][2:],
            *clusters[2],
            generate_prose(8, 50),
        ]
    )
    new_fingerprints = [simhash(text) for _, text in rows]
    labels = reference_hamming_components(known_fingerprints + new_fingerprints, 2)
    expected_by_label = {}
    for row, label in sorted(
        zip(rows, labels[len(known_fingerprints) :]),
        key=lambda item: (item[0][0] is None, item[0][0] or 0),
    ):
        if label >= len(known_fingerprints):
            expected_by_label.setdefault(label, row)
    min_distances = [
        min((fingerprint ^ other).bit_count() for other in known_fingerprints)
        for fingerprint in new_fingerprints
    ]
    assert any(
        distance > 2 and label < len(known_fingerprints)
        for distance, label in zip(min_distances, labels[len(known_fingerprints) :])
    )

    known_df = table(
        "fingerprint long", zip([*to_signed_int64(known_fingerprints).tolist(), None])
    )
    assert collect_sorted_tuples(
        drop_known_duplicates(documents(rows), known_df)
    ) == collect_sorted_tuples(documents(expected_by_label.values()))


@pytest.mark.parametrize("rows", [[], [(1, "the first delivery")]])
def test_first_batch_is_unchanged_without_known_fingerprints(rows):
    assert collect_sorted_tuples(
        drop_known_duplicates(documents(rows), table("fingerprint long", []))
    ) == collect_sorted_tuples(documents(rows))


def test_empty_input_returns_no_rows_and_unsupported_distance_raises():
    assert find_simhash_groups(documents([])).collect() == []
    with pytest.raises(ValueError, match="distance"):
        find_fingerprint_components(table("fingerprint long", []), 9)
