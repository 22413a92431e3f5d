"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import jaccard_join
from holdfast.llm.corpus import stored
from holdfast.llm.count_tree import CountTree, IdSets
from holdfast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from holdfast.llm.queries import similar_document_groups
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
from tests.support import collect_sorted_tuples


def find_similar_pairs(sets, threshold):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            yield i, j


def expected_groups(rows, shingle_size, threshold):
    """Return (doc_id, shingle count, minimum doc_id in its component, degree) for each row."""
    texts = [split_words(lowered(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in texts
    ]
    edges = list(find_similar_pairs(shingle_sets, threshold))
    ids_by_label = {}
    labels = label_connected_components(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label.setdefault(label, set()).update({doc_id} - {None})
    return [
        (
            row[0],
            len(shingle_sets[i]),
            min(ids_by_label[labels[i]], default=None),
            degrees[i],
        )
        for i, row in enumerate(rows)
    ]


def build_count_tree(sets, tiles, threshold):
    tokens = np.array([token for tokens in sets for token in tokens], np.uint64)
    return CountTree(
        tokens, np.array([len(tokens) for tokens in sets]), np.array(tiles), threshold
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("count", [1, 9, 300])
def test_count_tree_matches_all_pairs_comparison(threshold, count):
    rng = random.Random(count)
    base_sets = [rng.sample(range(400), rng.randint(1, 150)) for _ in range(12)]
    drop_rates = [rng.choice([0, 0.05, 0.2, 0.5]) for _ in range(count)]
    sets = [
        {token for token in rng.choice(base_sets) if rng.random() >= drop_rate}
        for drop_rate in drop_rates
    ]
    tiles = [rng.randrange(2) for _ in sets]
    tile_scoped_sets = [
        {(tile, token) for token in tokens}
        for tile, tokens in zip(tiles, sets, strict=True)
    ]
    tree = build_count_tree(sets, tiles, threshold)
    edges = list(find_similar_pairs(tile_scoped_sets, threshold))
    assert tree.connect(np.arange(count)).tolist() == label_connected_components(
        count, edges
    )
    pair_batches = tree.similar_pairs(lambda pairs: np.ones(pairs.shape[1], bool))
    assert (
        sorted(
            tuple(sorted(pair)) for pairs in pair_batches for pair in pairs.T.tolist()
        )
        == edges
    )


def test_near_duplicate_group_avoids_quadratic_verification(monkeypatch):
    original_overlaps = IdSets.overlaps
    pair_counts = []
    monkeypatch.setattr(
        IdSets,
        "overlaps",
        lambda sets, pairs: pair_counts.append(pairs.shape[1])
        or original_overlaps(sets, pairs),
    )
    sets = [set(range(100)) - {i % 100} | {1_000 + i} for i in range(3_000)]
    assert (
        not build_count_tree(sets, [0] * len(sets), Fraction(4, 5))
        .connect(np.arange(len(sets)))
        .any()
    )
    assert sum(pair_counts) < 20 * len(sets)


@pytest.mark.usefixtures("plain_and_salted_joins")
def test_groups_and_link_counts_are_exact_when_skewed_cells_are_split_into_tiles():
    base = generate_prose(1, 200)
    passage = generate_prose(2, 150)
    chain = [generate_prose(3, 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    words = [f"w{i}" for i in range(23)]
    texts = [
        *[replace_random_words(base, seed, seed % 7) for seed in range(120)],
        *[f"{passage} {generate_prose(100 + seed, seed)}" for seed in range(40)],
        *chain,
        *[" ".join(words), " ".join(words[:20]), " ".join(words[4:])],
        *["Two Words", "two\twords", "two words more", "É", "é"],
        *[
            generate_prose(4, 50_000),
            replace_random_words(generate_prose(4, 50_000), 0, 300),
        ],
        *[base] * 90,
    ]
    rows = with_edge_case_rows(texts)
    actual_df = find_near_duplicate_groups(
        documents(rows), SimilarityConfig(4, 0.85), tile_bytes=12_000, count_links=True
    )
    expected = expected_groups(rows, 4, Fraction(17, 20))
    assert Counter(
        collect_sorted_tuples(
            actual_df, "doc_id", "n_shingles", "component_id", "n_links"
        )
    ) == Counter(expected)


def test_tile_assignments_scale_linearly_with_templated_pages(monkeypatch):
    original_distribute = jaccard_join._dealt
    assignment_counts = Counter()
    template = generate_prose(0, 264)

    def count_assignments(tiles_df, texts_df):
        tiles_df = stored(tiles_df)
        assignment_counts[n_pages] += tiles_df.count()
        return original_distribute(tiles_df, texts_df)

    monkeypatch.setattr(jaccard_join, "_dealt", count_assignments)
    for n_pages in (100, 400):
        page_bodies = [generate_prose(seed, 36) for seed in range(1, n_pages + 1)]
        rows = list(
            enumerate(
                f"{template} {body}"
                for body in page_bodies
                + [replace_random_words(body, 0, 1) for body in page_bodies[::10]]
            )
        )
        actual_df = find_near_duplicate_groups(
            documents(rows), SimilarityConfig(4, 0.85), tile_bytes=20_000
        )
        expected = expected_groups(rows, 4, Fraction(17, 20))
        assert collect_sorted_tuples(
            actual_df, "doc_id", "n_shingles", "component_id"
        ) == [row[:3] for row in expected]
    assert 0 < assignment_counts[400] <= min(5 * assignment_counts[100], 400)


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_sample_corpus_matches_all_pairs_comparison(spark, corpus_folder):
    expected = expected_groups(
        read_sample_rows(corpus_folder, "documents", "doc_id", "text"),
        4,
        Fraction(17, 20),
    )
    assert collect_sorted_tuples(
        similar_document_groups(spark, corpus_folder)
    ) == sorted(row[:3] for row in expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns():
    base = generate_prose(1, 200)
    other = generate_prose(2, 50)
    retained_rows = [
        (3, replace_random_words(base, 0, 1), "a"),
        (3, other, None),
        (None, generate_prose(3, 9), "a"),
        (8, None, "a"),
        (9, "", "a"),
    ]
    duplicate_rows = [
        (5, base, "a"),
        (None, base, "a"),
        (3, replace_random_words(base, 0, 1), "b"),
        (3, other, None),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(documents(duplicate_rows + retained_rows))
    ) == collect_sorted_tuples(documents(retained_rows))
