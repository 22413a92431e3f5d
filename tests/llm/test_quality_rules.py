"""Tests for document quality statistics and gradient-boosted trees with monotonic constraints."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from holdfast.llm.boosting import GradientBoosting
from holdfast.llm.corpus import in_fold
from holdfast.llm.quality_rules import apply_rules, learn_rules
from holdfast.llm.queries import read_quality_labels, read_table, rule_verdicts
from tests.llm.support import (
    documents,
    generate_prose,
    read_sample_rows,
    split_words,
    with_edge_case_rows,
)
from tests.support import table, collect_sorted_tuples

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((2_000, 3))
    labels = (
        features[:, 0]
        + 0.3 * np.sin(12 * features[:, 0])
        - features[:, 1]
        + np.cos(7 * features[:, 2]) / 2
        > 0
    ).astype(int)
    model = GradientBoosting(trees=25).fit(features, labels, np.array([1, -1, 0]))

    def compute_score_deltas(feature_index):
        grid = np.repeat(features[:50], 40, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(model.probabilities(grid).reshape(50, 40))

    assert (
        compute_score_deltas(0).min() >= -1e-12
        and compute_score_deltas(1).max() <= 1e-12
    )
    assert compute_score_deltas(2).min() < 0 < compute_score_deltas(2).max()
    assert ((model.probabilities(features) >= 0.5) == labels).mean() > 0.85


def test_vectorised_scores_match_reference_tree_traversal():
    features = np.random.default_rng(0).integers(0, 9, (300, 4)).astype(float)
    model = GradientBoosting(trees=10).fit(
        features,
        (features[:, 0] * features[:, 1] > 3 * features[:, 2]).astype(int),
        np.zeros(4, int),
    )

    def get_leaf_value(node, row):
        while model.left[node] != node:
            node = model.left[node] + (row[model.feature[node]] > model.threshold[node])
        return model.value[node]

    margins = np.array(
        [
            model.prior + sum(get_leaf_value(root, row) for root in model.roots)
            for row in features
        ]
    )
    np.testing.assert_allclose(
        model.probabilities(features), 1 / (1 + np.exp(-margins))
    )


def test_edge_case_counts_match_reference_and_only_base_rules_apply_without_labels():
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [
        "a b\n \n \na b\na b\r\nA b\n\na b",
        "x x x x",
        "<né> 😀\xa0& 100% #1",
        *[" ".join(distinct_words[:count]) for count in (49, 50)],
        *[" ".join(distinct_words[:count] + distinct_words[:15]) for count in (44, 45)],
        generate_prose(1, 60_000),
    ]
    rows = with_edge_case_rows(texts)
    empty_df = documents([])
    rules = learn_rules(empty_df, table("doc_id long, label int", []))
    actual = collect_sorted_tuples(
        apply_rules(documents(rows), rules), *COUNT_COLUMNS, "kept"
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        reference_quality_counts(*row) for row in rows
    )
    assert all(is_kept != base_failed for *_, base_failed, is_kept in actual)
    assert apply_rules(empty_df, rules).collect() == []


def test_sample_corpus_counts_match_reference(spark, corpus_folder):
    actual = collect_sorted_tuples(
        rule_verdicts(spark, corpus_folder), *COUNT_COLUMNS, "kept", "score"
    )
    rows = read_sample_rows(corpus_folder, "documents", "doc_id", "text")
    assert [row[:-2] for row in actual] == sorted(
        reference_quality_counts(*row) for row in rows
    )
    assert all(
        is_kept == (not base_failed and score >= 0.5)
        for *_, base_failed, is_kept, score in actual
    )


def test_held_out_recall_meets_thresholds(spark, data_root):
    # Only the largest sample has enough low-quality documents of each type in every fold.
    sf_dir = f"{data_root}/sf0.1"
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_quality_labels(spark, sf_dir)
    scored_df = apply_rules(corpus, learn_rules(corpus, labels.filter(~in_fold(3, 0))))
    accuracy = F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int"))
    recall = dict(
        scored_df.join(labels.filter(in_fold(3, 0)), "doc_id")
        .groupBy("label")
        .agg(accuracy)
        .collect()
    )
    assert recall[0] >= 0.98 and recall[1] >= 0.99
