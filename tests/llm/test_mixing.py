"""Test source mixing targets against hand-computed values, and hash thresholds against sort-based sampling."""

from collections import Counter, defaultdict

import pytest

from holdfast.llm.mixing import SourceMixer
from holdfast.llm.queries import source_mix
from tests.llm.support import documents, split_words
from tests.support import table, collect_sorted_tuples

WEIGHTS_SCHEMA = "source string, weight double"


def test_hash_thresholds_match_sort_based_sampling_and_smaller_mixes_are_subsets():
    rows = [(n, "w " * (1 + n % 9), "hot" if n % 3 else "cold") for n in range(30_000)]
    mixer = SourceMixer.of(documents(rows))
    plan = mixer.plan(
        table(WEIGHTS_SCHEMA, [("hot", 1.0), ("cold", 1.0)]),
        [0.2, 0.5, 0.9],
        max_epochs=3,
    )
    sampling_keys = dict(collect_sorted_tuples(mixer.sized, "doc_id", "draw"))
    groups = defaultdict(list)
    for row in sorted(
        mixer.allocation(plan).collect(), key=lambda row: sampling_keys[row.doc_id]
    ):
        groups[row.source, row.budget].append(row)

    total_words = sum(len(split_words(text)) for _, text, _ in rows)
    for (_, budget), group_rows in groups.items():
        assert group_rows[0].target == pytest.approx(budget * total_words / 2)
        epochs, remaining_words = divmod(
            int(group_rows[0].target + 0.5), group_rows[0].source_size
        )
        for row in group_rows:
            assert row.copies == epochs + (2 * remaining_words > row.size)
            remaining_words -= row.size
    for source in ("hot", "cold"):
        by_budget = zip(
            *(groups[source, budget] for budget in (0.2, 0.5, 0.9)), strict=True
        )
        assert all(
            small.copies <= medium.copies <= large.copies
            for small, medium, large in by_budget
        )

    repartitioned_mixer = SourceMixer.of(documents(rows[::-1]).repartition(5))
    expected_copies = Counter(
        {
            row.doc_id: row.copies
            for source in ("hot", "cold")
            for row in groups[source, 0.9]
        }
    )
    assert (
        Counter(
            row.doc_id
            for row in repartitioned_mixer.mix(plan, 0.9).select("doc_id").collect()
        )
        == +expected_copies
    )


def test_redistributes_excess_from_capped_sources_and_counts_edge_case_rows(
    spark, tmp_path
):
    sizes = {"B": 10, "a": 90, "é": 400, None: 300}
    rows = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10 - 1)
    ]
    rows += [(None, "w " * 5, source) for source in sizes] * 2 + [
        (1, None, "z"),
        (2, " ", "z"),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = source_mix(spark, str(tmp_path)).collect()

    # Sources B, a, z, é and null have weights 5, 2, 1, 5 and 2 and share a 1,200-word budget. The first
    # three are capped at 20, 180 and 0, which leaves 1,000 words for the last two.
    targets = {10: 20, 90: 180, 0: 0, 400: 5_000 / 7, 300: 2_000 / 7}
    assert {row.source_size: row.target for row in actual} == pytest.approx(targets)
    assert len(actual) == len(rows) and all(
        row.taken in (0, row.size, 2 * row.size) for row in actual
    )
    for size, target in targets.items():
        assert sum(
            row.taken for row in actual if row.source_size == size
        ) == pytest.approx(target, abs=5.5)


def test_unweighted_source_is_excluded_even_if_budget_is_not_met():
    rows = [(1, "w " * 60_000, "kept"), (2, "w", "unlisted"), (3, "w", "zero")]
    mixer = SourceMixer.of(documents(rows))
    plan = mixer.plan(
        table(WEIGHTS_SCHEMA, [("kept", 1.0), ("zero", 0.0), ("absent", 9.0)]),
        [5],
        max_epochs=2,
    )
    assert collect_sorted_tuples(mixer.mix(plan, 5)) == collect_sorted_tuples(
        documents(rows[:1] * 2)
    )


def test_rows_with_duplicate_id_and_text_are_sampled_as_one_document():
    rows = [(n, "w " * 10, "a") for n in range(300)] + [(0, "w " * 10, "a")] * 99
    mixer = SourceMixer.of(documents(rows))
    allocation = mixer.allocation(
        mixer.plan(table(WEIGHTS_SCHEMA, [("a", 1.0)]), [1.5], max_epochs=2)
    ).collect()
    assert len({row.copies for row in allocation if row.doc_id == 0}) == 1
    assert sum(row.copies * row.size for row in allocation) == pytest.approx(
        1.5 * 3_990, abs=1_000 / 2
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert source_mix(spark, str(tmp_path)).collect() == []
