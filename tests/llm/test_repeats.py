"""Tests for suffix arrays and repeated substring removal against brute-force references."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import repeats
from holdfast.llm.queries import repeat_removal
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.suffix_array import (
    compute_permuted_lcp,
    find_repeated_runs,
    build_suffix_array,
)
from holdfast.operators.skew import JoinKeyDistribution
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


def reference_remove_repeats(rows, length):
    """Yield each row's document ID, byte count, number of removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                removed_mask[offset : offset + length] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(text), n_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(pattern, n_repeats):
    symbols = [*pattern * n_repeats, 0]
    suffix_array = build_suffix_array(np.array(symbols))
    predecessors, lcp = compute_permuted_lcp(np.array(symbols), suffix_array)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda offset: symbols[offset:]
    )
    assert predecessors[suffix_array[1:]].tolist() == suffix_array[:-1].tolist()
    assert lcp.tolist() == [
        len(commonprefix([symbols[i:], symbols[j:]]))
        for i, j in enumerate(predecessors)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("\0a", max_size=25), st.integers(1, 2)), min_size=1),
    st.integers(1, 8),
)
def test_repeated_runs_cover_exactly_the_duplicate_windows(segments, length):
    strings = [text.encode() for text, _ in segments]
    copy_counts = np.array([count for _, count in segments])
    windows = {
        (i, offset): s[offset : offset + length]
        for i, s in enumerate(strings)
        for offset in range(len(s) - length + 1)
    }
    window_counts = Counter(
        window for (i, _), window in windows.items() for _ in range(copy_counts[i])
    )
    runs = zip(*find_repeated_runs(strings, copy_counts, length), strict=True)
    actual = {
        (i, offset)
        for i, start, end in runs
        for offset in range(start, end - length + 1)
    }
    assert actual == {
        position for position, window in windows.items() if window_counts[window] > 1
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 9),
            st.integers(0, 60),
            st.integers(32, 90),
            st.integers(1, 2),
        ),
        min_size=1,
    )
)
def test_trimming_and_merging_segments_preserves_all_repeats(segments):
    strings = [
        replace_random_words(generate_prose(1, 30), seed, 2).encode()[
            offset : offset + size
        ]
        for seed, offset, size, _ in segments
    ]
    copy_counts = np.array([count for *_, count in segments])
    windows = {
        (i, offset): s[offset : offset + 32]
        for i, s in enumerate(strings)
        for offset in range(len(s) - 31)
    }
    window_counts = Counter(
        window for (i, _), window in windows.items() for _ in range(copy_counts[i])
    )
    runs = zip(*repeats._find_shard_repeats(strings, copy_counts, 32), strict=True)
    actual = {
        (i, offset) for i, start, end in runs for offset in range(start, end - 31)
    }
    assert actual == {
        position for position, window in windows.items() if window_counts[window] > 1
    }


@pytest.mark.usefixtures("plain_and_salted_joins")
def test_remove_repeats_matches_reference_on_edge_cases_and_skewed_anchors():
    line = generate_prose(1, 40)[:30]
    passage = generate_prose(2, 40)
    long_text = generate_prose(3, 8_000)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+-*/"
    texts = [
        *[
            f"{generate_prose(100 + seed, 9)}{line}{generate_prose(200 + seed, 9)}"
            for seed in range(80)
        ],
        *[replace_random_words(passage, seed, 2) for seed in range(40)],
        *[f"<{letters}>", f"({letters})", f"<{letters[:0:-1]}>", f"({letters[:0:-1]})"],
        *["a" * 41, "b" * 40, "xyz" * 7_000, f"{'ñ' * 19}mé", f"{'ñ' * 19}mè"],
        *[
            long_text,
            long_text[15_000:16_000],
            generate_prose(4, 20) * 2,
            generate_prose(5, 20),
        ],
    ]
    rows = with_edge_case_rows(texts)
    actual = remove_repeats(documents(rows), length=40, shard_bytes=2_000).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, len(r.spans), r.kept) for r in actual
    ) == Counter(reference_remove_repeats(rows, 40))


def test_joins_do_not_fan_out_on_many_near_duplicates(monkeypatch):
    original_join = JoinKeyDistribution.join
    row_count_deltas = []

    def join_spy(distribution, df, lookup_df, on, **options):
        joined_df = original_join(distribution, df, lookup_df, on, **options)
        if on == "piece":
            row_count_deltas.append(joined_df.count() - df.count())
        return joined_df

    monkeypatch.setattr(JoinKeyDistribution, "join", join_spy)
    rows = list(
        enumerate(
            replace_random_words(generate_prose(1, 40), seed, 2) for seed in range(300)
        )
    )
    actual = remove_repeats(documents(rows), length=40, shard_bytes=1_000).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, len(r.spans), r.kept) for r in actual
    ) == Counter(reference_remove_repeats(rows, 40))
    assert len(row_count_deltas) > 1 and max(row_count_deltas) <= 0


def test_sample_corpus_and_edge_cases_match_reference_for_both_window_lengths(
    spark, data_root, tmp_path
):
    shared_passage = generate_prose(1, 51)
    sample = read_sample_rows(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    rows = (
        with_edge_case_rows(
            [
                f"{generate_prose(seed, 80)} {shared_passage} {generate_prose(-seed, 80)}"
                for seed in (7, 8, 9)
            ]
        )
        + sample
    )
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_400),
            n_spans,
            sha256(remaining_400).hexdigest(),
            size - len(remaining_200),
            len(remaining_200) < size,
        )
        for (doc_id, size, n_spans, remaining_400), (*_, remaining_200) in zip(
            reference_remove_repeats(rows, 400), reference_remove_repeats(rows, 200)
        )
    ]
    assert Counter(
        collect_sorted_tuples(repeat_removal(spark, str(tmp_path)))
    ) == Counter(expected)
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected)
    assert (expected[0][2], expected[0][-1]) == (0, True)


def test_empty_input_returns_no_rows():
    assert remove_repeats(documents([]), passage_length=200).collect() == []
