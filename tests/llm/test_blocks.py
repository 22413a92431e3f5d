"""Tests for the array helpers, span expressions and joins shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import corpus
from holdfast.llm.blocks import (
    ROW_BYTES,
    TextBlock,
    build_byte_mask,
    batch_key_groups,
    split_batches_by_bytes,
)
from holdfast.llm.corpus import WHITESPACE_WORD_PATTERN
from holdfast.llm.spans import SPANS_TYPE, total_span_length, replace_spans, merged
from tests.llm.support import documents
from tests.support import table, collect_sorted_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb\0é \n\t\xa0", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    block = TextBlock([text.encode() for text in texts])
    runs = block.runs(build_byte_mask(WHITESPACE_WORD_PATTERN))
    words = [word for text in texts for word in text.encode().split()]
    hashes = block.hashes(runs).tolist()
    assert runs.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_batching_preserves_rows_and_does_not_split_key_groups():
    keys = np.repeat(np.arange(6), [1, 7, 1, 1, 2, 1])
    batch = pa.record_batch({"key": keys, "text": [b"x" * 100] * len(keys)})
    assert [len(chunk) for chunk in split_batches_by_bytes([batch], 500)] == [5, 5, 3]
    grouped_batches = batch_key_groups(
        [batch[:4], batch[4:]], "key", 3 * (100 + ROW_BYTES)
    )
    assert [[row["key"] for row in rows] for rows in grouped_batches] == [
        [0],
        [1] * 7,
        [2, 3],
        [4, 4, 5],
    ]


def test_spans_merge_when_adjacent_and_can_split_multibyte_characters():
    cases = [[(6, 7), (0, 3), (1, 2), (3, 4), (0, 3)], [(2, 3)], [], None]
    spans_df = table(f"spans {SPANS_TYPE}", [(case,) for case in cases])
    merged_spans = merged(F.col("spans"))
    data = F.lit("aébcdef").cast("binary")
    assert [
        tuple(row)
        for row in spans_df.select(
            F.size(merged_spans),
            total_span_length(merged_spans),
            replace_spans(data, merged_spans, "_"),
        ).collect()
    ] == [
        (2, 5, b"_cd_f"),
        (1, 1, b"a\xc3_bcdef"),
        (0, 0, "aébcdef".encode()),
        (0, 0, "aébcdef".encode()),
    ]


@pytest.mark.parametrize(
    ("most", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_excludes_documents_with_broadcast_or_sort_merge_join(
    monkeypatch, capsys, most, join
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ENTRIES", most)
    excluded_rows = [(1, "a"), (1, "a"), (None, None)]
    retained_rows = [(1, "b"), (None, "a"), (2, None)]
    actual_df = corpus.exclude_documents(
        documents(excluded_rows + retained_rows),
        corpus.select_keyed_bytes(documents(excluded_rows)),
    )
    actual_df.explain()
    assert join in capsys.readouterr().out and collect_sorted_tuples(
        actual_df
    ) == collect_sorted_tuples(documents(retained_rows))
