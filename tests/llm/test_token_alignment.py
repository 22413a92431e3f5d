"""Tests for token alignment against a reference that encodes whole texts and aligns them byte by byte."""

import json
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdfast.llm import token_alignment
from holdfast.llm.corpus import stored
from holdfast.llm.galloping import align
from holdfast.llm.queries import tokenizer_agreement
from holdfast.llm.token_alignment import (
    ARRAY_COLUMNS,
    TokenizerPair,
    align_tokens,
    count_links,
    with_link_agreement,
)
from holdfast.llm.token_values import sum_by_group, gather_overlapping_values
from holdfast.llm.vocabularies import (
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)
from tests.llm.support import (
    documents,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import table, collect_sorted_tuples

FRAGMENTS = [
    *"    \n\t\r\0\x1c\x85\xa0 　a1.é▁😀漢я",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def encoders(pair):
    return load_byte_level_tokenizer(pair.a), load_sentencepiece_tokenizer(pair.b)


@pytest.fixture(scope="module")
def tokens_of(pair):
    """Return a function that encodes a whole text into (token ID, byte length) pairs with each library directly."""
    tokenizer_a = Tokenizer.from_buffer(pair.a)
    tokenizer_b = SentencePieceProcessor(model_proto=pair.b)
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text):
        pieces = [
            (token_id, piece_to_bytes(tokenizer_b.id_to_piece(token_id)))
            for token_id in tokenizer_b.encode(text or "")
        ]
        if not text or b"".join(piece for _, piece in pieces) != f" {text}".encode():
            return [], []
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        return [*zip(encoding.ids, map(len, encoding.tokens))], [
            (token_id, len(piece)) for token_id, piece in pieces
        ]

    return tokenize


def align_by_byte_offsets(a_lengths, b_lengths):
    """Return the cumulative token counts at each shared boundary and the index pairs of overlapping tokens."""
    sides = (a_lengths, b_lengths)
    a_ends, b_ends = (
        {end: count for count, end in enumerate(accumulate(side), 1)} for side in sides
    )
    byte_to_token = [
        [token_index for token_index, length in enumerate(side) for _ in range(length)]
        for side in sides
    ]
    return [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends], sorted(
        set(zip(*byte_to_token, strict=True))
    )


def reference_alignment(tokens):
    (a_ids, b_ids), lengths = (
        [[token[field] for token in side] for side in tokens] for field in (0, 1)
    )
    boundaries, links = align_by_byte_offsets(*lengths)
    groups = [
        (a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *boundaries])
    ]
    return {
        "a_ids": a_ids,
        "b_ids": b_ids,
        "a_sizes": [len(a_group) for a_group, _ in groups],
        "b_sizes": [len(b_group) for _, b_group in groups],
        "b_first": [j for _, j in sorted(dict(reversed(links)).items())],
        "b_last": list(dict(links).values()),
        "groups": ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        ),
        "pairs": [(a_ids[i], b_ids[j]) for i, j in links],
    }


def expected_report(rows, tokens_of):
    alignments = [reference_alignment(tokens_of(text)) for _, text in rows]
    pair_counts = Counter(
        pair for alignment in alignments for pair in alignment["pairs"]
    )
    max_count_by_b_id = Counter()
    for (_, b_id), count in pair_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    for (doc_id, _), alignment in zip(rows, alignments, strict=True):
        sizes = [
            len(alignment[name]) for name in ("a_ids", "b_ids", "a_sizes", "pairs")
        ]
        n_best = sum(
            pair_counts[pair] == max_count_by_b_id[pair[1]]
            for pair in alignment["pairs"]
        )
        digest = (
            alignment["groups"] and sha256(alignment["groups"].encode()).hexdigest()
        )
        yield doc_id, *sizes, n_best, sum(
            pair_counts[pair] for pair in alignment["pairs"]
        ), digest


cut_points = st.sets(st.integers(1, 299), max_size=5) | st.sets(
    st.integers(1, 299), min_size=70, max_size=150
)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.tuples(cut_points, cut_points), max_size=4))
def test_galloping_search_finds_shared_boundaries_and_all_overlaps(segmentations):
    sides = [
        [
            np.diff([0, *sorted(offsets[side]), 300]).tolist() if offsets else []
            for offsets in segmentations
        ]
        for side in (0, 1)
    ]
    lengths = [
        [length for token_lengths in side for length in token_lengths] for side in sides
    ]
    ends = [np.cumsum(side, dtype=int) for side in lengths]
    counts = [
        np.array([len(token_lengths) for token_lengths in side], int) for side in sides
    ]
    actual, (boundaries, links) = align(
        ends[0], counts[0], ends[1], counts[1]
    ), align_by_byte_offsets(*lengths)
    assert [*zip(actual.last_a + 1, actual.last_b + 1)] == boundaries and [
        *zip(actual.link_a, actual.link_b)
    ] == links


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    ),
    st.booleans(),
)
def test_per_word_encoding_matches_whole_text_encoding(
    encoders, tokens_of, texts, by_word
):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [text.encode() for text in texts]}
    )
    encoder_a = replace(encoders[0], splits_at_words=by_word)
    encoder_b = encoders[1]
    columns = [*ARRAY_COLUMNS, "groups"]
    actual = pa.Table.from_batches(
        token_alignment._align_block(batch, encoder_a, encoder_b, columns)
    ).drop_columns("doc_id")
    expected = [reference_alignment(tokens_of(text)) for text in texts]
    assert actual.to_pylist() == [
        {name: alignment[name] for name in columns} for alignment in expected
    ]


def test_per_word_encoding_requires_tokenizer_to_split_at_word_boundaries(
    pair, encoders
):
    tokenizer_config = json.loads(pair.a)
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    assert all(encoder.splits_at_words for encoder in encoders)
    assert not load_byte_level_tokenizer(
        json.dumps(tokenizer_config).encode()
    ).splits_at_words


def test_sample_corpus_and_edge_cases_match_reference_report(
    spark, tokens_of, data_root, tmp_path
):
    texts = [
        "a ▁ that does not read back",
        "<|endoftext|></s>",
        "漢字かな" * 5_000,
        " " * 3_000,
        generate_prose(1, 70_000),
        "x",
    ]
    rows = with_edge_case_rows(texts) + read_sample_rows(
        f"{data_root}/sf0.001", "documents", "doc_id", "text"
    )
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = list(expected_report(rows, tokens_of))
    assert Counter(
        collect_sorted_tuples(tokenizer_agreement(spark, str(tmp_path)))
    ) == Counter(expected)
    assert expected[0] == (0, 0, 0, 0, 0, 0, 0, "")


def test_small_block_size_and_broadcast_limit_do_not_change_results(pair, tokens_of):
    rows = with_edge_case_rows([generate_prose(seed, 100) for seed in range(40)])
    aligned_df = stored(
        align_tokens(
            documents(rows), pair, [*ARRAY_COLUMNS, "links"], block_bytes=1_000
        )
    )
    agreement_df = with_link_agreement(
        aligned_df, count_links(aligned_df), max_common=20
    )
    report_df = agreement_df.selectExpr(
        "doc_id",
        "size(b_last)",
        "size(b_ids)",
        "size(a_sizes)",
        "n_links",
        "n_best",
        "count_sum",
    )
    assert Counter(collect_sorted_tuples(report_df)) == Counter(
        row[:-1] for row in expected_report(rows, tokens_of)
    )


def test_token_values_are_summed_by_group_and_gathered_by_overlap(pair, tokens_of):
    texts = [None, "", "x", "😀漢я unbelievably\n\n12345", generate_prose(1, 20_000)]
    lengths = [
        [[length for _, length in side] for side in tokens_of(text)] for text in texts
    ]
    lengths_df = table(
        "doc_id long, a array<int>, b array<int>",
        [(doc_id, *sides) for doc_id, sides in enumerate(lengths)],
    )
    aligned_df = align_tokens(documents(enumerate(texts)), pair).join(
        lengths_df, "doc_id"
    )
    sums = [sum_by_group(F.col(side), F.col(f"{side}_sizes")) for side in "ab"]
    actual = collect_sorted_tuples(
        aligned_df, "doc_id", *sums, gather_overlapping_values(F.col("b"))
    )
    for (_, a_sums, b_sums, overlapping_values), (a_lengths, b_lengths) in zip(
        actual, lengths, strict=True
    ):
        (boundaries, links), expected = align_by_byte_offsets(a_lengths, b_lengths), [
            [] for _ in a_lengths
        ]
        for i, j in links:
            expected[i].append(b_lengths[j])
        assert (
            a_sums
            == b_sums
            == [
                sum(a_lengths[i:k])
                for (i, _), (k, _) in pairwise([(0, 0), *boundaries])
            ]
        )
        assert overlapping_values == expected


def test_value_count_mismatch_returns_null_without_affecting_other_rows():
    rows = [
        ([1.0], [2]),
        ([1.0, None, 4.0], [2, 1]),
        (None, []),
        ([], None),
        ([], []),
        ([5.0], [1]),
    ]
    df = table("values array<double>, sizes array<int>", rows).coalesce(1)
    sums = [
        row[0]
        for row in df.select(sum_by_group(F.col("values"), F.col("sizes"))).collect()
    ]
    assert sums == [None, [1.0, 4.0], None, None, [], [5.0]]
    spans_df = df.selectExpr(
        "values", "3 AS n_b", "array(0, 1) AS b_first", "array(1, 2) AS b_last"
    )
    overlapping_values = [
        row[0]
        for row in spans_df.select(gather_overlapping_values(F.col("values"))).collect()
    ]
    assert overlapping_values == [
        None,
        [[1.0, None], [None, 4.0]],
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert tokenizer_agreement(spark, str(tmp_path)).collect() == []
