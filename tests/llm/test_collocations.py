"""Test phrase mining against brute-force n-gram counts in Python and SQL."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from holdfast import llm
from holdfast.llm import frequent_phrases as mining
from holdfast.llm.bloom import build_filter, find_first_matching_filter
from holdfast.llm.collocations import score_collocations, top_collocations
from holdfast.llm.frequent_phrases import SamplingConfig, find_frequent_phrases
from holdfast.llm.phrase_totals import (
    PACKED_SCHEMA,
    bucket_count,
    aggregate_frequent_phrases,
    pack_phrase_counts,
)
from holdfast.llm.queries import phrase_collocations
from holdfast.plans.statements import build_sql_query
from tests.llm.support import documents, lowered, generate_prose, with_edge_case_rows
from tests.support import assert_same_rows, table, collect_sorted_tuples


def make_documents_with_lang(rows):
    return documents(rows).withColumnRenamed("source", "lang")


def count_ngrams(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", segment)
            spans = [
                (start, start + n)
                for start in range(len(words))
                for n in range(max_words + 1)
                if start + n <= len(words)
            ]
            counts.update(
                ("und" if lang is None else lang, " ".join(words[i:j]))
                for i, j in spans
            )
    return counts


def run_reference_sql(folder):
    conn = duckdb.connect()
    path = Path(folder, "documents.parquet")
    conn.read_parquet(str(path / "*.parquet" if path.is_dir() else path)).create_view(
        "documents"
    )
    return conn.sql(
        build_sql_query("phrase_collocations", Path(llm.__file__).parent)
    ).to_arrow_table()


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    symbols = [*"aAbcdeÉé", "x-y", "\x1c", *" " * 14, *"\t.!\n\x0b"]
    texts = ["".join(rng.choices(symbols, k=400)) for _ in range(90)] + [
        "la " * 12,
        generate_prose(1, 40_000),
    ]
    return [
        (*row, ["en", None, "und", ""][i % 4])
        for i, row in enumerate(with_edge_case_rows(texts))
    ]


@pytest.mark.parametrize(
    ("sampling", "passes"),
    [
        (SamplingConfig(1), {1}),
        (SamplingConfig(0.3, 2), {2, 3, 4}),
        (SamplingConfig(0), {4}),
        (SamplingConfig(0.5, filter_bytes=8), {1}),
    ],
)
def test_counts_are_exact_for_any_sampling_config(odd_rows, sampling, passes):
    actual = find_frequent_phrases(
        make_documents_with_lang(odd_rows), 4, 4, sampling
    ).collect()
    expected = [
        (*key, count) for key, count in count_ngrams(odd_rows, 4).items() if count >= 4
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert max(row["pass"] for row in actual) in passes


def test_pass_counts_candidates_and_negative_border_without_recounting():
    def build_candidate_filter(*phrases):
        phrases_df = table(
            "lang string, phrase binary", [("en", phrase) for phrase in phrases]
        )
        return build_filter(mining._get_unproposed_hashes(phrases_df, [], 3), 2**10)

    def get_counted_phrases(*filters):
        candidates = mining._iter_pass_candidates(batch, list(filters), 3)
        return {
            phrase.removeprefix(b"en ")
            for phrases, _, _ in candidates
            for phrase in phrases.to_pylist()
        }

    texts_df = table("tag binary, text binary", [(b"en", b"a b a c a")]).selectExpr(
        "*", "xxhash64('en') AS lang_hash"
    )
    (
        batch,
    ), first_filter = texts_df.toArrow().combine_chunks().to_batches(), build_candidate_filter(
        b"a", b"b", b"a b"
    )
    assert get_counted_phrases(first_filter) == {b"", b"a", b"b", b"c", b"a b", b"b a"}
    assert get_counted_phrases(first_filter, build_candidate_filter(b"c", b"b a")) == {
        b"a c",
        b"c a",
        b"a b a",
    }


def test_bucket_exceeding_max_pending_is_aggregated_exactly():
    rng = random.Random(0)
    rows = []
    expected = Counter()
    for i in range(200):
        phrases = [
            b"%d" % n
            for n in rng.sample([range(4), range(4, 300)][i % 2], rng.randint(1, 4))
        ]
        rows.append((i % 2, b"\n".join(phrases), [2] * len(phrases)))
        expected.update(dict.fromkeys(phrases, 2))
    actual_df = aggregate_frequent_phrases(
        table(PACKED_SCHEMA, rows), min_count=4, max_pending=10
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        entry for entry in expected.items() if entry[1] >= 4
    )


def test_bucket_count_scales_with_shuffle_partitions_without_changing_results(
    spark, odd_rows, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 20_000)
    n_buckets = bucket_count(session)
    hashes = np.random.default_rng(0).integers(0, 2**64, 10**6, np.uint64)
    buckets = pack_phrase_counts(
        pa.array([b"x"] * len(hashes)), hashes, np.ones(len(hashes)), n_buckets
    )["bucket"].to_numpy()
    assert (
        7 * 20_000 < len(np.unique(buckets)) == len(buckets)
        and buckets.max() < n_buckets
    )

    monkeypatch.setattr(mining, "bucket_count", lambda spark: n_buckets)
    expected = [
        (*key, count) for key, count in count_ngrams(odd_rows, 3).items() if count >= 4
    ]
    assert collect_sorted_tuples(
        find_frequent_phrases(
            make_documents_with_lang(odd_rows), 4, 3, SamplingConfig(1)
        ).drop("pass")
    ) == sorted(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 4_000)
    )
    bloom_filter = build_filter(table("hash long", zip(members.tolist())), 2**13)
    assert (
        bloom_filter.nbytes <= 2**13
        and not find_first_matching_filter([bloom_filter], members).any()
    )
    assert find_first_matching_filter([bloom_filter], non_members).mean() > 0.98


def test_scores_are_exact_beyond_64_bits_and_fragments_are_dropped_at_half_coverage():
    large_count = 3 * 10**13 + 1
    counts = {
        "a": 3 * large_count,
        "b": large_count + 1,
        "a b": large_count,
        "x": 40,
        "y": 99,
        "z": 42,
        "x y": 20,
        "y z": 21,
        "x y z": 10,
    }
    phrases_df = table(
        "lang string, phrase string, count long",
        [("en", *entry) for entry in counts.items()],
    )
    assert collect_sorted_tuples(score_collocations(phrases_df).drop("lang")) == [
        (
            "a b",
            large_count,
            3 * large_count,
            large_count + 1,
            10**6 * large_count * large_count // (3 * large_count * (large_count + 1)),
        ),
        ("x y z", 10, 40, 21, 10**8 // 840),
        ("y z", 21, 99, 42, 10**6 * 21 * 21 // (99 * 42)),
    ]


def test_sample_corpus_matches_reference_sql(spark, data_root):
    expected = run_reference_sql(f"{data_root}/sf0.1")
    assert max(expected["rank"].to_pylist()) == 2_000
    assert_same_rows(
        phrase_collocations(spark, f"{data_root}/sf0.1").toArrow(), expected
    )


def test_edge_case_rows_match_reference_sql(spark, odd_rows, tmp_path):
    make_documents_with_lang(odd_rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        phrase_collocations(spark, str(tmp_path)).toArrow(), run_reference_sql(tmp_path)
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "", "en")]])
def test_input_without_words_returns_no_rows(rows):
    assert top_collocations(make_documents_with_lang(rows)).collect() == []
