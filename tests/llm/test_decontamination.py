"""Test index search and the contamination rule against a brute-force scan."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from holdfast.llm import corpus
from holdfast.llm.decontamination import (
    ContaminationRule,
    build_contamination_report,
    drop_contaminated,
)
from holdfast.llm.positional_index import build_index, save_index, search_phrases
from holdfast.llm.queries import benchmark_contamination
from tests.llm.support import (
    documents,
    plain_words,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import table, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items, window_words=13):
    """Yield (doc_id, word count, matched word count, matched item IDs, contaminated flag) for each row."""
    items_by_window = defaultdict(set)
    for item_id, words in ((item_id, plain_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_words, 0) + bool(words)):
            items_by_window[tuple(words[start : start + window_words])] |= {
                str(item_id)
            } - {"None"}
    lengths = set(map(len, items_by_window))
    for doc_id, words in ((doc_id, plain_words(text)) for doc_id, text in rows):
        matched_positions, matched_items = set(), set()
        for start, end in (
            (pos, pos + n) for n in lengths for pos in range(len(words) - n + 1)
        ):
            if (window := tuple(words[start:end])) in items_by_window:
                matched_positions.update(range(start, end))
                matched_items |= items_by_window[window]
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_items)
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def contains_phrase(phrase, words, slop):
    windows = (
        iter(words[start : start + len(phrase) + slop]) for start in range(len(words))
    )
    return any(all(word in window for word in phrase) for window in windows)


def test_phrase_search_finds_exact_and_slop_matches_across_segments():
    rng = random.Random(0)
    texts = [
        rng.choices("abcdefg", [9, 5, 3, 2, 1, 1, 1], k=rng.randint(0, 25))
        for _ in range(80)
    ]
    phrases = [
        (str(n), rng.choices("abcdefh", [5, 4, 3, 2, 1, 1, 1], k=n % 6))
        for n in range(40)
    ]
    index_df = build_index(
        documents(enumerate(map(" ".join, texts))), segment_bytes=150
    )
    actual = search_phrases(
        index_df, table("query_id string, words array<string>", phrases), 2
    ).collect()
    for slop, matches in ((2, actual), (0, [row for row in actual if row.exact])):
        expected = {
            (i, query_id)
            for i, text in enumerate(texts)
            for query_id, p in phrases
            if p and contains_phrase(p, text, slop)
        }
        assert {(row.doc_key.doc_id, row.query_id) for row in matches} == expected
    for row in actual:
        passage = texts[row.doc_key.doc_id][row.start : row.end]
        phrase = dict(phrases)[row.query_id]
        assert (passage[0], passage[-1]) == (phrase[0], phrase[-1])


def test_edge_case_documents_and_items_match_reference():
    item = " ".join(f"q{i}" for i in range(20))
    words = item.split()
    items = [
        (10, item),
        (10, item),
        (9, "Short, item!"),
        (8, None),
        (7, "--"),
        (None, "no id"),
        (6, "la " * 30),
    ]
    texts = [
        f"{item.upper()} short-item",
        " ".join(words[:12]),
        " ".join(words[12:]),
        f"{generate_prose(1, 247)} {' '.join(words[:13])}",
        f"{generate_prose(1, 248)} {' '.join(words[:13])}",
        " ".join([*words[:10], "inserted", *words[10:]]),
        f"{generate_prose(2, 60_000)} {item}",
        "la " * 5_000,
        "it has no id",
    ]
    rows = with_edge_case_rows(texts)
    report = build_contamination_report(
        build_index(documents(rows)), table(ITEMS_SCHEMA, items)
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in report
    )
    assert actual == Counter(reference_contamination(rows, items))
    assert {row.doc_id for row in report if row.contaminated} == {0, 3, 7, 8}
    assert [(row.doc_id, row.near_items) for row in report if row.near_items] == [
        (5, ["10"])
    ]


def test_sample_corpus_matches_brute_force_scan(spark, corpus_folder):
    rows = read_sample_rows(corpus_folder, "documents", "doc_id", "text")
    expected = [
        (
            *counts,
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for *counts, items, contaminated in reference_contamination(
            rows, read_sample_rows(corpus_folder, "benchmark", "item_id", "text")
        )
    ]
    assert collect_sorted_tuples(
        benchmark_contamination(spark, corpus_folder).drop("n_near_items")
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


def test_index_scan_count_is_independent_of_benchmark_size(spark):
    texts = [generate_prose(seed, 40) for seed in range(300)]
    scanned_rows = spark.sparkContext.accumulator(0)
    index_df = build_index(documents(enumerate(texts)), segment_bytes=5_000)

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    for n_items in (3, 300):
        scanned_rows.value = 0
        items_df = table(
            "query_id long, words array<string>",
            enumerate(map(plain_words, texts[:n_items])),
        )
        matches_df = search_phrases(
            index_df.mapInArrow(count_scanned_rows, index_df.schema),
            items_df,
            window_words=13,
        )
        matched_positions = {
            (row.doc_key.doc_id, row.query_id, pos)
            for row in matches_df.collect()
            for pos in range(row.start, row.end)
        }
        assert matched_positions == {
            (i, str(i), pos) for i in range(n_items) for pos in range(40)
        }
        assert scanned_rows.value == 3 * index_df.count()


def test_bucketed_index_is_not_shuffled_when_joined_on_term(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ENTRIES", 0)
    rows = with_edge_case_rows([generate_prose(seed, 60) for seed in range(20)])
    items = [(1, generate_prose(3, 30)), (2, "an")]
    spark.sql(
        "CREATE NAMESPACE indexes LOCATION :folder", {"folder": f"{tmp_path}/namespace"}
    )
    index_df = save_index(
        build_index(documents(rows), 1_000),
        "indexes.corpus",
        f"{tmp_path}/index",
        buckets=8,
    )
    report = build_contamination_report(index_df, table(ITEMS_SCHEMA, items)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in report
    )
    assert actual == Counter(reference_contamination(rows, items))
    index_df.join(
        corpus.materialize_for_join(spark.range(1).select(F.lit(b"an").alias("term"))),
        "term",
    ).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_empty_benchmark_drops_nothing_and_empty_corpus_returns_no_rows():
    documents_df = documents(with_edge_case_rows(["some text"]))
    assert collect_sorted_tuples(
        drop_contaminated(
            documents_df, table(ITEMS_SCHEMA, []), ContaminationRule(min_share=0)
        )
    ) == collect_sorted_tuples(documents_df)
    assert (
        build_contamination_report(
            build_index(documents([])), table(ITEMS_SCHEMA, [(1, "an item")])
        ).collect()
        == []
    )
