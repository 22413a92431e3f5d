"""Test the unigram and context tree weighting (CTW) models against reference implementations."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.context_tree import byte_grams, compute_code_lengths
from holdfast.llm.language_model import score_texts
from holdfast.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    lowered,
    generate_prose,
    read_sample_rows,
    split_words,
    with_edge_case_rows,
)
from tests.support import table, collect_sorted_tuples


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each encoded bit."""
    data = b"\xff" * depth + lowered(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def weighted_tree_log_prob(events, depth):
    """Return the CTW log probability of a sequence of (context, bit) events."""
    node_log_prob = 0.0
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        node_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return node_log_prob
    return np.logaddexp(
        node_log_prob,
        sum(weighted_tree_log_prob(child, depth - 1) for child in children.values()),
    ) - math.log(2)


def reference_tree_score(text, training_texts, depth):
    """Return the text's log10 probability, scoring each bit as the ratio of tree probabilities with and without it."""
    events_by_prefix = defaultdict(list)
    for prefix, *event in (
        bit_context
        for training_text in training_texts
        for bit_context in get_bit_contexts(training_text, depth)
    ):
        events_by_prefix[prefix].append(event)
    training_log_probs = {
        prefix: weighted_tree_log_prob(events, depth)
        for prefix, events in events_by_prefix.items()
    }
    log_ratios = (
        weighted_tree_log_prob([*events_by_prefix[p], event], depth)
        - training_log_probs.get(p, 0)
        for p, *event in get_bit_contexts(text, depth)
    )
    return sum(log_ratios) / math.log(10)


def reference_unigram_scores(rows, is_training):
    tokenized_docs = [[*split_words(lowered(text)), None] for _, text in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(score)


@pytest.mark.parametrize(("depth", "max_common"), [(2, 10**6), (4, 12)])
def test_scores_match_reference_for_any_broadcast_limit(depth, max_common):
    rows = with_edge_case_rows(
        [
            "The cat, the hat. THE end",
            "unseen 😀\0",
            "the cat sat",
            "É the é",
            "abab abab abab",
        ]
    )
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    ]
    actual = collect_sorted_tuples(
        score_texts(documents(rows), F.col("doc_id") % 2 == 0, depth, max_common).drop(
            "bits_per_byte"
        )
    )
    expected = zip(
        reference_unigram_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
        ),
        rows,
        strict=True,
    )
    for baseline, (_, text) in expected:
        actual.remove(
            (
                *baseline,
                pytest.approx(reference_tree_score(text, training_texts, depth)),
            )
        )
    assert not actual


def test_next_byte_probabilities_sum_to_one_across_shards():
    counts = Counter(byte_grams([generate_prose(1, 400).encode()], 3)[0].tolist())
    contexts = [
        int.from_bytes(context, "little") for context in (b"the", b"?he", b"???")
    ]
    query_ngrams = [
        [byte << 24 | context for byte in range(256)] for context in contexts
    ]
    counts.update({ngram: 0 for ngrams in query_ngrams for ngram in ngrams})
    code_lengths = dict(
        collect_sorted_tuples(
            compute_code_lengths(table("key long, count long", counts.items()), 3, 200),
            "key",
            "bits",
        )
    )
    assert [
        sum(2 ** -code_lengths[ngram] for ngram in ngrams) for ngrams in query_ngrams
    ] == pytest.approx([1, 1, 1])


def test_untrained_model_scores_long_text_at_eight_bits_per_byte():
    text = generate_prose(1, 60_000)
    (row,) = score_texts(documents([(1, text)]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        60_001,
        0,
        0,
        0,
    )
    assert row.score == pytest.approx((len(text.encode()) + 1) * math.log10(1 / 256))
    assert score_texts(documents([]), F.lit(True)).collect() == []


def test_sample_corpus_matches_unigram_baseline_and_held_out_texts_compress(
    spark, corpus_folder
):
    actual = language_model_scores(spark, corpus_folder).orderBy("doc_id").collect()
    rows = sorted(read_sample_rows(corpus_folder, "documents", "doc_id", "text"))
    expected = list(
        reference_unigram_scores(
            rows, lambda doc_id: crc32(str(doc_id).encode()) % 7 != 2
        )
    )
    assert [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in actual
    ] == expected
    assert 1 < np.median([row.bits_per_byte for row in actual if row.held_out]) < 3
