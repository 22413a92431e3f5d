"""Tests for the byte-level quality classifier: gradients, chunk coverage and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest

from holdfast.llm.convnet import ByteNetwork, NetworkShape, AdamTrainer, Weights
from holdfast.llm.quality_classifier import (
    filter_by_quality,
    quality_score,
    train_classifier,
)
from holdfast.llm.queries import quality_scores
from tests.llm.support import (
    documents,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import table

SMALL_NETWORK = NetworkShape(
    chunk_bytes=12, overlap=4, embedding=3, filter_bytes=3, filters=4, hidden=5
)
LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(0)
    shapes = [
        array.shape for array in ByteNetwork.untrained(SMALL_NETWORK, rng).weights
    ]
    return ByteNetwork(
        SMALL_NETWORK, Weights(*(rng.normal(0, 0.5, shape) for shape in shapes))
    )


@pytest.mark.parametrize("length", [3, 11, 12, 13, 20, 21, 200])
def test_chunks_cover_every_filter_window(length):
    chunks, counts = SMALL_NETWORK.chunks([b"", bytes(range(length))])
    covered_windows = {
        tuple(chunk[offset : offset + 3])
        for chunk in chunks[1:].tolist()
        for offset in range(10)
    }
    assert counts.tolist() == [1, len(chunks) - 1]
    assert {
        (offset, offset + 1, offset + 2) for offset in range(length - 2)
    } <= covered_windows


def reference_probability(weights, text):
    """Compute the ``SMALL_NETWORK`` forward pass one chunk, window and filter at a time."""
    symbols = [*text, *[256] * (12 - len(text))]
    activations = []
    for start in [*range(0, len(symbols) - 12, 8), len(symbols) - 12]:
        windows = [
            weights.embedding[symbols[offset : offset + 3]].ravel()
            for offset in range(start, start + 10)
        ]
        pooled = [
            max(kernel @ window for window in windows) for kernel in weights.filters
        ] + weights.filter_bias
        activations.append(np.maximum(pooled @ weights.hidden + weights.hidden_bias, 0))
    logit = (
        np.concatenate([np.mean(activations, axis=0), np.max(activations, axis=0)])
        @ weights.output
        + weights.output_bias[0]
    )
    return 1 / (1 + np.exp(-logit))


def test_scores_match_reference_forward_pass(network):
    rows = with_edge_case_rows([generate_prose(seed, seed**2) for seed in range(1, 20)])
    scored = (
        documents(rows).select("text", quality_score(network).alias("score")).collect()
    )
    expected = [
        reference_probability(network.weights, (row.text or "").encode())
        for row in scored
    ]
    assert [row.score for row in scored] == pytest.approx(expected)


def test_every_training_step_uses_all_chunks(monkeypatch):
    texts = [f"{generate_prose(1, 500)}%%%%".encode(), b"short"]
    calls = []
    original_gradients = ByteNetwork.gradients

    def gradients_spy(network, chunks, counts, labels):
        calls.append((len(chunks), (chunks == ord("%")).any()))
        return original_gradients(network, chunks, counts, labels)

    monkeypatch.setattr(ByteNetwork, "gradients", gradients_spy)
    AdamTrainer(steps=5).fit(SMALL_NETWORK, texts, np.array([0, 1]))
    assert calls == [(len(SMALL_NETWORK.chunks(texts)[0]), True)] * 5


def test_gradients_match_finite_differences(network):
    texts = [generate_prose(seed, 2 + 3 * seed).encode() for seed in range(4)]
    labels = np.array([1, 0, 0, 1])

    def compute_loss(weights):
        probabilities = ByteNetwork(SMALL_NETWORK, weights).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        network.gradients(*SMALL_NETWORK.chunks(texts), labels)._asdict().items()
    ):
        step = np.random.default_rng(1).normal(0, 1e-7, gradient.shape)
        perturbed = network.weights._replace(
            **{name: getattr(network.weights, name) + step}
        )
        assert compute_loss(perturbed) - compute_loss(network.weights) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_edge_case_rows_are_scored_independently_on_full_text(network):
    long_text = generate_prose(1, 60_000)
    rows = with_edge_case_rows([long_text, long_text + "%" * 40, "é"])
    scored = (
        documents(rows).select("text", quality_score(network).alias("score")).collect()
    )
    unbatched_scores = [
        network.probabilities([(row.text or "").encode()])[0] for row in scored
    ]
    assert [row.score for row in scored] == pytest.approx(unbatched_scores)
    assert len(scored) == len(rows) and scored[0].score != scored[1].score


def test_training_sample_is_bounded_and_ignores_partitioning_and_invalid_labels(
    monkeypatch,
):
    samples = []
    monkeypatch.setattr(
        AdamTrainer, "fit", lambda self, shape, texts, labels: samples.append(texts)
    )
    corpus = documents(
        with_edge_case_rows([generate_prose(seed, 30) for seed in range(60)])
    )
    labels = table(
        LABELS_SCHEMA,
        [(None, 1), (1, None), (999, 1), *[(n, n % 2) for n in range(2, 60)] * 2],
    )
    train_classifier(corpus, labels, max_examples=40)
    train_classifier(corpus.repartition(3), labels, max_examples=40, max_bytes=3_000)
    assert (
        len(set(samples[0])) == len(samples[0]) == 40
        and generate_prose(1, 30).encode() not in samples[0]
    )
    assert (
        samples[1] == samples[0][: len(samples[1])]
        and 2_500 < sum(map(len, samples[1])) <= 3_000
    )


def test_untrained_classifier_keeps_all_rows_and_handles_empty_input():
    corpus = documents(with_edge_case_rows(["%%% ###"]))
    untrained = train_classifier(documents([]), table(LABELS_SCHEMA, []))
    assert filter_by_quality(corpus, untrained).collect() == corpus.collect()
    assert filter_by_quality(documents([]), untrained).collect() == []


def test_held_out_recall_meets_thresholds(spark, corpus_folder):
    quality_by_id = dict(read_sample_rows(corpus_folder, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, corpus_folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
