"""Synthetic data and shared helpers for the corpus operator tests."""

import random
import re

import pyarrow.parquet as pq

from holdfast.llm.corpus import ALPHANUMERIC_WORD_PATTERN, WHITESPACE_WORD_PATTERN
from tests.support import table

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc_key",
    "row",
    "label",
    "score",
    "spans",
    "count",
    "key",
    "size",
    "draw",
    "value",
    "kind",
)

DOCUMENTS_SCHEMA = ", ".join(
    [
        "doc_id long, text string, source string",
        *(f"{name} string" for name in COLLIDING_COLUMNS),
    ]
)


def documents(rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, plus columns with colliding names."""
    return table(
        DOCUMENTS_SCHEMA, [(*(*row, "web")[:3], *COLLIDING_COLUMNS) for row in rows]
    )


def with_edge_case_rows(texts):
    """Assign sequential IDs to the texts and append nulls, blanks, a duplicate row and a duplicate ID."""
    rows = list(enumerate(texts))
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n\t "),
        (None, generate_prose(-4, 30)),
        (None, None),
        (0, generate_prose(-5, 30)),
    ]
    return [*rows, *edge_cases, rows[-1]]


def generate_prose(seed, n_words):
    """Generate deterministic synthetic sentences. Different seeds produce almost no overlapping text."""
    rng = random.Random(str(seed))
    syllables = [
        "an",
        "er",
        "ti",
        "on",
        "the",
        "ré",
        "ss",
        "ou",
        "ba",
        "ün",
        "lo",
        "mi",
        "que",
        "ch",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def lowered(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(WHITESPACE_WORD_PATTERN, text or "")


def plain_words(text):
    return re.findall(ALPHANUMERIC_WORD_PATTERN, lowered(text))


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for i, j in edges:
        if labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def read_sample_rows(folder, table_name, *columns):
    rows = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
