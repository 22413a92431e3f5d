"""Token alignment between two tokenizers, for model distillation or embedding transfer.

Both tokenizers encode the text with a leading space. A *group* ends wherever both have a token
boundary at the same byte; a *link* is a pair of tokens with overlapping byte ranges. Most tokenizers
encode words independently, so only the distinct words in each block of texts are encoded and aligned,
and the per-text results are assembled from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.blocks import (
    build_byte_mask,
    join_string_ranges,
    lengths_to_offsets,
    slice_by_weight,
    sum_ranges,
    expand_ranges,
    split_batches_by_bytes,
    strings_from_offsets,
)
from holdfast.llm.corpus import stored, text_bytes
from holdfast.llm.galloping import align
from holdfast.llm.unit_tables import (
    MAX_COMMON_UNITS,
    get_most_frequent_entries,
    count_units,
)
from holdfast.llm.vocabularies import (
    Encoder,
    load_byte_level_tokenizer,
    read_vocabulary,
    load_sentencepiece_tokenizer,
)

# Bytes of text per block. Words are deduplicated within each block.
BLOCK_BYTES = 2**23

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
ARRAY_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes", "b_first", "b_last")
_OUTPUT_TYPES = {
    **dict.fromkeys(COUNT_COLUMNS, "long"),
    **dict.fromkeys(ARRAY_COLUMNS, "array<int>"),
    "groups": "string",
    "links": "binary",
}

# Bytes that cannot start an ASCII or Unicode whitespace character.
_NON_WHITESPACE_BYTES = build_byte_mask(r"[^\x00-\x20\xC2\xE1-\xE3]")

_WORD_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class TokenizerPair:
    """The file contents of tokenizer A (byte-level BPE) and tokenizer B (SentencePiece)."""

    a: bytes
    b: bytes

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerPair:
        return cls(
            read_vocabulary(a_path, "byte_bpe_50k.json"),
            read_vocabulary(b_path, "piece_bpe_32k.model"),
        )


def _split_words(texts: Sequence[bytes], split: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and the word count of each text.

    Each non-empty text gets a leading space and, if ``split`` is set, is split before every isolated space.
    """
    buffer = b"".join(part for text in texts if text for part in (b" ", text))
    text_offsets = lengths_to_offsets([len(text) + bool(text) for text in texts])
    is_boundary = np.zeros(len(buffer) + 1, bool)
    if split:
        is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
        is_boundary[1:-2] = (
            ~is_space[:-2]
            & is_space[1:-1]
            & np.frombuffer(buffer.translate(_NON_WHITESPACE_BYTES), bool)[2:]
        )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return strings_from_offsets(buffer, word_offsets), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


class _AlignedWords:
    """Tokens, groups and links per distinct word. All are empty unless both tokenizers encode it losslessly."""

    def __init__(self, words: pa.Array, a: Encoder, b: Encoder) -> None:
        encodings = a.encode(words), b.encode(words)
        self.faithful = encodings[0].faithful & encodings[1].faithful
        self.a_ids, self.b_ids = (
            encoding.ids[np.repeat(self.faithful, encoding.counts)]
            for encoding in encodings
        )
        n_a, n_b = (encoding.counts * self.faithful for encoding in encodings)
        self.alignment = align(a.ends(self.a_ids), n_a, b.ends(self.b_ids), n_b)
        a_offsets = lengths_to_offsets(n_a)
        self.offsets = {
            "n_a": a_offsets,
            "n_b": lengths_to_offsets(n_b),
            "n_groups": np.searchsorted(self.alignment.last_a, a_offsets),
            "n_links": np.searchsorted(self.alignment.link_a, a_offsets),
        }
        self.counts = {name: np.diff(offsets) for name, offsets in self.offsets.items()}
        self.a_sizes, self.b_sizes = (
            np.diff(last, prepend=-1) for last in self.alignment[:2]
        )

    @cached_property
    def _groups(self) -> pa.Array:
        sides = ((self.a_ids, self.a_sizes), (self.b_ids, self.b_sizes))
        id_strings = [
            join_string_ranges(pa.array(ids).cast(pa.string()), sizes, ",")
            for ids, sizes in sides
        ]
        return join_string_ranges(
            pc.binary_join_element_wise(*id_strings, "|"), self.counts["n_groups"], ";"
        )

    @cached_property
    def _links(self) -> pa.Array:
        pairs = (
            self.a_ids[self.alignment.link_a].astype("<i8") << 32
            | self.b_ids[self.alignment.link_b]
        )
        return strings_from_offsets(
            pairs.tobytes(), pairs.itemsize * self.offsets["n_links"]
        )

    @cached_property
    def _arrays(self) -> dict[str, tuple[np.ndarray, str]]:
        """Map each of ``ARRAY_COLUMNS`` to its flattened values and the name of its per-word count."""
        link_offsets = lengths_to_offsets(np.bincount(self.alignment.link_a))
        return {
            "a_ids": (self.a_ids, "n_a"),
            "b_ids": (self.b_ids, "n_b"),
            "a_sizes": (self.a_sizes, "n_groups"),
            "b_sizes": (self.b_sizes, "n_groups"),
            "b_first": (self.alignment.link_b[link_offsets[:-1]], "n_a"),
            "b_last": (self.alignment.link_b[link_offsets[1:] - 1], "n_a"),
        }

    def column(self, name: str, word_ids: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Build an output column from the flattened ``word_ids`` and the word count of each text."""
        if name in COUNT_COLUMNS:
            return pa.array(
                sum_ranges(self.counts[name][word_ids], lengths_to_offsets(n_words))
            )
        if name == "groups":
            return join_string_ranges(self._groups.take(word_ids), n_words, ";")
        if name == "links":
            return join_string_ranges(self._links.take(word_ids), n_words, b"")
        values, count_column = self._arrays[name]
        counts = self.counts[count_column][word_ids]
        text_offsets = lengths_to_offsets(n_words)
        values = values[expand_ranges(self.offsets[count_column][word_ids], counts)]
        if name in ("b_first", "b_last"):
            b_offsets = lengths_to_offsets(self.counts["n_b"][word_ids])
            b_offsets_in_text = b_offsets[:-1] - np.repeat(
                b_offsets[text_offsets[:-1]], n_words
            )
            values += np.repeat(
                b_offsets_in_text - self.offsets["n_b"][word_ids], counts
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[text_offsets], values.astype(np.int32)
        )


def _align_block(
    batch: pa.RecordBatch, a: Encoder, b: Encoder, column_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    words, n_words = _split_words(
        batch["text"].to_pylist(), a.splits_at_words and b.splits_at_words
    )
    dict_encoded = words.dictionary_encode()
    text_offsets = lengths_to_offsets(n_words)
    aligned = _AlignedWords(dict_encoded.dictionary, a, b)
    for rows in slice_by_weight(n_words + 1, _WORD_BATCH_SIZE):
        word_ids, counts = (
            dict_encoded.indices[
                text_offsets[rows.start] : text_offsets[rows.stop]
            ].to_numpy(),
            n_words[rows],
        )
        is_lossless = (
            sum_ranges(~aligned.faithful[word_ids], lengths_to_offsets(counts)) == 0
        )
        word_ids, counts = (
            word_ids[np.repeat(is_lossless, counts)],
            counts * is_lossless,
        )
        columns = {
            name: aligned.column(name, word_ids, counts) for name in column_names
        }
        yield pa.record_batch({"doc_id": batch["doc_id"][rows], **columns})


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    outputs: Sequence[str] = ARRAY_COLUMNS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize and align the full text of each document, without a shuffle.

    A text has no tokens if it is null, empty or not encoded losslessly by both tokenizers.
    Special token strings are treated as plain text. Duplicate rows are preserved.

    Args:
        outputs: The columns to return after ``doc_id`` and ``COUNT_COLUMNS``. Any of:
            ``a_ids`` and ``b_ids``; ``a_sizes`` and ``b_sizes``, the token counts per group;
            ``b_first`` and ``b_last``, the index range of the B tokens that each A token overlaps;
            ``groups``, the ids formatted as ``a1,a2|b1;a3|b2,b3``; and ``links``, each link packed as
            ``a_id * 2**32 + b_id`` in eight little-endian bytes.
        block_bytes: Approximate bytes of text a task processes at once. Does not affect the result.
    """
    if unknown := set(outputs) - _OUTPUT_TYPES.keys():
        raise ValueError(f"unknown outputs: {sorted(unknown)}")
    column_names = list(dict.fromkeys([*COUNT_COLUMNS, *outputs]))
    broadcast_files = documents.sparkSession.sparkContext.broadcast(
        (tokenizers.a, tokenizers.b)
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for batch in split_batches_by_bytes(batches, block_bytes):
            encoders = encoders or (
                load_byte_level_tokenizer(broadcast_files.value[0]),
                load_sentencepiece_tokenizer(broadcast_files.value[1]),
            )
            yield from _align_block(batch, *encoders, column_names)

    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        align_partition,
        ", ".join(
            ["doc_id long", *(f"{name} {_OUTPUT_TYPES[name]}" for name in column_names)]
        ),
    )


def _unpack_links(links: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(links), "<i8"), np.array(
        [len(packed) // 8 for packed in links]
    )


def count_links(alignments: DataFrame) -> DataFrame:
    """Count each token id pair in the ``links`` column produced by ``align_tokens``.

    Returns:
        ``a_id``, ``b_id``, their packed ``key``, ``count``, and ``is_best``: whether no other A id
        is linked with this B id more often. The ``is_best`` rows map one vocabulary onto the other.
    """
    counts = count_units(alignments, F.lit(True), _unpack_links, source=F.col("links"))
    link_counts = counts.selectExpr(
        "int(shiftright(key, 32)) AS a_id",
        "int(key & 4294967295) AS b_id",
        "key",
        "count",
    )
    # Each window partition is bounded by the size of vocabulary A.
    return stored(
        link_counts.withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def with_link_agreement(
    alignments: DataFrame, link_counts: DataFrame, max_common: int = MAX_COMMON_UNITS
) -> DataFrame:
    """Replace ``links`` with agreement metrics based on the output of ``count_links``.

    ``n_best`` is the number of best links, including ties, and ``count_sum`` is the sum of all link
    counts; both are 0 for rows without links. Up to ``max_common`` of the most frequent pairs are
    broadcast to avoid join skew. The remaining pairs are joined, so the sums cover every link.
    """
    frequent_pairs = (
        get_most_frequent_entries(link_counts, max_common)
        .select("key", "is_best", "count")
        .toArrow()
    )
    broadcast_lookup = alignments.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_pairs.columns]
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, *values = broadcast_lookup.value
        # Missing keys get index -1, which selects the appended zero.
        get_indices, values = pd.Index(keys).get_indexer, [
            np.append(column, 0) for column in values
        ]
        for batch in split_batches_by_bytes(batches, 2**22, column="links"):
            link_keys, lengths = _unpack_links(batch["links"].to_pylist())
            indices, offsets = get_indices(link_keys), lengths_to_offsets(lengths)
            missing = np.flatnonzero(indices < 0)
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), link_keys[missing]
            )
            passthrough = batch.drop_columns("links")
            sums = [sum_ranges(column[indices], offsets) for column in values]
            yield pa.record_batch(
                [*passthrough.columns, *sums, rare_keys],
                [*passthrough.column_names, "n_best", "count_sum", "rare"],
            )

    passthrough = alignments.drop("links")
    summed = alignments.mapInArrow(
        compute_partial_sums,
        f"{passthrough.schema.toDDL()}, n_best long, count_sum long, rare array<long>",
    )
    partial_sums = stored(summed.withColumn("row", F.monotonically_increasing_id()))
    broadcast_lookup.destroy()

    rare_links = partial_sums.select("row", F.explode("rare").alias("key")).join(
        link_counts, "key"
    )
    rare_sums = rare_links.groupBy("row").agg(
        F.count_if("is_best").alias("more_best"), F.sum("count").alias("more_count")
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        *passthrough.columns,
        (F.col("n_best") + F.zeroifnull("more_best")).alias("n_best"),
        (F.col("count_sum") + F.zeroifnull("more_count")).alias("count_sum"),
    )
