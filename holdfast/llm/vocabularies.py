"""Tokenizer files, and encoders that know the bytes behind each of their tokens.

The tokenizer libraries are optional, so each is imported where its encoder is built.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.blocks import join_string_ranges, lengths_to_offsets, slice_by_weight

# Bounds a broadcast tokenizer file.
MAX_VOCABULARY_BYTES = 2**25

_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# The bytes that stand for themselves in byte-level vocabularies; the others are numbered from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_BYTES_PER_CALL = 2**15


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a file on the machine that starts the job, by default from the folder in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_bytes()


class EncodedBatch(NamedTuple):
    """The ids of some strings end to end, each one's number of them, and whether they spell it exactly."""

    ids: np.ndarray
    counts: np.ndarray
    faithful: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for strings that begin with a space. Special tokens are neither added nor recognized.

    Attributes:
        spellings: The bytes of each id.
        splits_at_words: Whether it is certain that a word's tokens do not depend on its neighbours.
    """

    tokenize: Callable[[list[str]], Sequence[Sequence[int]]]
    spellings: pa.Array
    splits_at_words: bool

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The number of bytes up to and including each token."""
        return lengths_to_offsets(pc.binary_length(self.spellings).to_numpy()[ids])[1:]

    def encode(self, strings: pa.Array) -> EncodedBatch:
        ids, counts = [np.empty(0, np.int32)], []
        for part in slice_by_weight(
            pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL
        ):
            lists = self.tokenize(
                [
                    string.decode(errors="replace")
                    for string in strings[part].to_numpy(False)
                ]
            )
            ids.append(np.fromiter(chain.from_iterable(lists), np.int32))
            counts += map(len, lists)
        ids = np.concatenate(ids)
        counts = np.array(counts, np.int64)
        return EncodedBatch(
            ids,
            counts,
            pc.equal(
                join_string_ranges(self.spellings.take(ids), counts, b""), strings
            ).to_numpy(False),
        )


def load_byte_level_tokenizer(definition: bytes) -> Encoder:
    """A byte-level BPE tokenizer from the JSON file of the ``tokenizers`` library."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    settings = json.loads(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    to_bytes = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
    )
    entries = (
        tokenizer.id_to_token(number) or ""
        for number in range(tokenizer.get_vocab_size())
    )
    spellings = [
        entry.translate(to_bytes).encode("latin-1", "replace") for entry in entries
    ]
    splitter = settings["pre_tokenizer"] or {}
    splits_at_words = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and settings["normalizer"] is None
        and all(token["special"] for token in settings["added_tokens"])
    )

    def tokenize(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    return Encoder(tokenize, pa.array(spellings, pa.binary()), splits_at_words)


def load_sentencepiece_tokenizer(model: bytes) -> Encoder:
    """A SentencePiece model. It adds the leading space itself, so that is taken off each string."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    spellings = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(number)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for number, piece in enumerate(pieces)
    ]

    def tokenize(strings: list[str]) -> list[list[int]]:
        return processor.encode([string[1:] for string in strings], num_threads=1)

    spans_words = re.compile(rb"[^ ] ").search
    return Encoder(
        tokenize, pa.array(spellings, pa.binary()), not any(map(spans_words, spellings))
    )
