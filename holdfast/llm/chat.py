"""Encode conversations as token sequences with loss masks, and decode them back into turns.

Roles and texts are tokenized separately and placed between special token ids. No token spans a
segment boundary, so the mask follows from the segment lengths, and no text can produce a special id.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.blocks import lengths_to_offsets
from holdfast.llm.vocabularies import read_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Longer runs of whitespace or non-whitespace are encoded in chunks of this many characters,
# to avoid a stack overflow in the tokenizer's regex engine.
MAX_RUN_CHARS = 2**12
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\s)\s{{{MAX_RUN_CHARS},}}|(?<!\S)\S{{{MAX_RUN_CHARS},}}"
)

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEQUENCE_SCHEMA = "conv_id long, part long, piece long, text string, input_ids array<int>, loss_mask array<boolean>"
_TURN_SCHEMA = "conv_id long, part long, piece long, turn long, role string, text string, loss_text string, chars long"
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
"""

# Sentinel part for turns with a null turn number, so that they sort last.
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE rank file: a base64 token and its rank on each line."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file on the driver, by default from the ``TOKENIZER_DIR`` directory."""
        return cls(read_vocabulary(path, DEFAULT_VOCABULARY), pattern)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, role, ``separator``, text, ``end``.

    The three markers are special tokens whose ids follow the last vocabulary id. If content contains
    one of them, or a ``foreign`` marker from another template, ``escape`` is inserted after the
    marker's first character; ``escape`` itself is doubled. The loss mask covers the texts of the
    ``trained_roles`` and, with ``train_on_end``, their end markers.
    """

    start: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    foreign: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or len(set(self.markers)) != 3:
            raise ValueError(
                "a template needs one escape character and three different markers"
            )
        if any(
            len(marker) < 2 or self.escape in marker
            for marker in self.markers + self.foreign
        ):
            raise ValueError(
                "a control string has two characters or more, none of them the escape"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end

    @cached_property
    def _to_escape(self) -> re.Pattern[str]:
        patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers + self.foreign
        ]
        return re.compile("|".join([re.escape(self.escape), *patterns]))

    def escaped(self, text: str) -> str:
        return self._to_escape.sub(lambda match: match[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return (
            re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)
            if self.escape in text
            else text
        )


class ChatCodec:
    """Encodes and decodes turns using a chat template and a vocabulary."""

    def __init__(self, vocabulary: Vocabulary, template: ChatTemplate) -> None:
        import tiktoken

        fields = vocabulary.ranks.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        self.template = template
        self.first_reserved = max(ranks.values()) + 1
        special_tokens = {
            marker: token_id
            for token_id, marker in enumerate(template.markers, self.first_reserved)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=vocabulary.pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. Matches the tokenizer's output unless a run exceeds ``MAX_RUN_CHARS``."""
        runs = _LONG_RUN_PATTERN.finditer(text) if len(text) > MAX_RUN_CHARS else ()
        if not (
            splits := [
                i
                for run in runs
                for i in range(run.start() + MAX_RUN_CHARS, run.end(), MAX_RUN_CHARS)
            ]
        ):
            return self.encoding.encode_ordinary(text)
        chunks = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        return list(chain.from_iterable(map(self.encoding.encode_ordinary, chunks)))

    def assemble(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the formatted text, token ids and loss mask for a sequence of (role, text) turns."""
        template, encode = self.template, self.encode
        start, separator, end = ([self.first_reserved + i] for i in range(3))
        strings, segments, segment_mask = [], [], []
        for role, text in turns:
            is_trained_role = role in template.trained_roles
            role = template.escaped(role)
            text = template.escaped(text)
            strings += [template.start, role, template.separator, text, template.end]
            segments += [start, encode(role), separator, encode(text), end]
            segment_mask += [
                False,
                False,
                False,
                is_trained_role,
                is_trained_role and template.train_on_end,
            ]
        offsets = lengths_to_offsets([len(segment) for segment in segments])
        mask_deltas = np.bincount(
            offsets[:-1],
            np.diff(np.array(segment_mask, np.int8), prepend=0),
            offsets[-1],
        )
        return (
            "".join(strings),
            np.fromiter(chain.from_iterable(segments), np.int32),
            np.cumsum(mask_deltas) > 0,
        )

    def read(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[str, str, str, int]]:
        """Yield each turn's role, text, text included in the loss and formatted character count."""

        def decode(tokens: np.ndarray) -> str:
            return self.template.unescaped(
                self.encoding.decode(tokens[tokens < self.first_reserved].tolist())
            )

        starts, separators, ends = (
            np.flatnonzero(ids >= self.first_reserved).reshape(-1, 3).T
        )
        for start, separator, end in zip(starts, separators, ends + 1, strict=True):
            turn_ids = ids[start:end]
            n_chars = len(self.encoding.decode(turn_ids.tolist()))
            yield decode(ids[start:separator]), decode(ids[separator:end]), decode(
                turn_ids[mask[start:end]]
            ), n_chars


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting list columns to NumPy arrays."""
    for chunk in (
        batch[offset : offset + 64]
        for batch in batches
        for offset in range(0, len(batch), 64)
    ):
        columns = [
            (
                column.to_numpy(zero_copy_only=False)
                if pa.types.is_list(column.type)
                else column.to_pylist()
            )
            for column in chunk.columns
        ]
        yield from (
            dict(zip(chunk.column_names, row, strict=True))
            for row in zip(*columns, strict=True)
        )


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 64)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)], schema
        )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in small batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_iter_rows(batches)), schema), ddl
    )


def _chunk_turns(
    turns: Iterable[dict], max_chars: int | None
) -> Iterator[list[tuple[str, str]]]:
    """Group consecutive turns into chunks of at most ``max_chars`` characters. A longer turn gets its own chunk."""
    chunk, chunk_chars = [], 0
    for turn in turns:
        turn_chars = len(turn["role"]) + len(turn["text"]) + 1
        if chunk and max_chars is not None and chunk_chars + turn_chars > max_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append((turn["role"], turn["text"]))
        chunk_chars += turn_chars
    yield chunk


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
    max_chars: int | None = None,
) -> DataFrame:
    """Assemble (``conv_id``, ``turn``, ``role``, ``text``) rows into training sequences.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept.

    By default each conversation becomes one sequence, so it must fit within the 2 GB row limit. It
    can optionally be split at turn boundaries: into one ``part`` per ``turns_per_part`` turn numbers,
    which also distributes it across tasks, and each part into one ``piece`` per ``max_chars``
    characters. Splitting loses no text, but may separate a response from its prompt.

    Returns:
        ``conv_id``, ``part``, ``piece``, the formatted ``text``, its ``input_ids`` and their ``loss_mask``.
    """
    ranks_bc = turns.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    def encode_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        codec = ChatCodec(Vocabulary(ranks_bc.value, pattern), template)
        for key, part_turns in groupby(rows, itemgetter("conv_id", "part")):
            for chunk_index, chunk in enumerate(_chunk_turns(part_turns, max_chars)):
                yield *key, chunk_index, *codec.assemble(chunk)

    part_expr = (
        "0L"
        if turns_per_part is None
        else f"coalesce(turn DIV {turns_per_part}, {_LAST_PART})"
    )
    sorted_df = (
        turns.select(
            F.col("conv_id").cast("long"),
            F.expr(part_expr).alias("part"),
            "turn",
            *[
                F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                for name in ("role", "text")
            ],
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    return _map_rows(sorted_df, encode_partition, _SEQUENCE_SCHEMA)


def decode_turns(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode the token ids and loss masks from ``format_conversations`` into one row per turn.

    Returns:
        The sequence's key columns, the ``turn`` index within the sequence, ``role``, ``text``,
        ``loss_text`` (the text included in the loss) and ``chars`` (the formatted length).
    """
    ranks_bc = sequences.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    def decode_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        codec = ChatCodec(Vocabulary(ranks_bc.value, pattern), template)
        for row in rows:
            for turn_index, turn in enumerate(
                codec.read(row["input_ids"], row["loss_mask"])
            ):
                yield row["conv_id"], row["part"], row["piece"], turn_index, *turn

    return _map_rows(
        sequences.select("conv_id", "part", "piece", "input_ids", "loss_mask"),
        decode_partition,
        _TURN_SCHEMA,
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Aggregate ``decode_turns`` output into counts and SHA-256 digests to audit each conversation against its source.

    ``turns_sha256`` covers each role and text followed by a newline, and ``loss_sha256`` covers the
    text included in the loss. Hashing is sequential, so each conversation is streamed through a
    single task in constant memory.
    """

    def hash_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            chars = 0
            for turn in conversation:
                turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
                loss_hash.update(turn["loss_text"].encode())
                n_turns = n_turns + 1
                loss_chars = loss_chars + len(turn["loss_text"])
                chars = chars + turn["chars"]
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars

    sorted_df = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece", "turn"
    )
    return _map_rows(sorted_df, hash_partition, _DIGEST_SCHEMA)
