"""Detect license notices with an exact set-containment join, using only built-in Spark functions.

Tokens are word bigrams, so word order matters. Each template is compared with blocks two to four
times its length that overlap by half. A notice therefore fits entirely in one block regardless of
line wrapping, and bigrams scattered across a text do not produce a match. A block matches if it
contains a given fraction of the template's distinct tokens. The filters follow Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection" (2008), and produce no false negatives.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    ALPHANUMERIC_WORD_PATTERN,
    ascii_lower,
    stored,
    text_or_empty,
)
from holdfast.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES

# Limits the size of the broadcast template index and of the token counts collected to the driver.
MAX_TEMPLATE_WORDS = 50_000

_NAME_MATCHES_TYPE = "array<struct<label: string, start: bigint>>"


class _Template(NamedTuple):
    """A notice template's label, distinct bigrams, minimum overlap for a match and block stride."""

    label: str
    pairs: frozenset[str]
    needed: int
    stride: int

    @classmethod
    def of(cls, label: str, words: list[str], threshold: Fraction) -> _Template:
        if len(words) < 2:
            raise ValueError(
                f"a template of {label} has only one word; give that as a name"
            )
        bigrams = frozenset(map(" ".join, pairwise(words)))
        return cls(
            label,
            bigrams,
            math.ceil(threshold * len(bigrams)),
            1 << (len(words) - 1).bit_length(),
        )

    def tokens(self, token_ids: Mapping[str, int]) -> list[int]:
        """Return the token ids of the template's bigrams, rarest first."""
        return sorted((token_ids[bigram] for bigram in self.pairs), reverse=True)

    def prefix(self, token_ids: Mapping[str, int]) -> list[int]:
        """Return the rarest tokens for prefix filtering. A matching block must contain at least one."""
        return self.tokens(token_ids)[: len(self.pairs) - self.needed + 1]


def _tokenize_template(text: str) -> list[str]:
    if words := re.findall(ALPHANUMERIC_WORD_PATTERN, text.encode().lower().decode()):
        return words
    raise ValueError(f"no words in {text!r}")


def _create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a broadcast DataFrame with ``rows`` embedded in the query plan as a literal."""
    field_names = re.findall(r"(\w+):", schema)
    rows_array = F.from_json(
        F.lit(json.dumps([dict(zip(field_names, row)) for row in rows])),
        f"array<struct<{schema}>>",
    )
    return F.broadcast(spark.range(0, 1, 1, 1).select(F.inline(rows_array)))


def _find_name_matches(words: Column, name_words: list[str], label: str) -> Column:
    """Return the label and start position of each exact phrase match of ``name_words``."""

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            [
                F.get(words, start + offset) == word
                for offset, word in enumerate(name_words)
            ],
        )

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
    matches = F.transform(starts, lambda start: F.struct(F.lit(label), start))
    return (
        F.when(F.array_contains(words, name_words[-1]), matches)
        .otherwise(F.array())
        .cast(_NAME_MATCHES_TYPE)
    )


def _find_token_hits(words: Column, vocabulary: list[str]) -> Column:
    """Return each template bigram (``pair``) in a text and its position (``place``). Others cannot affect overlap."""

    def bigram_at(pos: Column) -> Column:
        return F.concat_ws(" ", F.get(words, pos), F.get(words, pos + 1))

    first_words, second_words = (
        sorted(set(side)) for side in zip(*(bigram.split(" ") for bigram in vocabulary))
    )

    def is_hit(pos: Column) -> Column:
        return (
            F.get(words, pos).isin(first_words)
            & F.get(words, pos + 1).isin(second_words)
            & bigram_at(pos).isin(vocabulary)
        )

    positions = F.filter(F.sequence(F.lit(0), F.size(words) - 1), is_hit)
    return F.transform(
        positions,
        lambda pos: F.struct(
            pos.cast("long").alias("place"), bigram_at(pos).alias("pair")
        ),
    )


def _build_candidate_blocks(
    texts: DataFrame, templates: list[_Template], token_ids: Mapping[str, int]
) -> DataFrame:
    """Split texts containing a prefix token into blocks per ``stride``, with their ``hits`` and sorted ``tokens``."""
    prefix_tokens = {
        token for template in templates for token in template.prefix(token_ids)
    }
    prefix_bigrams = [
        bigram for bigram, token in token_ids.items() if token in prefix_tokens
    ]
    min_overlap_by_stride = {
        t.stride: t.needed for t in sorted(templates, key=lambda t: -t.needed)
    }
    lookup_rows = {
        (bigram, token_ids[bigram], t.stride, min_overlap_by_stride[t.stride])
        for t in templates
        for bigram in t.pairs
    }
    return (
        texts.filter(F.exists("hits", lambda hit: hit["pair"].isin(prefix_bigrams)))
        .select("row", F.inline("hits"))
        .join(
            _create_literal_df(
                texts.sparkSession,
                "pair: string, token: int, stride: int, least: int",
                sorted(lookup_rows),
            ),
            "pair",
        )
        .withColumn(
            "block", F.expr("explode(array(place DIV stride, place DIV stride - 1))")
        )
        .filter("block >= 0")
        .groupBy("row", "stride", "least", "block")
        .agg(F.collect_list(F.struct("token", "place")).alias("hits"))
        .withColumn("tokens", F.sort_array(F.array_distinct("hits.token"), asc=False))
    )


def _match_notices(
    texts: DataFrame, templates: list[_Template], vocabulary: list[str]
) -> DataFrame:
    """Join blocks to the templates they contain. Token ids are bigram frequency ranks, so higher ids are rarer."""
    bigram_counts = dict(
        texts.select(F.explode("hits.pair").alias("pair"))
        .groupBy("pair")
        .count()
        .collect()
    )
    token_ids = {
        bigram: rank
        for rank, bigram in enumerate(
            sorted(vocabulary, key=lambda bigram: -bigram_counts.get(bigram, 0))
        )
    }
    prefix_rows = [
        (
            template_id,
            template.stride,
            token,
            len(template.pairs) - pos,
            template.needed,
        )
        for template_id, template in enumerate(templates)
        for pos, token in enumerate(template.prefix(token_ids))
    ]
    spark = texts.sparkSession
    template_rows = [(i, t.label, t.tokens(token_ids)) for i, t in enumerate(templates)]
    prefix_index = _create_literal_df(
        spark,
        "number: int, stride: int, token: int, template_ahead: int, needed: int",
        prefix_rows,
    )

    n_tokens = F.size("tokens")
    shared_tokens = F.array_intersect("tokens", "template")
    positions = F.filter(
        "hits", lambda hit: F.array_contains("template", hit["token"])
    )["place"]
    span = [
        F.array_min(positions).alias("start"),
        (F.array_max(positions) + 2).alias("end"),
    ]
    notice = F.struct(
        *span,
        "label",
        (F.size(shared_tokens) / F.size("template")).alias("containment"),
    )
    return (
        _build_candidate_blocks(texts, templates, token_ids)
        .filter(n_tokens >= F.col("least"))
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, n_tokens - F.col("least") + 1)).alias(
                "passed", "token"
            ),
        )
        .join(prefix_index, ["stride", "token"])
        .filter(
            (n_tokens >= F.col("needed"))
            & (F.least(n_tokens - F.col("passed"), "template_ahead") >= F.col("needed"))
        )
        .join(
            _create_literal_df(
                spark, "number: int, label: string, template: array<int>", template_rows
            ),
            "number",
        )
        .filter(
            (F.get(shared_tokens, 0) == F.col("token"))
            & (F.size(shared_tokens) >= F.col("needed"))
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(notice)).alias("notices"))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find license names and notices in the full text of each document.

    Words are alphanumeric runs with A-Z lowercased, and word positions are zero-based. Every row gets
    a result, including duplicates and rows with a null id. A null or empty text yields zero words
    and empty lists.

    Args:
        templates: (label, text) pairs. Each text must have at least two words.
        names: Mapping from exact phrase to label.
        threshold: Minimum fraction of a template's distinct bigrams that a block must contain. At 0.8,
            one word in eleven may differ, and templates of up to five words must match in full.

    Returns:
        ``doc_id``, ``n_words``, ``named`` (``label`` and ``start`` of each exact phrase) and ``notices``
        (each match's ``start`` word position, exclusive ``end``, ``label`` and ``containment``).
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    tokenized_templates = [
        (label, _tokenize_template(text)) for label, text in templates
    ]
    if (
        not 0
        < sum(len(words) for _, words in tokenized_templates)
        <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words in all"
        )
    compiled_templates = [
        _Template.of(label, words, Fraction(str(threshold)))
        for label, words in tokenized_templates
    ]
    vocabulary = sorted(
        {bigram for template in compiled_templates for bigram in template.pairs}
    )

    def extract_features(words: Column) -> Column:
        name_matches = [
            _find_name_matches(words, _tokenize_template(name), label)
            for name, label in names.items()
        ]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.concat(F.array().cast(_NAME_MATCHES_TYPE), *name_matches).alias("named"),
            _find_token_hits(words, vocabulary).alias("hits"),
        )

    all_words = F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(ALPHANUMERIC_WORD_PATTERN), 0
    )
    features = documents.select(
        "doc_id", F.inline(F.transform(F.array(all_words), extract_features))
    )
    texts = stored(features.withColumn("row", F.monotonically_increasing_id()))
    with_notices = texts.drop("hits").join(
        _match_notices(texts, compiled_templates, vocabulary), "row", "left"
    )
    return with_notices.select(
        "doc_id", "n_words", "named", F.coalesce("notices", F.array()).alias("notices")
    )
