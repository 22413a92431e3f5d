"""Collocation extraction, to find candidates for multi-word tokens, term lists and boilerplate."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import stored
from holdfast.llm.frequent_phrases import SamplingConfig, find_frequent_phrases
from holdfast.operators.ranking import with_row_rank
from holdfast.operators.skew import salted_join

SCORE_SCALE = 1_000_000


def _subphrase(start: int, length: int) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _add_min_split_scores(
    candidates: DataFrame, phrases: DataFrame, max_words: int
) -> DataFrame:
    """Add the ``score`` and the left and right counts, ``l`` and ``r``, of each candidate's lowest-scoring split."""
    part_structs = [
        F.struct(
            F.lit(split_pos).alias("cut"), F.lit(side).alias("side"), part.alias("part")
        )
        for split_pos in range(1, max_words)
        for side, part in (
            ("l", _subphrase(0, split_pos)),
            ("r", _subphrase(split_pos, max_words)),
        )
    ]
    parts = (
        candidates.select("*", F.inline(F.array(*part_structs)))
        .filter("cut < size(words)")
        .drop("words")
    )
    part_counts = salted_join(
        parts,
        phrases.selectExpr("lang", "phrase AS part", "count"),
        ["lang", "part"],
        "phrase",
    )
    count_aggs = [
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(side)
        for side in "lr"
    ]
    score = F.expr(
        f"(cast(a AS decimal(19)) * a * {SCORE_SCALE}) DIV (cast(l AS decimal(19)) * r) AS score"
    )
    return (
        part_counts.groupBy("lang", "phrase", "a", "cut")
        .agg(*count_aggs)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def score_collocations(
    phrases: DataFrame, max_words: int = 3, subsumption_ratio: float = 0.5
) -> DataFrame:
    """Score the multi-word phrases from ``find_frequent_phrases`` that are not subsumed by a longer phrase.

    A phrase with count ``a``, split into two parts with counts ``l`` and ``r``, scores
    ``SCORE_SCALE * a**2 / (l * r)``, rounded down in exact arithmetic. The lowest-scoring split is
    used, with ties going to the earliest. A phrase is subsumed if a longer frequent phrase, even one
    that is itself subsumed, contains it and occurs at least ``subsumption_ratio`` times as often.

    Returns:
        ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score``.
    """
    if max_words < 2:
        raise ValueError("a collocation has at least two words")
    tokenized_df = phrases.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    candidates = tokenized_df.filter(F.size("words").between(2, max_words))

    # Explode each candidate into itself and its subphrases, so one aggregation finds the subsumed phrases.
    size = F.size("words")
    ratio = Fraction(str(subsumption_ratio))
    spans = [
        F.when(
            size >= start + length,
            F.struct(
                _subphrase(start, length).alias("phrase"),
                (size == length).alias("whole"),
            ),
        )
        for length in range(2, max_words + 1)
        for start in range(max_words - length + 1)
    ]
    unsubsumed_df = (
        candidates.select("lang", "a", F.inline(F.array_compact(F.array(*spans))))
        .groupBy("lang", "phrase")
        .agg(
            F.expr("max(if(whole, a, 0)) AS a"),
            F.expr("max(if(whole, NULL, a)) AS longer"),
        )
        .filter(
            F.isnull("longer")
            | (F.col("longer") * ratio.denominator < F.col("a") * ratio.numerator)
        )
        .select("lang", "phrase", "a", F.split("phrase", " ").alias("words"))
    )
    return _add_min_split_scores(stored(unsubsumed_df), phrases, max_words)


def top_collocations(
    documents: DataFrame,
    per_language: int = 2_000,
    min_count: int = 10,
    max_words: int = 3,
    subsumption_ratio: float = 0.5,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the top collocations per language, ranked by ``score_collocations``.

    Ties are broken by descending count, then by UTF-8 byte order. Tokenization, nulls and duplicate
    rows are handled as in ``find_frequent_phrases``. A language with no frequent two-word phrase
    produces no rows.

    Returns:
        ``lang``, 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's word count ``n`` and ``score``.
    """
    phrases = find_frequent_phrases(documents, min_count, max_words, sampling)
    scored_df = stored(score_collocations(phrases, max_words, subsumption_ratio))
    keyed_df = scored_df.selectExpr("*", "-score AS weakness", "-a AS rarity")
    top_n = with_row_rank(keyed_df, ["lang"], ["weakness", "rarity", "phrase"]).filter(
        F.col("row_rank") <= per_language
    )
    word_counts = phrases.filter("phrase = ''").selectExpr("lang", "count AS n")
    return top_n.join(word_counts, "lang").selectExpr(
        "lang", "row_rank AS rank", "phrase", "a", "l", "r", "n", "score"
    )
