"""Detect credentials and distinguish live ones from examples, using only built-in Spark functions.

A value that appears under many unrelated owners is treated as copied from documentation or a test.
A value with few owners may still be live, if its pattern, or its entropy and preceding context,
identify it as a credential rather than a checksum or a number. Only hashes of the values are stored,
shuffled or returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    document_key,
    materialize_for_join,
    bind_once,
    stored,
    text_or_empty,
)
from holdfast.llm.spans import replace_spans, merged, span
from holdfast.operators.skew import JoinKeyDistribution


@dataclass(frozen=True)
class Detector:
    """A regex detection rule. Matches are leftmost and non-overlapping, and must end with the candidate value.

    Attributes:
        group: The capture group that holds the value; 0 for the whole match.
        min_chars: Minimum value length; matches with shorter values are dropped.
        requires: A pattern that the value must contain.
        only_live: Report a match only if its verdict is ``live``. Intended for loose patterns.
        evidence: What qualifies a match as a credential. ``pattern``: the match alone. ``context``:
            letters and digits with at least ``min_entropy``, after a credential keyword. ``looks``: the
            same, but the keyword is optional unless the value is labelled a digest or resembles a name.
        min_entropy: Minimum Shannon entropy, in bits per character.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    requires: str = ""
    only_live: bool = False
    evidence: Literal["pattern", "context", "looks"] = "pattern"
    min_entropy: float = 0.0


STRICT_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_chars=18),
    Detector("hex", r"[0-9a-f]{16,}", evidence="context", min_entropy=2.5),
)
DETECTORS = (
    *STRICT_DETECTORS,
    Detector(
        "url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_chars=8, only_live=True
    ),
    Detector(
        "opaque",
        r"[A-Za-z0-9+_-]{28,}",
        requires=r"^(?=.*[a-z][A-Z])(?=.*[0-9][A-Za-z])(?!sha\d+-)",
        only_live=True,
        evidence="looks",
        min_entropy=3.75,
    ),
)

# Keywords and character sequences that commonly indicate a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxxx|1234567|abcdefg"
_MIN_DISTINCT_CHARS = 5

# Keywords indicating a credential or a digest. The last one within _CONTEXT_CHARS on the value's line takes precedence.
_CREDENTIAL_CONTEXT_PATTERN = (
    r"pass(?:word|wd|phrase)|secret|token|credential|bearer|auth(?:orization)?(?![a-z])"
    r"""|(?:api|access|private|signing|encryption)[ _-]?key|key["']?\s*[:=]"""
)
_DIGEST_CONTEXT_PATTERN = r"commit|revision|checksum|digest|hash|fingerprint|integrity|sha-?\d|md5|crc|etag|uuid|base64"
_CONTEXT_CHARS = 48

# A value is treated as a name if at least this fraction of it consists of words.
_NAME_WORD, _NAME_SHARE = r"[A-Z]?[a-z]{3,}", 0.7

# Per-occurrence classes in ascending priority. A value gets the highest class of any occurrence in the corpus.
_VALUE_CLASSES = ("placeholder", "identifier", "live")


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and the thresholds for classifying a value as a copied example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def _find_matches(text: Column, detector: Detector, detector_idx: int) -> Column:
    """Return a detector's matches in order, with character and byte end offsets relative to the previous match's end."""

    def build_match_struct(entry: Column, index: Column) -> Column:
        gap, match = entry["gap"], entry["match"]
        return F.struct(
            F.lit(detector_idx).alias("detector"),
            index.alias("index"),
            F.length(match).alias("match_chars"),
            (F.length(gap) + F.length(match)).alias("step_chars"),
            (F.octet_length(gap) + F.octet_length(match)).alias("step_bytes"),
            entry["value"].alias("value"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
            (
                (F.length(entry["value"]) >= detector.min_chars)
                & entry["value"].rlike(detector.requires)
            ).alias("valid"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        values = F.regexp_extract_all(text, F.lit(detector.pattern), detector.group)
        entries = F.arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return F.when(
            F.size(matches) > 0, F.transform(entries, build_match_struct)
        ).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a value, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.try_divide(
            F.length(F.replace(value, character)), F.length(value)
        )
        return bind_once(probability, lambda p: acc - p * F.log2(p))

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _classify_value(detectors: Sequence[Detector]) -> Column:
    """Return the ``_VALUE_CLASSES`` index of a ``value``, given its ``detector`` and preceding text (``before``)."""
    value = F.col("value")
    detector_idx = F.col("detector")
    evidence = F.lit([detector.evidence for detector in detectors])[detector_idx]
    min_entropy = F.lit([float(detector.min_entropy) for detector in detectors])[
        detector_idx
    ]
    line = F.substring_index(F.regexp_replace("before", r"\s+\z", ""), "\n", -1)
    has_credential_context = line.rlike(
        f"(?i)(?:{_CREDENTIAL_CONTEXT_PATTERN})(?!.*(?:{_DIGEST_CONTEXT_PATTERN}))"
    )
    is_name_like = F.length(F.regexp_replace(value, _NAME_WORD, "")) <= (
        1 - _NAME_SHARE
    ) * F.length(value)
    is_opaque_token = (
        (evidence == "looks")
        & ~line.rlike(f"(?i){_DIGEST_CONTEXT_PATTERN}")
        & ~is_name_like
    )
    is_random = (
        value.rlike("[A-Za-z]")
        & value.rlike("[0-9]")
        & (_entropy(value) >= min_entropy)
    )
    is_placeholder = (
        F.size(F.array_distinct(F.split(value, ""))) < _MIN_DISTINCT_CHARS
    ) | value.rlike(_PLACEHOLDER_PATTERN)
    return (
        F.when(is_placeholder, _VALUE_CLASSES.index("placeholder"))
        .when(
            (evidence == "pattern")
            | ((has_credential_context | is_opaque_token) & is_random),
            _VALUE_CLASSES.index("live"),
        )
        .otherwise(_VALUE_CLASSES.index("identifier"))
    )


def _candidates(
    documents: DataFrame, detectors: Sequence[Detector], ownership: OwnershipConfig
) -> DataFrame:
    """Return one row per detector match. Invalid matches are included because later offsets depend on them."""
    keyed_documents = documents.select(
        document_key().alias("doc_key"),
        F.struct(F.col(ownership.owner).alias("name")).alias("owner"),
        F.struct(F.col(ownership.repository).alias("name")).alias("repository"),
        text_or_empty().alias("text"),
    )
    matches = F.concat(
        *[
            _find_matches(F.col("text"), detector, i)
            for i, detector in enumerate(detectors)
        ]
    )
    derived_columns = {
        "value_hash": F.sha2("value", 256),
        "value_bytes": F.octet_length("value"),
        "looks": _classify_value(detectors),
    }
    match_rows = keyed_documents.select(
        "doc_key", "owner", "repository", F.inline(matches)
    )
    return match_rows.withColumns(derived_columns).drop("value", "before")


def _classify_candidates(
    candidates: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Assign each value a verdict, counting its repositories and owners in stages to avoid skew on common values."""
    aggregations = [F.sum("matches").alias("matches"), F.max("looks").alias("looks")]
    value_stats = (
        candidates.filter("valid")
        .withColumn("matches", F.lit(1))
        .groupBy("value_hash", "owner", "repository")
        .agg(*aggregations)
        .groupBy("value_hash", "owner")
        .agg(F.count("*").alias("repositories"), *aggregations)
        .groupBy("value_hash")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
            *aggregations,
        )
    )
    has_many_owners = F.col("n_owners") >= ownership.example_owners
    is_example = has_many_owners & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = F.when(is_example, "example").otherwise(
        F.lit(list(_VALUE_CLASSES))[F.col("looks")]
    )
    return value_stats.withColumn("verdict", verdict).drop("looks")


def find_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    ownership: OwnershipConfig = OwnershipConfig(),
) -> DataFrame:
    """Scan each document's full text and return one row per finding. Findings of different kinds may overlap.

    Null and empty texts have no findings. Duplicate rows share their findings and do not increase the
    repository count. All null owners count as one owner, and an owner's null repositories as one repository.

    Returns:
        ``doc_id``, ``doc_key``, ``kind`` and its index in ``detectors`` (``detector``); the match's
        ``start`` and exclusive ``end`` in code points; the value's ``value_span`` in bytes and its
        ``value_hash``; the ``n_repositories`` and ``n_owners`` that contain the value; and its
        ``verdict``: ``example`` if widely copied; otherwise ``live`` if any occurrence meets its detector's
        ``evidence`` requirement; otherwise ``placeholder``, or ``identifier`` for hashes and numbers.
    """
    candidates = stored(_candidates(documents, detectors, ownership))
    cumulative_window = Window.partitionBy("doc_key", "detector").orderBy("index")
    end, last_byte = F.col("end"), F.col("last_byte")
    requires_live = F.col("detector").isin(
        [i for i, detector in enumerate(detectors) if detector.only_live]
    )
    verdicts = stored(_classify_candidates(candidates, ownership))
    matches_with_offsets = (
        candidates.drop("owner", "repository", "looks")
        .distinct()
        .withColumns(
            {
                "end": F.sum("step_chars").over(cumulative_window),
                "last_byte": F.sum("step_bytes").over(cumulative_window),
            }
        )
        .filter("valid")
    )
    return (
        JoinKeyDistribution.of(verdicts, "value_hash", "matches")
        .join(matches_with_offsets, verdicts, "value_hash", spread_by="doc_key")
        .filter(~requires_live | (F.col("verdict") == "live"))
        .select(
            "doc_key.doc_id",
            "doc_key",
            F.lit([detector.kind for detector in detectors])[F.col("detector")].alias(
                "kind"
            ),
            "detector",
            (end - F.col("match_chars")).alias("start"),
            end,
            span(last_byte - F.col("value_bytes"), last_byte).alias("value_span"),
            "value_hash",
            "n_repositories",
            "n_owners",
            "verdict",
        )
    )


def redact_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    ownership: OwnershipConfig = OwnershipConfig(),
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Redact the values in ``text`` that ``find_secrets`` classifies as ``live``, merging overlapping spans.

    All rows and columns are preserved, and text without a live value (including null) is unchanged.
    If there is an ``n_chars`` column, it is recomputed for redacted rows.
    """
    live_secrets = find_secrets(documents, detectors, ownership).filter(
        "verdict = 'live'"
    )
    spans_by_document = live_secrets.groupBy("doc_key").agg(
        F.collect_set("value_span").alias("spans")
    )
    spans = materialize_for_join(
        spans_by_document.withColumn("spans", merged(F.col("spans")))
    )
    joined = documents.select(
        document_key().alias("doc_key"), F.struct("*").alias("row")
    ).join(spans, "doc_key", "left")

    def update_row(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        if "n_chars" in documents.columns:
            row = row.withField(
                "n_chars", F.length(text).cast(documents.schema["n_chars"].dataType)
            )
        return row

    redacted = replace_spans(
        F.col("row.text").cast("binary"), F.col("spans"), replacement
    ).cast("string")
    row = F.when(F.col("spans").isNull(), F.col("row")).otherwise(
        bind_once(redacted, update_row)
    )
    return joined.select(F.inline(F.array(row)))
