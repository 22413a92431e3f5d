"""Predefined reports, each applying one operator to a full corpus stored as a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``conversations`` (``conv_id``, ``turn``, ``role``,
``text``). Reports return one row per document unless noted otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.chat import (
    Vocabulary,
    compute_conversation_digests,
    format_conversations,
    decode_turns,
)
from holdfast.llm.collocations import top_collocations
from holdfast.llm.corpus import document_key, in_fold, stored
from holdfast.llm.decontamination import build_contamination_report
from holdfast.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from holdfast.llm.language_model import score_texts
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.mixing import SourceMixer
from holdfast.llm.positional_index import build_index
from holdfast.llm.quality_classifier import quality_score, train_classifier
from holdfast.llm.quality_rules import apply_rules, learn_rules
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.secret_scan import STRICT_DETECTORS, find_secrets
from holdfast.llm.simhash import find_simhash_groups
from holdfast.llm.spans import total_span_length
from holdfast.llm.token_alignment import (
    COUNT_COLUMNS,
    TokenizerPair,
    align_tokens,
    count_links,
    with_link_agreement,
)
from holdfast.sources.storage import has_low_parallelism, ensure_parallelism

# Standard data mix: weights assigned to sources round-robin, a budget of 150% of the corpus, at most two epochs.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2

# The size of 50 three-letter words, each followed by a space.
PASSAGE_BYTES = 200


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-intensive work, repartitioning if the file layout would leave cores idle."""
    documents = read_table(spark, data_dir, "documents")
    return (
        ensure_parallelism(documents) if has_low_parallelism(documents) else documents
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def standard_mix_plan(mixer: SourceMixer) -> DataFrame:
    return mixer.plan(mixer.weights_in_turn(MIX_WEIGHTS), [MIX_BUDGET], MIX_EPOCHS)


def _format_distinct_values(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score each document. One third is ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    labels = read_quality_labels(spark, data_dir).filter(~held_out)
    network = train_classifier(read_table(spark, data_dir, "documents"), labels)
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(network).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by name (``base_labels``) and by name or notice text (``labels``).

    ``n_base``, ``first_word`` and ``last_word`` give the count and positions of name mentions. ``score``
    is 1 if a license is named, otherwise the highest containment of a matching notice, or 0 if none match.
    """
    mentions = F.col("named")
    notices = F.col("notices")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        _format_distinct_values(mentions["label"]).alias("base_labels"),
        _format_distinct_values(F.concat(mentions["label"], notices["label"])).alias(
            "labels"
        ),
        F.greatest(
            F.signum(F.size(mentions)), F.array_max(notices["containment"])
        ).alias("score"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(4, 0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report removal counts and a digest of the remaining text.

    A repeated passage of about 50 words is too short to be removed, so the last two columns
    report repeats of at least ``PASSAGE_BYTES`` bytes.
    """
    documents = read_table(spark, data_dir, "documents")
    return remove_repeats(documents, length=400, passage_length=PASSAGE_BYTES).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        total_span_length(F.col("passages")).alias("n_passage_bytes"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which items they match."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return build_contamination_report(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(_format_distinct_values(F.col("items")), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main statistics and whether it passes the fixed and learned quality rules."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = apply_rules(
        documents, learn_rules(documents, read_quality_labels(spark, data_dir))
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *stat_columns, "base_failed", "kept", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus. One seventh is ``held_out`` from training."""
    held_out = in_fold(7, 2)
    scored_df = score_texts(
        read_table(spark, data_dir, "documents"), training=~held_out
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.drop("doc_id").columns
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's potential credentials as ``kind:start:end``, counting live ones and copied examples.

    The per-kind counts and ``base_sha256`` cover the strict detectors, regardless of verdict.
    """
    documents = read_table(spark, data_dir, "documents")
    findings_df = find_secrets(read_documents(spark, data_dir))
    finding = F.struct(
        "start",
        "detector",
        "kind",
        "verdict",
        F.concat_ws(":", "kind", "start", "end").alias("place"),
    )
    findings_by_doc = findings_df.groupBy("doc_key").agg(
        F.sort_array(F.collect_list(finding)).alias("found")
    )
    findings_col = F.coalesce("found", F.array())
    strict_kinds = [detector.kind for detector in STRICT_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter(findings_col, lambda x: x[field].isin(*values))

    return (
        documents.select("doc_id", document_key().alias("doc_key"))
        .join(stored(findings_by_doc), "doc_key", "left")
        .select(
            "doc_id",
            *[
                F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
                for kind in strict_kinds
            ],
            F.sha2(
                F.array_join(filter_findings("kind", *strict_kinds)["place"], ","), 256
            ).alias("base_sha256"),
            F.array_join(findings_col["place"], ",").alias("spans"),
            F.size(filter_findings("verdict", "live")).cast("long").alias("n_live"),
            F.size(filter_findings("verdict", "example"))
            .cast("long")
            .alias("n_examples"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the standard mix, including repeats, and its source's target."""
    mixer = SourceMixer.of(read_table(spark, data_dir, "documents"))
    allocated_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixer.allocation(standard_mix_plan(mixer)).select(
        "doc_id", "size", "source_size", "target", allocated_words
    )


def chat_round_trip(
    spark: SparkSession,
    data_dir: str,
    extra_turns: DataFrame | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Encode the conversations and any ``extra_turns``, decode the token IDs and masks, and return a digest of each."""
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    if extra_turns is not None:
        turns = turns.union(extra_turns.select(*turns.columns))
    vocabulary = Vocabulary.load(vocabulary_path)
    return compute_conversation_digests(
        decode_turns(format_conversations(turns, vocabulary), vocabulary)
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its connected component (Hamming distance <= 2)."""
    groups = find_simhash_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output for each document and report how common its alignment links are in the corpus.

    ``groups_sha256`` is the digest of the aligned token IDs, or an empty string if the document has no tokens.
    """
    aligned_df = align_tokens(
        read_documents(spark, data_dir),
        TokenizerPair.load(a_path, b_path),
        ["groups", "links"],
    )
    digest = (
        F.when(F.col("n_a") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned_df = stored(aligned_df.select("doc_id", *COUNT_COLUMNS, digest, "links"))
    agreement_df = with_link_agreement(aligned_df, count_links(aligned_df))
    return agreement_df.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations that occur at least 10 times."""
    return top_collocations(
        read_documents(spark, data_dir), per_language=2_000, min_count=10, max_words=3
    )
