"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.session import conf_enabled
from holdfast.sources.storage import create_scratch_folder, scratch_scope

# Two definitions of a word: a run of anything but ASCII whitespace, or a run of lowercase letters,
# digits and non-ASCII characters.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Maximum number of keys and spans to broadcast, which keeps the broadcast under 100 MB.
MAX_BROADCAST_ENTRIES = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return the document join key. It is never null and matches only on the same id and text.

    Its type is exactly that of a materialized key. Otherwise a join would insert a cast and reshuffle
    rows that are already partitioned by the key.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(DOC_KEY_TYPE)


def select_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select each row's ``doc_key`` and its ``text`` as UTF-8 bytes."""
    return documents.select(document_key().alias("doc_key"), text_bytes().alias("text"))


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected`` on ``doc_key``, preserving all columns."""
    keys = materialize_for_join(rejected.select("doc_key").distinct())
    return documents.join(keys, document_key() == keys["doc_key"], "left_anti")


def doc_id_sort_key() -> Column:
    """Return a sort key that orders rows by the id in their ``doc_key``, nulls last."""
    return F.struct(F.col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key")


def keep_first_per_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per ``doc_key`` flagged ``is_first`` in ``groups``, which has one row per document.

    For duplicates with the same id and text, the remaining columns break the tie. Only those rows
    are aggregated; all others are filtered by key.
    """
    key_counts = groups.groupBy("doc_key", "is_first").count()
    duplicate_keys = stored(key_counts.filter("count > 1 OR NOT is_first"))
    unique_docs = exclude_documents(documents, duplicate_keys)
    if (tied_keys := duplicate_keys.filter("is_first").select("doc_key")).isEmpty():
        return unique_docs
    keyed_rows = documents.select(
        document_key().alias("doc_key"), F.struct("*").alias("row")
    )
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    deduplicated = (
        keyed_rows.join(apply_join_hint(tied_keys), "doc_key", "left_semi")
        .groupBy("doc_key")
        .agg(first_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it inside a loop over an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each finished write deletes its shuffle files, which can be as large as the corpus."""
    return conf_enabled(spark, _SHUFFLE_CLEANUP_CONF)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/rows"
    with shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and read it back.

    This truncates the lineage: losing an executor cannot trigger recomputation, so generated row numbers are stable.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``compute`` and clean up its intermediate tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), folder)


def apply_join_hint(df: DataFrame) -> DataFrame:
    """Add a hint for joining a narrow, materialized DataFrame with a corpus-sized table.

    Size is measured as rows plus array elements. A small DataFrame is broadcast to avoid shuffling
    the large table; anything bigger uses a sort-merge join.
    """
    array_sizes = [
        F.array_size(field.name)
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    n_entries = (
        df.agg(F.sum(sum(map(F.zeroifnull, array_sizes), F.lit(1)))).first()[0] or 0
    )
    return df.hint("broadcast" if n_entries <= MAX_BROADCAST_ENTRIES else "merge")


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize one narrow row per affected text and call ``apply_join_hint`` for a join with the corpus."""
    return apply_join_hint(stored(df))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows with ``text`` (bytes), ``label`` (0 or 1) and a random ``draw``.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels are dropped, and duplicate ids keep
    their minimum label and text. Ids are sampled first, so only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(F.col("label").cast("boolean").cast("int")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label", "draw")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
