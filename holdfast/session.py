"""Spark session configuration and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance only, not results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Above this many fields, whole-stage codegen slows a stage down. Spark's default limit is 100.
MAX_CODEGEN_FIELDS = 50

# Controls whether a join reshuffles inputs that are partitioned by a subset of the join keys.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# Maps (session, setting) to the original value, with one entry per active ``switched_to`` context.
_conf_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_conf_lock = Lock()


def build_session(
    name: str = "holdfast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def switched_to(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap across threads, the last to exit restores it."""
    with _conf_lock:
        restore_stack = _conf_overrides.setdefault((spark, setting), [])
        restore_stack.append(
            restore_stack[0] if restore_stack else spark.conf.get(setting)
        )
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_lock:
            original_value = restore_stack.pop()
            if not restore_stack:
                del _conf_overrides[spark, setting]
                spark.conf.set(setting, original_value)


def conf_enabled(spark: SparkSession, setting: str) -> AbstractContextManager[None]:
    return switched_to(spark, setting, "true")


def wide_table_mode(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that disables whole-stage codegen for wide tables.

    Whole-stage codegen fuses a stage's operators into one method, which for wide rows gets too large
    for the JVM to compile efficiently. In this context, operators on wide rows run separately.
    """
    return switched_to(spark, "spark.sql.codegen.maxFields", str(MAX_CODEGEN_FIELDS))


def copartition_mode(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for planning and computing monthly panels with co-partitioned joins.

    In this context, a join on ID and month skips the shuffle if its inputs are partitioned by ID
    alone. Do not run salted joins in it, because the shuffle on the salt could be skipped too.
    """
    return switched_to(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")


def is_copartition_mode(spark: SparkSession) -> bool:
    return spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF) == "false"


def copartition_by_key(df: DataFrame, key: Column | str) -> DataFrame:
    """In ``copartition_mode``, repartition by ``key`` once for all downstream aggregations, joins and windows.

    Use only for tables whose rows per key are bounded by the calendar, not for event tables. Outside
    that mode the next join would reshuffle anyway, so ``df`` is returned unchanged.
    """
    return df.repartition(key) if is_copartition_mode(df.sparkSession) else df


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, so that many short Spark stages share the cluster.

    Results preserve the order of ``items``. Any exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
