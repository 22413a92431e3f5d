"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Write option that controls whether a _SUCCESS marker is created on commit.
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# Folders created by this process and not yet released. No other path is ever deleted.
_owned_folders: set[str] = set()

# Scratch folders of the innermost active ``scratch_scope``.
_scratch_scope_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(
    spark: SparkSession, folder: str, only_folders: bool = False
) -> list[str]:
    """Return the file and subfolder names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return [
        entry.getPath().getName()
        for entry in entries
        if not only_folders or entry.isDirectory()
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_file_metadata(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of every file at or under ``path``, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    metadata = []
    while files.hasNext():
        file = files.next()
        metadata.append(
            (file.getPath().toString(), file.getLen(), file.getModificationTime())
        )
    return sorted(metadata)


def reserve_folder(spark: SparkSession, folder: str) -> str:
    """Register a path that does not exist yet as owned by this process, allowing ``release`` to delete it."""
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    _owned_folders.add(folder)
    return folder


def release(spark: SparkSession, folder: str) -> bool:
    """Recursively delete a folder if this process owns it, and return whether it was deleted."""
    if folder not in _owned_folders:
        return False
    _owned_folders.discard(folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    return fs.delete(hadoop_path, True)


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether the input files are too few and too small for Spark to give every core a task."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return False
    resolved_paths = (_resolve_hadoop_path(spark, unquote(file)) for file in files)
    cumulative_sizes = accumulate(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return all(size < num_cores * _MIN_SPLIT_BYTES for size in cumulative_sizes)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism. Use before expensive work when ``has_low_parallelism`` is true."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, using an explicit count so that AQE does not coalesce small partitions."""
    return df.repartition(shuffle_tasks(df.sparkSession), *keys)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="holdfast-")
    sc.setCheckpointDir(temp_folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_folder)
    fs.deleteOnExit(hadoop_path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing ``scratch_scope`` ends, or else when the application does.
    """
    folder = reserve_folder(
        spark, f"{_get_checkpoint_root(spark).rstrip('/')}/holdfast-{uuid4().hex}"
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scope_folders := _scratch_scope_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders this thread creates in the block when it exits, even on error.

    Write any data needed afterwards to a folder created outside the block.
    """
    folders: list[str] = []
    token = _scratch_scope_folders.set(folders)
    try:
        yield
    finally:
        _scratch_scope_folders.reset(token)
        for folder in folders:
            release(spark, folder)


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a shared checkpoint directory is set so iterative Spark ML algorithms can truncate lineage."""
    root = _get_checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, so it is computed only once.

    Unlike a cache, this survives executor loss. Unlike an RDD checkpoint, it supports downstream
    column pruning and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    frame.write.option(_SUCCESS_MARKER_CONF, False).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
