"""Run corpus stages sequentially with checkpoints, so that a failed run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.corpus import shuffle_cleanup
from holdfast.sources.storage import list_file_metadata, release, scratch_scope
from holdfast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A (name, transform) pair. The transform takes the session, the documents and the source table directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def compute_input_digest(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a digest that changes whenever a file at or under any of the paths is added, removed or rewritten."""
    return sha256(
        json.dumps([list_file_metadata(spark, path) for path in paths]).encode()
    ).hexdigest()


def run_stages(
    stages: Sequence[Stage],
    documents: DataFrame,
    data_dir: str,
    warehouse: Warehouse,
    inputs: str = "",
) -> DataFrame:
    """Checkpoint each stage's output under its name, pass it to the next stage and return the final output.

    The run resumes after the latest checkpoint with the same ``inputs`` (e.g. from ``compute_input_digest``)
    and the same stage names up to that point. Rename a stage when its logic changes to invalidate its checkpoint.

    A stage's scratch tables are released when it finishes, and its output once the next stage's is
    written, so a run holds at most two stages' output. Checkpoints from earlier runs are left in place.
    """
    spark = warehouse.spark
    names = [name for name, _ in stages]
    if len(set(names)) < len(names):
        raise ValueError("every stage needs a name of its own")
    metadata = {
        name: {"inputs": inputs, "stages": names[:count]}
        for count, name in enumerate(names, 1)
    }
    completed = [
        name
        for name in names
        if warehouse.has(name) and warehouse.note(name) == metadata[name]
    ]
    if completed:
        logger.info("going on after the stored stage %s", completed[-1])
        documents, stages = (
            warehouse.read(completed[-1]),
            stages[names.index(completed[-1]) + 1 :],
        )

    previous_path = None
    for name, stage in stages:
        logger.info("running the stage %s", name)
        with scratch_scope(spark):
            output = stage(spark, documents, data_dir)
            with shuffle_cleanup(spark):
                documents = warehouse.replace(
                    name, output, metadata[name], compression="zstd"
                )
        if previous_path:
            release(spark, previous_path)
        previous_path = warehouse.path(name)
    return documents
