"""A Parquet table updated incrementally from a file stream, with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.operators.changes import count_column_changes
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.storage import path_exists, read_text
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.feeds import Feed
from holdfast.streaming.key_index import KEYS_PER_FILE, stored_near, write_keys


class LostProgressError(RuntimeError):
    """Raised when a live table's checkpoint is lost and reprocessing its files would double-count rows."""


@dataclass(frozen=True)
class LiveTable:
    """The target table of a feed. Its checkpoint is stored in the same warehouse, under ``streams``.

    Each batch writes only its own merged rows as a new layer, and layers are merged on read. When
    ``fan_in`` layers contain the same number of batches they are compacted into one, so the layer
    count and write amplification grow only logarithmically.

    Deduplication keys are indexed with each layer, by month and key, in files of up to ``keys_per_file``
    keys. A batch reads only the files that may contain one of its keys. The Spark query is
    stateless, so late data is never dropped and memory use does not grow with history.
    """

    warehouse: Warehouse
    feed: Feed
    fan_in: int = 8
    keys_per_file: int = KEYS_PER_FILE

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("it takes at least two layers to merge")

    @cached_property
    def _schema(self) -> StructType:
        empty_df = self.warehouse.spark.read.schema(SCHEMAS[self.feed.source]).parquet()
        return self.feed.merge(self.feed.prepare(empty_df)).schema

    @property
    def _progress(self) -> str:
        """The name of the checkpoint folder for the current table version."""
        metadata = (
            self.warehouse.note(self.feed.table)
            if self.warehouse.has(self.feed.table)
            else {}
        )
        return metadata.get("progress", f"streams/{self.feed.table}")

    def _stream_id(self, progress: str) -> str | None:
        """Read the streaming query ID from the checkpoint. Batch IDs are unique only within a query."""
        spark = self.warehouse.spark
        path = f"{self.warehouse.folder(progress)}/metadata"
        return (
            json.loads(read_text(spark, path))["id"]
            if path_exists(spark, path)
            else None
        )

    def _state(self) -> tuple[tuple[str, int] | None, list[Sequence[int]]]:
        """Return the last batch's (query ID, batch ID) and each layer's (version, batch count), oldest first."""
        if (version := self.warehouse.version(self.feed.table)) is None:
            return None, []
        meta = self.warehouse.note(self.feed.table, version)
        return (meta["stream_id"], meta["batch_id"]), [
            *meta["earlier_layers"],
            (version, meta["batches"]),
        ]

    def _folders(self, layers: Sequence[Sequence[int]], part: str) -> list[str]:
        return [
            f"{self.warehouse.path(self.feed.table, version)}/{part}"
            for version, _ in layers
        ]

    def _read(
        self, layers: Sequence[Sequence[int]], part: str, schema: StructType
    ) -> DataFrame:
        return self.warehouse.spark.read.schema(schema).parquet(
            *self._folders(layers, part)
        )

    def _keys(self, df: DataFrame) -> DataFrame:
        event_time = F.col(self.feed.copy_time)
        month_index = F.coalesce(
            F.year(event_time) * 12 + F.month(event_time), F.lit(0)
        )
        return df.select(month_index.alias("key_month"), *self.feed.copy_key)

    def _without_copies(
        self, batch_df: DataFrame, layers: Sequence[Sequence[int]]
    ) -> DataFrame:
        if not layers:
            return batch_df.distinct()
        existing_keys_df = stored_near(
            self._keys(batch_df), self._folders(layers, "keys")
        )
        return batch_df.distinct().join(
            existing_keys_df, list(self.feed.copy_key), "left_anti"
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.feed.merge(self._read(self._state()[1], "rows", self._schema))

    def start(
        self, arrivals: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``arrivals``, resuming from the checkpoint.

        The query stops once it has caught up, unless a trigger ``interval`` is given. If the checkpoint is
        lost, feeds with a deduplication key reprocess all files; others raise ``LostProgressError``.
        """
        (last_batch, _), progress = self._state(), self._progress
        if (
            last_batch
            and last_batch[0] != self._stream_id(progress)
            and not self.feed.copy_key
        ):
            raise LostProgressError(
                f"restore {self.warehouse.folder(progress)}, or rebuild {self.feed.table}"
            )
        reader = self.warehouse.spark.readStream.schema(SCHEMAS[self.feed.source])
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            arrivals
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.warehouse.folder(progress))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, arrivals: str, files_per_batch: int = 1000) -> DataFrame:
        """Ingest the files that have arrived since the last run and return the table."""
        self.start(arrivals, files_per_batch).awaitTermination()
        return self.read()

    def rebuild(self, arrivals: str) -> DataFrame:
        """Rebuild the table from all files in ``arrivals``; later runs resume from the new checkpoint.

        Use this after checkpoint loss, file removal or rule changes. All files are processed in one batch
        with a separate checkpoint, so a failure or an empty folder leaves the table unchanged.
        """
        progress = f"streams/{self.feed.table}_{uuid4().hex[:8]}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._add_layer(
                batch_df, batch_id, progress, self._state()[1] if batch_id else []
            )

        stream_df = self.warehouse.spark.readStream.schema(
            SCHEMAS[self.feed.source]
        ).parquet(arrivals)
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        writer.start(
            checkpointLocation=self.warehouse.folder(progress)
        ).awaitTermination()
        return self.read()

    def reconcile(self, extract_df: DataFrame) -> DataFrame:
        """Compare the table with a recomputation from a full source extract, using ``count_column_changes``.

        Missed deliveries show up as ``added`` keys or ``changed`` values.
        """
        feed = self.feed
        recomputed_df = feed.merge(
            feed.prepare(extract_df.distinct() if feed.copy_key else extract_df)
        )
        return count_column_changes(self.read(), recomputed_df, feed.key)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table. Replaying the latest batch is a no-op.

        A layer's rows, keys and batch ID are committed atomically. When Spark replays a batch after
        a crash, it is skipped if already committed and rewritten otherwise.
        """
        progress, (last_batch, layers) = self._progress, self._state()
        if (self._stream_id(progress), batch_id) != last_batch:
            self._add_layer(batch_df, batch_id, progress, layers)

    def _add_layer(
        self,
        batch_df: DataFrame,
        batch_id: int,
        progress: str,
        layers: Sequence[Sequence[int]],
    ) -> None:
        feed, num_retained, num_batches, num_to_compact = (
            self.feed,
            len(layers),
            1,
            self.fan_in - 1,
        )
        while (
            num_retained >= num_to_compact
            and layers[num_retained - num_to_compact][1] == num_batches
        ):
            num_retained, num_batches = (
                num_retained - num_to_compact,
                num_batches * self.fan_in,
            )
        batch_metadata = {
            "progress": progress,
            "stream_id": self._stream_id(progress),
            "batch_id": batch_id,
        }
        metadata = {
            **batch_metadata,
            "batches": num_batches,
            "earlier_layers": layers[:num_retained],
        }

        new_rows_df = (
            self._without_copies(batch_df, layers).persist()
            if feed.copy_key
            else batch_df
        )
        try:
            with self.warehouse.new_version(
                feed.table, metadata, [version for version, _ in layers[:num_retained]]
            ) as path:
                merged_df = feed.merge(feed.prepare(new_rows_df))
                if layers_to_compact := layers[num_retained:]:
                    merged_df = feed.merge(
                        merged_df.unionByName(
                            self._read(layers_to_compact, "rows", self._schema)
                        )
                    )
                merged_df.write.parquet(f"{path}/rows")
                if feed.copy_key:
                    keys_df = self._keys(new_rows_df)
                    keys_df = keys_df.unionByName(
                        self._read(layers_to_compact, "keys", keys_df.schema)
                    )
                    write_keys(keys_df, f"{path}/keys", self.keys_per_file)
        finally:
            new_rows_df.unpersist()
