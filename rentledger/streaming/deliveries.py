"""Read tables as file streams and publish each micro-batch exactly once."""

import json
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rentledger.errors import CheckpointError
from rentledger.sources.erp import Erp
from rentledger.sources.files import Location
from rentledger.sources.schema import Table
from rentledger.sources.scratch import materialized
from rentledger.sources.store import Store

DELIVERIES_PER_SEGMENT = 100
MERGES_PER_COMPACTION = 10
_BATCH_LABEL_PREFIX = "delivery-"
_LAST_BATCH_KEY = "last_delivery"
_STREAM_ID_KEY = "stream_id"

Compaction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_delivery: maximum number of files per table in each micro-batch.
        every: processing-time interval, such as ``"1 minute"``, at which to poll for new files
            until the query is stopped. If unset, the job exits after processing available files.
    """

    files_per_delivery: int = 1000
    every: str | None = None

    def read(self, erp: Erp, table: Table) -> DataFrame:
        """Read the table's files as a stream using its declared schema."""
        reader = erp.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_delivery
        )
        parent_dir, _, name = erp.files(table).rpartition("/")
        # Use a glob pattern so the path can be either a single file or a directory.
        return reader.schema(table.schema).parquet(f"{parent_dir}/{{{name}}}")

    def applied_to(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Return the writer with the configured trigger applied."""
        if self.every:
            return writer.trigger(processingTime=self.every)
        return writer.trigger(availableNow=True)


AVAILABLE_NOW = Pace()


def publish_micro_batches(
    stream_df: DataFrame,
    store: Store,
    table: str,
    write_batch: Callable[[DataFrame, str], None],
    pace: Pace,
    mode: str = "append",
    stateful: bool = True,
    compact: Mapping[str, Compaction] | None = None,
) -> None:
    """Run the stream, calling ``write_batch(batch_df, label)`` to store each micro-batch.

    The writes are published atomically with the batch ID and stream ID, which are recorded in the
    metadata of ``table``. A batch that Spark replays after a restart is therefore either entirely
    unpublished or skipped. Batch IDs are only meaningful within one checkpoint, so a missing or
    stale checkpoint is rejected.

    A ``stateful`` stream commits its state when a batch is evaluated. That must happen exactly
    once, even on replay, so its batches are materialized to a scratch table. ``compact`` maps table
    names to functions that reduce and sort the table's rows whenever segments are merged.
    """
    checkpoint = Location(store.spark, f"{store.folder}/_streams/{table}")
    _validate_checkpoint(checkpoint, store.notes(table))

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes(table).get(_LAST_BATCH_KEY, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise CheckpointError(
                f"{checkpoint.uri} is at delivery {batch_id}, {table} at {last_batch_id}"
            )
        with (
            materialized(store.spark, batch_df) if stateful else nullcontext(batch_df)
        ) as df:
            if batch_id > last_batch_id:
                write_batch(df, f"{_BATCH_LABEL_PREFIX}{batch_id}")
                _compact_small_segments(store, f"through-{batch_id}", compact or {})
                store.notes(table).update(
                    {
                        _LAST_BATCH_KEY: batch_id,
                        _STREAM_ID_KEY: _read_stream_id(checkpoint),
                    }
                )
                store.publish()

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(publish_batch)
    query = pace.applied_to(writer.option("checkpointLocation", checkpoint.uri)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_stream_id(checkpoint: Location) -> str | None:
    """Return the query ID that Spark assigned when it created this checkpoint, if any."""
    metadata_file = checkpoint / "metadata"
    return (
        json.loads(metadata_file.read_text())["id"] if metadata_file.exists() else None
    )


def _validate_checkpoint(
    checkpoint: Location, table_metadata: Mapping[str, int | str]
) -> None:
    if _LAST_BATCH_KEY in table_metadata:
        stream_id = _read_stream_id(checkpoint)
        has_last_offset = (
            checkpoint / f"offsets/{table_metadata[_LAST_BATCH_KEY]}"
        ).exists()
        is_valid = (
            table_metadata.get(_STREAM_ID_KEY, stream_id) == stream_id
            and has_last_offset
        )
    else:
        is_valid = not any(map(str.isdigit, (checkpoint / "commits").names()))
    if not is_valid:
        raise CheckpointError(
            f"{checkpoint.uri} is not the checkpoint that filled this target;"
            " restore that one, or stream into a new target"
        )


def _compact_small_segments(
    store: Store, label: str, compact: Mapping[str, Compaction]
) -> None:
    """Merge small segments so a long-running stream doesn't leave one directory per batch."""
    for table in store:
        segments = list(store.segments(table))
        small_segments = [
            name for name in segments if name.startswith(_BATCH_LABEL_PREFIX)
        ]
        if len(small_segments) >= DELIVERIES_PER_SEGMENT:
            needs_full_compaction = (
                table in compact
                and len(segments) - len(small_segments) >= MERGES_PER_COMPACTION
            )
            store.merge_segments(
                table,
                segments if needs_full_compaction else small_segments,
                label,
                compact.get(table),
            )
