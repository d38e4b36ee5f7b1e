"""Incremental trip load: raw trip files stream in, and each micro-batch is cleaned, staged and merged.

The file source tracks which files were processed in the checkpoint, and ``foreachBatch`` runs the batch load on
each micro-batch. A micro-batch's staging id is derived from the checkpoint, the batch number and its files, so when
Spark re-runs a batch after a stop (a batch is committed to the checkpoint only after our function returns), the re-run
first clears whatever that batch had staged, then stages and merges again; the insert-if-absent merge makes the
re-run add only what the stopped run had not. So a restart need not merge that batch before the re-run. Trips are
accepted however late their pickup is, so there is no watermark: the fact table itself, partitioned by pickup date, is
the record of which trips were seen.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.plans.loading import LoadResult, merge_batch, replay_staged_batches, stage_trips
from ridelake.sources.raw import read_trip_files
from ridelake.sources.tables import TripTables, ensure_tables, purge_batch, record_run, staged_batch_ids

_NAMESPACE = uuid.UUID("6f1f5bb2-3f0e-4d8a-9a43-1c2f9e0b7d51")


def stream_prefix(checkpoint: str) -> str:
    """What the staging batch ids of one stream start with."""
    return f"{uuid.uuid5(_NAMESPACE, checkpoint.rstrip('/'))}."


def epoch_batch_id(checkpoint: str, epoch_id: int, files: list[str]) -> str:
    """A staging batch id that is the same every time one micro-batch of one stream runs over the same files."""
    return stream_prefix(checkpoint) + str(uuid.uuid5(_NAMESPACE, "\n".join([str(epoch_id), *sorted(files)])))


# Raw bytes that a micro-batch takes unless a number of files is asked for.
BATCH_BYTES = 8 << 30
_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The paths of raw trip files arriving under ``source``. Their contents are not read here, so a folder may be
    empty at the start and mix layouts; see ``trip_files``."""
    reader = spark.readStream.format("binaryFile").schema(_FILE).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.load(source).select("path")


def file_paths(batch: DataFrame) -> list[str]:
    """The paths of a micro-batch of files, which are few."""
    return [r.path for r in batch.collect()]


def trip_files(batch: DataFrame) -> DataFrame | None:
    """The trips of a micro-batch of files, each read with its own layout; None if there are no files."""
    files = file_paths(batch)
    return read_trip_files(batch.sparkSession, files) if files else None


@dataclass
class IncrementalLoad:
    """A stream of raw trip files loaded into the fact table, micro-batch by micro-batch."""

    tables: TripTables
    checkpoint: str
    on_staged: Callable[[int, str], None] | None = None
    clock: Callable[[], dt.datetime] = dt.datetime.now
    # The most recent micro-batches' counters; every batch is also written to the run log table.
    results: deque = field(default_factory=lambda: deque(maxlen=1000))
    _replayed: bool = field(default=False, init=False)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark, files = batch.sparkSession, file_paths(batch)
        if not files:
            return
        batch_id = epoch_batch_id(self.checkpoint, epoch_id, files)
        purge_batch(spark, self.tables, batch_id)
        now = self.clock().replace(tzinfo=None)
        if not self._replayed:
            # What is left is of this stream but not run again, as its checkpoint was removed after a stop.
            if staged_batch_ids(spark, self.tables):
                replay_staged_batches(spark, self.tables, now)
            self._replayed = True
        staged = stage_trips(spark, read_trip_files(spark, files), self.tables, batch_id, now)
        if self.on_staged is not None:
            self.on_staged(epoch_id, batch_id)
        inserted = merge_batch(spark, self.tables, batch_id, now, staged.known_dates)
        purge_batch(spark, self.tables, batch_id)
        record_run(spark, self.tables, "stream", batch_id, staged.rows_read, staged.rows_kept, inserted, now)
        self.results.append((epoch_id, LoadResult(batch_id, staged.rows_read, staged.rows_kept, inserted, now)))

    def start(
        self, spark: SparkSession, source: str, max_files_per_trigger: int | None = None, available_now: bool = True
    ) -> StreamingQuery:
        """Start the stream. Batches stranded in staging by earlier stopped loads are merged and purged first, but for the
        micro-batch that this stream was stopped in, which Spark runs again."""
        ensure_tables(spark, self.tables)
        replay_staged_batches(spark, self.tables, self.clock(), leave=stream_prefix(self.checkpoint))
        # The stream writes through a session of its own; this one must not go on with the staged files that it has just listed.
        spark.catalog.refreshTable(self.tables.staging_name)
        writer = raw_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def stream_load_trips(
    spark: SparkSession,
    source: str,
    tables: TripTables,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_staged: Callable[[int, str], None] | None = None,
) -> IncrementalLoad:
    """Load the raw files available under ``source`` as a stream and wait until they are processed."""
    load = IncrementalLoad(tables, checkpoint, on_staged)
    query = load.start(spark, source, max_files_per_trigger)
    query.awaitTermination()
    return load
