"""The idempotent load of raw trips into the fact table, through staging.

One load run has three steps:

1. **Stage**: scan the raw source (only the eight trip columns), clean, check the fact contract and append the
   cleaned rows to staging under one batch id. Read, Kept and the batch's pickup dates are observed on this same
   pass. A row that breaks the contract fails the job before any file is committed, so the fact table is never
   touched.
2. **Merge**: read the batch back (partition pruning on the batch id), keep one row per (pickup_date, trip_key),
   anti-join with the fact keys of the batch's pickup dates only, and append the rest with the run's ingested_at.
   The dedup's hash partitioning is reused by the anti-join, so the batch is shuffled once; Inserted is observed
   during the write.
3. **Purge**: overwrite the batch's staging partition with no rows, and log the run's counters.

A re-run inserts nothing, and any split of the input into runs gives the same fact table, because a key present
in the fact table is never inserted again and existing rows are never updated. A run stopped between staging and
merge leaves its batch in staging, where replay_staged_batches merges and purges it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import cleaning, staging
from ridelake.operators.contract import FactContractViolation, enforce_contract, null_required
from ridelake.schemas import CLEAN_COLUMNS
from ridelake.sources.raw import trip_columns
from ridelake.sources.tables import (
    TripTables,
    append_fact_rows,
    append_staging_rows,
    check_batch_id,
    ensure_tables,
    purge_batch,
    read_fact,
    read_staging,
    record_run,
    recover_partitions,
    staged_batch_ids,
)


@dataclass(frozen=True)
class StageResult:
    rows_read: int
    rows_kept: int
    pickup_dates: list

    @property
    def known_dates(self) -> list | None:
        """The staged pickup dates, or None when none were observed: then the staged batch itself must say."""
        return self.pickup_dates or None


@dataclass(frozen=True)
class LoadResult:
    batch_id: str
    rows_read: int
    rows_kept: int
    rows_inserted: int
    ingested_at: dt.datetime


def timestamp_literal(value: dt.datetime):
    """A wall-clock timestamp_ntz literal, independent of the session and system time zones."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _now(now: dt.datetime | None) -> dt.datetime:
    return (now or dt.datetime.now()).replace(tzinfo=None)


def _observed(obs: Observation) -> dict:
    try:
        return obs.get or {}
    except Exception as exc:
        if "toPyRow" in str(exc) or "assertion failed" in str(exc):
            return {}
        raise


def _count(obs: Observation) -> int:
    """The observed row count. When the optimizer proved the observed rows empty and dropped the observing node,
    Spark reports an empty metrics row, which means no rows."""
    try:
        got = obs.get
    except Exception as exc:
        if "toPyRow" in str(exc) or "assertion failed" in str(exc):
            return 0
        raise
    return int((got or {}).get("rows", 0) or 0)


def contract_error(exc: Exception) -> Exception:
    text = str(exc)
    if "fact contract violated" in text:
        reason = text.split("fact contract violated:", 1)[1].split("\n", 1)[0].strip()
        return FactContractViolation(f"fact contract violated: {reason}")
    return exc


def stage_trips(
    spark: SparkSession,
    raw: DataFrame,
    tables: TripTables,
    batch_id: str,
    loaded_at: dt.datetime,
) -> StageResult:
    """Clean raw trips and append them to staging under one batch id.

    Returns the rows read and kept and the distinct pickup dates staged (one per calendar day), all observed on
    the staging write itself.
    """
    read_obs, kept_obs = Observation("read"), Observation("kept")
    counted = trip_columns(raw).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    rows = cleaning.passing(cleaning.check_trips(counted)).observe(
        kept_obs, F.count(F.lit(1)).alias("rows"), F.collect_set("pickup_date").alias("dates")
    )
    typed = cleaning.to_clean_types(enforce_contract(rows))
    staged = typed.select(
        *CLEAN_COLUMNS,
        F.lit(check_batch_id(batch_id)).alias("load_batch_id"),
        timestamp_literal(loaded_at).alias("loaded_at"),
    )
    try:
        append_staging_rows(staged, tables)
    except PySparkException as exc:
        raise contract_error(exc) from exc
    dates = sorted(d for d in (_observed(kept_obs).get("dates") or []) if d is not None)
    return StageResult(_count(read_obs), _count(kept_obs), dates)


def pickup_dates(rows: DataFrame) -> list:
    """The distinct pickup dates of some rows: one value per calendar day, so a short list."""
    return sorted(r[0] for r in rows.select("pickup_date").distinct().collect() if r[0] is not None)


def insert_absent(
    spark: SparkSession, rows: DataFrame, tables: TripTables, ingested_at: dt.datetime, dates: list | None = None
) -> int:
    """Append rows whose (pickup_date, trip_key) the fact table lacks, one per key; returns the number inserted.

    The fact side is pruned to the pickup dates the rows carry (computed here unless given).
    """
    if dates is None:
        dates = pickup_dates(rows)
    if not dates:
        return 0
    keys = read_fact(spark, tables).where(F.col("pickup_date").isin(dates)).select(*cleaning.TRIP_IDENTITY)
    new = cleaning.dedup_trips(rows, cleaning.TRIP_IDENTITY).join(keys, [*cleaning.TRIP_IDENTITY], "left_anti")
    obs = Observation("inserted")
    out = new.select(*CLEAN_COLUMNS, timestamp_literal(ingested_at).alias("ingested_at"))
    append_fact_rows(out, tables, obs)
    return _count(obs)


def merge_batch(
    spark: SparkSession, tables: TripTables, batch_id: str, ingested_at: dt.datetime, dates: list | None = None
) -> int:
    """Insert-if-absent of one staged batch into the fact table; returns the number of rows inserted.

    ``dates`` are the batch's pickup dates when already known (from staging); otherwise they are read.
    """
    batch = read_staging(spark, tables).where(F.col("load_batch_id") == F.lit(check_batch_id(batch_id)))
    return insert_absent(spark, batch.select(*CLEAN_COLUMNS), tables, ingested_at, dates)


def load_trips(
    spark: SparkSession,
    raw: DataFrame,
    tables: TripTables,
    now: dt.datetime | None = None,
    batch_id: str | None = None,
    on_staged: Callable[[str], None] | None = None,
) -> LoadResult:
    """Clean raw trips and load them idempotently into the fact table; returns the run's counters.

    ``raw`` is any DataFrame with the eight trip columns by name (typed, text or an older layout). ``now`` fixes
    the run's loaded_at and ingested_at; ``on_staged`` is called with the batch id between staging and merge.
    """
    ensure_tables(spark, tables)
    when = _now(now)
    batch = batch_id or str(uuid.uuid4())
    staged = stage_trips(spark, raw, tables, batch, when)
    if on_staged is not None:
        on_staged(batch)
    inserted = merge_batch(spark, tables, batch, when, staged.known_dates)
    purge_batch(spark, tables, batch)
    record_run(spark, tables, "load", batch, staged.rows_read, staged.rows_kept, inserted, when)
    return LoadResult(batch, staged.rows_read, staged.rows_kept, inserted, when)


def replay_staged_batches(
    spark: SparkSession, tables: TripTables, now: dt.datetime | None = None, leave: str | None = None
) -> int:
    """Merge every batch stranded in staging into the fact table, then purge those batches.

    Batches whose id starts with ``leave`` stay in staging, for a load that will run them again itself.

    Keys are taken as stored. For a key staged by several batches, the earliest batch's row wins. A staged row with
    a null in a column the fact requires fails the run before anything is written. Returns the rows inserted.
    """
    ensure_tables(spark, tables)
    recover_partitions(spark, tables)
    when = _now(now)
    batches = [b for b in staged_batch_ids(spark, tables) if leave is None or not b.startswith(leave)]
    if not batches:
        return 0
    staged = read_staging(spark, tables).where(F.col("load_batch_id").isin(batches))
    bad = staged.where(null_required()).limit(1).count()
    if bad:
        raise FactContractViolation("fact contract violated: a staged row has a null in a required column")
    # These rows have distinct keys that the fact table lacks, so they are appended as they are.
    rows = staging.unmerged_staged_trips(staged, read_fact(spark, tables))
    written = Observation("inserted")
    append_fact_rows(rows.withColumn("ingested_at", timestamp_literal(when)), tables, written)
    inserted = _count(written)
    for b in batches:
        purge_batch(spark, tables, b)
    record_run(spark, tables, "replay", ",".join(batches), 0, 0, inserted, when)
    return inserted


def adopt_fact_rows(spark: SparkSession, tables: TripTables, fact_rows: DataFrame) -> None:
    """Append already-loaded fact rows as they are, ingested_at included (e.g. to move a fact table)."""
    ensure_tables(spark, tables)
    append_fact_rows(fact_rows, tables)


def adopt_staging_rows(spark: SparkSession, tables: TripTables, staging_rows: DataFrame) -> None:
    """Append already-staged rows as they are (e.g. to move a staging table)."""
    ensure_tables(spark, tables)
    append_staging_rows(staging_rows, tables)


def import_staging_text(
    spark: SparkSession, tables: TripTables, folder: str, now: dt.datetime | None = None
) -> dt.datetime:
    """Bulk-load staged rows from bulk-load text files into the staging table; returns the load's loaded_at.

    A value that does not fit its column fails the job, and with it the whole append.
    """
    from ridelake.sources.delimited import parse_staging_text

    ensure_tables(spark, tables)
    when = _now(now)
    try:
        append_staging_rows(parse_staging_text(spark, folder, when), tables)
    except PySparkException as exc:
        raise ValueError(f"staging text does not fit the staging table: {str(exc).splitlines()[0]}") from exc
    return when


__all__ = [
    "LoadResult",
    "adopt_fact_rows",
    "adopt_staging_rows",
    "import_staging_text",
    "insert_absent",
    "load_trips",
    "merge_batch",
    "replay_staged_batches",
    "StageResult",
    "stage_trips",
]
