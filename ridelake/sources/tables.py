"""The fact and staging tables: Parquet tables in the session catalog, stored under one shared location.

* The fact table is partitioned by ``pickup_date``: report date filters and the load's key lookup prune to the
  days they touch. Its licence column is VARCHAR(10), which Spark enforces on write.
* The staging table is partitioned by ``load_batch_id``: one partition per staged batch, so a batch is selected by
  partition pruning and purged by overwriting its partition with no rows.

Creating the tables is idempotent and re-registers existing data, so any session can open tables another
session wrote. All writes go through the catalog (INSERT INTO / INSERT OVERWRITE), never through file paths.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.compacted import follow_compactions
from ridelake.sources.fs import make_dirs
from ridelake.schemas import FACT_COLUMNS, FACT_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA, ddl

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.:-]+$")


@dataclass(frozen=True)
class TripTables:
    """Where the fact and staging tables live: a shared folder plus catalog names."""

    location: str
    database: str = "trips"
    fact: str = "fact_trips"
    staging: str = "staging_trips"
    runs: str = "load_runs"

    def __post_init__(self):
        for n in (self.database, self.fact, self.staging, self.runs):
            if not _NAME.match(n):
                raise ValueError(f"not a plain table or database name: {n!r}")

    @property
    def fact_name(self) -> str:
        return f"`{self.database}`.`{self.fact}`"

    @property
    def staging_name(self) -> str:
        return f"`{self.database}`.`{self.staging}`"

    @property
    def runs_name(self) -> str:
        return f"`{self.database}`.`{self.runs}`"

    @property
    def runs_path(self) -> str:
        return f"{self.location.rstrip('/')}/{self.runs}"

    @property
    def fact_path(self) -> str:
        return f"{self.location.rstrip('/')}/{self.fact}"

    @property
    def compacted_path(self) -> str:
        return f"{self.fact_path}_compacted"

    @property
    def staging_path(self) -> str:
        return f"{self.location.rstrip('/')}/{self.staging}"


def _quote_path(path: str) -> str:
    if "'" in path or "\\" in path:
        raise ValueError(f"unsupported character in table location: {path!r}")
    return path


# Bytes of a row group in staging. One task reads a row group, and a large raw file may be staged as a single file, so
# small groups let the merge share a batch among tasks.
STAGED_GROUP_BYTES = 8 << 20


def ensure_tables(spark: SparkSession, tables: TripTables) -> None:
    """Create the database, staging and fact tables if missing; safe to repeat."""
    # The database's own folder sits beside the tables, not in the session's default warehouse folder.
    db_path = _quote_path(f"{tables.location.rstrip('/')}/_databases/{tables.database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{tables.database}` LOCATION '{db_path}'")
    created = []
    had_data = {path: make_dirs(spark, path) for path in (tables.staging_path, tables.fact_path)}
    if not spark.catalog.tableExists(f"{tables.database}.{tables.staging}"):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {tables.staging_name} ({ddl(STAGING_SCHEMA)}) USING parquet "
            f"OPTIONS ('parquet.block.size' = '{STAGED_GROUP_BYTES}') "
            f"PARTITIONED BY (load_batch_id) LOCATION '{_quote_path(tables.staging_path)}'"
        )
        created.append((tables.staging_name, tables.staging_path))
    if not spark.catalog.tableExists(f"{tables.database}.{tables.fact}"):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {tables.fact_name} ({ddl(FACT_SCHEMA, varchar_licence=True)}) "
            f"USING parquet PARTITIONED BY (pickup_date) LOCATION '{_quote_path(tables.fact_path)}'"
        )
        created.append((tables.fact_name, tables.fact_path))
    for name, path in created:
        if had_data[path]:
            _recover_partitions(spark, name)
    if not spark.catalog.tableExists(f"{tables.database}.{tables.runs}"):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {tables.runs_name} ({RUNS_DDL}) USING parquet "
            f"LOCATION '{_quote_path(tables.runs_path)}'"
        )
    for name, path in (
        (tables.staging_name, tables.staging_path),
        (tables.fact_name, tables.fact_path),
        (tables.runs_name, tables.runs_path),
    ):
        _check_location(spark, name, path)
    follow_compactions(spark, tables.fact_name, tables.compacted_path)


def _plain(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _check_location(spark: SparkSession, name: str, path: str) -> None:
    """Refuse a catalog name that already points at another location, instead of silently writing there."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    found = next((r.data_type for r in rows if r.col_name == "Location"), None)
    if found is not None and _plain(found).rstrip("/") != _plain(path).rstrip("/"):
        raise ValueError(f"table {name} already exists at {found}, not at {path}")


def recover_partitions(spark: SparkSession, tables: TripTables) -> None:
    """Register every partition present in storage, e.g. files committed by a job stopped before it could record
    them in the catalog, so that key lookups see them."""
    for name in (tables.fact_name, tables.staging_name):
        _recover_partitions(spark, name)


def _recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partitions that already exist at the table's location, written by an earlier session."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


# One row per load, replay or streamed micro-batch: what it read, kept and inserted, and when.
RUNS_DDL = (
    "batch_id string, kind string, rows_read bigint, rows_kept bigint, rows_inserted bigint, ingested_at timestamp_ntz"
)


def record_run(spark: SparkSession, tables: TripTables, kind: str, batch_id: str, read: int, kept: int,
               inserted: int, ingested_at) -> None:
    """Append one row to the run log."""
    row = spark.createDataFrame(
        [(batch_id, kind, int(read), int(kept), int(inserted), ingested_at.replace(tzinfo=None).isoformat(" "))],
        "batch_id string, kind string, rows_read bigint, rows_kept bigint, rows_inserted bigint, ingested_at string",
    )
    insert_into(row.withColumn("ingested_at", row["ingested_at"].cast("timestamp_ntz")), tables.runs_name)


def read_runs(spark: SparkSession, tables: TripTables) -> DataFrame:
    return spark.table(tables.runs_name)


def read_fact(spark: SparkSession, tables: TripTables) -> DataFrame:
    return spark.table(tables.fact_name).select(*FACT_COLUMNS)


def read_staging(spark: SparkSession, tables: TripTables) -> DataFrame:
    return spark.table(tables.staging_name).select(*STAGING_COLUMNS)


def insert_into(df: DataFrame, table: str) -> None:
    """Append rows by name: the frame is reordered to the table's column order (partition columns last)."""
    order = df.sparkSession.table(table).columns
    df.select(*order).write.insertInto(table)


# Order of rows inside each day's files: Parquet min/max statistics then let hour and zone filters skip row groups.
FACT_SORT = ("pickup_date", "pickup_hour", "pu_location_id")


def append_fact_rows(df: DataFrame, tables: TripTables, written: Observation | None = None) -> None:
    """Append fact rows, laid out one date per file set and sorted by hour and zone inside each day.

    The rebalance hint shuffles by pickup_date and lets AQE split a large day and merge small ones, so each day is
    written as a few files of the advisory size instead of one file per task and day. The sort starts with the
    partition column, which is the order the partitioned writer needs anyway, so it adds no second sort.
    ``written`` observes the number of rows as they are written, where a task that runs again counts once.
    """
    laid_out = df.select(*FACT_COLUMNS).hint("rebalance", "pickup_date").sortWithinPartitions(*FACT_SORT)
    if written is not None:
        laid_out = laid_out.observe(written, F.count(F.lit(1)).alias("rows"))
    insert_into(laid_out, tables.fact_name)


def append_staging_rows(df: DataFrame, tables: TripTables) -> None:
    insert_into(df.select(*STAGING_COLUMNS), tables.staging_name)


def check_batch_id(batch_id: str) -> str:
    if not _BATCH_ID.match(batch_id or ""):
        raise ValueError(f"not a batch id: {batch_id!r}")
    return batch_id


def purge_batch(spark: SparkSession, tables: TripTables, batch_id: str) -> None:
    """Delete every staging row of one batch: its partition is overwritten with no rows. Unknown ids are a no-op."""
    check_batch_id(batch_id)
    columns = [f for f in STAGING_SCHEMA.fields if f.name != "load_batch_id"]
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {tables.staging_name} PARTITION (load_batch_id = '{batch_id}') "
        f"SELECT {nulls} WHERE 1 = 0"
    )


def earliest_staged_batch(spark: SparkSession, tables: TripTables) -> str | None:
    """The staged batch with the earliest loaded_at (ties: the smallest id), or None when staging is empty."""
    from pyspark.sql import functions as F

    row = (
        spark.table(tables.staging_name)
        .agg(F.min(F.struct("loaded_at", "load_batch_id")).alias("first"))
        .select("first.load_batch_id")
        .first()
    )
    return None if row is None else row[0]


def staged_batch_ids(spark: SparkSession, tables: TripTables) -> list[str]:
    """Ids of the batches present in staging (read from partition values; there are few)."""
    rows = spark.table(tables.staging_name).select("load_batch_id").distinct().collect()
    return sorted(r[0] for r in rows)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite); others are untouched."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)
