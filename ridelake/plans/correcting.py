"""Apply corrected deliveries to the stored fact table, so that it holds each trip once, on its latest tip and pay.

A plain load adds a corrected trip as another row, because its values, and so its key, differ. Here the deliveries so far
are settled first. Stored rows of superseded versions then go, and settled trips that the table lacks are added. Only days
on which something changes are written, as whole days beside the table; the catalog moves on to them once all are complete.
So a stopped run changes nothing, and a second run over the same deliveries finds nothing to do.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.cleaning import TRIP_IDENTITY, to_clean_types
from ridelake.operators.contract import enforce_contract
from ridelake.operators.corrections import delivered_versions, keyed, settle
from ridelake.plans.compaction import replace_days
from ridelake.plans.loading import contract_error, pickup_dates, timestamp_literal
from ridelake.schemas import CLEAN_COLUMNS
from ridelake.sources.steps import saved
from ridelake.sources.tables import TripTables, ensure_tables, read_fact, record_run

KEY = [*TRIP_IDENTITY]


@dataclass(frozen=True)
class CorrectionResult:
    days: list[dt.date]
    rows_added: int
    rows_removed: int
    ingested_at: dt.datetime


def apply_corrections(
    spark: SparkSession, tables: TripTables, first: DataFrame, later: DataFrame, now: dt.datetime | None = None
) -> CorrectionResult:
    """Settle the trips of two deliveries in the fact table; see ``delivered_versions`` for their columns.

    Give all deliveries so far of the trips concerned, since a stored row no longer has its unrounded values. Rows that
    stay keep their ingested_at, and added ones get this run's. Trips that were not delivered stay as they are. A row that
    breaks the fact contract, superseded or not, fails the run before the table changes. Like a load, this must be the
    table's only writer. Loading the same deliveries plainly afterwards would add superseded versions again.
    """
    ensure_tables(spark, tables)
    when = (now or dt.datetime.now()).replace(tzinfo=None)
    versions = delivered_versions(first, later)
    superseded = to_clean_types(enforce_contract(keyed(versions))).withColumn("settled", F.lit(False))
    settled = settle(versions).drop("versions").withColumn("settled", F.lit(True))
    # Rows with one key are identical; a key counts as settled if any of its rows is.
    both = superseded.unionByName(settled).groupBy(*CLEAN_COLUMNS).agg(F.bool_or("settled").alias("settled"))
    try:
        delivered = saved(both, "deliveries")
    except PySparkException as exc:
        raise contract_error(exc) from exc
    stored = read_fact(spark, tables).where(F.col("pickup_date").isin(pickup_dates(delivered))).select(*KEY, F.lit(True).alias("stored"))
    changes = delivered.join(stored, KEY, "left").where(F.col("settled") != F.coalesce("stored", F.lit(False))).drop("stored")
    changes = saved(changes, "corrections")
    # One row per calendar day.
    counts = changes.groupBy("pickup_date").agg(F.count_if("settled").alias("added"), F.count("*").alias("n")).orderBy("pickup_date").collect()
    days, added = [r.pickup_date for r in counts], sum(r.added for r in counts)
    if days:
        kept = read_fact(spark, tables).where(F.col("pickup_date").isin(days)).join(changes.where("not settled").select(*KEY), KEY, "left_anti")
        new = changes.where("settled").drop("settled").withColumn("ingested_at", timestamp_literal(when))
        replace_days(spark, tables, kept.unionByName(new).hint("rebalance", "pickup_date"))
    record_run(spark, tables, "corrections", str(uuid.uuid4()), 0, 0, added, when)
    return CorrectionResult(days, added, sum(r.n for r in counts) - added, when)
