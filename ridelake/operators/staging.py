"""Logic over staged batches: which staged trips the fact table lacks, and a summary per batch.

Staged keys are used as stored, never recomputed. When a key was staged by several batches, the row of the batch
with the earliest loaded_at wins (ties: the smallest batch id). The winner is chosen with min_by, an aggregate with
a partial step per task, so a key staged many times does not gather its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schemas import CLEAN_COLUMNS


def staged_dates(staged: DataFrame) -> tuple[list, bool]:
    """Distinct pickup dates of staged rows (one per calendar day, so few) and whether any row lacks a date."""
    rows = staged.select("pickup_date").distinct().collect()
    dates = [r[0] for r in rows if r[0] is not None]
    return dates, len(dates) != len(rows)


def fact_keys_for(fact: DataFrame, dates: Sequence | None) -> DataFrame:
    """The fact table's keys, read only from the given pickup-date partitions when dates are known."""
    keys = fact.select("pickup_date", "trip_key")
    if dates is not None:
        keys = keys.where(F.col("pickup_date").isin(list(dates)))
    return keys.select("trip_key")


def first_staged_rows(staged: DataFrame) -> DataFrame:
    """One row per distinct non-null staged key: the values from its earliest batch."""
    values = F.struct(*[F.col(c) for c in CLEAN_COLUMNS])
    order = F.struct(F.col("loaded_at"), F.col("load_batch_id"))
    return (
        staged.where(F.col("trip_key").isNotNull())
        .groupBy("trip_key")
        .agg(F.min_by(values, order).alias("_row"))
        .select("_row.*")
    )


def unmerged_staged_trips(staged: DataFrame, fact: DataFrame, prune_by_date: bool = True) -> DataFrame:
    """Staged trips whose key no fact row has, one per key, as the insert-if-absent merge would add them.

    The fact side is read only for the pickup dates staged, unless a staged row has no date.
    """
    dates = None
    if prune_by_date:
        found, has_null = staged_dates(staged)
        dates = None if has_null else found
    return first_staged_rows(staged).join(fact_keys_for(fact, dates), "trip_key", "left_anti").select(*CLEAN_COLUMNS)


def staged_batch_summary(staged: DataFrame, fact: DataFrame, prune_by_date: bool = True) -> DataFrame:
    """Per staged batch: latest loaded_at, rows, distinct keys, keys already in the fact, pickup date range."""
    dates = None
    if prune_by_date:
        found, has_null = staged_dates(staged)
        dates = None if has_null else found
    per_key = staged.groupBy("load_batch_id", "trip_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("loaded_at").alias("loaded_at"),
        F.min("pickup_date").alias("lo"),
        F.max("pickup_date").alias("hi"),
    )
    in_fact = fact_keys_for(fact, dates).distinct().withColumn("_in_fact", F.lit(True))
    joined = per_key.join(in_fact, "trip_key", "left")
    return joined.groupBy("load_batch_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count("trip_key").cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("trip_key").isNotNull() & F.coalesce(F.col("_in_fact"), F.lit(False)))
        .cast("bigint")
        .alias("keys_in_fact"),
        F.min("lo").alias("min_pickup_date"),
        F.max("hi").alias("max_pickup_date"),
    )
