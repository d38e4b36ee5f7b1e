"""Merge the many small files that incremental loads leave in the fact table.

Days with more files than their size needs are rewritten into a new folder, and the catalog is then pointed at it. Until
that folder is complete, all readers stay with the old files, so a run stopped at any point loses and repeats nothing;
the next one does what is left. The old files stay where they are: remove them once no running job reads them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.layout import partition_layout
from ridelake.schemas import FACT_COLUMNS
from ridelake.sources.compacted import follow_compactions, next_compaction
from ridelake.sources.tables import FACT_SORT, TripTables, ensure_tables, read_fact


def compact_fact(
    spark: SparkSession, tables: TripTables, file_bytes: int = 256 << 20, files_at_once: int = 5000
) -> list[dt.date]:
    """Rewrite days into files of about file_bytes; returns the days that were compacted.

    Days are done in groups of about files_at_once new files, and each group counts as soon as it is written. Like a
    load, a compaction must be the table's only writer.
    """
    ensure_tables(spark, tables)
    needed = F.ceil(F.col("bytes") / file_bytes).alias("needed")
    layout = partition_layout(spark.table(tables.fact_name)).select("pickup_date", "files", needed)
    crowded = layout.where("files > needed").orderBy("pickup_date").collect()
    group, size = [], 0
    for i, day in enumerate(crowded):
        group.append((day.pickup_date, day.needed))
        size += day.needed
        if size >= files_at_once or i == len(crowded) - 1:
            _rewrite(spark, tables, group, size)
            group, size = [], 0
    return [day.pickup_date for day in crowded]


def _rewrite(spark: SparkSession, tables: TripTables, days: list[tuple[dt.date, int]], files: int) -> None:
    needed = spark.createDataFrame(days, "pickup_date date, needed bigint")
    rows = read_fact(spark, tables).where(F.col("pickup_date").isin([d for d, _ in days]))
    # A day is split by trip key into as many parts as it needs files; each part is whole in one task.
    rows = rows.join(F.broadcast(needed), "pickup_date").withColumn("part", F.pmod(F.xxhash64("trip_key"), "needed"))
    replace_days(spark, tables, rows.repartition(files, "pickup_date", "part"))


def replace_days(spark: SparkSession, tables: TripTables, rows: DataFrame) -> None:
    """Let these rows take the place of all rows of their days, for all days at once or, if stopped, for none."""
    laid_out = rows.select(*FACT_COLUMNS).sortWithinPartitions(*FACT_SORT)
    folder = next_compaction(spark, tables.compacted_path)
    marked = laid_out.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    marked.partitionBy("pickup_date").parquet(folder)
    follow_compactions(spark, tables.fact_name, tables.compacted_path)
