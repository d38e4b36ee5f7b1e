"""Load reconciliation: how raw source rows relate to the rows that reached the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.cleaning import checked_key


def load_reconciliation(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Source rows against fact rows: rows filtered out (never negative) and load yield in percent.

    The whole fact table is compared with the source, so rejects and repeats mix and the yield may exceed 100.
    Both counts come from one job: the two scans are unioned into a single aggregate, with no join.
    """
    marks = source.select(F.lit(1).alias("s"), F.lit(0).alias("f")).unionByName(
        fact.select(F.lit(0).alias("s"), F.lit(1).alias("f"))
    )
    counts = marks.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    return counts.select(
        "source_rows",
        "fact_rows",
        F.greatest(F.col("source_rows") - F.col("fact_rows"), F.lit(0)).cast("bigint").alias("rows_filtered_out"),
        F.coalesce(
            F.try_divide(F.col("fact_rows").cast("double"), F.col("source_rows").cast("double")) * F.lit(100.0),
            F.lit(0.0),
        ).alias("load_yield_pct"),
    )


def per_file_yield(checked: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per raw file: rows read, rows kept by cleaning, distinct trips among them, rejects and repeats.

    ``checked`` is check_trips output carrying the file name. The distinct count is exact: Spark shuffles on
    (file, key) after a partial aggregate, so a file or a trip holding many rows does not gather in one task.
    """
    kept = F.col("reject_rule").isNull()
    rows = checked.select(
        F.col(file_column).alias("file_name"),
        kept.alias("kept"),
        F.when(kept, checked_key()).alias("key"),
    )
    return (
        rows.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_read"),
            F.count_if("kept").cast("bigint").alias("rows_kept"),
            F.count_distinct("key").cast("bigint").alias("distinct_trips"),
        )
        .select(
            "file_name",
            "rows_read",
            "rows_kept",
            "distinct_trips",
            (F.col("rows_read") - F.col("rows_kept")).alias("rejected"),
            (F.col("rows_kept") - F.col("distinct_trips")).alias("repeats"),
        )
        .orderBy("file_name")
    )
