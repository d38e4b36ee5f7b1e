"""Display preparation: KPI tiles as text, and integer columns too large for browsers to show exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.display import currency_text, fixed_text, thousands_text

# Largest integer a JavaScript number holds exactly: 2^53 - 1.
MAX_SAFE_INTEGER = 2**53 - 1

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """The KPI row as display text; nulls are shown as 0."""
    return kpis.select(
        thousands_text(F.col("trips")).alias("trips_text"),
        fixed_text(F.col("avg_trip_miles"), 2, " mi").alias("miles_text"),
        fixed_text(F.col("avg_duration_min"), 2, " min").alias("duration_text"),
        fixed_text(F.col("tip_rate") * F.lit(100.0), 2, "%").alias("tip_rate_text"),
        currency_text(F.col("total_driver_pay")).alias("total_pay_text"),
        currency_text(F.col("total_tips")).alias("total_tips_text"),
        currency_text(F.col("avg_driver_pay")).alias("avg_pay_text"),
        currency_text(F.col("avg_pay_per_mile")).alias("pay_per_mile_text"),
    )


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGRAL)]


def safe_integer_columns(df: DataFrame) -> DataFrame:
    """One row per integer column: max_abs (exact, decimal(20,0)) and whether the column must be shown as text.

    One aggregate of min and max per column; the magnitude is taken in decimal, since abs() of the smallest long
    overflows. An all-null column has max_abs null and stays numeric.
    """
    cols = integer_columns(df)
    if not cols:
        schema = "column_name string, max_abs decimal(20,0), as_text boolean"
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).cast("decimal(20,0)").alias(f"lo{i}"), F.max(c).cast("decimal(20,0)").alias(f"hi{i}")]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.greatest(F.abs(F.col(f"lo{i}")), F.abs(F.col(f"hi{i}"))).cast("decimal(20,0)").alias("max_abs"),
        )
        for i, c in enumerate(cols)
    ]
    return stats.select(F.inline(F.array(*rows))).select(
        "column_name",
        "max_abs",
        F.coalesce(F.col("max_abs") > F.lit(MAX_SAFE_INTEGER), F.lit(False)).alias("as_text"),
    )


def display_safe(df: DataFrame) -> DataFrame:
    """The frame with every integer column whose magnitude exceeds 2^53 - 1 turned into decimal text.

    The decision needs one small aggregate over the frame, collected to the driver (one row per integer column).
    """
    decisions = {r["column_name"]: r["as_text"] for r in safe_integer_columns(df).collect()}
    return df.select(
        *[F.col(c).cast("string").alias(c) if decisions.get(c) else F.col(c) for c in df.columns]
    )
