"""SQL text over named DataFrames: the query form returns a DataFrame, the scalar form one integer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def query_frame(spark: SparkSession, sql: str, views: Mapping[str, DataFrame], args=None) -> DataFrame:
    """Run SQL text after registering each DataFrame as a temporary view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


def scalar_frame(spark: SparkSession, sql: str, views: Mapping[str, DataFrame], args=None) -> DataFrame:
    """One row, one bigint column ``value``: the first column of the first row, with null or no row as 0."""
    result = query_frame(spark, sql, views, args)
    first = result.select(F.col(result.columns[0]).cast("bigint").alias("value")).limit(1)
    return first.agg(F.coalesce(F.first("value"), F.lit(0)).cast("bigint").alias("value"))


def query_scalar(spark: SparkSession, sql: str, views: Mapping[str, DataFrame], args=None) -> int:
    """The scalar form as a Python int (collects one value)."""
    return int(scalar_frame(spark, sql, views, args).first()["value"])
