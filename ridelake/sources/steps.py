"""Intermediate tables that outlive their executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import checkpoint_dir

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of a query are removed from the executors' disks when it has ended."""
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the cluster's shared checkpoint folder and read them back.

    The written table cuts the lineage: executors lost later cost no recomputation, and values that depend on task
    order (such as row numbers) stay fixed.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    with released_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
