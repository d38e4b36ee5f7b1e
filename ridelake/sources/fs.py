"""File system access through Hadoop's FileSystem API, so paths work on any store the cluster is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """(Path, FileSystem) for a path string."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> bool:
    """Create a folder (and its parents) if missing; returns whether it existed before."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p):
        return True
    fs.mkdirs(p)
    return False
