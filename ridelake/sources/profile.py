"""Profiles of raw trip files read from Parquet footers, a raw preview, and a source health summary.

Footers are read on the executors: the file list (which Spark's file index already lists on the driver) becomes a
DataFrame, and each task opens its files' footers with PyArrow. No row values are decoded.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source row count at or above which the health check passes.
SCALE_THRESHOLD_ROWS = 2_000_000

PROFILE_SCHEMA = (
    "file_path string, file_name string, bytes bigint, rows bigint, row_groups int, first_group_rows bigint, columns array<string>, layout string"
)


# Store addresses that Hadoop and PyArrow name differently.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}


def store_address(path: str) -> str:
    """A file's address as PyArrow takes it: local paths as they are, others percent-encoded with PyArrow's scheme."""
    scheme, _, rest = path.partition(":")
    if not rest or scheme == "file":
        return "/" + (rest or path).lstrip("/")
    return f"{SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/@:')}"


def _footer_reader():
    """The per-task function reading footers. It is built here and uses nothing from this module, so it is shipped
    to the executors by value and runs there without the package installed."""

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import posixpath as pp

        import pandas as pds
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def open_file(address: str):
            fs, path = (pafs.LocalFileSystem(), address) if address.startswith("/") else pafs.FileSystem.from_uri(address)
            return fs.open_input_file(path)

        for batch in batches:
            out = []
            for uri, address in zip(batch["file_path"], batch["address"]):
                file = open_file(address)
                pf = pq.ParquetFile(file)
                meta = pf.metadata
                out.append(
                    {
                        "file_path": uri,
                        "file_name": pp.basename(uri),
                        "bytes": file.size(),
                        "rows": int(meta.num_rows),
                        "row_groups": int(meta.num_row_groups),
                        "first_group_rows": int(meta.row_group(0).num_rows) if meta.num_row_groups else 0,
                        "columns": list(pf.schema_arrow.names),
                        "layout": ";".join(f"{f.name}:{f.type}" for f in pf.schema_arrow),
                    }
                )
            yield pds.DataFrame(out, columns=["file_path", "file_name", "bytes", "rows", "row_groups", "first_group_rows", "columns", "layout"])

    return read_footers


def source_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a Parquet source; a missing path is an error."""
    return stored_files(spark.read.parquet(path))


def stored_files(table: DataFrame) -> list[str]:
    """The files that a table is read from, as Spark's file index lists them."""
    return sorted(map(unquote, table.inputFiles()))


def file_footers(spark: SparkSession, files: list[str]) -> DataFrame:
    """Footer facts of the given files, read on the executors: path, name, size, rows, row groups, columns, layout."""
    slices = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    listing = spark.createDataFrame([(f, store_address(f)) for f in files], "file_path string, address string").repartition(slices)
    return listing.mapInPandas(_footer_reader(), PROFILE_SCHEMA)


def source_profile(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: base name, stored rows, row groups and top-level column names in stored order."""
    footers = file_footers(spark, source_files(spark, path))
    return footers.select("file_name", "rows", "row_groups", "columns").orderBy("file_name")


def source_health(spark: SparkSession, path: str, min_rows: int = SCALE_THRESHOLD_ROWS) -> DataFrame:
    """Total rows and row groups of a source, its column count and a scale verdict (PASS at min_rows or more)."""
    column_count = len(spark.read.parquet(path).columns)
    return (
        source_profile(spark, path)
        .agg(F.sum("rows").cast("bigint").alias("source_rows"), F.sum("row_groups").cast("bigint").alias("row_groups"))
        .select(
            F.coalesce("source_rows", F.lit(0).cast("bigint")).alias("source_rows"),
            F.coalesce("row_groups", F.lit(0).cast("bigint")).alias("row_groups"),
            F.lit(column_count).cast("int").alias("column_count"),
            F.when(F.coalesce("source_rows", F.lit(0)) >= min_rows, F.lit("PASS")).otherwise(F.lit("CHECK"))
            .alias("scale_check"),
        )
    )


def raw_preview(spark: SparkSession, path: str, n: int = 15) -> DataFrame:
    """The first n (5 to 50) rows of the first row group of the first file by base name, all columns as stored."""
    if not 5 <= n <= 50:
        raise ValueError("preview size must be between 5 and 50 rows")
    files = source_files(spark, path)
    if not files:
        return spark.read.parquet(path).limit(0)
    first = min(files, key=lambda f: (posixpath.basename(f), f))
    take = min(n, file_footers(spark, [first]).first().first_group_rows)
    raw = spark.read.parquet(first)
    # No sort: a limit reads the file's first split first (it holds row group 0), in stored order, and stops there.
    return raw.where(F.col("_metadata.row_index") < take).select(*raw.columns).limit(take)
