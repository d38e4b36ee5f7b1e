"""Reading raw trip files of differing layouts as the eight trip columns.

Only the eight trip columns are read, so the scan's ReadSchema is pruned to them. Typed files keep their values;
text files are parsed leniently. Zones come out as int whatever their stored width, and an absent tips or
driver_pay column is null on that file's rows. Any other absent trip column is an error.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.text import lenient_double, lenient_timestamp
from ridelake.schemas import OPTIONAL_TRIP_COLUMNS, RAW_TRIP_SCHEMA, TRIP_COLUMNS


class MissingTripColumn(ValueError):
    """A raw source lacks a required trip column."""


def _normalise_column(df: DataFrame, field: T.StructField) -> Column:
    name = field.name
    if name not in df.columns:
        if name in OPTIONAL_TRIP_COLUMNS:
            return F.lit(None).cast(field.dataType).alias(name)
        raise MissingTripColumn(f"raw trip source has no column {name!r}")
    c = F.col(name)
    source_type = df.schema[name].dataType
    if isinstance(field.dataType, T.IntegerType) and not isinstance(source_type, T.IntegerType):
        # Zones stored wider than int: a value that does not fit becomes null, and cleaning rejects the row as
        # missing a required field, whatever the session's ANSI setting.
        return c.try_cast(field.dataType).alias(name)
    if isinstance(source_type, T.StringType) and not isinstance(field.dataType, T.StringType):
        if isinstance(field.dataType, T.TimestampNTZType):
            c = lenient_timestamp(c)
        elif isinstance(field.dataType, T.DoubleType):
            c = lenient_double(c)
        else:
            c = c.try_cast(field.dataType)
    return c.cast(field.dataType).alias(name)


def trip_columns(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project any raw trip DataFrame onto the eight canonical trip columns and types, and columns to carry along."""
    return df.select(*[_normalise_column(df, f) for f in RAW_TRIP_SCHEMA.fields], *carry)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """All columns of one raw Parquet source (a file, a folder of files with one layout, or a glob)."""
    return spark.read.parquet(path)


def read_trip_columns(
    spark: SparkSession, paths: Iterable[str | list[str]], keep_source: bool = False
) -> DataFrame:
    """Read raw trip sources as one input of the eight trip columns, matched by name.

    Each source (a path, or a list of files sharing one layout) is read with its own layout and normalised, then
    the sources are unioned by name; the union adds no shuffle. With ``keep_source`` a ``source_file`` column holds
    each row's file name.
    """
    frames = []
    for path in paths:
        raw = spark.read.parquet(*path) if isinstance(path, list) else read_raw(spark, path)
        normalised = raw.select(
            *[_normalise_column(raw, f) for f in RAW_TRIP_SCHEMA.fields],
            *([F.col("_metadata.file_name").alias("source_file")] if keep_source else []),
        )
        frames.append(normalised)
    if not frames:
        raise ValueError("no raw trip source given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_trip_folder(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Raw trip files of any mix of layouts under the given paths, read as one input of the eight trip columns.

    The file list, one row per file, is what Spark's own file index holds on the driver anyway.
    """
    lister = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    return read_trip_files(spark, {unquote(f) for p in paths for f in lister.load(p).select("path").inputFiles()})


def read_trip_files(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Raw trip files of any mix of layouts as one input of the eight trip columns.

    Spark reads one schema per scan, so the files are grouped by their stored layout (taken from the footers, read
    on the executors); each group is one scan with its own schema, projected onto the trip columns, and the groups
    are unioned.
    """
    from ridelake.sources.profile import file_footers

    files = sorted(files)
    if not files:
        raise ValueError("no raw trip files found")
    if len(files) == 1:
        # One file has one layout, which its scan finds by itself.
        return read_trip_columns(spark, [files])
    layouts = file_footers(spark, files).groupBy("layout").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return read_trip_columns(spark, [row.files for row in layouts.orderBy("layout").collect()])


__all__ = ["MissingTripColumn", "TRIP_COLUMNS", "read_raw", "read_trip_columns", "read_trip_folder", "trip_columns"]
