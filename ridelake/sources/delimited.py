"""Delimited text: single-file CSV exports of reports, and the staging bulk-load format.

The bulk-load format is tab separated with no header, ``\\N`` for null, timestamps as 'YYYY-MM-DD HH:MM:SS' with
'.ffffff' only when the fraction is not zero, decimals with exactly two places and text quoted only when it holds
a tab, quote, newline or backslash (inner quotes doubled). Lines are built with Spark expressions and written by
every task in parallel.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.display import display_safe
from ridelake.sources.fs import hadoop_path
from ridelake.schemas import MAX_LICENCE_LENGTH, STAGING_COLUMNS, STAGING_SCHEMA

NULL_TEXT = "\\N"
_NEEDS_QUOTES = '[\t"\n\r\\\\]'


def write_csv_file(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a small result as one CSV file ``folder/file_name``: comma separated, a header, empty field for null.

    Integer columns with a magnitude above 2^53 - 1 are written as text. The rows are gathered into one task
    (coalesce(1)), so use this for bounded report outputs, not for tables. Returns the file's path.
    """
    spark = df.sparkSession
    target = f"{folder.rstrip('/')}/{file_name}"
    target_path, fs = hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    work = f"{folder.rstrip('/')}/_writing_{uuid.uuid4().hex}"
    # The report is read twice: for the size of its integers, and to be written.
    report = df.persist()
    try:
        display_safe(report).coalesce(1).write.option("header", True).csv(work)
    finally:
        report.unpersist()
    work_path, _ = hadoop_path(spark, work)
    parts = [s.getPath() for s in fs.listStatus(work_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file, found {len(parts)}")
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move the CSV file to {target}")
    fs.delete(work_path, True)
    return target


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def _text(c: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c.rlike(_NEEDS_QUOTES), quoted).otherwise(c)


def _field(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        out = _text(c)
    elif isinstance(data_type, T.TimestampNTZType):
        # Casting a zone-less timestamp to text involves no time zone; it drops trailing zeros of the fraction,
        # which are put back to six digits.
        text = c.cast("string")
        out = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    elif isinstance(data_type, T.DecimalType):
        out = c.cast(data_type).cast("string")
    elif isinstance(data_type, T.DateType):
        out = c.cast("string")
    else:
        out = c.cast("string")
    return F.coalesce(out, F.lit(NULL_TEXT))


def staging_lines(staged: DataFrame) -> DataFrame:
    """One bulk-load line per staging row, repeats kept, fields in staging column order."""
    fields = [_field(F.col(f.name), f.dataType) for f in STAGING_SCHEMA.fields if f.name != "loaded_at"]
    return staged.select(F.concat_ws("\t", *fields).alias("line"))


def write_staging_text(staged: DataFrame, folder: str) -> None:
    """Write staged rows as bulk-load text files in ``folder`` (one file per task)."""
    staging_lines(staged).write.text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The bulk-load lines of a folder, one row per staged row, also where a quoted value holds line breaks.

    Such a value leaves lines with an odd number of quotes. Only if there are any are the pieces put together again. The
    blocks of a large file are worked through side by side: one row per block tells the next one whether it begins within a
    value, and how many rows came before.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    files = spark.read.option("lineSep", "\n").text(folder)
    lines = files.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
    )
    if not lines.where(quotes % 2 == 1).isEmpty():
        block = ["file", "block"]
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        passed_on = lambda counts, name: counts.select(*block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(name))
        inside = Window.partitionBy(*block).orderBy("at")
        above = F.coalesce(F.sum(quotes).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        numbered = lines.join(passed_on(lines.groupBy(*block).agg(F.sum(quotes).alias("n")), "quotes"), block)
        numbered = numbered.withColumn("begins", ((F.col("quotes") + above) % 2 == 0).cast("int"))
        numbered = numbered.withColumn("nth", F.sum("begins").over(inside))
        rows = passed_on(numbered.groupBy(*block).agg(F.sum("begins").alias("n")), "rows")
        pieces = F.sort_array(F.collect_list(F.struct("block", "at", "line")))
        whole = numbered.join(rows, block).groupBy("file", (F.col("rows") + F.col("nth")).alias("row"))
        lines = whole.agg(F.array_join(F.transform(pieces, lambda p: p.line), "\n").alias("line"))
    # Files from other systems may end their lines with a carriage return; one that belongs to a value is in quotes.
    return lines.select(F.regexp_replace("line", "\r$", "").alias("line"))


def strict_cast(c: Column, data_type: T.DataType, name: str) -> Column:
    """Cast that fails the job when a non-null text does not fit the type, whatever the ANSI setting."""
    typed = c.try_cast(data_type)
    return F.when(c.isNotNull() & typed.isNull(), F.raise_error(F.lit(f"value does not fit column {name}"))).otherwise(
        typed
    )


# One field of a bulk-load line: a quoted field (inner quotes doubled, tabs allowed) or plain text up to a tab. Nothing is
# tried twice, so that long values need no deep stack.
_FIELD = r'(?:^|\t)("(?:[^"]++|"")*+"|[^\t]*+)'


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    return (
        F.when(field == F.lit(NULL_TEXT), F.lit(None).cast("string"))
        .when(field.startswith('"'), F.regexp_replace(inner, '""', '"'))
        .otherwise(field)
    )


def parse_staging_text(spark: SparkSession, folder: str, loaded_at: dt.datetime) -> DataFrame:
    """Parse bulk-load lines back into typed staging rows; loaded_at is the load time, one value per load.

    Lines are split into fields with a regular expression that honours quoting, so an empty field stays the
    empty string and only an unquoted \\N is null. A line with the wrong number of fields, or a value that does not
    fit its column (an 11-character licence, a zone beyond smallint, bad text), fails the job that consumes the
    rows, so an import writes nothing or everything.
    """
    text_fields = [f for f in STAGING_SCHEMA.fields if f.name != "loaded_at"]
    lines = read_lines(spark, folder).where(F.col("line") != "")
    fields = F.regexp_extract_all(F.col("line"), F.lit(_FIELD), 1)
    checked = F.when(
        F.size(fields) == len(text_fields), fields
    ).otherwise(F.raise_error(F.lit(f"a bulk-load line does not have {len(text_fields)} fields")))
    raw = lines.select(checked.alias("f")).select(
        *[_unquote(F.col("f")[i]).alias(f.name) for i, f in enumerate(text_fields)]
    )
    cols = []
    for f in text_fields:
        c = F.col(f.name)
        if f.name == "hvfhs_license_num":
            c = F.when(
                F.length(c) > MAX_LICENCE_LENGTH,
                F.raise_error(F.lit(f"licence longer than {MAX_LICENCE_LENGTH} characters")),
            ).otherwise(c)
            cols.append(c.cast("string").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(strict_cast(c, f.dataType, f.name).alias(f.name))
    stamp = F.lit(loaded_at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return raw.select(*cols, stamp.alias("loaded_at")).select(*STAGING_COLUMNS)
