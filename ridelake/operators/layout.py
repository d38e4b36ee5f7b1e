"""Physical layout of the fact table: how many files and bytes hold each pickup date.

Many small incremental loads leave many small files per day, which slows every scan; this report shows where.
It reads only file footers and the dates in the files' paths, never trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.profile import file_footers, stored_files


def partition_layout(fact: DataFrame) -> DataFrame:
    """Per pickup date of a table partitioned by it: rows, the files holding them and those files' total size in bytes."""
    files = file_footers(fact.sparkSession, stored_files(fact))
    day = F.regexp_extract("file_path", "/pickup_date=([0-9-]+)/", 1).cast("date").alias("pickup_date")
    return (
        files.where("rows > 0")
        .groupBy(day)
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .orderBy("pickup_date")
    )
