"""Days of a table that were rewritten into larger files, and how every catalog comes to read them there.

Each compaction writes a numbered folder of whole days beside the table. The folder counts once Spark has marked it as
complete, and the newest complete folder that has a day holds it. A table property records the last folder that a catalog
follows, so each session that opens the table moves on to the same files, also after a compaction that was stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridelake.sources.fs import exists, hadoop_path

FOLLOWED = "last_compaction"


def _names(spark: SparkSession, folder: str) -> list[str]:
    path, fs = hadoop_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def next_compaction(spark: SparkSession, folder: str) -> str:
    """A new numbered folder, after all that exist."""
    return f"{folder}/{max([0, *(int(n) for n in _names(spark, folder) if n.isdigit())]) + 1:06d}"


def follow_compactions(spark: SparkSession, table: str, folder: str) -> None:
    """Let the catalog read each compacted day from the newest complete folder; safe to repeat."""
    numbers = [n for n in _names(spark, folder) if n.isdigit()]
    if not numbers:
        return
    followed = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(FOLLOWED, "")
    new = [n for n in numbers if n > followed and exists(spark, f"{folder}/{n}/_SUCCESS")]
    if not new:
        return
    days = {day: f"{folder}/{n}/{day}" for n in new for day in _names(spark, f"{folder}/{n}") if "=" in day}
    for day, path in days.items():
        column, value = day.split("=")
        partition = f"PARTITION ({column} = '{value}')"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{FOLLOWED}' = '{new[-1]}')")
    spark.catalog.refreshTable(table)
