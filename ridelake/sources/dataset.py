"""A data folder holding the trip tables as Parquet, one ``<table>.parquet`` entry (file or folder) per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import FACT_COLUMNS, STAGING_COLUMNS

RAW_TABLE = "trip_records"
TEXT_FEED_TABLE = "trip_feed_text"
ARCHIVE_TABLE = "trip_archive"
FACT_TABLE = "trip_fact"
STAGING_TABLE = "trip_staging"


@dataclass(frozen=True)
class TripFolder:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def fact(self, spark: SparkSession) -> DataFrame:
        """An exported fact table, in the declared column order."""
        return self.read(spark, FACT_TABLE).select(*FACT_COLUMNS)

    def staging(self, spark: SparkSession) -> DataFrame:
        """An exported staging table, in the declared column order."""
        return self.read(spark, STAGING_TABLE).select(*STAGING_COLUMNS)

    @property
    def raw_paths(self) -> dict[str, str]:
        return {t: self.path(t) for t in (RAW_TABLE, TEXT_FEED_TABLE, ARCHIVE_TABLE)}
