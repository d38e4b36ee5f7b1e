"""Publish the fact table into a relational database table over JDBC, adding only trips whose key it lacks.

The target is created when missing with the fact's columns, NOT NULL on all but tips and driver_pay, and trip_key as
primary key. The target's keys are read in parallel (range partitions over trip_key), the fact is anti-joined
against them, and only the remaining rows are appended in JDBC batches; rows already present are never updated.
A second publish appends nothing. Like the loads, this assumes one writer per target table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import FACT_COLUMNS, FACT_SCHEMA, MAX_LICENCE_LENGTH, NULLABLE_FACT_COLUMNS

# SQL types of the target table's columns, by fact column.
TARGET_TYPES = {
    "trip_key": "BIGINT",
    "hvfhs_license_num": f"VARCHAR({MAX_LICENCE_LENGTH})",
    "pickup_datetime": "TIMESTAMP",
    "dropoff_datetime": "TIMESTAMP",
    "pu_location_id": "SMALLINT",
    "do_location_id": "SMALLINT",
    "trip_miles": "NUMERIC(8,2)",
    "tips": "NUMERIC(10,2)",
    "driver_pay": "NUMERIC(10,2)",
    "trip_duration_minutes": "NUMERIC(10,2)",
    "pickup_date": "DATE",
    "pickup_hour": "SMALLINT",
    "ingested_at": "TIMESTAMP",
}


def target_ddl(table: str) -> str:
    cols = []
    for f in FACT_SCHEMA.fields:
        null = "" if f.name in NULLABLE_FACT_COLUMNS else " NOT NULL"
        cols.append(f"{f.name} {TARGET_TYPES[f.name]}{null}")
    return f"CREATE TABLE {table} ({', '.join(cols)}, PRIMARY KEY (trip_key))"


def _execute(spark: SparkSession, url: str, properties: Mapping[str, str], statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()


def create_target(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Create the target table if it does not exist yet."""
    try:
        spark.read.jdbc(url, f"(SELECT trip_key FROM {table} WHERE 1 = 0) probe", properties=dict(properties)).schema
        return
    except Exception:
        pass
    _execute(spark, url, properties, target_ddl(table))


def target_keys(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str], partitions: int = 8
) -> DataFrame:
    """The target's trip keys, read with ``partitions`` parallel range queries over trip_key."""
    props = dict(properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN(trip_key) AS lo, MAX(trip_key) AS hi FROM {table}) b", properties=props)
    lo, hi = bounds.first()
    keys = spark.read.jdbc(url, f"(SELECT trip_key FROM {table}) k", properties=props)
    if lo is None:
        return keys.limit(0)
    return spark.read.jdbc(
        url,
        f"(SELECT trip_key FROM {table}) k",
        column="trip_key",
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=partitions,
        properties=props,
    )


def publish_fact(
    spark: SparkSession,
    fact: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partitions: int = 8,
    batch_size: int = 10000,
) -> None:
    """Append the fact rows whose trip_key the target lacks."""
    create_target(spark, url, table, properties)
    new = rows_to_publish(fact, target_keys(spark, url, table, properties, partitions))
    new.write.jdbc(url, table, mode="append", properties={**dict(properties), "batchsize": str(batch_size)})


def rows_to_publish(fact: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Fact rows whose trip_key the target does not hold yet, in the fact layout."""
    keys = existing_keys.select(F.col("trip_key").cast("bigint").alias("trip_key"))
    return fact.select(*FACT_COLUMNS).join(keys, "trip_key", "left_anti").select(*FACT_COLUMNS)


def read_target(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    """The target's rows in the fact layout (smallint columns come back as int from some databases)."""
    props = {**dict(properties), "preferTimestampNTZ": "true"}
    df = spark.read.jdbc(url, table, properties=props)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])
