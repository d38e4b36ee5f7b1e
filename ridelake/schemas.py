"""Declared layouts of the trip tables.

Raw trip files are read by column name; only the eight trip columns matter. Cleaned trips, the staging table and
the fact table have fixed column names, order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight raw columns a trip is made of, in key order.
TRIP_COLUMNS = (
    "hvfhs_license_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "tips",
    "driver_pay",
)

# Raw amount columns that may be absent from a file; they are then null on its rows.
OPTIONAL_TRIP_COLUMNS = ("tips", "driver_pay")

# Canonical typed form of the eight raw columns, after reading or parsing text.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
    ]
)

MILES_TYPE = T.DecimalType(8, 2)
AMOUNT_TYPE = T.DecimalType(10, 2)
TOTAL_TYPE = T.DecimalType(20, 2)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("trip_key", T.LongType()),
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pu_location_id", T.ShortType()),
        T.StructField("do_location_id", T.ShortType()),
        T.StructField("trip_miles", MILES_TYPE),
        T.StructField("tips", AMOUNT_TYPE),
        T.StructField("driver_pay", AMOUNT_TYPE),
        T.StructField("trip_duration_minutes", AMOUNT_TYPE),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_hour", T.ShortType()),
    ]
)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.fieldNames())

STAGING_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields)
    + [
        T.StructField("load_batch_id", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)
STAGING_COLUMNS = tuple(STAGING_SCHEMA.fieldNames())

FACT_SCHEMA = T.StructType(
    [
        T.StructField(f.name, f.dataType, f.name in ("tips", "driver_pay"))
        for f in CLEAN_SCHEMA.fields
    ]
    + [T.StructField("ingested_at", T.TimestampNTZType(), False)]
)
FACT_COLUMNS = tuple(FACT_SCHEMA.fieldNames())

# Columns of the fact table that may hold null; every other fact column is required.
NULLABLE_FACT_COLUMNS = ("tips", "driver_pay")
REQUIRED_FACT_COLUMNS = tuple(
    c for c in CLEAN_COLUMNS if c not in NULLABLE_FACT_COLUMNS
)

# Limits of the fact table's column types.
MAX_LICENCE_LENGTH = 10
MILES_LIMIT = 1e6  # decimal(8,2) holds magnitudes below 10^6
AMOUNT_LIMIT = 1e8  # decimal(10,2) holds magnitudes below 10^8
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def ddl(schema: T.StructType, varchar_licence: bool = False) -> str:
    """Column list for CREATE TABLE, optionally declaring the licence as VARCHAR(10)."""
    parts = []
    for f in schema.fields:
        typ = f.dataType.simpleString()
        if varchar_licence and f.name == "hvfhs_license_num":
            typ = f"varchar({MAX_LICENCE_LENGTH})"
        parts.append(f"`{f.name}` {typ}")
    return ", ".join(parts)
