from __future__ import annotations

from ridelake.sources.database import TARGET_TYPES, target_ddl
from ridelake.schemas import FACT_COLUMNS


def test_target_table_declares_the_fact_contract():
    ddl = target_ddl("trips.fact_trips")
    assert ddl.startswith("CREATE TABLE trips.fact_trips (trip_key BIGINT NOT NULL, ")
    assert "hvfhs_license_num VARCHAR(10) NOT NULL" in ddl
    assert "tips NUMERIC(10,2), driver_pay NUMERIC(10,2)," in ddl
    assert ddl.endswith("PRIMARY KEY (trip_key))")
    assert list(TARGET_TYPES) == list(FACT_COLUMNS)


def test_only_absent_keys_are_published(spark, sf001):
    from pyspark.sql import functions as F

    from ridelake.sources.database import rows_to_publish
    from ridelake.sources.dataset import TripFolder

    fact = TripFolder(sf001).fact(spark)
    assert rows_to_publish(fact, fact.limit(0).select("trip_key")).count() == fact.count()
    half = fact.where(F.col("pickup_hour") < 12).select("trip_key")
    published = rows_to_publish(fact, half)
    assert published.count() == fact.count() - half.count()
    assert published.join(half, "trip_key", "left_semi").count() == 0
    assert published.columns == fact.columns
    assert rows_to_publish(fact, fact.select("trip_key")).count() == 0
