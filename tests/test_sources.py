from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import multiset

from ridelake.operators.display import display_safe, kpi_tiles, safe_integer_columns
from ridelake.plans import jobs
from ridelake.sources import profile
from ridelake.sources.raw import read_trip_columns


@pytest.fixture
def many_files(scratch):
    """A raw source of three files with the same columns and several row groups each (built here)."""
    folder = scratch.replace("file:", "") + "/raw"
    os.makedirs(folder)
    for i, n in enumerate((5, 12, 30)):
        table = pa.table(
            {
                "hvfhs_license_num": ["HV0101"] * n,
                "PULocationID": pa.array(range(n), pa.int32()),
                "trip_miles": [float(x) for x in range(n)],
            }
        )
        pq.write_table(table, f"{folder}/part-{2 - i}.parquet", row_group_size=4)
    return folder


def test_profile_reads_footers_per_file(spark, many_files):
    rows = {r.file_name: r for r in profile.source_profile(spark, many_files).collect()}
    assert {k: (v.rows, v.row_groups) for k, v in rows.items()} == {
        "part-2.parquet": (5, 2), "part-1.parquet": (12, 3), "part-0.parquet": (30, 8)}
    assert rows["part-0.parquet"].columns == ["hvfhs_license_num", "PULocationID", "trip_miles"]


def test_health_and_preview(spark, many_files):
    (h,) = profile.source_health(spark, many_files, min_rows=40).collect()
    assert (h.source_rows, h.row_groups, h.column_count, h.scale_check) == (47, 13, 3, "PASS")
    (h,) = profile.source_health(spark, many_files).collect()
    assert h.scale_check == "CHECK"
    preview = profile.raw_preview(spark, many_files, 15).collect()
    # The first file by name is part-0 (30 rows); its first row group holds 4 rows.
    assert [r.PULocationID for r in preview] == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        profile.raw_preview(spark, many_files, 51)


def test_missing_path_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        profile.source_profile(spark, scratch + "/nothing-here")


def test_per_file_yield(spark, sf001):
    (r,) = jobs.per_file_load_yield(spark, sf001).collect()
    assert r.file_name == "trip_records.parquet"
    assert (r.rows_read, r.rows_kept, r.distinct_trips) == (15000, 14862, 14712)
    assert (r.rejected, r.repeats) == (138, 150)


def test_read_trip_columns_types(spark, sf001):
    df = read_trip_columns(spark, [f"{sf001}/trip_records.parquet", f"{sf001}/trip_archive.parquet"])
    assert dict(df.dtypes)["PULocationID"] == "int"
    assert df.count() == 16500
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "base_passenger_fare" not in plan


def test_kpi_tiles_format(spark):
    kpis = spark.createDataFrame(
        [(12345, 2.675, None, 0.21125, Decimal("1234.50"), Decimal("0.00"), 15.125, 3.0)],
        "trips bigint, avg_trip_miles double, avg_duration_min double, tip_rate double, "
        "total_driver_pay decimal(20,2), total_tips decimal(20,2), avg_driver_pay double, avg_pay_per_mile double",
    )
    (t,) = kpi_tiles(kpis).collect()
    assert t.trips_text == "12,345"
    assert t.miles_text == "2.67 mi"  # 2.675 is stored as 2.67499...
    assert t.duration_text == "0.00 min"
    assert t.tip_rate_text == "21.12%"
    assert t.total_pay_text == "$1,234.50"
    assert t.total_tips_text == "$0.00"
    assert t.avg_pay_text == "$15.12"
    assert t.pay_per_mile_text == "$3.00"


def test_safe_integer_columns(spark):
    df = spark.createDataFrame(
        [(-(2**63), 1, None, "x", 2**53 - 1), (5, -7, None, "y", 3)],
        "a bigint, b int, c bigint, d string, e bigint",
    )
    got = {r.column_name: (r.max_abs, r.as_text) for r in safe_integer_columns(df).collect()}
    assert got == {"a": (Decimal(2**63), True), "b": (Decimal(7), False), "c": (None, False),
                   "e": (Decimal(2**53 - 1), False)}
    shown = display_safe(df)
    assert dict(shown.dtypes) == {"a": "string", "b": "int", "c": "bigint", "d": "string", "e": "bigint"}
    assert multiset(shown.select("a").collect()) == multiset([(str(-(2**63)),), ("5",)])


def test_read_trip_folder_groups_files_by_layout(spark, sf001, scratch):
    from ridelake.sources.raw import read_trip_folder

    folder = scratch.replace("file:", "") + "/mixed"
    os.makedirs(folder)
    # One folder holding files of three layouts: typed, text and an older layout without tips.
    for table in ("trip_records", "trip_feed_text", "trip_archive"):
        pq.write_table(pq.read_table(f"{sf001}/{table}.parquet"), f"{folder}/{table}.parquet")
    mixed = read_trip_folder(spark, [folder])
    separate = read_trip_columns(
        spark, [f"{sf001}/trip_records.parquet", f"{sf001}/trip_feed_text.parquet", f"{sf001}/trip_archive.parquet"]
    )
    assert mixed.schema == separate.schema
    assert multiset(mixed.collect()) == multiset(separate.collect())


def test_per_file_yield_counts_each_file_separately(spark, sf001, scratch):
    from ridelake.operators import cleaning, reconcile

    folder = scratch + "/split"
    spark.read.parquet(f"{sf001}/trip_records.parquet").repartition(3).write.parquet(folder)
    raw = read_trip_columns(spark, [folder], keep_source=True)
    got = {r.file_name: r for r in reconcile.per_file_yield(cleaning.check_trips(raw, carry=("source_file",))).collect()}
    assert len(got) == 3
    checked = cleaning.check_trips(raw, carry=("source_file",))
    for name, r in got.items():
        part = checked.where(checked.source_file == name)
        kept = cleaning.to_clean_types(cleaning.passing(part))
        assert r.rows_read == part.count()
        assert r.rows_kept == kept.count()
        assert r.distinct_trips == kept.select("trip_key").distinct().count()
        assert (r.rejected, r.repeats) == (r.rows_read - r.rows_kept, r.rows_kept - r.distinct_trips)
    assert sum(r.rows_read for r in got.values()) == 15000


def test_store_addresses_are_given_as_the_footer_reader_takes_them():
    from ridelake.sources.profile import store_address

    assert store_address("s3a://bucket/raw trips/a.parquet") == "s3://bucket/raw%20trips/a.parquet"
    assert store_address("file:///data/raw trips/a.parquet") == "/data/raw trips/a.parquet"
    assert store_address("/data/a.parquet") == "/data/a.parquet"
