from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from helpers import multiset

from ridelake.functions.text import lenient_timestamp
from ridelake.operators import reports
from ridelake.plans.loading import adopt_staging_rows, import_staging_text
from ridelake.schemas import STAGING_COLUMNS
from ridelake.sources.dataset import TripFolder
from ridelake.sources.delimited import parse_staging_text, read_csv_file, read_lines, staging_lines, write_csv_file, write_staging_text
from ridelake.sources.tables import read_staging


def odd_staging(spark):
    # Made-up staged rows whose text needs quoting, plus nulls and a fraction of a second.
    return spark.createDataFrame(
        [
            (1, "HV\t01", dt.datetime(2026, 1, 5, 10, 0, 0), dt.datetime(2026, 1, 5, 10, 10, 0, 500000), 1, 2,
             Decimal("2.50"), None, Decimal("10.00"), Decimal("10.01"), dt.date(2026, 1, 5), 10, "b-1",
             dt.datetime(2026, 1, 6)),
            (2, 'say "hi"', dt.datetime(2026, 1, 5, 11, 0, 0), dt.datetime(2026, 1, 5, 11, 1, 0), 3, 4,
             Decimal("0.00"), Decimal("0.10"), None, Decimal("1.00"), dt.date(2026, 1, 5), 11, "b-1",
             dt.datetime(2026, 1, 6)),
            (3, "back\\slash", dt.datetime(2026, 1, 5, 12, 0, 0), dt.datetime(2026, 1, 5, 12, 1, 0), 3, 4,
             Decimal("1.00"), Decimal("0.00"), Decimal("0.00"), Decimal("1.00"), dt.date(2026, 1, 5), 12, "b-2",
             dt.datetime(2026, 1, 6)),
            (4, "", None, None, None, None, None, None, None, None, None, None, "b-2", dt.datetime(2026, 1, 6)),
        ],
        "trip_key bigint, hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "pu_location_id smallint, do_location_id smallint, trip_miles decimal(8,2), tips decimal(10,2), "
        "driver_pay decimal(10,2), trip_duration_minutes decimal(10,2), pickup_date date, pickup_hour smallint, "
        "load_batch_id string, loaded_at timestamp_ntz",
    )


def test_staging_line_format(spark):
    lines = sorted(r.line for r in staging_lines(odd_staging(spark)).collect())
    assert lines[0] == (
        '1\t"HV\t01"\t2026-01-05 10:00:00\t2026-01-05 10:10:00.500000\t1\t2\t2.50\t\\N\t10.00\t10.01\t'
        "2026-01-05\t10\tb-1"
    )
    assert lines[1].startswith('2\t"say ""hi"""\t2026-01-05 11:00:00\t')
    assert lines[2].startswith('3\t"back\\slash"\t')
    assert lines[3] == "4\t\t" + "\t".join(["\\N"] * 10) + "\tb-2"


def test_round_trip_through_text(spark, tables, scratch):
    src = odd_staging(spark)
    write_staging_text(src, scratch + "/tsv")
    when = dt.datetime(2026, 3, 1, 12, 0, 0)
    import_staging_text(spark, tables, scratch + "/tsv", now=when)
    got = read_staging(spark, tables)
    cols = [c for c in STAGING_COLUMNS if c != "loaded_at"]
    assert multiset(got.select(*cols).collect()) == multiset(src.select(*cols).collect())
    assert {r.loaded_at for r in got.collect()} == {when}


def test_line_breaks_in_text_survive(spark, tables, scratch):
    # Made-up licences whose text breaks lines and looks like further lines.
    odd = ["a\nb", "\n\n", "x\r", "\r\ny", '"\n"', "\\N", "plain", "a\n\nb\n", ""]
    one = odd_staging(spark).where("trip_key = 2").drop("hvfhs_license_num")
    src = one.withColumn("hvfhs_license_num", F.explode(F.array(*map(F.lit, odd)))).select(*STAGING_COLUMNS).coalesce(2)
    write_staging_text(src, scratch + "/tsv")
    assert multiset(read_lines(spark, scratch + "/tsv").collect()) == multiset(staging_lines(src).collect())
    import_staging_text(spark, tables, scratch + "/tsv")
    assert sorted(r.hvfhs_license_num for r in read_staging(spark, tables).collect()) == sorted(odd)


def test_round_trip_of_the_staging_table(spark, sf001, tables, scratch):
    src = TripFolder(sf001).staging(spark)
    write_staging_text(src, scratch + "/tsv")
    assert read_lines(spark, scratch + "/tsv").count() == src.count()
    import_staging_text(spark, tables, scratch + "/tsv")
    cols = [c for c in STAGING_COLUMNS if c != "loaded_at"]
    assert multiset(read_staging(spark, tables).select(*cols).collect()) == multiset(src.select(*cols).collect())


def test_import_refuses_values_that_do_not_fit(spark, tables, scratch):
    local = scratch.replace("file:", "")
    os.makedirs(local + "/bad", exist_ok=True)
    good = "1\tHV0101\t2026-01-05 10:00:00\t2026-01-05 10:10:00\t1\t2\t2.50\t\\N\t10.00\t10.00\t2026-01-05\t10\tb"
    with open(local + "/bad/part-0.txt", "w") as fh:
        fh.write(good + "\n" + good.replace("HV0101", "HV01010101X") + "\n")
    with pytest.raises(ValueError):
        import_staging_text(spark, tables, scratch + "/bad")
    assert read_staging(spark, tables).count() == 0
    with open(local + "/bad/part-0.txt", "w") as fh:
        fh.write(good.replace("\t1\t2\t", "\t40000\t2\t") + "\n")
    with pytest.raises(ValueError):
        import_staging_text(spark, tables, scratch + "/bad")
    assert read_staging(spark, tables).count() == 0
    adopt_staging_rows(spark, tables, odd_staging(spark))
    assert read_staging(spark, tables).count() == 4


@pytest.mark.parametrize("name", ["daily_metrics", "top_routes"])
def test_csv_export_round_trips(spark, sf001, scratch, name):
    report = getattr(reports, name)(TripFolder(sf001).fact(spark))
    path = write_csv_file(report, scratch, f"{name}.csv")
    assert os.path.isfile(path.replace("file:", ""))
    listed = [f for f in os.listdir(scratch.replace("file:", "")) if not f.endswith(".crc")]
    assert listed == [f"{name}.csv"]
    with open(path.replace("file:", "")) as fh:
        assert fh.readline().strip() == ",".join(report.columns)
    back = read_csv_file(spark, path, report.schema)
    assert multiset(back.collect()) == multiset(report.collect())
    with pytest.raises(FileExistsError):
        write_csv_file(report, scratch, f"{name}.csv")


def test_csv_export_writes_huge_integers_as_text(spark, scratch):
    df = spark.createDataFrame([(2**62, 1), (None, 2)], "k bigint, n int")
    path = write_csv_file(df, scratch, "big.csv")
    with open(path.replace("file:", "")) as fh:
        assert fh.read().splitlines() == ["k,n", f"{2**62},1", ",2"]


def test_line_format_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on 2026-03-08; as a zone-less value it must be written unchanged.
        df = odd_staging(spark).where("trip_key = 3").withColumn(
            "pickup_datetime", F.lit("2026-03-08 02:30:00").cast("timestamp_ntz"))
        (line,) = [r.line for r in staging_lines(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert line.split("\t")[2] == "2026-03-08 02:30:00"


def test_a_file_of_many_blocks_keeps_its_values_whole(spark, scratch):
    # Made-up values with line breaks, some longer than a block, so that they run across the blocks' edges.
    values = [f'{i}\t"{"a ""b""" * (i % 5)}' + "\n\nx" * (i * 37 % 90) + '"\tend' for i in range(120)]
    spark.createDataFrame([("\n".join(values),)], "value string").coalesce(1).write.text(scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lines = read_lines(spark, scratch)
        assert sorted(r.line for r in lines.collect()) == sorted(values)
        blocks = spark.read.text(scratch).select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 20


def test_a_very_long_value_is_refused_like_any_other(spark, scratch):
    # A made-up licence of 200,000 characters, half of them doubled quotes.
    line = '1\t"' + 'x""' * 100_000 + '"' + "\t\\N" * 10 + "\tb-1"
    spark.createDataFrame([(line,)], "value string").write.text(scratch)
    with pytest.raises(Exception, match="licence longer than"):
        parse_staging_text(spark, scratch, dt.datetime(2026, 1, 6)).collect()


def test_a_timestamp_with_a_line_break_is_null(spark):
    rows = spark.createDataFrame([("2025-01-01 10:00:00\n",), ("2025-01-01 10:00:00",)], "t string")
    assert [r.t is None for r in rows.select(lenient_timestamp(F.col("t")).alias("t")).collect()] == [True, False]
