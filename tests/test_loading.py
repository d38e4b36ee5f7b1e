from __future__ import annotations

import datetime as dt
import uuid

import pytest
from helpers import raw_frame, trip
from pyspark.sql import functions as F

from ridelake.operators.contract import FactContractViolation
from ridelake.plans import loading
from ridelake.schemas import FACT_SCHEMA, STAGING_SCHEMA
from ridelake.sources.dataset import TripFolder
from ridelake.sources.raw import read_trip_columns
from ridelake.sources.tables import ensure_tables, purge_batch, read_fact, read_staging, staged_batch_ids

NOW = dt.datetime(2026, 2, 1, 3, 0, 0)
LATER = dt.datetime(2026, 2, 2, 3, 0, 0)


def fact_rows(spark, tables, with_ingested=True):
    cols = [c for c in FACT_SCHEMA.fieldNames() if with_ingested or c != "ingested_at"]
    return sorted(tuple(r) for r in read_fact(spark, tables).select(*cols).collect())


def test_tables_are_created_once(spark, tables):
    ensure_tables(spark, tables)
    ensure_tables(spark, tables)
    assert read_fact(spark, tables).count() == 0
    assert read_staging(spark, tables).schema.simpleString() == STAGING_SCHEMA.simpleString().replace(
        "load_batch_id:string,loaded_at:timestamp_ntz", "load_batch_id:string,loaded_at:timestamp_ntz")


def test_load_is_idempotent_and_counts(spark, tables):
    rows = [trip(pu=1), trip(pu=1), trip(pu=2, miles=2.501), trip(pu=2, miles=2.502), trip(lic=None), trip(pay=-1.0)]
    first = loading.load_trips(spark, raw_frame(spark, rows), tables, now=NOW)
    assert (first.rows_read, first.rows_kept, first.rows_inserted) == (6, 4, 3)
    before = fact_rows(spark, tables)
    second = loading.load_trips(spark, raw_frame(spark, rows), tables, now=LATER)
    assert (second.rows_read, second.rows_kept, second.rows_inserted) == (6, 4, 0)
    assert fact_rows(spark, tables) == before
    assert {r.ingested_at for r in read_fact(spark, tables).collect()} == {NOW}
    assert read_staging(spark, tables).count() == 0


def test_existing_rows_never_change(spark, tables):
    loading.load_trips(spark, raw_frame(spark, [trip(pu=1), trip(pu=2)]), tables, now=NOW)
    loading.load_trips(spark, raw_frame(spark, [trip(pu=2), trip(pu=3)]), tables, now=LATER)
    got = {r.pu_location_id: r.ingested_at for r in read_fact(spark, tables).collect()}
    assert got == {1: NOW, 2: NOW, 3: LATER}


def test_any_split_gives_the_same_table(spark, sf001, scratch):
    from ridelake.sources.tables import TripTables

    raw = read_trip_columns(spark, [TripFolder(sf001).path("trip_records")])
    whole = TripTables(scratch + "/whole", database=f"split_whole_{uuid.uuid4().hex[:8]}")
    loading.load_trips(spark, raw, whole, now=NOW)
    parts = TripTables(scratch + "/parts", database=f"split_parts_{uuid.uuid4().hex[:8]}")
    for a, b in ((0, 3), (2, 7), (5, 100)):
        piece = raw.where((F.dayofmonth("pickup_datetime") >= a) & (F.dayofmonth("pickup_datetime") < b)
                          | F.col("pickup_datetime").isNull())
        loading.load_trips(spark, piece, parts, now=NOW)
    assert fact_rows(spark, whole) == fact_rows(spark, parts)
    assert read_fact(spark, whole).count() == read_fact(spark, whole).select("trip_key").distinct().count()


def test_contract_violation_fails_before_writing(spark, tables):
    loading.load_trips(spark, raw_frame(spark, [trip(pu=1)]), tables, now=NOW)
    before = fact_rows(spark, tables)
    for bad in (trip(lic="HV01010101X", pu=2), trip(tips=float("inf"), pu=3), trip(pay=1e8, pu=4),
                trip(pu=40000)):
        with pytest.raises(FactContractViolation):
            loading.load_trips(spark, raw_frame(spark, [trip(pu=5), bad]), tables, now=LATER)
        assert fact_rows(spark, tables) == before
        assert read_staging(spark, tables).count() == 0


def test_text_and_legacy_sources_share_keys(spark, tables):
    text = spark.createDataFrame(
        [("HV0101", "2026-01-05 10:00:00", "2026-01-05 10:10:00", 161, 236, "2.5", "1.0", "10.0")],
        "hvfhs_license_num string, pickup_datetime string, dropoff_datetime string, PULocationID int, "
        "DOLocationID int, trip_miles string, tips string, driver_pay string",
    )
    loading.load_trips(spark, raw_frame(spark, [trip()]), tables, now=NOW)
    assert loading.load_trips(spark, text, tables, now=LATER).rows_inserted == 0
    legacy = raw_frame(spark, [trip(tips=None)]).drop("tips").withColumn("PULocationID", F.col("PULocationID").cast("bigint"))
    assert loading.load_trips(spark, legacy, tables, now=LATER).rows_inserted == 1
    assert loading.load_trips(spark, legacy, tables, now=LATER).rows_inserted == 0


def test_stopped_load_is_replayed(spark, tables):
    class Stop(RuntimeError):
        pass

    def stop(batch_id):
        raise Stop(batch_id)

    rows = [trip(pu=1), trip(pu=2), trip(pu=2)]
    with pytest.raises(Stop):
        loading.load_trips(spark, raw_frame(spark, rows), tables, now=NOW, on_staged=stop)
    assert read_fact(spark, tables).count() == 0
    assert len(staged_batch_ids(spark, tables)) == 1
    assert loading.replay_staged_batches(spark, tables, now=LATER) == 2
    assert read_staging(spark, tables).count() == 0
    assert loading.replay_staged_batches(spark, tables, now=LATER) == 0
    assert loading.load_trips(spark, raw_frame(spark, rows), tables, now=LATER).rows_inserted == 0


def test_replay_takes_the_earliest_batch_and_skips_known_keys(spark, sf001, tables):
    folder = TripFolder(sf001)
    loading.adopt_fact_rows(spark, tables, folder.fact(spark))
    loading.adopt_staging_rows(spark, tables, folder.staging(spark))
    fact_before = read_fact(spark, tables).count()
    staged = folder.staging(spark)
    fact_keys = folder.fact(spark).select("trip_key")
    expected_new = staged.select("trip_key").distinct().join(fact_keys, "trip_key", "left_anti").count()
    inserted = loading.replay_staged_batches(spark, tables, now=LATER)
    assert inserted == expected_new
    assert read_fact(spark, tables).count() == fact_before + expected_new
    assert read_fact(spark, tables).select("trip_key").distinct().count() == fact_before + expected_new
    assert read_staging(spark, tables).count() == 0


def test_replay_refuses_null_required_values(spark, tables):
    loading.load_trips(spark, raw_frame(spark, [trip(pu=1)]), tables, now=NOW)
    bad = read_fact(spark, tables).drop("ingested_at").withColumn("pickup_hour", F.lit(None).cast("smallint"))
    loading.adopt_staging_rows(
        spark, tables,
        bad.withColumn("trip_key", F.col("trip_key") + 1)
        .withColumn("load_batch_id", F.lit("batch-a"))
        .withColumn("loaded_at", F.lit(NOW)),
    )
    with pytest.raises(FactContractViolation):
        loading.replay_staged_batches(spark, tables, now=LATER)
    assert read_fact(spark, tables).count() == 1


def test_purge_removes_only_that_batch(spark, tables, sf001):
    loading.adopt_staging_rows(spark, tables, TripFolder(sf001).staging(spark))
    ids = staged_batch_ids(spark, tables)
    before = read_staging(spark, tables).groupBy("load_batch_id").count().collect()
    purge_batch(spark, tables, ids[0])
    purge_batch(spark, tables, "no-such-batch")
    after = {r.load_batch_id: r["count"] for r in read_staging(spark, tables).groupBy("load_batch_id").count().collect()}
    assert after == {r.load_batch_id: r["count"] for r in before if r.load_batch_id != ids[0]}
    with pytest.raises(ValueError):
        purge_batch(spark, tables, "x' OR '1'='1")


def test_first_load_into_empty_fact_and_empty_input(spark, tables):
    empty = raw_frame(spark, [trip(lic=None)])
    res = loading.load_trips(spark, empty, tables, now=NOW)
    assert (res.rows_read, res.rows_kept, res.rows_inserted) == (1, 0, 0)
    assert read_fact(spark, tables).count() == 0


def test_merge_prunes_fact_to_the_batch_dates(spark, tables):
    loading.load_trips(spark, raw_frame(spark, [trip(pu=1)]), tables, now=NOW)
    keys = read_fact(spark, tables).where(F.col("pickup_date").isin([dt.date(2026, 1, 5)])).select("trip_key")
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan or "PartitionFilters: [pickup_date" in plan


def test_replay_registers_partitions_committed_without_the_catalog(spark, tables):
    loading.load_trips(spark, raw_frame(spark, [trip(pu=1)]), tables, now=NOW)
    # Files of a new day written straight to storage, as a job stopped before recording its partition would leave.
    other_day = raw_frame(spark, [trip(pu=2, start=dt.datetime(2026, 1, 9, 8, 0))])
    from ridelake.operators.cleaning import clean_trips

    rows = clean_trips(other_day).withColumn("ingested_at", F.lit(NOW))
    rows.drop("pickup_date").write.parquet(tables.fact_path + "/pickup_date=2026-01-09")
    assert read_fact(spark, tables).count() == 1
    loading.replay_staged_batches(spark, tables, now=LATER)
    assert read_fact(spark, tables).count() == 2
    assert loading.load_trips(spark, other_day, tables, now=LATER).rows_inserted == 0


def test_staging_holds_the_cleaned_rows_under_one_batch(spark, sf001, tables):
    from ridelake.operators.cleaning import clean_trips
    from ridelake.schemas import CLEAN_COLUMNS

    raw = read_trip_columns(spark, [TripFolder(sf001).path("trip_records")])
    ensure_tables(spark, tables)
    result = loading.stage_trips(spark, raw, tables, "batch-one", NOW)
    staged = read_staging(spark, tables)
    assert {(r.load_batch_id, r.loaded_at) for r in staged.select("load_batch_id", "loaded_at").distinct().collect()} \
        == {("batch-one", NOW)}
    expected = clean_trips(raw)
    assert result.rows_read == raw.count() and result.rows_kept == expected.count()
    assert sorted(map(tuple, staged.select(*CLEAN_COLUMNS).collect())) == sorted(map(tuple, expected.collect()))
    assert result.pickup_dates == sorted(r[0] for r in expected.select("pickup_date").distinct().collect())


def test_runs_are_logged(spark, tables):
    from ridelake.sources.tables import read_runs

    loading.load_trips(spark, raw_frame(spark, [trip(pu=1), trip(pu=1), trip(lic=None)]), tables, now=NOW)
    loading.load_trips(spark, raw_frame(spark, [trip(pu=1)]), tables, now=LATER)
    loading.replay_staged_batches(spark, tables, now=LATER)
    runs = sorted(
        (r.kind, r.rows_read, r.rows_kept, r.rows_inserted, r.ingested_at) for r in read_runs(spark, tables).collect()
    )
    # The replay found no stranded batch, so it logged nothing.
    assert runs == [("load", 1, 1, 0, LATER), ("load", 3, 2, 1, NOW)]


def test_earliest_staged_batch(spark, sf001, tables):
    from ridelake.sources.tables import earliest_staged_batch

    ensure_tables(spark, tables)
    assert earliest_staged_batch(spark, tables) is None
    loading.adopt_staging_rows(spark, tables, TripFolder(sf001).staging(spark))
    first = TripFolder(sf001).staging(spark).orderBy("loaded_at", "load_batch_id").first().load_batch_id
    assert earliest_staged_batch(spark, tables) == first


def test_a_batch_staged_as_one_file_can_be_merged_by_several_tasks(spark, tables, monkeypatch):
    import ridelake.sources.tables
    from ridelake.sources.profile import file_footers, stored_files

    monkeypatch.setattr(ridelake.sources.tables, "STAGED_GROUP_BYTES", 1 << 18)
    ensure_tables(spark, tables)
    # Made-up trips that differ in their miles, in one task as from one raw file.
    many = raw_frame(spark, [trip()]).crossJoin(spark.range(50_000)).withColumn("trip_miles", 1 + F.col("id") / 1000)
    loading.stage_trips(spark, many.coalesce(1), tables, "large", NOW)
    (file,) = file_footers(spark, stored_files(read_staging(spark, tables))).collect()
    assert file.rows == 50_000 and file.row_groups > 2
