from __future__ import annotations

import datetime as dt
import uuid

import pytest

from helpers import duck, multiset, raw_frame, trip

from ridelake.operators import cleaning, reports
from ridelake.plans.reference_sql import reference_sql
from ridelake.plans import loading
from ridelake.schemas import FACT_COLUMNS
from ridelake.sources.dataset import TripFolder
from ridelake.sources.raw import read_trip_columns, read_trip_folder
from ridelake.sources.tables import TripTables, ensure_tables, read_fact, read_runs, read_staging
from ridelake.streaming.daily import stream_daily_metrics
from ridelake.streaming.incremental import epoch_batch_id, stream_load_trips

NOW = dt.datetime(2026, 2, 1, 3, 0, 0)


@pytest.fixture
def source(spark, sf001, scratch):
    """The raw trip file rewritten as four files, so one file per trigger gives four micro-batches."""
    path = scratch + "/source"
    TripFolder(sf001).read(spark, "trip_records").repartition(4).write.parquet(path)
    return path


def without_ingested(spark, tables):
    cols = [c for c in FACT_COLUMNS if c != "ingested_at"]
    return sorted(tuple(r) for r in read_fact(spark, tables).select(*cols).collect())


def batch_loaded(spark, sf001, source, scratch):
    tables = TripTables(scratch + "/batch", database=f"stream_batch_{uuid.uuid4().hex[:8]}")
    loading.adopt_fact_rows(spark, tables, TripFolder(sf001).fact(spark))
    loading.load_trips(spark, read_trip_columns(spark, [source]), tables, now=NOW)
    return without_ingested(spark, tables)


def test_stream_load_equals_batch_load(spark, sf001, source, scratch):
    tables = TripTables(scratch + "/stream", database=f"stream_plain_{uuid.uuid4().hex[:8]}")
    loading.adopt_fact_rows(spark, tables, TripFolder(sf001).fact(spark))
    load = stream_load_trips(spark, source, tables, scratch + "/ckpt", 1)
    assert len(load.results) == 4
    assert sum(r.rows_read for _, r in load.results) == 15000
    assert without_ingested(spark, tables) == batch_loaded(spark, sf001, source, scratch)
    # A second run over the same files finds nothing new.
    again = stream_load_trips(spark, source, tables, scratch + "/ckpt", 1)
    assert list(again.results) == []


def test_stream_restart_after_stop_between_staging_and_merge(spark, sf001, source, scratch):
    tables = TripTables(scratch + "/restart", database=f"stream_restart_{uuid.uuid4().hex[:8]}")
    loading.adopt_fact_rows(spark, tables, TripFolder(sf001).fact(spark))
    seed = {r.trip_key: r.ingested_at for r in read_fact(spark, tables).collect()}

    def stop(epoch_id, batch_id):
        if epoch_id == 2:
            raise RuntimeError("stop requested between staging and merge")

    with pytest.raises(Exception, match="stop requested"):
        stream_load_trips(spark, source, tables, scratch + "/ckpt2", 1, on_staged=stop)
    assert read_staging(spark, tables).count() > 0
    first_run = {r.trip_key: r.ingested_at for r in read_fact(spark, tables).collect()}
    stream_load_trips(spark, source, tables, scratch + "/ckpt2", 1)
    assert read_staging(spark, tables).count() == 0
    final = {r.trip_key: r.ingested_at for r in read_fact(spark, tables).collect()}
    assert all(final[k] == v for k, v in first_run.items())
    assert all(final[k] == v for k, v in seed.items())
    assert without_ingested(spark, tables) == batch_loaded(spark, sf001, source, scratch)


def test_a_restart_merges_the_stopped_micro_batch_once(spark, source, scratch):
    tables = TripTables(scratch + "/once", database=f"stream_once_{uuid.uuid4().hex[:8]}")

    def stop(epoch_id, batch_id):
        if epoch_id == 1:
            raise RuntimeError("stop requested between staging and merge")

    with pytest.raises(Exception, match="stop requested"):
        stream_load_trips(spark, source, tables, scratch + "/ckpt5", 1, on_staged=stop)
    load = stream_load_trips(spark, source, tables, scratch + "/ckpt5", 1)
    # The re-run itself inserts the stopped micro-batch's trips, so nothing was replayed before it.
    assert [epoch for epoch, _ in load.results] == [1, 2, 3] and load.results[0][1].rows_inserted > 0
    runs = read_runs(spark, tables).collect()
    assert [r.kind for r in runs] == ["stream"] * 4
    assert sum(r.rows_inserted for r in runs) == read_fact(spark, tables).count()


def test_a_stopped_micro_batch_outlives_its_checkpoint_and_files(spark, scratch):
    tables = TripTables(scratch + "/left", database=f"stream_left_{uuid.uuid4().hex[:8]}")
    checkpoint = scratch + "/gone"
    # Made-up trips: one staged by a stream whose checkpoint and files are gone, one in a new file.
    ensure_tables(spark, tables)
    left = epoch_batch_id(checkpoint, 0, ["file:/gone.parquet"])
    loading.stage_trips(spark, raw_frame(spark, [trip(minutes=5.0)]), tables, left, NOW)
    raw_frame(spark, [trip(minutes=6.0)]).coalesce(1).write.parquet(scratch + "/new")
    stream_load_trips(spark, scratch + "/new", tables, checkpoint)
    assert read_fact(spark, tables).count() == 2 and read_staging(spark, tables).count() == 0


def test_streaming_daily_metrics_count_each_trip_once(spark, sf001, source, scratch):
    job = stream_daily_metrics(spark, source, scratch + "/daily", scratch + "/ckpt3",
                               database=f"stream_daily_{uuid.uuid4().hex[:8]}", max_files_per_trigger=1)
    assert len(job.emitted) == 4
    got = job.result(spark).collect()
    dedup = cleaning.dedup_trips(cleaning.clean_trips(read_trip_columns(spark, [source])))
    expected = reports.daily_metrics(dedup).collect()
    assert got == expected
    assert sum(r.trips for r in got) == dedup.count()
    sql = reference_sql()["streaming_daily_metrics"]
    con = duck(sf001)
    cur = con.execute(sql)
    assert job.result(spark).columns == [d[0] for d in cur.description]
    assert multiset(got) == multiset(cur.fetchall())


def test_streaming_daily_metrics_survive_a_rerun_batch(spark, source, scratch):
    from ridelake.streaming.daily import DailyMetricsStream

    job = DailyMetricsStream(scratch + "/d2", scratch + "/ck4", database=f"stream_rerun_{uuid.uuid4().hex[:8]}")
    job.ensure(spark)
    files = sorted(f for f in spark.read.parquet(source).inputFiles())
    batches = [spark.createDataFrame([(f,)], "path string") for f in files]
    job.process(batches[0], 0)
    job.process(batches[1], 1)
    job.process(batches[1], 1)  # the same micro-batch again, as after a stop before its commit
    job.process(batches[0], 2)  # a later batch repeating earlier trips adds nothing
    got = job.result(spark).collect()
    dedup = cleaning.dedup_trips(cleaning.clean_trips(read_trip_columns(spark, files[:2])))
    assert got == reports.daily_metrics(dedup).collect()


@pytest.fixture
def mixed_folder(spark, scratch):
    """Made-up trips in two files: one as usual, one without tips and with wide zone numbers, under a path with a space."""
    folder = scratch + "/raw files"
    known = raw_frame(spark, [trip(minutes=5.0 + i, tips=1.0 + i) for i in range(10)])
    known.coalesce(1).write.parquet(folder + "/a")
    older = raw_frame(spark, [trip(minutes=50.0 + i) for i in range(5)]).drop("tips")
    older = older.withColumn("PULocationID", older.PULocationID.cast("bigint"))
    older.coalesce(1).write.parquet(folder + "/b")
    return folder


def test_every_known_tip_survives_a_folder_of_mixed_layouts(spark, mixed_folder, scratch):
    batch = TripTables(scratch + "/batch", database=f"mixed_batch_{uuid.uuid4().hex[:8]}")
    loading.load_trips(spark, read_trip_folder(spark, [mixed_folder]), batch)
    stream = TripTables(scratch + "/stream", database=f"mixed_stream_{uuid.uuid4().hex[:8]}")
    stream_load_trips(spark, mixed_folder + "/*", stream, scratch + "/ckpt")
    for tables in (batch, stream):
        assert sorted(r.tips for r in read_fact(spark, tables).where("tips is not null").collect()) == list(range(1, 11))
        assert read_fact(spark, tables).count() == 15
        assert loading.load_trips(spark, read_trip_folder(spark, [mixed_folder]), tables).rows_inserted == 0


def test_daily_metrics_go_on_under_a_new_checkpoint(spark, source, scratch):
    from ridelake.streaming.daily import DailyMetricsStream

    files = [spark.createDataFrame([(f,)], "path string") for f in sorted(spark.read.parquet(source).inputFiles())]
    name = f"stream_new_{uuid.uuid4().hex[:8]}"
    first = DailyMetricsStream(scratch + "/d3", scratch + "/one", database=name)
    first.ensure(spark)
    first.process(files[0], 0)
    second = DailyMetricsStream(scratch + "/d3", scratch + "/two", database=name)
    second.process(files[1], 0)
    second.process(files[0], 1)
    both = read_trip_columns(spark, sorted(spark.read.parquet(source).inputFiles())[:2])
    assert second.result(spark).collect() == reports.daily_metrics(cleaning.dedup_trips(cleaning.clean_trips(both))).collect()


def test_a_load_without_observed_dates_merges_every_row(spark, scratch, monkeypatch):
    tables = TripTables(scratch + "/blind", database=f"blind_{uuid.uuid4().hex[:8]}")
    monkeypatch.setattr(loading, "_observed", lambda obs: {})
    monkeypatch.setattr(loading, "_count", lambda obs: 0)
    loading.load_trips(spark, raw_frame(spark, [trip(), trip(minutes=20.0)]), tables)
    assert read_fact(spark, tables).count() == 2


def test_a_micro_batch_keeps_its_keys_in_few_files(spark, scratch):
    from ridelake.sources.profile import stored_files
    from ridelake.streaming.daily import DailyMetricsStream

    # Made-up trips: 40 on each of 5 days, over several tasks.
    trips = [trip(start=dt.datetime(2026, 1, 1 + i % 5, 8), minutes=5.0 + i) for i in range(200)]
    raw_frame(spark, trips).repartition(4).write.parquet(scratch + "/trips")
    job = DailyMetricsStream(scratch + "/days", scratch + "/ck", database=f"stream_files_{uuid.uuid4().hex[:8]}")
    job.ensure(spark)
    files = spark.read.parquet(scratch + "/trips").inputFiles()
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        job.process(spark.createDataFrame([(f,) for f in files], "path string"), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert spark.table(job.name("seen")).count() == 200
    assert len(stored_files(spark.table(job.name("seen")))) == 5
