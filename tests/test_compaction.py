from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

import pytest
from helpers import raw_frame, trip

from ridelake.operators.layout import partition_layout
from ridelake.plans import compaction, loading
from ridelake.sources.tables import ensure_tables, read_fact

DAYS = [dt.datetime(2026, 1, d, 10, 0) for d in (5, 6)]


def rows(spark, tables):
    return sorted(map(tuple, read_fact(spark, tables).collect()))


def files(spark, tables):
    return {r.pickup_date.day: r.files for r in partition_layout(spark.table(tables.fact_name)).collect()}


def other_catalog(spark, tables):
    """The same stored tables under a database name that knows nothing of them yet, as a new session would open them."""
    again = dataclasses.replace(tables, database=f"t_{uuid.uuid4().hex[:12]}")
    ensure_tables(spark, again)
    return again


@pytest.fixture
def loaded(spark, tables):
    """Three loads that each add to the same two days."""
    for zone in (1, 2, 3):
        loading.load_trips(spark, raw_frame(spark, [trip(pu=zone, start=d) for d in DAYS]), tables)
    return tables


def test_compaction_merges_files_and_changes_no_row(spark, loaded):
    before = rows(spark, loaded)
    assert files(spark, loaded) == {5: 3, 6: 3}
    assert compaction.compact_fact(spark, loaded, files_at_once=1) == [d.date() for d in DAYS]
    assert files(spark, loaded) == {5: 1, 6: 1} and rows(spark, loaded) == before
    assert compaction.compact_fact(spark, loaded) == []
    again = other_catalog(spark, loaded)
    assert files(spark, again) == {5: 1, 6: 1} and rows(spark, again) == before


def test_loads_go_on_after_a_compaction(spark, loaded):
    compaction.compact_fact(spark, loaded)
    more = raw_frame(spark, [trip(pu=zone, start=d) for d in [*DAYS, dt.datetime(2026, 1, 7)] for zone in (3, 4)])
    assert loading.load_trips(spark, more, loaded).rows_inserted == 4
    after = rows(spark, loaded)
    assert len(after) == 10 and rows(spark, other_catalog(spark, loaded)) == after
    compaction.compact_fact(spark, loaded)
    assert files(spark, loaded) == {5: 1, 6: 1, 7: 1} and rows(spark, loaded) == after
    assert rows(spark, other_catalog(spark, loaded)) == after


def test_a_stopped_compaction_loses_nothing(spark, loaded, monkeypatch):
    before = rows(spark, loaded)
    # Stopped while writing: some files, but no mark of completion.
    part = read_fact(spark, loaded).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    part.partitionBy("pickup_date").parquet(f"{loaded.compacted_path}/000001")
    assert rows(spark, other_catalog(spark, loaded)) == before
    # Stopped before the catalog follows.
    with monkeypatch.context() as patched:
        patched.setattr(compaction, "follow_compactions", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_fact(spark, loaded)
    assert rows(spark, loaded) == before
    # The next load moves on to the compacted files before it adds to them.
    assert loading.load_trips(spark, raw_frame(spark, [trip(pu=9, start=DAYS[0])]), loaded).rows_inserted == 1
    after = rows(spark, loaded)
    assert set(before) < set(after) and rows(spark, other_catalog(spark, loaded)) == after
    assert files(spark, loaded) == {5: 2, 6: 1}
