from __future__ import annotations

import contextlib
import io
import os
import re

from ridelake.__main__ import main


def run(*argv: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(list(argv)) == 0
    return out.getvalue()


def test_load_twice_then_report_and_export(spark, sf001, scratch):
    location = scratch + "/wh"
    source = f"{sf001}/trip_records.parquet"
    load = ("load", "--location", location, "--database", "cli_db", source)
    assert re.search(r"\b15000 *\|14862 *\|14712 *\|", run(*load))
    assert re.search(r"\b15000 *\|14862 *\|0 *\|", run(*load))
    assert "Inserted=0" in run("replay", "--location", location, "--database", "cli_db")
    assert "14712" in run("runs", "--location", location, "--database", "cli_db")
    shown = run("report", "top_routes", "--location", location, "--database", "cli_db", "--hours", "7", "9")
    assert "pu_location_id" in shown
    out_dir = scratch.replace("file:", "") + "/out"
    path = run("report", "daily_metrics", "--location", location, "--database", "cli_db", "--export", out_dir)
    assert path.strip().endswith("daily_metrics.csv")
    assert os.path.isfile(os.path.join(out_dir, "daily_metrics.csv"))
