"""Reference SQL for the jobs whose result can be stated exactly, one ``.sql`` file per job.

The files sit beside the code they check: ``ridelake/plans/sql/`` for the batch jobs and ``ridelake/streaming/sql/``
for the streaming ones. Each statement reads the trip tables as views named after them (``trip_fact``,
``trip_records``, ...) and is written in portable SQL, so it can check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("ridelake.plans", "ridelake.streaming")


def reference_sql(packages=PACKAGES) -> dict[str, str]:
    out = {}
    for package in packages:
        folder = resources.files(package).joinpath("sql")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
