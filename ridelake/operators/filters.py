"""The report filter: a pickup date range, an hour range and a licence list.

Both ranges are inclusive and hours do not wrap past midnight. An empty licence list selects every licence. Dates
given only in part reset to the table's bounds, which selects every date, so the date predicate is omitted. The
date predicate is a partition filter on the fact table, so Spark reads only the chosen days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(v) -> dt.date | None:
    if v is None or isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


@dataclass(frozen=True)
class ReportFilter:
    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    hour_lo: int = 0
    hour_hi: int = 23
    licences: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))
        object.__setattr__(self, "hour_lo", int(self.hour_lo))
        object.__setattr__(self, "hour_hi", int(self.hour_hi))
        object.__setattr__(self, "licences", tuple(self.licences or ()))

    @property
    def has_date_range(self) -> bool:
        return self.start_date is not None and self.end_date is not None

    def condition(self) -> Column | None:
        """The predicate as a Column, or None when the filter selects every row."""
        parts: list[Column] = []
        if self.has_date_range:
            parts.append(F.col("pickup_date").between(F.lit(self.start_date), F.lit(self.end_date)))
        if (self.hour_lo, self.hour_hi) != (0, 23):
            parts.append(F.col("pickup_hour").between(F.lit(self.hour_lo), F.lit(self.hour_hi)))
        if self.licences:
            parts.append(F.col("hvfhs_license_num").isin(list(self.licences)))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out

    def apply(self, fact: DataFrame) -> DataFrame:
        cond = self.condition()
        return fact if cond is None else fact.where(cond)


ALL_TRIPS = ReportFilter()


def resolve_filter(
    fact: DataFrame,
    start_date=None,
    end_date=None,
    hour_range: tuple[int, int] = (0, 23),
    licences: Iterable[str] = (),
) -> DataFrame:
    """The effective filter as one row: start_date, end_date, hour_lo, hour_hi, licences.

    A date range counts only when both ends are given; otherwise both ends are the table's first and last pickup
    dates. An empty licence list becomes every licence in the table, ascending. Licences are deduplicated by a
    shuffle before they are gathered into one array, whose size is the number of distinct licence codes.
    """
    start, end = _as_date(start_date), _as_date(end_date)
    given = list(licences or ())
    bounds = fact.agg(F.min("pickup_date").alias("min_date"), F.max("pickup_date").alias("max_date"))
    if given:
        lic = fact.sparkSession.range(1).select(
            F.array(*[F.lit(x).cast("string") for x in given]).alias("licences")
        )
    else:
        lic = (
            fact.select("hvfhs_license_num")
            .where(F.col("hvfhs_license_num").isNotNull())
            .distinct()
            .agg(F.array_sort(F.collect_list("hvfhs_license_num")).alias("licences"))
            .select(F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))
        )
    if start is not None and end is not None:
        dates = bounds.select(F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))
    else:
        dates = bounds.select(F.col("min_date").alias("start_date"), F.col("max_date").alias("end_date"))
    both = dates.withColumn("_one", F.lit(1)).join(lic.withColumn("_one", F.lit(1)), "_one")
    return both.select(
        "start_date",
        "end_date",
        F.lit(int(hour_range[0])).alias("hour_lo"),
        F.lit(int(hour_range[1])).alias("hour_hi"),
        "licences",
    )


def filter_from_row(row) -> ReportFilter:
    """A ReportFilter from one row of resolve_filter."""
    return ReportFilter(row["start_date"], row["end_date"], row["hour_lo"], row["hour_hi"], tuple(row["licences"]))
