"""Judge web captures by the URL lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity(changes: DataFrame) -> DataFrame:
    """(list, domain, since, until) from dated list entries (list, domain, changed_at, listed).

    An entry holds until the next entry for the same list and domain; the last one has no end. Of entries with one time,
    a listing wins over a removal. Entries without a list, domain or time are left out.
    """
    known = changes.select("list", F.lower(F.trim("domain")).alias("domain"), "changed_at", "listed").where(
        "list is not null and domain is not null and changed_at is not null")
    known = known.groupBy("list", "domain", "changed_at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    after = F.lead("changed_at").over(Window.partitionBy("list", "domain").orderBy("changed_at"))
    return known.select("list", "domain", F.col("changed_at").alias("since"), after.alias("until"), "listed").where("listed").drop("listed")


def host(url: str):
    """The host of an absolute URL in lower case, without user, port and closing dot (an IPv6 address keeps its brackets); null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[0-9A-Fa-f:.]+\]|[^/?#:@\s]+)", 1))
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per capture (page_id, url, fetched_at): also its host, the lists that named it then, and blocked.

    A list names a capture if it has its host or a parent domain of two or more labels at the time of the fetch. Captures
    without a host or time are named by no list.
    """
    rows = captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "fetched_at", host("url").alias("host"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = rows.withColumn("domain", F.explode_outer(F.when(F.col("host").isNotNull(), parents)))
    spans = validity(changes)
    active = (asked.domain == spans.domain) & (asked.fetched_at >= spans.since) & (spans.until.isNull() | (asked.fetched_at < spans.until))
    named = asked.join(spans, active, "left").groupBy("row", "page_id", "url", "fetched_at", "host")
    named = named.agg(F.sort_array(F.collect_set("list")).alias("lists"))
    return named.select("page_id", "url", "fetched_at", "host", "lists", (F.size("lists") > 0).alias("blocked"))
