"""Find licence statements in documents by diagonal voting, with DataFrame operations only.

Every run of three words of every document is joined with the same runs of the known licence texts. A hit votes for a
diagonal: the word of the document at which the licence text would begin. A text that stands there word for word gives
all its votes to one diagonal; where words were added or left out, they spread over neighbouring diagonals. These are
merged, and then the share of the licence text's runs that were hit is checked. Notices of related licences differ in a
few words only, so a notice also needs a hit on a run that no other licence's text has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.license_notices import all_notices
from ridelake.llm.tables import text_rows

# (label, phrase): short phrases that count wherever their words stand consecutively.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# (label, text): licence statements, notices and paragraphs, which may be quoted with small changes.
NOTICES = all_notices()
RUN = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_runs(rows: DataFrame) -> DataFrame:
    """Replace text by n_words and the hash of each run of three words."""
    words = rows.withColumn("words", F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0)))
    hashes = F.transform("words", lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, RUN))))
    size = F.size("words")
    return words.withColumn("n_words", size.cast("bigint")).withColumn(
        "runs", F.slice(hashes, F.lit(1), F.greatest(size - (RUN - 1), F.lit(0)))).drop("text", "words")


def known_runs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """(template, label, phrase, total, at, run, own): the runs of the known texts, where they stand in them, and
    whether only this licence has them."""
    known = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    for *_, text in known:
        if len(text.split()) < RUN:
            raise ValueError(f"a known text needs at least {RUN} words: {text}")
    rows = with_runs(spark.createDataFrame(known, "template int, label string, phrase boolean, text string"))
    runs = rows.select("template", "label", "phrase", F.size("runs").alias("total"), F.posexplode("runs").alias("at", "run"))
    same = Window.partitionBy("run")
    return runs.withColumn("own", F.min("label").over(same) == F.max("label").over(same))


def license_statements(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    least_share: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """One row per document with the licences that it states.

    n_words; n_base, first_word and last_word: how often phrases occur, and where the first and last begin (words from
    0, null if none); base_labels: the licences of these phrases; labels: also those of notices with at least
    least_share of their runs on diagonals no more than slack apart, one of them their licence's own; score: the largest share found, 1 for a phrase.
    Null texts have no words.
    """
    rows = with_runs(text_rows(docs))
    runs = rows.select("row", "doc_id", "n_words", F.posexplode_outer("runs").alias("place", "run"))
    # Some ten thousand rows that don't depend on the data.
    known = F.broadcast(known_runs(docs.sparkSession, phrases, notices))
    document, template = ["row", "doc_id", "n_words"], ["template", "label", "phrase", "total"]
    hits = runs.join(known, "run", "left").select(*document, *template, (F.col("place") - F.col("at")).alias("diagonal"), "at", "own")
    # Besides the hits, one row per document is left of all runs without any.
    hits = hits.distinct()
    along, same = Window.partitionBy("row", "template").orderBy("diagonal"), Window.partitionBy("row", "template", "diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(False)).cast("int")
    begins = F.col("phrase") & (F.col("at") == 0) & (F.count("at").over(same) == F.col("total"))
    hits = hits.withColumn("apart", apart).withColumn("whole", F.when(begins, F.col("diagonal").cast("bigint")))
    # A place of the known text counts once, however often the document repeats it.
    bands = hits.withColumn("band", F.sum("apart").over(along)).groupBy(*document, *template, "band").agg(
        F.count("whole").alias("n"), F.min("whole").alias("first"), F.max("whole").alias("last"),
        F.count_distinct("at").alias("places"), F.max("own").alias("own"))
    enough = F.col("own") & (F.col("places") >= least_share * F.col("total"))
    share = F.when(F.col("phrase"), F.when(F.col("n") > 0, 1.0)).when(enough, F.col("places") / F.col("total"))
    labels = lambda found: F.array_join(F.sort_array(F.collect_set(F.when(found, F.col("label")))), ",")
    return bands.withColumn("share", share).groupBy(*document).agg(
        F.sum("n").alias("n_base"),
        F.min("first").alias("first_word"),
        F.max("last").alias("last_word"),
        labels(F.col("n") > 0).alias("base_labels"),
        labels(F.col("share").isNotNull()).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row")
