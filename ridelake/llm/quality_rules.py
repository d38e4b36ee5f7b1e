"""Quality rules: plain counts of a text, and how its language compares with that of trusted documents.

Words and pairs of neighbouring words are hashed into buckets. The buckets are counted over all documents
and over the trusted ones, which gives two multinomial models. A document's score is the mean, over its own features, of the
logarithm of the trusted share of a bucket by its share in the raw corpus: below zero where a text reads less like the trusted
documents than the corpus does. One fixed threshold decides on every document, so a decision depends on its text alone.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import text_rows

# Buckets of the two models; their logarithms travel with each task's code.
BUCKETS = 1 << 16
WHITE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value worked out only once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def hashed_words(rows: DataFrame) -> DataFrame:
    """The rows with the columns hashes, of each word, and pairs, of each word and the next (the last stands alone)."""
    words = F.array_remove(F.split("text", WHITE), "")
    rows = rows.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))
    return rows.withColumn("pairs", F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1))))


def bucket(h: Column) -> Column:
    return h.bitwiseAND(F.lit(BUCKETS - 1).cast("bigint")).cast("int")


def repeated_words(windows: Column) -> Column:
    """How many words stand in windows of five words that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    same = lambda a, b: F.coalesce(a.window == b.window, F.lit(False))
    again = lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1)))
    starts = F.sort_array(F.transform(let(placed, again), lambda x: x.at))
    new = lambda s: F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.get(s, i + 1) - at))
    return F.aggregate(let(starts, new), F.lit(0).cast("bigint"), lambda n, x: n + x)


def with_plain_counts(rows: DataFrame) -> DataFrame:
    """hashed_words with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words in place of the text."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", ""))) > 0)
    rows = hashed_words(rows.withColumns({
        "word_chars": F.length(F.array_join(F.split("text", WHITE), "")).cast("bigint"),
        "n_symbols": (F.size(F.split("text", SYMBOLS)) - 1).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
    })).drop("text").withColumn("n_words", F.size("hashes").cast("bigint"))
    windows = F.transform("pairs", lambda p, i: F.xxhash64(p, F.get("pairs", i + 2), F.get("hashes", i + 4)))
    rows = rows.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))))
    rows = rows.withColumn("distinct", F.size(F.array_distinct("windows")))
    alone = F.col("distinct") == F.size("windows")
    return rows.withColumn("n_repeat_words", F.when(alone, F.lit(0).cast("bigint")).otherwise(repeated_words(F.col("windows"))))


def bucket_counts(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """How often each bucket occurs in all texts and in trusted ones: at most BUCKETS rows, whatever the size of the corpus."""
    found = hashed_words(rows).select("trusted", F.explode(F.concat("hashes", "pairs")).alias("h"))
    counts = found.groupBy(bucket(F.col("h")).alias("bucket")).agg(F.count(F.lit(1)).alias("raw"), F.count_if("trusted").alias("trusted"))
    return {r.bucket: (r.raw, r.trusted) for r in counts.collect()}


def log_ratios(counts: dict[int, tuple[int, int]]) -> list[float]:
    """Per bucket, the logarithm of its share in trusted texts by its share in all.

    Both are given as counts in the trusted texts, found and expected, and one is added to each. So a bucket that is too
    rare to tell anything has a ratio near zero, in a small corpus as in a large one.
    """
    raw, trusted = (sum(n[i] for n in counts.values()) for i in (0, 1))
    seen = (counts.get(b, (0, 0)) for b in range(BUCKETS))
    return [log((t + 1) / (r * trusted / max(raw, 1) + 1)) for r, t in seen]


def judged_documents(docs: DataFrame, trusted_ids: DataFrame, threshold: float = -0.15) -> DataFrame:
    """One row per document: doc_id, its plain counts, base_failed, kept and its score.

    base_failed: fewer than ten words, or over a fifth of them in repeated windows. Other documents are kept if their score
    reaches the threshold. trusted_ids names the trusted documents in a column doc_id; if none is in docs, all scores are
    zero. A null text has no words, and a text without words has score zero.
    """
    rows = text_rows(docs).select("doc_id", "text")
    trusted = trusted_ids.select(F.col("doc_id").cast("bigint")).distinct().withColumn("trusted", F.lit(True))
    # One plan at every size: the texts pass one shuffle, and neither side has to fit in memory.
    ratios = log_ratios(bucket_counts(rows.join(trusted.hint("merge"), "doc_id", "left")))
    # The optimizer turns the text into a constant array.
    ratio = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")
    total = lambda hashes: F.aggregate(hashes, F.lit(0.0), lambda s, h: s + F.get(ratio, bucket(h)))
    score = (total("hashes") + total("pairs")) / F.greatest(2 * F.size("hashes"), F.lit(1))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = with_plain_counts(rows).withColumns({"score": score, "base_failed": failed})
    kept = ~F.col("base_failed") & (F.col("score") >= threshold)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "score")
