"""The corpus operators applied to whole tables, with production parameters.

Each function takes (spark, data_dir), where data_dir holds documents, labels and benchmark as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (decontamination, exact_dedup, licenses, packing, pseudonyms, quality, quality_rules, ranked_search, simhash,
                          spellings, substring_dedup, toxicity)

SEQUENCE_TOKENS = 4096
# The id that ends a packed document.
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is of good quality."""
    return quality.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is toxic."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), threshold=0.5)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences a document states, and where."""
    return licenses.license_statements(table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms of the same format.

    PSEUDONYM_KEY names the secret key in the environment; without it the pseudonyms are those of an open example key.
    """
    key = os.environ.get("PSEUDONYM_KEY", "example").encode()
    return pseudonyms.pseudonymised(table(spark, data_dir, "documents"), key)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of a tokenised document stands in its training sequence, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path(), END_ID, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies but for white space, and which copy stays."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in 50-byte strings of earlier documents, and a digest of what remains."""
    found = substring_dedup.remove_repeats(table(spark, data_dir, "documents"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r.end - r.start)
    return found.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by SimHash fingerprints of three-word shingles that differ in at most two bits."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word passages of benchmark items, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, table(spark, data_dir, "benchmark"), window=10)
    hits = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    ids = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "found.n_words",
        hits.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, measured against those that are labelled as good."""
    good = table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.judged_documents(table(spark, data_dir, "documents"), good)


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words, and the more frequent spelling that each seems to stand for."""
    return spellings.spelling_variants(table(spark, data_dir, "documents"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = ranked_search.build_index(table(spark, data_dir, "documents"))
    return ranked_search.search(index, table(spark, data_dir, "benchmark"), top=50)
