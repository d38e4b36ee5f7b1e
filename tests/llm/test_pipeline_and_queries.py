"""Every stage of the pipeline, and every digest column of the corpus queries, against plain Python on a small made-up corpus."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from test_corpus_operators import DOCS, documents, plain_fingerprint

import corpus_pipeline
from ridelake.llm import queries
from ridelake.llm.tables import saved

ITEM = "item_id bigint, text string"
split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, some of them labelled, and benchmark items taken from two of them."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = documents() + [(100 + i, "$$ ## " * 20 + "junk" * i, 7, 1) for i in range(30)]
    texts = {r[0]: r[1] for r in rows}
    labels = [(i, 0 if i >= 100 else 1, 0) for i in texts if i % 3]
    items = [(1, texts[60][5:190]), (12, texts[1]), (2, None)]
    spark.createDataFrame(rows, DOCS).withColumnRenamed("row", "a.row").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, ITEM).coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def hit_words(text, items):
    """The numbers of the words inside ten-word windows of the items, and the items they come from."""
    own, hits, found = split(text), set(), set()
    for item, other in items:
        other = split(other)
        for window in [other[i:i + 10] for i in range(max(1, len(other) - 9))] if other else ():
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hits.update(range(at, at + len(window)))
                    found.add(item)
    return own, hits, found


def test_stages(spark, corpus):
    folder, texts, items = corpus
    docs = queries.table(spark, folder, "documents")
    columns, left = docs.columns, dict(texts)
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
        if name == "packing":
            break
        assert docs.columns == columns
        got = {r.doc_id: r.text for r in docs.collect()}
        if name == "quality classifier":
            scores = {r.doc_id: r.score for r in queries.quality_scores(spark, folder).collect()}
            left = {i: t for i, t in left.items() if scores[i] >= 0.3}
            assert 0 < len(left) < len(texts)
        elif name == "exact dedup":
            first = {}
            for i in sorted(left):
                first.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", left[i] or ""), i)
            left = {i: left[i] for i in first.values()}
        elif name == "near dedup":
            prints = {i: plain_fingerprint(t or "") for i, t in left.items()}
            group = {i: i for i in prints}
            for _ in prints:
                group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
            left = {i: left[i] for i in set(group.values())}
        else:
            cut = {i: hit_words(t, items) for i, t in left.items()}
            assert {i: split(t) for i, t in got.items()} == {i: [w for n, w in enumerate(own) if n not in hits] for i, (own, hits, _) in cut.items()}
            left = got
        assert got == left, name
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    pieces = defaultdict(bytes)
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id, r.start)):
        pieces[r.doc_id] += bytes(r.ids)
    assert {i: np.frombuffer(p, "<u4").tolist() for i, p in pieces.items()} == {i: [*encode(t or "", add_special_tokens=False).ids, 2] for i, t in left.items()}


def test_digests_of_packed_pieces(spark, corpus):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(queries.tokenizer_path()).encode
    for r in queries.packed_sequences(spark, corpus[0]).collect():
        ids = np.array([*encode(corpus[1][r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids[r.start:r.start + r.length].tobytes()))


def test_digests_of_repeated_passages(spark, corpus):
    seen, want = set(), {}
    for i in sorted(corpus[1]):
        raw = (corpus[1][i] or "").encode()
        windows = [raw[p:p + 50] for p in range(len(raw) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        seen.update(windows)
        kept = bytes(b for q, b in enumerate(raw) if q not in gone)
        want[i] = (len(raw), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, corpus[0]).collect()} == want


def test_digests_of_benchmark_leaks(spark, corpus):
    want = {}
    for i, text in corpus[1].items():
        own, hits, found = hit_words(text, corpus[2])
        listed = ",".join(sorted(map(str, found)))
        want[i] = (len(own), len(hits), len(found), hashlib.sha256(listed.encode()).hexdigest(), bool(hits))
    assert {r.doc_id: tuple(r)[1:] for r in queries.benchmark_leaks(spark, corpus[0]).collect()} == want
