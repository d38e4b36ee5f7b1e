"""Spelling variants, quality rules and ranked search against plain versions, on small made-up documents with odd rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from math import floor, log

import pytest
from test_corpus_operators import DOCS, documents

from ridelake.llm import packing, quality_rules, ranked_search, spellings

lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """The shared documents, and others of a few long words with one letter changed, added or left out."""
    stems = ["caravanserai", "übermütig", "ordinary", "straße", "éléments"]
    variants = [s[:k] + x + s[k + cut:] for s in stems for k in range(len(s)) for x, cut in (("q", 1), ("", 1), ("z", 0))]
    many = [" ".join([s.upper() if s.isascii() else s] * 60) for s in stems] + [" ".join([v] * 6) for v in variants]
    return documents() + [(1000 + i, t, 1, 1) for i, t in enumerate(many)] + [(2000, "# " * 3000, 1, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def edits(a, b):
    """Whether b is a with exactly one letter replaced, inserted or deleted."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("block_words", [2048, 4])
def test_spelling_variants(docs, rows, block_words, monkeypatch):
    monkeypatch.setattr(spellings, "BLOCK_WORDS", block_words)
    seen = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            seen[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    n = {w: c for w, c in seen.items() if len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if edits(w, x)] for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if n[x] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), c, len(near[w]), n.get(form.get(w))) for w, c in n.items()}
    found = spellings.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) and len(form) > 50


def test_forms_lead_to_their_root(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(11)]
    found = spellings.roots(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {tuple(r) for r in found} == {(w, "w11") for w, _ in chain}


def test_plain_counts_of_quality_rules(docs, rows, spark):
    want = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        symbols = sum(c in "#*$%&|<>" for c in text)
        want[doc_id] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, len(words) < 10 or 100 * repeated > 20 * len(words))
    none = spark.createDataFrame([], "doc_id bigint")
    found = quality_rules.judged_documents(docs, none).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == want
    # Nothing is known against a language without trusted documents.
    assert all(r.score == 0 and r.kept != r.base_failed for r in found)


def test_texts_unlike_the_trusted_ones_fail(spark):
    good = [(i, " ".join(f"word{(i * 7 + k) % 50} of the" for k in range(40)), 1, 1) for i in range(80)]
    junk = [(100 + i, " ".join(f"word{(i * 7 + k) % 50}$$ of&& the##" for k in range(40)), 1, 1) for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 80, 2)] * 2, "doc_id bigint")
    found = quality_rules.judged_documents(spark.createDataFrame(good + junk, DOCS), trusted).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(80)) and len(found) == 100


@pytest.mark.parametrize("shard_bytes, item_bytes", [(16 << 20, 4 << 20), (400, 30)])
def test_ranked_search(docs, rows, spark, monkeypatch, shard_bytes, item_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    items = [(1, "Alpha beta! über the 42"), (2, "caravanserai, the the"), (3, None), (4, "unseen"), (5, "of"), (5, "data of x"), (None, "model")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counts = {d: Counter(split(t)) for d, t, *_ in rows}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    asked, want = {}, set()
    for item, text in items:
        asked.setdefault(item, set()).update(split(text))
    for item, terms in asked.items():
        scores = []
        for doc, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            scores += [(-score, doc)] if score else []
        want |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:7], 1)}
    index = ranked_search.build_index(docs)
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id bigint, text string"), top=7).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_empty_tables(spark):
    empty, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "x")], "item_id int, text string")
    assert spellings.spelling_variants(empty).collect() == []
    assert quality_rules.judged_documents(empty, empty).collect() == []
    assert ranked_search.search(ranked_search.build_index(empty), items).collect() == []
    some = ranked_search.build_index(spark.createDataFrame([(1, "x", 1, 1), (None, "x y", 1, 1), (None, None, 1, 1)], DOCS))
    assert ranked_search.search(some, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in ranked_search.search(some, items).collect()] == [(1, 1, 1), (1, 2, None)]


def test_long_words_are_not_kept_by_the_tokenizer():
    import os

    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = words.encode("some words " + "x" * 5000 + "! " + "语" * 900)
    assert len(ids) > 8 and max(map(len, words)) <= packing.LONGEST_WORD
