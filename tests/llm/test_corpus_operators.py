"""Each corpus operator against a plain version of its rule, on small made-up documents with odd rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash

from ridelake.llm import (decontamination, exact_dedup, licenses, packing, pseudonyms, quality, simhash,
                          substring_dedup, suffixes, toxicity, url_lists)
from ridelake.llm.fm_index import FmIndex

# `row` clashes with a name that the operators use themselves.
DOCS = "doc_id bigint, text string, row int, n_chars bigint"
WORDS = "alpha beta gamma delta the of and licence model über 42 data set naïve".split()


def documents(seed=3, n=60):
    """Made-up texts with copies, near copies, shared passages, repeats, nulls and white space."""
    draw = random.Random(seed)
    say = lambda k: " ".join(draw.choice(WORDS) + draw.choice(["", "", draw.choice("abcdefgh") * 2]) for _ in range(k))
    passage, base = say(30), say(60)
    texts = [say(draw.randint(1, 80)) for _ in range(n)]
    texts += [base, base.replace(" ", "\n\t"), base + " end", passage + "\n" + say(9), say(9) + " " + passage, "", " ", None, None]
    texts += ["a", "x " * 3000, texts[0], texts[0], "Under the MIT License, see CC BY-NC"]
    rows = [(i, t, 7, len(t or "")) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in documents()}


@pytest.fixture
def odd(spark):
    """Repeated ids, rows without an id, and whole rows that repeat."""
    long = "one two three four five six seven eight nine ten eleven twelve " * 3
    return spark.createDataFrame([(1, long, 1, 1), (1, long, 1, 1), (None, long, 1, 1), (None, None, None, None), (2, "x", 1, 1)], DOCS)


def test_exact_copies_share_the_smallest_id(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()} == want
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_ambiguous_chunk_identifiers_are_spelled_out(docs):
    from ridelake.llm.tables import text_rows

    rows = text_rows(docs)
    every = {xxhash.xxh3_128_digest(exact_dedup.normalised((t or "").encode())) for _, t, *_ in documents()}
    plain = {r.doc_id: bytes(r.recipe) for r in exact_dedup.recipes(rows).collect()}
    spelled = {r.doc_id: bytes(r.recipe) for r in exact_dedup.recipes(rows, every).collect()}
    assert all((plain[a] == plain[b]) == (spelled[a] == spelled[b]) for a in plain for b in plain)


def test_rows_that_repeat_an_id_leave_one(odd):
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(odd).collect()) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True), (2, 2, 1, True)]
    assert exact_dedup.drop_duplicates(odd).count() == 3
    assert simhash.drop_near_duplicates(odd).count() == 3


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(docs, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    reach = {}
    for i in sorted(prints):
        front = [] if i in reach else [i]
        while front:
            a = front.pop()
            reach[a] = i
            front += [b for b in prints if b not in reach and b not in front and (prints[a] ^ prints[b]).bit_count() <= 2]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", reach[i]) for i in prints}


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_chains_of_fingerprints_are_one_component(spark, bits):
    from ridelake.llm.components import connected_components

    start = np.uint64(0x123456789ABCDEF0)
    chain = [int((start ^ np.uint64((1 << bits * k) - 1)).view(np.int64)) for k in range(9)]
    links = simhash.similar_fingerprints(spark.createDataFrame([(c,) for c in set(chain)], "fingerprint bigint"), bits)
    found = connected_components(links).collect()
    assert {r.component for r in found} == ({min(chain)} if bits else set()) and len(found) == (9 if bits else 0)


def test_suffix_order_with_a_difference_cover():
    draw = np.random.default_rng(5)
    text = np.r_[draw.integers(97, 99, 300), np.full(90, 97), draw.integers(97, 99, 50)].astype(np.uint8)
    text = np.r_[text, text].astype(np.uint8)
    raw, starts = text.tobytes(), np.arange(len(text))
    order = suffixes.sort_bucket(suffixes.padded(text), suffixes.cover_ranks(suffixes.padded(text), 50), starts)
    padded = raw + bytes(50)
    assert sorted(order.tolist()) == starts.tolist()
    assert [padded[i:i + 50] for i in order] == sorted(padded[i:i + 50] for i in starts)


def test_bytes_repeated_from_earlier_documents_go(docs, texts, odd):
    seen, want = set(), {}
    for i in sorted(texts):
        raw = texts[i].encode()
        windows = [raw[p:p + 50] for p in range(len(raw) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        want[i] = bytes(b for q, b in enumerate(raw) if q not in gone)
        seen.update(windows)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()} == want
    assert sorted(len(r.kept) for r in substring_dedup.remove_repeats(odd).collect()) == [0, 0, 0, 1, 189]


def test_a_document_longer_than_a_shard_is_compared_in_pieces(spark, monkeypatch):
    draw = np.random.default_rng(5)
    word = lambda n: bytes(draw.integers(97, 123, n, np.uint8)).decode()
    passage, long = word(180), word(5000)
    texts = [word(300) + passage, long[:2400] + passage + long[2400:] + long[:300], long[900:2100] + word(90), "ab" * 1500, "ba" * 700, long]
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 1000)
    seen, want = set(), []
    for text in texts:
        windows = [text[p:p + 50] for p in range(len(text) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        want.append("".join(c for q, c in enumerate(text) if q not in gone))
        seen.update(windows)
    found = substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode() for r in found] == want


def test_keys_that_share_their_first_bits_are_told_apart():
    keys, more = np.array([7, 3, 7, 7, 3, 7], np.uint64), np.array([1, 5, 2, 1, 5, 2], np.uint32)
    order, first = substring_dedup._grouped(keys, more)
    assert [sorted(g.tolist()) for g in np.split(order, first[1:])] == [[1, 4], [0, 3], [2, 5]]


def test_index_finds_every_phrase():
    draw = np.random.default_rng(2)
    text = np.r_[draw.integers(0, 4, 400), 0]
    phrases = np.array([[-1, 1, 2], [1, 1, 1], [3, 2, 1], [-1, -1, 3], [9, 1, 1]])
    index = FmIndex(text)
    found = sorted(zip(*(x.tolist() for x in index.locate(*index.search(phrases)))))
    same = lambda p, at: text[at:at + len(p)].tolist() == p
    assert found == [(i, at) for i, p in enumerate(phrases.tolist()) for at in range(400) if same([x for x in p if x > 0], at)]


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    items = [(1, texts[60][5:190].upper()), (2, "über 42"), (3, None), (3, "..."), (None, texts[1]), (2, texts[2])]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, tuple(w[s:s + 10])) for i, t in items if (w := split(t)) for s in range(max(1, len(w) - 9))]
    want = {}
    for d, t in texts.items():
        w, hit, ids = split(t), set(), set()
        for i, x in windows:
            for s in range(len(w) - len(x) + 1):
                if tuple(w[s:s + len(x)]) == x:
                    hit.update(range(s, s + len(x)))
                    ids |= {i} - {None}
        want[d] = (len(w), len(hit), sorted(ids))
    found = decontamination.find_benchmark_text(docs, bench, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.found.n_words, sum(s.end - s.start for s in r.found.spans), r.found["items"]) for r in found} == want
    clean = decontamination.remove_benchmark_text(docs, bench)
    assert clean.columns == docs.columns
    for r in clean.collect():
        assert len(split(r.text)) == want[r.doc_id][0] - want[r.doc_id][1]
        assert want[r.doc_id][1] or (r.text or "") == texts[r.doc_id]


def test_packed_pieces_hold_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, end_id=2, length=128).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, t in texts.items():
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokens.encode(t, add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(by_sequence) <= 1.05 * sum(p.length for p in pieces) / 128 + 1


def test_packing_patterns_use_up_the_histogram():
    histogram = {100: 7, 60: 5, 50: 9, 33: 4, 7: 100, 1: 3}
    used = Counter()
    for count, pattern in packing.pack_histogram(histogram, 100):
        assert sum(pattern) <= 100
        used.update({length: count * n for length, n in Counter(pattern).items()})
    assert used == histogram


def test_licence_phrases_match_sql(docs):
    with open(os.path.join(os.path.dirname(licenses.__file__), "license_statements.sql")) as f:
        sql = f.read()
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id bigint, text varchar)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in documents()])
    got = licenses.license_statements(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(sql).fetchall())


def test_licence_notices_with_changed_words(spark):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated files"
    rows = [(1, notice, 1, 1), (2, "permission is hereby refused to any person", 1, 1)]
    one, two = licenses.license_statements(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert (one.labels, one.base_labels, two.labels, two.score) == ("mit", "", "", 0.0) and 0.6 <= one.score < 1


def test_slots_of_repeated_passages_follow_the_input(docs, monkeypatch):
    sent, slots_of = set(), substring_dedup._signature_keys
    monkeypatch.setattr(substring_dedup, "_signature_keys", lambda rows, length, slots: sent.add(slots) or slots_of(rows, length, slots))
    found = [sorted(map(repr, substring_dedup.remove_repeats(docs).collect()))]
    monkeypatch.setattr(substring_dedup, "SLOT_BYTES", 2000)
    found.append(sorted(map(repr, substring_dedup.remove_repeats(docs).collect())))
    assert found[0] == found[1] and min(sent) == 4 < max(sent)


def test_short_statements_and_later_paragraphs_of_licences(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Released under the GNU Lesser General Public License.": "lgpl",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
        "Licensed under the BSD 3-Clause License": "bsd",
        "Licensed under the Mozilla Public License 2.0": "mpl-2",
        "This text is available under the Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit",
        "You must cause any modified files to carry prominent notices stating that You changed the files; and You must retain, in the Source form "
        "of any Derivative Works that You distribute, all copyright, patent, trademark, and attribution notices from the Source form of the Work": "apache-2",
        "The GNU General Public License was written by lawyers.": "",
    }
    for name, label in (("gpl-2", "gpl"), ("gpl-3", "gpl"), ("lgpl-2.1", "lgpl"), ("apache-2", "apache-2"), ("mpl-2", "mpl-2")):
        with open(os.path.join(os.path.dirname(licenses.__file__), "license_texts", f"{name}.txt")) as f:
            texts[f.read()] = label
    found = licenses.license_statements(spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(texts)], DOCS))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(texts.values())


def test_repeated_words_do_not_add_up_to_a_notice(spark):
    rows = [(1, "gnu general public license " * 10, 1, 1), (2, "", 1, 1)]
    notices = [("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license")]
    one, two = licenses.license_statements(spark.createDataFrame(rows, DOCS), notices=notices).orderBy("doc_id").collect()
    assert (one.labels, one.score, two.labels) == ("", 0.0, "")


def test_classifiers_on_held_out_documents(spark):
    # Made-up texts: shouted ones are of low quality, and "rotten fool" stands for an insult.
    draw, rows, labels = random.Random(4), [], []
    for i in range(1200):
        text = " ".join(draw.choice(WORDS) + draw.choice("abcdefgh") for _ in range(40))
        good, toxic = draw.random() < 0.6, draw.random() < 0.4
        text = text + " rotten fool" if toxic else text
        rows.append((i, text if good else text.upper().replace(" ", "!! "), 1, 1))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, None, None)], DOCS)
    known = spark.createDataFrame([*labels, (None, 1, 1), (5, None, None)], "doc_id bigint, quality int, toxic int")
    for score, at in ((quality.quality_scores, 1), (toxicity.toxicity_scores, 2)):
        found = score(docs, known).collect()
        held = [r for r in found if r.held_out]
        assert len(found) == 1201 and 150 < len(held) < 330
        assert sum(r.predicted == labels[r.doc_id][at] for r in held) / len(held) > 0.97
        assert {r.score for r in score(docs, known.limit(0)).collect()} == {0.5}
    assert quality.keep_good(docs, known).columns == docs.columns


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    key = b"test"
    for size in (1, 2, 10, 97):
        moved = [pseudonyms.permute(i, size, key, "x") for i in range(size)]
        assert sorted(moved) == list(range(size))
        assert [pseudonyms.permute(m, size, key, "x", back=True) for m in moved] == list(range(size))
    # Made-up personal data; the second card number fails its check digit and 31 February is no date.
    text = "Card 4111 1111 1111 1111 not 4111 1111 1111 1112, born 1990-02-28 not 1990-02-31, anna.9@mail.example.com, +1 (017) 555-7713, 10.0.0.1"
    found = pseudonyms.pseudonymised(spark.createDataFrame([(1, text, 1, 1), (2, text, 1, 1), (3, None, 1, 1)], DOCS), key)
    one, two, none = found.orderBy("doc_id").collect()
    assert one.text == two.text != text and none.text == "" and none.kinds == []
    assert one.kinds == ["address", "card", "date", "mail", "phone"]
    assert "4111 1111 1111 1112" in one.text and "1990-02-31" in one.text
    assert pseudonyms.replacer(key, back=True)(one.text)[0] == text


def test_card_numbers_beside_other_digits():
    replace, undo = pseudonyms.replacer(b"test"), pseudonyms.replacer(b"test", back=True)
    # Made-up card data: security codes, expiry dates and a number of items beside test card numbers.
    card = "4111 1111 1111 1111"
    alone = replace(card)[0]
    for form in ("{} 123", "{} 12/27", "{}-1", "3 {}", "{} 7 items"):
        text, kinds = replace(form.format(card))
        assert (text, kinds) == (form.format(alone), ["card"]) and undo(text)[0] == form.format(card)
    text, kinds = replace(card + " 12/27/2030")
    assert kinds == ["card", "date"] and "12/27/2030" not in text and undo(text)[0] == card + " 12/27/2030"
    for i in range(300):
        body = f"{4111 + i} 1111 1111 1111 {i % 100:02}"
        for long in (body + pseudonyms.check_digit(body.replace(" ", "")), f"41111 {i:05} 111111 {i}"):
            assert undo(replace(long)[0])[0] == long


def test_usual_forms_of_phone_numbers_and_dates():
    replace, undo = pseudonyms.replacer(b"test"), pseudonyms.replacer(b"test", back=True)
    # Made-up phone numbers.
    phones = ["(555) 123-4567", "555-123-4567", "555.123.4567", "1-800-555-0199", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+442079460958",
              "+33 1 23 45 67 89", "+49 30 1234567", "+91 98765 43210", "+34 612 345 678", "+45 12 34 56 78", "+41 44 668 18 00", "+1 (017) 555-7713",
              "020 7946 0958", "(020) 7946 0958", "01 23 45 67 89", "030/1234567", "0171 1234567"]
    dates = ["31/12/1999", "12/31/1999", "01/02/2003", "13/01/2020", "1999-12-31"]
    for kind, values in (("phone", phones), ("date", dates)):
        for value in values:
            text, kinds = replace(f"It was {value}, they say.")
            assert kinds == [kind] and value not in text and undo(text)[0] == f"It was {value}, they say.", value
            assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"It was {value}, they say.")
    for i in range(500):
        text = f"{13 + i % 16}/{1 + i % 12:02}/{1950 + i % 90}, {i:03}-123-4567, 0{i} 7946 0958, +44 {i + 20} 7946 0{i:03}, (0{i}) 555-0{i:03}"
        assert undo(replace(text)[0])[0] == text
    cards = [f"{i:04} 1111 1111 111" for i in range(500)]
    for card in (c + pseudonyms.check_digit(c.replace(" ", "")) for c in cards):
        assert replace(card)[1] == ["card"] and undo(replace(card)[0])[0] == card
    assert replace("31/31/1999, 5551234567, 10-20 of 300")[1] == []


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    changes = [("spam", "Bad.example", day(5), True), ("spam", "bad.example", day(10), False), ("spam", "bad.example", day(20), True),
               ("adult", "www.bad.example", day(1), True), (None, "bad.example", day(1), True), ("spam", "example", day(1), True), ("spam", "[2001:db8::1]", day(1), True)]
    urls = [(i, "https://u@WWW.bad.example:8/x", day(d)) for i, d in enumerate((4, 5, 9, 10, 25))]
    urls += [(5, "https://notbad.example/", day(6)), (6, None, day(6)), (7, "http://bad.example", None), (8, "http://bad.example/", day(6)), (9, "http://u@[2001:DB8::1]:80/", day(6))]
    got = url_lists.judged_captures(
        spark.createDataFrame(urls, "page_id bigint, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list string, domain string, changed_at timestamp, listed boolean"))
    both = ["adult", "spam"]
    assert {r.page_id: r.lists for r in got.collect()} == {0: ["adult"], 1: both, 2: both, 3: ["adult"], 4: both, 5: [], 6: [], 7: [], 8: ["spam"], 9: ["spam"]}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    for found in (exact_dedup.duplicate_groups(empty), exact_dedup.drop_duplicates(empty), simhash.near_duplicate_groups(empty),
                  simhash.drop_near_duplicates(empty), substring_dedup.remove_repeats(empty), packing.pack_documents(empty, path, 2),
                  licenses.license_statements(empty), decontamination.remove_benchmark_text(empty, bench), pseudonyms.pseudonymised(empty, b"k")):
        assert found.collect() == []
