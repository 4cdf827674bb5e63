"""Corpus operators against plain Python over small texts, all made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from puzzle_league.llm import decontaminate, licenses, near_dedup, quality, repeats, secrets, sharding, surrogates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHAPE = "doc_id long, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, accents, nulls, empty and very long texts."""
    rng = random.Random(4)
    vocabulary = [a + b for a in ("ka", "Lo", "mé", "ru", "TI", "so") for b in ("n", "da", "x9", "ß", "pel", "")]
    passage = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    pool = [passage(n) for n in (3, 9, 10, 11, 40, 80, 200)]
    out = [None, "", " ", "one", "x" * 60_000, passage(20_000)]
    for _ in range(150):
        out.append("\n".join(rng.choice(pool) if rng.random() < 0.5 else passage(rng.randrange(30)) for _ in range(rng.randrange(5))))
    base = passage(120).split(" ")
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        out.append(" ".join(copy))
    order = list(range(len(out)))
    rng.shuffle(order)
    return dict(zip(order, out, strict=True))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), SHAPE).repartition(4).cache()


def test_benchmark_hits(spark, docs, texts):
    items = [("b", texts[i]) for i in sorted(texts)[:20]] + [("a", "one"), (None, None), ("c", "")]
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    expected = {}
    for doc, text in texts.items():
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        expected[doc] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_bytes in (1 << 20, 20_000):  # one set of windows, or several in turn
        hits = decontaminate.benchmark_hits(docs, benchmark, part_bytes=part_bytes)
        got = {r.doc_id: (r.n_words, sum(x.last - x.first for x in r.runs), r.items) for r in hits.collect()}
        assert got == expected
    clean = decontaminate.remove_spans(decontaminate.benchmark_hits(docs, benchmark)).where("size(items) = 0")
    assert {r.doc_id: r.text for r in clean.collect()} == {d: texts[d] or "" for d in texts if not expected[d][1]}


def linked_groups(texts, percent):
    """Per document: how many shingles it has, its component and whether it is kept."""
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc: doc for doc in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {d: (len(sets[d]), component[d], component[d] == d) for d in texts}


@pytest.mark.parametrize(("percent", "crowd"), [(80, near_dedup.CROWD), (85, near_dedup.CROWD), (85, 0)])
def test_near_duplicates(docs, texts, percent, crowd):
    got = {r.doc_id: r[1:] for r in near_dedup.near_duplicates(docs, percent, crowd).collect()}
    assert got == linked_groups(texts, percent)


@pytest.mark.parametrize("busy", [0, 3, near_dedup.BUSY])
def test_near_duplicates_among_letters_from_one_form(spark, monkeypatch, busy):
    """Made-up letters around the threshold, of several lengths; some share more than the form."""
    monkeypatch.setattr(near_dedup, "BUSY", busy)
    pick = random.Random(busy)
    form = [f"f{i}" for i in range(100)]
    letters = {}
    for doc in range(240):
        words = form + [f"g{doc % 40}x{i}" for i in range(pick.choice([0, 8, 20]))]
        words += [f"d{doc}x{i}" for i in range(pick.choice([4, 9, 12, 16, 30]))]
        if doc % 3 == 0:
            words[pick.randrange(100)] = f"other{doc}"
        letters[doc] = " ".join(words)
    expected = linked_groups(letters, 85)
    assert 20 < sum(kept for *_, kept in expected.values()) < 220
    got = near_dedup.near_duplicates(spark.createDataFrame(list(letters.items()), SHAPE), 85, crowd=20)
    assert {r.doc_id: r[1:] for r in got.collect()} == expected


def test_windows_sort_by_their_bytes():
    """Made-up strings that differ in any of their bytes, or in none."""
    pick = random.Random(5)
    strings = [bytearray(b"a" * repeats.WINDOW_BYTES) for _ in range(400)]
    for string in strings[100:]:
        string[pick.randrange(repeats.WINDOW_BYTES)] = pick.choice(b"\x00b\xff")
    pick.shuffle(strings)
    order, new = repeats.sort_windows(np.frombuffer(b"".join(strings), dtype=np.uint8), np.arange(400) * repeats.WINDOW_BYTES)
    ordered = [bytes(strings[i]) for i in order]
    assert ordered == sorted(map(bytes, strings))
    assert new.tolist() == [i == 0 or ordered[i] != ordered[i - 1] for i in range(400)]


@pytest.mark.parametrize("at_once", [1, 50, repeats.SORTED_AT_ONCE])
def test_windows_sorted_in_parts(monkeypatch, at_once):
    """Made-up text of few letters, in which strings of 50 bytes repeat."""
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", at_once)
    pick = random.Random(6)
    passages = [bytes(pick.choices(b"ab ", k=70)) for _ in range(4)]
    text = b"".join(pick.choices(passages, k=40))
    starts, docs = np.arange(len(text) - 49), np.array([pick.randrange(9) for _ in text])
    first = {}
    for i in starts:
        first[text[i:i + 50]] = min(docs[i], first.get(text[i:i + 50], 9))
    found = repeats.repeats_earlier(np.frombuffer(text, dtype=np.uint8), starts, starts, docs)
    assert found.tolist() == [docs[i] > first[text[i:i + 50]] for i in starts]


@pytest.mark.parametrize("busy_runs", [0, 2, repeats.BUSY_RUNS])
def test_repeated_passages(docs, texts, busy_runs):
    first = {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc)
    expected = {}
    for doc, text in texts.items():
        data, gone, done = (text or "").encode(), set(), 0
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone.update(range(max(i, done), i + 50))
                done = i + 50
        expected[doc] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), sha(bytes(c for i, c in enumerate(data) if i not in gone)))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, sha(bytes(r.kept))) for r in repeats.remove_repeats(docs, busy_runs).collect()}
    assert got == expected


def test_licenses(spark):
    rows = {
        1: "Foo.\nReleased under the MIT License.\nbar", 2: "Apache License, Version 2.0; cc by nc, CC-BY-NC", 3: None, 4: "released the license under",
        5: "x " * 100 + "This work is licensed under the GNU General Public License, version 3. " + "y " * 100,
    }
    found = licenses.find_licenses(spark.createDataFrame(list(rows.items()), SHAPE))
    got = {r.doc_id: ([p.word for p in r.places], [n.label for n in r.notices]) for r in found.collect()}
    assert got == {1: ([2], ["mit"]), 2: ([0, 5, 8], []), 3: ([], []), 4: ([], []), 5: ([], ["gpl-3"])}


def test_license_notices_over_several_lines(spark):
    long = " ".join(f"term{i}" for i in range(150))
    rows = {
        1: "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        2: "x\n" * 60 + "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        3: "y " * 170 + long.replace(" ", "\n") + " z" * 90,
        4: "Released " + "x " * 30 + "under the " + "x\n" * 40 + "MIT license",
    }
    found = licenses.find_licenses(spark.createDataFrame(list(rows.items()), SHAPE), notices=licenses.NOTICES | {long: "long"})
    got = {r.doc_id: [(n.label, n.containment) for n in r.notices] for r in found.collect()}
    assert got == {1: [("mit", 1.0)], 2: [("bsd", 1.0)], 3: [("long", 1.0)], 4: []}


@pytest.mark.parametrize(("notice", "label"), [
    ("Redistributions of source code must retain the above copyright\n   notice, this list of conditions and the following disclaimer.", "bsd"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that", "isc"),
    ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it", "zlib"),
])
def test_license_notices_of_further_licenses(spark, notice, label):
    rows = [(1, f"Copyright 2020 Foo\n\n{notice}\n"), (2, "Permission to use this software is not granted for any purpose.")]
    got = {r.doc_id: {n.label for n in r.notices} for r in licenses.find_licenses(spark.createDataFrame(rows, SHAPE)).collect()}
    assert got == {1: {label}, 2: set()}


def test_secrets(spark):
    """The credentials are invented."""
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rng = random.Random(8)
    parts = ["token", "PassWord", "api_key", "secret", '"', " ", "=", ":", "é", "🎉", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "beef", "x", "_"]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(25))) for i in range(500)} | {900: None, 901: "", 902: "a" * 300_000}
    expected = {}
    for doc, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        expected[doc] = sorted(spans)
    found = secrets.find_secrets(spark.createDataFrame(list(texts.items()), SHAPE), secrets.BASE_RULES)
    assert {r.row.doc_id: [tuple(s) for s in r.secrets] for r in found.collect()} == expected


def test_surrogates(spark):
    """Names, addresses and numbers are invented."""
    rows = [(1, "Mr. John Smith, a.b@x.org, 10.2.3.4"), (2, "Frau Anna Smith; a.b@x.org; +1 (743) 555-3824"), (3, "plain 3.14"), (4, None)]
    got = {r.row.doc_id: (r.text, r.n_replaced) for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SHAPE), "key").collect()}
    assert got[3] == ("plain 3.14", 0) and got[4] == (None, 0)
    one = re.fullmatch(r"Mr\. (\w+rt) (\w+ler), (\S+@\S+\.org), (\d+\.\d+\.\d+\.\d+)", got[1][0])
    two = re.fullmatch(r"Frau (\w+na) (\w+ler); (\S+@\S+\.org); \+1 \(\d{3}\) \d{3}-\d{4}", got[2][0])
    assert one[2] == two[2] != "Smith" and one[3] == two[3] != "a.b@x.org"
    names = spark.range(5000).selectExpr("'family' as kind", "concat('N', id) as value")
    assert surrogates.surrogate_table(names, "key").select("surrogate").distinct().count() == 5000


def test_surrogates_of_names_mentioned_again(spark):
    """Names are invented."""
    rows = [(1, "Weber? Mrs Anna Weber called. Weber said: Anna Weber's, Webers, not Weberei."), (2, "Weber said"),
            (3, "Mr Sean O'Brien, Frau Peter, Frau Peters. O'Brien, Peters, Peter"), (4, "господин Иванов; Иванову")]
    got = {r.row.doc_id: (r.text, r.n_replaced) for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SHAPE), "key").collect()}
    one = re.fullmatch(r"(\w+ler)\? Mrs (\w+na) \1 called\. \1 said: \2 \1's, \1s, not Weberei\.", got[1][0])
    assert one and one[1] != "Weber" and one[2] != "Anna" and got[1][1] == 6
    assert got[2] == ("Weber said", 0)
    three = re.fullmatch(r"Mr (\w+rt) (\w+ler), Frau (\w+ler), Frau (\w+ler)\. \2, \4, \3", got[3][0])
    assert three and len({*three.groups()}) == 4
    assert re.fullmatch(r"господин (\w+енко); \1у", got[4][0])


def test_surrogates_of_phone_numbers(spark):
    """Numbers are invented."""
    phones = ["(415) 555-2671", "415-555-2671", "415.555.2671", "1-415-555-2671", "+1.415.555.2671", "+1.4155552671", "+33 1 23 45 67 89",
              "+33.1.23.45.67.89", "+33 1.23.45.67.89", "01 23 45 67 89", "01.23.45.67.89", "030 12345678", "089/1234567", "(020) 7946 0958",
              "+44 20 7946 0958", "+1 (743) 555-3824", "8 (495) 123-45-67", "+353 (0)1 234 5678", "044 668 18 00"]
    others = ["2024-01-02", "03.04.2024 12:30", "+12.50", "+12.3456", "1,234,567", "3.14159", "978-0-306-40615-7", "g++6.0.28", "12 345 678"]
    rows = list(enumerate([f"call {p}, or" for p in phones] + others))
    got = {r.row.doc_id: (r.text, r.n_replaced) for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SHAPE), "key").collect()}
    shape = lambda text: re.sub("[0-9]", "0", text)
    for i, text in rows[:len(phones)]:
        assert got[i][0] != text and shape(got[i][0]) == shape(text) and got[i][1] == 1, text
    assert [got[i] for i, _ in rows[len(phones):]] == [(text, 0) for text in others]


def test_surrogates_for_every_short_entity(spark):
    """All short addresses and numbers of a shape: more than there are surrogates of that length."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [("email", f"{a}@{b}.com") for a in letters for b in letters] + [("email", "_@-.com")]
    rows += [("phone", f"+123{i:02}") for i in range(100)]
    table = surrogates.surrogate_table(spark.createDataFrame(rows, "kind string, value string"), "key").collect()
    new = {r.surrogate for r in table}
    assert len(table) == len(new) == len(rows) and not new & {value for _, value in rows}
    assert all(re.fullmatch(r"[a-z_]+@[a-z-]+\.com" if r.kind == "email" else r"\+123[0-9]+", r.surrogate) for r in table)


def test_shards(docs, texts):
    rows = sharding.assign_shards(docs, 5_000).collect()
    total, members = {}, {}
    for r in rows:
        total[r.shard] = total.get(r.shard, 0) + r.n_bytes
        members[r.shard] = members.get(r.shard, 0) + 1
    assert len(rows) == len(texts) and all(total[r.shard] == r.shard_bytes for r in rows)
    assert all(total[s] <= 5_000 or members[s] == 1 for s in total)
    for shard in total:  # a shard exists only because the bucket above it was too large
        assert sum(n for s, n in total.items() if s.startswith(shard[:-1])) > 5_000


def test_written_shards(spark, docs, texts, tmp_path):
    wide = docs.selectExpr("doc_id", "text", "doc_id % 3 as shard")
    folder = f"{tmp_path}/shards"
    stored = sharding.write_shards(wide, folder, 5_000).collect()
    assert {r.row.doc_id: (r.row.text, r.row.shard) for r in stored} == {d: (text, d % 3) for d, text in texts.items()}
    assert {r.row.doc_id: r.shard for r in stored} == {r.row.doc_id: r.shard for r in sharding.assign_shards(docs, 5_000).collect()}
    for shard in {r.shard for r in stored}:
        own = spark.read.parquet(f"{folder}/shard={shard}").select("row.doc_id").collect()
        assert sorted(r.doc_id for r in own) == sorted(r.row.doc_id for r in stored if r.shard == shard)


def test_quality(spark):
    rng = random.Random(2)
    words = ["the", "and", "river", "stone", "walks", "over", "light", "green"]
    rows, labels = [], []
    for i in range(600):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(5, 60)))
        rows.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, "other"))
        labels.append((i, int(i % 4 != 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "")], SHAPE + ", score string")
    labels = spark.createDataFrame([*labels, (900, None)], "doc_id long, quality int")
    scores = {r.row.doc_id: (r.row.score, r.score) for r in quality.fitted_model(docs, labels).score(docs).collect()}
    assert sum((scores[i][1] >= 0.7) == (i % 4 != 0) for i in range(600)) > 590
    assert scores[900][0] is None and scores[900][1] == scores[901][1] and 0 <= scores[900][1] <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SHAPE)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_dedup.near_duplicates(none), repeats.remove_repeats(none), licenses.find_licenses(none), secrets.find_secrets(none),
                   sharding.assign_shards(none), surrogates.replace_personal_data(none, "k"), decontaminate.benchmark_hits(none, benchmark),
                   quality.keep_good(none, labels)):
        assert result.count() == 0
