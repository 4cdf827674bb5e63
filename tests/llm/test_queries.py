"""Every corpus query as it runs on stored tables: its columns, digests and decisions against plain
Python, over odd rows. All texts, names and credentials are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from puzzle_league.llm import decontaminate, licenses, near_dedup, quality, repeats, secrets, sharding, surrogates, tokens, topk

from .test_text_operators import WORD, lower, sha

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder of tables, its (doc_id, text) rows and its benchmark items. The documents have columns
    named like those that the operators add, a repeated row, and nulls."""
    rng = random.Random(11)
    vocabulary = [a + b for a in ("ri", "Sto", "wá", "li", "HAR", "no") for b in ("ver", "ne", "lk", "gh", "")]
    passage = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = passage(30)
    texts = [None, "", " \n", "one", passage(30_000), f"{passage(40)} {shared}", f"{shared} {passage(50)}"]
    texts += [f"{passage(9)} Under the MIT\nLicense; CC-BY-NC {passage(9)}", f"PassWord: 'hunter2hunter2' {'0f' * 13} AKIA{'Q7' * 9}"]
    texts += [passage(rng.randrange(60)) for _ in range(80)]
    texts += [texts[20], f"{texts[21]} {vocabulary[0]}"]
    rows = list(enumerate(texts))
    rows.append(rows[30])
    items = [("b", shared), ("a", " ".join(shared.split()[5:20])), ("c", passage(12)), ("d", ""), (None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*row, "en", 0.5, "r", "i", 7) for row in rows],
                          "doc_id long, text string, lang string, score double, row string, ids string, shard int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, items


def results(df):
    return Counter(map(tuple, df.collect()))


def test_token_round_trip(spark, stored):
    folder, rows, _ = stored
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))
    library.no_truncation()
    library.no_padding()
    expected = Counter()
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc, len(ids), sha(np.array(ids, dtype="<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False))] += 1
    got = tokens.token_round_trip(spark, folder)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and results(got) == expected


def test_license_labels(spark, stored):
    folder, rows, _ = stored
    expected = Counter()
    for doc, text in rows:
        words = WORD.findall(lower(text))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        expected[doc, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))] += 1
    got = licenses.license_labels(spark, folder)
    assert results(got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) == expected
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got.where("n_base > 0").collect())


def test_contamination(spark, stored):
    folder, rows, items = stored
    expected = Counter()
    for doc, text in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item, item_text in items:
            own = WORD.findall(lower(item_text))
            windows = {tuple(own[i:i + 10]) for i in range(max(1, len(own) - 9))} if own else set()
            for i in range(len(words)):
                if tuple(words[i:i + min(10, len(own))]) in windows:
                    hit.update(range(i, i + min(10, len(own))))
                    found.add(item)
        expected[doc, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)] += 1
    assert results(decontaminate.contamination(spark, folder)) == expected and sum(key[-1] for key in expected) >= 2


def test_secret_spans(spark, stored):
    folder, rows, _ = stored
    expected = Counter()
    for doc, text in rows:
        text = text or ""
        kinds = [[m for m in ASSIGN.finditer(text) if len(m[2]) >= 6], [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        spans = sorted((m.start(), i, m.end()) for i, found in enumerate(kinds) for m in found)
        expected[doc, *map(len, kinds), sha(",".join(f"{('assign', 'access', 'hex')[i]}:{a}:{b}" for a, i, b in spans))] += 1
    got = secrets.secret_spans(spark, folder)
    assert results(got.drop("spans")) == expected and got.where("n_assign = 1 and n_access = 1 and n_hex = 1").count() == 1


def test_secret_kinds_beyond_the_basic_ones(spark):
    texts = ["x ghp_" + "a1B2" * 9, "xoxb-123456789012-123456789012-" + "aB3d" * 6, "AIza" + "Sy0-_" * 7,
             "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0." + "dBjftJeZ4CVP" * 3, "-----BEGIN RSA PRIVATE KEY-----\nMIIB\n-----END RSA PRIVATE KEY-----"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kinds = {r.row.doc_id: {s.kind for s in r.secrets} for r in found}
    assert [kinds[i] & {"github", "slack", "google", "jwt", "private_key"} for i in range(5)] == [{"github"}, {"slack"}, {"google"}, {"jwt"}, {"private_key"}]


def test_near_duplicate_groups(spark, stored):
    got = near_dedup.near_duplicate_groups(spark, stored[0]).select("doc_id", "n_shingles", "component_id", "kept").collect()
    dropped = {(r.doc_id, r.component_id) for r in got if not r.kept}
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", lower(text)) for doc, text in stored[1]}
    sets = {doc: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for doc, w in words.items()}
    pairs = {(b, a) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert len(got) == len(stored[1]) and dropped == pairs and {r.doc_id: r.n_shingles for r in got} == {d: len(s) for d, s in sets.items()}


def test_repeated_passages(spark, stored):
    folder, rows, _ = stored
    first = {}
    for doc, text in sorted(set(rows)):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc)
    expected = Counter()
    for doc, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone.update(range(i, i + 50))
        kept = bytes(c for i, c in enumerate(data) if i not in gone)
        expected[doc, len(data), len(gone), sum(i - 1 not in gone for i in gone), sha(kept)] += 1
    assert results(repeats.repeated_passages(spark, folder)) == expected


def test_quality_scores(spark, stored):
    folder, rows, _ = stored
    got = quality.quality_scores(spark, folder).select("doc_id", "held_out", "score", "predicted").collect()
    assert Counter(r.doc_id for r in got) == Counter(doc for doc, _ in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)


def test_document_shards(spark, stored):
    folder, rows, _ = stored
    got = results(sharding.document_shards(spark, folder).select("doc_id", "n_bytes", "shard"))
    assert got == Counter((doc, len((text or "").encode()), "-") for doc, text in rows)


def test_surrogates_change_with_each_run(spark, tmp_path):
    texts = [(1, "Mrs Anna Weber wrote. Ask Weber or a.weber@example.org."), (2, None), (3, "nobody"), (3, "nobody")]
    spark.createDataFrame([(*t, "m") for t in texts], "doc_id long, text string, names string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = (surrogates.pseudonymous_documents(spark, str(tmp_path)).orderBy("doc_id").collect() for _ in range(2))
    assert first[0].text != second[0].text and "Weber" not in first[0].text + second[0].text
    assert [tuple(r) for r in first[1:]] == [(2, None, 0), (3, "nobody", 0), (3, "nobody", 0)]
    same = [surrogates.pseudonymous_documents(spark, str(tmp_path), "k").orderBy("doc_id").first().text for _ in range(2)]
    assert same[0] == same[1]


def test_nearest_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).astype(np.float32) for i in range(200)} | {250: np.ones(8, dtype=np.float32)}
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()] + [(300, None, 1), (350, [None] * 8, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, shard int").write.parquet(f"{tmp_path}/embeddings.parquet")
    ids = np.array(list(vectors))
    whole = np.floor(256 * np.array(list(vectors.values()), dtype=np.float64)).astype(np.int64)
    expected = Counter()
    for query in (0, 50, 100, 150, 250):
        scores = whole @ whole[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        expected.update((query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1))
    assert results(topk.nearest_vectors(spark, str(tmp_path))) == expected
