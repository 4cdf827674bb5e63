"""Token ids against the tokenizer library, and top-k search against all products."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from puzzle_league.llm import tokens, topk
from puzzle_league.llm.lexicon import Lexicon, build_lexicon


def test_lexicon_returns_exactly_its_words():
    entries = {w.encode(): range(i, i + i % 4 + 1) for i, w in enumerate(["a", "as", "task", "tasks", "ask", "é", "éa", "masks"])}
    lexicon = Lexicon(build_lexicon(entries))
    assert {w: lexicon.get(w) for w in entries} == {w: list(ids) for w, ids in entries.items()}
    assert [lexicon.get(w) for w in (b"", b"t", b"taskss", b"mask", b"z")] == [None] * 5
    assert Lexicon(build_lexicon({})).get(b"a") is None


def test_round_trip_equals_the_library(spark):
    rng = random.Random(3)
    parts = ["a", "The ", "é", "É", "ΟΔΟΣ ", "İ", "<|endoftext|>", "'s", "12", "\n\t", " ", "日本", "한", "🎉", "²", "_-", "ß", "\U0001e922", "stone "]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(14))) for i in range(800)} | {900: None, 901: "", 902: "word " * 50_000}
    vocabulary = tokens.read_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in tokens.decode(tokens.encode(docs, vocabulary, lexicon_words=10), vocabulary).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.text) == (ids, library.decode(ids, skip_special_tokens=False))


def test_top_k_with_ties_nulls_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    monkeypatch.setattr(topk, "SHARD_ROWS", 70)
    monkeypatch.setattr(topk, "LEAF_ROWS", 16)
    rng = np.random.default_rng(1)
    vectors = {i: (rng.normal(size=4) if i % 3 else np.ones(4)).tolist() for i in range(1500)}
    odd = [(2000, None), (2001, []), (2002, [1.0, None, 2.0, 3.0]), (2003, [float("nan")] * 4), (2004, [1.0, 2.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(3)
    got = sorted(map(tuple, topk.top_k(rows.where("vec_id % 50 = 0"), rows).collect()))
    whole = np.floor(256 * np.array(list(vectors.values()))).astype(int)
    expected = []
    for query in range(0, 1500, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        expected += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == expected
    assert topk.top_k(rows, rows.limit(0)).collect() == topk.top_k(rows.limit(0), rows).collect() == []
