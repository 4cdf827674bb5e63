"""The corpus pipeline over a small corpus with one reason to drop a document each."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b + c for a in ("ri", "sto", "wa", "li", "har", "no") for b in ("ver", "ne", "lk", "gh", "bou") for c in ("", "s", "t", "ing", "er", "ed")]
# Columns named like those the stages add for themselves.
SHAPE = "doc_id long, text string, score double, row string, kinds string, secrets string, ids string, component_id long"


def test_each_stage_drops_what_it_should(spark, tmp_path):
    """The texts and the credential are invented."""
    rng = random.Random(6)
    passage = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = {i: passage(60) for i in range(400)}
    labels = [(i, 1) for i in texts]
    for i in range(400, 600):
        texts[i] = passage(60).upper().replace(" ", "!! ")
        labels.append((i, 0))
    item = passage(14)
    texts[700] = f"{texts[5]} {WORDS[0]}"
    texts[701] = f"{passage(30)} {item} {passage(30)}"
    texts[702] = f"{passage(30)} password = hunter2hunter2 {passage(30)}"
    extra = (0.5, "r", None, "s", None, 3)
    docs = [(i, text, *extra) for i, text in texts.items()]
    docs += [(None, f"{texts[6]} {WORDS[1]}", *extra), (800, None, *extra), (801, "", *extra)]
    spark.createDataFrame(docs, SHAPE).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    dropped = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, current, str(tmp_path))
        assert kept.columns == current.columns
        kept.write.parquet(f"{tmp_path}/stage_{i}")
        kept = spark.read.parquet(f"{tmp_path}/stage_{i}")
        ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
        dropped.append(ids(current) - ids(kept))
        current = kept
    assert set(range(400, 600)) <= dropped[0] <= set(range(400, 600)) | {800, 801}
    assert dropped[1:] == [{700}, {701}, {702}]
    assert current.where("doc_id < 400").count() == 400
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == current.count()
