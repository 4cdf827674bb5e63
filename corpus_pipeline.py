"""From raw documents to token ids, in five stages over the whole corpus.

Documents of poor quality, near duplicates, documents that repeat benchmark items and
documents that hold secrets are removed in turn. What is left is encoded. Every stage is
written as parquet and read back by the next, so a lost executor repeats one stage at most.

Documents may lack a doc_id or a text, and rows may repeat. A missing text is treated as an
empty one. Other columns pass through all stages but the last, whatever their names.

    from corpus_pipeline import run
    run(spark, "/data/tables")   # documents, labels and benchmark as <name>.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from puzzle_league.llm import decontaminate, near_dedup, quality, secrets, tokens
from puzzle_league.sources.storage import new_run_dir, write_table

# Copies are dropped from a lower similarity than `near_duplicates` groups them by: a corpus to learn
# from loses little with one of two texts that share most of their shingles.
NEAR_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the labels of the tables. Empty
    texts are scored like others, and repeated rows stay or go together."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, at a similarity of 0.8 or more. Empty texts and
    rows without a doc_id stay, and so do rows that repeat the doc_id of one that stays."""
    return near_dedup.keep_one(docs, NEAR_PERCENT)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item. Empty texts share none."""
    return decontaminate.remove_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passwords, keys and tokens. Empty texts hold none."""
    return secrets.remove_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row's doc_id and token ids; an empty text has none."""
    return tokens.encode(docs, tokens.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", drop_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/stage_{number}")
    return docs
