"""License scans: license phrases, and text blocks that contain a license notice.

Phrases are found word for word. Notices are found by an exact set-similarity join between
the notices' word sets and the documents' blocks. A block is any run of 64 words of a text, or
of as many as the notice has if those are more. Line breaks do not end it, since notices are
often wrapped. It matches a notice when it holds at least `CONTAINMENT` of the notice's
distinct words.

Notice words are ordered from rarest to most frequent over the whole corpus. A block that
matches must hold one of a notice's rarest words (prefix filter), must have enough words
(length filter), and must have enough notice words left after the first shared one
(positional filter). The filters look at stretches of two blocks' length around those rare
words. Every block lies whole in some stretch, and only stretches that pass are searched
block by block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.llm.words import ALPHANUMERIC, PhraseIndex, Words, find_words, text_slices

CONTAINMENT = 0.9
BLOCK_WORDS = 64

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices as they stand in published files, in lower case without punctuation.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "gnu lesser general public license as published by the free software foundation": "lgpl",
    "gnu affero general public license as published by the free software foundation": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "permission is granted to anyone to use this software for any purpose including commercial applications": "zlib",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
}


def _notice_words(notices: dict[str, str]) -> list[bytes]:
    return sorted({w.encode() for notice in notices for w in notice.split()})


def _count_words(batches: Iterator[pa.RecordBatch], vocabulary: list[bytes]) -> Iterator[pa.RecordBatch]:
    counts = dict.fromkeys(vocabulary, 0)
    index = PhraseIndex({w: w for w in vocabulary})
    for batch in batches:
        for texts in text_slices(batch):
            words = find_words(texts, ALPHANUMERIC)
            for _, _, word in index.find(words, words.keys()):
                counts[word] += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def word_frequencies(docs: DataFrame, notices: dict[str, str] = NOTICES) -> dict[bytes, int]:
    """How often each notice word occurs in all texts. The result holds one number for each
    of the notices' own words, whatever the corpus."""
    vocabulary = _notice_words(notices)
    counted = docs.select("text").mapInArrow(lambda b: _count_words(b, vocabulary), "word string, n bigint")
    rows = counted.groupBy("word").agg(F.sum("n").alias("n")).collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"].encode(): r["n"] for r in rows}


class NoticeJoin:
    """The notices' side of the set-similarity join."""

    def __init__(self, notices: dict[str, str], frequencies: dict[bytes, int], containment: float) -> None:
        rank = {w: i for i, w in enumerate(sorted(frequencies, key=lambda w: (frequencies[w], w)))}
        self.rank = rank
        self.notices = []
        by_prefix: dict[bytes, list[int]] = {}
        for number, (notice, label) in enumerate(notices.items()):
            tokens = sorted({w.encode() for w in notice.split()}, key=rank.__getitem__)
            needed = math.ceil(containment * len(tokens) - 1e-9)
            self.notices.append((label, tokens, needed, max(BLOCK_WORDS, len(notice.split()))))
            for token in tokens[:len(tokens) - needed + 1]:
                by_prefix.setdefault(token, []).append(number)
        self.prefixes = PhraseIndex({w: tuple(numbers) for w, numbers in by_prefix.items()})

    def compare(self, number: int, stretch: list[bytes], held: set[bytes]) -> float:
        """The highest share of the notice's words that a block of the stretch (with the
        distinct words `held`) has, or 0 below the threshold."""
        _, tokens, needed, width = self.notices[number]
        if len(held) < needed:
            return 0.0
        shared = 0
        for i, token in enumerate(tokens):
            if shared + len(tokens) - i < needed:
                return 0.0
            shared += token in held
        if shared < needed:
            return 0.0
        own, inside, most = set(tokens), Counter(), 0
        for i, word in enumerate(stretch):
            if word in own:
                inside[word] += 1
            if i >= width and (left := stretch[i - width]) in own:
                inside[left] -= 1
                if not inside[left]:
                    del inside[left]
            most = max(most, len(inside))
        return most / len(tokens) if most >= needed else 0.0

    def find(self, words: Words, keys: np.ndarray) -> dict[int, dict[str, float]]:
        """By text: the labels whose notices a block contains, with the highest containment."""
        found: dict[int, dict[str, float]] = {}
        compared: set[tuple[int, int]] = set()
        for at, _, numbers in self.prefixes.find(words, keys):
            doc = int(np.searchsorted(words.first, at, "right")) - 1
            first, last = int(words.first[doc]), int(words.first[doc + 1])
            for width in {self.notices[n][3] for n in numbers}:
                k = (at - first) // width
                for begin in {first + max(0, k - 1) * width, first + k * width}:
                    new = [n for n in numbers if self.notices[n][3] == width and (begin, n) not in compared]
                    if not new:
                        continue
                    compared.update((begin, n) for n in new)
                    stretch = words.phrase(begin, min(2 * width, last - begin)).split(b" ")
                    held = set(stretch) & self.rank.keys()
                    for number in new:
                        if share := self.compare(number, stretch, held):
                            label = self.notices[number][0]
                            own = found.setdefault(doc, {})
                            own[label] = max(share, own.get(label, 0.0))
        return found


def _scan(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], join: NoticeJoin) -> Iterator[pa.RecordBatch]:
    index = PhraseIndex({p.encode(): label for p, label in phrases.items()})
    for batch in batches:
        for texts in text_slices(batch):
            words = find_words(texts, ALPHANUMERIC)
            keys = words.keys()
            places: list[list[dict]] = [[] for _ in range(len(texts))]
            for start, _, label in sorted(index.find(words, keys)):
                doc = int(np.searchsorted(words.first, start, "right")) - 1
                places[doc].append({"word": start - int(words.first[doc]), "label": label})
            notices: list[list[dict]] = [[] for _ in range(len(texts))]
            for doc, labels in join.find(words, keys).items():
                notices[doc] = [{"label": label, "containment": share} for label, share in sorted(labels.items())]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(words.counts, pa.int64()),
                 pa.array(places, pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                 pa.array(notices, pa.list_(pa.struct([("label", pa.string()), ("containment", pa.float64())])))],
                names=["doc_id", "n_words", "places", "notices"])


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, `places` (first word and label of every
    phrase) and `notices` (label and highest containment of every notice some block holds).

    A null or empty text has no words and no labels. Repeated rows each get their own
    result, and other columns are ignored.
    """
    join = NoticeJoin(notices, word_frequencies(docs, notices), containment)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scan(batches, phrases, join),
        f"doc_id {kind}, n_words bigint, places array<struct<word:bigint,label:string>>, "
        "notices array<struct<label:string,containment:double>>")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's license labels: those of phrases, and all with those of notices. The
    score is the highest containment of a notice, 1 for a document with a phrase, else 0."""
    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        labels("places.label").alias("base_labels"), labels("places.label", "notices.label").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))
