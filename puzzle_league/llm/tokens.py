"""BPE encoding and decoding with a published word-level vocabulary.

Texts are normalised (composed characters, lower case) and split into words, and every word
becomes one or more tokens by the vocabulary's ranked merges. The corpus' most frequent words
are encoded once and compiled into a lexicon that each task maps into memory; words it lacks
are merged on the spot, all of a slice together. Either way a word has exactly the ids its
merges give.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from puzzle_league.llm.lexicon import Lexicon, build_lexicon
from puzzle_league.llm.words import runs, text_slices
from puzzle_league.sources.storage import materialize

VOCABULARY_FILE = "word_bpe_49k.json"
LEXICON_WORDS = 32_768
SLICE_BYTES = 4 << 20
DECODED_ROWS = 1024
PIECE_CHARS = 1 << 20
WORD_END = "</w>"

# The vocabulary's own split pattern.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# The same for texts in Latin letters up to U+024F, which need no composing either.
_LATIN = re.compile(r"[\t-\r\x20-\x7E\u00A0-\u024F]*")
_LETTERS, _NUMBERS = r"A-Za-z\u00AA\u00B5\u00BA\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F", r"0-9\u00B2\u00B3\u00B9\u00BC-\u00BE"
_LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+")
# Characters outside these ranges may be classed differently by different Unicode versions.
_SETTLED = re.compile(r"[\u0000-\u0557\u0590-\u088E\u0E00-\u208E\u20A0-\uA7CD\uAC00-\uD7FF\uF900-\uFFFD]*")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte as its own printable character, or the n-th
    unprintable one as the character 256 + n."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class Vocabulary:
    """The merges and tokens of a tokenizer file, given as its JSON text."""

    def __init__(self, text: str) -> None:
        self.text = text
        content = json.loads(text)
        ids = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        letters = _byte_letters()
        self.inner = np.array([ids[letters[b]] for b in range(256)])
        self.final = np.array([ids[letters[b] + WORD_END] for b in range(256)])
        merges = np.array([(ids[left], ids[right], ids[left + right]) for left, right in content["model"]["merges"]])
        self.joined = merges[:, 2]
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._library = None

    def __getstate__(self) -> dict:
        return {"text": self.text}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["text"])

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        data = np.frombuffer(word, dtype=np.uint8)
        return self.merge_all(data, np.zeros(1, dtype=np.int64), np.array([len(word)]))[1].tolist()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each adjacent pair, or the number of merges for a pair that never joins."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], len(self.joined))

    def merge_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words data[start:end], end to end, and each word's bounds in them.
        In every round each word joins its best-ranked pair of neighbours, wherever it stands in
        the word; words without a pair to join are done."""
        none, words = len(self.joined), np.arange(len(starts))
        bounds, letters = runs(data, starts, ends - starts)
        last = np.zeros(len(letters), dtype=bool)
        last[bounds[1:] - 1] = True
        parts = np.where(last, self.final[letters], self.inner[letters])
        rank = np.full(len(parts), none)
        rank[:-1] = np.where(last[:-1], none, self._rank(parts[:-1], parts[1:]))
        done = [(words[:0], words[:0], parts[:0])]
        while len(words):
            first = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
            lengths = np.diff(first, append=len(parts))
            best = np.minimum.reduceat(rank, first)
            ready = best == none
            if ready.any():
                own = np.repeat(ready, lengths)
                done.append((words[ready], lengths[ready], parts[own]))
                words, lengths, best, parts, last, rank = words[~ready], lengths[~ready], best[~ready], parts[~own], last[~own], rank[~own]
                if not len(words):
                    break
            join = rank == np.repeat(best, lengths)
            # Where a pair of equal parts overlaps itself, every second one joins.
            number = np.arange(len(parts))
            join &= (number - np.maximum.accumulate(np.where(join, -1, number))) % 2 == 1
            at = np.flatnonzero(join)
            parts[at] = self.joined[rank[at]]
            last[at] = last[at + 1]
            keep = np.ones(len(parts), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # where the joined parts stand once their right halves are gone
            parts, last, rank = parts[keep], last[keep], rank[keep]
            for changed in (at, at[at > 0] - 1):
                following = np.minimum(changed + 1, len(parts) - 1)
                rank[changed] = np.where(last[changed], none, self._rank(parts[changed], parts[following]))
        words, lengths, parts = (np.concatenate(found) for found in zip(*done, strict=True))
        order = np.argsort(words)
        return runs(parts, (np.cumsum(lengths) - lengths)[order], lengths[order])

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens. Texts with characters that are new to
        Unicode are split by the tokenizer library, whose tables the vocabulary goes by."""
        if _LATIN.fullmatch(text):
            return _LATIN_WORDS.findall(text.lower())
        if _SETTLED.fullmatch(text):
            return _WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        if self._library is None:
            self._library = Tokenizer.from_str(self.text)
            self._bytes = {letter: b for b, letter in _byte_letters().items()}
        split = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
        return [bytes(self._bytes[c] for c in word).decode() for word, _ in split]

    def pieces(self, text: str) -> Iterator[list[str] | int]:
        """The text's words, in lists of bounded length, and its special tokens' ids, in order."""
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                yield self.special[part]
                continue
            start = 0
            while start < len(part):
                end = part.find(" ", start + PIECE_CHARS) if len(part) - start > PIECE_CHARS else -1
                end = len(part) if end < 0 else end
                yield self.words(part[start:end])
                start = end


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary at `path`, by default the word-level one in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return Vocabulary(file.read())


def _split(batch: pa.RecordBatch, vocabulary: Vocabulary) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray]]:
    """The batch in slices of bounded size: its rows, the number of words of each, and all their
    words in order. A special token counts as a word; a final space, which no other word has,
    marks it."""
    for texts in text_slices(batch, size=SLICE_BYTES):
        counts, words = np.zeros(len(texts), dtype=np.int64), []
        for i in range(len(texts)):
            for piece in vocabulary.pieces(texts.text(i).decode()):
                own = piece if isinstance(piece, list) else [vocabulary.tokens[piece] + " "]
                words.append(pa.array(own, pa.large_string()))
                counts[i] += len(own)
        yield texts.rows, counts, pa.concat_arrays([*words, pa.array([], pa.large_string())]).dictionary_encode()


def _count(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in _split(batch, vocabulary):
            counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.string()), pa.array(counts)], names=["word", "n"])


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, n: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, n at most: all words above the lowest frequency
    level that fits. Levels are eighths of a power of two, so only some hundred rows and the
    chosen words reach the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counted = docs.select("text").mapInArrow(lambda b: _count(b, shared.value), "word string, n bigint")
    counted = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").select(
        "word", F.floor(8 * F.log2("n")).alias("level")))
    lowest, total = None, 0
    for level, words in sorted(counted.groupBy("level").count().collect(), reverse=True):
        total += words
        if total > n:
            break
        lowest = level
    return [] if lowest is None else [r["word"] for r in counted.where(F.col("level") >= lowest).collect()]


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of words end to end, and their bounds."""
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    return np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8), offsets


def _ids_of(words: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The bounds and token ids of distinct words: from the lexicon, or merged if it lacks them."""
    data, offsets = _bytes_of(words)
    special = np.flatnonzero(data[offsets[1:] - 1] == ord(" "))
    numbers = lexicon.find(data, offsets)
    numbers[special] = -1
    new = np.setdiff1d(np.flatnonzero(numbers < 0), special, assume_unique=True)
    merged = vocabulary.merge_all(data, offsets[new], offsets[new + 1])
    own = np.array([vocabulary.special[words[i].as_py()[:-1]] for i in special.tolist()], dtype=np.int32)
    # All ids end to end: those of the lexicon, of merged words and of special tokens.
    known = lexicon.bounds, lexicon.ids
    tables = [known, merged, (np.arange(len(own) + 1), own)]
    starts, lengths = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
    base = 0
    for rows, at, (bounds, ids) in zip([np.flatnonzero(numbers >= 0), new, special],
                                       [numbers[numbers >= 0], np.arange(len(new)), np.arange(len(own))], tables, strict=True):
        starts[rows] = base + bounds[at]
        lengths[rows] = np.diff(bounds)[at]
        base += len(ids)
    return runs(np.concatenate([ids for _, ids in tables]).astype(np.int32), starts, lengths)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, data: bytes) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(data)
    for batch in batches:
        for rows, counts, words in _split(batch, vocabulary):
            bounds, ids = _ids_of(words.dictionary, vocabulary, lexicon)
            own = words.indices.to_numpy()
            word_bounds, ids = runs(ids, bounds[own], np.diff(bounds)[own])
            text_bounds = word_bounds[np.concatenate([[0], np.cumsum(counts)])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(text_bounds.astype(np.int32)), pa.array(ids))],
                names=["doc_id", "ids"])


def encode(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Per row of `docs` (doc_id, text): its token ids in order, as `ids`.

    A null or empty text has no tokens. A vocabulary's special tokens in a text keep their
    own ids. Repeated rows each get their own result, and other columns are ignored.
    """
    words = pa.array(frequent_words(docs, vocabulary, lexicon_words), pa.large_string())
    data, offsets = _bytes_of(words)
    bounds, ids = vocabulary.merge_all(data, offsets[:-1], offsets[1:])
    lexicon = build_lexicon({w.encode(): ids[a:b].tolist() for w, a, b in zip(words.to_pylist(), bounds, bounds[1:], strict=False)})
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, lexicon))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda b: _encode(b, *shared.value), f"doc_id {kind}, ids array<int>")


def _decode(batches: Iterator[pa.RecordBatch], tokens: dict[int, str]) -> Iterator[pa.RecordBatch]:
    spelled = pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.large_string())
    for batch in batches:
        for start in range(0, len(batch), DECODED_ROWS):
            part = batch.slice(start, DECODED_ROWS)
            ids = part.column("ids")
            own, bounds = ids.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
            raw = own.to_numpy().astype("<u4")
            digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)]
            texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), spelled.take(own)), pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), ids, pa.array(digests, pa.string()), texts.cast(pa.string())],
                names=["doc_id", "ids", "ids_sha256", "text"])


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of `encode` with a digest of their ids and the `text` the tokens spell, joined
    by spaces and with their word-end marks, as the vocabulary file defines no decoder."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda b: _decode(b, shared.value), f"doc_id {kind}, ids array<int>, ids_sha256 string, text string")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and its decoded text."""
    vocabulary = read_vocabulary()
    decoded = decode(encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256",
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
