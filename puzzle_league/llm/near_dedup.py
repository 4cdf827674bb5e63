"""Near-duplicate documents: groups linked by shared five-word shingles.

1. Each text becomes its set of shingle hashes, a MinHash sample of the set, band keys over
   the sample, and an odd sketch: a bitmap in which every sampled value flips one bit. The
   share of differing bits of two sketches estimates the similarity of their sets closely
   where it is high. Texts with equal sets form one class; one of each goes on.
2. Classes that share a band key are candidates. Each is first compared with the smallest
   class of a few of its keys; the links found this way join most of a large group. Then
   only classes of still different components are compared, those outside the key's
   largest component with all others. So no group is expanded into all its pairs, and every
   candidate pair is either compared or already known to be connected.
3. Where very many texts of a key are alike but not linked, such as letters from one form,
   comparing all of them would grow with the square of their number. Their shingles are put in
   one order, those of a sample letter last. Two sets that are similar enough then share one of
   their first shingles, and letters that share only the form have none in common there. Texts
   whose first shingles are still those of many others are compared key by key as before.
4. A candidate pair is dropped when its sketches, or like bitmaps of the whole sets, differ
   too much for the wanted similarity. The rest are confirmed on both full shingle sets.

With 32 bands of 6 values, a pair at similarity 0.85 shares no key once in four million, and
one at 0.8 once in 17,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.llm.components import connected_components
from puzzle_league.llm.words import NON_SPACE, Texts, find_words, mix, run_keys, text_slices
from puzzle_league.sources.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BANDS, BAND_VALUES = 32, 6
SKETCH_LONGS = 8
SKETCH_BITS = 64 * SKETCH_LONGS
# So many keys' smallest classes are compared with each class first. This orders the work only:
# whatever stays unconnected is compared in full afterwards.
FIRST_HEADS = 4
# A band key is crowded when so many of its classes are outside its largest component, and a
# shingle is busy when so many texts of a crowd start with it. Both only choose how pairs are found.
CROWD, BUSY = 500, 32
SALTS = 32

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts end to end, and each text's bounds in them.
    A text of fewer than five words has one shingle, the whole text; one without words has none."""
    words = find_words(texts, NON_SPACE)
    keys, owner = words.keys(), words.owner()
    runs = run_keys(keys, SHINGLE_WORDS)
    whole = np.flatnonzero(owner[:len(runs)] == owner[SHINGLE_WORDS - 1:]) if len(runs) else np.zeros(0, np.int64)
    hashes, owners = [runs[whole]], [owner[whole]]
    counts = words.counts
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes.append(run_keys(keys, n)[words.first[short]] + np.uint64(n))
            owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch):
            hashes, bounds = shingle_sets(texts)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            starts = bounds[full]
            lowest = np.empty((len(_FACTORS), len(full)), dtype=np.uint64)
            prints = np.zeros((2, len(texts)), dtype=np.int64)
            if len(full):
                for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
                    lowest[i] = np.minimum.reduceat(hashes * factor + shift, starts)
                prints[0, full] = np.add.reduceat(hashes, starts).view(np.int64)
                prints[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5A5A5)), starts).view(np.int64)
            bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(full), axis=1)
            for i in range(BAND_VALUES):
                bands = mix(bands * np.uint64(31) + lowest[i::BAND_VALUES])
            samples = mix(lowest + np.arange(len(lowest), dtype=np.uint64)[:, None]) >> np.uint64(55)
            sketches = np.zeros((len(full), SKETCH_LONGS), dtype=np.uint64)
            each = np.arange(len(full))
            for sample in samples:  # 512 bits: three bits name the long, six the bit in it
                sketches[each, sample >> np.uint64(6)] ^= np.uint64(1) << (sample & np.uint64(63))
            whole = np.zeros((len(full), SKETCH_LONGS), dtype=np.uint64)
            if len(full):
                spots = mix(hashes) >> np.uint64(55)
                bits = np.uint64(1) << (spots & np.uint64(63))
                for i in range(SKETCH_LONGS):
                    whole[:, i] = np.bitwise_xor.reduceat(np.where(spots >> np.uint64(6) == i, bits, np.uint64(0)), starts)
            at = np.zeros(len(texts) + 1, dtype=np.int32)
            at[1:] = np.cumsum(sizes > 0)
            longs = lambda values, width, at=at: pa.ListArray.from_arrays(
                pa.array(at * width, pa.int32()), pa.array(np.ascontiguousarray(values).view(np.int64).ravel(), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints[0]), pa.array(prints[1]),
                 longs(bands.T, BANDS), longs(sketches, SKETCH_LONGS), longs(whole, SKETCH_LONGS)],
                names=["doc_id", "n_shingles", "print1", "print2", "bands", "sketch", "whole"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The (a, b) whose texts are similar enough."""
    for batch in batches:
        for left in text_slices(batch, "text_a"):
            rows = left.rows
            sets_a, bounds_a = shingle_sets(left)
            keep = np.zeros(len(rows), dtype=bool)
            at = 0
            for right in text_slices(rows, "text_b"):
                sets_b, bounds_b = shingle_sets(right)
                for i in range(len(right)):
                    a = sets_a[bounds_a[at]:bounds_a[at + 1]]
                    b = sets_b[bounds_b[i]:bounds_b[i + 1]]
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    keep[at] = shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared)
                    at += 1
            yield rows.select(["a", "b"]).filter(pa.array(keep))


def sketch_bits_apart(percent: int) -> int:
    """How many bits the sketches of two sets at this similarity differ in, in all but a few of
    a million pairs: the mean and five deviations of the number of unlike samples."""
    share, samples = percent / 100, BANDS * BAND_VALUES
    left = math.exp(-4 * samples * (1 - share) / SKETCH_BITS)
    return math.ceil(SKETCH_BITS / 2 * (1 - left) + 10 * math.sqrt(samples * share * (1 - share)) * left)


def _near_sketches(percent: int) -> F.Column:
    """Whether sketch_a and sketch_b may belong to sets of the wanted similarity. Sets of n and
    m shingles then differ in at most (n + m)(1 - s) / (1 + s) of them, and so do the bits of
    the whole sets' parity bitmaps. That bound is sharp for short texts; for long ones, whose
    bitmaps are full, the bitmaps of the fixed number of samples decide."""
    a, b = F.col("sketch_a"), F.col("sketch_b")
    apart = lambda name: sum((F.bit_count(a[name][i].bitwiseXOR(b[name][i])) for i in range(SKETCH_LONGS)), F.lit(0))
    most = (a.n_shingles + b.n_shingles) * (100 - percent)
    return (apart("whole") * (100 + percent) <= most) & (apart("sketch") <= sketch_bits_apart(percent))


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose odd sketches are close."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.where(_near_sketches(percent)).select("a", "b")


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the full shingle sets confirm."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _confirm(batches, percent), pairs.select("a", "b").schema))


def _crossing(split: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of one band key but different components whose sketches are close."""
    side = lambda x: split.select("band", *[F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "sketch", "component")],
                                  (F.col("component") == F.col("main")).alias(f"main_{x}"))
    return (side("a").where("not main_a").join(side("b"), "band")
            .where("component_a != component_b and (main_b or doc_id_a < doc_id_b)").where(_near_sketches(percent))
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())


def _first_shingles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each text's first shingles, those that the sample text lacks before those it has. A set of
    n shingles shares one of its first n - percent * n / 100 + 1 with every similar enough set."""
    for batch in batches:
        for samples in text_slices(batch, "sample"):
            known, known_bounds = shingle_sets(samples)
            at = 0
            for texts in text_slices(samples.rows):
                hashes, bounds = shingle_sets(texts)
                first = []
                for i in range(len(texts)):
                    own = hashes[bounds[i]:bounds[i + 1]]
                    old = np.isin(own, known[known_bounds[at]:known_bounds[at + 1]], assume_unique=True)
                    first.append(np.concatenate([own[~old], own[old]])[:len(own) + 1 + -len(own) * percent // 100])
                    at += 1
                ends = np.cumsum([0, *map(len, first)])
                shingles = pa.array(np.concatenate(first).view(np.int64), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(texts.rows.column(c) for c in ("crowd", "doc_id", "component")), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), shingles)],
                    names=["crowd", "doc_id", "component", "n", "first"])


def _crowd_pairs(crowded: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b) among the classes of crowded keys (band, doc_id, component), and
    the classes (doc_id, early) that must be compared key by key as well: those that have a busy
    shingle among their first. `early` tells whether a larger set may meet them there.

    Keys that share a class form one crowd, so each class has one order of shingles. Sets of n
    and m shingles are similar enough when they share s = percent * (n + m) / (100 + percent).
    The first one they share then has at least s - 1 others after it in both."""
    heads = crowded.groupBy("band").agg(F.min("doc_id").alias("head"))
    headed = crowded.join(heads, "band").groupBy("doc_id", "component").agg(
        F.min("head").alias("a"), F.collect_set("head").alias("heads"))
    joined = connected_components(headed.select("a", F.explode("heads").alias("b")))
    crowds = headed.join(joined.select(F.col("id").alias("a"), F.col("component").alias("crowd")), "a", "left").select(
        F.coalesce("crowd", "a").alias("crowd"), "doc_id", "component", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    samples = (texts.join(crowds.select(F.col("crowd").alias("doc_id")).distinct(), "doc_id")
               .select(F.col("doc_id").alias("crowd"), F.col("text").alias("sample"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")))
    rows = crowds.join(texts, "doc_id").join(samples, ["crowd", "salt"]).select("crowd", "doc_id", "component", "text", "sample")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    first = materialize(rows.mapInArrow(
        lambda batches: _first_shingles(batches, percent),
        f"crowd {id_type}, doc_id {id_type}, component {id_type}, n bigint, first array<bigint>"))

    each = first.select("crowd", "doc_id", "component", "n", F.posexplode("first").alias("at", "shingle"))
    shared = each.groupBy("crowd", "shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    met = materialize(each.join(shared, ["crowd", "shingle"])
                      .withColumn("early", F.expr(f"(n - at) * {100 + percent} >= {2 * percent} * n")))
    side = lambda x: met.where(f"texts <= {BUSY}").select(
        "crowd", "shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "component", "n", "at", "early")])
    enough = f"{percent} * (n_a + n_b) <= {100 + percent} * least(n_a - at_a, n_b - at_b)"
    pairs = (side("a").where("early_a").join(side("b"), ["crowd", "shingle"])
             .where("component_a != component_b and n_a <= n_b").where(enough)
             .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())
    return pairs, met.where(f"texts > {BUSY}").groupBy("doc_id").agg(F.max("early").alias("early"))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, crowd: int = CROWD) -> DataFrame:
    """Per doc_id of `docs` (doc_id, text): n_shingles, component_id (the smallest doc_id
    reachable over links of similarity `percent` / 100 or more) and kept (whether that is
    the document itself). `crowd` sets from how many unlinked texts of a key on the first
    shingles are compared before the texts; results do not depend on it.

    Documents without words or text are linked with nothing. Rows that repeat a doc_id give
    a row each, all in one component. Rows without a doc_id are their own, with a null
    component, and are kept. Other columns are ignored.
    """
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _signatures, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, print1 bigint, "
        "print2 bigint, bands array<bigint>, sketch array<bigint>, whole array<bigint>"))
    same = ["n_shingles", "print1", "print2"]
    linked = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linked.groupBy(*same).agg(F.min("doc_id").alias("class_id"))

    heads = materialize(linked.join(classes, same).where("doc_id = class_id")
                        .select("doc_id", "n_shingles", "bands", "sketch", "whole").dropDuplicates(["doc_id"]))
    sketches = heads.select("doc_id", F.struct("n_shingles", "sketch", "whole").alias("sketch"))
    members = heads.select("doc_id", F.explode("bands").alias("band"))
    stars = members.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    shared = materialize(members.join(stars.select("band", "head"), "band"))

    texts = materialize(docs.select("doc_id", "text").join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]))
    pairs = (shared.where("doc_id != head").groupBy("doc_id").agg(F.array_sort(F.collect_set("head")).alias("heads"))
             .select(F.col("doc_id").alias("a"), F.explode(F.slice("heads", 1, FIRST_HEADS)).alias("b")))
    links = _links(_alike(pairs, sketches, percent), texts, percent)

    found = connected_components(links)
    placed = shared.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
            .select("band", F.col("main.component").alias("main"), (F.col("n") - F.col("main.n") > crowd).alias("crowded")))
    split = materialize(placed.join(main, "band").join(sketches, "doc_id"))
    crowded = split.where("crowded")
    if crowded.isEmpty():
        crossing = _crossing(split, percent)
    else:
        first, busy = _crowd_pairs(crowded.select("band", "doc_id", "component"), texts, percent)
        left = materialize(crowded.join(busy, "doc_id"))
        left = left.join(left.where("early").select("band").distinct(), "band", "left_semi").select(*split.columns)
        crossing = _crossing(split.where("not crowded").union(left), percent).union(_alike(first, sketches, percent)).distinct()
    links = links.union(_links(crossing, texts, percent))

    component = connected_components(links).select(F.col("id").alias("class_id"), "component")
    placed = classes.join(component, "class_id", "left").select(*same, F.coalesce("component", "class_id").alias("component"))
    return signed.join(placed, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """`docs` with one document of each group of near duplicates, the one with the smallest
    doc_id; all columns stay. Rows that repeat a doc_id stay or go together, and rows without
    one stay."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
