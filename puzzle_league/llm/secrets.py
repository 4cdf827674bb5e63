"""Secret scans with a trigram index, in built-in Spark functions throughout.

Each rule is a regular expression. From it follow the trigrams every match must hold, as
alternatives of trigrams that occur together. An inverted index lists the documents of each of
these trigrams, postings are intersected per alternative, and only documents left over are
searched with the rule's expression. A rule without such trigrams searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose `group` has at least `length` characters. Patterns are read
    by Java and by Python, so they keep to what both share."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
PROVIDER_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case: every match holds all trigrams of at least one.
    An empty alternative means that matches need no trigram at all."""
    ops = re._constants

    def walk(parts, paths: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
        """Paths so far: the trigrams they need, and the last characters when these are certain."""
        for op, value in parts:
            if op is ops.LITERAL:
                tails = [(needs, (tail + chr(value).lower())[-3:]) for needs, tail in paths]
                paths = {(needs | {tail} if len(tail) == 3 else needs, tail) for needs, tail in tails}
            elif op is ops.SUBPATTERN:
                paths = walk(value[-1], paths)
            elif op is ops.BRANCH:
                paths = set().union(*(walk(branch, paths) for branch in value[1]))
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[:2] == (0, 1):
                paths = paths | walk(value[2], paths)
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
                paths = {(needs, "") for needs, _ in walk(value[2], paths)}
            else:
                paths = {(needs, "") for needs, _ in paths}
        return paths

    found = {needs for needs, _ in walk(re._parser.parse(pattern), {(frozenset(), "")})}
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def posting_lists(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, doc_id) of some trigrams, without regard to case."""
    wanted = F.array(*map(F.lit, trigrams))
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))[0]
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document meets."""
    wanted = [(rule.kind, f"{rule.kind} {i}", trigram, len(needs))
              for rule in rules for i, needs in enumerate(trigram_query(rule.pattern)) for trigram in sorted(needs)]
    trigrams = sorted({w[2] for w in wanted})
    alternatives = F.create_map(*[x for t in trigrams for x in (F.lit(t), F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(path).alias("path"), F.lit(n).alias("n"))
        for kind, path, trigram, n in wanted if trigram == t]))])
    met = (posting_lists(docs, trigrams).distinct()
           .select("doc_id", F.explode(alternatives[F.col("trigram")]).alias("query"))
           .groupBy("doc_id", "query").agg(F.count("*").alias("held")).where("held = query.n"))
    return met.groupBy("doc_id").agg(F.collect_set("query.kind").alias("kinds"))


def _spans(rule: Rule, order: int, found: str) -> Column:
    """The spans of a rule's matches `found`, in code points: what stands between the matches
    gives their places."""
    pattern = F.lit(rule.pattern)
    parts = F.slice(F.arrays_zip(F.split("text", pattern, -1).alias("before"), F.col(found).alias("match"),
                                 F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value")), 1, F.size(found))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>)")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.length, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PROVIDER_RULES) -> DataFrame:
    """`docs` (doc_id, text and any others) as the struct `row`, with `secrets`: the spans
    (start, rank, kind, end) of every rule's leftmost matches that do not overlap each other, by
    start and then by the rules' order. Ends are exclusive and count code points.

    Null and empty texts hold no secrets. Repeated rows each get their own result.
    """
    indexed = tuple(rule for rule in rules if all(trigram_query(rule.pattern)))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumns({"doc_id": F.col("row.doc_id"), "text": F.coalesce("row.text", F.lit(""))})
    if indexed:
        met = candidates(docs.select("doc_id", "text"), indexed).withColumnRenamed("doc_id", "met_id")
        rows = rows.join(met, F.col("doc_id").eqNullSafe(F.col("met_id")), "left")
    # A short run of the longest class a full search needs is looked for first, at a fraction of the cost.
    searched = {rule.kind: F.array_contains("kinds", rule.kind) if rule in indexed
                else F.col("text").rlike(re.sub(r"\+$", f"{{{rule.length}}}", rule.pattern)) for rule in rules}
    none = F.expr("cast(array() as array<string>)")
    found = rows.withColumns({f"found_{rule.kind}": F.when(
        searched[rule.kind], F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))).otherwise(none) for rule in rules})
    spans = F.concat(*[_spans(rule, i, f"found_{rule.kind}") for i, rule in enumerate(rules)])
    return found.select("row", F.array_sort(spans).alias("secrets"))


def remove_documents(docs: DataFrame) -> DataFrame:
    """`docs` without the rows that hold a secret; all columns stay. Null and empty texts hold
    none, and repeated rows stay or go together."""
    return find_secrets(docs).where(F.size("secrets") == 0).select("row.*")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: how many of the basic kinds, a digest of their spans, and the
    spans of all kinds as kind:start:end."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "row.doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(written(F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))
