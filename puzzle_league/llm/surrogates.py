"""Personal data replaced by surrogates, in built-in Spark functions throughout.

Addresses, numbers and names are found by pattern; a name found after a title is also
replaced wherever else its text has it. Each distinct one gets a surrogate of its
own kind, derived from a secret key: an e-mail address stays one, a card number keeps its
length and check digit, a name keeps its script and, by its title, its gender. The same
entity gets the same surrogate in every text, and surrogates that two entities would share,
or that a real entity already bears, are drawn again, so distinct entities stay distinct.
Surrogates grow with the number of draws, so there are enough for any number of entities.
"""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.sources.storage import materialize

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Frau", "Madame", "Señora", "госпожа")

NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,40}(?:-?\p{Lu}\p{Ll}{1,40}){0,2}"
# Case endings that a name may bear when it is mentioned again.
CASES = "s|а|у|е|ом|ым|ой"

PHONES = (
    # With a country code: groups of two to four digits, the first of them also a single digit.
    r"\+[0-9]{1,3}(?:[ -]?\([0-9]{1,4}\))?(?:[ -]?[0-9](?=[ -]))?(?:[ -]?[0-9]{2,4}){2,4}(?![0-9])",
    # The same with dots, in at least eight digits, so that signed decimals and versions stay.
    r"\+(?=(?:[ .]?[0-9]){8})[1-9][0-9]{0,2}(?:\.[0-9]{1,4}|\x20[0-9]{1,4}(?=\.[0-9]+\.))(?:\.[0-9]{2,8}){1,4}(?![0-9])",
    r"\+[1-9][0-9]{0,2}\.[0-9]{8,12}(?![0-9])",
    # (415) 555-2671, 1-415-555-2671, 8 (495) 123-45-67
    r"(?<![0-9A-Za-z])(?:[18][ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-](?:[0-9]{4}|[0-9]{2}[ .-][0-9]{2})(?![0-9A-Za-z])",
    # 01 23 45 67 89
    r"(?<![0-9A-Za-z])0[1-9](?:[ .-][0-9]{2}){4}(?![0-9A-Za-z])",
    # 030 12345678, (089) 123-4567, 020 7946 0958, 044 668 18 00
    r"(?<![0-9A-Za-z])(?:\(0[0-9]{1,4}\)\x20?|0[0-9]{1,4}[ /-])(?:[0-9]{5,9}|[0-9]{3,4}[ -][0-9]{3,4}|[0-9]{3}[ -][0-9]{2}[ -][0-9]{2})(?![0-9A-Za-z])",
)
# What stays of a number: its country code, or the digit that is dialled before an area code.
PHONE_LEAD = r"\+[0-9]{1,3}|\(?0|[18](?=[ .-])|"

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,24}",
    "ip": r"(?<![0-9A-Za-z.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
    "phone": "|".join(PHONES),
    "name": rf"(?<!\p{{L}})(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.?\x20{NAME}(?:\x20{NAME})?",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())

SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ha", "jo", "ke", "li", "ma", "ne", "ro", "sa", "ti", "vo", "wi", "ze"),
    "cyrillic": ("ба", "де", "ви", "го", "за", "ко", "ле", "ми", "на", "по", "ро", "са", "ти", "фе", "ха", "ше"),
}
ENDINGS = {
    ("latin", "male"): "rt", ("latin", "female"): "na", ("latin", "family"): "ler",
    ("cyrillic", "male"): "слав", ("cyrillic", "female"): "рина", ("cyrillic", "family"): "енко",
}
NAME_KINDS = ("family", "female", "male")

# IPv4 addresses cannot grow. After so many draws, the surrogate is an IPv6 address.
# So many draws fail for an address only when nearly all addresses are taken.
IPV4_DRAWS = 64


def _kind(match: Column) -> Column:
    rest = F.when(match.contains("@"), "email").when(match.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip")
    rest = rest.when(match.rlike("^([0-9]{13,19}|[0-9]{4}([ -][0-9]{4}){3})$"), "card")
    return rest.when(match.rlike("^[+(0-9]"), "phone").otherwise("name")


def _entities(match: Column) -> Column:
    """The parts of a match that are replaced: names by given and family name, others whole."""
    one = lambda kind, value: F.struct(kind.alias("kind"), value.alias("value"))
    words = F.split(match, " ")
    gender = F.when(F.regexp_replace(words[0], r"\.$", "").isin(*MALE_TITLES), "male").otherwise("female")
    return (F.when(_kind(match) != "name", F.array(one(_kind(match), match)))
            .when(F.size(words) == 3, F.array(one(gender, words[1]), one(F.lit("family"), words[2])))
            .otherwise(F.array(one(F.lit("family"), words[1]))))


def _masked(value: Column, digest: Column) -> Column:
    """Digits for digits and letters for letters, by the digest; other characters stay."""
    digits, letters = F.translate(digest, "abcdef", "927485"), F.translate(digest, "0123456789", "ghijkmnprs")

    def character(i: Column) -> Column:
        own, at = F.substr(value, i, F.lit(1)), (i - 1) % 64 + 1
        letter = F.substr(letters, at, F.lit(1))
        return (F.when(own.rlike("[0-9]"), F.substr(digits, at, F.lit(1))).when(own.rlike("[a-z]"), letter)
                .when(own.rlike("[A-Z]"), F.upper(letter)).otherwise(own))

    return F.when(F.length(value) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), character), "")).otherwise("")


def _checked(number: Column) -> Column:
    """A card number with its last digit set to the check digit of the others."""
    body = F.reverse(F.regexp_replace(F.expr("substr(number, 1, length(number) - 1)"), "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(body, i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), add)
    return F.concat(F.expr("substr(number, 1, length(number) - 1)"), ((10 - total % 10) % 10).cast("string"))


def _surrogate(key: str) -> list[tuple[str, Column]]:
    """The columns that lead from kind, value and attempt to the surrogate, in order."""
    value, digest = F.col("value"), F.col("digest")
    part = lambda pattern: F.regexp_extract(value, pattern, 1)
    more = lambda character: F.repeat(F.lit(character), F.greatest(F.col("attempt") - 1, F.lit(0)))
    octet = lambda i: (F.conv(F.substr(digest, F.lit(4 * i + 1), F.lit(4)), 16, 10).cast("int") % 223 + 1).cast("string")

    def name(script: str) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.col("attempt") + 2), lambda i: F.array(*map(F.lit, SYLLABLES[script]))[
            F.conv(F.substr(digest, i % 64 + 1, F.lit(1)), 16, 10).cast("int")])
        ending = reduce(lambda out, k: out.when(F.col("kind") == k, ENDINGS[script, k]), ("female", "family"), F.when(F.col("kind") == "male", ENDINGS[script, "male"]))
        return F.initcap(F.concat(F.array_join(parts, ""), ending))

    return [
        ("digest", F.sha2(F.concat_ws("|", F.lit(key), "kind", "value", "attempt").cast("binary"), 256)),
        ("number", F.concat(part("^(.)"), _masked(F.concat(part("^.(.*)$"), more("0")), digest))),
        ("surrogate", F.when(F.col("kind") == "email", F.concat(_masked(F.concat(more("x"), part(r"^(.*)\.")), digest), part(r"(\.[^.]*)$")))
         .when(F.col("kind") == "phone", F.concat(part(f"^({PHONE_LEAD})"), _masked(F.concat(part(f"^(?:{PHONE_LEAD})(.*)$"), more("0")), digest)))
         .when((F.col("kind") == "ip") & (F.col("attempt") < IPV4_DRAWS), F.concat_ws(".", *map(octet, range(4))))
         .when(F.col("kind") == "ip", F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substr(digest, F.lit(4 * i + 1), F.lit(4))) for i in range(6)]))
         .when(F.col("kind") == "card", _checked(F.col("number")))
         .when(value.rlike(r"^\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))),
    ]


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct entities (kind, value). No two entities of a kind
    share a surrogate, and none is the value of another entity."""
    def derived(rows: DataFrame) -> DataFrame:
        return reduce(lambda df, column: df.withColumn(*column), _surrogate(key), rows).select("kind", "value", "attempt", "surrogate")

    chosen = materialize(derived(entities.select("kind", "value", F.lit(0).alias("attempt"))))
    while True:
        first = chosen.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        real = chosen.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = materialize(chosen.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                              .withColumn("taken", (F.col("owner") != F.col("value")) | F.coalesce("real", F.lit(False))))
        again = checked.where("taken")
        if again.isEmpty():
            return chosen.select("kind", "value", "surrogate")
        chosen = materialize(checked.where("not taken").select("kind", "value", "attempt", "surrogate").union(
            derived(again.select("kind", "value", (F.col("attempt") + 1).alias("attempt")))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` (doc_id, text and any others) as the struct `row`, with `text`, in which personal
    data are replaced, and n_replaced, the number of places. A name that follows a title
    somewhere in a text is replaced in all of that text, with or without a title. Texts without any stay as they
    are, null texts stay null, and repeated rows each get their own result."""
    matches = lambda pattern: F.regexp_extract_all(F.coalesce("text", F.lit("")), pattern, F.lit(0))
    held = materialize(docs.select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform(matches(F.lit(ANY)), _entities)))).alias("entity"))
                       .distinct().select("doc_id", "entity.*"))
    table = surrogate_table(held.select("kind", "value").distinct(), key)
    known = (held.join(table, ["kind", "value"]).groupBy(F.col("doc_id").alias("held_id"))
             .agg(F.map_from_entries(F.collect_list(F.struct(F.struct("kind", "value"), "surrogate"))).alias("known"),
                  F.collect_set(F.when(F.col("kind").isin(*NAME_KINDS), F.col("value"))).alias("names")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    rows = rows.join(known, F.col("doc_id").eqNullSafe(F.col("held_id")), "left")
    # Longer names first, so that a name is not taken for a shorter one with a case ending.
    mention = F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})(?:"), F.array_join(F.reverse(F.array_sort("names")), "|"), F.lit(rf")(?=(?:{CASES})?(?!\p{{L}}))"))
    rows = rows.withColumn("pattern", F.when(F.size("names") > 0, mention).otherwise(ANY))
    rows = rows.withColumn("found", F.when(F.col("known").isNotNull(), matches(F.col("pattern"))))

    def replaced(match: Column) -> Column:
        new = F.transform(_entities(match), lambda entity: F.col("known")[entity])
        alone = F.coalesce(*[F.col("known")[F.struct(F.lit(kind).alias("kind"), match.alias("value"))] for kind in NAME_KINDS])
        return (F.when(_kind(match) != "name", new[0]).when(match.contains(" "), F.concat_ws(" ", F.split(match, " ")[0], new))
                .otherwise(alone))

    parts = F.arrays_zip(F.split("text", F.col("pattern"), -1).alias("kept"), F.transform("found", replaced).alias("new"))
    text = F.array_join(F.flatten(F.transform(parts, lambda p: F.array(p["kept"], F.coalesce(p["new"], F.lit(""))))), "")
    return rows.select("row", F.when(F.col("found").isNull(), F.col("text")).otherwise(text).alias("text"),
                       F.coalesce(F.size("found"), F.lit(0)).cast("bigint").alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many were replaced. Whoever
    knows the key can test which surrogate a guessed name has. So each run draws its own, unless
    surrogates are to stay the same between runs and a `key` is given."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key or token_hex(32)).select("row.doc_id", "text", "n_replaced")
