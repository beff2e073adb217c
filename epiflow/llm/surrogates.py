"""Replace personal data in texts with made-up data of the same kind.

E-mail and IP addresses, phone, card, account and social security numbers,
access tokens and names of people are found by patterns. Each gets a surrogate
made from a keyed hash: digits stay digits, separators stay, card numbers keep
a valid check digit, and names keep gender and script. The same value gets the
same surrogate in every document. Before any text is changed, the surrogates of
all distinct values are compared with each other and with the values
themselves, and those that clash are made anew until none does.

A name is found after a title or a listed given name, with all capitalised
words that follow. Its family names are then replaced wherever they occur in
the document. Names that never follow either are not found.

Everything here is DataFrame functions; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import stored, table
from epiflow.llm.given_names import GIVEN_NAMES

KEY_SETTING = "spark.epiflow.surrogateKey"

# Titles by the gender that they tell; a name follows them.
TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа"],
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Господин"],
    "neutral": ["Dr", "Prof"],
}
# Sixteen syllables for each script, one for every hexadecimal digit.
SYLLABLES = {
    "latin": ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "va", "ge", "fi", "no", "du", "la"],
    "cyrillic": ["ба", "де", "ки", "ло", "му", "на", "пе", "ри", "со", "ту", "ва", "ге", "фи", "но", "ду", "ла"],
}
# Endings of given names by gender; family names get one that fits everybody.
ENDINGS = {
    "latin": {"female": "lina", "male": "ron", "neutral": "ris", "family": "mer"},
    "cyrillic": {"female": "лина", "male": "рон", "neutral": "рис", "family": "енко"},
}


def _any(words: dict[str, list[str]]) -> str:
    """A pattern for all words, by first letter so that most of them are never tried."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted({word for group in words.values() for word in group}):
        by_letter.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())


# Short endings after an apostrophe, as in Smith's, are no part of the name.
NAME_WORD = r"\p{Lu}(?=['’-]?\p{L})\p{L}*+(?:['’-]\p{L}{2,}+)*+"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "token": r"(?<![\p{L}\p{N}])(?:(?=[0-9a-fA-F]*\d)[0-9a-fA-F]{32,}|(?:sk|pk|ghp|AKIA|xoxb)[-_]?(?=[A-Za-z]*\d)[A-Za-z0-9]{16,})(?![\p{L}\p{N}])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?(?![\p{L}\p{N}])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,5}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\d)",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{_any(TITLES)})\.?|(?:{_any(GIVEN_NAMES)})(?:-\p{{Lu}}\p{{L}}+)?)(?: {NAME_WORD})+",
}
# One pattern for all kinds; the back-reference of card numbers is group 1 here too.
# Nothing starts within a word, so most letters of a text fail the first test.
PERSONAL = r"(?:(?<![\p{L}\p{N}])|(?=[+(]))(?:" + "|".join(
    PATTERNS[kind] for kind in ("card", "email", "ip", "token", "ssn", "account", "phone", "name")) + ")"


def personal_matches(text: Column) -> Column:
    """All matches of ``PERSONAL`` in a text.

    All kinds but names hold a digit or an @, so a text without either needs
    the search for names only, which is several times as fast.
    """
    names, everything = (F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in (PATTERNS["name"], PERSONAL))
    return F.when(text.rlike("[0-9@]"), everything).otherwise(names)


def _kind(value: Column) -> Column:
    """The kind of a whole match of ``PERSONAL``."""
    tests = [F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind)
             for kind in ("card", "email", "ip", "token", "ssn", "account", "phone")]
    return F.coalesce(*tests, F.lit("name"))


def _gender(word: Column, title: Column) -> Column:
    """The gender of a given name, or that of the title where the name does not tell."""
    given, title = F.substring_index(word, "-", 1), F.regexp_replace(title, r"\.$", "")
    return (F.when(given.isin(GIVEN_NAMES["female"]), "female").when(given.isin(GIVEN_NAMES["male"]), "male")
            .when(title.isin(TITLES["female"]), "female").when(title.isin(TITLES["male"]), "male").otherwise("neutral"))


def parts(match: Column) -> Column:
    """The parts ``(kind, value)`` of a match that each have a surrogate of their own.

    Names have one part per word, so that a person keeps the family name
    whether or not the given name is mentioned. The last word is a family name,
    and so are words between it and the given names. Titles stay as they are.
    """
    def part(kind: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"))

    words, listed = F.split(match, " "), [name for group in GIVEN_NAMES.values() for name in group]
    titled = F.regexp_replace(words[0], r"\.$", "").isin([t for group in TITLES.values() for t in group])
    name = F.transform(words, lambda word, i: part(
        F.when((i == 0) & titled, "title")
        .when((i == F.size(words) - 1) | (i > titled.cast("int")) & ~word.isin(listed), "family").otherwise(_gender(word, words[0])), word))
    return F.when(_kind(match) == "name", name).otherwise(F.array(part(_kind(match), match)))


def _nibble(digest: Column, i: Column | int) -> Column:
    """Hexadecimal digit ``i`` of the digest as a number; positions wrap around."""
    return F.instr(F.lit("0123456789abcdef"), F.substring(digest, F.lit(i) % 64 + 1, F.lit(1))) - 1


def _reshaped(value: Column, digest: Column, letters: str) -> Column:
    """Every digit and letter replaced by another of its sort, the rest unchanged."""
    def letter(i: Column) -> Column:
        return F.substring(F.lit(letters), _nibble(digest, i) + 1, F.lit(1))

    return F.array_join(F.transform(F.split(value, ""), lambda c, i: (
        F.when(c.rlike(r"^\d$"), ((_nibble(digest, i) + _nibble(digest, i + 7)) % 10).cast("string"))
        .when(c.rlike(r"^\p{Lu}$"), F.upper(letter(i))).when(c.rlike(r"^\p{L}$"), letter(i)).otherwise(c))), "")


def _with_check_digit(number: Column) -> Column:
    """Set the last digit so that the Luhn sum of all digits is a multiple of ten."""
    digits = F.filter(F.split(F.reverse(number), ""), lambda c: c.rlike(r"^\d$"))
    weighed = F.transform(digits, lambda c, i: F.when(i == 0, 0).when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(weighed, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The replacement of a part; another ``attempt`` gives another one."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(value), attempt.cast("string")), 256)
    letters = "bcdfghjkmnprstvz"

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        ending = reduce(lambda other, e: F.when(kind == e[0], e[1]).otherwise(other), ENDINGS[script].items(), F.lit(""))
        body = [F.get(syllables, _nibble(digest, i)) for i in range(5)]
        # a syllable more with each attempt, so that there are always enough names
        more = F.transform(F.sequence(F.lit(0), attempt), lambda i: F.when(i > 0, F.get(syllables, _nibble(digest, i + 4))))
        return F.initcap(F.concat(*body, F.array_join(more, ""), ending))

    octets = [(_nibble(digest, 2 * i) * 16 + _nibble(digest, 2 * i + 1)) % 254 + 1 for i in range(4)]
    email = F.concat(_reshaped(F.substring_index(value, "@", 1), digest, letters), F.lit("@"),
                     F.translate(F.substring(digest, 41, 10), "0123456789abcdef", letters), F.lit(".example"))
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|[A-Z]{2})?", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return (F.when(kind == "title", value).when(kind == "email", email)
            .when(kind == "ip", F.concat_ws(".", *[o.cast("string") for o in octets]))
            .when(kind == "token", _reshaped(value, digest, "abcdefabcdefabcd"))
            .when(kind == "card", _with_check_digit(_reshaped(value, digest, letters)))
            .when(kind.isin("ssn", "phone", "account"), F.concat(country, _reshaped(rest, digest, letters)))
            .when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))


def resolve_clashes(values: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)`` of the distinct values whose first surrogate cannot stay.

    A surrogate must differ from that of every other value of its kind, and
    from every value of its kind that occurs in the texts.
    """
    def made(rows: DataFrame) -> DataFrame:
        return rows.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, F.col("attempt")))

    state = stored(made(values.withColumn("attempt", F.lit(0))), "surrogates")
    while True:
        shared = (state.groupBy("kind", "surrogate").agg(F.min("value").alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select("kind", "surrogate", "first"))
        second = state.join(shared, ["kind", "surrogate"]).where("value <> first").select("kind", "value")
        real = state.join(values.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_semi")
        clashing = stored(second.union(real.select("kind", "value")).distinct(), "clashes")
        if clashing.isEmpty():
            return state.where("attempt > 0").select("kind", "value", "surrogate")
        again = state.join(clashing, ["kind", "value"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
        state = stored(made(again.drop("surrogate")).unionByName(
            state.join(clashing, ["kind", "value"], "left_anti")), "surrogates")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text`` and their number in ``n_replaced``.

    ``key`` decides all surrogates; keep it secret. Every other column stays as
    it is (one named ``n_replaced`` is replaced). Texts without personal data
    do not change, and null texts stay null with 0 replacements. Repeated rows
    get equal texts; an empty table gives no rows.
    """
    matches = personal_matches(F.col("text"))
    # an outer explode, since Spark would search the text once more to filter for a plain one
    found = documents.select("doc_id", F.explode_outer(matches).alias("match")).where("match is not null").distinct()
    found = stored(found.select("doc_id", F.explode(parts(F.col("match"))).alias("part"))
                   .select("doc_id", "part.*").where("kind <> 'title'"), "personal_data")
    changed = resolve_clashes(found.select("kind", "value").distinct(), key)
    exceptions = stored(found.distinct().join(changed, ["kind", "value"]).groupBy("doc_id").agg(F.map_from_entries(F.collect_set(
        F.struct(F.concat_ws(":", "kind", "value"), "surrogate"))).alias("_exceptions")), "surrogate_exceptions")

    def new(kind: Column, value: Column) -> Column:
        return F.coalesce(F.try_element_at("_exceptions", F.concat_ws(":", kind, value)), surrogate(kind, value, key, F.lit(0)))

    def replaced(match: Column) -> Column:
        return F.array_join(F.transform(parts(match), lambda p: new(p["kind"], p["value"])), " ")

    def woven(pattern: Column, found: str, change: Callable[[Column], Column]) -> Column:
        # text between matches, then the match that ends it; the last has none
        pieces = F.zip_with(F.split("text", pattern, -1), F.transform(found, change),
                            lambda before, after: F.concat(before, F.coalesce(after, F.lit(""))))
        return F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(F.col("text"))

    named = F.filter(F.flatten(F.transform("_matches", parts)), lambda p: p["kind"] == "family")
    families = F.array_join(F.sort_array(F.array_distinct(F.transform(named, lambda p: p["value"])), False), "|")
    family = F.concat(F.lit(r"(?<!\p{L})(?:"), "_families", F.lit(r")(?!\p{L})"))
    exceptions = exceptions.withColumnRenamed("doc_id", "_doc_id")
    return (documents.drop("n_replaced").join(exceptions, F.col("doc_id") == F.col("_doc_id"), "left")
            .withColumn("_matches", matches).withColumn("_families", families)
            .withColumn("text", woven(F.lit(PERSONAL), "_matches", replaced))
            .withColumn("_mentions", F.when(F.col("_families") != "", F.regexp_extract_all("text", family, F.lit(0))))
            .withColumn("text", woven(family, "_mentions", lambda name: new(F.lit("family"), name)))
            .withColumn("n_replaced", F.coalesce(F.size("_matches"), F.lit(0)) + F.coalesce(F.size("_mentions"), F.lit(0)))
            .drop("_doc_id", "_exceptions", "_matches", "_families", "_mentions"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced.

    The key comes from the session setting ``spark.epiflow.surrogateKey``.
    """
    documents = table(spark, data_dir, "documents")
    return replace_personal_data(documents, surrogate_key(spark)).select("doc_id", "text", "n_replaced")


def surrogate_key(spark: SparkSession) -> str:
    """The key set for this session; without one, surrogates can be recomputed by anyone."""
    return spark.conf.get(KEY_SETTING, "")
