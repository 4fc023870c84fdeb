"""Replaces personal data in texts by surrogates, in native Spark functions only.

A surrogate looks like what it replaces: digits stay digits, an address stays
an address, and a name keeps its gender, script and case. It depends on a
secret key and on the value alone, so every mention of a person, number or
address in the corpus gets the same surrogate, also where it is written in
another format. Surrogates that collide with each other or with a value of
the corpus are drawn again, so different values stay different.
"""

from __future__ import annotations

import os
from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize

#: Titles before a name, by the gender they tell.
MALE_TITLES = "Mr|Herr|Señor|Sr|Monsieur|г-н|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|г-жа|госпожа"
#: Titles and phrases before a name that tell no gender.
OTHER_TITLES = "Dr|Prof|Professor|[Mm]y name is|[Mm]ein Name ist|[Mm]e llamo|[Jj]e m'appelle|д-р|проф|[Мм]еня зовут"
TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.?"
TITLES = rf"{TITLE}(?: {TITLE})*"
#: A name may hold apostrophes and hyphens; a possessive ending is not part of it.
NAME_WORD = r"\p{Lu}(?=\p{L}|['’-]\p{L})\p{L}*+(?:['’-](?![sS](?!\p{L}))\p{L}++)*+"
BARE_NAME = rf"(?U)(?<!\p{{L}}){NAME_WORD}"

#: Prefixes of access keys; what follows is the secret part.
KEY_PREFIX = "AKIA|gh[pousr]_"
HEX = "[0-9a-fA-F]{1,4}"

#: What is looked for, in the order in which the kinds are tried.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@\w[\w-]*(?:\.\w[\w-]*)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|\bgh[pousr]_[0-9A-Za-z]{36,}\b|\b(?i:password|passwd|secret|token|api_key)\s*[=:]\s*(?:\"[^\"\s]{8,}\"|[^\"\s]{8,})",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "address6": rf"(?<![\w:])(?:(?:{HEX}:){{7}}{HEX}|(?=[\w:]*\d)(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\w:])",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)|(?<!\d)3\d{3}[ -]?\d{6}[ -]?\d{5}(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
             r"|(?<![\w+])\+\d{1,3}[ .-]\d{2,4}[ .-]\d{6,8}(?!\d)|(?<![\w+.,])0\d{2,4}[ /-]\d{6,8}(?!\d)",
    "number": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    "name": rf"(?<![\p{{L}}]){TITLES}(?: {NAME_WORD}){{1,3}}",
}
#: Back references count groups over the whole pattern; only the card pattern has one.
PATTERN = "(?U)" + "|".join(KINDS.values())
#: A text without any of this holds nothing that PATTERN finds.
HINT = rf"[0-9@=:]|{TITLE} "

#: Given names by gender and script.
GIVEN = {
    "male latin": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noah Oscar Paul Robert Simon Thomas Victor".split(),
    "female latin": "Alice Bella Clara Diana Emma Flora Greta Helen Irene Julia Karen Laura Maria Nora Olga Paula Rosa Sara Teresa Vera".split(),
    "male cyrillic": "Антон Борис Виктор Глеб Денис Иван Кирилл Лев Максим Олег Павел Роман".split(),
    "female cyrillic": "Алина Вера Галина Дарья Елена Ирина Ксения Лидия Мария Нина Ольга Софья".split(),
}
#: Surnames, and given names beyond those above, are put together from these syllables.
SYLLABLES = {"latin": "bar ben dol fen gar hol kem lan lor mar nor pel ras sil tan ver wal zen".split(),
             "cyrillic": "бар бен дол гар кем лан лор мар нор пел рас сил тан вер зен".split()}


def _draw(seed: Column, place: Column, choices: int) -> Column:
    """A number below ``choices`` for each seed and place."""
    return F.pmod(F.xxhash64(seed, place), F.lit(choices)).cast("int")


def _pick(seed: Column, place: int, choices: list[str]) -> Column:
    return F.get(F.split(F.lit(" ".join(choices)), " "), _draw(seed, F.lit(place), len(choices)))


def _same_shape(value: Column, seed: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Another digit for a digit, another of ``letters`` of the same case for an ASCII letter."""
    def other(char: Column, place: Column) -> Column:
        def one_of(characters: str) -> Column:
            return F.substring(F.lit(characters), _draw(seed, place, len(characters)) + 1, F.lit(1))

        # a number keeps its length when its first digit is not 0
        return (F.when(char.between("0", "9"), F.when(place == 0, one_of("123456789")).otherwise(one_of("0123456789")))
                .when(char.between("a", "z"), one_of(letters))
                .when(char.between("A", "Z"), one_of(letters.upper())).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _surrogate(kind: Column, value: Column, secret: str, attempt: int) -> Column:
    """The ``attempt``-th draw. Where short values run out of others of their length, later draws are longer."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(secret), kind, value, F.lit(str(attempt))), 256)
    longer = attempt // 3
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    address = F.concat_ws(".", _draw(seed, F.lit(0), 223) + 1, *(_draw(seed, F.lit(i), 256) for i in (1, 2, 3)))
    made = F.when(kind == "address", address).when(kind == "address6", _same_shape(value, seed, "abcdef"))
    for name, choices in SYLLABLES.items():
        surname = F.concat(*(_pick(seed, i, choices) for i in range(4 + longer)))
        made = made.when((kind == "surname") & (script == name), F.initcap(surname))
    for name, choices in GIVEN.items():
        if attempt:
            letters = name.split()[1]
            ending = {"female latin": "a", "female cyrillic": "а"}.get(name, "")
            given = F.initcap(F.concat(*(_pick(seed, i, SYLLABLES[letters]) for i in range(2 + longer)), F.lit(ending)))
        else:
            given = _pick(seed, 0, choices)
        made = made.when(F.concat_ws(" ", kind, script) == name, given)
    made = made.when(kind.isin("mailbox", "host"), _same_shape(F.concat(value, F.lit("x" * longer)), seed))
    return made.otherwise(_same_shape(value, seed))


def _kind(mention: Column) -> Column:
    tests = [F.when(mention.rlike(f"(?U)^(?:{pattern})$"), kind) for kind, pattern in KINDS.items()]
    return F.coalesce(*tests)


def _names(mention: Column) -> Column:
    return F.split(F.regexp_replace(mention, f"(?U)^{TITLES} ", ""), " ")


def _like(old: Column, name: Column) -> Column:
    """``name`` in capitals if ``old`` is."""
    return F.when((old == F.upper(old)) & (F.length(old) > 1), F.upper(name)).otherwise(name)


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with every word that is the ``old`` of one of ``names`` replaced by its ``new``."""
    def put(kept: Column, word: Column) -> Column:
        new = F.get(F.filter(names, lambda name: name["old"] == F.initcap(word)), 0)["new"]
        return F.concat(kept, F.coalesce(_like(word, new), word, F.lit("")))

    words = F.regexp_extract_all(text, F.lit(BARE_NAME), F.lit(0))
    return F.when(F.size(names) > 0, F.array_join(F.zip_with(F.split(text, BARE_NAME, -1), words, put), "")).otherwise(text)


def _parts(mention: Column, kind: Column) -> Column:
    """The values in a mention that get surrogates: (kind, value), in order."""
    digits = F.regexp_replace(mention, "[^0-9]", "")
    names = _names(mention)
    # without a title that tells it, the ending of the given name decides
    gender = (F.when(mention.rlike(rf"(?U)^(?:(?:{OTHER_TITLES})\.? )*(?:{FEMALE_TITLES})[. ]"), "female")
              .when(mention.rlike(rf"(?U)^(?:(?:{OTHER_TITLES})\.? )*(?:{MALE_TITLES})[. ]"), "male")
              .when(F.lower(F.get(names, 0)).rlike("[aая]$"), "female").otherwise("male"))
    secret = F.regexp_extract(mention, rf"^(?:{KEY_PREFIX}|\w+\s*[=:]\s*\"?)([^\"]+)", 1)
    # a country code before a space or bracket, or the 0 in its place, is not part of the number
    national = F.regexp_replace(F.regexp_replace(mention, r"^(?:\+\d{1,3}[ .(-]|0(?=\d+[ /-]\d+$))", ""), "[^0-9]", "")

    def part(kind: Column | str, value: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))

    return (F.when(kind == "name", F.transform(names, lambda name, i: part(
                F.when(i == F.size(names) - 1, "surname").otherwise(gender), F.initcap(name))))
            .when(kind == "email", F.array(part("mailbox", F.lower(F.substring_index(mention, "@", 1))),
                                           part("host", F.lower(F.regexp_extract(mention, r"@(.*)\.", 1)))))
            .when(kind == "phone", F.array(part("phone", F.right(national, F.lit(10)))))
            .when(kind == "secret", F.array(part("secret", secret)))
            .when(kind == "address", F.array(part("address", mention)))
            .when(kind == "address6", F.array(part("address6", F.lower(mention))))
            .otherwise(F.array(part("number", digits))))


def _rebuilt(mention: Column, kind: Column, new: Column) -> Column:
    """The mention with its values replaced by ``new``, in its own format."""
    first = F.get(new, 0)
    chars = F.split(mention, "")
    # digits are filled in from the right, so a country code in front stays
    left = F.transform(chars, lambda _, i: F.length(F.regexp_replace(F.array_join(F.slice(chars, i + 1, F.size(chars)), ""), "[^0-9]", "")))
    poured = F.array_join(F.zip_with(chars, left, lambda char, rest: F.when(
        char.between("0", "9") & (rest <= F.length(first)), F.substring(first, F.length(first) - rest + 1, F.lit(1))).otherwise(char)), "")
    names = F.zip_with(_names(mention), new, _like)
    return (F.when(kind == "name", F.concat_ws(" ", F.regexp_extract(mention, f"(?U)^({TITLES}) ", 1), F.array_join(names, " ")))
            .when(kind == "email", F.concat(first, F.lit("@"), F.get(new, 1), F.lit("."), F.substring_index(mention, ".", -1)))
            .when(kind == "secret", F.concat(F.regexp_extract(mention, rf"^({KEY_PREFIX}|\w+\s*[=:]\s*\"?)", 1), first, F.regexp_extract(mention, "(\"?)$", 1)))
            .when(kind.isin("address", "address6"), first).otherwise(poured))


def assign_surrogates(values: DataFrame, secret: str, rounds: int = 50) -> DataFrame:
    """A distinct ``surrogate`` for every distinct (``kind``, ``value``).

    Of the values that draw the same surrogate the first keeps it and the
    others draw again; so does a value whose surrogate is itself a value of
    the corpus. Where so many short values exist that some find no free
    surrogate in ``rounds`` draws, those keep their last one, which others
    may have too.
    """
    waiting = materialize(values.distinct())
    done = []
    taken = waiting.select("kind", F.col("value").alias("surrogate"))
    for i in range(rounds):
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), secret, i))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        first = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        first = materialize(first)
        done.append(first)
        waiting = materialize(waiting.join(first, ["kind", "value"], "left_anti"))
        if waiting.isEmpty():
            return reduce(DataFrame.union, done)
        taken = taken.union(first.select("kind", "surrogate"))
    last = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), secret, rounds))
    return reduce(DataFrame.union, [*done, last])


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns and texts stay as they are.

    Names are found after titles; their words are then replaced in the whole
    text. Null and empty texts stay. Equal texts get equal results.
    """
    key, new_values = "text_key", "text_surrogates"
    while {key, new_values} & set(docs.columns):
        key, new_values = key + "_", new_values + "_"
    found = (docs.where(F.col(text).rlike(HINT)).select(F.md5(text).alias(key), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("mentions"))
             .where(F.size("mentions") > 0).dropDuplicates([key]))
    mention, kind = F.col("mention"), F.col("mention_kind")
    mentions = materialize(found.select(key, F.posexplode("mentions").alias("place", "mention")).withColumn("mention_kind", _kind(mention)))
    parts = (mentions.select("mention", "mention_kind").distinct()
             .select("mention", "mention_kind", F.posexplode(_parts(mention, kind)).alias("part", "value"))
             .select("mention", "mention_kind", "part", "value.kind", "value.value"))
    parts = materialize(parts)
    new = (parts.join(assign_surrogates(parts.select("kind", "value"), secret), ["kind", "value"])
           .groupBy("mention", "mention_kind").agg(F.array_sort(F.collect_list(F.struct("part", "surrogate", "value"))).alias("new"))
           .select("mention", _rebuilt(mention, kind, F.col("new.surrogate")).alias("surrogate"),
                   F.when(kind == "name", F.transform("new", lambda one: F.struct(one["value"].alias("old"), one["surrogate"].alias("new")))).alias("names")))
    by_text = mentions.join(new, "mention").groupBy(key).agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("put"),
                                                          F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"))
    by_text = by_text.select(key, F.struct("put", "names").alias(new_values))
    between = F.split(F.col(text), PATTERN, -1)
    rewritten = F.array_join(F.flatten(F.zip_with(between, F.col(new_values)["put"]["surrogate"], lambda kept, put: F.array(
        _renamed(kept, F.col(new_values)["names"]), F.coalesce(put, F.lit(""))))), "")
    joined = docs.withColumn(key, F.md5(text)).join(by_text, key, "left")
    return joined.select(*(F.when(F.col(new_values).isNull(), F.col(text)).otherwise(rewritten).alias(text) if name == text
                           else F.col(name) for name in docs.columns))


def surrogate_secret() -> str:
    """The secret in ``TESSERA_SURROGATE_KEY``, or one that is drawn anew and forgotten."""
    return os.environ.get("TESSERA_SURROGATE_KEY") or token_hex(32)


def documents_without_personal_data(spark: SparkSession, sf_dir: str, secret: str | None = None) -> DataFrame:
    """Every document, with surrogates in the place of personal data."""
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), secret or surrogate_secret())
