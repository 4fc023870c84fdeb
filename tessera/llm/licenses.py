"""Finds license notices in texts, in native Spark functions only.

Texts and license templates are cut into word n-grams (shingles), and both
into short overlapping windows of shingles. MinHash bands of the windows
retrieve the templates that a text may contain; the share of a template's
shingles that the text holds then decides.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.license_texts import TEMPLATES

SHINGLE = 5
#: A window has this many shingles and overlaps the next by half.
WINDOW = 2
#: One MinHash value is a band. Equal windows share all 12 bands. A window that shares one of its two shingles with a template
#: shares a band with probability 1 - 2 ** -12, and each shingle lies in two windows.
BANDS = [(0x9E3779B97F4A7C15 * i) % 2**64 - 2**63 for i in range(12)]
PUNCTUATION = ".,;:()[]{}\"'`*#/<>|_=+!?-–—“”‘’"


def shingles(text: Column, n: int = SHINGLE) -> Column:
    """Hashes of the word n-grams of the lower-case text without punctuation."""
    plain = F.translate(F.lower(text), PUNCTUATION + "\t\n\x0b\f\r", " " * (len(PUNCTUATION) + 5))
    words = F.filter(F.split(plain, " "), lambda word: word != "")
    return F.get(F.transform(F.array(words), lambda own: F.transform(
        F.slice(own, n, F.size(own)),
        lambda last, i: F.xxhash64(*(F.get(own, i + k) for k in range(n - 1)), last))), 0)


def _words(template: str) -> list[str]:
    return "".join(" " if char in PUNCTUATION else char for char in template.lower()).split()


def _min_hash(window: Column, mask: int) -> Column:
    """The key that comes first in the order that ``mask`` gives to all keys."""
    return F.array_min(F.transform(window, lambda key: key.bitwiseXOR(F.lit(mask)))).bitwiseXOR(F.lit(mask))


def band_keys(hashes: Column, step: int) -> Column:
    """The MinHash values of all windows that begin at every ``step``-th shingle, each with its band's number."""
    def keys(at: Column) -> Column:
        return F.get(F.transform(F.array(F.slice(hashes, at + 1, F.lit(WINDOW))), lambda window: F.array(
            *(F.xxhash64(_min_hash(window, mask), F.lit(band)) for band, mask in enumerate(BANDS)))), 0)

    starts = F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(step)))
    return F.array_distinct(F.flatten(F.transform(F.coalesce(starts, F.array().cast("array<int>")), keys)))


def necessary_words(templates: dict[str, str], least: float) -> list[str]:
    """For each template a word without which a text cannot hold the ``least`` share of its shingles.

    A word that lies in more than 1 - ``least`` of the shingles is such a
    word; of several, the longest is taken. A template without one gives the
    empty word, which every text holds.
    """
    needed = set()
    for text in templates.values():
        words = _words(text)
        n = min(SHINGLE, len(words))
        grams = [set(words[i: i + n]) for i in range(len(words) - n + 1)]
        held = Counter(word for gram in grams for word in gram)
        needed.add(max((word for word, n in held.items() if n > (1 - least) * len(grams)), key=lambda w: (len(w), w), default=""))
    return sorted(needed)


def _best(templates: str) -> Column:
    """The templates of a text without those that only a closer one of another license brings in.

    Notices of different licenses may differ in a word. A template goes if all
    its shingles in the text also belong to a template with a higher
    containment, or the same and more shingles. If the text holds both
    notices, each has shingles of its own there, and both stay.
    """
    def rank(one: Column) -> Column:
        return F.struct(one["containment"], F.size(one["wanted"]))

    return F.filter(templates, lambda one: ~F.exists(templates, lambda other: (
        (other["license"] != one["license"]) & (rank(other) > rank(one)) & (F.size(F.array_except(one["here"], other["wanted"])) == 0))))


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """Rows (``key``, ``license``, ``containment``) for every license of which a text holds at least ``least`` of a template.

    Of templates that overlap in the text only the closest counts.

    ``templates`` maps names to texts; a name may be followed by ``#`` and a
    variant, and the best variant counts. A text of fewer than ``SHINGLE``
    words is one shingle of its own length. Null, empty
    and short texts hold nothing. ``key`` may have any type and repeat;
    repeated rows give repeated results.
    """
    templates = templates or TEMPLATES
    spark = docs.sparkSession
    sized = [(name, body, min(SHINGLE, len(_words(body)))) for name, body in templates.items()]
    lengths = sorted({n for *_, n in sized if n})
    known = spark.createDataFrame(sized, "template string, body string, n int").where("n > 0")
    wanted = F.coalesce(*(F.when(F.col("n") == n, shingles(F.col("body"), n)) for n in lengths))
    known = known.select("template", F.array_distinct(wanted).alias("wanted"))
    every = known.agg(F.array_distinct(F.flatten(F.collect_list("wanted"))).alias("every"))
    known = known.select("template", "wanted", F.explode(band_keys(F.col("wanted"), 1)).alias("band"))
    pattern = "|".join(map(re.escape, necessary_words(templates, least)))
    rows = docs.where(F.lower(text).rlike(pattern)).select(F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("at"),
                                                           F.concat(*(shingles(F.col(text), n) for n in lengths)).alias("held"))
    # only shingles of templates count in the end, and a text without any holds no template
    rows = rows.crossJoin(F.broadcast(every)).withColumn("known", F.array_intersect("held", "every")).where(F.size("known") > 0)
    found = (rows.select("at", "known", F.explode(band_keys(F.col("held"), WINDOW // 2)).alias("band"))
             .join(F.broadcast(known), "band").dropDuplicates(["at", "template"]))
    here = F.array_intersect("wanted", "known")
    held = (found.select("at", F.substring_index("template", "#", 1).alias("license"), (F.size(here) / F.size("wanted")).alias("containment"),
                         here.alias("here"), "wanted")
            .where(F.col("containment") >= least)
            .groupBy("at").agg(F.collect_list(F.struct("license", "containment", "here", "wanted")).alias("all")))
    return (held.select("at", F.explode(_best("all")).alias("one"))
            .groupBy("at", "one.license").agg(F.max("one.containment").alias("containment"))
            .select(F.col("at.key").alias(key), "license", "containment"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of all documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
