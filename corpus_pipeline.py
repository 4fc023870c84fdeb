"""The corpus pipeline: from raw documents to encoded training texts.

Stages run in order; each reads the Parquet output of the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import BytePairEncoder, read_ranks
from tessera.llm.compression import quality_model, score_quality
from tessera.llm.mixing import WORD, mix
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.personal import replace_personal_data, surrogate_secret
from tessera.session import run_dir

#: Numbers the rows, because ids of documents may be null or repeat.
ROW = "row_key"
#: Words that the encoder looks up. The driver sends them to the tasks, and after four other stages it has less memory left for them.
LOOKED_UP_WORDS = 150_000


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Adds ``ROW``, which stays the same only once the result is written."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str, least: float = 0.5) -> DataFrame:
    """Drops documents that are probably of bad quality, and gives the others row keys."""
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    scored = score_quality(docs, quality_model(spark, docs, sf_dir), score=score)
    return with_row_keys(scored.where(F.col(score) >= least).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each class."""
    kept = near_duplicates(docs, key=ROW).where(F.col(ROW) == F.col("class_id")).select(ROW)
    return docs.join(kept, ROW, "left_semi")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts surrogates in the place of personal data; ``n_chars`` follows the new text."""
    return replace_personal_data(docs, surrogate_secret()).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources reach their shares; a document used n times has n rows."""
    times = mix(docs, F.array("source"), F.regexp_count("text", F.lit(WORD)), key=ROW).where("times > 0").select(ROW, "times")
    repeated = docs.join(times, ROW).withColumn("use", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return repeated.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of every text and whether they decode to it."""
    encoder = BytePairEncoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    encoded = encoder.encode(docs, ids="token_ids", cached_words=LOOKED_UP_WORDS)
    same = encoder.decode(F.col("token_ids")) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
