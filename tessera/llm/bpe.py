"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A text is cut into words by the split pattern of the vocabulary. A word is an
array of bytes, and a fold merges its neighbouring pieces in the order of
their ranks until no pair has a rank. The most frequent distinct words of the
corpus are folded once and looked up afterwards; every other word is folded
where it occurs, so the lookup changes the cost and never the ids.

During the fold a piece is one number, which holds the rank of the pair that
it forms with the next piece, its place in the word and its id. The smallest
number is then the pair to merge next, the leftmost one among equals.

The ranks of pairs and the looked-up words are the value of a scalar subquery.
Such a value is a literal to the tasks, which get it as one block of bytes.
Written into the plan itself, it would be a million objects, and each
description of the plan would spell it out.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of an id, and of a place in a word; the rank of the pair lies above both.
ID_BITS, PLACE_BITS = 17, 24
RANK_SHIFT = ID_BITS + PLACE_BITS
NO_RANK = 1 << ID_BITS
#: Added to the key of a pair, so that no key is also a rank.
PAIR_KEY = 1 << (2 * ID_BITS)
PAIR_BUCKETS = 100_003
#: Words with more pieces are merged by cutting the array, which costs more for short words.
LONG_WORD = 100
WORDS_PER_BUCKET = 3
WORDS_PER_TASK = 50_000


def read_ranks(path: str) -> dict[str, int]:
    """The ``<base64 bytes> <rank>`` lines of a vocabulary file."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(piece).decode("latin-1"): int(rank) for piece, rank in pairs}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once: a fold over no elements, which ends in ``use``."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda same, _: same, use)


def _byte_string(text: Column) -> Column:
    return F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")


def _with_value(docs: DataFrame, row: DataFrame, name: str, use: Callable[[Column], Column]) -> DataFrame:
    """Adds the column ``name``: ``use`` of the value of a table with one row and column.

    The optimizer puts the subquery in the place of the column that is added
    for it, so no row carries the value.
    """
    value = f"{name}_table"
    while value in docs.columns:
        value += "_"
    return docs.withColumn(value, row.scalar()).withColumn(name, _let(F.col(value), use)).drop(value)


def split_words(text: Column) -> Column:
    """The matches of the split pattern, in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("(?U)" + SPLIT_PATTERN), F.lit(0))


def _joined_bytes(pieces: Column, ids: Column) -> Column:
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""), "ISO-8859-1")


def _bucket(word: Column, buckets: int) -> Column:
    return F.crc32(word).bitwiseAND(buckets - 1).cast("int")


def _pair_table(ranks: dict[str, int]) -> str:
    """JSON of the ranks of all pairs of pieces, in buckets [key, rank, key, rank, ...] that are never empty."""
    buckets: list[list[int]] = [[] for _ in range(PAIR_BUCKETS)]
    for piece, rank in ranks.items():
        for i in range(1, len(piece)):
            one, other = ranks.get(piece[:i]), ranks.get(piece[i:])
            if one is not None and other is not None:
                key = PAIR_KEY + (one << ID_BITS) + other
                buckets[key % PAIR_BUCKETS] += [key, rank]
    return json.dumps([bucket or [PAIR_KEY] for bucket in buckets])


def _pair_rank(pairs: Column, one: Column, other: Column) -> Column:
    """Rank of two neighbouring ids; ``NO_RANK`` if they don't merge or one is null.

    The value after the key is its rank. Without the key, position 0 gives the
    first key of the bucket, which is larger than any rank.
    """
    key = F.lit(PAIR_KEY) + F.shiftleft(one, ID_BITS) + other
    bucket = F.get(pairs, (key % PAIR_BUCKETS).cast("int"))
    return F.least(F.get(bucket, F.array_position(bucket, key).cast("int")), F.lit(NO_RANK).cast("bigint"))


class BytePairEncoder:
    """Encodes and decodes columns by one vocabulary of ranks."""

    def __init__(self, ranks: dict[str, int]):
        self.byte_ids = F.from_json(F.lit(json.dumps([ranks[chr(byte)] for byte in range(256)])), "array<bigint>")
        pieces = [""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.pieces = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
        packed = [rank.to_bytes(4, "little").decode("latin-1") for rank in range(len(pieces))]
        self.packed = F.from_json(F.lit(json.dumps(packed)), "array<string>")
        pairs = SparkSession.active().createDataFrame([(_pair_table(ranks),)], "pairs string")
        self.pairs = materialize(pairs.select(F.from_json("pairs", "array<array<bigint>>")))

    def encode_word(self, word: Column, pairs: Column) -> Column:
        """Ids of one word, by folding ranked merges over its bytes."""
        def own_id(piece: Column) -> Column:
            return piece.bitwiseAND(NO_RANK - 1)

        def merge(pieces: Column, low: Column, at: Column) -> Column:
            """Joins the pieces at ``at`` - 1 and ``at``, counted from 0, and ranks the two new pairs."""
            new = F.shiftright(low, RANK_SHIFT)
            place = low.bitwiseAND((1 << RANK_SHIFT) - NO_RANK)
            joined = F.shiftleft(_pair_rank(pairs, new, own_id(F.get(pieces, at + 1))), RANK_SHIFT) + place + new

            def before(piece: Column) -> Column:
                return F.shiftleft(_pair_rank(pairs, own_id(piece), new), RANK_SHIFT) + piece.bitwiseAND((1 << RANK_SHIFT) - 1)

            short = F.transform(F.filter(pieces, lambda _, i: i != at), lambda piece, i: (
                F.when(i == at - 1, joined).when(i == at - 2, before(piece)).otherwise(piece)))
            kept = F.slice(pieces, 1, F.greatest(at - 2, F.lit(0)))
            earlier = F.when(at > 1, F.array(before(F.get(pieces, at - 2)))).otherwise(F.slice(pieces, 1, 0))
            long = F.concat(kept, earlier, F.array(joined), F.slice(pieces, at + 2, F.size(pieces)))
            return F.when(F.size(pieces) <= LONG_WORD, short).otherwise(long)

        def step(pieces: Column, _: Column) -> Column:
            return _let(F.array_min(pieces), lambda low: F.when(
                low < NO_RANK << RANK_SHIFT, _let(F.array_position(pieces, low).cast("int"), lambda at: merge(pieces, low, at)),
            ).otherwise(pieces))

        def fold(ids: Column) -> Column:
            pieces = F.transform(ids, lambda own, i: F.shiftleft(_pair_rank(pairs, own, F.get(ids, i + 1)), RANK_SHIFT)
                                 + F.shiftleft(i.cast("bigint"), ID_BITS) + own)
            return F.aggregate(F.slice(ids, 2, F.size(ids)), pieces, step, lambda done: F.transform(done, lambda piece: own_id(piece).cast("int")))

        return _let(F.transform(F.split(_byte_string(word), ""), lambda byte: F.get(self.byte_ids, F.ascii(byte))), fold)

    def _known_words(self, docs: DataFrame, text: str, limit: int) -> tuple[DataFrame, int]:
        """One row with the pair table and the ids of the most frequent words, at most ``limit``, in so many small maps."""
        counts = docs.select(F.explode(split_words(F.col(text))).alias("word")).groupBy("word").count()
        counts = materialize(counts.select("word", F.floor(F.log2("count") * 8).alias("level")))
        levels = sorted(counts.groupBy("level").count().collect(), reverse=True)
        within = [row.level for row, total in zip(levels, accumulate(words for _, words in levels), strict=True) if total <= limit]
        chosen = counts.where(F.col("level") >= within[-1]) if within else counts.limit(0)
        buckets = 1 << (limit // WORDS_PER_BUCKET).bit_length()
        words = chosen.repartition(max(1, limit // WORDS_PER_TASK)).select(_bucket(F.col("word"), buckets).alias("bucket"), "word")
        folded = _with_value(words, self.pairs, "ids", lambda pairs: self.encode_word(F.col("word"), pairs))
        empty = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(None).cast("string").alias("word"),
                                                        F.lit(None).cast("array<int>").alias("ids"))
        maps = folded.unionByName(empty).groupBy("bucket").agg(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "ids"))).alias("words"))
        rows = maps.agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "words"))), lambda one: F.map_from_entries(one["words"])).alias("words"))
        return materialize(rows.select(F.struct("words", self.pairs.scalar().alias("pairs")).alias("known"))), buckets

    def encode(self, docs: DataFrame, text: str = "text", ids: str = "ids", cached_words: int = 600_000) -> DataFrame:
        """Adds the column ``ids`` (array<int>) with the ids of ``text``.

        A null or empty text has no ids. Special tokens are never produced:
        their strings are ordinary text. ``cached_words`` bounds the words
        that are looked up instead of folded in place (about 80 bytes each).
        """
        known, buckets = self._known_words(docs, text, cached_words)

        def encoded(table: Column) -> Column:
            return F.flatten(F.transform(split_words(F.col(text)), lambda word: F.coalesce(
                F.try_element_at(F.get(table["words"], _bucket(word, buckets)), word), self.encode_word(word, table["pairs"]))))

        return _with_value(docs, known, ids, encoded)

    def decode(self, ids: Column) -> Column:
        """The bytes of the ids' pieces, joined; null for null ids."""
        return _joined_bytes(self.pieces, ids)

    def little_endian(self, ids: Column) -> Column:
        """The ids as unsigned 32-bit little-endian integers."""
        return _joined_bytes(self.packed, ids)


def token_digests(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document its number of tokens and the digests of its ids and of the decoded text.

    ``ranks_path`` defaults to the 50k byte-level vocabulary in the folder
    that ``TOKENIZER_DIR`` names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = BytePairEncoder(read_ranks(path))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encoder.encode(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(encoder.little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(encoder.decode(F.col("ids")), 256).alias("decoded_sha256"))
