"""Selects documents so that each source contributes a wanted number of words.

A document may belong to several sources. Documents are first aggregated by
the set of sources they belong to. A min-cost flow over those sets routes
words to the quotas of the sources: using a set's words once is free, each
further repetition costs more. The flow then says how many words each set
gives, and a seeded order of its documents decides which ones give them.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.keys import identified, with_keys
from tessera.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents are ordered by a 64-bit hash; its upper 16 bits number the slice a document lies in.
SLICE_SHIFT = 48
#: Tables with a row for each set of sources are broadcast up to this many sets, and shuffled beyond.
BROADCAST_SETS = 100_000


def target_sizes(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> dict[str | None, float]:
    """Words wanted from each source.

    The total of all sizes is shared by weight, over the sources in the order
    of their code points with null last. A share stops at ``most`` times the
    source's size, and what is over is shared again among the others.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    targets: dict[str | None, float] = {}
    free, left = set(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[name] for name in free)
        full = {name for name in free if left * weight[name] / total > most * sizes[name]}
        if not full:
            targets.update({name: left * weight[name] / total for name in free})
            break
        targets.update({name: most * sizes[name] for name in full})
        left -= sum(targets[name] for name in full)
        free -= full
    return targets


def route(capacity: dict[tuple, int], quota: dict[str | None, int], repeats: int = 3) -> dict[tuple, int]:
    """Words that each set of sources gives, by min-cost flow.

    Repetition r of a set costs r, whichever source takes it, so the cheapest flow is found by opening one repetition
    of all sets after another and sending as much as fits each time. Words go from a source to a set, and from a full
    set back over an earlier assignment to another source, which then uses a different set. Each pass looks for the
    shortest ways from all sources at once and then fills them all, so few passes are needed, however many sets.
    """
    sources = sorted(quota, key=lambda name: (name is None, name or ""))
    sets = sorted(capacity, key=lambda members: [(name is None, name or "") for name in members])
    number = {name: i for i, name in enumerate(sources)}
    first_set = len(sources)
    need = [quota[name] for name in sources]
    # ways from every node: of a source its sets, of a set its sources
    ways: list[list[int]] = [[] for _ in sources] + [[number[name] for name in members] for members in sets]
    for node in range(first_set, len(ways)):
        for source in ways[node]:
            ways[source].append(node)
    taken: list[dict[int, int]] = [dict.fromkeys(ways[first_set + i], 0) for i in range(len(sets))]

    def open_way(node: int, to: int) -> bool:
        return node < first_set or taken[node - first_set][to] > 0

    for repetition in range(1, repeats + 1):
        room = [capacity[members] * repetition - sum(taken[i].values()) for i, members in enumerate(sets)]
        while True:
            steps = {source: 0 for source in range(first_set) if need[source] > 0}
            queue, reached = deque(steps), False
            while queue:
                node = queue.popleft()
                if node >= first_set and room[node - first_set] > 0:
                    reached = True
                    continue
                for to in ways[node]:
                    if to not in steps and open_way(node, to):
                        steps[to] = steps[node] + 1
                        queue.append(to)
            if not reached:
                break
            tried = dict.fromkeys(steps, 0)
            for start in [source for source in range(first_set) if need[source] > 0]:
                path = [start]
                while path and need[start] > 0:
                    node = path[-1]
                    if node >= first_set and room[node - first_set] > 0:
                        words = min([need[start], room[node - first_set]] + [taken[path[i] - first_set][path[i + 1]] for i in range(1, len(path) - 1, 2)])
                        for i in range(0, len(path), 2):
                            taken[path[i + 1] - first_set][path[i]] += words
                            if i + 2 < len(path):
                                taken[path[i + 1] - first_set][path[i + 2]] -= words
                        need[start] -= words
                        room[node - first_set] -= words
                        path = [start]
                        continue
                    while tried[node] < len(ways[node]):
                        to = ways[node][tried[node]]
                        if steps.get(to) == steps[node] + 1 and open_way(node, to):
                            path.append(to)
                            break
                        tried[node] += 1
                    else:
                        path.pop()
                        if path:
                            tried[path[-1]] += 1
    return {members: sum(taken[i].values()) for i, members in enumerate(sets)}


def _set_key(sources: Column) -> Column:
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string"))))))


def _fitting(sizes: str, left: str) -> Column:
    """How many documents of each size fit into ``left`` words when larger ones go first, as an array of (size, number).

    Every size is tried with the words that the larger ones leave, so no other document fits at the end.
    """
    def add(done: Column, one: Column) -> Column:
        number = F.least(one["number"], F.floor(done["left"] / one["size"]))
        return F.struct((done["left"] - number * one["size"]).alias("left"),
                        F.when(number > 0, F.array_append(done["taken"], F.struct(one["size"].alias("size"), number.alias("number"))))
                        .otherwise(done["taken"]).alias("taken"))

    start = F.struct(F.col(left).alias("left"), F.array().cast("array<struct<size: bigint, number: bigint>>").alias("taken"))
    return F.aggregate(F.sort_array(sizes, asc=False), start, add, lambda done: done["taken"])


def mix(docs: DataFrame, sources: Column, size: Column, targets: dict[str | None, float] | None = None,
        repeats: int = 3, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """One row (``key``, ``size``, ``sources``, ``times``) per document: how often the mix uses it.

    ``sources`` is an array of names; a null array means the source null.
    ``targets`` default to ``target_sizes`` of the sources' sizes, where a
    document of several sources counts for each. No document is used more
    than ``repeats`` times. Each set gives documents in the seeded order while
    they fit, and then the others from the largest to the smallest, each that
    still fits, until none does. The choice depends only on ``seed``, the keys
    and the sizes; where keys are null or repeat, the order of the rows counts instead. The flow is solved on the Spark
    driver, which gets one row for each different set of sources.
    """
    spark = docs.sparkSession
    own_rows, own = identified(docs.select(key, size.alias("words_"), sources.alias("sources_")), key)
    if own != key:
        return with_keys(mix(own_rows, F.col("sources_"), F.col("words_"), targets, repeats, seed, own), own_rows, own, key)
    order = F.xxhash64(F.col("key"), F.lit(seed))
    rows = materialize(docs.select(F.col(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                                   _set_key(sources).alias("sources")))
    rows = rows.withColumn("order", order).withColumn("slice", F.shiftright("order", SLICE_SHIFT))
    sets = rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()

    def per_set(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if len(sets) <= BROADCAST_SETS else table

    capacity = {tuple(json.loads(row.sources)): row["size"] for row in sets}
    if targets is None:
        sizes: dict[str | None, int] = {}
        for members, words in capacity.items():
            for name in members:
                sizes[name] = sizes.get(name, 0) + words
        targets = target_sizes(sizes)
    given = route(capacity, {name: round(targets.get(name, 0)) for members in capacity for name in members}, repeats)
    plan = [(row.sources, given[members] // max(row["size"], 1), given[members] % max(row["size"], 1))
            for row in sets for members in [tuple(json.loads(row.sources))]]
    plan = per_set(spark.createDataFrame(plan, "sources string, whole long, rest long"))

    upto = Window.partitionBy("sources").rowsBetween(Window.unboundedPreceding, 0)
    slices = rows.groupBy("sources", "slice").agg(F.sum("size").alias("size"))
    edges = (slices.withColumn("upto", F.sum("size").over(upto.orderBy("slice"))).join(plan, "sources")
             .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("size") <= F.col("rest")))
             .select("sources", "slice", (F.col("rest") - F.col("upto") + F.col("size")).alias("left")))
    place = F.struct("order", "key")
    last = (rows.join(per_set(edges), ["sources", "slice"])
            .withColumn("upto", F.sum("size").over(upto.orderBy("order", "key")))
            .where(F.col("upto") <= F.col("left"))
            .groupBy("sources").agg(F.max(place).alias("last"), F.max("upto").alias("used")))
    cuts = per_set(plan.join(edges.withColumnRenamed("slice", "edge"), "sources", "left").join(last, "sources", "left")
                       .withColumn("left", F.col("left") - F.coalesce("used", F.lit(0))))
    before = F.coalesce((F.col("slice") < F.col("edge")) | ((F.col("slice") == F.col("edge")) & (place <= F.col("last"))), F.lit(False))
    placed = rows.join(cuts, "sources").withColumn("before", before)
    others = placed.where(~F.col("before") & (F.col("size") > 0) & (F.col("size") <= F.col("left")))
    fill = materialize(others.groupBy("sources", "size").agg(F.count("*").alias("number"), F.first("left").alias("left"))
                       .groupBy("sources").agg(F.first("left").alias("left"), F.collect_list(F.struct("size", "number")).alias("sizes"))
                       .select("sources", F.inline(_fitting("sizes", "left"))))
    most = fill.agg(F.max("number")).first()[0] or 0
    nth = F.row_number().over(Window.partitionBy("sources", "size").orderBy("order", "key"))
    # the bound that holds for all groups lets Spark cut large groups before they are shuffled
    fillers = (others.join(per_set(fill), ["sources", "size"]).select("sources", "size", "order", "key", "number")
               .withColumn("nth", nth).where(F.col("nth") <= most).where(F.col("nth") <= F.col("number"))
               .select("key", F.lit(True).alias("filler")))
    once_more = F.col("before") | F.coalesce("filler", F.lit(False))
    placed = placed.join(fillers, "key", "left")
    return placed.select(
        F.col("key").alias(key), "size", F.from_json("sources", "array<string>").alias("sources"),
        F.when(F.col("size") > 0, F.col("whole") + once_more.cast("long")).otherwise(0).alias("times"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, repeating."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = materialize(mix(docs, F.array("source"), F.regexp_count("text", F.lit(WORD))))
    source = F.get("sources", 0)
    sizes = {row.source: row["size"] for row in rows.groupBy(source.alias("source")).agg(F.sum("size").alias("size")).collect()}
    per_source = [(name, size, target_sizes(sizes)[name]) for name, size in sizes.items()]
    totals = F.broadcast(spark.createDataFrame(per_source, "name string, source_size long, target double"))
    return rows.join(totals, source.eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
