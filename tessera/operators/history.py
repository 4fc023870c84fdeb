"""Type-2 history: versions with half-open ``[start_dt, end_dt)`` validity.

A delta row always opens a version (attributes are not compared) and absence
from a delta never closes one. ``scd2_merge`` applies one day's delta to a
history; ``history_from_deltas`` builds the history that merging every day's
delta in order produces, in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import OPEN_END, as_date, valid_on


def snapshot_as_of(history: DataFrame, day: str, start: str = "start_dt", end: str = "end_dt") -> DataFrame:
    """The versions valid on ``day``."""
    return history.where(valid_on(day, start, end))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str] | str) -> DataFrame:
    """The row with the greatest ``order`` per key (a struct order breaks ties
    by its later fields). ``max_by`` aggregates partially before the shuffle, so
    a key holding many rows does not gather them in one task."""
    order = [order] if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordering).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def history_from_deltas(deltas: DataFrame, keys: list[str], load_day: str = "etl_dt",
                        until: str | None = None) -> DataFrame:
    """History after merging, in day order, the delta of every load day up to
    ``until``. One version per distinct (key, load day): ``start_dt`` is the load
    day, ``end_dt`` the key's next load day, or 2999-12-31. Rows sharing key and
    load day must be copies. A key's versions number at most its load days."""
    if until is not None:
        deltas = deltas.where(F.col(load_day) <= F.lit(until))
    # One shuffle by key serves both windows: copies of a (key, day) are
    # dropped, then each day's version ends where the next day's begins.
    by_key = deltas.repartition(*keys)
    first = F.row_number().over(Window.partitionBy(*keys, load_day).orderBy(F.lit(1)))
    rows = by_key.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")
    w = Window.partitionBy(*keys).orderBy(load_day)
    start = F.to_date(F.col(load_day))
    nxt = F.lead(start).over(w)
    return (rows.withColumn("start_dt", start)
            .withColumn("end_dt", F.coalesce(nxt, F.lit(OPEN_END)))
            .drop(load_day))


def scd2_merge(history: DataFrame, delta: DataFrame, keys: list[str], day: str,
               start: str = "start_dt", end: str = "end_dt") -> DataFrame:
    """One day's merge. ``base`` is the history that started before ``day``, with
    versions that end on ``day`` open again, so rerunning a day undoes its
    earlier merge, also for keys that a corrected delta lacks. Versions of
    delta keys that are open on ``day`` close at ``day``; every delta row opens
    ``[day, open end)``; everything else is carried. Keys match with NULL equal
    to NULL."""
    d = F.lit(as_date(day))
    reopened = F.when(F.col(end) == d, F.lit(OPEN_END)).otherwise(F.col(end))
    base = history.where(F.col(start) < d).withColumn(end, reopened)
    delta_keys = delta.select(*keys).distinct().withColumn("_hit", F.lit(True))
    cond = [base[k].eqNullSafe(delta_keys[k]) for k in keys]
    tagged = base.join(delta_keys, cond, "left").select(base["*"], delta_keys["_hit"])
    close = F.col("_hit").isNotNull() & (F.col(end) > d)
    carried = tagged.withColumn(end, F.when(close, d).otherwise(F.col(end))).drop("_hit")
    opened = (delta.select(*[c for c in history.columns if c not in (start, end)])
              .withColumn(start, d).withColumn(end, F.lit(OPEN_END)))
    return carried.unionByName(opened.select(*history.columns))


def check_merge_day(history: DataFrame, day: str, start: str = "start_dt") -> None:
    """Rejects merging a day older than the newest merged day, which would drop
    every version from that day on."""
    newest = history.agg(F.max(start)).first()[0]
    if newest is not None and as_date(day) < newest:
        raise ValueError(f"history already holds {newest}; cannot merge older day {day}")


def open_versions(history: DataFrame, end: str = "end_dt") -> DataFrame:
    return history.where(F.col(end) == F.lit(OPEN_END))


def overlapping_versions(history: DataFrame, keys: list[str], start: str = "start_dt",
                         end: str = "end_dt") -> DataFrame:
    """Versions that overlap the next version of their key (a broken history)."""
    w = Window.partitionBy(*keys).orderBy(start)
    return (history.withColumn("_next", F.lead(start).over(w))
            .where(F.col("_next").isNotNull() & (F.col(end) > F.col("_next"))))


def disjoint_versions(history: DataFrame, key: str, best: Column,
                      start: str = "start_dt", end: str = "end_dt") -> DataFrame:
    """Versions of several entities that share a ``key`` value (a name, say) as
    intervals that don't overlap: on every day the version with the smallest
    ``best`` holds. Rows without a key value are left out. A join on the key
    and a day then finds one version at most.

    The days on which any version of a value starts or ends cut its time into
    pieces; each piece takes the best of the versions that cover it, and
    neighbouring pieces of one version are joined again."""
    versions = history.where(F.col(key).isNotNull() & (F.col(start) < F.col(end)))
    days = versions.select(key, F.explode(F.array(start, end)).alias("_from")).distinct()
    by_key = Window.partitionBy(key).orderBy("_from")
    pieces = days.withColumn("_to", F.lead("_from").over(by_key)).where(F.col("_to").isNotNull())
    covering = pieces.join(versions, key).where((F.col(start) <= F.col("_from")) & (F.col(end) >= F.col("_to")))
    won = covering.groupBy(key, "_from", "_to").agg(F.min_by(F.struct(*history.columns), best).alias("_won"))
    before = F.lag(F.struct("_won", F.col("_to").alias("_at"))).over(by_key)
    goes_on = F.coalesce((before["_won"] == F.col("_won")) & (before["_at"] == F.col("_from")), F.lit(False))
    numbered = won.withColumn("_new", (~goes_on).cast("int")).withColumn("_run", F.sum("_new").over(by_key))
    joined = numbered.groupBy(key, "_run").agg(F.first("_won").alias("_won"), F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    return joined.select(*[{start: F.col("_from"), end: F.col("_to")}.get(c, F.col(f"_won.{c}")).alias(c) for c in history.columns])


def join_as_of(df: DataFrame, history: DataFrame, on: list[str], at: Column, how: str = "left",
               start: str = "start_dt", end: str = "end_dt") -> DataFrame:
    """Joins each row to the version of ``history`` valid at ``at`` (a column of
    ``df`` or a literal day): an equi-join on ``on`` with the validity range as
    a join condition, so rows without a valid version survive a left join."""
    h = history.alias("_h")
    cond = [df[k] == h[k] for k in on] + [(h[start] <= at), (h[end] > at)]
    return df.join(h, cond, how).drop(*[h[k] for k in on])


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """The keyed table after an upsert: rows of ``updates`` replace target rows
    with the same key (NULL matches NULL), new keys are added, the rest stay."""
    cond = [target[k].eqNullSafe(updates[k]) for k in keys]
    kept = target.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
