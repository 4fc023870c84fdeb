"""Property and edge tests: history merges and hierarchy walks."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import history
from tessera.operators.hierarchy import ancestor_paths, parent_and_grandparent

DAYS = [f"2019-01-0{d}" for d in range(1, 6)]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(DAYS)), min_size=1, max_size=12))
def test_daily_merges_equal_the_one_pass_history(spark, deliveries):
    rows = [(k, f"v{k}{d[-1]}", d) for k, d in deliveries]
    deltas = spark.createDataFrame(rows, "id int, v string, etl_dt string")
    built = history.history_from_deltas(deltas, ["id"], "etl_dt")
    hist = spark.createDataFrame([], "id int, v string, start_dt date, end_dt date")
    days = sorted({d for _, d in deliveries})
    for day in days:
        delta = deltas.where(deltas.etl_dt == day).dropDuplicates(["id"]).drop("etl_dt")
        hist = history.scd2_merge(hist, delta, ["id"], day)
    rerun = history.scd2_merge(hist, deltas.where(deltas.etl_dt == days[-1]).dropDuplicates(["id"]).drop("etl_dt"),
                               ["id"], days[-1])
    want = sorted((r.id, str(r.start_dt), str(r.end_dt)) for r in built.collect())
    assert sorted((r.id, str(r.start_dt), str(r.end_dt)) for r in hist.collect()) == want
    assert sorted((r.id, str(r.start_dt), str(r.end_dt)) for r in rerun.collect()) == want


def test_paths_stop_at_cycles_and_missing_parents(spark):
    # made-up hierarchy for the test: 1 <- 2 <- 3, a cycle 4 <-> 5, an orphan 6 and a self-loop 7
    nodes = spark.createDataFrame(
        [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 5, "d"), (5, 4, "e"), (6, 99, "f"), (7, 7, "g")],
        "id int, pid int, code string")
    got = {r.id: (r.depth, r.root_key, r.path_code) for r in ancestor_paths(nodes, "id", "pid", ["code"]).collect()}
    assert got[3] == (3, 1, "a/b/c") and got[1] == (1, 1, "a") and got[6] == (1, 6, "f")
    assert got[4] == (2, 5, "e/d") and got[5] == (2, 4, "d/e") and got[7] == (1, 7, "g")


def test_parent_and_grandparent_padding(spark):
    nodes = spark.createDataFrame([(1, None, "11"), (2, 1, "1101"), (3, 2, "110101"), (4, 98, "x")],
                                  "id int, pid int, region_code string")
    padded = {r.id: (r._parent.id, r._grand.id) for r in
              parent_and_grandparent(nodes, "id", "pid", ("id", "region_code")).collect()}
    assert padded == {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (4, 4)}
    plain = {r.id: (r._parent and r._parent.id, r._grand and r._grand.id) for r in
             parent_and_grandparent(nodes, "id", "pid", ("id", "region_code"), pad=False).collect()}
    assert plain == {1: (None, None), 2: (1, None), 3: (2, 1), 4: (None, None)}
