"""Append-only change targets against a recompute from all rows, over random loads."""

import datetime as dt
import random

import pytest

from wardline.operators import changes
from wardline.sources.tables import Warehouse
from wardline.streaming.targets import LOAD, ChangeTarget

ROWS = "id string, amount int, modified timestamp, loaded string, is_quarantined boolean"


def _loads(seed):
    """Made-up rows of five loads; the third and fourth share a load time, as micro-batches of one refresh do."""
    rng, loads = random.Random(seed), []
    for loaded in ("a", "b", "c", "c", "b2"):
        rows = [(f"k{rng.randrange(12)}", rng.randrange(3), None if rng.random() < 0.1 else
                 dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(10**6)), loaded, rng.choice([False, False, True, None]))
                for _ in range(rng.randrange(3, 15))]
        loads.append(rows + rows[:2])
    return loads


def _as_set(df):
    rows = sorted(map(tuple, df.collect()), key=repr)
    return df.columns, rows


@pytest.mark.parametrize("seed", [1, 2])
def test_appended_loads_equal_a_recompute(spark, scratch, seed):
    loads = [spark.createDataFrame(rows, ROWS) for rows in _loads(seed)]
    warehouse = Warehouse(spark, scratch)
    history = ChangeTarget(warehouse, "history", loads[0].schema, "id", "modified", "loaded")
    latest = ChangeTarget(warehouse, "latest", loads[0].schema, "id", "modified")
    everything = loads[0].limit(0)
    before = {}
    for target in (history, latest):
        target.create()
    for n, load in enumerate(loads, 1):
        everything = everything.unionByName(load)
        for target in (history, latest):
            target.apply(load, n)
            target.apply(load, n)
        versions = changes.load_versions(everything, "id", "loaded", "modified")
        current = changes.latest_per_key(everything, "id", "modified")
        assert _as_set(history.read()) == _as_set(versions) and history.count() == versions.count()
        assert _as_set(latest.read()) == _as_set(current) and latest.count() == current.count()
        assert history.rows.read(n).count() <= load.select("id", "loaded").distinct().count()
        clean = {r.id: (r.amount,) for r in current.where("NOT is_quarantined").collect()}
        changed = {r.id: (r.change, r.amount) for r in history.latest_changes(n, ["amount"]).collect()}
        assert changed == {
            key: ("added", *clean[key]) if key not in before else ("removed", *before[key]) if key not in clean
            else ("changed", *clean[key]) for key in {*before, *clean} if before.get(key) != clean.get(key)}
        before = clean


def test_rows_are_read_without_a_join_unless_one_was_replaced(spark, scratch):
    row = ("k", 1, dt.datetime(2024, 1, 1), "a", False)
    target = ChangeTarget(Warehouse(spark, scratch), "t", spark.createDataFrame([], ROWS).schema, "id", "modified", "loaded")
    target.create()
    target.apply(spark.createDataFrame([row], ROWS), 1)
    target.apply(spark.createDataFrame([(*row[:3], "b", False)], ROWS), 2)
    plain = target.valid(target.rows.read_all(), history=False)
    assert "Join" not in plain._jdf.queryExecution().executedPlan().toString() and plain.count() == 2
    assert LOAD not in plain.columns
    target.apply(spark.createDataFrame([("k", 2, dt.datetime(2024, 1, 2), "b", False)], ROWS), 3)
    assert sorted(r.amount for r in target.valid(target.rows.read_all(), history=False).collect()) == [1, 2]
    # A load whose endings are not stored yet is not visible.
    target.rows.write(spark.createDataFrame([(*row[:3], "c", False, 4)], target.rows.schema), 4)
    assert target.read().count() == target.count() == 2
