"""Charges matched to encounters over several micro-batches, one of them cut short and repeated."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.sources.tables import SnapshotTable, Warehouse
from wardline.streaming.pairing import MATCHES, ChargeMatcher

BATCH = ("transaction_id string, encounter_id string, src_insert_date timestamp, amount decimal(18,2), linked boolean, "
         "src_inserted_date timestamp, encounter_date date, encounter_type string")


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def charge(name, encounter, n):
    return (name, encounter, day(n), None, encounter is not None, None, None, None)


def visit(name, n, kind="x"):
    return (None, name, None, None, None, day(n), day(n).date(), kind)


def test_each_charge_comes_out_once(spark, scratch, monkeypatch):
    matcher = ChargeMatcher(Warehouse(spark, scratch), before=10, after=5, patience=3)
    batches = [
        # T1 is delivered twice; E1 has two rows that fit. T2's encounter comes later, T3 has none, T4's is too old.
        [charge("T1", "E1", 10), charge("T1", "E1", 10), visit("E1", 0), visit("E1", 2), charge("T2", "E2", 10),
         charge("T3", None, 10), charge("T4", "E4", 11), visit("E4", 0)],
        [visit("E2", 15), charge("T5", "E1", 12)],
        # Both feeds go on to day 40, so that T3 and T4 are given up; T6 waits for an encounter.
        [visit("E9", 40), charge("T6", "E6", 40)],
    ]
    out = lambda: sorted((r.transaction_id, r.matched) for r in matcher._table("done", MATCHES).read_all().collect())
    expected = [[("T1", True)] * 2, [("T1", True)] * 2 + [("T2", True), ("T5", True)]]
    expected.append(sorted(expected[1] + [("T3", False), ("T4", False)]))
    write = SnapshotTable.write
    for load, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, BATCH)
        if load == 1:
            # The job dies before each of its three writes in turn.
            for left in range(3):
                def dies(table, df, version, *args, left=[left]):
                    if not left[0]:
                        raise RuntimeError("killed")
                    left[0] -= 1
                    return write(table, df, version, *args)

                monkeypatch.setattr(SnapshotTable, "write", dies)
                with pytest.raises(RuntimeError, match="killed"):
                    matcher._match(batch, load)
            monkeypatch.setattr(SnapshotTable, "write", write)
        matcher._match(batch, load)
        matcher._match(batch, load)
        assert out() == expected[load]
    last = matcher.finished().where(F.col("transaction_id") == "T6").collect()
    assert [(r.matched, r.encounter_date) for r in last] == [(False, None)] and matcher.finished().count() == 7



def test_each_charge_meets_one_row_of_its_encounter(spark, scratch, monkeypatch):
    matcher = ChargeMatcher(Warehouse(spark, scratch), before=10, after=5)
    plans, write = [], SnapshotTable.write

    def noted(table, df, version, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(table, df, version, *args)

    monkeypatch.setattr(SnapshotTable, "write", noted)
    rows = [charge("T1", "E1", 10), charge("T1", "E1", 10), visit("E1", 2, "b"), visit("E1", 3, "a"), visit("E1", 30, "c")]
    matcher._match(spark.createDataFrame(rows, BATCH), 0)
    # Charges are neither multiplied by the join nor gathered again after it.
    assert all("Aggregate" not in plan.split("Join LeftOuter")[0] for plan in plans[1:])
    assert [(r.matched, r.encounter_date, r.encounter_type) for r in matcher.finished().collect()] == [(True, day(2).date(), "b")] * 2
