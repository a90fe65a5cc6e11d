"""Change tracking: order- and batching-independence, intervals, merges."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators import changes
from wardline.session import fresh_run_folder
from wardline.sources.tables import Warehouse
from wardline.streaming.upserts import HistoryTarget, LatestTarget

SCHEMA = "k string, seq timestamp, v string, w string"
T0 = dt.datetime(2024, 1, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def history(df):
    return changes.tracked_history(df, "k", "seq", ["v"], ["w"])


def canon(rows):
    return sorted(rows, key=repr)


def as_set(df):
    return canon(tuple(r) for r in df.collect())


def brute_force_history(rows):
    """Plain-Python statement of the type 2 rules, for comparison."""
    out = []
    for key in sorted({r[0] for r in rows}, key=str):
        mine = sorted(set(r for r in rows if r[0] == key),
                      key=lambda r: ((r[1] is not None, r[1] or T0), (r[2] is not None, r[2] or ""),
                                     (r[3] is not None, r[3] or "")))
        versions = []
        for r in mine:
            if not versions or versions[-1][-1][2] != r[2]:
                versions.append([r])
            else:
                versions[-1].append(r)
        for i, ver in enumerate(versions):
            valid_to = versions[i + 1][0][1] if i + 1 < len(versions) else None
            last = ver[-1]
            out.append((key, last[3], last[2], ver[0][1], valid_to, valid_to is None))
    return canon(out)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),
              st.integers(0, 6).map(lambda d: T0 + dt.timedelta(days=d)),
              st.sampled_from(["x", "y", None]),
              st.sampled_from(["p", "q"])),
    min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, seed=st.integers(0, 1000))
def test_history_matches_brute_force_and_any_load_split(spark, rows, seed):
    # Ties on (key, sequence) with different values may be ordered either way,
    # so the comparison uses rows whose (key, seq) pairs are unique.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            unique.append(r)
    expected = brute_force_history(unique)
    assert as_set(history(frame(spark, unique))) == expected

    shuffled = unique[:]
    random.Random(seed).shuffle(shuffled)
    cut = len(shuffled) // 2
    target = HistoryTarget(Warehouse(spark, fresh_run_folder(spark, "loads")), "h", ["k"], "seq", ["v"], ["w"])
    for load_id, load in enumerate((shuffled[:cut], shuffled[cut:]), 1):
        assert target.apply(frame(spark, load), load_id)
    assert not target.apply(frame(spark, load), load_id)
    assert as_set(target.read()) == expected


def test_intervals_do_not_overlap_and_one_current_per_key(spark):
    rows = [("a", T0 + dt.timedelta(days=d), v, "p") for d, v in enumerate("xxyyxzz")]
    rows += [("b", T0, "x", "p"), ("b", T0 + dt.timedelta(days=3), "x", "q")]
    h = history(frame(spark, rows))
    got = sorted(as_set(h), key=lambda r: (r[0], r[3]))
    assert [(r[2], r[3]) for r in got if r[0] == "a"] == [
        ("x", T0), ("y", T0 + dt.timedelta(days=2)), ("x", T0 + dt.timedelta(days=4)),
        ("z", T0 + dt.timedelta(days=5))]
    # b's second row changes only a carried column: one version, carrying its last row.
    assert [(r[1], r[2]) for r in got if r[0] == "b"] == [("q", "x")]
    assert h.groupBy("k").agg(F.sum(F.col("is_current").cast("int")).alias("n")).where("n != 1").count() == 0
    for r in got:
        assert r[4] is None or r[3] < r[4]


def test_latest_per_key_null_sequence_loses_and_late_rows_change_nothing(spark):
    rows = [("a", None, "old", "p"), ("a", T0, "mid", "p"), ("a", T0 + dt.timedelta(days=1), "new", "p")]
    assert as_set(changes.latest_per_key(frame(spark, rows), "k", "seq")) == [rows[2]]
    target = LatestTarget(Warehouse(spark, fresh_run_folder(spark, "loads")), "latest", ["k"], ["seq"])
    assert target.apply(frame(spark, rows[2:]), 1) and target.apply(frame(spark, rows[:2]), 2)
    assert as_set(target.read()) == [rows[2]]


def test_load_versions_one_version_per_load(spark):
    schema = "k string, load string, m timestamp, v string"
    rows = [("a", "L1", T0, "x"), ("a", "L1", T0 + dt.timedelta(days=1), "y"),
            ("a", "L2", T0, "z"), ("", "L1", T0, "n1"), ("", "L1", T0, "n2")]
    out = changes.load_versions(spark.createDataFrame(rows, schema), "k", "load", "m")
    got = sorted((r.k, r.valid_from, r.valid_to, r.is_current, r.v) for r in out.collect())
    assert got == [("", "L1", None, True, "n2"), ("a", "L1", "L2", False, "y"), ("a", "L2", None, True, "z")]


def test_a_key_of_many_versions_keeps_its_history(spark):
    # Made-up change rows: "hot" has several versions in an hour and versions over many hours.
    rows = [("hot", T0 + dt.timedelta(minutes=13 * i), "xy"[(i // 3) % 2] if i % 7 else None, "pq"[i % 2])
            for i in range(400)]
    rows += [("long", T0 + dt.timedelta(minutes=20 * i), "x" if i < 40 else "y", "pq"[i % 2]) for i in range(80)]
    rows += [(f"c{i}", T0 + dt.timedelta(days=d), v, "p") for i in range(20) for d, v in enumerate("xxy")]
    assert as_set(history(frame(spark, rows))) == canon(brute_force_history(rows))


def test_history_does_not_depend_on_exchange_reuse_and_plans_without_a_job(spark):
    minute = F.expr("timestamp'2024-01-01' + make_interval(0, 0, 0, 0, 0, cast(id * 7 % 300000 as int))")
    df = spark.range(300_000).select(F.lit("hot").alias("k"), minute.alias("seq"),
                                     (F.xxhash64("id") % 2).cast("string").alias("v"), F.lit("p").alias("w"))
    df = df.dropDuplicates(["k", "seq"])
    spark.sparkContext.setJobGroup("history-plan", "planning only")
    planned = history(df)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("history-plan")

    def summary():
        return planned.select(F.count("*"), F.sum(F.xxhash64(*planned.columns).cast("decimal(38,0)"))).first()

    shared = summary()
    previous = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        planned = history(df)
        assert summary() == shared
    finally:
        spark.conf.set("spark.sql.exchange.reuse", previous)
    w = Window.partitionBy("k").orderBy("seq")
    changed = df.withColumn("before", F.lag("v").over(w)).where(~F.col("v").eqNullSafe(F.col("before")))
    assert shared[0] == changed.count()
