"""Incremental refresh: restarts, replays and per-load metrics."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wardline import jobs
from wardline.operators.quality import Rule, rules_by_tag
from wardline.plans.hospital import DEPARTMENTS, TRANSACTIONS, conform
from wardline.sources import feeds
from wardline.sources.tables import Warehouse
from wardline.streaming import upserts
from wardline.streaming.refresh import Refresh

LOAD_INDEPENDENT = ("silver_department", "silver_providers", "transactions_src", "patient_src",
                    "encounters_src", "silver_patients", "gold_patient", "gold_department",
                    "gold_providers")


def _split_copy(spark, src_dir, dst_dir, part):
    for table in feeds.FEEDS:
        df = spark.read.parquet(feeds.table_path(src_dir, table))
        df = df.where(F.col("_metadata.row_index") % 2 == part)
        df.coalesce(1).write.mode("append").parquet(feeds.table_path(dst_dir, table))
    if part == 0:
        spark.read.parquet(feeds.table_path(src_dir, "dq_rules")).write.parquet(
            feeds.table_path(dst_dir, "dq_rules"))


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_restart_reads_each_file_once(spark, sf0001, scratch):
    one = counts(Refresh(spark, sf0001, Warehouse(spark, f"{scratch}/whole"), load_time="2025-01-01 00:00:00").run())
    source = f"{scratch}/source"
    _split_copy(spark, sf0001, source, 0)
    wh = Warehouse(spark, f"{scratch}/split")
    Refresh(spark, source, wh, load_time="2025-01-01 00:00:00").run()
    _split_copy(spark, sf0001, source, 1)
    second = counts(Refresh(spark, source, wh, load_time="2025-01-02 00:00:00").run())
    third = counts(Refresh(spark, source, wh, load_time="2025-01-03 00:00:00").run())
    for name in LOAD_INDEPENDENT:
        assert second[name] == one[name] == third[name], name
    # Keys split across two loads get a version per load; nothing is lost.
    assert second["silver_transactions"] >= one["silver_transactions"]
    assert third["silver_transactions"] == second["silver_transactions"]


def test_metrics_are_stored_once_per_batch(spark, sf0001, scratch):
    refresh = Refresh(spark, sf0001, Warehouse(spark, scratch), load_time="2025-01-01 00:00:00")
    refresh.run()
    refresh.run()  # no new files: no new batches, no new counts
    stored = {(r.feed, r.rule): (r.passed, r.failed) for r in refresh.expectation_metrics().collect()}
    batch = {(r.feed, r.rule): (r.passed, r.failed) for r in jobs.expectation_metrics(spark, sf0001).collect()}
    assert stored == batch


def test_rules_are_counted_on_rows_of_a_killed_load(spark, sf0001, scratch):
    source = f"{scratch}/source"
    _split_copy(spark, sf0001, source, 0)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    killed = Refresh(spark, source, warehouse, load_time="2025-01-01 00:00:00")
    killed.seed_rules()
    rules = rules_by_tag(killed.rules_table(), DEPARTMENTS.tags)
    # The rows are stored, but the load ends before they are counted.
    killed.store_conformed(DEPARTMENTS, rules)
    assert killed.metrics_by_load().count() == 0
    _split_copy(spark, sf0001, source, 1)
    for day in (2, 3):  # the third load brings no new file
        refresh = Refresh(spark, source, warehouse, load_time=f"2025-01-0{day} 00:00:00", max_files_per_trigger=1)
        refresh.conform_stream(DEPARTMENTS)
    rows = refresh.conformed(DEPARTMENTS.name).count()
    stored = refresh.expectation_metrics().collect()
    assert rows and len(stored) == len(rules)
    assert all(r.passed + r.failed == rows for r in stored)


def test_only_an_empty_folder_has_the_declared_schema(spark, scratch):
    empty = Path(feeds.table_path(scratch.removeprefix("file:"), "hosa_departments"))
    empty.mkdir(parents=True)
    declared = feeds.declared_schema("hosa_departments")
    assert feeds.stream_schema(spark, scratch, "hosa_departments") == declared
    (empty / "broken.parquet").write_text("not a Parquet file")  # made up: a damaged delivery
    with pytest.raises(Exception):
        feeds.stream_schema(spark, scratch, "hosa_departments")


def test_replayed_load_is_not_applied_twice(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    target = upserts.transaction_history_target(wh)
    src = jobs.transactions_src(spark, sf0001).where(F.col("src_transaction_id").isNotNull())
    assert target.apply(src, 1) is True
    before = target.read().count()
    assert target.apply(src, 1) is False
    assert target.read().count() == before
    assert sorted(map(tuple, target.read().collect()), key=repr) == sorted(
        map(tuple, jobs.transaction_history_from(src).select(*target.read().columns).collect()), key=repr)


def test_current_only_reports_count_each_transaction_once(spark, sf0001, scratch):
    source = f"{scratch}/source"
    _split_copy(spark, sf0001, source, 0)
    wh = Warehouse(spark, f"{scratch}/wh")
    Refresh(spark, source, wh, load_time="2025-01-01 00:00:00").run()
    _split_copy(spark, sf0001, source, 1)
    # The second load re-delivers nothing new per file, but keys split across
    # the two files get a second version.
    refresh = Refresh(spark, source, wh, load_time="2025-01-02 00:00:00", current_only=True)
    refresh.run()
    from wardline.streaming.refresh import current_versions
    gold = refresh.gold("gold_transactions")
    current = current_versions(gold)
    assert current.groupBy("transaction_id").count().where("count > 1").count() == 0
    # One current row per published key; a key's current version is its
    # latest load's row, so amounts may differ from a one-load recompute.
    assert current.count() == jobs.gold_transactions(spark, sf0001).count()
    assert gold.count() > current.count()
    from wardline.plans import reports

    def total(df):
        return df.agg(F.sum("total_charged_amt")).first()[0]

    stored = total(refresh.warehouse.snapshot("charges_by_provider_dept").read())
    prov, dept = refresh.gold("gold_providers"), refresh.gold("gold_department")
    assert stored == total(reports.charges_by_provider_dept(current, prov, dept))
    assert stored != total(reports.charges_by_provider_dept(gold, prov, dept))


def _departments(spark, source, rows, columns="DeptID string, Name string, datasource string"):
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(
        feeds.table_path(source, "hosa_departments"))


def test_a_later_file_without_a_declared_column_is_not_ingested(spark, scratch):
    _departments(spark, scratch, [("D1", "Cardiology", "hos-a")])
    assert feeds.read_feed(spark, scratch, "hosa_departments").count() == 1
    _departments(spark, scratch, [("D2", "extra", "hos-a")], "DeptID string, Note string, datasource string")
    for read in (feeds.read_feed, feeds.stream_feed):
        with pytest.raises(ValueError, match="Name.*missing"):
            read(spark, scratch, "hosa_departments")
    found = feeds.file_schemas(feeds.read_table(spark, scratch, "hosa_departments"))
    assert sorted((r[1], r[4]) for r in feeds.compare_files("hosa_departments", found)) == [
        ("DeptID", "ok"), ("Name", "missing"), ("Note", "extra"), ("datasource", "ok")]


def test_footers_of_many_files_give_the_declared_types(spark, sf0001, scratch):
    for part in (0, 1):
        _split_copy(spark, sf0001, scratch, part)
    for feed in feeds.FEEDS:
        assert feeds.stream_schema(spark, scratch, feed) == feeds.declared_schema(feed)


# Made-up charge lines: T1 is corrected by the second load and then flagged, T2 stays, T3 is new.
def _charge(key, amount, modified, patient="P1"):
    day = dt.date(2024, 3, 1)
    return {"TransactionID": key, "EncounterID": "E1", "PatientID": patient, "ProviderID": "R1", "DeptID": "D1",
            "VisitDate": day, "ServiceDate": day, "Amount": Decimal(amount), "ModifiedDate": modified,
            "InsertDate": modified, "datasource": "hos-a"}


def test_a_small_load_writes_its_own_rows_and_closes_earlier_versions(spark, scratch):
    source, warehouse = f"{scratch}/source", Warehouse(spark, f"{scratch}/wh")
    rules = [Rule("has_patient", "src_patient_id IS NOT NULL")]
    first, second = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)
    loads = [[_charge("T1", "10.00", first), _charge("T2", "5.00", first), _charge("T2", "5.00", first)],
             [_charge("T1", "12.00", second, None), _charge("T3", "7.00", second)], []]
    for day, rows in enumerate(loads, 1):
        for feed in TRANSACTIONS.sources:
            mine = rows if feed == "hosa_transactions" else []
            if mine or day == 1:
                spark.createDataFrame(mine, feeds.declared_schema(feed)).coalesce(1).write.mode("append").parquet(
                    feeds.table_path(source, feed))
        refresh = Refresh(spark, source, warehouse, load_time=f"2025-01-0{day} 00:00:00")
        refresh.conform_stream(TRANSACTIONS, rules)
        silver = refresh.apply_changes("silver_transactions")
    stored = warehouse.snapshot("silver_transactions")
    assert [stored.read(v).count() for v in stored.committed_versions()] == [0, 2, 2]
    one, two = "2025-01-01 00:00:00", "2025-01-02 00:00:00"
    columns = ["src_transaction_id", "amount", "is_quarantined", "valid_from", "valid_to", "is_current"]
    assert sorted(map(tuple, silver.select(columns).collect())) == [
        ("T1", Decimal("10.00"), False, one, two, False), ("T1", Decimal("12.00"), True, two, None, True),
        ("T2", Decimal("5.00"), False, one, None, True), ("T3", Decimal("7.00"), False, two, None, True)]
    gold = refresh.publish("gold_transactions").select(
        "src_transaction_id", "fk_patient_id", "fk_provider_id", "is_current")
    assert sorted(map(tuple, gold.collect())) == [
        ("T1", "P1-hos-a", "H1-R1", False), ("T2", "P1-hos-a", "H1-R1", True), ("T3", "P1-hos-a", "H1-R1", True)]


def warehouse_count(spark, source, root):
    return Refresh(spark, source, Warehouse(spark, root)).gold("gold_patient").count()


def test_new_flags_stay_with_stored_rows_and_later_loads_join_them(spark, scratch):
    source, warehouse = f"{scratch}/source", Warehouse(spark, f"{scratch}/wh")
    spark.createDataFrame([("dear", "amount < 10", "dear"), ("none", "amount < 0", "none")],
                          "name string, constraint string, tag string").write.parquet(feeds.table_path(source, "dq_rules"))

    def load(day, rows):
        for feed in TRANSACTIONS.sources:
            spark.createDataFrame(rows if feed == "hosa_transactions" else [], feeds.declared_schema(feed)).coalesce(
                1).write.mode("append").parquet(feeds.table_path(source, feed))
        refresh = Refresh(spark, source, warehouse, load_time=f"2025-01-0{day} 00:00:00")
        refresh.seed_rules()
        refresh.conform_stream(TRANSACTIONS, [Rule("has_patient", "src_patient_id IS NOT NULL")])
        return refresh

    flags = lambda df: sorted((r.src_transaction_id, r.is_quarantined) for r in df.collect())
    first = dt.datetime(2024, 3, 2)
    refresh = load(1, [_charge("T1", "10.00", first), _charge("T2", "5.00", first), _charge("T2", "5.00", first)])
    assert flags(refresh.reflag("transactions_src", ["dear"])) == [("T1", True), ("T2", False), ("T2", False)]
    refresh = load(2, [_charge("T3", "20.00", first)])
    assert flags(refresh.conformed("transactions_src")) == [("T1", True), ("T2", False), ("T2", False), ("T3", False)]
    assert flags(refresh.reflag("transactions_src", ["none"])) == [("T1", True), ("T2", True), ("T2", True), ("T3", True)]
    assert refresh.conformed("transactions_src").columns == refresh.conformed_schema("transactions_src").fieldNames()


def test_a_rule_that_does_not_fit_is_named(spark, scratch):
    frames = {f: spark.createDataFrame([], feeds.declared_schema(f)) for f in TRANSACTIONS.sources}
    for constraint in ("no_such_column > 1", "amount + 1"):
        with pytest.raises(ValueError, match="odd_rule"):
            conform(frames, TRANSACTIONS, [Rule("fine", "amount > 1"), Rule("odd_rule", constraint)], "2025-01-01 00:00:00")


def test_extra_columns_of_any_file_are_read(spark, scratch):
    _departments(spark, scratch, [("D1", "Cardiology", "hos-a")])
    _departments(spark, scratch, [("D2", "Surgery", "hos-a", "new")], "DeptID string, Name string, datasource string, Note string")
    assert sorted((r.DeptID, r.Note) for r in feeds.read_feed(spark, scratch, "hosa_departments").collect()) == [
        ("D1", None), ("D2", "new")]


def test_tables_answer_plain_sql_in_a_new_session(spark, sf0001, scratch):
    warehouse = Warehouse(spark, scratch)
    Refresh(spark, sf0001, warehouse, load_time="2025-01-01 00:00:00").run()
    later = spark.newSession()
    assert later.table("global_temp.gold_patient").count() == warehouse_count(spark, sf0001, scratch)
    Refresh(later, sf0001, Warehouse(later, scratch)).register_views()
    charged = later.sql("""
        SELECT concat(p.first_name, ' ', p.last_name) AS provider, d.dept_name, sum(t.amount) AS total
        FROM gold_transactions t LEFT JOIN gold_providers p ON t.fk_provider_id = p.src_provider_id
        LEFT JOIN gold_department d ON t.fk_dept_id = d.dept_id GROUP BY ALL""")
    report = later.table("charges_by_provider_dept")
    assert charged.count() == report.count() > 0
    assert charged.agg(F.sum("total")).first()[0] == report.agg(F.sum("total_charged_amt")).first()[0]
