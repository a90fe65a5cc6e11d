"""Streaming jobs as ``job(spark, source_dir, warehouse_root=None, ...) -> DataFrame``.

Each job runs the real incremental path into a warehouse folder (a fresh one
below ``spark.checkpoint.dir`` unless ``warehouse_root`` is given) and returns
the table it wrote, read back in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import hospital
from wardline.plans.hospital import DEPARTMENTS, ENCOUNTERS, PATIENTS, PROVIDERS, TRANSACTIONS
from wardline.streaming import live
from wardline.streaming.refresh import Refresh, current_versions, new_warehouse


def _refresh(spark: SparkSession, source_dir: str, purpose: str, warehouse_root: str | None,
             load_time: str | None) -> Refresh:
    kwargs = {"load_time": load_time} if load_time else {}
    refresh = Refresh(spark, source_dir, new_warehouse(spark, purpose, warehouse_root), **kwargs)
    refresh.seed_rules()
    return refresh


def rules_seed(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the rules table with the authored rules; rerunning gives the same table."""
    refresh = Refresh(spark, source_dir, new_warehouse(spark, "rules", warehouse_root))
    return refresh.seed_rules()


def _conformed(spark, source_dir, spec, warehouse_root, load_time) -> tuple[Refresh, DataFrame]:
    refresh = _refresh(spark, source_dir, spec.name, warehouse_root, load_time)
    refresh.conform_stream(spec)
    return refresh, refresh.conformed(spec.name)


def silver_department(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                      load_time: str | None = None) -> DataFrame:
    return _conformed(spark, source_dir, DEPARTMENTS, warehouse_root, load_time)[1]


def silver_providers(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                     load_time: str | None = None) -> DataFrame:
    return _conformed(spark, source_dir, PROVIDERS, warehouse_root, load_time)[1]


def transactions_src(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                     load_time: str | None = None) -> DataFrame:
    return _conformed(spark, source_dir, TRANSACTIONS, warehouse_root, load_time)[1]


def patient_src(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                load_time: str | None = None) -> DataFrame:
    return _conformed(spark, source_dir, PATIENTS, warehouse_root, load_time)[1]


def encounters_src(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                   load_time: str | None = None) -> DataFrame:
    return _conformed(spark, source_dir, ENCOUNTERS, warehouse_root, load_time)[1]


def _change_target(spark, source_dir, spec, target, warehouse_root, load_time) -> Refresh:
    refresh, _ = _conformed(spark, source_dir, spec, warehouse_root, load_time)
    refresh.apply_changes(target)
    return refresh


def silver_transactions(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                        load_time: str | None = None) -> DataFrame:
    refresh = _change_target(spark, source_dir, TRANSACTIONS, "silver_transactions",
                             warehouse_root, load_time)
    return refresh.silver("silver_transactions")


def silver_encounters(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                      load_time: str | None = None) -> DataFrame:
    refresh = _change_target(spark, source_dir, ENCOUNTERS, "silver_encounters",
                             warehouse_root, load_time)
    return refresh.silver("silver_encounters")


def silver_patients(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                    load_time: str | None = None) -> DataFrame:
    refresh = _change_target(spark, source_dir, PATIENTS, "silver_patients", warehouse_root, load_time)
    return refresh.silver("silver_patients")


def gold_department(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                    load_time: str | None = None) -> DataFrame:
    refresh, _ = _conformed(spark, source_dir, DEPARTMENTS, warehouse_root, load_time)
    refresh.gold_stream("silver_department", "gold_department")
    return refresh.gold("gold_department")


def gold_providers(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                   load_time: str | None = None) -> DataFrame:
    refresh, _ = _conformed(spark, source_dir, PROVIDERS, warehouse_root, load_time)
    refresh.gold_stream("silver_providers", "gold_providers")
    return refresh.gold("gold_providers")


def gold_patient(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                 load_time: str | None = None) -> DataFrame:
    refresh = _change_target(spark, source_dir, PATIENTS, "silver_patients", warehouse_root, load_time)
    return refresh.publish("gold_patient")


def gold_encounters(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                    load_time: str | None = None) -> DataFrame:
    refresh = _change_target(spark, source_dir, ENCOUNTERS, "silver_encounters", warehouse_root,
                             load_time)
    return refresh.publish("gold_encounters")


def gold_transactions(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                      load_time: str | None = None) -> DataFrame:
    refresh = _change_target(spark, source_dir, TRANSACTIONS, "silver_transactions",
                             warehouse_root, load_time)
    return refresh.publish("gold_transactions")


def full_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                 load_time: str | None = None) -> DataFrame:
    """The whole refresh; one (table_name, row_count) row per step."""
    kwargs = {"load_time": load_time} if load_time else {}
    return Refresh(spark, source_dir, new_warehouse(spark, "refresh", warehouse_root), **kwargs).run()


def raw_feed_ingest(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                    feed: str = "hosa_transactions") -> DataFrame:
    return live.ingest_feed(spark, source_dir, new_warehouse(spark, "ingest", warehouse_root), feed)


def stream_charges_by_provider(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                               load_time: str | None = None) -> DataFrame:
    refresh = _refresh(spark, source_dir, "stream-charges", warehouse_root, load_time)
    return live.charges_by_provider_stream(spark, source_dir, refresh.warehouse,
                                           refresh.rules_table(), refresh.load_time)


def stream_dedup_transactions(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                              load_time: str | None = None) -> DataFrame:
    refresh = _refresh(spark, source_dir, "stream-dedup", warehouse_root, load_time)
    return live.dedup_transactions_stream(spark, source_dir, refresh.warehouse,
                                          refresh.rules_table(), refresh.load_time)


def stream_enrich_transactions(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                               load_time: str | None = None) -> DataFrame:
    refresh = _refresh(spark, source_dir, "stream-enrich", warehouse_root, load_time)
    # The dimensions are published completely before the transaction stream starts.
    for spec, silver, gold in ((DEPARTMENTS, "silver_department", "gold_department"),
                               (PROVIDERS, "silver_providers", "gold_providers")):
        refresh.conform_stream(spec)
        refresh.gold_stream(silver, gold)
    return live.enrich_transactions_stream(
        spark, source_dir, refresh.warehouse, refresh.rules_table(), refresh.load_time,
        refresh.gold("gold_providers"), refresh.gold("gold_department"))


def expectation_metrics_by_load(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                                load_time: str | None = None) -> DataFrame:
    """Per-rule pass and fail counts as each conforming stream recorded them, per micro-batch.

    This is the side output of the conforming jobs: (feed, batch_id, load_time, rule, passed,
    failed). Summed over batches it equals ``expectation_metrics`` over the same rows.
    """
    refresh = _refresh(spark, source_dir, "metrics", warehouse_root, load_time)
    for spec in (DEPARTMENTS, PROVIDERS, TRANSACTIONS, PATIENTS, ENCOUNTERS):
        refresh.conform_stream(spec)
    return refresh.metrics_by_load()


def expectation_metrics(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                        load_time: str | None = None) -> DataFrame:
    """Per conformed feed and rule, passes and failures summed from the per-load side output."""
    refresh = _refresh(spark, source_dir, "metrics", warehouse_root, load_time)
    for spec in (DEPARTMENTS, PROVIDERS, TRANSACTIONS, PATIENTS, ENCOUNTERS):
        refresh.conform_stream(spec)
    return refresh.expectation_metrics()


def transactions_quarantine(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                            load_time: str | None = None) -> DataFrame:
    """The TRUE and NULL partitions of the stored transactions_src, load time dropped."""
    refresh, stored = _conformed(spark, source_dir, TRANSACTIONS, warehouse_root, load_time)
    return stored.where(F.coalesce(F.col("is_quarantined"), F.lit(True))).drop(hospital.LOAD_TIME)


def reflag_with_current_rules(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                              load_time: str | None = None,
                              tags: tuple[str, ...] = hospital.TRANSACTION_REFLAG_TAGS) -> DataFrame:
    """Load transactions under their usual tags, then re-flag the stored rows under ``tags``."""
    refresh, _ = _conformed(spark, source_dir, TRANSACTIONS, warehouse_root, load_time)
    stored = refresh.reflag("transactions_src", tags)
    columns = [c for c in refresh.conformed_schema("transactions_src").fieldNames()
               if c != hospital.LOAD_TIME]
    return stored.select(*columns)


def gold_transactions_current(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                              load_time: str | None = None) -> DataFrame:
    """Clean transactions in their current load-time version only, with the gold foreign keys."""
    gold = gold_transactions(spark, source_dir, warehouse_root, load_time)
    return current_versions(gold)


ENCOUNTERS_BY_GENDER = """
    SELECT p.gender, e.encounter_type, count(*) AS encounters, count(DISTINCT p.patient_id) AS patients
    FROM {database}.gold_encounters e
    LEFT JOIN {database}.gold_patient p ON p.patient_id = concat_ws('-', e.src_patient_id, e.data_source)
    WHERE e.is_current GROUP BY ALL"""


def sql_by_table_name(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                      question: str = ENCOUNTERS_BY_GENDER) -> DataFrame:
    """Refreshes all tables and answers a question in SQL over their names, in a session that did not refresh them.

    ``{database}`` in the question stands for the database that the application's sessions share.
    """
    Refresh(spark, source_dir, new_warehouse(spark, "sql", warehouse_root)).run()
    analyst = spark.newSession()
    return analyst.sql(question.replace("{database}", analyst.conf.get("spark.sql.globalTempDatabase")))
