"""Streaming jobs beyond the refresh: raw ingest, running totals, dedup, enrichment.

All of them read the raw feed folders incrementally (one checkpoint per
stream, each file once) and stop when the available files are consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import person_name
from wardline.operators.quality import rules_by_tag
from wardline.plans import hospital
from wardline.plans.hospital import LOAD_TIME, TRANSACTIONS
from wardline.sources import feeds
from wardline.sources.tables import Warehouse


def ingest_feed(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                feed: str = "hosa_transactions") -> DataFrame:
    """Copy a raw feed into the warehouse incrementally, columns and values unchanged."""
    stream = feeds.stream_feed(spark, source_dir, feed)
    name = f"raw_{feed}"
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", warehouse.checkpoint_path(name))
             .trigger(availableNow=True).start(warehouse.table_path(name)))
    query.awaitTermination()
    return warehouse.read_append(name, stream.schema)


def transactions_stream(spark: SparkSession, source_dir: str, rules_table: DataFrame,
                        load_time: str) -> DataFrame:
    """Both transaction feeds as one conformed, flagged stream."""
    frames = {src: feeds.stream_feed(spark, source_dir, src) for src in TRANSACTIONS.sources}
    return hospital.conform(frames, TRANSACTIONS, rules_by_tag(rules_table, TRANSACTIONS.tags),
                            load_time)


def charges_by_provider_stream(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                               rules_table: DataFrame, load_time: str) -> DataFrame:
    """Running lines and amount per (data_source, src_provider_id) over clean rows.

    A streaming aggregate: its state lives in the checkpoint, so a restart
    continues the totals. Every micro-batch publishes the complete result as
    a new snapshot version of ``stream_charges_by_provider``.
    """
    name = "stream_charges_by_provider"
    clean = transactions_stream(spark, source_dir, rules_table, load_time).where(
        ~F.col("is_quarantined"))
    totals = (clean.groupBy("data_source", "src_provider_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(28,2)").alias("total_amt")))
    table = warehouse.snapshot(name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", warehouse.checkpoint_path(name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    table.schema = totals.schema
    return table.read()


def dedup_transactions_stream(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                              rules_table: DataFrame, load_time: str) -> DataFrame:
    """Pass on each distinct conformed transaction row once, across all loads.

    The seen rows are streaming-deduplication state (kept in the checkpoint,
    so it survives restarts); the output is append-only.
    """
    name = "transactions_dedup"
    stream = transactions_stream(spark, source_dir, rules_table, load_time)
    unique = stream.dropDuplicates([c for c in stream.columns if c != LOAD_TIME]).drop(LOAD_TIME)
    query = (unique.writeStream.format("parquet")
             .option("checkpointLocation", warehouse.checkpoint_path(name))
             .trigger(availableNow=True).start(warehouse.table_path(name)))
    query.awaitTermination()
    return warehouse.read_append(name, unique.schema)


def enrich_transactions_stream(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                               rules_table: DataFrame, load_time: str, gold_providers: DataFrame,
                               gold_department: DataFrame) -> DataFrame:
    """Clean transactions joined, as they arrive, to the published providers and departments.

    A stream-static left join: the dimension tables are complete before the
    stream starts; Spark broadcasts them when their size allows and shuffles
    otherwise. Repeated dimension rows multiply a transaction, as in the reports.
    """
    name = "transactions_enriched"
    clean = (transactions_stream(spark, source_dir, rules_table, load_time)
             .where(~F.col("is_quarantined"))
             .withColumns(hospital.transaction_foreign_keys()))
    prov = gold_providers.select(F.col("src_provider_id").alias("_pk"),
                                 person_name().alias("provider_name"))
    dept = gold_department.select(F.col("dept_id").alias("_dk"), "dept_name")
    out = (clean.join(prov, clean["fk_provider_id"] == prov["_pk"], "left")
           .join(dept, clean["fk_dept_id"] == dept["_dk"], "left")
           .select("transaction_id", "data_source", "service_date", "amount", "fk_provider_id",
                   "fk_dept_id", "provider_name", "dept_name"))
    query = (out.writeStream.format("parquet")
             .option("checkpointLocation", warehouse.checkpoint_path(name))
             .trigger(availableNow=True).start(warehouse.table_path(name)))
    query.awaitTermination()
    return warehouse.read_append(name, out.schema)
