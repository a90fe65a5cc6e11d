"""Charges that a hospital takes back: their history closes, and older rows that come later do not bill them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import surrogate_key
from wardline.operators import changes
from wardline.sources.tables import Warehouse
from wardline.streaming.upserts import HistoryTarget

VALUES = ["amount", "paid_amount", "paid_date", "amount_type"]


def charge_events(transactions: DataFrame, notices: DataFrame) -> DataFrame:
    """A delivery's charge rows and withdrawal notices as one table of changes; those without an ID are left out."""
    rows = transactions.where("src_transaction_id IS NOT NULL").select(
        "transaction_id", "src_modified_date", F.lit(False).alias("withdrawal"), *VALUES)
    taken_back = notices.where("TransactionID IS NOT NULL").select(
        surrogate_key("TransactionID", "datasource").alias("transaction_id"),
        F.col("WithdrawnDate").alias("src_modified_date"), F.lit(True).alias("withdrawal"))
    return rows.unionByName(taken_back, allowMissingColumns=True)


def withdrawal_target(warehouse: Warehouse, name: str = "charge_events") -> HistoryTarget:
    """A target that keeps ``charge_events`` of each delivery. At equal times, rows come before withdrawals."""
    return HistoryTarget(warehouse, name, ["transaction_id"], "src_modified_date", ["withdrawal", *VALUES], [])


def with_withdrawals(history: DataFrame) -> DataFrame:
    """Version history of charges, from that of ``charge_events``: ``withdrawn`` marks versions that a notice ended.

    Withdrawals are stretches of their own there, so the version before one ends with it, and the next row opens a new one.
    """
    ends = history.where("withdrawal").select("transaction_id", F.col(changes.VALID_FROM).alias(changes.VALID_TO),
                                              F.lit(True).alias("_ended"))
    # Versions can begin and end at the same time; the last of them is the one that the notice met.
    last_first = Window.partitionBy("transaction_id", changes.VALID_TO).orderBy(
        F.desc(changes.VALID_FROM), *[F.col(c).desc_nulls_last() for c in VALUES])
    return (history.where("NOT withdrawal").join(ends.distinct(), ["transaction_id", changes.VALID_TO], "left")
            .withColumn("withdrawn", F.col("_ended").isNotNull() & (F.row_number().over(last_first) == 1))
            .select("transaction_id", *VALUES, *changes.HISTORY_COLUMNS, "withdrawn"))
