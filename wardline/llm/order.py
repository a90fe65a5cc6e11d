"""Gapless positions in a true order, without any task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.streams import stored


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``position`` (from 0 by ``order``, nulls first) and ``rows`` (the size of the row's ``group``).

    Ranges of (group, order) are numbered on their own, after the counts of the ranges before them. Null is a group
    too. Rows equal in all of ``order`` may change places and share a range. ``rows`` is read twice, so pass a
    stored table where it is costly.
    """
    dealt = stored(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy("_group")
    before = (dealt.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_in")).agg(F.count("*").alias("_rows"))
              .withColumns({"_before": F.sum("_rows").over(whole.orderBy("_in")) - F.col("_rows"),
                            "rows": F.sum("_rows").over(whole)}).drop("_rows"))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (dealt.withColumn("_within", within)
            .join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in")))
            .withColumn("position", F.col("_before") + F.col("_within") - 1)
            .select(*rows.columns, "rows", "position"))
