"""Point-in-time matching: for each row, what another table said last before a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, key: str, before: Column, known: DataFrame, known_key: str, since: str,
                values: list[str], name: str = "known") -> DataFrame:
    """Adds the latest row of ``known`` with the same key and ``since`` earlier than ``before``, as a struct or NULL.

    ``name`` holds ``since`` and ``values`` of that row; of rows that tie on ``since``, the greatest ``values`` count, NULL
    last. Rows with a NULL key or time match nothing.

    Both sides are merged in order of time, within each key and month. What a month begins with comes from one row a
    month and key, so a very busy key is spread over as many tasks as it has months.
    """
    match = F.struct(since, *values)
    events = (rows.select(F.col(key).alias("_key"), before.alias("_time"), F.lit(0).alias("_side"), F.struct("*").alias("_row"))
              .unionByName(known.where(F.col(known_key).isNotNull() & F.col(since).isNotNull()).select(
                  F.col(known_key).alias("_key"), F.col(since).alias("_time"), F.lit(1).alias("_side"), match.alias("_known")),
                  allowMissingColumns=True)
              .withColumn("_month", F.date_trunc("month", "_time")))
    so_far = (Window.partitionBy("_key", "_month").orderBy("_time", "_side", "_known")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (events.groupBy("_key", "_month").agg(F.max("_known").alias("_last"))
              .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last"))
    found = events.withColumn("_now", F.last("_known", ignorenulls=True).over(so_far)).where("_side = 0")
    return (found.join(months, ["_key", "_month"], "left")
            .select("_row.*", F.coalesce("_now", "_before").alias(name)))
