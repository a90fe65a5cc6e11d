"""Gapless positions within groups, without any task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, group: str, tie: Column, by: str | None = None, name: str = "position",
           parts: int = 64) -> DataFrame:
    """Numbers the rows of each group from 0, ordered by ``by`` (if given) and then by a hash of ``tie``.

    The hash splits rows of one group and one ``by`` into ``parts``. Each part is numbered on its own, and the
    counts of the parts before it are added. ``group`` and ``by`` must not be null. ``df`` is read twice, so pass
    a stored table where it is costly. Rows that are equal in ``by`` and ``tie`` may change places.
    """
    rows = df.withColumns({"_hash": F.xxhash64(tie)}).withColumn("_part", F.pmod("_hash", F.lit(parts)))
    keys = [group, *([by] if by else []), "_part"]
    before = (rows.groupBy(keys).agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(Window.partitionBy(group).orderBy(keys[1:])) - F.col("_rows"))
              .drop("_rows"))
    within = F.row_number().over(Window.partitionBy(keys).orderBy("_hash"))
    return (rows.withColumn("_within", within).join(before, keys)
            .withColumn(name, F.col("_before") + F.col("_within") - 1)
            .drop("_hash", "_part", "_before", "_within"))
