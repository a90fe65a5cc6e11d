"""Vector tables: which rows take part in a search, and how tasks see them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(table: DataFrame) -> DataFrame:
    """(vec_id, vector) as doubles, without vectors that are null, empty or hold null or non-finite components.

    Vectors of another length than most have no distance to the rest and are left out too.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & finite)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    return rows.where(F.size("vector") == lengths[0]["n"]) if lengths else rows


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_rows(found: DataFrame, k: int, best_first: Column) -> DataFrame:
    """The first ``k`` of each query's (query_id, vec_id, score), ranked from 1, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
