"""Exact top-k inner products by columnar branch and bound.

Rows and queries meet in blocks. Within a block the vectors lie dimension by dimension. Scores grow over one group of
dimensions after another, and after each group a row stays only if what its remaining dimensions can still add (at most
the product of both remaining norms) may lift it to the k-th best score that is already certain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.streams import stored, whole_groups
from wardline.llm.vectors import matrix, nearest_rows, usable

ROWS, QUERIES, GROUP = 8192, 512, 16


def best_in_block(ids: np.ndarray, rows: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int):
    """For each query (whose own id is left out) the positions and scores of its k best rows, ties to small ids."""
    columns = np.ascontiguousarray(rows.T)
    cuts = range(0, len(columns), GROUP)
    row_rest = [np.sqrt((columns[c + GROUP:] ** 2).sum(0)) for c in cuts]
    query_rest = [np.sqrt((queries[:, c + GROUP:] ** 2).sum(1)) for c in cuts]
    first = queries[:, :GROUP] @ columns[:GROUP]
    for i, query in enumerate(queries):
        at = np.flatnonzero(ids != own[i])
        score = first[i, at]
        for step, c in enumerate(cuts):
            if step:
                score = score + query[c:c + GROUP] @ columns[c:c + GROUP, at]
            if len(at) > k:
                rest = query_rest[step][i] * row_rest[step][at] * (1 + 1e-12)
                certain = np.partition(score - rest, len(at) - k)[len(at) - k]
                stay = score + rest >= certain
                at, score = at[stay], score[stay]
        best = np.lexsort((ids[at], -score))[:k]
        yield at[best], score[best]


def top_inner_products(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k largest inner products of each query row with all other rows, as (query_id, rank, vec_id, score).

    Takes (vec_id, embedding). Every component x becomes floor(scale * x); scores are exact while they stay below
    2**53. See ``usable`` for rows that take no part. Ties go to the smaller vec_id.
    """
    rows = stored(usable(table).select("vec_id", is_query.alias("_query"), F.transform(
        "vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias("vector")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("_query")).first()
    down, across = total // ROWS + 1, asked // QUERIES + 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = (rows.withColumn("_down", part(down)).withColumn("_across", every(across)).withColumn("_query", F.lit(False))
              .unionByName(rows.where("_query").withColumn("_across", part(across)).withColumn("_down", every(down)))
              .withColumn("cell", (F.col("_down") * across + F.col("_across")).cast("long")))

    def search(batches):
        for table, edges in whole_groups(batches, "cell"):
            for a, b in zip(edges[:-1], edges[1:]):
                cell = table.slice(a, b - a)
                asks = cell.column("_query").to_numpy()
                ids, vectors = cell.column("vec_id").to_numpy(), matrix(cell.column("vector"))
                own = ids[asks]
                if not len(own) or asks.all():
                    continue
                ids, rows, out = ids[~asks], vectors[~asks], []
                for query, (at, score) in zip(own, best_in_block(ids, rows, own, vectors[asks], k)):
                    out.append((np.full(len(at), query), ids[at], score.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["query_id", "vec_id", "score"])

    found = (blocks.select("cell", "_query", "vec_id", "vector").repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    return nearest_rows(found, k, F.desc("score"))
