"""Approximate nearest neighbours by cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform turn a unit vector as a random rotation would; its hash is
the signed axis it then lies closest to. Every table has a rotation of its own. A query looks into the buckets of
its nearest axes in each table, and the candidates found there are ranked by their exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.streams import stored, whole_groups
from wardline.llm.vectors import matrix, nearest_rows, usable

TABLES, PROBES, BLOCK = 14, 8, 20_000


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """A pseudo-random rotation of rows, padded with zeros to a power of two."""
    size = 1 << (vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        out *= signs
        width = 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), -1)
            width *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row, nearest first: i for +i and size + i for -i."""
    turned = rotated(vectors, table)
    both = np.concatenate([turned, -turned], 1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """The k nearest rows found for each query row, its own left out: (query_id, rank, vec_id, score).

    ``score`` is the Euclidean distance of the original vectors in double precision; ties go to the smaller vec_id.
    Buckets follow direction only, so zero vectors take no part, nor do those that ``usable`` leaves out. A
    bucket of more than ``BLOCK`` rows is split; its queries look into all its parts. A query that finds fewer than k
    rows in its buckets is compared with all rows.
    """
    rows = stored(usable(table).where(F.exists("vector", lambda x: x != 0))
                  .select("vec_id", is_query.alias("_query"), "vector"), "vectors")

    def axes(batches):
        for batch in batches:
            vectors, asks = matrix(batch.column(2)), batch.column(1).to_numpy(zero_copy_only=False)
            units = vectors / np.abs(vectors).max(1, keepdims=True)
            units /= np.sqrt((units ** 2).sum(1, keepdims=True))
            for t in range(tables):
                near = nearest_axes(units, t, probes)
                for rows, buckets, ask in ((np.arange(len(near)), near[:, 0], False),
                                           (np.repeat(np.flatnonzero(asks), near.shape[1]), near[asks].ravel(), True)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(t * 2 * (1 << 32) + buckets.astype(np.int64)), pa.array(np.full(len(rows), ask)),
                         batch.column(0).take(pa.array(rows)), batch.column(2).take(pa.array(rows))],
                        ["bucket", "ask", "vec_id", "vector"])

    hashed = rows.mapInArrow(axes, "bucket long, ask boolean, vec_id long, vector array<double>")
    # One row per table and axis.
    parts = F.broadcast(hashed.where("NOT ask").groupBy("bucket").agg(
        (F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("parts")))
    split = F.when(F.col("ask"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("vec_id"), "parts").cast("int")))
    cells = hashed.join(parts, "bucket").withColumn("part", F.explode(split)).withColumn(
        "cell", F.xxhash64("bucket", "part"))

    def search(batches):
        for table, edges in whole_groups(batches, "cell"):
            for a, b in zip(edges[:-1], edges[1:]):
                cell = table.slice(a, b - a)
                asks, ids = cell.column("ask").to_numpy(), cell.column("vec_id").to_numpy()
                vectors = matrix(cell.column("vector"))
                own, queries, ids, vectors = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
                out = []
                for query, vector in zip(own, queries):
                    distance = np.sqrt(((vectors - vector) ** 2).sum(1))
                    at = np.flatnonzero(ids != query)
                    if len(at) > k:
                        at = at[distance[at] <= np.partition(distance[at], k - 1)[k - 1]]
                    at = at[np.lexsort((ids[at], distance[at]))[:k]]
                    out.append((np.full(len(at), query), ids[at], distance[at]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                     ["query_id", "vec_id", "score"])

    def nearest(cells):
        found = (cells.select("cell", "ask", "vec_id", "vector").repartition("cell").sortWithinPartitions("cell")
                 .mapInArrow(search, "query_id long, vec_id long, score double"))
        return nearest_rows(found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k, F.asc("score"))

    near = stored(nearest(cells), "neighbours")
    full = near.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = rows.where("_query").join(full, "vec_id", "left_anti")
    if short.isEmpty():
        return near
    blocks = rows.count() // BLOCK + 1
    asking = short.withColumns({"ask": F.lit(True), "cell": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    asked = rows.withColumns({"ask": F.lit(False), "cell": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))})
    every = nearest(asking.withColumn("cell", F.col("cell").cast("long")).unionByName(asked))
    return near.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").select(
        near.columns).unionByName(every)
