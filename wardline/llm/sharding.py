"""A uniform shuffle into shards of exact sizes, by a hypergeometric communication matrix.

How many rows each block of the input sends to each part of each shard is drawn first, with the law that those
counts have under a uniform permutation. Each block then permutes its rows and deals them out by these counts, and
each part permutes what it got. As the size of every part is fixed beforehand, a row's slot needs no further count.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many good ones are among ``draws`` taken from ``good + bad``: inversion outwards from the mode."""
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    log = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    below = above = mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    p_below = p_above = math.exp(log(good, mode) + log(bad, draws - mode) - log(good + bad, draws))
    left = rng.random() - p_below
    while left > 0 and (below > low or above < high):
        if above < high:
            p_above *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= p_above
            if left <= 0:
                return above
        if below > low:
            p_below *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= p_below
            if left <= 0:
                return below
    return mode


def communication_matrix(rows: list[int], columns: list[int], seed: int) -> list[list[int]]:
    """Counts with the given row and column sums, distributed as under a uniform permutation."""
    rng, columns, matrix = random.Random(seed), list(columns), []
    for size in rows:
        rest, line = sum(columns), []
        for i, room in enumerate(columns):
            rest -= room
            line.append(hypergeometric(rng, room, rest, size))
            size -= line[-1]
            columns[i] -= line[-1]
        matrix.append(line)
    return matrix


def shuffled_shards(docs: DataFrame, key: Column, shards: int = 24, seed: int = 0, blocks: int = 96,
                    parts: int = 4) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard) to every row.

    Shard sizes differ by one row at most, and every order of the rows is equally likely, as far as hashes of
    ``key`` with a seed are random. Rows of one key are equal or may change places. All columns pass through.
    ``blocks`` times ``shards`` times ``parts`` counts are held on the driver; raise ``blocks`` and ``parts`` so that
    a block and a part each fit one task.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(blocks)).cast("int")
    found = {r["_block"]: r["count"] for r in docs.select(block.alias("_block")).groupBy("_block").count().collect()}
    total = sum(found.values())
    sizes = [(total + shards - 1 - s) // shards for s in range(shards)]
    cells = [(size + parts - 1 - p) // parts for size in sizes for p in range(parts)]
    starts = [sum(cells[i - i % parts:i]) for i in range(len(cells))]
    table, upto = [], 0
    for b, line in zip(found, communication_matrix(list(found.values()), cells, seed)):
        ends, upto = [], 0
        for count in line:
            upto += count
            ends.append(upto)
        table.append((b, ends))
    deal = F.broadcast(spark.createDataFrame(table, "_block int, _ends array<long>"))
    order = lambda turn: F.xxhash64(F.lit(f"{seed}/{turn}"), key)
    nth = F.row_number().over(Window.partitionBy("_block").orderBy(order("deal")))
    again = F.row_number().over(Window.partitionBy("_cell").orderBy(order("slot")))
    return (docs.withColumn("_block", block).withColumn("_nth", nth).join(deal, "_block")
            .withColumn("_cell", F.size(F.filter("_ends", lambda end: end < F.col("_nth"))))
            .withColumn("slot", F.element_at(F.array([F.lit(s) for s in starts]), F.col("_cell") + 1).cast("long")
                        + again - 1)
            .withColumn("shard", F.floor(F.col("_cell") / parts).cast("int"))
            .select(*docs.columns, "shard", "slot"))
