"""A Merkle tree over a dataset, with a witness for every row.

Each row is a leaf. Leaves of a source stand in order; every 16 neighbours become one node, level by level, up to the
source's own root, and the sources' roots go on to the root of the dataset. A row's witness holds its siblings on that way,
so the row and the witness alone give the root again.

Leaves are appended to open subtrees. A leaf's witness starts empty and grows each time a node above it gets its last
sibling. Aligned blocks of 4096 leaves are streamed in separate tasks, and their roots are appended in turn, so no task holds
a source and no row is hashed with more than its siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.order import placed
from wardline.llm.streams import stored

FANOUT, LEVELS = 16, 3
BLOCK = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Rows with their witnesses (some kilobytes each) that go from Python to Spark at once.
SENT_ROWS = 512


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value, or ``-`` if it is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


class OpenSubtrees:
    """The subtrees of one block that still wait for siblings."""

    def __init__(self, levels: int):
        self.runs: list[list[tuple[str, list]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, witnesses: list[tuple[list[str], list[str]]], level: int = 0) -> None:
        """Adds a node; ``witnesses`` are those of the leaves below it and grow in place."""
        run = self.runs[level]
        run.append((digest, witnesses))
        if len(run) == FANOUT and level < len(self.runs) - 1:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, witnesses) in enumerate(run):
            before, after = "".join(digests[:i]), "".join(digests[i + 1:])
            for witness in witnesses:
                witness[0].append(before)
                witness[1].append(after)
        self.append(hashlib.sha256("".join(digests).encode()).hexdigest(),
                    [witness for _, witnesses in run for witness in witnesses], level + 1)

    def close(self) -> str:
        """Completes the last, shorter runs and returns the block's root."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self._complete(level)
        return self.runs[-1][0][0]


def levels_of(rows: int) -> int:
    """How many levels a block has in a tree of so many nodes: all, unless the tree ends before."""
    levels = 0
    while levels < LEVELS and FANOUT ** levels < rows:
        levels += 1
    return levels


def _block_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root of every block, from (tree, rows, position, digest) in order."""
    tree, rows, block, subtrees, out = None, 0, 0, None, []
    for batch in batches:
        for next_tree, size, position, digest in zip(*(c.to_pylist() for c in batch.columns)):
            if position % BLOCK == 0:
                if subtrees:
                    out.append((tree, -(-rows // BLOCK), block, subtrees.close()))
                tree, rows, block, subtrees = next_tree, size, position // BLOCK, OpenSubtrees(levels_of(size))
            subtrees.append(digest, [])
    if subtrees:
        out.append((tree, -(-rows // BLOCK), block, subtrees.close()))
    columns = list(zip(*out)) or [()] * 4
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
        ["tree", "rows", "position", "digest"])


def _witnesses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Completes the last four columns of every node: what is above its block comes in a row before it."""
    schema, above, subtrees, waiting = None, None, None, []

    def completed():
        if subtrees:
            subtrees.close()
        subroot, root, before, after = above or (None,) * 4
        for at in range(0, len(waiting), SENT_ROWS):
            rows = [(*row[:-4], subroot, root, own[0] + before, own[1] + after) for row, own in waiting[at:at + SENT_ROWS]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        names = schema.names
        rows_at, position_at, digest_at = (names.index(c) for c in ("rows", "position", "digest"))
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[position_at] < 0:
                yield from completed()
                above, subtrees, waiting = row[-4:], None, []
                continue
            subtrees = subtrees or OpenSubtrees(levels_of(row[rows_at]))
            witness = ([], [])
            waiting.append((row, witness))
            subtrees.append(row[digest_at], [witness])
    yield from completed()


def _completed(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds (subroot, root, before, after) to nodes (tree, rows, position, digest, ...) of trees of any size.

    ``above`` gives these columns for the trees' own roots. ``nodes`` is read twice.
    """
    blocks = nodes.withColumn("_block", F.floor(F.col("position") / BLOCK))
    in_order = lambda df: df.repartition("tree", "_block").sortWithinPartitions("tree", "_block", "position")
    roots = stored(in_order(blocks.select("tree", "rows", "position", "digest", "_block")).drop("_block")
                   .mapInArrow(_block_roots, "tree string, rows long, position long, digest string"), "block-roots")
    done = roots.where("rows > 1").isEmpty()
    upper = above(roots) if done else _completed(roots, above)
    upper = upper.select("tree", F.col("position").alias("_block"), F.lit(-1).cast("long").alias("position"),
                         "subroot", "root", "before", "after")
    rows = in_order(blocks.unionByName(upper, allowMissingColumns=True)).drop("_block")
    return rows.mapInArrow(_witnesses, rows.schema)


def _root_above(roots: DataFrame) -> DataFrame:
    """The tree over the sources' roots, ordered by source, null first."""
    tops = placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "tree", "source")
    nothing = F.array().cast("array<string>")
    top = _completed(stored(tops, "subroots"), lambda last: last.withColumns(
        {"subroot": F.col("digest"), "root": F.col("digest"), "before": nothing, "after": nothing}))
    return top.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"),
                      F.col("digest").alias("subroot"), "root", "before", "after")


def manifest(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot``, ``root`` and the witness to every leaf of (source, doc_id, leaf, ...).

    ``leaf`` is its digest, see ``leaf_digest``. Leaves of a source stand in the order of ``doc_id``, null first, then of
    ``leaf``; null is a source too. The witness is two arrays, ``before`` and ``after``, with the digests of the siblings on
    either side, joined, from the lowest level to the root. Other columns pass through, unless they have one of these
    names. A table of one row is its own root; an empty table gives no rows.
    """
    added = ("tree", "rows", "position", "digest", "subroot", "root", "before", "after")
    kept = [c for c in leaves.columns if c.lower() not in added]
    order = placed(stored(leaves.select(*kept), "leaves"), "source", "doc_id", "leaf")
    nodes = stored(order.withColumns({"tree": F.col("source"), "digest": F.col("leaf")}), "leaves")
    return _completed(nodes, _root_above).select(*kept, "subroot", "root", "before", "after")


def folded_root(leaf: Column | str, before: Column | str = "before", after: Column | str = "after") -> Column:
    """The root that a leaf and a witness give: another one than the manifest's if the row has changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(F.arrays_zip(before, after), leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))
