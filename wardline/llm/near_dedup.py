"""Near-duplicate documents by improved consistent weighted sampling (ICWS) over TF-IDF shingles.

A text is a weighted set of five-word shingles; two texts are near duplicates if the weighted Jaccard similarity
of their sets reaches a threshold. A text with one word in twenty changed still shares more than 0.6 of its shingles.
ICWS draws samples that agree with exactly that probability. Texts that agree in all
samples of a band meet in a bucket, and the exact similarity decides there. A text is compared with all texts of its
bucket that are not linked to it yet, so classes are those that a check of every pair in every bucket would give,
while a group of copies takes few comparisons. Large buckets are linked part by part. Then the texts outside
a bucket's largest class so far meet all its parts.

Document frequencies come from counts in 2**20 hashed places. The expected share of other shingles in a place, with
three deviations, is taken off, so rare shingles weigh the same and frequent ones as much less as they should.
Only shingles in a notable share of all texts, such as licence lines, weigh less. Otherwise the text of a large group of
copies would count for less than the edits in them, and the group would fall apart as it grows.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.streams import stored, text_rows, whole_groups
from wardline.llm.words import PLAIN_WORDS, mixed, shingles, word_hashes
from wardline.operators.identity import component_labels

WORDS, SIMILARITY = 5, 0.6
SAMPLES, BANDS = 40, 30
#: The samples of each band. Any two bands have at most one in common, so they find pairs almost independently.
_BAND_SAMPLES = (np.arange(BANDS)[:, None] + np.array([0, 1, 4, 13])) % SAMPLES
#: Shingles in fewer texts than this share of all weigh about the same.
COMMON = 0.01
PLACES, SEGMENT = 1 << 20, 1 << 12
#: About so many shingles are compared in one place. Classes do not depend on it.
CELL = 1 << 18
#: Up to so many ids (16 MB) go to every task to pick their texts out; more are joined by a shuffle.
SENT_IDS = 2_000_000
_SEEDS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: pa.Array, words: int):
    """The distinct shingles of each text and how often it has them."""
    for _, hashes, ends in word_hashes(texts, PLAIN_WORDS):
        for a, b in zip(np.concatenate([[0], ends[:-1]]), ends):
            yield np.unique(shingles(hashes[a:b], words), return_counts=True)


def shingle_weights(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """The inverse document frequency for each hashed place, counted over all texts."""

    def count(batches):
        counts = np.zeros(PLACES + SEGMENT, np.int64)
        waiting, size = [], 0

        def add_waiting():
            if waiting:
                counts[:PLACES] += np.bincount(np.concatenate(waiting), minlength=PLACES)
                waiting.clear()

        for batch in batches:
            counts[PLACES] += batch.num_rows
            for found, _ in _sets(batch.column(0), words):
                waiting.append((found & np.uint64(PLACES - 1)).astype(np.int64))
                size += len(found)
                if size >= PLACES // 2:
                    add_waiting()
                    size = 0
        add_waiting()
        parts = counts.astype(np.uint32).reshape(-1, SEGMENT)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts])],
                                         ["segment", "counts"])

    def add(batches):
        """Sums each segment as its rows stream by, so a task holds one sum however many tasks counted."""
        now, total = None, np.zeros(SEGMENT, np.int64)

        def row():
            return pa.RecordBatch.from_arrays([pa.array([now]), pa.array([total.tobytes()])], ["segment", "counts"])

        for batch in batches:
            for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if segment != now:
                    if now is not None:
                        yield row()
                    now, total = segment, np.zeros(SEGMENT, np.int64)
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        if now is not None:
            yield row()

    schema = "segment long, counts binary"
    summed = (docs.select("text").mapInArrow(count, schema).repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(add, schema).collect())
    # PLACES counts of eight bytes, whatever the input.
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(summed, key=lambda r: r["segment"])]
                            or [np.zeros(PLACES + 1, np.int64)])
    rows, counts = int(counts[PLACES]), counts[:PLACES].astype(float)
    others = counts.mean()
    frequency = np.maximum(counts - others - 3 * np.sqrt(others), 1)
    share = np.minimum(frequency / max(rows, 1), 1)
    return (np.log((1 + COMMON) / (share + COMMON)) + 1).astype(np.float32)


def _tf_idf(found: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each shingle in a text. Repeats add little, so a line that fills a text does not decide alone."""
    return (1 + np.log(times)) * weights[found & np.uint64(PLACES - 1)]


def weighted_samples(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One ICWS sample per seed: a hash of the chosen shingle and its quantised weight."""
    best = np.full(len(_SEEDS), np.inf, np.float32)
    chosen, quantum = np.zeros((2, len(_SEEDS)), np.uint64)
    every, half, scale = np.arange(len(_SEEDS)), np.float32(0.5), np.float32(2.0 ** -32)

    def gamma(bits):
        """Minus the log of two uniform numbers: a draw from Gamma(2, 1)."""
        pairs = bits.view(np.uint32).astype(np.float32)
        pairs += half
        pairs *= scale
        return -np.log(pairs[:, ::2] * pairs[:, 1::2])

    for at in range(0, len(found), 512):
        part, logs = found[at:at + 512], np.log(weights[at:at + 512]).astype(np.float32)
        h = _SEEDS[:, None] * part
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        g = h ^ (h >> np.uint64(31))
        g *= np.uint64(0x9E3779B97F4A7C15)
        r, beta = gamma(h), ((h ^ g) >> np.uint64(40) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2.0 ** -16)
        t = np.floor(logs / r + beta)
        a = np.log(gamma(g)) - r * (t - beta + 1)
        k = a.argmin(1)
        least = a[every, k]
        better = least < best
        best[better] = least[better]
        chosen[better] = part[k[better]]
        quantum[better] = t[every, k][better].astype(np.int64).astype(np.uint64)
    return mixed(chosen + mixed(quantum))


def _sketched(docs: DataFrame, weights: Broadcast, words: int) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            bands, sizes, keep = [], [], []
            for i, (found, times) in enumerate(_sets(batch.column(1), words)):
                if len(found):
                    samples = weighted_samples(found, _tf_idf(found, times, weights.value))
                    key = mixed(np.arange(BANDS, dtype=np.uint64))
                    for column in samples[_BAND_SAMPLES].T:
                        key = mixed(key + column)
                    keep.append(i)
                    bands.append(key.view(np.int64))
                    sizes.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep, pa.int64())), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sizes, pa.int64())], ["node", "buckets", "size"])

    return docs.select("node", "text").mapInArrow(sketch, "node long, buckets array<long>, size long")


def joining_pairs(sets: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, asks: np.ndarray,
                  similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that join all classes which any similar pair with a row of ``asks`` would join.

    A set is its sorted shingles and their weights. Rows found similar are compared next, so that the text
    which a group of copies comes from soon joins them all.
    """
    lengths = np.array([len(found) for found, _ in sets])
    found, weights = (np.concatenate(c) for c in zip(*sets))
    order = np.argsort(found, kind="stable")
    rows, values = np.repeat(np.arange(len(sets)), lengths)[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(found[order]) != 0]))
    known, stops = found[order][first], np.append(first[1:], len(found))
    totals, classes = np.array([w.sum() for _, w in sets]), np.unique(classes, return_inverse=True)[1]
    pairs, waiting, next_ones = [], asks.copy(), deque()
    for start in np.flatnonzero(asks):
        next_ones.append(start)
        while next_ones:
            row = next_ones.popleft()
            if not waiting[row]:
                continue
            waiting[row] = False
            if (classes == classes[row]).all():
                return pairs
            at = np.searchsorted(known, sets[row][0])
            counts = stops[at] - first[at]
            places = np.arange(counts.sum()) + np.repeat(first[at] - np.cumsum(counts) + counts, counts)
            both = np.bincount(rows[places], np.minimum(values[places], np.repeat(sets[row][1], counts)), len(sets))
            alike = (both >= similarity * (totals + totals[row] - both)) & (classes != classes[row])
            for other in np.flatnonzero(alike):
                if classes[other] != classes[row]:
                    pairs.append((row, other))
                    classes[classes == classes[other]] = classes[row]
            next_ones.extend(np.flatnonzero(alike & waiting))
    return pairs


def _links(cells: DataFrame, texts: DataFrame, weights: Broadcast, words: int, similarity: float) -> DataFrame:
    """Links (a, b) that join the classes within each cell of (cell, node, class, ask); texts come from (node, text)."""

    def link(batches):
        for table, edges in whole_groups(batches, "cell"):
            nodes, classes, asks = (table.column(c).to_numpy() for c in ("node", "class", "ask"))
            out = []
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a > 1:
                    sets = [(found, _tf_idf(found, times, weights.value))
                            for found, times in _sets(table.column("text").slice(a, b - a), words)]
                    out += [(nodes[a + i], nodes[a + j])
                            for i, j in joining_pairs(sets, classes[a:b], asks[a:b], similarity)]
            a, b = np.array(out, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return (cells.join(texts, "node").select("cell", "node", "class", "ask", "text").repartition("cell")
            .sortWithinPartitions("cell").mapInArrow(link, "a long, b long"))


def similar_links(sketches: DataFrame, nodes: DataFrame, weights: Broadcast, words: int = WORDS,
                  similarity: float = SIMILARITY, cell: int = CELL) -> DataFrame:
    """Links (a, b) between texts that share a bucket and have a weighted Jaccard similarity of ``similarity`` or more.

    They connect all texts that such pairs connect. ``nodes`` has the texts as (node, text).
    """
    rows = sketches.select("node", "size", F.explode("buckets").alias("bucket"))
    # Buckets of the same texts are compared once.
    buckets = (rows.groupBy("bucket").agg(F.count("*").alias("texts"), F.bit_xor("node").alias("all"),
                                          F.min("node").alias("least"), F.sum("size").alias("total"))
               .where("texts > 1").dropDuplicates(["texts", "all", "least"])
               .select("bucket", (F.floor(F.col("total") / cell) + 1).cast("int").alias("parts")))
    members = stored(rows.join(buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")),
                     "members")
    shared = members.select("node").distinct()
    if shared.count() <= SENT_IDS:
        shared = F.broadcast(shared)
    texts = stored(nodes.select("node", "text").join(shared, "node", "left_semi").dropDuplicates(["node"]), "texts")
    within = members.select(F.xxhash64("bucket", "part").alias("cell"), "node", F.col("node").alias("class"),
                            F.lit(True).alias("ask"))
    links = stored(_links(within, texts, weights, words, similarity), "links")
    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    large = stored(large.join(component_labels(links), "node", "left")
                   .withColumn("class", F.coalesce("component", "node")).drop("component"), "members")
    main = (large.groupBy("bucket", "class").agg(F.sum("size").alias("size")).groupBy("bucket")
            .agg(F.max_by("class", F.struct("size", "class")).alias("main"), F.sum("size").alias("all"),
                 F.max("size").alias("most")).where("all > most")
            .select("bucket", "main", (F.floor((F.col("all") - F.col("most")) / cell) + 1).cast("int").alias("groups")))
    apart = large.join(main, "bucket").withColumn("group", F.pmod(F.xxhash64("node", F.lit(1)), "groups").cast("int"))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = apart.where(F.col("class") != F.col("main")).withColumn("part", upto("parts")).withColumn("ask", F.lit(True))
    asked = apart.withColumn("group", upto("groups")).withColumn("ask", F.lit(False))
    across = asking.unionByName(asked).select(F.xxhash64("bucket", "part", "group").alias("cell"), "node", "class", "ask")
    return links.unionByName(_links(across, texts, weights, words, similarity))


def near_duplicate_classes(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of every document: (doc_id, class_id), where class_id is its smallest doc_id.

    Takes (doc_id, text); other columns are ignored. Words are compared in lower case (A-Z) without ASCII
    punctuation. Equal texts are one class, whatever their length; all null texts count as different from each other.
    Texts are told apart by a 64-bit hash. A document without near duplicates is a class of its own.
    """
    nodes = text_rows(docs).select("doc_id", "text", F.when(F.col("text").isNull(), F.xxhash64(F.lit("null"), "doc_id"))
                        .otherwise(F.xxhash64("text")).alias("node"))
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs, words))
    sketches = stored(_sketched(nodes.where("text IS NOT NULL"), weights, words).dropDuplicates(["node"]), "sketches")
    labels = component_labels(similar_links(sketches, nodes, weights, words, similarity))
    classed = (nodes.select("doc_id", "node").join(labels, "node", "left")
               .select("doc_id", F.coalesce("component", "node").alias("_class")))
    smallest = classed.groupBy("_class").agg(F.min("doc_id").alias("class_id"))
    return classed.join(smallest, "_class").select("doc_id", "class_id")


def one_of_each_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keeps the document that names each class, with all its columns. Rows that repeat it go.

    Documents without a doc_id cannot be named; one row of each of their texts stays.
    """
    docs = docs.withColumn("_text", F.xxhash64("text"))
    # The join deals rows by doc_id, so that repeats are found without moving the texts again.
    named = docs.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    unnamed = docs.where("doc_id IS NULL").dropDuplicates(["_text"])
    return named.dropDuplicates(["doc_id", "_text"]).unionByName(unnamed).select(docs.columns).drop("_text")
