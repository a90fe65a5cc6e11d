"""Removing passages that several documents share, by content-defined chunking.

A gear hash rolls over the last 16 bytes of the text. Where it meets a condition at the start of a word,
or of a character in scripts without white space, a chunk ends.
The cuts depend on nearby text only, so a passage is cut alike wherever it stands, also after insertions before it.
Digests are taken of stretches of whole chunks that are just long enough to count as a passage. A stretch that an earlier
document holds too is repeated, and repeated stretches that overlap or touch are one passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.streams import stored, text_rows
from wardline.llm.words import slices, text_buffer

LEAST_BYTES = 150
#: Up to so many passages (about 50 MB) go to every executor to be cut out there; more are joined by a shuffle.
SENT_PASSAGES = 500_000
#: Bits of the map that tells most digests without a repeat apart (16 MB), and those that Spark's bitmaps hold.
PLACES, SEGMENT = 1 << 27, 1 << 15
#: A random 16-bit number for every byte.
_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, np.uint16)
_WHITE = np.zeros(256, bool)
_WHITE[list(b" \t\n\r\x0b\x0c")] = True


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: twice the one before, plus the byte's number, modulo 2**16.

    Built by doubling the span that is summed, as bytes more than 16 places back have left the hash.
    """
    out = _GEAR[data]
    for shift in (1, 2, 4, 8):
        if len(out) > shift:
            out[shift:] += out[:-shift] << np.uint16(shift)
    return out


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks begin: at one word start in four, and at one in eight of the characters from U+0800 on.

    Most scripts without white space between words are there. Other text without white space is cut at one
    character in 512.
    """
    if len(data) < 2:
        return np.zeros(0, np.int64)
    before, white = gear_hashes(data)[:-1], _WHITE[data]
    dense = (white[:-1] & ~white[1:] & (before < 1 << 14)) | ((data[1:] >= 0xE0) & (before < 1 << 13))
    other = np.flatnonzero((before < 1 << 7) & (data[1:] & 0xC0 != 0x80) & ~dense) + 1
    other = other[np.diff(other, prepend=-64) >= 64]
    return np.union1d(np.flatnonzero(dense) + 1, other)


def stretches(bounds: np.ndarray, least_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest stretches of whole chunks with ``least_bytes``, from each bound on and up to each.

    They cover every run of chunks that is long enough, to both of its ends, and depend on nothing outside it.
    """
    after = np.searchsorted(bounds, bounds + least_bytes)
    first = np.flatnonzero(after < len(bounds))
    last = np.setdiff1d(np.flatnonzero(bounds >= bounds[0] + least_bytes), after[first])
    before = np.searchsorted(bounds, bounds[last] - least_bytes, "right") - 1
    return bounds[np.concatenate([first, before])], bounds[np.concatenate([after[first], last])]


def marked_places(found: DataFrame) -> np.ndarray:
    """A map of ``PLACES`` bits, with a bit set for each ``digest``."""
    place = F.col("digest").bitwiseAND(PLACES - 1)
    segments = (found.select(F.floor(place / SEGMENT).alias("segment"), (place % SEGMENT).alias("bit")).repartition("segment")
                .groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    marks = np.zeros((PLACES // SEGMENT, SEGMENT // 8), np.uint8)
    for row in segments:
        marks[row.segment] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def digests(docs: DataFrame, least_bytes: int = LEAST_BYTES, marks: Broadcast | None = None) -> DataFrame:
    """(digest, doc_id, start, size) of the ``stretches`` of every text, in bytes of UTF-8.

    With ``marks`` (see ``marked_places``), only digests whose bit is set: all that were marked, and a few others.
    """

    def run(batches):
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_buffer(batch.column(1))
            for first, last in slices(offsets, 1 << 20):
                part, edges = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                rows = [i for i in range(last - first) if edges[i + 1] - edges[i] >= least_bytes]
                if not rows:
                    continue
                found = [stretches(np.concatenate([[a], a + cuts(part[a:b]), [b]]), least_bytes)
                         for a, b in ((edges[i], edges[i + 1]) for i in rows)]
                row = np.repeat(rows, [len(starts) for starts, _ in found])
                starts, ends = (np.concatenate(c) for c in zip(*found))
                view = memoryview(part)
                hashes = np.array([xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
                if marks:
                    places = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
                    kept = np.flatnonzero(marks.value[places >> 3] >> (places & 7).astype(np.uint8) & 1)
                    hashes, row, starts, ends = hashes[kept], row[kept], starts[kept], ends[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[first + row]),
                     pa.array((starts - edges[row]).astype(np.int32)), pa.array((ends - starts).astype(np.int32))],
                    ["digest", "doc_id", "start", "size"])

    return (text_rows(docs).where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "digest long, doc_id long, start int, size int"))


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Passages that documents with a smaller doc_id also have: (doc_id, start, size, first_doc_id).

    Every part of a passage belongs to ``least_bytes`` or more of whole chunks that stand in one earlier document in
    the same order. Start and size are in bytes of UTF-8. The document with the smallest doc_id keeps its copy;
    ``first_doc_id`` is the smallest that holds such a part. Repeats within one document are left alone, as
    are rows without a doc_id. Rows that repeat a doc_id count as one document.
    """
    shared = stored(digests(docs, least_bytes).groupBy("digest")
                    .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"))
                    .where("first_doc_id < _last").drop("_last"), "digests")
    # Few digests have a repeat, so the others are left out before the rows are dealt to the join.
    marks = docs.sparkSession.sparkContext.broadcast(marked_places(shared))
    repeats = (digests(docs, least_bytes, marks).join(shared, "digest").where("doc_id > first_doc_id")
               .select("doc_id", "start", (F.col("start") + F.col("size")).alias("_end"), "first_doc_id").distinct())
    order = Window.partitionBy("doc_id").orderBy("start", "_end")
    reached = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (repeats.withColumn("_new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
            .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "_run").agg(F.min("start").alias("start"),
                                           (F.max("_end") - F.min("start")).cast("long").alias("size"),
                                           F.min("first_doc_id").alias("first_doc_id")).drop("_run"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cuts the passages of ``repeated_passages`` out of their documents' ``text``.

    All columns and rows stay, except documents that have no letter or digit left. Other texts do not change.
    ``passages`` is read twice, so pass a stored table.
    """
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "size"))).alias("_spans"))
    if passages.count() <= SENT_PASSAGES:
        spans = F.broadcast(spans)

    @F.pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest("text", "_spans"))
    return (joined.withColumn("text", text).where(F.col("_spans").isNull() | F.col("text").rlike(r"[\p{L}\p{N}]"))
            .select(docs.columns))


def _cut(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    data, out, at = text.encode(), [], 0
    for span in spans:
        out.append(data[at:span["start"]])
        at = span["start"] + span["size"]
    return b"".join([*out, data[at:]]).decode("utf-8", "replace")
