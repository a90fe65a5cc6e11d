"""Packing documents into fixed-length token sequences by minimum bin slack.

Documents are cut into full windows and one remainder. How often each remainder length occurs is a table of at
most ``capacity`` rows, so the packing is planned on that table, however many documents there are: each
step takes the longest length left, finds by subset sums over bitsets the lengths that fill the window best, and
repeats that window as often as the counts allow. Pieces then take their places by their rank within their length.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.ranks import ranked
from wardline.llm.streams import text_rows
from wardline.llm.tokens import borrowed_encoder

CAPACITY = 2048
END_ID = 1
#: Pieces of one length that are numbered in one task.
NUMBERED = 50_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Cuts the token ids of each document into pieces of at most ``capacity``.

    Takes (doc_id, text), other columns are ignored; a null text counts as empty and still has its end id. Repeated
    rows have pieces of their own. ``ids`` holds little-endian unsigned ids of 16 bits, or of 32 for a vocabulary that needs
    them; see ``wide_ids``. ``tokenizer`` is the path of a
    byte-level BPE file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR, which all workers must see.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def pieces(encode, ids_type, batches):
        end, width = np.array([end_id], ids_type).tobytes(), ids_type.itemsize
        step = width * capacity
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode(text.as_py() or ""), "<u4").astype(ids_type).tobytes() + end
                rows += [(doc_id, at // width, len(ids[at:at + step]) // width, len(ids) // width, ids[at:at + step])
                         for at in range(0, len(ids), step)]
                size += len(ids)
                if size > 1 << 21:
                    yield rows
                    rows, size = [], 0
            if rows:
                yield rows

    def cut(batches):
        with borrowed_encoder(path) as encoder:
            ids_type = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
            for rows in pieces(encoder.encode, ids_type, batches):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return text_rows(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def wide_ids(pieces: DataFrame) -> DataFrame:
    """Pieces with their ``ids`` as little-endian unsigned 32-bit numbers."""
    at = pieces.columns.index("ids")

    def widen(batches):
        for batch in batches:
            ids, lengths = batch.column(at), batch.column(batch.schema.get_field_index("length"))
            wide = [np.frombuffer(i.as_buffer(), f"<u{i.as_buffer().size // n}").astype("<u4").tobytes()
                    for i, n in zip(ids, lengths.to_pylist())]
            yield batch.set_column(at, "ids", pa.array(wide, ids.type))

    return text_rows(pieces).mapInArrow(widen, pieces.schema)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest length left plus the multiset of lengths that leaves the least of the window empty."""
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & ((2 << room) - 1)
            left -= times
            times *= 2
        if reach >> room & 1:
            break
    used, at = {longest: 1}, reach.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + times
            at -= length * times
    return used


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, rank after the last, first sequence, uses per window, offset)."""
    left, taken, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        window = fill_window(left, capacity)
        repeats, offset = min(left[length] // uses for length, uses in window.items()), 0
        for length, uses in window.items():
            first = taken[length]
            taken[length] += uses * repeats
            places.append((length, first, taken[length], sequence, uses, offset))
            offset += uses * length
            left[length] -= uses * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return places


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length`` (1 to ``capacity``).

    Sequences are numbered from 0 and filled from offset 0 without gaps. Other columns pass through. ``pieces`` is
    read three times, so pass a stored table. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        plan(counts, capacity),
        "length long, first long, stop long, sequence long, uses long, place long")
    # At most a few thousand lengths and windows, whatever the input: see plan().
    places = F.broadcast(places.groupBy("length").agg(F.collect_list(F.struct(places.columns[1:])).alias("_places")))
    rank = F.col("_rank")
    at = F.col("_at")
    parts = max(64, max(counts.values(), default=0) // NUMBERED)
    return (ranked(pieces, "length", F.struct("doc_id", "start"), name="_rank", parts=parts).join(places, "length")
            .withColumn("_at", F.filter("_places", lambda p: (p.first <= rank) & (rank < p.stop))[0])
            .withColumn("_nth", rank - at.first)
            .withColumn("sequence_id", (at.sequence + F.floor(F.col("_nth") / at.uses)).cast("long"))
            .withColumn("offset", at.place + F.col("_nth") % at.uses * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
