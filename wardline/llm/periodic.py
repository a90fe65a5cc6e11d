"""Periodic stretches of text: where the same few words repeat over and over.

A run is a stretch of words with a smallest period that no neighbouring word extends. Such a run is a maximal pair: a
sequence of words found at two places that differ in the word before and in the word after it, and lie closer than the
sequence is long. Suffixes of the text that share their first words are sorted, and the intervals of the sorted order
that share a prefix form a tree. It is built bottom up; where two intervals meet, pairs of places from different
intervals share exactly the words of their node. Each place belongs to the class of its left word, and pairs of one
class are skipped. The smallest period joins neighbouring places, so each place meets only the next ones in the other interval.
"""

from __future__ import annotations

import itertools
from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm.streams import text_rows

LEAST_WORDS, LEAST_EXPONENT = 6, 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_suffixes(words: np.ndarray, least: int) -> tuple[list[int], list[int]]:
    """Places whose first ``least`` words (or somewhat fewer) occur twice, sorted, and what each shares with the one before.

    The order is that of any fixed order of words, found by doubling the sorted prefix. ``words`` must end with a number
    that it has only once, and so must every text in it, so that no repeat goes on in the next text.
    """
    counts = np.bincount(words)
    rank = (np.cumsum(counts) - counts)[words]
    active, width, chosen = np.flatnonzero(counts[words] > 1), 1, None
    while len(active):
        if width <= least:
            chosen = active
        keys = rank[active] << 32 | rank[active + width]
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        group = np.concatenate([[True], keys[1:] >> 32 != keys[:-1] >> 32])
        at = np.arange(len(keys))
        starts = np.maximum.accumulate(np.where(first, at, 0))
        rank[active] = (keys >> 32) + starts - np.maximum.accumulate(np.where(group, at, 0))
        active = active[~(first & np.append(first[1:], True))]
        width *= 2
    if chosen is None or width <= least:
        return [], []
    chosen = chosen[np.argsort(rank[chosen])]
    return chosen.tolist(), _shared(words.tolist(), chosen, least)


def _shared(text: list[int], places: np.ndarray, least: int) -> list[int]:
    """How many words each place shares with the one before it in sorted order; less than ``least`` may come out as 0."""
    shared, known, last = np.zeros(len(places), np.int64), 0, -1
    order = np.argsort(places)
    for nth, place, other in zip(order.tolist(), places[order].tolist(), places[order - 1].tolist()):
        if nth:
            known = max(known - (place - last), 0)
            if known < least:
                known = 0
            while text[place + known] == text[other + known]:
                known += 1
            shared[nth], last = known, place
        else:
            known = 0
    return shared.tolist()


def periodic_runs(words: np.ndarray, least: int = LEAST_WORDS, exponent: int = LEAST_EXPONENT) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``least`` words and ``exponent`` periods, by start and then period."""
    depth = -(-least * (exponent - 1) // exponent)
    places, shared = repeated_suffixes(words, depth)
    found: dict[tuple[int, int], int] = {}
    words = words.tolist() if places else []

    def met(left: list[int], right: list[int], common: int) -> list[int]:
        """Joins two intervals and notes the maximal pairs between them that are runs."""
        few, many = (left, right) if len(left) < len(right) else (right, left)
        for place in few:
            at = bisect(many, place)
            for other in many[max(at - 1, 0):at + 1]:
                a, b = (place, other) if place < other else (other, place)
                period, length = b - a, b - a + common
                if length >= exponent * period and length >= least and words[a - 1] != words[b - 1]:
                    found[a, length] = min(period, found.get((a, length), period))
        for place in few:
            insort(many, place)
        return many

    open_nodes: list[tuple[int, list[int]]] = []
    interval: list[int] = []
    for place, common in itertools.chain(zip(places, shared), [(None, 0)]):
        while open_nodes and open_nodes[-1][0] >= common:
            node, left = open_nodes.pop()
            interval = met(left, interval, node)
        if common >= depth:
            open_nodes.append((common, interval))
        interval = [place]
    return sorted((start, length, period) for (start, length), period in found.items())


def text_runs(docs: DataFrame, least: int = LEAST_WORDS, exponent: int = LEAST_EXPONENT) -> DataFrame:
    """The runs of every text, and the text with one period left of each: (doc_id, runs, collapsed).

    Takes (doc_id, text); other columns are ignored. Words are what ASCII white space separates, compared as they are
    and numbered from 0. ``runs`` is an array of (start, length, period), by start and then period. ``collapsed`` joins the
    words left by one blank: a word goes if any run has it after its first period. A null, empty or blank text has no
    runs and an empty ``collapsed``. Repeated rows give repeated results.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])

    def find(batches):
        for batch in batches:
            texts = [(text or b"").split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
            # A word's number is the place where its text has it first; the places between texts are numbers of their own.
            number = itertools.count()
            numbers = [next(number)]
            for words in texts:
                numbers.extend(map({}.setdefault, words, number))
                numbers.append(next(number))
            runs = periodic_runs(np.array(numbers), least, exponent)
            starts = list(itertools.accumulate((len(words) + 1 for words in texts), initial=1))
            out, at = [], 0
            for words, origin, end in zip(texts, starts, starts[1:]):
                mine = []
                while at < len(runs) and runs[at][0] < end:
                    mine.append((runs[at][0] - origin, *runs[at][1:]))
                    at += 1
                if mine:
                    keep = np.ones(len(words), bool)
                    for start, length, period in mine:
                        keep[start + period:start + length] = False
                    words = itertools.compress(words, keep.tolist())
                out.append(([dict(zip(("start", "length", "period"), run)) for run in mine], b" ".join(words)))
            found, left = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, schema.field(1).type),
                                              pa.array(left, pa.binary()).cast(pa.string())], schema=schema)

    return text_rows(docs).selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
