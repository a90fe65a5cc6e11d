"""Scoring text with a Katz back-off language model.

The probability of a word after another is its Good-Turing discounted share of the pairs seen; for a pair not seen, it
is the word's own probability times the back-off weight of the word before, which makes the probabilities after every
word sum to exactly one. Every word has pairs of its own, however rare it is.

Counts and weights are tables, partitioned by a hash of the word that a pair starts with. The recursion is kept as sums,
so that one exchange answers it: a token has the log of its own probability and of the back-off weight before it, and a
pair that was seen adds what lies between that and its discounted share.

Texts and tables never meet as single rows. Tasks send the n-grams of a batch of texts, packed as arrays, to the
partition that holds their figures, and each partition answers with a partial sum for each text. Figures of n-grams with
a fixed share of all tokens are known to every task, and pairs after such a word are spread over all partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.streams import stored, text_rows, whole_groups
from wardline.llm.words import mixed, word_hashes
from wardline.session import fresh_run_folder

DISCOUNTED = 5
#: N-grams with at least this share of all tokens are known to every task; there cannot be more than 1 / OFTEN of them.
OFTEN = 1 / 200_000
#: Tokens that a task counts, or sends to be looked up, at once.
COUNTED_TOKENS, SENT_TOKENS = 1 << 21, 1 << 20
#: About so many pairs of a bucket get their figures at once, to save memory. The figures do not depend on it.
WEIGHED_PAIRS = 1 << 18
#: Bytes of text for each bucket of the tables, and how many buckets there are at most.
BUCKET_BYTES, MOST_BUCKETS = 16 << 20, 1 << 16
#: Word hashes have this bit, so that they differ from the positions that stand for frequent words.
HASHED = np.uint64(1 << 63)
#: The end of a text, which is also what stands before its first word.
END = HASHED | np.uint64(1)
_COUNTS = "bucket long, before binary, other binary, words binary, counts binary"
_TABLE = "bucket long, turn int, keys binary, figures binary"
_WORDS, _CONTEXTS, _PAIRS, _OFTEN_PAIRS = range(4)
_KINDS = {_WORDS: np.int64, _CONTEXTS: np.float32, _PAIRS: np.float32}


def _no(kind: type = float):
    return field(default_factory=lambda: np.zeros(0, kind))


@dataclass
class Common:
    """What every task knows: totals, and figures of frequent words and pairs, sorted by their hashes."""

    buckets: int
    total: int
    types: int
    words: np.ndarray = _no(np.uint64)
    counts: np.ndarray = _no(np.int64)
    discounts: np.ndarray = _no()
    context: np.ndarray = _no()
    backoff: np.ndarray = _no()
    pairs: np.ndarray = _no(np.uint64)
    gains: np.ndarray = _no()

    @property
    def mass(self) -> float:
        return self.total + 0.1 * (self.types + 1)

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words with these counts, without context."""
        return (counts + 0.1) / self.mass

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return self.discounts[np.minimum(counts, DISCOUNTED + 1) - 1] * counts

    def place(self, keys: np.ndarray) -> np.ndarray:
        return ((mixed(keys) >> np.uint64(40)) & np.uint64(self.buckets - 1)).astype(np.uint16)

    def named(self, words: np.ndarray) -> np.ndarray:
        """Short names: the position of a frequent word, the hash of another."""
        at, known = _found(self.words, words)
        return np.where(known, at.astype(np.uint64), words)

    def pair_keys(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """One number for two names: small for frequent words, else a hash of 48 bits above those numbers."""
        size = np.uint64(len(self.words))
        keys = mixed(mixed(before) + words)
        keys >>= np.uint64(16)
        keys |= np.uint64(1 << 48)
        both = (before < size) & (words < size)
        keys[both] = before[both] * size + words[both]
        return keys

    def pair_place(self, keys: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The bucket of the word before; pairs after a frequent word are spread."""
        return self.place(np.where(before < HASHED, keys, before))


@dataclass
class KatzModel:
    """``tables`` holds sorted n-gram hashes with their figures by bucket; ``common`` goes to every task."""

    tables: DataFrame
    common: Common


def _pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compresses numbers byte by byte of their width; of ascending ones, the steps."""
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1) if len(values) else b""


def _unpack(data: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    if not data:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    values = np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind)[:, 0]
    return np.cumsum(values, dtype=kind) if ascending else values


def _found(table: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the asked keys stand in a sorted table, and whether they do."""
    if not len(table):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(table, asked), len(table) - 1)
    return at, table[at] == asked


def _values(figures: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The figures of found keys, 0 for others."""
    at, known = found
    out = np.zeros(len(at), figures.dtype)
    out[known] = figures[at[known]]
    return out


def _texts(column: pa.Array):
    """Slices of a text column: the first row, all words with an end after each text, and where each text ends."""
    for first, words, ends in word_hashes(column):
        yield first, np.insert(words | HASHED, ends, END), ends + np.arange(1, len(ends) + 1)


def _before(names: np.ndarray) -> np.ndarray:
    """The name of the word before each. A text starts after an end, which is also what all of them end with."""
    return np.append(names[-1:], names[:-1])


def _by_place(place: np.ndarray, buckets: int):
    """Each bucket that has rows, and which they are, in their order."""
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield b, order[edges[b]:edges[b + 1]]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _dealt(place: np.ndarray, buckets: int, *columns: np.ndarray) -> pa.RecordBatch:
    return _batch([(b, *(_pack(c[at]) for c in columns)) for b, at in _by_place(place, buckets)], _COUNTS)


def _gathered(batches):
    """The words of many texts at a time."""
    parts, size = [], 0
    for batch in batches:
        for _, words, _ in _texts(batch.column(0)):
            parts.append(words)
            size += len(words)
            if size >= COUNTED_TOKENS:
                yield np.concatenate(parts)
                parts, size = [], 0
    if parts:
        yield np.concatenate(parts)


def _summed(rows: DataFrame) -> DataFrame:
    """Brings the rows of each bucket together, for ``_groups``."""
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def _groups(batches, keys_of):
    """For each bucket: its sorted keys by ``keys_of``, the names in each pair, ``words`` of each, and their summed counts."""
    for table, edges in whole_groups(batches, "bucket"):
        names = table.column("bucket").to_numpy()
        for a, b in zip(edges[:-1], edges[1:]):
            before, other, words, counts = (
                np.concatenate([_unpack(x, kind) for x in table.column(c).slice(a, b - a).to_pylist()])
                for c, kind in (("before", np.uint64), ("other", np.uint64), ("words", np.int64), ("counts", np.int64)))
            keys = keys_of(before, other)
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            counts = np.add.reduceat(counts[order], first)
            # The unsummed columns go before the caller works on the sums.
            keys, order = keys[first], order[first]
            before, other, words = before[order], other[order], words[order]
            yield int(names[a]), keys, before, other, words, counts


def _word_counts(texts: DataFrame, common: Common) -> DataFrame:
    def count(batches):
        for words in _gathered(batches):
            keys, counts = np.unique(words, return_counts=True)
            none = np.zeros(len(keys), np.int64)
            yield _dealt(common.place(keys), common.buckets, none, keys, none, counts)

    def add(batches):
        for bucket, _, _, words, _, counts in _groups(batches, lambda _, words: words):
            yield _batch([(bucket, _WORDS, _pack(words, True), _pack(counts))], _TABLE)

    return stored(_summed(texts.mapInArrow(count, _COUNTS)).mapInArrow(add, _TABLE), "word-counts")


def _pair_counts(texts: DataFrame, common: Common) -> DataFrame:
    """Counts of all pairs in the bucket they belong to, each with the count of its second word (``words``).

    Every task knows the counts of frequent words. Pairs that end in another word first meet by that word.
    """

    def counted(frequent: bool):
        def count(batches):
            for words in _gathered(batches):
                names = common.named(words)
                pick = (names < HASHED) == frequent
                before, other = _before(names)[pick], names[pick]
                keys, first, counts = np.unique(common.pair_keys(before, other), return_index=True, return_counts=True)
                before, other = before[first], other[first]
                place = common.pair_place(keys, before) if frequent else common.place(other)
                yield _dealt(place, common.buckets, before, other, np.zeros(len(keys), np.int64), counts)

        return texts.mapInArrow(count, _COUNTS)

    def add_word_counts(batches):
        for _, keys, before, other, _, counts in _groups(batches, common.pair_keys):
            nth = np.unique(other, return_inverse=True)[1]
            words = np.bincount(nth, counts).astype(np.int64)[nth]
            yield _dealt(common.pair_place(keys, before), common.buckets, before, other, words, counts)

    def add(batches):
        for bucket, _, before, other, words, counts in _groups(batches, common.pair_keys):
            known = other < HASHED
            words[known] = common.counts[other[known].astype(np.int64)]
            yield _batch([(bucket, *map(_pack, (before, other, words, counts)))], _COUNTS)

    rare = _summed(counted(False)).mapInArrow(add_word_counts, _COUNTS)
    return stored(_summed(counted(True).unionByName(rare)).mapInArrow(add, _COUNTS), "pair-counts")


def _unpacked(batches):
    """Rows of a pair count table: bucket, names of both words, counts of the second words, counts."""
    for batch in batches:
        for bucket, before, other, words, counts in zip(*(c.to_pylist() for c in batch.columns)):
            yield (bucket, _unpack(before, np.uint64), _unpack(other, np.uint64), _unpack(words, np.int64),
                   _unpack(counts, np.int64))


def good_turing(times: np.ndarray) -> np.ndarray:
    """Discount factors for counts 1 to DISCOUNTED, then 1, from how many pairs occur 1, 2, ... times.

    Where the figures allow no factor between 0 and 1, half a count is taken off instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (DISCOUNTED + 1) * times[DISCOUNTED] / times[0]
        factors = ((r + 1) * times[1:] / (r * times[:-1]) - tail) / (1 - tail)
    return np.append(np.where((factors > 0) & (factors < 1), factors, (r - 0.5) / r), 1.0)


def _discounts(pairs: DataFrame) -> np.ndarray:
    def often(batches):
        for *_, counts in _unpacked(batches):
            times = np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(1, len(times))), pa.array(times[1:])], ["r", "n"])

    times = np.zeros(DISCOUNTED + 1)
    for row in pairs.mapInArrow(often, "r long, n long").groupBy("r").agg(F.sum("n").alias("n")).collect():
        times[row["r"] - 1] = row["n"]
    return good_turing(times)


def context_figures(total: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What counts after a word are divided by, and its back-off weight.

    Takes the sums of counts, of discounted counts, and of the second words' own probabilities over its pairs. A word
    whose pairs are all frequent has nothing to spare; one more count makes room for words not seen after it.
    """
    context = np.where(total - kept < 1e-9 * total, total + 1, total)
    return context, (1 - kept / np.maximum(context, 1)) / np.maximum(1 - seen, 1e-12)


def _frequent_contexts(pairs: DataFrame, common: Common) -> Common:
    """Fills in the figures of frequent words as contexts, whose pairs are spread over all buckets."""

    def sums(batches):
        for _, before, _, words, counts in _unpacked(batches):
            known = before < HASHED
            names, nth = np.unique(before[known].astype(np.int64), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), *(pa.array(np.bincount(nth, w[known], len(names)).astype(float))
                                    for w in (counts, common.kept(counts), common.single(words)))],
                ["word", "total", "kept", "seen"])

    # One row for each frequent word at most.
    found = pairs.mapInArrow(sums, "word long, total double, kept double, seen double").groupBy("word").agg(
        *(F.sum(c).alias(c) for c in ("total", "kept", "seen"))).toArrow()
    figures = np.zeros((3, len(common.words)))
    figures[:, found.column("word").to_numpy()] = [found.column(c).to_numpy() for c in ("total", "kept", "seen")]
    context, backoff = context_figures(*figures)
    return replace(common, context=context, backoff=backoff)


def _weighed(common: Common, before: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What each pair adds, and the rare words before them with their back-off weights."""
    kept, single = common.kept(counts), common.single(words)
    rare = before >= HASHED
    found = np.where(rare, 0, before).astype(np.int64), ~rare
    context, backoff = _values(common.context, found), _values(common.backoff, found)
    names, nth = np.unique(before[rare], return_inverse=True)
    total, weight = context_figures(*(np.bincount(nth, w[rare], len(names)) for w in (counts, kept, single)))
    context[rare], backoff[rare] = total[nth], weight[nth]
    return np.log10(kept / context / (backoff * single)), names, weight


def pair_figures(common: Common, before: np.ndarray, other: np.ndarray, words: np.ndarray, counts: np.ndarray,
                 at_once: int = WEIGHED_PAIRS) -> tuple[np.ndarray, ...]:
    """The key of each pair and what it adds, then the sorted rare words before them with their back-off weights.

    All pairs after a word are weighed together, and about ``at_once`` pairs at a time.
    """
    keys, gains, contexts = np.empty_like(before), np.empty(len(before)), []
    parts = len(before) // at_once + 1
    for part in range(parts):
        at = np.flatnonzero(before % np.uint64(parts) == part)
        keys[at] = common.pair_keys(before[at], other[at])
        gains[at], *found = _weighed(common, before[at], words[at], counts[at])
        contexts.append(found)
    names, weight = map(np.concatenate, zip(*contexts))
    order = np.argsort(names)
    return keys, gains, names[order], weight[order]


def _figures(pairs: DataFrame, common: Common, least: float) -> DataFrame:
    """Logs of back-off weights of all other words, and what each pair seen adds to its words' own figures.

    They are kept in single precision, which changes a text's score by less than 1e-6 a token.
    """

    def derive(batches):
        for bucket, before, other, words, counts in _unpacked(batches):
            keys, gains, names, weight = pair_figures(common, before, other, words, counts)
            often = counts >= least
            yield _batch([(bucket, turn, _pack(k, True), _pack(v)) for turn, k, v in (
                (_CONTEXTS, names, np.log10(weight).astype(np.float32)), (_PAIRS, keys, gains.astype(np.float32)),
                (_OFTEN_PAIRS, keys[often], gains[often]))], _TABLE)

    return pairs.mapInArrow(derive, _TABLE)


def _bucketed(rows: DataFrame, buckets: int) -> DataFrame:
    """Saves rows as a table in the shared folder, bucketed so that lookups never shuffle it."""
    spark, name = rows.sparkSession, f"katz_{uuid4().hex}"
    (rows.write.bucketBy(buckets, "bucket").option("path", fresh_run_folder(spark, "katz-model"))
     .saveAsTable(name, format="parquet"))
    return spark.table(name)


def trained(docs: DataFrame, often: float = OFTEN, bucket_bytes: int = BUCKET_BYTES) -> KatzModel:
    """Counts the words and word pairs of all texts (null: empty) and derives the model.

    Figures of n-grams with a share of ``often`` of all tokens or more go to every task. The tables have a bucket for
    every ``bucket_bytes`` of text, up to MOST_BUCKETS. The scores depend on neither.
    """
    texts = text_rows(docs).select("text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = min(1 << (size // bucket_bytes).bit_length(), MOST_BUCKETS)
    words = _word_counts(texts, Common(buckets, 0, 0))

    def rows(batches):
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("figures")):
                yield pa.RecordBatch.from_arrays([pa.array(_unpack(keys.as_py(), np.uint64, True).view(np.int64)),
                                                  pa.array(_unpack(counts.as_py(), np.int64))], ["word", "n"])

    each = words.mapInArrow(rows, "word long, n long")
    total, types = each.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(total * often, 1)
    top = each.where(F.col("n") >= least).toArrow()
    names = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(names)
    common = Common(buckets, total, types, names[order], top.column("n").to_numpy()[order])
    pairs = _pair_counts(texts, common)
    common = _frequent_contexts(pairs, replace(common, discounts=_discounts(pairs)))
    tables = _bucketed(words.unionByName(_figures(pairs, common, least)), buckets)
    top = tables.where(F.col("turn") == _OFTEN_PAIRS).select("keys", "figures").toArrow()
    names, gains = (np.concatenate([np.zeros(0, kind), *(_unpack(x, kind, up) for x in top.column(c).to_pylist())])
                    for c, kind, up in (("keys", np.uint64, True), ("figures", float, False)))
    order = np.argsort(names)
    return KatzModel(tables.where(F.col("turn") != _OFTEN_PAIRS), replace(common, pairs=names[order], gains=gains[order]))


def scored(docs: DataFrame, model: KatzModel) -> DataFrame:
    """log10 probabilities of whole texts: (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are words in lower case (A-Z) and one end per text; ``n_known`` of them occur in the training texts.
    ``base_score`` comes from single words with 0.1 added to each count, ``score`` from the back-off model. A null text
    counts as empty. Rows that repeat a doc_id are scored as one, and so are all rows without one. Pass a stored table,
    which a repeated task reads in the same order: partial sums go by a text's position in its batch.
    """
    common = model.common
    shared = docs.sparkSession.sparkContext.broadcast(common)
    schema = "bucket long, batch long, keys binary, words int, texts binary, sums binary, docs binary, missing binary"
    answers = "batch long, texts binary, sums binary, docs binary, missing binary"

    def ask(batches):
        """What is known at once about each text, and n-grams to look up: words first, then pairs, with their texts."""
        common = shared.value
        logs = np.log10(common.counts + 0.1)
        own = logs - np.log10(common.mass) + np.log10(common.backoff)

        def packed(number, ids, missing, sums, lookups):
            ids, missing = np.concatenate(ids), np.concatenate(missing)
            out = [(number % common.buckets, number, b"", 0, b"", _pack(np.concatenate(sums).ravel()), _pack(ids, True),
                    _pack(missing))]
            keys, place, rows = (np.concatenate([part[i] for kind in lookups for part in kind]) for i in range(3))
            words = sum(len(part[0]) for part in lookups[0])
            order = np.argsort(keys)
            order = np.append(order[order < words], order[order >= words])
            for b, at in _by_place(place[order], common.buckets):
                at = order[at]
                out.append((b, number, _pack(keys[at], True), int((at < words).sum()), _pack(rows[at].astype(np.uint32)),
                            b"", b"", b""))
            return _batch(out, schema)

        number = TaskContext.get().partitionId() << 32
        ids, missing, sums, lookups, rows, size = [], [], [], ([], []), 0, 0
        for batch in batches:
            missing_ids = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            doc_ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            for first, words, ends in _texts(batch.column(1)):
                local = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                names = common.named(words)
                before, known = _before(names), names < HASHED
                keys, found = common.pair_keys(before, names), (np.where(known, names, 0).astype(np.int64), known)
                seen = _found(common.pairs, keys)
                tally = lambda w, of=local, n=len(ends): np.bincount(of, w, n)
                sums.append(np.stack([tally(None), tally(known), tally(_values(logs, found)),
                                      tally(_values(own, found) + _values(common.gains, seen))], 1))
                lookups[0].append((words[~known], common.place(words[~known]), local[~known] + rows))
                ask = ~seen[1]
                lookups[1].append((keys[ask], common.pair_place(keys[ask], before[ask]), local[ask] + rows))
                ids.append(doc_ids[first:first + len(ends)])
                missing.append(missing_ids[first:first + len(ends)])
                rows, size = rows + len(ends), size + len(words)
                if size >= SENT_TOKENS:
                    yield packed(number, ids, missing, sums, lookups)
                    number += 1
                    ids, missing, sums, lookups, rows, size = [], [], [], ([], []), 0, 0
        if ids:
            yield packed(number, ids, missing, sums, lookups)

    def answer(asked: pa.Table, tables: pa.Table) -> pa.Table:
        """Looks the n-grams of a bucket up in its tables and sums up for each text."""
        common = shared.value
        figures = {turn: (_unpack(keys, np.uint64, True), _unpack(values, _KINDS[turn]))
                   for turn, keys, values in zip(*(tables.column(c).to_pylist() for c in ("turn", "keys", "figures")))}
        nothing = np.zeros(0, np.uint64), np.zeros(0)

        def value(turn, keys):
            names, values = figures.get(turn, nothing)
            return _values(values, _found(names, keys))

        out = []
        for number, keys, words, texts, sums, docs, missing in zip(*(c.to_pylist() for c in asked.columns[1:])):
            if not docs:
                keys, (owners, nth) = _unpack(keys, np.uint64, True), np.unique(_unpack(texts, np.uint32), return_inverse=True)
                tally = lambda of, w: np.bincount(of, w, len(owners))
                counts = value(_WORDS, keys[:words])
                logs = np.log10(counts + 0.1)
                own = logs - np.log10(common.mass) + value(_CONTEXTS, keys[:words])
                found = np.column_stack([
                    np.zeros(len(owners)), tally(nth[:words], counts > 0), tally(nth[:words], logs),
                    tally(nth[:words], own) + tally(nth[words:], value(_PAIRS, keys[words:]))])
                texts, sums = _pack(owners, True), _pack(found.ravel())
            out.append((number, texts, sums, docs, missing))
        return pa.Table.from_batches([_batch(out, answers)])

    def add(batches):
        """Adds up the partial sums of each batch of texts."""
        for table, edges in whole_groups(batches, "batch"):
            rows = list(zip(*(c.to_pylist() for c in table.columns[1:])))
            for a, b in zip(edges[:-1], edges[1:]):
                ids, missing = next((_unpack(r[2], np.int64, True), _unpack(r[3], bool)) for r in rows[a:b] if r[2])
                total = np.zeros((len(ids), 4))
                for texts, sums, docs, _ in rows[a:b]:
                    total[slice(None) if docs else _unpack(texts, np.uint32, True)] += _unpack(sums, float).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays([pa.array(ids, mask=missing), *(pa.array(c) for c in total.T)], names)

    names = ["doc_id", "n_tokens", "n_known", "logs", "score"]
    asked = text_rows(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, schema)
    sums = (asked.groupBy("bucket").cogroup(model.tables.groupBy("bucket")).applyInArrow(answer, answers)
            .repartition("batch").sortWithinPartitions("batch")
            .mapInArrow(add, "doc_id long, n_tokens double, n_known double, logs double, score double")
            .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in names[1:])))
    return sums.select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"),
        F.lit(common.total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(common.mass))).alias("base_score"), "score")
