"""Fingerprints of texts by consistent weighted sampling.

A text is a set of terms weighted by how often it has them. For every sample, each term draws two gamma variables and a
uniform one from its own hash, the same in all texts. They round the term's weight to a grid and give it an arrival time; the
first term to arrive is the sample. Two texts agree in a sample with the probability that their weighted sets overlap:
the sum of the smaller weights over the sum of the larger ones.

All work is done by Spark's own functions: a text's terms are counted within its row, and as a task holds whole
texts, it sends on one row of samples for each of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Samples of a text, and how many of them one row computes: Spark compiles a few such expressions, not dozens.
SAMPLES, AT_ONCE = 32, 8
#: Between terms: ASCII characters other than letters and digits. Beyond U+07FF, as in Chinese, each character ends one.
BETWEEN = r"[\x00-/:-@\[-`{-\x7F]+|(?<=[^\x00-\x{7FF}])"


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1 from 21 of the 64 bits."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 21) - 1))
    return (part.cast("double") + 0.5) * (1.0 / (1 << 21))


def _arrival(term: Column, weight_log: Column, sample: int) -> Column:
    """The logarithm of when a term of this weight arrives; equal only for the same term and rounded weight."""
    bits, more = (F.xxhash64(term, F.lit(2 * sample + turn)) for turn in (0, 1))
    scale = -F.log(_uniform(bits, 0) * _uniform(bits, 21))
    time = -F.log(_uniform(more, 0) * _uniform(more, 21))
    offset = _uniform(bits, 42)
    return F.log(time) - scale * (F.floor(weight_log / scale + offset) - offset + 1)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once: inside a function over arrays, Spark would repeat it for each element."""
    return F.transform(F.array(value), use)[0]


def weighted_terms(text: Column | str) -> Column:
    """An array of (term, weight) for a text that is not null. There is always a term, if only the text itself."""
    def counted(terms: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(terms) - 1), lambda i: (i == 0) | (terms[i] != F.get(terms, i - 1)))
        return _with(first, lambda starts: F.transform(starts, lambda start, nth: F.struct(
            terms[start].alias("term"), (F.coalesce(F.get(starts, nth + 1), F.size(terms)) - start).alias("weight"))))

    found = F.filter(F.split(F.lower(text), BETWEEN), lambda term: term != "")
    return _with(found, lambda terms: _with(
        F.when(F.size(terms) > 0, F.sort_array(terms)).otherwise(F.array(text)), counted))


def fingerprints(texts: DataFrame, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row for each distinct set of the other columns, which name a text, with its ``fingerprint`` (array of int).

    Pass only the text and what names it. Case (of any letter) and ASCII marks don't matter; a text of nothing else is one
    term. A null text counts as empty, and all empty texts agree. Texts that share a name are fingerprinted as one.
    ``samples`` is a multiple of 8.
    """
    names = [c for c in texts.columns if c != text]
    rows = (texts.select(*names, F.explode(weighted_terms(F.coalesce(text, F.lit("")))).alias("_term"))
            .select(*names, F.xxhash64("_term.term").alias("_term"), F.log("_term.weight").alias("_log"))
            .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(samples // AT_ONCE - 1))))
            .withColumn("_term", F.xxhash64("_term", "_block")))
    first = rows.groupBy(*names, "_block").agg(*[
        F.min(_arrival(F.col("_term"), F.col("_log"), i)).alias(f"_{i}") for i in range(AT_ONCE)])
    block = F.struct("_block", F.array(*[F.hash(f"_{i}") for i in range(AT_ONCE)]).alias("samples"))
    return first.groupBy(*names).agg(F.flatten(F.sort_array(F.collect_list(block))["samples"]).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of samples that two fingerprints agree in (0 to 1)."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, one: total + one) / F.size(a)


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint in hexadecimal, eight digits a sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8))), "")
