"""Mixing sources to target weights by systematic sampling.

All documents of a source have the same expected number of copies. Their running sum, shifted by one random offset
per source, crosses a whole number once for each copy to emit. As documents are summed in order of size, the words
taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.ranks import ranked
from wardline.llm.streams import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source of a table (source, size): (source, source_size, target).

    Sources by code point, null last, get ``weights`` in turn and share ``share`` times all words. A target stops at
    ``most`` times its source's words; the others share the excess by weight. The sources are ordered by the
    weight at which they are full; the level of the first one that is not full holds for all after it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array([F.lit(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = Window.orderBy(F.col("_full"), F.col("source"))
    rest = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    cap = F.col("source_size") * F.lit(most)
    return (totals.withColumn("_weight", weight)
            .withColumn("_full", cap / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) * F.lit(share)
                                   - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("_weight").over(rest))
            .withColumn("_level", F.max(F.when(F.col("_full") >= F.col("_level"), F.col("_level"))).over(everything))
            .select("source", "source_size",
                    F.least(cap, F.coalesce("_level", "_full") * F.col("_weight")).alias("target")))


def mixed_documents(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """Adds to every document its ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    ``copies`` (0, 1 or 2 by default) says how often the mix takes the document. Takes (doc_id, text, source); a
    null text has size 0, null sources form one source. Rows repeated in the input are drawn each on its own. Returns
    (doc_id, source, size, source_size, target, copies), and the same copies for the same rows and seed.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    share = source_targets(sizes, **targets).withColumn("_source", key).drop("source")
    rows = ranked(sizes.withColumn("_source", key), "_source", F.struct(F.lit(seed), "doc_id"), by="size")
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    upto = lambda n: F.floor(n * rate + offset)
    return (rows.join(share, "_source")
            .withColumn("copies", upto(F.col("position") + 1) - upto(F.col("position")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says, with the columns it came with.

    Documents are matched by ``doc_id``; where rows repeat an id, each takes the copies of one of them.
    """
    copies = mix.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(docs.columns))
