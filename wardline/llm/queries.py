"""Each operation of this package applied to its whole table, with the parameters used in production.

Every function takes (spark, sf_dir), where ``sf_dir`` is a folder or store that holds the tables as
``<name>.parquet``, and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (chat, exact_search, fingerprints, katz, language, manifest, mixing, near_dedup, near_search,
                          packing, periodic, sharding, substring_dedup)
from wardline.llm.streams import stored


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of a document, from its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return substring_dedup.repeated_passages(_table(spark, sf_dir, "documents"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document with a language model of nine tenths of them; ``held_out`` marks the rest."""
    docs = _table(spark, sf_dir, "documents")
    model = katz.trained(docs.where(_fold(10) != 0))
    scores = katz.scored(docs, model)
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), *scores.columns[1:])


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vec_id."""
    return near_search.nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    mix = mixing.mixed_documents(_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def largest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vec_id."""
    return exact_search.top_inner_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the tokens of every document stand in the packed sequences, with a checksum of each piece."""
    return packed_rows(_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_rows(docs: DataFrame) -> DataFrame:
    """Packs documents and returns a row per piece, with its token ids."""
    return packing.wide_ids(packing.packed(stored(packing.token_pieces(docs), "pieces")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_dedup.near_duplicate_classes(_table(spark, sf_dir, "documents"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document after a uniform shuffle into 24 shards of equal row counts."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    placed = sharding.shuffled_shards(docs, F.struct("doc_id"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them; ``held_out`` marks the rest."""
    docs = _table(spark, sf_dir, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    found = language.identified(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Formats conversations and reads them back as one row of digests each."""
    return chat.read_back(chat.formatted_turns(chats))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: their number, the most repetitive one, and digests of all and of what is left."""
    def longer(best, run):
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    found = periodic.text_runs(docs)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("_best", F.aggregate("runs", F.get("runs", F.lit(0)), longer))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
                    F.floor(F.lit(1000) * F.col("_best.length") / F.col("_best.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def checked_manifest(docs: DataFrame) -> DataFrame:
    """The Merkle tree over documents, and whether each text as received later (``received_text``) still fits it."""
    received = [F.col("received_text") if c == "text" else F.col(c) for c in manifest.FIELDS]
    leaves = docs.select("doc_id", "source", manifest.leaf_digest(*manifest.FIELDS).alias("leaf"),
                         manifest.leaf_digest(*received).alias("received_leaf"))
    siblings = F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), "")
    return (manifest.manifest(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    manifest.folded_root("received_leaf").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike a text is to its edited version and to another's.

    Takes (doc_id, text, edited_text, next_id), where ``next_id`` names the other text.
    """
    versions = F.explode(F.array(*[F.struct(F.lit(edited).alias("edited"), F.coalesce(c, F.lit("")).alias("text"))
                                   for edited, c in ((False, "text"), (True, "edited_text"))]))
    named = (texts.select("doc_id", "next_id", versions.alias("_version")).select("doc_id", "next_id", "_version.*")
             .withColumns({"n_chars": F.length("text").cast("long"), "sha256": F.sha2("text", 256)}))
    found = stored(fingerprints.fingerprints(named), "fingerprints")
    first = found.where(~F.col("edited"))
    edited = found.where("edited").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("fingerprint").alias("_edited"))
    other = first.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("_next"))
    return (first.join(edited, "doc_id").join(other, "next_id")
            .select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text("fingerprint").alias("fingerprint"),
                    fingerprints.as_text("_edited").alias("edited_fingerprint"),
                    fingerprints.likeness("fingerprint", "_edited").alias("near_edited"),
                    fingerprints.likeness("fingerprint", "_next").alias("near_next")))
