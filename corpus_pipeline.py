"""From raw documents to packed training sequences: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import language, mixing, near_dedup, queries, substring_dedup
from wardline.llm.streams import stored

#: The classifier aims at 1 for a text's own language and at 0 for the others.
LEAST_SCORE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told, and labels the others with the language found.

    These are texts without a letter, and those that are no more like one language than like the rest. If no document
    has a label to learn from, all texts with a letter stay, without a language.
    """
    model = language.train(docs)
    found = language.identified(docs, model).where(F.col("text").rlike(r"\p{L}"))
    if model:
        found = found.where(F.col("score") >= LEAST_SCORE).withColumn("lang", F.col("lang_pred"))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_dedup.one_of_each_class(docs, near_dedup.near_duplicate_classes(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves each shared passage in the first document that has it; ``n_chars`` follows the text."""
    cut = substring_dedup.without_passages(docs, stored(substring_dedup.repeated_passages(docs), "passages"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents, some of them twice, so that each language of each source reaches its target weight."""
    return mixing.take_copies(docs, mixing.mixed_documents(docs.withColumn("source", F.concat_ws("/", "lang", "source"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mix into sequences of 2048 tokens: a row for each piece of a document, with its token ids."""
    return queries.packed_rows(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
