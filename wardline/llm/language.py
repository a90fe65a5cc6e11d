"""Language identification with string kernels.

Two texts are as alike as the n-grams they share: the kernel counts the byte n-grams of several lengths that occur in
both (blended spectrum, presence only), normalised by each text's own number. A Nyström map of kernel values with a
few landmark texts feeds one ridge regression per language against the rest. As all of this is linear in the kernel
values, predicting a batch of texts takes two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.streams import text_rows
from wardline.llm.words import slices, text_buffer

LENGTHS, BITS = (2, 3, 4), 15
UNDETERMINED = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngram_presence(texts: pa.Array) -> np.ndarray:
    """A row per text that marks, in 2**15 hashed places, which n-grams the whole text holds."""
    data, offsets = text_buffer(texts)
    marks = np.zeros((len(texts), 1 << BITS), bool)
    flat = marks.reshape(-1)
    for first, last in slices(offsets):
        part = _LOWER[data[offsets[first]:offsets[last]]].astype(np.uint32)
        lengths = np.diff(offsets[first:last + 1])
        row = np.repeat(np.arange(first, last, dtype=np.int64) << BITS, lengths)
        gram = np.zeros(len(part), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            gram = gram[:len(part) - n + 1] * np.uint32(257) + part[n - 1:]
            if n in LENGTHS and len(gram):
                inside = row[:len(gram)] == row[n - 1:]
                place = (gram + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
                flat[(row[:len(gram)] + place)[inside]] = True
    return marks


@dataclass
class KernelClassifier:
    """Landmark texts as n-gram presence, and a weight for each landmark and language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @staticmethod
    def kernel(marks: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        marks = marks.astype(np.float32)
        sizes = np.sqrt(np.outer(marks.sum(1), landmarks.sum(1)))
        return marks @ landmarks.T / np.maximum(sizes, 1)

    @classmethod
    def fit(cls, marks: np.ndarray, languages: np.ndarray, landmarks: int, ridge: float) -> KernelClassifier:
        """Takes landmarks from all languages in turn, so that rare ones have some."""
        names = sorted(set(languages))
        nth = np.zeros(len(marks), int)
        for name in names:
            own = languages == name
            nth[own] = np.arange(own.sum())
        chosen = marks[np.argsort(nth, kind="stable")[:landmarks]].astype(np.float32)
        values, vectors = np.linalg.eigh(cls.kernel(chosen, chosen).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
        features = cls.kernel(marks, chosen) @ root
        targets = (languages[:, None] == np.array(names)).astype(float)
        weights = np.linalg.solve(features.T @ features + ridge * np.eye(len(chosen)), features.T @ targets)
        return cls(names, chosen, (root @ weights).astype(np.float32))

    def scores(self, marks: np.ndarray) -> np.ndarray:
        return np.clip(self.kernel(marks, self.landmarks) @ self.weights, 0, 1)


def train(labelled: DataFrame, per_language: int = 200, landmarks: int = 96, ridge: float = 0.1) -> KernelClassifier | None:
    """Fits a classifier on the whole texts of at most ``per_language`` rows of each ``lang``.

    Takes (text, lang). The rows are chosen by a hash of their text; texts that are null or have no letter teach
    nothing. Returns None where nothing is labelled.
    """
    known = text_rows(labelled).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    pick = Window.partitionBy("lang").orderBy("pick")
    chosen = (known.select("lang", F.xxhash64("text").alias("pick")).withColumn("nth", F.row_number().over(pick))
              .where(F.col("nth") <= per_language).select("lang", "pick").distinct())
    sample = (known.withColumn("pick", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "pick"])
              .dropDuplicates(["lang", "pick"]))

    def features(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                packed = np.packbits(ngram_presence(part.column(1)), axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([m.tobytes() for m in packed], pa.binary())],
                                                 ["lang", "marks"])

    rows = sample.select("lang", "text").mapInArrow(features, "lang string, marks binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["marks"])))
    marks = np.unpackbits(np.frombuffer(b"".join(bytes(r["marks"]) for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return KernelClassifier.fit(marks, np.array([r["lang"] for r in rows]), landmarks, ridge)


def identified(docs: DataFrame, model: KernelClassifier | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model. All columns
    pass through, except earlier ones of these two names.
    """
    docs = text_rows(docs).drop("lang_pred", "score")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model, best, values = shared.value, [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for i in range(0, len(texts) if model else 0, 64):
            scores = model.scores(ngram_presence(texts.slice(i, 64)))
            best[i:i + 64] = [model.languages[k] for k in scores.argmax(1)]
            values[i:i + 64] = scores.max(1)
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(values)], ["lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # Spark would predict once more for a later filter on the result, in further Python workers, if it were free to repeat this.
    return (docs.withColumn("_guess", predict.asNondeterministic()("text"))
            .withColumn("lang_pred", F.when(letters, F.col("_guess.lang")).otherwise(UNDETERMINED))
            .withColumn("score", F.when(letters, F.col("_guess.score")).otherwise(0.0)).drop("_guess"))
