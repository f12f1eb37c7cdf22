"""Language identification with string kernels.

Two texts are as similar as the sets of short byte n-grams they contain (a
blended-spectrum presence kernel, normalised). A Nyström map over landmark
texts turns the kernel into features, and one kernel ridge regression per
language is fitted on them. Kernel, map and regressions fold into one matrix
over n-gram buckets, so a batch of texts is scored by one product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, slices, utf8

LONGEST_GRAM = 4
BUCKETS = 1 << 15
UNDETERMINED = "und"
WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Signs such as ½ and ² are word characters, but no letters."""
    return any(m[0].isalpha() for m in WORD_CHARACTER.finditer(text))


def presence(text: bytes) -> np.ndarray:
    """Which n-gram buckets a whole text fills; A-Z count as a-z."""
    letters = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    found = np.zeros(BUCKETS, bool)
    gram = np.zeros(len(letters), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        if len(letters) < n:
            break
        gram = gram[: len(letters) - n + 1] * np.uint32(257) + letters[n - 1 :] + np.uint32(n)
        found[(gram * np.uint32(2654435761)) >> np.uint32(17)] = True
    return found


def _unit(sets: np.ndarray) -> np.ndarray:
    """Presence sets as vectors of length one, whose products are kernels."""
    rows = sets.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket by language

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """One score a text and language: about 1 for its own, 0 for others."""
        return np.clip(_unit(np.stack([presence(t) for t in texts])) @ self.weights, 0, 1)


def fit(sets: np.ndarray, languages: list[str], landmarks: int, ridge: float = 1e-3) -> LanguageModel:
    """Fit one regression a language on presence sets; the first
    ``landmarks`` texts of each language are the landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    rows, of = _unit(sets), np.array([names.index(x) for x in languages])
    marks = rows[np.concatenate([np.flatnonzero(of == i)[:landmarks] for i in range(len(names))])]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    to_features = marks.T @ (vectors[:, useful] / np.sqrt(values[useful])).astype(np.float32)  # bucket by feature
    features = rows @ to_features
    weight = 1 / np.bincount(of)[of]  # every language counts alike
    target = (of[:, None] == np.arange(len(names))).astype(np.float64)
    normal = features.T @ (features * weight[:, None]) + ridge * np.eye(features.shape[1])
    return LanguageModel(names, to_features @ np.linalg.solve(normal, features.T @ (target * weight[:, None])).astype(np.float32))


def fit_language_model(labelled: DataFrame, per_language: int = 200, landmarks: int = 60) -> LanguageModel:
    """Fit on ``labelled`` (id, text, lang): ``per_language`` texts of each
    language, chosen by a hash of their ids. Null languages and null or
    empty texts don't take part."""
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(presence(t)).tobytes() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), pa.array(packed, pa.binary())], ["id", "lang", "grams"])

    texts = labelled.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").select(F.col("id").cast("long"), "lang", "text")
    sample = sorted(texts.mapInArrow(sets, "id long, lang string, grams binary").collect(), key=lambda r: (r.lang, r.id))
    packed = np.frombuffer(b"".join(r.grams for r in sample), np.uint8).reshape(len(sample), BUCKETS // 8)
    return fit(np.unpackbits(packed, axis=1).astype(bool), [r.lang for r in sample], landmarks)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """id, lang and score (0 to 1) of every row of ``docs`` (id, text).

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if the model knows no language. Equal scores go to the first
    language by name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                for start in range(0, part.num_rows, 256):
                    rows = part.slice(start, 256)
                    texts = utf8(rows.column("text"))
                    known = [bool(model.languages) and has_letter(t.decode()) for t in texts]
                    scores = model.scores(texts) if model.languages else np.zeros((len(texts), 1))
                    best = scores.argmax(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("id"),
                            pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                            pa.array(np.where(known, scores.max(axis=1), 0.0), pa.float64()),
                        ],
                        ["id", "lang", "score"],
                    )

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(run, "id long, lang string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text", "lang")
    model = fit_language_model(docs.where(~held_out(F.col("id"))))
    found = predict_languages(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score")
