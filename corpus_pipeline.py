"""From raw documents to training tokens, in five stages.

Every stage takes (spark, docs, data_dir), works on all documents that the
stage before it kept, and returns documents; the last one returns tokens.
Each stage's result is written to the shared folder and read again, so a
lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_and_decode, word_vocabulary
from tidemark.llm.common import documents, written
from tidemark.llm.decontaminate import drop_contaminated
from tidemark.llm.exact_dedup import drop_exact_duplicates
from tidemark.llm.quality import keep_good_text
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good text."""
    return keep_good_text(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that copy no test item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every document, with digests of the ids and of their text."""
    ids = encode_and_decode(docs.select(F.col("doc_id").alias("id"), "text"), word_vocabulary(), keep_ids=True)
    return ids.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
