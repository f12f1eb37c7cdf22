"""Token ids as ORC files, ready for training.

Documents are encoded with a ``tokenizers`` vocabulary and written in
ascending order of id. ORC keeps the ids in run-length encoded integers; its
row indexes and a Bloom filter on the document id let a reader skip stripes,
and stripes are read in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.bpe import byte_letters, word_vocabulary
from tidemark.llm.common import documents, slices, utf8, written
from tidemark.llm.words import LATIN, WordEncoder
from tidemark.session import run_folder

END = 1
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


@lru_cache(maxsize=2)
def library_encoder(path: str) -> WordEncoder:
    """The vocabulary's encoder, one a Python worker. Latin letters need no
    normalising or splitting: the model alone encodes their small forms, given
    byte by byte."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task a core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    letters = str.maketrans(dict(enumerate(byte_letters())))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        latin = [LATIN.fullmatch(w) is not None for w in words]
        others = iter(tokenizer.encode_batch_fast([w for w, x in zip(words, latin) if not x], add_special_tokens=False))
        ids = []
        for word, x in zip(words, latin):
            if x:
                small = word.lower()
                ids.append([t.id for t in model.tokenize(small if small.isascii() else small.encode().decode("latin-1").translate(letters))])
            else:
                ids.append(next(others).ids)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    return WordEncoder(encode)


def token_rows(docs: DataFrame, vocabulary: str, end: int = END) -> DataFrame:
    """doc_id and tokens (the ids of its whole text, then ``end``) of every
    row of ``docs`` (doc_id, text); a null text has only the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encode(utf8(part.column("text")))
                ids = np.insert(ids.astype(np.int32), ends, end)
                offsets = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, tokens array<int>")


def write_tokens(docs: DataFrame, vocabulary: str, folder: str) -> None:
    """Write the tokens of all documents to ``folder``, in ascending order
    of doc_id over its files and within each; null ids come first."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    token_rows(ordered, vocabulary).write.options(**ORC_OPTIONS).orc(folder)


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """CRC-32 of each list's ids as little-endian unsigned 32-bit integers."""
    flat, ends = tokens.flatten().to_numpy(), np.cumsum(tokens.value_lengths().to_numpy())
    return pa.array([zlib.crc32(t.astype("<u4").tobytes()) for t in np.split(flat, ends[:-1])] if len(ends) else [], pa.int64())


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, tokens and the file each row comes from."""
    return spark.read.schema("doc_id long, tokens array<int>").orc(folder).select("doc_id", "tokens", F.col("_metadata.file_name").alias("file"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the stream of all ids: doc_id, start,
    n_tokens and ids_crc32, from the files. Starts are summed within each
    file and over the totals of the files before it, by their numbers; rows that repeat an id
    lie next to each other in any order."""
    file = F.regexp_extract("file", r"^part-([0-9]+)", 1).cast("long").alias("file")
    rows = read_tokens(spark, folder).select("doc_id", file, F.size("tokens").cast("long").alias("n_tokens"), ids_crc32("tokens").alias("ids_crc32"))
    rows = written(rows, "token-index")
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    return rows.withColumn("within", within).join(before, "file").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens written as ORC files and indexed from them."""
    folder = run_folder(spark, "tokens")
    write_tokens(documents(spark, data_dir).select("doc_id", "text"), word_vocabulary(), folder)
    return token_index(spark, folder)
