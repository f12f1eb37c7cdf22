"""Importance resampling: documents drawn so that they resemble target texts.

Each n-gram of words falls into one of a fixed number of buckets by its CRC-32.
How much more common a bucket is in the target texts than in the corpus is its
gain; a document's weight is the sum of its n-grams' gains. Adding Gumbel noise
to the weights and taking the highest draws documents without replacement,
each with a chance that follows its weight.

Texts are scanned once, keeping the CRC register after every byte. Any n-gram's
CRC then follows from the registers at its two ends: moving the first one on by
the n-gram's length, which is linear over GF(2), and adding it cancels all that
stands before the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, slices, utf8, written
from tidemark.sources.tables import read_table

POLYNOMIAL = 0xEDB88320  # of CRC-32, lowest power first
ONES = np.uint32(0xFFFFFFFF)
# How many bytes are scanned one after another; all such lanes run abreast.
LANE = 256

# Letters, digits and all bytes beyond ASCII make words; A-Z count as a-z.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _byte_table() -> np.ndarray:
    """What each low byte of the register turns into over eight steps."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


BYTE = _byte_table()


def _moved(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Registers moved on by as many zero bytes as ``table`` stands for."""
    out = table[0][registers & 255]
    for i in range(1, 4):
        out = out ^ table[i][registers >> np.uint32(8 * i) & 255]
    return out


def _zero_tables() -> list[np.ndarray]:
    """For 1, 2, 4, ... zero bytes, where each byte of a register goes."""
    single = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [BYTE[single & 255] ^ (single >> 8)]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


ZEROS = _zero_tables()


def after_zeros(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each register after so many zero bytes."""
    registers = registers.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        long = np.flatnonzero(lengths >> bit & 1)
        registers[long] = _moved(ZEROS[bit], registers[long])
    return registers


class RunningCrc:
    """The CRC registers of all prefixes of ``data``."""

    def __init__(self, data: np.ndarray):
        lanes = len(data) // LANE + 1
        padded = np.zeros(lanes * LANE, np.uint8)
        padded[: len(data)] = data
        columns = np.ascontiguousarray(padded.reshape(lanes, LANE).T)
        self.after = np.empty((LANE, lanes), np.uint32)
        register = np.zeros(lanes, np.uint32)
        for step, column in enumerate(columns):
            register = BYTE[(register ^ column) & 255] ^ (register >> 8)
            self.after[step] = register
        # what stands before each lane, summed up over 1, 2, 4, ... lanes
        ends, reach = register, 1
        while reach < lanes:
            further = ends.copy()
            further[reach:] ^= after_zeros(ends[:-reach], np.full(lanes - reach, reach * LANE))
            ends, reach = further, 2 * reach
        before = np.concatenate(([np.uint32(0)], ends[:-1]))
        for step in range(LANE):
            before = BYTE[before & 255] ^ (before >> 8)
            self.after[step] ^= before

    def at(self, places: np.ndarray) -> np.ndarray:
        """The registers after the first ``places`` bytes."""
        last = np.maximum(places - 1, 0)
        return np.where(places > 0, self.after[last % LANE, last // LANE], np.uint32(0))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """CRC-32 of each part of the data."""
        return self.at(ends) ^ after_zeros(self.at(starts) ^ ONES, ends - starts) ^ ONES


def ngram_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every n-gram of 1 to ``longest`` words, the text it comes
    from, and how many words each text has."""
    raw = np.frombuffer(b" ".join(texts).translate(PLAIN) + b" ", np.uint8)
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    letter = raw != 32
    begins = letter & ~np.concatenate(([False], letter[:-1]))
    text = np.searchsorted(text_ends, np.flatnonzero(begins), side="right")
    data = raw[letter | np.concatenate(([False], letter[:-1]))]  # words with one blank after each
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
    crc = RunningCrc(data)
    found, sources = [], []
    for more in range(longest):
        last = len(ends) - more
        whole = np.flatnonzero(text[:last] == text[more:]) if last > 0 else np.zeros(0, np.int64)
        found.append(crc.between(starts[whole], ends[whole + more]) % buckets)
        sources.append(text[whole])
    return np.concatenate(found), np.concatenate(sources), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                counts += np.bincount(ngram_buckets(utf8(part.column("text")), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "count"])

    by_bucket = texts.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    totals = np.zeros(buckets, np.int64)
    for row in by_bucket.collect():  # at most one row a bucket
        totals[row.bucket] = row["count"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more common each bucket is in the
    target, with one more n-gram in every bucket of either, as whole numbers."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """id, words, n_features and weight of every row of ``docs`` (id, text)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, text, words = ngram_buckets(utf8(part.column("text")), longest, len(gains))
                weight = np.zeros(part.num_rows, np.int64)
                np.add.at(weight, text, gains[found])
                features = np.bincount(text, minlength=part.num_rows)
                columns = [part.column("id"), pa.array(words), pa.array(features), pa.array(weight)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "words", "n_features", "weight"])

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(weigh, "id long, words long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their place in an order, from 1. They are dealt out by
    ranges of it and numbered within each; only the ranges' sizes are summed
    up in one task."""
    dealt = written(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.withColumn("within", within).join(F.broadcast(before), "range").withColumn("rank", F.col("before") + F.col("within")).drop("range", "before", "within")


def resample(docs: DataFrame, target: DataFrame, percent: int, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the rows of ``docs`` (id, text) that have
    ``least_words`` or more, favouring those like the texts of ``target``.

    Returns every row's id, n_features (its n-grams of 1 to ``longest`` words),
    weight, score and rank: 1, 2, 3 and so on for the rows drawn, the highest
    score first and the smaller id first among equals; null for all others.
    The noise in the scores follows from ``seed`` and the id. Null, empty and
    wordless texts have no features and weight 0; rows without an id share
    their noise. No target texts or no documents are no error.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = F.conv(F.substring(draw, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / F.lit(float(1 << 32)))))
    rows = written(weights(docs, gains, longest), "weights").withColumn("score", F.col("weight") + noise).withColumn("short", F.col("words") < least_words)
    rows = ranked(rows, F.col("short"), F.col("score").desc(), F.col("id"))
    long_enough = rows.select(F.count_if(~F.col("short"))).scalar()
    drawn = ~F.col("short") & (F.col("rank") <= F.floor(long_enough * percent / 100))
    return rows.select("id", "n_features", "weight", "score", F.when(drawn, F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight against the benchmark texts, by single words,
    and its rank among the tenth that is drawn."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return resample(docs, read_table(spark, data_dir, "benchmark"), percent=10, longest=1).withColumnRenamed("id", "doc_id")
