"""What the corpus jobs share: steps written to the shared folder, the join
of many rows to few groups, and slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sources.tables import read_table

# Over how many tasks the rows of one key are spread when they look up their
# group. Every group is copied that often, so only groups worth a lookup
# (copies, links) should take part.
SALTS = 32
BATCH_BYTES = 8 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` as a table in the shared checkpoint folder. It
    cuts the lineage, survives lost executors, and its size is known to
    the planner."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written with a number for each row: row, and doc with all
    columns. Ids may be missing or repeat; these numbers tell rows apart."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")


def without(rows: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The documents of ``rows`` (see ``numbered``) but for those whose row
    is in ``dropped``."""
    return rows.join(written(dropped.select("row"), name), "row", "left_anti").select("doc.*")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time: a task holds several
    copies of each batch, in the JVM and in its worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def documents(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def look_up(rows: DataFrame, groups: DataFrame, key: str, row_id: str) -> DataFrame:
    """Left join of rows to the one row their group has in ``groups``.

    A group may own a third of all rows, so its rows are dealt over
    ``SALTS`` tasks by their ``row_id``."""
    copies = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int")
    return rows.withColumn("salt", salt).join(copies, [key, "salt"], "left").drop("salt")


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch with about ``size`` bytes of text each (one row at
    least), which bounds what a task holds besides the batch itself."""
    if batch.num_rows == 0:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs ``starts[i] .. starts[i] + lengths[i]``, one after
    another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
