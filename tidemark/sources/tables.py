"""Tables in a folder of Parquet files, read under their fixed schemas.

``read_table`` reads ``<folder>/<name>.parquet``. ``KeyedTable`` is a table
with a key that only grows: an optional read-only snapshot plus rows this
library appended, which is how the event log and the window table are kept
without a database. Appends go through an anti-join on the key, so running
a load twice, or replaying a micro-batch after a failure, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.errors import AnalysisException


# Rows of one partition value that one task writes, about.
ROWS_PER_WRITER = 500_000
# Parts for each core into which a scan of few, uneven parts is dealt.
PARTS_PER_CORE = 4


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table of a folder; with a schema, only its columns, in order."""
    df = spark.read.parquet(table_path(folder, name))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Rows of a scan spread round-robin, so CPU-heavy steps such as JSON
    decoding keep every core busy.

    A scan with fewer partitions than the session has cores (a small file, or
    one large row group) is spread over that many. One with a few for each
    core is dealt out too: a row group is read whole by one task, so some
    partitions hold several and others none, and a filter on time may leave
    rows in few of them. Scans with more partitions pass unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    if parts < cores:
        return df.repartition(cores)
    if parts < PARTS_PER_CORE * cores:
        return df.repartition(PARTS_PER_CORE * cores)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table under a fixed schema; a table not yet written reads
    as empty, as after ``CREATE TABLE IF NOT EXISTS``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class KeyedTable:
    """A keyed, append-only Parquet table.

    ``snapshot`` is an optional DataFrame of rows stored before (for
    instance a log kept elsewhere, read-only to this job); ``path`` receives
    every row appended here. ``partition`` names a date column computed from
    each row, by which appended files are laid out, so readers of one month
    touch one folder. ``read()`` is the whole table. One writer at a time:
    appends of two concurrent writers could both pass the anti-join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: list[str],
        snapshot: DataFrame | None = None,
        partition: tuple[str, Column] | None = None,
        rows_per_writer: int = ROWS_PER_WRITER,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.snapshot = snapshot
        self.columns = [f.name for f in schema.fields]
        self.partition = partition
        self.rows_per_writer = rows_per_writer
        self._ensure()

    def _ensure(self) -> None:
        """Create the appended part if it does not exist yet, as ``CREATE
        TABLE IF NOT EXISTS``: one empty file that carries the schema."""
        self.spark.createDataFrame([], self._stored_schema()).write.mode("ignore").parquet(self.path)

    def _stored_schema(self) -> StructType:
        if self.partition is None:
            return self.schema
        return StructType(list(self.schema.fields) + [StructField(self.partition[0], DateType())])

    def appended(self) -> DataFrame:
        """Rows appended by this library, under the table schema."""
        return read_or_empty(self.spark, self.path, self._stored_schema()).select(*self.columns)

    def read(self) -> DataFrame:
        """The whole table: the snapshot and every appended row."""
        appended = self.appended()
        if self.snapshot is None:
            return appended
        return self.snapshot.select(*self.columns).unionByName(appended)

    def new_rows(self, incoming: DataFrame, key_range: tuple | None = None) -> DataFrame:
        """Incoming rows whose key is not stored yet (stored rows win).

        Only stored keys between the least and the greatest incoming key
        are read. Appended files are sorted by key, so where keys rise with
        time most files are skipped. The stored keys are first reduced to
        those that come in, so Spark moves the smaller side."""
        first = self.keys[0]
        low, high = key_range or incoming.agg(F.min(first), F.max(first)).first()
        stored = self.read().select(*self.keys).where(F.col(first).between(F.lit(low), F.lit(high)))
        present = stored.join(incoming.select(*self.keys), self.keys, "left_semi")
        return incoming.join(present, self.keys, "left_anti")

    def insert_if_absent(
        self,
        incoming: DataFrame,
        stamp: dict[str, Column] | None = None,
        size_hint: int | None = None,
        key_range: tuple | None = None,
    ) -> int:
        """Append the incoming rows whose key is new; returns how many.

        ``incoming`` must hold one row per key. ``stamp`` maps columns to
        expressions filled at write time (``current_timestamp()`` for a
        load time). The incoming rows are computed once and kept (memory,
        then disk) while their keys are checked and they are written; appended
        rows are counted during the write. A caller that already knows an
        upper bound of the incoming rows, or the least and greatest value of
        their first key, passes them as ``size_hint`` and ``key_range`` and
        saves a pass for each.
        """
        if size_hint == 0:
            return 0
        incoming = incoming.persist()
        try:
            rows = size_hint
            if rows is None:
                first = self.keys[0]
                rows, *ends = incoming.agg(F.count(F.lit(1)), F.min(first), F.max(first)).first()
                key_range = key_range or tuple(ends)
            return self.append(self.new_rows(incoming, key_range), rows, stamp) if rows else 0
        finally:
            incoming.unpersist()

    def append(self, rows: DataFrame, most: int, stamp: dict[str, Column] | None = None) -> int:
        """Write rows whose keys are known to be new, ``most`` at most;
        returns how many."""
        for name, expr in (stamp or {}).items():
            rows = rows.withColumn(name, expr)
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if self.partition is not None:
            # a month is written by as many tasks as the batch could fill
            part = F.col(self.partition[0])
            writers = F.lit(1 + most // self.rows_per_writer)
            rows = rows.withColumn(self.partition[0], self.partition[1])
            rows = rows.repartition(part, F.pmod(F.xxhash64(*self.keys), writers))
            rows = rows.sortWithinPartitions(part, *self.keys)
        seen = Observation()
        self._write(rows.observe(seen, F.count(F.lit(1)).alias("rows")))
        return int(seen.get.get("rows", 0))

    def _write(self, rows: DataFrame) -> None:
        writer = rows.write.mode("append")
        if self.partition is not None:
            writer = writer.partitionBy(self.partition[0])
        writer.parquet(self.path)
