"""CSV exports for the dashboard.

The files follow the common spreadsheet dialect: a header line, CRLF line
ends, fields quoted only when needed with inner quotes doubled, null as an
empty field, dates as YYYY-MM-DD and timestamps in UTC to the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tidemark.sources.versions import current_version, new_version

CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def plain_decimal(value: Column) -> Column:
    """A double as plain decimal text (never 1.0E-4) that reads back to the
    same double."""
    text = F.rtrim(F.format_string("%.30f", value))
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.when(value.isNull(), F.lit(None)).otherwise(F.regexp_replace(trimmed, r"\.$", ".0"))


def export_csv(df: DataFrame, root: str, order_by: list[str], single_file: bool = True) -> str:
    """Write ``df`` ordered by ``order_by`` as CSV into a new export folder
    under ``root`` and return that folder.

    Export folders are named by UTC write time, so the newest one is the
    current export and supersedes the previous ones, which stay untouched
    (readers of an older export never see it change). ``single_file``
    gathers the (small) dashboard dataset into one part file; large outputs
    keep one file per task."""
    out = df.select(
        *[
            plain_decimal(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    ).orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    folder = new_version(root, "export")
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)
    return folder


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back by header name, with the given types."""
    raw = spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}).csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_current_export(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest export under ``root``, which replaces all others."""
    return read_csv_export(spark, current_version(spark, root, "export"), schema)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """The history export: user_id and activity_month found by header name
    (other columns and their order do not matter), both as text."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return raw.select(F.col("user_id").cast("string"), F.col("activity_month").cast("string"))
