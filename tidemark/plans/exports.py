"""Dashboard exports: one CSV file per dataset, replacing the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.growth import monthly_growth_summary
from tidemark.plans.live import stored_windows
from tidemark.schemas import WINDOWS
from tidemark.session import run_folder
from tidemark.sources.exports import export_csv, read_current_export


def export_growth_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the monthly growth summary as a new CSV export under ``root``;
    returns the file read back."""
    summary = monthly_growth_summary(spark, data_dir)
    root = root or run_folder(spark, "export-growth")
    export_csv(summary, root, ["activity_month"])
    return read_current_export(spark, root, summary.schema)


def export_windows_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the stored window table as a new CSV export under ``root``;
    returns the file read back."""
    windows = stored_windows(spark, data_dir)
    root = root or run_folder(spark, "export-windows")
    export_csv(windows, root, ["window_start"])
    return read_current_export(spark, root, WINDOWS)
