"""The dated JSON-lines archive and the staging area of the incremental load.

Each extract is archived under ``<root>/<table>/event_date=<run date>/batch=<mark>-<attempt>/``
as JSON lines, one object per row with nulls kept.  A batch is written once:
the starting mark names it, so rerunning a load for the same mark finds the
batch committed and never writes a second copy.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.sinks import attempt_path, committed_children, is_committed


def archive_day_path(root: str, table: str, run_date: str) -> str:
    return os.path.join(root, table, f"event_date={run_date}")


def sink_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row, fields in column order, null fields written as null."""
    df.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)


def is_archived(spark: SparkSession, root: str, table: str, run_date: str, mark: int) -> bool:
    """Whether the run date's archive holds the batch that starts at ``mark``."""
    return is_committed(spark, archive_day_path(root, table, run_date), "batch", mark)


def sink_dated_archive(df: DataFrame, root: str, table: str, run_date: str, mark: int) -> str | None:
    """Archive a batch under its run date; ``None`` when that batch is already archived."""
    if is_archived(df.sparkSession, root, table, run_date, mark):
        return None
    path = attempt_path(archive_day_path(root, table, run_date), "batch", mark)
    sink_json_lines(df, path)
    return path


def read_archive_day(spark: SparkSession, root: str, table: str, run_date: str) -> DataFrame:
    """The raw lines of one run date's committed archive batches, as ``value``.

    Only that date's folder is listed, so other days are never read; folders of
    attempts that did not commit are skipped.
    """
    day = archive_day_path(root, table, run_date)
    paths = [p for _, p in committed_children(spark, day, "batch")]
    if not paths:
        return spark.createDataFrame([], "value string")
    return spark.read.text(paths)


def stage(df: DataFrame, staging_root: str, table: str) -> tuple[DataFrame, str]:
    """Hold a batch in a new staging table of this run; returns it as read back, and its path."""
    path = os.path.join(staging_root, table, f"run-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), path


def clear_staging(spark: SparkSession, staging_path: str) -> None:
    """Empty this run's staging table by replacing its rows with none (same schema)."""
    staged = spark.read.parquet(staging_path)
    spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(staging_path)
