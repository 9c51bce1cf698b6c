"""Named Parquet tables in a folder, one file or directory per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``.

    Parquet keeps column statistics, so filters and projections written later
    are pushed into the scan by the optimiser.
    """
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before CPU-heavy work.

    A table stored as a few large row groups scans as a few tasks; when the
    work per row is expensive (parsing documents) the rows are shuffled round
    robin first so every core gets a share.  Tables that already scan as many
    tasks are returned as they are, without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
