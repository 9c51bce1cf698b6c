"""Session helpers shared by every job."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for zone-less
# timestamps, adaptive execution for skewed keys and small final stages.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "millrace",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``); jobs never fall back to a machine-local
    folder, because other executors could not read it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage or stage "
            "tables need a shared folder")
    return path


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` where none is set."""
    path = spark.sparkContext.getCheckpointDir() or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        spark.sparkContext.setCheckpointDir(default)
        path = spark.sparkContext.getCheckpointDir()
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared directory for one job run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of every query made and run inside as soon as that query ends.

    Otherwise they stay on disk until Spark's driver happens to collect the DataFrame, so a job of many steps
    holds those of all its steps at once.  Use it for results that are stored or checkpointed:
    a DataFrame made inside that is run a second time has to be shuffled again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
