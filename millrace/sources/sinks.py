"""Writers that publish whole tables so readers never see half a result.

A *versioned table* is a folder of ``version=<n>`` subfolders.  Each write goes
to a new version and becomes visible only once Spark's job commit has written
its ``_SUCCESS`` marker; readers take the newest complete version.  Nothing is
ever overwritten in place, so a job that reads version n while writing n+1 is
safe, and a failed write leaves the previous version current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def complete_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under ``base`` whose write has committed."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(n)
    return sorted(out)


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    versions = complete_versions(spark, base)
    return f"{base.rstrip('/')}/version={versions[-1]}" if versions else None


def write_version(df: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version of the table at ``base``; return its path."""
    spark = df.sparkSession
    versions = complete_versions(spark, base)
    fs, p, jvm = _fs(spark, base)
    # Skip folders left by failed writes so a new write never mixes with them.
    n = (versions[-1] + 1) if versions else 0
    while fs.exists(jvm.org.apache.hadoop.fs.Path(p, f"version={n}")):
        n += 1
    path = f"{base.rstrip('/')}/version={n}"
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    path = latest_version_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version under {base}")
    return spark.read.format(fmt).load(path)


def materialize_table(df: DataFrame, schema: str, name: str) -> str:
    """Rebuild ``schema.name`` in the catalog from ``df`` in full."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    full = f"`{schema}`.`{name}`"
    df.write.mode("overwrite").format("parquet").saveAsTable(full)
    return full


COMMIT_MARKER = "_COMMITTED"


def _touch(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def committed_children(spark: SparkSession, base: str, prefix: str,
                       marker: str = "_SUCCESS") -> list[tuple[int, str]]:
    """``(n, path)`` of the ``<prefix>=<n>`` folders under ``base`` holding ``marker``."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            try:
                n = int(name.split("=", 1)[1].split("-", 1)[0])
            except ValueError:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
                out.append((n, st.getPath().toString()))
    return sorted(out)


def attempt_path(base: str, prefix: str, n: int) -> str:
    """A new folder for one attempt at writing ``<prefix>=<n>`` under ``base``.

    Every attempt writes its own folder and nothing is overwritten: an attempt
    that failed half way leaves an uncommitted folder that readers skip.
    """
    return f"{base.rstrip('/')}/{prefix}={n}-{uuid.uuid4().hex[:12]}"


def is_committed(spark: SparkSession, base: str, prefix: str, n: int, marker: str = "_SUCCESS") -> bool:
    return any(v == n for v, _ in committed_children(spark, base, prefix, marker))


def write_batch_once(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Write ``df`` as batch ``batch_id`` under ``base`` unless that batch is already committed.

    Used from ``foreachBatch``: a micro-batch replayed after a failure finds its
    batch committed and writes nothing, so each batch lands exactly once.
    """
    spark = df.sparkSession
    if is_committed(spark, base, "batch", batch_id):
        return False
    df.write.format(fmt).mode("errorifexists").save(attempt_path(base, "batch", batch_id))
    return True


def read_batches(spark: SparkSession, base: str, schema, fmt: str = "parquet") -> DataFrame:
    """All committed batch folders under ``base`` as one DataFrame (empty if none)."""
    paths = [p for _, p in committed_children(spark, base, "batch")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(paths)


def write_tables_version(tables: dict[str, DataFrame], base: str, n: int | None = None) -> str | None:
    """Publish several tables together as version ``n`` under ``base``.

    The version counts only once its commit marker exists, written after every
    table, so readers see all tables of a version or none.  With an explicit
    ``n`` an already committed version is left alone (``None`` is returned).
    """
    spark = next(iter(tables.values())).sparkSession
    done = committed_children(spark, base, "version", COMMIT_MARKER)
    if n is None:
        n = done[-1][0] + 1 if done else 0
    elif any(v == n for v, _ in done):
        return None
    path = attempt_path(base, "version", n)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    _touch(spark, f"{path}/{COMMIT_MARKER}")
    return path


def read_tables_version(spark: SparkSession, base: str, names: list[str]) -> tuple[int, dict[str, DataFrame]] | None:
    """The newest committed version's tables, or ``None`` when there is none."""
    done = committed_children(spark, base, "version", COMMIT_MARKER)
    if not done:
        return None
    n, path = done[-1]
    return n, {name: spark.read.parquet(f"{path}/{name}") for name in names}


def write_split(df: DataFrame, flag: str, kept_path: str, flagged_path: str) -> tuple[str, str]:
    """Write rows with ``flag`` false and true to two separate tables, in one pass over ``df``.

    Both tables come from one checkpoint of ``df``, so they always partition
    the same input rows.
    """
    snap = df.checkpoint(eager=True)
    snap.where(~F.col(flag)).drop(flag).write.mode("errorifexists").parquet(kept_path)
    snap.where(F.col(flag)).write.mode("errorifexists").parquet(flagged_path)
    return kept_path, flagged_path


def append_once(df: DataFrame, table_path: str, key: list[str]) -> int:
    """Append rows whose ``key`` is not in the table yet; returns the rows added.

    Rerunning with the same rows adds nothing, so a retried delivery never
    duplicates an entry.
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, table_path):
        existing = spark.read.parquet(table_path).select(*key)
        fresh = df.join(existing, key, "left_anti")
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(table_path)
    return n
