"""The incremental load and its companion jobs over ``app_records`` and ``dwh_records``.

A run, for every configured table: read the target's mark, extract source rows
above it, archive them as JSON lines under the run date, load that day's
archive into a staging table, append staged rows above the mark as one
commit, empty the staging table and report the rows extracted.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.operators import incremental as inc
from millrace.session import scratch_path
from millrace.sources.archive import (clear_staging, is_archived, read_archive_day, sink_dated_archive,
                                      stage)
from millrace.sources.sinks import attempt_path, committed_children, is_committed, latest_version_path, read_latest, write_version
from millrace.sources.tables import read_table

RUN_DATE = "2025-01-01"


@dataclass
class WarehouseTable:
    """A warehouse table: its existing content plus the batches loads appended.

    ``base`` is what the table held before these loads (read-only here);
    ``appended_root`` receives one ``batch=<number>-<attempt>`` folder per load,
    numbered by the mark it started from or by a stream's batch.  A batch becomes
    visible with its ``_SUCCESS`` marker, so it is appended whole or not at all,
    and a rerun under the same number writes nothing.
    """

    spark: SparkSession
    base: DataFrame
    appended_root: str

    def batch_paths(self) -> list[str]:
        return [p for _, p in committed_children(self.spark, self.appended_root, "batch")]

    def appended(self) -> DataFrame | None:
        """The rows that loads have added, or None before the first."""
        paths = self.batch_paths()
        return self.spark.read.schema(self.base.schema).parquet(*paths) if paths else None

    def read(self) -> DataFrame:
        added = self.appended()
        return self.base if added is None else self.base.unionByName(added)

    def append_batch(self, df: DataFrame, number: int) -> bool:
        """Append ``df`` as batch ``number``, unless that is already committed."""
        if is_committed(self.spark, self.appended_root, "batch", number):
            return False
        df.select(*self.base.columns).write.mode("errorifexists").parquet(
            attempt_path(self.appended_root, "batch", number))
        return True


def archive_schema(target: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in target.schema.fields]


def load_table(spark: SparkSession, name: str, source: DataFrame, target: WarehouseTable,
               archive_root: str, staging_root: str, run_date: str = RUN_DATE) -> int:
    """One table's load; returns the number of rows extracted.

    An extract that an earlier run archived but did not append is loaded first.  An
    empty extract is not archived, so it never stands in the way of a later load.
    """
    mark, before = inc.high_watermark(target.read()), 0
    if is_archived(spark, archive_root, name, run_date, mark):
        before = replay_archive(spark, name, target, archive_root, staging_root, run_date)
        mark = inc.high_watermark(target.read())
    if inc.above_mark(source, mark).isEmpty():
        return before
    extract = inc.normalize_for_load(inc.above_mark(source, mark).select(*target.base.columns))
    seen = Observation(f"extract_{name}")
    archived = inc.render_for_archive(extract).observe(seen, F.count(F.lit(1)).alias("rows"))
    sink_dated_archive(archived, archive_root, name, run_date, mark)
    rows = int(seen.get["rows"])
    lines = read_archive_day(spark, archive_root, name, run_date)
    staged, staging_path = stage(inc.archive_fields_by_position(lines, archive_schema(target.base)),
                                 staging_root, name)
    target.append_batch(inc.append_new(target.base, staged, mark), mark)
    clear_staging(spark, staging_path)
    return before + rows


def run_incremental_load(spark: SparkSession, tables: dict[str, tuple[DataFrame, WarehouseTable]],
                         archive_root: str, staging_root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Load every configured table in turn; return rows extracted per table."""
    counts = [(name, load_table(spark, name, src, tgt, archive_root, staging_root, run_date))
              for name, (src, tgt) in tables.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")


def replay_archive(spark: SparkSession, name: str, target: WarehouseTable, archive_root: str,
                   staging_root: str, run_date: str = RUN_DATE) -> int:
    """Load a run date's archive after a stopped run, appending only rows not loaded yet."""
    mark = inc.high_watermark(target.read())
    lines = read_archive_day(spark, archive_root, name, run_date)
    staged, staging_path = stage(inc.archive_fields_by_position(lines, archive_schema(target.base)),
                                 staging_root, name)
    fresh = inc.append_new(target.base, staged, mark).cache()
    n = fresh.count()
    if n:
        target.append_batch(fresh, mark)
    fresh.unpersist()
    clear_staging(spark, staging_path)
    return n


def _source_target(spark: SparkSession, root: str):
    return read_table(spark, root, "app_records"), read_table(spark, root, "dwh_records")


def incremental_load(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """The warehouse table after one load of ``app_records`` into ``dwh_records``.

    Archive, staging and appended batches go to a fresh folder under the
    session's shared checkpoint directory.
    """
    source, base = _source_target(spark, root)
    work = scratch_path(spark, "incremental-load")
    target = WarehouseTable(spark, base, os.path.join(work, "warehouse", "dwh_records"))
    run_incremental_load(spark, {"app_records": (source, target)}, os.path.join(work, "archive"),
                         os.path.join(work, "staging"), run_date)
    return target.read()


def missed_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Source rows the append-only load will never copy."""
    source, target = _source_target(spark, root)
    return inc.missed_late_rows(source, target, inc.high_watermark(target))


def changed_after_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows changed in the source after they were copied."""
    source, target = _source_target(spark, root)
    return inc.changed_after_load(source, target)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """One-row health check comparing the source with its copy."""
    source, target = _source_target(spark, root)
    return inc.load_reconciliation(source, target, inc.high_watermark(target))


def target_deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse copy with one row per id."""
    return inc.target_deduplicate(read_table(spark, root, "dwh_records"))


def incremental_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Source merged into the copy by id, latest version per id."""
    source, target = _source_target(spark, root)
    return inc.upsert_latest(source, target)


def full_reload(spark: SparkSession, root: str) -> DataFrame:
    """The whole source under the load rules."""
    return inc.full_reload(read_table(spark, root, "app_records"))


def merge_record_history(source: DataFrame, base: str, first: DataFrame | None = None) -> DataFrame:
    """Add the source's versions to the history at ``base`` and publish it as one new table version.

    Without a history yet, ``first`` (a warehouse copy) gives the versions known so far.  Merging the
    same source again changes nothing but the table's version number.
    """
    spark = source.sparkSession
    known = read_latest(spark, base) if latest_version_path(spark, base) else first
    write_version(inc.record_versions(source, source.limit(0) if known is None else known), base)
    return read_latest(spark, base)


def record_history(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Every known version of each record with its period of validity, published as one commit.

    ``base`` is the history table's folder; by default a new one below the shared folder.
    """
    source, target = _source_target(spark, root)
    return merge_record_history(source, base or scratch_path(spark, "record-history"), target)


def replace_target(df: DataFrame, table_base: str) -> str:
    """Publish a rebuilt target (reload, dedup, upsert) as one new version."""
    return write_version(df, table_base)


# SQL statements of the same results over the tables as views.

# Longest character prefix of at most 256 UTF-8 bytes, then trailing blanks removed.
_NOTE_SQL = ("CASE WHEN note IS NULL THEN NULL WHEN strlen(note) <= 256 THEN rtrim(note, ' ') "
             "ELSE rtrim(left(note, (SELECT max(k) FROM range(0, 257) t(k) "
             "WHERE strlen(left(note, k::BIGINT)) <= 256)::BIGINT), ' ') END")

MISSED_LATE_ROWS_SQL = """
SELECT s.id, s.created_at, s.updated_at FROM app_records s
WHERE s.id <= (SELECT COALESCE(MAX(id), 0) FROM dwh_records)
  AND s.id NOT IN (SELECT id FROM dwh_records)
"""

CHANGED_AFTER_LOAD_SQL = """
WITH t AS (SELECT id, MAX(updated_at) AS target_updated_at FROM dwh_records GROUP BY id)
SELECT s.id, date_trunc('second', s.updated_at) AS source_updated_at, t.target_updated_at
FROM app_records s JOIN t USING (id)
WHERE s.updated_at IS NOT NULL
  AND (t.target_updated_at IS NULL OR date_trunc('second', s.updated_at) > t.target_updated_at)
"""

LOAD_RECONCILIATION_SQL = """
WITH m AS (SELECT COALESCE(MAX(id), 0) AS mark FROM dwh_records),
t AS (SELECT id, MAX(updated_at) AS tu FROM dwh_records GROUP BY id)
SELECT (SELECT mark FROM m) AS mark,
  (SELECT COUNT(*) FROM app_records) AS source_rows,
  (SELECT COUNT(*) FROM dwh_records) AS target_rows,
  (SELECT COUNT(DISTINCT id) FROM dwh_records) AS target_ids,
  (SELECT COUNT(*) FROM dwh_records) - (SELECT COUNT(DISTINCT id) FROM dwh_records) AS repeated_rows,
  (SELECT COUNT(*) FROM app_records WHERE id > (SELECT mark FROM m)) AS pending,
  (SELECT COUNT(*) FROM app_records WHERE id <= (SELECT mark FROM m)
      AND id NOT IN (SELECT id FROM dwh_records)) AS missing,
  (SELECT COUNT(*) FROM app_records s JOIN t USING (id) WHERE s.updated_at IS NOT NULL
      AND (t.tu IS NULL OR date_trunc('second', s.updated_at) > t.tu)) AS changed,
  (SELECT COUNT(*) FROM t WHERE id NOT IN (SELECT id FROM app_records)) AS orphans
"""

_DEDUP_ORDER = ("updated_at DESC NULLS LAST, created_at DESC NULLS LAST, status NULLS FIRST, "
                "note NULLS FIRST, account_ref NULLS FIRST, plan_code NULLS FIRST, "
                "amount_cents NULLS FIRST")

TARGET_DEDUPLICATE_SQL = f"""
SELECT id, created_at, updated_at, account_ref, status, plan_code, amount_cents, note FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY {_DEDUP_ORDER}) AS rn FROM dwh_records
) x WHERE rn = 1
"""

FULL_RELOAD_SQL = f"""
SELECT id, date_trunc('second', created_at) AS created_at, date_trunc('second', updated_at) AS updated_at,
       account_ref, status, plan_code, amount_cents, {_NOTE_SQL} AS note
FROM app_records
"""

INCREMENTAL_LOAD_SQL = f"""
SELECT * FROM dwh_records
UNION ALL
SELECT * FROM ({FULL_RELOAD_SQL}) s WHERE id > (SELECT COALESCE(MAX(id), 0) FROM dwh_records)
"""

INCREMENTAL_UPSERT_LATEST_SQL = f"""
SELECT id, created_at, updated_at, account_ref, status, plan_code, amount_cents, note FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, src,
         created_at DESC NULLS LAST, status NULLS FIRST, note NULLS FIRST, account_ref NULLS FIRST,
         plan_code NULLS FIRST, amount_cents NULLS FIRST) AS rn
  FROM (SELECT *, 1 AS src FROM ({FULL_RELOAD_SQL}) s
        UNION ALL SELECT *, 2 AS src FROM dwh_records) u
) x WHERE rn = 1
"""

RECORD_HISTORY_SQL = f"""
WITH v AS (
  SELECT id, created_at, updated_at, account_ref, status, plan_code, amount_cents, note, MIN(src) AS src
  FROM (SELECT *, 1 AS src FROM ({FULL_RELOAD_SQL}) s UNION ALL SELECT *, 2 AS src FROM dwh_records) u
  GROUP BY ALL
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, src,
         created_at DESC NULLS LAST, status NULLS FIRST, note NULLS FIRST, account_ref NULLS FIRST,
         plan_code NULLS FIRST, amount_cents NULLS FIRST) AS back,
         COUNT(*) OVER (PARTITION BY id) AS versions
  FROM v
)
SELECT r.id, CAST(r.versions - r.back + 1 AS INTEGER) AS version, r.created_at, r.updated_at, n.updated_at AS valid_to,
       r.back = 1 AS is_current, r.account_ref, r.status, r.plan_code, r.amount_cents, r.note
FROM r LEFT JOIN r n ON r.id = n.id AND n.back = r.back - 1
"""
