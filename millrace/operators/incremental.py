"""High-watermark copies of an application table into the warehouse.

The append-only load copies source rows whose id is above the target's highest
id (its *mark*).  Rows pass through the warehouse's load rules on the way:
timestamps cut to whole seconds, text cut to the column's byte width without
splitting a character, trailing blanks dropped and invalid UTF-8 replaced.
The other operators here measure what that load misses (late low ids, rows
changed after they were copied) and repair it (upsert, deduplicate, reload).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import load_text
from millrace.functions.timefns import whole_seconds
from millrace.operators.common import asc_nulls_first, cut_into_ranges, desc_ts_nulls_last

RECORD_COLUMNS = ["id", "created_at", "updated_at", "account_ref", "status",
                  "plan_code", "amount_cents", "note"]
NOTE_BYTES = 256


def high_watermark(target: DataFrame, id_col: str = "id") -> int:
    """The target's greatest id, or 0 for an empty table (one scalar)."""
    return int(target.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"])


def above_mark(df: DataFrame, mark: int, id_col: str = "id") -> DataFrame:
    """Rows strictly above the mark; the filter reaches the Parquet/JDBC scan."""
    return df.where(F.col(id_col) > F.lit(mark))


def normalize_for_load(df: DataFrame, text_bytes: dict[str, int] | None = None,
                       timestamp_cols: tuple[str, ...] = ("created_at", "updated_at")) -> DataFrame:
    """Apply the warehouse's load rules; nulls stay null, column order is kept."""
    text_bytes = {"note": NOTE_BYTES} if text_bytes is None else text_bytes
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in timestamp_cols:
            c = whole_seconds(c)
        elif name in text_bytes:
            c = load_text(c, text_bytes[name])
        out.append(c.alias(name))
    return df.select(*out)


def render_for_archive(df: DataFrame, timestamp_cols: tuple[str, ...] = ("created_at", "updated_at")) -> DataFrame:
    """Datetimes as 'yyyy-MM-dd HH:mm:ss' text, as the archive stores them."""
    # A cast keeps wall time as it is; date_format() would read it in the session's zone.
    return df.select(*[(F.substring(F.col(c).cast("string"), 1, 19) if c in timestamp_cols
                        else F.col(c)).alias(c) for c in df.columns])


def append_new(target: DataFrame, staged: DataFrame, mark: int, id_col: str = "id") -> DataFrame:
    """Staged rows above the mark, ready to append to the target."""
    return above_mark(staged, mark, id_col).select(*target.columns)


def missed_late_rows(source: DataFrame, target: DataFrame, mark: int) -> DataFrame:
    """Source rows at or below the mark whose id the target lacks."""
    ids = target.select(F.col("id").alias("_tid")).distinct()
    late = source.where(F.col("id") <= F.lit(mark))
    return (late.join(ids, late["id"] == ids["_tid"], "left_anti")
            .select("id", "created_at", "updated_at"))


def _target_latest_update(target: DataFrame) -> DataFrame:
    return target.groupBy("id").agg(F.max("updated_at").alias("target_updated_at"),
                                    F.count(F.lit(1)).alias("_copies"))


def changed_after_load(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows whose source ``updated_at`` (in whole seconds) is later than every copy's."""
    src = source.select("id", whole_seconds(F.col("updated_at")).alias("source_updated_at"))
    tgt = _target_latest_update(target)
    later = (F.col("source_updated_at").isNotNull() &
             (F.col("target_updated_at").isNull() |
              (F.col("source_updated_at") > F.col("target_updated_at"))))
    return src.join(tgt, "id").where(later).select("id", "source_updated_at", "target_updated_at")


def load_reconciliation(source: DataFrame, target: DataFrame, mark: int) -> DataFrame:
    """One-row health check of the copy, from one full outer join by id."""
    src = source.select("id", whole_seconds(F.col("updated_at")).alias("_su"), F.lit(True).alias("_in_s"))
    tgt = _target_latest_update(target).withColumn("_in_t", F.lit(True))
    j = src.join(tgt, "id", "full_outer")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    changed = (in_s & in_t & F.col("_su").isNotNull() &
               (F.col("target_updated_at").isNull() | (F.col("_su") > F.col("target_updated_at"))))
    return j.agg(
        F.count(F.when(in_s, True)).alias("source_rows"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.count(F.when(in_t, True)).alias("target_ids"),
        F.count(F.when(in_s & (F.col("id") > F.lit(mark)), True)).alias("pending"),
        F.count(F.when(in_s & ~in_t & (F.col("id") <= F.lit(mark)), True)).alias("missing"),
        F.count(F.when(changed, True)).alias("changed"),
        F.count(F.when(in_t & ~in_s, True)).alias("orphans"),
    ).select(F.lit(mark).cast("bigint").alias("mark"), "source_rows", "target_rows", "target_ids",
             (F.col("target_rows") - F.col("target_ids")).alias("repeated_rows"),
             "pending", "missing", "changed", "orphans")


def _tie_break(prefix: list[Column]) -> Column:
    """Sort key: ``prefix`` then greatest created_at and smallest text/amount, nulls first."""
    parts = list(prefix)
    parts += desc_ts_nulls_last(F.col("created_at"))
    for c in ("status", "note", "account_ref", "plan_code", "amount_cents"):
        parts += asc_nulls_first(F.col(c))
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def _pick_per_id(df: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """One row per id, the smallest under ``key``; an aggregate, not a sort per group."""
    row = F.struct(*[F.col(c) for c in columns if c != "id"])
    return (df.groupBy("id").agg(F.min_by(row, key).alias("_r"))
            .select("id", *[F.col(f"_r.{c}").alias(c) for c in columns if c != "id"]))


def target_deduplicate(target: DataFrame) -> DataFrame:
    """One row per id: latest updated_at, then latest created_at, then smallest values."""
    key = _tie_break(desc_ts_nulls_last(F.col("updated_at")))
    return _pick_per_id(target, key, target.columns).select(*target.columns)


def upsert_latest(source: DataFrame, target: DataFrame) -> DataFrame:
    """Merge the normalised source into the target by id, keeping the latest version.

    Ties on updated_at go to the source row; tied target rows fall back to the
    deduplication order.  Ids only in the target stay.
    """
    src = normalize_for_load(source.select(*target.columns)).withColumn("_from_target", F.lit(1))
    tgt = target.withColumn("_from_target", F.lit(2))
    both = src.unionByName(tgt)
    key = _tie_break(desc_ts_nulls_last(F.col("updated_at")) + [F.col("_from_target")])
    return _pick_per_id(both, key, target.columns).select(*target.columns)


HISTORY_COLUMNS = ["id", "version", "created_at", "updated_at", "valid_to", "is_current",
                   "account_ref", "status", "plan_code", "amount_cents", "note"]


def record_versions(source: DataFrame, known: DataFrame) -> DataFrame:
    """Every distinct version of each id in the normalised source and in ``known``, with its period of validity.

    ``known`` is a warehouse copy or an earlier history.  Rows equal in every column are one version, which
    counts as the source's if the source has it.  The order of :func:`upsert_latest` numbers an id's versions, so
    the last one is what a merge would keep.  A version holds from its ``updated_at`` to that of the next.

    Versions are numbered in ranges of ids, so one id may have any number of them; only the ends
    of ranges that an id runs across are joined back.
    """
    src = normalize_for_load(source.select(*RECORD_COLUMNS)).withColumn("_from_target", F.lit(1))
    both = src.unionByName(known.select(*RECORD_COLUMNS).withColumn("_from_target", F.lit(2)))
    versions = both.groupBy(*RECORD_COLUMNS).agg(F.min("_from_target").alias("_from_target")).withColumn(
        "_key", _tie_break(desc_ts_nulls_last(F.col("updated_at")) + [F.col("_from_target")]))
    ranged = cut_into_ranges(versions, "id", [F.desc("_key")])
    by_range = Window.partitionBy("id").orderBy("_range")
    ends = (ranged.groupBy("id", "_range").agg(F.count(F.lit(1)).alias("_rows"), F.max_by("updated_at", "_key").alias("_first"))
            .select("id", "_range",
                    F.coalesce(F.sum("_rows").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                    F.lead("_first").over(by_range).alias("_next_first"), F.lead("_range").over(by_range).isNotNull().alias("_goes_on"))
            .where("_before > 0 or _goes_on"))
    within = Window.partitionBy("id", "_range").orderBy(F.desc("_key"))
    numbered = ranged.withColumns({"_nth": F.row_number().over(within), "_next": F.lead("updated_at").over(within),
                                   "_last": F.lead("_from_target").over(within).isNull()})
    # At most two rows per range, whatever the number of records.
    return numbered.join(F.broadcast(ends), ["id", "_range"], "left").select(
        "id", (F.col("_nth") + F.coalesce("_before", F.lit(0))).cast("int").alias("version"), "created_at", "updated_at",
        F.when(F.col("_last"), F.col("_next_first")).otherwise(F.col("_next")).alias("valid_to"),
        (F.col("_last") & ~F.coalesce("_goes_on", F.lit(False))).alias("is_current"), *RECORD_COLUMNS[3:])


def full_reload(source: DataFrame) -> DataFrame:
    """The whole source under the load rules, for a first load or a recovery."""
    return normalize_for_load(source)


def archive_fields_by_position(lines: DataFrame, schema_cols: list[tuple[str, str]],
                               timestamp_cols: tuple[str, ...] = ("created_at", "updated_at"),
                               value_col: str = "value") -> DataFrame:
    """Map JSON-lines fields to target columns by their position in each object.

    Each line is read as an ordered map of field -> text; the i-th field feeds
    the i-th target column and is cast to its type.  Timestamps are parsed back
    from 'yyyy-MM-dd HH:mm:ss'.
    """
    values = F.map_values(F.from_json(F.col(value_col), "map<string,string>"))
    out = []
    for i, (name, dtype) in enumerate(schema_cols):
        v = F.get(values, i)
        if name in timestamp_cols:
            v = F.to_timestamp_ntz(v, F.lit("yyyy-MM-dd HH:mm:ss"))
        else:
            v = v.cast(dtype)
        out.append(v.alias(name))
    return lines.where(F.length(F.trim(F.col(value_col))) > 0).select(*out)
