import datetime as dt

import pytest

from millrace.functions.text import load_text, truncate_utf8_bytes
from millrace.operators import incremental as inc
from millrace.plans import incremental as plans
from tests.oracle import assert_same, duck_connection, spark_rows

def _sql(sql):
    return sql


CASES = [
    (plans.missed_late_rows, plans.MISSED_LATE_ROWS_SQL),
    (plans.changed_after_load, plans.CHANGED_AFTER_LOAD_SQL),
    (plans.load_reconciliation, plans.LOAD_RECONCILIATION_SQL),
    (plans.target_deduplicate, plans.TARGET_DEDUPLICATE_SQL),
    (plans.full_reload, plans.FULL_RELOAD_SQL),
    (plans.incremental_upsert_latest, plans.INCREMENTAL_UPSERT_LATEST_SQL),
    (plans.incremental_load, plans.INCREMENTAL_LOAD_SQL),
    (plans.record_history, plans.RECORD_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck_connection(root), _sql(sql))


def test_utf8_cut_never_splits_a_character(spark):
    from pyspark.sql import functions as F
    text = "a" * 255 + "é" + "   "      # 'é' is two bytes: byte 256 would split it
    df = spark.createDataFrame([(text,), ("ok  ",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(load_text(F.col("s"), 256)).collect()]
    assert got == ["a" * 255, "ok", None, ""]
    cut = df.select(truncate_utf8_bytes(F.col("s"), 257)).first()[0]
    assert cut == "a" * 255 + "é"


def _records(spark, rows):
    schema = ("id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, account_ref string, "
              "status string, plan_code string, amount_cents bigint, note string")
    return spark.createDataFrame(rows, schema)


def test_rerun_adds_nothing_and_empty_target_starts_at_zero(spark, tmp_path):
    t = dt.datetime(2024, 5, 1, 10, 0, 0, 123456)
    source = _records(spark, [
        (0, t, t, "a", "active", "p", 1, "zero is never loaded"),
        (1, t, None, "b", "Active", "p", None, "trailing  "),
        (2, None, t, "c", "closed", "p", 3, None),
    ])
    empty = _records(spark, [])
    target = plans.WarehouseTable(spark, empty, str(tmp_path / "wh"))
    tables = {"records": (source, target)}
    first = plans.run_incremental_load(spark, tables, str(tmp_path / "arch"), str(tmp_path / "stage"))
    assert first.collect()[0]["rows"] == 2
    after = sorted(target.read().collect(), key=lambda r: r.id)
    assert [r.id for r in after] == [1, 2]
    assert after[0].note == "trailing" and after[0].created_at == t.replace(microsecond=0)
    assert after[1].created_at is None
    second = plans.run_incremental_load(spark, tables, str(tmp_path / "arch"), str(tmp_path / "stage"))
    assert second.collect()[0]["rows"] == 0
    assert target.read().count() == 2
    # The staging table is left empty and the archive holds the day's batch.
    staged = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "stage" / "records"))
    assert staged.count() == 0
    assert spark.read.text(str(tmp_path / "arch" / "records" / "event_date=2025-01-01")).count() == 2


def test_archive_keeps_nulls_and_order(spark, tmp_path):
    import json
    t = dt.datetime(2024, 5, 1, 10, 0, 0)
    src = _records(spark, [(5, t, None, "a", "s", "p", None, None)])
    target = plans.WarehouseTable(spark, _records(spark, []), str(tmp_path / "wh"))
    plans.run_incremental_load(spark, {"r": (src, target)}, str(tmp_path / "a"), str(tmp_path / "s"))
    line = spark.read.text(str(tmp_path / "a" / "r")).first()[0]
    obj = json.loads(line)
    assert list(obj) == inc.RECORD_COLUMNS
    assert obj["updated_at"] is None and obj["created_at"] == "2024-05-01 10:00:00"


def test_every_configured_table_is_loaded_and_counted(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    app = spark.read.parquet(f"{sf001}/app_records.parquet")
    dwh = spark.read.parquet(f"{sf001}/dwh_records.parquet")
    tables = {
        "accounts": (app, plans.WarehouseTable(spark, dwh, str(tmp_path / "wh" / "accounts"))),
        "accounts_copy": (app, plans.WarehouseTable(spark, dwh.limit(0), str(tmp_path / "wh" / "copy"))),
    }
    counts = {r.table: r.rows for r in plans.run_incremental_load(
        spark, tables, str(tmp_path / "arch"), str(tmp_path / "stage")).collect()}
    mark = dwh.agg(F.max("id")).first()[0]
    assert counts == {"accounts": app.where(F.col("id") > mark).count(),
                      "accounts_copy": app.where(F.col("id") > 0).count()}
    assert tables["accounts_copy"][1].read().count() == counts["accounts_copy"]


def test_later_loads_of_one_day_find_new_rows(spark, tmp_path):
    t = dt.datetime(2024, 5, 1, 10, 0, 0)

    def rows(*ids):
        return _records(spark, [(i, t, t, "a", "s", "p", i, None) for i in ids])

    target = plans.WarehouseTable(spark, rows(1, 2), str(tmp_path / "wh"))
    places = str(tmp_path / "arch"), str(tmp_path / "stage")
    assert plans.load_table(spark, "r", rows(1, 2), target, *places) == 0
    assert plans.load_table(spark, "r", rows(1, 2, 3, 4), target, *places) == 2
    # A run that stopped after it had archived its extract, above mark 4.
    plans.sink_dated_archive(inc.render_for_archive(inc.normalize_for_load(rows(5))), places[0], "r", plans.RUN_DATE, 4)
    assert plans.load_table(spark, "r", rows(1, 2, 3, 4, 5, 6), target, *places) == 2
    assert sorted(r.id for r in target.read().collect()) == [1, 2, 3, 4, 5, 6]


def test_load_text_keeps_blanks_before_a_newline_and_genuine_replacement_characters(spark):
    from pyspark.sql import functions as F
    cut = "a" * 253 + "�" + "tail"
    df = spark.createDataFrame([("abc  \n",), (cut,)], "s string")
    assert [r[0] for r in df.select(load_text(F.col("s"))).collect()] == ["abc  \n", "a" * 253 + "�"]
    mixed = spark.sql("SELECT decode(unhex('EFBFBD'), 'UTF-8') || cast(unhex('FF41') AS string) AS s")
    assert mixed.select(load_text(F.col("s"))).first()[0] == "�^A"


def test_archive_text_is_wall_time_in_any_session_zone(spark):
    df = _records(spark, [(1, dt.datetime(2024, 3, 10, 2, 30), None, "a", "s", "p", 1, None)])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert inc.render_for_archive(df).first()["created_at"] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_merging_the_same_source_again_adds_no_version(spark, odd, tmp_path):
    base, source = str(tmp_path / "history"), spark.read.parquet(f"{odd}/app_records.parquet")
    first = spark_rows(plans.record_history(spark, odd, base))
    assert spark_rows(plans.merge_record_history(source, base)) == first
    current = plans.merge_record_history(source, base).where("is_current").select(*inc.RECORD_COLUMNS)
    assert spark_rows(current) == spark_rows(plans.incremental_upsert_latest(spark, odd))


def test_versions_of_a_busy_record_run_across_ranges(spark):
    t = dt.datetime(2024, 5, 1)
    many = [(7, t, t + dt.timedelta(minutes=i // 2), "a", "s", "p", i, None) for i in range(600)]
    source = _records(spark, [*many, (6, t, None, "a", "s", "p", 0, None), (8, t, t, "a", "s", "p", 0, None)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = sorted(inc.record_versions(source, source.limit(0)).collect(), key=lambda r: (r.id, r.version))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    busy = rows[1:-1]
    assert [r.version for r in busy] == list(range(1, 601)) and [r.is_current for r in busy] == [False] * 599 + [True]
    assert [r.valid_to for r in busy] == [r.updated_at for r in busy[1:]] + [None]
    assert [r.updated_at for r in busy] == sorted(r.updated_at for r in busy)
