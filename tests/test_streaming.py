import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from millrace.operators import invoices as inv
from millrace.operators import revenue as rev
from millrace.plans.incremental import WarehouseTable
from millrace.streaming import credit, incremental, invoices, revenue

CHARGES = ("charge_id bigint, charge_date timestamp_ntz, charge_type string, revenue decimal(18,2), "
           "currency_code string, customer_id string, invoice_id string, loaded_at timestamp_ntz")


def _land(df, folder):
    df.coalesce(1).write.mode("errorifexists").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_revenue_stream_takes_late_rows_and_restarts(spark, tmp_path):
    t = dt.datetime
    first = spark.createDataFrame([
        (1, t(2024, 5, 1, 12), "recurring", D("10.00"), "USD", "c1", None, t(2024, 5, 1, 13)),
        (2, t(2024, 5, 2, 12), "retry", D("5.00"), "USD", "c2", None, t(2024, 5, 2, 13)),
    ], CHARGES)
    late = spark.createDataFrame([
        # Loaded a week late: it must still update 1 May.
        (3, t(2024, 5, 1, 18), "recurring", D("2.50"), "USD", "c3", None, t(2024, 5, 8, 9)),
        (None, t(2024, 5, 3, 12), "recurring", None, "USD", "c4", None, t(2024, 5, 8, 9)),
    ], CHARGES)
    landing, updates, ckpt = (str(tmp_path / x) for x in ("landing", "updates", "ckpt"))
    _land(first, f"{landing}/a")
    revenue.run_daily_revenue_stream(spark, landing, first.schema, updates, ckpt)
    _land(late, f"{landing}/b")
    revenue.run_daily_revenue_stream(spark, landing, first.schema, updates, ckpt)
    revenue.run_daily_revenue_stream(spark, landing, first.schema, updates, ckpt)
    got = _rows(revenue.read_daily_revenue(spark, updates))
    assert got == _rows(rev.daily_revenue(first.unionByName(late)))
    assert got[0][1:] == (2, D("12.50"))


def test_invoice_stream_keeps_latest_version(spark, sf001, tmp_path):
    invoices_df = spark.read.parquet(f"{sf001}/invoice.parquet")
    discounts = spark.read.parquet(f"{sf001}/invoice_discount.parquet")
    some = invoices_df.orderBy("id").limit(20)
    newer = (some.limit(3).withColumn("resource_version", F.col("resource_version") + 1000)
             .withColumn("status", F.lit("paid"))
             .withColumn("_fivetran_synced", F.col("_fivetran_synced") + F.expr("INTERVAL 1 DAY")))
    landing, log, ckpt = (str(tmp_path / x) for x in ("landing", "log", "ckpt"))
    _land(some, f"{landing}/a")
    invoices.run_invoice_mart_stream(spark, landing, invoices_df.schema, discounts, log, ckpt)
    _land(newer, f"{landing}/b")
    invoices.run_invoice_mart_stream(spark, landing, invoices_df.schema, discounts, log, ckpt)
    got = invoices.read_invoice_mart(spark, log)
    latest = some.join(newer.select("id"), "id", "left_anti").unionByName(newer)
    assert _rows(got) == _rows(inv.invoice_mart(latest, discounts))
    assert {r.status for r in got.where(F.col("id").isin([r.id for r in newer.collect()])).collect()} == {"paid"}


def test_append_stream_is_exactly_once(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/app_records.parquet")
    base = spark.read.parquet(f"{sf001}/dwh_records.parquet")
    mark = base.agg(F.max("id")).first()[0]
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    target = WarehouseTable(spark, base, str(tmp_path / "wh"))
    _land(source.where(F.col("id") <= mark + 100), f"{landing}/a")
    incremental.run_incremental_append_stream(spark, landing, source.schema, target, ckpt)
    _land(source.where(F.col("id") > mark + 100), f"{landing}/b")
    incremental.run_incremental_append_stream(spark, landing, source.schema, target, ckpt)
    incremental.run_incremental_append_stream(spark, landing, source.schema, target, ckpt)
    appended = target.read().count() - base.count()
    assert appended == source.where(F.col("id") > mark).count()
    assert target.read().where(F.col("id") > mark).groupBy("id").count().where("count > 1").count() == 0


def test_report_stream_separates_rejects(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "day1").mkdir(parents=True)
    # Made-up report files for the test: one well-formed, one truncated.
    (landing / "day1" / "good.xml").write_text('<Snapshot TotalAccounts="3" OpenAccounts="3"/>', encoding="utf-8")
    (landing / "day1" / "bad.xml").write_text('<Snapshot TotalAccounts="3"', encoding="utf-8")
    feats, rejects, ckpt = (str(tmp_path / x) for x in ("features", "rejects", "ckpt"))
    credit.run_credit_report_stream(spark, str(landing), feats, rejects, ckpt)
    credit.run_credit_report_stream(spark, str(landing), feats, rejects, ckpt)
    f = credit.read_features(spark, feats).collect()
    r = credit.read_rejects(spark, rejects).collect()
    assert [(x.report_id, x.total_accounts, x.open_account_pct) for x in f] == [("good", 3, 1.0)]
    assert [x.report_id for x in r] == ["bad"]


@pytest.mark.parametrize("compact_every", [10, 1])
def test_rental_stream_equals_batches_in_turn_and_writes_changes_only(spark, odd, tmp_path, compact_every):
    from millrace.operators.fulfilment import process_batch
    from millrace.plans.rentals import load_state
    from millrace.sources.sinks import committed_children
    from millrace.streaming import rentals
    from tests.oracle import spark_rows
    as_of, expected = "2024-12-31 12:00:00", load_state(spark, odd)
    initial, actions = expected, spark.read.parquet(f"{odd}/rental_actions.parquet")
    cut = actions.agg(F.percentile_approx("action_id", 0.5)).first()[0]
    landing, base, ckpt = (str(tmp_path / x) for x in ("landing", "state", "ckpt"))
    lost, rejected = [], []
    for name, part in (("a", F.col("action_id") <= cut), ("b", F.col("action_id") > cut)):
        _land(actions.where(part), f"{landing}/{name}")
        for _ in range(2):  # the second run finds nothing new
            rentals.run_rental_actions_stream(spark, landing, actions.schema, initial, base, ckpt, as_of, compact_every=compact_every)
        result = process_batch(expected, actions.where(part), as_of, len(lost) + 1)
        expected = result.state
        lost += spark_rows(result.lost_items)
        rejected += spark_rows(result.validated.where(~F.col("valid")).drop("pair_rank"))
    version, state, logs = rentals.read_state(spark, base, initial)
    assert version == 2 and sorted(spark_rows(logs["lost_dvd_history"])) == sorted(lost)
    assert len(rejected) == logs["rejected_actions"].count()
    for table in ("dvd", "rental", "rental_queue"):
        assert spark_rows(getattr(state, table)) == spark_rows(getattr(expected, table)), table
    written = [path for _, path in committed_children(spark, f"{base}/changes", "version", "_COMMITTED")]
    assert len(written) == 2
    assert sum(spark.read.parquet(f"{path}/rental").count() for path in written) < 3 * actions.count() < initial.rental.count()


def test_append_stream_takes_an_extract_in_mixed_part_files_over_restarts(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/app_records.parquet")
    base = spark.read.parquet(f"{sf001}/dwh_records.parquet")
    mark = base.agg(F.max("id")).first()[0]
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    target = WarehouseTable(spark, base, str(tmp_path / "wh"))
    for part in (2, 0, 1):
        source.where(F.col("id") % 3 == part).repartition(3).write.parquet(f"{landing}/{part}")
        incremental.run_incremental_append_stream(spark, landing, source.schema, target, ckpt, max_files=2)
    want = [r.id for r in source.where(F.col("id") > mark).select("id").orderBy("id").collect()]
    assert [r.id for r in target.appended().select("id").orderBy("id").collect()] == want


def test_repeated_invoices_count_once(spark, odd, tmp_path):
    invoices_df = spark.read.parquet(f"{odd}/invoice.parquet")
    discounts = spark.read.parquet(f"{odd}/invoice_discount.parquet")
    landing, log, ckpt = (str(tmp_path / x) for x in ("landing", "log", "ckpt"))
    for name in "ab":
        _land(invoices_df, f"{landing}/{name}")
        invoices.run_invoice_mart_stream(spark, landing, invoices_df.schema, discounts, log, ckpt)
    got, want = invoices.read_invoice_mart(spark, log), inv.invoice_mart(invoices_df.dropDuplicates(["id"]), discounts)
    assert Counter(got.collect()) == Counter(want.collect())


def test_late_report_with_an_old_file_time_is_read(spark, tmp_path):
    import os
    landing = tmp_path / "landing"
    landing.mkdir()
    feats, rejects, ckpt = (str(tmp_path / x) for x in ("features", "rejects", "ckpt"))
    # Made-up report files for the test.
    for name in ("first", "late"):
        (landing / f"{name}.xml").write_text('<Snapshot TotalAccounts="3" OpenAccounts="3"/>', encoding="utf-8")
        if name == "late":
            os.utime(landing / "late.xml", (1_600_000_000, 1_600_000_000))
        credit.run_credit_report_stream(spark, str(landing), feats, rejects, ckpt)
    assert sorted(r.report_id for r in credit.read_features(spark, feats).collect()) == ["first", "late"]


def test_number_of_batches_does_not_follow_the_number_of_files(spark, sf001, tmp_path):
    charges = spark.read.parquet(f"{sf001}/charges.parquet")
    landing, updates, ckpt = (str(tmp_path / x) for x in ("landing", "updates", "ckpt"))
    charges.repartition(12).write.parquet(landing)
    revenue.run_daily_revenue_stream(spark, landing, charges.schema, updates, ckpt)
    reports, feats, rejects, progress = (tmp_path / x for x in ("reports", "features", "rejects", "progress"))
    reports.mkdir()
    for i in range(30):  # made-up report files for the test
        (reports / f"{i}.xml").write_text(f'<Snapshot TotalAccounts="{i}"/>', encoding="utf-8")
    credit.run_credit_report_stream(spark, str(reports), str(feats), str(rejects), str(progress))
    assert [p.name for p in (tmp_path / "ckpt" / "commits").glob("[0-9]*")] == ["0"]
    assert [p.name for p in (progress / "commits").glob("[0-9]*")] == ["0"]
    assert credit.read_features(spark, str(feats)).count() == 30


def test_many_small_report_files_share_tasks(spark, tmp_path):
    reports, feats, rejects, progress = (tmp_path / x for x in ("reports", "features", "rejects", "progress"))
    reports.mkdir()
    for i in range(200):  # made-up report files for the test, of which every tenth is cut off
        (reports / f"{i}.xml").write_text(f'<Snapshot TotalAccounts="{i}"' + ("/>" if i % 10 else ""), encoding="utf-8")
    settings = [spark.conf.get(c) for c in ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes")]
    query = credit.run_credit_report_stream(spark, str(reports), str(feats), str(rejects), str(progress))
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
    assert credit.read_features(spark, str(feats)).agg(F.count("total_accounts"), F.sum("total_accounts")).first() == (180, 19900 - 1900)
    assert sorted(int(r.report_id) for r in credit.read_rejects(spark, str(rejects)).collect()) == list(range(0, 200, 10))
    assert settings == [spark.conf.get(c) for c in ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes")]
