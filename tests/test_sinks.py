import os
import time

from pyspark.sql import functions as F

from millrace.operators import rentals as rt
from millrace.plans import incremental, invoices, revenue
from millrace.sources.sinks import (complete_versions, read_latest, read_tables_version,
                                    write_tables_version, write_version)


def test_alert_is_delivered_once(spark, sf001, tmp_path):
    path = str(tmp_path / "alerts")
    assert revenue.deliver_alert(spark, sf001, path) == 1
    assert revenue.deliver_alert(spark, sf001, path) == 0
    assert spark.read.parquet(path).count() == 1


def test_quarantine_split_covers_every_row(spark, sf001, tmp_path):
    ok, bad = str(tmp_path / "ok"), str(tmp_path / "bad")
    revenue.split_quarantine(spark, sf001, ok, bad)
    total = spark.read.parquet(f"{sf001}/charges.parquet").count()
    n_ok, n_bad = spark.read.parquet(ok).count(), spark.read.parquet(bad).count()
    assert n_ok + n_bad == total and n_bad > 0
    assert "reason" in spark.read.parquet(bad).columns
    assert spark.read.parquet(ok).where(F.col("reason").isNotNull()).count() == 0


def test_versions_replace_atomically(spark, sf001, tmp_path):
    base = str(tmp_path / "t")
    df = incremental.target_deduplicate(spark, sf001)
    incremental.replace_target(df, base)
    incremental.replace_target(df.limit(3), base)
    assert complete_versions(spark, base) == [0, 1]
    assert read_latest(spark, base).count() == 3
    # A folder without a commit marker is never read.
    os.makedirs(tmp_path / "t" / "version=7")
    assert complete_versions(spark, base) == [0, 1]
    assert write_version(df.limit(1), base).endswith("version=2")


def test_table_versions_publish_all_or_nothing(spark, tmp_path):
    base = str(tmp_path / "state")
    a = spark.range(3).withColumnRenamed("id", "x")
    assert "/version=1-" in write_tables_version({"a": a, "b": a}, base, 1)
    assert write_tables_version({"a": a, "b": a}, base, 1) is None
    os.makedirs(tmp_path / "state" / "version=2" / "a")
    n, tables = read_tables_version(spark, base, ["a", "b"])
    assert n == 1 and tables["b"].count() == 3


def test_invoice_mart_replaced_in_named_schema(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.legacy.allowNonEmptyLocationInCTAS", "true")
    name = invoices.build_invoice_mart(spark, sf001, schema="billing_test", name="invoices")
    first = spark.table(name).count()
    invoices.build_invoice_mart(spark, sf001, schema="billing_test", name="invoices")
    assert spark.table(name).count() == first
    spark.sql("DROP DATABASE billing_test CASCADE")


def test_queue_split_keeps_rows_whole(spark, sf001):
    q = spark.read.parquet(f"{sf001}/rental_queue.parquet")
    m = spark.read.parquet(f"{sf001}/members.parquet")
    d = spark.read.parquet(f"{sf001}/dvd.parquet")
    usable, flagged = rt.usable_queue(q, m, d)
    assert usable.count() + flagged.count() == q.count()
    assert usable.where(F.col("dvd_id").isNull()).count() == 0


def test_released_shuffles_leave_results_and_settings_as_they_were(spark):
    from millrace.session import released_shuffles
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = tracker.getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    old = shuffle_files()
    with released_shuffles(spark):
        counted = spark.range(1000).repartition(3, "id").checkpoint()
    deadline = time.monotonic() + 20
    while shuffle_files() - old and time.monotonic() < deadline:  # they are deleted in the background
        time.sleep(0.1)
    assert not shuffle_files() - old
    assert counted.count() == 1000 and spark.conf.get(name, None) == before
