"""Daily revenue kept current from a stream of charges.

A stateful aggregation by revenue date runs in update mode: each micro-batch
emits the days whose totals changed, including days long past when late rows
arrive.  Emitted rows are stored per batch id, and the current table is the
latest row of each day.  The aggregation state has one entry per day, so it
stays small however many charges flow through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators import revenue as rev
from millrace.sources.sinks import read_batches, write_batch_once
from millrace.streaming.common import file_stream, run

UPDATE_SCHEMA = "revenue_date date, orders bigint, total_revenue decimal(28,2), _batch bigint"


def run_daily_revenue_stream(spark: SparkSession, landing: str, schema: StructType, updates: str,
                             checkpoint: str, zone: str = rev.ZONE, types=rev.RECURRING_TYPES,
                             max_files: int | None = None):
    charges = file_stream(spark, landing, schema, max_files=max_files)
    daily = rev.daily_revenue(charges, zone, types)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), updates, batch_id)

    return run(spark, daily.writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint))


def read_daily_revenue(spark: SparkSession, updates: str) -> DataFrame:
    """The current daily table: each day's row from the latest batch that changed it."""
    rows = read_batches(spark, updates, UPDATE_SCHEMA)
    latest = rows.groupBy("revenue_date").agg(F.max_by(F.struct("orders", "total_revenue"), "_batch").alias("r"))
    return latest.select("revenue_date", "r.orders", "r.total_revenue")
