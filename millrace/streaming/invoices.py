"""The invoice mart kept current from a stream of synced invoice changes.

Each arriving invoice row is logged with its document-level coupons (discounts are read
whole as a static table).  The log is a file sink, whose commit log makes every
micro-batch land exactly once; the current mart comes from one log row per
invoice id, of its greatest ``(resource_version, _fivetran_synced)``, whatever order and
however often invoices arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators import invoices as inv
from millrace.streaming.common import file_stream, run


def run_invoice_mart_stream(spark: SparkSession, landing: str, schema: StructType, discounts: DataFrame,
                            log_path: str, checkpoint: str, max_files: int | None = None):
    invoices = file_stream(spark, landing, schema, max_files=max_files)
    rows = inv.versioned_invoices(invoices, discounts)
    return run(spark, rows.writeStream.format("parquet").option("path", log_path)
             .option("checkpointLocation", checkpoint))


def read_invoice_mart(spark: SparkSession, log_path: str) -> DataFrame:
    return inv.current_mart(spark.read.parquet(log_path))
