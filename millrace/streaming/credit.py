"""Credit-report features computed as report files land in a folder.

Every micro-batch parses its new files once and writes the feature records and
the rejects to separate folders named by the batch id; a batch replayed after
a failure finds its folders committed and writes nothing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.timefns import instant_to_utc_wall

from millrace.operators import credit as cr
from millrace.sources.reports import decoded_path
from millrace.sources.sinks import read_batches, write_batch_once
from millrace.streaming.common import ANY_AGE, batch_limit, run


def report_file_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    files = (spark.readStream.format("text").option("wholetext", "true").options(**ANY_AGE, **batch_limit(max_files))
             .load(landing))
    return files.select(decoded_path(F.col("_metadata.file_path")).alias("file_path"),
                        F.col("value").alias("content"),
                        instant_to_utc_wall(F.col("_metadata.file_modification_time")).alias("arrived_at"))


def run_credit_report_stream(spark: SparkSession, landing: str, features: str, rejects: str,
                             checkpoint: str, as_of: str = "2025-01-01", max_files: int | None = None):
    def each(batch: DataFrame, batch_id: int) -> None:
        judged = cr.features_and_rejects(cr.parse_reports(batch), as_of).persist()
        write_batch_once(judged.where(F.col("reason").isNull()).drop("reason"), features, batch_id)
        write_batch_once(judged.where(F.col("reason").isNotNull()).select("file_path", "report_id", "reason"), rejects, batch_id)
        judged.unpersist()

    return run(spark, report_file_stream(spark, landing, max_files).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint))


def read_features(spark: SparkSession, features: str) -> DataFrame:
    schema = cr.credit_features(cr.parse_reports(
        spark.createDataFrame([], "file_path string, content string, arrived_at timestamp_ntz"))).schema
    return read_batches(spark, features, schema)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    return read_batches(spark, rejects, "file_path string, report_id string, reason string")
