"""Credit-report files: one XML document per file, read whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.timefns import instant_to_utc_wall


def decoded_path(uri: Column) -> Column:
    """A file URI as Spark reports it, with %XX escapes decoded ('+' stays '+')."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def scan_xml_documents(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Each file under ``path`` as one ``(file_path, content, arrived_at)`` row.

    Files are read whole as UTF-8 text; ``arrived_at`` is the file's
    modification time.  Subfolders are searched.
    """
    reader = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.text(path)
    return df.select(decoded_path(F.col("_metadata.file_path")).alias("file_path"),
                     F.col("value").alias("content"),
                     instant_to_utc_wall(F.col("_metadata.file_modification_time")).alias("arrived_at"))


def sink_report_json(features: DataFrame, path: str) -> None:
    """Write one JSON object per report, named by its ``report_id`` field.

    Reports are written as JSON lines in part files, never one file per row.
    """
    features.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
