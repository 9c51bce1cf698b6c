"""Shared settings for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


# Files are read however late they arrive; by default Spark skips those a week older than the newest.
ANY_AGE = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}
BATCH_BYTES = 1 << 30


def batch_limit(max_files: int | None) -> dict[str, str]:
    """How much a micro-batch takes: ``max_files`` files, or else up to a gigabyte.

    Each micro-batch has a fixed cost.  Limited by size, their number follows the amount of
    data and not the number of files that it is split into.
    """
    return {"maxFilesPerTrigger": str(max_files)} if max_files else {"maxBytesPerTrigger": str(BATCH_BYTES)}


def file_stream(spark: SparkSession, landing: str, schema: StructType, fmt: str = "parquet",
                max_files: int | None = None, **options: str) -> DataFrame:
    """New files anywhere under ``landing`` as a stream, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema).options(**ANY_AGE, **batch_limit(max_files))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(landing)


def run(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start an ``availableNow`` query and wait for it to drain its input, surfacing failures.

    Spark looks up the files of a micro-batch in one task per file, up to ten thousand, and reads at most 32 of them
    in a task.  For many small files most of the time would go into starting tasks, so here a few
    tasks per core share the lookups and a task reads up to 512 files.
    """
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
                "spark.sql.files.openCostInBytes": str(1 << 18)}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
