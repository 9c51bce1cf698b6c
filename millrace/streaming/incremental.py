"""The warehouse table appended as new source rows arrive.

The base table's highest id is the mark for the whole life of the stream, so it does
not matter over how many files, batches or restarts an extract arrives, or in which
order.  Each micro-batch is appended once, under its own number, without ids that an
earlier batch already brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators import incremental as inc
from millrace.plans.incremental import WarehouseTable
from millrace.streaming.common import file_stream, run


def run_incremental_append_stream(spark: SparkSession, landing: str, schema: StructType,
                                  target: WarehouseTable, checkpoint: str, max_files: int | None = None):
    """Append all rows above the base table's mark; ``target``'s batches must come from this stream only."""
    mark = inc.high_watermark(target.base)

    def each(batch: DataFrame, batch_id: int) -> None:
        new = inc.above_mark(batch, mark).dropDuplicates(["id"])
        known = target.appended()
        if known is not None:
            new = new.join(known.select("id"), "id", "left_anti")
        target.append_batch(inc.normalize_for_load(new.select(*target.base.columns)), batch_id)

    return run(spark, file_stream(spark, landing, schema, max_files=max_files).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint))
