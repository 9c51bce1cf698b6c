"""Rental fulfilment run on returns and losses as they arrive.

Micro-batch n processes its actions against the state that the batches before it left, and
publishes its changes as version n + 1: new and changed rows, queue entries that were served, charges
for lost discs and rejected actions.  So a batch writes in proportion to its actions, not to the
tables.  Every few batches the tables are written whole, which keeps the changes that a
reader has to apply few.  A version is visible only when complete, and a replayed batch finds its
version already published and skips it, so each action is processed exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.fulfilment import BatchResult, RentalState, process_batch
from millrace.operators.rentals import accepted_actions, apply_closures
from millrace.sources.sinks import COMMIT_MARKER, committed_children, read_tables_version, write_tables_version
from millrace.streaming.common import file_stream, run

KEYS = {"dvd": "dvd_id", "rental": "rental_id"}
LOGS = ["lost_dvd_history", "rejected_actions"]
COMPACT_EVERY = 10  # batches


def batch_changes(before: RentalState, result: BatchResult) -> dict[str, DataFrame]:
    """The rows that a batch adds, changes or removes, per table."""
    closed = apply_closures(before.rental.join(result.closures, "rental_id", "left_semi"), result.closures)
    touched = accepted_actions(result.validated).select("dvd_id").unionByName(result.shipments.select("dvd_id"))
    return {"dvd": result.state.dvd.join(touched, "dvd_id", "left_semi"), "rental": closed.unionByName(result.new_rentals),
            "served": result.shipments.select("member_id", "dvd_id"), "lost_dvd_history": result.lost_items,
            "rejected_actions": result.validated.where(~F.col("valid")).drop("pair_rank")}


def read_state(spark: SparkSession, state_base: str, initial: RentalState) -> tuple[int, RentalState, dict[str, DataFrame]]:
    """The newest version's number, its tables, and the logs of lost discs and rejected actions so far."""
    whole = read_tables_version(spark, f"{state_base}/whole", [*KEYS, "rental_queue"])
    start, tables = whole or (0, {name: getattr(initial, name) for name in (*KEYS, "rental_queue")})
    published = committed_children(spark, f"{state_base}/changes", "version", COMMIT_MARKER)
    recent = [(n, path) for n, path in published if n > start]
    for name, key in KEYS.items():
        if recent:
            columns = tables[name].columns
            rows = reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}/{name}").withColumn("_n", F.lit(n)) for n, path in recent])
            newest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), "_n").alias("_row")).select("_row.*")
            tables[name] = tables[name].join(newest, key, "left_anti").select(*columns).unionByName(newest)
    if recent:
        served = spark.read.parquet(*(f"{path}/served" for _, path in recent))
        queue = tables["rental_queue"]
        tables["rental_queue"] = queue.join(served, ["member_id", "dvd_id"], "left_anti").select(*queue.columns)
    logs = {name: spark.read.parquet(*(f"{path}/{name}" for _, path in published)) for name in LOGS} if published else {}
    return max([start, *(n for n, _ in recent)]), RentalState(**tables, members=initial.members, membership=initial.membership), logs


def run_rental_actions_stream(spark: SparkSession, landing: str, schema: StructType, initial: RentalState,
                              state_base: str, checkpoint: str, as_of: str | None = None,
                              max_files: int | None = None, compact_every: int = COMPACT_EVERY):
    """Process every action file that has arrived below ``landing``; can be stopped and run again at any time."""
    def each(batch: DataFrame, batch_id: int) -> None:
        version, state, logs = read_state(spark, state_base, initial)
        if version >= batch_id + 1 or batch.isEmpty():
            return
        when = as_of or str(batch.agg(F.max("submitted_at")).first()[0])
        lost = logs["lost_dvd_history"].agg(F.max("record_id")).first()[0] if logs else None
        changes = batch_changes(state, process_batch(state, batch, when, (lost or 0) + 1))
        write_tables_version(changes, f"{state_base}/changes", batch_id + 1)
        if (batch_id + 1) % compact_every == 0:
            _, state, _ = read_state(spark, state_base, initial)
            write_tables_version({"dvd": state.dvd, "rental": state.rental, "rental_queue": state.rental_queue}, f"{state_base}/whole", batch_id + 1)

    return run(spark, file_stream(spark, landing, schema, max_files=max_files).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint))
