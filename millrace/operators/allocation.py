"""Shipping queued titles to members without overselling contended stock.

Serving members one at a time, in a fixed priority order, each taking their
best in-stock queued titles up to their allowance, is a serial process.  The
same outcome is reached in parallel by deferred acceptance: in every round each
member proposes to their best ``allowance`` titles that have not refused them;
each title holds its best ``stock`` proposers by priority and refuses the rest.
With one priority shared by all titles the rounds end in exactly the serial
outcome (Gale and Shapley, 1962).

A full title only ever swaps holders for better-placed members.  So the worst
priority it holds is a cut: whoever comes after it is refused now or later, and
leaves the title's candidates at once.  A round is then two bounded rankings and one
join with the cuts of full titles.  Several rounds make up one plan, and only
its result is written and tested.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Rounds in one plan.  One more than needed changes nothing.
ROUNDS = 3


def allocate(served: DataFrame, allowance: DataFrame, queue: DataFrame, stock: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Shipments ``(member_id, dvd_id, ship_order)``.

    Every round but the last refuses at least one candidate, so the rounds end.

    ``served``: ``(member_id, priority)``, smaller priority is served first and
    priorities are distinct.  ``allowance``: ``(member_id, allowance)``.
    ``queue``: ``(member_id, dvd_id, queue_position)``; null titles and
    repeats of a title are skipped.  ``stock``: ``(dvd_id, stock)``.
    """
    cand = (queue.where(F.col("dvd_id").isNotNull())
            .join(served.select("member_id", "priority"), "member_id", "left_semi")
            .groupBy("member_id", "dvd_id").agg(F.min("queue_position").alias("queue_position"))
            .join(stock.where(F.col("stock") >= 1).select("dvd_id", "stock"), "dvd_id")
            .join(allowance.where(F.col("allowance") >= 1).select("member_id", "allowance"), "member_id")
            .join(served.select("member_id", "priority"), "member_id")
            .select("member_id", "dvd_id", "queue_position", "priority", "allowance", "stock"))
    active = cand.checkpoint(eager=True)
    bounds = active.agg(F.max("allowance").alias("a"), F.max("stock").alias("s")).first()
    max_allowance, max_stock = int(bounds["a"] or 0), int(bounds["s"] or 0)

    by_member = Window.partitionBy("member_id").orderBy("queue_position", "dvd_id")
    by_title = Window.partitionBy("dvd_id").orderBy("priority")

    def proposed(rows: DataFrame) -> DataFrame:
        """Each member's best titles that have not refused them."""
        return (rows.withColumn("ship_order", F.row_number().over(by_member))
                .where(F.col("ship_order") <= max_allowance).where(F.col("ship_order") <= F.col("allowance")))

    def without_refused(rows: DataFrame) -> DataFrame:
        """The candidates that remain once every full title has refused all beyond its worst holder."""
        holders = proposed(rows).withColumn("_t", F.row_number().over(by_title)).where(F.col("_t") <= max_stock)
        cuts = holders.where(F.col("_t") == F.col("stock")).select("dvd_id", F.col("priority").alias("_cut"))
        return (rows.join(cuts, "dvd_id", "left")
                .where(F.col("_cut").isNull() | (F.col("priority") <= F.col("_cut"))).select(*rows.columns))

    for plan in count(1):
        proposals = proposed(active).checkpoint(eager=True)
        contended = proposals.groupBy("dvd_id").agg(F.count(F.lit(1)).alias("_n"), F.first("stock").alias("_stock")).where("_n > _stock")
        if contended.isEmpty():
            log.info("queue allocation settled after %d rounds", (plan - 1) * rounds)
            return proposals.select("member_id", "dvd_id", F.col("ship_order").cast("int").alias("ship_order"))
        for _ in range(rounds):
            active = without_refused(active)
        active = active.checkpoint(eager=True)
