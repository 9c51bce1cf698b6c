"""Small relational building blocks used across areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.timefns import ntz_micros


def expand_counts(df: DataFrame, count_col: str, chunk: int = 50_000) -> DataFrame:
    """Emit each row ``count_col`` times, dropping the count column.

    Rows with up to ``chunk`` copies are expanded where they are.  A row standing
    for more is first split into chunks that are spread over all tasks, so one
    hot group never produces its copies alone.
    """
    def copied(rows: DataFrame, count: str) -> DataFrame:
        return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col(count).cast("int")))).drop("_copy", count)

    few = copied(df.where(F.col(count_col).between(1, chunk)), count_col)
    chunked = (df.where(F.col(count_col) > chunk)
               .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk))))
               .withColumn("_in_chunk", F.least(F.lit(chunk), F.col(count_col) - F.col("_chunk") * chunk)))
    # The chunk rows are tiny while their output is large, so the partition
    # count is fixed: adaptive execution would otherwise coalesce them into one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunked.repartition(tasks, "_chunk", *[c for c in df.columns if c != count_col])
    return few.unionByName(copied(spread, "_in_chunk").drop("_chunk", count_col))


def asc_nulls_first(c: Column) -> list[Column]:
    """Sort-key parts ordering ``c`` ascending with nulls first."""
    return [c.isNotNull(), c]


def desc_ts_nulls_last(c: Column) -> list[Column]:
    """Sort-key parts ordering a timestamp ``c`` descending, nulls last."""
    return [c.isNull(), -ntz_micros(c)]


def assign_sequence_ids(df: DataFrame, order_cols: list[str], start: int, name: str) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order_cols`` (a unique key).

    No global window: rows are range-partitioned and sorted by the key, each
    partition numbers its rows locally, and per-partition row counts (one small
    row per partition) give each partition its offset.  The numbered rows are
    checkpointed so that a recomputation after a lost executor cannot number
    them differently.
    """
    tagged = (df.sort(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    # One row per partition: a size bound that does not grow with the rows.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.lit(start) + F.col("_off") + F.col("_pos")).cast("bigint")) \
        .drop("_pid", "_pos", "_off")


def cut_into_ranges(df: DataFrame, group: str, order: list[Column], name: str = "_range") -> DataFrame:
    """``df`` with the range of rows that each row lies in, by group and then ``order``; later rows lie in later ranges.

    A window over group and range sorts no more than a range, however many rows one group has.
    What has to be carried from one range to the next is one row per group and range.
    The rows are checkpointed, so a recomputation after a lost executor cannot cut them elsewhere.
    """
    return df.repartitionByRange(group, *order).withColumn(name, F.spark_partition_id()).checkpoint(eager=True)


def most_at_once(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """``<group>, peak, peak_at``: the most intervals that hold at one instant, and the first such instant.

    An interval holds from ``start`` up to, but not including, ``end``, and without ``end`` for good.  Those without
    ``start``, or that end no later than they start, never hold; groups without others have no row.
    Starts and ends at one instant are added up first, then summed over time in ranges.
    """
    holds = intervals.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    changes = (holds.select(group, F.inline(F.array(F.struct(F.col(start).alias("_at"), F.lit(1).alias("_change")),
                                                    F.struct(F.col(end).alias("_at"), F.lit(-1).alias("_change")))))
               .where(F.col("_at").isNotNull())
               .groupBy(group, "_at").agg(F.sum("_change").alias("_change")))
    within = Window.partitionBy(group, "_range").orderBy("_at")
    # The greatest sum comes first in this order, and of equal ones the earliest.
    ranges = (cut_into_ranges(changes, group, [F.col("_at")])
              .withColumn("_sum", F.sum("_change").over(within))
              .groupBy(group, "_range").agg(F.sum("_change").alias("_total"), F.min(F.struct((-F.col("_sum")).alias("less"), "_at")).alias("_top")))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    top = F.min(F.struct((F.col("_top.less") - F.col("_before")).alias("less"), F.col("_top._at").alias("at")))
    return carried.groupBy(group).agg(top.alias("_top")).select(group, (-F.col("_top.less")).alias("peak"), F.col("_top.at").alias("peak_at"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (columns ``a`` and ``b``); a component is named by its least node.

    Each round links every node to the least one it knows of, first for its greater and then for its lesser
    neighbours (Kiveris et al., 2014), so chains of any length shrink in a few rounds.  Only minima
    are computed per node, never lists of neighbours.  Rounds are checkpointed.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b")
        edges = small.distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
        state = now
