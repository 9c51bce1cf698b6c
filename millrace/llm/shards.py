"""Weighted rendezvous hashing of stable record keys over shards.

Every shard draws a score for a record from a hash of its key and the shard's
number; the record goes to the best score.  Adding a shard adds one draw, so the
only records that move are those which the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.sources.tables import read_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; shares follow the weights.

    A shard of weight 0 gets nothing.  Null keys share one shard.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must be non-negative, with one above 0")
    # -ln(u) / w is exponential with rate w: the least is shard i with probability w_i / sum(w).
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            u = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
            scores.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*scores))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], name: str = "shard") -> DataFrame:
    """``df`` with the shard of each row in column ``name`` (replaced if present); no shuffle."""
    return df.withColumn(name, rendezvous_shard(F.col(key), weights))


def number_within(df: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without bringing a group together.

    Each scan task numbers its own rows; counts per task give the offsets.  The
    input is checkpointed, so a task that is run again cannot number rows anew.
    """
    tagged = (df.withColumn("_at", F.monotonically_increasing_id())
              .withColumn("_task", F.shiftright("_at", 33)).checkpoint())
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(group, "_task").count()
               .select(group, "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(group, "_task").orderBy("_at")
    return (tagged.withColumn("_nth", F.row_number().over(within) - 1)
            .join(offsets, [group, "_task"])
            .withColumn(name, (F.col("_offset") + F.col("_nth")).cast("bigint"))
            .drop("_at", "_task", "_nth", "_offset"))


def write_shards(df: DataFrame, path: str, name: str = "shard") -> None:
    """Write one folder per shard below ``path``; fails if ``path`` exists."""
    df.write.partitionBy(name).parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard by its id, its slot there, and its shard if there were one more."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(assign_shards(keyed, "doc_id", [1.0] * shards), "doc_id", [1.0] * (shards + 1), "grown_shard")
    return number_within(placed, "shard").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
