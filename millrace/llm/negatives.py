"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are inner products of vectors in whole numbers.  Each positive of an anchor sets an upper
limit for its negatives.  These limits split all scores into disjoint slots, so a row counts
for one slot of an anchor only, and every task keeps just the best few rows of each slot.
Merging the slots from the lowest up gives the best rows below every limit at once, however much
the ranges of scores overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import scratch_path

VALUES_AT_ONCE = 1 << 22   # components of the anchors that are compared in one pass (32 MB)
SCORES_AT_ONCE = 1 << 20   # scores that a task holds
LARGEST = 1 << 20          # larger components are cut off here, so that sums stay exact


def matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of scaled whole numbers; missing components are 0."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out, inside = np.zeros((len(lengths), width)), column < width
    out[row[inside], column[inside]] = np.clip(np.floor(scale * values[inside]), -LARGEST, LARGEST)
    return out


class Best:
    """The best ``k`` rows of each group so far: highest scores first, ties by smaller id."""

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        self.least = np.full(groups, np.iinfo(np.int64).min)
        self.group = self.score = self.id = np.zeros(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        able = score >= self.least[group]
        group, score, ids = (np.concatenate([held, new[able]]) for held, new in
                             ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        full = order[place == self.k - 1]
        self.least[group[full]] = score[full]
        order = order[place < self.k]
        self.group, self.score, self.id = group[order], score[order], ids[order]


class Anchors:
    """A block of anchors with, once known, the limits that their positives set."""

    def __init__(self, rows: pa.Table, scale: float) -> None:
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        vectors = rows.column("vector").combine_chunks()
        self.width, self.scale = max(1, pc.max(pc.list_value_length(vectors)).as_py() or 0), scale
        self.vectors = matrix(vectors, self.width, scale)
        self.limits = self.least = np.zeros((len(rows), 0), np.int64)

    def candidates(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Scores of a batch (anchors by rows) with the rows' ids and where labels agree, a part at a time."""
        step = max(1, SCORES_AT_ONCE // max(1, len(self.ids)))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
            scores = (self.vectors @ matrix(part.column(2), self.width, self.scale).T).astype(np.int64)
            yield scores, ids, labels == self.labels[:, None], ids != self.ids[:, None]

    def positives(self, batch: pa.RecordBatch, best: Best) -> None:
        for scores, ids, same, other in self.candidates(batch):
            anchor, row = np.nonzero(same & other & (scores >= best.least[:, None]))
            best.add(anchor, scores[anchor, row], ids[row])

    def negatives(self, batch: pa.RecordBatch, best: Best) -> None:
        """Group ``anchor * slots + slot`` holds scores up to limit ``slot`` and above the next one."""
        slots = self.limits.shape[1]
        for scores, ids, same, _ in self.candidates(batch):
            anchor, row = np.nonzero(~same & (scores <= self.limits[:, :1]) & (scores >= self.least[:, None]))
            score = scores[anchor, row]
            slot = (score[:, None] <= self.limits[anchor]).sum(axis=1) - 1
            best.add(anchor * slots + slot, score, ids[row])


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
                   scale: float = 256.0, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor and positive.

    Components are multiplied by ``scale`` and rounded down; a row's score is its inner product with the
    anchor.  An anchor's positives are the ``positives`` best rows of its label; a positive's negatives are the
    ``negatives`` best rows of other labels that score ``least`` to ``most`` percent of what it does.
    Higher scores come first, ties by smaller id.

    Rows with a null id or label, or with a vector that is null or holds a null, NaN or infinite component,
    take no part.  Rows that repeat an id are candidates of their own but one anchor, which is not its own positive.
    Shorter vectors are filled up with zeros.  Anchors are compared with all rows in blocks of bounded size, one after
    another; what tasks hand on is a few rows for each anchor and slot.
    """
    spark, work = rows.sparkSession, scratch_path(rows.sparkSession, "negatives")
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = (rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & real)
             .select(F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                     F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    asked = valid.where("anchor").drop("anchor")
    components = asked.agg(F.count(F.lit(1)) * F.max(F.size("vector"))).first()[0] or 0
    blocks = -(-components // VALUES_AT_ONCE)

    def best_rows(anchors: Anchors, find: Callable, groups: int, k: int, name: str) -> DataFrame:
        """The best ``k`` of each group over all rows, found in each task and merged."""
        shared = spark.sparkContext.broadcast(anchors)

        def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(groups, k)
            for batch in batches:
                find(shared.value, batch, best)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.group, best.score, best.id)], names=["group", "score", "id"])

        found = valid.drop("anchor").mapInArrow(mine, "group bigint, score bigint, id bigint")
        order = Window.partitionBy("group").orderBy(F.desc("score"), "id")
        found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).write.parquet(f"{work}/{name}")
        shared.unpersist()
        return spark.read.parquet(f"{work}/{name}")

    shape = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    out = spark.createDataFrame([], shape)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"])
        anchors = Anchors(part.toArrow(), scale)
        count = len(anchors.ids)
        if not count:
            continue
        near = best_rows(anchors, Anchors.positives, count, positives, f"positives{block}")
        known = near.toArrow()
        group, place, score = (known.column(c).to_numpy() for c in ("group", "place", "score"))
        # Without a positive nothing is below the limit; without range, least is above it.
        limits = np.full((count, positives), np.iinfo(np.int64).min)
        limits[group, place - 1] = most * score // 100
        floors = np.full(count, np.iinfo(np.int64).max)
        np.minimum.at(floors, group, -(-least * score // 100))
        anchors.limits, anchors.least = limits, floors
        slots = best_rows(anchors, Anchors.negatives, count * positives, negatives, f"slots{block}")

        lists = slots.groupBy("group").agg(F.collect_list(F.struct((-F.col("score")).alias("worse"), "id")).alias("best"))
        # Slots follow the positives, whose scores fall; the slots from one on hold all rows below its limit.
        below = Window.partitionBy("anchor").orderBy(F.desc("slot"))
        merged = (near.select(F.col("group").alias("anchor"), (F.col("place") - 1).alias("slot"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score"))
                  .join(lists.select(F.expr(f"group div {positives}").alias("anchor"), (F.col("group") % positives).cast("int").alias("slot"), "best"),
                        ["anchor", "slot"], "left")
                  .withColumn("best", F.slice(F.sort_array(F.flatten(F.collect_list("best").over(below))), 1, negatives)))
        close = F.filter("best", lambda x: -100 * x["worse"] >= least * F.col("positive_score"))
        names = spark.createDataFrame(pa.table({"anchor": np.arange(count), "anchor_id": anchors.ids}))
        out = out.unionByName(
            merged.join(names, "anchor").select("anchor_id", "positive_id", "positive_score", F.posexplode(close).alias("at", "row"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
                    "positive_score", (-F.col("row.worse")).alias("negative_score")))
    return out
