"""Titles that members may like, learned from what members rented together.

Titles in one *session*, a short run of a member's consecutive rentals, count as taken together.  So the
number of pairs grows with the number of rentals, not with the square of a heavy renter's
history.  A title's neighbours are those most often taken with it; a member's suggestions are the titles
that are neighbours of most of what they had.  The most rented titles complete the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.timefns import ntz_literal
from millrace.operators.common import assign_sequence_ids, cut_into_ranges

SESSION = 32      # rentals in a session
NEIGHBOURS = 20   # kept for each title


def title_neighbours(rental: DataFrame, session: int = SESSION, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``dvd_id, neighbour, weight``: titles most often rented with each, and in what share of its sessions."""
    rows = cut_into_ranges(rental.select("member_id", "request_date", "rental_id", "dvd_id"), "member_id",
                           [F.col("request_date"), F.col("rental_id")])
    place = F.row_number().over(Window.partitionBy("member_id", "_range").orderBy("request_date", "rental_id"))
    sessions = (rows.withColumn("session", F.floor((place - 1) / session))
                .groupBy("member_id", "_range", "session").agg(F.collect_set("dvd_id").alias("titles")))
    # A title with itself counts its sessions.
    pairs = (sessions.select(F.explode("titles").alias("dvd_id"), "titles").select("dvd_id", F.explode("titles").alias("neighbour"))
             .groupBy("dvd_id", "neighbour").agg(F.count(F.lit(1)).alias("n")))
    alone = F.col("dvd_id") == F.col("neighbour")
    counts = pairs.where(alone).select("dvd_id", F.col("n").alias("sessions"))
    order = Window.partitionBy("dvd_id").orderBy(F.desc("n"), "neighbour")
    best = pairs.where(~alone).withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours)
    return best.join(counts, "dvd_id").select("dvd_id", "neighbour", (F.col("n") / F.col("sessions")).alias("weight"))


def suggest_titles(rental: DataFrame, queue: DataFrame, dvd: DataFrame, as_of: str, n: int = 10) -> DataFrame:
    """``member_id, rank, dvd_id, score``: the ``n`` best titles for every member with a rental before ``as_of``.

    Only rentals before ``as_of`` are known.  Titles that nobody has rented, that the member had or that are in
    their queue are never suggested.  Members get fewer only if there are no other titles.  A score
    adds up what share of each of the member's titles' sessions had the title too, and its share of all rentals.
    """
    known = rental.where(F.col("request_date") < ntz_literal(as_of))
    counts = known.groupBy("dvd_id").agg(F.count(F.lit(1)).alias("rentals")).join(dvd.select("dvd_id"), "dvd_id", "left_semi")
    share = F.col("rentals") / F.greatest(known.agg(F.count(F.lit(1))).scalar(), F.lit(1))
    titles = assign_sequence_ids(counts.select("dvd_id", share.alias("share"), F.struct(-F.col("rentals"), "dvd_id").alias("_order")),
                                 ["_order"], 1, "place").select("dvd_id", "share", "place")
    taken = known.select("member_id", "dvd_id").distinct()
    queued = queue.where(F.col("dvd_id").isNotNull()).select("member_id", "dvd_id").join(taken, "member_id", "left_semi")
    barred = taken.unionByName(queued).distinct()

    alike = (taken.join(title_neighbours(known), "dvd_id")
             .groupBy("member_id", F.col("neighbour").alias("dvd_id")).agg(F.sum("weight").alias("weight")))
    # Of the n + b most rented titles, at least n are left to a member for whom b titles are barred.
    enough = barred.groupBy("member_id").agg((F.count(F.lit(1)) + n).alias("enough"))
    popular = (enough.select("member_id", F.explode(F.sequence(F.lit(1), F.col("enough"))).alias("place"))
               .join(titles.select("place", "dvd_id"), "place").select("member_id", "dvd_id", F.lit(0.0).alias("weight")))
    scored = (alike.unionByName(popular).groupBy("member_id", "dvd_id").agg(F.sum("weight").alias("weight"))
              .join(barred, ["member_id", "dvd_id"], "left_anti").join(titles.drop("place"), "dvd_id")
              .select("member_id", "dvd_id", (F.col("weight") + F.col("share")).alias("score")))
    order = Window.partitionBy("member_id").orderBy(F.desc("score"), "dvd_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("member_id", F.col("rank").cast("int").alias("rank"), "dvd_id", "score"))
