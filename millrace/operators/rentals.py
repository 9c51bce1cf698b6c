"""Disc rentals: allowances, returns and losses, and shipping from queues.

State is immutable: each operator takes tables and returns new ones.  A batch
of actions is processed in set form: all members at once, with joins and
windows keyed by member or by title, instead of one member per call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.timefns import days_between, ntz_literal
from millrace.operators.common import expand_counts, most_at_once

AS_OF = "2024-12-31 12:00:00"
RETURN, LOST = 0, 1


# ---------------------------------------------------------------- allowance

def _plans(members: DataFrame, membership: DataFrame) -> DataFrame:
    """Each member with its plan limits; a null or unknown plan gives null limits."""
    plans = membership.select("membership_id", "limit_per_month", "dvd_at_time", "lost_charge")
    return members.select("member_id", "membership_id").join(plans, "membership_id", "left")


def rental_counts(rental: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per member, in one pass: rentals, shipped in as_of's month, and still out."""
    t = ntz_literal(as_of)
    month_start = F.trunc(F.to_date(t), "month").cast("timestamp_ntz")
    next_month = F.add_months(month_start, 1).cast("timestamp_ntz")
    last_prev = F.last_day(F.add_months(t, -1)).cast("timestamp_ntz")
    last_this = F.last_day(t).cast("timestamp_ntz")
    shipped = F.col("shipped_date")
    return rental.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(F.when((shipped >= month_start) & (shipped < next_month), True)).alias("shipped_this_month"),
        F.count(F.when((shipped > last_prev) & (shipped < last_this), True)).alias("shipped_in_window"),
        F.count(F.when(F.col("returned_date").isNull(), True)).alias("out_now"))


def _allowance_inputs(members: DataFrame, membership: DataFrame, rental: DataFrame, as_of: str) -> DataFrame:
    return _plans(members, membership).join(rental_counts(rental, as_of), "member_id", "left")


def _corrected_allowance() -> dict[str, Column]:
    has_history = F.col("rentals").isNotNull()
    shipped = F.coalesce(F.col("shipped_this_month"), F.lit(0))
    out_now = F.coalesce(F.col("out_now"), F.lit(0))
    # greatest() and least() skip nulls, but without both limits there is no allowance.
    known = F.col("limit_per_month").isNotNull() & F.col("dvd_at_time").isNotNull()
    capped = F.when(known, F.greatest(F.lit(0), F.least(F.col("limit_per_month") - shipped, F.col("dvd_at_time") - out_now)))
    return {"has_history": has_history,
            "shipped_this_month": shipped.cast("bigint"),
            "out_now": out_now.cast("bigint"),
            "allowance": F.when(~has_history, F.col("dvd_at_time")).otherwise(capped).cast("int")}


def _compat_allowance() -> dict[str, Column]:
    has_history = F.col("rentals").isNotNull()
    shipped = F.coalesce(F.col("shipped_in_window"), F.lit(0))
    out_now = F.when(F.col("out_now") > 0, F.col("out_now"))
    a = F.col("limit_per_month") - shipped
    b = F.col("dvd_at_time") - out_now
    pick = F.when(a < b, a).when(b < a, b)
    return {"shipped_in_window": shipped.cast("bigint"),
            "out_now": out_now.cast("bigint"),
            "allowance": F.when(~has_history, F.col("dvd_at_time")).otherwise(pick).cast("int")}


def rental_allowance(members: DataFrame, membership: DataFrame, rental: DataFrame,
                     as_of: str = AS_OF) -> DataFrame:
    """How many more discs each member may receive now.

    Without history the at-a-time limit applies; otherwise the lesser of what
    is left of the monthly and the at-a-time limit, never below 0.
    """
    cols = _corrected_allowance()
    return _allowance_inputs(members, membership, rental, as_of).select(
        "member_id", *[c.alias(n) for n, c in cols.items()])


def rental_allowance_compat(members: DataFrame, membership: DataFrame, rental: DataFrame,
                            as_of: str = AS_OF) -> DataFrame:
    """The allowance under the legacy rental rules, defects included.

    The shipping window runs between the midnights that start the last days of
    the previous and the current month; a member with nothing out counts NULL
    rentals out; equal limits give NULL; negatives stay.
    """
    cols = _compat_allowance()
    return _allowance_inputs(members, membership, rental, as_of).select(
        "member_id", *[c.alias(n) for n, c in cols.items()])


# ------------------------------------------------------------ queue lookups

def queue_order(queue: DataFrame) -> Column:
    return F.struct(F.col("queue_position"), F.col("dvd_id"))


def next_in_stock(members: DataFrame, queue: DataFrame, dvd: DataFrame) -> DataFrame:
    """Per member, the first queued title with a copy on hand (null if none).

    ``min_by`` over (position, title) is a partial aggregate, so a member with
    a huge queue is reduced map-side like any other.
    """
    in_stock = dvd.where(F.col("on_hand") >= 1).select("dvd_id")
    cands = queue.where(F.col("dvd_id").isNotNull()).join(in_stock, "dvd_id", "left_semi")
    best = cands.groupBy("member_id").agg(F.min(queue_order(cands)).alias("_b"))
    return (members.select("member_id").join(best, "member_id", "left")
            .select("member_id", F.col("_b.dvd_id").alias("next_dvd_id"),
                    F.col("_b.queue_position").alias("queue_position")))


# ---------------------------------------------------- returns and losses

def open_rentals(rental: DataFrame) -> DataFrame:
    return rental.where(F.col("returned_date").isNull())


def validate_rental_actions(actions: DataFrame, rental: DataFrame) -> DataFrame:
    """Accept or reject each action; the first k per member and title are accepted.

    k is the number of that member's open rentals of the title, so a second
    action on the same open rental is rejected as repeated.  Ranking keeps
    only the first ``max k`` actions of each member and title per task before
    the shuffle (a window group limit), so a member and title with a flood of
    repeated actions never sorts them all in one task; the ranked rows are
    joined back by action id.
    """
    open_pairs = (open_rentals(rental).groupBy("member_id", "dvd_id")
                  .agg(F.count(F.lit(1)).alias("_open")))
    df = actions.select("action_id", "member_id", "dvd_id", "action").join(
        open_pairs, ["member_id", "dvd_id"], "left")
    early = (F.when(F.col("action").isNull() | ~F.col("action").isin(RETURN, LOST), "unknown_action")
             .when(F.col("dvd_id").isNull(), "null_title")
             .when(F.col("_open").isNull(), "not_on_rent"))
    df = df.withColumn("_early", early)
    eligible = df.where(F.col("_early").isNull())
    bound = eligible.agg(F.max("_open").alias("k")).first()["k"]
    max_open = int(bound) if bound is not None else 0
    w = Window.partitionBy("member_id", "dvd_id").orderBy("action_id")
    ranked = (eligible.select("action_id", "member_id", "dvd_id", "_open")
              .withColumn("pair_rank", F.row_number().over(w))
              .where(F.col("pair_rank") <= max_open)
              .where(F.col("pair_rank") <= F.col("_open"))
              .select("action_id", "pair_rank"))
    out = df.join(ranked, "action_id", "left")
    reason = F.coalesce(F.col("_early"), F.when(F.col("pair_rank").isNull(), F.lit("repeated")))
    return out.select("action_id", "member_id", "dvd_id", "action",
                      reason.isNull().alias("valid"), reason.alias("reason"), "pair_rank")


def accepted_actions(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid"))


def rental_closures(validated: DataFrame, rental: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Pair accepted actions with open rentals of the same member and title.

    The i-th accepted action (by action_id) closes the i-th open rental (by
    rental_id); closed rentals are stamped with ``as_of``.
    """
    acts = accepted_actions(validated)
    bound = acts.agg(F.max("pair_rank").alias("k")).first()["k"]
    max_rank = int(bound) if bound is not None else 0
    w = Window.partitionBy("member_id", "dvd_id").orderBy("rental_id")
    # Only the first max_rank open rentals of a member and title can be paired,
    # so the ranking keeps at most that many per task before the shuffle.
    ranked = (open_rentals(rental).join(acts.select("member_id", "dvd_id").distinct(),
                                        ["member_id", "dvd_id"], "left_semi")
              .select("rental_id", "member_id", "dvd_id", F.row_number().over(w).alias("pair_rank"))
              .where(F.col("pair_rank") <= max_rank))
    return (acts.join(ranked, ["member_id", "dvd_id", "pair_rank"])
            .select("action_id", "rental_id", "member_id", "dvd_id",
                    F.when(F.col("action") == RETURN, "return").otherwise("lost").alias("kind"),
                    ntz_literal(as_of).alias("closed_at")))


def apply_closures(rental: DataFrame, closures: DataFrame) -> DataFrame:
    """The rental table with the closed rentals' returned dates set."""
    c = closures.select("rental_id", "closed_at")
    return (rental.join(c, "rental_id", "left")
            .withColumn("returned_date", F.coalesce(F.col("returned_date"), F.col("closed_at")))
            .select(*rental.columns))


def apply_returns_compat(rental: DataFrame, validated: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Returns under the legacy rules: every rental of the member and
    title, open or closed, is stamped with ``as_of``; losses close nothing."""
    returned = (accepted_actions(validated).where(F.col("action") == RETURN)
                .select("member_id", "dvd_id").distinct().withColumn("_hit", F.lit(True)))
    return (rental.join(returned, ["member_id", "dvd_id"], "left")
            .withColumn("returned_date", F.when(F.col("_hit"), ntz_literal(as_of))
                        .otherwise(F.col("returned_date")))
            .select(*rental.columns))


def record_lost_items(validated: DataFrame, members: DataFrame, membership: DataFrame,
                      start_id: int = 1) -> DataFrame:
    """One charged history record per accepted loss, ids rising with action_id."""
    from millrace.operators.common import assign_sequence_ids
    losses = accepted_actions(validated).where(F.col("action") == LOST)
    priced = losses.join(_plans(members, membership).select("member_id", "lost_charge"), "member_id", "left")
    numbered = assign_sequence_ids(priced, ["action_id"], start_id, "record_id")
    return numbered.select("record_id", "action_id", "member_id", "dvd_id",
                           F.col("lost_charge").cast("decimal(18,2)").alias("charge"))


def inventory_deltas(validated: DataFrame) -> DataFrame:
    acts = accepted_actions(validated)
    return acts.groupBy("dvd_id").agg(
        F.count(F.when(F.col("action") == RETURN, True)).alias("_returns"),
        F.count(F.when(F.col("action") == LOST, True)).alias("_losses"))


def apply_inventory_deltas(dvd: DataFrame, validated: DataFrame, compat: bool = False) -> DataFrame:
    """Stock counters after the batch's accepted returns and losses.

    Corrected: a return moves a disc from on rent to on hand, a loss from on
    rent to lost.  ``compat=True`` keeps the legacy counters,
    where neither lowers on_rent.
    """
    d = dvd.join(inventory_deltas(validated), "dvd_id", "left")
    r = F.coalesce(F.col("_returns"), F.lit(0))
    lost = F.coalesce(F.col("_losses"), F.lit(0))
    on_rent = F.col("on_rent") if compat else F.col("on_rent") - r - lost
    return d.select("dvd_id", "title",
                    (F.col("on_hand") + r).cast("int").alias("on_hand"),
                    on_rent.cast("int").alias("on_rent"),
                    (F.col("lost") + lost).cast("int").alias("lost"),
                    "release_year")


def apply_shipments(dvd: DataFrame, shipments: DataFrame) -> DataFrame:
    """Lower on_hand and raise on_rent by one per shipment."""
    per = shipments.groupBy("dvd_id").agg(F.count(F.lit(1)).alias("_shipped"))
    s = F.coalesce(F.col("_shipped"), F.lit(0))
    return (dvd.join(per, "dvd_id", "left")
            .select("dvd_id", "title", (F.col("on_hand") - s).cast("int").alias("on_hand"),
                    (F.col("on_rent") + s).cast("int").alias("on_rent"), "lost", "release_year"))


# ------------------------------------------------------------ reports

def member_rental_stats(rental: DataFrame) -> DataFrame:
    """Per member: volume, distinct titles, discs out, unshipped and days out."""
    days = days_between(F.col("returned_date"), F.col("shipped_date"))
    valid = F.col("returned_date").isNotNull() & F.col("shipped_date").isNotNull() & \
        (F.col("returned_date") >= F.col("shipped_date"))
    return rental.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("dvd_id").alias("distinct_titles"),
        F.count(F.when(F.col("returned_date").isNull(), True)).alias("open_now"),
        F.count(F.when(F.col("shipped_date").isNull(), True)).alias("unshipped"),
        F.avg(F.when(valid, days)).alias("avg_days_out"))


def title_turnaround(dvd: DataFrame, rental: DataFrame) -> DataFrame:
    """Per title: rentals, returns, days out, losses and loss share."""
    days = days_between(F.col("returned_date"), F.col("shipped_date"))
    valid = F.col("returned_date").isNotNull() & F.col("shipped_date").isNotNull() & \
        (F.col("returned_date") >= F.col("shipped_date"))
    per = rental.groupBy("dvd_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(F.when(F.col("returned_date").isNotNull(), True)).alias("returned"),
        F.avg(F.when(valid, days)).alias("avg_days_out"))
    total = F.col("on_hand") + F.col("on_rent") + F.col("lost")
    return (dvd.join(per, "dvd_id", "left")
            .select("dvd_id", F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"),
                    F.coalesce(F.col("returned"), F.lit(0)).alias("returned"),
                    "avg_days_out", "on_hand", "lost",
                    F.when(total != 0, F.col("lost") / total).alias("loss_share")))


def stock_history_audit(dvd: DataFrame, rental: DataFrame) -> DataFrame:
    """On-rent counters against the open, shipped rentals in the history."""
    out = (rental.where(F.col("shipped_date").isNotNull() & F.col("returned_date").isNull())
           .groupBy("dvd_id").agg(F.count(F.lit(1)).alias("_open")))
    n = F.coalesce(F.col("_open"), F.lit(0))
    return (dvd.join(out, "dvd_id", "left")
            .select("dvd_id", "on_hand", "on_rent", "lost", n.alias("open_rentals"),
                    (F.col("on_rent") - n).alias("difference"),
                    ((F.col("on_rent") - n) == 0).alias("consistent")))


def title_demand(dvd: DataFrame, queue: DataFrame, rental: DataFrame) -> DataFrame:
    """Per title: members queueing it, members with it first, discs out, shortage.

    Queue rows are reduced to one row per member and title (its best position).
    Members per title and each member's first title come from aggregates over
    those pairs, which combine map-side, so a member with a huge queue is no
    burden for one task.
    """
    pairs = (queue.where(F.col("dvd_id").isNotNull()).groupBy("member_id", "dvd_id")
             .agg(F.min("queue_position").alias("queue_position")))
    queued = pairs.groupBy("dvd_id").agg(F.count(F.lit(1)).alias("queued_members"))
    first = (pairs.groupBy("member_id").agg(F.min(F.struct("queue_position", "dvd_id")).alias("_first"))
             .groupBy(F.col("_first.dvd_id").alias("dvd_id")).agg(F.count(F.lit(1)).alias("first_choice")))
    out = open_rentals(rental).groupBy("dvd_id").agg(F.count(F.lit(1)).alias("open_rentals"))
    d = dvd.join(queued, "dvd_id", "left").join(first, "dvd_id", "left").join(out, "dvd_id", "left")
    qm = F.coalesce(F.col("queued_members"), F.lit(0))
    return d.select("dvd_id", "on_hand", qm.alias("queued_members"),
                    F.coalesce(F.col("first_choice"), F.lit(0)).alias("first_choice"),
                    F.coalesce(F.col("open_rentals"), F.lit(0)).alias("open_rentals"),
                    F.greatest(F.lit(0), qm - F.col("on_hand")).cast("bigint").alias("shortage"))


def recent_rentals(rental: DataFrame, dvd: DataFrame, n: int = 5) -> DataFrame:
    """Each member's ``n`` newest rentals with the title.

    ``row_number() <= n`` with a constant n lets Spark keep only the top n per
    member in each task before the shuffle (a window group limit), so a heavy
    renter sends n rows per task, not its whole history.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("member_id").orderBy(F.col("rental_id").desc())
    top = (rental.select("member_id", "rental_id", "dvd_id", "request_date")
           .withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n))
    titles = dvd.select("dvd_id", "title")
    return (top.join(titles, "dvd_id", "left")
            .select("member_id", "rental_id", F.col("recency").cast("int"), "dvd_id", "title",
                    "request_date"))


def member_plan_check(members: DataFrame, membership: DataFrame) -> DataFrame:
    """Members whose plan is missing or unknown."""
    known = membership.select(F.col("membership_id").alias("_known"))
    m = members.select("member_id", "membership_id").join(
        known, F.col("membership_id") == F.col("_known"), "left")
    reason = (F.when(F.col("membership_id").isNull(), "no_plan")
              .when(F.col("_known").isNull(), "unknown_plan"))
    return m.select("member_id", "membership_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def queue_validation(queue: DataFrame, members: DataFrame, dvd: DataFrame) -> DataFrame:
    """Queue rows shipping cannot use as they stand, each with its reason.

    One pass over the queue: identical rows are collapsed into counts, the
    first row of each member and title (smallest position, then earliest
    added_at) and the positions shared by several first rows are found with
    windows over those collapsed rows, keyed finely by member and title or by
    member and position, and the flagged copies are expanded again over many
    tasks.
    """
    cols = ["member_id", "dvd_id", "queue_position", "added_at"]
    known_m = members.select(F.col("member_id").alias("_m")).distinct()
    known_d = dvd.select(F.col("dvd_id").alias("_d")).distinct()
    q = (queue.select(*cols)
         .join(known_m, F.col("member_id") == F.col("_m"), "left")
         .join(known_d, F.col("dvd_id") == F.col("_d"), "left"))
    early = (F.when(F.col("dvd_id").isNull(), "null_title")
             .when(F.col("_m").isNull(), "unknown_member")
             .when(F.col("_d").isNull(), "unknown_title"))
    groups = q.withColumn("_early", early).groupBy(*cols, "_early").agg(F.count(F.lit(1)).alias("_n"))
    clean = F.col("_early").isNull()
    spread = F.struct(F.lit(1).alias("k"), F.xxhash64(*cols).alias("a"), F.lit(None).cast("bigint").alias("b"))
    by_pair = Window.partitionBy(F.when(clean, F.struct(F.lit(0).alias("k"), F.col("member_id").alias("a"),
                                                         F.col("dvd_id").alias("b"))).otherwise(spread))
    order = F.struct("queue_position", "added_at")
    g = groups.withColumn("_first", clean & (order == F.min(F.when(clean, order)).over(by_pair)))
    by_position = Window.partitionBy(F.when(F.col("_first"), F.struct(
        F.lit(0).alias("k"), F.col("member_id").alias("a"),
        F.col("queue_position").cast("bigint").alias("b"))).otherwise(spread))
    g = g.withColumn("_at_position", F.count(F.when(F.col("_first"), True)).over(by_position))
    first_reason = F.when(F.col("_first") & (F.col("_at_position") > 1), F.lit("tied_position"))
    parts = F.when(~clean, F.array(F.struct(F.col("_early").alias("reason"), F.col("_n").alias("n")))) \
        .when(F.col("_first"), F.array(
            F.struct(first_reason.alias("reason"), F.lit(1).cast("bigint").alias("n")),
            F.struct(F.lit("repeated_title").alias("reason"), (F.col("_n") - 1).alias("n")))) \
        .otherwise(F.array(F.struct(F.lit("repeated_title").alias("reason"), F.col("_n").alias("n"))))
    rows = (g.select(*cols, F.inline(parts)).where(F.col("reason").isNotNull() & (F.col("n") > 0))
            .withColumnRenamed("n", "_copies"))
    return expand_counts(rows, "_copies").select(*cols, "reason")


def members_waiting_for_stock(allowance: DataFrame, queue: DataFrame, dvd: DataFrame) -> DataFrame:
    """Members who may receive discs and have a queue, but nothing in it is on hand.

    One pass over the queue counts each member's titled rows and finds whether
    any of them is in stock.
    """
    in_stock = dvd.where(F.col("on_hand") >= 1).select(F.col("dvd_id").alias("_stocked")).distinct()
    q = queue.where(F.col("dvd_id").isNotNull()).join(in_stock, F.col("dvd_id") == F.col("_stocked"), "left")
    per_member = q.groupBy("member_id").agg(F.count(F.lit(1)).alias("queued"),
                                            F.count("_stocked").alias("_stocked_rows"))
    return (allowance.where(F.col("allowance") >= 1).select("member_id", "allowance")
            .join(per_member.where(F.col("_stocked_rows") == 0), "member_id")
            .select("member_id", "allowance", "queued"))


def usable_queue(queue: DataFrame, members: DataFrame, dvd: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the queue into rows shipping can use and the flagged rows (with reasons)."""
    flagged = queue_validation(queue, members, dvd)
    cols = ["member_id", "dvd_id", "queue_position", "added_at"]
    # Multiset difference: nulls compare equal and repeated rows are kept.
    usable = queue.select(*cols).exceptAll(flagged.select(*cols))
    return usable, flagged


def allowance_disagreements(members: DataFrame, membership: DataFrame, rental: DataFrame,
                            as_of: str = AS_OF) -> DataFrame:
    """Members whose allowance under the legacy rules differs from the corrected one.

    Shows how many members the legacy rules' defects (its shipping
    window, NULL when nothing is out, NULL for equal limits, negative values)
    actually affect, and how.  Both allowances come from one pass over rentals.
    """
    fixed, compat = _corrected_allowance(), _compat_allowance()
    both = _allowance_inputs(members, membership, rental, as_of).select(
        "member_id", fixed["allowance"].alias("allowance"), compat["allowance"].alias("compat_allowance"),
        fixed["shipped_this_month"].alias("shipped_this_month"),
        compat["shipped_in_window"].alias("shipped_in_window"), fixed["out_now"].alias("out_now"))
    return both.where(~F.col("allowance").eqNullSafe(F.col("compat_allowance")))


def peak_discs_out(dvd: DataFrame, rental: DataFrame) -> DataFrame:
    """Per title: the most discs out at one instant, when first, and the copies to spare at that time.

    A disc is out from its shipment up to its return, so one that comes back as another leaves
    doesn't add to the peak.  Rentals that end no later than they begin don't count.
    """
    peaks = most_at_once(rental, "dvd_id", "shipped_date", "returned_date")
    peak, copies = F.coalesce("peak", F.lit(0)), (F.col("on_hand") + F.col("on_rent")).cast("bigint")
    return dvd.join(peaks, "dvd_id", "left").select(
        "dvd_id", peak.alias("peak_out"), "peak_at", copies.alias("copies"), (copies - peak).alias("spare"))


def plan_fit(members: DataFrame, membership: DataFrame, rental: DataFrame) -> DataFrame:
    """Per member: the cheapest plan that would have allowed all their shipments, and what it saves.

    A plan must allow the member's busiest calendar month and the most discs they had out at one
    instant.  ``saving`` is negative for members who outgrew their plan.
    """
    months = (rental.where(F.col("shipped_date").isNotNull())
              .groupBy("member_id", F.trunc(F.to_date("shipped_date"), "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("member_id").agg(F.max("n").alias("busiest_month")))
    peaks = most_at_once(rental, "member_id", "shipped_date", "returned_date").select("member_id", F.col("peak").alias("peak_out"))
    # The price list, cheapest first: a handful of plans, carried as one value.
    plans = membership.agg(F.sort_array(F.collect_list(F.struct("monthly_fee", "membership_id", "limit_per_month", "dvd_at_time")))).scalar()
    fees = membership.select("membership_id", F.col("monthly_fee").alias("fee"))
    rows = (members.select("member_id", "membership_id").join(months, "member_id", "left").join(peaks, "member_id", "left")
            .join(fees, "membership_id", "left").na.fill(0, ["busiest_month", "peak_out"]).withColumn("plans", plans))
    fits = F.filter("plans", lambda p: (p["limit_per_month"] >= F.col("busiest_month")) & (p["dvd_at_time"] >= F.col("peak_out")))
    return rows.withColumn("best", F.get(fits, 0)).select(
        "member_id", "membership_id", "busiest_month", "peak_out", F.col("best.membership_id").alias("best_membership_id"),
        (F.col("fee") - F.col("best.monthly_fee")).cast("decimal(19,2)").alias("saving"))
