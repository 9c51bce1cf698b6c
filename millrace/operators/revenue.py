"""Revenue reporting over the charges fact table.

A charge's *revenue date* is the calendar date, in a reporting zone, of its
UTC ``charge_date``; daylight-saving changes move the day boundaries.  Every
aggregate here groups on a handful of keys (a date, a customer-month), so
Spark computes partial aggregates before the shuffle and a hot customer never
lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.money import round_whole, thousands_text
from millrace.operators.common import expand_counts
from millrace.functions.timefns import (local_date, ntz_literal, utc_of_local,
                                        weekday_name)

ZONE = "America/Los_Angeles"
# Charge types that count as recurring revenue, matched exactly as stored.
RECURRING_TYPES = ("recurring", "retry")
# Alert expectation: a day with at least HIGH_VOLUME_COUNT charges is a
# high-volume day and is expected to bring HIGH_EXPECTED, else LOW_EXPECTED.
HIGH_VOLUME_COUNT = 5000
HIGH_EXPECTED = 1_000_000
LOW_EXPECTED = 500_000
# Goals quoted in the alert message, for normal and high-volume days.
LOW_GOAL = 550_000
HIGH_GOAL = 1_100_000

CHARGE_COLUMNS = ["charge_id", "charge_date", "charge_type", "revenue",
                  "currency_code", "customer_id", "invoice_id", "loaded_at"]


def matching_charges(charges: DataFrame, types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    """Charges whose type is one of ``types`` exactly; a null type never matches."""
    return charges.where(F.col("charge_type").isin(list(types)))


def with_revenue_date(charges: DataFrame, zone: str = ZONE) -> DataFrame:
    return charges.withColumn("revenue_date", local_date(F.col("charge_date"), zone))


def daily_revenue(charges: DataFrame, zone: str = ZONE,
                  types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    """Per local date: matching rows with a charge id, and summed revenue.

    Repeated rows count each time; revenue is null when all values are null.
    """
    return (with_revenue_date(matching_charges(charges, types), zone)
            .groupBy("revenue_date")
            .agg(F.count("charge_id").alias("orders"),
                 F.sum("revenue").cast("decimal(28,2)").alias("total_revenue")))


def alert_rows(daily: DataFrame, threshold: int = HIGH_VOLUME_COUNT,
               high: int = HIGH_EXPECTED, low: int = LOW_EXPECTED,
               low_goal: int = LOW_GOAL, high_goal: int = HIGH_GOAL) -> DataFrame:
    """Turn daily figures into alert rows with the expectation and a message."""
    revenue = round_whole(F.col("total_revenue"))
    out = (daily
           .select("revenue_date",
                   weekday_name(F.col("revenue_date")).alias("day_of_week"),
                   revenue.alias("revenue"),
                   F.col("orders").alias("count"))
           .withColumn("revenue_text", thousands_text(F.col("revenue")))
           .withColumn("expected",
                       F.when(F.col("count") >= threshold, F.lit(high))
                        .otherwise(F.lit(low)).cast("bigint")))
    message = F.format_string(
        "Revenue for %s %s: %s from %d charges; expected %d "
        f"(goals {low_goal:,} on a normal day, {high_goal:,} on a high-volume day).",
        F.col("day_of_week"), F.date_format("revenue_date", "yyyy-MM-dd"),
        F.coalesce(F.col("revenue_text"), F.lit("n/a")), F.col("count"), F.col("expected"))
    return out.select("revenue_date", "day_of_week", "revenue", "revenue_text",
                      "count", "expected", message.alias("message"))


def target_date(as_of: str, zone: str = ZONE):
    """The local date of ``as_of`` (UTC) minus 24 hours, as a Column."""
    return local_date(ntz_literal(as_of) - F.expr("INTERVAL 24 HOURS"), zone)


def _utc_window_for_date(as_of: str) -> tuple[dt.datetime, dt.datetime]:
    """A UTC range that surely contains every instant of the target date.

    Lets the Parquet scan skip row groups by ``charge_date``; the exact local
    date test is applied after it.  Any zone is within 26 hours of UTC.
    """
    t = dt.datetime.fromisoformat(as_of) - dt.timedelta(hours=24)
    return t - dt.timedelta(hours=52), t + dt.timedelta(hours=52)


def revenue_alert(charges: DataFrame, as_of: str = "2024-07-16 18:00:00",
                  zone: str = ZONE, types: Iterable[str] = RECURRING_TYPES,
                  threshold: int = HIGH_VOLUME_COUNT) -> DataFrame:
    """Yesterday's (in ``zone``) recurring revenue against the expectation.

    One row, or none when no matching charge falls on the target date.
    """
    lo, hi = _utc_window_for_date(as_of)
    near = charges.where((F.col("charge_date") >= ntz_literal(lo.isoformat(sep=" "))) &
                         (F.col("charge_date") < ntz_literal(hi.isoformat(sep=" "))))
    daily = daily_revenue(near, zone, types).where(F.col("revenue_date") == target_date(as_of, zone))
    return alert_rows(daily, threshold=threshold)


def revenue_alert_backfill(charges: DataFrame, zone: str = ZONE,
                           types: Iterable[str] = RECURRING_TYPES,
                           threshold: int = HIGH_VOLUME_COUNT) -> DataFrame:
    """The alert row for every date with matching charges."""
    return alert_rows(daily_revenue(charges, zone, types), threshold=threshold)


def revenue_below_expected(charges: DataFrame, zone: str = ZONE,
                           types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    alerts = revenue_alert_backfill(charges, zone, types)
    return (alerts.where(F.col("revenue").isNotNull() & (F.col("revenue") < F.col("expected")))
            .select("revenue_date", "revenue", "count", "expected",
                    (F.col("expected").cast("decimal(20,0)") - F.col("revenue"))
                    .cast("decimal(21,0)").alias("shortfall")))


def customer_monthly_revenue(charges: DataFrame, zone: str = ZONE,
                             types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    """Per customer and local calendar month: charges, revenue and refunds."""
    return (with_revenue_date(matching_charges(charges, types), zone)
            .withColumn("month", F.trunc("revenue_date", "month"))
            .groupBy("customer_id", "month")
            .agg(F.count("charge_id").alias("orders"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                 F.count(F.when(F.col("revenue") < 0, True)).alias("refunds")))


def month_to_date_revenue(charges: DataFrame, zone: str = ZONE,
                          types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    """Each date's revenue and the running total since the first of its month.

    The window runs over one row per date and month, a table whose size is the
    number of days, not the number of charges.
    """
    daily = daily_revenue(charges, zone, types).withColumn("_month", F.trunc("revenue_date", "month"))
    w = (Window.partitionBy("_month").orderBy("revenue_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "revenue_date",
        F.col("total_revenue").alias("day_revenue"),
        F.sum("total_revenue").over(w).cast("decimal(28,2)").alias("month_to_date"),
        F.sum("orders").over(w).cast("bigint").alias("month_orders"))


def charge_type_mix(charges: DataFrame, zone: str = ZONE) -> DataFrame:
    """Rows and revenue per local date and raw charge type (null is a group)."""
    return (with_revenue_date(charges, zone)
            .groupBy("revenue_date", "charge_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def late_charge_impact(charges: DataFrame, zone: str = ZONE,
                       types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    """How much each day's revenue changed after the day closed.

    A row is on time when it was loaded within 24 hours after the local
    midnight that ends its revenue date.
    """
    df = with_revenue_date(matching_charges(charges, types), zone)
    return (df.withColumn("_on_time", _on_time(zone))
            .groupBy("revenue_date")
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("final_revenue"),
                 F.sum(F.when(F.col("_on_time"), F.col("revenue"))).cast("decimal(28,2)")
                 .alias("on_time_revenue"),
                 F.count(F.when(~F.col("_on_time"), True)).alias("late_rows"),
                 F.sum(F.when(~F.col("_on_time"), F.col("revenue"))).cast("decimal(28,2)")
                 .alias("late_revenue")))


def _on_time(zone: str) -> Column:
    """Loaded within 24 hours after the local midnight that ends the revenue date."""
    day_end_utc = utc_of_local(F.date_add("revenue_date", 1).cast("timestamp_ntz"), zone)
    return F.col("loaded_at") < day_end_utc + F.expr("INTERVAL 24 HOURS")


def late_arrivals_by_load_day(charges: DataFrame, zone: str = ZONE,
                              types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    """Per UTC load date: matching charges loaded, how many arrived after their day closed,
    their revenue and the largest lag in days between revenue date and load date.

    Sizes how long a daily figure must wait before it is final.
    """
    df = with_revenue_date(matching_charges(charges, types), zone) \
        .withColumn("load_date", F.to_date("loaded_at")).withColumn("_late", ~_on_time(zone))
    return df.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_late"), True)).alias("late_rows"),
        F.sum(F.when(F.col("_late"), F.col("revenue"))).cast("decimal(28,2)").alias("late_revenue"),
        F.max(F.when(F.col("_late"), F.datediff("load_date", "revenue_date"))).alias("max_lag_days"))


def top_customers_by_revenue(charges: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most revenue over all charges.

    A top-k report: the final sort keeps only ``n`` rows per partition
    (TakeOrderedAndProject), never a global sort of all customers.
    """
    per_customer = (charges.groupBy("customer_id")
                    .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                         F.count(F.lit(1)).alias("charges"))
                    .where(F.col("revenue").isNotNull()))
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "customer_id", "revenue", "charges")


def daily_paying_customers_approx(charges: DataFrame, zone: str = ZONE,
                                  types: Iterable[str] = RECURRING_TYPES,
                                  lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct paying customers per local date.

    HLL sketches merge map-side, so only one small sketch per date and task
    crosses the shuffle.  At ``lg_config_k=14`` the relative error is about
    0.6% and small sets are counted exactly.
    """
    df = with_revenue_date(matching_charges(charges, types), zone).where(F.col("revenue") > 0)
    return (df.groupBy("revenue_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .cast("bigint").alias("customers")))


def duplicate_charges(charges: DataFrame) -> DataFrame:
    """Charge ids loaded more than once, and whether the copies agree.

    The kept copy is the earliest loaded, ties to the smallest revenue with
    nulls last; ``extra_revenue`` is what the other copies add.
    """
    row = F.struct(*[F.col(c) for c in CHARGE_COLUMNS])
    keep_key = F.struct(F.col("loaded_at"), F.col("revenue").isNull(), F.col("revenue"))
    return (charges.where(F.col("charge_id").isNotNull())
            .groupBy("charge_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                 F.sum("revenue").alias("_total"),
                 F.min_by(F.col("revenue"), keep_key).alias("_kept"))
            .where(F.col("copies") >= 2)
            .select("charge_id", "copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
                    (F.col("_total") - F.coalesce(F.col("_kept"), F.lit(0)))
                    .cast("decimal(28,2)").alias("extra_revenue")))


def charge_quarantine(charges: DataFrame) -> DataFrame:
    """Every charge row with the first quarantine rule that applies, if any.

    Rules, each looking only at rows no earlier rule flagged: null id, null
    revenue, null type, extra copies of a fully repeated row, and ids shared by
    rows that differ.  One scan: identical rows are collapsed into one row with
    a count (a partial aggregate), ids with several distinct clean rows are
    found with a window over those collapsed rows, and every input row is
    emitted again by expanding the counts over many tasks, so a heavily
    repeated row never sits whole in one task.
    """
    cols = CHARGE_COLUMNS
    early = (F.when(F.col("charge_id").isNull(), "null_id")
             .when(F.col("revenue").isNull(), "null_revenue")
             .when(F.col("charge_type").isNull(), "null_type"))
    groups = charges.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_early", early)
    # Flagged rows are spread by a hash of the row rather than all sharing the null id.
    key = F.when(F.col("_early").isNull(), F.struct(F.lit(0).alias("k"), F.col("charge_id").alias("v"))) \
        .otherwise(F.struct(F.lit(1).alias("k"), F.xxhash64(*cols).alias("v")))
    variants = F.count(F.when(F.col("_early").isNull(), True)).over(Window.partitionBy(key))
    judged = groups.withColumn("_variants", variants)
    first_reason = F.coalesce(F.col("_early"), F.when(F.col("_variants") > 1, F.lit("conflicting_id")))
    copies_reason = F.coalesce(F.col("_early"), F.lit("duplicate"))
    parts = F.array(
        F.struct(first_reason.alias("reason"), F.lit(1).cast("bigint").alias("n")),
        F.struct(copies_reason.alias("reason"), (F.col("_n") - 1).alias("n")))
    rows = judged.select(*cols, F.inline(parts)).withColumnRenamed("n", "_copies")
    out = expand_counts(rows, "_copies")
    return out.select(*cols, "reason", F.col("reason").isNotNull().alias("quarantined"))


def charge_currency_variants(charges: DataFrame) -> DataFrame:
    """Currency codes as stored, grouped by their upper-case trimmed form.

    A code with several spellings ('usd', 'USD ') splits revenue between
    groups in any report that groups by the raw value.
    """
    return (charges.withColumn("currency", F.upper(F.trim(F.col("currency_code"))))
            .groupBy("currency")
            .agg(F.count_distinct("currency_code").alias("spellings"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def revenue_movements(charges: DataFrame, zone: str = ZONE, types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    """Per month, customers and revenue by how their revenue compares with the month before.

    A customer is active with revenue above 0.  Each month with revenue counts twice: as the month itself and as
    the one before the next, so gaps need no row per customer and empty month.  Customers without
    revenue in both months are left out.
    """
    monthly = (customer_monthly_revenue(charges, zone, types)
               .select("customer_id", "month", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    zero = F.lit(0).cast("decimal(28,2)")
    sides = F.array(F.struct("month", F.col("revenue").alias("now"), zero.alias("before"), F.lit(True).alias("seen")),
                    F.struct(F.add_months("month", 1).alias("month"), zero.alias("now"), F.col("revenue").alias("before"), F.lit(False).alias("seen")))
    pairs = (monthly.select("customer_id", F.inline(sides)).groupBy("customer_id", "month")
             .agg(F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("seen").alias("seen")))
    # One row per customer and month: this window is as short as the history is long in months.
    first = F.min(F.when(F.col("now") > 0, F.col("month"))).over(Window.partitionBy("customer_id"))
    active, was = F.col("now") > 0, F.col("before") > 0
    kind = (F.when(active & ~was, F.when(F.col("month") == F.col("first"), "new").otherwise("returning"))
            .when(~active & was, "lost")
            .when(~active, F.when((F.col("now") != 0) | (F.col("before") != 0), "inactive"))
            .when(F.col("now") > F.col("before"), "grown").when(F.col("now") < F.col("before"), "shrunk").otherwise("same"))
    moves = (pairs.withColumn("first", first).groupBy("month", kind.alias("kind"))
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("before").cast("decimal(28,2)").alias("previous_revenue"),
                  F.sum("now").cast("decimal(28,2)").alias("revenue"), F.max("seen").alias("seen")))
    last = F.max(F.when(F.col("seen"), F.col("month"))).over(Window.partitionBy())  # a few rows per month by now
    return (moves.withColumn("last", last).where((F.col("month") <= F.col("last")) & F.col("kind").isNotNull())
            .select("month", "kind", "customers", "previous_revenue", "revenue",
                    (F.col("revenue") - F.col("previous_revenue")).cast("decimal(29,2)").alias("change")))


def revenue_cohorts(charges: DataFrame, zone: str = ZONE, types: Iterable[str] = RECURRING_TYPES) -> DataFrame:
    """Per month of first payment and later month: customers who still pay, and the cohort's revenue.

    A customer's cohort is the first month with revenue above 0.  Every month up to the last one
    with charges has a row, also when nobody pays.
    """
    monthly = customer_monthly_revenue(charges, zone, types).select("customer_id", "month", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    cohort = F.min(F.when(F.col("revenue") > 0, F.col("month"))).over(Window.partitionBy("customer_id"))
    sums = (monthly.withColumn("cohort", cohort).groupBy("cohort", "month")
            .agg(F.count(F.when(F.col("revenue") > 0, True)).alias("paying"), F.sum("revenue").alias("revenue")))
    # From here on there is one row per cohort and month, whatever the number of customers.
    known = (sums.withColumn("last", F.max("month").over(Window.partitionBy())).where("cohort is not null and month >= cohort")
             .groupBy("cohort").agg(F.max("last").alias("last"), F.map_from_entries(F.collect_list(F.struct(
                 "month", F.struct("paying", "revenue")))).alias("months")))
    size = F.col("months")[F.col("cohort")]["paying"]
    rows = known.select("cohort", size.alias("customers"), "months",
                        F.posexplode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month_no", "month"))
    month = F.try_element_at("months", F.col("month"))
    rows = rows.select("cohort", "month", F.col("month_no").cast("int").alias("month_no"), "customers", F.coalesce(month["paying"], F.lit(0)).alias("paying"),
                       F.coalesce(month["revenue"], F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    to_date = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    return rows.select("cohort", "month", "month_no", "customers", "paying", (F.col("paying") / F.col("customers")).alias("retention"),
                       "revenue", to_date.cast("decimal(28,2)").alias("revenue_to_date"))
