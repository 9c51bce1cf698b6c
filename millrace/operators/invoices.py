"""The invoice mart and the reports built on synced billing tables.

The mart attaches each invoice's document-level coupons.  An invoice with k
matching coupons gives k rows (one row when it has none); soft-deleted rows of
either table are kept.  Epoch columns become UTC timestamps and integer cents
become exact currency decimals.  The join is an equi-join on the invoice id,
which is unique, so it shuffles both sides once by id and cannot skew on the
hot customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.money import cents_to_currency, sum_cents
from millrace.functions.timefns import epoch_millis_to_ts, epoch_seconds_to_ts, month_start, ntz_literal
from millrace.operators.common import cut_into_ranges

# Columns the sync connector adds; the mart leaves them out.
CONNECTOR_COLUMNS = ("_fivetran_synced", "_fivetran_deleted", "_fivetran_id")
COUPON_TYPE = "document_level_coupon"

MART_COLUMNS = [
    "id", "created_date", "generated_at_date", "due_date", "paid_at_date", "updated_date",
    "customer_id", "status", "amount_due", "amount_to_collect", "amount_adjusted", "subtotal",
    "discount", "credits_applied", "total", "amount_paid", "discount_type", "new_sales_amount",
    "first_invoice", "recurring", "channel", "currency_code", "deleted", "exchange_rate",
    "has_advance_charges", "is_gifted", "net_term_days", "subscription_id", "term_finalized",
    "write_off_amount", "resource_version",
]


def star_except(df: DataFrame, names) -> DataFrame:
    """All columns except ``names`` (missing names are ignored)."""
    return df.drop(*[n for n in names if n in df.columns])


def document_coupons(discounts: DataFrame) -> DataFrame:
    """Discount rows that count as document-level coupons on an invoice."""
    return discounts.where(F.col("entity_id").isNotNull() &
                           (F.col("entity_type") == F.lit(COUPON_TYPE)))


def attach_coupons(invoices: DataFrame, discounts: DataFrame,
                   discount_cols: tuple[str, ...] = ("amount", "discount_type")) -> DataFrame:
    """Left join of invoices to their coupons; unmatched invoices stay once."""
    coupons = document_coupons(discounts).select(
        F.col("invoice_id").alias("_d_invoice_id"), *[F.col(c).alias(f"_d_{c}") for c in discount_cols])
    return invoices.join(coupons, invoices["id"] == coupons["_d_invoice_id"], "left")


def mart_projection() -> list[Column]:
    """The mart's 31 columns from an invoice joined to its coupon."""
    c = F.col
    return [
        c("id"),
        epoch_seconds_to_ts(c("date")).alias("created_date"),
        epoch_seconds_to_ts(c("generated_at")).alias("generated_at_date"),
        epoch_seconds_to_ts(c("due_date")).alias("due_date"),
        epoch_seconds_to_ts(c("paid_at")).alias("paid_at_date"),
        epoch_seconds_to_ts(c("updated_at")).alias("updated_date"),
        c("customer_id"), c("status"),
        cents_to_currency(c("amount_due")).alias("amount_due"),
        cents_to_currency(c("amount_to_collect")).alias("amount_to_collect"),
        cents_to_currency(c("amount_adjusted")).alias("amount_adjusted"),
        cents_to_currency(c("sub_total")).alias("subtotal"),
        cents_to_currency(c("_d_amount")).alias("discount"),
        cents_to_currency(c("credits_applied")).alias("credits_applied"),
        cents_to_currency(c("total")).alias("total"),
        cents_to_currency(c("amount_paid")).alias("amount_paid"),
        c("_d_discount_type").alias("discount_type"),
        cents_to_currency(c("new_sales_amount")).alias("new_sales_amount"),
        c("first_invoice"), c("recurring"), c("channel"), c("currency_code"), c("deleted"),
        c("exchange_rate"), c("has_advance_charges"), c("is_gifted"), c("net_term_days"),
        c("subscription_id"), c("term_finalized"),
        c("write_off_amount"),  # kept in cents, as the mart has always published it
        epoch_millis_to_ts(c("resource_version")).alias("resource_version"),
    ]


def invoice_mart(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Invoices with document-level coupons, epochs as timestamps, cents as currency."""
    inv = star_except(invoices, CONNECTOR_COLUMNS)
    return attach_coupons(inv, discounts).select(*mart_projection())


def invoice_discount_totals(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per invoice, its coupons counted and summed, without the mart's fan-out.

    Coupons are summed per invoice id first (a partial aggregate), so the join
    to invoices is one row to one row.
    """
    per_invoice = (document_coupons(discounts).groupBy("invoice_id")
                   .agg(F.count(F.lit(1)).alias("coupons"),
                        sum_cents(F.col("amount"), 19).alias("discount")))
    return (invoices.select("id")
            .join(per_invoice, F.col("id") == F.col("invoice_id"), "left")
            .select("id",
                    F.coalesce(F.col("coupons"), F.lit(0)).cast("bigint").alias("coupons"),
                    F.col("discount"),
                    F.greatest(F.coalesce(F.col("coupons"), F.lit(0)), F.lit(1))
                    .cast("bigint").alias("mart_rows")))


def _live(invoices: DataFrame) -> DataFrame:
    """Rows the connector has not soft-deleted."""
    return invoices.where(~F.coalesce(F.col("_fivetran_deleted"), F.lit(False)))


def daily_billing_summary(invoices: DataFrame) -> DataFrame:
    """Invoices created per UTC day and currency, with billed, paid and due amounts."""
    return (_live(invoices)
            .withColumn("created_day", F.to_date(epoch_seconds_to_ts(F.col("date"))))
            .groupBy("created_day", "currency_code")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 sum_cents(F.col("total")).alias("total"),
                 sum_cents(F.col("amount_paid")).alias("amount_paid"),
                 sum_cents(F.col("amount_due")).alias("amount_due")))


OVERDUE_STATUSES = ("payment_due", "not_paid")


def overdue_invoices(invoices: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Per customer and currency, unpaid invoices past due at ``as_of``."""
    as_of_epoch = F.lit(int(dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc).timestamp()))
    overdue = invoices.where(
        F.col("status").isin(list(OVERDUE_STATUSES)) & (F.col("amount_due") > 0) &
        F.col("due_date").isNotNull() & (F.col("due_date") < as_of_epoch) &
        ~F.coalesce(F.col("deleted"), F.lit(False)) &
        ~F.coalesce(F.col("_fivetran_deleted"), F.lit(False)))
    return (overdue.groupBy("customer_id", "currency_code")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 sum_cents(F.col("amount_due")).alias("amount_due"),
                 F.min("due_date").alias("_oldest"))
            .select("customer_id", "currency_code", "invoices", "amount_due",
                    epoch_seconds_to_ts(F.col("_oldest")).alias("oldest_due"),
                    F.floor((as_of_epoch - F.col("_oldest")) / F.lit(86400)).cast("int")
                    .alias("max_days_overdue")))


def customer_monthly_paid(invoices: DataFrame) -> DataFrame:
    """Amount each customer paid per UTC calendar month and currency."""
    return (_live(invoices).where(F.col("paid_at").isNotNull())
            .withColumn("paid_month", month_start(epoch_seconds_to_ts(F.col("paid_at"))))
            .groupBy("customer_id", "paid_month", "currency_code")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 sum_cents(F.col("amount_paid")).alias("amount_paid")))


def discount_type_summary(discounts: DataFrame) -> DataFrame:
    """Usage per entity type, discount type and coupon code, orphans included."""
    live = discounts.where(~F.coalesce(F.col("_fivetran_deleted"), F.lit(False)))
    return (live.groupBy("entity_type", "discount_type", "entity_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("invoice_id").alias("invoices"),
                 sum_cents(F.col("amount")).alias("amount")))


def monthly_invoiced_customers_approx(invoices: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers invoiced per UTC month (HLL sketches)."""
    return (_live(invoices)
            .withColumn("month", month_start(epoch_seconds_to_ts(F.col("date"))))
            .groupBy("month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .cast("bigint").alias("customers")))


def invoice_charge_reconciliation(invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """What each invoice says was paid against the charges that reference it.

    Charges are reduced to one row per invoice id before the full outer join,
    so only per-invoice totals cross the shuffle.
    """
    charged = (charges.where(F.col("invoice_id").isNotNull())
               .groupBy("invoice_id")
               .agg(F.count(F.lit(1)).alias("charges"),
                    F.sum("revenue").cast("decimal(28,2)").alias("charged")))
    paid = invoices.select(F.col("id").alias("_inv_id"),
                           cents_to_currency(F.col("amount_paid")).alias("amount_paid"))
    joined = paid.join(charged, paid["_inv_id"] == charged["invoice_id"], "full_outer")
    return joined.select(
        F.coalesce(F.col("_inv_id"), F.col("invoice_id")).alias("id"),
        F.col("_inv_id").isNotNull().alias("in_invoice"),
        F.col("amount_paid"),
        F.coalesce(F.col("charges"), F.lit(0)).cast("bigint").alias("charges"),
        F.col("charged"),
        (F.col("charged") - F.col("amount_paid")).cast("decimal(29,2)").alias("difference"))


def soft_deleted_in_mart(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Mart rows that come from soft-deleted invoices or coupons."""
    joined = attach_coupons(invoices, discounts, ("_fivetran_id", "_fivetran_deleted"))
    return (joined.where(F.coalesce(F.col("_fivetran_deleted"), F.lit(False)) |
                         F.coalesce(F.col("_d__fivetran_deleted"), F.lit(False)))
            .select("id", F.col("_d__fivetran_id").alias("discount_row_id"), "customer_id",
                    F.col("_fivetran_deleted").alias("invoice_deleted"),
                    F.col("_d__fivetran_deleted").alias("discount_deleted")))


def latest_invoice_versions(invoices: DataFrame) -> DataFrame:
    """One row per invoice id: greatest resource_version, then latest sync."""
    order = F.struct(F.col("resource_version"), F.col("_fivetran_synced"))
    row = F.struct(*[F.col(c) for c in invoices.columns if c != "id"])
    return (invoices.groupBy("id").agg(F.max_by(row, order).alias("_r"))
            .select("id", *[F.col(f"_r.{c}").alias(c) for c in invoices.columns if c != "id"])
            .select(*invoices.columns))


def merge_mart(mart: DataFrame, batch: DataFrame, discounts: DataFrame) -> DataFrame:
    """Replace the mart rows of every invoice in ``batch`` by its fresh mart rows.

    Rows of other invoices pass through untouched; applying the same batch
    again gives the same table.  An incoming invoice older (by
    resource_version) than the mart's current rows is ignored.
    """
    latest = latest_invoice_versions(batch)
    current = (mart.groupBy("id").agg(F.max("resource_version").alias("_cur_version")))
    fresh = (latest.join(current, "id", "left")
             .where(F.col("_cur_version").isNull() |
                    (epoch_millis_to_ts(F.col("resource_version")) >= F.col("_cur_version")))
             .drop("_cur_version"))
    replaced_ids = fresh.select(F.col("id").alias("_rid"))
    kept = mart.join(replaced_ids, mart["id"] == replaced_ids["_rid"], "left_anti")
    return kept.unionByName(invoice_mart(fresh, discounts)).select(*MART_COLUMNS)


def versioned_invoices(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Each invoice row with all its coupons in one array, ready for a log of versions.

    Works on a streaming ``invoices`` joined to a static ``discounts``.
    """
    coupons = (document_coupons(discounts).groupBy(F.col("invoice_id").alias("_of"))
               .agg(F.collect_list(F.struct(F.col("amount").alias("_d_amount"),
                                            F.col("discount_type").alias("_d_discount_type"))).alias("_coupons")))
    return invoices.join(coupons, F.col("id") == F.col("_of"), "left").drop("_of")


def current_mart(log: DataFrame) -> DataFrame:
    """The mart from a log of versioned invoices: one latest row per id, however often it was delivered."""
    latest = log.groupBy("id").agg(F.max_by(F.struct(*[c for c in log.columns if c != "id"]),
                                            F.struct("resource_version", "_fivetran_synced")).alias("_r"))
    return (latest.select("id", "_r.*").select("*", F.explode_outer("_coupons").alias("_c")).select("*", "_c.*")
            .select(*mart_projection()))


def invoice_coupon_fanout(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Invoices whose mart rows multiply because several document-level coupons match.

    ``inflated_total`` is what summing ``total`` over the mart gives for the
    invoice; ``total`` is the invoice's own amount.
    """
    per_invoice = (document_coupons(discounts).groupBy("invoice_id")
                   .agg(F.count(F.lit(1)).alias("coupons"), sum_cents(F.col("amount"), 19).alias("discount"))
                   .where(F.col("coupons") >= 2))
    return (invoices.join(per_invoice, F.col("id") == F.col("invoice_id"))
            .select("id", "customer_id", "coupons", "discount",
                    cents_to_currency(F.col("total")).alias("total"),
                    (cents_to_currency(F.col("total"), 28) * F.col("coupons")).cast("decimal(28,2)")
                    .alias("inflated_total")))


def charges_in_base_currency(charges: DataFrame, invoices: DataFrame) -> DataFrame:
    """All charges with the exchange rate last known when each was made, and their revenue at that rate.

    A rate is known from the date of an invoice in its currency until the next one; of invoices with one date
    the greatest id counts.  Charges before a currency's first invoice have no rate.  Case and blanks
    around currency codes don't matter.

    Charges and rates are laid out together by currency and time and cut into ranges, so the one currency of
    most charges is spread over all tasks.  Only the last rate of each range is carried on to those after it.
    """
    code, rate = F.upper(F.trim("currency_code")).alias("_code"), F.col("exchange_rate")
    known = invoices.where((rate > 0) & ~F.isnan(rate) & (rate != float("inf")))
    rates = known.groupBy(code, epoch_seconds_to_ts(F.col("date")).alias("_at")).agg(F.max_by("exchange_rate", "id").alias("_rate"))
    made = charges.select(code, F.col("charge_date").alias("_at"), F.struct(*charges.columns).alias("_charge"))
    ranged = cut_into_ranges(made.unionByName(rates, allowMissingColumns=True), "_code", [F.col("_at"), F.col("_rate").isNull()])
    in_range = Window.partitionBy("_code", "_range").orderBy("_at", F.col("_rate").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_code").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_code", "_range").agg(F.max_by("_rate", F.when(F.col("_rate").isNotNull(), F.col("_at"))).alias("_last"))
               .select("_code", "_range", F.last("_last", ignorenulls=True).over(before).alias("_carried")))
    # One row per range and currency, whatever the number of charges.
    latest = F.coalesce(F.last("_rate", ignorenulls=True).over(in_range), F.col("_carried"))
    return (ranged.join(F.broadcast(carried), ["_code", "_range"], "left").withColumn("exchange_rate", latest)
            .where(F.col("_charge").isNotNull())
            .select("_charge.*", "exchange_rate", (F.col("_charge.revenue").cast("double") * F.col("exchange_rate")).alias("base_revenue")))


def coupon_customer_value(invoices: DataFrame, discounts: DataFrame, charges: DataFrame, as_of: str = "2025-01-01 00:00:00",
                          days: int = 90) -> DataFrame:
    """Per coupon of customers' first invoices: how many came with it, what it cost and what they paid in ``days`` days.

    Customers without a coupon are compared under a null coupon, those with several count under each.  Only
    customers whose first invoice is at least ``days`` days older than ``as_of`` take part.  Revenue is that of all
    charges in the first invoice's currency.  Charges are summed per customer before coupons multiply them.
    """
    span = F.expr(f"INTERVAL {days} DAYS")
    first = (invoices.groupBy("customer_id").agg(F.min_by(F.struct("id", "currency_code", "date"), F.struct("date", "id")).alias("_i"))
             .select("customer_id", "_i.id", "_i.currency_code", epoch_seconds_to_ts(F.col("_i.date")).alias("_start"))
             .where(F.col("_start") + span <= ntz_literal(as_of)))
    paid = (charges.select("customer_id", "currency_code", "charge_date", "revenue").join(first.drop("id"), ["customer_id", "currency_code"])
            .where((F.col("charge_date") >= F.col("_start")) & (F.col("charge_date") < F.col("_start") + span))
            .groupBy("customer_id").agg(F.sum("revenue").alias("revenue")))
    coupons = (attach_coupons(first, discounts, ("entity_id", "amount")).groupBy("customer_id", "currency_code", F.col("_d_entity_id").alias("coupon"))
               .agg(F.sum(F.col("_d_amount").cast("decimal(20,0)")).alias("cents")))
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)")
    return (coupons.join(paid, "customer_id", "left").groupBy("coupon", "currency_code")
            .agg(F.count(F.lit(1)).alias("customers"), (F.coalesce(F.sum("cents"), F.lit(0)) / 100).cast("decimal(22,2)").alias("discount"),
                 revenue.alias("revenue"))
            .withColumn("revenue_per_customer", F.col("revenue").cast("double") / F.col("customers")))
