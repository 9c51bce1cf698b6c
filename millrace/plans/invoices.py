"""Invoice jobs over ``invoice``, ``invoice_discount`` and ``charges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import invoices as inv
from millrace.sources.sinks import materialize_table, read_latest, write_version
from millrace.sources.tables import read_table


def invoice_mart(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with document-level coupons, epochs as timestamps, cents as currency."""
    return inv.invoice_mart(read_table(spark, root, "invoice"), read_table(spark, root, "invoice_discount"))


def build_invoice_mart(spark: SparkSession, root: str, schema: str = "billing",
                       name: str = "invoices") -> str:
    """Rebuild the mart in full as ``schema.name`` in the catalog."""
    return materialize_table(invoice_mart(spark, root), schema, name)


def refresh_invoice_mart(spark: SparkSession, mart_base: str, batch: DataFrame,
                         discounts: DataFrame) -> str:
    """Merge a sync batch into the versioned mart at ``mart_base``.

    The merged mart is written as a new version, so readers switch from the old
    table to the new one in a single step.
    """
    merged = inv.merge_mart(read_latest(spark, mart_base), batch, discounts)
    return write_version(merged, mart_base)


def charges_in_base_currency(spark: SparkSession, root: str) -> DataFrame:
    """Every charge at the exchange rate last invoiced in its currency before it was made."""
    return inv.charges_in_base_currency(read_table(spark, root, "charges"), read_table(spark, root, "invoice"))


def coupon_customer_value(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """What customers won with each coupon paid in their first 90 days, beside those who came without."""
    return inv.coupon_customer_value(*(read_table(spark, root, name) for name in ("invoice", "invoice_discount", "charges")), as_of)


def invoice_discount_totals(spark: SparkSession, root: str) -> DataFrame:
    """Coupons counted and summed per invoice."""
    return inv.invoice_discount_totals(read_table(spark, root, "invoice"),
                                       read_table(spark, root, "invoice_discount"))


def daily_billing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Invoices created per UTC day and currency."""
    return inv.daily_billing_summary(read_table(spark, root, "invoice"))


def overdue_invoices(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Unpaid invoices past due, per customer and currency."""
    return inv.overdue_invoices(read_table(spark, root, "invoice"), as_of)


def customer_monthly_paid(spark: SparkSession, root: str) -> DataFrame:
    """Amount paid per customer, UTC month and currency."""
    return inv.customer_monthly_paid(read_table(spark, root, "invoice"))


def discount_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Discount usage per entity type, discount type and coupon code."""
    return inv.discount_type_summary(read_table(spark, root, "invoice_discount"))


def monthly_invoiced_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers invoiced per month."""
    return inv.monthly_invoiced_customers_approx(read_table(spark, root, "invoice"))


def invoice_charge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Invoice amount paid against the charges that reference it."""
    return inv.invoice_charge_reconciliation(read_table(spark, root, "invoice"),
                                             read_table(spark, root, "charges"))


def soft_deleted_in_mart(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows from soft-deleted invoices or coupons."""
    return inv.soft_deleted_in_mart(read_table(spark, root, "invoice"),
                                    read_table(spark, root, "invoice_discount"))


def invoice_coupon_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with several document-level coupons and the total the mart inflates to."""
    return inv.invoice_coupon_fanout(read_table(spark, root, "invoice"), read_table(spark, root, "invoice_discount"))


def _ts(col: str) -> str:
    return f"CAST(to_timestamp({col}) AT TIME ZONE 'UTC' AS TIMESTAMP)"


def _cur(col: str, p: int = 19) -> str:
    return f"CAST(CAST({col} AS DECIMAL({p},0)) / 100 AS DECIMAL({p},2))"


INVOICE_MART_SQL = f"""
SELECT i.id, {_ts('i.date')} AS created_date, {_ts('i.generated_at')} AS generated_at_date,
       {_ts('i.due_date')} AS due_date, {_ts('i.paid_at')} AS paid_at_date,
       {_ts('i.updated_at')} AS updated_date, i.customer_id, i.status,
       {_cur('i.amount_due')} AS amount_due, {_cur('i.amount_to_collect')} AS amount_to_collect,
       {_cur('i.amount_adjusted')} AS amount_adjusted, {_cur('i.sub_total')} AS subtotal,
       {_cur('d.amount')} AS discount, {_cur('i.credits_applied')} AS credits_applied,
       {_cur('i.total')} AS total, {_cur('i.amount_paid')} AS amount_paid,
       d.discount_type, {_cur('i.new_sales_amount')} AS new_sales_amount,
       i.first_invoice, i.recurring, i.channel, i.currency_code, i.deleted, i.exchange_rate,
       i.has_advance_charges, i.is_gifted, i.net_term_days, i.subscription_id, i.term_finalized,
       i.write_off_amount,
       CAST(epoch_ms(i.resource_version) AS TIMESTAMP) AS resource_version
FROM invoice i
LEFT JOIN invoice_discount d
  ON d.invoice_id = i.id AND d.entity_id IS NOT NULL AND d.entity_type = 'document_level_coupon'
"""

INVOICE_DISCOUNT_TOTALS_SQL = f"""
SELECT i.id, COUNT(d.invoice_id) AS coupons,
       CAST(SUM(CAST(d.amount AS DECIMAL(20,0))) / 100 AS DECIMAL(19,2)) AS discount,
       GREATEST(COUNT(d.invoice_id), 1) AS mart_rows
FROM invoice i
LEFT JOIN invoice_discount d
  ON d.invoice_id = i.id AND d.entity_id IS NOT NULL AND d.entity_type = 'document_level_coupon'
GROUP BY i.id
"""

DAILY_BILLING_SUMMARY_SQL = f"""
SELECT CAST({_ts('date')} AS DATE) AS created_day, currency_code, COUNT(*) AS invoices,
       CAST(SUM(CAST(total AS DECIMAL(20,0))) / 100 AS DECIMAL(22,2)) AS total,
       CAST(SUM(CAST(amount_paid AS DECIMAL(20,0))) / 100 AS DECIMAL(22,2)) AS amount_paid,
       CAST(SUM(CAST(amount_due AS DECIMAL(20,0))) / 100 AS DECIMAL(22,2)) AS amount_due
FROM invoice WHERE NOT _fivetran_deleted
GROUP BY 1, 2
"""

OVERDUE_INVOICES_SQL = f"""
SELECT customer_id, currency_code, COUNT(*) AS invoices,
       CAST(SUM(CAST(amount_due AS DECIMAL(20,0))) / 100 AS DECIMAL(22,2)) AS amount_due,
       {_ts('MIN(due_date)')} AS oldest_due,
       CAST(floor((epoch(TIMESTAMP '2025-01-01 00:00:00') - MIN(due_date)) / 86400) AS INTEGER)
         AS max_days_overdue
FROM invoice
WHERE status IN ('payment_due', 'not_paid') AND amount_due > 0 AND due_date IS NOT NULL
  AND due_date < epoch(TIMESTAMP '2025-01-01 00:00:00')
  AND NOT deleted AND NOT _fivetran_deleted
GROUP BY 1, 2
"""

CUSTOMER_MONTHLY_PAID_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', {_ts('paid_at')}) AS DATE) AS paid_month,
       currency_code, COUNT(*) AS invoices,
       CAST(SUM(CAST(amount_paid AS DECIMAL(20,0))) / 100 AS DECIMAL(22,2)) AS amount_paid
FROM invoice WHERE paid_at IS NOT NULL AND NOT _fivetran_deleted
GROUP BY 1, 2, 3
"""

DISCOUNT_TYPE_SUMMARY_SQL = """
SELECT entity_type, discount_type, entity_id, COUNT(*) AS rows,
       COUNT(DISTINCT invoice_id) AS invoices,
       CAST(SUM(CAST(amount AS DECIMAL(20,0))) / 100 AS DECIMAL(22,2)) AS amount
FROM invoice_discount WHERE NOT _fivetran_deleted
GROUP BY 1, 2, 3
"""

INVOICE_CHARGE_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT invoice_id, COUNT(*) AS charges, CAST(SUM(revenue) AS DECIMAL(28,2)) AS charged
  FROM charges WHERE invoice_id IS NOT NULL GROUP BY 1
)
SELECT COALESCE(i.id, c.invoice_id) AS id, i.id IS NOT NULL AS in_invoice,
       {_cur('i.amount_paid')} AS amount_paid, COALESCE(c.charges, 0) AS charges, c.charged,
       CAST(c.charged - {_cur('i.amount_paid')} AS DECIMAL(29,2)) AS difference
FROM invoice i FULL OUTER JOIN c ON c.invoice_id = i.id
"""

SOFT_DELETED_IN_MART_SQL = """
SELECT i.id, d._fivetran_id AS discount_row_id, i.customer_id,
       i._fivetran_deleted AS invoice_deleted, d._fivetran_deleted AS discount_deleted
FROM invoice i
LEFT JOIN invoice_discount d
  ON d.invoice_id = i.id AND d.entity_id IS NOT NULL AND d.entity_type = 'document_level_coupon'
WHERE i._fivetran_deleted OR COALESCE(d._fivetran_deleted, FALSE)
"""

INVOICE_COUPON_FANOUT_SQL = """
WITH d AS (
  SELECT invoice_id, COUNT(*) AS coupons,
         CAST(SUM(CAST(amount AS DECIMAL(20,0))) / 100 AS DECIMAL(19,2)) AS discount
  FROM invoice_discount WHERE entity_id IS NOT NULL AND entity_type = 'document_level_coupon'
  GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT i.id, i.customer_id, d.coupons, d.discount,
       CAST(CAST(i.total AS DECIMAL(19,0)) / 100 AS DECIMAL(19,2)) AS total,
       CAST(CAST(CAST(i.total AS DECIMAL(28,0)) / 100 AS DECIMAL(28,2)) * d.coupons AS DECIMAL(28,2))
         AS inflated_total
FROM invoice i JOIN d ON d.invoice_id = i.id
"""

CHARGES_IN_BASE_CURRENCY_SQL = """
WITH r AS (
  SELECT upper(trim(currency_code)) AS code, make_timestamp(date * 1000000) AS since, arg_max(exchange_rate, id) AS exchange_rate
  FROM invoice WHERE exchange_rate > 0 AND isfinite(exchange_rate) GROUP BY 1, 2
)
SELECT c.*, r.exchange_rate, CAST(c.revenue AS DOUBLE) * r.exchange_rate AS base_revenue
FROM charges c ASOF LEFT JOIN r ON upper(trim(c.currency_code)) = r.code AND c.charge_date >= r.since
"""

COUPON_CUSTOMER_VALUE_SQL = """
WITH f AS (
  SELECT customer_id, id, currency_code, make_timestamp(date * 1000000) AS since FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY date, id) AS nth FROM invoice) i
  WHERE nth = 1 AND make_timestamp(date * 1000000) + INTERVAL 90 DAY <= TIMESTAMP '2025-01-01'
), k AS (
  SELECT f.customer_id, f.currency_code, f.since, d.entity_id AS coupon, SUM(d.amount) AS cents
  FROM f LEFT JOIN invoice_discount d ON d.invoice_id = f.id AND d.entity_id IS NOT NULL AND d.entity_type = 'document_level_coupon'
  GROUP BY ALL
), v AS (
  SELECT k.*, (SELECT SUM(revenue) FROM charges c WHERE c.customer_id = k.customer_id AND c.currency_code = k.currency_code
               AND c.charge_date >= k.since AND c.charge_date < k.since + INTERVAL 90 DAY) AS revenue
  FROM k
)
SELECT coupon, currency_code, COUNT(*) AS customers, CAST(COALESCE(SUM(cents), 0) / 100 AS DECIMAL(22,2)) AS discount,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue, COALESCE(SUM(revenue), 0)::DOUBLE / COUNT(*) AS revenue_per_customer
FROM v GROUP BY 1, 2
"""
