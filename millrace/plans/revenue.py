"""Revenue jobs over ``charges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import revenue as rev
from millrace.sources.sinks import append_once, write_split
from millrace.sources.tables import read_table


def _charges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "charges")


def deliver_alert(spark: SparkSession, root: str, alerts_path: str,
                  as_of: str = "2024-07-16 18:00:00") -> int:
    """Append yesterday's alert row to the alerts table (once per revenue date)."""
    return append_once(revenue_alert(spark, root, as_of), alerts_path, ["revenue_date"])


def split_quarantine(spark: SparkSession, root: str, accepted_path: str, quarantined_path: str):
    """Write charges fit for reporting and quarantined charges to separate tables."""
    return write_split(charge_quarantine(spark, root), "quarantined", accepted_path, quarantined_path)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Charge count and revenue per Pacific-time date for recurring charges."""
    return rev.daily_revenue(_charges(spark, root))


def revenue_alert(spark: SparkSession, root: str, as_of: str = "2024-07-16 18:00:00") -> DataFrame:
    """Yesterday's Pacific-time recurring revenue against the expectation."""
    return rev.revenue_alert(_charges(spark, root), as_of=as_of)


def revenue_alert_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The alert row for every past date."""
    return rev.revenue_alert_backfill(_charges(spark, root))


def revenue_below_expected(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose rounded revenue fell short of the expectation."""
    return rev.revenue_below_expected(_charges(spark, root))


def customer_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, charges and refunds per customer and Pacific-time month."""
    return rev.customer_monthly_revenue(_charges(spark, root))


def month_to_date_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each date's revenue and its month-to-date running total."""
    return rev.month_to_date_revenue(_charges(spark, root))


def charge_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue per date and raw charge type."""
    return rev.charge_type_mix(_charges(spark, root))


def late_charge_impact(spark: SparkSession, root: str) -> DataFrame:
    """Revenue that arrived after each day closed."""
    return rev.late_charge_impact(_charges(spark, root))


def late_arrivals_by_load_day(spark: SparkSession, root: str) -> DataFrame:
    """Charges per load date that arrived after their day closed, and how late."""
    return rev.late_arrivals_by_load_day(_charges(spark, root))


def duplicate_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charge ids loaded more than once."""
    return rev.duplicate_charges(_charges(spark, root))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the most revenue."""
    return rev.top_customers_by_revenue(_charges(spark, root))


def daily_paying_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct paying customers per Pacific-time date."""
    return rev.daily_paying_customers_approx(_charges(spark, root))


def charge_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every charge with its quarantine reason, if any."""
    return rev.charge_quarantine(_charges(spark, root))


# The same results in SQL over the tables as views.  Local dates use the
# time-zone conversion of the engine running the SQL.

_LOCAL_DATE = "CAST((charge_date AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE)"

DAILY_REVENUE_SQL = f"""
SELECT {_LOCAL_DATE} AS revenue_date,
       COUNT(charge_id) AS orders,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM charges
WHERE charge_type IN ('recurring', 'retry')
GROUP BY 1
"""

_ALERT_FROM_DAILY = """
SELECT revenue_date,
       dayname(revenue_date) AS day_of_week,
       CAST(ROUND(total_revenue, 0) AS DECIMAL(20,0)) AS revenue,
       CAST(orders AS BIGINT) AS count,
       CAST(CASE WHEN orders >= 5000 THEN 1000000 ELSE 500000 END AS BIGINT) AS expected
FROM ({daily}) d
"""

REVENUE_ALERT_BACKFILL_SQL = (
    "SELECT revenue_date, day_of_week, revenue, "
    "format('{:,}', CAST(revenue AS BIGINT)) AS revenue_text, count, expected FROM ("
    + _ALERT_FROM_DAILY.format(daily=DAILY_REVENUE_SQL) + ") a")

REVENUE_ALERT_SQL = (
    REVENUE_ALERT_BACKFILL_SQL
    + " WHERE revenue_date = CAST(((TIMESTAMP '2024-07-16 18:00:00' - INTERVAL 24 HOUR)"
      " AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE)")

REVENUE_BELOW_EXPECTED_SQL = (
    "SELECT revenue_date, revenue, count, expected, "
    "CAST(expected - revenue AS DECIMAL(21,0)) AS shortfall FROM ("
    + _ALERT_FROM_DAILY.format(daily=DAILY_REVENUE_SQL)
    + ") a WHERE revenue IS NOT NULL AND revenue < expected")

CUSTOMER_MONTHLY_REVENUE_SQL = f"""
SELECT customer_id, date_trunc('month', {_LOCAL_DATE})::DATE AS month,
       COUNT(charge_id) AS orders,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue,
       COUNT(*) FILTER (WHERE revenue < 0) AS refunds
FROM charges
WHERE charge_type IN ('recurring', 'retry')
GROUP BY 1, 2
"""

MONTH_TO_DATE_REVENUE_SQL = f"""
SELECT revenue_date, total_revenue AS day_revenue,
       CAST(SUM(total_revenue) OVER (PARTITION BY date_trunc('month', revenue_date)
            ORDER BY revenue_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
         AS month_to_date,
       CAST(SUM(orders) OVER (PARTITION BY date_trunc('month', revenue_date)
            ORDER BY revenue_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS month_orders
FROM ({DAILY_REVENUE_SQL}) d
"""

CHARGE_TYPE_MIX_SQL = f"""
SELECT {_LOCAL_DATE} AS revenue_date, charge_type, COUNT(*) AS rows,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
FROM charges GROUP BY 1, 2
"""

LATE_CHARGE_IMPACT_SQL = f"""
WITH m AS (
  SELECT *, {_LOCAL_DATE} AS revenue_date FROM charges
  WHERE charge_type IN ('recurring', 'retry')
), t AS (
  SELECT *, loaded_at < CAST(((CAST(revenue_date + 1 AS TIMESTAMP)
             AT TIME ZONE 'America/Los_Angeles') AT TIME ZONE 'UTC') AS TIMESTAMP)
             + INTERVAL 24 HOUR AS on_time
  FROM m
)
SELECT revenue_date,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS final_revenue,
       CAST(SUM(revenue) FILTER (WHERE on_time) AS DECIMAL(28,2)) AS on_time_revenue,
       COUNT(*) FILTER (WHERE NOT on_time) AS late_rows,
       CAST(SUM(revenue) FILTER (WHERE NOT on_time) AS DECIMAL(28,2)) AS late_revenue
FROM t GROUP BY 1
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, charges
FROM (SELECT customer_id, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS charges
      FROM charges GROUP BY 1) c
WHERE revenue IS NOT NULL
ORDER BY revenue DESC, customer_id
LIMIT 10
"""

DUPLICATE_CHARGES_SQL = """
WITH g AS (
  SELECT charge_id, COUNT(*) AS copies,
         COUNT(DISTINCT (charge_id, charge_date, charge_type, revenue, currency_code,
                         customer_id, invoice_id, loaded_at)) AS variants,
         SUM(revenue) AS total
  FROM charges WHERE charge_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
), k AS (
  SELECT charge_id, revenue AS kept FROM (
    SELECT charge_id, revenue, ROW_NUMBER() OVER (PARTITION BY charge_id
           ORDER BY loaded_at, revenue NULLS LAST) AS rn
    FROM charges WHERE charge_id IS NOT NULL) x WHERE rn = 1
)
SELECT g.charge_id, copies, variants = 1 AS identical,
       CAST(total - COALESCE(kept, 0) AS DECIMAL(28,2)) AS extra_revenue
FROM g JOIN k USING (charge_id)
"""

CHARGE_QUARANTINE_SQL = """
WITH f AS (
  SELECT *, CASE WHEN charge_id IS NULL THEN 'null_id'
                 WHEN revenue IS NULL THEN 'null_revenue'
                 WHEN charge_type IS NULL THEN 'null_type' END AS early
  FROM charges
), d AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY charge_id, charge_date, charge_type, revenue,
             currency_code, customer_id, invoice_id, loaded_at) AS copy_no
  FROM f WHERE early IS NULL
), c AS (
  SELECT *, COUNT(*) FILTER (WHERE copy_no = 1) OVER (PARTITION BY charge_id) AS variants FROM d
), r AS (
  SELECT charge_id, charge_date, charge_type, revenue, currency_code, customer_id, invoice_id,
         loaded_at, early AS reason FROM f WHERE early IS NOT NULL
  UNION ALL
  SELECT charge_id, charge_date, charge_type, revenue, currency_code, customer_id, invoice_id,
         loaded_at, CASE WHEN copy_no > 1 THEN 'duplicate'
                         WHEN variants > 1 THEN 'conflicting_id' END
  FROM c
)
SELECT *, reason IS NOT NULL AS quarantined FROM r
"""


def charge_currency_variants(spark: SparkSession, root: str) -> DataFrame:
    """Currency codes grouped by normalised form, with their spellings."""
    return rev.charge_currency_variants(_charges(spark, root))


def revenue_movements(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in recurring revenue by new, returning, grown, shrunk and lost customers."""
    return rev.revenue_movements(_charges(spark, root))


def revenue_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Retention and revenue to date of customers by the month in which they first paid."""
    return rev.revenue_cohorts(_charges(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Learned prediction of each day's recurring revenue, scored on held-out days."""
    from millrace.operators.forecast import revenue_forecast as forecast
    return forecast(_charges(spark, root))

CHARGE_CURRENCY_VARIANTS_SQL = """
SELECT upper(trim(currency_code)) AS currency, COUNT(DISTINCT currency_code) AS spellings,
       COUNT(*) AS rows, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
FROM charges GROUP BY 1
"""

LATE_ARRIVALS_BY_LOAD_DAY_SQL = f"""
WITH m AS (
  SELECT *, {_LOCAL_DATE} AS revenue_date, CAST(loaded_at AS DATE) AS load_date FROM charges
  WHERE charge_type IN ('recurring', 'retry')
), t AS (
  SELECT *, NOT (loaded_at < CAST(((CAST(revenue_date + 1 AS TIMESTAMP)
             AT TIME ZONE 'America/Los_Angeles') AT TIME ZONE 'UTC') AS TIMESTAMP)
             + INTERVAL 24 HOUR) AS late
  FROM m
)
SELECT load_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       CAST(SUM(revenue) FILTER (WHERE late) AS DECIMAL(28,2)) AS late_revenue,
       CAST(MAX(CASE WHEN late THEN date_diff('day', revenue_date, load_date) END) AS INTEGER) AS max_lag_days
FROM t GROUP BY 1
"""

# Every customer in every month, so that each can be compared with the month before.
_ALL_MONTHS = f"""
m AS (SELECT customer_id, month, COALESCE(revenue, 0) AS revenue FROM ({CUSTOMER_MONTHLY_REVENUE_SQL}) c),
every AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
g AS (
  SELECT c.customer_id, e.month, COALESCE(m.revenue, 0) AS revenue
  FROM (SELECT DISTINCT customer_id FROM m) c CROSS JOIN every e LEFT JOIN m ON m.customer_id = c.customer_id AND m.month = e.month
)
"""

REVENUE_MOVEMENTS_SQL = f"""
WITH {_ALL_MONTHS}, p AS (
  SELECT *, COALESCE(LAG(revenue) OVER w, 0) AS previous,
         COALESCE(MAX(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS paid_before
  FROM g WINDOW w AS (PARTITION BY customer_id ORDER BY month)
), k AS (
  SELECT *, CASE WHEN revenue > 0 AND previous <= 0 THEN CASE WHEN paid_before THEN 'returning' ELSE 'new' END
                 WHEN revenue > 0 THEN CASE WHEN revenue > previous THEN 'grown' WHEN revenue < previous THEN 'shrunk' ELSE 'same' END
                 WHEN previous > 0 THEN 'lost' ELSE 'inactive' END AS kind
  FROM p WHERE revenue <> 0 OR previous <> 0
)
SELECT month, kind, COUNT(*) AS customers, CAST(SUM(previous) AS DECIMAL(28,2)) AS previous_revenue,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue, CAST(SUM(revenue) - SUM(previous) AS DECIMAL(29,2)) AS change
FROM k GROUP BY 1, 2
"""

REVENUE_COHORTS_SQL = f"""
WITH {_ALL_MONTHS}, f AS (SELECT customer_id, MIN(month) AS cohort FROM g WHERE revenue > 0 GROUP BY 1),
s AS (
  SELECT f.cohort, g.month, COUNT(*) AS customers, COUNT(*) FILTER (WHERE g.revenue > 0) AS paying, SUM(g.revenue) AS revenue
  FROM g JOIN f ON g.customer_id IS NOT DISTINCT FROM f.customer_id WHERE g.month >= f.cohort GROUP BY 1, 2
)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no, customers, paying,
       paying / customers AS retention, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(revenue) OVER (PARTITION BY cohort ORDER BY month) AS DECIMAL(28,2)) AS revenue_to_date
FROM s
"""
