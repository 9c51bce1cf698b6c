import pytest

from millrace.plans import invoices as plans
from tests.oracle import assert_same, duck_connection

CASES = [
    (plans.invoice_mart, plans.INVOICE_MART_SQL),
    (plans.invoice_discount_totals, plans.INVOICE_DISCOUNT_TOTALS_SQL),
    (plans.daily_billing_summary, plans.DAILY_BILLING_SUMMARY_SQL),
    (plans.overdue_invoices, plans.OVERDUE_INVOICES_SQL),
    (plans.customer_monthly_paid, plans.CUSTOMER_MONTHLY_PAID_SQL),
    (plans.discount_type_summary, plans.DISCOUNT_TYPE_SUMMARY_SQL),
    (plans.invoice_charge_reconciliation, plans.INVOICE_CHARGE_RECONCILIATION_SQL),
    (plans.soft_deleted_in_mart, plans.SOFT_DELETED_IN_MART_SQL),
    (plans.invoice_coupon_fanout, plans.INVOICE_COUPON_FANOUT_SQL),
    (plans.charges_in_base_currency, plans.CHARGES_IN_BASE_CURRENCY_SQL),
    (plans.coupon_customer_value, plans.COUPON_CUSTOMER_VALUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck_connection(root), sql)


def test_mart_schema(spark, sf001):
    from millrace.operators.invoices import MART_COLUMNS
    df = plans.invoice_mart(spark, sf001)
    assert df.columns == MART_COLUMNS
    types = dict(df.dtypes)
    assert types["created_date"] == "timestamp_ntz" and types["resource_version"] == "timestamp_ntz"
    assert types["amount_due"] == "decimal(19,2)" and types["write_off_amount"] == "bigint"


def test_approx_customers_within_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    con = duck_connection(root)
    exact = dict(con.sql(
        "SELECT CAST(date_trunc('month', CAST(to_timestamp(date) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE),"
        " COUNT(DISTINCT customer_id) FROM invoice WHERE NOT _fivetran_deleted GROUP BY 1").fetchall())
    got = {r.month: r.customers for r in plans.monthly_invoiced_customers_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_exchange_rates_are_carried_over_ranges(spark, odd):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same(plans.charges_in_base_currency(spark, odd), duck_connection(odd), plans.CHARGES_IN_BASE_CURRENCY_SQL)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
