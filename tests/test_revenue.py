from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millrace.operators import revenue as rev
from millrace.plans import revenue as plans
from tests.oracle import assert_same, duck_connection

CASES = [
    (plans.daily_revenue, plans.DAILY_REVENUE_SQL),
    (plans.revenue_alert, plans.REVENUE_ALERT_SQL),
    (plans.revenue_alert_backfill, plans.REVENUE_ALERT_BACKFILL_SQL),
    (plans.revenue_below_expected, plans.REVENUE_BELOW_EXPECTED_SQL),
    (plans.customer_monthly_revenue, plans.CUSTOMER_MONTHLY_REVENUE_SQL),
    (plans.month_to_date_revenue, plans.MONTH_TO_DATE_REVENUE_SQL),
    (plans.charge_type_mix, plans.CHARGE_TYPE_MIX_SQL),
    (plans.late_charge_impact, plans.LATE_CHARGE_IMPACT_SQL),
    (plans.top_customers_by_revenue, plans.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (plans.duplicate_charges, plans.DUPLICATE_CHARGES_SQL),
    (plans.charge_quarantine, plans.CHARGE_QUARANTINE_SQL),
    (plans.charge_currency_variants, plans.CHARGE_CURRENCY_VARIANTS_SQL),
    (plans.late_arrivals_by_load_day, plans.LATE_ARRIVALS_BY_LOAD_DAY_SQL),
    (plans.revenue_movements, plans.REVENUE_MOVEMENTS_SQL),
    (plans.revenue_cohorts, plans.REVENUE_COHORTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    df = job(spark, root)
    if job is plans.revenue_alert_backfill or job is plans.revenue_alert:
        df = df.drop("message")
    assert_same(df, duck_connection(root), sql)


def _charges(spark, rows):
    schema = ("charge_id bigint, charge_date timestamp_ntz, charge_type string, revenue decimal(18,2), "
              "currency_code string, customer_id string, invoice_id string, loaded_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_pacific_midnight_and_half_rounding(spark):
    import datetime as dt
    from decimal import Decimal as D
    t = dt.datetime
    rows = [
        # 07:59:59 UTC on 2024-07-16 is still 2024-07-15 in Los Angeles (PDT, UTC-7).
        (1, t(2024, 7, 16, 6, 59, 59), "recurring", D("100.50"), "USD", "c1", None, t(2024, 7, 16)),
        (2, t(2024, 7, 16, 7, 0, 0), "recurring", D("5.00"), "USD", "c1", None, t(2024, 7, 16)),
        (None, t(2024, 7, 15, 12), "retry", D("0.00"), "USD", "c2", None, t(2024, 7, 16)),
        (4, t(2024, 7, 15, 12), "Recurring", D("999.00"), "USD", "c2", None, t(2024, 7, 16)),
    ]
    out = rev.revenue_alert(_charges(spark, rows), as_of="2024-07-16 18:00:00").collect()
    assert len(out) == 1
    r = out[0]
    assert str(r.revenue_date) == "2024-07-15"
    assert r["count"] == 1 and str(r.revenue) == "101" and r.revenue_text == "101"
    assert r.day_of_week == "Monday" and r.expected == 500000
    assert "550,000" in r.message and "1,100,000" in r.message


def test_alert_no_row_without_charges(spark):
    import datetime as dt
    rows = [(1, dt.datetime(2024, 1, 1), "recurring", None, "USD", "c", None, dt.datetime(2024, 1, 1))]
    assert rev.revenue_alert(_charges(spark, rows), as_of="2024-07-16 18:00:00").count() == 0


def test_threshold_is_inclusive(spark):
    from decimal import Decimal as D
    daily = spark.createDataFrame([("2024-01-01", 5000, D(1)), ("2024-01-02", 4999, D(1))],
                                  "d string, orders bigint, total_revenue decimal(28,2)") \
        .select(F.to_date("d").alias("revenue_date"), "orders", "total_revenue")
    got = {str(r.revenue_date): r.expected for r in rev.alert_rows(daily).collect()}
    assert got == {"2024-01-01": 1000000, "2024-01-02": 500000}


def test_approx_customers_within_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    con = duck_connection(root)
    exact = dict(con.sql(
        "SELECT CAST((charge_date AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE) d, "
        "COUNT(DISTINCT customer_id) FROM charges WHERE charge_type IN ('recurring','retry') "
        "AND revenue > 0 GROUP BY 1").fetchall())
    got = {r.revenue_date: r.customers for r in plans.daily_paying_customers_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert got[d] == n
        else:
            assert abs(got[d] - n) <= 0.05 * n


def test_forecast_beats_fixed_rule_and_last_week_on_held_out_days(spark, data_root):
    from millrace.operators.forecast import holdout_errors
    f = plans.revenue_forecast(spark, f"{data_root}/sf0.01")
    e = holdout_errors(f).first()
    assert e.days >= 30
    assert e.model_mae < e.fixed_rule_mae
    assert e.model_mae < e.last_week_mae
    assert f.where(~F.col("holdout")).count() > f.where(F.col("holdout")).count()


def test_forecast_of_a_short_history_predicts_nothing(spark, data_root):
    from millrace.operators.forecast import revenue_forecast
    charges = spark.read.parquet(f"{data_root}/sf0.001/charges.parquet")
    start = charges.agg(F.min("charge_date")).first()[0]
    few = charges.where(F.col("charge_date") < F.lit(start + timedelta(days=6)))
    rows = revenue_forecast(few).collect()
    assert rows and all(r.predicted is None and r.expected is not None and not r.holdout for r in rows)


def test_movements_over_gaps_add_up(spark, odd):
    import datetime as dt
    from decimal import Decimal as D
    months = {"a": {1: 5, 2: 5, 5: 9, 6: 3}, "b": {1: -2, 3: 4, 4: 6}, "c": {2: 0}, "d": {6: 1}}
    rows = [(1, dt.datetime(2024, m, 15), "retry", D(r), "USD", c, None, dt.datetime(2024, m, 15)) for c, own in months.items() for m, r in own.items()]
    got = {(r.month.month, r.kind): (r.customers, int(r.change)) for r in rev.revenue_movements(_charges(spark, rows)).collect()}
    assert got == {(1, "new"): (1, 5), (1, "inactive"): (1, -2), (2, "same"): (1, 0), (2, "inactive"): (1, 2), (3, "lost"): (1, -5),
                   (3, "new"): (1, 4), (4, "grown"): (1, 2), (5, "returning"): (1, 9), (5, "lost"): (1, -6), (6, "shrunk"): (1, -6), (6, "new"): (1, 1)}
    totals = {r.month: r.revenue for r in plans.customer_monthly_revenue(spark, odd).groupBy("month").agg(F.sum("revenue").alias("revenue")).collect()}
    changes = {r.month: r.change for r in plans.revenue_movements(spark, odd).groupBy("month").agg(F.sum("change").alias("change")).collect()}
    ordered = sorted(totals)
    assert changes == {m: totals[m] - (totals[ordered[i - 1]] if i else 0) for i, m in enumerate(ordered)}
