"""Physical-plan properties the jobs are built to have."""

import pytest

from millrace.plans import credit, incremental, invoices, rentals, revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().sparkPlan().toString()


JOBS = [revenue.daily_revenue, revenue.revenue_alert, revenue.customer_monthly_revenue, revenue.charge_quarantine,
        revenue.duplicate_charges, invoices.invoice_mart, invoices.invoice_charge_reconciliation,
        incremental.incremental_upsert_latest, incremental.load_reconciliation, credit.credit_report_features,
        credit.report_label_counts, rentals.rental_allowance, rentals.next_in_stock, rentals.queue_validation,
        rentals.title_demand, rentals.recent_rentals]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_and_no_cartesian_join(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_alert_filters_reach_the_scan(spark, sf001):
    plan = revenue.revenue_alert(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "charge_date" in scan and "PushedFilters: [" in scan
    assert "IsNotNull(charge_date)" in scan or "GreaterThanOrEqual(charge_date" in scan
    assert "ReadSchema: struct<charge_id:bigint,charge_date:timestamp_ntz,charge_type:string,revenue:decimal(18,2)>" in scan


def test_credit_features_do_not_shuffle_by_key(spark, sf001):
    plan = credit.credit_report_features(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "hashpartitioning" not in plan
    assert plan.count("from_xml(") == 1


def test_bounded_rankings_use_window_group_limits(spark, sf001):
    plan = rentals.recent_rentals(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
