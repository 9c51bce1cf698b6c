"""Results must not depend on the session time zone: inputs are zone-less UTC wall times."""

import pytest

from millrace.plans import credit, incremental, invoices, rentals, revenue
from tests.oracle import spark_rows

JOBS = [invoices.invoice_mart, invoices.overdue_invoices, invoices.customer_monthly_paid,
        incremental.full_reload, incremental.target_deduplicate, incremental.incremental_upsert_latest,
        revenue.daily_revenue, revenue.revenue_alert, revenue.late_charge_impact,
        rentals.member_rental_stats, rentals.rental_allowance, rentals.rental_allowance_compat,
        credit.borrower_features]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_a_zone_with_clock_changes(spark, data_root, job):
    root = f"{data_root}/odd"
    in_utc = spark_rows(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = spark_rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere
