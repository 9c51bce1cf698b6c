import pytest

from millrace.plans import rentals as plans
from tests.oracle import assert_same, duck_connection

CASES = [
    (plans.rental_allowance, plans.RENTAL_ALLOWANCE_SQL),
    (plans.rental_allowance_compat, plans.RENTAL_ALLOWANCE_COMPAT_SQL),
    (plans.next_in_stock, plans.NEXT_IN_STOCK_SQL),
    (plans.validate_rental_actions, plans.VALIDATE_RENTAL_ACTIONS_SQL),
    (plans.rental_closures, plans.RENTAL_CLOSURES_SQL),
    (plans.record_lost_items, plans.RECORD_LOST_ITEMS_SQL),
    (plans.apply_inventory_deltas, plans.APPLY_INVENTORY_DELTAS_SQL),
    (plans.title_demand, plans.TITLE_DEMAND_SQL),
    (plans.member_rental_stats, plans.MEMBER_RENTAL_STATS_SQL),
    (plans.title_turnaround, plans.TITLE_TURNAROUND_SQL),
    (plans.stock_history_audit, plans.STOCK_HISTORY_AUDIT_SQL),
    (plans.recent_rentals, plans.RECENT_RENTALS_SQL),
    (plans.member_plan_check, plans.MEMBER_PLAN_CHECK_SQL),
    (plans.queue_validation, plans.QUEUE_VALIDATION_SQL),
    (plans.members_waiting_for_stock, plans.MEMBERS_WAITING_FOR_STOCK_SQL),
    (plans.member_rental_lookup, plans.MEMBER_RENTAL_LOOKUP_SQL),
    (plans.popular_titles_approx, plans.POPULAR_TITLES_APPROX_SQL),
    (plans.allowance_disagreements, plans.ALLOWANCE_DISAGREEMENTS_SQL),
    (plans.peak_discs_out, plans.PEAK_DISCS_OUT_SQL),
    (plans.plan_fit, plans.PLAN_FIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck_connection(root), sql)


def test_unknown_and_null_plans_have_no_allowance(spark):
    import datetime as dt

    from millrace.operators.rentals import rental_allowance
    members = spark.createDataFrame([(1, None), (2, None), (3, 99), (4, 99), (5, 1), (6, 1)], "member_id bigint, membership_id bigint")
    plans = spark.createDataFrame([(1, 4, 2, None)], "membership_id bigint, limit_per_month int, dvd_at_time int, lost_charge decimal(18,2)")
    t = dt.datetime(2024, 12, 5)
    rental = spark.createDataFrame([(i, i, 7, t, t, None) for i in (1, 3, 5)],
                                   "rental_id bigint, member_id bigint, dvd_id bigint, request_date timestamp_ntz, "
                                   "shipped_date timestamp_ntz, returned_date timestamp_ntz")
    got = {r.member_id: r.allowance for r in rental_allowance(members, plans, rental).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: 1, 6: 2}


def test_peak_over_ranges_equals_a_count_at_every_instant(spark):
    import datetime as dt
    import random

    from millrace.operators.common import most_at_once
    rng, t = random.Random(5), dt.datetime(2024, 1, 1)
    rows = [(i % 50 and 1, t + dt.timedelta(hours=rng.randint(0, 300)), rng.choice([None, t + dt.timedelta(hours=rng.randint(0, 330))]))
            for i in range(800)]
    rows += [(2, t, t), (2, None, t), (3, t, t + dt.timedelta(1)), (3, t + dt.timedelta(1), None)]  # 3: one back as one leaves
    df = spark.createDataFrame(rows, "title int, out timestamp_ntz, back timestamp_ntz")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.title: (r.peak, r.peak_at) for r in most_at_once(df, "title", "out", "back").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    for title in (0, 1, 3):
        own = [(a, b) for k, a, b in rows if k == title and a and (b is None or b > a)]
        counts = {at: sum(a <= at and (b is None or b > at) for a, b in own) for at, _ in own}
        want[title] = min((-n, at) for at, n in counts.items())
    assert got == {k: (-n, at) for k, (n, at) in want.items()}
