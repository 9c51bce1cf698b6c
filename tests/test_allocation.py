import random

from pyspark.sql import functions as F

from millrace.operators import fulfilment as ff
from millrace.operators.allocation import allocate
from millrace.plans import rentals as plans


def serve_one_at_a_time(served, allowance, queue, stock):
    """The serial rule: members in priority order take their best in-stock titles."""
    stock = dict(stock)
    out = []
    for member in sorted(served, key=lambda m: served[m]):
        left = allowance.get(member)
        if not left or left < 1:
            continue
        taken = set()
        rows = sorted((p, d) for m, d, p in queue if m == member and d is not None)
        for _, d in rows:
            if len(taken) >= left:
                break
            if d in taken or stock.get(d, 0) < 1:
                continue
            taken.add(d)
            stock[d] -= 1
            out.append((member, d, len(taken)))
    return sorted(out)


def _run(spark, served, allowance, queue, stock):
    s = spark.createDataFrame([(m, p) for m, p in served.items()], "member_id bigint, priority bigint")
    a = spark.createDataFrame([(m, x) for m, x in allowance.items()], "member_id bigint, allowance int")
    q = spark.createDataFrame(queue, "member_id bigint, dvd_id bigint, queue_position int")
    t = spark.createDataFrame(list(stock.items()), "dvd_id bigint, stock int")
    return sorted(tuple(r) for r in allocate(s, a, q, t).collect())


def test_matches_serial_rule_on_random_cases(spark):
    rng = random.Random(7)
    for _ in range(6):
        members = list(range(rng.randint(1, 6)))
        titles = list(range(rng.randint(1, 5)))
        served = {m: p for m, p in zip(members, rng.sample(range(100), len(members)))}
        allowance = {m: rng.choice([None, 0, 1, 2, 3]) for m in members}
        stock = {t: rng.choice([0, 1, 1, 2]) for t in titles}
        queue = [(rng.choice(members), rng.choice(titles + [None]), rng.randint(1, 6))
                 for _ in range(rng.randint(0, 14))]
        assert _run(spark, served, allowance, queue, stock) == \
            serve_one_at_a_time(served, allowance, queue, stock)


def test_contended_last_copy_goes_to_first_member(spark):
    served = {1: 2, 2: 1}
    got = _run(spark, served, {1: 1, 2: 1}, [(1, 10, 1), (2, 10, 1), (1, 11, 2)], {10: 1, 11: 1})
    assert got == [(1, 11, 1), (2, 10, 1)]


def test_real_batch_matches_serial_rule(spark, sf001):
    state = plans.load_state(spark, sf001)
    actions = spark.read.parquet(f"{sf001}/rental_actions.parquet")
    from millrace.operators import rentals as rt
    validated = rt.validate_rental_actions(actions, state.rental)
    closures = rt.rental_closures(validated, state.rental)
    shipments, rental_after, dvd_after, served = ff.allocate_after_actions(state, validated, closures, rt.AS_OF)
    allowance = rt.rental_allowance(state.members, state.membership, rental_after)
    s = {r.member_id: (r.priority[0], r.priority[1]) for r in served.collect()}
    a = {r.member_id: r.allowance for r in allowance.collect()}
    q = [(r.member_id, r.dvd_id, r.queue_position) for r in state.rental_queue.collect()]
    t = {r.dvd_id: r.on_hand for r in dvd_after.collect()}
    got = sorted(tuple(r) for r in shipments.collect())
    assert got == serve_one_at_a_time(s, a, q, t)
    assert len(got) > 0


def test_batch_conserves_discs_and_numbers_rentals(spark, sf001):
    cons = plans.inventory_conservation(spark, sf001)
    assert cons.where(~F.col("conserved")).count() == 0
    new = plans.create_rentals(spark, sf001).orderBy("rental_id").collect()
    top = spark.read.parquet(f"{sf001}/rental.parquet").agg(F.max("rental_id")).first()[0]
    assert [r.rental_id for r in new] == list(range(top + 1, top + 1 + len(new)))
    shipped = {(r.member_id, r.dvd_id) for r in plans.allocate_queue(spark, sf001).collect()}
    left = plans.dequeue_items(spark, sf001).collect()
    assert not any((r.member_id, r.dvd_id) in shipped for r in left)
    stock = plans.rental_fulfilment(spark, sf001)
    assert {r.table for r in stock.collect()} >= {"dvd", "rental", "rental_queue"}


def test_matches_serial_rule_under_heavy_contention(spark):
    rng = random.Random(11)
    for _ in range(4):
        members = list(range(rng.randint(5, 9)))
        titles = list(range(rng.randint(2, 4)))
        served = {m: p for m, p in zip(members, rng.sample(range(1000), len(members)))}
        allowance = {m: rng.choice([1, 2, 3]) for m in members}
        stock = {t: rng.choice([1, 1, 2]) for t in titles}
        queue = [(m, t, rng.randint(1, 9)) for m in members for t in titles if rng.random() < 0.8]
        assert _run(spark, served, allowance, queue, stock) == \
            serve_one_at_a_time(served, allowance, queue, stock)
