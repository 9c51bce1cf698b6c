"""Suggested titles keep the rules and find what members rent next."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from millrace.operators import suggestions
from millrace.plans import rentals as plans

AS_OF = dt.datetime(2024, 12, 1)


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_suggestions_keep_the_rules_and_are_taken(spark, data_root, name):
    root = f"{data_root}/{name}"
    rental, queue, dvd = (spark.read.parquet(f"{root}/{t}.parquet").collect() for t in ("rental", "rental_queue", "dvd"))
    had, later, counts = defaultdict(set), defaultdict(set), Counter()
    for r in rental:
        (had if r.request_date < AS_OF else later)[r.member_id].add(r.dvd_id)
        counts[r.dvd_id] += r.request_date < AS_OF
    barred = {m: set(titles) for m, titles in had.items()}
    for q in queue:
        if q.member_id in barred:
            barred[q.member_id].add(q.dvd_id)
    titles = sorted((d.dvd_id for d in dvd if counts[d.dvd_id]), key=lambda d: (-counts[d], d))
    popular = {m: [t for t in titles if t not in no][:10] for m, no in barred.items()}

    got = defaultdict(list)
    for row in sorted(plans.member_title_suggestions(spark, root).collect(), key=lambda r: (r.member_id, r["rank"])):
        got[row.member_id].append(row)
    assert {m: len(rows) for m, rows in got.items()} == {m: len(p) for m, p in popular.items() if p}
    for member, rows in got.items():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        assert {r.dvd_id for r in rows} <= set(titles) - barred[member]
    hits, usual = (sum(bool(later[m] & set(own)) for m, own in lists.items())
                   for lists in ({m: [r.dvd_id for r in rows] for m, rows in got.items()}, popular))
    assert hits >= usual / 2


def test_neighbours_are_titles_rented_together(spark):
    t = dt.datetime(2024, 1, 1)
    # Members rent from one of two shelves; one of them has rented a whole shelf many times over.
    rows = [(m, 10 * (m % 2) + (m + i) % 10) for m in range(40) for i in range(4)] + [(99, i % 10) for i in range(500)]
    rental = spark.createDataFrame([(i, m, d, t + dt.timedelta(minutes=i)) for i, (m, d) in enumerate(rows)],
                                   "rental_id bigint, member_id bigint, dvd_id bigint, request_date timestamp_ntz")
    found = suggestions.title_neighbours(rental).collect()
    assert len(found) > 50 and all(r.dvd_id // 10 == r.neighbour // 10 and 0 < r.weight <= 1 for r in found)
    dvd, queue = rental.select("dvd_id").distinct(), rental.select("member_id", "dvd_id").limit(0)
    best = suggestions.suggest_titles(rental, queue, dvd, "2024-06-01 00:00:00", n=3).where("member_id < 40").collect()
    assert len(best) == 120 and all(r.dvd_id // 10 == r.member_id % 2 for r in best)
    assert suggestions.suggest_titles(rental, queue, dvd, "2023-01-01 00:00:00").count() == 0
