"""Hard negatives against a search through all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import negatives

ROWS = "vec_id bigint, embedding array<float>, label int, id string"  # one name that the operator uses inside


def expected(rows, anchors, k=5, n=5, least=80):
    """Every anchor's rows in order, as the operator's description says."""
    valid = [(i, np.floor(256 * np.array(v, np.float64)), label) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out, asked = [], {i: (v, label) for i, v, label in valid if i in anchors}
    for anchor, (vector, label) in asked.items():
        scored = sorted((-int(v @ vector), i, other) for i, v, other in valid)
        positives = [(-s, i) for s, i, other in scored if other == label and i != anchor][:k]
        for top, positive in positives:
            found = [(-s, i) for s, i, other in scored if other != label and least * top <= -100 * s <= 100 * top][:n]
            out += [(anchor, positive, rank, i, top, s) for rank, (s, i) in enumerate(found, 1)]
    return sorted(out)


def sample(count=300, seed=3):
    """Vectors of which a third are equal, with ties and rows that take no part."""
    rng = np.random.default_rng(seed)
    common = rng.normal(0, 0.2, 8)
    vectors = [common if i % 3 == 0 else common + rng.normal(0, 0.2, 8) for i in range(count)]
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] * 8]
    return rows + [(1000 + i, v, 1, None) for i, v in enumerate(odd) if v != []] + [(None, rows[0][1], 1, None), (2000, rows[0][1], None, None)]


@pytest.mark.parametrize("at_once", [None, 40])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, at_once):
    if at_once:  # five anchors in a pass
        monkeypatch.setattr(negatives, "VALUES_AT_ONCE", at_once)
    rows = sample()
    got = negatives.hard_negatives(spark.createDataFrame(rows, ROWS).repartition(5), F.col("vec_id") % 30 == 0)
    want = expected(rows, set(range(0, 300, 30)))
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50


def test_few_rows_repeated_ids_and_empty_tables(spark):
    rows = [(0, [1.0, 1.0], 1, "x"), (0, [1.0, 1.0], 1, "x"), (1, [1.0], 1, "x"), (2, [0.5, 0.4], 2, "x"), (3, [-1.0, -1.0], 2, "x")]
    df = spark.createDataFrame(rows, ROWS)
    got = negatives.hard_negatives(df, F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 58880)]  # the shorter vector counts as (1, 0)
    assert negatives.hard_negatives(df, F.col("vec_id") == 99).count() == 0
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_best_rows_do_not_depend_on_batches():
    rng = np.random.default_rng(1)
    for _ in range(50):
        group, score, ids = rng.integers(0, 4, 200), rng.integers(0, 9, 200), rng.permutation(200)
        whole, parts = negatives.Best(4, 3), negatives.Best(4, 3)
        whole.add(group, score, ids)
        for at in range(0, 200, 30):
            parts.add(group[at:at + 30], score[at:at + 30], ids[at:at + 30])
        want = sorted(zip(group, -score, ids, strict=True))
        want = [r for g in range(4) for r in [x for x in want if x[0] == g][:3]]
        for best in (whole, parts):
            assert list(zip(best.group, -best.score, best.id, strict=True)) == want
