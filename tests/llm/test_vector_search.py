"""Hard negatives and nearest neighbours against comparisons with every row."""

from __future__ import annotations

import numpy as np
import pytest

from velostar.llm import hard_negatives, vectors, workers

SCHEMA = "vec_id long, embedding array<double>, label int, score double, rank string, ids int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, with ties, copies, short, empty and broken ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 24))
    out = [(i, (centres[i % 5] + rng.normal(size=24) * 0.8).tolist(), int(i % 5 if i % 7 else rng.integers(5))) for i in range(1500)]
    out += [(2000 + i, out[20][1], i % 5) for i in range(40)]
    out += [(3000, None, 1), (3020, [None, 1.0], 1), (3040, [float("nan"), 1.0], 1), (3060, [float("inf")], 2), (3080, [], 2),
            (3100, [0.0] * 24, 3), (3120, [1.0, 0.5], 3), (3140, [1.0] * 24, None), (None, [1.0] * 24, 1)]
    return out


def table(spark, rows):
    workers.ship_package(spark)
    return spark.createDataFrame([(*r, 0.5, "x", 1) for r in rows], SCHEMA).repartition(5)


def usable(rows, with_label):
    good = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and (r[2] is not None or not with_label)]
    return np.array([r[0] for r in good]), np.array([r[1] + [0.0] * (24 - len(r[1])) for r in good]), np.array([-1 if r[2] is None else r[2] for r in good])


def test_every_pair_over_the_threshold_is_joined():
    rng = np.random.default_rng(2)
    rows, queries = (np.round(rng.normal(size=(n, 40)) * np.linspace(9, 0, 40)) for n in (500, 30))
    for least in (-1e9, -50, 0, 40, 300, 900, 1e9):
        query, row, score = hard_negatives.threshold_join(rows, hard_negatives.remaining_norms(rows), queries, np.full(30, float(least)))
        scores = queries @ rows.T
        assert sorted(zip(query, row)) == list(zip(*np.nonzero(scores >= least)))
        assert (score == scores[query, row]).all()
