"""Hard negatives against a plain loop over all pairs. Vectors are made up."""

import numpy as np
import pandas as pd
import pytest

from hatloom.llm import hard_negatives


def expected(rows, every, positives=5, negatives=10):
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
            if None not in (i, v, label) and len(v) == 6 and None not in v and np.isfinite(v).all()]
    out = []
    for a, label, v in (r for r in rows if r[0] % every == 0):
        scored = sorted((-int(w @ v), i, other == label) for i, other, w in rows if i != a)
        for less, p, _ in [x for x in scored if x[2]][:positives]:
            band = [(i, -s) for s, i, same in scored if not same and -30 * less <= -100 * s <= -90 * less]
            out += [(a, p, n + 1, i, -less, s) for n, (i, s) in enumerate(band[:negatives])]
    return sorted(out)


def made_up(seed, n, spread, clusters=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, 6))
    v = (centres[rng.integers(clusters, size=n)] + rng.normal(size=(n, 6)) * spread) * rng.lognormal(sigma=spread, size=(n, 1))
    return [(i, x.round(2).tolist(), int(c)) for i, (x, c) in enumerate(zip(v, rng.integers(3, size=n), strict=True))]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_a_loop_over_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET_VALUES", 600)  # several parts and blocks
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 40)
    rows = made_up(1, 900, spread)
    rows += [(2_000, None, 1), (2_002, [1.0] * 6, None), (None, [1.0] * 6, 1), (2_004, [float("nan")] + [1.0] * 5, 1), (2_006, [None] + [1.0] * 5, 1),
             (2_008, [1.0] * 5, 1), (2_010, [0.0] * 6, 1), (2_012, [], 1), (2_014, [float("inf")] * 6, 1), (2_016, [3.0] * 6, 9)]
    rows += [(3_000 + i, [1.0, 0.5, 0.0, 0.0, 0.0, -1.0], i % 2) for i in range(30)]  # ties
    vectors = spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, embedding array<double>, label int, row string, part int")
    found = hard_negatives.mine(vectors.repartition(5), every=10)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_ranges_leave_out_only_rows_that_score_less():
    rows = made_up(2, 3_000, 0.05)
    bucket = hard_negatives.Bucket(pd.DataFrame({"id": [r[0] for r in rows], "label": [r[2] for r in rows], "v": [256 * np.array(r[1]) / np.linalg.norm(r[1]) for r in rows]}))
    few = 0
    for anchor in bucket.vectors[::50]:
        scores = bucket.vectors @ anchor
        for least in np.quantile(scores[scores > 0], [0.9, 0.99, 0.999]):
            rows = bucket.reaching(anchor, least)
            assert rows is None or set(np.flatnonzero(scores >= least)) <= set(rows)
            few += rows is not None and len(rows) < 600
    assert few > 30


def test_tables_without_rows_or_anchors(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(vectors.where("false")).count() == hard_negatives.mine(vectors).count() == 0
