from __future__ import annotations

import numpy as np

from obsflow.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_finds_most_true_neighbours_and_orders_them(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 8))).astype(np.float32)
    vectors[100:140] = vectors[100]
    odd = [(5000, None, 1), (5020, [0.0] * 8, 1), (5040, [float("nan")] * 8, 1), (5060, [1.0, None] * 4, 1), (5080, [1.0], 1), (None, [1.0] * 8, 1), (5100, [float("inf")] * 8, 1)]
    got = nearest(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(3)).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    exact, hits = vectors.astype(float), 0
    for q, mine in found.items():
        score = exact @ exact[q]
        assert [r for r, _, _ in mine] == list(range(1, 21))
        assert np.allclose([s for _, _, s in mine], score[[v for _, v, _ in mine]])
        assert [(-s, v) for _, v, s in mine] == sorted((-s, v) for _, v, s in mine)
        score[q] = -np.inf
        hits += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(3000), -np.round(score, 12)))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [2.0, 1.0], 1), (2, [1.0, 0.0], 1)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(few).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest(few.where("false")).collect() == []
