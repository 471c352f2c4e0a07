"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np

from tideline.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, mark string"


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "LEAF_ROWS", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * (0.3 if i % 3 else 1.5)).astype(np.float32).tolist(), int(rng.integers(4))) for i in range(900)]
    rows += [(900 + i, rows[i][1], rows[i + 1][2]) for i in range(60)]  # equal vectors
    odd = [(2000, None, 1), (2001, [float("nan")] * 12, 1), (2002, rows[0][1], None), (None, rows[0][1], 1), (2003, [None] * 12, 1), (2004, [], 1), (2050, [1.0, 2.0], 1), rows[5]]
    made = spark.createDataFrame([(*r, "own", "own") for r in rows + odd], SCHEMA)
    got = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in mining.hard_negatives(made, "vec_id % 50 = 0").collect()}
    whole = np.floor(np.array([r[1] for r in rows], np.float64) * 256).astype(int)
    scores, labels, want = whole @ whole.T, [r[2] for r in rows], {}
    for a in range(0, 960, 50):
        ranked = sorted((b for b in range(960) if b != a), key=lambda b: (-scores[a, b], b))
        for p in [b for b in ranked if labels[b] == labels[a]][:5]:
            fit = [b for b in ranked if labels[b] != labels[a] and 50 * scores[a, p] <= 100 * scores[a, b] <= 95 * scores[a, p]]
            want |= {(a, p, k + 1): (b, scores[a, p], scores[a, b]) for k, b in enumerate(fit[:3])}
    assert got == want and len(want) > 100


def test_no_vectors_give_no_negatives(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 50 = 0").count() == 0
