"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import hard_negatives


def plain(ids, labels, vectors, anchors, positives=5, negatives=3):
    found = []
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(ids[a], ids[p], r, ids[i], scores[p], scores[i]) for r, i in enumerate(fits[:negatives], 1)]
    return sorted(tuple(map(int, f)) for f in found)


@pytest.mark.parametrize("leaf_rows", [10_000, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(hard_negatives, "PAGE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(12, 6)) * 40
    vectors = np.rint(centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 6)) * 12).astype(int)
    vectors[200:500] = vectors[3]  # many equal vectors
    vectors[500] = 0
    labels = rng.integers(0, 4, 900)
    rows = [(i, v.tolist(), int(l), "x") for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1, "x"), (902, [], 1, "x"), (904, [1, None], 1, "x"), (906, [1] * 6, None, "x"), (None, [1] * 6, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, label int, leaf string")
    got = hard_negatives.mine(table, F.col("vec_id") % 9 == 0)
    assert got.schema["negative_score"].dataType.simpleString() == "bigint"
    assert sorted(map(tuple, got.collect())) == plain(np.arange(900), labels, vectors, range(0, 900, 9))
    assert hard_negatives.mine(table.limit(0), F.lit(True)).dtypes == got.dtypes


def test_rings_leave_out_far_leaves_only():
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 8)) * 100
    vectors = centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 8))
    splits = hard_negatives.plant(vectors[:2000], 4000, 100)

    def visit(split, child, far):
        own = splits[split]
        own.nearest[:, child] = np.minimum(own.nearest[:, child], far.min(axis=0))
        own.farthest[:, child] = np.maximum(own.farthest[:, child], far.max(axis=0))

    leaf = hard_negatives.route(splits, vectors, visit)
    queries, inner, outer = vectors[:50], np.full((50, 1), 2.0), np.full((50, 1), 5.0)
    opened = set(hard_negatives.reachable(splits, queries, inner, outer, 1e-9))
    distance = np.linalg.norm(queries[:, None] - vectors, axis=2)
    needed = {(q, int(leaf[i])) for q, i in zip(*np.nonzero((distance >= 2) & (distance <= 5)))}
    assert needed <= opened and len(opened) < 0.2 * 50 * (leaf.max() + 1)
