"""Hard negatives against comparing every anchor with all vectors.  All
vectors are made up."""
import numpy as np
import pytest

from nimbuspark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plain_negatives(rows, step):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[vec_id] = (label, np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int))
    for anchor, (label, a) in usable.items():
        if anchor % step:
            continue
        scores = sorted((-int(a[:len(v)] @ v[:len(a)]), i, other) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [s for s in scores if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p]
            for rank, (n, negative, _) in enumerate(fitting[:3], 1):
                yield anchor, positive, rank, negative, -p, -n


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_negatives_equal_full_comparison(spark, block_rows):
    r = np.random.default_rng(block_rows)
    centres = r.normal(size=(6, 10))
    rows = [(i, (0.3 * centres[i % 6] + 0.2 * r.normal(size=10)).round(2).tolist(), int(r.choice([i % 6, 0])), "own") for i in range(400)]
    rows += [(1000 + i, rows[3][1], i % 2, "own") for i in range(60)]  # copies, so that scores are equal
    rows += [(2000, None, 1, ""), (2010, [0.1, None], 1, ""), (2020, [float("nan")] * 10, 1, ""), (2030, [float("inf")] * 10, 1, ""),
             (2040, [0.5] * 10, None, ""), (2050, [0.5, 0.4], 3, ""), (2060, [], 3, ""), (None, [0.5] * 10, 2, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.hard_negatives(vectors, lambda vec_id: vec_id % 10 == 0, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(rows, 10))


def test_no_anchor_and_empty_table(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (2, [1.0, 0.5], 1, "")], SCHEMA)
    assert hard_negatives.hard_negatives(vectors, lambda vec_id: vec_id % 50 == 0).count() == 0
    assert hard_negatives.hard_negatives(vectors.limit(0), lambda vec_id: vec_id % 50 == 0).count() == 0


def test_curve_visits_neighbours():
    points = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    walk = points[np.argsort(hard_negatives.hilbert_rank(points, 3))]
    assert sorted(hard_negatives.hilbert_rank(points, 3)) == list(range(512))
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
