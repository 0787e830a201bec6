"""Hard negatives against a comparison of all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfhour.llm import hard_negatives


def by_all_pairs(rows, anchors, positives=5, negatives=10, least=30, most=90, scale=256):
    found = []
    vectors = {key: np.floor(np.array(vector) * scale).astype(int) for key, vector, _ in rows}
    for key, _, label in rows:
        if key not in anchors:
            continue
        ranked = sorted((-int(vectors[key] @ vectors[other]), other, kind) for other, _, kind in rows if other != key)
        for own, partner, _ in [row for row in ranked if row[2] == label][:positives]:
            near = [row for row in ranked if row[2] != label and least * -own <= 100 * -row[0] <= most * -own][:negatives]
            found += [(key, partner, rank, other, -own, -score) for rank, (score, other, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("size, scale", [(5, 256), (70, 256), (3, 2**26)])
def test_no_pair_is_lost(spark, monkeypatch, size, scale):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    random = np.random.default_rng(size)
    centres = random.standard_normal((4, size))
    vectors = [centres[n % 4] + random.standard_normal(size) * 0.8 for n in range(400)]
    # A third of the rows are copies of one vector, under every label.
    vectors[:130] = [vectors[0]] * 130
    rows = [(n, vector.tolist(), int(random.integers(4))) for n, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, scale=scale)
    assert sorted(map(tuple, got.collect())) == by_all_pairs(rows, set(range(0, 400, 10)), scale=scale)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [0.9, 0.1], 1), (3, [0.5, 0.5], 2), (4, None, 2), (5, [None, 1.0], 2), (6, [0.6, float("nan")], 2)]
    rows += [(7, [0.6, 0.0], None), (None, [0.6, 0.0], 2), (8, [0.6], 2), (9, [0.0, 0.0], 2), (3, [0.5, 0.5], 2), (10, [float("inf"), 0.0], 2)]
    table = spark.createDataFrame([(*row, "x", 0) for row in rows], "vec_id long, embedding array<double>, label int, anchor string, id int")
    got = hard_negatives.mine(table, F.col("vec_id") == 1)
    assert sorted(map(tuple, got.collect())) == [(1, 2, 1, 3, 58880, 32768), (1, 2, 2, 3, 58880, 32768)]
    for none in (table.limit(0), table.where("vec_id = 4"), table.where("vec_id = 1")):
        assert hard_negatives.mine(none, F.col("vec_id") == 1).count() == 0
