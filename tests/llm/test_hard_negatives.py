"""Hard negatives against scoring every vector."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from fareflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string, page int, values string"


def expected_rows(rows: list[tuple]) -> Counter:
    usable = [r for r in rows if None not in (r[0], r[1], r[2]) and all(x is not None and np.isfinite(x) for x in r[1])]
    fixed = [[int(np.floor(256 * x)) for x in r[1]] for r in usable]
    out: Counter = Counter()
    for a, anchor in enumerate(usable):
        if anchor[0] % 10:
            continue
        others = [(-sum(x * y for x, y in zip(fixed[a], v, strict=True)), usable[i][0], usable[i][2])
                  for i, v in enumerate(fixed) if i != a and len(v) == len(fixed[a])]
        others.sort()
        for high, positive, _ in [o for o in others if o[2] == anchor[2]][:5]:
            near = [o for o in others if o[2] != anchor[2] and -80 * high <= -100 * o[0] <= -100 * high][:5]
            for rank, (score, negative, _) in enumerate(near, 1):
                out[anchor[0], positive, rank, negative, -high, -score] += 1
    return out


@pytest.mark.parametrize("pages", [8192, 40])
def test_negatives_match_all_scores(spark, monkeypatch, pages):
    monkeypatch.setattr(hard_negatives, "PAGE_ROWS", pages)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 9)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(25, 6))
    rows = [(i, (base[i % 25] + rng.normal(size=6) * 0.1 * (i % 4)).tolist(), int(rng.integers(3)), None, 1, "x") for i in range(300)]
    rows += [(1000 + i, rows[0][1], i % 2, None, 1, None) for i in range(100)]  # one very common vector
    rows += [(2000, None, 1, None, 1, None), (2010, [None, 1.0], 1, None, 1, None), (2020, [float("inf")] * 6, 1, None, 1, None),
             (2030, rows[3][1], None, None, 1, None), (None, rows[3][1], 1, None, 1, None), (2040, [0.0] * 6, 1, None, 1, None),
             (2050, [], 1, None, 1, None), (2060, [0.5, 0.5], 0, None, 1, None), (2061, [0.5, 0.6], 0, None, 1, None),
             (2062, [0.5, 0.5], 1, None, 1, None), (2070, [3e9, -2e9, 1.0, 0.0, 0.0, 0.0], 2, None, 1, None)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), every=10)
    assert Counter(map(tuple, got.collect())) == expected_rows(rows)


def test_rows_that_share_an_id_are_different_rows(spark):
    near, far = [1.0, 0.0], [0.9, 0.0]
    rows = [(0, near, 1), (0, near, 1), (5, far, 2)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert [tuple(r) for r in got.collect()] == [(0, 0, 1, 5, 65536, 256 * 230)] * 2


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_leaves_hold_every_row_once():
    values = np.random.default_rng(1).integers(-9, 9, (1000, 3))
    leaves = hard_negatives.pack_leaves(values, 16)
    assert sorted(np.concatenate(leaves).tolist()) == list(range(1000)) and max(map(len, leaves)) <= 16
