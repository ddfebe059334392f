"""Mined negatives against all inner products of small made-up tables."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.llm import hard_negatives as mining

SCHEMA = "item_id long, label int, vector array<float>, slot string, score string"


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 20), st.integers(1, 5), st.integers(1, 7), st.integers(0, 24), st.integers(0, 2**31))
def test_lookups_give_exact_inner_products(width, anchors, rows, bits, seed):
    rng = np.random.default_rng(seed)
    a, r = (rng.integers(-(1 << bits), (1 << bits) + 1, (n, width)) for n in (anchors, rows))
    assert (mining.SubsetSums(a).scores(mining.bit_planes(r)) == r @ a.T).all()


def test_vectors_of_unequal_length_are_filled_with_zeros():
    column = pa.array([[0.5, -0.001], [], [1.0, 2.0, 3.0]], pa.list_(pa.float32()))
    assert mining.scaled_vectors(column, 256).tolist() == [[128, -1, 0], [0, 0, 0], [256, 512, 768]]
    assert mining.scaled_vectors(column, 256, 2).tolist() == [[128, -1], [0, 0], [256, 512]]
    assert mining.scaled_vectors(column[:1], 256, 3).tolist() == [[128, -1, 0]]


def brute_force(rows, every=5, keep=5, negatives=3):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) and abs(x) < 2**16 for x in r[2])]
    width = max([len(r[2]) for r in rows], default=0)
    vectors = [np.floor(256 * np.array([*r[2], *[0] * (width - len(r[2]))], np.float32).astype(float)).astype(np.int64) for r in rows]
    out = []
    for a, vector in zip(rows, vectors):
        if a[0] % every:
            continue
        scored = sorted((-int(vector @ v), r[0], r[1]) for r, v in zip(rows, vectors))
        for p, positive, _ in [s for s in scored if s[2] == a[1] and s[1] != a[0]][:keep]:
            fit = [s for s in scored if s[2] != a[1] and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(a[0], positive, k + 1, s[1], -p, -s[0]) for k, s in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("block_anchors", [mining.BLOCK_ANCHORS, 7])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, block_anchors):
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", block_anchors)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=12)
    # One label holds most rows, and rounding makes many ties.
    rows = [(k, int(rng.choice([1, 1, 1, 2, 3])), (centre + rng.normal(size=12).round(1)).round(1).tolist(), "x", None)
            for k in range(240)]
    rows += [rows[10], rows[11], (300, None, rows[0][2], None, "x"), (305, 1, None, None, None), (None, 1, rows[0][2], None, None),
             (310, 1, [None, 1.0], None, None), (315, 2, [float("nan")], None, None), (320, 2, [float("inf")], None, None),
             (325, 1, [], None, None), (330, 7, [1.0] * 12, None, None), (335, 2, [0.5, 0.25], None, None),
             (340, 3, [1e30], None, None)]
    found = mining.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("item_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_no_rows(spark):
    assert mining.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
