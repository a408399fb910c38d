"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def brute(rows, is_anchor, positives=5, negatives=3):
    known = {}
    for vec_id, label, vector, _ in sorted((row for row in rows if None not in row[:3]), key=lambda row: row[:3], reverse=True):
        if all(x is not None and np.isfinite(x) for x in vector):
            known[vec_id] = (label, np.floor(256 * np.array([*vector, *[0.0] * (4 - len(vector))])))
    out = set()
    for anchor in filter(is_anchor, known):
        label, vector = known[anchor]
        ranked = sorted((-int(vector @ other), vec_id, own) for vec_id, (own, other) in known.items() if vec_id != anchor)
        for score, positive, _ in [row for row in ranked if row[2] == label][:positives]:
            near = [row for row in ranked if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score]
            out |= {(anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(near[:negatives], 1)}
    return out


@pytest.mark.parametrize("leaf_rows", [4096, 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, leaf_rows):
    for name, size in (("LEAF_ROWS", leaf_rows), ("BLOCK_ROWS", 30), ("BLOCK_ANCHORS", 7), ("SAMPLE_ROWS", 150)):
        monkeypatch.setattr(hard_negatives, name, size)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 4))
    vectors = [(centres[i % 6] + draw.normal(size=4) * 0.4).tolist() for i in range(300)]
    rows = [(i, int(draw.integers(3)), vector, "x") for i, vector in enumerate(vectors)]
    rows += [(1000 + i, i % 2, [1.0, 0.0, 0.0, 0.0], "x") for i in range(100)]  # equal vectors
    rows += [(2000, 1, [0.0] * 4, "x"), (2001, None, [1.0] * 4, "x"), (2002, 1, None, "x"), (2003, 1, [1.0, None], "x"),
             (2004, 1, [float("nan")], "x"), (2005, 1, [float("inf")], "x"), (2010, 2, [3.0], "x"), (2020, 0, [], "x"),
             (None, 1, [1.0] * 4, "x"), rows[0], (10, 2, [9.0] * 4, "x")]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    got = {tuple(row) for row in found.collect()}
    assert got == brute(rows, lambda vec_id: vec_id % 10 == 0) and len(got) > 300


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([(1, 1, [1.0], "")], SCHEMA), F.lit(True)).count() == 0


def test_the_tree_leaves_out_subtrees_without_losing_rows():
    draw = np.random.default_rng(3)
    vectors = np.repeat(draw.normal(size=(8, 6)) * 100, 40, axis=0) + draw.normal(size=(320, 6))
    tree = hard_negatives.Tree(np.arange(320), np.zeros(320, int), vectors, 320 * 100)
    directions, norms = hard_negatives._directions(vectors)
    leaf, passed = tree.place(directions)
    tree.measure({one: {"near": passed[leaf == one].min(axis=0), "far": passed[leaf == one].max(axis=0), "short": norms[leaf == one].min(),
                        "long": norms[leaf == one].max()} for one in set(leaf.tolist())})
    scores = vectors[:1] @ vectors.T
    low, high = np.array([0.5 * scores.max()]), np.array([0.8 * scores.max()])
    reached = {one for one, _ in tree.reach(vectors[:1], low, high)}
    assert set(leaf[(scores[0] >= low) & (scores[0] <= high)]) <= reached and len(reached) < tree.leaves
