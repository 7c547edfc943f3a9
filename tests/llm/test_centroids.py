"""Vector clusters against plain whole-number arithmetic. All vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from stockyard.llm import centroids
from stockyard.llm.centroids import candidates, cluster_vectors, hilbert_keys

KIND = "vec_id long, embedding array<double>, cluster string"


def cluster_by_hand(vectors, k, rounds, scale):
    points = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centres = [points[i] for i in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for p in points.values():
            groups[nearest(p)[1]].append(p)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c
                   for g, c in zip(groups, centres)]
    return {i: nearest(p) for i, p in points.items()}, centres


@pytest.mark.parametrize("block", [7, 512])
def test_clusters_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(centroids, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    # Far groups, one very common vector, and small whole numbers with many equal distances.
    values = rng.normal(size=(600, 10)) / 8 + 9 * (np.arange(600) % 4)[:, None]
    values[100:300] = values[100]
    values[300:400] = rng.integers(-1, 2, (100, 10)) / 4
    vectors = dict(enumerate(values.tolist()))
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], KIND).repartition(4)
    got = cluster_vectors(frame, k=5, dims=10, scale=4)
    want, centres = cluster_by_hand(vectors, 5, 3, 4)
    assert {r.vec_id: (r.distance, r.cluster) for r in got.members.collect()} == want
    clusters = got.clusters.orderBy("cluster").collect()
    assert [r.centroid for r in clusters] == centres
    for r in clusters:
        own = [d for d, c in want.values() if c == r.cluster]
        assert (r["size"], r.inertia) == (len(own), sum(own))


def test_boxes_rule_out_far_centroids_and_keep_equal_ones():
    centres = np.array([[0, 0], [100, 0], [4, 0], [0, 0]])
    assert candidates(np.array([0, 0]), np.array([1, 1]), centres).tolist() == [0, 3]
    assert candidates(np.array([0, 0]), np.array([4, 1]), centres).tolist() == [0, 2, 3]


def test_curve_visits_every_cell_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, None), (3, [1.0]), (4, [nan, 1.0]), (5, [None, 1.0]),
            (6, [inf, 0.0]), (7, [-0.5, 1.0]), (7, [-0.5, 1.0]), (None, [9.0, 9.0]), (8, [])]
    frame = spark.createDataFrame([(*r, None) for r in rows], KIND)
    got = cluster_vectors(frame, k=4, dims=2)
    assert sorted((r.vec_id or 0, r.distance) for r in got.members.collect()) == [
        (0, 0), (1, 0), (7, 0), (7, 0)]
    assert got.clusters.count() == 4
    none = cluster_vectors(frame.where("vec_id = 2"), dims=2)
    assert none.members.count() == 0 and none.clusters.count() == 0
