"""Near-duplicate vectors in large groups, which must not hide links to or between others."""

import numpy as np
import pytest

from feedforge.llm import near_vectors


def _turned(rng, centre, cosine):
    """A unit vector at ``cosine`` to the unit vector ``centre``."""
    side = rng.normal(size=len(centre))
    side -= side @ centre * centre
    return cosine * centre + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side)


def test_large_groups_of_vectors_hide_no_links(spark):
    rng = np.random.default_rng(5)
    data = []
    for _ in range(12):  # two groups of 15 close vectors each, and 12 equal ones, near each other
        first = _turned(rng, np.eye(32)[0], 0)
        for centre in (first, _turned(rng, first, 0.95)):
            data += [_turned(rng, centre, 0.9999) for _ in range(15)] + [centre] * 12
    data = np.array(data)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    near = data @ data.T >= 0.93
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        i: (near[i].sum() - 1, i // 54 * 54) for i in range(len(data))}


def test_audit_of_links_is_not_outweighed_by_a_large_group(spark):
    rng = np.random.default_rng(6)
    pairs = [_turned(rng, np.eye(48)[0], 0) for _ in range(40)]
    data = [_turned(rng, np.eye(48)[0], 0.999) for _ in range(300)] + pairs + [_turned(rng, v, 0.96) for v in pairs]
    nodes = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(data)], "node long, label long, vector array<double>")
    # The large group is whole, but only half of the pairs are found.
    groups = spark.createDataFrame([(i, 0 if i < 300 else i - 40 if i >= 360 else i) for i in range(380)],
                                   "node long, component long")
    assert near_vectors.audit_recall(nodes, groups, 0.93) == pytest.approx(0.5)
    links = near_vectors.all_links(nodes, 0.93).collect()
    assert {(min(r), max(r)) for r in links if max(r) >= 300} == {(i, i + 40) for i in range(300, 340)}


def test_descent_finds_lone_pairs_without_comparing_all(spark, monkeypatch):
    rng = np.random.default_rng(8)
    alone = [_turned(rng, np.eye(64)[0], 0) for _ in range(1650)]
    data = alone + [_turned(rng, v, 0.95) for v in alone[:150]]

    def refuse(*_):
        raise AssertionError("the rounds did not reach the recall")

    monkeypatch.setattr(near_vectors, "all_links", refuse)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.component_id for r in near_vectors.near_duplicates(rows).collect()}
    assert all(found[i] == i for i in range(1650))
    assert sum(found[1650 + i] == i for i in range(150)) >= 0.95 * 150


def test_first_links_follow_the_vectors(spark):
    rng = np.random.default_rng(9)
    alone = [_turned(rng, np.eye(64)[0], 0) for _ in range(900)]
    data = alone + [_turned(rng, v, 0.999) for v in alone]
    nodes = spark.createDataFrame([(i, 0, v.tolist(), i % 7, i) for i, v in enumerate(data)],
                                  "node long, label long, vector array<double>, weight long, id long")
    links = {(min(r.a, r.b), max(r.a, r.b)) for r in near_vectors._first_links(nodes, 1, 6).collect()}
    assert sum((i, i + 900) in links for i in range(900)) > 600
