"""Vectors whose neighbours the graph search misses, made up here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from courtflow.llm import embedding_neighbours


def test_links_are_exact_when_the_search_keeps_missing_them(spark, monkeypatch):
    def blind(cosine):
        def run(region):
            home = region.filter(region["home"])
            return pa.table({"node": home["node"], "links": np.zeros(len(home), np.int64), "root": home["node"]})
        return run

    monkeypatch.setattr(embedding_neighbours, "_search", blind)
    monkeypatch.setattr(embedding_neighbours, "BLOCK", 20, raising=False)
    points = np.random.default_rng(8).normal(size=(40, 8))
    vectors = np.vstack([points, points[:30] + 0.01, points[:5]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = embedding_neighbours.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    roots = embedding_neighbours.local_roots(len(vectors), *np.nonzero(near))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (near[i].sum(), roots[i]) for i in range(len(vectors))}


def test_popular_vectors_keep_short_lists():
    """One vector with thousands of near copies around it: lists stay short, all copies are found."""
    rng = np.random.default_rng(8)
    middle = rng.normal(size=32)
    vectors = np.vstack([middle, middle + 0.1 * rng.normal(size=(3000, 32)), rng.normal(size=(500, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lists = embedding_neighbours.build_graph(vectors)
    assert max(map(len, lists)) < 10 * embedding_neighbours.DEGREE
    nodes = np.array([0, 5, 3100])
    near, found = embedding_neighbours.range_search(nodes, vectors, embedding_neighbours._padded(lists, len(vectors)), 0.98)
    expected = (vectors[nodes] @ vectors.T >= 0.98).sum(axis=1)
    assert (np.bincount(near, minlength=3) >= 0.99 * expected).all() and expected[0] > 2500 and len(found) == len(set(zip(near, found)))
