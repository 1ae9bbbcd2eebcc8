"""Near-duplicate embeddings against all pairs, over tables and small rows with odd vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import vectors

ROWS = "vec_id long, embedding array<double>, links string"


def expected(rows, threshold=0.9):
    """(id, links, component, kept) of each row by comparing all pairs."""
    good = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    links = {k: set() for k in range(len(rows))}
    places = [k for k, ok in enumerate(good) if ok]
    for size in {len(rows[k][1]) for k in places}:
        own = np.array([k for k in places if len(rows[k][1]) == size])
        x = np.array([rows[k][1] for k in own], float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        same = np.array([[tuple(rows[a][1]) == tuple(rows[b][1]) for b in own] for a in own]) if len(own) < 100 else False
        for a, b in zip(*np.nonzero((x @ x.T >= threshold) | same), strict=True):
            if a != b:
                links[own[a]].add(own[b])
    result, component = Counter(), {}
    for k in links:
        if k not in component:
            group, todo = {k}, [k]
            while todo:
                new = links[todo.pop()] - group
                group |= new
                todo.extend(new)
            component |= dict.fromkeys(group, min((rows[m][0] for m in group if rows[m][0] is not None), default=None))
        result[rows[k][0], len(links[k]), component[k], rows[k][0] == component[k]] += 1
    return result


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_all_pairs(spark, data_dir, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(str(data_dir / folder / "embeddings.parquet")).collect()]
    result = vectors.embedding_duplicates(spark, str(data_dir / folder))
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert Counter(map(tuple, result.collect())) == expected(rows)


def test_odd_vectors(spark):
    x, nan = [1.0, 2.0, -3.0], float("nan")
    rows = [(5, x), (5, x), (4, x), (None, x), (3, [2.0, 4.0, -6.0]), (9, [-v for v in x]), (1, None), (2, []), (6, [0.0, -0.0]), (7, [0.0, 0.0])]
    rows += [(8, [1.0, nan]), (10, [1.0, None]), (11, [float("inf"), 1.0]), (12, [1.0, 2.0]), (13, [1e300, 2e300]), (None, None), (14, [0.0, 1.0]), (15, [-0.0, 1.0])]
    found = vectors.near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], ROWS))
    assert Counter(map(tuple, found.collect())) == expected(rows)
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], ROWS)).count() == 0


def test_many_tables_and_divided_buckets(spark, monkeypatch):
    """Chains and dense groups keep all links when buckets are small and their cells are smaller."""
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((60, 16))
    near = np.repeat(centers, rng.integers(1, 60, 60), axis=0)
    points = near + 0.13 * rng.standard_normal(near.shape)
    rows = [(k, v.tolist()) for k, v in enumerate(points)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], ROWS).repartition(4)
    pairs = lambda counter: sum(n * links for (_, links, *_), n in counter.items())
    monkeypatch.setattr(vectors, "CELL", 7)
    alone = Counter(map(tuple, vectors.near_duplicate_vectors(frame).collect()))
    assert vectors.hash_sizes(len(rows), 0.9, 0.99)[0] > 0
    monkeypatch.setattr(vectors, "BUCKET", 64)
    hashed = Counter(map(tuple, vectors.near_duplicate_vectors(frame).collect()))
    every = pairs(expected(rows))
    assert 0.995 * every <= pairs(alone) <= every
    assert 0.995 * every <= pairs(hashed) <= every
    monkeypatch.setattr(vectors, "BUCKET", 1 << 20)
    assert Counter(map(tuple, vectors.near_duplicate_vectors(frame).collect())) == expected(rows)
