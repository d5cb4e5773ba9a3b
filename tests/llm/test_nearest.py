"""Nearest neighbours against brute force, with unusable, equal and repeated vectors."""

from __future__ import annotations

import numpy as np

from tradebook.llm.nearest import MeansTree, calibrated_visits, nearest_neighbours


def test_repeated_rows_count_once(spark):
    rows = [(k, [1.0 + k, 2.0]) for k in range(10)]
    table = spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id = 0").limit(1), neighbours=8).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [9, 8, 7, 6, 5, 4, 3, 2]


def test_small_leaves_give_all_neighbours(spark):
    vectors = np.random.default_rng(6).normal(size=(400, 4))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0"), recall=0.0).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * 40


def test_recall_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 16)) + 3 * random.normal(size=(12, 16))[np.arange(3000) % 12]
    vectors[100:600] = vectors[100]  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), rows[100]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 3000, 20):
        scores = np.round((vectors * vectors[query]).sum(axis=1), 11)
        order = [k for k in np.lexsort((np.arange(3000), -scores)) if k != query][:20]
        assert len(found[query]) == 20 and all(abs(scores[v] - s) < 1e-9 for v, s in found[query])
        hits += len(set(order) & {v for v, _ in found[query]})
    assert set(found) == set(range(0, 3000, 20))
    assert hits >= 0.9 * 20 * 150
    assert nearest_neighbours(table.where("false"), table).count() == 0


def test_clustered_vectors_need_few_leaves():
    random = np.random.default_rng(9)
    vectors = 4 * random.normal(size=(500, 16))[random.integers(0, 500, 10_000)] + random.normal(size=(10_000, 16)) / 4
    tree = MeansTree.fit(vectors)
    visits = calibrated_visits(tree, vectors, 20)
    held = np.bincount(tree.assign(vectors), minlength=tree.leaves) / len(vectors)
    assert np.mean([held[tree.visits(q, visits)].sum() for q in vectors[::100]]) < 0.1
