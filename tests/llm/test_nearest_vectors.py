"""Nearest vectors against brute force."""

import numpy as np

from dropwise.llm import nearest_vectors

TYPES = "vec_id long, embedding array<float>, score int"


def brute(vectors, queries, k):
    ids, data = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], np.float32).astype(float)
    found = {}
    for query, vector in queries:
        distance = np.sqrt(((data - np.array(vector, np.float32).astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:k]
        found[query] = [(int(ids[i]), float(distance[i])) for i in order]
    return found


def test_recall_and_distances(spark):
    random = np.random.default_rng(1)
    data = random.normal(size=(6000, 24)) + 2 * random.normal(size=(12, 24))[random.integers(0, 12, 6000)]
    data[1000:3000] = data[999] + random.normal(size=(2000, 24)) * 0.01  # a third of all lies close together
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], TYPES).repartition(5)
    found = {}
    for r in nearest_vectors.nearest(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    wanted = brute(rows, rows[::100], 10)
    assert found.keys() == wanted.keys() and all(len(f) == 10 for f in found.values())
    assert np.mean([len(dict(found[q]).keys() & dict(w).keys()) / 10 for q, w in wanted.items()]) >= 0.95
    for query, near in found.items():
        assert near == sorted(near, key=lambda r: (r[1], r[0]))
        vector = np.array(rows[query][1], np.float32).astype(float)
        assert all(abs(s - np.linalg.norm(np.array(rows[i][1], np.float32).astype(float) - vector)) < 1e-12 for i, s in near)


def test_ties_copies_and_unusable_vectors(spark):
    unit = np.eye(6).tolist()
    rows = [(i, unit[i % 6]) for i in range(60)]
    odd = [(100, None), (200, [0.0] * 6), (300, [1.0, None, *[0.0] * 4]), (400, [float("nan")] * 6), (500, [float("inf")] + [0.0] * 5), (600, []), (700, [1.0]), (None, unit[0])]
    vectors = spark.createDataFrame([(*row, 1) for row in [*rows, *rows[:9], *odd]], TYPES).repartition(3)
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0 OR vec_id >= 100"), 8).collect()
    wanted = brute(rows, [(i, v) for i, v in rows if i % 20 == 0], 8)
    assert {(r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in found} == {
        (q, rank, i, round(s, 9)) for q, near in wanted.items() for rank, (i, s) in enumerate(near, 1)}
    assert len(found) == 24


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1), (5, [1.0, 3.0], 1)], TYPES)
    assert [tuple(r) for r in nearest_vectors.nearest(one, one.where("vec_id = 0")).collect()] == [(0, 1, 5, 1.0)]
    assert nearest_vectors.nearest(one.limit(0), one).count() == 0


def test_vectors_are_not_broadcast(spark, capsys):
    rows = [(i, [float(i % 7), float(i % 11), 1.0], 1) for i in range(300)]
    vectors = spark.createDataFrame(rows, TYPES)
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id % 100 = 0"))
    assert found.count() == 30 and len(found.collect()) == 30
    found.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
