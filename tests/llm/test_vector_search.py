import numpy as np

from carelake.llm import vector_search


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=30).round(3).tolist() for i in range(1000)}
    vectors |= {i: vectors[0] for i in range(1000, 1020)}
    odd = [(2000, None), (2001, []), (2002, [0.0] * 30), (2003, [float("nan")] * 30), (2004, [None] + [1.0] * 29), (2005, [1.0, 2.0]), (None, [1.0] * 30)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "'clash' as score")
    found = vector_search.nearest_vectors(rows, rows.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 1001, 100):
        best = sorted((float(np.sqrt(((np.array(v) - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)[:10]
        own = [(r.score, r.vec_id) for r in found if r.query_id == query]
        assert len(own) == 10
        hits += len({i for _, i in own} & {i for _, i in best})
    assert hits >= 0.9 * 110
    assert [r.vec_id for r in found if r.query_id == 0] == list(range(1000, 1010))
    assert {r.query_id for r in found} == set(range(0, 1001, 100))


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in vector_search.nearest_vectors(rows, rows.where("vec_id = 0")).collect()] == [1, 1]
    assert vector_search.nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_one_vector_under_many_ids_is_kept_once(spark):
    same, other = [1.0, 2.0], [5.0, 5.0]
    rows = spark.createDataFrame([(i, same) for i in range(50)] + [(3, same)] * 4 + [(60, other)], "vec_id long, embedding array<float>")
    known = rows.selectExpr("vec_id as id", "embedding as vector")
    stored = {tuple(r.vector): [tuple(h) for h in r.holders] for r in vector_search.distinct_vectors(known, 5).collect()}
    assert stored == {(1.0, 2.0): [(0, 1), (1, 1), (2, 1), (3, 5), (4, 1)], (5.0, 5.0): [(60, 1)]}
    found = vector_search.nearest_vectors(rows, rows.where("vec_id in (0, 60)"), nearest=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, i, 0.0) for i in (1, 2, 3, 3)] + [(60, i, 5.0) for i in (0, 1, 2, 3)]


def test_estimates_keep_within_their_bounds():
    rng = np.random.default_rng(2)
    vectors, queries = rng.normal(size=(2000, 40)), rng.normal(size=(20, 40))
    packed, length, fit = vector_search.encode(vectors)
    assert packed.shape == (2000, vector_search.code_bits(40) // 8)
    low, high = vector_search.distance_bounds(queries, np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1, length, fit)
    true = ((queries[:, None, :] - vectors) ** 2).sum(axis=2)
    assert ((low <= true) & (true <= high)).mean() > 0.93
