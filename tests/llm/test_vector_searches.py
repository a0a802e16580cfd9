import numpy as np
from pyspark.sql import functions as F

from shelfprice.llm.exact_search import top_inner_products
from shelfprice.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def _table(spark, vectors, extra=()):
    return spark.createDataFrame([(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)] + list(extra), SCHEMA)


ODD = [(900_001, None, None), (900_002, [1.0, None] + [0.0] * 14, 1), (900_003, [float("nan")] * 16, 1),
       (900_004, [float("inf")] * 16, 1), (None, [1.0] * 16, 1), (900_005, [], 1), (900_006, [1.0] * 3, 1)]


def test_exact_products_equal_brute_force(spark):
    vectors = np.random.default_rng(0).normal(0, 0.1, (1_500, 16)).astype(np.float32)
    vectors[300:700] = vectors[299]  # ties, many more than fit a result
    vectors[:, 3] = 0
    found = top_inner_products(_table(spark, vectors, ODD), F.col("vec_id") % 50 == 0, 5).collect()
    weights = np.floor(256 * vectors.astype(float)).astype(int)
    for query in range(0, 1_500, 50):
        scores = weights @ weights[query]
        order = [i for i in np.lexsort((np.arange(1_500), -scores)) if i != query][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert mine == [(n + 1, i, scores[i]) for n, i in enumerate(order)]


def test_neighbours_reach_recall(spark):
    vectors = np.random.default_rng(1).normal(0, 0.1, (4_000, 32)).astype(np.float32)
    vectors[1_000:1_500] = vectors[999]
    found = nearest_neighbours(_table(spark, vectors, [(900_007, [0.0] * 32, 1)]), F.col("vec_id") % 100 == 0, 10)
    hits = 0
    rows = found.collect()
    exact = vectors.astype(float)
    for query in range(0, 4_000, 100):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(4_000), distance)) if i != query][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert len(mine) == 10 and all(np.isclose(s, distance[i], rtol=1e-13) for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(order))
    assert hits >= 0.9 * 400


def test_few_and_no_candidates(spark):
    table = _table(spark, np.eye(16)[:4], ODD)
    for search in (top_inner_products, nearest_neighbours):
        found = search(table, F.col("vec_id") == 0, 10)
        assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2, 3]
        assert search(table.limit(0), F.col("vec_id") == 0, 10).count() == 0
        assert search(table.union(table), F.col("vec_id") == 0, 10).count() == 3  # repeated rows count once
