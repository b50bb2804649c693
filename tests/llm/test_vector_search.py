"""Top-k search against brute force."""

import numpy as np
import pytest

from stockwise.llm.vector_search import nearest_vectors_job, quantised, top_k


def brute_force(rows, queries, k=10):
    vectors = {r.vec_id: np.floor(np.array(r.embedding, np.float64) * 1024).astype(np.int64) for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}
    out = set()
    for q in filter(queries, vectors):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_dir, folder):
    rows = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").collect()
    assert set(map(tuple, nearest_vectors_job(spark, f"{data_dir}/{folder}").collect())) == brute_force(rows, lambda i: i % 100 == 0)


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [0.5, -0.25]) for i in range(30)] + [(30, None), (31, [nan, 1.0]), (32, [1.0, None]), (33, [inf, 0.0]), (34, [3.0, -4.0]), (35, [-9.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as score")
    vectors = quantised(df)
    got = set(map(tuple, top_k(vectors.where("vec_id % 10 = 0"), vectors, 4).collect()))
    assert got == brute_force(df.collect(), lambda i: i % 10 == 0, 4)
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0
    assert top_k(vectors.where("vec_id = 1"), vectors.where("vec_id < 3")).count() == 2


def test_repeated_rows_count_once(spark):
    rows = [(i, [i % 7 - 3.0, i % 5 - 2.0]) for i in range(40)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    thrice = quantised(once.union(once).union(once.where("vec_id < 9")))
    got = list(map(tuple, top_k(thrice.where("vec_id % 10 = 0"), thrice, 4).collect()))
    assert len(got) == 16 and set(got) == brute_force(once.collect(), lambda i: i % 10 == 0, 4)
