"""Exact top-k search by a Voronoi join on inner products.

Vectors are grouped by their nearest pivot.  A group's pivot, size and radius
bound every inner product with its members from below and above.  A query goes
only to groups whose upper bound reaches the k-th best score that the lower
bounds already promise; groups are searched on their own, large ones in parts,
and the best of their answers are the query's answer.  A task holds one part at
a time and lets the queries pass by, so its memory doesn't grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.sources.tables import read_table

#: Vectors that serve as pivots.
PIVOTS = 48

#: Rows of a group that are searched at a time, and queries at a time.
PART_ROWS = 4096
QUERY_ROWS = 256


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, in floating point where that is exact."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def quantised(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and vector, whose components are the whole parts of ``scale`` times
    the embedding's; without vectors that are null or hold a null or non-finite component."""
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vector = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return embeddings.where(x.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.col("vec_id").isNotNull()).select("vec_id", vector.alias("vector"))


def _needed_groups(queries: np.ndarray, ids: np.ndarray, pivots: np.ndarray, pivot_ids: np.ndarray, sizes: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
    """For each query and group, whether the group may hold one of the k best."""
    centre = inner_products(queries, pivots).astype(float)
    reach = np.linalg.norm(queries.astype(float), axis=1)[:, None] * radii * (1 + 1e-9) + 1e-6
    low, high = centre - reach, centre + reach
    order = np.argsort(-low, axis=1)
    promised = np.cumsum(sizes[order], axis=1) >= k + 1  # the query itself may be among them
    at = promised.argmax(axis=1)
    rows = np.arange(len(queries))
    sure = np.where(promised.any(axis=1), low[rows, order[rows, at]], -np.inf)
    if len(pivots) > k:  # pivots are candidates themselves
        others = np.where(pivot_ids == ids[:, None], -np.inf, centre)
        sure = np.maximum(sure, np.partition(others, -k, axis=1)[:, -k])
    return (high >= sure[:, None]) & (sizes > 0)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both have vec_id and vector (whole numbers, all of one length).  Returns
    query_id, rank (from 1), vec_id and score; equal scores go by vec_id.  A
    query is no candidate of its own.  With fewer candidates than k, all are
    returned; other columns are ignored; empty tables give an empty result.
    Rows that share a vec_id are taken for copies and count once.
    """
    spark = candidates.sparkSession
    chosen = candidates.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas().drop_duplicates("vec_id")
    if chosen.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.array(chosen.vector.tolist(), np.int64).reshape(len(chosen), -1)
    pivot_ids = chosen.vec_id.to_numpy(np.int64)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.array(batch.vector.tolist(), np.int64).reshape(len(batch), -1).astype(float)
            squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T.astype(float) + (pivots.astype(float) ** 2).sum(axis=1)
            group = squares.argmin(axis=1)
            distance = np.linalg.norm(vectors - pivots[group], axis=1)
            yield batch.assign(group=group, distance=distance)

    grouped = candidates.select("vec_id", "vector").mapInPandas(assign, "vec_id long, vector array<long>, group int, distance double")
    # Copies don't count, so a group promises as many answers as its ids have different remainders; k + 1 are enough.
    remainder = F.pmod(F.xxhash64("vec_id"), F.lit(64 * (k + 1)))
    summary = grouped.groupBy("group").agg(F.count("*").alias("n"), F.count_distinct(remainder).alias("ids"), F.max("distance").alias("radius")).toPandas()
    sizes, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    sizes[summary.group], radii[summary.group] = summary.ids, summary.radius
    parts = np.zeros(len(pivots), np.int64)
    parts[summary.group] = -(-summary.n // PART_ROWS)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.array(batch.vector.tolist(), np.int64).reshape(len(batch), -1)
            needed = _needed_groups(vectors, batch.vec_id.to_numpy(np.int64), pivots, pivot_ids, sizes, radii, k)
            query, group = np.nonzero(needed)
            for group_no in np.unique(group):
                sent = batch.iloc[query[group == group_no]]
                for part in range(parts[group_no]):
                    yield sent.assign(group=group_no, part=part)

    def best_of(ids: np.ndarray, vectors: np.ndarray, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        for start in range(0, len(asked), QUERY_ROWS):
            block = asked.iloc[start : start + QUERY_ROWS]
            scores = inner_products(np.array(block.vector.tolist(), np.int64), vectors)
            for query_id, row in zip(block.vec_id, scores):
                row, other = row[ids != query_id], ids[ids != query_id]
                if len(row) > k:
                    least = np.partition(row, -k)[-k]
                    above, equal = np.flatnonzero(row > least), np.flatnonzero(row == least)
                    best = np.concatenate([above, equal[: k - len(above)]])
                    row, other = row[best], other[best]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": other, "score": row}))
        return pd.concat(found, ignore_index=True)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted: of each part first the candidates, then the queries."""
        current, held, ready = None, [], None
        for batch in batches:
            for (group, part, asking), rows in batch.groupby(["group", "part", "asking"]):
                if (group, part) != current:
                    current, held, ready = (group, part), [], None
                if not asking:
                    held.append(rows)
                elif held:
                    if ready is None:
                        members = pd.concat(held).drop_duplicates("vec_id").sort_values("vec_id")
                        ready = members.vec_id.to_numpy(), np.array(members.vector.tolist(), np.int64)
                    yield best_of(*ready, rows)

    n_parts = F.element_at(F.array(*(F.lit(max(1, int(p))) for p in parts)), F.col("group") + 1)
    rows = grouped.withColumn("part", F.pmod(F.xxhash64("vec_id"), n_parts).cast("int")).drop("distance")
    asked = queries.select("vec_id", "vector").dropDuplicates(["vec_id"]).mapInPandas(send, "vec_id long, vector array<long>, group int, part int")
    both = rows.withColumn("asking", F.lit(False)).unionByName(asked.withColumn("asking", F.lit(True)))
    dealt = both.repartition("group", "part").sortWithinPartitions("group", "part", "asking")
    answers = dealt.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    vectors = quantised(read_table(spark, root, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
