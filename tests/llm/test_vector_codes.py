"""Vector codes against a comparison of every part with every codebook entry."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from stockwise.llm.vector_codes import Codebook, compress_embeddings_job, compress_vectors, decode_vectors


def brute_force(rows, parts=16, entries=64, rounds=2):
    """Answers of the job, in whole numbers throughout."""
    kept = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    kept.sort(key=lambda r: r.vec_id)
    steps = [[math.floor(x * 256) for x in r.embedding] for r in kept]
    size = len(steps[0]) // parts
    cut = np.array(steps).reshape(len(steps), parts, size)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def assign():
        distance = ((cut[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                members = cut[codes[:, p] == e, p]
                if len(members):
                    books[p, e] = members.sum(axis=0) // len(members)
    codes, errors = assign()
    by_label = defaultdict(int)
    for r, error in zip(kept, errors.tolist()):
        by_label[r.label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((r.vec_id, bytes(c.tolist()).hex(), e, by_label[r.label], digest) for r, c, e in zip(kept, codes, errors.tolist()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_dir, folder):
    rows = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").collect()
    got = sorted(map(tuple, compress_embeddings_job(spark, f"{data_dir}/{folder}").collect()))
    assert got == brute_force(rows)


def test_nearest_entry_with_ties():
    random = np.random.default_rng(3)
    for spread in (1, 3, 40, 5000):
        entries, parts = random.integers(-spread, spread + 1, (20, 4)), random.integers(-3 * spread, 3 * spread + 1, (500, 4))
        number, distance = Codebook(entries).nearest(parts)
        every = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_odd_rows(spark):
    plain = [float(i % 5) for i in range(32)]
    rows = [(1, "a", plain), (None, "a", plain), (1, None, plain), (2, "b", None), (3, "b", [float("nan")] * 32), (4, "b", [None] * 32), (5, "b", []), (6, "c", [1e30] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, code string, embedding array<float>")
    encoded, codebooks = compress_vectors(table)
    found = encoded.collect()
    assert len(found) == 4 and all(r.error == 0 for r in found)
    assert [r.embedding for r in decode_vectors(encoded, codebooks).where("vec_id = 1").collect()] == [plain, plain]
    nothing, _ = compress_vectors(table.limit(0))
    assert nothing.count() == 0
