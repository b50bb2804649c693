"""Compress vectors to one byte per part.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in a codebook of its own.  To find it, space is laid out in coarse
grid cells.  The first part that falls into a cell settles which entries can be
nearest anywhere in it: those whose least distance to the cell's box is no more
than the greatest distance of every other entry.  Parts are then compared to the
entries remembered for their cell only, which gives the same answer as comparing
them to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.session import run_dir
from stockwise.sources.tables import read_table

#: Components are counted in whole steps of 1 / SCALE, up to LARGEST steps from zero.
SCALE, LARGEST = 256, 1 << 28

PARTS, ENTRIES, ROUNDS = 16, 64, 2

#: Cells along the spread of a codebook's entries.
CELLS = 8

#: Cells remembered for each part in a Python worker; when full, the memory starts anew.
REMEMBERED_CELLS = 50_000

#: Vectors that are compared at a time.
TOGETHER = 2048


class Codebook:
    """The entries for one part of the vectors, with the cells seen so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.width = max(1, int((entries.max(axis=0) - entries.min(axis=0)).max()) // CELLS)
        self._forget()

    def _forget(self) -> None:
        self.cells: dict[bytes, int] = {}
        self.candidates = np.zeros((0, len(self.entries)), np.int64)
        self.counts = np.zeros(0, np.int64)

    def _learn(self, cells: np.ndarray) -> None:
        """Remember which entries can be nearest in new cells, lowest number first."""
        low = cells[:, None, :] * self.width
        high = low + self.width - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
        bound = (most**2).sum(axis=2).min(axis=1)
        possible = (least**2).sum(axis=2) <= bound[:, None]
        self.candidates = np.concatenate([self.candidates, np.argsort(~possible, axis=1, kind="stable")])
        self.counts = np.concatenate([self.counts, possible.sum(axis=1)])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance to it; equal distances go to the lower number."""
        cells = np.ascontiguousarray(parts // self.width)
        keys, first, cell_of = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(), return_index=True, return_inverse=True)
        keys = [k.tobytes() for k in keys]
        if len(self.cells) + len(keys) > REMEMBERED_CELLS:
            self._forget()
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        if new:
            self.cells.update({keys[i]: number for number, i in enumerate(new, len(self.cells))})
            self._learn(cells[first[new]])
        row = np.array([self.cells[key] for key in keys])[cell_of]
        # A shorter row is filled up with entries that can't be nearest, which changes nothing.
        compared = self.candidates[row, : self.counts[row].max()]
        distance = ((parts[:, None, :] - self.entries[compared]) ** 2).sum(axis=2)
        least = distance.min(axis=1)
        return np.where(distance == least[:, None], compared, len(self.entries)).min(axis=1), least


def whole_steps(vectors: pa.Array) -> np.ndarray:
    """A row of whole steps for each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """The rows whose embedding is there and has finite components only."""
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return embeddings.where(F.coalesce(~bad & (F.size("embedding") > 0), F.lit(False)))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array by part, entry and component.

    The entries start as the parts of the vectors with the smallest ids.  In
    each round all parts go to their nearest entry, and each entry becomes the
    mean of its parts, rounded down; an entry without parts stays.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    start = whole_steps(first["embedding"].combine_chunks())
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            codebooks, sums = [Codebook(b) for b in books], np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                steps = whole_steps(batch["embedding"]).reshape(batch.num_rows, len(books), -1)
                for at in range(0, len(steps), TOGETHER):
                    for part, book in enumerate(codebooks):
                        values = steps[at : at + TOGETHER, part]
                        entry, _ = book.nearest(values)
                        np.add.at(sums[part], entry, np.column_stack([np.ones(len(values), np.int64), values]))
            part, entry, column = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, column, sums[part, entry, column])], ["part", "entry", "position", "total"])

        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        added = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, position long, total long")
        found = added.groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).toArrow()
        totals[tuple(found[c].to_numpy() for c in ("part", "entry", "position"))] = found["total"].to_numpy()
        books = np.where(totals[:, :, :1] > 0, totals[:, :, 1:] // np.maximum(totals[:, :, :1], 1), books)
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Put ``code`` (a byte for each part) and ``error`` (summed squared distances,
    in steps) in place of each row's embedding."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks]
        for batch in batches:
            steps = whole_steps(batch["embedding"]).reshape(batch.num_rows, len(books), -1)
            codes, errors = np.zeros((len(steps), len(books)), np.uint8), np.zeros(len(steps), np.int64)
            for at in range(0, len(steps), TOGETHER):
                for part, book in enumerate(books):
                    codes[at : at + TOGETHER, part], error = book.nearest(steps[at : at + TOGETHER, part])
                    errors[at : at + TOGETHER] += error
            kept = [batch[c] for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], [*names, "code", "error"])

    names = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    kept = vectors.select(*names, "embedding")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.drop("embedding").schema)
    return kept.mapInArrow(encode, f"{schema}, code binary, error long")


def decode_vectors(encoded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``embedding``: the entries that each row's code stands for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            vectors = codebooks[np.arange(len(codebooks)), codes].reshape(len(codes), -1) / SCALE
            yield batch.append_column("embedding", pa.array(list(vectors), pa.list_(pa.float64())))

    rows = encoded.drop("embedding")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{schema}, embedding array<double>")


def compress_vectors(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """All usable rows of ``embeddings`` with code and error, and the codebooks.

    Rows whose embedding is null, empty, or holds a null or non-finite component
    are left out; all others must have one length.  Components of 2^20 and more
    count as 2^20.  Rows with equal or null ids are kept each; a column that is
    already called code or error is replaced.  An empty table gives an empty
    result and codebooks without entries.
    """
    vectors = usable_vectors(embeddings)
    if vectors.isEmpty():
        nothing = vectors.drop("embedding", "code", "error")
        return nothing.withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")}), np.zeros((PARTS, 0, 0), np.int64)
    codebooks = fit_codebooks(vectors)
    return encode_vectors(vectors, codebooks), codebooks


def compress_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error, the error of all with its label, and a digest of the codebooks."""
    encoded, codebooks = compress_vectors(read_table(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    folder = run_dir(spark, "vector_codes")
    encoded.write.parquet(folder)
    rows = spark.read.parquet(folder)
    totals = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))).cast("binary"), 256)
    return rows.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256")
    )
