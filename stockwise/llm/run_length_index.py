"""Mark strings of bytes that stand more than once in a repetitive corpus.

Every string of ``LENGTH`` bytes has a sample: of the shorter strings within it,
the one with the least hash.  Equal strings have equal samples, so a string's
other places lie around the other places of its sample.  The strings with one
sample in a row make up a stretch of text; stretches around samples that occur
once are done with, and stretches that occur as a whole more than once are
repeated throughout.

The others are gathered by sample, and a run-length index is built over each
portion of them: the Burrows-Wheeler transform, of which only the places at the
ends of its runs are kept.  Two neighbours within a run go on matching one byte
further to the left, so the longest match of any place ends where that of some
run end to its left does.  Streaming over the text, a place's matching statistic
is what the run ends before it still reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stockwise.llm.words import MULTIPLIER, spread
from stockwise.session import run_dir
from stockwise.sources.tables import read_table

#: A repeated string has at least this many bytes.
LENGTH = 400

#: Bytes of a sample; a power of two.
SAMPLE = 32

#: Bytes that are indexed at a time, so that two places and a rank fit into 64 bits.
PORTION = (1 << 21) - 2

#: Above this many stretches, those around one sample are compared string by string instead.
MANY_STRETCHES = PORTION // (2 * LENGTH)

PLACE = np.uint64((1 << 32) - 1)


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length in bytes of each stretch of a text, and the hash of its sample."""
    count = len(text) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes, size, factor = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, MULTIPLIER
    while size < SAMPLE:
        hashes = hashes[:-size] * factor + hashes[size:]
        size, factor = 2 * size, np.uint64(int(factor) ** 2 % 2**64)
    hashes = spread(hashes)
    # The upper half of a hash decides, then the place.
    least, size, window = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - SAMPLE + 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[window - size :])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    lengths = np.diff(np.append(starts, count)) + LENGTH - 1
    return starts, lengths, hashes[(least[starts] & PLACE).astype(np.int64)]


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Places of a text in the order of its suffixes; at most ``PORTION`` bytes.

    Suffixes are sorted by their first bytes, then by twice as many as before,
    as long as some are alike.
    """
    n, bits = len(text), np.uint64(21)
    mask = np.uint64((1 << 21) - 1)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(4, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(4):
        key = (key << np.uint64(9)) | padded[i : i + n]
    key = (key << bits) | np.arange(n, dtype=np.uint64)
    slots, order, rank, known = np.arange(n), np.zeros(n, np.int64), np.zeros(n + 1, np.uint64), 4
    while len(slots):
        key.sort()
        places = (key & mask).astype(np.int64)
        order[slots] = places
        key >>= bits
        first = np.concatenate([[True], key[1:] != key[:-1]])
        # A rank is the first slot of those alike, so it holds when only they are sorted again.
        rank[places] = np.maximum.accumulate(np.where(first, slots, 0)) + 1
        alike = ~(first & np.append(first[1:], True))
        slots, places = slots[alike], places[alike]
        further = rank[np.minimum(places + known, n)]
        key = ((rank[places] << bits | further) << bits) | places.astype(np.uint64)
        known *= 2
    return order


class RunLengthIndex:
    """The ends of the runs in the Burrows-Wheeler transform of several texts,
    and how far the text there matches that of the neighbouring run."""

    def __init__(self, texts: list[bytes]):
        # Each text is followed by a byte that UTF-8 never holds.
        self.text = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
        self.starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        order = sort_suffixes(self.text)
        before = self.text[order - 1]
        ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0xFF))
        self.places, self.reach = self._matches(order[ends], order[ends + 1])

    def _matches(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the places that match their neighbour over ``LENGTH`` bytes or more, and where the match ends."""
        padded = np.concatenate([self.text, np.full(8, 0xFF, np.uint8)])
        eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(self.text)]
        words = np.ascontiguousarray(eight).view(np.uint64).ravel()
        until = np.minimum(*(self.starts[np.searchsorted(self.starts, p, "right")] - 1 - p for p in (left, right)))
        going, length = np.flatnonzero(until >= LENGTH), np.zeros(len(left), np.int64)
        while len(going):
            differ = words[left[going] + length[going]] ^ words[right[going] + length[going]]
            lowest = np.maximum(differ & (~differ + np.uint64(1)), np.uint64(1)).astype(np.float64)
            equal = np.where(differ == 0, 8, np.log2(lowest).astype(np.int64) // 8)
            length[going] += equal
            going = going[(equal == 8) & (length[going] < until[going])]
        length = np.minimum(length, until)
        long = length >= LENGTH
        return np.concatenate([left[long], right[long]]), np.concatenate([left[long] + length[long], right[long] + length[long]])

    def matching_statistics(self) -> np.ndarray:
        """For each place of the texts, how many bytes from there on also stand elsewhere, where a long match covers it."""
        reach = np.zeros(len(self.text), np.int64)
        np.maximum.at(reach, self.places, self.reach)
        return np.maximum(np.maximum.accumulate(reach) - np.arange(len(reach)), 0)

    def repeated(self) -> list[np.ndarray]:
        """For each text, the starts and ends of its parts that long matches cover, by turns."""
        covered = np.concatenate([[False], self.matching_statistics() > 0])
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        parts = np.split(edges, np.searchsorted(edges, self.starts[1:-1]))
        return [part - start for part, start in zip(parts, self.starts)]


def _table(columns: list, schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema)], [n for n, _ in schema])


def find_stretches(documents: DataFrame) -> DataFrame:
    """A row for each stretch: doc_no, text_no, start, length, sample and whole (a hash of all its bytes)."""
    schema = [("doc_no", pa.int64()), ("text_no", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("sample", pa.int64()), ("whole", pa.int64())]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows, found = batch.slice(at, 1000), []
                for text in rows["text"].to_pylist():
                    text = (text or "").encode()
                    starts, lengths, samples = stretches(text)
                    whole = [xxh3_64_intdigest(text[a : a + n]) for a, n in zip(starts.tolist(), lengths.tolist())]
                    found.append((starts, lengths, samples.view(np.int64), np.array(whole, np.uint64).view(np.int64)))
                sizes = [len(f[0]) for f in found]
                numbers = [np.repeat(rows[c].to_numpy(), sizes) for c in ("doc_no", "text_no")]
                yield _table([*numbers, *map(np.concatenate, zip(*found))], schema)

    return documents.select("doc_no", "text_no", "text").mapInArrow(find, "doc_no long, text_no long, start int, length int, sample long, whole long")


def cut_out(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of stretches, each from the document that ``wanted`` names, with sample, whole and many."""
    by_text = wanted.groupBy("doc_no", "text_no").agg(F.collect_list(F.struct("start", "length", "sample", "whole", "many")).alias("parts"))
    part = F.explode("parts").alias("part")
    rows = documents.join(by_text, ["doc_no", "text_no"]).select(F.col("text").cast("binary").alias("bytes"), part)
    return rows.select("part.sample", "part.whole", "part.many", F.expr("substring(bytes, part.start + 1, part.length)").alias("bytes"))


def _index_by_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index stretches in portions that hold all those of a sample; rows come in the order of samples."""
    schema = [("sample", pa.int64()), ("whole", pa.int64()), ("edges", pa.list_(pa.int32()))]

    def index(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        return _table([[r[0] for r in rows], [r[1] for r in rows], RunLengthIndex([r[2] for r in rows]).repeated()], schema)

    waiting, same, size = [], [], 0  # portions of whole samples; rows of the latest sample
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("sample", "whole", "bytes"))):
            if same and same[-1][0] != row[0]:
                waiting += same
                same = []
            if waiting and size + len(row[2]) + 1 > PORTION:
                yield index(waiting)
                waiting, size = [], sum(len(r[2]) + 1 for r in same)
            if not same or same[-1][1] != row[1]:
                same.append(row)
                size += len(row[2]) + 1
    if waiting or same:
        yield index(waiting + same)


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of ``LENGTH`` bytes in stretches, each as a hash besides that of its sample."""
    schema = [("sample", pa.int64()), ("whole", pa.int64()), ("at", pa.int32()), ("string", pa.int64())]
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = batch.slice(first, 500)
            texts = rows["bytes"].to_pylist()
            sizes = [len(t) - LENGTH + 1 for t in texts]
            strings = np.array([xxh3_64_intdigest(t[i : i + LENGTH]) for t, n in zip(texts, sizes) for i in range(n)], np.uint64)
            numbers = [np.repeat(rows[c].to_numpy(), sizes) for c in ("sample", "whole")]
            yield _table([*numbers, np.concatenate([np.arange(n) for n in sizes]), strings.view(np.int64)], schema)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Parts of texts that strings with another place cover: doc_no, text_no and
    edges, a list of starts and ends by turns for each stretch."""
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "run_length_index")
    find_stretches(documents).write.parquet(f"{folder}/stretches")
    found = spark.read.parquet(f"{folder}/stretches")
    samples = found.groupBy("sample").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    # Written, so that Spark can split the join at samples that very many texts share.
    again = samples.where("n > 1").select("sample", (F.col("low") != F.col("high")).alias("differ"), (F.col("n") > MANY_STRETCHES).alias("many"))
    again.write.parquet(f"{folder}/samples")
    found.join(spark.read.parquet(f"{folder}/samples"), "sample").write.parquet(f"{folder}/again")
    again = spark.read.parquet(f"{folder}/again")

    place = F.min(F.struct("doc_no", "text_no", "start", "length", "many")).alias("place")
    kinds = again.where("differ").groupBy("sample", "whole").agg(F.count("*").alias("n"), place)
    kinds.select("sample", "whole", "n", "place.*").write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    cut_out(documents, kinds).write.partitionBy("many").parquet(f"{folder}/bytes")
    cut = spark.read.schema("sample long, whole long, bytes binary, many boolean").parquet(f"{folder}/bytes")

    indexed = cut.where("not many").drop("many").repartition("sample").sortWithinPartitions("sample", "whole").mapInArrow(_index_by_sample, "sample long, whole long, edges array<int>")
    strings = cut.where("many").dropDuplicates(["sample", "whole"]).mapInArrow(_single_strings, "sample long, whole long, at int, string long")
    strings.groupBy("sample", "string").agg(F.count("*").alias("n")).where("n > 1").select("sample", "string").write.parquet(f"{folder}/twice")
    one_by_one = strings.join(spark.read.parquet(f"{folder}/twice"), ["sample", "string"]).groupBy("sample", "whole").agg(F.flatten(F.collect_list(F.array("at", F.col("at") + LENGTH))).alias("edges"))
    partly = indexed.union(one_by_one)

    throughout = F.array(F.col("start"), F.col("start") + F.col("length"))
    single = kinds.where("n = 1").select("sample", "whole", "doc_no", "text_no", "start")
    by_index = single.join(partly, ["sample", "whole"]).select("doc_no", "text_no", F.transform("edges", lambda e: e + F.col("start")).alias("edges"))
    copied = again.join(kinds.where("n > 1").select("sample", "whole"), ["sample", "whole"]).select("doc_no", "text_no", throughout.alias("edges"))
    return again.where("not differ").select("doc_no", "text_no", throughout.alias("edges")).union(copied).union(by_index)


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Texts without the bytes of strings that also stand elsewhere.

    ``documents`` has doc_id and text.  A byte goes if some string of ``LENGTH``
    bytes around it also starts at another place, in the same text or another;
    so no copy of a string stays.  Returns doc_id, n_bytes, n_removed, n_spans
    (parts removed) and kept (the other bytes), a row for each input row.
    Strings are judged on the input.  A null text is empty.  Repeated rows are
    copies of one another, whatever their ids; a null id is a value like any
    other.  Other columns are ignored; an empty table gives an empty result.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "run_length_index")
    numbered = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_no"), F.xxhash64("text").alias("text_no"))
    repeated_spans(numbered).groupBy("doc_no", "text_no").agg(F.flatten(F.collect_set("edges")).alias("edges")).write.parquet(f"{folder}/spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, edges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, edges):
            text = (text or "").encode()
            if found is None:
                rows.append((len(text), 0, 0, text))
                continue
            steps = np.zeros(len(text) + 1, np.int64)
            np.add.at(steps, found[::2], 1)
            np.add.at(steps, found[1::2], -1)
            gone = np.concatenate([[False], np.cumsum(steps) > 0])
            ends = np.flatnonzero(gone[1:] != gone[:-1])
            kept = np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes()
            rows.append((len(text), len(text) - len(kept), len(ends) // 2, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = numbered.join(spark.read.parquet(f"{folder}/spans"), ["doc_no", "text_no"], "left")
    return joined.select("doc_id", remove.asNondeterministic()("text", "edges").alias("result")).select("doc_id", "result.*")


def remove_repeated_strings_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents less the strings that stand more than once: counts and a digest of what is kept."""
    cleaned = remove_repeated_strings(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
