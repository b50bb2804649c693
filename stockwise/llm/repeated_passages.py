"""Remove passages that stand earlier in the corpus, word for word.

Any run of ``WINDOW`` words holds one whole reference block: each document is
cut into non-overlapping blocks of ``BLOCK`` words, and a copy's words run over
one of them at any offset.  So the blocks are indexed, every rolling window of
``BLOCK`` words probes the index, and a block found more than once anchors a
repeat.  The runs of ``WINDOW`` words around anchors are then matched exactly;
runs that follow one another make up the maximal repeats.

The index is a bit field of fixed size, broadcast to the tasks.  It only spares
them work: a false hit costs a comparison and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.words import hash_all_words, spread, text_portions, window_hashes
from stockwise.session import run_dir
from stockwise.sources.tables import read_table

#: A repeat has at least this many words.
WINDOW = 20

#: Words in a reference block; a run of 2 * BLOCK - 1 words holds a whole one.
BLOCK = 10

#: Bits of the index (32 MB), in slices that tasks fill apart.
INDEX_BITS, SLICES = 1 << 28, 256
SLICE_BITS = INDEX_BITS // SLICES

#: Words of the corpus for each group of windows that is matched at a time.
WORDS_IN_GROUP = 1 << 20

#: Windows that a task gathers before it deals them out to the groups.
WINDOWS_AT_ONCE = 1 << 18

LAST_ID = np.iinfo(np.int64).max


class BlockIndex:
    """A set of block hashes that may hold a few more than were put in."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(hashes: np.ndarray) -> list[np.ndarray]:
        return [(h % np.uint64(INDEX_BITS)).astype(np.int64) for h in (hashes, spread(hashes))]

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in self.places(hashes):
            found &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return found


def build_index(hashes: DataFrame) -> BlockIndex:
    """An index of the packed 64-bit hashes in column ``hashes``, filled slice by slice."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(batch["hashes"].to_pylist())
            place = np.unique(np.concatenate(BlockIndex.places(np.frombuffer(packed, np.uint64))))
            numbers = place // SLICE_BITS
            slices, starts = np.unique(numbers, return_index=True)
            parts = np.split((place % SLICE_BITS).astype(np.uint32), starts[1:]) if len(slices) else []
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "places"])

    def fill(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(SLICE_BITS, bool)
        for batch in batches:
            for places in batch["places"].to_pylist():
                bits[np.frombuffer(places, np.uint32)] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["slice", "bits"])

    slices = hashes.mapInArrow(places, "slice long, places binary").groupBy("slice").applyInArrow(fill, "slice long, bits binary")
    bits = np.zeros(INDEX_BITS // 8, np.uint8)
    for row in slices.toArrow().to_pylist():
        bits[row["slice"] * SLICE_BITS // 8 : (row["slice"] + 1) * SLICE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return BlockIndex(bits)


def _blocks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of ``BLOCK`` words in several texts put together; for
    each, its text, its place there and the words left from there on.  A run
    with fewer words left than it has reaches into the next text."""
    hashes, counts = hash_all_words(texts)
    rolling = window_hashes(hashes, BLOCK)
    text = np.repeat(np.arange(len(counts)), counts)[: len(rolling)]
    place = np.arange(len(rolling)) - (np.cumsum(counts) - counts)[text]
    return rolling, text, place, counts[text] - place


def _reference_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_portions(batches):
        rolling, _, place, left = _blocks(batch["text"].to_pylist())
        blocks = np.unique(rolling[(place % BLOCK == 0) & (left >= BLOCK)])
        yield pa.RecordBatch.from_arrays([pa.array([blocks.tobytes()], pa.binary())], ["hashes"])


def repeated_anchors(documents: DataFrame) -> BlockIndex:
    """The index of reference blocks whose words occur more than once in the corpus."""
    spark = documents.sparkSession
    blocks = spark.sparkContext.broadcast(build_index(documents.select("text").mapInArrow(_reference_blocks, "hashes binary")))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_portions(batches):
            rolling, _, _, left = _blocks(batch["text"].to_pylist())
            found, times = np.unique(rolling[blocks.value.has(rolling) & (left >= BLOCK)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["hash", "n"])

    hits = documents.select("text").mapInArrow(probe, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch["hash"].to_numpy().tobytes()], pa.binary())], ["hashes"])

    return build_index(hits.select("hash").mapInArrow(pack, "hashes binary"))


#: Windows of several texts in a row: the texts by doc_no and text_no, how many
#: windows each has, and columns with a value for each window; all packed.
PACKED = {"doc_nos": np.int64, "text_nos": np.int64, "counts": np.uint32, "starts": np.uint32, "runs": np.uint64, "checks": np.uint32}


def _deal(group: np.ndarray, text: np.ndarray, doc_nos: np.ndarray, text_nos: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """A packed row for each group; ``group``, ``text`` (a place in doc_nos and text_nos) and ``values`` have an entry for each window."""
    order = np.lexsort((text, group))
    group, text = group[order], text[order]
    new_group = np.append(True, group[1:] != group[:-1])[: len(group)]
    firsts = np.flatnonzero(new_group | np.append(True, text[1:] != text[:-1])[: len(group)])
    at = np.flatnonzero(new_group)
    by_text = {"doc_nos": doc_nos[text[firsts]], "text_nos": text_nos[text[firsts]], "counts": np.diff(np.append(firsts, len(group)))}
    columns = {"group": pa.array(group[at], pa.int64())}
    for cuts, arrays in ((np.searchsorted(firsts, at), by_text), (at, {k: v[order] for k, v in values.items()})):
        for name, array in arrays.items():
            parts = np.split(array.astype(PACKED[name]), cuts[1:]) if len(cuts) else []
            columns[name] = pa.array([p.tobytes() for p in parts], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _unpack(table: pa.Table) -> dict[str, np.ndarray]:
    """The columns of packed rows put together, and ``text``, each window's place in doc_nos and text_nos."""
    columns = {c: np.frombuffer(b"".join(table[c].to_pylist()), PACKED[c]) for c in table.column_names if c in PACKED}
    return columns | {"text": np.repeat(np.arange(len(columns["counts"])), columns["counts"])}


def repeated_starts(documents: DataFrame, anchors: BlockIndex, groups: int) -> DataFrame:
    """Starts of the runs of ``WINDOW`` words that also start earlier: doc_no, text_no and starts (packed), a row for each text that has any.

    ``documents`` has doc_no, text_no and text; earlier means a smaller doc_no,
    then text_no, then start.  Windows go to groups by their words and come back
    in groups by their text, many in a row each way.
    """
    shared = documents.sparkSession.sparkContext.broadcast(anchors)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def deal() -> pa.RecordBatch:
            doc_no, text_no, text, start, run, check = map(np.concatenate, zip(*waiting))
            return _deal((run % np.uint64(groups)).astype(np.int64), text, doc_no, text_no, starts=start, runs=run, checks=check)

        waiting, texts, size = [], 0, 0
        for batch in text_portions(batches):
            rolling, text, place, left = _blocks(batch["text"].to_pylist())
            anchored = np.concatenate([[0], np.cumsum(shared.value.has(rolling) & (left >= BLOCK))])
            at = np.flatnonzero(left >= WINDOW)
            at = at[anchored[at + BLOCK + 1] > anchored[at]]  # a run has an anchor within
            first, second = rolling[at], rolling[at + BLOCK]
            run, check = spread(first * np.uint64(3) + second), (spread(first + second * np.uint64(5)) >> np.uint64(32)).astype(np.uint32)
            waiting.append((batch["doc_no"].to_numpy(), batch["text_no"].to_numpy(), (text[at] + texts).astype(np.uint32), place[at].astype(np.uint32), run, check))
            texts, size = texts + batch.num_rows, size + len(at)
            if size >= WINDOWS_AT_ONCE:
                yield deal()
                waiting, texts, size = [], 0, 0
        if waiting:
            yield deal()

    def match(table: pa.Table) -> pa.Table:
        found = _unpack(table)
        run, check, start, text = (found[c] for c in ("runs", "checks", "starts", "text"))
        doc_no, text_no = found["doc_nos"][text], found["text_nos"][text]
        order = np.lexsort((start, text_no, doc_no, check, run))
        same = np.zeros(len(order), bool)
        same[1:] = (run[order][1:] == run[order][:-1]) & (check[order][1:] == check[order][:-1])
        # A repeated row of the table is no earlier occurrence of itself.
        head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        itself = (doc_no[order] == doc_no[head]) & (text_no[order] == text_no[head]) & (start[order] == start[head])
        kept = np.sort(order[same & ~itself])
        home = spread(found["doc_nos"].view(np.uint64) * np.uint64(3) + found["text_nos"].view(np.uint64)) % np.uint64(groups)
        return pa.Table.from_batches([_deal(home.astype(np.int64)[text[kept]], text[kept], found["doc_nos"], found["text_nos"], starts=start[kept])])

    def gather(table: pa.Table) -> pa.Table:
        found = _unpack(table)
        start, doc_no, text_no = found["starts"], found["doc_nos"][found["text"]], found["text_nos"][found["text"]]
        order = np.lexsort((start, text_no, doc_no))
        start, doc_no, text_no = start[order], doc_no[order], text_no[order]
        at = np.flatnonzero(np.append(True, (doc_no[1:] != doc_no[:-1]) | (text_no[1:] != text_no[:-1])))
        return pa.table({"doc_no": doc_no[at], "text_no": text_no[at], "starts": pa.array([p.tobytes() for p in np.split(start, at[1:])], pa.binary())})

    packed = "group long, doc_nos binary, text_nos binary, counts binary, starts binary"
    found = documents.select("doc_no", "text_no", "text").mapInArrow(windows, f"{packed}, runs binary, checks binary")
    by_text = found.groupBy("group").applyInArrow(match, packed)
    return by_text.groupBy("group").applyInArrow(gather, "doc_no long, text_no long, starts binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Texts without the words of passages that also stand earlier.

    ``documents`` has doc_id and text.  Returns doc_id, n_words, n_removed and
    kept_text (words joined by one blank), a row for each input row.  Windows
    are judged on the input.  A null text has no words.  A null doc_id comes
    after all others, and rows that share a doc_id are ordered by a hash of the
    text; equal rows count as one document.  Other columns are ignored; an
    empty table gives an empty result.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "repeated_passages")
    numbered = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(int(LAST_ID))).cast("long").alias("doc_no"), F.xxhash64("text").alias("text_no"))
    n_words = numbered.agg(F.sum(F.length("text"))).first()[0] or 0
    starts = repeated_starts(numbered, repeated_anchors(numbered), max(1, n_words // 6 // WORDS_IN_GROUP))
    starts.write.parquet(f"{folder}/starts")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def remove(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, packed in zip(texts, starts):
            words = (text or "").encode().split()
            if packed is None:
                rows.append((len(words), 0, b" ".join(words).decode()))
                continue
            edges = np.zeros(len(words) + 1, np.int64)
            at = np.unique(np.frombuffer(packed, np.uint32))
            np.add.at(edges, at, 1)
            np.add.at(edges, at + WINDOW, -1)
            kept = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    joined = numbered.join(spark.read.parquet(f"{folder}/starts"), ["doc_no", "text_no"], "left")
    return joined.select("doc_id", remove("text", "starts").alias("result")).select("doc_id", "result.*")


def remove_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents less their repeated passages: word counts and a digest of what is kept."""
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
