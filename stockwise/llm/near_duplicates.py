"""Group near-duplicate documents by consistent weighted sampling.

Documents are sets of five-word shingles, weighted by how often they occur in
the text and how few documents have them.  Improved consistent weighted
sampling draws the same shingle from two documents with a probability equal to
their weighted Jaccard similarity.  Samples are banded; documents that agree in
a band are candidates, and a candidate counts once the similarity of the texts
themselves is high enough.  Linked documents form a class.

Within a band, documents are first compared to one of them, and those unlike it
among themselves in the next round.  That joins large groups of copies at little
cost.  Then every two documents of a band that are still in different classes
are compared, so no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.words import WordHashes, spread, window_hashes
from stockwise.session import run_dir
from stockwise.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Two documents at the least similarity agree in no band once in 5,000 times.
BANDS, SAMPLES_IN_BAND = 12, 3

#: Rounds in which texts are compared to the first of their band, before the rest are compared each to each.
ROUNDS = 4

#: Texts of a band that one task compares with as many others at a time.
BLOCK = 512

#: Hash buckets in which document frequencies are counted.
FREQUENCY_BUCKETS = 1 << 18

#: Weight of a shingle that every document has, against 1 for the rarest.  A
#: large group of copies makes its own shingles common, so the range is narrow.
COMMON_WEIGHT = 0.6

#: Random numbers for sampling: each shingle takes its own from these by hash.
DRAWS = 1 << 16


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a document and their counts; a shorter text is one shingle."""
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words))) if len(words) else words, return_counts=True)


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with a shingle in each bucket, for one partition; bucket -1 counts all."""
    hashes, counts, total = WordHashes(), np.zeros(FREQUENCY_BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            total += 1
            counts[np.unique(buckets(shingles(hashes.of(text.as_py()))[0]))] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], total))], ["bucket", "n"])


def rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket, scaled to ``COMMON_WEIGHT`` .. 1."""
    counts = documents.select("text").mapInArrow(_count_documents, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = max(2, counts.n[counts.bucket < 0].sum())
    counts = counts[counts.bucket >= 0]
    weights = np.ones(FREQUENCY_BUCKETS)
    weights[counts.bucket] = COMMON_WEIGHT + (1 - COMMON_WEIGHT) * np.log(total / counts.n) / np.log(total)
    return weights


class WeightedSampler:
    """Consistent weighted samples of documents."""

    def __init__(self, samples: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.odd = (random.integers(0, 1 << 63, (samples, 1), np.uint64) << np.uint64(1)) | np.uint64(1)
        self.rate = random.gamma(2, 1, DRAWS).astype(np.float32)
        self.shift = random.random(DRAWS, np.float32)
        self.cost = np.log(random.gamma(2, 1, DRAWS)).astype(np.float32)

    def __call__(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A hash for each sample: of the shingle drawn and its quantised weight."""
        best, chosen = np.full(len(self.odd), np.inf, np.float32), np.zeros(len(self.odd), np.uint64)
        for start in range(0, len(hashes), 4096):  # long texts in parts
            part, logs = hashes[start : start + 4096], np.log(weights[start : start + 4096]).astype(np.float32)
            draw = ((part * self.odd) >> np.uint64(48)).astype(np.int64)
            rate, shift = self.rate[draw], self.shift[draw]
            steps = np.floor(logs / rate + shift)
            cost = self.cost[draw] - rate * (steps - shift + 1)
            at = cost.argmin(axis=1)
            rows = np.arange(len(at))
            better = cost[rows, at] < best
            best[better] = cost[rows, at][better]
            chosen[better] = (part[at] * self.odd[:, 0] + steps[rows, at].astype(np.int64).astype(np.uint64))[better]
        return spread(chosen)


def band_keys(spark: SparkSession, text, weights: np.ndarray):
    """Column of band keys of a text column; null for a text without words."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rarity, hashes, sample = shared.value, WordHashes(), WeightedSampler(BANDS * SAMPLES_IN_BAND)
        for texts in batches:
            found = []
            for text in texts:
                grams, counts = shingles(hashes.of(text))
                if len(grams):
                    drawn = sample(grams, counts * rarity[buckets(grams)]).reshape(BANDS, SAMPLES_IN_BAND)
                    found.append(spread(drawn @ np.array([1, 3, 9], np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                else:
                    found.append(None)
            yield pd.Series(found, dtype=object)

    return keys(text)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets, each as sorted keys and their weights."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def similarity(spark: SparkSession, text, other, weights: np.ndarray):
    """Column of the similarity of two text columns.

    It is their weighted Jaccard similarity or, if higher, the plain one: a
    large group makes its own shingles common, which must not part its members.
    """
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        rarity, hashes = shared.value, WordHashes()

        def weigh(text: str) -> tuple[np.ndarray, np.ndarray]:
            grams, counts = shingles(hashes.of(text))
            return grams, counts * rarity[buckets(grams)]

        last, weighed = None, None
        for texts, others in batches:
            found = []
            for text, other in zip(texts, others):
                if other != last:  # often the same again
                    last, weighed = other, weigh(other)
                mine = weigh(text)
                found.append(max(weighted_jaccard(mine, weighed), weighted_jaccard(*((grams, np.ones(len(grams))) for grams, _ in (mine, weighed)))))
            yield pd.Series(found, dtype="float64")

    return compare(text, other)


def link_to_first(banded: DataFrame, texts: DataFrame, weights: np.ndarray, folder: str) -> DataFrame:
    """Links (text_key, other) between similar texts, of which one is the first in a band.

    ``banded`` has text_key and band, ``texts`` text_key and text.  The texts
    that share a band stay in ``folder``, and so do their bands.
    """
    spark = banded.sparkSession
    links = None
    for turn in range(ROUNDS):
        firsts = banded.groupBy("band").agg(F.min("text_key").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
        pairs = banded.join(firsts, "band").where("text_key != other")
        if turn == 0:
            pairs.write.parquet(f"{folder}/pairs-{turn}")
            pairs = spark.read.parquet(f"{folder}/pairs-{turn}")
            needed = pairs.select("text_key").union(pairs.select("other")).distinct()
            texts.join(needed, "text_key", "leftsemi").write.parquet(f"{folder}/texts")
            texts = spark.read.parquet(f"{folder}/texts")
        others = texts.select(F.col("text_key").alias("other"), F.col("text").alias("other_text"))
        compared = pairs.select("text_key", "other").distinct().join(texts, "text_key").join(others, "other")
        compared = compared.select("text_key", "other", (similarity(spark, F.col("text"), F.col("other_text"), weights) >= SIMILARITY).alias("similar"))
        compared.write.parquet(f"{folder}/compared-{turn}")
        compared = spark.read.parquet(f"{folder}/compared-{turn}")
        found = compared.where("similar").drop("similar")
        links = found if links is None else links.union(found)
        unlike = pairs.join(compared.where("not similar").drop("similar"), ["text_key", "other"], "leftsemi").select("text_key", "band")
        unlike.write.parquet(f"{folder}/unlike-{turn}")
        banded = spark.read.parquet(f"{folder}/unlike-{turn}")
        if banded.isEmpty():
            break
    return links


def class_links(cell: list[tuple[str, bool, bool, np.ndarray, np.ndarray]]) -> list[tuple[str, str]]:
    """Pairs of labels that similar texts of a cell join; those that follow from others are left out.

    A text has its label, whether it is among those to compare and those to
    compare with, its shingles and their weights.
    """
    others = [x for x in cell if x[2]]
    if not others:
        return []
    labels = sorted({x[0] for x in cell})
    number = {label: i for i, label in enumerate(labels)}
    joined, classes = np.arange(len(labels)), np.array([number[x[0]] for x in others])
    sizes, totals = np.array([len(x[3]) for x in others]), np.array([x[4].sum() for x in others])
    grams = np.concatenate([x[3] for x in others])
    order = grams.argsort()
    grams, weights, owner = grams[order], np.concatenate([x[4] for x in others])[order], np.repeat(np.arange(len(others)), sizes)[order]
    links = []
    for label, compared, _, mine, weight in cell:
        own = joined[number[label]]
        if not compared or (joined[classes] == own).all():
            continue
        start = np.searchsorted(grams, mine)
        times = np.searchsorted(grams, mine, "right") - start
        at = np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())
        n = np.bincount(owner[at], minlength=len(others))
        shared = np.bincount(owner[at], np.minimum(weights[at], np.repeat(weight, times)), len(others))
        alike = np.maximum(n / (len(mine) + sizes - n), shared / (weight.sum() + totals - shared)) >= SIMILARITY
        for other in np.unique(joined[classes[alike]]):
            if other != own:
                links.append((labels[own], labels[other]))
                joined[joined == other] = own
    return links


def link_classes(banded: DataFrame, labels: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Links (text_key, other) between the labels of classes with similar texts in a common band.

    In each band, the texts outside its largest class are compared to all.
    Both are cut into blocks, and each two blocks are a cell of their own, so
    a task's memory does not grow with the band.
    """
    members = banded.join(labels, "text_key", "left").withColumn("label", F.coalesce("label", "text_key"))
    classes = members.groupBy("band", "label").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("content"))
    bands = classes.groupBy("band").agg(F.max(F.struct("n", "label")).alias("largest"), F.sum("n").alias("n"), F.bit_xor("content").alias("content"))
    # Two texts alone in a band have been compared; bands of the same texts count once.
    bands = bands.where("n > 2 and largest.n < n").dropDuplicates(["n", "content"])
    bands = bands.select("band", F.col("largest.label").alias("largest"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("rows"), F.ceil(F.col("n") / BLOCK).alias("columns"))
    placed = members.join(bands, "band").withColumn("outside", F.col("label") != F.col("largest"))
    placed = placed.withColumns({"in_row": F.expr("pmod(xxhash64(text_key), rows)"), "in_column": F.expr("pmod(xxhash64(text_key), columns)")})
    along = F.expr("transform(sequence(0L, rows - 1), x -> struct(x as row, in_column as column))")
    across = F.expr("transform(sequence(0L, columns - 1), x -> struct(in_row as row, x as column))")
    cells = placed.join(texts, "text_key").withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(along, across)).otherwise(along)))
    cells = cells.select(
        "band", "cell.row", "cell.column", "label", (F.col("outside") & (F.col("cell.row") == F.col("in_row"))).alias("compared"), (F.col("cell.column") == F.col("in_column")).alias("other"), "text"
    )
    broadcast = banded.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, hashes = broadcast.value, WordHashes()

        def weigh(label: str, compared: bool, other: bool, text: str) -> tuple[str, bool, bool, np.ndarray, np.ndarray]:
            grams, counts = shingles(hashes.of(text))
            return label, compared, other, grams, counts * rarity[buckets(grams)]

        found = set()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, cell in groupby(rows, lambda row: row[:3]):
            found.update(class_links([weigh(*row[3:]) for row in cell]))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["text_key", "other"])

    key = ["band", "row", "column"]
    return cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "text_key string, other string")


def components(links: DataFrame, folder: str) -> DataFrame:
    """Connected components of links (text_key, other): each key with the least key of its component.

    In each turn a key takes the least label among its neighbours and then
    that label's own label, so chains shorten by half; each turn's labels are
    written to ``folder``.
    """
    spark = links.sparkSession
    links.union(links.select("other", "text_key")).distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy("text_key").agg(F.least("text_key", F.min("other")).alias("label"))
    turn = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        near = both.join(labels.select(F.col("text_key").alias("other"), F.col("label").alias("near")), "other").groupBy("text_key").agg(F.min("near").alias("near"))
        lower = labels.join(near, "text_key").select("text_key", "label", F.least("label", "near").alias("lower"))
        further = labels.select(F.col("text_key").alias("lower"), F.col("label").alias("further"))
        moved = lower.join(further, "lower").select("text_key", F.col("label").alias("before"), F.least("lower", "further").alias("label"))
        turn += 1
        moved.write.parquet(f"{folder}/moved-{turn}")
        moved = spark.read.parquet(f"{folder}/moved-{turn}")
        if moved.where("before != label").isEmpty():
            return labels
        labels = moved.drop("before")


def similar_classes(banded: DataFrame, texts: DataFrame, weights: np.ndarray, folder: str) -> DataFrame:
    """Label of the class of each text (text_key, label) that is similar to another one in its bands."""
    spark = banded.sparkSession
    labels = components(link_to_first(banded, texts, weights, folder), f"{folder}/first")
    pairs = spark.read.parquet(f"{folder}/pairs-0")
    shared = pairs.select("text_key", "band").union(pairs.select("other", "band").distinct())
    joined = components(link_classes(shared, labels, spark.read.parquet(f"{folder}/texts"), weights), f"{folder}/rest")
    # A label that is joined may be a text's own key, without a link so far.
    labels = labels.union(joined.join(labels, "text_key", "leftanti").select("text_key", F.col("text_key").alias("label")))
    joined = joined.select(F.col("text_key").alias("label"), F.col("label").alias("least"))
    return labels.join(joined, "label", "left").select("text_key", F.coalesce("least", "label").alias("label"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Class of near duplicates of every row of ``documents`` (doc_id, text).

    Returns doc_id, text_key (a digest of the text), class_id, the least doc_id
    of the class, and class_key, which tells classes without any doc_id apart.  Equal texts share a class, whatever their length.  A
    null text or one without words is like no other text: it shares a class
    with its exact copies only.  Repeated rows give a row each; other columns
    are ignored; an empty table gives an empty result.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "near_duplicates")
    keyed = documents.select("doc_id", "text", F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_key"))
    weights = rarity(documents)
    keyed.select("doc_id", "text_key", band_keys(spark, F.col("text"), weights).alias("bands")).write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")
    banded = signatures.select("text_key", F.explode("bands").alias("band")).distinct()
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
    labels = similar_classes(banded, texts, weights, folder)
    classes = signatures.select("doc_id", "text_key").join(labels, "text_key", "left").withColumn("label", F.coalesce("label", "text_key"))
    least = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return classes.join(least, "label").select("doc_id", "text_key", "class_id", F.col("label").alias("class_key"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class of near duplicates: the one with the least doc_id."""
    last = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = near_duplicate_classes(documents).groupBy("class_key").agg(F.min(last).alias("first")).select("first.*")
    keys = ["row_id", "text_key"]
    row_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    keyed = documents.withColumns({"row_id": row_id, "text_key": F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))})
    return keyed.join(first.select(row_id.alias("row_id"), "text_key"), keys, "leftsemi").dropDuplicates(keys).select(documents.columns)


def near_duplicate_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one to keep."""
    classes = near_duplicate_classes(read_table(spark, root, "documents"))
    return classes.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
