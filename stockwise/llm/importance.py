"""Select training documents by importance resampling.

Two generative models over hashed n-grams are compared: one of the target
text (labelled documents of good quality that are not toxic) and one of the
raw text (all documents).  The ratio of a document's likelihoods under the two
is its importance weight, and a Gumbel top-k draw samples documents by it.

The n-grams are words and runs of signs, in lower case, and one bigram: "same
again", for any word that repeats the one before it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.sources.tables import read_table

#: Hash buckets of n-grams; the models hold one number for each.
BUCKETS = 1 << 18

#: Most labelled documents that the target model and the cut are fitted on.
LABELLED_SAMPLE = 20_000

#: Expected target count at which a bucket's own count and the raw model weigh the same.
PRIOR_COUNT = 5.0

#: Words of the standard document whose likelihood ratio is the weight.
STANDARD_LENGTH = 1_000

#: How many wrongly kept rejects one wrongly rejected target document is worth.
REJECTION_COST = 5.0

#: Distinct words remembered in a Python worker; when full, the memory starts anew.
REMEMBERED_WORDS = 300_000

#: Log weights are compared in steps of this size; documents that tie stay together.
STEP = 0.01

GRAM = re.compile(r"\w+|[^\w\s]+")
SAME_AGAIN = zlib.crc32(b"\0same again") % BUCKETS


def grams(word: str) -> list[int]:
    """Buckets of the n-grams within one word."""
    return [zlib.crc32(gram.encode()) % BUCKETS for gram in GRAM.findall(word)]


def split_text(text: str | None) -> tuple[list[str], int]:
    """The words of a text, and how many of them repeat the one before."""
    words = (text or "").lower().split()
    return words, sum(map(eq, words, islice(words, 1, None)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of one partition: in all rows, and in rows of the target."""
    totals = np.zeros((2, BUCKETS), np.int64)
    counters = Counter(), Counter()

    def settle() -> None:
        for total, counter in zip(totals, counters):
            for word, times in counter.items():
                for bucket in grams(word):
                    total[bucket] += times
            counter.clear()

    for batch in batches:
        for text, target in zip(batch["text"].to_pylist(), batch["target"].to_pylist()):
            words, repeats = split_text(text)
            for total, counter in list(zip(totals, counters))[: 2 if target else 1]:
                counter.update(words)
                total[SAME_AGAIN] += repeats
            if len(counters[0]) > REMEMBERED_WORDS:
                settle()
    settle()
    used = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0, used]), pa.array(totals[1, used])], ["bucket", "n_raw", "n_target"])


def fit_log_ratios(documents: DataFrame, targets: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket.

    ``targets`` (doc_id) is a bounded set and is broadcast.  A bucket with few
    expected occurrences keeps a ratio near one.  Ratios above one count as
    one, so length and common words never outweigh evidence against a text.
    """
    marked = documents.select("doc_id", "text").join(F.broadcast(targets.select("doc_id", F.lit(True).alias("target")).distinct()), "doc_id", "left")
    counts = (
        marked.select("text", "target")
        .mapInArrow(_count_grams, "bucket long, n_raw long, n_target long")
        .groupBy("bucket")
        .agg(F.sum("n_raw").alias("n_raw"), F.sum("n_target").alias("n_target"))
        .toArrow()  # one row for each bucket at most
    )
    ratios = np.zeros(BUCKETS)
    n_raw, n_target = counts["n_raw"].to_numpy().astype(float), counts["n_target"].to_numpy().astype(float)
    if n_target.sum() > 0:
        expected = n_raw * (n_target.sum() / n_raw.sum())
        ratios[counts["bucket"].to_numpy()] = np.minimum(0, np.log((n_target + PRIOR_COUNT) / (expected + PRIOR_COUNT)))
    return ratios


class WordWeights(dict):
    """Summed log ratios of the n-grams in each word."""

    def __init__(self, ratios: np.ndarray):
        super().__init__()
        self.ratios = ratios.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        weight = self[word] = sum(map(self.ratios.__getitem__, grams(word)))
        return weight


def log_weight(spark: SparkSession, text, ratios: np.ndarray):
    """Column of log importance weights at standard length; null for a text without words."""
    shared = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordWeights(shared.value)
        for texts in batches:
            weights = []
            for words, repeats in map(split_text, texts):
                total = sum(map(known.__getitem__, words)) + repeats * known.ratios[SAME_AGAIN]
                weights.append(STANDARD_LENGTH * total / (len(words) + repeats) if words else None)
            yield pd.Series(weights, dtype="float64")

    # Spark would weigh anew for each use of the weight, were the function known to be deterministic.
    return weigh.asNondeterministic()(text)


def fit_cut(weights: DataFrame) -> float:
    """The log weight that best parts labelled targets from labelled rejects.

    ``weights`` has log_weight and target (boolean), at most ``LABELLED_SAMPLE`` rows.
    """
    rows = weights.where("log_weight is not null").toPandas().sort_values("log_weight")
    good, bad = rows.target.sum(), (~rows.target.astype(bool)).sum()
    if not good or not bad:
        return float("-inf")
    by_weight = rows.groupby("log_weight").target.agg(["sum", "count"])
    lost = (by_weight["sum"].cumsum() - by_weight["sum"]) / good
    caught = ((by_weight["count"] - by_weight["sum"]).cumsum() - (by_weight["count"] - by_weight["sum"])) / bad
    return float((caught - REJECTION_COST * lost).idxmax())


def select_by_importance(documents: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """The rows of ``documents`` that importance resampling selects, with log_weight.

    ``labels`` (doc_id, quality, toxic) says which documents are of the target
    kind; the models are fitted on at most ``LABELLED_SAMPLE`` of them, drawn by
    hash, and on the text of all documents.  As many documents are drawn as
    weigh no less than the cut between labelled targets and rejects.  The draw
    adds Gumbel noise to log weights and takes the largest; rows that tie with
    the last stay too.

    A text without words is not selected.  Without labels of both kinds all
    other rows are.  Repeated rows share their fate.  Other columns stay; one
    that is called log_weight is replaced.
    """
    spark = documents.sparkSession
    sample = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("target"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(LABELLED_SAMPLE)
        .toPandas()
    )
    labelled = spark.createDataFrame(pa.Table.from_pandas(sample.astype({"doc_id": "int64", "target": "bool"}), preserve_index=False))
    ratios = fit_log_ratios(documents, labelled.where("target"))
    weighed = documents.withColumn("log_weight", log_weight(spark, F.col("text"), ratios))

    texts = documents.select("doc_id", "text").join(F.broadcast(labelled), "doc_id")
    cut = fit_cut(texts.select("target", log_weight(spark, F.col("text"), ratios).alias("log_weight")))

    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    key = F.floor((F.greatest(F.col("log_weight"), F.lit(-20.0 * STANDARD_LENGTH)) - F.log(-F.log(uniform))) / STEP)
    steps = weighed.where("log_weight is not null").groupBy(key.alias("step")).agg(F.count("*").alias("n"), F.count_if(F.col("log_weight") >= cut).alias("k"))
    steps = steps.toPandas().sort_values("step", ascending=False)  # bounded by the range of weights
    enough = steps[steps.n.cumsum() >= steps.k.sum()]
    last = int(enough.step.iloc[0]) if len(enough) else 0
    return weighed.where(F.col("log_weight").isNotNull() & (key >= last))


def select_by_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents selected for training, with their log importance weights."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    selected = select_by_importance(documents, read_table(spark, root, "labels"))
    return selected.select("doc_id", "log_weight", F.lit(True).alias("kept"))
