"""Score documents with a class-based bigram language model.

Words belong to classes.  The probability of a word is that of its class after
the class of the word before, times that of the word within its class.  The
exchange algorithm finds the classes: a word moves to the class that makes the
training text most likely.  The most frequent words do so first, again and
again, while all others have a class by their last letter.  Then every other
word, however rare, moves in the same way, judged by all its neighbours.

Counts cover all training documents.  The most frequent words, a bounded
number, are broadcast with their classes and counts; for all others, documents
and words meet in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.words import REMEMBERED_WORDS, portions
from stockwise.session import run_dir
from stockwise.sources.tables import read_table

#: Frequent words that are exchanged first, and the classes they form.
EXCHANGED_WORDS, EXCHANGED_CLASSES = 3_000, 48

#: Classes by last letter, where all other words start.
ENDING_CLASSES = 16
CLASSES = EXCHANGED_CLASSES + ENDING_CLASSES

#: Times that all frequent words are looked at; each time, half of them may move.
SWEEPS = 8

#: Frequent words whose classes and counts are broadcast.
BROADCAST_WORDS = 100_000

#: Neighbours that a Python worker gathers before it counts them.
GATHERED = 4_000_000

#: Added to each count of a word, and weight of a class's own frequency against its transitions.
SMOOTHING, PRIOR = 0.5, 20.0

#: Stands for the end of a document, which is a token; no word holds a blank.
END = b" "


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def ending_class(word: bytes) -> int:
    return EXCHANGED_CLASSES + zlib.crc32(word[-1:]) % ENDING_CLASSES


def ending_class_of(word: Column) -> Column:
    """``ending_class`` of a column of words."""
    return (EXCHANGED_CLASSES + F.crc32(F.substring(word, -1, 1)) % ENDING_CLASSES).cast("int")


def count_tokens(training: DataFrame) -> DataFrame:
    """How often each token occurs: word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(tokens(text))
                if len(counts) > REMEMBERED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return training.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_neighbours(training: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """Pairs of tokens in a row as (first, second, count); rarer words count as their class.

    Frequent words have their place in the list as number, the classes of
    others follow, so the pairs are bounded whatever the corpus.
    """
    number = {word: i for i, word in enumerate(frequent)}
    size = EXCHANGED_WORDS + ENDING_CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size * size, np.int32)
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = [END, *tokens(text)]
                at = np.fromiter((number[w] if w in number else EXCHANGED_WORDS - EXCHANGED_CLASSES + ending_class(w) for w in found), np.int64, len(found))
                np.add.at(totals, at[:-1] * size + at[1:], 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used], pa.int64())], ["pair", "n"])

    pairs = training.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair, n = pairs["pair"].to_numpy(), pairs["n"].to_numpy()
    return np.stack([pair // size, pair % size, n])


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, n_words: int) -> np.ndarray:
    """The class of each number in ``pairs``, after exchange clustering of the first ``n_words``.

    Moves are judged by the likelihood of the class bigrams.  The work is
    bounded by ``EXCHANGED_WORDS``, not by the corpus.
    """
    first, second, n = pairs
    size = EXCHANGED_WORDS + ENDING_CLASSES
    classes = np.concatenate([np.arange(EXCHANGED_WORDS) % EXCHANGED_CLASSES, np.arange(EXCHANGED_CLASSES, CLASSES)])
    for sweep in range(SWEEPS):
        after, before = np.zeros((size, CLASSES)), np.zeros((size, CLASSES))
        np.add.at(after, (first, classes[second]), n)
        np.add.at(before, (second, classes[first]), n)
        table = np.zeros((CLASSES, CLASSES))
        np.add.at(table, classes, after)
        moved = classes.copy()
        for word in range(sweep % 2, n_words, 2):
            own, right, left = classes[word], after[word], before[word]
            rest = table.copy()
            rest[own] -= right
            rest[:, own] -= left
            rest = np.maximum(rest, 0)
            rows, columns = rest.sum(axis=1), rest.sum(axis=0)
            gain = (_entropy(rest + right) - _entropy(rest)).sum(axis=1) + (_entropy(rest + left[:, None]) - _entropy(rest)).sum(axis=0)
            gain -= _entropy(rows + right.sum()) - _entropy(rows) + _entropy(columns + left.sum()) - _entropy(columns)
            moved[word] = gain[:EXCHANGED_CLASSES].argmax()
        if (moved == classes).all():
            break
        classes = moved
    return classes


def count_contexts(training: DataFrame, exchanged: dict[bytes, int]) -> DataFrame:
    """The classes next to each word that is not in ``exchanged``: word, sides and times.

    A side is the class of the word after, or ``CLASSES`` more than that of the word before.
    """

    class Numbers(dict):
        """Classes of exchanged words; numbers from ``CLASSES`` on for others."""

        def __init__(self):
            super().__init__(exchanged)
            self.words, self.classes = [], list(range(CLASSES))

        def __missing__(self, word: bytes) -> int:
            number = self[word] = len(self.classes)
            self.words.append(word)
            self.classes.append(ending_class(word))
            return number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, gathered = Numbers(), []

        def rows() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate([np.zeros(0, np.int64), *gathered]), return_counts=True)
            words = pa.array(numbers.words, pa.binary()).take(pa.array(keys // (2 * CLASSES)))
            return pa.RecordBatch.from_arrays([words, pa.array(keys % (2 * CLASSES), pa.int32()), pa.array(n, pa.int64())], ["word", "side", "n"])

        for batch in portions(batches):
            for text in batch["text"].to_pylist():
                found = [END, *tokens(text)]
                at = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
                classes = np.fromiter(map(numbers.classes.__getitem__, at), np.int64, len(found))
                places = (at - CLASSES) * 2 * CLASSES
                gathered.append((places[:-1] + classes[1:])[at[:-1] >= CLASSES])
                gathered.append((places[1:] + CLASSES + classes[:-1])[at[1:] >= CLASSES])
            if sum(map(len, gathered)) > GATHERED:
                yield rows()
                numbers, gathered = Numbers(), []
        yield rows()

    sides = training.select("text").mapInArrow(count, "word binary, side int, n long").repartition("word")
    sides = sides.groupBy("word", "side").agg(F.sum("n").alias("n"))
    return sides.groupBy("word").agg(F.collect_list(F.struct("side", "n")).alias("x")).select("word", F.col("x.side").alias("sides"), F.col("x.n").alias("times"))


def place_words(training: DataFrame, exchanged: dict[bytes, int], transitions: np.ndarray) -> DataFrame:
    """Move every word that is not in ``exchanged`` from its class by last letter to its best class.

    ``transitions`` counts the pairs of classes before the moves.  Returns word and class.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beside = np.concatenate([transitions.T, transitions])
        for batch in portions(batches, 2_000):
            own = np.array([ending_class(w) for w in batch["word"].to_pylist()])
            lengths = batch["sides"].value_lengths().to_numpy()
            row, start = np.repeat(np.arange(len(own)), lengths), np.cumsum(lengths) - lengths
            sides, n = batch["sides"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(float)
            # Counts of each class beside each neighbour, without the word itself.
            rest = beside[sides]
            rest[np.arange(len(row)), own[row]] -= n
            rest = np.maximum(rest, 0)
            gain = np.add.reduceat(_entropy(rest + n[:, None]) - _entropy(rest), start)
            for axis, here in (1, sides < CLASSES), (0, sides >= CLASSES):
                moved = np.add.reduceat(n * here, start)
                total = np.tile(transitions.sum(axis=axis), (len(own), 1))
                total[np.arange(len(own)), own] -= moved
                gain -= _entropy(total + moved[:, None]) - _entropy(total)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(gain.argmax(axis=1), pa.int32())], ["word", "class"])

    return count_contexts(training, exchanged).mapInArrow(place, "word binary, class int")


def encode(documents: DataFrame, lexicon: dict[bytes, tuple[int, int]]) -> DataFrame:
    """Each document as a path of classes, as far as the words are in ``lexicon`` (class and count).

    The path starts with the end of a document before.  Other words are in
    ``rare``, with how often they occur; the path has their place there, from
    ``CLASSES`` on.
    """
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {word: c for word, (c, _) in shared.value.items()}
        logs = {word: float(np.log10(n + SMOOTHING)) for word, (_, n) in shared.value.items()}
        kinds = [pa.int64(), pa.float64(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int64())]
        for batch in portions(batches):
            out = []
            for text in batch["text"].to_pylist():
                found = tokens(text)
                rare = Counter(w for w in found if w not in known)
                place = {word: CLASSES + i for i, word in enumerate(rare)}
                path = [known[w] if w in known else place[w] for w in found]
                out.append((len(found), sum(logs[w] for w in found if w in logs), np.array([path[-1], *path], np.int32), list(rare), list(rare.values())))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *columns], ["row", "doc_id", "n_tokens", "word_logs", "path", "rare", "times"])

    schema = "row long, doc_id long, n_tokens long, word_logs double, path array<int>, rare array<binary>, times array<long>"
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(walk, schema)


def unseen_classes(words: DataFrame) -> np.ndarray:
    """The class of unseen words for each last letter: where most words are that end so and were seen once."""
    classes = np.arange(EXCHANGED_CLASSES, CLASSES)
    once = words.where((F.col("n") == 1) & F.col("class").isNotNull())
    for row in sorted(once.groupBy(ending_class_of(F.col("word")).alias("ending"), "class").count().collect(), key=lambda r: (r["count"], r["class"])):
        classes[row["ending"] - EXCHANGED_CLASSES] = row["class"]
    return classes


def class_steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of classes in a row in all paths of a batch, as first and second, and where each path's pairs start."""
    lengths, n_rare = (batch[c].value_lengths().fill_null(0).to_numpy().astype(np.int64) for c in ("path", "rare_classes"))
    path, rare = batch["path"].flatten().to_numpy(), batch["rare_classes"].flatten().to_numpy()
    known = path < CLASSES
    place = path + np.repeat(np.cumsum(n_rare) - n_rare, lengths) - CLASSES
    classes = path.copy()
    classes[~known] = rare[place[~known]]
    ends = np.cumsum(lengths)
    inside = np.delete(np.arange(len(path)), ends - 1)
    return classes[inside], classes[inside + 1], ends - lengths - np.arange(len(lengths))


def count_transitions(paths: DataFrame) -> np.ndarray:
    """How often each class follows each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            first, second, _ = class_steps(batch)
            totals += np.bincount(first * CLASSES + second, minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["pair", "n"])

    transitions = np.zeros(CLASSES * CLASSES)
    for row in paths.select("path", "rare_classes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        transitions[row["pair"]] = row["n"]
    return transitions.reshape(CLASSES, CLASSES)


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probability of every document under the class model and under word counts.

    ``documents`` has doc_id and text.  Returns doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (by smoothed
    word counts alone) and score, a row for each input row.  A null text is
    empty and has one token, the end; a null doc_id is for training.  Other
    columns are ignored; an empty table gives an empty result.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "class_model")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    training = documents.where(~held_out(F.col("doc_id")))
    counts = stored(count_tokens(training), "counts")
    first = [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(EXCHANGED_WORDS).collect()]
    pairs = count_neighbours(training, first)
    classes = exchange_classes(pairs, len(first))
    exchanged = {word: int(c) for word, c in zip(first, classes)}
    transitions = np.zeros((CLASSES, CLASSES))
    np.add.at(transitions, (classes[pairs[0]], classes[pairs[1]]), pairs[2])
    placed = place_words(training, exchanged, transitions)
    words = stored(counts.join(placed, "word", "left"), "words")

    frequent = words.orderBy(F.desc("n"), "word").limit(BROADCAST_WORDS).toArrow().to_pydict()
    lexicon = {w: (exchanged.get(w, c), n) for w, c, n in zip(frequent["word"], frequent["class"], frequent["n"])}
    encoded = stored(encode(documents, lexicon), "encoded")
    unseen = unseen_classes(words)
    unseen_class = F.element_at(F.array(*(F.lit(int(c)) for c in unseen)), ending_class_of(F.col("word")) - EXCHANGED_CLASSES + 1)
    rare = encoded.select("row", F.posexplode(F.arrays_zip("rare", "times")).alias("place", "x")).select("row", "place", F.col("x.rare").alias("word"), "x.times")
    # Words are counted where they are; those never seen in training have no count.
    rare = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
        F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unseen"),
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("class", unseen_class).alias("class")))).alias("rare_classes"),
    )
    paths = encoded.drop("rare", "times").join(rare.withColumn("rare_classes", F.col("rare_classes.class")), "row", "left")
    paths = stored(paths, "paths")

    transitions = count_transitions(paths.where(~held_out(F.col("doc_id"))))
    in_class = transitions.sum(axis=0)
    n_tokens, distinct = int(in_class.sum()), counts.count()
    # Words that a class may hold.  Unseen words have classes by last letter, so each of those leaves room for one.
    room = np.bincount([*unseen, *exchanged.values()], minlength=CLASSES).astype(float)
    for row in words.where(F.col("class").isNotNull()).groupBy("class").count().collect():
        room[row["class"]] += row["count"]
    share = np.where(room > 0, in_class + SMOOTHING, 0)
    following = (transitions + PRIOR * share / share.sum()) / (transitions.sum(axis=1, keepdims=True) + PRIOR)
    steps = np.log10(np.maximum(following, 1e-300)) - np.log10(in_class + SMOOTHING * np.maximum(room, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second, starts = class_steps(batch)
                total = np.add.reduceat(steps[first, second], starts)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(total)], [*kept, "steps"])

    kept = ["doc_id", "n_tokens", "word_logs", "rare_logs", "unseen"]
    scored = paths.select(*kept, "path", "rare_classes").mapInArrow(score, "doc_id long, n_tokens long, word_logs double, rare_logs double, unseen long, steps double")
    logs = F.col("word_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unseen", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(n_tokens + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (logs + F.col("steps")).alias("score"),
    )


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learnt from four fifths of them."""
    return score_documents(read_table(spark, root, "documents"))
