"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal size in words.  Golden-ratio points are mapped
through the sources' cumulative weights, so every stretch of the schedule holds
each source near its weight.  A source's slots are ranked, and its n-th slot
takes the n-th block of its documents in shuffled order, going round again when
the target holds more than all of them.  The last block ends with the target's
last word, so sources of any size meet their targets.

Everything is DataFrame work.  Positions within a source come from sums over
groups, so a source that holds most rows is no task's alone.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.words import count_words
from stockwise.session import run_dir
from stockwise.sources.tables import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)

#: Words of the mix for each word of the input.
SHARE = 1.5

#: A source gives at most this many times its own words.
MOST_REPEATS = 2

#: Words in a slot.
SLOT_WORDS = 8192

#: Groups in which positions within a source are summed, and slots listed at a time.
GROUPS = 4096
LISTED = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has source and source_size, one row for each source.  Sources
    share ``SHARE`` times all words by weight; the excess over a source's most
    goes to the others by weight.  That makes each target the lesser of the
    source's most and a common level times its weight.  The level is the
    highest that any number of full sources, least most per weight first, asks for.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weighed = sizes.withColumn("place", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    )
    weighed = weighed.withColumn("most", MOST_REPEATS * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    full, weight_left = F.coalesce(F.sum("most").over(before), F.lit(0)), F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = weighed.withColumn("asked", (SHARE * F.sum("source_size").over(everything) - full) / weight_left)
    return level.withColumn("target", F.least(F.col("most").cast("double"), F.max("asked").over(everything) * F.col("weight"))).select(
        "source", "place", "source_size", "target"
    )


def positions(rows: DataFrame, key: str, size: str, group: Column, order: list[Column]) -> DataFrame:
    """Add ``start``, the sum of ``size`` over the earlier rows of the same ``key``.

    Rows are ordered by ``group`` and then by ``order``.  Sums within groups
    and over groups are taken apart, so no task holds all rows of a key.
    """
    rows = rows.withColumn("group", group)
    within = Window.partitionBy(key, "group").orderBy(*order)
    before_row = within.rowsBetween(Window.unboundedPreceding, -1)
    before_group = Window.partitionBy(key).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy(key, "group").agg(F.sum(size).alias("in_group"))
    groups = groups.select(key, "group", F.coalesce(F.sum("in_group").over(before_group), F.lit(0)).alias("before_group"))
    placed = rows.withColumn("in_order", F.coalesce(F.sum(size).over(before_row), F.lit(0)))
    return placed.join(groups, [key, "group"]).withColumn("start", F.col("before_group") + F.col("in_order")).drop("before_group", "in_order")


def golden_step(slots: int) -> int:
    """The whole number nearest to ``slots`` over the golden ratio that shares no factor with it."""
    near = round(slots * (5**0.5 - 1) / 2)
    return next(s for d in range(slots + 1) for s in (near - d, near + d) if s > 0 and gcd(s, slots) == 1)


def schedule(sources: DataFrame) -> DataFrame:
    """place, block and slot: in which slot of the mix each block of a source comes.

    ``sources`` has place and words.  Slot k has the point k times the golden
    ratio, wrapped round; counted in slots, each point falls on a number of its
    own, and the source whose share of the cumulative numbers holds it has the slot.
    """
    blocks = F.ceil(F.col("words") / SLOT_WORDS).cast("long")
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    shares = sources.where("words > 0").select("place", blocks.alias("blocks")).withColumn("before", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))
    slots = shares.agg(F.sum("blocks")).first()[0] or 1
    back = pow(golden_step(slots), -1, slots) if slots > 1 else 0
    chunks = shares.withColumn("chunk", F.explode(F.expr(f"sequence(0, (blocks - 1) div {LISTED})")))
    cells = chunks.select("place", F.explode(F.expr(f"sequence(before + chunk * {LISTED}, before + least(blocks, (chunk + 1) * {LISTED}) - 1)")).alias("cell"))
    slot = F.pmod(F.col("cell").cast("decimal(19,0)") * F.lit(back).cast("decimal(19,0)"), F.lit(slots).cast("decimal(19,0)")).cast("long")
    listed = cells.select("place", slot.alias("slot"), F.lit(1).alias("one"))
    ranked = positions(listed, "place", "one", F.expr(f"slot div {-(-slots // GROUPS)}"), [F.col("slot")])
    return ranked.select("place", F.col("start").alias("block"), "slot")


def _placed(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of documents with their start in their source's shuffled order, and the schedule."""
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "mixing")
    # Written, so that texts are read once.
    documents.select("doc_id", "source", count_words(F.col("text")).alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    words = F.round("target").cast("long").alias("words")
    targets.select(F.col("source").alias("name"), "place", "source_size", "target", words).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
    shuffled = F.xxhash64("doc_id")
    placed = positions(placed, "place", "size", F.pmod(shuffled, F.lit(GROUPS)), [shuffled, F.col("doc_id"), F.col("size")])
    return placed, schedule(sources)


def mix_sources(documents: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, and from which slot on.

    ``documents`` has doc_id, text and source.  Returns doc_id, size,
    source_size, target, taken and first_slot, a row for each input row.  A null
    text has no words; what has no words or isn't taken has no slot.  Null is a
    source of its own, last in order.  The shuffle depends on doc_id alone, so
    reruns agree; repeated rows follow one another.  Other columns are ignored;
    an empty table gives an empty result.
    """
    placed, slots = _placed(documents)
    once = F.greatest("source_size", F.lit(1))
    taken = F.expr("size * (words div once) + greatest(0, least(size, words % once - start))").cast("long")
    rows = placed.withColumn("once", once).withColumn("taken", taken).withColumn("block", F.when(F.col("taken") > 0, F.expr(f"start div {SLOT_WORDS}")))
    return rows.join(slots, ["place", "block"], "left").select("doc_id", "size", "source_size", "target", "taken", F.col("slot").alias("first_slot"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix has them, in the order of its slots: left out, once or twice each.

    A document of which a round through its source takes a part counts in that
    round if it is half or more.  Documents without words are left out.  Rows
    with one id come as often as that id; any other columns stay as they are.
    """
    placed, slots = _placed(documents)
    rounds = placed.where("size > 0").withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
    rounds = rounds.withColumn("at", F.expr("start + round * source_size")).where("2 * (words - at) >= size")
    copies = rounds.withColumn("block", F.expr(f"at div {SLOT_WORDS}")).join(slots, ["place", "block"])
    copies = copies.groupBy("doc_id", "round").agg(F.min(F.struct("slot", "at")).alias("place")).select(F.struct("doc_id", "place").alias("copy"))
    rows = documents.select(F.struct("*").alias("row"))
    joined = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("copy.doc_id")))
    return joined.repartitionByRange("copy.place").sortWithinPartitions("copy.place").select("row.*")


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document by the mix of all sources."""
    return mix_sources(read_table(spark, root, "documents"))
