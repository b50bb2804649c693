"""Distributed ranking and running sums.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into
one task, and a window partitioned by a coarse key (a location with
millions of items) does the same for that key.  ``segmented_rank``
instead range-partitions the rows on (group, sort keys), so one group
can span many partitions, numbers and sums the rows inside each
partition, and adds the count and sum of the same group's rows in all
earlier partitions.  Those per-(group, partition) totals are tiny and
are combined with a small window of their own, so nothing reaches the
driver.  The numbered rows are checkpointed first, because Spark draws
range boundaries by sampling and a second evaluation could draw others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.session import shared_dir


def segmented_rank(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    rank_name: str,
    value: str | None = None,
    before_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_name`` (1-based position within ``group`` in ``order``)
    and, when ``value`` is given, ``before_name`` = sum of ``value`` over
    the group's rows ranked before this one.

    ``order`` must be a total order within each group.
    """
    spark = df.sparkSession
    shared_dir(spark)
    keys = [F.col(g) for g in group]
    val = F.col(value) if value else F.lit(0)
    numbered = (
        _by_range(df.withColumn("_v", val), [*keys, *order], partitions)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy(*keys, "_part").orderBy(*order)
    numbered = numbered.withColumn("_pos", F.row_number().over(local)).withColumn(
        "_run", F.coalesce(F.sum("_v").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    totals = numbered.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_s"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group,
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s0"),
    )
    o = offsets.select(*[F.col(g).alias(f"_o_{g}") for g in group], F.col("_part").alias("_o_part"), "_n0", "_s0")
    cond = F.col("_part") == F.col("_o_part")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    j = numbered.join(o, cond).drop(*[f"_o_{g}" for g in group], "_o_part")
    out = j.withColumn(rank_name, (F.col("_n0") + F.col("_pos")).cast("int"))
    if value and before_name:
        out = out.withColumn(before_name, F.col("_s0") + F.col("_run"))
    return out.drop("_v", "_part", "_pos", "_run", "_n0", "_s0")


def _by_range(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``.  Without an explicit count, AQE may
    merge adjacent ranges of small data; merged partitions still follow
    the range order, which is all the numbering relies on."""
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def global_row_number(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the
    whole DataFrame, computed without a single-partition window."""
    ranked = segmented_rank(df.withColumn("_all", F.lit(0)), ["_all"], order, name, partitions=partitions)
    return ranked.drop("_all")



def segmented_lag(
    df: DataFrame,
    group: list[str],
    order: list[str],
    columns: list[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` = the value of ``c`` in the previous row of the
    same group, rows ordered ascending by the ``order`` columns with nulls
    first (null for a group's first row).  ``order`` must be a total
    order within each group.

    Rows are range-partitioned on (group, order), so one group may span
    several partitions, always a contiguous run.  Inside a partition the
    previous row comes from a window over (group, partition); the first
    row of a group in a partition takes the last row of that group in the
    partition before, found from a small per-(group, partition) table.
    """
    spark = df.sparkSession
    shared_dir(spark)
    keys = [F.col(g) for g in group]
    sort = [F.col(c).asc_nulls_first() for c in order]
    numbered = _by_range(df, [*keys, *sort], partitions).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy(*keys, "_part").orderBy(*sort)
    out = numbered.withColumn("_pos", F.row_number().over(local))
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(local))
    # A struct maximum orders fields ascending with nulls lowest, as the window does.
    last = numbered.groupBy(*group, "_part").agg(F.max(F.struct(*order, *[c for c in columns if c not in order])).alias("_l"))
    tail = last.select(
        *[F.col(g).alias(f"_t_{g}") for g in group],
        (F.col("_part") + 1).alias("_t_part"),
        *[F.col(f"_l.{c}").alias(f"_t_{c}") for c in columns],
    )
    cond = F.col("_part") == F.col("_t_part")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_t_{g}"))
    j = out.join(tail, cond, "left")
    for c in columns:
        j = j.withColumn(f"{prefix}{c}", F.when(F.col("_pos") == 1, F.col(f"_t_{c}")).otherwise(F.col(f"{prefix}{c}")))
    return j.drop("_part", "_pos", "_t_part", *[f"_t_{g}" for g in group], *[f"_t_{c}" for c in columns])
