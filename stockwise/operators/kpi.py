"""KPI trend: recorded figures against their targets, and how they change.

A figure belongs to a location and buyer, or to the whole company when both
are null.  It may be recorded again for the same date; the last recording
counts.  These rules are this library's design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.sources import read_table

SERIES = ["location_code", "buyer", "kpi_key"]


def kpi_trend(snapshots: DataFrame) -> DataFrame:
    """One row per location, buyer, KPI and date.

    The target is the figure's own, else the KPI's general goal.  ``status`` is
    green when the actual reaches it in the KPI's direction, red when not, and
    null when actual, target or direction is unknown.  ``change`` is taken from
    the last earlier date with an actual, however long ago; ``previous_date``
    says which.  A series has one row per date, so its window stays small.
    """
    facts = [c for c in ("buyer_name", "actual", "target", "goal_value", "direction")]
    last = F.max(F.struct("snapshot_id", *facts)).alias("last")
    rows = snapshots.groupBy(*SERIES, "snapshot_date").agg(last).select(*SERIES, "snapshot_date", *[F.col(f"last.{c}") for c in facts])
    earlier = Window.partitionBy(*SERIES).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("actual").isNotNull(), F.struct("snapshot_date", "actual"))
    previous = F.last(known, ignorenulls=True).over(earlier)
    target, actual = F.coalesce("target", "goal_value"), F.col("actual")
    reached = F.when(F.col("direction") == "higher", actual >= target).when(F.col("direction") == "lower", actual <= target)
    return rows.withColumn("previous", previous).select(
        *SERIES,
        "snapshot_date",
        "buyer_name",
        actual.cast("double").alias("actual"),
        target.cast("double").alias("target"),
        "direction",
        F.when(reached, F.lit("green")).when(~reached, F.lit("red")).alias("status"),
        F.col("previous.snapshot_date").alias("previous_date"),
        (actual - F.col("previous.actual")).cast("double").alias("change"),
    )


def kpi_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """The trend of every recorded figure."""
    return kpi_trend(read_table(spark, root, "kpi_snapshots"))


KPI_TREND_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_code, buyer, kpi_key, snapshot_date ORDER BY snapshot_id DESC) AS n
                 FROM kpi_snapshots) WHERE n = 1
), t AS (
  SELECT *, coalesce(target, goal_value) AS goal,
         (SELECT max(snapshot_date) FROM l p WHERE p.location_code IS NOT DISTINCT FROM l.location_code AND p.buyer IS NOT DISTINCT FROM l.buyer
            AND p.kpi_key = l.kpi_key AND p.snapshot_date < l.snapshot_date AND p.actual IS NOT NULL) AS previous_date
  FROM l
)
SELECT t.location_code, t.buyer, t.kpi_key, t.snapshot_date, t.buyer_name, CAST(t.actual AS DOUBLE) AS actual, CAST(goal AS DOUBLE) AS target,
       t.direction, CASE t.direction WHEN 'higher' THEN CASE WHEN t.actual >= goal THEN 'green' WHEN t.actual < goal THEN 'red' END
                                     WHEN 'lower' THEN CASE WHEN t.actual <= goal THEN 'green' WHEN t.actual > goal THEN 'red' END END AS status,
       t.previous_date, CAST(t.actual - p.actual AS DOUBLE) AS change
FROM t LEFT JOIN l p ON p.location_code IS NOT DISTINCT FROM t.location_code AND p.buyer IS NOT DISTINCT FROM t.buyer
  AND p.kpi_key = t.kpi_key AND p.snapshot_date = t.previous_date
"""
