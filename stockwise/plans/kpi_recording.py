"""Work out the day's KPIs and record them as its snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise import DEFAULT_AS_OF
from stockwise.operators import planning, purchasing
from stockwise.operators.extracts import as_date
from stockwise.session import run_dir
from stockwise.sources import read_table
from stockwise.sources.storage import VersionedTable, list_names, partition_value

SNAPSHOT = "snapshot_date date, location_code string, buyer string, kpi_key string, actual double, target decimal(18,4)"
COLUMNS = ["snapshot_date", "location_code", "buyer", "kpi_key", "actual", "target"]


class SnapshotTable:
    """Recorded KPIs, one folder a date; a date is replaced as a whole.

    A new version points to the new folder and to the unchanged ones of all
    other dates, so readers never see a half-replaced date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTable(spark, root)

    def _days(self, version: int) -> dict[str, str]:
        entry = self.versions.entry(version)
        return dict(entry["days"]) if entry else {}

    def read(self, day: str | None = None) -> DataFrame:
        """All snapshots, or that of one date."""
        days = self._days(self.versions.latest())
        folders = [folder for name, folder in sorted(days.items()) if day in (None, name)]
        if not folders:
            return self.spark.createDataFrame([], SNAPSHOT)
        return self.spark.read.schema(SNAPSHOT).parquet(*folders)

    def record(self, rows: DataFrame, day: str | None = None) -> None:
        """Store ``rows`` in place of what was recorded for their dates.

        What was recorded for ``day`` goes even if ``rows`` is empty.  Dates
        that others record meanwhile keep their new rows.
        """
        folder = self.versions.new_version_dir()
        rows.select(*COLUMNS, F.col("snapshot_date").alias("day")).repartition("day").write.partitionBy("day").parquet(folder)
        new = {partition_value(n): f"{folder}/{n}" for n in list_names(self.spark, folder) if n.startswith("day=")}
        while True:
            version = self.versions.latest()
            try:
                others = {name: path for name, path in self._days(version).items() if name != day}
                self.versions.commit({"days": others | new}, after=version)
                return
            except FileExistsError:
                if self.versions.latest() == version:
                    raise


def _levels(*keys: tuple[Column, Column]) -> Column:
    return F.explode(F.array(*(F.struct(place.alias("location_code"), buyer.alias("buyer")) for place, buyer in keys)))


def kpi_figures(lead_times: DataFrame, po_status: DataFrame, headers: DataFrame, dead_stock: DataFrame) -> DataFrame:
    """KPIs by location and buyer, by location, and of the company (both null).

    Receipts and order lines are stacked and added up once per location and
    buyer.  Higher levels add up these sums, never averages.  A figure that has
    no rows or would divide by zero is left out; no late lines count as 0.
    ``po_status`` also has location_code, quantity and qty_received.
    """
    nobody = F.lit(None).cast("string")
    buyers = headers.filter(F.col("document_type") == 1).groupBy("po_no").agg(F.max("purchaser_code").alias("buyer"))
    received = lead_times.select("po_no", "location_code", F.col("on_time").cast("int").alias("on_time"), F.col("days_variance"))
    ordered = po_status.select("po_no", "location_code", F.col("is_late").cast("int").alias("late"), "quantity", "qty_received")
    place, buyer = F.coalesce("location_code", F.lit("")).alias("place"), F.coalesce("buyer", F.lit("")).alias("who")
    facts = received.unionByName(ordered, allowMissingColumns=True).join(buyers, "po_no", "left").groupBy(place, buyer).agg(
        *[F.sum(c).alias(c) for c in ("on_time", "days_variance", "late", "quantity", "qty_received")],
        F.count("on_time").alias("rated"), F.count("days_variance").alias("dated"),
    )
    place, buyer = F.col("place"), F.col("who")
    sums = facts.withColumn("level", _levels((place, buyer), (place, nobody), (nobody, nobody))).groupBy("level").agg(
        *[F.sum(c).cast("double").alias(c) for c in facts.columns if c not in ("place", "who")]
    )
    figures = {
        "ON_TIME_PCT": F.try_divide(100 * F.col("on_time"), "rated"),
        "DAYS_VARIANCE": F.try_divide("days_variance", "dated"),
        "FILL_RATE_PCT": F.try_divide(100 * F.col("qty_received"), "quantity"),
        "LATE_PO_LINES": F.col("late"),
    }
    listed = F.explode(F.array(*(F.struct(F.lit(key).alias("kpi_key"), value.alias("actual")) for key, value in figures.items())))
    overstock = dead_stock.filter("overstock_items > 0").withColumn("place", F.coalesce("location_code", F.lit("")))
    overstock = overstock.withColumn("level", _levels((place, nobody), (nobody, nobody))).groupBy("level").agg(F.sum("overstock_value").cast("double").alias("actual"))
    rows = sums.select("level", listed.alias("f")).select("level.*", "f.*").filter("actual IS NOT NULL")
    return rows.unionByName(overstock.select("level.*", F.lit("OVERSTOCK_VALUE").alias("kpi_key"), "actual"))


def with_targets(figures: DataFrame, snapshots: DataFrame, as_of: str) -> DataFrame:
    """Figures as the snapshot of ``as_of``, with each KPI's latest general goal."""
    goals = snapshots.filter("goal_value IS NOT NULL").groupBy("kpi_key").agg(F.max_by("goal_value", "snapshot_id").alias("target"))
    return figures.join(goals, "kpi_key", "left").withColumn("snapshot_date", as_date(as_of)).select(*COLUMNS)


def kpi_recording(spark: SparkSession, root: str, table: SnapshotTable, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Record the KPIs of ``as_of`` in ``table`` and return them as stored."""
    headers = read_table(spark, root, "purchase_header")
    status = purchasing.po_line_status(headers, read_table(spark, root, "purchase_line"), as_of, keep=("location_code", "quantity", "qty_received"))
    figures = kpi_figures(purchasing.load_observed_lead_times(spark, root, as_of), status, headers, planning.dead_stock_value_job(spark, root, as_of))
    table.record(with_targets(figures, read_table(spark, root, "kpi_snapshots"), as_of), as_of)
    return table.read(as_of)


def kpi_recording_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Start a table from the snapshots recorded so far, and add the day's."""
    table = SnapshotTable(spark, run_dir(spark, "kpi_snapshots"))
    recorded = read_table(spark, root, "kpi_snapshots")
    last = F.max(F.struct("snapshot_id", F.col("actual").cast("double").alias("actual"), "target")).alias("last")
    table.record(recorded.groupBy("snapshot_date", "location_code", "buyer", "kpi_key").agg(last).select("*", "last.*"))
    return kpi_recording(spark, root, table, as_of)


KPI_RECORDING_SQL = f"""
WITH b AS (SELECT po_no, max(purchaser_code) AS buyer FROM purchase_header WHERE document_type = 1 GROUP BY 1),
r AS (SELECT coalesce(o.location_code, '') AS location_code, coalesce(b.buyer, '') AS buyer, o.on_time, o.days_variance
      FROM ({purchasing.OBSERVED_LEAD_TIME_LOAD_SQL}) o LEFT JOIN b USING (po_no)),
s AS (SELECT coalesce(l.location_code, '') AS location_code, coalesce(b.buyer, '') AS buyer, p.is_late, l.quantity, l.qty_received
      FROM ({purchasing.PO_LINE_STATUS_SQL}) p JOIN purchase_line l ON l.po_no = p.po_no AND l.line_no = p.line_no AND l.document_type = 1
      LEFT JOIN b ON b.po_no = p.po_no),
f AS (
  SELECT location_code, buyer, 'ON_TIME_PCT' AS kpi_key, 100.0 * count(*) FILTER (WHERE on_time) / nullif(count(on_time), 0) AS actual
  FROM r GROUP BY GROUPING SETS ((location_code, buyer), (location_code), ())
  UNION ALL
  SELECT location_code, buyer, 'DAYS_VARIANCE', avg(days_variance) FROM r GROUP BY GROUPING SETS ((location_code, buyer), (location_code), ())
  UNION ALL
  SELECT location_code, buyer, 'FILL_RATE_PCT', 100 * CAST(sum(qty_received) AS DOUBLE) / nullif(CAST(sum(quantity) AS DOUBLE), 0)
  FROM s GROUP BY GROUPING SETS ((location_code, buyer), (location_code), ())
  UNION ALL
  SELECT location_code, buyer, 'LATE_PO_LINES', CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_late) END AS DOUBLE)
  FROM s GROUP BY GROUPING SETS ((location_code, buyer), (location_code), ())
  UNION ALL
  SELECT location_code, NULL, 'OVERSTOCK_VALUE', CAST(sum(overstock_value) AS DOUBLE)
  FROM (SELECT coalesce(location_code, '') AS location_code, overstock_value FROM ({planning.DEAD_STOCK_VALUE_SQL}) WHERE overstock_items > 0)
  GROUP BY GROUPING SETS ((location_code), ())
), g AS (SELECT kpi_key, arg_max(goal_value, snapshot_id) AS target FROM kpi_snapshots WHERE goal_value IS NOT NULL GROUP BY 1)
SELECT DATE '{DEFAULT_AS_OF}' AS snapshot_date, location_code, buyer, kpi_key, actual, target FROM f LEFT JOIN g USING (kpi_key) WHERE actual IS NOT NULL
"""
