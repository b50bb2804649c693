"""Stock month by month, from the first posting on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.functions import decode_entry_type, decode_entry_type_sql
from stockwise.operators.masters import UPSERT_ITEMS_SQL, upsert_items
from stockwise.sources import read_table

QTY = DecimalType(38, 4)
VALUE = DecimalType(38, 8)
SUMMED = DecimalType(19, 4)  # times a unit cost it is still exact


def month_end_stock(ledger: DataFrame, items: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stock, its value and stock turns per location at the end of each month.

    Every location has a row for each month from its first posting to that of
    ``as_of``, postings or not.  Ledger rows are first added up by item and
    month, so only these sums are valued, at the item's unit cost, and only
    one row per month takes part in a location's running totals.  Turns are the
    usage of twelve months over their mean closing value; they are null before
    a location has twelve months, and where that mean isn't positive.
    """
    last_month = F.trunc(F.to_date(F.lit(as_of)), "month")
    posted = ledger.filter((F.col("posting_date") <= F.to_date(F.lit(as_of))) & F.col("quantity").isNotNull())
    used = F.when(decode_entry_type("entry_type").isin("Sale", "Consumption", "Assembly Consumption"), -F.col("quantity"))
    by_item = posted.groupBy("location_code", "item_no", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum("quantity").cast(SUMMED).alias("qty"), F.coalesce(F.sum(used), F.lit(0)).cast(SUMMED).alias("used")
    )
    cost = F.coalesce("unit_cost", F.lit(0)).cast(DecimalType(18, 4))
    valued = by_item.join(items.select("item_no", "unit_cost"), "item_no", "left").select(
        "location_code", "month", F.col("qty"), (F.col("qty") * cost).alias("value"), (F.col("used") * cost).alias("used_value")
    )
    nothing = F.lit(0)
    months = by_item.groupBy("location_code").agg(F.min("month").alias("first")).select(
        "location_code", F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month"),
        nothing.cast(SUMMED).alias("qty"), nothing.cast(VALUE).alias("value"), nothing.cast(VALUE).alias("used_value"),
    )
    monthly = valued.unionByName(months).groupBy("location_code", "month").agg(
        F.sum("qty").cast(QTY).alias("qty"), F.sum("value").cast(VALUE).alias("value"), F.sum("used_value").cast(VALUE).alias("usage_value")
    )
    so_far = Window.partitionBy("location_code").orderBy("month")
    closing = monthly.select(
        "location_code", "month", F.sum("qty").over(so_far).cast(QTY).alias("closing_qty"),
        F.sum("value").over(so_far).cast(VALUE).alias("closing_value"), "usage_value",
    )
    year = so_far.rowsBetween(-11, 0)
    mean = F.avg(F.col("closing_value").cast("double")).over(year)
    turns = F.when((F.count(F.lit(1)).over(year) == 12) & (mean > 0), F.sum(F.col("usage_value").cast("double")).over(year) / mean)
    return closing.withColumn("turns", turns)


def inventory_turns_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return month_end_stock(read_table(spark, root, "item_ledger"), upsert_items(read_table(spark, root, "item_master")), as_of)


INVENTORY_TURNS_SQL = f"""
WITH l AS (
  SELECT location_code, date_trunc('month', posting_date)::DATE AS month, quantity, quantity * coalesce(i.unit_cost, 0) AS value,
         CASE WHEN {decode_entry_type_sql('entry_type')} IN ('Sale', 'Consumption', 'Assembly Consumption')
              THEN -quantity * coalesce(i.unit_cost, 0) ELSE 0 END AS used
  FROM item_ledger LEFT JOIN (SELECT item_no, unit_cost FROM ({UPSERT_ITEMS_SQL})) i USING (item_no)
  WHERE posting_date <= DATE '{DEFAULT_AS_OF}' AND quantity IS NOT NULL
), c AS (
  SELECT location_code, unnest(generate_series(min(month), date_trunc('month', DATE '{DEFAULT_AS_OF}'), INTERVAL 1 MONTH))::DATE AS month
  FROM l GROUP BY 1
), m AS (
  SELECT c.location_code, c.month, (SELECT sum(quantity) FROM l WHERE l.location_code IS NOT DISTINCT FROM c.location_code AND l.month <= c.month) AS closing_qty,
         (SELECT sum(value) FROM l WHERE l.location_code IS NOT DISTINCT FROM c.location_code AND l.month <= c.month) AS closing_value,
         (SELECT coalesce(sum(used), 0) FROM l WHERE l.location_code IS NOT DISTINCT FROM c.location_code AND l.month = c.month) AS usage_value
  FROM c
)
SELECT location_code, month, CAST(closing_qty AS DECIMAL(38,4)) AS closing_qty, CAST(closing_value AS DECIMAL(38,8)) AS closing_value,
       CAST(usage_value AS DECIMAL(38,8)) AS usage_value,
       CASE WHEN count(*) OVER y = 12 AND avg(closing_value) OVER y > 0
            THEN CAST(sum(usage_value) OVER y AS DOUBLE) / avg(closing_value) OVER y END AS turns
FROM m WINDOW y AS (PARTITION BY location_code ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""
