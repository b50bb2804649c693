"""Value of the stock on hand at what its units were bought for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.operators.extracts import as_date
from stockwise.operators.inventory import QUANTITY_ON_HAND_SQL, quantity_on_hand
from stockwise.operators.masters import UPSERT_ITEMS_SQL, upsert_items
from stockwise.operators.planning import PAIR, pair_join
from stockwise.operators.ranking import segmented_rank
from stockwise.sources import read_table

QTY = DecimalType(38, 4)
HELD = DecimalType(19, 4)  # times a unit cost it is still exact
VALUE = DecimalType(38, 8)
COST = DecimalType(18, 4)

#: Stock that came in this many days ago or earlier is old.
OLD_DAYS = 180


def held_receipts(ledger: DataFrame, on_hand: DataFrame) -> DataFrame:
    """What is still there of each day's incoming documents, first in, first out.

    The stock is what came in last.  Quantities are first added up by day, which
    settles all days but the one where the stock runs out; only that day's
    rows are put in order.  Undated rows are the oldest.
    """
    came_in = ledger.filter(F.col("quantity") > 0).select(*PAIR, "posting_date", "entry_no", "company", F.trim("document_no").alias("document_no"), "quantity")
    days = came_in.groupBy(*PAIR, "posting_date").agg(F.sum("quantity").cast(QTY).alias("day_qty"))
    newer = Window.partitionBy(*PAIR).orderBy(F.col("posting_date").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("newer", F.coalesce(F.sum("day_qty").over(newer), F.lit(0)).cast(QTY))
    left = pair_join(days, on_hand.filter("qty_on_hand > 0")).select(
        *PAIR, F.col("posting_date").alias("_day"), "day_qty", (F.col("qty_on_hand") - F.col("newer")).cast(QTY).alias("left")
    ).filter(F.col("left") > 0)
    l = left.withColumnsRenamed({"item_no": "_item", "location_code": "_place"})
    same = (F.col("item_no") == F.col("_item")) & F.col("location_code").eqNullSafe(F.col("_place")) & F.col("posting_date").eqNullSafe(F.col("_day"))
    rows = came_in.join(l, same).drop("_item", "_place", "_day")
    whole = rows.filter(F.col("day_qty") <= F.col("left")).withColumn("held", F.col("quantity"))
    newest = [F.desc("entry_no"), F.desc("company"), F.desc("document_no"), F.desc("quantity")]
    partly = segmented_rank(rows.filter(F.col("day_qty") > F.col("left")), PAIR, newest, "place", "quantity", "before")
    partly = partly.withColumn("held", F.least(F.col("quantity"), F.col("left") - F.col("before"))).filter("held > 0")
    keys = [*PAIR, "posting_date", "document_no"]
    return whole.select(*keys, F.col("held").cast(QTY).alias("held")).unionByName(partly.select(*keys, F.col("held").cast(QTY).alias("held"))).groupBy(*keys).agg(
        F.sum("held").cast(HELD).alias("held")
    )


def fifo_stock_valuation(ledger: DataFrame, receipts: DataFrame, items: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Positive stock per (item, location): its value first in, first out, its
    value at the item's unit cost, and how much of it is old.

    A unit costs what its receipt says, and without a priced receipt what the
    item master says.
    """
    on_hand = quantity_on_hand(ledger).filter("qty_on_hand > 0")
    paid = receipts.filter(F.col("doc_kind") == "receipt").groupBy(F.trim("document_no").alias("document_no"), "item_no").agg(F.max("direct_unit_cost").alias("paid"))
    unit = items.select("item_no", F.coalesce("unit_cost", F.lit(0)).cast(COST).alias("unit_cost"))
    held = held_receipts(ledger, on_hand).join(paid, ["document_no", "item_no"], "left").join(unit, "item_no", "left")
    known = F.coalesce("unit_cost", F.lit(0)).cast(COST)
    cost = F.when(F.col("paid") > 0, F.col("paid")).otherwise(known).cast(COST)
    old = F.col("posting_date").isNull() | (F.col("posting_date") <= F.date_sub(as_date(as_of), OLD_DAYS))
    return held.groupBy(*PAIR).agg(
        F.sum("held").cast(QTY).alias("qty_on_hand"),
        F.min("posting_date").alias("oldest_date"),
        F.coalesce(F.sum(F.when(old, F.col("held"))), F.lit(0)).cast(QTY).alias("qty_over_180"),
        F.sum(F.col("held") * cost).cast(VALUE).alias("fifo_value"),
        F.sum(F.col("held") * known).cast(VALUE).alias("item_value"),
    )


def fifo_stock_valuation_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    items = upsert_items(read_table(spark, root, "item_master"))
    return fifo_stock_valuation(read_table(spark, root, "item_ledger"), read_table(spark, root, "receipt_line"), items, as_of)


FIFO_STOCK_VALUATION_SQL = f"""
WITH oh AS (SELECT * FROM ({QUANTITY_ON_HAND_SQL}) WHERE qty_on_hand > 0),
i AS (SELECT item_no, unit_cost FROM ({UPSERT_ITEMS_SQL})),
c AS (SELECT trim(document_no) AS document_no, item_no, max(direct_unit_cost) AS paid FROM receipt_line WHERE doc_kind = 'receipt' GROUP BY 1, 2),
w AS (
  SELECT *, sum(quantity) OVER (PARTITION BY item_no, location_code ORDER BY posting_date DESC NULLS LAST, entry_no DESC, company DESC
                                ROWS UNBOUNDED PRECEDING) - quantity AS newer
  FROM item_ledger WHERE quantity > 0
), h AS (
  SELECT oh.*, w.posting_date, least(w.quantity, oh.qty_on_hand - w.newer) AS held, coalesce(i.unit_cost, 0) AS unit_cost,
         CASE WHEN c.paid > 0 THEN c.paid ELSE coalesce(i.unit_cost, 0) END AS cost
  FROM oh JOIN w ON w.item_no = oh.item_no AND w.location_code IS NOT DISTINCT FROM oh.location_code AND w.newer < oh.qty_on_hand
  LEFT JOIN c ON c.document_no = trim(w.document_no) AND c.item_no = w.item_no LEFT JOIN i ON i.item_no = w.item_no
)
SELECT item_no, location_code, CAST(qty_on_hand AS DECIMAL(38,4)) AS qty_on_hand, min(posting_date) AS oldest_date,
       CAST(coalesce(sum(held) FILTER (WHERE posting_date IS NULL OR posting_date <= DATE '{DEFAULT_AS_OF}' - INTERVAL {OLD_DAYS} DAY), 0) AS DECIMAL(38,4)) AS qty_over_180,
       CAST(sum(CAST(held AS DECIMAL(19,4)) * cost) AS DECIMAL(38,8)) AS fifo_value,
       CAST(qty_on_hand * any_value(unit_cost) AS DECIMAL(38,8)) AS item_value
FROM h GROUP BY item_no, location_code, qty_on_hand
"""
