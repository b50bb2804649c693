"""What to order now, and when open orders can ship.

Stock, open purchase lines and open order lines are stacked and added up per
(item, location) in one aggregation, so no fact multiplies another and a pair
that only one of them knows is counted too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.operators import planning
from stockwise.operators.backlog import OPEN_ORDER_LINES_SQL, open_order_lines
from stockwise.operators.inventory import QUANTITY_ON_HAND_SQL, quantity_on_hand
from stockwise.operators.masters import APPLY_MANUAL_EXCLUSIONS_SQL, PACK_SIZES_SQL, UPSERT_ITEMS_SQL, apply_exclusions, apply_manual_exclusions, pack_sizes, upsert_items
from stockwise.operators.planning import PAIR
from stockwise.sources import read_table

QTY = DecimalType(38, 4)


def open_purchase_lines(po_lines: DataFrame) -> DataFrame:
    """Item lines of purchase orders with a quantity still to come; item and location trimmed."""
    rows = po_lines.filter((F.col("document_type") == 1) & (F.col("type") == 2) & (F.col("outstanding_qty") > 0))
    return rows.withColumns({c: F.trim(c) for c in PAIR})


def stock_position(on_hand: DataFrame, po_lines: DataFrame, open_lines: DataFrame) -> DataFrame:
    """on_hand, open_po and open_demand of every (item, location) that has any."""
    facts = {
        "on_hand": on_hand.select(*PAIR, F.col("qty_on_hand").alias("qty")),
        "open_po": open_purchase_lines(po_lines).select(*PAIR, F.col("outstanding_qty").alias("qty")),
        "open_demand": open_lines.select(*PAIR, F.col("outstanding_quantity").alias("qty")),
    }
    stacked = None
    for name, rows in facts.items():
        tagged = rows.select(*PAIR, F.lit(name).alias("fact"), F.col("qty").cast(QTY).alias("qty"))
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    sums = [F.coalesce(F.sum(F.when(F.col("fact") == name, F.col("qty"))), F.lit(0)).cast(QTY).alias(name) for name in facts]
    return stacked.groupBy(*PAIR).agg(*sums)


def purchase_proposal(plan: DataFrame, position: DataFrame, items: DataFrame, excluded: DataFrame) -> DataFrame:
    """Pairs of the replenishment plan that are due for an order.

    A pair is due when stock and open purchases, less open demand, are at or
    below its reorder point and nobody excluded it.  The order is the smallest
    number of whole packs that lifts the pair to its maximum.
    """
    rows = planning.pair_join(plan.select(*PAIR, "reorder_point", "max_qty"), position, "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0)).cast(QTY) for c in ("on_hand", "open_po", "open_demand")})
    now = (F.col("on_hand") + F.col("open_po") - F.col("open_demand")).cast("double")
    due = planning.pair_join(rows.withColumn("position", now).filter("position <= reorder_point"), excluded.select(*PAIR), "left_anti")
    facts = items.select(F.col("item_no").alias("_item"), "vendor_no", "unit_cost").join(
        pack_sizes(items).select(F.col("item_no").alias("_item"), F.col("pack").cast("double").alias("pack")), "_item"
    )
    pack = F.coalesce("pack", F.lit(1.0))
    quantity = F.ceil((F.col("max_qty") - F.col("position")) / pack) * pack
    return due.join(facts, F.col("item_no") == F.col("_item"), "left").select(
        *PAIR,
        F.nullif(F.trim("vendor_no"), F.lit("")).alias("vendor_no"),
        "on_hand",
        "open_po",
        "open_demand",
        "reorder_point",
        quantity.alias("order_qty"),
        (quantity * F.coalesce(F.col("unit_cost").cast("double"), F.lit(0.0))).alias("amount"),
    )


def purchase_proposal_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, items = read_table(spark, root, "item_ledger"), upsert_items(read_table(spark, root, "item_master"))
    usage = planning.daily_usage(ledger, as_of)
    plan = planning.replenishment_plan(planning.safety_stock(planning.abc_classes(usage, items)), items)
    open_lines = open_order_lines(read_table(spark, root, "sales_line"))
    position = stock_position(quantity_on_hand(ledger), read_table(spark, root, "purchase_line"), open_lines)
    excluded = apply_manual_exclusions(apply_exclusions(items), ledger, read_table(spark, root, "item_supplement"))
    return purchase_proposal(plan, position, items, excluded)


PURCHASE_PROPOSAL_SQL = f"""
WITH plan AS ({planning.REPLENISHMENT_PLAN_SQL}),
oh AS ({QUANTITY_ON_HAND_SQL}),
po AS (SELECT trim(item_no) AS item_no, trim(location_code) AS location_code, sum(outstanding_qty) AS q
       FROM purchase_line WHERE document_type = 1 AND type = 2 AND outstanding_qty > 0 GROUP BY 1, 2),
dm AS (SELECT item_no, location_code, sum(outstanding_quantity) AS q FROM ({OPEN_ORDER_LINES_SQL}) GROUP BY 1, 2),
ex AS ({APPLY_MANUAL_EXCLUSIONS_SQL}), i AS ({UPSERT_ITEMS_SQL}), k AS ({PACK_SIZES_SQL}),
j AS (
  SELECT plan.* EXCLUDE (order_qty), CAST(coalesce(oh.qty_on_hand, 0) AS DECIMAL(38,4)) AS on_hand, CAST(coalesce(po.q, 0) AS DECIMAL(38,4)) AS open_po,
         CAST(coalesce(dm.q, 0) AS DECIMAL(38,4)) AS open_demand,
         CAST(coalesce(oh.qty_on_hand, 0) + coalesce(po.q, 0) - coalesce(dm.q, 0) AS DOUBLE) AS position
  FROM plan
  LEFT JOIN oh ON oh.item_no = plan.item_no AND oh.location_code IS NOT DISTINCT FROM plan.location_code
  LEFT JOIN po ON po.item_no = plan.item_no AND po.location_code IS NOT DISTINCT FROM plan.location_code
  LEFT JOIN dm ON dm.item_no = plan.item_no AND dm.location_code IS NOT DISTINCT FROM plan.location_code
), o AS (
  SELECT j.*, i.vendor_no, coalesce(CAST(i.unit_cost AS DOUBLE), 0) AS unit_cost,
         ceil((j.max_qty - j.position) / coalesce(CAST(k.pack AS DOUBLE), 1)) * coalesce(CAST(k.pack AS DOUBLE), 1) AS order_qty
  FROM j LEFT JOIN i ON i.item_no = j.item_no LEFT JOIN k ON k.item_no = j.item_no
  WHERE j.position <= j.reorder_point
    AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.item_no = j.item_no AND ex.location_code IS NOT DISTINCT FROM j.location_code)
)
SELECT item_no, location_code, nullif(trim(vendor_no), '') AS vendor_no, on_hand, open_po, open_demand, reorder_point, order_qty,
       order_qty * unit_cost AS amount
FROM o
"""
