"""The planning table: all that is planned for an item at a location, in one row.

One set of parameters goes through every step, from usage to overstock, and is
stored with the table it produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.operators import planning
from stockwise.operators.masters import APPLY_MANUAL_EXCLUSIONS_SQL, UPSERT_ITEMS_SQL, apply_exclusions, apply_manual_exclusions, upsert_items
from stockwise.operators.planning import PAIR
from stockwise.operators.state import PlanningParameters
from stockwise.plans.warehouse import current_tables, publish_tables
from stockwise.session import run_dir
from stockwise.sources import read_table

#: Planning on a whole year's usage, with a short class A that is stocked a little
#: deeper, rare orders of class C, and stock counted as too much sooner.
YEARLY_REVIEW = PlanningParameters(
    abc_a_threshold=0.75,
    order_freq_c=45,
    ss_days_a=12,
    working_days_year=250,
    min_order_qty_floor=2,
    one_bin_adu_threshold=3.5,
    ile_lookback_days=365,
    aging_overstock_multiplier=1.5,
)

COLUMNS = [
    *PAIR, "abc_class", "adu", "safety_stock", "reorder_point", "order_qty", "max_qty", "system_type", "recommendation",
    "excluded", "exclude_reason", "aging_flag", "overstock_flag",
]


def packs_with_manual_sizes(items: DataFrame, supplement: DataFrame) -> DataFrame:
    """item_no and pack: the order multiple if set, else the size set by hand, else 1."""
    by_hand = supplement.select("item_no", "box_qty")
    pack = F.coalesce(F.when(F.col("order_multiple") > 0, F.col("order_multiple")), F.when(F.col("box_qty") > 0, F.col("box_qty")), F.lit(1))
    return items.join(by_hand, "item_no", "left").select("item_no", pack.cast(DecimalType(18, 4)).alias("pack"))


def planning_table(
    ledger: DataFrame, items: DataFrame, supplement: DataFrame, parameters: PlanningParameters, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """One row for each (item, location) in the ledger.

    Class and stock levels are null without usage in the lookback; excluded
    pairs stay, with the reason.  A null location is a location of its own.
    """
    usage = planning.daily_usage(ledger, as_of, parameters)
    classes = planning.abc_classes(usage, items, parameters)
    safety = planning.safety_stock(classes, parameters)
    levels = planning.replenishment_plan(safety, items, parameters, packs_with_manual_sizes(items, supplement))
    aging = planning.aging_overstock(ledger, usage, as_of, parameters).select(*PAIR, "aging_flag", "overstock_flag")
    excluded = apply_manual_exclusions(apply_exclusions(items), ledger, supplement)

    rows = planning.stocking_advice(ledger, usage, supplement).select(*PAIR, "recommendation")
    rows = planning.pair_join(rows, safety.select(*PAIR, "abc_class", "adu", "safety_stock"), "left")
    rows = planning.pair_join(rows, levels.drop("lead_days"), "left")
    rows = planning.pair_join(rows, aging, "left")
    rows = planning.pair_join(rows, excluded.select(*PAIR, F.lit(True).alias("excluded"), F.col("reason").alias("exclude_reason")), "left")
    return rows.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("excluded", "aging_flag", "overstock_flag")}).select(*COLUMNS)


def item_calculator_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, parameters: PlanningParameters = YEARLY_REVIEW) -> DataFrame:
    """Write the planning table with its parameters, and return it."""
    items, supplement = upsert_items(read_table(spark, root, "item_master")), read_table(spark, root, "item_supplement")
    tables = {
        "planning": planning_table(read_table(spark, root, "item_ledger"), items, supplement, parameters, as_of),
        "parameters": parameters.to_table(spark),
    }
    target = run_dir(spark, "planning_table")
    publish_tables(spark, tables, target, as_of, extra={"kind": "planning"})
    return current_tables(spark, target)["planning"]


def planning_table_sql(parameters: PlanningParameters) -> str:
    packs = f"""SELECT i.item_no, CASE WHEN i.order_multiple > 0 THEN i.order_multiple WHEN s.box_qty > 0 THEN s.box_qty END AS pack
                FROM ({UPSERT_ITEMS_SQL}) i LEFT JOIN item_supplement s ON s.item_no = i.item_no"""
    same = "{0}.item_no = a.item_no AND {0}.location_code IS NOT DISTINCT FROM a.location_code".format
    return f"""
SELECT a.item_no, a.location_code, r.abc_class, r.adu, r.safety_stock, r.reorder_point, r.order_qty, r.max_qty, r.system_type,
       a.recommendation, x.item_no IS NOT NULL AS excluded, x.reason AS exclude_reason,
       coalesce(g.aging_flag, false) AS aging_flag, coalesce(g.overstock_flag, false) AS overstock_flag
FROM ({planning.stocking_advice_sql(parameters)}) a
LEFT JOIN ({planning.replenishment_plan_sql(parameters, packs)}) r ON {same("r")}
LEFT JOIN ({planning.aging_overstock_sql(parameters)}) g ON {same("g")}
LEFT JOIN ({APPLY_MANUAL_EXCLUSIONS_SQL}) x ON {same("x")}
"""


ITEM_CALCULATOR_SQL = planning_table_sql(YEARLY_REVIEW)
