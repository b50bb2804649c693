"""Stock on hand and monthly movement rollups from the item ledger.

All three aggregates are plain ``groupBy`` sums: Spark combines partial
sums map-side before the shuffle, so an item holding a large share of
the ledger costs one partial row per input partition, not one task
holding all its entries.  Sums are decimal, so a balance that nets to
zero is exactly zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise.functions import decode_entry_type, decode_entry_type_sql
from stockwise.sources import read_table

QTY = DecimalType(38, 4)


def quantity_on_hand(ledger: DataFrame) -> DataFrame:
    """Signed ledger quantity per (item, location) over all history.

    Keys are taken as stored: a null location is its own group and a
    blank one another.  Zero balances are dropped, negative ones kept.
    """
    return (
        ledger.groupBy("item_no", "location_code")
        .agg(F.sum("quantity").cast(QTY).alias("qty_on_hand"))
        .filter(F.col("qty_on_hand") != 0)
    )


def monthly_demand(ledger: DataFrame) -> DataFrame:
    """Per (item, location, month, decoded type): signed sum, absolute sum
    and count.  Undated rows are left out; null keys become ``''`` and a
    null quantity counts as 0."""
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    return (
        ledger.filter(F.col("posting_date").isNotNull())
        .select(
            F.coalesce("item_no", F.lit("")).alias("item_no"),
            F.coalesce("location_code", F.lit("")).alias("location_code"),
            F.date_format("posting_date", "yyyy-MM").alias("year_month"),
            F.coalesce(decode_entry_type("entry_type"), F.lit("")).alias("entry_type"),
            qty.alias("qty"),
        )
        .groupBy("item_no", "location_code", "year_month", "entry_type")
        .agg(
            F.sum("qty").cast(QTY).alias("qty_signed"),
            F.sum(F.abs("qty")).cast(QTY).alias("qty_abs"),
            F.count(F.lit(1)).alias("txn_count"),
        )
    )


def monthly_value(values: DataFrame) -> DataFrame:
    """Per (item, location, month, decoded type): actual cost, actual sales
    and invoiced quantity of value entries, with the entry count."""
    return (
        values.filter(F.col("posting_date").isNotNull())
        .select(
            F.coalesce("item_no", F.lit("")).alias("item_no"),
            F.coalesce("location_code", F.lit("")).alias("location_code"),
            F.date_format("posting_date", "yyyy-MM").alias("year_month"),
            F.coalesce(decode_entry_type("ile_entry_type"), F.lit("")).alias("entry_type"),
            "cost_amount_actual",
            F.coalesce("sales_amount_actual", F.lit(0)).alias("sales"),
            F.coalesce("invoiced_quantity", F.lit(0)).alias("qty"),
        )
        .groupBy("item_no", "location_code", "year_month", "entry_type")
        .agg(
            F.sum("cost_amount_actual").cast(QTY).alias("total_cost_actual"),
            F.sum("sales").cast(QTY).alias("total_sales_actual"),
            F.sum("qty").cast(QTY).alias("total_qty"),
            F.count(F.lit(1)).alias("txn_count"),
        )
    )


def rollup_on_hand_check(on_hand: DataFrame, monthly: DataFrame) -> DataFrame:
    """Pairs whose on-hand differs from the sum of their monthly signed
    movement.  Both inputs are already aggregated, so the full outer join
    is over one row per pair and month, never over raw ledger rows.  A
    difference can only come from undated ledger rows, which the monthly
    rollup leaves out."""
    oh = (
        on_hand.select("item_no", F.coalesce("location_code", F.lit("")).alias("location_code"), "qty_on_hand")
        .groupBy("item_no", "location_code")
        .agg(F.sum("qty_on_hand").alias("on_hand"))
    )
    ru = monthly.groupBy("item_no", "location_code").agg(F.sum("qty_signed").alias("rollup_total"))
    both = oh.join(ru, ["item_no", "location_code"], "full")
    on_hand_col = F.coalesce("on_hand", F.lit(0)).cast(QTY)
    rollup_col = F.coalesce("rollup_total", F.lit(0)).cast(QTY)
    return (
        both.select(
            "item_no",
            "location_code",
            on_hand_col.alias("on_hand"),
            rollup_col.alias("rollup_total"),
            (on_hand_col - rollup_col).cast(QTY).alias("difference"),
        )
        .filter(F.col("difference") != 0)
    )


def decode_entry_types(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its entry type decoded to a canonical label."""
    return ledger.select("entry_no", "company", decode_entry_type("entry_type").alias("entry_type"))


def sku_on_hand(sku: DataFrame) -> DataFrame:
    """Stock per item and location from a stockkeeping-unit feed, for the
    blank variant only; zero balances stay (a stocked SKU at zero is a
    fact, unlike a ledger pair that nets out)."""
    blank = F.coalesce(F.trim("variant_code"), F.lit("")) == ""
    return sku.filter(blank).select("item_no", "location_code", F.col("inventory").cast(QTY).alias("qty_on_hand"))


def quantity_on_hand_job(spark: SparkSession, root: str) -> DataFrame:
    return quantity_on_hand(read_table(spark, root, "item_ledger"))


def monthly_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_demand(read_table(spark, root, "item_ledger"))


def monthly_value_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_value(read_table(spark, root, "value_entry"))


def rollup_on_hand_check_job(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_table(spark, root, "item_ledger")
    return rollup_on_hand_check(quantity_on_hand(ledger), monthly_demand(ledger))


def decode_entry_types_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_entry_types(read_table(spark, root, "item_ledger"))


QUANTITY_ON_HAND_SQL = """
SELECT item_no, location_code, CAST(sum(quantity) AS DECIMAL(38,4)) AS qty_on_hand
FROM item_ledger
GROUP BY item_no, location_code
HAVING sum(quantity) <> 0
"""

MONTHLY_DEMAND_SQL = f"""
SELECT coalesce(item_no, '') AS item_no,
       coalesce(location_code, '') AS location_code,
       strftime(posting_date, '%Y-%m') AS year_month,
       coalesce({decode_entry_type_sql('entry_type')}, '') AS entry_type,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38,4)) AS qty_signed,
       CAST(sum(abs(coalesce(quantity, 0))) AS DECIMAL(38,4)) AS qty_abs,
       count(*) AS txn_count
FROM item_ledger
WHERE posting_date IS NOT NULL
GROUP BY ALL
"""

MONTHLY_VALUE_SQL = f"""
SELECT coalesce(item_no, '') AS item_no,
       coalesce(location_code, '') AS location_code,
       strftime(posting_date, '%Y-%m') AS year_month,
       coalesce({decode_entry_type_sql('ile_entry_type')}, '') AS entry_type,
       CAST(sum(cost_amount_actual) AS DECIMAL(38,4)) AS total_cost_actual,
       CAST(sum(coalesce(sales_amount_actual, 0)) AS DECIMAL(38,4)) AS total_sales_actual,
       CAST(sum(coalesce(invoiced_quantity, 0)) AS DECIMAL(38,4)) AS total_qty,
       count(*) AS txn_count
FROM value_entry
WHERE posting_date IS NOT NULL
GROUP BY ALL
"""

ROLLUP_ON_HAND_CHECK_SQL = """
WITH oh AS (
  SELECT item_no, coalesce(location_code, '') AS location_code, sum(q) AS on_hand
  FROM (SELECT item_no, location_code, sum(quantity) AS q FROM item_ledger
        GROUP BY item_no, location_code HAVING sum(quantity) <> 0)
  GROUP BY 1, 2
), ru AS (
  SELECT coalesce(item_no, '') AS item_no, coalesce(location_code, '') AS location_code,
         sum(coalesce(quantity, 0)) AS rollup_total
  FROM item_ledger WHERE posting_date IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT coalesce(oh.item_no, ru.item_no) AS item_no,
         coalesce(oh.location_code, ru.location_code) AS location_code,
         CAST(coalesce(on_hand, 0) AS DECIMAL(38,4)) AS on_hand,
         CAST(coalesce(rollup_total, 0) AS DECIMAL(38,4)) AS rollup_total
  FROM oh FULL JOIN ru ON oh.item_no = ru.item_no AND oh.location_code = ru.location_code
)
SELECT item_no, location_code, on_hand, rollup_total,
       CAST(on_hand - rollup_total AS DECIMAL(38,4)) AS difference
FROM j WHERE on_hand <> rollup_total
"""

DECODE_ENTRY_TYPES_SQL = f"""
SELECT entry_no, company, {decode_entry_type_sql('entry_type')} AS entry_type FROM item_ledger
"""
