"""Vendor spend diagnostics.

Spend per vendor is computed three ways for one period: raw receipt
spend over observed lead-time rows, the same with each receipt line
counted once, and the purchase postings of the value ledger.  Where the
first two differ, the lead-time table fans out; the duplication factor
measures how much.  Receipt rows are aggregated to receipt lines, then
to vendors, and the comparison joins one row per vendor, never raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.functions import decode_entry_type, decode_entry_type_sql
from stockwise.operators.purchasing import OBSERVED_LEAD_TIME_LOAD_SQL, load_observed_lead_times
from stockwise.sources import read_table

EXT = DecimalType(38, 8)
QTY = DecimalType(38, 4)
CENTS = DecimalType(38, 2)

PERIODS = ("ytd", "rolling_12m", "calendar_year", "last_year")
# Raw entry-type values the spend report accepts as the purchase code.
PURCHASE_CODES = ["Purchase", "purchase", "0"]


def spend_period(period: str, as_of: str = DEFAULT_AS_OF) -> tuple[str, str]:
    """Inclusive (start, end) dates of a named period ending at ``as_of``.

    ``ytd`` is 1 January to ``as_of``; ``rolling_12m`` the 365 days before
    ``as_of`` to ``as_of``; ``calendar_year`` the whole year of ``as_of``;
    ``last_year`` the whole year before it.
    """
    day = dt.date.fromisoformat(as_of)
    if period == "ytd":
        return f"{day.year}-01-01", as_of
    if period == "rolling_12m":
        return (day - dt.timedelta(days=365)).isoformat(), as_of
    if period == "calendar_year":
        return f"{day.year}-01-01", f"{day.year}-12-31"
    if period == "last_year":
        return f"{day.year - 1}-01-01", f"{day.year - 1}-12-31"
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def spend_period_filter(
    df: DataFrame,
    date_col: str,
    period: str = "ytd",
    as_of: str = DEFAULT_AS_OF,
    vendor_col: str | None = None,
    vendors: Sequence[str] | None = None,
) -> DataFrame:
    """Rows dated within the period, optionally of the listed vendors
    (the list is upper-cased)."""
    start, end = spend_period(period, as_of)
    out = df.filter(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if vendors:
        out = out.filter(F.col(vendor_col).isin([v.upper() for v in vendors]))
    return out


def receipt_rows(olt: DataFrame, period: str = "ytd", as_of: str = DEFAULT_AS_OF, vendors=None) -> DataFrame:
    """Lead-time rows that count toward receipt spend."""
    rows = olt.filter((F.coalesce(F.trim("vendor_no"), F.lit("")) != "") & (F.col("actual_lt_days") > 0))
    return spend_period_filter(rows, "actual_receipt_date", period, as_of, "vendor_no", vendors)


def _receipt_lines(rows: DataFrame) -> DataFrame:
    """One row per (receipt, item, vendor) with its row count and maxima."""
    return rows.groupBy("receipt_no", "item_no", "vendor_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("qty_received").alias("max_qty"),
        F.max("unit_cost").alias("max_cost"),
        F.sum(F.col("qty_received") * F.col("unit_cost")).alias("raw"),
    )


def duplication_factor(rows: DataFrame) -> DataFrame:
    """Per vendor: rows, distinct receipt lines and their ratio."""
    return (
        _receipt_lines(rows)
        .groupBy("vendor_no")
        .agg(F.sum("n").alias("receipt_rows"), F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("dup_factor", F.round(F.col("receipt_rows") / F.col("distinct_lines"), 2))
    )


def receipt_spend(rows: DataFrame) -> DataFrame:
    """Per vendor: quantity received × unit cost over every row."""
    return rows.groupBy("vendor_no").agg(
        F.sum(F.col("qty_received") * F.col("unit_cost")).cast(EXT).alias("raw_spend")
    )


def dedup_spend(rows: DataFrame) -> DataFrame:
    """Per vendor: max quantity × max cost per receipt line, summed.
    The two maxima may come from different rows."""
    return (
        _receipt_lines(rows)
        .groupBy("vendor_no")
        .agg(F.sum(F.col("max_qty") * F.col("max_cost")).cast(EXT).alias("dedup_spend"))
    )


def ledger_spend(values: DataFrame, period: str = "ytd", as_of: str = DEFAULT_AS_OF, vendors=None) -> DataFrame:
    """Per vendor: actual cost of purchase postings in the period."""
    vendor = F.upper(F.trim("source_no"))
    rows = values.filter(
        (decode_entry_type("ile_entry_type") == "Purchase") & (F.coalesce(F.trim("source_no"), F.lit("")) != "")
    ).withColumn("vendor_no", vendor)
    rows = spend_period_filter(rows, "posting_date", period, as_of, "vendor_no", vendors)
    return rows.groupBy("vendor_no").agg(F.sum("cost_amount_actual").cast(QTY).alias("ledger_spend"))


def vendor_monthly_spend(values: DataFrame) -> DataFrame:
    """Monthly purchase cost, quantity and entry count per vendor."""
    return (
        values.filter(
            (decode_entry_type("ile_entry_type") == "Purchase")
            & F.col("posting_date").isNotNull()
            & (F.coalesce(F.trim("source_no"), F.lit("")) != "")
        )
        .groupBy(
            F.upper(F.trim("source_no")).alias("vendor_no"),
            F.date_format("posting_date", "yyyy-MM").alias("year_month"),
        )
        .agg(
            F.sum("cost_amount_actual").cast(QTY).alias("cost"),
            F.sum("invoiced_quantity").cast(QTY).alias("quantity"),
            F.count(F.lit(1)).alias("entries"),
        )
    )


def entry_type_profile(values: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw entry-type values and the one the spend
    report treats as the purchase code (the best-ranked of Purchase,
    purchase and 0).  The top-k is a bounded take-ordered, so only ``k``
    rows reach the final ranking."""
    top = (
        values.groupBy("ile_entry_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc("ile_entry_type"))
        .limit(k)
    )
    order = F.desc("rows"), F.asc("ile_entry_type")
    ranked = top.withColumn("rank", F.row_number().over(_global(order)))
    is_code = F.col("ile_entry_type").isin(PURCHASE_CODES)
    best = F.min(F.when(is_code, F.col("rank"))).over(_global())
    return ranked.select(
        "ile_entry_type", "rows", "rank", F.coalesce(is_code & (F.col("rank") == best), F.lit(False)).alias("is_purchase_code")
    )


def _global(order=None):
    from pyspark.sql import Window

    w = Window.partitionBy(F.lit(0))
    return w.orderBy(*order) if order else w


def spend_reconciliation(
    olt: DataFrame,
    values: DataFrame,
    period: str = "ytd",
    as_of: str = DEFAULT_AS_OF,
    vendors: Sequence[str] | None = None,
    k: int = 20,
) -> DataFrame:
    """Receipt, de-duplicated and ledger spend side by side.

    Vendors are the ``k`` largest by receipt spend (ties by vendor), or
    exactly the listed vendors, upper-cased.  A listed vendor without
    receipts shows counts 0, factor 1 and null spends.  Every raw
    spelling of the purchase entry type, as found in the data, is decoded
    to Purchase before the ledger side is summed.
    """
    rows = receipt_rows(olt, period, as_of, vendors)
    # All receipt measures come from one pass: receipt lines, then vendors.
    receipts = (
        _receipt_lines(rows)
        .groupBy("vendor_no")
        .agg(
            F.sum("n").alias("receipt_rows"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("raw").cast(EXT).alias("raw_spend"),
            F.sum(F.col("max_qty") * F.col("max_cost")).cast(EXT).alias("dedup_spend"),
        )
        .withColumn("dup_factor", F.round(F.col("receipt_rows") / F.col("distinct_lines"), 2))
    )
    ledger = ledger_spend(values, period, as_of, vendors)
    if vendors:
        spark = olt.sparkSession
        chosen = spark.createDataFrame([(v.upper(),) for v in dict.fromkeys(vendors)], "vendor_no string")
    else:
        chosen = receipts.orderBy(F.desc("raw_spend"), F.asc("vendor_no")).limit(k).select("vendor_no")
    out = chosen.join(receipts, "vendor_no", "left").join(ledger, "vendor_no", "left")
    return out.select(
        "vendor_no",
        F.coalesce("receipt_rows", F.lit(0)).cast("bigint").alias("receipt_rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.coalesce("dup_factor", F.lit(1.0)).alias("dup_factor"),
        F.round("raw_spend", 2).cast(CENTS).alias("raw_spend"),
        F.round("dedup_spend", 2).cast(CENTS).alias("dedup_spend"),
        F.round("ledger_spend", 2).cast(CENTS).alias("ledger_spend"),
    )


def _rows_job(spark: SparkSession, root: str, as_of: str, period: str) -> DataFrame:
    return receipt_rows(load_observed_lead_times(spark, root, as_of), period, as_of)


def receipt_duplication_factor_job(spark, root, as_of: str = DEFAULT_AS_OF, period: str = "ytd") -> DataFrame:
    return duplication_factor(_rows_job(spark, root, as_of, period))


def receipt_spend_job(spark, root, as_of: str = DEFAULT_AS_OF, period: str = "ytd") -> DataFrame:
    return receipt_spend(_rows_job(spark, root, as_of, period))


def dedup_receipt_spend_job(spark, root, as_of: str = DEFAULT_AS_OF, period: str = "ytd") -> DataFrame:
    return dedup_spend(_rows_job(spark, root, as_of, period))


def ledger_purchase_spend_job(spark, root, as_of: str = DEFAULT_AS_OF, period: str = "ytd") -> DataFrame:
    return ledger_spend(read_table(spark, root, "value_entry"), period, as_of)


def vendor_monthly_spend_job(spark, root) -> DataFrame:
    return vendor_monthly_spend(read_table(spark, root, "value_entry"))


def entry_type_profile_job(spark, root) -> DataFrame:
    return entry_type_profile(read_table(spark, root, "value_entry"))


def spend_reconciliation_job(spark, root, as_of: str = DEFAULT_AS_OF, period: str = "ytd", vendors=None, k: int = 20):
    return spend_reconciliation(
        load_observed_lead_times(spark, root, as_of), read_table(spark, root, "value_entry"), period, as_of, vendors, k
    )


_START, _END = spend_period("ytd", DEFAULT_AS_OF)

_ROWS_SQL = f"""
SELECT * FROM ({OBSERVED_LEAD_TIME_LOAD_SQL})
WHERE coalesce(trim(vendor_no), '') <> '' AND actual_lt_days > 0
  AND actual_receipt_date BETWEEN DATE '{_START}' AND DATE '{_END}'
"""

RECEIPT_DUPLICATION_FACTOR_SQL = f"""
WITH r AS ({_ROWS_SQL}),
l AS (SELECT vendor_no, receipt_no, item_no, count(*) AS n FROM r GROUP BY ALL)
SELECT vendor_no, sum(n)::BIGINT AS receipt_rows, count(*) AS distinct_lines,
       round(sum(n)::DOUBLE / count(*), 2) AS dup_factor
FROM l GROUP BY vendor_no
"""

RECEIPT_SPEND_SQL = f"""
SELECT vendor_no, CAST(sum(qty_received * unit_cost) AS DECIMAL(38,8)) AS raw_spend
FROM ({_ROWS_SQL}) GROUP BY vendor_no
"""

DEDUP_RECEIPT_SPEND_SQL = f"""
SELECT vendor_no, CAST(sum(mq * mc) AS DECIMAL(38,8)) AS dedup_spend
FROM (SELECT vendor_no, receipt_no, item_no, max(qty_received) AS mq, max(unit_cost) AS mc
      FROM ({_ROWS_SQL}) GROUP BY ALL)
GROUP BY vendor_no
"""

_LEDGER_ROWS_SQL = f"""
SELECT upper(trim(source_no)) AS vendor_no, cost_amount_actual FROM value_entry
WHERE {decode_entry_type_sql('ile_entry_type')} = 'Purchase' AND coalesce(trim(source_no), '') <> ''
  AND posting_date BETWEEN DATE '{_START}' AND DATE '{_END}'
"""

LEDGER_PURCHASE_SPEND_SQL = f"""
SELECT vendor_no, CAST(sum(cost_amount_actual) AS DECIMAL(38,4)) AS ledger_spend
FROM ({_LEDGER_ROWS_SQL}) GROUP BY vendor_no
"""

VENDOR_MONTHLY_SPEND_SQL = f"""
SELECT upper(trim(source_no)) AS vendor_no, strftime(posting_date, '%Y-%m') AS year_month,
       CAST(sum(cost_amount_actual) AS DECIMAL(38,4)) AS cost,
       CAST(sum(invoiced_quantity) AS DECIMAL(38,4)) AS quantity,
       count(*) AS entries
FROM value_entry
WHERE {decode_entry_type_sql('ile_entry_type')} = 'Purchase' AND posting_date IS NOT NULL
  AND coalesce(trim(source_no), '') <> ''
GROUP BY 1, 2
"""

ENTRY_TYPE_PROFILE_SQL = """
WITH t AS (
  SELECT ile_entry_type, count(*) AS rows FROM value_entry GROUP BY 1
  ORDER BY rows DESC, ile_entry_type ASC LIMIT 10
), r AS (
  SELECT ile_entry_type, rows, CAST(row_number() OVER (ORDER BY rows DESC, ile_entry_type ASC) AS INTEGER) AS rank
  FROM t
)
SELECT ile_entry_type, rows, rank,
       coalesce(ile_entry_type IN ('Purchase', 'purchase', '0')
                AND rank = (SELECT min(rank) FROM r WHERE ile_entry_type IN ('Purchase', 'purchase', '0')), false)
         AS is_purchase_code
FROM r
"""

SPEND_RECONCILIATION_SQL = f"""
WITH f AS ({RECEIPT_DUPLICATION_FACTOR_SQL}),
rs AS ({RECEIPT_SPEND_SQL}),
ds AS ({DEDUP_RECEIPT_SPEND_SQL}),
ls AS ({LEDGER_PURCHASE_SPEND_SQL}),
top AS (SELECT vendor_no FROM rs ORDER BY raw_spend DESC, vendor_no ASC LIMIT 20)
SELECT top.vendor_no, coalesce(f.receipt_rows, 0)::BIGINT AS receipt_rows,
       coalesce(f.distinct_lines, 0)::BIGINT AS distinct_lines, coalesce(f.dup_factor, 1.0) AS dup_factor,
       CAST(round(rs.raw_spend, 2) AS DECIMAL(38,2)) AS raw_spend,
       CAST(round(ds.dedup_spend, 2) AS DECIMAL(38,2)) AS dedup_spend,
       CAST(round(ls.ledger_spend, 2) AS DECIMAL(38,2)) AS ledger_spend
FROM top LEFT JOIN f USING (vendor_no) LEFT JOIN rs USING (vendor_no)
LEFT JOIN ds USING (vendor_no) LEFT JOIN ls USING (vendor_no)
"""
