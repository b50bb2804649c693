"""Company-windowed ledger and value extracts, and shipped sales amounts.

The live company keeps a trailing window of postings, while legacy
companies keep their whole (frozen) history.  The window is a plain
filter on ``posting_date``, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.functions import decode_entry_type, decode_entry_type_sql
from stockwise.sources import read_table

LIVE_COMPANIES = ("C1",)
AMOUNT = DecimalType(38, 2)


def as_date(as_of: str) -> Column:
    return F.lit(as_of).cast("date")


def live_window(as_of: str, years: int, live: Sequence[str] = LIVE_COMPANIES) -> Column:
    """Rows of a legacy company, or live rows posted after ``as_of`` minus
    ``years`` calendar years (that day excluded; later dates kept)."""
    cutoff = F.add_months(as_date(as_of), -12 * years)
    return ~F.col("company").isin(list(live)) | (F.col("posting_date") > cutoff)


def company_union(
    extracts: Iterable[tuple[str | None, DataFrame]],
    as_of: str = DEFAULT_AS_OF,
    years: int = 4,
    live: Sequence[str] = LIVE_COMPANIES,
) -> DataFrame:
    """Union per-company extracts, tagging each with its company.

    Each element is ``(company, frame)``; a frame that already carries a
    ``company`` column is passed with ``None``.  The live window applies
    to live companies only; repeats are kept.
    """
    frames = []
    for company, frame in extracts:
        if company is not None:
            frame = frame.withColumn("company", F.lit(company))
        frames.append(frame)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.filter(live_window(as_of, years, live))


def ledger_window_extract(ledger: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 4) -> DataFrame:
    return ledger.filter(live_window(as_of, years)).select(
        "company",
        "entry_no",
        "posting_date",
        decode_entry_type("entry_type").alias("entry_type"),
        "item_no",
        "location_code",
        "quantity",
    )


def value_window_extract(values: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 4) -> DataFrame:
    return values.filter(live_window(as_of, years)).select(
        "entry_no",
        "company",
        "posting_date",
        decode_entry_type("ile_entry_type").alias("ile_entry_type"),
        "cost_amount_actual",
    )


def discounted_amount(quantity: Column, price: Column, discount_pct: Column) -> Column:
    """quantity × price × (1 − pct/100), rounded half-even to cents.

    Computed as an exact decimal product scaled by 100, so the rounding
    sees the exact value: the product is narrowed to a width that keeps
    every digit before Spark would otherwise cut the scale.
    """
    gross = (quantity * price).cast(DecimalType(28, 8))
    factor = (F.lit(100) - discount_pct).cast(DecimalType(9, 4))
    hundredths = F.bround(gross * factor, 0)
    return (hundredths * F.lit(0.01).cast(DecimalType(3, 2))).cast(AMOUNT)


def sales_line_amounts(sales: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shipped item lines of the last 12 months with their discounted
    amount; a line sent again in a later extract counts again."""
    cutoff = F.add_months(as_date(as_of), -12)
    return sales.filter(
        F.col("shipment_no").isNotNull()
        & (F.trim("item_no") != "")
        & (F.col("shipment_posting_date") > cutoff)
    ).select(
        "shipment_no",
        "document_no",
        "line_no",
        "item_no",
        discounted_amount(F.col("quantity"), F.col("unit_price"), F.col("line_discount_pct")).alias("amount"),
    )


def ledger_window_extract_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ledger_window_extract(read_table(spark, root, "item_ledger"), as_of)


def value_window_extract_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return value_window_extract(read_table(spark, root, "value_entry"), as_of)


def company_tagged_union_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger = read_table(spark, root, "item_ledger").select(
        "company", "entry_no", "posting_date", "item_no", "quantity"
    )
    return company_union([(None, ledger)], as_of)


def sales_line_amounts_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return sales_line_amounts(read_table(spark, root, "sales_line"), as_of)


def _window_sql(as_of: str, years: int = 4) -> str:
    return f"(company NOT IN ('C1') OR posting_date > DATE '{as_of}' - INTERVAL {years} YEAR)"


LEDGER_WINDOW_EXTRACT_SQL = f"""
SELECT company, entry_no, posting_date, {decode_entry_type_sql('entry_type')} AS entry_type,
       item_no, location_code, quantity
FROM item_ledger WHERE {_window_sql(DEFAULT_AS_OF)}
"""

VALUE_WINDOW_EXTRACT_SQL = f"""
SELECT entry_no, company, posting_date, {decode_entry_type_sql('ile_entry_type')} AS ile_entry_type,
       cost_amount_actual
FROM value_entry WHERE {_window_sql(DEFAULT_AS_OF)}
"""

COMPANY_TAGGED_UNION_SQL = f"""
SELECT company, entry_no, posting_date, item_no, quantity
FROM item_ledger WHERE {_window_sql(DEFAULT_AS_OF)}
"""

SALES_LINE_AMOUNTS_SQL = f"""
SELECT shipment_no, document_no, line_no, item_no,
       CAST(CAST(round_even(CAST(CAST(quantity AS DECIMAL(38,4)) * CAST(unit_price AS DECIMAL(38,4)) AS DECIMAL(28,8))
            * CAST(100 - line_discount_pct AS DECIMAL(9,4)), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS amount
FROM sales_line
WHERE shipment_no IS NOT NULL AND trim(item_no) <> ''
  AND shipment_posting_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 12 MONTH
"""
