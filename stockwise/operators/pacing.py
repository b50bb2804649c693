"""Month-end pacing of invoiced sales per budget group.

Users enter month-to-date totals, targets and goods shipped but not invoiced by
hand on working days.  Days may be missing and figures left out, so the last
one entered in the month holds until the next.  Credits can lower a total.

These formulas are this library's design.  Windows are partitioned by budget
group and month, so a partition never holds more than one month of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.operators import backlog
from stockwise.operators.extracts import as_date
from stockwise.sources import read_table

AMOUNT = DecimalType(38, 2)


def daily_from_mtd(entries: DataFrame) -> DataFrame:
    """Invoiced amount since the last entry, for each entered day.

    It is the day's month-to-date total less the last one entered before it in
    the same month; a day without a total has no amount, and the next one
    covers it.
    """
    month = Window.partitionBy("budget_group", F.trunc("invoice_date", "month")).orderBy("invoice_date")
    before = F.last("mtd_amount", ignorenulls=True).over(month.rowsBetween(Window.unboundedPreceding, -1))
    return entries.select(
        "invoice_date",
        "budget_group",
        F.col("mtd_amount").cast(AMOUNT).alias("mtd_amount"),
        (F.col("mtd_amount") - F.coalesce(before, F.lit(0))).cast(AMOUNT).alias("daily_amount"),
    )


def month_end_projection(entries: DataFrame, orders: DataFrame, reviews: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Projected month-end per budget group for the month of ``as_of``.

    projection = invoiced + shipped, not invoiced + open amount of the orders
    reviewed ``Yes`` for this month.  Each entered figure is the last one known
    on ``as_of``; an amount never entered counts as 0, and a gap to a target
    that was never set is null.
    """
    asof = as_date(as_of)
    known = entries.filter((F.trunc("invoice_date", "month") == F.trunc(asof, "month")) & (F.col("invoice_date") <= asof))
    figures = ("mtd_amount", "current_sni", "monthly_forecast", "monthly_budget")
    latest = known.groupBy("budget_group").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("invoice_date"))).alias(c) for c in figures])
    yes = reviews.filter(F.col("ship_this_month") == "Yes").select("document_no")
    reviewed = orders.filter(F.col("budget_group").isNotNull()).join(yes, "document_no", "left_semi")
    reviewed = reviewed.groupBy("budget_group").agg(F.sum("total_outstanding").alias("reviewed"))
    invoiced, shipped, open_orders = (F.coalesce(c, F.lit(0)).cast(AMOUNT) for c in ("mtd_amount", "current_sni", "reviewed"))
    projection = (invoiced + shipped + open_orders).cast(AMOUNT)
    return latest.join(reviewed, "budget_group", "full").select(
        "budget_group",
        F.date_format(asof, "yyyy-MM").alias("period"),
        invoiced.alias("invoiced_mtd"),
        shipped.alias("shipped_not_invoiced"),
        open_orders.alias("backlog_reviewed_yes"),
        projection.alias("projection"),
        F.col("monthly_forecast").cast(AMOUNT).alias("monthly_forecast"),
        F.col("monthly_budget").cast(AMOUNT).alias("monthly_budget"),
        (projection - F.col("monthly_forecast").cast(AMOUNT)).cast(AMOUNT).alias("gap_to_forecast"),
        (projection - F.col("monthly_budget").cast(AMOUNT)).cast(AMOUNT).alias("gap_to_budget"),
    )


def daily_from_mtd_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily amounts of all entered days."""
    return daily_from_mtd(read_table(spark, root, "mtd_invoiced"))


def month_end_projection_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Projection from the entered totals and the reviewed open orders."""
    reviews = backlog.merge_review_state(read_table(spark, root, "order_review"))
    return month_end_projection(read_table(spark, root, "mtd_invoiced"), backlog.order_summary_job(spark, root, as_of), reviews, as_of)


DAILY_FROM_MTD_SQL = """
SELECT invoice_date, budget_group, CAST(mtd_amount AS DECIMAL(38,2)) AS mtd_amount,
       CAST(mtd_amount - coalesce((SELECT arg_max(p.mtd_amount, p.invoice_date) FROM mtd_invoiced p
                                   WHERE p.budget_group = m.budget_group AND p.mtd_amount IS NOT NULL AND p.invoice_date < m.invoice_date
                                     AND date_trunc('month', p.invoice_date) = date_trunc('month', m.invoice_date)), 0) AS DECIMAL(38,2)) AS daily_amount
FROM mtd_invoiced m
"""

MONTH_END_PROJECTION_SQL = f"""
WITH m AS (
  SELECT budget_group, arg_max(mtd_amount, invoice_date) FILTER (WHERE mtd_amount IS NOT NULL) AS invoiced,
         arg_max(current_sni, invoice_date) FILTER (WHERE current_sni IS NOT NULL) AS sni,
         CAST(arg_max(monthly_forecast, invoice_date) FILTER (WHERE monthly_forecast IS NOT NULL) AS DECIMAL(38,2)) AS forecast,
         CAST(arg_max(monthly_budget, invoice_date) FILTER (WHERE monthly_budget IS NOT NULL) AS DECIMAL(38,2)) AS budget
  FROM mtd_invoiced WHERE date_trunc('month', invoice_date) = date_trunc('month', DATE '{DEFAULT_AS_OF}') AND invoice_date <= DATE '{DEFAULT_AS_OF}'
  GROUP BY 1
), o AS (
  SELECT budget_group, sum(total_outstanding) AS reviewed FROM ({backlog.ORDER_SUMMARY_SQL})
  WHERE budget_group IS NOT NULL AND document_no IN (SELECT document_no FROM ({backlog.MERGE_REVIEW_STATE_SQL}) WHERE ship_this_month = 'Yes')
  GROUP BY 1
), j AS (
  SELECT coalesce(m.budget_group, o.budget_group) AS budget_group, CAST(coalesce(invoiced, 0) AS DECIMAL(38,2)) AS invoiced,
         CAST(coalesce(sni, 0) AS DECIMAL(38,2)) AS sni, CAST(coalesce(reviewed, 0) AS DECIMAL(38,2)) AS reviewed, forecast, budget
  FROM m FULL JOIN o ON m.budget_group = o.budget_group
)
SELECT budget_group, strftime(DATE '{DEFAULT_AS_OF}', '%Y-%m') AS period, invoiced AS invoiced_mtd, sni AS shipped_not_invoiced,
       reviewed AS backlog_reviewed_yes, CAST(invoiced + sni + reviewed AS DECIMAL(38,2)) AS projection, forecast AS monthly_forecast,
       budget AS monthly_budget, CAST(invoiced + sni + reviewed - forecast AS DECIMAL(38,2)) AS gap_to_forecast,
       CAST(invoiced + sni + reviewed - budget AS DECIMAL(38,2)) AS gap_to_budget
FROM j
"""
