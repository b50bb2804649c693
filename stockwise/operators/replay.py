"""Replay daily demand against the replenishment plan.

Demand is added up per pair and day by Spark.  The days of one pair depend on
each other, but pairs don't, so each task replays a batch of pairs side by
side, one array operation per step and day.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.operators import planning
from stockwise.operators.extracts import as_date
from stockwise.operators.masters import upsert_items
from stockwise.operators.planning import PAIR
from stockwise.sources import read_table

QTY = DecimalType(38, 4)

#: Quantities are replayed as whole numbers of this fraction of a unit.
UNIT = 10_000


def replay(demand: np.ndarray, reorder_point: np.ndarray, order_qty: np.ndarray, lead_days: np.ndarray) -> pd.DataFrame:
    """Replay ``demand`` (pairs x days) from full stock; all quantities are whole numbers.

    Each day orders arrive, demand is served as far as the stock reaches, and
    the rest is lost.  Then, with stock and open orders at or below the reorder
    point, the fewest order quantities that lift them above it are ordered.
    """
    pairs, days = demand.shape
    rows = np.arange(pairs)
    stock, on_order = np.maximum(reorder_point + order_qty, 0), np.zeros(pairs, np.int64)
    arriving = np.zeros((pairs, days + 1), np.int64)  # the last column is after the end
    served, short_days, orders, stock_sum = (np.zeros(pairs, np.int64) for _ in range(4))
    for day in range(days):
        stock, on_order = stock + arriving[:, day], on_order - arriving[:, day]
        sold = np.minimum(stock, demand[:, day])
        stock = stock - sold
        served += sold
        short_days += sold < demand[:, day]
        stock_sum += stock
        gap = reorder_point - stock - on_order
        ordered = np.where(gap >= 0, (gap // order_qty + 1) * order_qty, 0)
        arriving[rows, np.minimum(day + lead_days, days)] += ordered
        on_order += ordered
        orders += gap >= 0
    return pd.DataFrame({"demand": demand.sum(axis=1), "served": served, "stockout_days": short_days, "orders_placed": orders, "stock_sum": stock_sum})


def replenishment_replay(plan: DataFrame, usage: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = planning.LOOKBACK_DAYS) -> DataFrame:
    """How the plan would have served the demand of the ``days`` up to ``as_of``.

    ``usage`` holds usage rows of these days.  A day whose returns exceed its
    usage has no demand.  A pair without demand has no fill rate.
    """
    day = (F.lit(days - 1) - F.datediff(as_date(as_of), "posting_date")).alias("day")
    daily = usage.groupBy(*PAIR, day).agg((F.sum("usage_qty") * UNIT).cast("long").alias("qty")).filter("qty > 0")
    wanted = daily.groupBy(*PAIR).agg(F.collect_list(F.struct("day", "qty")).alias("wanted"))  # at most one entry a day

    def whole(c: str):
        return (F.round(c, 4).cast(QTY) * UNIT).cast("long").alias(c)

    planned = plan.select(*PAIR, whole("reorder_point"), whole("order_qty"), "lead_days")
    j = planning.pair_join(planned, wanted, "left")
    rows = j.select(
        *PAIR, "reorder_point", "order_qty", "lead_days",
        F.coalesce("wanted.day", F.array().cast("array<int>")).alias("on_days"), F.coalesce("wanted.qty", F.array().cast("array<long>")).alias("qtys"),
    )

    def replay_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            demand = np.zeros((len(batch), days), np.int64)
            for row, (on_days, qtys) in enumerate(zip(batch.on_days, batch.qtys)):
                demand[row, np.asarray(on_days, np.int64)] = qtys
            result = replay(demand, *(batch[c].to_numpy(np.int64) for c in ("reorder_point", "order_qty", "lead_days")))
            yield pd.concat([batch[PAIR].reset_index(drop=True), result], axis=1)

    schema = "item_no string, location_code string, demand long, served long, stockout_days int, orders_placed int, stock_sum long"
    one = F.lit(Decimal(1) / UNIT)
    return rows.mapInPandas(replay_batches, schema).select(
        *PAIR,
        (F.col("demand").cast("decimal(20,0)") * one).cast(QTY).alias("demand_qty"),
        (F.col("served").cast("decimal(20,0)") * one).cast(QTY).alias("served_qty"),
        F.when(F.col("demand") > 0, F.lit(100.0) * F.col("served") / F.col("demand")).alias("fill_rate_pct"),
        "stockout_days",
        "orders_placed",
        (F.col("stock_sum") / F.lit(float(days * UNIT))).alias("mean_stock"),
    )


def replenishment_replay_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, items = read_table(spark, root, "item_ledger"), upsert_items(read_table(spark, root, "item_master"))
    plan = planning.replenishment_plan(planning.safety_stock(planning.abc_classes(planning.daily_usage(ledger, as_of), items)), items)
    return replenishment_replay(plan, planning.lookback_usage(ledger, as_of), as_of)
