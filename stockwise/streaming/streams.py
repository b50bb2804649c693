"""Streaming ledger balances, monthly demand, review state and backlog.

Ledger streams write the sums of each micro-batch (``*_sums``), which are
added up on reading, so postings may arrive in any order and no streaming state
grows.  The other ``*_updates`` functions turn a streaming DataFrame into a
streaming aggregate.  ``*_current`` reads the compacted change log back as the
current table.  The ``*_job`` functions run a stream over a table's
files until everything available is processed, compact the change log,
and return the current table.  Given the same ``state_dir`` again, a job
resumes from its checkpoint and processes only files that arrived since;
without one it starts in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise.functions import decode_entry_type
from stockwise.operators.backlog import (
    STATUS_COLUMNS,
    backlog_status,
    normalise_ship_flag,
    open_amount,
    open_supply_keys,
)
from stockwise.session import run_dir
from stockwise.sources import read_table
from stockwise.streaming.changelog import (
    BATCH,
    compact_changes,
    read_changes,
    run_available,
    table_stream,
)

QTY = DecimalType(38, 4)


def on_hand_sums(ledger: DataFrame) -> DataFrame:
    """Signed quantity per (item, location) of one micro-batch."""
    return ledger.groupBy("item_no", "location_code").agg(F.sum("quantity").cast(QTY).alias("qty_on_hand"))


def add_up(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Sums over all micro-batches, with the last batch's id."""
    kinds = dict(rows.dtypes)
    return rows.groupBy(*keys).agg(*[F.sum(v).cast(kinds[v]).alias(v) for v in values], F.max(BATCH).alias(BATCH))


def on_hand_reduce(rows: DataFrame) -> DataFrame:
    return add_up(rows, ["item_no", "location_code"], ["qty_on_hand"])


def on_hand_current(spark: SparkSession, log: str, snapshots: str | None = None) -> DataFrame:
    cur = on_hand_reduce(read_changes(spark, log, snapshots)).drop(BATCH)
    return cur.filter(F.col("qty_on_hand") != 0)


def monthly_demand_sums(ledger: DataFrame) -> DataFrame:
    """Movement per (item, location, month, type) of one micro-batch.

    A posting counts in its month whenever it arrives, since sums of
    micro-batches are added up on reading."""
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    rows = ledger.filter(F.col("posting_date").isNotNull()).select(
        F.coalesce("item_no", F.lit("")).alias("item_no"),
        F.coalesce("location_code", F.lit("")).alias("location_code"),
        F.trunc("posting_date", "month").alias("month_start"),
        F.coalesce(decode_entry_type("entry_type"), F.lit("")).alias("entry_type"),
        qty.alias("qty"),
    )
    return rows.groupBy("item_no", "location_code", "month_start", "entry_type").agg(
        F.sum("qty").cast(QTY).alias("qty_signed"),
        F.sum(F.abs("qty")).cast(QTY).alias("qty_abs"),
        F.count(F.lit(1)).alias("txn_count"),
    )


MONTH_KEYS = ["item_no", "location_code", "month_start", "entry_type"]
MONTH_VALUES = ["qty_signed", "qty_abs", "txn_count"]


def monthly_demand_reduce(rows: DataFrame) -> DataFrame:
    return add_up(rows, MONTH_KEYS, MONTH_VALUES)


def monthly_demand_current(spark: SparkSession, log: str, snapshots: str | None = None) -> DataFrame:
    cur = monthly_demand_reduce(read_changes(spark, log, snapshots))
    return cur.select(
        "item_no",
        "location_code",
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        "entry_type",
        "qty_signed",
        "qty_abs",
        "txn_count",
    )


REVIEW_VALUES = ["changed_at", "reviewed_by", "carryover_notes", "ship_this_month", "reviewed_ship_date", "owner_initials"]


def review_state_updates(reviews: DataFrame) -> DataFrame:
    """Running winning change per document: latest time, then reviewer,
    then notes.  ``max`` ignores repeats and arrival order."""
    rows = reviews.select(
        F.trim("document_no").alias("document_no"),
        "changed_at",
        "reviewed_by",
        "carryover_notes",
        normalise_ship_flag(F.col("ship_this_month")).alias("ship_this_month"),
        "reviewed_ship_date",
        "owner_initials",
    )
    return rows.groupBy("document_no").agg(F.max(F.struct(*REVIEW_VALUES)).alias("w")).select(
        "document_no", *[F.col(f"w.{c}").alias(c) for c in REVIEW_VALUES]
    )


def review_state_reduce(rows: DataFrame) -> DataFrame:
    """Winning change per document over all emitted rows (``max`` is the
    state's own merge, so snapshots and replays change nothing)."""
    return rows.groupBy("document_no").agg(F.max(F.struct(*REVIEW_VALUES)).alias("w"), F.max(BATCH).alias(BATCH)).select(
        "document_no", *[F.col(f"w.{c}").alias(c) for c in REVIEW_VALUES], BATCH
    )


def review_state_current(spark: SparkSession, log: str, snapshots: str | None = None) -> DataFrame:
    cur = review_state_reduce(read_changes(spark, log, snapshots))
    return cur.select(
        "document_no",
        "ship_this_month",
        "reviewed_ship_date",
        "owner_initials",
        "carryover_notes",
        F.col("changed_at").alias("updated_at"),
        F.col("reviewed_by").alias("updated_by"),
    )


LINE_KEY = ["source_system", "document_no", "line_no"]
LINE_VALUES = [
    "extracted_at",
    "document_type",
    "item_no",
    "location_code",
    "quantity",
    "outstanding_quantity",
    "line_amount",
    "qty_on_hand",
]


def latest_line_updates(sales: DataFrame) -> DataFrame:
    """Running latest extract of every sales line."""
    rows = sales.withColumn("document_no", F.trim("document_no"))
    return rows.groupBy(*LINE_KEY).agg(F.max(F.struct(*LINE_VALUES)).alias("w")).select(
        *LINE_KEY, *[F.col(f"w.{c}").alias(c) for c in LINE_VALUES]
    )


def latest_line_reduce(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LINE_KEY).agg(F.max(F.struct(*LINE_VALUES)).alias("w"), F.max(BATCH).alias(BATCH)).select(
        *LINE_KEY, *[F.col(f"w.{c}").alias(c) for c in LINE_VALUES], BATCH
    )


def backlog_current(spark: SparkSession, log: str, supply: DataFrame, snapshots: str | None = None) -> DataFrame:
    """Backlog status of the lines whose latest extract is open; a line
    closed by a later extract disappears."""
    lines = latest_line_reduce(read_changes(spark, log, snapshots)).filter(
        (F.col("document_type") == "Order") & (F.col("outstanding_quantity") > 0)
    )
    open_lines = lines.select(
        *LINE_KEY,
        F.trim("item_no").alias("item_no"),
        F.trim("location_code").alias("location_code"),
        "outstanding_quantity",
        "qty_on_hand",
        open_amount(F.col("line_amount"), F.col("outstanding_quantity"), F.col("quantity")).alias("open_amount"),
    )
    return backlog_status(open_lines, supply).select(*STATUS_COLUMNS)


def _run(spark: SparkSession, root: str, table: str, job: str, updates, reduce, state_dir: str | None = None, summarise=None) -> tuple[str, str]:
    """Run a stream over a table until caught up, then compact its log."""
    base = state_dir or run_dir(spark, job)
    log, snapshots = f"{base}/log", f"{base}/snapshots"
    stream = table_stream(spark, root, table)
    run_available(updates(stream) if updates else stream, log, f"{base}/checkpoint", summarise)
    compact_changes(spark, log, snapshots, reduce)
    return log, snapshots


def ledger_stream_on_hand_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    log, snaps = _run(spark, root, "item_ledger", "stream_on_hand", None, on_hand_reduce, state_dir, on_hand_sums)
    return on_hand_current(spark, log, snaps)


def ledger_stream_monthly_demand_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    log, snaps = _run(spark, root, "item_ledger", "stream_monthly", None, monthly_demand_reduce, state_dir, monthly_demand_sums)
    return monthly_demand_current(spark, log, snaps)


def review_stream_state_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    log, snaps = _run(spark, root, "order_review", "stream_review", review_state_updates, review_state_reduce, state_dir)
    return review_state_current(spark, log, snaps)


def sales_feed_stream_backlog_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    log, snaps = _run(spark, root, "sales_line", "stream_backlog", latest_line_updates, latest_line_reduce, state_dir)
    supply = open_supply_keys(read_table(spark, root, "purchase_line"), read_table(spark, root, "supply_order"))
    return backlog_current(spark, log, supply, snaps).drop("item_no", "location_code")


def _reference_sql():
    from stockwise.operators.backlog import _STATUS_EXPR, OPEN_SUPPLY_KEYS_SQL, MERGE_REVIEW_STATE_SQL
    from stockwise.operators.inventory import MONTHLY_DEMAND_SQL, QUANTITY_ON_HAND_SQL

    review = f"SELECT * EXCLUDE (source_system) FROM ({MERGE_REVIEW_STATE_SQL})"
    backlog = f"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_system, trim(document_no), line_no
                                 ORDER BY extracted_at DESC, outstanding_quantity DESC, line_amount DESC) AS rn
    FROM sales_line)
  WHERE rn = 1 AND document_type = 'Order' AND outstanding_quantity > 0
), o AS (
  SELECT source_system, trim(document_no) AS document_no, line_no, trim(item_no) AS item_no,
         trim(location_code) AS location_code, outstanding_quantity, qty_on_hand,
         CAST(round_even(CASE WHEN quantity = 0 THEN CAST(line_amount AS DECIMAL(38,6))
              ELSE CAST(round(CAST(line_amount * outstanding_quantity AS DOUBLE) / CAST(quantity AS DOUBLE), 6) AS DECIMAL(38,6)) END, 2)
              AS DECIMAL(18,2)) AS open_amount
  FROM l
)
SELECT l.source_system, l.document_no, l.line_no, l.outstanding_quantity, l.open_amount, {_STATUS_EXPR} AS status
FROM o l LEFT JOIN ({OPEN_SUPPLY_KEYS_SQL}) k ON l.item_no = k.item_no AND l.location_code = k.location_code
"""
    return QUANTITY_ON_HAND_SQL, MONTHLY_DEMAND_SQL, review, backlog


(
    LEDGER_STREAM_ON_HAND_SQL,
    LEDGER_STREAM_MONTHLY_DEMAND_SQL,
    REVIEW_STREAM_STATE_SQL,
    SALES_FEED_STREAM_BACKLOG_SQL,
) = _reference_sql()
