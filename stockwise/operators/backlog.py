"""Open sales-order backlog: canonical lines, supply status, order
summaries, shortages and the review state users keep on orders.

Sales lines arrive from several source systems and some are sent again
in later extracts, so every line is keyed by (source, document, line)
and the latest extract wins.  Winners are chosen with ``max`` over a
struct that leads with the extract time, which aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.functions import is_blank
from stockwise.operators.extracts import as_date
from stockwise.operators.inventory import quantity_on_hand
from stockwise.operators.ranking import global_row_number, segmented_lag
from stockwise.sources import read_table

QTY = DecimalType(38, 4)
LINE_AMOUNT = DecimalType(18, 2)
AMOUNTS = DecimalType(38, 2)

# Backlog statuses, in order of precedence.
STATUS_IN_STOCK = "In Stock; Ship"
STATUS_ASSEMBLY = "On Assembly"
STATUS_PRODUCTION = "In Production"
STATUS_PO = "On PO"
STATUS_NEEDS_PO = "Needs PO"
STATUS_NONE = "None"

LINE_KEY = ["source_system", "document_no", "line_no"]
STATUS_COLUMNS = [
    "source_system",
    "document_no",
    "line_no",
    "item_no",
    "location_code",
    "outstanding_quantity",
    "open_amount",
    "status",
]


def open_amount(amount: Column, outstanding: Column, quantity: Column) -> Column:
    """Line amount pro-rated to the outstanding quantity (the whole
    amount when the quantity is 0), rounded half-even to cents."""
    share = F.when(quantity == 0, amount).otherwise(amount * outstanding / quantity)
    return F.bround(share, 2).cast(LINE_AMOUNT)


def latest_lines(sales: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Trimmed keys, one row per (source, document, line): the latest
    extract of an order line wins.  Only ``values`` (default: every
    column) travel through the shuffle with the winner."""
    rows = sales.withColumn("document_no", F.trim("document_no"))
    payload = [c for c in (values or rows.columns) if c not in LINE_KEY and c != "extracted_at"]
    latest = F.max(F.struct("extracted_at", *payload)).alias("w")
    return rows.groupBy(*LINE_KEY).agg(latest).select(*LINE_KEY, "w.*")


def order_headers(sales: DataFrame) -> DataFrame:
    """Salesperson and order date of each order, from its row with the
    latest extract time (ties by greatest line number)."""
    rows = sales.filter(F.col("document_type") == "Order").withColumn("document_no", F.trim("document_no"))
    pick = F.max(F.struct("extracted_at", "line_no", "salesperson", "order_date")).alias("h")
    return rows.groupBy("source_system", "document_no").agg(pick).select(
        "source_system", "document_no", F.col("h.salesperson").alias("salesperson"), F.col("h.order_date").alias("order_date")
    )


def open_order_lines(sales: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Open order lines with header fields and the open amount.  The latest
    extract of each Order line counts; a line that it closes is gone."""
    extra = [c for c in (keep or []) if c not in ("salesperson", "order_date")]
    needed = ["item_no", "location_code", "outstanding_quantity", "qty_on_hand", "line_amount", "quantity", *extra]
    lines = latest_lines(sales.filter(F.col("document_type") == "Order"), needed).filter(F.col("outstanding_quantity") > 0)
    j = lines.join(order_headers(sales), ["source_system", "document_no"], "left")
    return j.select(
        "source_system",
        "document_no",
        "line_no",
        F.trim("item_no").alias("item_no"),
        F.trim("location_code").alias("location_code"),
        "outstanding_quantity",
        "qty_on_hand",
        open_amount(F.col("line_amount"), F.col("outstanding_quantity"), F.col("quantity")).alias("open_amount"),
        "salesperson",
        "order_date",
        *extra,
    )


def open_supply_keys(po_lines: DataFrame, supply_orders: DataFrame) -> DataFrame:
    """Distinct (item, location) with open purchase, assembly or
    production supply, with one flag per kind.

    An assembly or production order names its item in ``item_no`` or
    else ``source_item_no``; it is open when the first present of
    remaining quantity and quantity is positive, or when both are null;
    one that names no item is left out.
    """
    po = po_lines.filter(F.col("outstanding_qty") > 0).select(
        F.trim("item_no").alias("item_no"),
        F.coalesce("location_code", F.lit("")).alias("location_code"),
        F.lit("po").alias("feed"),
    )
    item = F.when(~is_blank(F.col("item_no")), F.trim("item_no")).when(
        ~is_blank(F.col("source_item_no")), F.trim("source_item_no")
    )
    qty = F.coalesce("remaining_quantity", "quantity")
    orders = supply_orders.filter(qty.isNull() | (qty > 0)).select(
        item.alias("item_no"),
        F.coalesce("location_code", F.lit("")).alias("location_code"),
        "feed",
    )
    both = po.unionByName(orders.filter(F.col("item_no").isNotNull()))
    return both.groupBy("item_no", "location_code").agg(
        F.bool_or(F.col("feed") == "po").alias("on_po"),
        F.bool_or(F.col("feed") == "assembly").alias("on_assembly"),
        F.bool_or(F.col("feed") == "production").alias("on_production"),
    )


def backlog_status(lines: DataFrame, supply: DataFrame) -> DataFrame:
    """Status of each open line: in stock, on assembly, in production, on
    PO, needs PO or none, in that precedence.  Every line compares with
    the full on-hand; stock is not shared out between lines."""
    j = lines.join(supply, ["item_no", "location_code"], "left")
    out = F.col("outstanding_quantity")
    on_hand = F.coalesce("qty_on_hand", F.lit(0))
    status = (
        F.when((out > 0) & (on_hand >= out), F.lit(STATUS_IN_STOCK))
        .when(F.coalesce("on_assembly", F.lit(False)), F.lit(STATUS_ASSEMBLY))
        .when(F.coalesce("on_production", F.lit(False)), F.lit(STATUS_PRODUCTION))
        .when(F.coalesce("on_po", F.lit(False)), F.lit(STATUS_PO))
        .when(out > 0, F.lit(STATUS_NEEDS_PO))
        .otherwise(F.lit(STATUS_NONE))
    )
    keep = [c for c in lines.columns if c not in STATUS_COLUMNS]
    return j.select(*STATUS_COLUMNS[:-1], status.alias("status"), *keep)


def order_summary(status_lines: DataFrame, locations: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per open order: amounts by status, ship dates, lateness,
    locations, budget group and review priority.

    Priority ranks all orders (most days late, then largest amount, then
    document and source); it is numbered with the distributed ranking,
    never a single-partition window.  The summary's formulas are this
    library's design.
    """
    amt = F.col("open_amount")

    def by_status(s: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == s, amt)), F.lit(0)).cast(AMOUNTS)

    biggest = F.max(F.struct(amt, (-F.col("line_no")).alias("neg_line"), F.col("location_code"))).alias("big")
    per_order = status_lines.groupBy("source_system", "document_no").agg(
        by_status(STATUS_IN_STOCK).alias("in_stock_amount"),
        by_status(STATUS_PO).alias("on_po_amount"),
        by_status(STATUS_NEEDS_PO).alias("needs_po_amount"),
        F.sum(amt).cast(AMOUNTS).alias("total_outstanding"),
        F.min("shipment_date").alias("earliest_ship"),
        F.max("shipment_date").alias("latest_ship"),
        (F.count_distinct("shipment_date") > 1).alias("mixed_ship_dates"),
        F.count(F.lit(1)).alias("line_count"),
        F.array_join(F.array_sort(F.collect_set("location_code")), ",").alias("location_codes"),
        biggest,
    )
    late = F.datediff(as_date(as_of), F.col("earliest_ship"))
    per_order = per_order.withColumn(
        "days_late", F.coalesce(F.greatest(late, F.lit(0)), F.lit(0)).cast("int")
    ).withColumn("big_location", F.col("big.location_code"))
    groups = locations.select(F.col("location_code").alias("big_location"), "budget_group")
    j = per_order.join(groups, "big_location", "left")
    ranked = global_row_number(
        j,
        [F.desc("days_late"), F.desc("total_outstanding"), F.asc("document_no"), F.asc("source_system")],
        "priority",
    )
    return ranked.select(
        "source_system",
        "document_no",
        "in_stock_amount",
        "on_po_amount",
        "needs_po_amount",
        "total_outstanding",
        "earliest_ship",
        "latest_ship",
        "mixed_ship_dates",
        "line_count",
        "location_codes",
        "days_late",
        "budget_group",
        "priority",
    )


def supply_shortage(lines: DataFrame, on_hand: DataFrame, po_lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per (item, location) of open lines: demand, stock, open PO supply,
    shortage and PO timing.  Each side is aggregated to the pair before
    the joins, so no fact multiplies another.  (This library's formula:
    shortage = max(0, demand − on hand − open PO).)"""
    demand = lines.groupBy("item_no", "location_code").agg(F.sum("outstanding_quantity").alias("total_demand"))
    stock = on_hand.select("item_no", "location_code", F.col("qty_on_hand").alias("on_hand"))
    po = (
        po_lines.filter((F.col("document_type") == 1) & (F.col("type") == 2) & (F.col("outstanding_qty") > 0))
        .groupBy(F.trim("item_no").alias("item_no"), F.trim("location_code").alias("location_code"))
        .agg(F.sum("outstanding_qty").alias("total_po"), F.min("expected_receipt_date").alias("po_due"))
    )
    j = demand.join(stock, ["item_no", "location_code"], "left").join(po, ["item_no", "location_code"], "left")
    d = F.col("total_demand").cast(QTY)
    s = F.coalesce("on_hand", F.lit(0)).cast(QTY)
    p = F.coalesce("total_po", F.lit(0)).cast(QTY)
    return j.select(
        "item_no",
        "location_code",
        d.alias("total_demand"),
        s.alias("on_hand"),
        p.alias("total_po"),
        F.greatest(F.lit(0).cast(QTY), d - s - p).cast(QTY).alias("shortage"),
        "po_due",
        F.coalesce(F.col("po_due") < as_date(as_of), F.lit(False)).alias("po_late"),
    )


def normalise_ship_flag(c: Column) -> Column:
    """Yes, No or '' from free-typed review answers (Y/YES/N/NO in any case)."""
    v = F.upper(F.trim(c))
    return F.when(v.isin("YES", "Y"), F.lit("Yes")).when(v.isin("NO", "N"), F.lit("No")).otherwise(F.lit(""))


def _review_rows(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        F.trim("document_no").alias("document_no"),
        "source_system",
        normalise_ship_flag(F.col("ship_this_month")).alias("ship_this_month"),
        "reviewed_ship_date",
        "owner_initials",
        "carryover_notes",
        "reviewed_by",
        "changed_at",
    )


def merge_review_state(reviews: DataFrame) -> DataFrame:
    """Review state per document: the change with the latest time wins
    (ties by reviewer, then notes, null lowest).  ``max`` makes repeats
    and arrival order irrelevant, and applying changes twice equals once."""
    rows = _review_rows(reviews)
    win = F.max(
        F.struct(
            "changed_at", "reviewed_by", "carryover_notes", "source_system", "ship_this_month",
            "reviewed_ship_date", "owner_initials",
        )
    ).alias("w")
    return rows.groupBy("document_no").agg(win).select(
        "document_no",
        F.col("w.source_system").alias("source_system"),
        F.col("w.ship_this_month").alias("ship_this_month"),
        F.col("w.reviewed_ship_date").alias("reviewed_ship_date"),
        F.col("w.owner_initials").alias("owner_initials"),
        F.col("w.carryover_notes").alias("carryover_notes"),
        F.col("w.changed_at").alias("updated_at"),
        F.col("w.reviewed_by").alias("updated_by"),
    )


def carry_reviews(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Each open order with its stored review, matched by document number
    only; an order without one is unreviewed with a blank answer.  (This
    library's rule.)"""
    orders = lines.select("source_system", "document_no").distinct()
    s = state.select(
        "document_no",
        F.lit(True).alias("reviewed"),
        F.col("ship_this_month").alias("s_ship"),
        "reviewed_ship_date",
        F.col("updated_by").alias("reviewed_by"),
    )
    j = orders.join(s, "document_no", "left")
    return j.select(
        "source_system",
        "document_no",
        F.coalesce("reviewed", F.lit(False)).alias("reviewed"),
        F.coalesce("s_ship", F.lit("")).alias("ship_this_month"),
        "reviewed_ship_date",
        "reviewed_by",
    )


def review_change_audit(reviews: DataFrame) -> DataFrame:
    """One row per review field that changed between consecutive versions
    of an order's review (the first version against an empty state).

    Versions are ordered within each document by a distributed lag, so a
    document with a very long review history spans several tasks.
    """
    rows = _review_rows(reviews).distinct()
    texts = rows.select(
        "document_no",
        "reviewed_by",
        "changed_at",
        "carryover_notes",
        "source_system",
        "ship_this_month",
        "reviewed_ship_date",
        "owner_initials",
        F.date_format("reviewed_ship_date", "yyyy-MM-dd").alias("ship_date_text"),
    )
    order = ["changed_at", "reviewed_by", "carryover_notes", "source_system", "ship_this_month", "reviewed_ship_date", "owner_initials"]
    fields = {"ship_this_month": "ship_this_month", "reviewed_ship_date": "ship_date_text",
              "owner_initials": "owner_initials", "carryover_notes": "carryover_notes"}
    with_prev = segmented_lag(texts, ["document_no"], order, list(dict.fromkeys(fields.values())))
    changes = F.array(
        *[
            F.when(
                ~F.col(f"prev_{src}").eqNullSafe(F.col(src)),
                F.struct(F.lit(f).alias("field"), F.col(f"prev_{src}").alias("old_value"), F.col(src).alias("new_value")),
            )
            for f, src in fields.items()
        ]
    )
    return (
        with_prev.select("document_no", "reviewed_by", "changed_at", F.explode(F.array_compact(changes)).alias("c"))
        .select(
            "document_no",
            F.col("c.field").alias("field"),
            F.col("c.old_value").alias("old_value"),
            F.col("c.new_value").alias("new_value"),
            F.col("reviewed_by").alias("changed_by"),
            "changed_at",
        )
    )


def _status(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    lines = open_order_lines(read_table(spark, root, "sales_line"), keep)
    supply = open_supply_keys(read_table(spark, root, "purchase_line"), read_table(spark, root, "supply_order"))
    return backlog_status(lines, supply)


def open_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return open_order_lines(read_table(spark, root, "sales_line"))


def open_supply_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return open_supply_keys(read_table(spark, root, "purchase_line"), read_table(spark, root, "supply_order"))


def backlog_status_job(spark: SparkSession, root: str) -> DataFrame:
    return _status(spark, root).select(*STATUS_COLUMNS)


def order_summary_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return order_summary(_status(spark, root, ["shipment_date"]), read_table(spark, root, "location_master"), as_of)


def supply_shortage_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return supply_shortage(
        open_order_lines(read_table(spark, root, "sales_line")),
        quantity_on_hand(read_table(spark, root, "item_ledger")),
        read_table(spark, root, "purchase_line"),
        as_of,
    )



def carry_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return carry_reviews(
        open_order_lines(read_table(spark, root, "sales_line")), merge_review_state(read_table(spark, root, "order_review"))
    )


def review_change_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return review_change_audit(read_table(spark, root, "order_review"))


_LATEST_OPEN_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system, document_no, line_no
                               ORDER BY extracted_at DESC, outstanding_quantity DESC, line_amount DESC) AS rn
  FROM (SELECT * REPLACE (trim(document_no) AS document_no) FROM sales_line
        WHERE document_type = 'Order'))
WHERE rn = 1 AND outstanding_quantity > 0
"""

_HEADERS_SQL = """
SELECT source_system, trim(document_no) AS document_no,
       arg_max(salesperson, (extracted_at, line_no)) AS salesperson,
       arg_max(order_date, (extracted_at, line_no)) AS order_date
FROM sales_line WHERE document_type = 'Order' GROUP BY 1, 2
"""

def open_lines_sql(extra: str = "") -> str:
    return f"""
SELECT l.source_system, l.document_no, l.line_no, trim(l.item_no) AS item_no, trim(l.location_code) AS location_code,
       l.outstanding_quantity, l.qty_on_hand,
       CAST(round_even(CASE WHEN l.quantity = 0 THEN CAST(l.line_amount AS DECIMAL(38,6))
            ELSE CAST(round(CAST(l.line_amount * l.outstanding_quantity AS DOUBLE) / CAST(l.quantity AS DOUBLE), 6) AS DECIMAL(38,6)) END, 2)
            AS DECIMAL(18,2)) AS open_amount,
       h.salesperson, h.order_date{extra}
FROM ({_LATEST_OPEN_SQL}) l LEFT JOIN ({_HEADERS_SQL}) h
  ON l.source_system = h.source_system AND l.document_no = h.document_no
"""


OPEN_ORDER_LINES_SQL = open_lines_sql()

OPEN_SUPPLY_KEYS_SQL = """
WITH s AS (
  SELECT trim(item_no) AS item_no, coalesce(location_code, '') AS location_code, 'po' AS feed
  FROM purchase_line WHERE outstanding_qty > 0
  UNION ALL
  SELECT CASE WHEN coalesce(trim(item_no), '') <> '' THEN trim(item_no)
              WHEN coalesce(trim(source_item_no), '') <> '' THEN trim(source_item_no) END,
         coalesce(location_code, ''), feed
  FROM supply_order
  WHERE coalesce(remaining_quantity, quantity) IS NULL OR coalesce(remaining_quantity, quantity) > 0
)
SELECT item_no, location_code, bool_or(feed = 'po') AS on_po, bool_or(feed = 'assembly') AS on_assembly,
       bool_or(feed = 'production') AS on_production
FROM s WHERE item_no IS NOT NULL OR feed = 'po' GROUP BY 1, 2
"""

_STATUS_EXPR = """CASE WHEN l.outstanding_quantity > 0 AND coalesce(l.qty_on_hand, 0) >= l.outstanding_quantity THEN 'In Stock; Ship'
            WHEN coalesce(k.on_assembly, false) THEN 'On Assembly'
            WHEN coalesce(k.on_production, false) THEN 'In Production'
            WHEN coalesce(k.on_po, false) THEN 'On PO'
            WHEN l.outstanding_quantity > 0 THEN 'Needs PO' ELSE 'None' END"""

def _status_sql(extra: str = "") -> str:
    return f"""
SELECT l.source_system, l.document_no, l.line_no, l.item_no, l.location_code, l.outstanding_quantity,
       l.open_amount, {_STATUS_EXPR} AS status{extra.replace(", ", ", l.")}
FROM ({open_lines_sql(extra.replace(", ", ", l."))}) l LEFT JOIN ({OPEN_SUPPLY_KEYS_SQL}) k
  ON l.item_no = k.item_no AND l.location_code = k.location_code
"""


BACKLOG_STATUS_SQL = _status_sql()

ORDER_SUMMARY_SQL = f"""
WITH s AS ({_status_sql(", shipment_date")}),
o AS (
  SELECT source_system, document_no,
         CAST(coalesce(sum(open_amount) FILTER (WHERE status = 'In Stock; Ship'), 0) AS DECIMAL(38,2)) AS in_stock_amount,
         CAST(coalesce(sum(open_amount) FILTER (WHERE status = 'On PO'), 0) AS DECIMAL(38,2)) AS on_po_amount,
         CAST(coalesce(sum(open_amount) FILTER (WHERE status = 'Needs PO'), 0) AS DECIMAL(38,2)) AS needs_po_amount,
         CAST(sum(open_amount) AS DECIMAL(38,2)) AS total_outstanding,
         min(shipment_date) AS earliest_ship, max(shipment_date) AS latest_ship,
         count(DISTINCT shipment_date) > 1 AS mixed_ship_dates, count(*) AS line_count,
         array_to_string(list_sort(list_distinct(list(location_code))), ',') AS location_codes,
         arg_max(location_code, (open_amount, -line_no)) AS big_location
  FROM s GROUP BY 1, 2
), d AS (
  SELECT *, CAST(coalesce(greatest(datediff('day', earliest_ship, DATE '{DEFAULT_AS_OF}'), 0), 0) AS INTEGER) AS days_late
  FROM o
)
SELECT d.source_system, d.document_no, in_stock_amount, on_po_amount, needs_po_amount, total_outstanding,
       earliest_ship, latest_ship, mixed_ship_dates, line_count, location_codes, days_late, m.budget_group,
       CAST(row_number() OVER (ORDER BY days_late DESC, total_outstanding DESC, d.document_no ASC, d.source_system ASC) AS INTEGER) AS priority
FROM d LEFT JOIN location_master m ON d.big_location = m.location_code
"""

SUPPLY_SHORTAGE_SQL = f"""
WITH l AS ({OPEN_ORDER_LINES_SQL}),
dm AS (SELECT item_no, location_code, sum(outstanding_quantity) AS total_demand FROM l GROUP BY 1, 2),
oh AS (SELECT item_no, location_code, sum(quantity) AS q FROM item_ledger GROUP BY 1, 2 HAVING sum(quantity) <> 0),
po AS (SELECT trim(item_no) AS item_no, trim(location_code) AS location_code, sum(outstanding_qty) AS total_po,
              min(expected_receipt_date) AS po_due
       FROM purchase_line WHERE document_type = 1 AND type = 2 AND outstanding_qty > 0 GROUP BY 1, 2)
SELECT dm.item_no, dm.location_code, CAST(total_demand AS DECIMAL(38,4)) AS total_demand,
       CAST(coalesce(oh.q, 0) AS DECIMAL(38,4)) AS on_hand, CAST(coalesce(po.total_po, 0) AS DECIMAL(38,4)) AS total_po,
       CAST(greatest(0, total_demand - coalesce(oh.q, 0) - coalesce(po.total_po, 0)) AS DECIMAL(38,4)) AS shortage,
       po.po_due, coalesce(po.po_due < DATE '{DEFAULT_AS_OF}', false) AS po_late
FROM dm LEFT JOIN oh ON dm.item_no = oh.item_no AND dm.location_code = oh.location_code
LEFT JOIN po ON dm.item_no = po.item_no AND dm.location_code = po.location_code
"""

_REVIEW_ROWS_SQL = """
SELECT trim(document_no) AS document_no, source_system,
       CASE WHEN upper(trim(ship_this_month)) IN ('YES', 'Y') THEN 'Yes'
            WHEN upper(trim(ship_this_month)) IN ('NO', 'N') THEN 'No' ELSE '' END AS ship_this_month,
       reviewed_ship_date, owner_initials, carryover_notes, reviewed_by, changed_at
FROM order_review
"""

MERGE_REVIEW_STATE_SQL = f"""
SELECT document_no, source_system, ship_this_month, reviewed_ship_date, owner_initials, carryover_notes,
       changed_at AS updated_at, reviewed_by AS updated_by
FROM (SELECT *, row_number() OVER (PARTITION BY document_no ORDER BY changed_at DESC, reviewed_by DESC,
             carryover_notes DESC NULLS LAST, source_system DESC, ship_this_month DESC,
             reviewed_ship_date DESC NULLS LAST, owner_initials DESC) AS rn
      FROM ({_REVIEW_ROWS_SQL}))
WHERE rn = 1
"""

CARRY_REVIEWS_SQL = f"""
WITH o AS (SELECT DISTINCT source_system, document_no FROM ({OPEN_ORDER_LINES_SQL})),
s AS ({MERGE_REVIEW_STATE_SQL})
SELECT o.source_system, o.document_no, s.document_no IS NOT NULL AS reviewed,
       coalesce(s.ship_this_month, '') AS ship_this_month, s.reviewed_ship_date, s.updated_by AS reviewed_by
FROM o LEFT JOIN s ON o.document_no = s.document_no
"""

REVIEW_CHANGE_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({_REVIEW_ROWS_SQL})),
v AS (
  SELECT document_no, reviewed_by, changed_at,
         ship_this_month AS n1, strftime(reviewed_ship_date, '%Y-%m-%d') AS n2, owner_initials AS n3, carryover_notes AS n4,
         lag(ship_this_month) OVER w AS o1, lag(strftime(reviewed_ship_date, '%Y-%m-%d')) OVER w AS o2,
         lag(owner_initials) OVER w AS o3, lag(carryover_notes) OVER w AS o4
  FROM r
  WINDOW w AS (PARTITION BY document_no ORDER BY changed_at, reviewed_by, carryover_notes NULLS FIRST,
               source_system NULLS FIRST, ship_this_month NULLS FIRST, reviewed_ship_date NULLS FIRST,
               owner_initials NULLS FIRST)
)
SELECT document_no, 'ship_this_month' AS field, o1 AS old_value, n1 AS new_value, reviewed_by AS changed_by, changed_at
FROM v WHERE o1 IS DISTINCT FROM n1
UNION ALL SELECT document_no, 'reviewed_ship_date', o2, n2, reviewed_by, changed_at FROM v WHERE o2 IS DISTINCT FROM n2
UNION ALL SELECT document_no, 'owner_initials', o3, n3, reviewed_by, changed_at FROM v WHERE o3 IS DISTINCT FROM n3
UNION ALL SELECT document_no, 'carryover_notes', o4, n4, reviewed_by, changed_at FROM v WHERE o4 IS DISTINCT FROM n4
"""
