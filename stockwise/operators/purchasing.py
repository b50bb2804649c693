"""Purchase orders, receipts, returns and observed supplier lead times.

Joins are equi-joins on document keys; Spark picks broadcast or
sort-merge from measured sizes, and AQE splits skewed partitions (a
vendor with a large share of orders) at run time.  Facts are aggregated
before they meet other facts, so no join multiplies ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.functions import decode_entry_type, decode_entry_type_sql, is_blank, promise_date, promise_date_sql
from stockwise.operators.extracts import as_date
from stockwise.sources import read_table

MONEY = DecimalType(18, 4)
EXT = DecimalType(38, 8)
QTY = DecimalType(38, 4)


def po_line_status(header: DataFrame, line: DataFrame, as_of: str = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order item lines of the last two years with promise, lateness,
    confirmation and received-not-invoiced value, then the columns of
    ``line`` named in ``keep``.

    A promise due on ``as_of`` is already late (with 0 days), and days
    late ignore whether anything is still outstanding.
    """
    asof = as_date(as_of)
    h = header.filter(
        (F.col("document_type") == 1) & (F.col("order_date") > F.add_months(asof, -24))
    ).select(
        "po_no", "document_type", "vendor_no", "order_date", "expected_date", "requested_date", "vendor_order_no"
    )
    lines = line.filter((F.col("document_type") == 1) & (F.col("type") == 2))
    j = lines.join(h, ["po_no", "document_type"])
    promise = promise_date(F.col("order_date"), F.col("expected_date"), F.col("requested_date"))
    due = promise <= asof
    unit_cost = F.coalesce(
        F.when(F.col("direct_unit_cost") != 0, F.col("direct_unit_cost")), F.col("unit_cost_lcy"), F.lit(0)
    ).cast(MONEY)
    qty_rni = (F.col("qty_received") - F.col("qty_invoiced")).cast(MONEY)
    return j.select(
        "po_no",
        "line_no",
        "vendor_no",
        "item_no",
        "order_date",
        promise.alias("promised_date"),
        "outstanding_qty",
        unit_cost.alias("unit_cost"),
        ((F.col("outstanding_qty") > 0) & F.coalesce(due, F.lit(False))).alias("is_late"),
        F.when(due, F.datediff(asof, promise)).otherwise(0).alias("days_late"),
        (F.col("vendor_order_no").isNull() | (F.col("vendor_order_no") == "")).alias("unconfirmed"),
        qty_rni.alias("qty_rni"),
        (qty_rni * F.col("direct_unit_cost")).cast(EXT).alias("rni_value"),
        *keep,
    )


# Vendor ledger document type of an invoice.
VENDOR_INVOICE_TYPE = 2


def vendor_invoices(vendor_ledger: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Vendor invoices of the last two years with amount, remaining amount,
    due date and open flag."""
    cutoff = F.add_months(as_date(as_of), -24)
    return vendor_ledger.filter(
        (F.col("document_type") == VENDOR_INVOICE_TYPE) & (F.col("posting_date") > cutoff)
    ).select("vendor_no", "document_no", "posting_date", "due_date", "amount", "remaining_amount", "open")


def purchase_exceptions_by_vendor(status: DataFrame) -> DataFrame:
    """Per vendor: open, late and unconfirmed open lines, the worst
    lateness and the received-not-invoiced value."""
    open_line = F.col("outstanding_qty") > 0
    return status.groupBy("vendor_no").agg(
        F.count_if(open_line).alias("open_lines"),
        F.count_if(F.col("is_late")).alias("late_lines"),
        F.count_if(F.col("unconfirmed") & open_line).alias("unconfirmed_lines"),
        F.coalesce(F.max(F.when(F.col("is_late"), F.col("days_late"))), F.lit(0)).alias("max_days_late"),
        F.sum("rni_value").cast(EXT).alias("rni_value"),
    )


def returned_lines(receipts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Receipt lines of items sent back to vendors in the last two years."""
    cutoff = F.add_months(as_date(as_of), -24)
    return receipts.filter(
        (F.col("doc_kind") == "return")
        & (F.col("type") == 2)
        & (F.col("quantity") > 0)
        & (F.col("posting_date") > cutoff)
    )


def vendor_returns(receipts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Item lines returned to vendors in the last two years."""
    return returned_lines(receipts, as_of).select(
        F.col("document_no").alias("return_no"),
        "vendor_no",
        "posting_date",
        "return_order_no",
        "item_no",
        "quantity",
        (F.col("quantity") * F.col("direct_unit_cost")).cast(EXT).alias("amount"),
        F.upper(F.trim("return_reason")).alias("return_reason"),
    )


def latest_po_archive(archive: DataFrame) -> DataFrame:
    """Every archived row of each order's highest version.

    The greatest occurrence is taken per ``po_no`` over all document
    types, and all rows of that version stay, not one row per order.
    It is an aggregate joined back on (po_no, occurrence) rather than a
    window, so an order with very many archived lines is never gathered
    into one task.
    """
    top = archive.groupBy("po_no").agg(F.max("occurrence").alias("occurrence"))
    return archive.join(top, ["po_no", "occurrence"], "left_semi")


def observed_lead_times(receipts: DataFrame, archive: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Actual and promised lead time of each received item line.

    Receipts of the last two years join the header fields of their
    order's latest archived version (document type 1), then left-join
    that version's archived lines of the same item for the line-level
    promise.  Lead times outside 1-365 days are dropped.  The final
    DISTINCT keeps the archive fan-out and merges identical lines.
    """
    asof = as_date(as_of)
    rcpt = receipts.filter(
        (F.col("doc_kind") == "receipt")
        & (F.col("type") == 2)
        & (F.col("quantity") > 0)
        & ~is_blank("order_no")
        & (F.col("posting_date") > F.add_months(asof, -24))
    ).select(
        "item_no",
        "vendor_no",
        F.col("document_no").alias("receipt_no"),
        F.col("order_no").alias("po_no"),
        "location_code",
        F.col("posting_date").alias("actual_receipt_date"),
        F.col("quantity").alias("qty_received"),
        F.col("direct_unit_cost").alias("unit_cost"),
    )
    latest = latest_po_archive(archive)
    headers = (
        latest.filter((F.col("document_type") == 1) & F.col("order_date").isNotNull())
        .select("po_no", "occurrence", "order_date", "expected_date", "requested_date")
        .distinct()
    )
    arch_lines = latest.select(
        "po_no", "occurrence", "item_no", F.col("line_expected_date").alias("line_promised_date")
    )
    j = rcpt.join(headers, "po_no")
    actual = F.datediff("actual_receipt_date", "order_date")
    j = j.withColumn("actual_lt_days", actual).filter(F.col("actual_lt_days").between(1, 365))
    j = j.join(arch_lines, ["po_no", "occurrence", "item_no"], "left")
    promise = promise_date(F.col("order_date"), F.col("expected_date"), F.col("requested_date"))
    return j.select(
        "item_no",
        "vendor_no",
        "receipt_no",
        "po_no",
        "location_code",
        "order_date",
        promise.alias("promised_receipt_date"),
        "line_promised_date",
        "actual_receipt_date",
        "actual_lt_days",
        F.datediff(promise, F.col("order_date")).alias("promised_lt_days"),
        F.datediff(F.col("actual_receipt_date"), promise).alias("days_variance"),
        (F.col("actual_receipt_date") <= promise).alias("on_time"),
        "qty_received",
        "unit_cost",
    ).distinct()


def purchase_receipt_locations(ledger: DataFrame) -> DataFrame:
    """(receipt, item) -> location of the lowest-numbered Purchase ledger
    entry with a non-blank location.  One partial row per key and input
    partition crosses the shuffle, so a hot item stays cheap."""
    return (
        ledger.filter((decode_entry_type("entry_type") == "Purchase") & ~is_blank("location_code"))
        .select(
            F.trim("document_no").alias("fill_document_no"),
            F.col("item_no").alias("fill_item_no"),
            F.struct("entry_no", "location_code").alias("e"),
        )
        .groupBy("fill_document_no", "fill_item_no")
        .agg(F.min("e").getField("location_code").alias("fill_location"))
    )


def backfill_location(rows: DataFrame, ledger: DataFrame, document_col: str = "document_no") -> DataFrame:
    """Fill a null or blank ``location_code`` from the receipt's Purchase
    ledger entry of the same item; no match gives null, and non-blank
    locations are kept."""
    fills = purchase_receipt_locations(ledger)
    j = rows.join(
        fills,
        (F.col(document_col) == F.col("fill_document_no")) & (F.col("item_no") == F.col("fill_item_no")),
        "left",
    )
    filled = F.when(is_blank("location_code"), F.col("fill_location")).otherwise(F.col("location_code"))
    cols = [filled.alias(c) if c == "location_code" else F.col(c) for c in rows.columns]
    return j.select(*cols)


def load_lead_times(olt: DataFrame) -> DataFrame:
    """Lead-time rows with an item, a vendor and a positive lead time.
    Missing on-time flags and variances stay null (never 0)."""
    return olt.filter(~is_blank("item_no") & ~is_blank("vendor_no") & (F.col("actual_lt_days") > 0))


def observed_lead_time_load(
    receipts: DataFrame, archive: DataFrame, ledger: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """The loadable observed lead-time table: derived, backfilled, valid."""
    olt = observed_lead_times(receipts, archive, as_of)
    return load_lead_times(backfill_location(olt, ledger, "receipt_no"))


def supplier_scorecard(olt: DataFrame, receipts: DataFrame) -> DataFrame:
    """Monthly per-vendor receipt lines, orders, on-time share, average
    variance, quantity and returns.  Each fact is aggregated to (vendor,
    month) before the two are joined, so neither side fans out.  The
    measures are this library's design; on-time counts only rows with a
    promise date."""
    month = F.trunc("actual_receipt_date", "month")
    recv = (
        olt.withColumn("period_start", month)
        .groupBy("vendor_no", "period_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("po_no").alias("orders"),
            F.count_if(F.col("on_time")).alias("on_time_rows"),
            F.count("on_time").alias("rated_rows"),
            F.avg("days_variance").alias("avg_days_variance"),
            F.sum("qty_received").alias("qty_received"),
        )
    )
    rets = (
        receipts.filter(F.col("doc_kind") == "return")
        .groupBy("vendor_no", F.trunc("posting_date", "month").alias("period_start"))
        .agg(F.sum("quantity").alias("return_qty"))
    )
    j = recv.join(rets, ["vendor_no", "period_start"], "full")
    qty = F.coalesce("qty_received", F.lit(0)).cast(QTY)
    ret = F.coalesce("return_qty", F.lit(0)).cast(QTY)
    return j.select(
        "vendor_no",
        "period_start",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.when(F.col("rated_rows") > 0, 100.0 * F.col("on_time_rows") / F.col("rated_rows")).alias("on_time_pct"),
        "avg_days_variance",
        qty.alias("qty_received"),
        ret.alias("return_qty"),
        F.when(qty != 0, 100.0 * ret.cast("double") / qty.cast("double")).alias("return_pct"),
    )


def vendor_location_scorecard(
    olt: DataFrame, header: DataFrame, po_lines: DataFrame, receipts: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Monthly scorecard per vendor and location: deliveries by the month they
    came, orders by the month they were placed, returns by the month they left.

    Each fact is added up on its own, and the sums are stacked and gathered by
    key, so a month with only one of them has its row too.  A null location
    counts as blank.
    """
    key = ["vendor_no", "location_code", "period_start"]

    def sums(rows: DataFrame, date: str, *aggregates) -> DataFrame:
        month = F.trunc(date, "month").alias("period_start")
        return rows.groupBy("vendor_no", F.coalesce("location_code", F.lit("")).alias("location_code"), month).agg(*aggregates)

    delivered = sums(
        olt, "actual_receipt_date", F.count_distinct("po_no").alias("total_orders"), F.count(F.lit(1)).alias("total_lines"),
        F.count_if("on_time").alias("on_time"), F.count("on_time").alias("promised"), F.avg("days_variance").alias("avg_days_variance"),
        F.sum("qty_received").alias("delivered_qty"),
    )
    headers = header.filter((F.col("document_type") == 1) & (F.col("order_date") > F.add_months(as_date(as_of), -24))).select("po_no", "vendor_no", "order_date")
    lines = po_lines.filter((F.col("document_type") == 1) & (F.col("type") == 2)).select("po_no", "location_code", "quantity", "qty_received")
    ordered = sums(lines.join(headers, "po_no"), "order_date", F.sum("quantity").alias("ordered_qty"), F.sum("qty_received").alias("filled_qty"))
    returned = sums(returned_lines(receipts, as_of), "posting_date", F.sum("quantity").alias("return_qty"))

    stacked = delivered.unionByName(ordered, allowMissingColumns=True).unionByName(returned, allowMissingColumns=True)
    one = stacked.groupBy(*key).agg(*[F.max(c).alias(c) for c in stacked.columns if c not in key])

    def percent(part: str, whole: str):
        return F.when(F.col(whole) != 0, 100.0 * F.coalesce(part, F.lit(0)).cast("double") / F.col(whole).cast("double"))

    return one.select(
        *key,
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("total_lines", F.lit(0)).alias("total_lines"),
        percent("on_time", "promised").alias("otd_pct"),
        "avg_days_variance",
        percent("filled_qty", "ordered_qty").alias("fill_rate_pct"),
        F.coalesce("return_qty", F.lit(0)).cast(QTY).alias("return_qty"),
        percent("return_qty", "delivered_qty").alias("return_pct"),
    )


def lead_time_quantiles(olt: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lead time per vendor.

    ``percentile_approx`` merges fixed-size quantile summaries per
    partition, so a vendor with a third of all receipts costs a bounded
    summary, not a sort of all its rows.  With ``accuracy`` 10000 the
    rank error is at most 0.01% of the vendor's rows.
    """
    return olt.groupBy("vendor_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("actual_lt_days", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("actual_lt_days", 0.9, accuracy).cast("int").alias("p90"),
    )


def load_observed_lead_times(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The loadable observed lead-time rows from the tables under ``root``."""
    return observed_lead_time_load(
        read_table(spark, root, "receipt_line"),
        read_table(spark, root, "po_archive"),
        read_table(spark, root, "item_ledger"),
        as_of,
    )


def po_line_status_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return po_line_status(read_table(spark, root, "purchase_header"), read_table(spark, root, "purchase_line"), as_of)


def purchase_exceptions_by_vendor_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return purchase_exceptions_by_vendor(po_line_status_job(spark, root, as_of))


def vendor_returns_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return vendor_returns(read_table(spark, root, "receipt_line"), as_of)


def latest_po_archive_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_po_archive(read_table(spark, root, "po_archive")).select(
        "po_no", "document_type", "occurrence", "line_no", "item_no"
    )


def observed_lead_times_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return observed_lead_times(read_table(spark, root, "receipt_line"), read_table(spark, root, "po_archive"), as_of)


def backfill_receipt_location_job(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "receipt_line").select("document_no", "line_no", "item_no", "location_code")
    return backfill_location(rows, read_table(spark, root, "item_ledger"))


def load_lead_times_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return load_lead_times(observed_lead_times_job(spark, root, as_of)).select(
        "item_no", "vendor_no", "receipt_no", "actual_lt_days", "days_variance", "on_time"
    )



def supplier_scorecard_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return supplier_scorecard(load_observed_lead_times(spark, root, as_of), read_table(spark, root, "receipt_line"))


def vendor_location_scorecard_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    olt = load_observed_lead_times(spark, root, as_of)
    tables = (read_table(spark, root, t) for t in ("purchase_header", "purchase_line", "receipt_line"))
    return vendor_location_scorecard(olt, *tables, as_of)


def approx_lead_time_quantiles_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lead_time_quantiles(load_observed_lead_times(spark, root, as_of))


_PROMISE = promise_date_sql("h.order_date", "h.expected_date", "h.requested_date")

PO_LINE_STATUS_SQL = f"""
WITH j AS (
  SELECT l.*, h.vendor_no, h.order_date, h.vendor_order_no, {_PROMISE} AS promised_date
  FROM purchase_line l JOIN purchase_header h ON l.po_no = h.po_no AND l.document_type = h.document_type
  WHERE l.document_type = 1 AND l.type = 2 AND h.order_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 2 YEAR
)
SELECT po_no, line_no, vendor_no, item_no, order_date, promised_date, outstanding_qty,
       CAST(coalesce(CASE WHEN direct_unit_cost <> 0 THEN direct_unit_cost END, unit_cost_lcy, 0) AS DECIMAL(18,4)) AS unit_cost,
       (outstanding_qty > 0 AND coalesce(promised_date <= DATE '{DEFAULT_AS_OF}', false)) AS is_late,
       CAST(CASE WHEN promised_date <= DATE '{DEFAULT_AS_OF}' THEN datediff('day', promised_date, DATE '{DEFAULT_AS_OF}') ELSE 0 END AS INTEGER) AS days_late,
       (vendor_order_no IS NULL OR vendor_order_no = '') AS unconfirmed,
       CAST(qty_received - qty_invoiced AS DECIMAL(18,4)) AS qty_rni,
       CAST(CAST(qty_received - qty_invoiced AS DECIMAL(18,4)) * direct_unit_cost AS DECIMAL(38,8)) AS rni_value
FROM j
"""

PURCHASE_EXCEPTIONS_BY_VENDOR_SQL = f"""
WITH s AS ({PO_LINE_STATUS_SQL})
SELECT vendor_no,
       count(*) FILTER (WHERE outstanding_qty > 0) AS open_lines,
       count(*) FILTER (WHERE is_late) AS late_lines,
       count(*) FILTER (WHERE unconfirmed AND outstanding_qty > 0) AS unconfirmed_lines,
       CAST(coalesce(max(days_late) FILTER (WHERE is_late), 0) AS INTEGER) AS max_days_late,
       CAST(sum(rni_value) AS DECIMAL(38,8)) AS rni_value
FROM s GROUP BY vendor_no
"""

VENDOR_RETURNS_SQL = f"""
SELECT document_no AS return_no, vendor_no, posting_date, return_order_no, item_no, quantity,
       CAST(quantity * direct_unit_cost AS DECIMAL(38,8)) AS amount,
       upper(trim(return_reason)) AS return_reason
FROM receipt_line
WHERE doc_kind = 'return' AND type = 2 AND quantity > 0
  AND posting_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 2 YEAR
"""

LATEST_PO_ARCHIVE_SQL = """
SELECT a.po_no, a.document_type, a.occurrence, a.line_no, a.item_no
FROM po_archive a
JOIN (SELECT po_no, max(occurrence) AS occurrence FROM po_archive GROUP BY po_no) m
  ON a.po_no = m.po_no AND a.occurrence = m.occurrence
"""

OBSERVED_LEAD_TIMES_SQL = f"""
WITH latest AS (
  SELECT a.* FROM po_archive a
  JOIN (SELECT po_no, max(occurrence) AS occurrence FROM po_archive GROUP BY po_no) m
    ON a.po_no = m.po_no AND a.occurrence = m.occurrence
), h AS (
  SELECT DISTINCT po_no, occurrence, order_date, expected_date, requested_date
  FROM latest WHERE document_type = 1 AND order_date IS NOT NULL
), r AS (
  SELECT * FROM receipt_line
  WHERE doc_kind = 'receipt' AND type = 2 AND quantity > 0 AND coalesce(trim(order_no), '') <> ''
    AND posting_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 2 YEAR
), j AS (
  SELECT r.item_no, r.vendor_no, r.document_no AS receipt_no, r.order_no AS po_no, r.location_code,
         h.order_date, {_PROMISE} AS promised_receipt_date, al.line_expected_date AS line_promised_date,
         r.posting_date AS actual_receipt_date,
         datediff('day', h.order_date, r.posting_date) AS actual_lt_days,
         r.quantity AS qty_received, r.direct_unit_cost AS unit_cost
  FROM r JOIN h ON r.order_no = h.po_no
  LEFT JOIN latest al ON al.po_no = h.po_no AND al.occurrence = h.occurrence AND al.item_no = r.item_no
  WHERE datediff('day', h.order_date, r.posting_date) BETWEEN 1 AND 365
)
SELECT DISTINCT item_no, vendor_no, receipt_no, po_no, location_code, order_date, promised_receipt_date,
       line_promised_date, actual_receipt_date, CAST(actual_lt_days AS INTEGER) AS actual_lt_days,
       CAST(datediff('day', order_date, promised_receipt_date) AS INTEGER) AS promised_lt_days,
       CAST(datediff('day', promised_receipt_date, actual_receipt_date) AS INTEGER) AS days_variance,
       actual_receipt_date <= promised_receipt_date AS on_time,
       qty_received, unit_cost
FROM j
"""

_FILLS_SQL = f"""
SELECT trim(document_no) AS d, item_no AS i, arg_min(location_code, entry_no) AS loc
FROM item_ledger
WHERE {decode_entry_type_sql('entry_type')} = 'Purchase' AND coalesce(trim(location_code), '') <> ''
GROUP BY 1, 2
"""

BACKFILL_RECEIPT_LOCATION_SQL = f"""
SELECT r.document_no, r.line_no, r.item_no,
       CASE WHEN coalesce(trim(r.location_code), '') = '' THEN f.loc ELSE r.location_code END AS location_code
FROM receipt_line r LEFT JOIN ({_FILLS_SQL}) f ON r.document_no = f.d AND r.item_no = f.i
"""

LOAD_LEAD_TIMES_SQL = f"""
SELECT item_no, vendor_no, receipt_no, actual_lt_days, days_variance, on_time
FROM ({OBSERVED_LEAD_TIMES_SQL})
WHERE coalesce(trim(item_no), '') <> '' AND coalesce(trim(vendor_no), '') <> '' AND actual_lt_days > 0
"""

OBSERVED_LEAD_TIME_LOAD_SQL = f"""
SELECT o.item_no, o.vendor_no, o.receipt_no, o.po_no,
       CASE WHEN coalesce(trim(o.location_code), '') = '' THEN f.loc ELSE o.location_code END AS location_code,
       o.order_date, o.promised_receipt_date, o.actual_receipt_date, o.actual_lt_days, o.promised_lt_days,
       o.days_variance, o.on_time, o.qty_received, o.unit_cost
FROM ({OBSERVED_LEAD_TIMES_SQL}) o LEFT JOIN ({_FILLS_SQL}) f ON o.receipt_no = f.d AND o.item_no = f.i
WHERE coalesce(trim(o.item_no), '') <> '' AND coalesce(trim(o.vendor_no), '') <> '' AND o.actual_lt_days > 0
"""

SUPPLIER_SCORECARD_SQL = f"""
WITH o AS ({OBSERVED_LEAD_TIME_LOAD_SQL}),
recv AS (
  SELECT vendor_no, date_trunc('month', actual_receipt_date)::DATE AS period_start,
         count(*) AS lines, count(DISTINCT po_no) AS orders,
         count(*) FILTER (WHERE on_time) AS on_time_rows, count(on_time) AS rated_rows,
         avg(days_variance) AS avg_days_variance, sum(qty_received) AS qty_received
  FROM o GROUP BY 1, 2
), rets AS (
  SELECT vendor_no, date_trunc('month', posting_date)::DATE AS period_start, sum(quantity) AS return_qty
  FROM receipt_line WHERE doc_kind = 'return' GROUP BY 1, 2
)
SELECT coalesce(recv.vendor_no, rets.vendor_no) AS vendor_no,
       coalesce(recv.period_start, rets.period_start) AS period_start,
       coalesce(lines, 0) AS lines, coalesce(orders, 0) AS orders,
       CASE WHEN rated_rows > 0 THEN 100.0 * on_time_rows / rated_rows END AS on_time_pct,
       avg_days_variance,
       CAST(coalesce(qty_received, 0) AS DECIMAL(38,4)) AS qty_received,
       CAST(coalesce(return_qty, 0) AS DECIMAL(38,4)) AS return_qty,
       CASE WHEN coalesce(qty_received, 0) <> 0 THEN 100.0 * CAST(coalesce(return_qty, 0) AS DOUBLE) / CAST(qty_received AS DOUBLE) END AS return_pct
FROM recv FULL JOIN rets ON recv.vendor_no = rets.vendor_no AND recv.period_start = rets.period_start
"""

VENDOR_LOCATION_SCORECARD_SQL = f"""
WITH d AS (
  SELECT vendor_no, coalesce(location_code, '') AS location_code, date_trunc('month', actual_receipt_date)::DATE AS period_start,
         count(DISTINCT po_no) AS total_orders, count(*) AS total_lines, count(*) FILTER (WHERE on_time) AS good, count(on_time) AS rated,
         avg(days_variance) AS avg_days_variance, sum(qty_received) AS received
  FROM ({OBSERVED_LEAD_TIME_LOAD_SQL}) GROUP BY 1, 2, 3
), o AS (
  SELECT h.vendor_no, coalesce(l.location_code, '') AS location_code, date_trunc('month', h.order_date)::DATE AS period_start,
         sum(l.quantity) AS quantity, sum(l.qty_received) AS filled
  FROM purchase_line l JOIN purchase_header h ON h.po_no = l.po_no AND h.document_type = l.document_type
  WHERE l.document_type = 1 AND l.type = 2 AND h.order_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 2 YEAR GROUP BY 1, 2, 3
), r AS (
  SELECT vendor_no, coalesce(location_code, '') AS location_code, date_trunc('month', posting_date)::DATE AS period_start, sum(quantity) AS quantity
  FROM receipt_line WHERE doc_kind = 'return' AND type = 2 AND quantity > 0 AND posting_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 2 YEAR
  GROUP BY 1, 2, 3
), k AS (
  SELECT vendor_no, location_code, period_start FROM d UNION SELECT vendor_no, location_code, period_start FROM o
  UNION SELECT vendor_no, location_code, period_start FROM r
)
SELECT k.vendor_no, k.location_code, k.period_start, coalesce(total_orders, 0) AS total_orders, coalesce(total_lines, 0) AS total_lines,
       CASE WHEN rated > 0 THEN 100.0 * CAST(good AS DOUBLE) / rated END AS otd_pct, avg_days_variance,
       CASE WHEN o.quantity <> 0 THEN 100.0 * CAST(o.filled AS DOUBLE) / CAST(o.quantity AS DOUBLE) END AS fill_rate_pct,
       CAST(coalesce(r.quantity, 0) AS DECIMAL(38,4)) AS return_qty,
       CASE WHEN received <> 0 THEN 100.0 * CAST(coalesce(r.quantity, 0) AS DOUBLE) / CAST(received AS DOUBLE) END AS return_pct
FROM k LEFT JOIN d USING (vendor_no, location_code, period_start) LEFT JOIN o USING (vendor_no, location_code, period_start)
LEFT JOIN r USING (vendor_no, location_code, period_start)
"""
