"""When each open order line can ship.

Stock and incoming purchases of an (item, location) are laid end to end in the
order they become available, and its order lines in the order they ship.  Unit
by unit, the n-th unit wanted gets the n-th unit available, so running totals
decide everything, and no task needs all lines or purchases of a hot item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.operators.backlog import open_lines_sql, open_order_lines
from stockwise.operators.extracts import as_date
from stockwise.operators.inventory import QUANTITY_ON_HAND_SQL, quantity_on_hand
from stockwise.operators.ordering import open_purchase_lines
from stockwise.operators.planning import PAIR
from stockwise.operators.ranking import segmented_rank
from stockwise.sources import read_table

QTY = DecimalType(38, 4)


def order_promising(lines: DataFrame, on_hand: DataFrame, po_lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What each open order line gets from stock and from purchases, and when.

    Lines queue by shipment date (undated last), then source, document and
    line.  Purchases follow stock by expected receipt date (undated last), and
    first make up a negative stock.  A line takes what is left, even if that is
    only a part.  A line is ready when its last unit is there: never, if it
    falls short or that purchase has no date.
    """
    zero = F.lit(0).cast(QTY)
    queue = [F.col("shipment_date").asc_nulls_last(), F.col("source_system"), F.col("document_no"), F.col("line_no")]
    wanted = segmented_rank(lines, PAIR, queue, "place", "outstanding_quantity", "before")

    incoming = open_purchase_lines(po_lines).join(lines.select(*PAIR).distinct(), PAIR, "left_semi")
    incoming = incoming.select(*PAIR, "po_no", F.col("line_no").alias("po_line"), "outstanding_qty", "expected_receipt_date")
    arrival = [F.col("expected_receipt_date").asc_nulls_last(), F.col("po_no"), F.col("po_line"), F.col("outstanding_qty")]
    incoming = segmented_rank(incoming, PAIR, arrival, "po_place", "outstanding_qty", "po_before")

    stock = on_hand.select(*PAIR, F.col("qty_on_hand").alias("on_hand"))
    ordered = incoming.groupBy(*PAIR).agg(F.sum("outstanding_qty").alias("total_po"))
    j = wanted.join(stock, PAIR, "left").join(ordered, PAIR, "left")
    balance, start = F.coalesce("on_hand", zero), F.col("before").cast(QTY)
    in_stock = F.greatest(balance, zero)
    available = F.greatest((balance + F.coalesce("total_po", zero)).cast(QTY), zero)
    end = (start + F.col("outstanding_quantity")).cast(QTY)
    served = j.withColumns({
        "from_stock": F.greatest((F.least(end, in_stock) - start).cast(QTY), zero),
        "from_po": F.greatest((F.least(end, available) - F.greatest(start, in_stock)).cast(QTY), zero),
        "unit": F.least(end, available),  # the last one that the line gets
        "is_po": F.lit(0),
    }).drop("place", "before", "on_hand", "total_po")

    # Purchases whose last unit comes before the line's last one are used up; the next one serves it.
    last_units = incoming.join(stock, PAIR, "left").select(
        *PAIR, (F.coalesce("on_hand", zero) + F.col("po_before") + F.col("outstanding_qty")).cast(QTY).alias("unit"), F.lit(1).alias("is_po")
    )
    both = served.unionByName(last_units, allowMissingColumns=True)
    placed = segmented_rank(both, PAIR, [F.col("unit"), F.col("is_po")], "place", "is_po", "used_up").filter("is_po = 0")
    serving = F.when(F.col("from_po") > 0, F.col("used_up") + 1)
    source = incoming.select(*PAIR, F.col("po_place").cast("long").alias("serving"), "po_no", "expected_receipt_date")
    short = (F.col("outstanding_quantity") - F.col("from_stock") - F.col("from_po")).cast(QTY)
    today, expected = as_date(as_of), F.col("expected_receipt_date")
    ready = F.when(F.col("from_po") == 0, today).when(expected.isNotNull(), F.greatest(today, expected))
    return placed.withColumn("serving", serving).join(source, [*PAIR, "serving"], "left").select(
        "source_system", "document_no", "line_no", *PAIR, "shipment_date", "outstanding_quantity", "from_stock", "from_po",
        short.alias("short_qty"), "po_no", F.when(short == 0, ready).alias("ready_date"),
    )


def order_promising_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    lines = open_order_lines(read_table(spark, root, "sales_line"), ["shipment_date"])
    lines = lines.select("source_system", "document_no", "line_no", *PAIR, "shipment_date", "outstanding_quantity")
    return order_promising(lines, quantity_on_hand(read_table(spark, root, "item_ledger")), read_table(spark, root, "purchase_line"), as_of)


ORDER_PROMISING_SQL = f"""
WITH oh AS ({QUANTITY_ON_HAND_SQL}),
l AS (
  SELECT l.*, coalesce(oh.qty_on_hand, 0) AS on_hand,
         sum(outstanding_quantity) OVER (PARTITION BY l.item_no, l.location_code
                                         ORDER BY shipment_date NULLS LAST, source_system, document_no, line_no ROWS UNBOUNDED PRECEDING) AS upto
  FROM ({open_lines_sql(', l.shipment_date')}) l LEFT JOIN oh ON oh.item_no = l.item_no AND oh.location_code = l.location_code
), p AS (
  SELECT trim(item_no) AS item_no, trim(location_code) AS location_code, po_no, expected_receipt_date, outstanding_qty AS qty,
         sum(outstanding_qty) OVER (PARTITION BY trim(item_no), trim(location_code)
                                    ORDER BY expected_receipt_date NULLS LAST, po_no, line_no ROWS UNBOUNDED PRECEDING) AS upto
  FROM purchase_line WHERE document_type = 1 AND type = 2 AND outstanding_qty > 0
), d AS (
  -- Each overlap of a line's units with a purchase line's.
  SELECT l.source_system, l.document_no, l.line_no, p.upto, p.po_no, p.expected_receipt_date,
         least(l.upto, l.on_hand + p.upto) - greatest(l.upto - l.outstanding_quantity, l.on_hand + p.upto - p.qty, 0) AS qty
  FROM l JOIN p ON p.item_no = l.item_no AND p.location_code = l.location_code
), g AS (
  SELECT source_system, document_no, line_no, sum(qty) AS from_po, arg_max(po_no, upto) AS po_no,
         max(upto) AS last_upto
  FROM d WHERE qty > 0 GROUP BY 1, 2, 3
), r AS (
  SELECT l.*, greatest(least(l.upto, l.on_hand) - (l.upto - l.outstanding_quantity), 0) AS from_stock, coalesce(g.from_po, 0) AS from_po, g.po_no,
         (SELECT max(expected_receipt_date) FROM p WHERE p.item_no = l.item_no AND p.location_code = l.location_code AND p.upto = g.last_upto) AS due
  FROM l LEFT JOIN g ON g.source_system = l.source_system AND g.document_no = l.document_no AND g.line_no = l.line_no
)
SELECT source_system, document_no, line_no, item_no, location_code, shipment_date, outstanding_quantity,
       CAST(from_stock AS DECIMAL(38,4)) AS from_stock, CAST(from_po AS DECIMAL(38,4)) AS from_po,
       CAST(outstanding_quantity - from_stock - from_po AS DECIMAL(38,4)) AS short_qty, po_no,
       CASE WHEN outstanding_quantity > from_stock + from_po THEN NULL WHEN from_po = 0 THEN DATE '{DEFAULT_AS_OF}'
            WHEN due IS NOT NULL THEN greatest(due, DATE '{DEFAULT_AS_OF}') END AS ready_date
FROM r
"""
