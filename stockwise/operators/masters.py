"""Item, vendor and location masters from raw extract files.

Raw extracts arrive as dated files ``<Entity>_<company>_<stamp>.csv``;
each row carries its ``file_name`` and ``row_no``, so arrival order is
(stamp, file name, row number) and never depends on how Spark splits or
shuffles the data.  Winners are picked with ``min``/``max`` over structs
that lead with the arrival order: these aggregate map-side, so an item
repeated in every file costs one partial row per partition, and no key
is gathered whole into one task as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise.functions import (
    date_failed,
    lenient_date,
    lenient_date_sql,
    lenient_flag,
    lenient_flag_sql,
    lenient_number,
    lenient_number_sql,
    number_failed,
)
from stockwise.functions.files import file_company, file_entity, file_stamp, file_stamp_sql, is_partial
from stockwise.functions.lenient import date_failed_sql, number_failed_sql
from stockwise.operators.inventory import quantity_on_hand
from stockwise.sources import read_table

QTY = DecimalType(38, 4)
MONEY = DecimalType(18, 4)

ITEM_NUMBER_FIELDS = [
    "unit_cost",
    "standard_cost",
    "unit_price",
    "qty_on_hand",
    "reorder_point",
    "safety_stock_qty",
    "order_multiple",
]
ITEM_DATE_FIELDS = ["last_date_modified"]
# Item columns whose latest value wins; the other loaded columns keep the
# value first seen.
ITEM_LATEST_FIELDS = [
    "description",
    "unit_cost",
    "qty_on_hand",
    "lead_time_calc",
    "item_category_code",
    "reorder_point",
    "safety_stock_qty",
    "order_multiple",
]
ITEM_FIRST_FIELDS = ["base_uom", "standard_cost", "unit_price", "vendor_no", "blocked", "last_date_modified"]
ITEM_COLUMNS = [
    "item_no",
    "description",
    "base_uom",
    "unit_cost",
    "standard_cost",
    "unit_price",
    "vendor_no",
    "blocked",
    "lead_time_calc",
    "item_category_code",
    "qty_on_hand",
    "reorder_point",
    "safety_stock_qty",
    "order_multiple",
    "last_date_modified",
]
VENDOR_COLUMNS = [
    "vendor_no",
    "name",
    "city",
    "state",
    "country",
    "currency_code",
    "payment_terms",
    "lead_time",
    "blocked",
]


def cleanse_items(raw: DataFrame) -> DataFrame:
    """Type every raw item row: lenient numbers, flags and dates, trimmed
    keys, and ``bad_fields`` counting raw values that failed to parse."""
    typed = {c: lenient_number(c) for c in ITEM_NUMBER_FIELDS}
    typed.update({c: lenient_date(c) for c in ITEM_DATE_FIELDS})
    typed["blocked"] = lenient_flag("blocked")
    typed["item_no"] = F.trim("item_no")
    typed["vendor_no"] = F.trim("vendor_no")
    failures = [number_failed(c).cast("int") for c in ITEM_NUMBER_FIELDS]
    failures += [date_failed(c).cast("int") for c in ITEM_DATE_FIELDS]
    bad = failures[0]
    for f in failures[1:]:
        bad = bad + f
    cols = [typed[c].alias(c) if c in typed else F.col(c) for c in raw.columns]
    return raw.select(*cols, bad.alias("bad_fields"))


def cleanse_vendors(raw: DataFrame) -> DataFrame:
    """Type every raw vendor row: trimmed key, upper-cased country and the
    lenient blocked flag.  Durations such as ``10D`` stay text."""
    typed = {
        "vendor_no": F.trim("vendor_no"),
        "country": F.upper(F.trim("country")),
        "blocked": lenient_flag("blocked"),
    }
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in raw.columns])


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``stamp`` and keep rows of complete, dated files only."""
    return df.withColumn("stamp", file_stamp("file_name")).filter(
        ~is_partial("file_name") & F.col("stamp").isNotNull()
    )


def latest_snapshot_rows(df: DataFrame) -> DataFrame:
    """Rows of the latest complete file per entity and company.

    Only the distinct file names are aggregated, so the choice costs one
    small shuffle whatever the size of the files; the rows are then kept
    with a semi join on the chosen names.
    """
    files = (
        with_arrival(df.select("file_name").distinct())
        .groupBy(file_entity("file_name").alias("entity"), file_company("file_name").alias("company"))
        .agg(F.max(F.struct("stamp", "file_name")).getField("file_name").alias("file_name"))
        .select("file_name")
    )
    return df.join(files, "file_name", "left_semi")


def upsert_items(raw: DataFrame) -> DataFrame:
    """One row per item over all complete extract files in arrival order:
    the last row gives the planning fields, the first row the others."""
    rows = with_arrival(cleanse_items(raw)).filter(F.col("item_no") != "")
    order = [F.col("stamp"), F.col("file_name"), F.col("row_no")]
    last = F.max(F.struct(*order, *[F.col(c) for c in ITEM_LATEST_FIELDS])).alias("last")
    first = F.min(F.struct(*order, *[F.col(c) for c in ITEM_FIRST_FIELDS])).alias("first")
    agg = rows.groupBy("item_no").agg(last, first)
    pick = {c: F.col("last").getField(c) for c in ITEM_LATEST_FIELDS}
    pick.update({c: F.col("first").getField(c) for c in ITEM_FIRST_FIELDS})
    return agg.select("item_no", *[pick[c].alias(c) for c in ITEM_COLUMNS[1:]])


def upsert_vendors(raw: DataFrame) -> DataFrame:
    """One row per vendor: the last row in arrival order wins whole,
    blocked vendors included."""
    rows = with_arrival(cleanse_vendors(raw)).filter(F.col("vendor_no") != "")
    last = F.max(F.struct("stamp", "file_name", "row_no", *VENDOR_COLUMNS[1:])).alias("last")
    return rows.groupBy("vendor_no").agg(last).select(
        "vendor_no", *[F.col("last").getField(c).alias(c) for c in VENDOR_COLUMNS[1:]]
    )


def active_items(raw: DataFrame) -> DataFrame:
    """Unblocked items of the latest complete item extract; an item listed
    twice in that file keeps both rows."""
    rows = cleanse_items(latest_snapshot_rows(raw))
    return rows.filter((F.col("item_no") != "") & ~F.col("blocked"))


def active_vendors(raw: DataFrame) -> DataFrame:
    """Unblocked vendors of the latest complete vendor extract of each
    company, one row per vendor: the greatest (stamp, row_no) wins."""
    rows = with_arrival(cleanse_vendors(latest_snapshot_rows(raw))).filter(
        (F.col("vendor_no") != "") & ~F.col("blocked")
    )
    last = F.max(F.struct("stamp", "row_no", "file_name", *VENDOR_COLUMNS[1:])).alias("last")
    return rows.groupBy("vendor_no").agg(last).select(
        "vendor_no", *[F.col("last").getField(c).alias(c) for c in VENDOR_COLUMNS[1:]]
    )


def item_vendor_catalog(items: DataFrame, vendors: DataFrame) -> DataFrame:
    """Distinct (item, vendor) pairs of active items with the vendor's
    name, currency and terms; pairs without a vendor row are kept."""
    pairs = items.filter(F.coalesce(F.col("vendor_no"), F.lit("")) != "").select("item_no", "vendor_no").distinct()
    v = vendors.select(
        "vendor_no", F.col("name").alias("vendor_name"), "currency_code", "payment_terms"
    )
    return pairs.join(v, "vendor_no", "left").select(
        "item_no", "vendor_no", "vendor_name", "currency_code", "payment_terms"
    )


def pack_sizes(items: DataFrame) -> DataFrame:
    """Standard pack per item: the ERP order multiple when positive, else 1
    (0, null or unparsed mean unset)."""
    pack = F.when(F.col("order_multiple") > 0, F.col("order_multiple")).otherwise(F.lit(1)).cast(MONEY)
    return items.select("item_no", pack.alias("pack"))


@dataclass(frozen=True)
class ExclusionRule:
    """``field`` of the item master compared with ``value`` by ``operator``
    (equals, not_equals, contains, starts_with) on trimmed text, ignoring
    case."""

    field: str
    operator: str
    value: str
    reason: str
    active: bool = True


# Rules applied when none are given: items without a category, and
# blocked items.
DEFAULT_EXCLUSION_RULES = (
    ExclusionRule("item_category_code", "equals", "", "no category"),
    ExclusionRule("blocked", "equals", "true", "blocked"),
)


def _rule_match(rule: ExclusionRule) -> Column:
    text = F.lower(F.trim(F.col(rule.field).cast("string")))
    value = F.lit(rule.value.strip().lower())
    if rule.operator == "equals":
        return F.coalesce(text == value, F.lit(False))
    if rule.operator == "not_equals":
        return F.coalesce(text != value, F.lit(True))
    if rule.operator == "contains":
        return F.coalesce(F.contains(text, value), F.lit(False))
    if rule.operator == "starts_with":
        return F.coalesce(F.startswith(text, value), F.lit(False))
    raise ValueError(f"unknown exclusion operator {rule.operator!r}")


def apply_exclusions(items: DataFrame, rules: Sequence[ExclusionRule] = DEFAULT_EXCLUSION_RULES) -> DataFrame:
    """Items matched by an active rule, with the first matching rule's
    reason.  The rules become one projected expression, so the items are
    filtered in a single pass with no join or shuffle."""
    active = [r for r in rules if r.active]
    if not active:
        return items.select("item_no", F.lit(None).cast("string").alias("reason")).limit(0)
    reason = F.coalesce(*[F.when(_rule_match(r), F.lit(r.reason)) for r in active])
    return items.select("item_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def apply_on_hand(items: DataFrame, on_hand: DataFrame, mode: str = "sum", order: Sequence[str] = ()) -> DataFrame:
    """Each item's on-hand as its ledger balance summed over locations, or
    its extract value when the ledger has no balance for it.

    ``mode="last"`` instead takes the on-hand of the item's last location
    row in ``order``, for comparison with loads that worked that way.
    """
    if mode == "sum":
        totals = on_hand.groupBy("item_no").agg(F.sum("qty_on_hand").alias("ledger_qty"))
    elif mode == "last":
        last = F.max(F.struct(*[F.col(c) for c in order], F.col("qty_on_hand"))).getField("qty_on_hand")
        totals = on_hand.groupBy("item_no").agg(last.alias("ledger_qty"))
    else:
        raise ValueError(f"unknown on-hand mode {mode!r}")
    j = items.select("item_no", "qty_on_hand").join(totals, "item_no", "left")
    has = F.col("ledger_qty").isNotNull()
    return j.select(
        "item_no",
        F.when(has, F.col("ledger_qty")).otherwise(F.col("qty_on_hand")).cast(QTY).alias("qty_on_hand"),
        F.when(has, F.lit("ledger")).otherwise(F.lit("extract")).alias("source"),
    )


def discover_locations(locations: DataFrame, ledger: DataFrame) -> DataFrame:
    """The location master plus, as active, every trimmed non-blank ledger
    location missing from it."""
    used = (
        ledger.select(F.trim("location_code").alias("location_code"))
        .filter(F.coalesce(F.col("location_code"), F.lit("")) != "")
        .distinct()
        .join(locations.select("location_code"), "location_code", "left_anti")
    )
    new = used.select(
        "location_code",
        F.lit(None).cast("string").alias("location_name"),
        F.lit(None).cast("string").alias("company"),
        F.lit(None).cast("string").alias("budget_group"),
        F.lit(True).alias("is_active"),
        F.lit(True).alias("discovered"),
    )
    master = locations.select(
        "location_code", "location_name", "company", "budget_group", "is_active", F.lit(False).alias("discovered")
    )
    return master.unionByName(new)


def cleanse_item_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return cleanse_items(read_table(spark, root, "item_master")).select(
        "file_name", "row_no", "item_no", "unit_cost", "unit_price", "qty_on_hand", "order_multiple",
        "blocked", "last_date_modified", "bad_fields",
    )


def cleanse_vendor_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return cleanse_vendors(read_table(spark, root, "vendor_master")).select(
        "file_name", "row_no", "vendor_no", "country", "blocked", "lead_time"
    )


def latest_snapshot_rows_job(spark: SparkSession, root: str) -> DataFrame:
    items = latest_snapshot_rows(read_table(spark, root, "item_master").select("file_name", "row_no"))
    vendors = latest_snapshot_rows(read_table(spark, root, "vendor_master").select("file_name", "row_no"))
    return items.unionByName(vendors)


def active_item_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return active_items(read_table(spark, root, "item_master")).select(
        "item_no", "row_no", "description", "unit_cost", "vendor_no"
    )


def active_vendor_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return active_vendors(read_table(spark, root, "vendor_master")).select(
        "vendor_no", "name", "country", "currency_code", "payment_terms"
    )




def item_vendor_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return item_vendor_catalog(
        active_items(read_table(spark, root, "item_master")), upsert_vendors(read_table(spark, root, "vendor_master"))
    )


def pack_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return pack_sizes(upsert_items(read_table(spark, root, "item_master")))


def apply_exclusions_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_exclusions(upsert_items(read_table(spark, root, "item_master")))


def apply_manual_exclusions(rule_based: DataFrame, ledger: DataFrame, supplement: DataFrame) -> DataFrame:
    """Excluded (item, location) pairs: rules apply wherever the ledger holds
    the item, and a manual decision for a pair overrides them.

    ``supplement`` has item_no and decisions, a list of (location_code,
    excluded, reason); the last one for a pair counts, and one that doesn't say
    excludes.  A null location is a location of its own.
    """
    decisions = supplement.select("item_no", F.posexplode("decisions").alias("_pos", "_d")).filter(F.col("_d").isNotNull())
    manual = decisions.groupBy("item_no", F.col("_d.location_code").alias("location_code")).agg(F.max_by("_d", "_pos").alias("_d"))
    rules = ledger.select("item_no", "location_code").distinct().join(rule_based, "item_no")
    decided = (rules["item_no"] == manual["item_no"]) & rules["location_code"].eqNullSafe(manual["location_code"])
    left = rules.join(manual, decided, "left_anti").select("item_no", "location_code", F.lit("rule").alias("source"), "reason")
    excluded = manual.filter(F.coalesce("_d.excluded", F.lit(True)))
    return left.unionByName(excluded.select("item_no", "location_code", F.lit("manual").alias("source"), F.col("_d.reason").alias("reason")))


def apply_manual_exclusions_job(spark: SparkSession, root: str) -> DataFrame:
    rules = apply_exclusions(upsert_items(read_table(spark, root, "item_master")))
    return apply_manual_exclusions(rules, read_table(spark, root, "item_ledger"), read_table(spark, root, "item_supplement"))


def apply_on_hand_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_on_hand(
        upsert_items(read_table(spark, root, "item_master")), quantity_on_hand(read_table(spark, root, "item_ledger"))
    )


def discover_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return discover_locations(read_table(spark, root, "location_master"), read_table(spark, root, "item_ledger"))


def _cleansed_items_sql() -> str:
    nums = ", ".join(f"{lenient_number_sql(c)} AS {c}" for c in ITEM_NUMBER_FIELDS)
    bad = " + ".join(
        [f"CAST({number_failed_sql(c)} AS INTEGER)" for c in ITEM_NUMBER_FIELDS]
        + [f"CAST({date_failed_sql(c)} AS INTEGER)" for c in ITEM_DATE_FIELDS]
    )
    return (
        f"SELECT file_name, row_no, trim(item_no) AS item_no, description, base_uom, {nums},"
        f" trim(vendor_no) AS vendor_no, {lenient_flag_sql('blocked')} AS blocked, lead_time_calc,"
        f" item_category_code, {lenient_date_sql('last_date_modified')} AS last_date_modified,"
        f" {bad} AS bad_fields, {file_stamp_sql('file_name')} AS stamp FROM item_master"
    )


def _cleansed_vendors_sql() -> str:
    return (
        "SELECT file_name, row_no, trim(vendor_no) AS vendor_no, name, city, state,"
        " upper(trim(country)) AS country, currency_code, payment_terms, lead_time,"
        f" {lenient_flag_sql('blocked')} AS blocked, {file_stamp_sql('file_name')} AS stamp FROM vendor_master"
    )


_PATTERN = r"^(.+)_([^_]+)_(\d{8}|\d{4}_\d{2}_\d{2})\.csv(\.partial)?$"


def _latest_files_sql(table: str) -> str:
    return f"""
    SELECT file_name FROM (
      SELECT file_name, row_number() OVER (
        PARTITION BY regexp_extract(file_name, '{_PATTERN}', 1), regexp_extract(file_name, '{_PATTERN}', 2)
        ORDER BY {file_stamp_sql('file_name')} DESC, file_name DESC) AS rn
      FROM (SELECT DISTINCT file_name FROM {table})
      WHERE file_name NOT LIKE '%.partial' AND {file_stamp_sql('file_name')} IS NOT NULL)
    WHERE rn = 1"""


CLEANSE_ITEM_EXTRACT_SQL = f"""
SELECT file_name, row_no, item_no, unit_cost, unit_price, qty_on_hand, order_multiple, blocked,
       last_date_modified, bad_fields
FROM ({_cleansed_items_sql()})
"""

CLEANSE_VENDOR_EXTRACT_SQL = f"""
SELECT file_name, row_no, vendor_no, country, blocked, lead_time FROM ({_cleansed_vendors_sql()})
"""

LATEST_SNAPSHOT_ROWS_SQL = f"""
SELECT file_name, row_no FROM item_master WHERE file_name IN ({_latest_files_sql('item_master')})
UNION ALL
SELECT file_name, row_no FROM vendor_master WHERE file_name IN ({_latest_files_sql('vendor_master')})
"""

ACTIVE_ITEM_EXTRACT_SQL = f"""
SELECT item_no, row_no, description, unit_cost, vendor_no FROM ({_cleansed_items_sql()})
WHERE file_name IN ({_latest_files_sql('item_master')}) AND item_no <> '' AND NOT blocked
"""

ACTIVE_VENDOR_EXTRACT_SQL = f"""
SELECT vendor_no, name, country, currency_code, payment_terms FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_no ORDER BY stamp DESC, row_no DESC, file_name DESC) AS rn
  FROM ({_cleansed_vendors_sql()})
  WHERE file_name IN ({_latest_files_sql('vendor_master')}) AND vendor_no <> '' AND NOT blocked)
WHERE rn = 1
"""

_ITEM_ROWS_SQL = f"""
SELECT * FROM ({_cleansed_items_sql()})
WHERE file_name NOT LIKE '%.partial' AND stamp IS NOT NULL AND item_no <> ''
"""

UPSERT_ITEMS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY item_no ORDER BY stamp DESC, file_name DESC, row_no DESC) AS last_rn,
            row_number() OVER (PARTITION BY item_no ORDER BY stamp, file_name, row_no) AS first_rn
  FROM ({_ITEM_ROWS_SQL})
)
SELECT l.item_no, l.description, f.base_uom, l.unit_cost, f.standard_cost, f.unit_price, f.vendor_no, f.blocked,
       l.lead_time_calc, l.item_category_code, l.qty_on_hand, l.reorder_point, l.safety_stock_qty,
       l.order_multiple, f.last_date_modified
FROM r l JOIN r f ON l.item_no = f.item_no AND l.last_rn = 1 AND f.first_rn = 1
"""

UPSERT_VENDORS_SQL = f"""
SELECT vendor_no, name, city, state, country, currency_code, payment_terms, lead_time, blocked FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_no ORDER BY stamp DESC, file_name DESC, row_no DESC) AS rn
  FROM ({_cleansed_vendors_sql()})
  WHERE file_name NOT LIKE '%.partial' AND stamp IS NOT NULL AND vendor_no <> '')
WHERE rn = 1
"""

ITEM_VENDOR_CATALOG_SQL = f"""
WITH p AS (SELECT DISTINCT item_no, vendor_no FROM ({ACTIVE_ITEM_EXTRACT_SQL}) WHERE coalesce(vendor_no, '') <> ''),
v AS ({UPSERT_VENDORS_SQL})
SELECT p.item_no, p.vendor_no, v.name AS vendor_name, v.currency_code, v.payment_terms
FROM p LEFT JOIN v ON p.vendor_no = v.vendor_no
"""

PACK_SIZES_SQL = f"""
SELECT item_no, CAST(CASE WHEN order_multiple > 0 THEN order_multiple ELSE 1 END AS DECIMAL(18,4)) AS pack
FROM ({UPSERT_ITEMS_SQL})
"""

APPLY_EXCLUSIONS_SQL = f"""
SELECT item_no, CASE WHEN lower(trim(item_category_code)) = '' THEN 'no category'
                     WHEN lower(trim(CAST(blocked AS VARCHAR))) = 'true' THEN 'blocked' END AS reason
FROM ({UPSERT_ITEMS_SQL})
WHERE lower(trim(item_category_code)) = '' OR lower(trim(CAST(blocked AS VARCHAR))) = 'true'
"""

APPLY_MANUAL_EXCLUSIONS_SQL = f"""
WITH d AS (SELECT item_no, unnest(decisions) AS d, generate_subscripts(decisions, 1) AS k FROM item_supplement),
m AS (SELECT item_no, d.location_code AS location_code, arg_max(d, k) AS d FROM d WHERE d IS NOT NULL GROUP BY 1, 2),
r AS (SELECT DISTINCT l.item_no, l.location_code, e.reason FROM item_ledger l JOIN ({APPLY_EXCLUSIONS_SQL}) e ON l.item_no = e.item_no)
SELECT item_no, location_code, 'rule' AS source, reason FROM r
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.item_no = r.item_no AND m.location_code IS NOT DISTINCT FROM r.location_code)
UNION ALL SELECT item_no, location_code, 'manual', d.reason FROM m WHERE coalesce(d.excluded, true)
"""

APPLY_ON_HAND_SQL = f"""
WITH t AS (
  SELECT item_no, sum(q) AS ledger_qty FROM (
    SELECT item_no, location_code, sum(quantity) AS q FROM item_ledger GROUP BY 1, 2 HAVING sum(quantity) <> 0)
  GROUP BY 1
)
SELECT i.item_no, CAST(CASE WHEN t.ledger_qty IS NOT NULL THEN t.ledger_qty ELSE i.qty_on_hand END AS DECIMAL(38,4)) AS qty_on_hand,
       CASE WHEN t.ledger_qty IS NOT NULL THEN 'ledger' ELSE 'extract' END AS source
FROM ({UPSERT_ITEMS_SQL}) i LEFT JOIN t ON i.item_no = t.item_no
"""

DISCOVER_LOCATIONS_SQL = """
SELECT location_code, location_name, company, budget_group, is_active, false AS discovered FROM location_master
UNION ALL
SELECT DISTINCT trim(location_code), NULL, NULL, NULL, true, true FROM item_ledger
WHERE coalesce(trim(location_code), '') <> ''
  AND trim(location_code) NOT IN (SELECT location_code FROM location_master)
"""
