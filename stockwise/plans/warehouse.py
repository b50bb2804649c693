"""Warehouse builds: typed Parquet tables published as atomic versions.

``build_live`` loads the live company's latest extracts, ``build_history``
the frozen legacy companies, ``merge_live_history`` consolidates both,
``build_rollup`` summarises the history by month, and ``publish_tables``
writes any set of tables as one new version with a manifest.

Every table is written once by a distributed Parquet write and counted from
the written files' own statistics; only the manifest, one row per table,
passes through the driver.  Versions never change once written, so a
consolidated version points to the folders of the builds it joins.
A rerun writes a new version and switches to it, never appending.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwise import DEFAULT_AS_OF
from stockwise.functions import decode_entry_type, is_blank
from stockwise.operators.extracts import LIVE_COMPANIES, as_date
from stockwise.operators.inventory import monthly_demand, monthly_value
from stockwise.operators.masters import discover_locations, upsert_items, upsert_vendors, with_arrival
from stockwise.operators.quality import (
    DEFAULT_COMPANY,
    load_ledger_batches,
    load_purchase_values,
    refused_rows,
    reject_audit,
)
from stockwise.session import run_dir
from stockwise.sources import read_table
from stockwise.sources.storage import VersionedTable

LEGACY_COMPANIES = ("C2", "C3", "C4")
MASTER_TABLES = ("items", "locations")
MANIFEST_SCHEMA = "table_name string, rows bigint, as_of date"
BUILD_SCHEMA = "table_name string, rows_written bigint, rows_rejected bigint"


def company_of(col: str = "company") -> Column:
    """The row's company, blank or null meaning the live company."""
    return F.when(is_blank(col), F.lit(DEFAULT_COMPANY)).otherwise(F.col(col))


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    as_of: str = DEFAULT_AS_OF,
    legacy_copies: Sequence[str] = (),
    extra: Mapping[str, object] | None = None,
    partition_by: Mapping[str, Sequence[str]] | None = None,
    sorting: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Write ``tables`` as one new version under ``target`` and switch to
    it.  Masters named in ``legacy_copies`` are also published as
    ``legacy_<name>`` with identical rows; tables named in
    ``partition_by`` are written in folders per value of those columns,
    so readers filtering on them skip the rest, and rows are sorted by
    ``sorting`` within each file, so Parquet row-group statistics let
    range filters skip row groups.  Each table's schema is
    kept in the manifest and used to read it back, so partition values
    are never re-typed by inference.  Returns the manifest."""
    versions = VersionedTable(spark, target)
    vdir = versions.new_version_dir()
    counts: dict[str, int] = {}
    schemas: dict[str, str] = {}
    layout = dict(partition_by or {})
    for name, df in tables.items():
        cols = layout.get(name, [])
        order = [*cols, *(sorting or {}).get(name, [])]
        writer = (df.sortWithinPartitions(*order) if order else df).write
        writer = writer.partitionBy(*cols) if cols else writer
        writer.parquet(f"{vdir}/{name}")
        schemas[name] = df.schema.json()
        counts[name] = _read(spark, f"{vdir}/{name}", schemas[name]).count()
    for name in legacy_copies:
        if name in tables:
            _read(spark, f"{vdir}/{name}", schemas[name]).write.parquet(f"{vdir}/legacy_{name}")
            counts[f"legacy_{name}"] = counts[name]
            schemas[f"legacy_{name}"] = schemas[name]
    built_at = dt.datetime.now(dt.timezone.utc).isoformat()
    versions.commit(
        {"dir": vdir, "tables": counts, "schemas": schemas, "partitions": layout, "as_of": as_of,
         "built_at": built_at, **(extra or {})}
    )
    day = dt.date.fromisoformat(as_of)
    return spark.createDataFrame([(n, c, day) for n, c in counts.items()], MANIFEST_SCHEMA)


def current_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the current version under ``target``."""
    entry = VersionedTable(spark, target).current()
    if entry is None:
        raise FileNotFoundError(f"no published version under {target}")
    return {name: _stored(spark, entry, name) for name in entry["tables"]}


def _folders(entry: dict, name: str) -> list[str]:
    return entry.get("folders", {}).get(name) or [f"{entry['dir']}/{name}"]


def _stored(spark: SparkSession, entry: dict, name: str) -> DataFrame:
    parts = [_read(spark, folder, entry.get("schemas", {}).get(name)) for folder in _folders(entry, name)]
    return reduce(DataFrame.unionByName, parts)


def _read(spark: SparkSession, path: str, schema_json: str | None) -> DataFrame:
    if schema_json is None:
        return spark.read.parquet(path)
    schema = StructType.fromJson(json.loads(schema_json))
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# Ledger-like tables: a folder per company, rows sorted by posting date
# inside each file so date-range filters skip row groups.
LEDGER_LAYOUT = {"ledger": ["company"], "purchase_values": ["company"]}
LEDGER_SORT = {"ledger": ["posting_date", "entry_no"], "purchase_values": ["posting_date", "entry_no"]}


def _counts(manifest: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows written and rejected per table; rejected rows are in a table of their own."""
    rows = {r["table_name"]: r["rows"] for r in manifest.collect()}
    return manifest.sparkSession.createDataFrame([(n, rows[n], rows.get(f"{n}_rejected", 0)) for n in names], BUILD_SCHEMA)


def _without_key(raw: DataFrame, key: str) -> DataFrame:
    """Rows of complete extract files that name no item or vendor."""
    return with_arrival(raw).filter(is_blank(key)).withColumn("reason", F.lit(f"missing {key}"))


def build_live(
    spark: SparkSession,
    items_raw: DataFrame,
    vendors_raw: DataFrame,
    locations: DataFrame,
    ledger: DataFrame,
    values: DataFrame,
    target: str,
    as_of: str = DEFAULT_AS_OF,
    years: int = 4,
    live: Sequence[str] = LIVE_COMPANIES,
) -> DataFrame:
    """Daily build of the live company: items, vendors, locations, the
    ledger and purchase values of the trailing window, a reject audit per
    ledger batch, and a manifest.  Returns rows written and rejected per
    table."""
    window = F.col("posting_date") > F.add_months(as_date(as_of), -12 * years)
    led = ledger.filter(company_of().isin(list(live)))
    val = values.filter(company_of().isin(list(live)) & (decode_entry_type("ile_entry_type") == "Purchase"))
    in_question = window | F.col("posting_date").isNull()
    tables = {
        "locations": discover_locations(locations, ledger),
        "items": upsert_items(items_raw),
        "items_rejected": _without_key(items_raw, "item_no"),
        "vendors": upsert_vendors(vendors_raw),
        "vendors_rejected": _without_key(vendors_raw, "vendor_no"),
        "ledger": load_ledger_batches(led.filter(window)),
        "ledger_rejected": refused_rows(led.filter(in_question)),
        "ledger_reject_audit": reject_audit(led),
        "purchase_values": load_purchase_values(val.filter(window)),
        "purchase_values_rejected": refused_rows(val.filter(in_question)),
    }
    manifest = publish_tables(spark, tables, target, as_of, extra={"kind": "live"}, partition_by=LEDGER_LAYOUT, sorting=LEDGER_SORT)
    return _counts(manifest, ["items", "vendors", "locations", "ledger", "purchase_values"])


def build_history(
    spark: SparkSession,
    ledger: DataFrame,
    values: DataFrame,
    target: str,
    legacy: Sequence[str] = LEGACY_COMPANIES,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Frozen build of the legacy companies' whole history: accepted ledger
    rows and purchase values, the rejected ones, and an audit per batch."""
    led = ledger.filter(company_of().isin(list(legacy)))
    val = values.filter(company_of().isin(list(legacy)) & (decode_entry_type("ile_entry_type") == "Purchase"))
    tables = {
        "ledger": load_ledger_batches(led),
        "ledger_rejected": refused_rows(led),
        "ledger_reject_audit": reject_audit(led),
        "purchase_values": load_purchase_values(val),
        "purchase_values_rejected": refused_rows(val),
    }
    manifest = publish_tables(spark, tables, target, as_of, extra={"kind": "history"}, partition_by=LEDGER_LAYOUT, sorting=LEDGER_SORT)
    return _counts(manifest, ["ledger", "purchase_values"])


CONSOLIDATED = ("items", "vendors", "locations", "ledger", "purchase_values")


def merge_live_history(
    spark: SparkSession, live_target: str, history_target: str, target: str, as_of: str = DEFAULT_AS_OF, mode: str = "merge"
) -> DataFrame:
    """Consolidate the current live and historical versions, either of which
    may be missing.

    Ledger and purchase values hold the rows of both, repeats kept; items,
    vendors and locations are the live ones, or the historical ones without
    live data.  Nothing is copied: the new version names the folders of both
    builds.  Returns the consolidated ledger.
    """
    live, history = (VersionedTable(spark, t).current() for t in (live_target, history_target))
    sides = {name: side for name, side in (("live", live), ("history", history)) if side}
    if not sides:
        raise FileNotFoundError(f"no published version under {live_target} or {history_target}")
    entry = {"dir": None, "tables": {}, "schemas": {}, "folders": {}, "sides": {}, "as_of": as_of, "kind": "merge", "mode": mode}
    for name in CONSOLIDATED:
        having = {side: version for side, version in sides.items() if name in version["tables"]}
        if name not in LEDGER_LAYOUT:
            having = dict(list(having.items())[:1])
        if having:
            entry["folders"][name] = [folder for version in having.values() for folder in _folders(version, name)]
            entry["schemas"][name] = next(iter(having.values()))["schemas"][name]
            entry["sides"][name] = {side: version["tables"][name] for side, version in having.items()}
            entry["tables"][name] = sum(entry["sides"][name].values())
    versions = VersionedTable(spark, target)
    versions.commit({**entry, "built_at": dt.datetime.now(dt.timezone.utc).isoformat()})
    return current_tables(spark, target)["ledger"].select(
        "company", "entry_no", "posting_date", "entry_type", "item_no", "location_code", "quantity"
    )


def build_rollup(
    spark: SparkSession,
    ledger: DataFrame,
    values: DataFrame,
    items: DataFrame,
    locations: DataFrame,
    target: str,
    legacy: Sequence[str] = LEGACY_COMPANIES,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Monthly demand and value summaries of the legacy companies, with
    copied masters and metadata.  Returns, per summary, the dated source
    rows used, the summary rows and their ratio."""
    led = ledger.filter(F.col("company").isin(list(legacy)))
    val = values.filter(F.col("company").isin(list(legacy)))
    tables = {
        "legacy_monthly_demand": monthly_demand(led),
        "legacy_monthly_value": monthly_value(val),
        "legacy_items": items,
        "legacy_locations": locations,
    }
    sources = {
        "legacy_monthly_demand": led.filter(F.col("posting_date").isNotNull()).count(),
        "legacy_monthly_value": val.filter(F.col("posting_date").isNotNull()).count(),
    }
    manifest = publish_tables(spark, tables, target, as_of, extra={"kind": "rollup", "source_rows": sources})
    rows = {r["table_name"]: r["rows"] for r in manifest.collect()}
    out = [
        (n, sources[n], rows[n], (sources[n] / rows[n]) if rows[n] else None)
        for n in ("legacy_monthly_demand", "legacy_monthly_value")
    ]
    return spark.createDataFrame(out, "table_name string, source_rows bigint, summary_rows bigint, compression double")


BUILD_MODES = ("historical", "live", "full", "merge")


def build_warehouse(spark: SparkSession, root: str, target: str, mode: str = "full", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build the warehouse under ``target``: ``historical`` rebuilds the
    frozen legacy tables, ``live`` the live company, ``full`` both, and
    ``merge`` neither; the other side stays as stored.  Every mode ends by
    consolidating both sides under ``<target>/combined``.

    Returns, per consolidated table, the rows from each side, and the total
    quantity or cost as a control figure.
    """
    if mode not in BUILD_MODES:
        raise ValueError(f"unknown build mode {mode!r}; expected one of {BUILD_MODES}")
    ledger, values = read_table(spark, root, "item_ledger"), read_table(spark, root, "value_entry")
    if mode in ("historical", "full"):
        build_history(spark, ledger, values, f"{target}/history", as_of=as_of)
    if mode in ("live", "full"):
        live_build_at(spark, root, f"{target}/live", as_of)
    merge_live_history(spark, f"{target}/live", f"{target}/history", f"{target}/combined", as_of, mode)
    stored, sides = current_tables(spark, f"{target}/combined"), VersionedTable(spark, f"{target}/combined").current()["sides"]
    controls = {"ledger": "quantity", "purchase_values": "cost_amount_actual"}
    rows = []
    for name, rows_by_side in sides.items():
        total = stored[name].agg(F.sum(controls[name]).cast("decimal(38,4)")).first()[0] if name in controls else None
        rows.append((name, rows_by_side.get("live", 0), rows_by_side.get("history", 0), sum(rows_by_side.values()), total))
    return spark.createDataFrame(rows, "table_name string, live_rows bigint, history_rows bigint, total_rows bigint, control_total decimal(38,4)")


def build_warehouse_job(spark: SparkSession, root: str, mode: str = "full", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build a new warehouse and summarise it."""
    return build_warehouse(spark, root, run_dir(spark, "warehouse"), mode, as_of)


def warehouse_live_build_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return live_build_at(spark, root, run_dir(spark, "warehouse_live"), as_of)


def live_build_at(spark: SparkSession, root: str, target: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run :func:`build_live` over the tables under ``root`` into ``target``."""
    return build_live(
        spark,
        read_table(spark, root, "item_master"),
        read_table(spark, root, "vendor_master"),
        read_table(spark, root, "location_master"),
        read_table(spark, root, "item_ledger"),
        read_table(spark, root, "value_entry"),
        target,
        as_of,
    )


def warehouse_history_build_job(spark: SparkSession, root: str) -> DataFrame:
    return build_history(
        spark, read_table(spark, root, "item_ledger"), read_table(spark, root, "value_entry"), run_dir(spark, "warehouse_history")
    )


def live_history_merge_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    base = run_dir(spark, "warehouse_merge")
    live_build_at(spark, root, f"{base}/live", as_of)
    build_history(spark, read_table(spark, root, "item_ledger"), read_table(spark, root, "value_entry"), f"{base}/history")
    return merge_live_history(spark, f"{base}/live", f"{base}/history", f"{base}/combined", as_of)


def monthly_history_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return build_rollup(
        spark,
        read_table(spark, root, "item_ledger"),
        read_table(spark, root, "value_entry"),
        upsert_items(read_table(spark, root, "item_master")),
        read_table(spark, root, "location_master"),
        run_dir(spark, "warehouse_rollup"),
    )


def publish_warehouse_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    tables = {
        "items": upsert_items(read_table(spark, root, "item_master")),
        "ledger": read_table(spark, root, "item_ledger"),
        "locations": read_table(spark, root, "location_master"),
    }
    return publish_tables(spark, tables, run_dir(spark, "warehouse_publish"), as_of, legacy_copies=MASTER_TABLES)


def _company_sql(col: str = "company") -> str:
    return f"(CASE WHEN coalesce(trim({col}), '') = '' THEN 'C1' ELSE {col} END)"


def _reference_sql():
    from stockwise.functions import decode_entry_type_sql, file_stamp_sql
    from stockwise.operators.masters import DISCOVER_LOCATIONS_SQL, UPSERT_ITEMS_SQL, UPSERT_VENDORS_SQL
    from stockwise.operators.inventory import MONTHLY_DEMAND_SQL, MONTHLY_VALUE_SQL

    window = f"posting_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 4 YEAR"
    blank_item = "coalesce(trim(item_no), '') = ''"
    purchase = f"{decode_entry_type_sql('ile_entry_type')} = 'Purchase'"
    live = f"{_company_sql()} = 'C1'"
    legacy = f"{_company_sql()} IN ('C2', 'C3', 'C4')"

    def complete_blank(table: str, key: str) -> str:
        return (
            f"(SELECT count(*) FROM {table} WHERE file_name NOT LIKE '%.partial'"
            f" AND {file_stamp_sql('file_name')} IS NOT NULL AND coalesce(trim({key}), '') = '')"
        )

    live_sql = f"""
SELECT 'items' AS table_name, (SELECT count(*) FROM ({UPSERT_ITEMS_SQL})) AS rows_written,
       {complete_blank('item_master', 'item_no')} AS rows_rejected
UNION ALL SELECT 'vendors', (SELECT count(*) FROM ({UPSERT_VENDORS_SQL})), {complete_blank('vendor_master', 'vendor_no')}
UNION ALL SELECT 'locations', (SELECT count(*) FROM ({DISCOVER_LOCATIONS_SQL})), 0
UNION ALL SELECT 'ledger',
       (SELECT count(*) FROM item_ledger WHERE {live} AND {window} AND NOT {blank_item}),
       (SELECT count(*) FROM item_ledger WHERE {live} AND (posting_date IS NULL OR ({window} AND {blank_item})))
UNION ALL SELECT 'purchase_values',
       (SELECT count(*) FROM value_entry WHERE {live} AND {window} AND {purchase} AND NOT {blank_item}),
       (SELECT count(*) FROM value_entry WHERE {live} AND {purchase} AND (posting_date IS NULL OR ({window} AND {blank_item})))
"""
    history_sql = f"""
SELECT 'ledger' AS table_name,
       (SELECT count(*) FROM item_ledger WHERE {legacy} AND posting_date IS NOT NULL AND NOT {blank_item}) AS rows_written,
       (SELECT count(*) FROM item_ledger WHERE {legacy} AND (posting_date IS NULL OR {blank_item})) AS rows_rejected
UNION ALL SELECT 'purchase_values',
       (SELECT count(*) FROM value_entry WHERE {legacy} AND {purchase} AND posting_date IS NOT NULL AND NOT {blank_item}),
       (SELECT count(*) FROM value_entry WHERE {legacy} AND {purchase} AND (posting_date IS NULL OR {blank_item}))
"""
    merge_sql = f"""
SELECT {_company_sql()} AS company, entry_no, posting_date, {decode_entry_type_sql('entry_type')} AS entry_type,
       item_no, location_code, quantity
FROM item_ledger
WHERE NOT {blank_item} AND posting_date IS NOT NULL AND (({live} AND {window}) OR {legacy})
"""
    legacy_raw = "company IN ('C2', 'C3', 'C4')"
    demand = MONTHLY_DEMAND_SQL.replace("WHERE posting_date IS NOT NULL", f"WHERE posting_date IS NOT NULL AND {legacy_raw}")
    value = MONTHLY_VALUE_SQL.replace("WHERE posting_date IS NOT NULL", f"WHERE posting_date IS NOT NULL AND {legacy_raw}")
    rollup_sql = f"""
WITH c AS (
  SELECT 'legacy_monthly_demand' AS table_name,
         (SELECT count(*) FROM item_ledger WHERE posting_date IS NOT NULL AND {legacy_raw}) AS source_rows,
         (SELECT count(*) FROM ({demand})) AS summary_rows
  UNION ALL
  SELECT 'legacy_monthly_value',
         (SELECT count(*) FROM value_entry WHERE posting_date IS NOT NULL AND {legacy_raw}),
         (SELECT count(*) FROM ({value}))
)
SELECT table_name, source_rows, summary_rows,
       CASE WHEN summary_rows > 0 THEN CAST(source_rows AS DOUBLE) / summary_rows END AS compression
FROM c
"""
    publish_sql = f"""
WITH c AS (
  SELECT 'items' AS table_name, (SELECT count(*) FROM ({UPSERT_ITEMS_SQL})) AS rows
  UNION ALL SELECT 'ledger', (SELECT count(*) FROM item_ledger)
  UNION ALL SELECT 'locations', (SELECT count(*) FROM location_master)
)
SELECT table_name, rows, DATE '{DEFAULT_AS_OF}' AS as_of FROM c
UNION ALL SELECT 'legacy_' || table_name, rows, DATE '{DEFAULT_AS_OF}' FROM c WHERE table_name IN ('items', 'locations')
"""
    values = f"""
SELECT {_company_sql()} AS company, cost_amount_actual FROM value_entry
WHERE {purchase} AND NOT {blank_item} AND posting_date IS NOT NULL AND (({live} AND {window}) OR {legacy})
"""
    build_sql = f"""
WITH l AS (SELECT * FROM ({live_sql})),
s AS (
  SELECT 'ledger' AS table_name, company, quantity AS figure FROM ({merge_sql})
  UNION ALL SELECT 'purchase_values', company, cost_amount_actual FROM ({values})
)
SELECT table_name, rows_written AS live_rows, CAST(0 AS BIGINT) AS history_rows, rows_written AS total_rows, CAST(NULL AS DECIMAL(38,4)) AS control_total
FROM l WHERE table_name IN ('items', 'vendors', 'locations')
UNION ALL
SELECT table_name, count(*) FILTER (WHERE company = 'C1'), count(*) FILTER (WHERE company <> 'C1'), count(*), CAST(sum(figure) AS DECIMAL(38,4))
FROM s GROUP BY 1
"""
    return live_sql, history_sql, merge_sql, rollup_sql, publish_sql, build_sql


(
    WAREHOUSE_LIVE_BUILD_SQL,
    WAREHOUSE_HISTORY_BUILD_SQL,
    LIVE_HISTORY_MERGE_SQL,
    MONTHLY_HISTORY_ROLLUP_SQL,
    PUBLISH_WAREHOUSE_SQL,
    BUILD_WAREHOUSE_SQL,
) = _reference_sql()
