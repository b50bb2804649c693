"""Dated extract files, published only once complete.

An extract is written per company as ``<Entity>_<company>_<yyyyMMdd>.csv``
(a folder of CSV part files, as every distributed writer produces).  All
companies are written by one partitioned write into a staging folder
whose name ends ``.partial``; each company's folder is then renamed to
its final name.  Readers of landed extracts skip ``.partial`` names, so
they never see an unfinished file; an interrupted run leaves only its
staging folder, and a restart writes a fresh one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from stockwise import DEFAULT_AS_OF
from stockwise.session import run_dir
from stockwise.sources import read_table
from stockwise.sources.extract_files import NO_NULL_TEXT
from stockwise.sources.storage import exists, list_names, partition_value, rename

PART = "_company_part"
DEFAULT_COMPANY = "C1"
NO_COMPANY = "none"


def export_dated(
    df: DataFrame,
    entity: str,
    out_dir: str,
    as_of: str = DEFAULT_AS_OF,
    company_col: str | None = "company",
) -> DataFrame:
    """Write ``df`` as one dated CSV extract per company under ``out_dir``.

    Returns (company, file_name, rows), counted in the written files.
    Frames without a company column are extracted for the live company;
    rows with a blank company get a file named for ``NO_COMPANY``.  A
    rerun on the same day replaces the day's files: the earlier one is
    kept under a name that ends ``.replaced``, which no reader takes.
    """
    spark = df.sparkSession
    stamp = dt.date.fromisoformat(as_of).strftime("%Y%m%d")
    company = F.col(company_col) if company_col and company_col in df.columns else F.lit(DEFAULT_COMPANY)
    tagged = df.withColumn(PART, company)
    staging = f"{out_dir}/{entity}_{stamp}_{uuid.uuid4().hex}.partial"
    (
        tagged.write.partitionBy(PART)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    out = []
    for folder in list_names(spark, staging):
        if not folder.startswith(f"{PART}="):
            continue
        comp = partition_value(folder)
        name = f"{entity}_{NO_COMPANY if comp is None else quote(comp, safe=' ')}_{stamp}.csv"
        rows = _csv_reader(spark).csv(f"{staging}/{folder}").count()
        if exists(spark, f"{out_dir}/{name}"):
            rename(spark, f"{out_dir}/{name}", f"{out_dir}/{name}.{uuid.uuid4().hex}.replaced")
        if not rename(spark, f"{staging}/{folder}", f"{out_dir}/{name}"):
            raise FileExistsError(f"{out_dir}/{name} was published by another run meanwhile")
        out.append((comp, name, rows))
    return spark.createDataFrame(out, "company string, file_name string, rows bigint")


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", NO_NULL_TEXT)


def read_landed(spark: SparkSession, out_dir: str, entity: str) -> DataFrame:
    """Read every complete landed file of ``entity`` (never ``.partial``)."""
    names = [n for n in list_names(spark, out_dir) if n.startswith(f"{entity}_") and n.endswith(".csv")]
    paths = [f"{out_dir}/{n}" for n in names]
    rows = _csv_reader(spark).csv(paths)
    return rows.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+\.csv)/[^/]*$", 1))


def dated_extract_export_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return export_dated(read_table(spark, root, "item_ledger"), "ItemLedgerEntries", run_dir(spark, "landing"), as_of)


# Landed entity -> file entity name.
LANDING_ENTITIES = {
    "ledger": "ItemLedgerEntries",
    "values": "ValueEntries",
    "po_lines": "PurchaseLines",
    "returns": "ReturnShipments",
    "lead_times": "ObservedLeadTimes",
    "sales_lines": "SalesLines",
}


def erp_extract_landing(spark: SparkSession, root: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Extract every entity for each company to dated landing files."""
    from stockwise.operators.extracts import ledger_window_extract, sales_line_amounts, value_window_extract
    from stockwise.operators.purchasing import observed_lead_times, po_line_status, vendor_returns

    extracts = {
        "ledger": ledger_window_extract(read_table(spark, root, "item_ledger"), as_of),
        "values": value_window_extract(read_table(spark, root, "value_entry"), as_of),
        "po_lines": po_line_status(read_table(spark, root, "purchase_header"), read_table(spark, root, "purchase_line"), as_of),
        "returns": vendor_returns(read_table(spark, root, "receipt_line"), as_of),
        "lead_times": observed_lead_times(read_table(spark, root, "receipt_line"), read_table(spark, root, "po_archive"), as_of),
        "sales_lines": sales_line_amounts(read_table(spark, root, "sales_line"), as_of),
    }
    out = None
    for entity, df in extracts.items():
        files = export_dated(df, LANDING_ENTITIES[entity], out_dir, as_of).select(
            F.lit(entity).alias("entity"), "company", "file_name", "rows"
        )
        out = files if out is None else out.unionByName(files)
    return out


def erp_extract_landing_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return erp_extract_landing(spark, root, run_dir(spark, "erp_landing"), as_of)


def _reference_sql():
    from stockwise.operators.extracts import LEDGER_WINDOW_EXTRACT_SQL, SALES_LINE_AMOUNTS_SQL, VALUE_WINDOW_EXTRACT_SQL
    from stockwise.operators.purchasing import OBSERVED_LEAD_TIMES_SQL, PO_LINE_STATUS_SQL, VENDOR_RETURNS_SQL

    stamp = DEFAULT_AS_OF.replace("-", "")
    export = f"""
SELECT company, 'ItemLedgerEntries_' || company || '_{stamp}.csv' AS file_name, count(*) AS rows
FROM item_ledger GROUP BY company
"""
    parts = []
    for entity, sql, has_company in (
        ("ledger", LEDGER_WINDOW_EXTRACT_SQL, True),
        ("values", VALUE_WINDOW_EXTRACT_SQL, True),
        ("po_lines", PO_LINE_STATUS_SQL, False),
        ("returns", VENDOR_RETURNS_SQL, False),
        ("lead_times", OBSERVED_LEAD_TIMES_SQL, False),
        ("sales_lines", SALES_LINE_AMOUNTS_SQL, False),
    ):
        comp = "company" if has_company else "'C1'"
        parts.append(
            f"SELECT '{entity}' AS entity, {comp} AS company,"
            f" '{LANDING_ENTITIES[entity]}_' || {comp} || '_{stamp}.csv' AS file_name, count(*) AS rows"
            f" FROM ({sql}) GROUP BY ALL"
        )
    return export, "\nUNION ALL\n".join(parts)


DATED_EXTRACT_EXPORT_SQL, ERP_EXTRACT_LANDING_SQL = _reference_sql()
