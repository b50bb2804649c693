"""Incremental ledger extraction above a stored checkpoint.

Per company, the checkpoint is the largest ``entry_no`` already
extracted.  A run extracts the rows above it in key batches: one scan of
the ledger writes every batch to a staging folder, then each batch is renamed to its final name, and
only then is the checkpoint advanced by creating a new marker file.  A
run stopped at any
point resumes from the last committed batch: a batch that was renamed
but not yet checkpointed is found under its final name and kept, so
every qualifying row is extracted exactly as many times as it appears.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.session import run_dir
from stockwise.sources import read_table
from stockwise.sources.storage import exists, list_names, rename, write_text

EXTRACT_COLUMNS = [
    "company",
    "entry_no",
    "posting_date",
    "entry_type",
    "document_no",
    "item_no",
    "location_code",
    "quantity",
]


class KeyCheckpoint:
    """Largest extracted key per company, one marker file per commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def get(self, company: str) -> int:
        marks = [n for n in list_names(self.spark, f"{self.root}/{company}") if n.endswith(".done")]
        return max((int(n[: -len(".done")]) for n in marks), default=0)

    def advance(self, company: str, key: int) -> None:
        path = f"{self.root}/{company}/{key:020d}.done"
        if not exists(self.spark, path):
            write_text(self.spark, path, str(key))


def _batch_name(lo: int, hi: int) -> str:
    return f"batch={lo + 1:020d}-{hi:020d}"


def landed_top(spark: SparkSession, out_dir: str, company: str) -> int:
    """Largest key of the company's landed batches.  A run may have stopped
    after it landed a batch and before it moved the checkpoint."""
    folder = f"{out_dir}/company={company}"
    names = list_names(spark, folder) if exists(spark, folder) else []
    return max((int(n.rsplit("-", 1)[1]) for n in names if n.startswith("batch=")), default=0)


def extract_increment(
    spark: SparkSession,
    ledger: DataFrame,
    out_dir: str,
    checkpoint: KeyCheckpoint,
    batch_size: int = 10_000_000,
) -> list[str]:
    """Extract rows above each company's checkpoint; returns the batch
    folders committed by this run.

    A batch is a range of ``batch_size`` entry numbers, or a longer one where
    numbers are sparse, so that the number of batches follows that of the rows
    and not the gaps between their keys.  One distributed write tags every
    pending row with its batch, so the ledger is scanned alike however many
    batches there are.  Batches are then committed in key order: renamed from
    staging to their final name, and only then recorded in the checkpoint.
    After an interruption, the next run goes on from the checkpoint.
    """
    tops = {r["company"]: r["top"] for r in ledger.groupBy("company").agg(F.max("entry_no").alias("top")).collect()}
    marks = {}
    for c in tops:
        recorded, landed = checkpoint.get(c), landed_top(spark, out_dir, c)
        if landed > recorded:
            checkpoint.advance(c, landed)
        marks[c] = max(recorded, landed)
    pending = {c: marks[c] for c in tops if marks[c] < tops[c]}
    if not pending:
        return []
    # One plain term for each company, which Spark pushes down to the scan.
    above = ledger.filter(reduce(or_, ((F.col("company") == c) & (F.col("entry_no") > m) for c, m in pending.items())))
    widths = {}
    for r in above.groupBy("company").count().collect():
        span, batches = tops[r["company"]] - pending[r["company"]], -(-r["count"] // batch_size)
        widths[r["company"]] = max(batch_size, -(-span // batches))

    def of_company(values: dict[str, int]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for c in pending for x in (c, values[c])]), F.col("company")).cast("long")

    rows = above.select(
        "*",
        F.col("company").alias("_company"),
        F.call_function("div", F.col("entry_no") - of_company(pending) - 1, of_company(widths)).alias("_batch"),
    )
    staging = f"{out_dir}/_staging/{uuid.uuid4().hex}"
    rows.sortWithinPartitions("_company", "_batch", "entry_no").write.partitionBy("_company", "_batch").parquet(staging)
    done: list[str] = []
    for company, cdir in sorted((unquote(n.split("=", 1)[1]), n) for n in list_names(spark, staging) if n.startswith("_company=")):
        folders = [n for n in list_names(spark, f"{staging}/{cdir}") if n.startswith("_batch=")]
        for batch, bdir in sorted((int(n.split("=", 1)[1]), n) for n in folders):
            lo = pending[company] + batch * widths[company]
            hi = min(lo + widths[company], tops[company])
            final = f"{out_dir}/company={company}/{_batch_name(lo, hi)}"
            rename(spark, f"{staging}/{cdir}/{bdir}", final)
            done.append(final)
            checkpoint.advance(company, hi)
    return done


def read_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        schema = "company string, entry_no bigint, posting_date date, entry_type string, document_no string," \
                 " item_no string, location_code string, quantity decimal(18,4)"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths).select(*EXTRACT_COLUMNS)


def incremental_ledger_extract_job(
    spark: SparkSession, root: str, batch_size: int = 10_000_000, state_dir: str | None = None
) -> DataFrame:
    """Ledger rows not yet extracted, in key batches: those above the
    checkpoint in ``state_dir``, or the whole ledger without one."""
    base = state_dir or run_dir(spark, "incremental_ledger")
    ledger = read_table(spark, root, "item_ledger")
    paths = extract_increment(spark, ledger, f"{base}/out", KeyCheckpoint(spark, f"{base}/checkpoint"), batch_size)
    return read_batches(spark, paths)


INCREMENTAL_LEDGER_EXTRACT_SQL = """
SELECT company, entry_no, posting_date, entry_type, document_no, item_no, location_code, quantity FROM item_ledger
"""
