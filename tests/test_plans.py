"""Physical plans of every report: no cartesian or nested-loop joins, no
Python evaluation, and no window over all rows in one partition."""

import importlib
import inspect
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

MODULES = [
    "operators.inventory", "operators.extracts", "operators.purchasing", "operators.spend", "operators.masters",
    "operators.backlog", "operators.planning", "operators.quality",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]
# A window fed by a single-partition exchange holds every row in one task.
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\n\s*\+- Sort .*\n\s*\+- Exchange SinglePartition")


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"stockwise.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__ and not name.startswith("_"):
                out.append((name, fn))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_sees_an_unpartitioned_window(spark):
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert UNPARTITIONED_WINDOW.search(_plan(df))


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_plan_is_distributed(spark, data_dir, name, fn):
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)
    assert not UNPARTITIONED_WINDOW.search(plan), name


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.fixture
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_scans_read_only_needed_columns(spark, data_dir, full_metadata):
    from stockwise.operators import inventory

    (scan,) = _scans(_plan(inventory.quantity_on_hand_job(spark, f"{data_dir}/sf0.001")))
    schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == ["item_no", "location_code", "quantity"]


def test_date_and_company_filters_reach_the_scan(spark, data_dir, full_metadata):
    from stockwise.operators import extracts, spend

    root = f"{data_dir}/sf0.001"
    (scan,) = _scans(_plan(extracts.ledger_window_extract_job(spark, root)))
    assert "GreaterThan(posting_date" in scan and "EqualTo(company" in scan
    (scan,) = _scans(_plan(spend.ledger_purchase_spend_job(spark, root)))
    assert "GreaterThanOrEqual(posting_date" in scan and "LessThanOrEqual(posting_date" in scan
