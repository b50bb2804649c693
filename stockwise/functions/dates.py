"""Purchase-order date rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def promise_date(order_date: Column, expected: Column, requested: Column) -> Column:
    """The vendor's promise: the expected date when it is on or after the
    order date, else the requested date under the same test, else null.
    A null date never qualifies."""
    return F.when(expected >= order_date, expected).when(requested >= order_date, requested)


def promise_date_sql(order_date: str, expected: str, requested: str) -> str:
    return (
        f"(CASE WHEN {expected} >= {order_date} THEN {expected}"
        f" WHEN {requested} >= {order_date} THEN {requested} END)"
    )
