"""Keyed state: default parameters, last-row-wins masters and keyed
upserts of user state.

Plain Parquet has no MERGE, so a keyed upsert is expressed as an anti
join of the current state against the changed keys plus a union of the
changes; the result is written as a new version (see
``sources.storage.VersionedTable``).  Winners among several changes of a
key are chosen with ``max`` over a struct led by the order columns,
which aggregates map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Planning parameters seeded when absent: name, value, unit, note.
DEFAULT_PARAMETERS = [
    ("abc_a_threshold", "0.80", "%", "class A ends where running yearly spend passes this share"),
    ("abc_b_threshold", "0.95", "%", "class B ends at this share; the rest is class C"),
    ("order_freq_a", "10", "Days", "days of usage in one order of a class A item"),
    ("order_freq_b", "20", "Days", "days of usage in one order of a class B item"),
    ("order_freq_c", "30", "Days", "days of usage in one order of a class C item"),
    ("ss_days_a", "10", "Days", "days of usage held in reserve for class A"),
    ("ss_days_b", "15", "Days", "days of usage held in reserve for class B"),
    ("ss_days_c", "20", "Days", "days of usage held in reserve for class C"),
    ("working_days_year", "252", "Days", "turns daily usage into yearly usage"),
    ("outlier_std_dev", "2", "xStdDev", "a usage further from the mean than this many deviations is a spike"),
    ("min_order_qty_floor", "1", "Units", "no proposal orders less"),
    ("one_bin_adu_threshold", "5", "Units/Day", "slower items are stored in a single bin"),
    ("default_reorder_policy", "Fixed Reorder Qty", "", "policy of items that have none"),
    ("default_lot_accum_period", "10D", "", "demand within this period shares a lot"),
    ("default_resch_period", "20D", "", "supply within this period is moved, not ordered anew"),
    ("ile_lookback_days", "182", "Days", "usage older than this does not count"),
    ("aging_no_movement_days", "180", "Days", "stock idle for this long is aging"),
    ("aging_overstock_multiplier", "2.0", "x", "stock beyond this many years of usage is overstock"),
]
PARAMETER_SCHEMA = "name string, value string, unit string, note string"


def default_parameters(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_PARAMETERS, PARAMETER_SCHEMA)


def seed_defaults(table: DataFrame, seed: DataFrame, keys: Sequence[str], overwrite: bool = False) -> DataFrame:
    """Add seed rows to a keyed table.  Without ``overwrite`` only absent
    keys are inserted (existing rows win); with it, seed rows replace the
    rows of their keys."""
    keys = list(keys)
    if overwrite:
        return table.join(seed.select(*keys), keys, "left_anti").unionByName(seed, allowMissingColumns=True)
    return table.unionByName(seed.join(table.select(*keys), keys, "left_anti"), allowMissingColumns=True)


def last_row_wins(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` wins whole; rows
    with a blank key are dropped."""
    keys, order = list(keys), list(order)
    blank = None
    for k in keys:
        cond = F.coalesce(F.trim(F.col(k).cast("string")), F.lit("")) == ""
        blank = cond if blank is None else blank | cond
    rest = [c for c in rows.columns if c not in keys and c not in order]
    win = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    return rows.filter(~blank).groupBy(*keys).agg(win).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def merge_state(
    state: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stamp: str = "updated_at",
    at: Column | None = None,
) -> DataFrame:
    """Keyed upsert of user state.  The latest change of each key (by
    ``order``) replaces the stored row and stamps ``stamp`` with ``at``
    (default: the change's first order column); keys without changes keep
    their rows, and so do keys whose stored row was changed later.  The time
    of a change, its first order column, is stored with the row and is what
    decides; a stored row without one is judged by ``stamp``.
    Applying the same changes twice equals applying them once."""
    keys, changed = list(keys), list(order)[0]
    latest = last_row_wins(changes, keys, order)
    stamped = latest.withColumn(stamp, at if at is not None else F.col(changed))
    times = [F.col(c) for c in (changed, stamp) if c in state.columns]
    if times:
        stored = state.groupBy(*keys).agg(F.max(F.coalesce(*times)).alias("_stored"))
        stamped = stamped.join(stored, keys, "left").filter(F.col("_stored").isNull() | (F.col("_stored") <= F.col(changed))).drop("_stored")
    kept = state.join(stamped.select(*keys), keys, "left_anti")
    return kept.unionByName(stamped, allowMissingColumns=True)


@dataclass(frozen=True)
class PlanningParameters:
    """What steers planning; see ``DEFAULT_PARAMETERS`` for each one's meaning."""

    abc_a_threshold: float = 0.80
    abc_b_threshold: float = 0.95
    order_freq_a: int = 10
    order_freq_b: int = 20
    order_freq_c: int = 30
    ss_days_a: int = 10
    ss_days_b: int = 15
    ss_days_c: int = 20
    working_days_year: int = 252
    outlier_std_dev: float = 2.0
    min_order_qty_floor: float = 1.0
    one_bin_adu_threshold: float = 5.0
    ile_lookback_days: int = 182
    aging_no_movement_days: int = 180
    aging_overstock_multiplier: float = 2.0

    @property
    def working_days_looked_back(self) -> float:
        return self.ile_lookback_days * self.working_days_year / 365

    def to_table(self, spark: SparkSession) -> DataFrame:
        """The parameters as name and value, to store with what they produced."""
        return spark.createDataFrame([(name, str(value)) for name, value in asdict(self).items()], "name string, value string")

    @classmethod
    def from_table(cls, table: DataFrame) -> "PlanningParameters":
        """Collect the (small, keyed) parameters table; unknown names are
        ignored and missing ones keep their defaults."""
        fields = cls.__dataclass_fields__
        values = {}
        for row in table.filter(F.col("name").isin(list(fields))).select("name", "value").collect():
            kind = fields[row["name"]].type
            values[row["name"]] = int(float(row["value"])) if kind in (int, "int") else float(row["value"])
        return cls(**values)
