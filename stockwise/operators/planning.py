"""Inventory planning: usage, demand spikes, ABC and XYZ classes, safety
stock, replenishment, and aging or overstocked stock.

Several formulas here are this library's design: the usage divisor,
the outlier rule, the ABC share rule, the XYZ coefficient of variation
and the replenishment arithmetic.  Every limit and number of days comes
from ``PlanningParameters``, which each step takes.

Usage is first added up by (item, location), type and quantity.  Rows of
equal quantity are outliers or not together, so statistics and totals need
these sums only, and a hot item's ledger rows never travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwise import DEFAULT_AS_OF
from stockwise.functions import decode_entry_type, decode_entry_type_sql
from stockwise.operators.extracts import as_date
from stockwise.operators.masters import UPSERT_ITEMS_SQL, pack_sizes, upsert_items
from stockwise.operators.ranking import segmented_rank
from stockwise.operators.state import PlanningParameters
from stockwise.sources import read_table

QTY = DecimalType(38, 4)
EXT = DecimalType(38, 8)

# Usage entry types: sales, and manufacturing consumption.
USAGE_TYPES = ["Sale", "Consumption", "Assembly Consumption"]
DEFAULTS = PlanningParameters()
LOOKBACK_DAYS = DEFAULTS.ile_lookback_days
# ADU divisor: the lookback expressed in working days.
ADU_DIVISOR = DEFAULTS.working_days_looked_back
# Coefficient-of-variation limits of classes X and Y.
XYZ_LIMITS = (0.5, 1.0)
DEFAULT_LEAD_DAYS = 5

PAIR = ["item_no", "location_code"]


def pair_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on (item, location) with a null location matching null."""
    r = right.withColumnRenamed("item_no", "_ri").withColumnRenamed("location_code", "_rl")
    cond = (left["item_no"] == r["_ri"]) & left["location_code"].eqNullSafe(r["_rl"])
    return left.join(r, cond, how).drop("_ri", "_rl")


def usage_rows(ledger: DataFrame, start: Column, end: Column) -> DataFrame:
    """Sale and consumption rows posted in (start, end], usage = −quantity."""
    decoded = decode_entry_type("entry_type")
    return ledger.filter(
        decoded.isin(USAGE_TYPES)
        & (F.col("posting_date") > start)
        & (F.col("posting_date") <= end)
        & F.col("quantity").isNotNull()
    ).select(
        "entry_no",
        "company",
        "item_no",
        "location_code",
        "posting_date",
        "document_no",
        "source_no",
        "quantity",
        decoded.alias("entry_type"),
        (-F.col("quantity")).alias("usage_qty"),
        (-F.col("quantity")).cast("double").alias("usage"),
    )


def lookback_usage(ledger: DataFrame, as_of: str = DEFAULT_AS_OF, parameters: PlanningParameters = DEFAULTS) -> DataFrame:
    asof = as_date(as_of)
    return usage_rows(ledger, F.date_sub(asof, parameters.ile_lookback_days), asof)


def exact_mean_and_deviation(qty: str, n: str = "_n", s1: str = "_s1", s2: str = "_s2"):
    """Aggregates and expressions for the mean and sample deviation of a
    decimal column, from its exact count, sum and sum of squares.  The
    sums are decimal, so the result does not depend on the order Spark
    adds rows in, i.e. on partitioning."""
    aggs = [
        F.count(F.col(qty)).alias(n),
        F.sum(qty).alias(s1),
        F.sum(F.col(qty) * F.col(qty)).alias(s2),
    ]
    mean = F.col(s1).cast("double") / F.col(n)
    var = (F.col(s2) * F.col(n) - F.col(s1) * F.col(s1)).cast("double") / (F.col(n) * (F.col(n) - 1))
    std = F.when(F.col(n) > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
    return aggs, mean, std


def usage_by_quantity(usage: DataFrame, parameters: PlanningParameters = DEFAULTS) -> DataFrame:
    """Usage rows added up by pair, type and quantity, with their pair's mean,
    sample deviation and outlier flag."""
    aggs, mean, std = exact_mean_and_deviation("usage_qty")
    same = usage.groupBy(*PAIR, "entry_type", "usage_qty").agg(*aggs, F.max("posting_date").alias("date_last"))
    stats = same.groupBy(*PAIR).agg(*[F.sum(c).alias(c) for c in ("_n", "_s1", "_s2")])
    j = pair_join(same, stats.select(*PAIR, mean.alias("item_mean"), std.alias("item_std_dev")))
    sigma = F.col("item_std_dev")
    outlier = (sigma > 0) & (F.abs(F.col("usage_qty").cast("double") - F.col("item_mean")) > parameters.outlier_std_dev * sigma)
    return j.withColumn("outlier", F.coalesce(outlier, F.lit(False)))


def daily_usage(ledger: DataFrame, as_of: str = DEFAULT_AS_OF, parameters: PlanningParameters = DEFAULTS) -> DataFrame:
    """Average daily usage per (item, location) over the lookback, without
    outliers, and split into sales and manufacturing."""
    rows = usage_by_quantity(lookback_usage(ledger, as_of, parameters), parameters)
    kept = F.when(~F.col("outlier"), F.col("_s1"))
    sale = F.col("entry_type") == "Sale"
    days = parameters.working_days_looked_back

    def total(c):
        return F.coalesce(F.sum(c).cast("double"), F.lit(0.0))

    return rows.groupBy(*PAIR).agg(
        (total(kept) / days).alias("adu"),
        F.first("item_std_dev").alias("std_dev"),
        (total(F.when(sale, kept)) / days).alias("adu_sales"),
        (total(F.when(~sale, kept)) / days).alias("adu_mfg"),
        F.sum("_n").alias("tx_count"),
        F.coalesce(F.sum(F.when(F.col("outlier"), F.col("_n"))), F.lit(0)).alias("outliers_excluded"),
        total(kept).alias("total_qty_used"),
        F.max("date_last").alias("date_last"),
    )


def demand_spikes(ledger: DataFrame, sales: DataFrame, as_of: str = DEFAULT_AS_OF, parameters: PlanningParameters = DEFAULTS) -> DataFrame:
    """Usage transactions further above their pair's mean than outliers may
    be; Sale rows carry the customer's name."""
    usage = lookback_usage(ledger, as_of, parameters)
    z = (F.col("usage_qty").cast("double") - F.col("item_mean")) / F.col("item_std_dev")
    high = usage_by_quantity(usage, parameters).filter((F.col("item_std_dev") > 0) & (z > parameters.outlier_std_dev))
    high = high.select(*PAIR, F.col("entry_type").alias("_type"), F.col("usage_qty").alias("_qty"), "item_mean", "item_std_dev", z.alias("z_score"))
    spikes = pair_join(usage, high).filter((F.col("entry_type") == F.col("_type")) & (F.col("usage_qty") == F.col("_qty")))
    names = sales.groupBy("customer_no").agg(F.min("customer_name").alias("name"))
    j = spikes.join(
        names,
        (F.col("entry_type") == "Sale") & (F.trim(F.col("source_no")) == F.col("customer_no")),
        "left",
    )
    return j.select(
        "entry_no",
        "company",
        "item_no",
        "location_code",
        "posting_date",
        "document_no",
        "quantity",
        "item_mean",
        "item_std_dev",
        "z_score",
        F.col("name").alias("customer_name"),
    )


def spike_drilldown(spikes: DataFrame, sales: DataFrame) -> DataFrame:
    """Each spike with the sales order shipped under its document: lines
    are aggregated per (shipment, item) before the join, so a spike row
    never multiplies."""
    shipped = (
        sales.filter(F.col("shipment_no").isNotNull())
        .groupBy(F.trim("shipment_no").alias("ship_no"), F.col("item_no").alias("ship_item"))
        .agg(
            F.min(F.trim("document_no")).alias("so_no"),
            F.sum(F.col("quantity") - F.coalesce("outstanding_quantity", F.lit(0))).cast(QTY).alias("shipped_qty"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    j = spikes.join(
        shipped,
        (F.trim(F.col("document_no")) == F.col("ship_no")) & (F.col("item_no") == F.col("ship_item")),
        "left",
    )
    return j.select("entry_no", "document_no", "item_no", "so_no", "shipped_qty", F.coalesce("lines", F.lit(0)).alias("lines"))


def abc_classes(usage: DataFrame, items: DataFrame, parameters: PlanningParameters = DEFAULTS) -> DataFrame:
    """ABC class per (item, location) by annualized spend.

    The share accumulated before an item (ranked by spend, then item)
    decides its class: by default A below 80%, B below 95%, else C.  The running
    sum is a distributed segmented scan, so a location with very many
    items spans many tasks.
    """
    cost = items.select(F.col("item_no").alias("_ci"), "unit_cost")
    j = usage.join(cost, usage["item_no"] == cost["_ci"], "left")
    spend = F.col("adu") * parameters.working_days_year * F.coalesce(F.col("unit_cost").cast("double"), F.lit(0.0))
    rows = j.select("item_no", "location_code", "adu", spend.alias("annualized_spend"))
    ranked = segmented_rank(
        rows,
        ["location_code"],
        [F.desc("annualized_spend"), F.asc("item_no")],
        "abc_rank",
        value="annualized_spend",
        before_name="spend_before",
    )
    totals = rows.groupBy("location_code").agg(F.sum("annualized_spend").alias("_total"))
    k = ranked.join(totals, ranked["location_code"].eqNullSafe(totals["location_code"])).drop(totals["location_code"])
    share = F.col("spend_before") / F.col("_total")
    cls = (
        F.when(F.col("_total") == 0, F.lit("C"))
        .when(share < parameters.abc_a_threshold, F.lit("A"))
        .when(share < parameters.abc_b_threshold, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return k.select("item_no", "location_code", "annualized_spend", "abc_rank", cls.alias("abc_class"), "adu")


def xyz_classes(ledger: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """XYZ class from the coefficient of variation of 12 zero-filled
    monthly usage totals.

    Zero-filling needs no generated rows: with n = 12, the mean and the
    sample variance follow from the sum and the sum of squares of the
    months that have usage, computed exactly in decimal.
    """
    asof = as_date(as_of)
    start = F.add_months(F.trunc(asof, "month"), -11)
    rows = usage_rows(ledger, F.date_sub(start, 1), asof)
    monthly = rows.groupBy(*PAIR, F.trunc("posting_date", "month").alias("m")).agg(
        (-F.sum("quantity")).cast(QTY).alias("u")
    )
    sums = monthly.groupBy(*PAIR).agg(
        F.sum("u").cast(QTY).alias("s1"), F.sum(F.col("u") * F.col("u")).cast(DecimalType(38, 8)).alias("s2")
    )
    n = 12
    mean = F.col("s1").cast("double") / n
    var = ((F.col("s2") * n - F.col("s1") * F.col("s1")).cast("double")) / (n * (n - 1))
    cov = F.sqrt(F.greatest(var, F.lit(0.0))) / mean
    out = sums.select(*PAIR, F.when(mean > 0, cov).alias("cov"))
    cls = (
        F.when(F.col("cov").isNull(), F.lit("Z"))
        .when(F.col("cov") <= XYZ_LIMITS[0], F.lit("X"))
        .when(F.col("cov") <= XYZ_LIMITS[1], F.lit("Y"))
        .otherwise(F.lit("Z"))
    )
    return out.select(*PAIR, "cov", cls.alias("xyz_class"))


def _by_class(a: float, b: float, c: float) -> Column:
    return F.when(F.col("abc_class") == "A", F.lit(a)).when(F.col("abc_class") == "B", F.lit(b)).when(F.col("abc_class") == "C", F.lit(c))


def safety_stock(abc: DataFrame, parameters: PlanningParameters = DEFAULTS) -> DataFrame:
    """Safety stock as days of average usage by ABC class (method
    ``days``)."""
    days = _by_class(parameters.ss_days_a, parameters.ss_days_b, parameters.ss_days_c)
    return abc.select(
        *PAIR, "abc_class", days.cast("int").alias("ss_days"), (F.col("adu") * days).cast("double").alias("safety_stock"), "adu"
    )


# Default service level when no target is given for an ABC x XYZ cell.
DEFAULT_SERVICE_LEVEL = 0.95

# Target service levels by ABC and XYZ class.
SERVICE_LEVELS = {
    ("A", "X"): 0.98, ("A", "Y"): 0.97, ("A", "Z"): 0.95,
    ("B", "X"): 0.96, ("B", "Y"): 0.94, ("B", "Z"): 0.92,
    ("C", "X"): 0.92, ("C", "Y"): 0.90,
}


def service_level_safety_stock(
    abc: DataFrame,
    xyz: DataFrame,
    ledger: DataFrame,
    items: DataFrame,
    levels: dict[tuple[str, str], float] | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Safety stock by service level: z × σ × √lead time.

    z comes from the target service level of the item's (ABC, XYZ) cell
    (default 0.95); σ is the sample deviation of daily usage totals over
    the lookback with days without usage as 0 (computed from the sum and
    the sum of squares, so no days are generated); the lead time is the
    item's ``nD`` lead time, else the default.  The z table has at most
    nine entries and travels as a literal map.
    """
    from statistics import NormalDist

    levels = levels or {}
    cells = [(a, x) for a in "ABC" for x in "XYZ"]
    z_pairs = []
    for a, x in cells:
        z_pairs += [F.lit(f"{a}{x}"), F.lit(NormalDist().inv_cdf(levels.get((a, x), DEFAULT_SERVICE_LEVEL)))]
    z_map = F.create_map(*z_pairs)
    level_map = F.create_map(*[F.lit(v) for a, x in cells for v in (f"{a}{x}", levels.get((a, x), DEFAULT_SERVICE_LEVEL))])
    daily = (
        lookback_usage(ledger, as_of)
        .groupBy(*PAIR, "posting_date")
        .agg(F.sum("usage_qty").alias("u"))
        .groupBy(*PAIR)
        .agg(F.sum("u").alias("s1"), F.sum(F.col("u") * F.col("u")).alias("s2"))
    )
    n = LOOKBACK_DAYS
    var = (F.col("s2") * n - F.col("s1") * F.col("s1")).cast("double") / (n * (n - 1))
    sigma = F.sqrt(F.greatest(var, F.lit(0.0)))
    lead = items.select(
        F.col("item_no").alias("_li"),
        F.regexp_extract(F.trim(F.col("lead_time_calc")), r"^([0-9]+)D$", 1).try_cast("int").alias("_lt"),
    )
    j = pair_join(abc.select(*PAIR, "abc_class"), xyz.select(*PAIR, "xyz_class"), "left")
    j = pair_join(j, daily, "left").join(lead, F.col("item_no") == F.col("_li"), "left")
    lead_days = F.when(F.col("_lt") > 0, F.col("_lt")).otherwise(F.lit(DEFAULT_LEAD_DAYS))
    cell = F.concat(F.col("abc_class"), F.coalesce("xyz_class", F.lit("Z")))
    z = F.element_at(z_map, cell)
    return j.select(
        *PAIR,
        "abc_class",
        F.coalesce("xyz_class", F.lit("Z")).alias("xyz_class"),
        F.element_at(level_map, cell).alias("service_level"),
        z.alias("z"),
        F.coalesce(sigma, F.lit(0.0)).alias("daily_std_dev"),
        lead_days.cast("int").alias("lead_days"),
        (z * F.coalesce(sigma, F.lit(0.0)) * F.sqrt(lead_days)).alias("safety_stock"),
    )


def replenishment_plan(
    safety: DataFrame, items: DataFrame, parameters: PlanningParameters = DEFAULTS, packs: DataFrame | None = None
) -> DataFrame:
    """Reorder point, order quantity (whole packs, at least the floor),
    maximum and bin system per (item, location).  ``packs`` has item_no and
    pack, by default the items' own order multiples."""
    lead = items.select(
        F.col("item_no").alias("_li"),
        F.regexp_extract(F.trim(F.col("lead_time_calc")), r"^([0-9]+)D$", 1).alias("_lt"),
    )
    packs = (pack_sizes(items) if packs is None else packs).select(F.col("item_no").alias("_pi"), "pack")
    j = safety.join(lead, safety["item_no"] == lead["_li"], "left").join(packs, F.col("item_no") == F.col("_pi"), "left")
    n = F.col("_lt").try_cast("int")
    lead_days = F.when(n > 0, n).otherwise(F.lit(DEFAULT_LEAD_DAYS))
    cycle = _by_class(parameters.order_freq_a, parameters.order_freq_b, parameters.order_freq_c)
    pack = F.coalesce(F.col("pack").cast("double"), F.lit(1.0))
    rop = F.col("adu") * lead_days + F.col("safety_stock")
    qty = F.greatest(F.ceil(F.col("adu") * cycle / pack) * pack, F.lit(float(parameters.min_order_qty_floor)))
    return j.select(
        *PAIR,
        lead_days.cast("int").alias("lead_days"),
        rop.cast("double").alias("reorder_point"),
        qty.cast("double").alias("order_qty"),
        (rop + qty).cast("double").alias("max_qty"),
        F.when(F.col("adu") <= parameters.one_bin_adu_threshold, F.lit("1-bin")).otherwise(F.lit("2-bin")).alias("system_type"),
    )


# Stocking recommendations.
ADVICE_DO_NOT_STOCK = "Do not stock"
ADVICE_CONTRACT = "Stock (contract)"
ADVICE_STOCK = "Stock"
ADVICE_NO_DEMAND = "Review (no usage)"


def stocking_advice(pairs: DataFrame, usage: DataFrame, supplement: DataFrame) -> DataFrame:
    """Whether to stock each (item, location) of ``pairs``, and why.

    A manual override wins; its first letter alone is written large, so that
    spellings agree.  Then items that are drop-shipped only or have no space
    are not stocked, those under a customer contract are, and else usage
    decides.  ``flags`` lists what is known of the item that speaks for care.
    ``supplement`` has a row per item; facts it lacks count as not set.  (This
    library's rule.)
    """
    facts = supplement.select(
        F.col("item_no").alias("_si"), "returnable", "non_cancellable", "customer_contract", "drop_ship_only",
        (~F.col("space_available")).alias("no_space"), "customer_count", F.trim("stocking_override").alias("_override"),
    )
    j = pair_join(pairs.select(*PAIR).distinct(), usage.select(*PAIR, "adu"), "left").join(facts, F.col("item_no") == F.col("_si"), "left")

    def is_set(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    override = F.concat(F.upper(F.substring("_override", 1, 1)), F.lower(F.expr("substring(_override, 2)")))
    advice = (
        F.when(F.coalesce("_override", F.lit("")) != "", override)
        .when(is_set("drop_ship_only") | is_set("no_space"), F.lit(ADVICE_DO_NOT_STOCK))
        .when(is_set("customer_contract"), F.lit(ADVICE_CONTRACT))
        .when(F.col("adu") > 0, F.lit(ADVICE_STOCK))
        .otherwise(F.lit(ADVICE_NO_DEMAND))
    )
    flags = [F.when(~F.coalesce("returnable", F.lit(True)), F.lit("not_returnable"))]
    flags += [F.when(is_set(c), F.lit(c)) for c in ("non_cancellable", "customer_contract", "drop_ship_only", "no_space")]
    return j.select(
        *PAIR, F.coalesce("adu", F.lit(0.0)).alias("adu"), advice.alias("recommendation"),
        F.array_join(F.array_compact(F.array(*flags)), ",").alias("flags"), F.coalesce("customer_count", F.lit(0)).alias("customer_count"),
    )


def aging_overstock(
    ledger: DataFrame, usage: DataFrame, as_of: str = DEFAULT_AS_OF, parameters: PlanningParameters = DEFAULTS
) -> DataFrame:
    """Positive stock, flagged when idle for long (by default 180 days) or
    above a multiple of annual usage (by default twice).

    Balance and last movement come from one aggregate over the ledger.
    Stock with no usage is overstock with a null ratio.
    """
    pairs = ledger.groupBy(*PAIR).agg(
        F.sum("quantity").cast(QTY).alias("qty_on_hand"), F.max("posting_date").alias("date_last_movement")
    ).filter(F.col("qty_on_hand") > 0)
    annual = usage.select(*PAIR, (F.col("adu") * parameters.working_days_year).alias("annual"))
    j = pair_join(pairs, annual, "left")
    a = F.coalesce(F.col("annual"), F.lit(0.0))
    qty = F.col("qty_on_hand").cast("double")
    days = F.datediff(as_date(as_of), F.col("date_last_movement"))
    return j.select(
        *PAIR,
        "qty_on_hand",
        "date_last_movement",
        days.alias("days_idle"),
        (days >= parameters.aging_no_movement_days).alias("aging_flag"),
        F.when(a != 0, qty / a).alias("overstock_ratio"),
        ((a == 0) | (qty > parameters.aging_overstock_multiplier * a)).alias("overstock_flag"),
    )


def dead_stock_value(flags: DataFrame, items: DataFrame) -> DataFrame:
    """Per location: count and value (at item unit cost) of aging and of
    overstocked stock; locations with nothing flagged are left out."""
    cost = items.select(F.col("item_no").alias("_ci"), "unit_cost")
    j = flags.join(cost, flags["item_no"] == cost["_ci"], "left")
    value = F.col("qty_on_hand") * F.coalesce("unit_cost", F.lit(0))
    aging = F.coalesce("aging_flag", F.lit(False))
    over = F.coalesce("overstock_flag", F.lit(False))
    return (
        j.filter(aging | over)
        .groupBy("location_code")
        .agg(
            F.count_if(aging).alias("aging_items"),
            F.coalesce(F.sum(F.when(aging, value)), F.lit(0)).cast(EXT).alias("aging_value"),
            F.count_if(over).alias("overstock_items"),
            F.coalesce(F.sum(F.when(over, value)), F.lit(0)).cast(EXT).alias("overstock_value"),
        )
    )


def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, "item_ledger"), upsert_items(read_table(spark, root, "item_master"))


def daily_usage_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return daily_usage(read_table(spark, root, "item_ledger"), as_of)


def demand_spikes_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return demand_spikes(read_table(spark, root, "item_ledger"), read_table(spark, root, "sales_line"), as_of)


def spike_drilldown_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    sales = read_table(spark, root, "sales_line")
    return spike_drilldown(demand_spikes(read_table(spark, root, "item_ledger"), sales, as_of), sales)


def abc_classes_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, items = _tables(spark, root)
    return abc_classes(daily_usage(ledger, as_of), items).drop("adu")


def xyz_classes_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return xyz_classes(read_table(spark, root, "item_ledger"), as_of)


def safety_stock_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, items = _tables(spark, root)
    return safety_stock(abc_classes(daily_usage(ledger, as_of), items)).drop("adu")


def service_level_safety_stock_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, items = _tables(spark, root)
    abc = abc_classes(daily_usage(ledger, as_of), items)
    stock = service_level_safety_stock(abc, xyz_classes(ledger, as_of), ledger, items, SERVICE_LEVELS, as_of)
    return stock.drop("z").withColumnRenamed("daily_std_dev", "daily_std")


def replenishment_plan_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, items = _tables(spark, root)
    return replenishment_plan(safety_stock(abc_classes(daily_usage(ledger, as_of), items)), items)


def stocking_advice_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Advice for every item at every location where the ledger holds it."""
    ledger = read_table(spark, root, "item_ledger")
    return stocking_advice(ledger, daily_usage(ledger, as_of), read_table(spark, root, "item_supplement"))


def aging_overstock_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger = read_table(spark, root, "item_ledger")
    return aging_overstock(ledger, daily_usage(ledger, as_of), as_of)


def dead_stock_value_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, items = _tables(spark, root)
    return dead_stock_value(aging_overstock(ledger, daily_usage(ledger, as_of), as_of), items)


def _usage_sql(p: PlanningParameters) -> str:
    return f"""
SELECT entry_no, company, item_no, location_code, posting_date, document_no, source_no, quantity,
       {decode_entry_type_sql('entry_type')} AS entry_type, CAST(-quantity AS DOUBLE) AS usage
FROM item_ledger
WHERE {decode_entry_type_sql('entry_type')} IN ('Sale', 'Consumption', 'Assembly Consumption')
  AND posting_date > DATE '{DEFAULT_AS_OF}' - INTERVAL {p.ile_lookback_days} DAY AND posting_date <= DATE '{DEFAULT_AS_OF}'
  AND quantity IS NOT NULL
"""


def _stats_sql(p: PlanningParameters) -> str:
    return f"""
WITH u AS ({_usage_sql(p)}),
s AS (SELECT item_no, location_code, avg(usage) AS item_mean, stddev_samp(usage) AS item_std_dev FROM u GROUP BY 1, 2)
SELECT u.*, s.item_mean, s.item_std_dev,
       coalesce(s.item_std_dev > 0 AND abs(u.usage - s.item_mean) > {p.outlier_std_dev} * s.item_std_dev, false) AS outlier
FROM u JOIN s ON u.item_no = s.item_no AND u.location_code IS NOT DISTINCT FROM s.location_code
"""


def daily_usage_sql(p: PlanningParameters = DEFAULTS) -> str:
    return f"""
SELECT item_no, location_code,
       coalesce(sum(usage) FILTER (WHERE NOT outlier), 0) / {p.working_days_looked_back!r} AS adu,
       any_value(item_std_dev) AS std_dev,
       coalesce(sum(usage) FILTER (WHERE NOT outlier AND entry_type = 'Sale'), 0) / {p.working_days_looked_back!r} AS adu_sales,
       coalesce(sum(usage) FILTER (WHERE NOT outlier AND entry_type <> 'Sale'), 0) / {p.working_days_looked_back!r} AS adu_mfg,
       count(*) AS tx_count, count(*) FILTER (WHERE outlier) AS outliers_excluded,
       coalesce(sum(usage) FILTER (WHERE NOT outlier), 0) AS total_qty_used, max(posting_date) AS date_last
FROM ({_stats_sql(p)}) GROUP BY 1, 2
"""


DAILY_USAGE_SQL = daily_usage_sql()

DEMAND_SPIKES_SQL = f"""
WITH s AS ({_stats_sql(DEFAULTS)}),
n AS (SELECT customer_no, min(customer_name) AS name FROM sales_line GROUP BY 1)
SELECT entry_no, company, item_no, location_code, posting_date, document_no, quantity, item_mean, item_std_dev,
       (usage - item_mean) / item_std_dev AS z_score, n.name AS customer_name
FROM s LEFT JOIN n ON s.entry_type = 'Sale' AND trim(s.source_no) = n.customer_no
WHERE item_std_dev > 0 AND (usage - item_mean) / item_std_dev > 2
"""

SPIKE_DRILLDOWN_SQL = f"""
WITH s AS ({DEMAND_SPIKES_SQL}),
sh AS (SELECT trim(shipment_no) AS ship_no, item_no, min(trim(document_no)) AS so_no,
              CAST(sum(quantity - coalesce(outstanding_quantity, 0)) AS DECIMAL(38,4)) AS shipped_qty, count(*) AS lines
       FROM sales_line WHERE shipment_no IS NOT NULL GROUP BY 1, 2)
SELECT s.entry_no, s.document_no, s.item_no, sh.so_no, sh.shipped_qty, coalesce(sh.lines, 0) AS lines
FROM s LEFT JOIN sh ON trim(s.document_no) = sh.ship_no AND s.item_no = sh.item_no
"""


def _abc_sql(p: PlanningParameters = DEFAULTS) -> str:
    return f"""
WITH u AS ({daily_usage_sql(p)}),
i AS ({UPSERT_ITEMS_SQL}),
r AS (SELECT u.item_no, u.location_code, u.adu, u.adu * {p.working_days_year} * coalesce(CAST(i.unit_cost AS DOUBLE), 0) AS annualized_spend
      FROM u LEFT JOIN i ON u.item_no = i.item_no),
k AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS abc_rank,
             coalesce(sum(annualized_spend) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(annualized_spend) OVER (PARTITION BY location_code) AS total
      FROM r WINDOW w AS (PARTITION BY location_code ORDER BY annualized_spend DESC, item_no ASC))
SELECT item_no, location_code, annualized_spend, abc_rank,
       CASE WHEN total = 0 THEN 'C' WHEN before / total < {p.abc_a_threshold} THEN 'A' WHEN before / total < {p.abc_b_threshold} THEN 'B' ELSE 'C' END AS abc_class,
       adu
FROM k
"""


ABC_CLASSES_SQL = f"SELECT * EXCLUDE (adu) FROM ({_abc_sql()})"

SAFETY_STOCK_SQL = f"""
SELECT item_no, location_code, abc_class,
       CASE abc_class WHEN 'A' THEN 10 WHEN 'B' THEN 15 ELSE 20 END AS ss_days,
       adu * CASE abc_class WHEN 'A' THEN 10 WHEN 'B' THEN 15 ELSE 20 END AS safety_stock
FROM ({_abc_sql()})
"""


ORDER_MULTIPLE_SQL = f"SELECT item_no, CASE WHEN order_multiple > 0 THEN order_multiple END AS pack FROM ({UPSERT_ITEMS_SQL})"


def replenishment_plan_sql(p: PlanningParameters = DEFAULTS, packs: str = ORDER_MULTIPLE_SQL) -> str:
    return f"""
WITH s AS (SELECT *, adu * CASE abc_class WHEN 'A' THEN {p.ss_days_a} WHEN 'B' THEN {p.ss_days_b} ELSE {p.ss_days_c} END AS safety_stock,
                  CASE abc_class WHEN 'A' THEN {p.order_freq_a} WHEN 'B' THEN {p.order_freq_b} ELSE {p.order_freq_c} END AS cycle
           FROM ({_abc_sql(p)})),
i AS ({UPSERT_ITEMS_SQL}),
j AS (SELECT s.*, CASE WHEN TRY_CAST(regexp_extract(trim(i.lead_time_calc), '^([0-9]+)D$', 1) AS INTEGER) > 0
                       THEN TRY_CAST(regexp_extract(trim(i.lead_time_calc), '^([0-9]+)D$', 1) AS INTEGER) ELSE 5 END AS lead_days,
             coalesce(CAST(k.pack AS DOUBLE), 1.0) AS pack
      FROM s LEFT JOIN i ON s.item_no = i.item_no LEFT JOIN ({packs}) k ON s.item_no = k.item_no)
SELECT item_no, location_code, CAST(lead_days AS INTEGER) AS lead_days, adu * lead_days + safety_stock AS reorder_point,
       greatest(ceil(adu * cycle / pack) * pack, {float(p.min_order_qty_floor)}) AS order_qty,
       adu * lead_days + safety_stock + greatest(ceil(adu * cycle / pack) * pack, {float(p.min_order_qty_floor)}) AS max_qty,
       CASE WHEN adu <= {p.one_bin_adu_threshold} THEN '1-bin' ELSE '2-bin' END AS system_type, abc_class, safety_stock, adu
FROM j
"""


REPLENISHMENT_PLAN_SQL = f"SELECT * EXCLUDE (abc_class, safety_stock, adu) FROM ({replenishment_plan_sql()})"

XYZ_CLASSES_SQL = f"""
WITH u AS (
  SELECT item_no, location_code, posting_date, -quantity AS q FROM item_ledger
  WHERE {decode_entry_type_sql('entry_type')} IN ('Sale', 'Consumption', 'Assembly Consumption') AND quantity IS NOT NULL
    AND posting_date >= date_trunc('month', DATE '{DEFAULT_AS_OF}') - INTERVAL 11 MONTH
    AND posting_date <= DATE '{DEFAULT_AS_OF}'
), pairs AS (SELECT DISTINCT item_no, location_code FROM u),
months AS (SELECT CAST(date_trunc('month', DATE '{DEFAULT_AS_OF}') - INTERVAL (k) MONTH AS DATE) AS m FROM range(12) t(k)),
m AS (SELECT item_no, location_code, CAST(date_trunc('month', posting_date) AS DATE) AS m, sum(q) AS u FROM u GROUP BY 1, 2, 3),
f AS (SELECT p.item_no, p.location_code, CAST(coalesce(m.u, 0) AS DOUBLE) AS u
      FROM pairs p CROSS JOIN months mo
      LEFT JOIN m ON m.item_no = p.item_no AND m.location_code IS NOT DISTINCT FROM p.location_code AND m.m = mo.m),
s AS (SELECT item_no, location_code, avg(u) AS mean, stddev_samp(u) AS sd FROM f GROUP BY 1, 2)
SELECT item_no, location_code, CASE WHEN mean > 0 THEN sd / mean END AS cov,
       CASE WHEN mean <= 0 THEN 'Z' WHEN sd / mean <= 0.5 THEN 'X' WHEN sd / mean <= 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM s
"""


def aging_overstock_sql(p: PlanningParameters = DEFAULTS) -> str:
    return f"""
WITH p AS (SELECT item_no, location_code, CAST(sum(quantity) AS DECIMAL(38,4)) AS qty_on_hand,
                  max(posting_date) AS date_last_movement
           FROM item_ledger GROUP BY 1, 2 HAVING sum(quantity) > 0),
u AS ({daily_usage_sql(p)}),
j AS (SELECT p.*, coalesce(u.adu * {p.working_days_year}, 0) AS annual
      FROM p LEFT JOIN u ON p.item_no = u.item_no AND p.location_code IS NOT DISTINCT FROM u.location_code)
SELECT item_no, location_code, qty_on_hand, date_last_movement,
       CAST(datediff('day', date_last_movement, DATE '{DEFAULT_AS_OF}') AS INTEGER) AS days_idle,
       datediff('day', date_last_movement, DATE '{DEFAULT_AS_OF}') >= {p.aging_no_movement_days} AS aging_flag,
       CASE WHEN annual <> 0 THEN CAST(qty_on_hand AS DOUBLE) / annual END AS overstock_ratio,
       (annual = 0 OR CAST(qty_on_hand AS DOUBLE) > {p.aging_overstock_multiplier} * annual) AS overstock_flag
FROM j
"""


AGING_OVERSTOCK_SQL = aging_overstock_sql()


def stocking_advice_sql(p: PlanningParameters = DEFAULTS) -> str:
    return f"""
WITH p AS (SELECT DISTINCT item_no, location_code FROM item_ledger), u AS ({daily_usage_sql(p)})
SELECT p.item_no, p.location_code, coalesce(u.adu, 0) AS adu,
       CASE WHEN coalesce(trim(s.stocking_override), '') <> ''
            THEN upper(trim(s.stocking_override)[1]) || lower(trim(s.stocking_override)[2:])
            WHEN s.drop_ship_only OR NOT s.space_available THEN 'Do not stock' WHEN s.customer_contract THEN 'Stock (contract)'
            WHEN u.adu > 0 THEN 'Stock' ELSE 'Review (no usage)' END AS recommendation,
       concat_ws(',', CASE WHEN NOT s.returnable THEN 'not_returnable' END, CASE WHEN s.non_cancellable THEN 'non_cancellable' END,
                 CASE WHEN s.customer_contract THEN 'customer_contract' END, CASE WHEN s.drop_ship_only THEN 'drop_ship_only' END,
                 CASE WHEN NOT s.space_available THEN 'no_space' END) AS flags,
       coalesce(s.customer_count, 0) AS customer_count
FROM p LEFT JOIN u ON p.item_no = u.item_no AND p.location_code IS NOT DISTINCT FROM u.location_code
LEFT JOIN item_supplement s ON p.item_no = s.item_no
"""


STOCKING_ADVICE_SQL = stocking_advice_sql()


def _dead_stock_sql() -> str:
    return f"""
WITH a AS ({AGING_OVERSTOCK_SQL}), i AS ({UPSERT_ITEMS_SQL}),
j AS (SELECT a.*, a.qty_on_hand * coalesce(i.unit_cost, 0) AS v, coalesce(aging_flag, false) AS ag,
             coalesce(overstock_flag, false) AS ov
      FROM a LEFT JOIN i ON a.item_no = i.item_no)
SELECT location_code, count(*) FILTER (WHERE ag) AS aging_items,
       CAST(coalesce(sum(v) FILTER (WHERE ag), 0) AS DECIMAL(38,8)) AS aging_value,
       count(*) FILTER (WHERE ov) AS overstock_items,
       CAST(coalesce(sum(v) FILTER (WHERE ov), 0) AS DECIMAL(38,8)) AS overstock_value
FROM j WHERE ag OR ov GROUP BY location_code
"""


DEAD_STOCK_VALUE_SQL = _dead_stock_sql()
