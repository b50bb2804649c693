"""A hot (item, location) pair holding a third of all rows: results stay
exact against a brute-force computation."""

import datetime as dt
import math
import random
from decimal import Decimal as D

import pandas as pd
from pyspark.sql import functions as F

from stockwise.operators import planning


def test_daily_usage_with_a_hot_pair_matches_brute_force(spark):
    # Made-up ledger rows; one pair carries a third of them.
    rng = random.Random(11)
    as_of = dt.date(2026, 6, 30)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        item, loc = ("HOT", "00") if hot else (f"I{rng.randint(1, 40)}", rng.choice(["01", "02", None]))
        qty = -D(rng.choice([1, 2, 3, 5, 8, 40 if i % 97 == 0 else 4]))
        rows.append((i, "C1", item, loc, as_of - dt.timedelta(days=rng.randint(0, 181)), rng.choice(["Sale", "5", "7"]), qty))
    ledger = spark.createDataFrame(
        rows, "entry_no long, company string, item_no string, location_code string, posting_date date, entry_type string, quantity decimal(18,4)"
    ).withColumn("document_no", F.lit("D")).withColumn("source_no", F.lit("S")).repartition(7)
    got = {(r["item_no"], r["location_code"]): r for r in planning.daily_usage(ledger, as_of.isoformat()).collect()}

    pdf = pd.DataFrame(rows, columns=["entry_no", "company", "item_no", "location_code", "posting_date", "entry_type", "quantity"])
    pdf["usage"] = -pdf["quantity"].astype(float)
    pdf["location_code"] = pdf["location_code"].astype(object)
    for (item, loc), g in pdf.groupby(["item_no", pdf["location_code"].fillna("<null>")]):
        key = (item, None if loc == "<null>" else loc)
        mu, sd = g["usage"].mean(), g["usage"].std(ddof=1)
        out = (g["usage"] - mu).abs() > 2 * sd if len(g) > 1 and sd > 0 else pd.Series(False, index=g.index)
        kept = g.loc[~out, "usage"].sum()
        r = got[key]
        assert r["tx_count"] == len(g) and r["outliers_excluded"] == int(out.sum())
        assert math.isclose(r["adu"], kept / planning.ADU_DIVISOR, rel_tol=1e-12)
        if len(g) > 1:
            assert math.isclose(r["std_dev"], sd, rel_tol=1e-9)
    hot = got[("HOT", "00")]
    assert hot["tx_count"] == 1000
