"""Approximate summaries, duplicate groups and learned models against exact or baseline answers."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from staymart.functions import parsing as P
from staymart.plans import estimates as E
from staymart.plans import matching
from staymart.plans.lodging import Lodging


def _lodging(spark, root, folder):
    return Lodging.from_dir(spark, os.path.join(root, folder))


def test_distinct_booked_listings_within_tolerance(spark, root):
    L = _lodging(spark, root, "sf0.01")
    got = {r["month"]: r for r in E.approx_distinct_booked_listings_monthly(L.stg_calendar).collect()}
    exact = (L.stg_calendar.where(F.col("date").isNotNull() & F.col("reservation_id").isNotNull())
             .groupBy(F.trunc("date", "month").alias("month"))
             .agg(F.count_distinct("listing_id").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["month"]]
        assert abs(g["booked_listings"] - r["d"]) <= 0.05 * r["d"]
        assert g["booked_nights"] == r["n"]


def test_price_quantiles_fall_within_rank_tolerance(spark, root):
    L = _lodging(spark, root, "odd")
    got = E.approx_price_quantiles_by_neighborhood(L.fact).toPandas()
    rows = (L.fact.where(F.col("date").isNotNull() & F.col("neighborhood").isNotNull() & F.col("price").isNotNull())
            .select("neighborhood", F.trunc("date", "month").alias("month"), F.col("price").cast("double"))
            .toPandas())
    for _, g in got.iterrows():
        prices = sorted(rows[(rows.neighborhood == g.neighborhood) & (rows.month == g.month)].price)
        n = len(prices)
        assert n == g.n
        for q, value in ((0.5, float(g.p50)), (0.9, float(g.p90))):
            lo = sum(p < value for p in prices)
            hi = sum(p <= value for p in prices)
            assert hi > 0 and value in prices
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_amenities_are_exact_counts(spark, root):
    L = _lodging(spark, root, "sf0.001")
    got = {r["item"]: r["nights"] for r in E.top_amenities(L.fact).collect()}
    exact = (L.fact.where(F.col("amenities").isNotNull())
             .select(F.explode(P.lower_distinct_sorted("amenities")).alias("item"))
             .groupBy("item").count().toPandas().sort_values("count", ascending=False))
    assert len(got) == min(20, len(exact))
    counts = dict(zip(exact["item"], exact["count"]))
    assert all(counts[i] == n for i, n in got.items())
    twentieth = exact["count"].iloc[min(19, len(exact) - 1)]
    assert all(i in got for i, c in counts.items() if c > twentieth)


def _brute_force_groups(pdf: pd.DataFrame) -> dict:
    parent = {i: i for i in pdf.listing_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = pdf[pdf.host_id.notna()].to_dict("records")
    for a in rows:
        for b in rows:
            if a["listing_id"] >= b["listing_id"] or a["host_id"] != b["host_id"]:
                continue
            ta = None if a["listing_name"] is None else a["listing_name"].strip().lower()
            tb = None if b["listing_name"] is None else b["listing_name"].strip().lower()
            same_title = ta is not None and ta == tb
            same_text = a["amenities"] is not None and a["amenities"] == b["amenities"]
            if same_title or same_text:
                ra, rb = find(a["listing_id"]), find(b["listing_id"])
                parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for i in {r["listing_id"] for r in rows}:
        groups.setdefault(find(i), set()).add(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}


def test_duplicate_groups_match_brute_force(spark, root):
    L = _lodging(spark, root, "odd")
    pdf = L.stg_listings.select("listing_id", "host_id", "listing_name", "amenities").toPandas()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    want = _brute_force_groups(pdf)
    got = {r["listing_id"]: (r["group_id"], r["group_size"])
           for r in matching.duplicate_listing_groups(L.stg_listings).collect()}
    assert got == want


def _auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank(method="average")
    pos = sum(labels)
    neg = len(labels) - pos
    return (ranks[pd.Series(labels) == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_column_profile_counts(spark, root):
    L = _lodging(spark, root, "odd")
    prof = {(r["table_name"], r["column_name"]): r for r in
            E.source_column_profile(L.listings, L.calendar, L.changelog).collect()}
    assert len(prof) == 20 + 7 + 3
    cal_rows = L.calendar.count()
    assert prof[("calendar", "listing_id")]["rows"] == cal_rows
    assert prof[("calendar", "listing_id")]["nulls"] == L.calendar.where(F.col("listing_id").isNull()).count()
    bad_price = L.calendar.where(F.col("price").isNotNull() & P.parse_money("price").isNull()).count()
    assert prof[("calendar", "price")]["unparsed"] == bad_price
    assert prof[("calendar", "date")]["unparsed"] is None


def _counted(df):
    """The same rows, and a counter of how many were computed."""
    computed = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), computed
