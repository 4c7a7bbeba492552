"""Profiles and approximate summaries: sketches that stay small however large the data.

Distinct counts use HyperLogLog++ and quantiles use Spark's mergeable
percentile sketch; both are partial aggregates, so every input task sends one
small sketch per group to the shuffle instead of its rows. Item counts are
computed exactly on distinct amenity lists weighted by their night counts,
which is far smaller than one row per night and item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions import parsing as P
from staymart.plans import models as M
from staymart.sources import schemas

# Relative standard deviation of the distinct-count sketch: about 1%, so the
# estimate stays well within 5% of the exact count.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000

TOP_ITEMS = 20


def _profile_table(df: DataFrame, table: str, parse_rules: dict) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, and non-NULL values its cleaning rule rejects."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in df.columns:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n_{name}"))
        rule = parse_rules.get(name)
        if rule is not None:
            aggs.append(F.count_if(F.col(name).isNotNull() & rule(F.col(name)).isNull()).alias(f"u_{name}"))
    counts = df.agg(*aggs)
    rows = [F.struct(
        F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
        F.col("_rows").alias("rows"), F.col(f"n_{name}").alias("nulls"),
        (F.col(f"u_{name}") if name in parse_rules else F.lit(None).cast("long")).alias("unparsed"))
        for name in df.columns]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def source_column_profile(listings: DataFrame, calendar: DataFrame, changelog: DataFrame) -> DataFrame:
    """Rows, NULLs and unparseable values of every column of the three raw sources.

    One pass over each source. Parsed columns: prices (money rule), calendar
    availability (flag rule), amenity texts (array rule).
    """
    money, flag, arr = P.parse_money, P.parse_flag, P.parse_amenity_list
    parts = [
        _profile_table(listings.select(*schemas.LISTINGS.fieldNames()), "listings",
                       {"price": money, "amenities": arr}),
        _profile_table(calendar.select(*schemas.CALENDAR.fieldNames()), "calendar",
                       {"price": money, "available": flag}),
        _profile_table(changelog.select(*schemas.AMENITIES_CHANGELOG.fieldNames()), "amenities_changelog",
                       {"amenities": arr}),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_distinct_booked_listings_monthly(stg_cal: DataFrame) -> DataFrame:
    """Per month: estimated distinct listings with a booked night, and the exact booked nights."""
    rows = stg_cal.where(F.col("date").isNotNull() & M.booked())
    return rows.groupBy(M.month_of().alias("month")).agg(
        F.approx_count_distinct("listing_id", rsd=DISTINCT_RSD).alias("booked_listings"),
        F.count(F.lit(1)).alias("booked_nights"))


def approx_price_quantiles_by_neighborhood(fact: DataFrame) -> DataFrame:
    """Per neighborhood and month: exact night count and sketched median and 90th-percentile price."""
    rows = fact.where(F.col("date").isNotNull() & F.col("neighborhood").isNotNull()
                      & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy("neighborhood", M.month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("neighborhood", "month", "n",
                      F.col("_q")[0].cast(P.MONEY_TYPE).alias("p50"),
                      F.col("_q")[1].cast(P.MONEY_TYPE).alias("p90"))


def top_amenities(fact: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """The ``k`` lower-cased amenity items present on the most nights, with their night counts.

    Nights are first counted per distinct amenity list (a partial aggregate on
    the list), then each distinct list's items are counted once, weighted by
    its nights. The counts are exact; the top ``k`` is taken with a
    distributed top-k (ties at the cut are broken by item text).
    """
    per_list = (fact.where(F.col("amenities").isNotNull())
                .groupBy(P.lower_distinct_sorted("amenities").alias("items"))
                .agg(F.count(F.lit(1)).alias("nights")))
    per_item = (per_list.select(F.explode("items").alias("item"), "nights")
                .groupBy("item").agg(F.sum("nights").alias("nights")))
    return per_item.orderBy(F.col("nights").desc(), F.col("item")).limit(k)
