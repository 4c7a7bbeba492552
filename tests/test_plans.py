"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, partitioned windows,
and map-side combining before the shuffle that picks one row per night."""

from __future__ import annotations

import os
import re

import pytest
from staymart.plans.lodging import Lodging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lodging(spark, root):
    return Lodging.from_dir(spark, os.path.join(root, "sf0.001"))


def test_one_row_per_night_combines_before_the_shuffle(spark, root):
    from staymart.plans import models as M
    from staymart.sources import readers
    raw = readers.read_calendar(spark, readers.table_location(os.path.join(root, "sf0.001"), "calendar"))
    plan = _plan(M.stg_calendar(raw))
    partial = plan.find("partial_max")
    shuffle = plan.find("Exchange hashpartitioning(listing_id")
    assert partial > 0 and shuffle > 0
    # The plan prints top-down: the partial aggregate sits below (after) the exchange.
    assert partial > shuffle


def test_clean_calendar_is_shuffled_once(lodging):
    plan = _plan(lodging.stg_calendar)
    assert plan.count("Exchange") == 1
    assert "Exchange hashpartitioning(listing_id" in plan


def test_span_lookup_is_an_equi_join_on_the_listing(lodging):
    plan = _plan(lodging.fact)
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[listing_id", plan)


def test_date_filters_reach_the_scan(lodging):
    import datetime as dt
    from pyspark.sql import functions as F
    one_night = lodging.stg_calendar.where(F.col("date") == F.lit(dt.date(2022, 1, 3)))
    plan = _plan(one_night)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(date,2022-01-03)" in pushed


def test_nights_are_compared_with_their_market_in_one_read_of_the_calendar(lodging):
    from staymart.plans import insights
    plan = _plan(insights.listing_price_vs_market_monthly(lodging.stg_calendar, lodging.stg_listings))
    assert len(re.findall(r"FileScan parquet \[listing_id", plan)) == 1
