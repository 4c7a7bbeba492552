"""Each kind of check must report planted violations and pass clean input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staymart.operators import quality as Q
from staymart.plans import checks as C
from staymart.plans.lodging import Lodging
from staymart.sources import schemas

D = dt.date


def test_span_overlap_reports_planted_overlaps_and_inversions(spark):
    spans = spark.createDataFrame([
        (1, D(2022, 1, 1), D(2022, 1, 5)),
        (1, D(2022, 1, 5), D(2022, 1, 9)),     # starts on the previous end: overlap
        (1, D(2022, 1, 10), D(2022, 1, 10)),   # one-day span: fine
        (2, D(2022, 2, 3), D(2022, 2, 1)),     # inverted
        (2, D(2022, 2, 4), D(9999, 12, 31)),
        (3, None, D(2022, 3, 1)),              # NULL start sorts first, compares with nothing
        (3, D(2022, 3, 2), D(9999, 12, 31)),
    ], "listing_id long, valid_from date, valid_to date")
    got = sorted((r["listing_id"], r["valid_from"]) for r in C.span_overlap(spans).collect())
    assert got == [(1, D(2022, 1, 5)), (2, D(2022, 2, 3))]


def test_row_checks_and_grouping_checks(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", None), (None, "c", -1), (None, "Tent", 2)],
                               "id long, room string, price int")
    assert Q.not_null(df, "id").count() == 2
    assert [r["id"] for r in Q.unique(df, "id").collect()] == [1]
    assert Q.unique_combination(df, ["id"]).count() == 2
    bad = {r["room"] for r in Q.accepted_values(df, "room", ["a", "b", "c"]).collect()}
    assert bad == {"Tent"}
    assert Q.expression_is_true(df, F.col("price") >= 0).count() == 1


def test_relationships_counts_child_rows_of_orphan_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "listing_id long")
    parent = spark.createDataFrame([(1,)], "listing_id long")
    got = [(r["listing_id"], r["n"]) for r in Q.relationships(child, "listing_id", parent, "listing_id").collect()]
    assert got == [(2, 2)]


def test_required_fields_give_one_row_per_missing_column(spark):
    rows = spark.createDataFrame([(1, None, None), (2, 5, "x"), (None, 7, None)],
                                 "id long, host_id long, neighborhood string")
    got = sorted((r["id"] or 0, r["column"]) for r in C.listing_required_fields(rows).collect())
    assert got == [(0, "neighborhood"), (1, "host_id"), (1, "neighborhood")]


def _clean_lodging(spark):
    """Two listings with three nights each that pass every check (made-up rows for the test)."""
    listings = [(i, "Loft", 7, "Ada", None, None, None, "Harbor", "Loft", "Private room", 2, "1 bath", 1, 1,
                 '["Lockbox", "First aid kit"]', "$80.00", 0, None, None, None) for i in (1, 2)]
    calendar = [(i, D(2022, 7, day), "t", None, "$80.00", 1, None) for i in (1, 2) for day in (1, 2, 3)]
    changes = [(1, dt.datetime(2022, 7, day, 9), '["Lockbox", "First aid kit"]') for day in (1, 3)]
    return Lodging(spark.createDataFrame(listings, schemas.LISTINGS), spark.createDataFrame(calendar, schemas.CALENDAR),
                   spark.createDataFrame(changes, schemas.AMENITIES_CHANGELOG))
