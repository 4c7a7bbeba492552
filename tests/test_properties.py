"""Property tests on generated calendars: stays, islands and spans against brute force."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staymart.plans import models as M
from staymart.plans import reports as R

START = dt.date(2022, 7, 1)

night = st.tuples(
    st.integers(0, 20),                      # day offset
    st.booleans(),                           # qualifies
    st.one_of(st.none(), st.integers(1, 6)),  # minimum nights
    st.one_of(st.none(), st.integers(1, 6)),  # maximum nights
)
calendars = st.dictionaries(st.integers(1, 4), st.lists(night, max_size=15), max_size=4)


def _rows(calendar):
    rows = {}
    for listing, nights in calendar.items():
        for day, ok, lo, hi in nights:
            rows[(listing, day)] = (listing, START + dt.timedelta(days=day), ok, lo, hi)
    return list(rows.values())


def _brute_longest(rows):
    by_listing = {}
    for listing, date, ok, lo, hi in rows:
        by_listing.setdefault(listing, {})[date] = (ok, lo, hi)
    out = {}
    for listing, nights in by_listing.items():
        best = None
        for date, (ok, lo, hi) in nights.items():
            if not ok:
                continue
            remaining, d = 0, date
            while d in nights and nights[d][0]:
                remaining += 1
                d += dt.timedelta(days=1)
            stay = remaining if hi is None else min(remaining, hi)
            if stay >= (lo or 1):
                best = stay if best is None else max(best, stay)
        if best is not None:
            out[listing] = best
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(calendars)
def test_longest_stay_equals_brute_force(spark, calendar):
    rows = _rows(calendar)
    df = spark.createDataFrame(rows, "listing_id long, date date, ok boolean, minimum_nights int, "
                                     "maximum_nights int")
    got = {r["listing_id"]: r["longest_possible_stay"] for r in M.longest_stays(df, F.col("ok")).collect()}
    assert got == _brute_longest(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(calendars)
def test_longest_available_run_equals_brute_force(spark, calendar):
    rows = _rows(calendar)
    df = spark.createDataFrame(rows, "listing_id long, date date, is_available boolean, minimum_nights int, "
                                     "maximum_nights int")
    got = {r["listing_id"]: (r["longest_run"], r["run_start"]) for r in R.longest_available_run(df).collect()}
    want = {}
    for listing in {r[0] for r in rows}:
        avail = sorted(r[1] for r in rows if r[0] == listing and r[2])
        best = None
        for start in avail:
            if start - dt.timedelta(days=1) in avail:
                continue
            n, d = 0, start
            while d in avail:
                n, d = n + 1, d + dt.timedelta(days=1)
            if best is None or n > best[0]:
                best = (n, start)
        if best:
            want[listing] = best
    assert got == want


changes = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 23),
                             st.sampled_from(['["a"]', '["b", "a"]', "[]", "bad", None])), max_size=20)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(changes)
def test_spans_never_overlap_and_cover_from_first_change(spark, events):
    rows = [(listing, dt.datetime(2022, 1, 1, hour) + dt.timedelta(days=day), text)
            for listing, day, hour, text in events]
    df = spark.createDataFrame(rows, "listing_id long, change_ts timestamp_ntz, amenities string")
    spans = sorted(((r["listing_id"], r["valid_from"], r["valid_to"])
                    for r in M.int_amenities_changelog_spanned(df).collect()))
    days = {(listing, (dt.datetime(2022, 1, 1) + dt.timedelta(days=day)).date()) for listing, day, _, _ in events}
    assert {(s[0], s[1]) for s in spans} == days
    for a, b in zip(spans, spans[1:]):
        if a[0] == b[0]:
            assert a[2] == b[1] - dt.timedelta(days=1)
        else:
            assert a[2] == dt.date(9999, 12, 31)
    if spans:
        assert spans[-1][2] == dt.date(9999, 12, 31)


# Made-up amenity texts for this test: generated JSON arrays and near misses.
_item_text = st.text(alphabet=st.sampled_from(list("aZ é\t –\"\\/{}[],:")), max_size=6)
_items = st.lists(st.one_of(st.none(), _item_text), max_size=5)


def _expected_list(text):
    from staymart.functions.parsing import WHITE_SPACE
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(v is None or isinstance(v, str) for v in value):
        return None
    stripped = [v.strip(WHITE_SPACE) for v in value if v is not None]
    return [v for v in stripped if v != ""]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(
    _items.map(lambda xs: json.dumps(xs)),
    _items.map(lambda xs: json.dumps(xs, ensure_ascii=False)),
    _items.map(lambda xs: json.dumps(xs) + " x"),
    _items.map(lambda xs: json.dumps(xs).replace('"', "'")),
    _items.map(lambda xs: json.dumps(xs)[:-1]),
    st.text(max_size=8),
    st.none()), min_size=1, max_size=25))
def test_amenity_list_parsing_matches_a_json_parser(spark, texts):
    from staymart.functions.parsing import parse_amenity_list
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["a"] for r in df.select("i", parse_amenity_list("t").alias("a")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected_list(t), repr(t)
