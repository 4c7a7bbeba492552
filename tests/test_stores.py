"""Stored-table jobs must equal what the batch models compute directly."""

from __future__ import annotations

import datetime as dt
import os
from staymart.plans import reports as R
from staymart.plans.lodging import Lodging
from staymart.sources import readers
from tests.conftest import assert_same_rows


def _sources(spark, root, folder="sf0.001"):
    source = os.path.join(root, folder)
    lodging = Lodging.from_dir(spark, source)
    delta = readers.read_calendar_delta(spark, readers.table_location(source, "calendar_delta"))
    return source, lodging, delta


def test_rejected_duplicates_are_the_copies_not_kept(spark, root):
    # Two copies of one night with different prices, and an exact repeat of the cheaper one
    # (made-up rows for this test).
    rows = [(1, dt.date(2022, 7, 1), "t", None, "$10.00", 1, 5),
            (1, dt.date(2022, 7, 1), "t", None, "$12.00", 1, 5),
            (1, dt.date(2022, 7, 1), "t", None, "$10.00", 1, 5),
            (None, dt.date(2022, 7, 1), "t", None, "$10.00", 1, 5)]
    raw = spark.createDataFrame(rows, "listing_id long, date date, available string, reservation_id long, "
                                      "price string, minimum_nights int, maximum_nights int")
    got = sorted((r["price"], r["reason"]) for r in R.calendar_rejects(raw).collect())
    assert got == [("$10.00", "duplicate"), ("$10.00", "duplicate"), ("$10.00", "null_listing_id")]


def _partition_files(location: str) -> dict:
    out = {}
    for part in os.listdir(location):
        folder = os.path.join(location, part)
        if part.startswith("date=") and os.path.isdir(folder):
            out[part] = sorted((f, os.stat(os.path.join(folder, f)).st_mtime_ns)
                               for f in os.listdir(folder) if f.endswith(".parquet"))
    return out


def test_refresh_keeps_old_partitions_and_is_idempotent(spark, root, tmp_path):
    from staymart.plans import stores
    source, lodging, delta = _sources(spark, root)
    target = str(tmp_path / "fact")
    stores.refresh_fact(lodging, target)
    before = _partition_files(target)
    last = max(dt.date.fromisoformat(p[len("date="):]) for p in before if p != "date=__HIVE_DEFAULT_PARTITION__")
    cutoff = last - dt.timedelta(days=3)
    later = Lodging(lodging.listings, lodging.calendar.unionByName(delta), lodging.changelog)
    once = stores.refresh_fact(later, target).collect()
    after = _partition_files(target)
    for part, files in before.items():
        day = part[len("date="):]
        if day == "__HIVE_DEFAULT_PARTITION__" or dt.date.fromisoformat(day) < cutoff:
            assert after[part] == files, part
    # A second refresh with the same sources computes the cutoff from the new last night;
    # the stored rows stay the same.
    twice = stores.refresh_fact(later, target).collect()
    assert_same_rows(once, twice)
