"""States of the stored models: what an extract changes, stops at any point, and missing columns."""

from __future__ import annotations

import os

import pytest
from staymart.plans.lodging import Lodging
from staymart.sources import readers


def _inputs(spark, root, folder):
    source = os.path.join(root, folder)
    return Lodging.from_dir(spark, source), readers.read_calendar_delta(spark, readers.table_location(source, "calendar_delta"))


def test_a_first_load_that_stopped_or_was_empty_is_made_up_for(spark, root, tmp_path):
    from staymart.plans import stores
    lodging, _ = _inputs(spark, root, "sf0.001")
    stopped = tmp_path / "stopped"
    (stopped / "_temporary" / "0").mkdir(parents=True)  # what a stopped write leaves
    (stopped / "date=2022-07-01").mkdir()
    assert stores.refresh_fact(lodging, str(stopped)).count() == lodging.stg_calendar.count()
    empty = Lodging(lodging.listings.limit(0), lodging.calendar.limit(0), lodging.changelog.limit(0))
    location = str(tmp_path / "empty")
    assert stores.refresh_fact(empty, location).count() == 0
    assert stores.refresh_fact(lodging, location).count() == lodging.stg_calendar.count()
