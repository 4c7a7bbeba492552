"""The revenue ledger: corrections, repeated and stopped runs. All nights are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from staymart.plans.ledger import ENTRY, RevenueLedger

MAY, JUNE = dt.date(2022, 5, 1), dt.date(2022, 6, 1)


def _state(spark, *nights):
    rows = [(listing, day, reservation, None if price is None else Decimal(price)) for listing, day, reservation, price in nights]
    return spark.createDataFrame(rows, "listing_id bigint, date date, reservation_id bigint, price decimal(38,9)")


def _entries(ledger):
    return sorted((r.run, r.listing_id, r.month, r.booked_nights, int(r.revenue)) for r in ledger.entries().collect())


def test_later_states_post_corrections_only(spark, tmp_path):
    ledger = RevenueLedger(spark, str(tmp_path))
    assert _entries(ledger) == []
    first = _state(spark, (1, dt.date(2022, 5, 31), 7, 100), (1, dt.date(2022, 6, 1), 7, 110), (2, dt.date(2022, 5, 3), 8, None),
                   (2, None, 8, 50), (3, dt.date(2022, 5, 3), None, 70))
    ledger.post(first)
    posted = [(1, 1, MAY, 1, 100), (1, 1, JUNE, 1, 110), (1, 2, MAY, 1, 0)]
    assert _entries(ledger) == posted

    ledger.post(first)  # the same state again
    assert _entries(ledger) == posted

    # One stay is cancelled, one price falls, one night is sold late.
    later = _state(spark, (1, dt.date(2022, 5, 31), None, 100), (1, dt.date(2022, 6, 1), 7, 90), (2, dt.date(2022, 5, 3), 8, None),
                   (3, dt.date(2022, 5, 3), 9, 70))
    ledger.post(later)
    assert _entries(ledger) == posted + [(2, 1, MAY, -1, -100), (2, 1, JUNE, 0, -20), (2, 3, MAY, 1, 70)]


def test_a_run_that_was_stopped_posted_nothing(spark, tmp_path):
    ledger = RevenueLedger(spark, str(tmp_path))
    state = _state(spark, (1, MAY, 7, 100))
    stopped = os.path.join(str(tmp_path), "stopped")
    spark.createDataFrame([(1, 1, MAY, 1, Decimal(100))], ENTRY).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert not os.path.exists(os.path.join(stopped, "_SUCCESS")) and _entries(ledger) == []
    ledger.post(state)
    assert _entries(ledger) == [(1, 1, MAY, 1, 100)]
