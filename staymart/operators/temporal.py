"""Operators over dated rows: validity spans, point-in-time lookups, islands and gaps.

Every window here is partitioned by an entity key. The rows of one entity are
bounded by the number of days in the calendar range once a table has one row
per entity and day, so no task ever holds more than one entity's history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)


def validity_spans(df: DataFrame, key: str, start: str, end: str = "valid_to") -> DataFrame:
    """Add ``end``: the day before the key's next ``start``, or 9999-12-31 for the last.

    Both ends are inclusive, so neighbouring changes on consecutive days give a
    one-day span. A NULL ``start`` sorts first. Equal neighbouring states are
    not merged (see :func:`merge_equal_neighbours`).
    """
    w = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_first())
    nxt = F.lead(F.col(start)).over(w)
    return df.withColumn(end, F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)))


def point_in_time(df: DataFrame, spans: DataFrame, key: str, at: str,
                  value: str, start: str = "valid_from", end: str = "valid_to",
                  out: str | None = None) -> DataFrame:
    """Left interval join: for each row, ``value`` of the span of the same key covering ``at``.

    Spans of a key must not overlap, so each row matches at most one span and
    the row count is kept. The join is an equi-join on ``key`` with a range
    condition, which Spark runs as a sort-merge (or, for small spans, broadcast
    hash) join plus a filter; it never becomes a nested-loop or cross join.
    """
    out = out or value
    s = spans.select(
        F.col(key).alias("_span_key"),
        F.col(start).alias("_span_from"),
        F.col(end).alias("_span_to"),
        F.col(value).alias("_span_value"),
    )
    cond = ((F.col(key) == F.col("_span_key"))
            & (F.col(at) >= F.col("_span_from"))
            & (F.col(at) <= F.col("_span_to")))
    joined = df.join(s, cond, "left")
    return joined.drop("_span_key", "_span_from", "_span_to").withColumnRenamed("_span_value", out)


def island_id(key: str, date_col: str) -> Column:
    """Gaps and islands: dates of one run share ``date - row_number``.

    Needs at most one row per key and date.
    """
    w = Window.partitionBy(key).orderBy(F.col(date_col))
    return F.date_sub(F.col(date_col), F.row_number().over(w).cast("int"))


def runs(df: DataFrame, key: str, date_col: str, island: str = "island") -> DataFrame:
    """Tag each row with its island of consecutive dates within the key."""
    return df.withColumn(island, island_id(key, date_col))


def remaining_in_run(key: str, island: str, date_col: str) -> Column:
    """Rows from the current one to the end of its island, inclusive.

    A descending ``row_number`` gives the same count as a frame from the current
    row to the end, without the quadratic cost of a shrinking frame.
    """
    w = Window.partitionBy(key, island).orderBy(F.col(date_col).desc())
    return F.row_number().over(w).cast("long")


def change_runs(df: DataFrame, key: str, date_col: str, value: str,
                run: str = "run") -> DataFrame:
    """Tag maximal runs of consecutive dates with an unchanged ``value``.

    A run ends at a missing date or where the value changes. ``value`` must be
    non-NULL. Built from a ``lag`` and a running sum, both within the key.
    """
    w = Window.partitionBy(key).orderBy(F.col(date_col))
    prev_date = F.lag(F.col(date_col)).over(w)
    prev_value = F.lag(F.col(value)).over(w)
    starts = (prev_date.isNull()
              | (F.date_diff(F.col(date_col), prev_date) != 1)
              | (prev_value != F.col(value)))
    flagged = df.withColumn("_starts", starts.cast("int"))
    run_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(run, F.sum("_starts").over(run_w)).drop("_starts")


def merge_equal_neighbours(spans: DataFrame, key: str, value: str,
                           start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Merge neighbouring spans of a key whose values are equal and not NULL.

    Spans are ordered by ``start``; a span starts a new group unless the
    previous span's value equals its own (NULL never equals anything).
    """
    w = Window.partitionBy(key).orderBy(F.col(start))
    prev_value = F.lag(F.col(value)).over(w)
    same = F.coalesce(prev_value == F.col(value), F.lit(False)) & F.col(value).isNotNull()
    grp = F.sum((~same).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = spans.withColumn("_grp", grp)
    return (tagged.groupBy(key, "_grp")
            .agg(F.min(start).alias(start), F.max(end).alias(end),
                 F.first(value).alias(value))
            .select(key, value, start, end))


def missing_runs(df: DataFrame, key: str, date_col: str,
                 first: str = "gap_start", last: str = "gap_end") -> DataFrame:
    """Every run of dates missing strictly between a key's present dates.

    Works on distinct dates: each present date looks at the next one, and a
    distance above one day is a gap between them.
    """
    dates = df.select(key, date_col).where(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy(F.col(date_col))
    nxt = F.lead(F.col(date_col)).over(w)
    with_next = dates.withColumn("_next", nxt)
    gaps = with_next.where(F.date_diff(F.col("_next"), F.col(date_col)) > 1)
    return gaps.select(
        key,
        F.date_add(F.col(date_col), 1).alias(first),
        F.date_sub(F.col("_next"), 1).alias(last),
        (F.date_diff(F.col("_next"), F.col(date_col)) - 1).cast("long").alias("days"),
    )


def pair_dates(df: DataFrame, key: str, date_col: str, past: dt.date, recent: dt.date,
               past_cols: Sequence[str], recent_cols: Sequence[str],
               past_filter: Column | None = None) -> DataFrame:
    """Inner self-join of the rows on two dates by key.

    ``past_cols`` and ``recent_cols`` are taken from each side; names are kept,
    so callers alias them as needed. Both date filters reach the scan.
    """
    left = df.where(F.col(date_col) == F.lit(past))
    if past_filter is not None:
        left = left.where(past_filter)
    right = df.where(F.col(date_col) == F.lit(recent))
    return left.select(key, *past_cols).join(right.select(key, *recent_cols), key, "inner")
