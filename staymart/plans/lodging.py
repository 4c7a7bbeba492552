"""The model graph over one set of raw sources, built lazily.

``Lodging`` holds the raw DataFrames and exposes each model as a property. Each
property is a lazy DataFrame: nothing runs until an action, and Catalyst sees
the whole chain from the Parquet scans to the report, so filters and column
pruning reach the scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staymart.operators.packing import frequent_items
from staymart.plans import models as M
from staymart.session import shared_dir
from staymart.sources import readers


@dataclass
class Lodging:
    """Raw listings, calendar and amenity change log, and the models derived from them."""

    listings: DataFrame
    calendar: DataFrame
    changelog: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Lodging":
        raw = readers.read_sources(spark, source_dir)
        return cls(raw.listings, raw.calendar, raw.changelog)

    @property
    def spark(self) -> SparkSession:
        return self.calendar.sparkSession

    @cached_property
    def stg_listings(self) -> DataFrame:
        return M.stg_listings(self.listings)

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return M.stg_calendar(self.calendar)

    @cached_property
    def stg_amenities_changelog(self) -> DataFrame:
        return M.stg_amenities_changelog(self.changelog)

    @cached_property
    def spans(self) -> DataFrame:
        return M.int_amenities_changelog_spanned(self.stg_amenities_changelog)

    @cached_property
    def daily_amenities(self) -> DataFrame:
        return M.int_daily_listing_amenities(self.stg_calendar, self.stg_listings, self.spans)

    @cached_property
    def dim_listings(self) -> DataFrame:
        return M.dim_listings(self.stg_listings)

    @cached_property
    def fact(self) -> DataFrame:
        return M.fct_daily_listing_performance(self.stg_calendar, self.stg_listings, self.spans)

    @cached_property
    def packed_fact(self) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """The fact with short forms of its amenity lists, and the function that restores them.

        A list is far larger than the rest of a night, so tables ordered by night move the
        short forms and restore the lists as they write. The most frequent items are
        found in the listings' baselines first.
        """
        codes = frequent_items(M.listing_baselines(self.stg_listings), "baseline_amenities")
        fact = M.fct_daily_listing_performance(self.stg_calendar, self.stg_listings, self.spans, codes)
        return fact, lambda df: df.withColumn("amenities", codes.unpack("amenities"))

    @cached_property
    def amenity_revenue_monthly(self) -> DataFrame:
        return M.rpt_amenity_revenue_monthly(self.fact)

    def neighborhood_pricing_change(self, past: dt.date = M.DEFAULT_PAST,
                                    recent: dt.date = M.DEFAULT_RECENT) -> DataFrame:
        stored = self.__dict__.get("neighborhood_pricing")
        if stored is not None and (past, recent) == (M.DEFAULT_PAST, M.DEFAULT_RECENT):
            return stored
        return M.rpt_neighborhood_pricing_change(self.fact, past, recent)

    @classmethod
    def with_models(cls, base: "Lodging", **stored: DataFrame) -> "Lodging":
        """A copy of ``base`` whose named models are replaced by already stored tables.

        Downstream models and checks then read the stored tables instead of
        recomputing them from the raw sources.
        """
        out = cls(base.listings, base.calendar, base.changelog)
        out.__dict__.update(stored)
        return out

    @cached_property
    def picky_renter_longest_stay(self) -> DataFrame:
        return M.rpt_picky_renter_longest_stay(self.fact)

    def materialized(self) -> "Lodging":
        """A copy whose shared models are checkpointed to the session's checkpoint folder.

        Jobs that read the same models many times (such as the check suite)
        then compute each once; the checkpoint also cuts the lineage, so a lost
        executor re-reads checkpoint files instead of recomputing from the
        raw sources.
        """
        shared_dir(self.spark)
        stg_cal = self.stg_calendar.checkpoint()
        stg_changes = self.stg_amenities_changelog
        spans = M.int_amenities_changelog_spanned(stg_changes).checkpoint()
        fact = M.fct_daily_listing_performance(stg_cal, self.stg_listings, spans).checkpoint()
        daily = M.int_daily_listing_amenities(stg_cal, self.stg_listings, spans)
        return Lodging.with_models(self, stg_calendar=stg_cal, spans=spans, fact=fact,
                                   daily_amenities=daily)
