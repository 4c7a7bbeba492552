"""Probable duplicate listings: the same host with the same title or the same amenity text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions import parsing as P
from staymart.operators.components import smallest_label_components


def listing_link_keys(stg_list: DataFrame) -> DataFrame:
    """(listing, key) memberships: a listing joins one key per title and one per amenity text.

    Keys carry the host, so only listings of one host are ever linked. Titles
    compare stripped of surrounding white space and lower-cased; amenity texts
    compare exactly. NULL titles and texts make no key.
    """
    rows = stg_list.where(F.col("host_id").isNotNull())
    title = F.lower(P.strip_space("listing_name"))
    by_title = rows.where(F.col("listing_name").isNotNull()).select(
        "listing_id", F.struct(F.lit("title").alias("kind"), F.col("host_id"), title.alias("value")).alias("key"))
    by_text = rows.where(F.col("amenities").isNotNull()).select(
        "listing_id", F.struct(F.lit("amenities").alias("kind"), F.col("host_id"),
                               F.col("amenities").alias("value")).alias("key"))
    return by_title.unionByName(by_text)


def duplicate_listing_groups(stg_list: DataFrame) -> DataFrame:
    """Connected groups of two or more linked listings: listing_id, group_id (smallest id), group_size."""
    keys = listing_link_keys(stg_list).select("listing_id", F.xxhash64("key").alias("key_hash"), "key")
    memberships = keys.select(F.col("listing_id").alias("node"), F.struct("key_hash", "key").alias("key"))
    labels = smallest_label_components(memberships)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    sized = labels.join(sizes.where(F.col("group_size") >= 2), "component")
    return sized.select(
        F.col("node").alias("listing_id"), F.col("component").alias("group_id"), "group_size")
