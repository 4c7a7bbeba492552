"""Declared schemas of the three raw sources and the later calendar extract.

Raw values arrive as extracted: typed columns may be missing or NULL, and the
two columns the cleaners parse (``available`` and ``price``) may arrive as text,
boolean or number. Readers cast every column to the type declared here.
"""

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("host_since", T.TimestampNTZType()),
    T.StructField("host_location", T.StringType()),
    T.StructField("host_verifications", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("accommodates", T.IntegerType()),
    T.StructField("bathrooms_text", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("beds", T.IntegerType()),
    T.StructField("amenities", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("number_of_reviews", T.IntegerType()),
    T.StructField("first_review", T.DateType()),
    T.StructField("last_review", T.DateType()),
    T.StructField("review_scores_rating", T.DoubleType()),
])

CALENDAR = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("available", T.StringType()),
    T.StructField("reservation_id", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("minimum_nights", T.IntegerType()),
    T.StructField("maximum_nights", T.IntegerType()),
])

AMENITIES_CHANGELOG = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("change_at", T.TimestampNTZType()),
    T.StructField("amenities", T.StringType()),
])

# The later extract has exactly the calendar's columns.
CALENDAR_DELTA = CALENDAR

BY_TABLE = {
    "listings": LISTINGS,
    "calendar": CALENDAR,
    "amenities_changelog": AMENITIES_CHANGELOG,
    "calendar_delta": CALENDAR_DELTA,
}
