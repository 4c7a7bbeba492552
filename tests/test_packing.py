"""Packed lists come back as they were, and ordered writes of the fact move only their short forms."""

from __future__ import annotations

import os

import pytest
from staymart.operators.packing import frequent_items

# Made up for this test.
LISTS = [["Wifi", "Pool", "Wifi"], [], None, ["Sauna", "Wifi", "Bar \x00 x", "Sauna", "Pool", "wifi"], ["Pool"], ["Lockbox"]]


@pytest.mark.parametrize("most", [0, 2, 100])
def test_every_list_is_restored(spark, most):
    df = spark.createDataFrame(list(enumerate(LISTS)), "id int, items array<string>")
    codes = frequent_items(df, "items", most)
    assert len(codes.items) == min(most, 5)
    packed = df.withColumn("items", codes.pack(df["items"])).repartition(3)
    assert [r["items"] for r in packed.withColumn("items", codes.unpack("items")).orderBy("id").collect()] == LISTS
