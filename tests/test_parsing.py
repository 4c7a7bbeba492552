"""Cleaning rules on hand-made values, including odd spellings."""

from __future__ import annotations

import decimal

import pytest

from staymart.functions import arithmetic as A
from staymart.functions import parsing as P


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr("v").alias("out")).first()["out"]


@pytest.mark.parametrize("text, expected", [
    (" $1,234.50 ", decimal.Decimal("1234.5")),
    ("-$5", decimal.Decimal("-5")),
    ("85", decimal.Decimal("85")),
    ("$1.234,00", decimal.Decimal("1.234")),
    ("", None), ("N/A", None), ("TBD", None), ("(12)", None), ("$ 1 2 0", None), ("1e3", None),
    (None, None),
])
def test_money(spark, text, expected):
    got = _one(spark, P.parse_money, text)
    assert (got is None and expected is None) or got == expected


def test_money_accepts_numbers(spark):
    assert _one(spark, P.parse_money, 85, "int") == decimal.Decimal("85")
    assert _one(spark, P.parse_money, 85.5, "double") == decimal.Decimal("85.5")


@pytest.mark.parametrize("text, expected", [
    (" T ", True), ("true", True), ("1", True), ("FALSE", False), (" f", False), ("0", False),
    ("yes", None), ("no", None), ("2", None), ("maybe", None), ("", None), (None, None),
])
def test_flag(spark, text, expected):
    assert _one(spark, P.parse_flag, text) is expected


def test_flag_accepts_booleans(spark):
    assert _one(spark, P.parse_flag, False, "boolean") is False


@pytest.mark.parametrize("text, expected", [
    ('["a", "a", " "]', ["a", "a"]),
    ('[" Lockbox ", null, "", "FIRST AID KIT"]', ["Lockbox", "FIRST AID KIT"]),
    ("[]", []),
    ('["Caf\\u00e9 \\"bar\\""]', ['Café "bar"']),
    ("{}", None), ("['a']", None), ('["a",', None), ('["a"] x', None), ('["a", 1]', None),
    ('[["a"]]', None), ("not available", None), (None, None),
])
def test_amenity_list(spark, text, expected):
    assert _one(spark, P.parse_amenity_list, text) == expected


def test_has_item_matches_whole_items_case_blind(spark):
    df = spark.createDataFrame([(["Central air conditioning", "AIR CONDITIONING"],), (["Lock box"],),
                                ([],), (None,)], "a array<string>")
    got = [r[0] for r in df.select(P.has_item("a", "air conditioning")).collect()]
    assert got == [True, False, False, None]


@pytest.mark.parametrize("num, den, expected", [
    ("2124996", "10000000", 21.2), ("1", "3", 33.3), ("2", "3", 66.7), ("1", "8", 12.5),
    ("-1", "8", -12.5), ("-0.0001", "100", 0.0), ("5", "0", None), ("250", "300", 83.3),
])
def test_exact_percent(spark, num, den, expected):
    df = spark.createDataFrame([(decimal.Decimal(num), decimal.Decimal(den))],
                               "n decimal(38,9), d decimal(38,9)")
    got = df.select(A.percent("n", "d")).first()[0]
    assert got == expected
