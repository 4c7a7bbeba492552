"""Column expressions that parse raw text into typed values.

All of them are built from Spark's own functions, so they stay inside the JVM,
take part in whole-stage code generation where Spark allows it, and never turn
a bad value into an error: anything that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), stripped from both ends of values:
# tab to carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

# A plain signed decimal number: digits with an optional fraction, or a bare fraction.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

MONEY_TYPE = "decimal(38,9)"

# Availability spellings, compared after trimming and lower-casing.
TRUE_WORDS = ("t", "true", "1")
FALSE_WORDS = ("f", "false", "0")

# A flat JSON array whose items are double-quoted strings or nulls, and nothing after it.
_JSON_SPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_JSON_ITEM = rf"(?:{_JSON_STRING}|null)"
FLAT_STRING_ARRAY = (
    rf"^{_JSON_SPACE}\[{_JSON_SPACE}"
    rf"(?:{_JSON_ITEM}(?:{_JSON_SPACE},{_JSON_SPACE}{_JSON_ITEM})*+{_JSON_SPACE})?"
    rf"\]{_JSON_SPACE}\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space (Unicode-aware) from both ends of a string."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_money(c: Column | str) -> Column:
    """Money text to ``decimal(38,9)``.

    The value is taken as text, stripped of surrounding white space, and every
    ``$`` and ``,`` is deleted wherever it stands; what remains must be a plain
    signed decimal number. ``' $1,234.00 '`` is 1234, ``'-$25.00'`` is -25 and
    ``'$1.234,00'`` is 1.234; ``'N/A'``, ``''`` and ``'$ 1 2 0'`` are NULL.
    """
    text = F.translate(strip_space(_col(c).cast("string")), "$,", "")
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(MONEY_TYPE)).otherwise(
        F.lit(None).cast(MONEY_TYPE))


def parse_flag(c: Column | str) -> Column:
    """Availability text or boolean to a three-valued boolean.

    ``t``, ``true`` and ``1`` are TRUE and ``f``, ``false`` and ``0`` are FALSE,
    after trimming and lower-casing; anything else, NULL included, is NULL.
    Spark's own boolean cast is not used because it also accepts ``yes``/``no``.
    """
    text = F.lower(strip_space(_col(c).cast("string")))
    return (F.when(text.isin(*TRUE_WORDS), F.lit(True))
            .when(text.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def is_amenity_array(c: Column | str) -> Column:
    """TRUE when the text is a flat JSON array of strings and nulls, else FALSE."""
    return F.coalesce(_col(c).rlike(FLAT_STRING_ARRAY), F.lit(False))


def parse_amenity_list(c: Column | str) -> Column:
    """Amenity JSON text to ``array<string>``.

    Items are stripped of surrounding white space; NULL and blank items are
    dropped; case, order and repeats are kept. ``'[]'`` gives an empty array.
    NULL text, or text that is not a flat JSON array of double-quoted strings
    and nulls with nothing after it, gives NULL.
    """
    text = _col(c)
    items = F.from_json(text, "array<string>", {"allowSingleQuotes": "false"})
    trimmed = F.transform(items, strip_space)
    kept = F.filter(trimmed, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.when(is_amenity_array(text), kept).otherwise(F.lit(None).cast("array<string>"))


def has_item(arr: Column | str, label: str) -> Column:
    """Whether some item, lower-cased, equals ``label`` exactly (whole items only).

    NULL for a NULL list; FALSE for an empty one.
    """
    a = _col(arr)
    return F.when(a.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.exists(a, lambda x: F.lower(x) == F.lit(label)))


def has_all_items(arr: Column | str, labels: list[str] | tuple[str, ...]) -> Column:
    """Whether every label is some item of the list, compared lower-cased."""
    a = _col(arr)
    cond = F.lit(True)
    for label in labels:
        cond = cond & F.exists(a, _equals_lowered(label.lower()))
    return F.when(a.isNull(), F.lit(None).cast("boolean")).otherwise(cond)


def _equals_lowered(label: str):
    return lambda x: F.lower(x) == F.lit(label)


def lower_distinct_sorted(arr: Column | str) -> Column:
    """Lower-cased items, each once, sorted by code point."""
    return F.array_sort(F.array_distinct(F.transform(_col(arr), F.lower)))
