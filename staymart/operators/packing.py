"""Short forms of string lists, for shuffles and sorts that carry a list on every row.

The most frequent items travel as small numbers, any other item as text beside them, so
every list is restored as it was: same items, same order, same repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items that get a number: as many as one byte holds beside the mark for all others.
MOST_ITEMS = 255
_OTHER = -128

# Separates the numbered items in one literal; items that contain it get no number.
_END = "\x00"


@dataclass(frozen=True)
class ItemCodes:
    """Numbers for items, by their place in ``items``."""

    items: tuple[str, ...]

    @property
    def _known(self) -> Column:
        return F.split(F.lit(_END.join(self.items)), _END)

    def pack(self, items: Column) -> Column:
        """The short form of a list without NULL items; a mark stands for the next item of ``others``."""
        # An item that isn't known has position 0.
        codes = F.transform(items, lambda item: (F.array_position(self._known, item) + _OTHER).cast("byte"))
        others = F.filter(items, lambda item: F.array_position(self._known, item) == 0)
        return F.when(items.isNotNull(), F.struct(codes.alias("codes"), others.alias("others")))

    def unpack(self, column: str) -> Column:
        """The list whose short form is in ``column``."""
        codes, others = F.col(column)["codes"], F.col(column)["others"]

        def known(code: Column) -> Column:
            return F.get(self._known, code.cast("int") - _OTHER - 1)

        def any_item(code: Column, at: Column) -> Column:
            place = F.size(F.filter(F.slice(codes, F.lit(1), at + 1), lambda c: c == _OTHER))
            return F.when(code != _OTHER, known(code)).otherwise(F.get(others, place - 1))

        return F.when(F.size(others) == 0, F.transform(codes, known)).otherwise(F.transform(codes, any_item))


def frequent_items(lists: DataFrame, column: str, most: int = MOST_ITEMS) -> ItemCodes:
    """Numbers for the ``most`` frequent items of the lists in ``column``."""
    items = lists.select(F.explode(column).alias("item")).where(~F.contains("item", F.lit(_END)))
    top = items.groupBy("item").count().orderBy(F.desc("count"), "item").limit(most)
    return ItemCodes(tuple(r["item"] for r in top.collect()))
