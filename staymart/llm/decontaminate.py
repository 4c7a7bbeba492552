"""Finding benchmark items in documents, small edits included.

An item may differ from a passage by ``k`` edits, a share of its length. Cut into
``k + 1`` pieces, at least one piece must then occur unchanged (the pigeonhole
principle). One automaton finds the pieces of many items in a document; around each hit,
Myers' bit-parallel algorithm computes the edit distance between item and passage.

Case and kinds of white space don't count. Null and blank items match nothing, nor do
null and empty documents. Rows that repeat an item are one item.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELDS = ("item_id", "start", "end", "distance")
_SPACES = "\t\n\v\f\r\x85\xa0\u2028\u2029"


def _plain(text: str | None) -> str:
    """Lower case with plain spaces; every character keeps its place."""
    text = text or ""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    for space in _SPACES:
        lowered = lowered.replace(space, " ")
    return lowered


def cut(item: str, error_rate: float, least_piece: int) -> tuple[int, list[tuple[int, str]]]:
    """The edits allowed for an item and its pieces with their offsets.

    Short items allow fewer edits, so that no piece gets shorter than ``least_piece``.
    """
    budget = max(0, min(int(len(item) * error_rate), len(item) // least_piece - 1))
    bounds = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return budget, [(a, item[a:b]) for a, b in zip(bounds, bounds[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends first.

    Bit i of the two columns tells whether the distance rises or falls from row i to i + 1.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    rises, falls = full, 0
    distance = len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        match = places.get(c, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


class _Finder:
    """The automaton for a block of items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, least_piece: int):
        self._items: list[tuple[int, str, int]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget, own = cut(text, error_rate, least_piece)
            for offset, piece in own:
                pieces.setdefault(piece, []).append((len(self._items), offset))
            self._items.append((item_id, text, budget))
        self._automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self._automaton.add_word(piece, (len(piece), uses))
        self._automaton.make_automaton()

    def leaks(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, start, end, distance) of every passage within an item's budget."""
        text = _plain(text)
        starts: dict[int, set[int]] = {}
        for last, (size, uses) in self._automaton.iter(text):
            for item, offset in uses:
                starts.setdefault(item, set()).add(last + 1 - size - offset)
        found = []
        for item, hits in starts.items():
            item_id, wanted, budget = self._items[item]
            reach = -1
            for start in sorted(hits):
                if start <= reach:
                    continue  # the same passage, seen through another piece
                low = max(0, start - budget)
                part = text[low:start + len(wanted) + budget]
                distance, end = best_match(wanted, part)
                if distance <= budget:
                    # The reversed match ends where the passage starts.
                    _, size = best_match(wanted[::-1], part[:end][::-1])
                    found.append((item_id, low + end - size, low + end, distance))
                    reach = start + budget
        return sorted(set(found))


def item_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                block_chars: int = 4_000_000) -> Iterator[list[tuple[int, str]]]:
    """Distinct items in blocks of about ``block_chars`` characters, so that each block can be broadcast."""
    rows = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(id_col).cast("long"), F.col(text_col)).distinct()
    block, held = [], 0
    for item_id, text in rows.toLocalIterator():
        text = _plain(text).strip()
        if text:
            block.append((item_id, text))
            held += len(text)
        if held >= block_chars:
            yield block
            block, held = [], 0
    yield block


def leaks(text: Column | str, items: list[tuple[int, str]], error_rate: float = 0.05,
          least_piece: int = 12) -> Column:
    """Passages of a text column that match one block of items: an array of structs.

    ``start`` and ``end`` are character offsets in the text.
    """

    @F.pandas_udf("array<struct<item_id:long,start:int,end:int,distance:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = _Finder(items, error_rate, least_piece) if items else None
        for texts in batches:
            yield pd.Series([[dict(zip(_FIELDS, hit)) for hit in finder.leaks(t)]
                             if finder else [] for t in texts])

    return find(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               error_rate: float = 0.05) -> DataFrame:
    """One row for each passage of a document that repeats a benchmark item."""
    found = None
    for block in item_blocks(benchmark):
        part = docs.select(F.col(id_col).alias("doc_id"), F.explode(leaks(text_col, block, error_rate)).alias("leak")) \
            .select("doc_id", "leak.*")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", error_rate: float = 0.05) -> DataFrame:
    """The documents that repeat no benchmark item, with all of their columns."""
    for block in item_blocks(benchmark):
        docs = docs.where(F.size(leaks(text_col, block, error_rate)) == 0)
    return docs
