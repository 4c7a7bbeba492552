"""Byte-pair encoding of whole texts with a published vocabulary, and its inverse.

A word starts as single symbols. A priority queue holds the merge rank of every pair of
neighbours; the best pair is merged in a doubly linked list, its new neighbours are
queued, and queue entries whose symbols have changed since are skipped.

Text repeats its words, so each task keeps the ids of recent words. The vocabulary file
is read once on the driver; it has a fixed size and is sent to the executors.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Unicode white space; str.split() also cuts at the four separators \x1c to \x1f.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_KEPT = 200_000
#: Rows that are encoded before their results go back to Spark.
_SLICE = 256


class _Recent(dict):
    """Results of ``make`` for the latest keys: two generations of at most ``_KEPT`` entries each."""

    def __init__(self, make):
        super().__init__()
        self._make, self._older = make, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= _KEPT:
            self._older = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


def merge_word(ids: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge neighbouring ids, lowest rank first and leftmost among equals.

    ``ranks`` has the rank of each pair under ``first << 32 | second``, ``merged`` the id
    that the merge of a rank makes. A queue entry is ``rank << 32 | position``.
    """
    end = len(ids)
    rank_of, push, pop = ranks.get, heapq.heappush, heapq.heappop
    queue = []
    for i in range(end - 1):
        if (rank := rank_of(ids[i] << 32 | ids[i + 1])) is not None:
            queue.append(rank << 32 | i)
    if not queue:
        return ids
    heapq.heapify(queue)
    ids = [*ids, -1]  # the last entry ends the list
    left, right = list(range(-1, end)), list(range(1, end + 2))
    while queue:
        entry = pop(queue)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        j = right[i]
        if ids[i] < 0 or ids[j] < 0 or rank_of(ids[i] << 32 | ids[j]) != rank:
            continue  # stale: one of the two has been merged since
        made = ids[i] = merged[rank]
        ids[j] = -1
        before, after = left[i], right[j]
        right[i], left[after] = after, i
        if before >= 0 and (rank := rank_of(ids[before] << 32 | made)) is not None:
            push(queue, rank << 32 | before)
        if after < end and (rank := rank_of(made << 32 | ids[after])) is not None:
            push(queue, rank << 32 | i)
    return [i for i in ids if i >= 0]


def _byte_symbols() -> list[str]:
    """A printable character for each byte: itself where it is printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordEncoder:
    """Encoder for vocabulary files whose words end in a suffix and whose white space is dropped."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        vocab: dict[str, int] = model["vocab"]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        self._ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(merges)}
        self._merged = [made for _, _, made in merges]
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._cut = re.compile("(" + ("|".join(map(re.escape, self._special)) or "(?!)") + ")")
        self._word = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        #: The id of each byte inside a word and at its end; a byte that the vocabulary lacks has none.
        self._inner = [vocab.get(s) for s in _byte_symbols()]
        self._last = [vocab.get(s + (model["end_of_word_suffix"] or "")) for s in _byte_symbols()]
        self._tokens = {i: t for t, i in [*vocab.items(), *self._special.items()]}
        self._words, self._chunks = _Recent(self._encode_word), _Recent(self._encode_chunk)

    def _encode_word(self, word: str) -> bytes:
        data = word.encode("utf-8", "replace")
        ids = [*map(self._inner.__getitem__, data[:-1]), self._last[data[-1]]]
        if None in ids:
            ids = [i for i in ids if i is not None]
        return array("i", merge_word(ids, self._ranks, self._merged)).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """The ids of one run of characters without white space, as 32-bit integers."""
        if chunk.isalpha():
            return self._words[chunk]
        return b"".join(map(self._words.__getitem__, self._word.findall(chunk)))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; null and empty texts have none."""
        ids: list[bytes] = []
        for part in self._cut.split(text or ""):
            if part in self._special:
                ids.append(array("i", [self._special[part]]).tobytes())
                continue
            # Each character is lowered by itself; str.lower() would treat a final sigma apart.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            chunks = filter(None, _SPACE.split(part)) if _SEPARATORS.search(part) else part.split()
            ids += map(self._chunks.__getitem__, chunks)
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray | None) -> str:
        """The vocabulary strings of the ids, one after the other with a space between, special ones included."""
        return " ".join(map(self._tokens.__getitem__, () if ids is None else ids.tolist()))


@lru_cache(maxsize=2)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def encode_words(docs: DataFrame, vocabulary: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Encode a text column and decode it again: the columns ``keep``, ``ids`` (array of int) and ``decoded``.

    ``vocabulary`` is the path of the vocabulary file on the machine that runs the driver.
    Null and empty texts give an empty array and an empty string.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL("ids array<int>, decoded string").fields])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                ids = [encoder.encode(t) for t in part.column(len(keep)).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array([encoder.decode(i) for i in ids], pa.string())], names=schema.names)

    return rows.mapInArrow(both, schema)
