"""Exact removal of long repeated strings with a family of sparse suffix arrays.

A string of ``length`` bytes that starts anywhere else, in the same document or another,
is repeated; every byte that a repeated string covers goes. The work is exact but keeps
most suffixes out of the index:

- Of all strings of ``GRAM`` bytes inside a window of ``length`` bytes, the one with the
  smallest hash, or the first of several, is its anchor. Equal windows have equal anchors, so only the suffixes that
  start at anchors are indexed, under the fingerprint of their first ``GRAM`` bytes.
- ``SuffixIndex`` takes documents in batches. The suffixes of a batch form a sorted array,
  which is merge-scanned against the arrays of earlier batches for common starts. Two
  arrays of equal rank merge into one of the next, so there are about log(batches) arrays.
- Suffixes with a common start are candidates. Consecutive windows with one anchor form a
  span; spans that repeat as a whole are settled. Windows of the other spans are compared
  one by one, by hash.

Fixed-size bit sets keep suffixes and texts that can't match out of the shuffles; a full
bit set would only let more of them through. Fingerprints have 64 bits.

Null texts are empty. Texts shorter than ``length`` bytes lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.bits import BitSet
from staymart.llm.storage import stored

GRAM = 80
_SLICE = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        return np.multiply.accumulate(np.r_[np.uint64(1), np.full(_SLICE + 4096, base, np.uint64)])

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Slice:
    """Fingerprints of all substrings of up to ``_SLICE`` bytes and a window."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        self._sums = np.r_[np.uint64(0), np.cumsum(_BYTES[codes] * _powers()[0][:len(codes)])]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self._sums[ends] - self._sums[starts]) * _powers()[1][starts])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    padded = np.r_[values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)].reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def sampled_suffixes(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchored suffixes: fingerprint, first and last window start that they anchor, and the span's fingerprint."""
    for at in range(0, len(data) - length + 1, _SLICE):
        part = data[at:at + _SLICE + length - 1]
        prints = _Slice(part)
        starts = np.arange(len(part) - GRAM + 1)
        grams = prints.of(starts, starts + GRAM)
        # The place in the lowest bits makes the first of equal grams the anchor.
        ranked = grams & ~_PLACE | starts.astype(np.uint64)
        anchors = (_least(ranked, length - GRAM + 1) & _PLACE).astype(np.int64)
        low = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        high = np.r_[low[1:], len(anchors)] - 1
        yield grams[anchors[low]], low + at, high + at, prints.of(low, high + length)


def window_prints(data: bytes, low: int, high: int, length: int) -> np.ndarray:
    """Fingerprints of the windows that start at ``low`` to ``high``."""
    starts = np.arange(high - low + 1)
    return _Slice(data[low:high + length]).of(starts, starts + length)


class SuffixIndex:
    """Suffix arrays of earlier batches, each a stored table of distinct fingerprints with its rank."""

    def __init__(self, length: int):
        self.length = length
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Index the texts (column ``_text``) of a batch; returns fingerprints (``head``) that now repeat."""
        length = self.length

        def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for at in range(0, len(rows), 200):
                    found = [s[0] for t in rows["_text"].iloc[at:at + 200] for s in sampled_suffixes(_utf8(t), length)]
                    if found:
                        yield pd.DataFrame({"head": np.concatenate(found).view(np.int64)})

        array = stored(batch.select("_text").mapInPandas(heads, "head long").groupBy("head")
                       .agg((F.count("*") > 1).alias("again")).sortWithinPartitions("head"), "suffix-array")
        repeated = array.where("again").select("head")
        rank, merged = 0, array.select("head")
        for _, level in self.levels:
            repeated = repeated.unionByName(level.join(merged, "head", "left_semi"))
        repeated = stored(repeated.distinct(), "suffix-matches")
        while self.levels and self.levels[-1][0] == rank:
            _, level = self.levels.pop()
            merged = stored(level.unionByName(merged).distinct().sortWithinPartitions("head"), "suffix-array")
            rank += 1
        self.levels.append((rank, merged))
        return repeated


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _text_key(data: bytes) -> int:
    """Equal texts keep and lose the same bytes, so they share one key."""
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def repeated_ranges(texts: DataFrame, length: int, batches: int) -> DataFrame:
    """(``_key``, low, high): first and last starts of repeated windows, by the key of the text (``_text``)."""
    index = SuffixIndex(length)
    dealt = F.pmod(F.xxhash64("_id"), F.lit(batches))
    found = None
    for batch in range(batches):
        part = index.add(texts.where(dealt == batch))
        found = part if found is None else found.unionByName(part)
    heads = BitSet(found, "head")

    def suffixes(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for at in range(0, len(batch), 200):
                parts = []
                for text in batch["_text"].iloc[at:at + 200]:
                    data = _utf8(text)
                    for head, low, high, span in sampled_suffixes(data, length):
                        own = heads.has(head)
                        parts.append((head[own].view(np.int64), span[own].view(np.int64),
                                      np.full(own.sum(), _text_key(data)), low[own], high[own]))
                if parts:
                    yield pd.DataFrame(dict(zip(("head", "span", "_key", "low", "high"),
                                                map(np.concatenate, zip(*parts)))))

    placed = stored(texts.select("_text").mapInPandas(suffixes, "head long, span long, _key long, low int, high int"),
                    "suffix-places")
    spans = stored(placed.groupBy("head", "span").agg(
        F.count("*").alias("n"), F.min(F.struct("_key", "low", "high")).alias("place")), "suffix-spans")
    whole = placed.join(spans.where("n > 1").select("head", "span"), ["head", "span"]) \
        .select("_key", "low", "high").distinct()

    several = spans.groupBy("head").agg(F.count("*").alias("_spans")).where("_spans > 1").select("head")
    open_ = stored(spans.join(several, "head").groupBy("place._key").agg(
        F.collect_list(F.struct("place.low", "place.high", (F.col("n") == 1).alias("open"))).alias("spans")), "open-spans")
    held = _texts_of(texts, BitSet(open_, "_key")).where("_text is not null").dropDuplicates(["_key"]) \
        .join(open_, "_key").select("_key", "_text", "spans")
    held = stored(held, "open-texts")
    # Windows are cut twice, so that only those that do repeat are stored and joined.
    again = stored(_windows(held, length).groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print"),
                   "repeated-windows")
    single = _windows(held, length, BitSet(again, "print")).where("open").join(again, "print") \
        .select("_key", F.col("at").alias("low"), F.col("at").alias("high"))
    return whole.unionByName(single)


def _windows(held: DataFrame, length: int, among: BitSet | None = None) -> DataFrame:
    """The windows of some texts' spans, one row each: print, _key, at, open; only ``among`` some prints if given."""
    names = ("print", "_key", "at", "open")

    def cut(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in rows:
            for key, text, own in zip(batch["_key"], batch["_text"], batch["spans"]):
                data = _utf8(text)
                for span in own:
                    prints = window_prints(data, span["low"], span["high"], length)
                    at = np.arange(span["low"], span["high"] + 1)
                    if among is not None:
                        kept = among.has(prints)
                        prints, at = prints[kept], at[kept]
                    parts.append((prints.view(np.int64), np.full(len(at), key), at, np.full(len(at), span["open"])))
                    size += len(at)
                if size >= 50_000:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))
                    parts, size = [], 0
        if parts:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))

    return held.mapInPandas(cut, "print long, _key long, at int, open boolean")


def _texts_of(texts: DataFrame, keys: BitSet) -> DataFrame:
    """Every text's key, size and SHA-256; the text itself only where its key may be among ``keys``."""
    def sign(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            data = [_utf8(t) for t in batch["_text"]]
            key = np.array([_text_key(d) for d in data], np.int64)
            yield pd.DataFrame({
                "_id": batch["_id"].astype("Int64"), "_key": key, "n_bytes": [len(d) for d in data],
                "sha256": [hashlib.sha256(d).hexdigest() for d in data],
                "_text": [t if own else None for t, own in zip(batch["_text"], keys.has(key))]})

    return texts.select("_id", "_text").mapInPandas(
        sign, "_id long, _key long, n_bytes long, sha256 string, _text string")


def covered(ranges: list, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the windows of some ranges of starts cover."""
    runs: list[tuple[int, int]] = []
    for low, high in sorted((r["low"], r["high"]) for r in ranges):
        if runs and low <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], high + length))
        else:
            runs.append((low, high + length))
    return runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   batches: int = 2) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes), kept_sha256 and removed (the runs as byte offsets, end exclusive).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    ranges = stored(repeated_ranges(texts, length, batches), "repeated-ranges")
    by_text = ranges.groupBy("_key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    def remove(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            out = []
            for text, ranges, sha in zip(batch["_text"], batch["ranges"], batch["sha256"]):
                runs = [] if ranges is None else covered(ranges, length)
                if runs:
                    data, kept, at = _utf8(text), hashlib.sha256(), 0
                    for start, end in runs:
                        kept.update(data[at:start])
                        at = end
                    kept.update(data[at:])
                    sha = kept.hexdigest()
                out.append((sum(e - s for s, e in runs), len(runs), sha, [{"start": s, "end": e} for s, e in runs]))
            yield pd.DataFrame({"doc_id": batch["_id"].astype("Int64"), "n_bytes": batch["n_bytes"],
                                **dict(zip(("n_removed", "n_spans", "kept_sha256", "removed"), zip(*out)))})

    # Texts that surely have no ranges travel without their text.
    return _texts_of(texts, BitSet(ranges, "_key")).join(by_text, "_key", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                "removed array<struct<start:int,end:int>>")
