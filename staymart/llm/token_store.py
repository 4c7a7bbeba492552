"""Token ids of a corpus in grammar-compressed files with random access to each document.

Documents are tokenized in ascending id order and packed into blocks. In each block,
Re-Pair replaces frequent pairs of neighbouring ids by new symbols, round after round. A
block stores its rules, the length that each rule expands to and the remaining symbols,
so one document can be read without expanding the others.

The files are Parquet, one row per block, so Spark commits them atomically and a task
that is retried leaves nothing behind. Columns of a block:

- ``shard``, ``block``: its place in the order of the corpus
- ``first_token``: ids of the shard before this block
- ``doc_ids``: the documents in order; ``doc_ends``: where each ends among the symbols
- ``rules``: little-endian unsigned 32-bit pairs; the rule of symbol ``BASE + i`` is pair i
- ``lengths``: the number of ids that each rule expands to
- ``symbols``: little-endian unsigned 32-bit symbols; those under ``BASE`` are ids

Null texts are empty; every document has at least its end id.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BASE = 1 << 24
#: A block is closed once it holds this many ids; one longer document makes a longer block.
BLOCK_IDS = 1 << 20
_BLOCKS = ("shard int, block int, first_token long, n_tokens long, doc_ids array<long>, "
           "doc_ends array<long>, rules binary, lengths binary, symbols binary")
_KEPT_PIECES = 500_000


_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or a run of white space without the last one that a word takes.
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class PieceEncoder:
    """Byte-level encoder that asks the tokenizers library once for each recent piece of text.

    Byte-level vocabularies never merge across the start of a word, so the ids of a text
    are those of its pieces, one after the other.
    """

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        added = self._tokenizer.get_added_tokens_decoder()
        self._special = {t.content: np.uint32(i).tobytes() for i, t in added.items()}
        self._cut = re.compile("(" + ("|".join(map(re.escape, self._special)) or "(?!)") + ")")
        self._split = _PIECE.findall
        self._kept: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        parts = self._cut.split(text)
        if len(parts) == 1:
            return self._split(text)
        return [p for part in parts for p in ([part] if part in self._special else self._split(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self._pieces(t) for t in texts]
        if len(self._kept) > _KEPT_PIECES:
            self._kept, self._older = {}, self._kept
        needed = set().union(*pieces) - self._kept.keys()
        known = needed & self._older.keys()
        self._kept.update(zip(known, map(self._older.__getitem__, known)))
        new = list(needed - known)
        for piece, coded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._kept[piece] = array("I", coded.ids).tobytes()
        return [np.frombuffer(b"".join(map(self._kept.__getitem__, own)), np.uint32) for own in pieces]


@lru_cache(maxsize=2)
def _encoder(spec: str) -> PieceEncoder:
    return PieceEncoder(spec)


def compress(ids: np.ndarray, ends: np.ndarray, rounds: int = 6, pairs_a_round: int = 4096,
             least_uses: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair one block; ``ends`` are the ends of its documents, which no pair crosses.

    Returns rules (n, 2), their expansion lengths, the symbols and the documents' ends
    among the symbols. Each round replaces the most frequent pairs together.
    """
    symbols = ids.astype(np.uint32)
    closes = np.zeros(len(symbols), bool)
    closes[ends[ends > 0] - 1] = True
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    for _ in range(rounds):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int32)
        slots[closes[:-1]] = 0
        counts = np.bincount(slots, minlength=1 << 20)
        counts[0] = 0
        # Only pairs in well-filled slots can be frequent; those are then counted exactly.
        places = np.flatnonzero(counts[slots] >= least_uses)
        found, which, uses = np.unique(pairs[places], return_inverse=True, return_counts=True)
        best = np.argsort(-uses, kind="stable")[:pairs_a_round]
        best = best[uses[best] >= least_uses]
        if not len(best):
            break
        rank = np.full(len(found), len(found))
        rank[best] = np.arange(len(best))
        at = np.full(len(symbols) + 1, len(found))  # the last entry stands before the first symbol
        at[places] = rank[which]
        # Of overlapping pairs the more frequent one is replaced; of equal ones the first.
        here = at[:-2]
        chosen = np.flatnonzero((here < len(best)) & (here < np.r_[len(found), here[:-1]]) & (here <= at[1:-1]))
        used = np.unique(here[chosen])
        number = np.zeros(len(best), np.uint32)
        number[used] = np.arange(len(used)) + BASE + len(rules)
        made = found[best[used]]
        made = np.stack([made >> np.uint64(32), made & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        symbols[chosen] = number[here[chosen]]
        closes[chosen] = closes[chosen + 1]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, closes = symbols[keep], closes[keep]
        lengths = np.r_[lengths, _lengths(made, lengths).sum(1).astype(np.uint32)]
        rules = np.concatenate([rules, made])
    ends_now = np.flatnonzero(closes) + 1
    return rules, lengths, symbols, ends_now


def _lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol expands to."""
    out = np.ones(symbols.shape, np.int64)
    made = symbols >= BASE
    out[made] = lengths[symbols[made] - BASE]
    return out


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids behind some symbols; any slice of a block's symbols can be expanded by itself."""
    while (made := symbols >= BASE).any():
        place = np.cumsum(1 + made) - (1 + made)
        out = np.empty(len(symbols) + int(made.sum()), np.uint32)
        out[place[~made]] = symbols[~made]
        pair = rules[symbols[made] - BASE]
        out[place[made]], out[place[made] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def write_tokens(docs: DataFrame, vocabulary: str, path: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 2) -> None:
    """Tokenize whole texts and write them to ``path`` in ascending id order.

    ``vocabulary`` is a byte-level vocabulary file on the driver's machine. Rows without
    an id come first; rows with equal ids follow each other in the order of their texts.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = _encoder(spec.value), TaskContext.get().partitionId()
        names: list[int | None] = []
        parts: list[np.ndarray] = []
        held = block = first = 0

        def close() -> pd.DataFrame:
            ends = np.cumsum([len(p) for p in parts])
            rules, lengths, symbols, doc_ends = compress(np.concatenate(parts), ends)
            row = (shard, block, first, held, list(names), doc_ends.tolist(),
                   rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), symbols.astype("<u4").tobytes())
            return pd.DataFrame([row], columns=[c.split()[0] for c in _BLOCKS.split(", ")])

        for batch in batches:
            keys = [None if pd.isna(k) else int(k) for k in batch["_id"]]
            for i in range(0, len(keys), 256):
                for key, ids in zip(keys[i:i + 256], encoder.encode(batch["_text"].iloc[i:i + 256].tolist())):
                    names.append(key)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    held += len(ids) + 1
                    if held >= BLOCK_IDS:
                        yield close()
                        first, block, held = first + held, block + 1, 0
                        names.clear()
                        parts.clear()
        if parts:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    ordered = rows.repartitionByRange("_id").sortWithinPartitions("_id", "_text")
    ordered.mapInPandas(pack, _BLOCKS).write.option("compression", "zstd").parquet(path)


def read_tokens(blocks: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents of stored blocks: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before this one in the corpus.
    """
    schema = "shard int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                rules = np.frombuffer(row.rules, "<u4").reshape(-1, 2)
                lengths, symbols = np.frombuffer(row.lengths, "<u4"), np.frombuffer(row.symbols, "<u4")
                until = np.r_[0, np.cumsum(_lengths(symbols, lengths))][np.r_[0, row.doc_ends].astype(int)]
                ids = expand(symbols, rules)
                docs = [ids[a:b] for a, b in zip(until, until[1:])]
                out = {"shard": row.shard, "doc_id": pd.array(_nullable(row.doc_ids), "Int64"),
                       "at": row.first_token + until[:-1], "n_tokens": np.diff(until),
                       "ids_crc32": [zlib.crc32(d.astype("<u4").tobytes()) for d in docs]}
                yield pd.DataFrame(out | ({"ids": docs} if with_ids else {}))

    docs = blocks.select("shard", "first_token", "doc_ids", "doc_ends", "rules", "lengths", "symbols") \
        .mapInPandas(unpack, schema)
    # One row per shard: its size doesn't depend on the number of documents.
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("_held")) \
        .select("shard", F.coalesce(F.sum("_held").over(order), F.lit(0)).alias("_before"))
    return docs.join(shards, "shard").select(
        "doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def _nullable(values) -> list[int | None]:
    return [None if pd.isna(v) else int(v) for v in values]
