"""Toxicity scores from how well two compression dictionaries describe a text.

One zstandard dictionary holds the passages typical of toxic text, the other those
typical of ordinary text. Every window of a document is compressed with both; where
the toxic dictionary saves clearly more bytes, the window counts as a hit. A logistic
curve, fitted on labelled documents that neither dictionary has seen, turns the hits
of a document into a probability.

Null and empty texts have one empty window and no hits, so they get the lowest score.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.storage import stored

GRAM = 6
WINDOW, OVERLAP = 48, 12
#: Bytes that the toxic dictionary must save for a window to count.
SAVED = 3
_SLOTS = 22
#: Grams in one part of a long passage.
_PART = 1024
#: Both dictionaries end with this text and every window starts with it. It makes each
#: block compressible, so that zstandard never stores a short window as it is.
_LEAD = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ9876543210"
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw dictionaries and the weights of the logistic curve."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _plain(text: str | None) -> bytes:
    """Lower-case letters with single spaces: markup and punctuation hide no word."""
    return b" " + b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "


def _grams(data: bytes) -> np.ndarray:
    a = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = len(a) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(GRAM):
        h = (h << np.uint64(8)) | a[i:i + n]
    return ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)


def _teaches(plain: bytes) -> bool:
    """Whether a text teaches the dictionaries; the others fit the curve."""
    return zlib.crc32(plain) % 4 != 0


def _typical(sample: DataFrame, least_evidence: float = 60.0, least_ratio: float = 10.0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Grams typical of ordinary and of toxic texts, with their evidence.

    A gram is typical when its rate is ``least_ratio`` times that of the other class
    with a log-likelihood ratio of ``least_evidence``. One text counts a gram at most
    eight times, so that no text dominates.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, texts = np.zeros((2, 1 << _SLOTS), np.int32), [0, 0]
        for batch in batches:
            for text, label in zip(batch["_text"], batch["_label"]):
                plain = _plain(text)
                if _teaches(plain):
                    gram, n = np.unique(_grams(plain), return_counts=True)
                    counts[label, gram] += np.minimum(n, 8).astype(np.int32)
                    texts[label] += 1
        # The number of texts stands at gram -1.
        yield pd.DataFrame({"gram": [-1], "n0": texts[:1], "n1": texts[1:]})
        seen = np.flatnonzero(counts.any(0))
        for at in range(0, len(seen), 100_000):
            part = seen[at:at + 100_000]
            yield pd.DataFrame({"gram": part, "n0": counts[0, part], "n1": counts[1, part]})

    grams = sample.mapInPandas(count, "gram long, n0 long, n1 long").groupBy("gram")
    grams = stored(grams.agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "grams")
    texts = grams.where("gram = -1").first()
    n = [max(1, texts.n0), max(1, texts.n1)] if texts else [1, 1]
    expected = (F.col("n0") + F.col("n1")) / sum(n)
    evidence = sum(F.when(F.col(c) > 0, 2 * F.col(c) * F.log(F.col(c) / (expected * k))).otherwise(0.0)
                   for c, k in zip(("n0", "n1"), n))
    rated = grams.where("gram >= 0").withColumn("evidence", evidence).where(F.col("evidence") >= least_evidence)
    found = []
    for own in (0, 1):
        rare = F.col(f"n{own}") / n[own] >= least_ratio * (F.col(f"n{1 - own}") + 1) / n[1 - own]
        rows = rated.where(rare).select("gram", "evidence").toPandas()
        found.append((rows["gram"].to_numpy(np.int64), rows["evidence"].to_numpy(float)))
    return found


def _dictionaries(sample: DataFrame, max_bytes: int = 8192) -> list[bytes]:
    """Raw dictionaries of the passages that set ordinary and toxic texts apart.

    Passages are the maximal runs of typical grams, long ones in parts; they are taken by
    evidence, and only while all of their grams are new.
    """
    typical = _typical(sample)

    def weights(label: int) -> np.ndarray:
        weight = np.zeros(1 << _SLOTS)
        weight[typical[label][0]] = typical[label][1]
        return weight

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight = [weights(0), weights(1)]
        for batch in batches:
            runs: Counter[tuple[int, bytes]] = Counter()
            for text, label in zip(batch["_text"], batch["_label"]):
                plain = _plain(text)
                if _teaches(plain):
                    marks = np.concatenate([[0], (weight[label][_grams(plain)] > 0).astype(np.int8), [0]])
                    edges = np.diff(marks)
                    runs.update({(label, plain[k:min(j, k + _PART) + GRAM - 1])
                                 for i, j in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))
                                 for k in range(i, j, _PART)})
            rows = [(label, p, seen, weight[label][_grams(p)].mean()) for (label, p), seen in runs.items()]
            yield pd.DataFrame(rows, columns=["label", "passage", "seen", "mean"])

    runs = sample.mapInPandas(passages, "label int, passage binary, seen long, mean double")
    runs = runs.groupBy("label", "passage").agg(F.sum("seen").alias("seen"), F.max("mean").alias("mean"))
    runs = stored(runs.where("seen >= 3"), "passages")
    made = []
    for label in (0, 1):
        weight, taken = weights(label), []
        ranked = runs.where(F.col("label") == label).orderBy(F.desc(F.col("seen") * F.col("mean")), "passage")
        for row in ranked.select("passage").toLocalIterator():
            grams = _grams(bytes(row.passage))
            if (weight[grams] > 0).all():
                taken.append(bytes(row.passage))
                weight[grams] = 0
                if sum(map(len, taken)) >= max_bytes:
                    break
        # zstandard reaches the end of a dictionary most cheaply, so the best passages go last.
        made.append(b"\0".join([*reversed(taken), _LEAD]))
    return made


class _Scorer:
    """Compressors of one model; they can't be sent to executors, so each task makes its own."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, min_match=5)
        self._toxic, self._ordinary = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings)
            for d in (toxic, ordinary))

    def features(self, text: str | None) -> list[float]:
        data = _plain(text)
        toxic, ordinary = self._toxic.compress, self._ordinary.compress
        windows = [_LEAD + data[i:i + WINDOW + OVERLAP] for i in range(0, max(1, len(data)), WINDOW)]
        saved = [len(ordinary(w)) - len(toxic(w)) for w in windows]
        hits = sum(s >= SAVED for s in saved)
        total = sum(s for s in saved if s > 0)
        return [1.0, math.log1p(hits), hits / math.sqrt(len(windows) + 4), math.log1p(total),
                total / (len(windows) + 4)]


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Newton steps of a logistic regression with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * np.r_[0, w[1:]]
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(np.r_[1e-6, np.full(len(w) - 1, ridge)])
        w += np.linalg.solve(curve, slope)
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = 4000) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents of each class.

    The sample takes the rows with the smallest id hash, so it's the same on every run.
    Sampled texts are read whole, in tasks; equal ones count once. Rows without a label, an id or a text are passed over. Without any toxic or any
    ordinary example every text scores the share of toxic examples (0 if there are none).
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).distinct()
    sample = None
    for label in (0, 1):
        part = known.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
        sample = part if sample is None else sample.unionByName(part)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # The sample has at most 2 * max_rows rows of two numbers.
    first = F.min(F.struct("_id", F.col("_label").cast("int").alias("_label")))
    sample = texts.join(F.broadcast(sample), "_id").groupBy("_text").agg(first["_label"].alias("_label"))
    sample = stored(sample, "labelled-texts")
    sizes = {r["_label"]: r["count"] for r in sample.groupBy("_label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(_LEAD, _LEAD, (30.0 if 1 in sizes else -30.0, 0.0, 0.0, 0.0, 0.0))
    ordinary, toxic = _dictionaries(sample)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(toxic, ordinary)
        for batch in batches:
            rows = [(scorer.features(t), y) for t, y in zip(batch["_text"], batch["_label"]) if not _teaches(_plain(t))]
            yield pd.DataFrame(rows, columns=["x", "y"])

    rows = sample.mapInPandas(measure, "x array<double>, y double").orderBy("y", "x").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, 5)
    return ToxicityModel(toxic, ordinary, tuple(_fit_logistic(x, rows["y"].to_numpy(float)).tolist()))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that ``text`` is toxic; all windows of the whole text count."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = _Scorer(model.toxic, model.ordinary)
        x = np.array([scorer.features(t) for t in texts]).reshape(-1, len(model.weights))
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30))))

    return score(text)
