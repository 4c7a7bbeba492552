"""Personal data in texts: strict patterns, and a classifier for what they leave out.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers; what
they match and their checks accept is always reported. They miss data that stands next to
other numbers (two cards in a row look like one number that is too long) or is written
loosely ("name [at] host [dot] org"). For those, generous generators propose overlapping
spans, boosted trees judge each by its format and surroundings, and spans over a
calibrated threshold are added where they touch no strict one.

The trees learn from a bounded sample of the corpus itself: strict matches are the
positive examples; matches that fail their checks and parts of strict matches are the
negative ones. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.boosting import BoostedTrees, fit

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind:string,start:int,end:int,strict:boolean>"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[0-9](?:[\x20().+-]{0,3}[0-9])+")
_DIGITS = re.compile(r"[0-9]+")
_LOOSE_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}){1,8}")
_HINT = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|card|visa|credit|mail|contact|ip|host|address)\b")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_matches(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """(kind, start, end, accepted) of every leftmost, non-overlapping pattern match, kind by kind."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield 0, start, end, True
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        yield 1, *match.span(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split("."))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() < 40 else ""
        yield 2, *match.span(), 13 <= len(digits) <= 19 and _luhn(digits)
    for match in _PHONE.finditer(text):
        yield 3, *match.span(), 9 <= sum(c.isdigit() for c in match[0]) <= 15


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of everything that could be personal data; spans may overlap."""
    if "@" in text or "[" in text or "(" in text:
        for match in _LOOSE_EMAIL.finditer(text):
            yield 0, *match.span()
    for run in _NUMBERS.finditer(text):
        groups = [(m.start() + run.start(), m.end() + run.start()) for m in _DIGITS.finditer(run[0])]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for j in range(i, len(groups)):
                digits += groups[j][1] - groups[j][0]
                if digits > 19:
                    break
                end = groups[j][1]
                if j - i == 3 and text[start:end].count(".") == 3 and digits <= 12:
                    yield 1, start, end
                if digits >= 13:
                    yield 2, start, end
                if 9 <= digits <= 15:
                    yield 3, start - (text[start - 1:start] == "+"), end


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span = text[start:end]
    groups = [len(g) for g in _DIGITS.findall(span)] or [0]
    digits = "".join(_DIGITS.findall(span)) if sum(groups) < 40 else ""
    before, after = text[start - 1:start] if start else "", text[end:end + 1]

    def side(c: str) -> int:
        return 0 if not c or c.isspace() else 2 if c.isalnum() else 1

    return [
        kind, sum(groups), _luhn(digits), len(groups), max(groups), min(groups), span[:1] == "+", "(" in span,
        len(set(span) & set(" .-()")), span.count("."), all(int(g) <= 255 for g in _DIGITS.findall(span)[:9]),
        "@" in span, side(before), side(after), bool(_HINT.search(text, max(0, start - 30), end + 10)),
        len(set(digits)),
    ]


class Taken:
    """Stretches of a text that are taken, apart from each other and in order, so that a look-up is a bisection."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self._starts: list[int] = []
        self._ends: list[int] = []
        for start, end in sorted(spans):  # they may overlap
            if self._ends and start < self._ends[-1]:
                self._ends[-1] = max(end, self._ends[-1])
            else:
                self._starts.append(start)
                self._ends.append(end)

    def free(self, start: int, end: int) -> bool:
        before = bisect_left(self._starts, end)
        return before == 0 or self._ends[before - 1] <= start

    def add(self, start: int, end: int) -> None:
        """Take a stretch that is free."""
        at = bisect_left(self._starts, end)
        self._starts.insert(at, start)
        self._ends.insert(at, end)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and the least probability for a span to count."""

    trees: BoostedTrees | None
    least: float


def _examples(text: str) -> Iterator[tuple[list[float], float]]:
    """Labelled candidates; parts of rejected matches may be anything and teach nothing."""
    strict = list(strict_matches(text))
    accepted = {m[:3] for m in strict if m[3]}
    rejected = {m[:3] for m in strict if not m[3]}
    taken = Taken((s, e) for _, s, e in accepted)
    for span in candidates(text):
        if span in accepted or span in rejected:
            yield features(text, *span), float(span in accepted)
        elif not taken.free(span[1], span[2]):
            yield features(text, *span), 0.0


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = 20_000,
          max_examples: int = 40_000, precision: float = 0.98) -> PiiModel:
    """Fit the trees on the spans of at most ``max_docs`` documents, those with the smallest id hash.

    Half of the examples set the threshold: the lowest one over which the share of true
    spans reaches ``precision``. Without examples of both classes nothing is added.
    """
    n = len(features("", 0, 0, 0))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(x, y) for text in batch["_text"] for x, y in _examples(text)]
            yield pd.DataFrame(rows, columns=["x", "y"])

    ids = docs.select(F.col(id_col).alias("_id")).where("_id is not null")
    ids = ids.orderBy(F.xxhash64("_id"), "_id").limit(max_docs).distinct()
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # At most max_docs ids are broadcast.
    seen = texts.join(F.broadcast(ids), "_id").select("_text").mapInPandas(learn, "x array<double>, y double")
    rows = seen.orderBy(F.xxhash64("x"), "y").limit(max_examples).toPandas()
    y = rows["y"].to_numpy(float)
    x = np.array(rows["x"].tolist(), float).reshape(-1, n)
    half = np.arange(len(y)) % 2 == 0
    if min(len(set(y[half])), len(set(y[~half]))) < 2:
        return PiiModel(None, 1.0)
    trees = fit(x[half], y[half])
    p = trees.probability(x[~half])
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(y[~half][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return PiiModel(trees, max(0.5, float(p[order][good[-1]])) if len(good) else 1.0)


def find_spans(text: str | None, model: PiiModel) -> list[tuple[str, int, int, bool]]:
    """Spans (kind, start, end, strict) by kind, then start."""
    text = text or ""
    strict = [m[:3] for m in strict_matches(text) if m[3]]
    found = [(*m, True) for m in strict]
    if model.trees is not None:
        taken = Taken((s, e) for _, s, e in strict)
        open_ = [c for c in candidates(text) if taken.free(c[1], c[2])]
        if open_:
            p = model.trees.probability(np.array([features(text, *c) for c in open_], float))
            for score, span in sorted(zip(p.tolist(), open_), key=lambda c: (-c[0], c[1][1] - c[1][2], c[1])):
                if score >= model.least and taken.free(span[1], span[2]):
                    found.append((*span, False))
                    taken.add(span[1], span[2])
    return [(KINDS[k], s, e, b) for k, s, e, b in sorted(found)]


def personal_data(text: Column | str, model: PiiModel) -> Column:
    """All personal data of a text: an array of structs with character offsets, end exclusive."""

    @F.pandas_udf(f"array<{SPAN}>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "strict")
        return pd.Series([[dict(zip(names, s)) for s in find_spans(t, model)] for t in texts])

    return find(text)


def redacted(text: Column | str, model: PiiModel) -> Column:
    """The text with each span of personal data replaced by its kind in brackets; null stays null.

    Overlapping spans are replaced together, by the kind of the one that starts first.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _redact(t, find_spans(t, model)) for t in texts], dtype=object)

    return redact(text)


def _redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
