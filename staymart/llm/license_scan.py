"""License notices in documents: names, standard file headers and whole license texts.

Words are compared without case, punctuation and line breaks, so notices may span lines
and comment signs. Names of licenses are found by their usual wordings. Headers and texts
are the published ones; they may differ in some words, but a text that names its license
must name the same one. Of notices that overlap, the one whose known wording saves the most
bytes as a zstandard raw dictionary is reported; all others are reported side by side.

Null and empty texts hold nothing. Equally good notices are ranked by place, then name.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*")
#: Words that may stand between the name of a license and its version.
_GAP = (r"(?: (?:as|published|by|the|free|software|foundation|fsf|either|gnu|gpl|lgpl|agpl|mpl|gfdl|fdl|license|under"
        r"|terms|of|its))*")
_UNDER = r"(?:licensed|released|distributed|available|published|provided|covered) under(?: (?:the|a|terms|of))*"
#: Words before a name that belong to its notice.
_LEAD = frozenset("licensed released distributed available published provided covered under the this work is are terms "
                  "of into public domain spdx license identifier".split())
_PIECE = 8
_OUT = "start int, end int, license string, saved double, differences array<string>"


def _number(version: str) -> str:
    return re.escape(version.removesuffix(".0")) + (r"(?:\.0)?" if version.endswith(".0") else "")


def _versions(full: str, short: str, version: str) -> str:
    number = _number(version)
    return (rf"(?:{full}|{short}){_GAP} (?:version|ver|v) {number}|(?:{full}) {re.escape(version)}"
            rf"|(?:gnu )?(?:{short})(?: license)? {number}"
            rf"|version {number}(?: or later)? of(?: the)? (?:{full}|(?:gnu )?(?:{short}))")


def _plain(name: str) -> str:
    return rf"{name} license|{_UNDER} {name}(?: license)?|license(?: identifier| is)? {name}"


_GPL = r"(?:gnu )?(?<!lesser )(?<!library )(?<!affero )general public license"
_LGPL = r"(?:gnu )?(?:lesser|library) general public license"
#: License, words of which one stands in each of its names, and the names.
_NAMES = [
    ("All-Rights-Reserved", "rights reserved", r"all rights reserved"),
    *(("AGPL-" + v, "affero|agpl", _versions("(?:gnu )?affero general public license", "agplv?", v)) for v in ("1.0", "3.0")),
    *(("Apache-" + v, "apache", _versions("apache(?: software)? license", rf"(?:{_UNDER}|license|identifier) apache", v)
        + rf"|apache(?: version| v)? {_number(v)} license") for v in ("1.0", "1.1", "2.0")),
    ("BSD-2-Clause", "bsd", r"(?:2|two) clause bsd(?: license)?|bsd (?:2|two) clause(?: license)?|simplified bsd license"),
    ("BSD-3-Clause", "bsd", r"(?:3|three) clause bsd(?: license)?|bsd (?:3|three) clause(?: license)?"
                            r"|(?:new|modified|revised) bsd license"),
    ("CC0-1.0", "cc 0", r"cc 0(?: 1\.0)?(?: universal)?"),
    *(("GFDL-" + v, "documentation license|fdl", _versions("(?:gnu )?free documentation license", "g?fdlv?", v))
      for v in ("1.1", "1.2", "1.3")),
    *(("GPL-" + v, "general public|gpl", _versions(_GPL, "gplv?", v)) for v in ("1.0", "2.0", "3.0")),
    ("ISC", "isc", _plain("isc")),
    *(("LGPL-" + v, "lesser general|library general|lgpl", _versions(_LGPL, "lgplv?", v)) for v in ("2.0", "2.1", "3.0")),
    ("MIT", "mit", _plain("mit")),
    *(("MPL-" + v, "mozilla|mpl", _versions("mozilla public license", "mplv?", v)) for v in ("1.0", "1.1", "2.0")),
    ("OFL-1.1", "open font|ofl", _versions("(?:sil )?open font license", "ofl", "1.1")),
    ("Unlicense", "unlicense", r"(?:the )?unlicense"),
]
#: Every notice has one of these; other rows never leave the JVM. Short names count as whole words only.
_RIGHTS = "(?i)" + "|".join([
    r"licen[sc]e|copyright|public\W*domain|creative\W*commons|cc\W*by|redistribution|permission|free\W*software",
    *(rf"(?<![a-z]){key}(?![a-z])" if len(key) == 3 and key not in ("gpl", "fdl") else key.replace(" ", r"\W*")
      for key in sorted({key for _, keys, _ in _NAMES for key in keys.split("|")}))])
_NAMES = [(name, keys.split("|"), re.compile(rf"(?<![^ ])(?:{names})(?![^ ])")) for name, keys, names in _NAMES]
_TERMS = {"noncommercial": "NC", "non commercial": "NC", "nc": "NC", "sharealike": "SA", "share alike": "SA", "sa": "SA",
          "noderivatives": "ND", "noderivs": "ND", "no derivatives": "ND", "no derivs": "ND", "nd": "ND"}
_COMMONS = re.compile(
    rf"(?<![^ ])(?:cc|creative commons) (?:by|attribution)((?: (?:{'|'.join(_TERMS)}))*)"
    r"(?: (?:license|licenses|public|international|unported|generic|version|v|the))* ([1-4]\.0|2\.5)"
    r"(?: (?:international|unported|generic))?(?: public)?(?: license)?(?![^ ])")
_TERM = re.compile("|".join(_TERMS))


class Template(NamedTuple):
    """A published header or text; ``named`` if it says which license it is."""

    license: str
    words: list[str]
    most: int
    named: bool


def _spelled(word: str) -> str:
    return word.lower().replace("licence", "license")


def _words(text: str) -> list[str]:
    return [_spelled(w) for w in _WORD.findall(text)]


def _names(joined: str) -> list[tuple[int, int, str]]:
    """Where words joined by blanks name a license, by place."""
    found = [(*m.span(), name) for name, keys, names in _NAMES if any(k in joined for k in keys)
             for m in names.finditer(joined)]
    for match in _COMMONS.finditer(joined):
        terms = {_TERMS[t] for t in _TERM.findall(match[1])}
        found.append((*match.span(), "-".join(["CC-BY", *(t for t in ("NC", "ND", "SA") if t in terms), match[2]])))
    return sorted(found)


def _published() -> Iterator[tuple[str, str]]:
    """Licenses with their texts and the file headers that those texts recommend."""
    for file in files("staymart.llm").joinpath("licenses").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        if name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
            # Their titles and copyright lines differ from work to work.
            text = text[re.search("Permission|Redistribution", text).start():]
        terms, _, appendix = text.partition("END OF TERMS AND CONDITIONS")
        yield name, terms
        header = re.search(r"This (?:program|library) is free software.*?(?=You should have|\Z)"
                           r"|Licensed under the Apache License.*|This Source Code Form is subject.*?(?=\n\n)",
                           appendix or text, re.DOTALL)
        if header:
            yield name, header[0]
        if header and name == "GPL-3.0":
            for kind, other in (("Affero", "AGPL-3.0"), ("Lesser", "LGPL-3.0")):
                yield other, header[0].replace("GNU General", f"GNU {kind} General")


@cache
def templates() -> tuple[list[Template], dict[str, list[tuple[int, int]]]]:
    """All headers and texts, and where each run of eight words that they are cut into stands in them."""
    known, pieces = [], defaultdict(list)
    for name, text in sorted(_published()):
        words = _words(text)
        # With fewer changes than pieces, some pieces are always left whole.
        most = len(words) // _PIECE - 1 if len(words) < 400 else len(words) // (2 * _PIECE)
        for at in range(0, len(words) - _PIECE + 1, _PIECE):
            pieces[" ".join(words[at:at + _PIECE])].append((len(known), at))
        known.append(Template(name, words, most, any(n == name for *_, n in _names(" ".join(words)))))
    return known, dict(pieces)


def align(words: list[str], template: list[str], most: int) -> list[tuple[int, int]]:
    """Where a template stands in a list of words with at most so many words changed, added or missing."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(template))}
    ours = np.array([numbers.get(w, -1) for w in words])
    # Each cell holds the fewest changes up to there and, below the unit, where that match starts.
    unit = len(words) + 1
    steps = np.arange(unit, dtype=np.int64) * unit
    cells = -np.arange(unit, dtype=np.int64)
    for word in template:
        best = cells + unit
        np.minimum(best[1:], cells[:-1] + (ours != numbers[word]) * unit, out=best[1:])
        cells = np.minimum.accumulate(best - steps) + steps
    changes = -(-cells // unit)
    starts = changes * unit - cells
    found: list[tuple[int, int]] = []
    for end in np.flatnonzero(changes <= most)[np.argsort(changes[changes <= most], kind="stable")].tolist():
        start, i = int(starts[end]), bisect_left(found, (end,))
        if start < end and (i == 0 or found[i - 1][1] <= start) and (i == len(found) or found[i][0] >= end):
            found.insert(i, (start, end))
    return found


def _texts(words: list[str]) -> Iterator[tuple[int, int, Template]]:
    """Where headers and texts stand in the words of a document."""
    known, pieces = templates()
    seen = defaultdict(list)
    for i in range(len(words) - _PIECE + 1):
        for number, at in pieces.get(" ".join(words[i:i + _PIECE]), ()):
            seen[number].append((i - at, at))
    for number, places in seen.items():
        template = known[number]
        size, most = len(template.words), template.most
        if len({at for _, at in places}) < size // _PIECE - most:
            continue
        reach: list[list[int]] = []
        for start in sorted({s for s, _ in places}):
            low, high = max(0, start - most), min(len(words), start + size + most)
            if reach and low <= reach[-1][1]:
                reach[-1][1] = max(high, reach[-1][1])
            else:
                reach.append([low, high])
        for low, high in reach:
            if high - low >= size - most:
                yield from ((low + s, low + e, template) for s, e in align(words[low:high], template.words, most))


def differences(words: list[str], wording: list[str]) -> list[str]:
    """Every change of wording: words that are missing start with "-", added ones with "+"."""
    changes = []
    for kind, a, b, c, d in SequenceMatcher(None, words, wording, autojunk=False).get_opcodes():
        if kind != "equal":
            changes += ["+" + w for w in words[a:b]] + ["-" + w for w in wording[c:d]]
    return changes


@cache
def _compressor(wording: str | None) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        9, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, min_match=4)
    if wording is None:
        return zstandard.ZstdCompressor(compression_params=settings)
    dictionary = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def find_notices(text: str | None) -> list[tuple[int, int, str, float, list[str]]]:
    """(start, end, license, share of bytes saved, differences) of every notice in a text, by place."""
    text = text or ""
    places = [m.span() for m in _WORD.finditer(text)]
    words = [_spelled(text[s:e]) for s, e in places]
    joined = " ".join(words)
    offsets = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    named = [(bisect_right(offsets, s) - 1, bisect_left(offsets, e), name) for s, e, name in _names(joined)]
    found = []
    for start, end, name in named:
        while start and words[start - 1] in _LEAD and not re.search(r"[.!?;\n]", text[places[start - 1][1]:places[start][0]]):
            start -= 1
        found.append((start, end, name, _usual(name)))
    for start, end, template in _texts(words):
        first = next((n for s, e, n in named[bisect_left(named, (start,)):] if e <= end), None)
        if not template.named or first == template.license:
            found.append((start, end, template.license, template.words))
    ranked = []
    for start, end, name, wording in found:
        data = " ".join(words[start:end]).encode()
        alone, helped = len(_compressor(None).compress(data)), len(_compressor(" ".join(wording)).compress(data))
        ranked.append((helped - alone, start, name, end, 1 - helped / alone, wording))
    kept: list[tuple] = []
    for _, start, name, end, saved, wording in sorted(ranked):
        i = bisect_left(kept, (start,))
        if (i == 0 or kept[i - 1][1] <= start) and (i == len(kept) or kept[i][0] >= end):
            kept.insert(i, (start, end, name, saved, differences(words[start:end], wording)))
    return [(places[s][0], re.compile(r"[.)\]\"']*").match(text, places[e - 1][1]).end(), *rest) for s, e, *rest in kept]


@cache
def _usual(name: str) -> list[str]:
    """The usual one-line notice of a license."""
    if name == "All-Rights-Reserved":
        return _words("All rights reserved.")
    full = {"GPL": "GNU General Public License, version", "LGPL": "GNU Lesser General Public License, version",
            "AGPL": "GNU Affero General Public License, version", "Apache": "Apache License, Version",
            "MPL": "Mozilla Public License, Version", "GFDL": "GNU Free Documentation License, Version",
            "OFL": "SIL Open Font License, Version"}
    family, _, version = name.partition("-")
    if family.endswith("GPL"):
        return _words(f"This work is licensed under the {full[family]} {version.removesuffix('.0')}.")
    if family in full:
        return _words(f"Licensed under the {full[family]} {version}.")
    if family.startswith("CC"):
        return _words(f"Licensed under {name.replace('CC-', 'CC ')}.")
    return _words(f"Released under the {name} License.")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each notice: its place, license, share of bytes saved and differences from the known wording."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", *(c.split()[0] for c in _OUT.split(", "))]
        for batch in batches:
            rows = [(key, *hit) for key, text in zip(batch["_id"], batch["_text"]) for hit in find_notices(text)]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    speaks = docs.where(F.col(text_col).rlike(_RIGHTS))
    rows = speaks.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    return rows.mapInPandas(scan, "doc_id long, " + _OUT)
