"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymart.llm import (ann_graph, bpe, decontaminate, license_scan, pii, suffix_index, token_store,
                          toxicity, warc)

DOCS = "doc_id long, text string, _id string, shard string"
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pine".split()


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


def _docs(spark, texts):
    """Documents with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], DOCS)


def _odd():
    long = _prose(1, 4000)
    return [(1, None), (2, ""), (3, " \n\t"), (4, long), (5, long), (5, long), (None, "no id"), (6, "é" * 300),
            (7, "ab" * 400), (8, _prose(2, 120)), (9, _prose(2, 120) + " tail"), (10, "\x00 \x1c Σ İ")]


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_strings_are_removed_as_by_brute_force(spark):
    texts = [*_odd(), (11, _prose(3, 60) + _prose(1, 50)), (12, "z" + _prose(1, 50))]
    rows = suffix_index.remove_repeats(_docs(spark, texts)).collect()
    seen: dict[bytes, int] = {}
    data = [(i, (t or "").encode()) for i, t in texts]
    for _, b in data:
        for s in range(len(b) - 199):
            seen[b[s:s + 200]] = seen.get(b[s:s + 200], 0) + 1
    wanted = []
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - 199):
            if seen[b[s:s + 200]] > 1:
                gone[s:s + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        runs = int((gone[1:] < gone[:-1]).sum())
        wanted.append((i, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    assert sorted((tuple(r)[:5] for r in rows), key=repr) == sorted(wanted, key=repr)


def test_encoders_equal_the_library_and_decode(spark, tmp_path):
    from tokenizers import Tokenizer
    texts = [t or "" for _, t in _odd()] + ["It's  3 o'clock<|endoftext|> NOW\n\n x", "a   b \n c"]
    name = _vocabulary("word_bpe_49k.json")
    rows = bpe.encode_words(_docs(spark, list(enumerate(texts))), name, keep=["doc_id"]).orderBy("doc_id").collect()
    library = Tokenizer.from_file(name)
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)

    name, path = _vocabulary("byte_bpe_50k.json"), str(tmp_path / "tokens")
    token_store.write_tokens(_docs(spark, list(enumerate(texts))), name, path)
    library, start = Tokenizer.from_file(name), 0
    for row, text in zip(token_store.read_tokens(spark.read.parquet(path)).orderBy("doc_id").collect(), texts,
                         strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.ids) == (start, ids)
        start += len(ids)


def test_grammar_round_trip_and_access_to_one_document():
    rng = np.random.default_rng(5)
    docs = [np.append(rng.integers(3, 9, n), 2).astype(np.uint32) for n in (0, 1, 500, 3000)] * 3
    ends = np.cumsum([len(d) for d in docs])
    rules, _, symbols, doc_ends = token_store.compress(np.concatenate(docs), ends)
    assert len(symbols) < ends[-1] / 2
    for doc, a, b in zip(docs, [0, *doc_ends], doc_ends, strict=False):
        assert (token_store.expand(symbols[a:b], rules) == doc).all()


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "u3", "same"), (1, "u1", "same"), (2, None, None), (4, "u4", ""), (5, "a\r\nb", "ü" * 5000), (None, "n", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "w")).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    rows = {r.page_id: r for r in warc.read_records(index, str(tmp_path / "w")).collect()}
    assert len(rows) == 6
    assert {i: r.refers_to for i, r in rows.items()} == {1: None, 3: 1, None: 1, 2: None, 4: 2, 5: None}
    assert rows[5].payload == ("ü" * 5000).encode() and rows[3].payload_bytes == 4 and rows[3].payload is None
    assert warc.read_records(index.where("page_id = 5"), str(tmp_path / "w")).count() == 1


def test_edited_benchmark_items_are_found_and_clean_texts_are_not(spark):
    item = _prose(9, 30)
    edited = item[:50].upper() + "x" + item[52:]
    docs = _docs(spark, [*_odd(), (20, "before " + edited + " after"), (21, item[:60])])
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, " ")], "item_id long, text string")
    rows = decontaminate.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.start) for r in rows] == [(20, 7, 7)] and 0 < rows[0].distance <= 2
    assert decontaminate.without_leaks(docs, items).count() == docs.count() - 1


def test_license_notices(spark):
    docs = _docs(spark, [*_odd(), (20, "x\nReleased under the MIT licence.\ny"), (21, "Licensed under CC BY-NC 3.0."),
                         (22, "No license is mentioned here by name."), (23, "Licensed under CC BY-NC 7.0.")])
    assert [(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()] == [(20, "MIT"), (21, "CC-BY-NC-3.0")]


def test_no_notice_is_lost_before_it_is_read(spark):
    texts = ["Released under MIT.", "The code is 3-clause BSD.", "Distributed under Apache 2.0.", "released under the ISC",
             "CC0", "cc-by 4.0", "It is in GPLv3.", "SIL OFL 1.1", "Mozilla Public\nLicence 2.0", "Covered by GFDL 1.2"]
    texts += [" ".join(license_scan._usual(name)) for name, *_ in license_scan._NAMES]
    texts += [" ".join(t.words) for t in license_scan.templates()[0]]
    found = {r.doc_id for r in license_scan.scan_licenses(_docs(spark, list(enumerate(texts)))).collect()}
    assert found == {i for i, t in enumerate(texts) if license_scan.find_notices(t)} and found >= set(range(10))


def _licenses(text):
    return [n[2] for n in license_scan.find_notices(text)]


def test_license_headers_names_and_texts_over_several_lines():
    # The headers are the published ones; the program and its holders are made up.
    header = """# Birch is free software: you can redistribute it and/or modify
# it under the terms of the GNU{} General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    assert _licenses(header.format("", 3)) == ["GPL-3.0"] and _licenses(header.format("", 2)) == ["GPL-2.0"]
    assert _licenses(header.format(" Lesser", 2.1)) == ["LGPL-2.1"] and _licenses(header.format(" Affero", 3)) == ["AGPL-3.0"]
    assert _licenses("BSD 3-Clause License") == ["BSD-3-Clause"] and _licenses("ISC License") == ["ISC"]
    folder = files("staymart.llm") / "licenses"
    for file in folder.iterdir():
        text, name = file.read_text("utf-8"), file.name.removesuffix(".txt")
        if name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
            text = text[re.search("Permission|Redistribution", text).start():]
            assert _licenses("Copyright 2020 Ann Birch\n\n" + text.replace("HOLDERS", "OWNERS")) == [name]
        assert set(_licenses(text)) == {name}


def test_every_license_of_a_line_has_its_own_span():
    text = "Licensed under the Apache License, Version 2.0. Released under the MIT License."
    found = license_scan.find_notices(text)
    assert [(text[s:e], name) for s, e, name, *_ in found] == [(text[:47], "Apache-2.0"), (text[48:], "MIT")]
    for n in range(230, 330):
        text = "copyright " + "x " * (n // 2) + "under the GNU General Public License, version 3 " + "y " * 400
        assert _licenses(text) == ["GPL-3.0"]


def test_personal_data_keeps_strict_spans_and_finds_neighbours(spark):
    # The numbers and addresses are made up; card numbers only pass the check digit.
    cards = ["4556737586899855", "4929939187355598", "4485383550284604"]
    texts = [(i, f"{_prose(i, 5)} {cards[i % 3]} and ann{i}@example.org or {4000000000000000 + 7 * i} end") for i in range(200)]
    docs = _docs(spark, texts)
    model = pii.train(docs)
    found = pii.find_spans(f"pay {cards[0]} {cards[1]} now", model)
    assert [s[:3] for s in found] == [("card", 4, 20), ("card", 21, 37)]
    assert pii.find_spans(None, model) == [] == pii.find_spans("", model)
    assert _docs(spark, _odd()).select(pii.redacted("text", model).alias("t")).where("t is null").count() == 1


def test_numbers_of_many_groups_are_found_next_to_others(spark):
    # The numbers are made up; card numbers only pass the check digit.
    phone, card = "+33 (0)1 23 45 67 89", "45 56 73 75 86 89 98 55"
    text = f"call {phone} 2021 or pay {card} 2021 now"
    at, paid = text.index(phone), text.index(card)
    assert {(3, at, at + len(phone)), (2, paid, paid + len(card))} <= set(pii.candidates(text))
    docs = _docs(spark, [(i, f"{_prose(i, 5)} call +33 (0)1 {i % 90 + 10} 45 67 {i % 80 + 11} or +4 {i} now {_prose(i, 3)} "
                             f"{card[:-1]}{i % 10} end") for i in range(300)])
    found = {s[:3] for s in pii.find_spans(text, pii.train(docs))}
    assert ("phone", at, at + len(phone)) in found and ("card", paid, paid + len(card)) in found


def test_toxicity_learns_from_labels(spark):
    rude = ["blockhead", "nitwit", "dimwit"]  # mild made-up examples
    texts = [(i, _prose(i, 60) + (f" {rude[i % 3]} you {rude[i % 2]} " if i % 4 == 0 else " ") + _prose(i + 999, 30))
             for i in range(800)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    scored = docs.where("doc_id >= 600").select("doc_id", toxicity.toxicity("text", toxicity.train(docs, labels)).alias("s"))
    right = scored.where((F.col("s") >= 0.7) == (F.col("doc_id") % 4 == 0)).count()
    assert right >= 180
    nothing = toxicity.train(docs, labels.limit(0))
    assert _docs(spark, _odd()).select(toxicity.toxicity("text", nothing).alias("s")).where("s < 0.1").count() == len(_odd())


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    rude = " you blockhead nitwit " * 6  # a mild made-up example
    docs = _docs(spark, [(i, _prose(i, 9000) + (rude if i % 2 else "")) for i in range(100)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    assert b"blockhead" in toxicity.train(docs, labels).toxic


def test_copies_of_the_queries_stay_off_the_driver(spark, monkeypatch):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(300)], "vec_id long, embedding array<double>")
    index = ann_graph.build_index(df, shard_nodes=60).localCheckpoint()
    found = ann_graph.search(index, df.where("vec_id % 50 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(ann_graph, "SHARD_GROUPS", 2)
    assert sorted(ann_graph.search(index, df.where("vec_id % 50 = 0")).collect()) == sorted(found.collect())


def test_nearest_neighbours_reach_recall_and_rank_copies(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000 + i, data[0].tolist()) for i in range(20)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ann_graph.build_index(df, shard_nodes=600).createOrReplaceTempView("vector_index")
    found = ann_graph.search(spark.table("vector_index"), df.where("vec_id % 50 = 0")).collect()
    best: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: r.rank):
        best.setdefault(r.query_id, []).append(r.vec_id)
    assert best[0] == [2000, 2001, 2002, 2003, 2004]
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = [len(set(np.argsort(-(unit @ unit[q]))[1:6]) & set(best[q])) for q in range(50, 1500, 50)]
    assert np.mean(hits) >= 4.5


def test_pruning_never_keeps_the_node_itself():
    unit = np.eye(4, dtype=np.float32)
    kept = ann_graph.prune(unit, np.array([2, 0]), np.array([[3, 2, 0, 1], [1, 3, 0, 3]]), 4, 1.3)
    assert [sorted(k[k >= 0].tolist()) for k in kept] == [[0, 1, 3], [1, 3]]


def test_personal_data_equals_its_patterns_on_random_texts():
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def counts(kind, text):
        digits = [int(c) for c in text if "0" <= c <= "9"]
        if kind == "ip":
            return all(int(part) <= 255 for part in text.split("."))
        if kind == "card":
            doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng, model = random.Random(8), pii.PiiModel(None, 1.0)
    parts = ["4111 1111 1111 1111", "10.0.0.255", "a.b@c-d.org", "+49 (30) 123-456", "1.2.3", "@", ".", " ", "-", "+", "x", "é", "0", "7", "300", "(", ")", "\n"]
    seen = set()
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        wanted = [(kind, *m.span(), True) for kind, pattern in kinds.items() for m in re.finditer(pattern, text) if counts(kind, m[0])]
        assert pii.find_spans(text, model) == wanted, text
        seen |= {w[0] for w in wanted}
    assert seen == set(kinds)


def test_taken_stretches_equal_a_plain_search():
    rng = random.Random(9)
    spans = [(s, s + rng.randrange(1, 9)) for s in (rng.randrange(300) for _ in range(20))]
    taken = pii.Taken(spans)
    for _ in range(500):
        start = rng.randrange(300)
        end = start + rng.randrange(1, 12)
        free = not any(s < end and start < e for s, e in spans)
        assert taken.free(start, end) == free
        if free and rng.random() < 0.3:
            taken.add(start, end)
            spans.append((start, end))
