"""Hard negatives, centroids and source mixing against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymart.llm import centroids, hard_negatives, mixing

ROWS = "vec_id long, embedding array<float>, label int, id string, vector string"


def _vectors(n, width=64, seed=5):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(6, width))
    rows = [(i, (middles[i % 6] + rng.normal(size=width)).astype(np.float32).tolist(), int(rng.integers(0, 4)), "x", None)
            for i in range(n)]
    rows += [(n + i, rows[0][1], i % 4, None, "y") for i in range(40)]  # one vector, many times
    bad = list(rows[1][1])
    return rows + [(n + 50, None, 1, "x", None), (n + 51, [float("nan"), *bad[1:]], 1, None, None),
                   (n + 52, [None, *bad[1:]], 1, None, None), (n + 53, [math.inf, *bad[1:]], 1, None, None)]


def _brute_force_negatives(rows, anchors, positives=5, negatives=10):
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
             if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in [i for i in known if anchors(i)]:
        label, own = known[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in known.items() if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus]
            out += [(a, p, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(fits[:negatives], 1)]
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 15)
    rows = [*_vectors(300), (900, _vectors(1)[0][1], None, None, None)]
    table = spark.createDataFrame([*rows, rows[7]], ROWS)  # a repeated row counts once
    usable = hard_negatives.candidates(table, F.col("label"))
    got = hard_negatives.hard_negatives(usable, usable.where("id % 10 = 0"))
    wanted = _brute_force_negatives(rows, lambda i: i % 10 == 0)
    assert len(wanted) > 500
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_hard_negatives_of_short_and_missing_rows(spark):
    rows = [(10, [1.0, 1.0], 1, None, None), (11, [1.0], 1, None, None), (12, [0.5, 0.0, 9.0], 2, None, None), (13, [], 2, None, None)]
    usable = hard_negatives.candidates(spark.createDataFrame(rows, ROWS), F.col("label"))
    got = hard_negatives.hard_negatives(usable, usable.where("id = 10")).collect()
    assert [tuple(r) for r in got] == [(10, 11, 1, 12, 256 * 256, 256 * 128)]
    assert hard_negatives.hard_negatives(usable.where("id > 99"), usable.where("id > 99")).count() == 0


def _brute_force_clusters(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    middles = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), j) for j, c in enumerate(middles))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        middles = [[sum(xs) // len(xs) for xs in zip(*members[j])] if members[j] else c for j, c in enumerate(middles)]
    placed = [(i, nearest(v)) for i, v in kept]
    inertia = defaultdict(int)
    for _, (d, j) in placed:
        inertia[j] += d
    return [(i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, middles[j])).encode()).hexdigest())
            for i, (d, j) in placed]


@pytest.mark.parametrize("n", [0, 3, 400])
def test_clusters_equal_plain_k_means(spark, n):
    rows = [r for r in _vectors(max(n, 1)) if r[0] < n or r[0] > 50 and n > 3] + [(9000, [1.0] * 63, 1, None, None)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, ROWS)).collect()
    wanted = _brute_force_clusters(rows)
    assert len(got) == len(wanted)
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_bounds_save_most_distances():
    rng = np.random.default_rng(1)
    vectors = np.floor(1024 * (rng.normal(size=(6, 16))[rng.integers(0, 6, 3000)] * 4 + rng.normal(size=(3000, 16)))).astype(np.int64)
    history, cluster = vectors[None, :6].copy(), np.zeros(3000, np.int32)
    seen, far = np.zeros((3000, 6), np.int32), np.zeros((3000, 6))
    measured = []
    for _ in range(8):
        measured.append(centroids.nearest(vectors, cluster, seen, far, history))
        away = ((vectors[:, None] - history[-1][None]) ** 2).sum(2)
        assert (cluster == away.argmin(1)).all()
        middles = np.array([vectors[cluster == j].sum(0) // max((cluster == j).sum(), 1) for j in range(6)])
        history = np.concatenate([history, middles[None]])
    assert measured[0] == 6 * 3000 and measured[-1] < 3000


DOCS = "doc_id long, text string, source string, size long, id string, copy string"


def _documents():
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["w"] * int(rng.lognormal(4, 1))), f"s{min(i % 9, 5)}", 1, "x", None) for i in range(4000)]
    odd = [(9001, None, "s1", 1, None, None), (9002, "", None, 1, None, None), (9003, "\x1c a\tb \r\n", None, 1, None, None),
           (None, "no id", "s2", 1, None, None), (9004, "w " * 50_000, "s5", 1, None, None), (9005, " ", "empty", 1, None, None)]
    return rows + odd + [rows[0]] * 70


def _targets(sizes):
    """Shares by weight, with what is above twice a source's size dealt again until nothing is."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while open_:
        rest = 1.5 * sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not above:
            return target | share
        for s in above:
            target[s] = 2 * sizes[s]
            open_.remove(s)
    return target


def test_mix_meets_every_target(spark):
    rows = _documents()
    table = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(table, group=16).collect()
    assert len(got) == len(rows)
    words = [(r[0], r[2], len((r[1] or "").replace("\x1c", "x").split())) for r in rows]
    assert sorted((r.doc_id or -1, r["size"]) for r in got) == sorted((i or -1, n) for i, _, n in words)
    sizes, largest, source_of = defaultdict(int), defaultdict(int), {}
    for i, source, n in words:
        sizes[source] += n
        largest[source] = max(largest[source], n)
        source_of[i] = source
    target, taken = _targets(sizes), defaultdict(int)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source] += r.taken
    for source in sizes:
        assert abs(taken[source] - target[source]) <= largest[source] / 2 + 1e-6, source
    again = mixing.mix_sources(table.repartition(7), group=16).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_copies_are_unbiased(spark):
    # Two sources of weight 3 and 1 and equal size: 3/4 * 1.5 * 2 = 2 copies at most, 1 copy of the other.
    rows = [(i, "w " * (1 + i % 40), "ab"[i % 2], 1, None, None) for i in range(8000)] + [(9000, "w " * 60_000, "c", 1, None, None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).where("doc_id < 8000")
    by_size = got.where("source_size > 0 and size > 30").groupBy("source_size", "size").agg(
        F.avg(F.col("taken") / F.col("size")).alias("copies"), F.first(F.col("target") / F.col("source_size")).alias("wanted"))
    for row in by_size.collect():
        assert row.copies == pytest.approx(row.wanted, abs=0.15)


def test_empty_documents_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
