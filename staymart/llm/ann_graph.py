"""Approximate nearest neighbours by cosine, over a robust-pruned graph per shard.

Equal vectors share one node. Nodes are dealt by a hash to shards of bounded size, and each
shard gets a directed graph: every node searches the graph greedily for neighbours, and
pruning keeps a near one only if no kept neighbour is closer to it by a factor, which
leaves short and long edges. Queries run in blocks; each block is searched in every
shard with a beam, and the shards' best answers are ranked by their exact cosine.

Vectors that are null, empty, all zero or hold null or non-finite components take no part,
neither as queries nor as answers. So do rows without an id. All others must have one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_NODES = 4000
QUERY_BLOCK = 2000
#: Shards are dealt to at most so many groups, and every group gets one copy of the queries.
SHARD_GROUPS = 64
DEGREE = 32
BEAM = 64
#: An edge is dropped when a kept neighbour is nearer to its end by this factor (of squared distances).
RELAX = 1.3
_BATCH = 256
_SHARD = "shard long, ids binary, vectors binary, edges binary, entry int"


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps huge and tiny vectors finite.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def beam_search(unit: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Search the graph for many queries at once; returns the ids and squared distances in each beam.

    Every step expands, for each query, the nearest node in its beam not yet expanded.
    Missing entries are -1 at infinite distance.
    """
    n = len(queries)
    rows = np.arange(n)
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.zeros((n, beam), bool)
    ids[:, 0], far[:, 0] = entry, 2 - 2 * queries @ unit[entry]
    live = rows
    while len(live):
        open_ = np.where(done[live] | (ids[live] < 0), np.inf, far[live])
        pick = open_.argmin(1)
        more = np.isfinite(open_[np.arange(len(live)), pick])
        live, pick = live[more], pick[more]
        if not len(live):
            break
        done[live, pick] = True
        near = edges[ids[live, pick]]
        distance = 2 - 2 * np.einsum("bed,bd->be", unit[near], queries[live])
        distance[(near < 0) | (near[:, :, None] == ids[live][:, None, :]).any(2)] = np.inf
        all_ids = np.concatenate([ids[live], near], 1)
        all_far = np.concatenate([far[live], distance.astype(np.float32)], 1)
        all_done = np.concatenate([done[live], np.zeros(near.shape, bool)], 1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[live] = np.take_along_axis(all_far, best, 1)
        ids[live] = np.where(np.isfinite(far[live]), np.take_along_axis(all_ids, best, 1), -1)
        done[live] = np.take_along_axis(all_done, best, 1)
    return ids, far


def prune(unit: np.ndarray, nodes: np.ndarray, options: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Robust pruning: for each node, up to ``degree`` diverse neighbours among its options (-1: none)."""
    options = np.sort(options, 1)
    options[options == nodes[:, None]] = -1
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    points = unit[options]
    own = np.where(options < 0, np.inf, 2 - 2 * np.einsum("bcd,bd->bc", points, unit[nodes]))
    between = 2 - 2 * np.matmul(points, points.transpose(0, 2, 1))
    kept = np.full((len(nodes), degree), -1)
    rows = np.arange(len(nodes))
    for slot in range(degree):
        best = own.argmin(1)
        some = np.isfinite(own[rows, best])
        if not some.any():
            break
        kept[some, slot] = options[rows, best][some]
        own[relax * between[rows, best] <= own] = np.inf
        own[rows, best] = np.inf
    return kept


def build_graph(unit: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX) -> tuple[np.ndarray, int]:
    """Edges (n, degree) of the graph over unit vectors and the node where searches enter."""
    n = len(unit)
    rng = np.random.default_rng(7)
    entry = int((unit @ unit.mean(0)).argmax())
    edges = rng.integers(0, n, (n, degree))
    for factor in (1.0, relax):
        order = rng.permutation(n)
        for at in range(0, n, _BATCH):
            nodes = order[at:at + _BATCH]
            seen, _ = beam_search(unit, edges, entry, unit[nodes], beam)
            edges[nodes] = prune(unit, nodes, np.concatenate([seen, edges[nodes]], 1), degree, factor)
            _link_back(unit, edges, nodes, factor)
    return edges, entry


def _link_back(unit: np.ndarray, edges: np.ndarray, nodes: np.ndarray, relax: float) -> None:
    """Add the reverse of the nodes' edges, and prune the ends that have too many."""
    source, end = np.repeat(nodes, edges.shape[1]), edges[nodes].ravel()
    source, end = source[end >= 0], end[end >= 0]
    order = np.argsort(end, kind="stable")
    source, end = source[order], end[order]
    ends, first, count = np.unique(end, return_index=True, return_counts=True)
    new = np.full((len(ends), count.max(initial=0)), -1)
    row = np.repeat(np.arange(len(ends)), count)
    new[row, np.arange(len(end)) - first[row]] = source
    edges[ends] = prune(unit, ends, np.concatenate([edges[ends], new], 1), edges.shape[1], relax)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors (as double) of the rows that take part."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), vector.alias("_vector"))
    finite = F.forall("_vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return rows.where(F.col("_id").isNotNull() & finite & F.exists("_vector", lambda v: v != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", answers: int = 5,
                shard_nodes: int = SHARD_NODES) -> DataFrame:
    """Graphs over all usable vectors, one row per shard; write it to a table before searching.

    A node keeps the ``answers + 1`` smallest ids of its copies: more can't be among the
    nearest ``answers`` of any query, itself excluded, as ties go to the smaller id.
    """
    rows = _usable(vectors, id_col, vector_col).distinct()
    # Spark drops all but the first copies of a vector before the shuffle.
    first = Window.partitionBy("_vector").orderBy("_id")
    copies = rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= answers + 1)
    nodes = copies.groupBy("_vector").agg(F.sort_array(F.collect_list("_id")).alias("_ids"))
    shards = -(-vectors.count() // shard_nodes) or 1

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        data = _matrix(group["_vector"])
        ids = np.full((len(group), answers + 1), -1, np.int64)
        held = np.zeros(len(group), np.int64)
        for i, own in enumerate(group["_ids"]):
            ids[i, :len(own)], held[i] = own, len(own)
        edges, entry = build_graph(_unit(data))
        packed = np.concatenate([held[:, None], ids], 1)
        return pd.DataFrame({"shard": [key[0]], "ids": [packed.tobytes()], "vectors": [data.tobytes()],
                             "edges": [edges.astype(np.int32).tobytes()], "entry": [entry]})

    dealt = nodes.withColumn("_shard", F.pmod(F.xxhash64("_vector"), F.lit(shards)))
    return dealt.groupBy("_shard").applyInPandas(build, _SHARD)


def search(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           answers: int = 5, beam: int = BEAM) -> DataFrame:
    """The nearest ``answers`` rows of each query: query_id, rank, vec_id and score (the cosine)."""
    found = "query_id long, vec_id long, score double"

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                part = batch.iloc[at:at + QUERY_BLOCK]
                yield pd.DataFrame({"query_ids": [part["_id"].to_numpy(np.int64).tobytes()],
                                    "queries": [_matrix(part["_vector"]).tobytes()]})

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids = np.frombuffer(row.query_ids, np.int64)
                queries = np.frombuffer(row.queries).reshape(len(query_ids), -1)
                data = np.frombuffer(row.vectors).reshape(-1, queries.shape[1])
                ids = np.frombuffer(row.ids, np.int64).reshape(len(data), -1)
                edges = np.frombuffer(row.edges, np.int32).reshape(len(data), -1)
                near, _ = beam_search(_unit(data), edges, row.entry, _unit(queries), beam)
                yield _exact(query_ids, queries, data, ids, near, answers)

    blocks = _usable(queries, id_col, vector_col).distinct().mapInPandas(pack, "query_ids binary, queries binary")
    shards = index.agg(F.coalesce(F.max("shard"), F.lit(-1))).first()[0] + 1
    groups = max(1, min(shards, SHARD_GROUPS))
    every = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # Spark's estimate leaves out the copies, so without the hint it could gather all of them on the driver.
    hits = every.hint("merge").join(index.withColumn("part", F.col("shard") % groups), "part").mapInPandas(look, found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= answers) \
        .select("query_id", "rank", "vec_id", "score")


def _exact(query_ids: np.ndarray, queries: np.ndarray, data: np.ndarray, ids: np.ndarray, near: np.ndarray,
           answers: int) -> pd.DataFrame:
    """Cosines in double precision of what the beams hold; the best rows of each query."""
    norms, own = np.linalg.norm(data, axis=1), np.linalg.norm(queries, axis=1)
    out = []
    for q, nodes in enumerate(near):
        nodes = nodes[nodes >= 0]
        score = (data[nodes] * queries[q]).sum(1) / (norms[nodes] * own[q])
        rows = [(-s, i) for s, n in zip(score.tolist(), nodes) for i in ids[n, 1:1 + ids[n, 0]].tolist()
                if i != query_ids[q]]
        out += [(query_ids[q], i, -s) for s, i in sorted(rows)[:answers]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
