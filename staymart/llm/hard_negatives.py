"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

An anchor's positives are its best rows of the same label. Each positive asks for the best
rows of other labels whose score lies in a window below its own. The windows of one anchor
overlap, so they aren't searched one by one:

1. The windows' upper limits split the scores into disjoint slots. One pass over the rows,
   in shards, keeps the best few rows of every slot; shards are combined slot by slot.
2. Slots in descending order form one descending list. A window starts at the slot below its
   upper limit, and its answer is the head of the list from there on, down to its lower limit.
   A slot never needs more rows than one window may return, so nothing is lost.

Every block of anchors meets every shard of rows, as an exact answer demands. Blocks and
shards have a bounded size, whatever label or vector is frequent.

Rows without an id, a label or a vector, or with NULL or non-finite components, take no part;
the caller filters them (see :func:`candidates`). Rows that repeat as a whole count once. A row
is never compared with rows of its own id. Shorter vectors are filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm.storage import stored
from staymart.llm.vectors import is_finite, scaled

SHARD_ROWS = 16_384
BLOCK_ANCHORS = 2_048
_BEST = "anchor_id long, slot int, id long, score long"


def candidates(vectors: DataFrame, label: Column, id_col: str = "vec_id", vector_col: str = "embedding",
               factor: int = 256) -> DataFrame:
    """The usable rows as (id, label, vector) with whole-number components."""
    rows = vectors.withColumn("_label", label.cast("long"))
    return rows.where(F.col(id_col).isNotNull() & F.col("_label").isNotNull() & is_finite(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col("_label").alias("label"),
        scaled(vector_col, factor).alias("vector")).distinct()


def _dealt(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows dealt by their id to groups of about ``size``, numbered from 0, one row per group."""
    groups = max(1, -(-rows.count() // size))
    number = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    return rows.groupBy(number.alias(name)).agg(F.collect_list(F.struct(*rows.columns)).alias(f"{name}_rows"))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = np.asarray(vectors.value_lengths())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exactly."""
    width = left.shape[1]
    most = width * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    if most < 1 << 53:  # every sum is exact in double precision
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    if most < 1 << 63:
        return left @ right.T
    raise ValueError("vector components are too large for 64-bit scores")


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` highest scores, ties to the smaller id."""
    found = np.arange(len(scores))
    if len(scores) > keep:
        found = np.flatnonzero(scores >= np.partition(scores, len(scores) - keep)[len(scores) - keep])
    return found[np.lexsort((ids[found], -scores[found]))[:keep]]


def _search(shards: DataFrame, anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The best ``keep`` rows of every slot of every anchor, of its own label or of others.

    ``anchors`` has id, label, vector, ``lowest`` (no score below it counts) and ``uppers``, the
    ascending upper limits of its slots.
    """
    blocks = _dealt(anchors, BLOCK_ANCHORS, "block")
    count = shards.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0] + 1
    every = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch.column("shard_rows"), batch.column("block_rows")):
                ids, labels, vectors = shard.values.flatten()
                own_ids, own_labels, own_vectors, lowest, uppers = block.values.flatten()
                ids, labels = ids.to_numpy(), labels.to_numpy()
                width = max(np.max(v.value_lengths().to_numpy(), initial=0) for v in (vectors, own_vectors))
                scores = _scores(_matrix(own_vectors, width), _matrix(vectors, width))
                out = []
                for i, own in enumerate(own_ids.to_pylist()):
                    fits = (labels == own_labels[i].as_py()) == same_label
                    fits &= (ids != own) & (scores[i] >= lowest[i].as_py())
                    at = np.flatnonzero(fits)
                    slot = np.searchsorted(uppers[i].values.to_numpy(), scores[i, at])
                    for s in range(len(uppers[i])):
                        rows = at[slot == s]
                        rows = rows[_best(scores[i, rows], ids[rows], keep)]
                        out.append((np.full(len(rows), own), np.full(len(rows), s), ids[rows], scores[i, rows]))
                if out:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame({
                        name: np.concatenate(part).astype(kind) for name, part, kind in
                        zip(("anchor_id", "slot", "id", "score"), zip(*out), ("int64", "int32", "int64", "int64"))
                    }), preserve_index=False)

    found = every.join(shards, "shard").select("shard_rows", "block_rows").mapInArrow(search, _BEST)
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    ``rows`` and ``anchors`` come from :func:`candidates`. A negative's score is at least
    ``low_percent`` and at most ``high_percent`` of the positive's. Scores are inner products with
    the anchor; higher ones come first, ties go to the smaller id. Of several anchors with one id,
    the one with the smallest label and vector is taken. An anchor without positives, and a
    positive without negatives in its window, gives no rows.
    """
    shards = stored(_dealt(rows, SHARD_ROWS, "shard"), "row-shards")
    one = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_a")).select("id", "_a.*")
    no_limit = F.lit(2 ** 63 - 1)
    first = stored(_search(shards, one.withColumn("lowest", -no_limit).withColumn("uppers", F.array(no_limit)),
                           positives, True), "positives")

    # Below zero, no score lies between the smaller and the larger percentage.
    limits = first.where("score >= 0").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {low_percent} + 99) div 100").alias("low"), F.expr(f"score * {high_percent} div 100").alias("high"))
    windows = limits.groupBy(F.col("anchor_id").alias("id")).agg(
        F.min("low").alias("lowest"), F.array_sort(F.collect_set("high")).alias("uppers"))
    slots = _search(shards, one.join(windows, "id"), negatives, False)

    # At most ``positives`` slots of ``negatives`` rows for each anchor, highest first.
    ordered = slots.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("id")))).alias("_all"))
    within = F.filter("_all", lambda n: (-n.minus <= F.col("high")) & (-n.minus >= F.col("low")))
    return limits.join(ordered, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(within, 1, negatives)).alias("at", "_n")) \
        .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("_n.id").alias("negative_id"),
                "positive_score", (-F.col("_n.minus")).alias("negative_score"))
