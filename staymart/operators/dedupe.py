"""Keep one row per key.

The winner of each key is chosen by an aggregate (the greatest struct of the
ranking columns followed by the payload), not by a ``row_number`` window. The
aggregate is combined on the map side before the shuffle, so a key repeated
thousands of times (one multi-unit listing can own a third of all rows) is
reduced inside each input task and only one candidate per task crosses the
network. A window would ship every copy to a single task instead.

Struct comparison orders fields left to right with NULL below any value, so the
greatest struct is "highest first, NULLs last" at every step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], ranking: Sequence[str],
                  payload: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``ranking`` columns.

    Each ranking column is compared descending with NULLs last, in order; the
    ``payload`` columns break any remaining tie, so the result is deterministic.
    NULL key values group together. The output has ``keys`` then ``ranking``
    then ``payload`` columns.
    """
    carried = list(ranking) + [c for c in payload if c not in ranking]
    best = F.max(F.struct(*[F.col(c) for c in carried])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in carried])


# Copies of one row generated by one task at most; larger groups are split into
# chunks of this many copies, each generated by its own task.
COPIES_PER_TASK = 100_000


def losers(df: DataFrame, keys: Sequence[str], ranking: Sequence[str],
           payload: Sequence[str] = ()) -> DataFrame:
    """Every row of ``df`` except one copy of each key's winner (a multiset difference).

    Equal rows are counted, not carried: rows are grouped by all their columns
    (combined on the map side), the one winning row per key is found by
    :func:`keep_greatest` and joined back on all columns, and each distinct
    row is then expanded into its dropped copies. A row copied very many times
    is expanded in chunks spread over tasks, so no single task generates an
    unbounded share of the output.
    """
    cols = list(keys) + list(ranking) + [c for c in payload if c not in ranking]
    counted = df.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    winners = keep_greatest(df.select(*cols), keys, ranking, payload).select(
        *[F.col(c).alias(f"_w_{c}") for c in cols]).withColumn("_won", F.lit(1))
    same = None
    for c in cols:
        cond = F.col(c).eqNullSafe(F.col(f"_w_{c}"))
        same = cond if same is None else same & cond
    marked = counted.join(winners, same, "left").select(
        *cols, (F.col("_n") - F.coalesce(F.col("_won"), F.lit(0))).alias("_dropped"))
    return expand_copies(marked.where(F.col("_dropped") > 0), "_dropped").select(*cols)


def expand_copies(df: DataFrame, count: str, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Repeat each row ``count`` times, in chunks of at most ``per_task`` copies per task."""
    chunks = F.sequence(F.lit(0), F.floor((F.col(count) - 1) / per_task).cast("int"))
    split = df.withColumn("_chunk", F.explode(chunks)).withColumn(
        "_copies", F.least(F.lit(per_task), F.col(count) - F.col("_chunk") * per_task))
    spread = split.repartition(*[F.col(c) for c in df.columns if c != count], F.col("_chunk"))
    repeated = spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
    return repeated.drop("_chunk", "_copies", "_copy", count)
