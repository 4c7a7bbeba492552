"""Column expressions for embeddings that are scored with whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector that is present and holds neither NULL, NaN nor infinite components."""
    known = F.forall(F.col(vector).cast("array<double>"),
                     lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(known, F.lit(False))


def scaled(vector: str, factor: int) -> Column:
    """Every component times ``factor``, rounded down to a whole number."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * F.lit(float(factor))))
