"""Data-quality operators. Each returns its violations; an empty result passes.

Every check is a lazy DataFrame. Grouping checks aggregate with map-side
combining, so a key repeated very often is counted inside each input task
before the shuffle. A suite reduces each check to a failure count, so only one
number per check reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITY_ERROR = "error"
SEVERITY_WARN = "warn"


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their count ``n``."""
    rows = df if where is None else df.where(where)
    return (rows.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1).withColumnRenamed("count", "n"))


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` held by two or more rows; NULLs group together."""
    return (df.groupBy(*columns).count().where(F.col("count") > 1)
            .withColumnRenamed("count", "n"))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row count ``n``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).count().withColumnRenamed("count", "n"))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                  measure: str = "n") -> DataFrame:
    """Non-NULL child keys with no parent row, with the child's row count.

    The child is counted per key before the anti-join, so only one row per
    distinct key is joined against the parent.
    """
    per_key = (child.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias(measure)))
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return per_key.join(parents, column, "left_anti")


def expression_is_true(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is FALSE; a NULL outcome passes."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def span_overlap(spans: DataFrame, key: str, start: str = "valid_from",
                 end: str = "valid_to") -> DataFrame:
    """Spans that are inverted, or start on or before the previous span's end.

    Within a key, spans are ordered by (start, end) with NULLs first; a
    comparison with NULL does not fail. One-day spans pass.
    """
    w = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_first(), F.col(end).asc_nulls_first())
    tagged = spans.withColumn("prev_valid_to", F.lag(F.col(end)).over(w))
    bad = (F.coalesce(F.col(start) > F.col(end), F.lit(False))
           | F.coalesce(F.col(start) <= F.col("prev_valid_to"), F.lit(False)))
    return tagged.where(bad).select(key, start, end, "prev_valid_to")


def missing_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and NULL column among ``columns``, named in ``column``.

    ``keep`` columns are copied from the row. One pass over the input.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    found = F.filter(names, lambda x: x.isNotNull())
    return (df.select(*keep, F.explode(found).alias("column")))


@dataclass(frozen=True)
class Check:
    """A named data check over one relation, with the severity of a failure."""

    relation: str
    name: str
    column: str | None
    severity: str
    violations: DataFrame

    def failures(self) -> DataFrame:
        """One row with this check's description and its number of violations."""
        return self.violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(self.relation).alias("relation"),
            F.lit(self.name).alias("check"),
            F.lit(self.column).cast("string").alias("column"),
            F.lit(self.severity).alias("severity"),
            F.col("failures"),
        )


def summarize(checks: Sequence[Check], counted: Sequence[DataFrame] = ()) -> DataFrame:
    """One row per check: relation, check, column, severity, failures and outcome.

    ``counted`` holds failure counts already computed in that shape (such as
    many row checks of one relation counted in a single pass). The outcome is
    ``pass`` without failures, else the check's severity (``warn`` or ``error``).
    """
    parts = list(counted) + [c.failures() for c in checks]
    if not parts:
        raise ValueError("no checks to summarize")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "outcome", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))
