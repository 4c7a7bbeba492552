"""Exact percentages and rounding over money decimals.

Spark's decimal division keeps only a few fractional digits once precision runs
out, which can move a value across a rounding boundary (2,124,996 / 10,000,000
would print 21.3 instead of 21.2). Here a percentage is computed on integers:
money is scaled to whole billionths, and the tenth of a percent is found by
exact integer division, rounding half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money carries nine decimal places; scaling by 10**9 makes it a whole number.
_SCALE = 10 ** 9
_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_billionths(c: Column | str) -> Column:
    """A decimal with at most nine fractional digits as a whole number of billionths."""
    return (_col(c) * F.lit(_SCALE)).try_cast(_WHOLE)


def percent_of_whole(num: Column, den: Column) -> Column:
    """``100 * num / den`` to one decimal, half away from zero; NULL for a zero or NULL den.

    Both arguments must be whole-number decimals (see :func:`whole_billionths`).
    """
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    top = F.abs(n) * F.lit(2000) + F.abs(d)
    # A zero denominator gives NULL below; the divisor itself is never zero, so no
    # evaluation order can raise a division-by-zero error.
    bottom = F.when(d == 0, F.lit(2)).otherwise(F.abs(d) * F.lit(2))
    tenths = ((top - top % bottom) / bottom).try_cast("long")
    sign = (F.signum(n) * F.signum(d)).cast("int")
    value = (sign * tenths).cast("double") / F.lit(10.0)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def percent(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` over money decimals, exact, to one decimal place."""
    return percent_of_whole(whole_billionths(num), whole_billionths(den))


def percent_change_of_averages(sum_old: Column | str, n_old: Column | str,
                               sum_new: Column | str, n_new: Column | str) -> Column:
    """Percent change from ``sum_old / n_old`` to ``sum_new / n_new``, exactly.

    ``100 * (new_avg - old_avg) / old_avg`` equals
    ``100 * (sum_new * n_old - sum_old * n_new) / (sum_old * n_new)``, which is
    evaluated on whole numbers. NULL when either average is undefined or the old
    average is zero.
    """
    so, sn = whole_billionths(sum_old), whole_billionths(sum_new)
    no, nn = _col(n_old).cast(_WHOLE), _col(n_new).cast(_WHOLE)
    num = sn * no - so * nn
    den = so * nn
    return F.when((no == 0) | (nn == 0), F.lit(None).cast("double")).otherwise(
        percent_of_whole(num, den))


def percent_of_counts(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` for integer counts, exact, to one decimal place."""
    return percent_of_whole(_col(num).cast(_WHOLE), _col(den).cast(_WHOLE))
