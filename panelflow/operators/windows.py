"""Per-entity row-frame window expressions.

"7 days" means 7 rows of one entity ordered by date then a tie-breaker; date
gaps are not filled and repeated dates take slots. All windows built from the
same ``entity_window`` share one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_INF = float("inf")


def entity_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def _finite(c: Column) -> Column:
    return F.when(F.abs(c) < F.lit(_INF), c)


def rolling_mean(c: Column, w: WindowSpec, n: int = 7, min_periods: int = 1) -> Column:
    """Mean of the finite non-null values among the row and the ``n - 1`` before it."""
    frame = w.rowsBetween(1 - n, 0)
    v = _finite(c)
    return F.when(F.count(v).over(frame) >= min_periods, F.avg(v).over(frame))


def rolling_sum(c: Column, w: WindowSpec, n: int = 7, min_periods: int = 7) -> Column:
    """Sum of the row and the ``n - 1`` before it; null until ``min_periods`` values exist."""
    frame = w.rowsBetween(1 - n, 0)
    v = _finite(c)
    return F.when(F.count(v).over(frame) >= min_periods, F.sum(v).over(frame))


def lag_rows(c: Column, w: WindowSpec, n: int = 7) -> Column:
    """The value ``n`` rows earlier in the same entity."""
    return F.lag(c, n).over(w)
