"""Evaluate expensive columns once before filters and joins use them.

Catalyst pushes filters below projections by substituting each column's
expression, so a predicate on a computed column (a comparison, or the
``IS NOT NULL`` a join infers on its key) re-evaluates the computation inside
the scan's filter. Filters cannot pass a generator, so routing the rows
through ``inline(array(struct(...)))`` keeps the computation in the projection
below, where it runs once per row with common subexpressions shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a barrier to filter pushdown."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
