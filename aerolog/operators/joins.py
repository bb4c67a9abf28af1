"""Joins on keys where null matches null, as SQL grouping treats them."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join with null-safe equality on ``keys``; the output keeps left's keys.

    The right side's key columns are renamed first, so a table may be joined
    with an aggregate of itself without ambiguous references. Spark still
    plans a hash or sort-merge equi-join (null-safe keys are supported).
    """
    renamed = right.select(*[F.col(c).alias(f"_rk{i}") if c in keys else F.col(c)
                             for i, c in enumerate(right.columns)])
    index = {c: i for i, c in enumerate(right.columns)}
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk{index[k]}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_rk{index[k]}" for k in keys])
