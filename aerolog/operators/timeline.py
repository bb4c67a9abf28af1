"""The best of many overlapping intervals at every moment, per group.

Each interval is cut into aligned time blocks whose lengths are powers of two,
and only the best candidate of every group and block is kept, which combines
before the shuffle. The winner at a moment is then the best of the few blocks
that contain it, so no group is ever swept row by row in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.operators.joins import join_on_keys


def _blocks(start: str, end: str, levels: int):
    """The aligned blocks that make up [start, end), at most two of each length."""
    first = f"shiftright({start} + shiftleft(1L, k) - 1, k)"
    last = f"shiftright({end}, k)"
    return F.expr(f"""flatten(transform(sequence(0, {levels}), k -> array_compact(array(
        if({first} < {last} and {first} % 2 = 1, struct(k as level, {first} as block), null),
        if({first} < {last} and {last} % 2 = 1, struct(k as level, {last} - 1 as block), null)))))""")


def best_over_time(rows: DataFrame, group: Sequence[str], levels: int) -> DataFrame:
    """The smallest ``candidate`` of each group from every moment at which its set of intervals changes.

    ``rows`` has the group's columns, ``start`` and ``end`` (whole numbers from 0
    to below ``2 ** levels``; a null end is open) and ``candidate``, an orderable
    value. Returns the group, ``at`` and ``candidate``, which is null while no
    interval holds.
    """
    forever = 1 << levels
    spans = (rows.withColumn("end", F.coalesce("end", F.lit(forever))).groupBy(*group, "start", "end")
             .agg(F.min("candidate").alias("candidate")))
    best = (spans.select(*group, "candidate", F.inline(_blocks("start", "end", levels)))
            .groupBy(*group, "level", "block").agg(F.min("candidate").alias("candidate")))
    moments = (spans.select(*group, F.explode(F.array("start", "end")).alias("at"))
               .where(F.col("at") < forever).distinct())
    asked = (moments.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
             .withColumn("block", F.expr("shiftright(at, level)")))
    return (join_on_keys(asked, best, (*group, "level", "block"), "left")
            .groupBy(*group, "at").agg(F.min("candidate").alias("candidate")))


def changes(timeline: DataFrame, group: Sequence[str], state: str) -> DataFrame:
    """Rows of a timeline at which ``state`` differs from before, with ``previous`` and the next change (``until``).

    Before its first row a group's state is null.
    """
    order = Window.partitionBy(*group).orderBy("at")
    moved = (timeline.withColumn("previous", F.lag(state).over(order))
             .where(~F.col(state).eqNullSafe(F.col("previous"))))
    return moved.withColumn("until", F.lead("at").over(order))
