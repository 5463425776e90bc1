"""Joins of points with the intervals that contain them.

A plain join on the group, filtered afterwards, forms every pair of a group's
points and intervals. Here an interval is cut into blocks of 1, 10, 100 ...
numbers, the fewest that cover it exactly, and a point belongs to one block of
each size. Points and intervals are joined on group and block. Each pair that
belongs together meets in just one block, and no others meet, whatever the
length of the intervals. A group with very many rows is spread over its blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block sizes 1 to 10,000: days of 27 years in the largest.
BASE, SIZES = 10, 5


def _numbers(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def covering_blocks(start: Column, end: Column) -> Column:
    """Array of ``size, block``: the blocks that make up ``start`` to ``end``.

    On each size these are the blocks inside the interval that are in no larger
    block inside it, so at most nine on either side."""
    start, end = start.cast("bigint"), end.cast("bigint")
    parts = []
    for k in range(SIZES):
        width = BASE**k
        first, last = F.ceil(start / width), F.floor((end + 1) / width) - 1
        if k + 1 == SIZES:
            blocks = _numbers(first, last)
        else:
            covered = F.ceil(start / (width * BASE)) * BASE
            covered_end = F.floor((end + 1) / (width * BASE)) * BASE
            blocks = F.when(covered >= covered_end, _numbers(first, last)).otherwise(
                F.concat(_numbers(first, covered - 1), _numbers(covered_end, last)))
        parts.append(blocks)
    return F.flatten(F.transform(F.array(*parts), lambda blocks, size: F.transform(
        blocks, lambda b: F.struct(size.alias("size"), b.alias("block")))))


def join_containing(points: DataFrame, intervals: DataFrame, on: Sequence[str], point: str, start: str,
                    end: str) -> DataFrame:
    """Every pair of a row of ``points`` and a row of ``intervals`` that agree in
    the columns ``on`` and where ``point`` lies from ``start`` through ``end``.

    These three are whole numbers. Rows with a NULL in any of them or in ``on``,
    and intervals that end before they start, match nothing. Other column names
    must differ between both sides. Repeated rows repeat."""
    sizes = F.array(*[F.struct(F.lit(k).alias("size"), F.floor(F.col(point).cast("bigint") / BASE**k).alias("block"))
                      for k in range(SIZES)])
    left = points.where(F.col(point).isNotNull()).withColumn("_at", F.explode(sizes))
    right = (intervals.where(F.col(start) <= F.col(end))
             .withColumn("_at", F.explode(covering_blocks(F.col(start), F.col(end)))))
    keys = [*on, "_size", "_block"]
    spread = [side.withColumn("_size", F.col("_at.size")).withColumn("_block", F.col("_at.block")).drop("_at")
              for side in (left, right)]
    return spread[0].join(spread[1], keys).drop("_size", "_block")
