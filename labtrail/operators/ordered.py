"""Ordered per-group history that stays balanced when one group is huge.

The recovery logic needs, for each lab result, the result just before it in
its patient's order, and some reports need running counts along that order.
The textbook plan, ``Window.partitionBy(patient)``, sends every row of a
patient to one task. One quality-control patient can hold a large share of all
rows, so that task would hold it all.

Instead the rows are range-partitioned on the whole order key
``(group, order...)`` into ``S`` slices. Range bounds come from a sample of
the full key, so a hot group is cut into many slices while small groups stay
together. Each slice is processed with a window partitioned by
``(slice, group)``, and the only information that has to cross a slice edge is
the last row of the previous non-empty slice. That boundary table has exactly
one row per slice, so its size is bounded by ``S`` (not by the data) and it is
broadcast.

The slice id of every row is made durable with a reliable ``checkpoint``
(written to the shared checkpoint folder) before it is used twice, by the
per-row windows and by the boundary table. Spark seeds the range sampling
with the RDD id, so two separately planned range exchanges over the same rows
can pick different bounds; reading one stored copy rules that out, and the
stored copy also outlives a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def default_slices(df: DataFrame) -> int:
    """Slice count: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def slice_by_order(df: DataFrame, group: str, order: Sequence[str], slices: int | None = None) -> DataFrame:
    """Range-partition on ``(group, *order)`` (ascending, NULLs first), tag
    each row with its slice id in ``_slice`` and checkpoint the result."""
    from labtrail.sources.stage import ensure_checkpoint_dir

    n = slices or default_slices(df)
    keys = [F.col(group).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n, *keys).withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)


def _local_window(group: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(SLICE, group).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def _order_key(group: str, order: Sequence[str]) -> Column:
    return F.struct(F.col(group), *[F.col(c) for c in order])


def _previous_slice(table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each slice of a one-row-per-slice table, the named columns of the
    nearest preceding non-empty slice (``prev_`` prefix)."""
    w = Window.orderBy(SLICE)
    return table.select(SLICE, F.lag(F.lit(True)).over(w).alias("_prev_exists"),
                        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in cols])


def _continues_previous(group: str) -> Column:
    """True when the row's group is the group that ended the previous
    non-empty slice (NULL groups compare equal; the first slice has none)."""
    return F.coalesce(F.col("_prev_exists"), F.lit(False)) & F.col(group).eqNullSafe(F.col("_prev__last_g"))


def with_previous(sliced: DataFrame, group: str, order: Sequence[str], cols: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each of ``cols``: the value of the row just before
    in the group's order (NULL for the group's first row). Groups compare
    NULL-safely, so NULL keys form one group of their own. Rows tying on the
    whole order key are interchangeable only when they agree on ``cols``."""
    w = _local_window(group, order)
    local = sliced.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))

    last = sliced.groupBy(SLICE).agg(
        F.max_by(F.struct(F.col(group).alias("g"), *[F.col(c).alias(c) for c in cols]),
                 _order_key(group, order)).alias("_last"))
    last = last.select(SLICE, F.col("_last.g").alias("_last_g"), *[F.col(f"_last.{c}").alias(f"_last_{c}") for c in cols])
    boundary = _previous_slice(last, ["_last_g", *[f"_last_{c}" for c in cols]])

    joined = local.join(F.broadcast(boundary), SLICE, "left")
    same_group = _continues_previous(group)
    out = joined
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_rn") > 1, F.col(f"_lag_{c}"))
                             .when(same_group, F.col(f"_prev__last_{c}")))
    drop = ["_rn", "_prev_exists", "_prev__last_g", *[f"_lag_{c}" for c in cols], *[f"_prev__last_{c}" for c in cols]]
    return out.drop(*drop)


def with_running_sum(sliced: DataFrame, group: str, order: Sequence[str], value: str, out: str,
                     inclusive: bool = True) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the group's rows up to this row
    (``inclusive``) or strictly before it, in the group's order. ``value``
    must be non-NULL. Rows tying on the whole order key should agree on
    ``value`` for the result to be determined."""
    w_incl = _local_window(group, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_run", F.sum(value).over(w_incl))

    last = local.groupBy(SLICE).agg(
        F.max_by(F.struct(F.col(group).alias("g"), F.col("_run").alias("t")), _order_key(group, order)).alias("_last"))
    last = last.select(SLICE, F.col("_last.g").alias("_last_g"), F.col("_last.t").alias("_last_t"))
    # Slices ending with the same group are consecutive and all hold that group,
    # so a running sum over them gives the group's total through each slice.
    w_g = Window.partitionBy("_last_g").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = last.withColumn("_cum_t", F.sum("_last_t").over(w_g))
    boundary = _previous_slice(last, ["_last_g", "_cum_t"])

    joined = local.join(F.broadcast(boundary), SLICE, "left")
    carry = F.when(_continues_previous(group), F.col("_prev__cum_t")).otherwise(F.lit(0))
    total = F.col("_run") + carry
    if not inclusive:
        total = total - F.col(value)
    return joined.withColumn(out, total).drop("_run", "_prev_exists", "_prev__last_g", "_prev__cum_t")


def with_last_non_null(sliced: DataFrame, group: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the last non-NULL ``value`` of the group up to and
    including this row, in the group's order (an as-of lookup along the
    history)."""
    w_incl = _local_window(group, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_run", F.last(value, ignorenulls=True).over(w_incl))

    last = local.groupBy(SLICE).agg(
        F.max_by(F.struct(F.col(group).alias("g"), F.col("_run").alias("v")), _order_key(group, order)).alias("_last"))
    last = last.select(SLICE, F.col("_last.g").alias("_last_g"), F.col("_last.v").alias("_last_v"))
    w_g = Window.partitionBy("_last_g").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = last.withColumn("_cum_v", F.last("_last_v", ignorenulls=True).over(w_g))
    boundary = _previous_slice(last, ["_last_g", "_cum_v"])

    joined = local.join(F.broadcast(boundary), SLICE, "left")
    carried = F.when(_continues_previous(group), F.col("_prev__cum_v"))
    return joined.withColumn(out, F.coalesce(F.col("_run"), carried)).drop(
        "_run", "_prev_exists", "_prev__last_g", "_prev__cum_v")


def last_rows(sliced: DataFrame, group: str, order: Sequence[str], k: int, rank_col: str = "recency") -> DataFrame:
    """The last ``k`` rows of each group in its order, with ``rank_col`` = 1 for
    the last. Each slice first keeps its own last ``k`` rows per group, so the
    final per-group window sees at most ``k`` rows per slice the group spans."""
    desc = [F.col(c).desc_nulls_last() for c in order]
    w_local = Window.partitionBy(SLICE, group).orderBy(*desc)
    candidates = sliced.withColumn("_r", F.row_number().over(w_local)).where(F.col("_r") <= k)
    w_final = Window.partitionBy(group).orderBy(*desc)
    return (candidates.withColumn(rank_col, F.row_number().over(w_final)).where(F.col(rank_col) <= k)
            .drop("_r", SLICE))
