"""Positions in a total order without moving a whole group into one task.

``row_number()`` over a window puts every row of a window partition into one
task, and over an unpartitioned window the whole table. ``number_rows``
instead range-partitions the data by the sort key (a distributed sort),
numbers rows inside each range partition, and adds the count of earlier rows
of the same group from a small per-partition count table. The sorted rows are
checkpointed once so the counts and the rows come from the same materialised
data, which also cuts the lineage so a lost executor does not force a re-sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.session import broadcast_small, checkpoint_root

_PART, _LOCAL = "_part", "_local"


def number_rows(df: DataFrame, order: list[Column], group_by: list[str] | None = None,
                name: str = "pos") -> DataFrame:
    """Add a 1-based position ``name`` following ``order`` within each ``group_by`` group.

    ``order`` must make the order total (end it with a unique key) for the
    numbering to be deterministic.
    """
    groups = list(group_by or [])
    checkpoint_root(df.sparkSession)
    sort_key = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = (df.orderBy(*sort_key)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    tagged = tagged.checkpoint(eager=True)
    # One row per (partition, group): how many rows it holds and where they start.
    counts = tagged.groupBy(_PART, *groups).agg(F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_start"))
    earlier = Window.partitionBy(*[F.col(g) for g in groups]).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate([_PART] + groups)],
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), "_start")
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate([_PART] + groups)]
    joined = tagged.join(broadcast_small(offsets), cond, "inner")
    pos = (F.col("_before") + (F.col(_LOCAL) - F.col("_start")) + 1).cast("bigint")
    return joined.select(*df.columns, pos.alias(name))


def running_total(df: DataFrame, value: str, order: list[Column], group_by: list[str],
                  name: str = "running") -> DataFrame:
    """Add the running sum of ``value`` in ``order`` within each ``group_by`` group.

    Like ``number_rows``, the data is range-partitioned by the full sort key
    and checkpointed; each row's total is the sum over earlier range
    partitions of its group (from a small per-partition table) plus the
    running sum inside its own partition, so no group is gathered in one task.
    """
    groups = list(group_by)
    checkpoint_root(df.sparkSession)
    sort_key = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = df.orderBy(*sort_key).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    sums = tagged.groupBy(_PART, *groups).agg(F.sum(value).alias("_s"))
    earlier = Window.partitionBy(*[F.col(g) for g in groups]).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate([_PART] + groups)],
                          F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before"))
    local = Window.partitionBy(_PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = tagged.withColumn("_in", F.sum(value).over(local))
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate([_PART] + groups)]
    joined = inside.join(broadcast_small(offsets), cond, "inner")
    return joined.select(*df.columns, (F.col("_before") + F.col("_in")).cast("bigint").alias(name))
