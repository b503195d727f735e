"""Running totals within groups that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame, group: str, part: Column, order: list[str], value: str, out: str = "before"
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    Rows come in the order of ``part``, then of the columns ``order``. Each part of a group is
    summed on its own and starts from the total of the parts before it, so no task needs more
    than one part of a group. ``group`` must not be null.
    """
    df = df.withColumn("_part", part)
    totals = df.groupBy(group, "_part").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return local.join(starts, [group, "_part"]).withColumn(out, F.col("_start") + F.col("_local")).drop(
        "_part", "_start", "_local"
    )
