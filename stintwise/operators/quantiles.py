"""Exact medians and other quantiles of columns, per group, by distributed selection.

Values are counted first, which merges repeated values before anything is shuffled. The counts are summed in
narrow buckets that keep the order of the values; the running totals of the buckets tell which of them hold
the wanted ranks, and only the values of those are sorted. No buffer grows with the number of distinct
values, and a group that holds most rows is spread like the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null
from stintwise.session import written

# Buckets for each factor of e in a value's size.
STEPS = 4096


def _wanted_ranks(total: Column, probabilities: Sequence[float]) -> Column:
    """The places, from 0, of the values on both sides of each quantile."""
    below = [F.floor((total - 1) * F.lit(float(p))).cast("long") for p in probabilities]
    return F.array(*below, *[F.least(k + 1, total - 1) for k in below])


def _holding(totals: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """Keep the parts that hold a wanted rank; ``before`` becomes the number of values in all earlier parts."""
    earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = totals.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    inside = F.filter("ranks", lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("n")))
    return placed.withColumn("ranks", inside).where(F.size("ranks") > 0)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = (0.5,), group: Sequence[str] = ()
) -> DataFrame:
    """``(*group, column_name, values, quantiles)``: a row for every column with values, per group.

    ``quantiles`` has one number for each of ``probabilities``, interpolated between the values around place
    (n - 1) p. Null and NaN count as missing; groups may be null.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in columns]
    long = df.select(F.struct(*group, F.lit(0).alias("one")).alias("of"), F.inline(F.array(*cells))).where(F.col("v").isNotNull())
    step = F.floor(F.signum("v") * F.log1p(F.abs("v")) * STEPS).alias("step")
    key, bucket = ["of", "column_name"], ["of", "column_name", "step"]
    counts = long.groupBy(*key, "v").agg(F.count("*").alias("n")).select("*", step)
    buckets = counts.groupBy(*bucket).agg(F.sum("n").alias("n"))
    buckets = buckets.withColumns({"total": F.sum("n").over(Window.partitionBy(*key)), "before": F.lit(0).cast("long")})
    buckets = _holding(buckets.withColumn("ranks", _wanted_ranks(F.col("total"), probabilities)), key, "step")
    values = _holding(counts.join(buckets.drop("n"), bucket), bucket, "v")
    ranked = values.select(*key, "v", "total", F.explode("ranks").alias("rank")).distinct()
    found = ranked.groupBy(*key, "total").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def quantile(p: float) -> Column:
        exact = (F.col("total") - 1) * F.lit(float(p))
        below = F.floor(exact).cast("long")
        low, high = F.element_at("at", below), F.element_at("at", F.least(below + 1, F.col("total") - 1))
        return F.when(low == high, low).otherwise((below + 1 - exact) * low + (exact - below) * high)

    return found.select(
        *[F.col(f"of.{c}") for c in group], "column_name", F.col("total").alias("values"),
        F.array(*[quantile(p) for p in probabilities]).alias("quantiles"),
    )


def group_medians(df: DataFrame, columns: Sequence[str], group: Sequence[str]) -> DataFrame:
    """``(*group, *columns)``: the exact median of every column per group; groups without any value are missing."""
    medians = exact_quantiles(df, columns, group=group)
    median = F.col("quantiles")[0]
    wide = medians.groupBy(*group).agg(*[F.max(F.when(F.col("column_name") == c, median)).alias(c) for c in columns])
    return written(wide, "group-medians")  # one row per group, so later steps don't select again


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """The exact median of every column that has values."""
    return {r["column_name"]: r["quantiles"][0] for r in exact_quantiles(df, columns).collect()}


def with_group_median(df: DataFrame, column: str, group: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the exact median of ``column`` over all rows of the same group, null if it has no values there."""
    medians = group_medians(df, [column], group).select(*[F.col(c).alias(f"__of_{c}") for c in group], F.col(column).alias(out))
    same = reduce(and_, [df[c].eqNullSafe(medians[f"__of_{c}"]) for c in group])
    return df.join(medians, same, "left").drop(*[f"__of_{c}" for c in group])
