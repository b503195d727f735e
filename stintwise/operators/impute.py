"""Imputation of missing values by group median and by most frequent value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null
from stintwise.operators.quantiles import column_medians, group_medians


def impute_group_median(df: DataFrame, cols: Sequence[str], group: str | None = "season") -> DataFrame:
    """Fill nulls with the group's exact median, then with the overall median of the filled column.

    Rows with a null group lose their own value in the first step, as a grouped transform
    leaves them out, and so take the overall median.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    base = df.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in cols})
    if group is not None and group in df.columns:
        meds = group_medians(base.where(F.col(group).isNotNull()), cols, [group])
        meds = meds.select(group, *[F.col(c).alias(f"__gm_{c}") for c in cols])
        base = base.join(meds, group, "left").withColumns(
            {c: F.when(F.col(group).isNotNull(), F.coalesce(F.col(c), F.col(f"__gm_{c}"))) for c in cols}
        ).drop(*[f"__gm_{c}" for c in cols])
    overall = column_medians(base, cols)
    return base.withColumns({c: F.coalesce(F.col(c), F.lit(overall.get(c)).cast("double")) for c in cols})


def most_frequent(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """The most frequent value of each text column that has any; ties go to the smallest."""
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in cols])
    counts = df.select(F.inline(cells)).where(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count("*").alias("n"))
    best = counts.groupBy("name").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("value"))
    return {r["name"]: r["value"] for r in best.collect()}


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls in text columns with each column's most frequent value; ties go to the smallest value.

    A column with no values stays null. Values are counted across the cluster, and only one value of
    each column reaches the driver.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    modes = most_frequent(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes.get(c)).cast("string")) for c in cols})


def fill_from_column(df: DataFrame, target: str, source: str) -> DataFrame:
    """Fill a missing ``target`` from ``source``."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))
