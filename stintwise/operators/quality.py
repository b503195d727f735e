"""Filters, range checks and de-duplication of source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stintwise.functions.numeric import let, text_to_double
from stintwise.functions.rules import positive_duration

STINT_KEY = ("season", "race_name", "driver", "stint")
STOP_KEY = ("raceId", "driverId", "stop")


def filter_team(constructors: DataFrame, team: str = "ferrari", ref: str = "constructorRef") -> DataFrame:
    """Constructors whose reference, lower-cased but not trimmed, equals ``team``."""
    return constructors.where(F.lower(F.col(ref)) == F.lit(team))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose ``col`` lies in [lo, hi]; missing values are dropped."""
    return df.where(F.col(col).between(lo, hi))


def _in_range_or_null(c: Column, lo=None, hi=None) -> Column:
    def check(v: Column) -> Column:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
        return v.isNull() | cond

    return let(c, check)


# Plausibility rules for pit stop deliveries, in the order they are checked:
# (reason, column, lowest, highest); a missing value always passes.
PIT_STOP_RULES: tuple[tuple[str, str, float | None, float | None], ...] = (
    ("stop_out_of_range", "stop", 1, 8),
    ("lap_out_of_range", "lap", 1, None),
    ("duration_out_of_range", "duration_seconds", 1, 60),
)


def with_duration_seconds(pit_stops: DataFrame, text: str = "duration", out: str = "duration_seconds") -> DataFrame:
    """Add the parsed pit-lane time in seconds, with values <= 0 treated as missing."""
    return pit_stops.withColumn(out, positive_duration(F.col(text)))


def tag_pit_stop_rejections(pit_stops: DataFrame, rules=PIT_STOP_RULES) -> DataFrame:
    """Add ``duration_seconds`` and ``reject_reason``, the first failing rule or null."""
    df = with_duration_seconds(pit_stops)
    reason = F.lit(None).cast("string")
    for name, col, lo, hi in reversed(rules):
        reason = F.when(~_in_range_or_null(F.col(col), lo, hi), F.lit(name)).otherwise(reason)
    return df.withColumn("reject_reason", reason)


def filter_plausible_pit_stops(pit_stops: DataFrame, rules=PIT_STOP_RULES) -> DataFrame:
    """Drop implausible stops, laps and durations; rows with missing values stay."""
    df = with_duration_seconds(pit_stops)
    keep = F.lit(True)
    for _, col, lo, hi in rules:
        keep = keep & _in_range_or_null(F.col(col), lo, hi)
    return df.where(keep)


def null_out_of_range(c: Column, lo, hi) -> Column:
    """Blank a value outside [lo, hi] and keep the row."""
    return F.when(c.between(lo, hi), c)


def null_out_of_range_results(
    results: DataFrame, points_range=(0, 30), position_range=(1, 20), blank_grid_below: int | None = None
) -> DataFrame:
    """Finishing position read as a number and points, blanked outside their ranges.

    The stricter descriptive pass uses ``points_range=(0, 26)`` and ``blank_grid_below=1``.
    """
    grid = F.col("grid")
    if blank_grid_below is not None:
        grid = F.when(grid >= blank_grid_below, grid)
    points = F.col("points")
    return results.select(
        "resultId",
        null_out_of_range(text_to_double(F.col("position")), *position_range).alias("finish_position"),
        null_out_of_range(F.when(~F.isnan(points), points), *points_range).alias("points"),
        grid.alias("grid"),
    )


def drop_sentinel(df: DataFrame, col: str, value=0) -> DataFrame:
    """Drop rows whose ``col`` equals ``value``; rows with a missing value stay."""
    return df.where(~F.col(col).eqNullSafe(value))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols`` (default: every column)."""
    cols = list(cols) if cols is not None else df.columns
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    cond = F.lit(True)
    for c in cols:
        col = F.col(c)
        cond = cond & col.isNotNull()
        if c in floating:
            cond = cond & ~F.isnan(col)
    return df.where(cond)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; null equals null."""
    return df.distinct()


def with_group_values(df: DataFrame, key: Sequence[str], aggs: dict) -> DataFrame:
    """Add per-group aggregates to every row: a grouped aggregate joined back on the key.

    Missing key parts equal each other. Unlike a window, the aggregate is combined map-side
    and the join lets adaptive execution split a hot key over several tasks, so one key
    holding a large share of the rows never lands in a single task.
    """
    prefix = "__g_"
    grouped = df.groupBy(*[F.col(k).alias(f"{prefix}{k}") for k in key]).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    cond = None
    for k in key:
        c = df[k].eqNullSafe(grouped[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return df.join(grouped, cond, "left").drop(*[f"{prefix}{k}" for k in key])


def extreme_delivery_per_key(
    df: DataFrame, key: Sequence[str] = STINT_KEY, order_col: str = "recorded_at", latest: bool = True
) -> DataFrame:
    """Rows carrying their key's greatest (or smallest) ``order_col``; exact repeats once.

    Null key parts equal each other. Different rows tied on key and time are all kept, rows without a
    time are not. Spark drops the later rows of each key before the shuffle, which de-duplication reuses.
    """
    rows = df.where(F.col(order_col).isNotNull())
    order = F.col(order_col).desc() if latest else F.col(order_col).asc()
    place = F.rank().over(Window.partitionBy(*key).orderBy(order))
    return rows.withColumn("__place", place).where("__place = 1").drop("__place").dropDuplicates()
