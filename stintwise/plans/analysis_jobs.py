"""Descriptive jobs over telemetry, pit stops and the prepared strategy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null
from stintwise.functions.rules import parse_duration
from stintwise.functions.text import collapse_ws, title_case
from stintwise.operators import describe, features, impute, quality, schema
from stintwise.plans.prepare_jobs import prepared_strategy_rows
from stintwise.plans.source_jobs import pivot_stint_lengths
from stintwise.sources.tables import read_table
from stintwise.session import checkpointed, written


def describe_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, deviation, minimum and maximum of every numeric telemetry column."""
    return describe.describe_numeric(read_table(spark, folder, "stint_telemetry"))


def describe_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency of every text telemetry column."""
    return describe.describe_text(read_table(spark, folder, "stint_telemetry"))


def numeric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric telemetry columns."""
    return describe.correlation_pairs(read_table(spark, folder, "stint_telemetry"))


def _pit_loss(spark: SparkSession, folder: str) -> DataFrame:
    return features.stop_relative_pit_loss(read_table(spark, folder, "pit_stops"))


def pit_loss_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Relative pit loss of all stops in 40 equal-width bins."""
    return describe.equal_width_histogram(_pit_loss(spark, folder), "StopRelativePitLossSeconds", 40)


def pit_loss_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of the relative pit loss over all stops."""
    return describe.box_statistics(_pit_loss(spark, folder), "StopRelativePitLossSeconds")


def stint_length_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of stint lengths for stints one to three."""
    long = features.unpivot_stint_lengths(pivot_stint_lengths(spark, folder))
    return describe.box_statistics(long, "Length", ["stint"])


def approx_median_pit_duration_by_season(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median pit stop duration per season, with the exact number of stops.

    ``percentile_approx`` keeps a bounded sketch per season instead of every value; an
    accuracy of 10,000 bounds the rank error to 1/10,000 of the season's stops.
    """
    p = read_table(spark, folder, "pit_stops").select("raceId", parse_duration(F.col("duration")).alias("d"))
    races = read_table(spark, folder, "races").select("raceId", "year").where(F.col("year").isNotNull())
    rows = p.where(F.col("d").isNotNull()).join(races, "raceId", "inner")
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("stops"), F.percentile_approx("d", 0.5, accuracy).alias("approx_median_seconds")
    )


# Columns of the stricter descriptive pass over the prepared table.
DESCRIBE_NUMERIC = (
    "RacePoints", "FinishPosition", "GridPosition", "NumStops", "FirstPitLap", "SecondPitLap",
    "AvgStintLength", "Stint1Length", "Stint2Length", "Stint3Length", "AirTemp", "TrackTemp",
    "HumidityPct", "WindSpeedKMH", "AvgPitStopTime", "StopRelativePitLossSeconds",
    "DriverAvgRelativePitLossSeconds", "LapTimeVariation",
)
DESCRIBE_TEXT = ("TrackType", "StrategyType", "OpeningCompound", "LastCompound", "RaceName", "CircuitName", "Driver", "DriverCode")
DESCRIBE_MODES = ("TrackType", "StrategyType", "OpeningCompound", "LastCompound")
DESCRIBE_INTEGERS = ("FinishPosition", "GridPosition", "NumStops", "FirstPitLap", "SecondPitLap", "Stint1Length", "Stint2Length", "Stint3Length")

# The local pit clock rarely parses as a duration.
MAY_BE_MISSING = ("PitTimeSeconds",)


def reclean_for_description(prepared: DataFrame) -> DataFrame:
    """The stricter descriptive cleaning pass of the prepared table."""
    df = quality.distinct_rows(prepared)
    text = {c: F.regexp_replace(F.regexp_replace(F.regexp_replace(title_case(collapse_ws(F.col(c))), "Gp", "GP"), "Usa", "USA"), "Uk", "UK")
            for c in DESCRIBE_TEXT if c in df.columns}
    df = df.withColumns(text)
    df = df.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in DESCRIBE_NUMERIC if c in df.columns})
    blanks = {"FinishPosition": (1, 20), "RacePoints": (0, 26)}
    df = df.withColumns({c: quality.null_out_of_range(F.col(c), *r) for c, r in blanks.items() if c in df.columns})
    df = df.withColumns({c: F.when(F.col(c) >= 1, F.col(c)) for c in ("FirstPitLap", "GridPosition") if c in df.columns})
    for c in ("Stint1Length", "Stint2Length"):
        if c in df.columns:
            df = df.where(F.col(c) != 0)
    df = written(df, "rows-to-describe")  # read for the medians, the modes and the result
    df = impute.impute_group_median(df, [c for c in DESCRIBE_NUMERIC if c in df.columns], "Season" if "Season" in df.columns else None)
    df = impute.impute_mode(df, [c for c in DESCRIBE_MODES if c in df.columns])
    df = quality.drop_incomplete(df, [c for c in df.columns if c not in MAY_BE_MISSING])
    return schema.whole_counts(df, [c for c in DESCRIBE_INTEGERS if c in df.columns])


def _long(df: DataFrame, summary: str, group_cols: list[str], metrics_cols: list[str]) -> DataFrame:
    group = F.concat_ws("|", *[F.col(c).cast("string") for c in group_cols]) if group_cols else F.lit(None).cast("string")
    return df.select(
        F.lit(summary).alias("summary"), group.alias("group"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics_cols])),
    )


def describe_strategy_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Re-clean the prepared table and emit every descriptive summary as (summary, group, metric, value).

    Summaries: numeric statistics, ranked mean points by track type, strategy and opening
    compound, strategy mix by track type, median temperatures, correlations, the pit-loss
    histogram, box statistics and points-vs-grid counts.
    """
    clean = checkpointed(reclean_for_description(prepared_strategy_rows(spark, folder)))
    parts = [
        _long(describe.describe_numeric(clean, [c for c in DESCRIBE_NUMERIC if c in clean.columns]), "numeric", ["column_name"],
              ["count", "mean", "median", "stddev", "min", "max"]),
    ]
    for key in ("TrackType", "StrategyType", "OpeningCompound"):
        ranked = describe.ranked_group_mean(clean, key, "RacePoints")
        parts.append(_long(ranked, f"mean_points_by_{key}", [key], ["rows", "mean_RacePoints", "rank"]))
    parts.append(_long(describe.category_mix(clean, ["TrackType", "StrategyType"], "rows"), "strategy_mix", ["TrackType", "StrategyType"], ["rows"]))
    parts.append(_long(describe.group_median(clean, "StrategyType", "TrackTemp"), "median_track_temp", ["StrategyType"], ["median"]))
    parts.append(_long(describe.group_median(clean, "OpeningCompound", "AirTemp"), "median_air_temp", ["OpeningCompound"], ["median"]))
    corr_cols = [c for c in DESCRIBE_NUMERIC if c in clean.columns]
    parts.append(_long(describe.correlation_pairs(clean, corr_cols), "correlation", ["column_a", "column_b"], ["pairs", "r"]))
    parts.append(_long(describe.equal_width_histogram(clean, "StopRelativePitLossSeconds", 40), "pit_loss_histogram", ["bin"], ["lower", "upper", "rows"]))
    box_cols = ["values", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    parts.append(_long(describe.box_statistics(clean, "StopRelativePitLossSeconds"), "pit_loss_box", [], box_cols))
    stints = clean.select(
        "TrackType", F.inline(F.array(*[F.struct(F.lit(n).alias("stint"), F.col(f"Stint{n}Length").alias("Length")) for n in (1, 2, 3)]))
    )
    parts.append(_long(describe.box_statistics(stints, "Length", ["TrackType", "stint"]), "stint_length_box", ["TrackType", "stint"], box_cols))
    scatter = describe.category_mix(clean, ["TrackType", "GridPosition", "RacePoints"], "rows")
    parts.append(_long(scatter, "points_vs_grid", ["TrackType", "GridPosition", "RacePoints"], ["rows"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
