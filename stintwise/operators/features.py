"""Per-entity strategy features: stop counts, pit laps, pit loss, compounds and stint pivots.

An entity is one driver's race. Pit stop tables key it by (raceId, driverId); the telemetry
file by (season, race_name, driver). Every feature is a grouped aggregate or a window over
the entity or its race, so the work is partitioned by those keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null, round_even
from stintwise.functions.rules import flag, strategy_label, with_canonical_compound
from stintwise.operators.quality import STINT_KEY, with_duration_seconds, with_group_values
from stintwise.operators.quantiles import with_group_median

STOP_ENTITY = ("raceId", "driverId")
STINT_ENTITY = ("season", "race_name", "driver")


def label_strategy_type(pit_stops: DataFrame, entity: Sequence[str] = STOP_ENTITY) -> DataFrame:
    """Largest stop number per entity (not a count) and its strategy label."""
    return (
        pit_stops.groupBy(*entity)
        .agg(F.max("stop").alias("num_stops"))
        .withColumn("strategy_type", strategy_label(F.col("num_stops")))
    )


def entity_stop_stats(pit_stops: DataFrame, entity: Sequence[str] = STOP_ENTITY) -> DataFrame:
    """Highest stop number, first pit lap and delivered rows per entity."""
    return pit_stops.groupBy(*entity).agg(
        F.max("stop").alias("NumStops"), F.min("lap").alias("FirstPitLap"), F.count(F.lit(1)).alias("stop_rows")
    )


def stop_relative_pit_loss(pit_stops: DataFrame, race: Sequence[str] = ("raceId",)) -> DataFrame:
    """Each stop's duration minus the exact median stop duration of its race.

    The race medians are joined back, so a race with very many deliveries is still spread over several tasks.
    """
    df = with_duration_seconds(pit_stops)
    df = with_group_median(df, "duration_seconds", race, "__race_median")
    return df.withColumn("StopRelativePitLossSeconds", F.col("duration_seconds") - F.col("__race_median")).drop("__race_median")


def driver_avg_relative_pit_loss(pit_stops: DataFrame, entity: Sequence[str] = STOP_ENTITY) -> DataFrame:
    """Entity mean stop duration, and that mean minus the race's row-weighted mean."""
    race = entity[:-1]
    per_entity = with_duration_seconds(pit_stops).groupBy(*entity).agg(
        F.avg("duration_seconds").alias("DriverAvgPitSeconds"),
        F.sum("duration_seconds").alias("__sum"),
        F.count("duration_seconds").alias("__n"),
    )
    w = Window.partitionBy(*race)
    race_mean = F.sum("__sum").over(w) / F.sum("__n").over(w)
    return per_entity.select(
        *entity,
        "DriverAvgPitSeconds",
        (F.col("DriverAvgPitSeconds") - race_mean).alias("DriverAvgRelativePitLossSeconds"),
    )


def first_two_pit_laps(pit_stops: DataFrame, entity: Sequence[str] = STOP_ENTITY, lap: str = "lap") -> DataFrame:
    """First and second value of the entity's sorted non-null laps (repeats kept); 0 if absent.

    A row-number limit of 2 per entity lets Spark keep only two rows per entity before
    and after the shuffle.
    """
    w = Window.partitionBy(*entity).orderBy(F.col(lap).asc())
    ranked = pit_stops.where(F.col(lap).isNotNull()).select(*entity, lap).withColumn("__rn", F.row_number().over(w))
    laps = ranked.where(F.col("__rn") <= 2).groupBy(*entity).agg(
        F.max(F.when(F.col("__rn") == 1, F.col(lap))).alias("FirstPitLap"),
        F.max(F.when(F.col("__rn") == 2, F.col(lap))).alias("SecondPitLap"),
    )
    entities = pit_stops.select(*entity).distinct()
    return entities.join(laps, list(entity), "left").select(
        *entity,
        F.coalesce("FirstPitLap", F.lit(0)).cast("bigint").alias("FirstPitLap"),
        F.coalesce("SecondPitLap", F.lit(0)).cast("bigint").alias("SecondPitLap"),
    )


def _complete_entities(df: DataFrame, entity: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in entity:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def opening_last_compound(
    telemetry: DataFrame, entity: Sequence[str] = STINT_ENTITY, stint: str = "stint", raw: str = "tire_compound"
) -> DataFrame:
    """First and last non-null canonical compound per entity, by stint (missing last), then compound."""
    df = with_canonical_compound(_complete_entities(telemetry, entity), raw, "__compound")
    order = F.struct(F.col(stint).isNull(), F.col(stint), F.col("__compound"))
    has = F.col("__compound").isNotNull()
    return df.groupBy(*entity).agg(
        F.min_by(F.when(has, F.col("__compound")), F.when(has, order)).alias("OpeningCompound"),
        F.max_by(F.when(has, F.col("__compound")), F.when(has, order)).alias("LastCompound"),
    )


def _first_delivery_flag(df: DataFrame, key: Sequence[str], order_col: str = "recorded_at") -> DataFrame:
    flagged = with_group_values(df, key, {"__first_at": F.min(order_col)})
    return flagged.withColumn("__first", F.col(order_col) == F.col("__first_at")).drop("__first_at")


def pivot_stint_compounds(
    telemetry: DataFrame, entity: Sequence[str] = STINT_ENTITY, stints: Sequence[int] = (1, 2, 3), default: str = "Unknown"
) -> DataFrame:
    """Canonical compound of each entity's first delivery of stints 1-3, as columns."""
    base = _complete_entities(telemetry, entity)
    df = with_canonical_compound(_first_delivery_flag(base, [*entity, "stint"]), "tire_compound", "__compound")
    aggs = [
        F.coalesce(
            F.min(F.when(F.col("__first") & (F.col("stint") == n), F.col("__compound"))), F.lit(default)
        ).alias(f"Stint{n}Compound")
        for n in stints
    ]
    return df.groupBy(*entity).agg(*aggs)


def pivot_stint_lengths(
    telemetry: DataFrame, entity: Sequence[str] = STINT_ENTITY, stints: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Length of each entity's first delivery of stints 1-3 (whole laps, 0 if missing) and mean stint."""
    base = _complete_entities(telemetry, entity)
    df = _first_delivery_flag(base, [*entity, "stint"])
    aggs = [
        F.coalesce(
            round_even(F.min(F.when(F.col("__first") & (F.col("stint") == n), F.col("stint_length"))), 0),
            F.lit(0.0),
        )
        .cast("bigint")
        .alias(f"Stint{n}Length")
        for n in stints
    ]
    return df.groupBy(*entity).agg(*aggs, round_even(F.avg("stint_length"), 1).alias("AvgStintLength"))


def unpivot_stint_lengths(
    pivoted: DataFrame, entity: Sequence[str] = STINT_ENTITY, stints: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """One row per entity and stint from the StintnLength columns; null lengths drop, zeros stay."""
    return (
        pivoted.select(
            *entity,
            F.inline(
                F.array(*[F.struct(F.lit(n).cast("bigint").alias("stint"), F.col(f"Stint{n}Length").alias("Length")) for n in stints])
            ),
        )
        .where(F.col("Length").isNotNull())
    )


def weather_risk_flags(telemetry: DataFrame, hot_above: float = 35.0, rain_from: float = 70.0) -> DataFrame:
    """HotRaceFlag (track temperature above 35) and RainRiskFlag (humidity 70 or more); NaN gives 0."""
    return telemetry.withColumns(
        {
            "HotRaceFlag": flag(nan_to_null(F.col("track_temp_c")) > hot_above),
            "RainRiskFlag": flag(nan_to_null(F.col("humidity_pct")) >= rain_from),
        }
    )


__all__ = [
    "STINT_KEY",
    "label_strategy_type",
    "entity_stop_stats",
    "stop_relative_pit_loss",
    "driver_avg_relative_pit_loss",
    "first_two_pit_laps",
    "opening_last_compound",
    "pivot_stint_compounds",
    "pivot_stint_lengths",
    "unpivot_stint_lengths",
    "weather_risk_flags",
]
