"""Joins between the results archive, pit stop deliveries and the telemetry vendor's file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.text import compose_name, driver_key, race_key
from stintwise.operators.quality import filter_range, filter_team


def null_safe_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], how: str = "left") -> DataFrame:
    """Join on column pairs where missing keys equal each other (``<=>``)."""
    cond: Column | None = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def restrict_to_team(results: DataFrame, constructors: DataFrame, team: str = "ferrari") -> DataFrame:
    """Results of the constructors selected by :func:`filter_team`; each row once.

    The constructor table has a fixed size, so the team's ids are broadcast.
    """
    ids = filter_team(constructors, team).select("constructorId")
    return results.join(F.broadcast(ids), "constructorId", "left_semi")


def star_enrich(
    results: DataFrame, drivers: DataFrame, races: DataFrame, circuits: DataFrame, finish_status: DataFrame
) -> DataFrame:
    """Attach driver, race, circuit and status attributes to each result with left joins.

    Dimension ids are unique, so no row is lost or repeated. Circuits and statuses have a
    fixed size and are broadcast; drivers and races grow with the archive and are joined by
    whatever strategy the optimizer picks for their runtime size.
    """
    d = drivers.select("driverId", "forename", "surname", "code")
    r = races.select("raceId", "year", F.col("name").alias("race_name"), "circuitId", "date")
    c = circuits.select(
        F.col("circuitId").alias("c_circuitId"), F.col("name").alias("circuit_name"), "location", "country"
    )
    s = finish_status.select("statusId", "status")
    out = results.join(d, "driverId", "left").join(r, "raceId", "left")
    out = out.join(F.broadcast(c), out["circuitId"] == c["c_circuitId"], "left").drop("c_circuitId")
    return out.join(F.broadcast(s), "statusId", "left")


def expand_to_stops(results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One row per (result, stop delivery) with equal raceId and driverId; stopless results vanish."""
    return results.join(pit_stops, ["raceId", "driverId"], "inner")


def with_race_keys(races: DataFrame, name: str = "name") -> DataFrame:
    """Add ``race_key`` (merge key) and ``lookup_key`` (accent-folded grid-lookup key)."""
    return races.withColumns({"race_key": race_key(F.col(name)), "lookup_key": race_key(F.col(name), fold=True)})


TELEMETRY_MEASURES = (
    "tire_compound", "stint_length", "stint", "air_temp_c", "track_temp_c", "humidity_pct",
    "wind_speed_kmh", "reported_pit_stops", "avg_pit_stop_time", "lap_time_variation",
    "total_pit_stops", "tire_usage_aggression", "fast_lap_attempts", "position_changes",
    "driver_aggression_score",
)

MERGED_COLUMNS = (
    "year", "race_name", "date", "circuit_name", "location", "country", "Driver", "driver_code",
    "finish_position", "race_points", "status", "stop", "pit_lap", "pit_time", "pit_duration",
    *TELEMETRY_MEASURES,
)


def keyed_telemetry(telemetry: DataFrame) -> DataFrame:
    """Telemetry with ``race_key`` of its race name (no accent folding)."""
    return telemetry.withColumn("race_key", race_key(F.col("race_name")))


def match_telemetry(events: DataFrame, telemetry: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Left many-to-many join of events to telemetry on season = year, driver = Driver, race key.

    Missing keys equal each other. Only the requested telemetry columns are carried, under
    their own names, so no name clashes with the event side.
    """
    t = keyed_telemetry(telemetry).select(
        F.col("season").alias("__t_season"),
        F.col("driver").alias("__t_driver"),
        F.col("race_key").alias("__t_race_key"),
        *measures,
    )
    joined = null_safe_join(
        events, t, [("year", "__t_season"), ("Driver", "__t_driver"), ("__race_key", "__t_race_key")], "left"
    )
    return joined.drop("__t_season", "__t_driver", "__t_race_key")


def merge_team_race_events(
    tables: dict[str, DataFrame], team: str = "ferrari", first_season: int = 2018, last_season: int = 2024
) -> DataFrame:
    """One team's results, pit stops and stint telemetry as one wide event table.

    One row per stop delivery and matching stint row; a stop with no telemetry match keeps
    one row with null telemetry columns. Years outside the range, and missing years, drop.
    """
    results = restrict_to_team(tables["results"], tables["constructors"], team)
    races = filter_range(tables["races"], "year", first_season, last_season)
    enriched = star_enrich(results, tables["drivers"], races, tables["circuits"], tables["finish_status"])
    enriched = enriched.where(F.col("year").isNotNull())
    stops = tables["pit_stops"].select(
        "raceId", "driverId", "stop", F.col("lap").alias("pit_lap"), F.col("time").alias("pit_time"),
        F.col("duration").alias("pit_duration"),
    )
    events = expand_to_stops(
        enriched.select(
            "raceId", "driverId", "year", "race_name", "date", "circuit_name", "location", "country",
            compose_name(F.col("forename"), F.col("surname")).alias("Driver"),
            F.col("code").alias("driver_code"),
            F.col("position").alias("finish_position"),
            F.col("points").alias("race_points"),
            "status",
        ),
        stops,
    ).withColumn("__race_key", race_key(F.col("race_name")))
    merged = match_telemetry(events, tables["stint_telemetry"], TELEMETRY_MEASURES)
    return merged.select(*MERGED_COLUMNS)


def sort_merged(df: DataFrame) -> DataFrame:
    """Order merged rows by year, race, driver and stop, ascending with missing values last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in ("year", "race_name", "Driver", "stop")])


def build_grid_lookup(results: DataFrame, drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct (season, folded race key, folded driver key, grid) of results with a grid."""
    d = drivers.select("driverId", compose_name(F.col("forename"), F.col("surname")).alias("__driver"))
    r = races.select("raceId", F.col("year").alias("season"), race_key(F.col("name"), fold=True).alias("race_key"))
    return (
        results.where(F.col("grid").isNotNull())
        .select("raceId", "driverId", "grid")
        .join(d, "driverId", "left")
        .join(r, "raceId", "left")
        .select("season", "race_key", driver_key(F.col("__driver")).alias("driver_key"), F.col("grid").alias("grid_position"))
        .distinct()
    )


def attach_grid_positions(rows: DataFrame, lookup: DataFrame, season: str, race_name: str, driver: str) -> DataFrame:
    """Left-join rows to the grid lookup on folded season, race and driver keys; one row per match."""
    keyed = rows.withColumns(
        {"__g_race": race_key(F.col(race_name), fold=True), "__g_driver": driver_key(F.col(driver))}
    )
    lk = lookup.select(
        F.col("season").alias("__l_season"), F.col("race_key").alias("__l_race"),
        F.col("driver_key").alias("__l_driver"), F.col("grid_position").alias("GridPosition"),
    )
    joined = null_safe_join(keyed, lk, [(season, "__l_season"), ("__g_race", "__l_race"), ("__g_driver", "__l_driver")])
    return joined.drop("__g_race", "__g_driver", "__l_season", "__l_race", "__l_driver")
