"""Telemetry entries linked to the results archive: race and driver ids for rows that carry only names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null, text_to_double
from stintwise.functions.text import compose_name, plain_name
from stintwise.operators import quality
from stintwise.session import fresh_path
from stintwise.sources.tables import read_table

ENTRY = ("season", "race_name", "driver", "constructor", "laps", "position")


def _plain_race(name: Column) -> Column:
    """A plain race name with 'grand prix' shortened to 'gp'."""
    return F.replace(plain_name(name), F.lit("grand prix"), F.lit("gp"))


def _only_candidate(candidates: DataFrame, key: list[str], out: str) -> DataFrame:
    """The ``(raceId, driverId)`` of every key that exactly one pair has."""
    pair = F.struct("raceId", "driverId")
    found = candidates.groupBy(*key).agg(F.min(pair).alias(out), F.max(pair).alias("__last"))
    return found.where(F.col(out) == F.col("__last")).drop("__last")


def resolve_entries(telemetry: DataFrame, results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """One row per distinct telemetry entry with the race and driver it belongs to and how that was found.

    ``match`` is 'name' if exactly one driver of the season's race has the entry's name, else 'result' if exactly
    one has a result with its team, laps and position, else 'none'. Spelling, accents and spaces of names don't
    matter. Missing values match nothing, but a missing position matches a result without one.
    """
    races = races.select("raceId", F.col("year").alias("season"), _plain_race(F.col("name")).alias("race_key"))
    drivers = drivers.select("driverId", plain_name(compose_name(F.col("forename"), F.col("surname"))).alias("driver_key"))
    teams = constructors.select("constructorId", plain_name(F.col("name")).alias("team_key"))
    place = quality.null_out_of_range(text_to_double(F.col("position")), 1, 20)
    candidates = (
        results.select("raceId", "driverId", "constructorId", F.col("laps").cast("double").alias("laps"), place.alias("place"))
        .join(races, "raceId")
        .join(drivers, "driverId", "left")
        .join(F.broadcast(teams), "constructorId", "left")  # the table of teams has a fixed size
    )
    by_name = _only_candidate(candidates, ["season", "race_key", "driver_key"], "named")
    by_result = _only_candidate(candidates, ["season", "race_key", "team_key", "laps", "place"], "placed")
    by_result = by_result.withColumnsRenamed({c: f"r_{c}" for c in ("season", "race_key", "team_key", "laps", "place")})

    entries = (
        telemetry.select(*ENTRY).withColumns({c: nan_to_null(F.col(c)) for c in ("laps", "position")}).distinct()
        .withColumns({"race_key": _plain_race(F.col("race_name")), "driver_key": plain_name(F.col("driver")), "team_key": plain_name(F.col("constructor"))})
    )
    same = [F.col(c) == F.col(f"r_{c}") for c in ("season", "race_key", "team_key", "laps")]
    linked = entries.join(by_name, ["season", "race_key", "driver_key"], "left").join(
        by_result, [*same, F.col("position").eqNullSafe(F.col("r_place"))], "left"
    )
    found = F.coalesce("named", "placed")
    match = F.when(F.col("named").isNotNull(), "name").when(F.col("placed").isNotNull(), "result").otherwise("none")
    return linked.select(*ENTRY, match.alias("match"), found["raceId"].alias("raceId"), found["driverId"].alias("driverId"))


def resolve_telemetry_entries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the race and driver ids of all telemetry entries to ``out``, by default a new folder, and read them back.

    Later jobs join telemetry to this table on the entry's own columns and then work with ids alone.
    """
    names = ("stint_telemetry", "results", "races", "drivers", "constructors")
    resolved = resolve_entries(*[read_table(spark, folder, name) for name in names])
    path = out or fresh_path(spark, "telemetry-entries")
    resolved.write.parquet(path)
    return spark.read.schema(resolved.schema).parquet(path)
