"""Race analyses over all teams: the title race, the undercut, and what driver and car contribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null
from stintwise.operators import quality
from stintwise.operators.effects import crossed_effects
from stintwise.plans.event_jobs import circuit_track_types
from stintwise.sources.tables import read_table


def title_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's points after every round of a year and the gap to the leader at that moment.

    Missing and impossible points count as none. No round takes points away, so the leader's total after a
    round is the greatest total reached up to then, also by drivers who skip the round.
    """
    points = F.coalesce(quality.null_out_of_range(nan_to_null(F.col("points")), 0, 30), F.lit(0.0))
    rounds = (
        results.select("raceId", "driverId", points.alias("points"))
        .join(races.select("raceId", "year", "round"), "raceId")
        .groupBy("year", "round", "driverId")
        .agg(F.sum("points").alias("round_points"))
    )
    season = Window.partitionBy("year", "driverId").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    totals = rounds.withColumn("season_points", F.sum("round_points").over(season))
    so_far = Window.partitionBy("year").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    leaders = totals.groupBy("year", "round").agg(F.max("season_points").alias("best"))
    leaders = leaders.select("year", "round", F.max("best").over(so_far).alias("leader_points"))
    return totals.join(leaders, ["year", "round"]).select(
        "year", "round", "driverId",
        F.round("round_points", 3).alias("round_points"),
        F.round("season_points", 3).alias("season_points"),
        F.round("leader_points", 3).alias("leader_points"),
        F.round(F.col("leader_points") - F.col("season_points"), 3).alias("gap"),
    )


def title_race_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """The drivers' title race of every year, round by round."""
    return title_race(read_table(spark, folder, "results"), read_table(spark, folder, "races"))


def first_stop_duels(results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """``(raceId, laps_earlier, won)``: every two cars of a race that start one grid slot apart and both stop.

    ``laps_earlier`` is how many laps before the car ahead the chaser stops first; ``won`` tells whether the
    chaser finishes in front. Corrected stop deliveries replace earlier ones and implausible stops don't count.
    """
    latest = quality.extreme_delivery_per_key(pit_stops, quality.STOP_KEY)
    first_stops = quality.filter_plausible_pit_stops(latest).groupBy("raceId", "driverId").agg(F.min("lap").alias("first_stop"))
    cars = (
        results.where("grid >= 1")
        .groupBy("raceId", "driverId")
        .agg(F.min_by(F.struct("grid", "positionOrder"), "resultId").alias("car"))
        .join(first_stops.where("first_stop is not null"), ["raceId", "driverId"])
        .select("raceId", "car.*", "first_stop")
    )
    ahead = cars.select("raceId", (F.col("grid") + 1).alias("grid"), F.col("positionOrder").alias("place_ahead"), F.col("first_stop").alias("stop_ahead"))
    return cars.join(ahead, ["raceId", "grid"]).select(
        "raceId",
        (F.col("stop_ahead") - F.col("first_stop")).alias("laps_earlier"),
        (F.col("positionOrder") < F.col("place_ahead")).alias("won"),
    )


def measure_undercut_success(spark: SparkSession, folder: str) -> DataFrame:
    """How often stopping earlier or later than the car ahead wins the place, per track type."""
    duels = first_stop_duels(read_table(spark, folder, "results"), read_table(spark, folder, "pit_stops"))
    # Counted per race first, so few rows meet the track types.
    per_race = duels.groupBy("raceId", "laps_earlier").agg(F.count(F.lit(1)).alias("duels"), F.count_if("won").alias("won"))
    return (
        per_race.join(circuit_track_types(spark, folder), "raceId", "left")
        .groupBy(F.coalesce("track_type", F.lit("Unknown")).alias("track_type"), "laps_earlier")
        .agg(F.sum("duels").alias("duels"), F.sum("won").alias("won"))
        .withColumn("success_rate", F.col("won") / F.col("duels"))
    )


def separate_driver_from_car(spark: SparkSession, folder: str) -> DataFrame:
    """The finishing position to expect of each driver in an average car and of each car with an average driver.

    A car is a team's car of one year. Small numbers of results pull an effect towards the average.
    """
    rows = (
        read_table(spark, folder, "results")
        .join(read_table(spark, folder, "races").select("raceId", "year"), "raceId")
        .select("driverId", F.struct("constructorId", "year").alias("car"), F.col("positionOrder").cast("double").alias("place"))
    )
    mean, drivers, cars = crossed_effects(rows, "driverId", "car", "place")
    expected = [F.col("rows").alias("results"), (F.lit(mean) + F.col("effect")).alias("expected_position")]
    return drivers.select(F.lit("driver").alias("kind"), F.col("driverId").alias("id"), F.lit(None).cast("bigint").alias("year"), *expected).union(
        cars.select(F.lit("car").alias("kind"), "car.constructorId", "car.year", *expected)
    )
