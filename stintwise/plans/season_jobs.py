"""Season reports over all teams: outcomes, pit crews, tyre life, raced sequences and telemetry coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null, round_even, text_to_double
from stintwise.functions.rules import flag, with_canonical_compound
from stintwise.functions.text import compose_name, plain_name, race_key
from stintwise.operators import features, quality
from stintwise.operators.quantiles import exact_quantiles
from stintwise.operators.joins import null_safe_join
from stintwise.plans.event_jobs import circuit_track_types, match_telemetry_to_results
from stintwise.session import checkpointed, fresh_path
from stintwise.sources.tables import read_table


def _rank(order: Column, *group: str) -> Column:
    return F.rank().over(Window.partitionBy(*group).orderBy(order)).cast("bigint")


def _outcomes(results: DataFrame) -> DataFrame:
    """Results with their podium and points flags, impossible positions and points blanked."""
    position, points = text_to_double(F.col("position")), nan_to_null(F.col("points"))
    return results.select(
        "resultId",
        "raceId",
        "constructorId",
        quality.null_out_of_range(position, 1, 20).alias("finish_position"),
        quality.null_out_of_range(points, 0, 30).alias("points"),
        flag(position <= 3).alias("is_podium"),
        flag(F.col("points") > 0).alias("is_points_finish"),
    )


def team_season_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's season: mean finish, podium and points rates, total points and standing."""
    years = read_table(spark, folder, "races").select("raceId", "year")
    teams = read_table(spark, folder, "constructors").select("constructorId", F.col("name").alias("team"))
    seasons = (
        _outcomes(read_table(spark, folder, "results"))
        .join(years, "raceId")
        .groupBy("year", "constructorId")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.avg("finish_position").alias("mean_finish_position"),
            F.avg("is_podium").alias("podium_rate"),
            F.avg("is_points_finish").alias("points_rate"),
            F.coalesce(F.sum("points"), F.lit(0.0)).alias("total_points"),
        )
    )
    return seasons.join(teams, "constructorId", "left").select(
        "year", "constructorId", "team", "entries", "mean_finish_position", "podium_rate", "points_rate", "total_points",
        _rank(F.col("total_points").desc(), "year").alias("standing"),
    )


def pit_loss_by_team_season(spark: SparkSession, folder: str) -> DataFrame:
    """Median and quartiles of each pit crew's time loss against the median stop of the same race.

    Corrected deliveries replace earlier ones. A stop of an entry listed under several teams counts for each.
    """
    latest = quality.extreme_delivery_per_key(read_table(spark, folder, "pit_stops"), quality.STOP_KEY)
    stops = quality.filter_plausible_pit_stops(latest).where("duration_seconds is not null")
    losses = features.stop_relative_pit_loss(stops)
    crews = read_table(spark, folder, "results").select("raceId", "driverId", "constructorId").distinct()
    years = read_table(spark, folder, "races").select("raceId", "year")
    teams = read_table(spark, folder, "constructors").select("constructorId", F.col("name").alias("team"))
    of_crews = losses.join(crews, ["raceId", "driverId"]).join(years, "raceId")
    quartiles = exact_quantiles(of_crews, ["StopRelativePitLossSeconds"], (0.25, 0.5, 0.75), ["year", "constructorId"])
    seasons = quartiles.select("year", "constructorId", F.col("values").alias("stops"), F.col("quantiles").alias("q"))
    seasons = seasons.join(teams, "constructorId", "left")
    return seasons.select(
        "year", "constructorId", "team", "stops",
        F.round(F.col("q")[1], 6).alias("median_loss"),
        F.round(F.col("q")[0], 6).alias("q1_loss"),
        F.round(F.col("q")[2], 6).alias("q3_loss"),
        F.round(F.col("q")[2] - F.col("q")[0], 6).alias("iqr_loss"),
    ).withColumn("rank", _rank(F.col("median_loss"), "year"))


def stint_degradation_by_compound(spark: SparkSession, folder: str) -> DataFrame:
    """How long each tyre compound lasts on each track type: mean stint length and its deviation.

    Corrected deliveries replace earlier ones; stints without a complete key, compound or length are left out.
    """
    named = quality.drop_incomplete(read_table(spark, folder, "stint_telemetry"), quality.STINT_KEY)
    stints = quality.drop_incomplete(quality.extreme_delivery_per_key(named), ["tire_compound", "stint_length"])
    stints = with_canonical_compound(stints.where("stint_length > 0"), "tire_compound", "compound")
    tracks = (
        read_table(spark, folder, "races")
        .join(circuit_track_types(spark, folder), "raceId")
        .groupBy(F.col("year").alias("season"), race_key(F.col("name"), fold=True).alias("lookup_key"))
        .agg(F.min_by("track_type", "raceId").alias("track_type"))
    )
    return (
        stints.select("season", race_key(F.col("race_name"), fold=True).alias("lookup_key"), "compound", "stint_length")
        .join(tracks, ["season", "lookup_key"], "left")
        .groupBy("compound", F.coalesce("track_type", F.lit("Unknown")).alias("track_type"))
        .agg(
            F.count(F.lit(1)).alias("stints"),
            round_even(F.avg("stint_length"), 3).alias("mean_length"),
            round_even(F.stddev_samp("stint_length"), 3).alias("stddev_length"),
        )
    )


def raced_sequences(matched: DataFrame) -> DataFrame:
    """``(resultId, sequence)``: the compounds of each entry in stint order, from its matched telemetry rows.

    The latest delivery of a stint counts, of equally late ones the smallest compound. Entries are left out
    if a row lacks its stint or compound, or if the stints do not run from 1 without a gap.
    """
    named = with_canonical_compound(matched, "tire_compound", "compound")
    latest_first = F.struct(-F.unix_micros("recorded_at"), "compound")
    stints = named.groupBy("resultId", "stint").agg(
        F.min_by("compound", latest_first).alias("compound"),
        F.bool_or(F.col("stint").isNull() | F.col("tire_compound").isNull()).alias("incomplete"),
    )
    entries = stints.groupBy("resultId").agg(
        F.array_sort(F.collect_list(F.struct("stint", "compound"))).alias("stints"),
        F.bool_or("incomplete").alias("incomplete"),
        F.min("stint").alias("first"),
        F.max("stint").alias("last"),
    )
    whole = entries.where((~F.col("incomplete")) & (F.col("first") == 1) & (F.col("last") == F.size("stints")))
    return whole.select("resultId", F.array_join("stints.compound", "/").alias("sequence"))


def rank_raced_compound_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tyre compound sequences really raced on each track type, ranked by the points they earned."""
    matched = match_telemetry_to_results(spark, folder).where("recorded_at is not null")
    entries = _outcomes(read_table(spark, folder, "results")).where("points is not null")
    return (
        entries.join(raced_sequences(matched), "resultId")
        .join(circuit_track_types(spark, folder), "raceId", "left")
        .groupBy(F.coalesce("track_type", F.lit("Unknown")).alias("track_type"), "sequence")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.avg("points").alias("mean_points"),
            F.avg("is_podium").alias("podium_rate"),
        )
        .withColumn("rank", _rank(F.col("mean_points").desc(), "track_type"))
    )


def _found(rows: DataFrame, keys: DataFrame, names: list[str], marker: str) -> DataFrame:
    """``rows`` with ``marker``, true where ``keys``, one row per key, hold their key; null equals null."""
    known = keys.withColumnsRenamed({c: f"__k_{c}" for c in names}).withColumn(marker, F.lit(True))
    return null_safe_join(rows, known, [(c, f"__k_{c}") for c in names], "left").drop(*[f"__k_{c}" for c in names])


def audit_telemetry_match(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per season, how many results find their telemetry, why the others do not, and conflicting stop counts.

    The results without an exact match are written to ``out``, by default a new folder, with their class.
    """
    races = read_table(spark, folder, "races").select(
        "raceId", "year", race_key(F.col("name")).alias("race_key"), race_key(F.col("name"), fold=True).alias("lookup_key")
    )
    drivers = read_table(spark, folder, "drivers").select("driverId", compose_name(F.col("forename"), F.col("surname")).alias("driver"))
    stops = features.entity_stop_stats(read_table(spark, folder, "pit_stops")).select("raceId", "driverId", "NumStops")
    results = (
        read_table(spark, folder, "results")
        .select("resultId", "raceId", "driverId")
        .join(drivers, "driverId", "left")
        .join(races, "raceId", "left")
        .join(stops, ["raceId", "driverId"], "left")
        .withColumn("driver_key", plain_name(F.col("driver")))
    )
    telemetry = read_table(spark, folder, "stint_telemetry").select(
        F.col("season").alias("year"), "driver", plain_name(F.col("driver")).alias("driver_key"), "reported_pit_stops",
        race_key(F.col("race_name")).alias("race_key"), race_key(F.col("race_name"), fold=True).alias("lookup_key"),
    )
    exact, folded, race = ["year", "driver", "race_key"], ["year", "driver_key", "lookup_key"], ["year", "lookup_key"]
    reported = telemetry.groupBy(*exact).agg(F.min("reported_pit_stops").alias("fewest"), F.max("reported_pit_stops").alias("most"))
    found = _found(results, reported, exact, "exact")
    found = _found(found, telemetry.select(*folded).distinct(), folded, "folded")
    found = _found(found, telemetry.select(*race).distinct(), race, "raced")
    entry_stops = F.coalesce("NumStops", F.lit(0))
    classed = checkpointed(
        found.select(
            "resultId", "raceId", "driverId", "year",
            F.when(F.col("exact"), "exact_matches").when(F.col("folded"), "folded_matches")
            .when(F.col("raced"), "driver_missing").otherwise("race_missing").alias("match"),
            F.coalesce((F.col("fewest") != entry_stops) | (F.col("most") != entry_stops), F.lit(False)).alias("conflict"),
        )
    )
    classed.where("match <> 'exact_matches'").drop("conflict").write.parquet(out or fresh_path(spark, "unmatched_results"))
    classes = ("exact_matches", "folded_matches", "driver_missing", "race_missing")
    return classed.groupBy("year").agg(
        F.count(F.lit(1)).alias("results"),
        *[F.count_if(F.col("match") == name).alias(name) for name in classes],
        F.count_if("conflict").alias("stop_conflicts"),
    )
