"""Jobs over single source tables: cleaning, rules, filters, de-duplication and entity features.

Every job takes a SparkSession and the folder holding the source tables and returns a
DataFrame; parameters default to the racing presets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.numeric import text_to_double
from stintwise.functions.rules import flag, parse_duration, with_canonical_compound, with_track_type
from stintwise.functions.text import collapse_ws, compose_name, fold_accents, race_key, race_title
from stintwise.operators import features, impute, quality, schema
from stintwise.operators.joins import keyed_telemetry
from stintwise.sources.tables import read_table

TELEMETRY_ID = ("season", "race_name", "driver", "stint", "recorded_at")


def fold_driver_accents(spark: SparkSession, folder: str) -> DataFrame:
    """Driver names with accents folded to ASCII."""
    d = read_table(spark, folder, "drivers")
    return d.select("driverId", fold_accents(F.col("forename")).alias("forename"), fold_accents(F.col("surname")).alias("surname"))


def collapse_name_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Driver names trimmed, with inner whitespace runs collapsed to one space."""
    d = read_table(spark, folder, "drivers")
    return d.select("driverId", collapse_ws(F.col("forename")).alias("forename"), collapse_ws(F.col("surname")).alias("surname"))


def normalize_race_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Merge key and accent-folded lookup key of every race name."""
    r = read_table(spark, folder, "races")
    return r.select("raceId", "name", race_key(F.col("name")).alias("race_key"), race_key(F.col("name"), fold=True).alias("lookup_key"))


def title_case_race_names(spark: SparkSession, folder: str) -> DataFrame:
    """Race names as published: folded, collapsed, title case with GP and USA restored."""
    r = read_table(spark, folder, "races")
    return r.select("raceId", race_title(F.col("name")).alias("race_title"))


def compose_driver_names(spark: SparkSession, folder: str) -> DataFrame:
    """Full display name and upper-case code of every driver."""
    d = read_table(spark, folder, "drivers")
    return d.select(
        "driverId", compose_name(F.col("forename"), F.col("surname")).alias("Driver"), F.upper(F.col("code")).alias("driver_code")
    )


def parse_pit_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Pit-lane time text parsed into seconds."""
    p = read_table(spark, folder, "pit_stops")
    return p.select("raceId", "driverId", "stop", "recorded_at", "duration", parse_duration(F.col("duration")).alias("duration_seconds"))


def canonicalize_tire_compounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw tyre compound spelling with its canonical name and row count.

    Rows are counted per raw value first, so the canonical rule runs once per spelling.
    """
    t = read_table(spark, folder, "stint_telemetry")
    counts = t.groupBy(F.col("tire_compound").alias("raw_compound")).agg(F.count(F.lit(1)).alias("rows"))
    return with_canonical_compound(counts, "raw_compound", "compound").select("raw_compound", "compound", "rows")


def classify_track_types(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse track type of every circuit from keywords in its name."""
    c = read_table(spark, folder, "circuits").select("circuitId", "name")
    return with_track_type(c, "name", "track_type")


def outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Podium and points-finish flags of every race result, from the raw values."""
    r = read_table(spark, folder, "results")
    return r.select(
        "resultId",
        flag(text_to_double(F.col("position")) <= 3).alias("is_podium"),
        flag(F.col("points") > 0).alias("is_points_finish"),
    )


def weather_risk_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-track and rain-risk flags on every telemetry row."""
    t = read_table(spark, folder, "stint_telemetry")
    return features.weather_risk_flags(t).select("season", "race_name", "driver", "stint", "recorded_at", "HotRaceFlag", "RainRiskFlag")


def label_strategy_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stop count and strategy label of every driver's race with pit stop rows."""
    return features.label_strategy_type(read_table(spark, folder, "pit_stops"))


def filter_team_constructors(spark: SparkSession, folder: str, team: str = "ferrari") -> DataFrame:
    """Constructors whose reference equals the team, ignoring case."""
    return quality.filter_team(read_table(spark, folder, "constructors"), team)


def filter_season_range(spark: SparkSession, folder: str, first: int = 2018, last: int = 2024) -> DataFrame:
    """Races of the chosen seasons."""
    return quality.filter_range(read_table(spark, folder, "races"), "year", first, last)


def filter_plausible_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Pit stop deliveries that pass the plausibility rules, with parsed durations."""
    return quality.filter_plausible_pit_stops(read_table(spark, folder, "pit_stops"))


def null_out_of_range_results(spark: SparkSession, folder: str) -> DataFrame:
    """Race results with impossible positions and points blanked."""
    return quality.null_out_of_range_results(read_table(spark, folder, "results"))


def drop_zero_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry rows without a zero stint length."""
    return quality.drop_sentinel(read_table(spark, folder, "stint_telemetry"), "stint_length", 0)


def drop_incomplete_rows(spark: SparkSession, folder: str, cols=None) -> DataFrame:
    """Telemetry rows with a value in every chosen column (default: all)."""
    return quality.drop_incomplete(read_table(spark, folder, "stint_telemetry"), cols)


def distinct_telemetry_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct telemetry row."""
    return quality.distinct_rows(read_table(spark, folder, "stint_telemetry"))


def first_delivery_per_stint(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest delivery of each driver's stint in each race."""
    return quality.extreme_delivery_per_key(read_table(spark, folder, "stint_telemetry"), latest=False)


def impute_season_median(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings filled with the season median, then the overall median."""
    cols = ["air_temp_c", "track_temp_c", "humidity_pct", "wind_speed_kmh"]
    t = read_table(spark, folder, "stint_telemetry").select("season", "race_name", "driver", "stint", "recorded_at", *cols)
    return impute.impute_group_median(t, cols, "season").select("season", "race_name", "driver", "stint", "recorded_at", *cols)


def impute_category_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical telemetry values filled with each column's most frequent value."""
    cols = ["tire_compound", "driver", "abbreviation", "location", "country"]
    t = read_table(spark, folder, "stint_telemetry").select("season", "race_name", "stint", "recorded_at", *cols)
    return impute.impute_mode(t, cols)


def normalize_telemetry_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every header of the telemetry file, in file order, with its normalized snake_case name."""
    names = spark.read.parquet(f"{folder.rstrip('/')}/stint_telemetry.parquet").columns
    rows = [(i + 1, n, schema.normalize_header(n)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position bigint, source_name string, normalized_name string")


def publish_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry under its published PascalCase headers in the preferred order."""
    return schema.publish_headers(read_table(spark, folder, "stint_telemetry"))


SELECT_FOR_MERGE = (
    "season", "race_key", "driver", "constructor", "laps", "position", "reported_pit_stops",
    "avg_pit_stop_time", "date", "time_of_race", "location", "country", "air_temp_c",
    "track_temp_c", "humidity_pct", "wind_speed_kmh", "lap_time_variation", "total_pit_stops",
    "tire_usage_aggression", "fast_lap_attempts", "position_changes", "driver_aggression_score",
    "abbreviation", "stint", "tire_compound", "stint_length", "pit_lap", "pit_time",
)


def select_present_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The telemetry columns a merge needs, skipping requested names the table lacks."""
    return schema.select_present(read_table(spark, folder, "stint_telemetry"), SELECT_FOR_MERGE)


def coalesce_duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry with both vendor stop counts under one name, merged to the leftmost non-null."""
    t = read_table(spark, folder, "stint_telemetry").withColumn("reported_pit_stops", F.col("reported_pit_stops").cast("double"))
    names = ["total_pitstops" if c in ("reported_pit_stops", "total_pit_stops") else c for c in t.columns]
    return schema.coalesce_duplicate_columns(t.toDF(*names))


def drop_merge_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Published telemetry without merge leftovers and unused measures."""
    return schema.drop_merge_artifacts(schema.publish_headers(read_table(spark, folder, "stint_telemetry")))


def coerce_result_types(spark: SparkSession, folder: str) -> DataFrame:
    """Results' text fields as numbers and dates; unparseable values become null."""
    r = read_table(spark, folder, "results")
    races = read_table(spark, folder, "races").select(
        "raceId",
        F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(F.col("date"), "yyyy-MM-dd")).alias("race_date"),
    )
    return r.join(races, "raceId", "left").select(
        "resultId",
        text_to_double(F.col("position")).alias("finish_position"),
        F.when(~F.isnan("points"), F.col("points")).alias("points"),
        "race_date",
    )


def round_and_cast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry decimals and counts rounded the way the prepared table publishes them."""
    t = read_table(spark, folder, "stint_telemetry")
    out = t.select(
        "season", "race_name", "driver", "recorded_at",
        F.col("air_temp_c").alias("AirTemp"), F.col("track_temp_c").alias("TrackTemp"),
        F.col("wind_speed_kmh").alias("WindSpeedKMH"), F.col("avg_pit_stop_time").alias("AvgPitStopTime"),
        F.col("lap_time_variation").alias("LapTimeVariation"), F.col("humidity_pct").alias("HumidityPct"),
        F.col("stint").alias("Stint"), F.col("stint_length").alias("StintLength"),
        F.col("reported_pit_stops").alias("TotalPitStops"),
    )
    out = schema.rounded(out, {"AirTemp": 1, "TrackTemp": 1, "WindSpeedKMH": 1, "AvgPitStopTime": 3, "LapTimeVariation": 3})
    return schema.whole_counts(out, ["HumidityPct", "Stint", "StintLength", "TotalPitStops"])


def keyed_telemetry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry read with its declared schema, season as a whole number and the merge race key."""
    t = read_table(spark, folder, "stint_telemetry")
    return keyed_telemetry(t.withColumn("season", F.col("season").cast("bigint")))


def opening_last_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and final canonical compound of each driver's race."""
    return features.opening_last_compound(read_table(spark, folder, "stint_telemetry"))


def entity_stop_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Highest stop number, first pit lap and delivered rows of each driver's race."""
    return features.entity_stop_stats(read_table(spark, folder, "pit_stops"))


def stop_relative_pit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Each stop's time loss against the median stop of its race."""
    p = read_table(spark, folder, "pit_stops")
    return features.stop_relative_pit_loss(p).select(
        "raceId", "driverId", "stop", "recorded_at", "duration_seconds", "StopRelativePitLossSeconds"
    )


def driver_avg_relative_pit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's mean stop time in a race against the race's mean."""
    return features.driver_avg_relative_pit_loss(read_table(spark, folder, "pit_stops"))


def second_pit_lap(spark: SparkSession, folder: str) -> DataFrame:
    """First and second pit lap of each driver's race."""
    return features.first_two_pit_laps(read_table(spark, folder, "pit_stops"))


def pivot_stint_compounds(spark: SparkSession, folder: str) -> DataFrame:
    """First three stint compounds of each driver's race as columns."""
    return features.pivot_stint_compounds(read_table(spark, folder, "stint_telemetry"))


def pivot_stint_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """First three stint lengths and the mean stint of each driver's race."""
    return features.pivot_stint_lengths(read_table(spark, folder, "stint_telemetry"))


def unpivot_stint_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """One row per driver race and stint with its length."""
    return features.unpivot_stint_lengths(pivot_stint_lengths(spark, folder))
