"""Jobs over joined tables: the team's merged event table and the all-team result joins.

The merged event table is one team's results, pit stop deliveries and stint telemetry in one
wide table, one row per stop delivery and matching stint row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.rules import strategy_label, with_canonical_compound, with_track_type
from stintwise.functions.text import compose_name, race_key
from stintwise.operators import describe, features, joins, quality
from stintwise.operators.ordering import running_totals
from stintwise.session import fresh_path, written
from stintwise.sources.tables import read_catalog, read_csv, read_table, write_csv

log = logging.getLogger(__name__)

MERGED_SCHEMA = (
    "year BIGINT, race_name STRING, date STRING, circuit_name STRING, location STRING, country STRING, "
    "Driver STRING, driver_code STRING, finish_position STRING, race_points DOUBLE, status STRING, "
    "stop BIGINT, pit_lap BIGINT, pit_time STRING, pit_duration STRING, tire_compound STRING, "
    "stint_length DOUBLE, stint BIGINT, air_temp_c DOUBLE, track_temp_c DOUBLE, humidity_pct DOUBLE, "
    "wind_speed_kmh DOUBLE, reported_pit_stops BIGINT, avg_pit_stop_time DOUBLE, "
    "lap_time_variation DOUBLE, total_pit_stops DOUBLE, tire_usage_aggression DOUBLE, "
    "fast_lap_attempts DOUBLE, position_changes DOUBLE, driver_aggression_score DOUBLE"
)


def merged_events(spark: SparkSession, folder: str, team: str = "ferrari", first: int = 2018, last: int = 2024) -> DataFrame:
    """The lazy merged event table of one team and season range."""
    return joins.merge_team_race_events(read_catalog(spark, folder), team, first, last)


def dataset_counts_of(merged: DataFrame) -> DataFrame:
    """Rows, columns, complete (year, race) pairs and distinct drivers of a merged table."""
    return merged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("year", "race_name").alias("races"),
        F.count_distinct("Driver").alias("drivers"),
    ).select("rows", F.lit(len(merged.columns)).cast("bigint").alias("columns"), "races", "drivers")


def merge_team_race_events(
    spark: SparkSession, folder: str, team: str = "ferrari", first: int = 2018, last: int = 2024, out: str | None = None
) -> DataFrame:
    """Build the merged event table, write it sorted as CSV with a header, and read it back.

    The returned DataFrame reads the written files, so its lineage starts at the output.
    """
    path = out or fresh_path(spark, "merged_events")
    seen = Observation("merged events")  # counted while the rows are written
    merged = joins.sort_merged(merged_events(spark, folder, team, first, last))
    counts = F.count(F.lit(1)).alias("rows"), F.min("year").alias("first"), F.max("year").alias("last")
    write_csv(merged.observe(seen, *counts), path)
    log.info("merged events at %s: %d rows of seasons %s to %s", path, *(seen.get[c] for c in ("rows", "first", "last")))
    return joins.sort_merged(read_csv(spark, path, MERGED_SCHEMA))


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the merged event table."""
    return dataset_counts_of(merged_events(spark, folder))


def sort_merged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows with their rank in (year, race, driver, stop) order; ties share a rank.

    The rank is computed from counts per distinct sort key: a range-partitioned sort of the
    distinct keys and their counts, then a running sum, so no single task holds every row.
    """
    merged = merged_events(spark, folder)
    key = ["year", "race_name", "Driver", "stop"]
    counts = merged.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    ranked = running_totals(counts, [F.col(c).asc_nulls_last() for c in key], ["__n"])
    ranked = ranked.select(*[F.col(c).alias(f"__k_{c}") for c in key], (F.col("before___n") + 1).cast("bigint").alias("sort_rank"))
    out = joins.null_safe_join(merged, ranked, [(c, f"__k_{c}") for c in key], "inner")
    return out.drop(*[f"__k_{c}" for c in key])


def fill_stint_from_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows with a missing stint taken from the stop number, and the year as season."""
    m = merged_events(spark, folder)
    return m.select("year", "race_name", "Driver", "stop", F.coalesce("stint", "stop").alias("stint"), F.col("year").alias("season"))


def _entity_opening(merged: DataFrame) -> DataFrame:
    """Opening canonical compound per merged entity (year, race_name, Driver)."""
    ent = ["year", "race_name", "Driver"]
    df = with_canonical_compound(merged, "tire_compound", "__compound")
    order = F.struct(F.col("stint").isNull(), F.col("stint"), F.col("__compound"))
    has = F.col("__compound").isNotNull()
    return df.groupBy(*ent).agg(F.min_by(F.when(has, F.col("__compound")), F.when(has, order)).alias("opening_compound"))


def mean_points_by_opening_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Opening compounds ranked by the mean points of the team's merged rows that used them."""
    merged = merged_events(spark, folder)
    ent = ["year", "race_name", "Driver"]
    opening = _entity_opening(merged).where(F.col("opening_compound").isNotNull())
    rows = joins.null_safe_join(
        merged.select(*ent, "race_points"), opening.select(*[F.col(c).alias(f"__o_{c}") for c in ent], "opening_compound"),
        [(c, f"__o_{c}") for c in ent], "inner",
    )
    return describe.ranked_group_mean(rows, "opening_compound", "race_points").select(
        "opening_compound", "rows", F.col("mean_race_points").alias("mean_points"), "rank"
    )


def median_temps_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Median track temperature per strategy type and median air temperature per opening compound."""
    merged = written(merged_events(spark, folder), "merged-temps")  # read six times below, joined once
    ent = ["year", "race_name", "Driver"]
    per_entity = merged.groupBy(*ent).agg(F.max("stop").alias("__stops")).withColumn(
        "strategy_type", strategy_label(F.col("__stops"))
    )
    opening = _entity_opening(merged)
    ent_feats = joins.null_safe_join(
        per_entity, opening.select(*[F.col(c).alias(f"__o_{c}") for c in ent], "opening_compound"),
        [(c, f"__o_{c}") for c in ent], "left",
    ).drop(*[f"__o_{c}" for c in ent])
    rows = joins.null_safe_join(
        merged.select(*ent, "track_temp_c", "air_temp_c"),
        ent_feats.select(*[F.col(c).alias(f"__e_{c}") for c in ent], "strategy_type", "opening_compound"),
        [(c, f"__e_{c}") for c in ent], "inner",
    )
    by_strategy = describe.group_median(rows, "strategy_type", "track_temp_c").select(
        F.lit("strategy_type").alias("group_kind"), F.col("strategy_type").alias("group_value"),
        F.lit("track_temp_c").alias("measure"), "median",
    )
    by_opening = describe.group_median(rows, "opening_compound", "air_temp_c").select(
        F.lit("opening_compound").alias("group_kind"), F.col("opening_compound").alias("group_value"),
        F.lit("air_temp_c").alias("measure"), "median",
    )
    return by_strategy.unionByName(by_opening)


def restrict_results_to_team(spark: SparkSession, folder: str, team: str = "ferrari") -> DataFrame:
    """Race results of the chosen team."""
    return joins.restrict_to_team(read_table(spark, folder, "results"), read_table(spark, folder, "constructors"), team)


def enrich_results_star(spark: SparkSession, folder: str) -> DataFrame:
    """Every race result with its driver, race, circuit and status attributes."""
    t = read_catalog(spark, folder, ("results", "drivers", "races", "circuits", "finish_status"))
    out = joins.star_enrich(t["results"], t["drivers"], t["races"], t["circuits"], t["finish_status"])
    return out.select(
        "resultId", "raceId", "driverId", "forename", "surname", "code", "year", "race_name", "circuitId",
        "date", "circuit_name", "location", "country", "status", "grid", "position", "points",
    )


def expand_results_to_stops(spark: SparkSession, folder: str) -> DataFrame:
    """One row per race result and pit stop delivery of the same driver and race."""
    r = read_table(spark, folder, "results").select("resultId", "raceId", "driverId", "constructorId", "points")
    p = read_table(spark, folder, "pit_stops").select("raceId", "driverId", "stop", "lap", "duration", "recorded_at")
    return joins.expand_to_stops(r, p).select(
        "resultId", "raceId", "driverId", "constructorId", "points", "stop", "lap", "duration", "recorded_at"
    )


def _composed_results(spark: SparkSession, folder: str) -> DataFrame:
    r = read_table(spark, folder, "results").select("resultId", "raceId", "driverId")
    d = read_table(spark, folder, "drivers").select("driverId", compose_name(F.col("forename"), F.col("surname")).alias("Driver"))
    races = read_table(spark, folder, "races").select("raceId", "year", race_key(F.col("name")).alias("__race_key"))
    return r.join(d, "driverId", "left").join(races, "raceId", "left")


def match_telemetry_to_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every result of every team linked to its stint telemetry rows by season, driver and race key."""
    events = _composed_results(spark, folder)
    t = read_table(spark, folder, "stint_telemetry")
    out = joins.match_telemetry(events, t, ("stint", "tire_compound", "stint_length", "recorded_at"))
    return out.select("resultId", "stint", "tire_compound", "stint_length", "recorded_at")


def build_grid_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct starting grid slots by season, folded race key and folded driver name."""
    t = read_catalog(spark, folder, ("results", "drivers", "races"))
    return joins.build_grid_lookup(t["results"], t["drivers"], t["races"])


def attach_grid_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry rows with their starting grid slot from the folded-key lookup."""
    t = read_table(spark, folder, "stint_telemetry").select("season", "race_name", "driver", "stint", "recorded_at")
    out = joins.attach_grid_positions(t, build_grid_lookup(spark, folder), "season", "race_name", "driver")
    return out.select("season", "race_name", "driver", "stint", "recorded_at", "GridPosition")


def circuit_track_types(spark: SparkSession, folder: str) -> DataFrame:
    """raceId -> track type of its circuit; a missing race circuit or name gives 'Unknown'."""
    circuits = with_track_type(read_table(spark, folder, "circuits").select("circuitId", "name"), "name")
    races = read_table(spark, folder, "races").select("raceId", "circuitId")
    return races.join(F.broadcast(circuits.select("circuitId", "track_type")), "circuitId", "left").select(
        "raceId", F.coalesce("track_type", F.lit("Unknown")).alias("track_type")
    )


def _results_with_track_type(spark: SparkSession, folder: str, results: DataFrame | None = None) -> DataFrame:
    r = results if results is not None else read_table(spark, folder, "results")
    tt = circuit_track_types(spark, folder)
    return r.join(tt, "raceId", "left").withColumn("track_type", F.coalesce("track_type", F.lit("Unknown")))


def mean_points_by_track_type(spark: SparkSession, folder: str) -> DataFrame:
    """Track types ranked by the mean points of the results held on them."""
    rows = _results_with_track_type(spark, folder)
    return describe.ranked_group_mean(rows, "track_type", "points").select(
        "track_type", "rows", F.col("mean_points").alias("mean_points"), "rank"
    )


def mean_points_by_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy types ranked by the mean points of the plausible stop rows that used them, all teams."""
    r = read_table(spark, folder, "results").select("resultId", "raceId", "driverId", "points")
    p = read_table(spark, folder, "pit_stops")
    kept = quality.filter_plausible_pit_stops(joins.expand_to_stops(r, p))
    labelled = quality.with_group_values(kept, ["raceId", "driverId"], {"__stops": F.max("stop")})
    labelled = labelled.withColumn("strategy_type", strategy_label(F.col("__stops")))
    return describe.ranked_group_mean(labelled, "strategy_type", "points").select(
        "strategy_type", "rows", F.col("mean_points").alias("mean_points"), "rank"
    )


def strategy_mix_by_track(spark: SparkSession, folder: str) -> DataFrame:
    """Driver races counted by track type and strategy type."""
    labels = features.label_strategy_type(read_table(spark, folder, "pit_stops"))
    tt = circuit_track_types(spark, folder)
    rows = labels.join(tt, "raceId", "left").withColumn("track_type", F.coalesce("track_type", F.lit("Unknown")))
    return describe.category_mix(rows, ["track_type", "strategy_type"], "entities")


def points_vs_grid_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Results counted by track type, starting grid slot and points."""
    r = read_table(spark, folder, "results").where(F.col("grid").isNotNull() & F.col("points").isNotNull())
    rows = _results_with_track_type(spark, folder, r.select("raceId", "grid", "points"))
    return describe.category_mix(rows, ["track_type", "grid", "points"], "results")
