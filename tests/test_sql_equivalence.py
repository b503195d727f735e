"""Jobs compared with their DuckDB SQL on the sf0.01 tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from stintwise import sql
from stintwise.plans import analysis_jobs, event_jobs, model_jobs, season_jobs, source_jobs
from stintwise.streaming import deliveries

from .conftest import assert_same_rows

CASES = {
    "collapse_name_whitespace": (source_jobs.collapse_name_whitespace, sql.COLLAPSE_NAME_WHITESPACE_SQL),
    "compose_driver_names": (source_jobs.compose_driver_names, sql.COMPOSE_DRIVER_NAMES_SQL),
    "parse_pit_durations": (source_jobs.parse_pit_durations, sql.PARSE_PIT_DURATIONS_SQL),
    "outcome_flags": (source_jobs.outcome_flags, sql.OUTCOME_FLAGS_SQL),
    "weather_risk_flags": (source_jobs.weather_risk_flags, sql.WEATHER_RISK_FLAGS_SQL),
    "label_strategy_type": (source_jobs.label_strategy_type, sql.LABEL_STRATEGY_TYPE_SQL),
    "filter_team_constructors": (source_jobs.filter_team_constructors, sql.FILTER_TEAM_CONSTRUCTORS_SQL),
    "filter_season_range": (source_jobs.filter_season_range, sql.FILTER_SEASON_RANGE_SQL),
    "filter_plausible_pit_stops": (source_jobs.filter_plausible_pit_stops, sql.FILTER_PLAUSIBLE_PIT_STOPS_SQL),
    "null_out_of_range_results": (source_jobs.null_out_of_range_results, sql.NULL_OUT_OF_RANGE_RESULTS_SQL),
    "drop_zero_stints": (source_jobs.drop_zero_stints, sql.DROP_ZERO_STINTS_SQL),
    "drop_incomplete_rows": (source_jobs.drop_incomplete_rows, sql.DROP_INCOMPLETE_ROWS_SQL),
    "distinct_telemetry_rows": (source_jobs.distinct_telemetry_rows, sql.DISTINCT_TELEMETRY_ROWS_SQL),
    "first_delivery_per_stint": (source_jobs.first_delivery_per_stint, sql.FIRST_DELIVERY_PER_STINT_SQL),
    "impute_season_median": (source_jobs.impute_season_median, sql.IMPUTE_SEASON_MEDIAN_SQL),
    "impute_category_mode": (source_jobs.impute_category_mode, sql.IMPUTE_CATEGORY_MODE_SQL),
    "restrict_results_to_team": (event_jobs.restrict_results_to_team, sql.RESTRICT_RESULTS_TO_TEAM_SQL),
    "enrich_results_star": (event_jobs.enrich_results_star, sql.ENRICH_RESULTS_STAR_SQL),
    "expand_results_to_stops": (event_jobs.expand_results_to_stops, sql.EXPAND_RESULTS_TO_STOPS_SQL),
    "entity_stop_stats": (source_jobs.entity_stop_stats, sql.ENTITY_STOP_STATS_SQL),
    "stop_relative_pit_loss": (source_jobs.stop_relative_pit_loss, sql.STOP_RELATIVE_PIT_LOSS_SQL),
    "driver_avg_relative_pit_loss": (source_jobs.driver_avg_relative_pit_loss, sql.DRIVER_AVG_RELATIVE_PIT_LOSS_SQL),
    "second_pit_lap": (source_jobs.second_pit_lap, sql.SECOND_PIT_LAP_SQL),
    "pivot_stint_lengths": (source_jobs.pivot_stint_lengths, sql.PIVOT_STINT_LENGTHS_SQL),
    "unpivot_stint_lengths": (source_jobs.unpivot_stint_lengths, sql.UNPIVOT_STINT_LENGTHS_SQL),
    "select_present_columns": (source_jobs.select_present_columns, sql.SELECT_PRESENT_COLUMNS_SQL),
    "keyed_telemetry_scan": (source_jobs.keyed_telemetry_scan, sql.KEYED_TELEMETRY_SCAN_SQL),
    "round_and_cast_features": (source_jobs.round_and_cast_features, sql.ROUND_AND_CAST_FEATURES_SQL),
    "coerce_result_types": (source_jobs.coerce_result_types, sql.COERCE_RESULT_TYPES_SQL),
    "normalize_telemetry_headers": (source_jobs.normalize_telemetry_headers, sql.NORMALIZE_TELEMETRY_HEADERS_SQL),
    "publish_headers": (source_jobs.publish_headers, sql.PUBLISH_HEADERS_SQL),
    "drop_merge_artifacts": (source_jobs.drop_merge_artifacts, sql.DROP_MERGE_ARTIFACTS_SQL),
    "coalesce_duplicate_columns": (source_jobs.coalesce_duplicate_columns, sql.COALESCE_DUPLICATE_COLUMNS_SQL),
    "threshold_podium_predictions": (model_jobs.threshold_podium_predictions, sql.THRESHOLD_PODIUM_PREDICTIONS_SQL),
    "classification_metrics": (model_jobs.classification_metrics, sql.CLASSIFICATION_METRICS_SQL),
    "regression_metrics": (model_jobs.regression_metrics, sql.REGRESSION_METRICS_SQL),
    "podium_roc_auc": (model_jobs.podium_roc_auc, sql.PODIUM_ROC_AUC_SQL),
    "podium_roc_curve": (model_jobs.podium_roc_curve, sql.PODIUM_ROC_CURVE_SQL),
    "merge_team_race_events": (event_jobs.merge_team_race_events, sql.MERGE_TEAM_RACE_EVENTS_SQL),
    "dataset_counts": (event_jobs.dataset_counts, sql.DATASET_COUNTS_SQL),
    "fill_stint_from_stop": (event_jobs.fill_stint_from_stop, sql.FILL_STINT_FROM_STOP_SQL),
    "sort_merged_rows": (event_jobs.sort_merged_rows, sql.SORT_MERGED_ROWS_SQL),
    "match_telemetry_to_results": (event_jobs.match_telemetry_to_results, sql.MATCH_TELEMETRY_TO_RESULTS_SQL),
    "mean_points_by_strategy": (event_jobs.mean_points_by_strategy, sql.MEAN_POINTS_BY_STRATEGY_SQL),
    "describe_numeric_columns": (analysis_jobs.describe_numeric_columns, sql.DESCRIBE_NUMERIC_COLUMNS_SQL),
    "describe_text_columns": (analysis_jobs.describe_text_columns, sql.DESCRIBE_TEXT_COLUMNS_SQL),
    "numeric_correlations": (analysis_jobs.numeric_correlations, sql.NUMERIC_CORRELATIONS_SQL),
    "pit_loss_histogram": (analysis_jobs.pit_loss_histogram, sql.PIT_LOSS_HISTOGRAM_SQL),
    "pit_loss_box_stats": (analysis_jobs.pit_loss_box_stats, sql.PIT_LOSS_BOX_STATS_SQL),
    "stint_length_box_stats": (analysis_jobs.stint_length_box_stats, sql.STINT_LENGTH_BOX_STATS_SQL),
    "team_season_outcomes": (season_jobs.team_season_outcomes, sql.TEAM_SEASON_OUTCOMES_SQL),
    "pit_loss_by_team_season": (season_jobs.pit_loss_by_team_season, sql.PIT_LOSS_BY_TEAM_SEASON_SQL),
    "upsert_pit_stops": (deliveries.upsert_pit_stops, sql.UPSERT_PIT_STOPS_SQL),
    "validate_pit_stop_rows": (deliveries.validate_pit_stop_rows, sql.VALIDATE_PIT_STOP_ROWS_SQL),
    "stream_latest_stint_telemetry": (deliveries.stream_latest_stint_telemetry, sql.STREAM_LATEST_STINT_TELEMETRY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, odd), odd, query)
