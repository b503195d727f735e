"""Jobs that build the prepared strategy table: merge, clean, feature derivation and the write."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators import joins, prepare
from stintwise.plans.event_jobs import merged_events
from stintwise.session import checkpointed, fresh_path
from stintwise.sources.tables import read_catalog, read_csv, write_csv

log = logging.getLogger(__name__)


def clean_team_race_events(spark: SparkSession, folder: str) -> DataFrame:
    """The team's merged event table after header fixes, text folding, parsing, rules and imputation."""
    return prepare.clean_events(merged_events(spark, folder))


def build_strategy_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned event rows with strategy features, stint pivots, flags, grid positions and track types."""
    t = read_catalog(spark, folder, ("results", "drivers", "races"))
    lookup = joins.build_grid_lookup(t["results"], t["drivers"], t["races"])
    feats = prepare.derive_features(clean_team_race_events(spark, folder))
    return prepare.attach_lookups(feats, lookup)


def prepared_strategy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared strategy table, materialized once in the shared folder and read back."""
    df = build_strategy_features(spark, folder)
    return checkpointed(df)


def prepare_strategy_dataset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run merge, clean and feature derivation and write the prepared table as CSV; read it back."""
    df = build_strategy_features(spark, folder)
    path = out or fresh_path(spark, "prepared_strategy")
    write_csv(df, path)
    log.info("prepared strategy table written to %s", path)
    return read_csv(spark, path, df.schema)
