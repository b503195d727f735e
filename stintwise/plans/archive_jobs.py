"""Loading the source tables from CSV archives into typed tables for all other jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, TimestampType

from stintwise.session import fresh_path, written
from stintwise.sources.tables import SOURCE_TABLES, read_csv_records, read_csv_table, read_table


def _as_text(field: StructField) -> Column:
    """A text that is equal for equal values of the column."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, DoubleType):
        value = value + F.lit(0.0)  # one text for both zeros
    return value.cast("string")


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, the table's rows, and its filled and distinct values.

    Values are counted per column first, so repeated values are combined before they are shuffled.
    """
    spark, fields = table.sparkSession, table.schema.fields
    columns = spark.createDataFrame(
        [(name, f.name, f.dataType.simpleString().upper()) for f in fields], "table_name string, column_name string, column_type string"
    )
    cells = table.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields])))
    counts = (
        cells.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
            F.count("value").alias("distinct_values"),
        )
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "filled", "distinct_values")]
    return columns.join(counts, "column_name", "left").select("table_name", "column_name", "column_type", *numbers)


def load_csv_archive(spark: SparkSession, csv_folder: str, out: str | None = None) -> DataFrame:
    """Write the tables of ``<csv_folder>/<name>.csv`` as typed tables to ``out`` and profile their columns.

    ``out``, by default a new folder, then serves every other job as its folder of source tables.
    """
    folder = out or fresh_path(spark, "loaded-archive")
    profiles = None
    for name in SOURCE_TABLES:
        read_csv_table(spark, csv_folder, name).write.parquet(f"{folder}/{name}.parquet")
        profile = profile_columns(read_table(spark, folder, name), name)
        profiles = profile if profiles is None else profiles.union(profile)
    return profiles


REJECTS_SCHEMA = "table_name string, first_field string, reason string, file string, record string"


def load_damaged_csv_archive(spark: SparkSession, csv_folder: str, out: str | None = None) -> DataFrame:
    """Write the intact records of ``<csv_folder>/<name>.csv`` as typed tables to ``out`` and return the others.

    The rejected records of all tables, each with its file and reason, are also written there, as
    ``rejected_records.parquet``. Each CSV file is parsed once.
    """
    folder = out or fresh_path(spark, "loaded-archive")
    rejects = f"{folder}/rejected_records.parquet"
    for name in SOURCE_TABLES:
        records = written(read_csv_records(spark, csv_folder, name), f"{name}-records")
        records.where("reject is null").drop("reject").write.parquet(f"{folder}/{name}.parquet")
        rejected = records.where("reject is not null").select(F.lit(name).alias("table_name"), "reject.*")
        rejected.write.mode("append").parquet(rejects)
    return spark.read.schema(REJECTS_SCHEMA).parquet(rejects)
