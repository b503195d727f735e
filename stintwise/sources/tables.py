"""Declared schemas and readers for the source tables, and the CSV writer for published tables.

Every reader takes the folder holding the tables and reads ``<folder>/<name>.parquet`` with a
declared schema, so a changed or drifting file fails loudly instead of shifting types.
Text columns keep their raw values; cleaning happens in the operators.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SCHEMAS: dict[str, str] = {
    "constructors": "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING",
    "circuits": (
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt BIGINT"
    ),
    "finish_status": "statusId BIGINT, status STRING",
    "drivers": (
        "driverId BIGINT, driverRef STRING, number STRING, code STRING, forename STRING, "
        "surname STRING, dob STRING, nationality STRING"
    ),
    "races": (
        "raceId BIGINT, year BIGINT, round BIGINT, circuitId BIGINT, name STRING, date STRING, "
        "time STRING"
    ),
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number BIGINT, "
        "grid BIGINT, position STRING, positionText STRING, positionOrder BIGINT, points DOUBLE, "
        "laps BIGINT, time STRING, milliseconds BIGINT, fastestLap BIGINT, statusId BIGINT"
    ),
    "pit_stops": (
        "raceId BIGINT, driverId BIGINT, stop BIGINT, lap BIGINT, time STRING, duration STRING, "
        "milliseconds BIGINT, recorded_at TIMESTAMP"
    ),
    "stint_telemetry": (
        "season BIGINT, race_name STRING, date STRING, time_of_race STRING, location STRING, "
        "country STRING, driver STRING, abbreviation STRING, constructor STRING, laps DOUBLE, "
        "position DOUBLE, reported_pit_stops BIGINT, avg_pit_stop_time DOUBLE, air_temp_c DOUBLE, "
        "track_temp_c DOUBLE, humidity_pct DOUBLE, wind_speed_kmh DOUBLE, lap_time_variation DOUBLE, "
        "total_pit_stops DOUBLE, tire_usage_aggression DOUBLE, fast_lap_attempts DOUBLE, "
        "position_changes DOUBLE, driver_aggression_score DOUBLE, stint BIGINT, tire_compound STRING, "
        "stint_length DOUBLE, pit_lap DOUBLE, pit_time DOUBLE, recorded_at TIMESTAMP"
    ),
}

SOURCE_TABLES = (
    "constructors",
    "drivers",
    "races",
    "circuits",
    "finish_status",
    "results",
    "pit_stops",
    "stint_telemetry",
)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_catalog(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read a named set of related tables."""
    return {n: read_table(spark, folder, n) for n in names}


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


# Records may hold line breaks, so a CSV file is read by one task; a written table is cut into files of at most so many.
CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Write a table as CSV files with a header, overwriting the target folder.

    Leading and trailing spaces are kept and empty text stays distinct from missing values,
    so a table read back with :func:`read_csv` and the same schema equals the one written.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=file_rows).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV folder with a header; a declared schema is used when given, else types are inferred."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


# Cells that mean "no value" in archived CSV files, besides the empty one; case counts.
MISSING_CELLS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


RECORD = "__record"


def _csv_cells(spark: SparkSession, folder: str, name: str, mode: str, *more: StructField) -> DataFrame:
    """All cells of ``<folder>/<name>.csv`` as text."""
    text = StructType([StructField(f.name, StringType()) for f in schema_of(name)] + list(more))
    options = CSV_OPTIONS | {"emptyValue": "", "enforceSchema": "false", "mode": mode, "columnNameOfCorruptRecord": RECORD}
    return spark.read.options(**options).schema(text).csv(f"{folder.rstrip('/')}/{name}.csv")


def _value(name: str) -> Column:
    """The text of a cell, null where it means "no value"."""
    return F.when(~F.col(name).isin("", *MISSING_CELLS), F.col(name))


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table from ``<folder>/<name>.csv`` with its declared schema and missing cells as null.

    All other text survives unchanged. A header, row or number that does not fit the schema is an error.
    """
    return _csv_cells(spark, folder, name, "FAILFAST").select(*[_value(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name)])


def read_csv_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like :func:`read_csv_table`, but damaged records don't stop the scan: their ``reject`` column is filled.

    It holds the first field, the reason (too_few_fields, too_many_fields or wrong_type), the file and the
    record's text, and is null for intact records. The text of a record whose only fault is a wrong type is
    written anew from its fields.
    """
    fields = schema_of(name).fields
    cells = _csv_cells(spark, folder, name, "PERMISSIVE", StructField(RECORD, StringType()))
    unquoted = F.regexp_replace(RECORD, '"[^"]*"', "")
    commas = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))
    unfit = [_value(f.name).isNotNull() & _value(f.name).try_cast(f.dataType).isNull() for f in fields if f.dataType != StringType()]
    reason = (
        F.when(F.col(RECORD).isNotNull(), F.when(commas >= len(fields), "too_many_fields").otherwise("too_few_fields"))
        .when(reduce(or_, unfit), "wrong_type")
    )
    reject = F.struct(
        F.coalesce(fields[0].name, F.lit("")).alias("first_field"),
        reason.alias("reason"),
        F.col("_metadata.file_path").alias("file"),
        F.coalesce(RECORD, F.to_csv(F.struct(*[f.name for f in fields]), CSV_OPTIONS)).alias("record"),
    )
    return cells.select(*[_value(f.name).try_cast(f.dataType).alias(f.name) for f in fields], F.when(reason.isNotNull(), reject).alias("reject"))
