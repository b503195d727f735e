"""Season reports and CSV loading on small tables, and their laws on the sample tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from stintwise.plans import archive_jobs, event_jobs, season_jobs
from stintwise.session import fresh_path
from stintwise.sources.tables import SOURCE_TABLES, read_csv, read_csv_table, read_table, write_csv


def test_raced_sequences(spark):
    early, late = datetime(2020, 5, 1), datetime(2020, 5, 9)
    rows = [
        (1, 1, "SOFT", early), (1, 2, "hard", early), (1, 2, "C3", late), (1, 2, "C3", late),
        (2, 1, "SOFT", early), (2, 3, "hard", early),  # a gap
        (3, 1, "SOFT", early), (3, 2, None, early),
        (4, None, "SOFT", early),
        (5, 1, "hard", early), (5, 1, "SOFT", early),  # equally late
    ]
    matched = spark.createDataFrame(rows, "resultId long, stint long, tire_compound string, recorded_at timestamp")
    found = {r["resultId"]: r["sequence"] for r in season_jobs.raced_sequences(matched).collect()}
    assert found == {1: "Soft/Medium", 5: "Hard"}


def test_telemetry_audit_covers_every_result(spark, sf001, odd):
    for folder in (sf001, odd):
        out = fresh_path(spark, "unmatched-test")
        audit = season_jobs.audit_telemetry_match(spark, folder, out).collect()
        classes = ("exact_matches", "folded_matches", "driver_missing", "race_missing")
        assert all(r["results"] == sum(r[c] for c in classes) for r in audit)
        linked = event_jobs.match_telemetry_to_results(spark, folder).where("recorded_at is not null")
        assert sum(r["exact_matches"] for r in audit) == linked.select("resultId").distinct().count()
        assert spark.read.parquet(out).count() == sum(r["results"] - r["exact_matches"] for r in audit)


def test_stint_lengths_cover_every_named_stint(spark, sf001):
    lengths = season_jobs.stint_degradation_by_compound(spark, sf001).collect()
    assert len({(r["compound"], r["track_type"]) for r in lengths}) == len(lengths)
    assert all((r["stddev_length"] is None) == (r["stints"] == 1) for r in lengths)


def test_csv_cells_survive_or_are_missing(spark, tmp_path):
    # Made-up names that hold every special character of the format.
    text = 'constructorId,constructorRef,name,nationality\n1,a,"x, ""y""\\ \nz",n/a\n2," NA",\\N,Null\n3,é ,"",NULL\n'
    (tmp_path / "constructors.csv").write_text(text, encoding="utf-8")
    rows = [tuple(r) for r in read_csv_table(spark, str(tmp_path), "constructors").orderBy("constructorId").collect()]
    assert rows == [(1, "a", 'x, "y"\\ \nz', None), (2, " NA", "\\N", "Null"), (3, "é ", None, None)]


def test_profile_counts_missing_and_distinct_values(spark):
    table = spark.createDataFrame([("a", 0.0), (None, -0.0), (None, None), ("A", 1.5), ("a", 1.5)], "s string, d double")
    found = {r["column_name"]: tuple(r)[2:] for r in archive_jobs.profile_columns(table, "t").collect()}
    assert found == {"s": ("STRING", 5, 3, 2), "d": ("DOUBLE", 5, 4, 2)}
    empty = archive_jobs.profile_columns(table.where("false"), "t").collect()
    assert [tuple(r)[3:] for r in empty] == [(0, 0, 0)] * 2


def test_merge_runs_on_loaded_csv_tables(spark, sf0001):
    csv, out = fresh_path(spark, "csv-test"), fresh_path(spark, "loaded-test")
    for name in SOURCE_TABLES:
        write_csv(read_table(spark, sf0001, name).replace("", None), f"{csv}/{name}.csv")
    archive_jobs.load_csv_archive(spark, csv, out)
    for name in ("drivers", "races", "stint_telemetry", "circuits"):
        kept = read_table(spark, sf0001, name).replace("", None).replace(["n/a", "NA", "null", "None"], None)
        assert kept.exceptAll(read_table(spark, out, name)).count() == 0, name
    merged = [event_jobs.merged_events(spark, folder).agg(F.count("*"), F.sum("stint_length")).first() for folder in (sf0001, out)]
    assert merged[0] == merged[1]


def test_one_partition_becomes_csv_files_of_bounded_length(spark, tmp_path):
    texts = spark.range(10).select("id", F.concat(F.lit("two\nlines "), F.col("id").cast("string")).alias("text")).coalesce(1)
    write_csv(texts, f"{tmp_path}/texts.csv", file_rows=4)
    found = read_csv(spark, f"{tmp_path}/texts.csv", texts.schema)
    files = found.groupBy(F.col("_metadata.file_path")).count().collect()
    assert sorted(r["count"] for r in files) == [2, 4, 4]
    assert sorted(found.collect()) == sorted(texts.collect())
