"""Reading the corpus tables and writing steps to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.session import written


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_base(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, text, base)`` and the columns ``carry``, with the text in bytes.

    Places in a text are counted from ``base``, so those of different texts under one id never meet. It is 0
    but where an id has several texts; equal texts of an id share it.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"), *carry)
    hashed = texts.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("_hash"))
    several = hashed.groupBy("doc_id").agg(F.min("_hash").alias("lo"), F.max("_hash").alias("hi")).where("lo < hi")
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("_hash")) - 1
    # These are few in most tables. Once written their size is known, and then texts need no shuffle for them.
    numbered = written(hashed.join(several.select("doc_id"), "doc_id", "left_semi").distinct().withColumn("_number", number), "text-versions")
    found = texts.withColumn("_hash", F.xxhash64("text")).join(numbered, ["doc_id", "_hash"], "left")
    return found.withColumn("base", F.coalesce("_number", F.lit(0)).cast("long") * F.lit(1 << 32)).select("doc_id", "text", "base", *carry)


def with_rest(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, rest)``, where ``rest`` holds all other columns, so their names meet no others."""
    others = [F.col(c) for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(F.lit(True).alias("present"), *others).alias("rest"))


def without_rest(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns again, from ``(doc_id, text, rest)``."""
    return documents.select(*[F.col(c if c in ("doc_id", "text") else f"rest.{c}") for c in columns])
