"""Least-squares effects of two crossed factors, such as drivers and cars, with a penalty on their size."""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.session import written


@F.udf(returnType=VectorUDT())
def _sparse(size, places, values):
    return Vectors.sparse(size, places, values)


def crossed_effects(rows: DataFrame, many: str, few: str, value: str) -> tuple[float, DataFrame, DataFrame]:
    """Split ``value`` into its mean, an effect of each ``many`` and an effect of each ``few``.

    The effects minimise the sum of all squared errors plus the sum of all squared effects, solved exactly.
    Returns the mean and two tables of (factor, ``rows``, ``effect``). Rows need both factors and a value.

    ``many`` may have any number of levels. Eliminating its effects leaves one linear system over the levels of
    ``few``: Spark sums its matrix over all rows and the driver solves it, so ``few`` must stay within some
    thousands of levels. Its levels are at most the teams times the seasons where cars are meant.
    """
    spark = rows.sparkSession
    cells = written(rows.groupBy(many, few).agg(F.count(value).alias("n"), F.sum(value).alias("total")), "effect-cells")
    n, total = cells.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else 0.0
    levels = [r[0] for r in cells.select(few).distinct().orderBy(few).collect()]
    places = spark.createDataFrame([(level, i) for i, level in enumerate(levels)], cells.select(few, F.lit(0).alias("place")).schema)
    centred = cells.join(F.broadcast(places), few).withColumn("total", F.col("total") - F.lit(mean) * F.col("n"))

    groups = centred.groupBy(many).agg(
        F.sum("n").alias("rows"), F.sum("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "n"))).alias("cells")
    )
    own = {r["place"]: r for r in centred.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()}
    shrunk = (
        groups.select(F.inline("cells"), (F.col("total") / (F.col("rows") + 1)).alias("effect"))
        .groupBy("place").agg(F.sum(F.col("n") * F.col("effect")).alias("explained")).collect()
    )
    weights = F.transform("cells", lambda c: c["n"] / F.sqrt(F.col("rows") + 1))
    solved = np.zeros(len(levels))
    if levels:
        vectors = groups.select(_sparse(F.lit(len(levels)), F.col("cells.place"), weights).alias("row"))
        shared = RowMatrix(vectors, numCols=len(levels)).computeGramianMatrix().toArray()
        right = np.array([own[i]["total"] for i in range(len(levels))])
        for r in shrunk:
            right[r["place"]] -= r["explained"]
        solved = np.linalg.solve(np.diag([own[i]["n"] + 1.0 for i in range(len(levels))]) - shared, right)
    of_few = spark.createDataFrame(
        [(level, own[i]["n"], float(solved[i])) for i, level in enumerate(levels)],
        cells.select(few, F.lit(0).cast("bigint").alias("rows"), F.lit(0.0).alias("effect")).schema,
    )
    rest = F.sum(F.col("total") - F.col("n") * F.col("effect"))
    of_many = (
        centred.join(F.broadcast(of_few.select(few, "effect")), few)
        .groupBy(many).agg(F.sum("n").alias("rows"), (rest / (F.sum("n") + 1)).alias("effect"))
    )
    return mean, of_many, of_few
