"""Model preparation, fitting and scoring with Spark ML.

Splits are exact and reproducible: each row's share comes from a seeded hash of its key, and
the test set is the ``ceil(frac x n)`` rows with the smallest hashes (per class when
stratified), found through a fixed-size bucket histogram instead of a global sort.
Preprocessing statistics are fitted on training rows only and applied as column
expressions; models are ``pyspark.ml`` estimators.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null
from stintwise.functions.rules import hash_fraction
from stintwise.operators.forest import Forest, fit_forest
from stintwise.operators.quantiles import column_medians

SPLIT_BUCKETS = 1 << 16


def seeded_split(
    df: DataFrame, key: Sequence[Column], seed: int = 42, test_frac: float = 0.2, strata: str | None = None,
    out: str = "split",
) -> DataFrame:
    """Add ``split`` = 'train' or 'test'; the test part is the ``ceil(frac x n)`` smallest key hashes.

    The assignment depends only on the seed and each row's key, never on partitioning.
    With ``strata`` the count is taken per class. Rows are counted per hash bucket (a table
    of at most classes x 65,536 rows), the bucket holding the cut is found per class, and
    only that bucket's rows are ranked.
    """
    s = F.col(strata) if strata else F.lit(0)
    keyed = df.withColumns({"__h": hash_fraction(seed, *key), "__s": s})
    keyed = keyed.withColumns(
        {"__b": F.floor(F.col("__h") * SPLIT_BUCKETS).cast("bigint"), "__k": F.concat_ws("|", *[k.cast("string") for k in key])}
    )
    counts = keyed.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__n"))
    per_class = Window.partitionBy("__s")
    upto = per_class.orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumns(
        {"__cum": F.sum("__n").over(upto), "__want": F.ceil(F.sum("__n").over(per_class) * F.lit(test_frac)).cast("bigint")}
    )
    boundary = counts.where((F.col("__cum") - F.col("__n") < F.col("__want")) & (F.col("__cum") >= F.col("__want"))).select(
        "__s", F.col("__b").alias("__cut"), (F.col("__want") - (F.col("__cum") - F.col("__n"))).alias("__need")
    )
    joined = keyed.join(F.broadcast(boundary), keyed["__s"].eqNullSafe(boundary["__s"]), "left").drop(boundary["__s"])
    at_cut = joined.where(F.col("__b") == F.col("__cut"))
    rank = F.row_number().over(Window.partitionBy("__s").orderBy("__h", "__k"))
    ranked_cut = at_cut.withColumn("__test", rank <= F.col("__need"))
    rest = joined.where(~F.col("__b").eqNullSafe(F.col("__cut"))).withColumn(
        "__test", F.coalesce(F.col("__b") < F.col("__cut"), F.lit(False))
    )
    both = ranked_cut.unionByName(rest)
    both = both.withColumn(out, F.when(F.col("__test"), F.lit("test")).otherwise(F.lit("train")))
    return both.drop("__h", "__s", "__b", "__k", "__cut", "__need", "__test")


def stratified_split(df: DataFrame, key: Sequence[Column], label: str, seed: int = 42, test_frac: float = 0.2) -> DataFrame:
    """Seeded split keeping each class's test share when ``label`` has exactly two values."""
    two = df.select(label).distinct().limit(3).count() == 2
    return seeded_split(df, key, seed, test_frac, strata=label if two else None)


@dataclass
class ScalerModel:
    """Training median, mean and population deviation of each kept numeric column."""

    stats: dict[str, tuple[float, float, float]]

    def transform(self, df: DataFrame, suffix: str = "_z") -> DataFrame:
        exprs = {}
        for c, (med, mean, sd) in self.stats.items():
            v = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(med))
            exprs[f"{c}{suffix}"] = (v - F.lit(mean)) / F.lit(sd if sd > 0 else 1.0)
        return df.withColumns(exprs)


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> ScalerModel:
    """Fit median imputation and standard scaling on training rows.

    The mean and population deviation of the filled column are derived from the non-null
    moments and the number of filled rows, so no second pass is needed. Columns with no
    training values are dropped.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.var_pop(v).alias(f"q{i}")]
    row = train.agg(*aggs).first()
    medians = column_medians(train, cols) if cols else {}
    stats = {}
    total = row["__rows"]
    for i, c in enumerate(cols):
        n1 = row[f"n{i}"]
        if not n1:
            continue
        med, mean1, var1 = medians[c], row[f"a{i}"], row[f"q{i}"] or 0.0
        n0 = total - n1
        mean = (n1 * mean1 + n0 * med) / total
        m2 = n1 * var1 + n1 * (mean1 - mean) ** 2 + n0 * (med - mean) ** 2
        stats[c] = (med, mean, math.sqrt(max(m2 / total, 0.0)))
    return ScalerModel(stats)


@dataclass
class OneHotModel:
    """Training mode and sorted categories of each categorical column."""

    modes: dict[str, str | None]
    categories: dict[str, list[str]]

    def transform(self, df: DataFrame, suffix: str = "_onehot") -> DataFrame:
        exprs = {}
        for c, cats in self.categories.items():
            v = F.coalesce(F.col(c), F.lit(self.modes[c]))
            exprs[f"{c}{suffix}"] = F.array(*[F.when(v == F.lit(k), 1.0).otherwise(0.0) for k in cats]) if cats else F.array().cast("array<double>")
        return df.withColumns(exprs)


def fit_onehot(train: DataFrame, cols: Sequence[str]) -> OneHotModel:
    """Fit mode imputation (ties to the smallest) and category lists on training rows.

    Values are counted across the cluster; only distinct values reach the driver.
    """
    long = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("v")) for c in cols])))
    counts: dict[str, dict] = {c: {} for c in cols}
    for r in long.where(F.col("v").isNotNull()).groupBy("col", "v").count().collect():
        counts[r["col"]][r["v"]] = r["count"]
    modes = {c: min(found, key=lambda v: (-found[v], v), default=None) for c, found in counts.items()}
    return OneHotModel(modes, {c: sorted(found) for c, found in counts.items()})


@dataclass
class FeaturePrep:
    """Fitted numeric and categorical preprocessing producing one ``features`` array."""

    scaler: ScalerModel
    onehot: OneHotModel

    @property
    def numeric(self) -> list[str]:
        return list(self.scaler.stats)

    def to_json(self) -> str:
        return json.dumps({"stats": self.scaler.stats, "modes": self.onehot.modes, "categories": self.onehot.categories})

    @staticmethod
    def from_json(text: str) -> FeaturePrep:
        saved = json.loads(text)
        stats = {c: tuple(values) for c, values in saved["stats"].items()}
        return FeaturePrep(ScalerModel(stats), OneHotModel(saved["modes"], saved["categories"]))

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        scaled = self.onehot.transform(self.scaler.transform(df))
        parts = [F.array(*[F.col(f"{c}_z") for c in self.numeric])] if self.numeric else []
        parts += [F.col(f"{c}_onehot") for c in self.onehot.categories]
        return scaled.withColumn(out, F.concat(*parts) if parts else F.array().cast("array<double>"))


def fit_feature_prep(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> FeaturePrep:
    numeric = [c for c in numeric if c in train.columns]
    categorical = [c for c in categorical if c in train.columns]
    return FeaturePrep(fit_scaler(train, numeric), fit_onehot(train, categorical))


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Per class: training rows and weight n / (k x class rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    w = Window.partitionBy()
    return counts.withColumn(
        "weight", F.sum("train_rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("train_rows"))
    )


def with_vector(df: DataFrame, col: str = "features", out: str = "__vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


# A fit reads its rows again and again, so even a small table is dealt to so many partitions.
LEAST_PARTITIONS = 8
# Training rows that one partition holds, on average, at most.
PARTITION_ROWS = 250_000


def training_input(train: DataFrame, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """Training rows kept in memory for the iterative fit, in partitions that don't grow with the table."""
    wanted = max(LEAST_PARTITIONS, math.ceil(train.count() / partition_rows))
    if train.rdd.getNumPartitions() < wanted:
        train = train.repartition(wanted)
    return train.persist()


def forest_tuning(spark) -> dict:
    """Forest settings that bound the memory of each split search and speed up deep trees.

    Each running task may hold ``maxMemoryInMB`` of split statistics, so the budget is the
    executor heap less 512 MB (for the data, the node-id cache and the trees themselves),
    halved and shared by its cores; between 16 MB and 1 GB.
    """
    conf = spark.sparkContext.getConf()
    cores = max(int(conf.get("spark.executor.cores", "0") or 0), 1)
    if spark.sparkContext.master.startswith("local"):
        heap_mb = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1 << 20)
        cores = spark.sparkContext.defaultParallelism
    else:
        heap_mb = _megabytes(conf.get("spark.executor.memory", "1g"))
    budget = int(min(1024, max(16, (heap_mb - 512) // (2 * cores))))
    return {"maxMemoryInMB": budget, "cacheNodeIds": True, "checkpointInterval": 10}


def _megabytes(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1 << 20}
    t = text.strip().lower().rstrip("b")
    if t and t[-1] in units:
        return int(float(t[:-1]) * units[t[-1]])
    return int(int(t) / (1 << 20))


def fit_regression(
    train: DataFrame, label: str, model: str, seed: int = 42, num_trees: int = 400, max_depth: int = 30,
):
    """A regression of ``label`` on the ``features`` of training rows; it scores rows that have ``features`` and ``__vec``.

    ``model`` is 'linear' (least squares with intercept, no penalty) or 'forest' (bootstrap
    trees over all features at every split).
    """
    if model == "forest":
        return fit_forest(train, label, num_trees, max_depth, seed, **forest_tuning(train.sparkSession))
    est = LinearRegression(featuresCol="__vec", labelCol="__y", predictionCol="prediction", regParam=0.0, fitIntercept=True, standardization=False, solver="normal")
    data = training_input(with_vector(train).select("__vec", F.col(label).cast("double").alias("__y")))
    fitted = est.fit(data)
    data.unpersist()
    return fitted


def fit_predict_regression(
    rows: DataFrame, label: str, model: str, seed: int = 42, num_trees: int = 400, max_depth: int = 30,
) -> DataFrame:
    """Fit on rows with split 'train', as :func:`fit_regression` does, and add ``prediction`` to every row."""
    fitted = fit_regression(rows.where(F.col("split") == "train"), label, model, seed, num_trees, max_depth)
    return fitted.transform(with_vector(rows)).drop("__vec")


@dataclass
class SavedRegression:
    """A fitted regression with its preprocessing, and what else its users need to know (``notes``)."""

    prep: FeaturePrep
    model: object
    notes: dict

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``; columns that the preprocessing adds are dropped again."""
        return self.model.transform(with_vector(self.prep.transform(rows))).select(*rows.columns, "prediction")

    def save(self, path: str) -> None:
        """Write everything to ``path``, the preprocessing last, so a model that has it is complete."""
        spark = SparkSession.active()
        self.model.save(f"{path}/model")
        rows = [(self.prep.to_json(), json.dumps(self.notes), type(self.model).__name__)]
        spark.createDataFrame(rows, "prep string, notes string, kind string").coalesce(1).write.parquet(f"{path}/{PREP_FOLDER}")

    @staticmethod
    def load(path: str) -> SavedRegression:
        saved = SparkSession.active().read.parquet(f"{path}/{PREP_FOLDER}").first()
        kinds = {kind.__name__: kind for kind in (LinearRegressionModel, Forest)}
        return SavedRegression(FeaturePrep.from_json(saved["prep"]), kinds[saved["kind"]].load(f"{path}/model"), json.loads(saved["notes"]))


PREP_FOLDER = "preprocessing"


def fit_predict_classifier(
    rows: DataFrame, label: str, model: str, weights: DataFrame, seed: int = 42, num_trees: int = 400, max_depth: int = 30,
    C: float = 1.0, max_iter: int = 200,
) -> DataFrame:
    """Fit a class-weighted podium model on training rows and add ``probability`` of class 1.

    'logistic' minimizes 0.5 |w|^2 + C x the weighted log loss (intercept unpenalized);
    Spark's objective divides by the total weight, so its L2 strength is 1 / (C x total).
    'forest' grows weighted Gini trees trying sqrt(p) features at each split.
    """
    data = with_vector(rows).withColumn("__y", F.col(label).cast("double"))
    data = data.join(F.broadcast(weights.select(label, F.col("weight").alias("__w"))), label, "left")
    train = data.where(F.col("split") == "train")
    if model == "forest":
        forest = fit_forest(train, "__y", num_trees, max_depth, seed, "__w", all_features=False, **forest_tuning(rows.sparkSession))
        return forest.transform(rows).withColumnRenamed("prediction", "probability")
    total = weights.agg(F.sum(F.col("weight") * F.col("train_rows"))).first()[0]
    est = LogisticRegression(
        featuresCol="__vec", labelCol="__y", weightCol="__w", maxIter=max_iter, regParam=1.0 / (C * total),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-8,
    )
    train = training_input(train.select("__vec", "__y", "__w"))
    fitted = est.fit(train)
    train.unpersist()
    # The summary of the fit holds the session, which can't go to tasks once it has observed a table.
    fitted._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    scored = fitted.transform(data)
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "__vec", "__y", "__w", "rawPrediction", "prediction"
    )
