"""Quality classifier: Naive Bayes support vectors over n-gram indicators.

A text is the set of its n-grams: three consecutive bytes, single words and word pairs, hashed to a fixed
number of features. Eight consecutive words also give the pattern of those that only repeat the word before
them, so texts that say the same thing over and over share features. Each indicator is scaled by the logarithm of how much more often good
than poor documents hold it, and a linear model with hinge loss is fitted to the scaled indicators by dual
coordinate descent.

The model learns from a sample of labelled documents. The sample is dealt to shards that are fitted in
parallel, and the model is the mean of their weights. Each shard is then scored by the mean of the
others, which shows how margins turn into probabilities on texts the model hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.tables import read_table, written
from stintwise.llm.words import hash_windows, words_by_text

# Labelled documents that the model is fitted on, at most.
SAMPLE_DOCUMENTS = 16_384
SHARDS = 8
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
# Added to every count, so that an n-gram seen in one class only keeps a finite ratio.
SMOOTHING = 1.0
PENALTY = 1.0
PASSES = 12
THRESHOLD = 0.7

PATTERN_WORDS = 8


class _Distinct:
    """Drops repeated features of a text in linear time: of equal ones, the last written stays."""

    def __init__(self) -> None:
        self.last = np.zeros(FEATURES, np.int32)

    def __call__(self, found: np.ndarray) -> np.ndarray:
        at = np.arange(len(found), dtype=np.int32)
        self.last[found] = at
        return found[self.last[found] == at]


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)


def gram_features(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The distinct features of each UTF-8 text; an empty or null text has none."""
    distinct = _Distinct()
    for _, text, words in words_by_text(texts):
        data = np.frombuffer(text, np.uint8).astype(np.uint32)
        bytes_hashed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D))
        repeats = (words[1:] == words[:-1]).astype(np.uint64)
        grams = (hash_windows(words, 1), hash_windows(words, 2), hash_windows(repeats, PATTERN_WORDS))
        yield distinct(np.concatenate((bytes_hashed >> np.uint32(32 - FEATURE_BITS), *map(_top_bits, grams))))


def log_count_ratios(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """For each feature, the logarithm of its share of the good count over its share of the poor one."""
    p, q = good + SMOOTHING, poor + SMOOTHING
    return np.log(p / p.sum()) - np.log(q / q.sum())


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, by dual coordinate descent.

    ``rows`` are the features of each document and ``signs`` its class as 1 or -1. A document is the
    vector of the ratios of its features, scaled to length 1, and a constant 1 for the bias.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = np.zeros(len(rows))
    scales = [1 / max(float(np.linalg.norm(ratios[row])), 1e-12) for row in rows]
    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            row, sign = rows[i], signs[i]
            values = ratios[row] * scales[i]
            slope = sign * (weights[row] @ values + bias) - 1
            # A scaled document and its constant have a squared length of 2, one without features 1.
            dual = min(max(duals[i] - slope / (2 if len(row) else 1), 0.0), PENALTY)
            step = (dual - duals[i]) * sign
            if step:
                weights[row] += step * values
                bias += step
                duals[i] = dual
    return weights, bias


def fit_sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into the chance of being good, by Newton's method."""
    n_good, n_poor = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    both = np.stack((margins, np.ones(len(margins))))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(at @ both, -30, 30)))
        slope = both @ (target - chance) - 1e-3 * at
        curve = (both * (chance * (1 - chance))) @ both.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at = at + step / max(1.0, float(np.abs(step).max()) / 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


@dataclass
class QualityModel:
    """Log-count ratios, weights on the scaled indicators, and the sigmoid of the margin."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, row: np.ndarray) -> float:
        ratios = self.ratios[row]
        return float(self.weights[row] @ ratios) / max(float(np.linalg.norm(ratios)), 1e-12) + self.bias

    def chances(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _constant_model(share: float) -> QualityModel:
    nothing = np.zeros(FEATURES, np.float32)
    share = min(max(share, 1e-6), 1 - 1e-6)
    return QualityModel(nothing, nothing, 0.0, 0.0, float(np.log(share / (1 - share))))


def fit_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on ``documents (doc_id, text)`` with ``labels (doc_id, quality)``, 1 for good and 0 for poor.

    At most ``sample_documents`` labelled documents are used, in the order of their hashed ids. Rows with
    a null label or id are left out, and of labels that repeat an id only the smallest counts. With labels
    of one class alone every text scores the same, and without any it scores 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id").limit(sample_documents)
    shard = F.pmod(F.xxhash64(F.lit(4), "doc_id"), F.lit(SHARDS)).cast("int").alias("shard")
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype("<u4").tobytes() for row in gram_features(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("good"), pa.array(rows, pa.binary())], ["shard", "good", "features"]
            )

    labelled = texts.select(shard, (F.col("quality") == 1).alias("good"), "text")
    rows = written(labelled.mapInArrow(features, "shard int, good boolean, features binary"), "quality-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for good, row in zip(batch.column("good").to_pylist(), batch.column("features").to_pylist()):
                counts[int(good), np.frombuffer(row, "<u4")] += 1
        found = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[0, found]), pa.array(counts[1, found])], ["feature", "poor", "good"])

    held = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(held) < 2:
        return _constant_model(float(next(iter(held), 0.5)))
    counted = rows.mapInArrow(count, "feature long, poor long, good long").groupBy("feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good"))
    table = counted.toPandas()  # at most FEATURES rows
    good, poor = np.zeros(FEATURES), np.zeros(FEATURES)
    good[table["feature"]], poor[table["feature"]] = table["good"], table["poor"]
    ratios = log_count_ratios(good, poor)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(row, "<u4") for row in group["features"]]
        weights, bias = descend(found, np.where(group["good"], 1.0, -1.0), ratios)
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    fitted = rows.groupBy("shard").applyInPandas(fit, "shard int, weights binary, bias double").toPandas()  # one row a shard
    each = {r.shard: (np.frombuffer(r.weights, "<f4"), r.bias) for r in fitted.itertuples()}
    weights, bias = np.mean([w for w, _ in each.values()], axis=0), float(np.mean([b for _, b in each.values()]))
    model = QualityModel(ratios.astype(np.float32), weights, bias, 1.0, 0.0)
    if len(each) < 2:
        return model

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The margin of each document by the shards that didn't learn from it."""
        n = len(each)
        models = {k: QualityModel(model.ratios, (weights * n - w) / (n - 1), (bias * n - b) / (n - 1), 1.0, 0.0) for k, (w, b) in each.items()}
        for batch in batches:
            margins = [models[k].margin(np.frombuffer(row, "<u4")) for k, row in zip(batch["shard"], batch["features"])]
            yield pd.DataFrame({"margin": margins, "good": batch["good"]})

    seen = rows.mapInPandas(others, "margin double, good boolean").toPandas()  # two numbers for each sampled document
    model.slope, model.offset = fit_sigmoid(seen["margin"].to_numpy(), seen["good"].to_numpy(bool))
    return model


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document, from its whole text alone.

    ``score`` is the chance that the text is good and ``predicted`` is 1 from ``threshold`` on. A null or
    empty text has no n-grams and gets the score of the bias. Repeated rows and rows without an id are
    scored each. Columns named in ``carry`` are returned as they are, others are not read.
    """
    returned = ["doc_id", *carry]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.chances(np.array([model.margin(row) for row in gram_features(batch.column("_text").to_pylist())], float))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, returned), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*returned, "score", "predicted"],
            )

    schema = StructType([*documents.select(*returned).schema, *StructType.fromDDL("score double, predicted int")])
    return documents.select(*returned, F.col("text").cast("binary").alias("_text")).mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality(documents, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(documents, model).withColumn("held_out", held_out()).select("doc_id", "held_out", "score", "predicted")
