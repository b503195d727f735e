"""Toxicity: a linear-chain conditional random field tags toxic tokens, and its marginals score documents.

The labels are of documents, so the field learns from tokens labelled by evidence: a word, or the first
four or five letters of one, counts as evidence by how much more often toxic than clean training
documents hold it. Tokens with clear evidence in toxic documents are labelled toxic, all tokens of clean
ones are not; so the field learns how far each level of evidence can be trusted next to its
neighbours. A document's own label is left out of the evidence for its tokens.

Texts are tagged in stretches of 128 tokens; the last one is continued with ordinary tokens. The forward-backward algorithm gives each token its
marginal probability of being toxic, and a document is as toxic as the chance that any token is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.tables import read_table

# Bounds of the sample the field is fitted on: documents of each label, evidence entries and token stretches.
SAMPLE_DOCUMENTS = 4000
SAMPLE_FEATURES = 20_000
SAMPLE_STRETCHES = 2000
STRETCH = 128
LEVELS = 8
# Level from which tokens of toxic documents are labelled toxic.
CLEAR = 3
THRESHOLD = 0.7

_TOKEN = re.compile(r"\w+")


def features(token: str) -> tuple[str, ...]:
    """The lower-cased word and its first letters, each marked with its kind."""
    word = token.lower()
    return (f"={word}", *(f"{n}{word[:n]}" for n in (4, 5) if len(word) >= n))


@dataclass
class ToxicityModel:
    """Evidence counts, the sizes of both classes, and the field's weights."""

    counts: dict[str, tuple[int, int]]
    documents: tuple[int, int]
    emission: np.ndarray
    transition: np.ndarray

    def level(self, token: str, own: int | None = None) -> int:
        """Evidence from 0 to ``LEVELS`` - 1; ``own`` is the label of a training document to leave out.

        The level is the logarithm of how much more frequent a feature is in toxic documents than in
        clean ones, with the toxic count lowered by its own uncertainty; the best feature counts.
        """
        best = 1.0
        for name in features(token):
            clean, toxic = self.counts.get(name, (0, 0))
            toxic, clean = toxic - (own == 1), max(0, clean - (own == 0))
            if toxic > 2:
                sure = (toxic - 1.5 * math.sqrt(toxic)) / self.documents[1]
                best = max(best, sure * self.documents[0] / (clean + 1))
        return min(LEVELS - 1, int(math.log(best)))


def marginals(levels: np.ndarray, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over stretches of evidence levels, one per row.

    Returns the chance of toxic for each token and the expected number of each transition.
    """
    weight = np.ascontiguousarray(np.exp(emission)[levels].T)
    (cc, ct), (tc, tt) = np.exp(transition)
    width, rows = weight.shape
    clean, toxic, scale = np.empty((width, rows)), np.empty((width, rows)), np.empty((width, rows))
    a, b = np.ones(rows), weight[0]
    for t in range(width):
        if t:
            a, b = a * cc + b * tc, (a * ct + b * tt) * weight[t]
        scale[t] = a + b
        a, b = a / scale[t], b / scale[t]
        clean[t], toxic[t] = a, b
    moves = np.zeros((2, 2))
    a, b = np.ones(rows), np.ones(rows)
    for t in range(width - 1, 0, -1):
        a, b = a / scale[t], b * weight[t] / scale[t]
        moves += [[clean[t - 1] @ a * cc, clean[t - 1] @ b * ct], [toxic[t - 1] @ a * tc, toxic[t - 1] @ b * tt]]
        a, b = a * cc + b * ct, a * tc + b * tt
        toxic[t - 1] *= b
    return toxic.T, moves


def _fit(levels: np.ndarray, labels: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights that maximise the regularised likelihood of the labelled tokens, by Adam."""
    seen = np.bincount(levels[labels], minlength=LEVELS)
    moved = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    theta, mean, spread = np.concatenate((np.arange(LEVELS) * 1.5 - 6, np.zeros(4))), 0.0, 0.0
    for n in range(1, steps + 1):
        toxic, moves = marginals(levels, theta[:LEVELS], theta[LEVELS:].reshape(2, 2))
        expected = np.bincount(levels.ravel(), toxic.ravel(), LEVELS)
        slope = (np.concatenate((seen - expected, (moved - moves).ravel())) - 0.01 * theta) / levels.size
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.25 * (mean / (1 - 0.9**n)) / (np.sqrt(spread / (1 - 0.99**n)) + 1e-8)
    return theta[:LEVELS], theta[LEVELS:].reshape(2, 2)


def _stretches(levels: np.ndarray) -> np.ndarray:
    """Rows of ``STRETCH`` tokens; the last is continued with ordinary tokens."""
    return np.pad(levels, (0, -len(levels) % STRETCH)).reshape(-1, STRETCH)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``documents (doc_id, text)`` with ``labels (doc_id, toxic)``.

    At most ``SAMPLE_DOCUMENTS`` documents of each label are used, in the order of their hashed ids. Rows
    with a null label or id are left out. Without toxic documents every text scores near zero.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    order = (F.xxhash64(F.lit(11), "doc_id"), "doc_id")
    sample = known.where("toxic = 1").orderBy(*order).limit(SAMPLE_DOCUMENTS)
    sample = sample.union(known.where("toxic = 0").orderBy(*order).limit(SAMPLE_DOCUMENTS))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")

    def own_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = {f for token in set(_TOKEN.findall(text or "")) for f in features(token)}
                yield pa.RecordBatch.from_arrays([pa.array([*found], pa.string()), pa.array([toxic] * len(found), pa.int32())], ["feature", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    held = (sizes.get(0, 0), sizes.get(1, 0))
    counted = texts.mapInArrow(own_features, "feature string, toxic int").groupBy("feature").agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    lift = F.col("toxic") / F.lit(held[1] + 1) - 4 * F.col("clean") / F.lit(held[0] + 1)
    kept = counted.where((F.col("toxic") >= 2) & (lift > 0)).orderBy(F.desc(lift), "feature").limit(SAMPLE_FEATURES)
    counts = {r["feature"]: (r["clean"], r["toxic"]) for r in kept.toLocalIterator()}
    model = ToxicityModel(counts, held, np.zeros(LEVELS), np.zeros((2, 2)))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels_of = [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen: dict[str, int] = {}
                levels = [seen[t] if t in seen else seen.setdefault(t, model.level(t, toxic)) for t in _TOKEN.findall(text or "")]
                for i in range(0, len(levels), STRETCH):
                    rows.append(bytes(levels[i : i + STRETCH]))
                    labels_of.append(toxic)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels_of, pa.int32())], ["levels", "toxic"])

    stretches = texts.mapInArrow(graded, "levels binary, toxic int")
    # Half of the stretches show the most evidence, so the sample has toxic tokens however rare they are.
    evidence = F.length(F.regexp_replace(F.hex("levels"), "0", "")).alias("evidence")
    drawn = stretches.select("levels", "toxic", evidence, F.xxhash64("levels").alias("drawn"))
    half = SAMPLE_STRETCHES // 2
    rows = drawn.orderBy(F.desc("evidence"), "drawn").limit(half).union(drawn.orderBy("drawn").limit(half)).collect()
    if not rows or not counts:
        return ToxicityModel({}, held, np.full(LEVELS, -16.0), np.zeros((2, 2)))
    levels = np.stack([np.frombuffer(bytes(r["levels"]).ljust(STRETCH, b"\0"), np.uint8) for r in rows]).astype(np.int64)
    labelled = (levels >= CLEAR) & (np.array([r["toxic"] for r in rows])[:, None] == 1)
    model.emission, model.transition = _fit(levels, labelled)
    return model


class _Levels(dict):
    """Evidence levels by token, forgotten when there are too many."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[token] = level = self.model.level(token)
        return level


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(doc_id, score, predicted, spans)`` for every document, from its text alone.

    ``spans`` are the character ranges ``[start, end)`` of tokens that are more likely toxic than not. A
    null text or one without tokens scores 0. Repeated rows are scored each. Columns named in
    ``carry`` are returned as they are, others are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level_of = _Levels(model)
        # A stretch without evidence has the same marginals wherever it stands.
        plain = np.log1p(-np.minimum(marginals(np.zeros((1, STRETCH), np.int64), model.emission, model.transition)[0], 0.999999))
        plain_sums = np.concatenate(([0.0], np.cumsum(plain)))
        for batch in batches:
            tokens, rows, owner = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = _TOKEN.findall(text or "")
                levels = _stretches(np.fromiter(map(level_of.__getitem__, found), np.uint8, len(found)))
                shown = np.flatnonzero(levels.any(1))
                tokens.append(len(found))
                rows.append(levels[shown])
                owner += [(i, k) for k in shown.tolist()]
            clean = np.array([n // STRETCH * plain_sums[-1] + plain_sums[n % STRETCH] for n in tokens])
            hits: dict[int, list[int]] = {}
            shown = np.concatenate(rows) if rows else np.zeros((0, STRETCH), np.uint8)
            for first in range(0, len(shown), 2048):
                toxic, _ = marginals(shown[first : first + 2048], model.emission, model.transition)
                safe = np.log1p(-np.minimum(toxic, 0.999999))
                for (i, k), chances, toxic_row in zip(owner[first:], safe, toxic > 0.5):
                    n = min(STRETCH, tokens[i] - k * STRETCH)
                    clean[i] += chances[:n].sum() - plain_sums[n]
                    if toxic_row[:n].any():
                        hits.setdefault(i, []).extend((k * STRETCH + np.flatnonzero(toxic_row[:n])).tolist())
            scores = np.clip(-np.expm1(clean), 0, 1)
            spans = [[] for _ in tokens]
            for i, found in hits.items():
                at = [m.span() for m in _TOKEN.finditer(batch.column("text")[i].as_py())]
                spans[i] = [{"start": at[k][0], "end": at[k][1]} for k in found]
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, returned), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(spans, span)],
                [*returned, "score", "predicted", "spans"],
            )

    returned = ["doc_id", *carry]
    added = StructType.fromDDL("score double, predicted int, spans array<struct<start int, end int>>")
    schema = StructType(documents.select(*returned).schema.fields + added.fields)
    return documents.select(*dict.fromkeys(["doc_id", "text", *carry])).mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(documents, model).withColumn("held_out", held_out()).select("doc_id", "held_out", "score", "predicted", "spans")
