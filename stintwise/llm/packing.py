"""Packing: length buckets with the least padding, and batches of a token budget inside each.

Texts longer than the longest sequence are continued in further pieces, so lengths have a fixed
range and their histogram over the whole corpus is small. Dynamic programming over it finds the
bucket boundaries for which padding every piece to its bucket's length wastes the fewest tokens.
Pieces of a bucket are shuffled and numbered across the cluster, and batches are cut by number.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.running import with_running_total
from stintwise.llm.tables import read_table, written

LONGEST = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
WORD = r"[^\x20\x09-\x0D]+"


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets with the least padding in total.

    ``lengths`` are distinct and ascending. Of equal solutions, the one with shorter first buckets.
    """
    if not len(lengths):
        return []
    upto, words = np.cumsum([0, *counts]), np.cumsum([0, *(lengths * counts)])
    n = len(lengths)
    cost, cuts = np.full(n + 1, np.inf), []
    cost[0] = 0
    for _ in range(min(buckets, n)):
        better, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for end in range(1, n + 1):
            padded = cost[:end] + lengths[end - 1] * (upto[end] - upto[:end]) - (words[end] - words[:end])
            cut[end] = padded.argmin()
            better[end] = padded[cut[end]]
        cost = better
        cuts.append(cut)
    bounds, end = [], n
    for cut in reversed(cuts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = cut[end]
    return bounds[::-1]


def pack_by_length(
    lengths: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """``(doc_id, piece, first_token, n_tokens, bucket_length, batch, place)`` from ``(doc_id, n_tokens)`` rows.

    A batch is named by its bucket's length and its number; ``place`` is the row inside it. Every
    batch but the last of its bucket holds as many pieces as fit ``batch_tokens`` at that
    length, at least one. Texts without tokens need no place: they keep one row with null bucket,
    batch and place. Repeated rows are packed each.
    """
    lengths = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("total"))
    piece = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("total") - 1) / longest)))).alias("piece")
    first = F.col("piece") * longest
    pieces = lengths.select("doc_id", "total", piece).select(
        "doc_id", "piece", first.alias("first_token"), F.least(F.col("total") - first, F.lit(longest)).alias("n_tokens")
    )
    counts = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").toPandas()  # at most ``longest`` rows
    bounds = bucket_bounds(counts["n_tokens"].to_numpy(), counts["count"].to_numpy(), buckets)
    bucket = F.lit(None).cast("long")
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(bucket)
    drawn = F.xxhash64("doc_id", "piece")
    placed = pieces.where("n_tokens > 0").withColumns({"bucket_length": bucket, "drawn": drawn, "one": F.lit(1)})
    numbered = with_running_total(
        placed, "bucket_length", F.shiftrightunsigned("drawn", 52), ["drawn", "doc_id", "piece"], "one", "number"
    )
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    packed = numbered.withColumns({"batch": F.floor(F.col("number") / room), "place": F.col("number") % room})
    none = F.lit(None).cast("long")
    empty = pieces.where("n_tokens = 0").withColumns({"bucket_length": none, "batch": none, "place": none})
    return packed.select(*empty.columns).union(empty)


def word_lengths(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens)`` with a word as a token; a null text has none."""
    return documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n_tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in batches of similar length."""
    return pack_by_length(written(word_lengths(read_table(spark, folder, "documents")), "packing-lengths"))
