"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot i takes the fractional part of i times the golden ratio, and the
cumulative weights of the sources map that point to a source; such points fill every interval
evenly from the start, so any stretch of the mix is near the target weights. The documents of a source are
shuffled into one stream of words and cut into equal blocks; the kth slot of a source takes its kth
block, and starts again after the last. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.llm.running import with_running_total
from stintwise.llm.tables import read_table, written

WEIGHTS = (3, 1, 2)
# The mix holds so many percent of all words, and no source more often than this.
TOTAL_PERCENT = 150
MOST_REPEATS = 2
BLOCK_WORDS = 512
WORD = r"[^\x20\x09-\x0D]+"

# Fractional parts of the golden ratio and of its product with 2 ** 20, so that large slots stay exact.
_GOLDEN = 0.6180339887498949
_GOLDEN_HIGH = 0.607787409740351


def source_targets(sized: DataFrame, weights=WEIGHTS, total_percent=TOTAL_PERCENT, most_repeats=MOST_REPEATS) -> DataFrame:
    """``(source_no, source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order, null last, take the weights in turn and share the total by them. A
    target stops at ``most_repeats`` times its source; the rest is shared again by weight. That
    fills sources by size for weight: the common level is the largest share per weight that is
    left to any source after all those before it are full.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    full = F.lit(most_repeats) * F.col("source_size")
    order = Window.orderBy(F.col("full") / F.col("weight"), "source_no")
    before, everywhere = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    sources = sources.withColumn("source_no", number).withColumns({"weight": weight, "full": full})
    budget = F.sum("source_size").over(everywhere) * F.lit(total_percent) / 100
    left = budget - F.coalesce(F.sum("full").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max("level").over(everywhere)
    return (
        sources.withColumn("level", left / open_weight)
        .withColumn("target", F.least(F.col("full").cast("double"), level * F.col("weight")))
        .select("source_no", "source", "source_size", "target")
    )


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``(slot, source_no, epoch, block, start, end)``: the words of its source's stream that each slot takes."""
    wanted, size = F.round("target").cast("long"), F.col("source_size")
    blocks = F.ceil(size / block_words)
    rounds = F.floor(wanted / size)
    needed = targets.where("source_size > 0").select(
        "source_no",
        "source_size",
        wanted.alias("wanted"),
        blocks.alias("blocks"),
        (rounds * blocks + F.ceil((wanted - rounds * size) / block_words)).alias("needed"),
    )
    total = needed.agg(F.sum("needed")).first()[0] or 0
    upto = F.sum("needed").over(Window.orderBy("source_no")) / F.lit(max(total, 1))
    share = F.col("needed") / F.lit(max(total, 1))
    # The unit interval in 1,024 cells, so that points meet their source by equality of cells.
    cells = needed.withColumns({"high": upto, "low": upto - share}).select(
        "source_no", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * 1024), F.floor(F.col("high") * 1024))).alias("cell")
    )
    slot = F.col("slot")
    point = F.shiftright("slot", 20) * F.lit(_GOLDEN_HIGH) + slot.bitwiseAND(F.lit(2**20 - 1)) * F.lit(_GOLDEN)
    slots = targets.sparkSession.range(total).toDF("slot").withColumn("point", point - F.floor(point))
    drawn = (
        slots.withColumn("cell", F.floor(F.col("point") * 1024))
        .join(cells, "cell")
        .where("point >= low and point < high")
        .select("slot", "source_no", F.lit(1).alias("one"))
    )
    ranked = with_running_total(drawn, "source_no", F.shiftright("slot", 16), ["slot"], "one", "rank").drop("one")
    # A source whose points fall short of its target by a slot or so gets the missing ones at the end.
    short = (
        needed.join(drawn.groupBy("source_no").count(), "source_no", "left")
        .withColumn("count", F.coalesce("count", F.lit(0)))
        .where("count < needed")
        .select((F.lit(total) + F.col("source_no")).alias("slot"), "source_no", F.explode(F.sequence("count", F.col("needed") - 1)).alias("rank"))
    )
    placed = ranked.unionByName(short).join(needed, "source_no").where("rank < needed")
    start = F.col("block") * block_words
    taken = F.least(start + block_words, "source_size", F.col("wanted") - F.col("epoch") * F.col("source_size"))
    return placed.withColumns({"epoch": F.floor(F.col("rank") / F.col("blocks")), "block": F.col("rank") % F.col("blocks")}).select(
        "slot", "source_no", "epoch", "block", start.alias("start"), taken.alias("end")
    )


def mix_sources(
    documents: DataFrame, block_words: int = BLOCK_WORDS, carry: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """The mix, and what it takes of each document.

    The mix has ``(slot, epoch, source, doc_id, first_word, n_words)`` for every piece of a document,
    to be read in the order of slots. The second table has ``(doc_id, size, source_size, target,
    taken)`` for every row of ``documents``, where ``size`` counts words and ``taken`` the words of all
    pieces. The shuffle depends on ids, and for documents without one on texts, so reruns agree. A null
    text has no words, documents without a source form a source, and repeated rows are documents of
    their own. The second table also returns the columns named in ``carry``; others are not read.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(documents.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash"), *carry), "mix-sizes")
    targets = written(source_targets(sized), "mix-targets")
    numbered = sized.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    shuffled = numbered.withColumn("drawn", F.xxhash64(F.lit(17), F.coalesce("doc_id", "text_hash")))
    stream = with_running_total(
        shuffled, "source_no", F.shiftrightunsigned("drawn", 52), ["drawn", "doc_id", "size", "text_hash"], "size", "offset"
    )
    stream = written(stream.drop("drawn", "text_hash"), "mix-stream")

    first, last = F.floor(F.col("offset") / block_words), F.floor((F.col("offset") + F.col("size") - 1) / block_words)
    parts = stream.where("size > 0").select("source_no", "source", "doc_id", "offset", "size", F.explode(F.sequence(first, last)).alias("block"))
    start, end = F.greatest("start", "offset"), F.least("end", F.col("offset") + F.col("size"))
    pieces = (
        parts.join(_schedule(targets, block_words), ["source_no", "block"])
        .where(start < end)
        .select(
            "slot", "epoch", "source_no", "source", "doc_id", "offset", (start - F.col("offset")).alias("first_word"), (end - start).alias("n_words")
        )
    )
    taken = pieces.groupBy("source_no", "offset").agg(F.sum("n_words").alias("taken"))
    summary = stream.join(taken, ["source_no", "offset"], "left").select(
        "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken"), *carry
    )
    return pieces.drop("source_no", "offset"), summary


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(read_table(spark, folder, "documents"))[1]
