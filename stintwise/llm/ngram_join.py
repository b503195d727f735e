"""N-gram Jaccard join: documents that share at least 80% of their word shingles.

A document is the set of its distinct five-word shingles. Documents with equal sets become one
representative. The others meet in cells: a cell is a shingle that is among the 24 smallest
hashes of each of its documents. Hashes fall at random, so two sets with a Jaccard index of 0.8
or more share no such shingle with a probability of at most 0.2 ** 24, far below that of two
shingles having the same 64-bit hash.

Inside a cell, each set is a point: its shingles are hashed into groups, more for a larger set, and
the point holds the number in each group. The sum of the smaller coordinates of two points is at
least the overlap of their sets, so an R-tree over the points finds every pair that can reach the
threshold, and the surviving pairs are verified on the full sets. A passage that many documents
share fills a cell with them; such a cell is cut into chunks, and each task searches two of them. Two
sets that share many cells are returned from the first of them: a visitor carries the cells just before
this one, and a pair that shares one of those was found there.

Large groups of near copies never become all their pairs: each document is first verified
against the smallest document of each of its cells, and the trees then search only for pairs
that those links have not already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.components import connected_components
from stintwise.llm.sets import packed_set, reaches, verified
from stintwise.llm.tables import read_table, written
from stintwise.llm.words import mixed, shingle_set, words_by_text

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SIGNATURE = 24
# Groups of a set's shingles, a power of two. With about 25 shingles in a group, unrelated sets seem to overlap
# enough, so a group has 8 until a point would take more than 8 KB.
LEAST_GROUPS, MOST_GROUPS = 64, 4096
GROUP_SHINGLES = 8
LEAF = 32
CHUNK_ROWS = 1024
CELLS_CARRIED = 5
# Bytes of each shingle's hash that pairs are verified with: unlike shingles of a pair of sets with 1,000 each are
# taken for equal with a chance of 1 to 280 million.
HASH_BYTES = 6
# Pairs that a task holds before it returns them.
PAIR_ROWS = 100_000

_PROFILE = "n_shingles long, key_a long, key_b long, signature array<long>, counts binary"


def _long(x: np.ndarray) -> np.ndarray:
    return np.asarray(x, np.uint64).view(np.int64)


def group_counts(found: np.ndarray) -> bytes:
    """The number of shingles in each group of a set."""
    groups = min(MOST_GROUPS, max(LEAST_GROUPS, 1 << (len(found) // GROUP_SHINGLES).bit_length()))
    groups = max(groups, 1 << (len(found) >> 15).bit_length())  # so that counts fit in 16 bits
    return np.bincount(found & np.uint64(groups - 1), minlength=groups).astype("<u2").tobytes()


def _set_key(found: np.ndarray) -> np.uint64:
    return mixed(found + np.uint64(1)).sum(dtype=np.uint64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, xors, low, counts = [], [], [], [], []
        for _, _, words in words_by_text(batch.column("text").to_pylist(), lower=True):
            found = shingle_set(words, SHINGLE_WORDS)
            sizes.append(len(found))
            sums.append(_set_key(found))
            xors.append(np.bitwise_xor.reduce(mixed(found), initial=np.uint64(0)))
            low.append(found[:SIGNATURE])
            counts.append(group_counts(found))
        if sizes:
            ends = np.cumsum([0, *map(len, low)]).astype(np.int32)
            signature = pa.ListArray.from_arrays(ends, pa.array(_long(np.concatenate(low))))
            carried = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [
                    *map(batch.column, carried),
                    pa.array(sizes, pa.int64()),
                    pa.array(_long(sums)),
                    pa.array(_long(xors)),
                    signature,
                    pa.array(counts, pa.binary()),
                ],
                [*carried, "n_shingles", "key_a", "key_b", "signature", "counts"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(words, SHINGLE_WORDS) for _, _, words in words_by_text(batch.column("text").to_pylist(), lower=True)]
        keys = _long(np.array([_set_key(x) for x in found], np.uint64))
        data = pa.array([packed_set(x, HASH_BYTES) for x in found], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(keys), data], ["set_id", "shingles"])


class CountTree:
    """An R-tree over count vectors, packed bottom-up from points in the order of their totals.

    A box keeps the largest count of each group and the smallest total below it, which bound the
    overlap and the threshold of every pair with a point inside.
    """

    def __init__(self, points: np.ndarray):
        self.totals = points.sum(1)
        self.order = np.argsort(self.totals, kind="stable")
        self.levels = [(points[self.order], self.totals[self.order])]
        while len(self.levels[-1][0]) > LEAF:
            top, least = self.levels[-1]
            cuts = np.arange(0, len(top), LEAF)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: np.ndarray) -> np.ndarray:
        """Indices of all points that may reach the threshold with ``point``."""
        at = np.arange(len(self.levels[-1][0]))
        total = point.sum()
        for depth in range(len(self.levels) - 1, -1, -1):
            top, least = self.levels[depth]
            overlap = np.minimum(top[at], point).sum(1)
            at = at[reaches(overlap, total, least[at], MIN_PERCENT)]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def count_points(counts: list[bytes]) -> np.ndarray:
    """One row for each set; sets with more groups than others have them added up to as many."""
    width = min(map(len, counts)) // 2
    rows = np.frombuffer(b"".join(counts), "<u2").reshape(-1, width).astype(np.int32)
    folds = np.array([len(x) // 2 // width for x in counts])
    return rows if len(rows) == len(counts) else np.add.reduceat(rows, np.cumsum(folds) - folds)


def _cells_before(lists: list[np.ndarray]) -> np.ndarray:
    """One row for each set, filled up with 0."""
    rows = np.zeros((len(lists), CELLS_CARRIED), np.int64)
    for row, cells in zip(rows, lists):
        row[: len(cells)] = cells
    return rows


def _cell_pairs(
    ids: np.ndarray, parts: np.ndarray, home: np.ndarray, counts: np.ndarray, before: np.ndarray, second: np.ndarray | None
) -> Iterator[np.ndarray]:
    """Pairs that may reach the threshold, lie in different components, and share none of the cells just ``before``.

    They lie within one chunk, or have one end in each of two if ``second`` marks the rows of the other.
    """
    held = np.arange(len(ids)) if second is None else np.flatnonzero(second)
    seekers = np.flatnonzero(home if second is None else ~second)
    if not len(held) or not len(seekers):
        return
    tree = CountTree(counts[held])
    for i in seekers:
        near = held[tree.search(counts[i])]
        once = ~home[near] | (ids[near] < ids[i]) if second is None else home[near] | home[i]
        near = near[(parts[near] != parts[i]) & once]
        if len(near):
            near = near[~np.isin(before[near], before[i][before[i] != 0]).any(1)]
        if len(near):
            yield np.stack((np.minimum(ids[near], ids[i]), np.maximum(ids[near], ids[i])), 1)


def _search_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search the chunks of a partition, whose rows come sorted by cell, band and chunks."""
    group = ["cell", "band", "low", "high"]

    def pairs(cells: pd.DataFrame) -> Iterator[np.ndarray]:
        ids, parts, home, chunk, low, high = (cells[c].to_numpy() for c in ("set_id", "component_id", "home", "chunk", "low", "high"))
        keys, counts, before = cells[group].to_numpy(), cells["counts"].tolist(), _cells_before(cells["before"].tolist())
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(cells)]
        for i, j in zip(cuts, cuts[1:]):
            if j - i > 1:
                second = chunk[i:j] == high[i] if low[i] < high[i] else None
                yield from _cell_pairs(ids[i:j], parts[i:j], home[i:j], count_points(counts[i:j]), before[i:j], second)

    def whole() -> Iterator[pd.DataFrame]:
        held, key = [], None
        for batch in batches:
            if not len(batch):
                continue
            last = (batch[group] == batch[group].iloc[-1]).all(axis=1).to_numpy()
            if not last.all() or tuple(batch[group].iloc[-1]) != key:
                # Rows of the group held so far may go on in this batch, up to where its last group begins.
                yield pd.concat([*held, batch[~last]], ignore_index=True)
                held, key = [], tuple(batch[group].iloc[-1])
            held.append(batch[last])
        if held:
            yield pd.concat(held, ignore_index=True)

    found, n = [], 0
    for cells in whole():
        for some in pairs(cells):
            found.append(some)
            n += len(some)
            if n >= PAIR_ROWS:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])
                found, n = [], 0
    if found:
        yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def in_chunks(visits: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Deal the rows of each ``(cell, band)`` to chunks of about ``chunk_rows``, and each chunk to its pairs.

    Adds ``chunk`` and the pair ``low`` and ``high`` of chunks to be searched together. Every two rows of a
    band meet in the pair of their chunks.
    """
    crowded = visits.groupBy("cell", "band").agg(F.ceil(F.count("*") / chunk_rows).alias("chunks")).where("chunks > 1")
    dealt = visits.join(crowded, ["cell", "band"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64("set_id"), "chunks"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    return paired.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("chunks", "other")


def near_duplicate_groups(
    documents: DataFrame, chunk_rows: int = CHUNK_ROWS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached by links, the document itself
    included. A text without words, or null, has an empty set and links with nothing. Rows that
    repeat a ``doc_id`` are each returned with the group of their own text. A document without an
    id has no component. Columns named in ``carry`` are returned as they are, others are not read.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    carried = documents.select("doc_id", F.col("text").cast("binary").alias("text"), *carry)
    schema = StructType([*documents.select("doc_id", *carry).schema, *StructType.fromDDL(_PROFILE)])
    profiles = written(carried.mapInArrow(_profiles, schema), "ngram-profiles")

    same = ["n_shingles", "key_a", "key_b"]
    points = written(
        profiles.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.min_by(F.struct("signature", "counts"), "doc_id").alias("point"))
        .select(F.col("key_a").alias("set_id"), "first_id", *same, "point.*"),
        "ngram-points",
    )
    postings = points.select("set_id", "first_id", "n_shingles", F.explode("signature").alias("cell"))
    cells = (
        postings.groupBy("cell")
        .agg(F.min(F.struct("first_id", "set_id", "n_shingles")).alias("hub"), F.count("*").alias("size"))
        .where("size > 1")
        .select("cell", F.col("hub.set_id").alias("hub"), F.col("hub.n_shingles").alias("hub_size"))
    )
    members = written(postings.join(cells, "cell"), "ngram-cells")

    # A document id may come with several texts, so sets are known by a key of their own.
    candidates = points.join(members.select("set_id").distinct(), "set_id").select(F.col("first_id").alias("doc_id")).distinct()
    sets = written(texts.join(candidates, "doc_id").mapInArrow(_sets, "set_id long, shingles binary"), "ngram-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        with_a = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        with_both = with_a.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        return verified(with_both, MIN_PERCENT, HASH_BYTES)

    to_hubs = members.where(
        f"set_id <> hub and 100 * least(n_shingles, hub_size) >= {MIN_PERCENT} * greatest(n_shingles, hub_size)"
    )
    links = written(linked(to_hubs.select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()), "ngram-links")
    groups = connected_components(links)

    placed = members.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "cell", "set_id", "n_shingles", F.coalesce("component_id", "set_id").alias("component_id")
    )
    open_cells = (
        placed.groupBy("cell").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi")).where("lo < hi")
    )
    # Sets that reach the threshold differ in size by a quarter at most: they share a band of sizes or are in
    # neighbouring ones, so each document also visits the next band.
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100 / MIN_PERCENT + 1e-9))).cast("long")
    visits = F.explode(F.array(F.struct(band.alias("band"), F.lit(True).alias("home")), F.struct((band + 1).alias("band"), F.lit(False).alias("home"))))
    visited = written(
        placed.join(open_cells.select("cell"), "cell", "left_semi")
        .select("cell", "set_id", "component_id", visits.alias("visit"))
        .select("cell", "visit.band", "set_id", "component_id", "visit.home"),
        "ngram-visits",
    )
    place = F.array_position("signature", F.col("cell")).cast("int")
    searched = (
        in_chunks(visited, chunk_rows)
        .join(points.select("set_id", "counts", "signature"), "set_id")
        .withColumn("before", F.slice("signature", F.greatest(place - CELLS_CARRIED, F.lit(1)), F.least(place - 1, F.lit(CELLS_CARRIED))))
        .drop("signature")
        .repartition("cell", "band", "low", "high")
        .sortWithinPartitions("cell", "band", "low", "high")
        .mapInPandas(_search_cells, "a long, b long")
        .distinct()
    )
    groups = connected_components(groups.toDF("a", "b").union(linked(searched)))

    linked_sets = points.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        *same, "first_id", F.coalesce("component_id", "set_id").alias("component")
    )
    smallest = linked_sets.groupBy("component").agg(F.min("first_id").alias("set_component"))
    of_set = linked_sets.join(smallest, "component").select(*same, "set_component")
    return profiles.join(of_set, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("set_component", "doc_id")).alias("component_id"),
        *carry,
    )


def ngram_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
