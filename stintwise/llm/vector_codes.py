"""Vector code compression: each part of a vector becomes the number of the nearest entry of a small codebook.

Vectors are rounded to integers and cut into equal parts, and each position has a codebook of its own,
fitted by repeatedly assigning all parts to their nearest entries and moving each entry to the mean of its
parts. All distances and means are integers, so the result doesn't depend on how the rows are spread.

From one assignment to the next, a part keeps its closest entries in order, a lower bound for the distance
to each, and one outer bound for all entries further away. When entries move, the bounds shrink by as much
as their entries have moved. Most parts are then certain to keep their entry; the others are compared
exactly with the entries kept, or with the whole codebook where even the outer bound is too low. How many
entries are kept follows from how many the last assignment needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.tables import read_table, written
from stintwise.llm.vectors import matrix, usable

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Entries that each part keeps at first, and at least.
MOST_KEPT, LEAST_KEPT = 8, 2
# Of all parts, so many may need the whole codebook when the number of entries kept is lowered.
SEARCHED_SHARE = 0.01
# Integer components are cut off here, so that no distance or sum overflows.
LARGEST = 1 << 27

# What a part without further entries has as the distance to them.
NO_ENTRY = 60_000


def search_all(parts: np.ndarray, which: np.ndarray, books: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare parts with their whole codebooks: the ``kept`` closest entries, bounds, and squared distances.

    ``which`` is the codebook of each part. Of equally close entries the one with the lower number comes first.
    The bounds belong to the second and later entries kept; the last one is that of all others.
    """
    near, squares = np.zeros((len(parts), kept + 1), np.int64), np.full((len(parts), kept + 1), NO_ENTRY**2)
    for part, book in enumerate(books):
        at = np.flatnonzero(which == part)
        distances = np.zeros((len(at), len(book)), np.int64)
        for place in range(book.shape[1]):
            distances += (parts[at, place, None] - book[:, place]) ** 2
        order = np.argsort(distances, axis=1, kind="stable")[:, : kept + 1]
        near[at, : order.shape[1]], squares[at, : order.shape[1]] = order, np.take_along_axis(distances, order, 1)
    return near[:, :kept], np.sqrt(squares[:, 1:]), squares[:, 0]


def search_open(
    parts: np.ndarray, which: np.ndarray, books: np.ndarray, near: np.ndarray, bounds: np.ndarray, drift: np.ndarray, kept: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`search_all` returns, after all entries have moved by ``drift``, for parts that know their closest ones.

    Only parts whose bounds leave the nearest entry open are compared with more than their own. Also returns how
    many bounds were too low to settle each part; all of them mean that its whole codebook was searched.
    """
    near, bounds = near.astype(np.int64), bounds.astype(np.float64)
    bounds[:, :-1] -= drift[which[:, None], near[:, 1:]]
    bounds[:, -1] -= drift.max(1)[which]
    bounds = np.minimum.accumulate(bounds[:, ::-1], 1)[:, ::-1]  # ordered: each now holds for all entries after it
    gaps = parts - books[which, near[:, 0]]
    squares = (gaps * gaps).sum(1)
    too_low = (bounds <= np.sqrt(squares)[:, None] * (1 + 1e-9)).sum(1)
    everything = too_low == bounds.shape[1]
    some = np.flatnonzero((too_low > 0) & ~everything)
    gaps = parts[some, None, :] - books[which[some, None], near[some]]
    compared = (gaps * gaps).sum(2)
    order = np.lexsort((near[some], compared), axis=1)
    near[some], compared = np.take_along_axis(near[some], order, 1), np.take_along_axis(compared, order, 1)
    squares[some] = compared[:, 0]
    bounds[some, :-1] = np.sqrt(compared[:, 1:])
    # Entries no longer kept join those beyond the last bound.
    near, bounds = near[:, :kept], np.concatenate((bounds[:, : kept - 1], bounds[:, kept - 1 :].min(1, keepdims=True)), 1)
    near[everything], bounds[everything], squares[everything] = search_all(parts[everything], which[everything], books, kept)
    return near, bounds, squares, too_low


def _half(bounds: np.ndarray) -> np.ndarray:
    """Bounds in half precision, none of them raised."""
    return (np.clip(bounds, 0, NO_ENTRY) * (1 - 2**-10)).astype("<f2")


def _moved(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codebooks with every entry at the mean of its parts, rounded down, and how many parts needed how many bounds."""
    n_parts, n_entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((n_parts * n_entries, width), np.int64), np.zeros(n_parts * n_entries, np.int64)
        needed = np.zeros(256, np.int64)
        for batch in batches:
            if len(batch):
                parts = np.frombuffer(b"".join(batch.column("parts").to_pylist()), "<i4").reshape(-1, width)
                near = np.frombuffer(b"".join(batch.column("near").to_pylist()), np.uint8).reshape(len(parts), -1)
                slot = np.arange(len(parts)) % n_parts * n_entries + near[:, 0]
                np.add.at(totals, slot, parts)
                counts += np.bincount(slot, minlength=len(counts))
                needed += np.bincount(np.frombuffer(b"".join(batch.column("too_low").to_pylist()), np.uint8), minlength=256)
        # One row for each component of an entry, then one for each number of bounds.
        slots = np.concatenate((np.arange(totals.size), -1 - np.arange(256)))
        total, n = np.concatenate((totals.ravel(), needed)), np.concatenate((np.repeat(counts, width), needed))
        used = n > 0
        yield pa.RecordBatch.from_arrays([pa.array(slots[used]), pa.array(total[used]), pa.array(n[used])], ["slot", "total", "n"])

    summed = state.mapInArrow(sums, "slot long, total long, n long").groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    table = summed.toPandas()  # a row for each component of the codebooks, and one for each number of bounds
    moved, needed = books.reshape(-1).copy(), np.zeros(256, np.int64)
    means, bounds = table[table["slot"] >= 0], table[table["slot"] < 0]
    moved[means["slot"]] = means["total"] // means["n"]
    needed[-1 - bounds["slot"]] = bounds["n"]
    return moved.reshape(books.shape), needed


def entries_to_keep(needed: np.ndarray, kept: int) -> int:
    """The fewest entries that would have settled nearly all parts, given how many bounds of ``kept`` were too low."""
    searched = needed[: kept + 1][::-1].cumsum()[::-1]  # parts with at least so many bounds too low
    enough = [b for b in range(LEAST_KEPT, kept) if searched[b] <= SEARCHED_SHARE * needed.sum()]
    return min(enough, default=kept)


def compress_vectors(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE, carry: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, code, error)`` for every usable vector, and the codebooks as ``[part, entry, place]``.

    A component x becomes ``floor(scale * x)``. The codebooks start as the parts of the vectors with the smallest
    ids and are moved ``rounds`` times, entries without parts excepted. ``code`` has two hex digits for each
    part and ``error`` is the sum of the squared distances to the final entries. Of equally close entries the
    one with the lower number counts.

    Vectors that are null or hold null or non-finite components are left out. Shorter vectors are continued with zeros, also
    up to a multiple of ``parts``. Rows that repeat an id, or have none, are coded each; those without one
    come last in the first codebooks. With fewer vectors than ``entries`` the codebooks are smaller.
    Columns named in ``carry`` are returned as they are, others are not read.
    """
    if entries > 256 or rounds < 1:
        raise ValueError("a codebook has at most 256 entries, and is moved at least once")
    valid = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("_vector"), *carry).where(usable("_vector"))
    longest = valid.agg(F.max(F.size("_vector"))).first()[0] or 1
    width = -(-max(longest, 1) // parts)
    kept_columns = ["vec_id", *carry]
    carried = valid.select(*kept_columns).schema

    def whole(vectors: np.ndarray) -> np.ndarray:
        """A row for each part of each vector."""
        rounded = np.clip(np.floor(scale * vectors), -LARGEST, LARGEST).astype(np.int64)
        return np.pad(rounded, ((0, 0), (0, parts * width - rounded.shape[1]))).reshape(-1, width)

    first = matrix(valid.orderBy(F.col("vec_id").asc_nulls_last(), "_vector").limit(entries).toPandas()["_vector"])
    if not len(first):
        return valid.select(*kept_columns, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, width), np.int64)
    books = whole(first).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    kept = MOST_KEPT

    def packed(rows: np.ndarray, kind: str) -> pa.Array:
        """One value for each vector, holding the rows of its parts."""
        data = np.ascontiguousarray(rows, kind).tobytes()
        size = len(data) * parts // len(rows)
        return pa.array([data[i : i + size] for i in range(0, len(data), size)], pa.binary())

    def unpacked(batch: pa.RecordBatch, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(len(batch) * parts, -1)

    def state(batch: pa.RecordBatch, rows: np.ndarray, near: np.ndarray, bounds: np.ndarray, too_low: np.ndarray) -> pa.RecordBatch:
        columns = [packed(rows, "<i4"), packed(near, "u1"), packed(_half(bounds), "<f2"), packed(too_low, "u1")]
        return pa.RecordBatch.from_arrays([*map(batch.column, kept_columns), *columns], [*kept_columns, "parts", "near", "bounds", "too_low"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = whole(matrix(batch.column("_vector").to_pylist()))
                which = np.arange(len(rows)) % parts
                near, bounds, _ = search_all(rows, which, books, kept)
                yield state(batch, rows, near, bounds, np.zeros(len(rows)))

    def again(old: np.ndarray, new: np.ndarray, kept: int, last: bool):
        """The next assignment; the last one returns codes and errors."""
        drift = np.sqrt(((new - old).astype(float) ** 2).sum(2)) * (1 + 1e-9)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                rows = unpacked(batch, "parts", "<i4").astype(np.int64)
                which = np.arange(len(rows)) % parts
                near, bounds = unpacked(batch, "near", "u1"), unpacked(batch, "bounds", "<f2")
                near, bounds, squares, too_low = search_open(rows, which, new, near, bounds, drift, kept)
                if not last:
                    yield state(batch, rows, near, bounds, too_low)
                    continue
                codes = near[:, 0].astype(np.uint8).tobytes().hex()
                codes = pa.array([codes[i : i + 2 * parts] for i in range(0, len(codes), 2 * parts)], pa.string())
                errors = pa.array(squares.reshape(-1, parts).sum(1))
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept_columns), codes, errors], [*kept_columns, "code", "error"])

        return assign

    kept_state = StructType([*carried, *StructType.fromDDL("parts binary, near binary, bounds binary, too_low binary")])
    result = StructType([*carried, *StructType.fromDDL("code string, error long")])
    assigned = written(valid.mapInArrow(start, kept_state), "vector-codes")
    for n in range(1, rounds + 1):
        moved, too_low = _moved(assigned, books)
        if n > 1:
            kept = entries_to_keep(too_low, kept)
        assign = again(books, moved, kept, n == rounds)
        assigned = written(assigned.mapInArrow(assign, result if n == rounds else kept_state), "vector-codes")
        books = moved
    return assigned, books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings, the error of each label, and a hash of the codebooks."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"), carry=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
