"""Substring dedup: passages that an earlier document already holds, by relative Lempel-Ziv parsing.

The reference of a document is every document with a smaller id. Its index holds phrases, the
windows of 13 consecutive words, in blocks dealt by phrase hash over the cluster; each block
answers which documents come after the first holder of a phrase. A document is then parsed
greedily: a factor is a longest run of successive phrases found in the index, the phrases that
straddle two factors are looked up like all others, and the words of all factors go.

Most text is unique and should not enter the index. Each phrase therefore names one anchor, its
five-word gram with the smallest hash. Equal phrases name equal anchors, so a phrase whose anchor
occurs in one document only cannot repeat. Anchors are about a fifth of all positions.

A passage may be in a third of all documents. Each task settles the repeats among its own
documents, and sends one document for each hash on to the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.llm.tables import read_table, with_base
from stintwise.llm.words import hash_windows, mixed, words_by_text

PHRASE_WORDS = 13
ANCHOR_WORDS = 5

# Places that a task holds before it settles the repeats among them.
HELD_PLACES = 1 << 21

_HELD = "key long, doc_id long, at long, repeated boolean"


def phrase_anchors(words: np.ndarray) -> np.ndarray:
    """For each phrase of a text, the position of its anchor: the leftmost smallest gram inside it."""
    grams = hash_windows(words, ANCHOR_WORDS)
    n = len(words) - PHRASE_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, least = np.zeros(n, np.int64), grams[:n].copy()
    for shift in range(1, PHRASE_WORDS - ANCHOR_WORDS + 1):
        here = grams[shift : shift + n]
        smaller = here < least
        best[smaller], least[smaller] = shift, here[smaller]
    return best + np.arange(n)


def _settled(held: list[tuple], earlier_only: bool) -> Iterator[pa.RecordBatch]:
    """Mark what repeats among documents held by one task; leave one document for each hash to ask elsewhere.

    With ``earlier_only`` a row repeats if a smaller document holds its hash, else if any other does.
    A row that is settled gets a key of its own, so it meets no one.
    """
    if not held:
        return
    keys, docs, at = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((docs, keys))
    keys, docs, at = keys[order], docs[order], at[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    group = np.repeat(np.arange(len(starts)), np.diff([*starts, len(keys)]))
    later = docs != docs[starts][group]
    repeated = later if earlier_only else np.logical_or.reduceat(later, starts)[group]
    keys = np.where(later, mixed(keys + docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), keys).view(np.int64)
    for i in range(0, len(keys), 100_000):
        part = slice(i, i + 100_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[part]), pa.array(docs[part]), pa.array(at[part]), pa.array(repeated[part])],
            ["key", "doc_id", "at", "repeated"],
        )


def _rows(hashes: np.ndarray, doc_id: int, places: np.ndarray) -> tuple:
    return hashes, np.full(len(places), doc_id, np.int64), places


def _in_slices(rows: Iterator[tuple], earlier_only: bool) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[0])
        if n >= HELD_PLACES:
            yield from _settled(held, earlier_only)
            held, n = [], 0
    yield from _settled(held, earlier_only)


def _own_places(found: pa.ListScalar, base: int, n_words: int) -> np.ndarray:
    """The places found in this text, without those of other texts under its id."""
    places = found.values.to_numpy() - base
    return places[(places >= 0) & (places < n_words)]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        ids, bases = batch.column("doc_id").to_pylist(), batch.column("base").to_pylist()
        for i, _, words in words_by_text(batch.column("text").to_pylist()):
            if ids[i] is not None and len(words) >= PHRASE_WORDS:
                at = np.unique(phrase_anchors(words))
                yield _rows(hash_windows(words, ANCHOR_WORDS)[at], ids[i], bases[i] + at)


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        ids, bases, found = batch.column("doc_id").to_pylist(), batch.column("base").to_pylist(), batch.column("found")
        for i, _, words in words_by_text(batch.column("text").to_pylist()):
            if found[i].is_valid:
                shared = np.zeros(len(words), bool)
                shared[_own_places(found[i], bases[i], len(words))] = True
                at = np.flatnonzero(shared[phrase_anchors(words)])
                yield _rows(hash_windows(words, PHRASE_WORDS)[at], ids[i], bases[i] + at)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _in_slices(_anchor_rows(batches), earlier_only=False)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _in_slices(_phrase_rows(batches), earlier_only=True)


def factors(found: np.ndarray) -> list[tuple[int, int]]:
    """Word spans ``[start, end)`` of the factors, from the sorted positions of phrases in the reference."""
    if not len(found):
        return []
    breaks = np.flatnonzero(np.diff(found) > 1)
    starts, lasts = found[np.concatenate(([0], breaks + 1))], found[np.concatenate((breaks, [len(found) - 1]))]
    return list(zip(starts.tolist(), (lasts + PHRASE_WORDS).tolist()))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans, totals, removed = [], [], [], []
        for text, base, found in zip(batch.column("text").to_pylist(), batch.column("base").to_pylist(), batch.column("found")):
            words = (text or b"").split()
            own = factors(np.unique(_own_places(found, base, len(words)))) if found.is_valid else []
            keep = np.ones(len(words), bool)
            for start, end in own:
                keep[start:end] = False
            spans.append([{"start": s, "end": e} for s, e in own])
            totals.append(len(words))
            removed.append(int((~keep).sum()))
            texts.append(b" ".join(w for w, k in zip(words, keep.tolist()) if k) if own else b" ".join(words))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(totals, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(spans, span),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "factors", "kept_text"],
        )


def _located(texts: DataFrame, asked: Callable, repeats) -> DataFrame:
    """``texts`` with ``found``: the positions whose hash the rest of the corpus repeats, null if none."""
    key = Window.partitionBy("key")
    answered = texts.mapInArrow(asked, _HELD).withColumns({"lo": F.min("doc_id").over(key), "hi": F.max("doc_id").over(key)})
    return answered.where(F.col("repeated") | F.expr(repeats)).groupBy("doc_id").agg(F.collect_list("at").alias("found"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, factors, kept_text)`` for every document.

    Every word covered by a 13-word window that also starts in a document with a smaller id goes;
    windows are judged on the input. ``factors`` are the removed word spans and ``kept_text`` is
    the other words joined by one space. A null text has no words. Documents without an id are
    returned whole and are no reference; of an id with several texts, each loses
    only what smaller ids hold of it. Other columns are not read.
    """
    texts = with_base(documents)
    anchors = _located(texts, _anchors, "lo < hi")
    phrases = _located(texts.join(anchors, "doc_id", "left"), _phrases, "lo < doc_id")
    schema = "doc_id long, n_words long, n_removed long, factors array<struct<start int, end int>>, kept_text string"
    return texts.join(phrases, "doc_id", "left").mapInArrow(_parsed, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of the words that stay."""
    parsed = remove_repeated_passages(read_table(spark, folder, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
