"""Spelling variant grouping: words that differ by one letter, found through grams of variable length.

A word is cut into overlapping grams of two to four letters. A dictionary counts how many words hold each
gram, and only a gram that many words hold has longer ones in the dictionary; at each place a word takes
the longest gram that the dictionary has, unless the gram before it covers that one.

One edit can change only the grams near it: those that hold the edited letter, those that could have
grown across it, and those that a gram across it could cover. All others stand in both words, at the same
distance from the start or from the end. So each word is listed once for every place an edit may have,
under the grams that such an edit leaves alone, and two words one edit apart meet in the list of that edit.
The lists of single grams are thus merged before any pair is made, which keeps them short however many
words share a gram. The pairs that meet are verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.tables import written
from stintwise.llm.words import mixed

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
# A word's form occurs at least so many times as often as the word.
FORM_RATIO = 10
SHORT_GRAM, LONG_GRAM = 2, 4
# The dictionary holds at most so many grams, those whose shorter gram most words hold.
DICTIONARY_GRAMS = 100_000
# A gram has longer ones in the dictionary if so many words hold it.
COMMON_WORDS = 50
# A word stands in at most so many lists for each length it may be compared at.
MOST_LISTS = 32
# Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000

# Lower-case letters from a to z, and the Latin-1 letters from 0xC0 on.
_LETTERS = "a-zÀ-ÿ"
_BASE = 1 << 8


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Longer runs are cut to size afterwards; runs of fewer letters are no words.
    runs = re.compile(f"[{_LETTERS}]{{{LEAST_LETTERS},}}")
    counts: Counter[str] = Counter()

    def held() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([*counts.keys()], pa.string()), pa.array([*counts.values()], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            if text:
                counts.update(runs.findall(text.lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield held()
                counts.clear()
    yield held()


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, n)``: the words of at least seven letters in all texts, A to Z in lower case, that occur twice or more.

    A word is an unbroken run of the letters a to z and U+00C0 to U+00FF. A null text has none.
    """
    texts = documents.select(F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= LEAST_OCCURRENCES)


def _letters(words: list[str]) -> np.ndarray:
    """One row of letters for each of some words of the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.int64)


def _codes(letters: np.ndarray, length: int) -> np.ndarray:
    """The number of the gram of ``length`` letters at every place; grams of different length differ."""
    n = letters.shape[1] - length + 1
    codes = np.zeros((len(letters), n), np.int64)
    for i in range(length):
        codes = codes * _BASE + letters[:, i : i + n]
    return codes


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, _letters([words[i] for i in at])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words that hold each gram, the same word once."""
    for batch in batches:
        found = []
        for _, letters in _by_length(batch.column("word").to_pylist()):
            for length in range(SHORT_GRAM, LONG_GRAM + 1):
                codes = np.sort(_codes(letters, length), 1)
                fresh = np.ones(codes.shape, bool)
                fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
                found.append(codes[fresh])
        if found:
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])


def gram_dictionary(words: DataFrame) -> np.ndarray:
    """The sorted numbers of the grams of three and four letters whose shorter gram is common."""
    counts = written(words.mapInArrow(_gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    longer = counts.where(F.col("gram") >= _BASE**SHORT_GRAM).select("gram", F.floor(F.col("gram") / _BASE).alias("shorter"))
    common = counts.where(F.col("n") >= COMMON_WORDS).select(F.col("gram").alias("shorter"), "n")
    kept = longer.join(common, "shorter").orderBy(F.desc("n"), "gram").limit(DICTIONARY_GRAMS)
    return np.sort(kept.toPandas()["gram"].to_numpy(np.int64))


def gram_ends(letters: np.ndarray, dictionary: np.ndarray, longest: int) -> np.ndarray:
    """For every place of some words of the same length, where the gram that starts there ends; 0 if none does."""
    n, length = letters.shape
    ends = np.zeros((n, length), np.int64)
    ends[:, : length - SHORT_GRAM + 1] = np.arange(SHORT_GRAM, length + 1)
    reached = np.ones((n, length), bool)
    for size in range(SHORT_GRAM + 1, longest + 1):
        codes = _codes(letters, size)
        at = np.minimum(np.searchsorted(dictionary, codes), max(0, len(dictionary) - 1))
        # A gram counts only with the shorter ones that it starts with.
        reached = reached[:, : codes.shape[1]] & (dictionary[at] == codes if len(dictionary) else False)
        ends[:, : codes.shape[1]][reached] += 1
    covered = np.maximum.accumulate(ends, 1)
    ends[:, 1:][ends[:, 1:] <= covered[:, :-1]] = 0
    return ends


def edit_keys(letters: np.ndarray, dictionary: np.ndarray, shorter: int) -> np.ndarray:
    """For every edit, the hash of the grams that it leaves alone, for some words of the same length.

    ``shorter`` is the length that a pair's words have in common once the edit is undone. Words of that length
    have gained a letter between two places, or at an end; words of one letter more have lost or changed
    one. The longest gram is such that at least one always stands clear of the edit. In long words, edits next to
    each other share a key.
    """
    n, length = letters.shape
    longest = max(SHORT_GRAM, min(LONG_GRAM, (shorter - 1) // 2))
    ends = gram_ends(letters, dictionary, longest)
    starts = np.arange(length)
    grams = np.zeros((n, length), np.uint64)
    for i in range(longest):  # the letters of each gram
        inside = np.minimum(starts + i, length - 1)
        grams = grams * np.uint64(_BASE) + np.where(starts + i < ends, letters[:, inside], 0).astype(np.uint64)
    from_start = np.where(ends > 0, mixed(grams + mixed(1 + starts.astype(np.uint64))), np.uint64(0))
    from_end = np.where(ends > 0, mixed(grams + mixed(np.uint64(1 << 40) + (length - starts).astype(np.uint64))), np.uint64(0))
    before = np.zeros((n, length + 1), np.uint64)
    np.cumsum(from_start, 1, out=before[:, 1:], dtype=np.uint64)
    until = np.zeros((n, length + 1), np.uint64)  # sums over the grams that end by each place
    np.put_along_axis(until, ends, from_end, 1)
    np.cumsum(until, 1, out=until, dtype=np.uint64)
    first = np.arange(0, shorter + 1, -(-(shorter + 1) // MOST_LISTS))
    last = np.append(first[1:], shorter + 1) - 1
    left = before[:, np.maximum(0, first - longest + 1)]
    right = until[:, -1:] - until[:, np.minimum(length, last + longest - (length == shorter))]
    return mixed(left + right + np.uint64(shorter))


def _lists(words: DataFrame, dictionary: np.ndarray) -> DataFrame:
    """A row for each word and distinct edit; ``lost`` tells whether the edit is a letter too many or changed."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, letters in _by_length(batch.column("word").to_pylist()):
                length = letters.shape[1]
                for lost, shorter in ((True, length - 1), (False, length)):
                    keys = np.sort(edit_keys(letters, dictionary, shorter), 1)
                    fresh = np.ones(keys.shape, bool)
                    fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
                    rows = pa.array(np.repeat(at, fresh.sum(1)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[fresh].view(np.int64)), pa.array(np.full(len(rows), lost)), batch.column("word").take(rows), batch.column("n").take(rows)],
                        ["key", "lost", "word", "n"],
                    )

    return words.mapInArrow(post, "key long, lost boolean, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two of the distinct words ``(word, n)`` that differ by one letter, both ways round.

    One letter is inserted, deleted or replaced. Words have at least seven letters, all below U+0100.
    """
    lists = written(_lists(words, gram_dictionary(words)), "word-lists")
    ones = lists.where("lost").select("key", "word", "n")
    others = lists.select("key", F.col("lost").alias("near_lost"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Two words that both lost a letter meet twice; one order is enough.
    once = ~F.col("near_lost") | (F.col("word") < F.col("near"))
    pairs = ones.join(others, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()
    pairs = written(pairs, "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to ``(word, form)``: the last word reached by following forms, the word itself without one.

    Every step doubles the distance followed. Forms must not lead back to a word, and here they can't: each
    occurs more often than the word before it.
    """
    roots = written(forms.withColumn("root", F.coalesce("form", "word")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next")).where("root <> _next")
        if not further.join(roots.where("root <> word").select("root"), "root", "left_semi").limit(1).count():
            return roots
        roots = written(roots.join(further, "root", "left").withColumn("root", F.coalesce("_next", "root")).drop("_next"), "word-roots")


def spelling_variants(documents: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word of :func:`count_words`.

    ``n_near`` counts the words one letter away. The most frequent of them (ties: the first in code-point
    order) is the word's ``form`` if it occurs at least ``form_ratio`` times as often; ``root`` is where
    following the forms ends. Only the column ``text`` is read. Repeated rows count each; without any words the result is empty.
    """
    words = written(count_words(documents), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    counted = words.join(near, "word", "left")
    has_form = -F.col("best.less") >= form_ratio * F.col("n")
    formed = counted.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n"),
    )
    return with_roots(formed).select("word", "n", "n_near", "form", "form_n", "root")
