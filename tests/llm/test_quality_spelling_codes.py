"""Quality scores on held-out labels, spelling variants and vector codes against brute force, odd rows included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from stintwise.llm import quality, spelling, vector_codes

DOCUMENT = "doc_id long, text string, score string, word int"
LABEL = "doc_id long, quality int, text string"


def prose(i: int) -> str:
    words = ["stone", "river", "lantern", "quiet", "harbour", "walked", "under", "morning", "letter", "window"]
    return " ".join(words[(i * 7 + k * (1 + i % 3)) % 10] for k in range(30)) + "."


# Made-up texts: ordinary prose, and prose spoilt by shouting or repetition.
def labelled_texts() -> list[tuple[int, str, int]]:
    good = [(i, prose(i), 1) for i in range(60)]
    shouted = [(100 + i, prose(i).upper().replace(" ", "!! "), 0) for i in range(20)]
    repeated = [(200 + i, " ".join([prose(i).split()[0] + str(i)] * 40), 0) for i in range(20)]
    return good + shouted + repeated


def test_quality_learns_from_labels_and_scores_odd_rows(spark):
    rows = labelled_texts()
    odd = [(900, "", "clash", 1), (901, None, None, None), (None, prose(3), None, 2), (0, prose(0), "again", 3), (902, prose(1) * 3000, None, 4)]
    documents = spark.createDataFrame([(i, t, "clash", 0) for i, t, _ in rows] + odd, DOCUMENT).repartition(5)
    labels = spark.createDataFrame([(i, q, None) for i, _, q in rows if i % 4] + [(None, 1, None), (900, None, None), (3, 1, None)], LABEL)
    model = quality.fit_quality(documents, labels)
    scored = quality.score_quality(documents, model, carry=("word",)).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in scored)
    by_id = {(r.doc_id, r.word): r for r in scored}
    assert all(by_id[i, 0].predicted == q for i, _, q in rows if i % 4 == 0)
    assert by_id[900, 1].score == by_id[901, None].score
    assert by_id[0, 0].score == by_id[0, 3].score


def test_quality_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "some text", "", 0)], DOCUMENT)
    none = spark.createDataFrame([], LABEL)
    assert quality.score_quality(documents, quality.fit_quality(documents, none)).first().score == pytest.approx(0.5)
    one_class = spark.createDataFrame([(1, 0, "")], LABEL)
    assert quality.score_quality(documents, quality.fit_quality(documents, one_class)).first().predicted == 0
    assert quality.score_quality(documents.limit(0), quality.fit_quality(documents.limit(0), one_class)).count() == 0


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = quality.quality_of_documents(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality is not null").collect()
    for label in (0, 1):
        right = [r.predicted == label for r in rows if r.quality == label]
        assert len(right) > 100 and np.mean(right) > 0.95


def test_descent_reaches_the_best_margin():
    """On two documents of one feature each, the hinge-loss model separates them by weights of 1 and -1."""
    weights, bias = quality.descend([np.array([0]), np.array([1])], np.array([1.0, -1.0]), np.array([2.0, -3.0]), passes=200)
    assert weights[0] + bias == pytest.approx(1, abs=1e-3) and -weights[1] + bias == pytest.approx(-1, abs=1e-3)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(texts: list[str | None]) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) >= 7}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    forms = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(word: str) -> str:
        while word in forms:
            word = forms[word]
        return word

    return {w: (n, len(near[w]), forms.get(w), counts.get(forms.get(w)), root(w)) for w, n in counts.items()}


def test_spelling_variants_against_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(3)
    syllables = ["an", "ba", "aa", "ing", "tion", "é", "ÿ", "th", "er"]
    words = {"".join(draw.choice(syllables, draw.integers(3, 8))) for _ in range(250)}
    words |= {w[:i] + w[i + 1 :] for w in [*words][:80] for i in (0, len(w) // 2, len(w) - 1)}
    words |= {w[:i] + "x" + w[i:] for w in [*words][:80] for i in (0, len(w) // 2, len(w))}
    texts = [f"{w}, " * int(draw.choice([1, 2, 3, 25, 300])) for w in sorted(words)]
    # A chain of forms, capitals that only A to Z lose, letters outside the range, and odd texts.
    texts += ["lanterns " * 2, "lantern " * 20, "Lanterne " * 200, "ÉCOLIERS écoliers " * 2, "bœufssss bœufssss", None, "", "x" * 70_000 + " " + "x" * 70_000]
    documents = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCUMENT).repartition(4)
    want = brute_variants(texts)
    assert any(w[4] not in (k, w[2]) for k, w in want.items() if w[2])
    for common in (1, 50):  # with all grams in the dictionary, and with few
        monkeypatch.setattr(spelling, "COMMON_WORDS", common)
        assert {r.word: tuple(r)[1:] for r in spelling.spelling_variants(documents).collect()} == want
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def brute_codes(rows: list[tuple], parts: int, entries: int) -> tuple[list[tuple], np.ndarray]:
    longest = max(len(v) for _, v in rows)
    width = -(-longest // parts)
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cut = np.zeros((len(rows), parts * width), int)
    for i, (_, v) in enumerate(rows):
        cut[i, : len(v)] = np.floor(256 * np.array(v))
    cut = cut.reshape(len(rows), parts, width)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for n in range(3):
        squares = np.stack([((cut[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        nearest = squares.argmin(2)
        if n < 2:
            for p in range(parts):
                for k in set(nearest[:, p].tolist()):
                    held = cut[nearest[:, p] == k, p]
                    books[p, k] = held.sum(0) // len(held)
    return sorted((str(i), "".join(f"{k:02x}" for k in code), int(e)) for (i, _), code, e in zip(rows, nearest, squares.min(2).sum(1))), books


@pytest.mark.parametrize(("count", "size", "parts", "entries"), [(700, 12, 4, 64), (40, 7, 3, 64), (1, 2, 2, 4), (300, 1, 1, 5)])
def test_vector_codes_against_brute_force(spark, count, size, parts, entries):
    draw = np.random.default_rng(count)
    centres = draw.normal(size=(6, size))
    vectors = [(i, [float(x) for x in np.round(centres[i % 6] + 0.2 * draw.normal(size=size), 2)]) for i in range(count)]
    vectors += [(0, vectors[0][1]), (None, vectors[0][1]), (count + 1, vectors[0][1][:1])]
    broken = [(5, None), (6, [float("nan")] * size), (7, [None] * size), (8, [float("inf")] * size)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in vectors + broken], "vec_id long, embedding array<double>, code string").repartition(3)
    coded, books = vector_codes.compress_vectors(table, parts, entries)
    want, want_books = brute_codes(vectors, parts, entries)
    assert sorted((str(r.vec_id), r.code, r.error) for r in coded.collect()) == want
    assert (books == want_books).all()


def test_vector_codes_of_an_empty_table(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    coded, books = vector_codes.compress_vectors(empty)
    assert coded.count() == 0 and books.size == 0


def test_kept_entries_follow_what_was_needed():
    needed = np.zeros(256, np.int64)
    needed[[0, 1, 3, 8]] = 900, 95, 3, 2
    assert vector_codes.entries_to_keep(needed, 8) == 2
    needed[8] = 500
    assert vector_codes.entries_to_keep(needed, 8) == 8
