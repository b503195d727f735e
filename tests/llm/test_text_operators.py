"""Text operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group, mix_to_weights
from stintwise.llm.mixing import mix_sources
from stintwise.llm.ngram_join import CountTree, count_points, group_counts, in_chunks, near_duplicate_groups
from stintwise.llm.packing import bucket_bounds, pack_by_length, word_lengths
from stintwise.llm.substring_dedup import remove_repeated_passages
from stintwise.llm.toxicity import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, key int"


def passage(start: int, n: int) -> str:
    return " ".join(f"w{start + i}" for i in range(n))


# Made-up texts: copies, near copies, shared passages, white space, empty, null and very long ones.
TEXTS = [
    passage(0, 60),
    passage(0, 60),
    passage(0, 58) + " changed end",
    passage(500, 20) + "\n" + passage(10, 30) + "\n" + passage(700, 20),
    "",
    None,
    " \t\n \x0b ",
    "one two",
    "One two",
    "two",
    passage(500, 20) + "\n\nshort\nshort",
    passage(3000, 40_000),
    "café au lait " + passage(10, 13),
    "w " * 40,
    passage(0, 60).upper(),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(words: list[str]) -> frozenset:
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_near_duplicate_groups(documents):
    lower = re.compile("[A-Z]+")
    sets = [shingles(WORD.findall(lower.sub(lambda m: m[0].lower(), t or ""))) for t in TEXTS]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if similar(a, b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_group_of_near_copies_links_through_others(spark):
    """Each text differs from the next in a few words, so the ends of the chain match through the middle only."""
    words = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(12):
        words[i * 15] = f"edit{i}"
        texts.append((i, " ".join(words)))
    rows = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0}
    assert not similar(shingles(texts[0][1].split()), shingles(texts[-1][1].split()))


def test_repeated_passages(documents):
    words = [WORD.findall(t or "") for t in TEXTS]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents).collect()}
    assert got == expected


def test_mix_meets_targets(documents):
    mix, taken = mix_sources(documents, block_words=16)
    rows = taken.collect()
    sizes, of_source = {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}, Counter()
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and r.taken <= 2 * r["size"]
        of_source[r.source_size, r.target] += r.taken
    for (size, target), total in of_source.items():
        assert abs(total - target) <= 1 and target <= 2 * size
    assert abs(sum(of_source.values()) - 1.5 * sum(sizes.values())) <= 4
    assert mix.agg(F.sum("n_words")).first()[0] == sum(of_source.values())


def test_bucket_bounds_are_optimal():
    import itertools

    lengths, counts = np.array([1, 2, 5, 6, 9, 14]), np.array([4, 1, 7, 2, 3, 1])
    padding = lambda bounds: sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))
    best = min(padding((*inner, 14)) for inner in itertools.combinations(lengths[:-1], 2))
    assert padding(bucket_bounds(lengths, counts, 3)) == best


def test_batches_hold_every_token_within_budget(documents):
    rows = pack_by_length(word_lengths(documents), longest=100, buckets=3, batch_tokens=300).collect()
    total, places = Counter(), Counter()
    for r in rows:
        total[r.doc_id] += r.n_tokens
        if r.n_tokens:
            places[r.bucket_length, r.batch] += 1
            assert r.n_tokens <= r.bucket_length
    assert total == Counter({i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)})
    assert all(n * length <= 300 for (length, _), n in places.items())


def test_toxicity_finds_held_out_documents(spark):
    """Made-up insults in random prose, half of them unlabelled."""
    rows = [(i, passage(hash_of(i), 80) + (" you vilething and lowcreature " if i % 4 == 0 else " ") + passage(hash_of(i + 1), 80)) for i in range(400)]
    rows += [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0 and r.doc_id < 400) for r in scored)
    texts = dict(rows)
    found = {texts[r.doc_id][s.start : s.end] for r in scored for s in r.spans}
    assert found == {"vilething", "lowcreature", "you", "and"} & found and "vilething" in found


def hash_of(i: int) -> int:
    return int(hashlib.md5(str(i).encode()).hexdigest()[:6], 16)


def test_crowded_cells_are_searched_in_chunks(spark):
    """All texts share a passage; every second one is a near copy of the one before it."""
    one_cell = spark.range(1000).selectExpr("id as set_id", "7L as cell", "3L as band")
    met, largest = set(), 0
    for r in in_chunks(one_cell, 100).groupBy("low", "high").agg(F.collect_list("set_id").alias("ids")).collect():
        largest = max(largest, len(r.ids))
        met |= {(a, b) for a in r.ids for b in r.ids}
    assert len(met) == 1000**2 and largest < 300

    texts = [f"{passage(0, 60)} {passage(1000 * (i // 2 + 1), 150)} end{i}" for i in range(60)]
    rows = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), chunk_rows=8).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(60)}


def test_long_unrelated_sets_are_no_candidates():
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (5000, 5100, 4000, 4200, 4900)]
    sets.append(np.concatenate((sets[0][:4700], sets[1][:300])))
    points = count_points([group_counts(x) for x in sets])
    assert sorted(CountTree(points).search(points[0])) == [0, 5]


def test_mix_takes_documents_without_ids(spark):
    """A source without ids is mixed like any other, and rows that repeat an id each get their own copies."""
    rows = [(None, passage(100 * i, 40), "a") for i in range(30)] + [(i % 3, passage(100 * i, 40), "b") for i in range(30, 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_to_weights(spark, table, "")
    assert mixed.columns == table.columns
    found = Counter(map(tuple, mixed.collect()))
    assert set(found) <= set(rows) and max(found.values()) <= 2
    of_source = Counter(r[2] for r in found.elements())
    assert abs(of_source["a"] - 60) <= 2 and abs(of_source["b"] - 30) <= 8


def test_each_text_of_an_id_stays_or_goes_by_its_own_group(spark):
    """Document 5 has a copy and a near copy of earlier texts, and two texts that nothing else holds."""
    kept = [(1, passage(0, 60)), (2, passage(100, 60)), (5, passage(200, 60)), (5, passage(300, 60)), (None, passage(0, 60))]
    gone = [(5, passage(0, 60)), (5, passage(100, 58) + " changed end"), (6, passage(300, 60))]
    table = spark.createDataFrame(kept + gone, "doc_id long, text string")
    assert set(map(tuple, keep_one_of_each_group(spark, table, "").collect())) == set(kept)
