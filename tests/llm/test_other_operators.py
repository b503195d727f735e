"""Vector, chat and archive operators against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
from pyspark.sql import functions as F

from stintwise.llm.chat import format_conversations, formatted_digests, read_turns
from stintwise.llm.vector_dedup import near_duplicate_vectors
from stintwise.llm.warc import digest, read_archives, record_bytes, salvage, write_archives
from stintwise.session import fresh_path


def test_vector_links_and_components(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(120, 8))
    rows[40:80] = rows[3] + rng.normal(size=(40, 8)) * 0.35
    table = [(i, list(map(float, v)), "x") for i, v in enumerate(rows)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] + [1.0] * 7), (204, []), (205, [float("inf")] * 8)]
    data = spark.createDataFrame(table + [(i, v, "x") for i, v in odd], "vec_id long, embedding array<double>, cell string")
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(links, root, len(rows)).min(1))
    expected = {i: (int(links[i].sum()), int(root[i])) for i in range(len(rows))} | {i: (0, i) for i, _ in odd}
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(data).collect()}
    assert got == expected
    assert near_duplicate_vectors(data.where("vec_id >= 200")).count() == len(odd)


def test_chat_texts_return_exactly(spark):
    """Made-up turns that hold the template's own markers, escapes and odd roles."""
    texts = ["<|end|>\n", "<\\|user|>", "<", "|>\n<|", "<\\\\|", "a\\", "", None, "<<||>>", "é<|assistant|>\n"]
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", t) for n, t in enumerate(texts)]
    rows += [(2, 0, "assistant", "x"), (3, None, None, None), (3, 1, "a|b%7C", "y"), (None, 0, "user", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_conversations(table).select(
        "conv_id", "valid_order", read_turns(F.array_join(F.transform("segments", lambda s: s["text"]), "")).alias("turns")
    )
    got = {r.conv_id: (r.valid_order, [tuple(t) for t in r.turns]) for r in out.collect()}
    assert got[1] == (True, [(r, t or "") for _, _, r, t in rows[:10]])
    assert got[2] == (False, [("assistant", "x")])
    assert got[3] == (False, [("", ""), ("a|b%7C", "y")])
    assert got[None] == (False, [("user", "z")])
    loss = {r.conv_id: r.loss_chars for r in formatted_digests(table).collect()}
    assert loss[1] == sum(len(t or "") for t in texts[1::2])


def test_chat_digests_equal_python(spark):
    """Made-up turns with roles named like the markers, repeated rows and a column that clashes with the output."""
    rows = [(1, 0, "user", "hi", 0), (1, 1, "end", "<||end|>\n", 0), (1, 2, "|end", "b", 0), (1, 3, "assistant", "<|é", 0)]
    rows += [(2, 0, "assistant", "twice", 0)] * 2 + [(3, 0, "", "end|>\n", 0), (3, 1, "%7Cend", "", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments long")
    got = {r.conv_id: r for r in formatted_digests(table).collect()}
    assert sorted(got) == [1, 2, 3]
    for conv, found in got.items():
        turns = [(role, text) for c, _, role, text, _ in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found.n_turns == len(turns) and found.loss_chars == len(learned)
        assert found.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert found.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert formatted_digests(table.where("false")).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b\r\n", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\né" * 9)]
    path = fresh_path(spark, "warc-test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), digest(payload))
    assert bytes(rows[5].payload).decode() == pages[4][2]


def test_every_payload_of_a_page_is_stored(spark):
    """Page 5 has three payloads: two with later copies, and one of its own."""
    pages = [(5, "x"), (9, "x"), (5, "y"), (5, "z"), (7, "z")]
    path = fresh_path(spark, "warc-test")
    write_archives(spark.createDataFrame([(i, "u", t) for i, t in pages], "page_id long, url string, html string"), path)
    rows = read_archives(spark, path).where("record_type <> 'gap'").collect()
    assert sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in rows) == sorted(
        (i, digest(t.encode()), later) for (i, t), later in zip(pages, (9, 0, 0, 7, 0))
    )
    assert sorted(bytes(r.payload) for r in rows if r.record_type == "response") == [b"x", b"y", b"z"]


def test_salvage_skips_damage_and_reports_it():
    """Records with deliberately corrupted bytes between and inside them."""
    records = [record_bytes(i, "u", b"page %d" % i * 50, digest(b"page %d" % i * 50), 300, None) for i in range(5)]
    broken = bytearray(records[1])
    broken[len(broken) // 2] ^= 0xFF
    data = b"junk" + records[0] + bytes(broken) + records[2] + b"WARC/1.1\r\nno record" + records[3] + records[4][:-9]
    found = list(salvage(data))
    assert [r.headers["warc-record-id"] for r in found if r.headers] == [f"<urn:page:{i}>" for i in (0, 2, 3, 4)]
    gaps = [(r.offset, r.length) for r in found if not r.headers]
    covered = sum(n for _, n in gaps) + sum(r.length for r in found if r.headers)
    assert gaps[0] == (0, 4) and len(gaps) == 4 and covered == len(data)


def test_salvage_recovers_records_inside_damaged_members():
    """Archives compressed as a whole, with deliberately corrupted or missing bytes."""
    payloads = [bytes(np.random.default_rng(i).integers(97, 123, 4000, dtype=np.uint8)) for i in range(4)]
    plain = [zlib.decompress(record_bytes(i, "u", p, digest(p), len(p), None), 31) for i, p in enumerate(payloads)]

    def member(parts, level=6):
        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
        return packer.compress(b"".join(parts)) + packer.flush()

    def ids(data):
        found = list(salvage(data))
        assert sum(r.length for r in found if not r.headers or r.length) == len(data)
        return [r.headers["warc-record-id"][10:-1] for r in found if r.headers]

    damaged = [plain[0], plain[1][:-99] + b"!" + plain[1][-98:], plain[2]]
    last = member(plain[3:])
    assert ids(member(damaged) + last) == ["0", "2", "3"]
    whole = member(plain[:3])
    assert ids(whole[: len(whole) * 3 // 4] + last) == ["0", "1", "3"]  # cut within the third record
    stored = member(plain[:3], 0)
    assert ids(stored[:-3000] + last) == ["0", "1", "3"]
    broken = bytearray(whole)
    broken[-6] ^= 0xFF  # only the checksum tells of damage, which may be in any header
    assert ids(bytes(broken) + last) == ["3"]
