"""Column rules on small hand-made rows, including odd ones."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintwise.functions.rules import canonical_compound, parse_duration, strategy_label, track_type
from stintwise.functions.text import collapse_ws, compose_name, fold_accents, race_key, race_title


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def _nfkd_ascii(s):
    return None if s is None else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


# Made-up names for the test, with accents, ligatures, fractions and unusual spaces.
ODD_TEXT = [
    "São Paulo", "Øyvind Ærø", "Straße", "ﬁnal ½ Ǆ", "Ｆｕｌｌ", "Jo Ann", "x y", "", None, "plain", "Ünïcödé", "𝐀𝐁",
]


def test_fold_matches_unicode_decomposition(spark):
    assert _one(spark, ODD_TEXT, fold_accents) == [_nfkd_ascii(s) for s in ODD_TEXT]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
def test_fold_is_ascii_and_idempotent(spark, texts):
    once = _one(spark, texts, fold_accents)
    assert once == [_nfkd_ascii(s) for s in texts]
    assert all(s.isascii() for s in once)
    assert _one(spark, once, fold_accents) == once


def test_collapse_whitespace(spark):
    got = _one(spark, ["  a \t b  c  ", "　", None, "x"], collapse_ws)
    assert got == ["a b c", "", None, "x"]
    assert _one(spark, got, collapse_ws) == got


def test_race_keys(spark):
    assert _one(spark, ["São Paulo Grand Prix", "  XYZ   GRAND PRIX", "Xyz GP", "Grand  Prix", None], race_key) == [
        "são paulo gp", "xyz gp", "xyz gp", "grand prix", None,
    ]
    assert _one(spark, ["São Paulo Grand Prix"], lambda c: race_key(c, fold=True)) == ["sao paulo gp"]


def test_race_titles(spark):
    assert _one(spark, ["usa gp", "uk gp", "70th anniversary GRAND PRIX", "o'neil gp", None], race_title) == [
        "USA GP", "Uk GP", "70Th Anniversary Grand Prix", "O'Neil GP", None,
    ]


def test_compose_names(spark):
    # Made-up name parts for the test.
    df = spark.createDataFrame(
        [(" Ana ", "de  la Cruz "), (None, "Solo"), ("Solo", None), (None, None), ("\t", "X")], "f string, s string"
    )
    got = [r[0] for r in df.select(compose_name(F.col("f"), F.col("s"))).collect()]
    assert got == ["Ana de  la Cruz", "Solo", "Solo", None, "X"]


def test_parse_durations(spark):
    values = ["23.5", "1:05.250", "1:75", "0", "14:05:00", "-3.2", ".5", "junk", "\\N", "", None, " 12.5 "]
    assert _one(spark, values, parse_duration) == [23.5, 65.25, 135.0, 0.0, None, None, None, None, None, None, None, 12.5]


def test_canonical_compounds(spark):
    values = ["ULTRASOFT", " Medium", "C3", "green", "full wet", "c6", "h", "C1", "inter", "blue", "prototype", None]
    assert _one(spark, values, canonical_compound) == [
        "Soft", "Medium", "Medium", "Intermediate", "Wet", "C6", "Hard", "Hard", "Intermediate", "Wet", "Prototype", None,
    ]


def test_track_types(spark):
    values = ["Circuit de Monaco", "Spartan Park", "Sochi Autodrom", "Autódromo José Carlos Pace", "Silverstone", "Nowhere", None]
    assert _one(spark, values, track_type) == [
        "Street/Semi-Street", "Power-Sensitive", "Other", "Technical/Traction-Limited", "High-Degradation", "Other", "Unknown",
    ]


def test_strategy_labels(spark):
    got = _one(spark, [0, 1, 2, 3, 4, None], strategy_label, "bigint")
    assert got == ["NoStop", "1-stop", "2-stop", "3-stop", "3+-stop", "3+-stop"]


def _duration_by_rule(text):
    """The duration rule written directly in Python, for comparison."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(?:([0-9]+):)?([0-9]+)(?:\.([0-9]+))?", text.strip())
    if not m:
        return None
    minutes = float(m.group(1) or 0.0)
    fraction = float(f"0.{m.group(3)}") if m.group(3) else 0.0
    return minutes * 60 + float(m.group(2)) + fraction


DURATION_PIECES = st.sampled_from(["0", "1", "12", "59", "75", ":", ".", "5", "250", " ", "-", "a", " ", "\t", ""])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(DURATION_PIECES, max_size=6).map("".join), min_size=1, max_size=10))
def test_duration_matches_rule(spark, texts):
    assert _one(spark, texts, parse_duration) == [_duration_by_rule(t) for t in texts]


def _race_key_by_rule(text):
    """The merge race-key rule written directly in Python, for comparison."""
    if text is None:
        return None
    return " ".join(text.strip().lower().replace("grand prix", "gp").split())


KEY_PIECES = st.sampled_from(["Grand", "Prix", "GRAND PRIX", "grand prix", " ", "  ", " ", "\t", "São", "GP", "x"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(KEY_PIECES, max_size=6).map("".join), min_size=1, max_size=10))
def test_race_key_matches_rule(spark, texts):
    assert _one(spark, texts, race_key) == [_race_key_by_rule(t) for t in texts]
