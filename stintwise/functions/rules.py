"""Domain rules as column expressions: durations, tyre compounds, track types, labels and flags.

The rule tables are parameters with racing defaults, compiled into ordered ``when`` chains.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.functions.numeric import let
from stintwise.functions.text import collapse_ws, fold_accents, title_case, trim_ws

# Circuit-name keywords per track type, in priority order; the first list with a substring
# hit wins. Spelt as the source data's rules spell them (the Sochi entries included).
TRACK_TYPE_KEYWORDS: dict[str, tuple[str, ...]] = {
    "Street/Semi-Street": (
        "baku city circuit", "jeddah", "marina bay", "miami international autodrome",
        "las vegas strip", "circuit gilles villeneuve", "albert park", "monaco",
    ),
    "High-Degradation": (
        "circuit de barcelona", "catalunya", "bahrain international", "silverstone", "suzuka",
        "zandvoort", "losail", "lusail", "circuit of the americas", "cota", "paul ricard",
    ),
    "Power-Sensitive": (
        "autodromo nazionale di monza", "spa-francorchamps", "circuit de spa",
        "hermanos rodriguez", "red bull ring", "monza", "spa", "mexico",
    ),
    "Technical/Traction-Limited": (
        "hungaroring", "autodromo enzo e dino ferrari", "imola", "sochi autro", "sochi autodom",
        "sochi autrodrom", "valencia", "shanghai international", "yas marina", "interlagos",
        "jose carlos pace",
    ),
}
TRACK_TYPE_OTHER = "Other"
TRACK_TYPE_UNKNOWN = "Unknown"

# Tyre compound rules, first match wins: (canonical name, substrings, exact spellings).
COMPOUND_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("Soft", ("soft",), ("s", "c4", "c5")),
    ("Medium", ("medium",), ("m", "c3")),
    ("Hard", ("hard",), ("h", "c1", "c2")),
    ("Intermediate", ("inter", "green"), ()),
    ("Wet", ("wet", "blue", "full"), ()),
)

# Strategy labels by number of stops; any other count, missing included, is the default.
STRATEGY_LABELS: dict[int, str] = {0: "NoStop", 1: "1-stop", 2: "2-stop", 3: "3-stop"}
STRATEGY_DEFAULT = "3+-stop"

DURATION_TEXT = r"^(?:([0-9]+):)?([0-9]+)(?:\.([0-9]+))?$"


def parse_duration(c: Column) -> Column:
    """'[M:]S[.fff]' -> seconds as minutes x 60 + seconds + fraction; anything else is null.

    Seconds may exceed 59 ('1:75' -> 135). Signs, two colons, a leading '.', letters, ''
    and '\\N' give null.
    """

    def value(t: Column) -> Column:
        minutes = F.regexp_extract(t, DURATION_TEXT, 1)
        fraction = F.regexp_extract(t, DURATION_TEXT, 3)
        mm = F.when(minutes == "", F.lit(0.0)).otherwise(minutes.try_cast("double"))
        ss = F.regexp_extract(t, DURATION_TEXT, 2).try_cast("double")
        ms = F.when(fraction == "", F.lit(0.0)).otherwise(F.concat(F.lit("0."), fraction).try_cast("double"))
        return F.when(t.rlike(DURATION_TEXT), mm * 60 + ss + ms)

    return let(trim_ws(c), value)


def positive_duration(c: Column) -> Column:
    """Parsed duration with values <= 0 treated as missing."""
    return let(parse_duration(c), lambda d: F.when(d > 0, d))


def _any_of(words: Sequence[str]) -> str:
    return "|".join(re.escape(w) for w in words)


def compound_from_clean(cleaned: Column, rules=COMPOUND_RULES) -> Column:
    """Canonical compound of already folded and collapsed text; unmatched text is title-cased."""
    t = F.lower(cleaned)
    out = title_case(cleaned)
    for name, subs, exact in reversed(rules):
        pattern = _any_of(subs)
        if exact:
            pattern = f"{pattern}|^({_any_of(exact)})$"
        out = F.when(t.rlike(pattern), F.lit(name)).otherwise(out)
    return F.when(cleaned.isNull(), F.lit(None).cast("string")).otherwise(out)


def canonical_compound(c: Column, rules=COMPOUND_RULES) -> Column:
    """Map a raw compound spelling to its canonical name; unmatched text is title-cased.

    Accents are folded and whitespace collapsed first. Prefer :func:`with_canonical_compound`
    inside a DataFrame so the folded text is computed once per row.
    """
    return compound_from_clean(collapse_ws(fold_accents(c)), rules)


def track_type_key(name: Column) -> Column:
    """Circuit name folded, lower-cased and whitespace-collapsed for keyword matching."""
    return collapse_ws(F.lower(fold_accents(name)))


def track_type_from_key(
    key: Column,
    keywords: Mapping[str, Sequence[str]] = TRACK_TYPE_KEYWORDS,
    other: str = TRACK_TYPE_OTHER,
    unknown: str = TRACK_TYPE_UNKNOWN,
) -> Column:
    """Track type of a matching key (see :func:`track_type_key`); null key gives ``unknown``."""
    out = F.lit(other)
    for label, words in reversed(list(keywords.items())):
        out = F.when(key.rlike(_any_of(words)), F.lit(label)).otherwise(out)
    return F.when(key.isNull(), F.lit(unknown)).otherwise(out)


def track_type(name: Column, keywords: Mapping[str, Sequence[str]] = TRACK_TYPE_KEYWORDS) -> Column:
    """Coarse track type from keywords in the circuit name; no hit 'Other', null 'Unknown'."""
    return track_type_from_key(track_type_key(name), keywords)


def strategy_label(num_stops: Column, labels=STRATEGY_LABELS, default=STRATEGY_DEFAULT) -> Column:
    """Label a stop count: 0 'NoStop', 1-3 'n-stop', anything else (null included) '3+-stop'."""

    def label(n: Column) -> Column:
        out = F.lit(default)
        for count, name in sorted(labels.items(), reverse=True):
            out = F.when(n == count, F.lit(name)).otherwise(out)
        return F.when(n.isNull(), F.lit(default)).otherwise(out)

    return let(num_stops, label)


def flag(cond: Column) -> Column:
    """0/1 flag; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def hash_fraction(seed: int, *key: Column) -> Column:
    """Reproducible number in [0, 1) from a seed and a row key.

    The first 8 hex digits of md5('seed|key...') read as an integer and divided by 2^32.
    It depends only on the seed and the key, never on partitioning or row order.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(1 << 32)


def hash_int(seed: int, lo: int, hi: int, *key: Column) -> Column:
    """Reproducible whole number drawn from ``lo`` to ``hi`` inclusive from a seed and a key."""
    return (F.lit(lo) + F.floor(hash_fraction(seed, *key) * (hi - lo + 1))).cast("bigint")


def with_canonical_compound(df, raw: str, out: str, rules=COMPOUND_RULES):
    """Add the canonical compound of column ``raw`` as ``out``, folding the text once per row."""
    tmp = f"__{out}_clean"
    return (
        df.withColumn(tmp, collapse_ws(fold_accents(F.col(raw))))
        .withColumn(out, compound_from_clean(F.col(tmp), rules))
        .drop(tmp)
    )


def with_track_type(df, name: str, out: str = "track_type", keywords=TRACK_TYPE_KEYWORDS):
    """Add the track type of circuit-name column ``name`` as ``out``, folding the name once per row."""
    tmp = f"__{out}_key"
    return (
        df.withColumn(tmp, track_type_key(F.col(name)))
        .withColumn(out, track_type_from_key(F.col(tmp), keywords))
        .drop(tmp)
    )
