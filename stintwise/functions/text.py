"""Text cleaning as Spark column expressions.

All functions take and return :class:`pyspark.sql.Column` and stay inside the JVM, so they
run under whole-stage code generation (the accent fold's rare multi-letter expansions use a
higher-order function, still JVM-side).
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.split()/str.strip() see it: ASCII whitespace, the
# information separators 0x1C-0x1F, NEL, no-break space and the Unicode space separators.
WS_CLASS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]"
)
_NON_ASCII = r"[^\x{00}-\x{7f}]"
_PAIR_SEP = "\u0002"
_KV_SEP = "\u0001"


@functools.lru_cache(maxsize=1)
def _accent_tables() -> tuple[str, str, str, str]:
    """Derive the accent fold from Unicode's compatibility decomposition.

    Each non-ASCII code point is decomposed (NFKD) and stripped of non-ASCII parts. Code
    points that keep exactly one ASCII character go into a ``translate`` table; those that
    expand to several (ligatures, fractions, roman numerals) go into a lookup map.
    """
    src, dst, multi = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        kept = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept)
        elif len(kept) > 1:
            multi.append((ch, kept))
    pairs = _PAIR_SEP.join(f"{k}{_KV_SEP}{v}" for k, v in multi)
    return "".join(src), "".join(dst), pairs, "".join(k for k, _ in multi)


def fold_accents(c: Column) -> Column:
    """NFKD, then delete every non-ASCII character: 'é' -> 'e', while 'ø' and 'ß' vanish.

    Null stays null; the result is ASCII and folding twice equals folding once. ASCII text,
    the common case, is passed through after one cheap check.
    """
    src, dst, pairs, multi_chars = _accent_tables()
    expansions = F.str_to_map(F.lit(pairs), F.lit(_PAIR_SEP), F.lit(_KV_SEP))
    expanded = F.array_join(
        F.transform(F.split(c, ""), lambda ch: F.coalesce(F.element_at(expansions, ch), ch)), ""
    )
    has_expansion = F.translate(c, multi_chars, _KV_SEP * len(multi_chars)).contains(_KV_SEP)
    with_expansions = F.when(has_expansion, expanded).otherwise(c)
    folded = F.regexp_replace(F.translate(with_expansions, src, dst), _NON_ASCII, "")
    return F.when(c.rlike(_NON_ASCII), folded).otherwise(c)


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Trim Unicode whitespace and turn every inner run of it into one ASCII space."""
    return trim_ws(F.regexp_replace(c, rf"{WS_CLASS}+", " "))


def race_key(c: Column, fold: bool = False) -> Column:
    """Join key of a race name: trim, lower-case, 'grand prix' -> 'gp', collapse whitespace.

    The replacement happens before collapsing, so 'Grand  Prix' with two spaces stays
    'grand prix'. With ``fold`` the accents are folded first (the grid-lookup key).
    """
    base = fold_accents(c) if fold else c
    return collapse_ws(F.replace(F.lower(trim_ws(base)), F.lit("grand prix"), F.lit("gp")))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A run starts after any non-letter, so '70th' gives '70Th' and "o'neil" gives "O'Neil".
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))


def restore_acronyms(c: Column, words=("GP", "USA")) -> Column:
    """Restore whole-word acronyms after title casing: 'Gp' -> 'GP', 'Usa' -> 'USA'."""
    out = c
    for w in words:
        out = F.regexp_replace(out, rf"\b{w.capitalize()}\b", w)
    return out


def race_title(c: Column) -> Column:
    """Published race name: accents folded, whitespace collapsed, title case, GP and USA restored."""
    return restore_acronyms(title_case(collapse_ws(fold_accents(c))))


def compose_name(forename: Column, surname: Column) -> Column:
    """'forename surname' from parts trimmed of Unicode whitespace; a null part is skipped."""
    joined = trim_ws(F.concat_ws(" ", trim_ws(forename), trim_ws(surname)))
    return F.when(forename.isNull() & surname.isNull(), F.lit(None).cast("string")).otherwise(joined)


def driver_key(name: Column) -> Column:
    """Grid-lookup key of a composed driver name: accents folded, then trimmed."""
    return trim_ws(fold_accents(name))


def plain_name(name: Column) -> Column:
    """A name without accents, case and extra white space, to compare names of different sources."""
    return collapse_ws(F.lower(fold_accents(name)))
