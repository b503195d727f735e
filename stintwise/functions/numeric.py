"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as text: optional sign, digits with an optional fraction or a bare fraction,
# optional exponent. Guards casts so junk becomes null instead of raising under ANSI mode.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, however often ``body`` refers to it.

    Optimizer rewrites such as pushing a filter through a projection can copy an expression
    into every place that uses it; binding it as a lambda variable keeps one evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def round_even(c: Column, places: int = 0) -> Column:
    """Round half to even on the decimal value: 2.5 -> 2, 3.5 -> 4, 0.25 to one place -> 0.2."""
    return F.bround(c, places)


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def text_to_double(c: Column) -> Column:
    """Read text as a decimal number, surrounding spaces allowed; anything else gives null."""
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def to_double(c: Column) -> Column:
    """A numeric column as double with NaN as null."""
    return nan_to_null(c.cast("double"))
