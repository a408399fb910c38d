"""Column expressions over whole texts, shared by the corpus operators. All run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    A plain column expression used inside a higher-order function may be evaluated again for
    every array element; a lambda variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the faster general function."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column) -> Column:
    """The white-space separated words of a text in order, as an array; empty for a null text.

    Other white space is turned into spaces first: splitting on one plain character is several
    times faster than on a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_words(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.size(split_words(text)).cast("long")


def indices(count: Column) -> Column:
    """The array 0, 1, ..., count - 1; empty when ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def neighbours(values: Column, distance: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Merge every element with the one ``distance`` places later; the result is that much shorter."""
    def both(array: Column) -> Column:
        count = F.greatest(F.size(array) - distance, F.lit(0))
        return F.zip_with(F.slice(array, F.lit(1), count), F.slice(array, F.lit(1 + distance), count), merge)

    return let(values, both)


def covered(spans: Column) -> Column:
    """How many positions an array of ``struct(start, end)`` spans covers, overlaps counted once."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total"))

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(done["reach"], span["start"]))
        return F.struct(F.greatest(done["reach"], span["end"]).alias("reach"), (done["total"] + fresh).alias("total"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["total"]).cast("long")
