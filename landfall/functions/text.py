"""Text column expressions shared by the loaders and the checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator aliases a catalog or a request may use instead of the literal character.
SEPARATOR_ALIASES = {
    "PIPE": "|",
    "COMMA": ",",
    "TAB": "\t",
    "SPACE": " ",
    "SEMICOLON": ";",
}
# Delimiter values that mark a fixed-width feed, the second one a typo found in real catalogs.
FIXED_WIDTH_MARKERS = ("NO DELIMITER", "NO DEMILITER")
# The resolved separator of a fixed-width feed.
FIXED = "FIXED"
# Column name that marks a surrogate key added by the source system, not part of the file.
ORACLE_ID = "ORACLE_ID"


def norm(c: Column | str) -> Column:
    """Trimmed and upper-cased, the form names are compared in."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def strip_cr(c: Column | str) -> Column:
    """The line without a final carriage return (files written with CRLF endings)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\r\z", "")


def is_blank_line(c: Column | str) -> Column:
    """True for lines that hold only spaces once a final carriage return is removed."""
    return F.trim(strip_cr(c)) == ""


def is_blank(c: Column | str) -> Column:
    """True for null or space-only values."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.trim(c) == "")


def resolve_separator(request_delimiter: Column, table_delimiter: Column) -> Column:
    """The separator a delivery is read with.

    The request's delimiter wins when it is not blank, the catalog's is the fallback. Aliases
    resolve case-insensitively, fixed-width markers give ``FIXED``, anything else is literal.
    """
    raw = F.when(~is_blank(request_delimiter), request_delimiter).otherwise(table_delimiter)
    key = norm(raw)
    out = F.when(key.isin(*FIXED_WIDTH_MARKERS), F.lit(FIXED))
    for alias, literal in SEPARATOR_ALIASES.items():
        out = out.when(key == alias, F.lit(literal))
    return out.otherwise(raw)


def is_oracle_id(name: Column | str) -> Column:
    return norm(name) == ORACLE_ID


def field_count(line: Column, separator: Column) -> Column:
    """Fields on a delimited line: quoted spans removed, then separators plus one.

    A final carriage return is ignored. The separator may differ per row.
    """
    unquoted = F.regexp_replace(strip_cr(line), '"[^"]*"', "")
    stripped = F.replace(unquoted, separator, F.lit(""))
    return (F.try_divide(F.length(unquoted) - F.length(stripped), F.length(separator)) + 1).cast("int")


def fixed_width_count(line: Column, declared: Column, last_start: Column) -> Column:
    """Declared count when the row reaches the last column's start, else 0."""
    return F.when(F.length(strip_cr(line)) >= last_start, declared).otherwise(F.lit(0))


def position_start(position: Column) -> Column:
    """Start of a ``start-end`` column position (1-based)."""
    return F.trim(F.split_part(position, F.lit("-"), F.lit(1))).try_cast("int")


def position_end(position: Column) -> Column:
    """End of a ``start-end`` column position (1-based, inclusive)."""
    return F.trim(F.split_part(position, F.lit("-"), F.lit(2))).try_cast("int")
