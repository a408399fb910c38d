"""Delimited and fixed-width rows cut into positional string fields.

Delimited lines follow the CSV rules: double quotes enclose a field, a backslash escapes a
quote, an empty field is NULL. Missing fields are NULL and extra
fields are dropped, so every row has exactly the declared number of fields, field i bound to
column_id i. Separators may differ per request: one parse expression is built per separator the
catalog uses, and each row takes the branch of its own separator.

Fixed-width lines are cut at the catalog's 1-based inclusive ``start-end`` positions, trimmed
of spaces, empty giving NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import position_end, position_start, strip_cr

# Stands in for a backslash-escaped quote while a line is split (a control character that
# delimited text does not carry).
ESCAPED_QUOTE = "\u0002"


def all_fields(line: Column, separator: Column) -> Column:
    """``line`` cut at every occurrence of its row's ``separator``, however many fields that gives.

    CSV rules: a separator inside double quotes does not split, enclosing quotes are removed,
    a backslash escapes a quote inside quotes. Lines without a double quote are split on the literal
    separator. A quote that is never closed is an ordinary character.
    """
    text = strip_cr(line)
    literal = F.concat(F.lit("\\Q"), separator, F.lit("\\E"))
    plain = F.split(text, literal, -1)
    protected = F.replace(text, F.lit('\\"'), F.lit(ESCAPED_QUOTE))
    # Each field follows a separator, the first one added in front: either a quoted text that ends at
    # the next separator, or anything up to it. Possessive quantifiers keep this linear.
    field = F.concat(F.lit("(?s)"), literal, F.lit('("[^"]*+"(?='), literal, F.lit("|$)|(?:(?!"), literal, F.lit(").)*+)"))
    quoted = F.transform(
        F.regexp_extract_all(F.concat(separator, protected), field, F.lit(1)),
        lambda p: F.when(p.rlike('(?s)^".*"$'), F.replace(F.substr(p, F.lit(2), F.length(p) - 2), F.lit(ESCAPED_QUOTE),
                                                         F.lit('"')))
        .otherwise(F.replace(p, F.lit(ESCAPED_QUOTE), F.lit('\\"'))),
    )
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(plain)


def split_fields(line: Column, separator: Column, take: Column) -> Column:
    """``all_fields`` as exactly ``take`` fields: empty and missing ones are NULL, extra ones are dropped."""
    arr = all_fields(line, separator)
    # Pad with NULLs and cut to ``take``; the parsed array is referenced once, so it is evaluated once.
    padded = F.slice(F.concat(arr, F.array_repeat(F.lit(None).cast("string"), take)), F.lit(1), take)
    return F.when(take > 0, F.transform(padded, lambda x: F.nullif(x, F.lit("")))).otherwise(
        F.array().cast("array<string>")
    )


def fixed_positions(columns: DataFrame) -> DataFrame:
    """Per tableid: ``(start, len)`` of each column in column_id order."""
    item = F.struct(
        F.col("column_id"),
        position_start(F.col("position")).alias("start"),
        (position_end(F.col("position")) - position_start(F.col("position")) + 1).alias("len"),
    )
    return columns.groupBy("tableid").agg(F.sort_array(F.collect_list(item)).alias("positions"))
