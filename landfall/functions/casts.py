"""Typed casts of raw text fields by their declared catalog type and date format.

Rules (bad values become NULL and the row is kept):

* ``STRING``: the text as delivered.
* ``INT`` / ``BIGINT``: optional sign and digits, a fraction is truncated (``12.7`` gives 12);
  ``1e3``, ``1,000`` and out-of-range values give NULL.
* ``DOUBLE``: decimal, exponent and NaN / infinity forms.
* ``TIMESTAMP``: parsed strictly by the column's own date format, in UTC, to whole seconds.
  ``yyMMdd`` uses a fixed century: 00-37 are 2000s, 38-99 are 1900s.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DOUBLE_SPECIAL_TEXT = r"(?i)^[+-]?(nan|inf|infinity)$"
TWO_DIGIT_YEAR_FORMAT = "yyMMdd"
# Years 00..37 of a two-digit year belong to the 2000s, 38..99 to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 37
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# What the parts of a date format match. Spark raises and catches an exception for each text that it can't parse, which
# takes many times as long as a look at the text's shape.
DATE_PARTS = {
    "yyyy": "[+-]?[0-9]{4,}",
    "MM": "(0[1-9]|1[0-2])",
    "M": "0*([1-9]|1[0-2])",
    "dd": "(0[1-9]|[12][0-9]|3[01])",
    "d": "0*([1-9]|[12][0-9]|3[01])",
    "HH": "([01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}

# Declared type -> Spark type of the curated column.
SPARK_TYPES = {
    "STRING": "string",
    "INT": "int",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "DECIMAL": "decimal(38,10)",
}
# Types a column must carry for its table to be loadable.
LOADABLE_TYPES = ("STRING", "INT", "BIGINT", "DOUBLE", "TIMESTAMP", "DECIMAL", "DATE", "BOOLEAN")


def spark_type(declared: str | None) -> str | None:
    """Spark SQL type name for a declared type, None when blank or unknown."""
    key = (declared or "").strip().upper()
    return SPARK_TYPES.get(key)


def to_integral(raw: Column, type_name: str = "bigint") -> Column:
    """Sign and digits with an optional fraction that is truncated; else NULL."""
    t = F.trim(raw)
    return F.when(t.rlike(INTEGER_TEXT), F.substring_index(t, ".", 1).try_cast(type_name))


def to_double(raw: Column) -> Column:
    t = F.trim(raw)
    return F.when(t.rlike(DOUBLE_TEXT) | t.rlike(DOUBLE_SPECIAL_TEXT), t.try_cast("double"))


def date_shape(date_format: str) -> str:
    """A pattern that every text of ``date_format`` matches; it matches anything if the format has other parts."""
    parts = [one[0] for one in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]", date_format)]
    if any(one not in DATE_PARTS and one not in "-/.: " for one in parts):
        return ""
    return f"^{''.join(DATE_PARTS.get(one, re.escape(one)) for one in parts)}$"


def _parsed(text: Column, date_format: str) -> Column:
    shape = date_shape(date_format)
    return F.try_to_timestamp(F.when(text.rlike(shape), text) if shape else text, F.lit(date_format))


def two_digit_year(raw: Column) -> Column:
    """``yyMMdd`` from the first six characters of the trimmed value, with the fixed century."""
    six = F.substring(F.trim(raw), 1, 6)
    century = F.when(F.substring(six, 1, 2).try_cast("int") <= TWO_DIGIT_YEAR_PIVOT, F.lit("20"))
    full = F.concat(century.otherwise(F.lit("19")), six)
    return F.when(six.rlike("^[0-9]{6}$"), _parsed(full, "yyyyMMdd"))


def parse_timestamp(raw: Column, date_format: str | None) -> Column:
    """Strict parse of the whole trimmed value by one literal format, to whole seconds."""
    fmt = (date_format or "").strip()
    if fmt == TWO_DIGIT_YEAR_FORMAT:
        return two_digit_year(raw)
    t = F.trim(raw)
    parsed = _parsed(t, fmt) if fmt else t.try_cast("timestamp")
    return F.date_trunc("second", parsed)


def typed_value(raw: Column, declared: str | None, date_format: str | None = None) -> Column:
    """The typed value of one column whose type and format are known when the plan is built."""
    key = (declared or "").strip().upper()
    if key == "STRING":
        return raw
    if key in ("INT", "INTEGER"):
        return to_integral(raw, "int")
    if key == "BIGINT":
        return to_integral(raw, "bigint")
    if key == "DOUBLE":
        return to_double(raw)
    if key == "TIMESTAMP":
        return parse_timestamp(raw, date_format)
    target = spark_type(key)
    if target is None:
        raise ValueError(f"column type {declared!r} cannot be loaded")
    return F.trim(raw).try_cast(target)


def render_double(x: Column) -> Column:
    """A double as its shortest text: plain between 1e-4 and 1e16, else ``1e+16`` style.

    Spark renders ``1.0E7``; this rewrites the exponent form the way most tools print doubles.
    """
    s = x.cast("string")
    mantissa = F.split_part(s, F.lit("E"), F.lit(1))
    exponent = F.split_part(s, F.lit("E"), F.lit(2)).try_cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"[-.]", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    int_len = exponent + 1
    plain_big = F.when(
        n <= int_len, F.concat(F.rpad(digits, int_len, "0"), F.lit(".0"))
    ).otherwise(F.concat(F.substring(digits, F.lit(1), int_len), F.lit("."), F.substring(digits, int_len + 1, 400)))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    sci_mant = F.when(n > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 400))).otherwise(digits)
    sci = F.concat(
        sci_mant,
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    exp_form = F.concat(
        sign,
        F.when((exponent >= 0) & (exponent < 16), plain_big)
        .when((exponent < 0) & (exponent >= -4), plain_small)
        .otherwise(sci),
    )
    # Spark's text has no exponent for 1e-3 <= |x| < 1e7, which is already the shortest form;
    # only the other values take the rewrite.
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when((F.abs(x) >= 1e-3) & (F.abs(x) < 1e7), s)
        .when(x == 0.0, s)
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(exp_form)
    )


def timestamp_case(raw: Column, date_format: Column, formats: Iterable[str]) -> Column:
    """Parse with the row's own format, chosen among the literal formats the catalog uses."""
    fmt = F.trim(date_format)
    out = F.when(is_blank_fmt(fmt), parse_timestamp(raw, None))
    for f in sorted({(x or "").strip() for x in formats} - {""}):
        out = out.when(fmt == f, parse_timestamp(raw, f))
    return out


def is_blank_fmt(fmt: Column) -> Column:
    return fmt.isNull() | (fmt == "")


def fails_type(raw: Column, datatype: Column, date_format: Column, formats: Iterable[str]) -> Column:
    """True when a value's typed value is NULL (``datatype`` upper-cased, may differ per row).

    The same rules as ``typed_text`` without rendering, so aggregations over it stay small.
    """
    dt = datatype
    return (
        F.when(dt == "STRING", F.lit(False))
        .when(dt.isin("INT", "INTEGER"), to_integral(raw, "int").isNull())
        .when(dt == "BIGINT", to_integral(raw, "bigint").isNull())
        .when(dt == "DOUBLE", to_double(raw).isNull())
        .when(dt == "TIMESTAMP", timestamp_case(raw, date_format, formats).isNull())
        .when(dt == "DATE", F.trim(raw).try_cast("date").isNull())
        .when(dt == "BOOLEAN", F.trim(raw).try_cast("boolean").isNull())
        .when(dt == "DECIMAL", F.trim(raw).try_cast("decimal(38,10)").isNull())
        .otherwise(F.lit(True))
    )


def typed_text(raw: Column, datatype: Column, date_format: Column, formats: Iterable[str]) -> Column:
    """The typed value rendered as text, for long (one row per field) outputs.

    Integers print plain, doubles in shortest form, timestamps as ``yyyy-MM-dd HH:mm:ss``;
    NULL stays NULL. ``datatype`` (upper-cased) and ``date_format`` may differ per row.
    """
    dt = datatype
    return (
        F.when(dt == "STRING", raw)
        .when(dt.isin("INT", "INTEGER"), to_integral(raw, "int").cast("string"))
        .when(dt == "BIGINT", to_integral(raw, "bigint").cast("string"))
        # As the element of an array, the number is computed once. Spark also compiles this in parts then; as a whole it
        # exceeds what Java turns into machine code.
        .when(dt == "DOUBLE", F.get(F.transform(F.array(to_double(raw)), render_double), F.lit(0)))
        .when(dt == "TIMESTAMP", F.date_format(timestamp_case(raw, date_format, formats), TIMESTAMP_TEXT_FORMAT))
        .when(dt == "DATE", F.trim(raw).try_cast("date").cast("string"))
        .when(dt == "BOOLEAN", F.trim(raw).try_cast("boolean").cast("string"))
        .when(dt == "DECIMAL", F.trim(raw).try_cast("decimal(38,10)").cast("string"))
    )


def typed_key(raw: Column, datatype: Column, date_format: Column, formats: Iterable[str]) -> Column:
    """Text of the typed value for equality and distinct counts.

    Equal exactly when ``typed_text`` is equal (doubles use Spark's own text, which maps values
    one to one like the shortest form), but cheaper to compute.
    """
    dt = datatype
    return (
        F.when(dt == "STRING", raw)
        .when(dt.isin("INT", "INTEGER"), to_integral(raw, "int").cast("string"))
        .when(dt == "BIGINT", to_integral(raw, "bigint").cast("string"))
        .when(dt == "DOUBLE", to_double(raw).cast("string"))
        .when(dt == "TIMESTAMP", F.date_format(timestamp_case(raw, date_format, formats), TIMESTAMP_TEXT_FORMAT))
        .when(dt == "DATE", F.trim(raw).try_cast("date").cast("string"))
        .when(dt == "BOOLEAN", F.trim(raw).try_cast("boolean").cast("string"))
        .when(dt == "DECIMAL", F.trim(raw).try_cast("decimal(38,10)").cast("string"))
    )
