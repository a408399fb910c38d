"""Data rows of deliveries: trimmed, cut into fields, and typed per target.

These operators take the resolved load specs (one row per request and target) with the raw
tables and return DataFrames. They never shuffle lines by file: lines meet their per-file
facts through a size-checked broadcast join, and everything after that is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.casts import timestamp_case, typed_text
from landfall.functions.text import FIXED, is_oracle_id
from landfall.operators.catalog import bound_columns, is_delimited, layout_facts
from landfall.operators.joins import catalog
from landfall.sources.delimited import (
    fixed_positions,
    split_fields,
)
from landfall.sources.files import data_rows, delivery_files
from landfall.functions.text import strip_cr


def trim_header_footer(specs: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data rows of each request's files under its ``header_count`` and ``footer_count``."""
    delivery = delivery_files(specs, files, lines)
    return data_rows(delivery, lines).select("refid", "file_name", "line_no", "line")


def with_layout(specs: DataFrame, columns: DataFrame) -> DataFrame:
    """Specs of text feeds (delimited or fixed width) with their width and fixed positions.

    Tables without declared columns have width 0; their rows are kept.
    """
    bound = bound_columns(columns)
    facts = catalog(layout_facts(columns))
    positions = catalog(fixed_positions(bound))
    text_feed = is_delimited(F.col("separator"), F.col("table_data_file_format")) | (F.col("separator") == FIXED)
    return specs.where(text_feed).join(facts, "tableid", "left").join(positions, "tableid", "left").withColumn(
        "width", F.coalesce("width", F.lit(0)))


def fielded_rows(specs: DataFrame, files: DataFrame, lines: DataFrame, columns: DataFrame,
                 extra=()) -> DataFrame:
    """Data rows with ``fields``: one string per declared position, for each (request, target).

    Delimited and fixed-width rows are cut in the same projection, each by its own layout.
    """
    laid = with_layout(specs, columns)
    delivery = delivery_files(laid, files, lines)
    rows = data_rows(delivery, lines, extra=("tableid", "separator", "width", "positions", *extra))
    text = strip_cr(F.col("line"))
    cut = F.transform(
        "positions", lambda p: F.nullif(F.trim(F.substr(text, p["start"], p["len"])), F.lit(""))
    )
    split = split_fields(F.col("line"), F.col("separator"), F.col("width"))
    return rows.withColumn("fields", F.when(F.col("separator") == FIXED, cut).otherwise(split))


def column_specs(columns: DataFrame, typed_only: bool = True, skip_oracle_id: bool = False) -> DataFrame:
    """Per tableid, the array of columns to type: id, name, type and date format."""
    bound = bound_columns(columns)
    if typed_only:
        bound = bound.where(F.col("datatype").isNotNull() & (F.col("datatype") != ""))
    if skip_oracle_id:
        bound = bound.where(~is_oracle_id("name"))
    item = F.struct("column_id", "name", "datatype", "date_format")
    return bound.groupBy("tableid").agg(F.sort_array(F.collect_list(item)).alias("cols"))


def catalog_date_formats(columns: DataFrame) -> list[str]:
    """The distinct date formats of the catalog (a handful), to build literal parsers."""
    rows = columns.where(F.trim("date_format") != "").select(F.trim("date_format")).distinct().collect()
    return [r[0] for r in rows]


def long_fields(rows: DataFrame, columns: DataFrame, skip_oracle_id: bool = False) -> DataFrame:
    """One row per (data row, typed column): ``column_id``, ``name``, ``raw`` and its type."""
    cols = catalog(column_specs(columns, skip_oracle_id=skip_oracle_id))
    exploded = rows.join(cols, "tableid", "inner").select(
        "refid",
        "tableid",
        "file_name",
        "line_no",
        F.inline(
            F.transform(
                "cols",
                lambda c: F.struct(
                    c["column_id"].alias("column_id"),
                    c["name"].alias("name"),
                    c["datatype"].alias("datatype"),
                    c["date_format"].alias("date_format"),
                    F.try_element_at("fields", c["column_id"]).alias("raw"),
                ),
            )
        ),
    )
    return exploded


def cast_columns(rows_long: DataFrame, formats: list[str]) -> DataFrame:
    """Raw and typed text per field (typed NULL when the value does not fit its type)."""
    typed = typed_text(F.col("raw"), F.col("datatype"), F.col("date_format"), formats)
    return rows_long.select("refid", "tableid", "file_name", "line_no", "column_id", "raw", typed.alias("typed"))


def parse_timestamps(rows_long: DataFrame, formats: list[str], only_format: str | None = None) -> DataFrame:
    """TIMESTAMP fields parsed by their own date format (optionally one format only)."""
    ts = rows_long.where(F.col("datatype") == "TIMESTAMP")
    if only_format is not None:
        ts = ts.where(F.col("date_format") == only_format)
    value = timestamp_case(F.col("raw"), F.col("date_format"), formats).cast("timestamp_ntz")
    return ts.select("refid", "tableid", "file_name", "line_no", "column_id", "raw", value.alias("value"))
