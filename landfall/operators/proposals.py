"""Column names, types and date formats proposed from what a feed delivers.

Each value votes for every type it fits. The votes are summed per feed, row width and position in one pass, partial sums
first, so only these few totals are shuffled however large the deliveries are. A column gets the first type,
from the strictest on, that enough of its values fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.casts import TWO_DIGIT_YEAR_FORMAT, parse_timestamp
from landfall.functions.text import norm
from landfall.operators.catalog import is_delimited
from landfall.session import materialize
from landfall.sources.delimited import all_fields
from landfall.sources.files import data_rows, delivery_files, delivery_lines

DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", TWO_DIGIT_YEAR_FORMAT)
ENOUGH = 0.9
WHOLE = r"[+-]?(0|[1-9][0-9]*)"  # a needless leading zero makes a number a text, such as a code
DECIMAL = rf"^({WHOLE}(\.[0-9]*)?|[+-]?\.[0-9]+)([eE][+-]?[0-9]+)?$"
FEED = ["dataset", "feed"]


def candidates() -> list[tuple[str, str | None, F.Column]]:
    """Types from the strictest on: name, date format, and whether the trimmed text ``value`` fits."""
    value = F.col("value")

    def is_date(date_format):
        parsed = parse_timestamp(value, date_format).isNotNull()
        return value.rlike("^[0-9]{6}$") & parsed if date_format == TWO_DIGIT_YEAR_FORMAT else parsed

    whole = value.rlike(f"^{WHOLE}$")
    return [*[("TIMESTAMP", one, is_date(one)) for one in DATE_FORMATS], ("INT", None, whole & value.try_cast("int").isNotNull()),
            ("BIGINT", None, whole & value.try_cast("bigint").isNotNull()), ("DOUBLE", None, value.rlike(DECIMAL))]


def _votes(rows: DataFrame, types: list) -> DataFrame:
    """Per feed, row width and position: rows, filled values, and how many fit each type."""
    fields = rows.select(*FEED, all_fields(F.col("line"), F.col("separator")).alias("fields"))
    # Without "outer" Spark would first filter by the fields, and cut each line several times for it.
    values = fields.select(*FEED, F.size("fields").alias("width"), F.posexplode_outer("fields").alias("place", "text"))
    values = values.where("place is not null").select(*FEED, "width", (F.col("place") + 1).alias("column_id"), F.nullif(F.trim("text"), F.lit("")).alias("value"))
    return values.groupBy(*FEED, "width", "column_id").agg(
        F.count("*").alias("rows"), F.count("value").alias("filled"), *[F.count_if(fits).alias(f"fit{n}") for n, (*_, fits) in enumerate(types)])


def _header_names(heads: DataFrame) -> DataFrame:
    """The most frequent header text of each position, of equally frequent ones the smallest."""
    fields = all_fields(F.col("line"), F.col("separator"))
    names = heads.select(*FEED, F.posexplode(fields).alias("place", "text")).withColumn("column_name", norm("text"))
    counts = names.where("column_name != ''").groupBy(*FEED, (F.col("place") + 1).alias("column_id"), "column_name").count()
    best = F.min_by("column_name", F.struct(-F.col("count"), "column_name")).alias("column_name")
    return counts.groupBy(*FEED, "column_id").agg(best)


def propose_columns(first: DataFrame, files: DataFrame, lines: DataFrame, enough: float = ENOUGH) -> DataFrame:
    """Columns of each delimited feed, proposed from all deliveries of the requests in ``first`` (one target each).

    ``dataset``, ``feed``, ``column_id``, ``column_name``, ``data_type``, ``date_format`` and ``filled``, the number of values that
    are not blank. A feed has as many columns as most of its rows have fields. A type needs ``enough`` of the filled values.
    """
    feeds = first.where(is_delimited(F.col("separator"), F.col("table_data_file_format"))).select(
        "refid", "destination_path", "header_count", "footer_count", "separator", norm("dataset_id").alias("dataset"),
        norm("request_table_name").alias("feed"))
    delivery = delivery_files(feeds, files, lines)
    types = candidates()
    votes = materialize(_votes(data_rows(delivery, lines, extra=("separator", *FEED)), types))
    most = Window.partitionBy(*FEED).orderBy(F.desc("rows"), F.desc("width"))
    widths = votes.where("column_id = 1").withColumn("nth", F.row_number().over(most)).where("nth = 1").select(*FEED, "width")
    totals = votes.groupBy(*FEED, "column_id").agg(*[F.sum(name).alias(name) for name in ["filled", *[f"fit{n}" for n in range(len(types))]]])
    heads = delivery_lines(delivery, lines, extra=("separator", *FEED)).where("header_count > 0 and line_no = header_count")
    chosen = F.lit(None).cast("int")
    for n in reversed(range(len(types))):
        chosen = F.when((F.col("filled") > 0) & (F.col(f"fit{n}") >= enough * F.col("filled")), n).otherwise(chosen)
    out = totals.join(widths, FEED).where("column_id <= width").join(_header_names(heads), [*FEED, "column_id"], "left")
    named = [F.get(F.array(*[F.lit(one[part]) for one in types]), chosen) for part in (0, 1)]
    return out.select(*FEED, "column_id", "column_name", F.coalesce(named[0], F.lit("STRING")).alias("data_type"),
                      named[1].alias("date_format"), "filled")


def as_catalog_columns(proposed: DataFrame, first: DataFrame) -> DataFrame:
    """Proposed columns in the shape of ``catalog_columns``, for the target of each feed."""
    targets = first.select(norm("dataset_id").alias("dataset"), norm("request_table_name").alias("feed"), "tableid").distinct()
    name = F.coalesce("column_name", F.concat(F.lit("COLUMN_"), F.col("column_id").cast("string")))
    empty = F.lit("")
    return proposed.join(targets, FEED).select(
        "tableid", "column_id", name.alias("column_name"), empty.alias("column_description"), F.col("data_type").alias("column_datatype"),
        empty.alias("column_position"), F.coalesce("date_format", empty).alias("date_format"), name.alias("sas_column_name"))
