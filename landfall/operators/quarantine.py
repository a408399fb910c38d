"""Rows that do not fit the catalog, set apart from those that do.

Every data row gets one verdict: whether it has as many fields as its target declares columns, and which columns hold a
value that their type does not admit. One write routes each row to the clean or the quarantined side, so both
together are all data rows, each once. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.casts import fails_type
from landfall.functions.text import FIXED, strip_cr
from landfall.operators.joins import catalog
from landfall.operators.records import catalog_date_formats, column_specs, fielded_rows
from landfall.sources.delimited import all_fields


def judged_rows(first: DataFrame, files: DataFrame, lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Every data row of the text requests in ``first`` (one target each), with ``width_ok`` and ``bad_columns``.

    A delimited row fits with exactly the declared number of fields, a fixed-width row if it reaches the last column.
    Missing and blank values are never bad; columns named ORACLE_ID are not checked.
    """
    typed = catalog(column_specs(columns, skip_oracle_id=True)).withColumnRenamed("tableid", "_tableid")
    rows = fielded_rows(first, files, lines, columns, extra=("last_start",))
    rows = rows.join(typed, rows["tableid"] == typed["_tableid"], "left")
    long_enough = F.length(strip_cr("line")) >= F.col("last_start")
    fits = F.when(F.col("separator") == FIXED, long_enough).otherwise(
        F.size(all_fields(F.col("line"), F.col("separator"))) == F.col("width"))
    formats = catalog_date_formats(columns)

    def is_bad(column):
        raw = F.try_element_at("fields", column["column_id"])
        return (F.trim(raw) != "") & fails_type(raw, column["datatype"], column["date_format"], formats)

    bad = F.transform(F.filter("cols", is_bad), lambda column: column["column_id"])
    return rows.select("refid", "file_name", "line_no", "line", F.coalesce(fits, F.lit(False)).alias("width_ok"),
                       F.coalesce(bad, F.array().cast("array<int>")).alias("bad_columns"))


def split_rows(judged: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write judged rows below ``folder``, clean and quarantined ones apart; returns both."""
    quarantined = ~F.col("width_ok") | (F.size("bad_columns") > 0)
    routed = judged.withColumn("quarantined", quarantined)
    routed.write.partitionBy("quarantined").parquet(folder)
    both = judged.sparkSession.read.schema(routed.schema).parquet(folder)
    return both.where("not quarantined").drop("quarantined"), both.where("quarantined").drop("quarantined")
