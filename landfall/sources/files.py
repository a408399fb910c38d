"""Landed files as lines: per-file facts, header and footer trimming, the first lines.

Landed content is one row per line ``(dir_path, file_name, line_no, line)``. A delivery is the
set of files whose directory is a request's destination path.

Scale notes: per-file facts are a partial aggregation of the line table (one row per file
leaves each task), and data rows are produced by joining lines with that per-file table, which
is broadcast only after its size is checked. Lines are never shuffled by file, so a file that
holds a tenth of all lines does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import is_blank_line
from landfall.operators.joins import broadcast_if_small


def listing(files: DataFrame) -> DataFrame:
    """The directory listing, one row per (dir_path, file_name)."""
    return files.select("dir_path", "file_name", "size_bytes", "modified_ts").dropDuplicates(["dir_path", "file_name"])


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per file (its last line number) and line rows, from a partial aggregation."""
    return lines.groupBy("dir_path", "file_name").agg(
        F.max("line_no").alias("n_lines"), F.count("*").alias("line_rows")
    )


def delivery_files(specs: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every listed file of each (request, target) with its line count.

    ``specs`` needs ``refid``, ``destination_path``, ``header_count`` and ``footer_count``; every
    other column is carried along. Zero-byte files are kept with zero lines. Only lines in the
    requested directories are counted, so a new delivery does not aggregate the landing history.
    """
    lst = listing(files)
    out = specs.join(lst, specs["destination_path"] == lst["dir_path"], "inner")
    wanted = broadcast_if_small(specs.select(F.col("destination_path").alias("dir_path")).distinct())
    counts = file_line_counts(lines.join(wanted, "dir_path", "left_semi"))
    out = out.join(counts, ["dir_path", "file_name"], "left")
    return out.withColumn("n_lines", F.coalesce("n_lines", F.lit(0))).withColumn(
        "line_rows", F.coalesce("line_rows", F.lit(0))
    )


def delivery_lines(delivery: DataFrame, lines: DataFrame, extra=()) -> DataFrame:
    """All lines of the delivery files, tagged with the file's request columns."""
    keep = ["refid", "dir_path", "file_name", "header_count", "footer_count", "n_lines", *extra]
    side = broadcast_if_small(delivery.select(*dict.fromkeys(keep)))
    return lines.join(side, ["dir_path", "file_name"], "inner")


def data_rows(delivery: DataFrame, lines: DataFrame, extra=()) -> DataFrame:
    """Lines between header and footer, blank lines dropped, original line numbers kept.

    A file of N lines keeps ``H < line_no <= N - F``; lines empty after trimming spaces and a
    final carriage return are dropped.
    """
    tagged = delivery_lines(delivery, lines, extra)
    body = (F.col("line_no") > F.col("header_count")) & (
        F.col("line_no") <= F.col("n_lines") - F.col("footer_count")
    )
    return tagged.where(body & ~is_blank_line(F.col("line")))


def file_head(lines: DataFrame, k: int = 2) -> DataFrame:
    """The first ``k`` lines of every file; the filter reaches the Parquet scan."""
    return lines.where(F.col("line_no") <= k).select("dir_path", "file_name", "line_no", "line")


# Reference SQL (DuckDB, tables as views) for the first lines of every file.
FILE_HEAD_SQL = """
SELECT dir_path, file_name, line_no, line FROM landed_lines WHERE line_no <= 2
"""
