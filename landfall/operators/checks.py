"""Checks of landed files against the catalog and the loaded tables.

Each check is one set-based query over all requests. Measurements and outcomes come back as
DataFrames; the validation job appends them to the ledgers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import FIXED, field_count, fixed_width_count, is_oracle_id, norm, position_start
from landfall.operators.catalog import LOAD_SPECS_CTE, bound_columns, declared_column_count, is_delimited
from landfall.operators.joins import broadcast_if_small, catalog
from landfall.operators.measures import FAILURE, SUCCESS, latest_measurement
from landfall.sources.delimited import split_fields
from landfall.sources.files import delivery_files, delivery_lines, listing

CONTROL_FILE = "control_totals.csv"
EXPORT_HEADER_FILE = "sas_header.txt"
# Control lines carry the column count plus this offset in their third field.
CONTROL_COLUMN_OFFSET = 2


def file_record_count(first: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines and data records of every listed file (zero-byte files included) per request."""
    d = delivery_files(first, files, lines)
    records = F.greatest(F.lit(0), F.col("line_rows") - F.col("header_count") - F.col("footer_count"))
    per_file = d.select("refid", "file_name", F.col("line_rows").alias("line_count"), records.alias("record_count"))
    w = Window.partitionBy("refid")
    return per_file.withColumn("request_total", F.sum("record_count").over(w))


def file_column_count(first: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Field counts of delimited files: line 1, the first data row, and the data-row range."""
    delimited = first.where(is_delimited(F.col("separator"), F.col("table_data_file_format")))
    d = delivery_files(delimited, files, lines)
    tagged = delivery_lines(d, lines, extra=("separator",))
    body = (F.col("line_no") > F.col("header_count")) & (F.col("line_no") <= F.col("n_lines") - F.col("footer_count"))
    data = body & (F.trim(F.regexp_replace("line", r"\r\z", "")) != "")
    n = field_count(F.col("line"), F.col("separator"))
    return tagged.groupBy("refid", "file_name").agg(
        F.max(F.when(F.col("line_no") == 1, n)).alias("first_count"),
        F.min_by(F.when(data, n), F.when(data, F.col("line_no"))).alias("data_first_count"),
        F.min(F.when(data, n)).alias("min_count"),
        F.max(F.when(data, n)).alias("max_count"),
    )


def fixed_width_column_count(first: DataFrame, files: DataFrame, lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Per fixed-width file: the declared count if every data row reaches the last column."""
    facts = catalog(
        columns.groupBy("tableid").agg(
            F.max("column_id").alias("declared"),
            position_start(F.max_by("column_position", "column_id")).alias("last_start"),
        )
    )
    fixed = first.where(F.col("separator") == FIXED).join(facts, "tableid", "inner")
    d = delivery_files(fixed, files, lines)
    tagged = delivery_lines(d, lines, extra=("declared", "last_start"))
    body = (F.col("line_no") > F.col("header_count")) & (F.col("line_no") <= F.col("n_lines") - F.col("footer_count"))
    data = body & (F.trim(F.regexp_replace("line", r"\r\z", "")) != "")
    n = fixed_width_count(F.col("line"), F.col("declared"), F.col("last_start"))
    return tagged.groupBy("refid", "file_name").agg(F.min(F.when(data, n)).cast("int").alias("column_count"))


def check_empty_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Zero-byte files in each request's directory (an alert, not part of the verdict)."""
    empty = listing(files).where(F.col("size_bytes") == 0)
    return requests.join(empty, requests["destination_path"] == empty["dir_path"]).select(
        F.col("unique_id").alias("refid"), "file_name", "modified_ts"
    )


def declared_names(columns: DataFrame, name_col: str = "name", skip_oracle_id: bool = True) -> DataFrame:
    """Per tableid: declared names in column_id order."""
    bound = bound_columns(columns)
    if skip_oracle_id:
        bound = bound.where(~is_oracle_id("name"))
    return bound.groupBy("tableid").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("column_id", F.col(name_col).alias("n")))),
                    lambda x: x["n"]).alias("expected")
    )


def check_header(first: DataFrame, files: DataFrame, lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Whether each delimited file's header line equals the declared names (case ignored)."""
    expected = catalog(declared_names(columns))
    delimited = first.where(is_delimited(F.col("separator"), F.col("table_data_file_format")))
    delimited = delimited.where(F.col("header_count") > 0).join(expected, "tableid", "left")
    d = delivery_files(delimited, files, lines)
    tagged = delivery_lines(d, lines, extra=("separator", "expected"))
    header = tagged.where(F.col("line_no") == F.col("header_count"))
    n = field_count(F.col("line"), F.col("separator"))
    parsed = split_fields(F.col("line"), F.col("separator"), n)
    found = F.transform(
        F.filter(parsed, lambda x: norm(F.coalesce(x, F.lit(""))) != "ORACLE_ID"),
        lambda x: norm(F.coalesce(x, F.lit(""))),
    )
    want = F.transform(F.coalesce("expected", F.array().cast("array<string>")), lambda x: norm(x))
    return header.select("refid", "file_name", F.coalesce(found == want, F.lit(False)).alias("matches"),
                         n.alias("header_fields"))


def export_header_dir(destination_path):
    """``/landing/x/...`` → ``/export/x/...``: where a delivery's export header is placed."""
    return F.concat(F.lit("/export/"), F.regexp_replace(destination_path, r"^/landing/", ""))


def check_export_header(first: DataFrame, lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Quoted names on line 1 of the export header must equal the export names, case-sensitive."""
    bound = bound_columns(columns)
    expected = catalog(
        bound.groupBy("tableid").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("column_id", "sas_name"))), lambda x: x["sas_name"])
            .alias("expected")
        )
    )
    req = first.select("refid", "tableid", export_header_dir(F.col("destination_path")).alias("export_dir"))
    req = req.join(expected, "tableid", "left")
    heads = lines.where((F.col("file_name") == EXPORT_HEADER_FILE) & (F.col("line_no") == 1))
    joined = heads.join(broadcast_if_small(req), heads["dir_path"] == req["export_dir"], "inner")
    names = F.regexp_extract_all("line", F.lit("'([^']*)'"), 1)
    want = F.coalesce("expected", F.array().cast("array<string>"))
    return joined.select(
        "refid",
        F.size(names).alias("found_count"),
        F.size(want).alias("expected_count"),
        F.coalesce(names == want, F.lit(False)).alias("matches"),
    )


def control_totals(lines: DataFrame, index_fix: int = 0) -> DataFrame:
    """Control-total lines ``TABLE,rows,code``: rows, and columns = digits of code - 2 - fix."""
    ctl = lines.where(F.col("file_name") == CONTROL_FILE)
    f1 = F.split_part("line", F.lit(","), F.lit(1))
    f2 = F.trim(F.split_part("line", F.lit(","), F.lit(2)))
    digits = F.regexp_replace(F.split_part("line", F.lit(","), F.lit(3)), "[^0-9]", "")
    return ctl.select(
        "dir_path",
        "line_no",
        norm(f1).alias("table"),
        F.when(f2.rlike(r"^[+-]?[0-9]+$"), f2.try_cast("bigint")).alias("rows"),
        F.when(digits != "", digits.try_cast("int") - CONTROL_COLUMN_OFFSET - index_fix).alias("columns"),
    )


def delivery_day(path) -> F.Column:
    """The ``yyyyMMdd`` folder of a delivery path."""
    return F.nullif(F.regexp_extract(path, r"/([0-9]{8})(/|$)", 1), F.lit(""))


def control_matches(requests: DataFrame, controls: DataFrame) -> DataFrame:
    """Control rows matched to requests: same dataset (lower-cased), delivery day and table.

    Several matching rows give the largest counts.
    """
    ctl = controls.select(
        F.lower(F.regexp_extract("dir_path", r"/([^/]+)/control/", 1)).alias("dataset"),
        F.regexp_extract("dir_path", r"/control/([0-9]{8})", 1).alias("day"),
        "table",
        "rows",
        "columns",
    )
    req = requests.select(
        F.col("unique_id").alias("refid"),
        F.lower(F.trim("dataset_id")).alias("dataset"),
        delivery_day(F.col("destination_path")).alias("day"),
        norm("table_name").alias("table"),
    )
    return req.join(ctl, ["dataset", "day", "table"], "inner").groupBy("refid").agg(
        F.max("rows").alias("rows"), F.max("columns").alias("columns"))


def reconcile_control_totals(requests: DataFrame, controls: DataFrame, record_counts: DataFrame) -> DataFrame:
    """Each request's file records against the control total for its table, dataset and day."""
    matched = control_matches(requests, controls).select("refid", F.col("rows").alias("control_rows"))
    totals = record_counts.select("refid", F.col("request_total").alias("file_rows")).distinct()
    out = matched.join(totals, "refid", "left")
    ok = F.col("control_rows").isNotNull() & (F.col("control_rows") == F.col("file_rows"))
    return out.select("refid", "control_rows", "file_rows",
                      F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"))


def reconcile_control_columns(first: DataFrame, requests: DataFrame, controls: DataFrame, columns: DataFrame) -> DataFrame:
    """Each request's column count in its control file against the columns its first target declares."""
    matched = control_matches(requests, controls).select("refid", F.col("columns").alias("control_columns"))
    declared = catalog(declared_column_count(columns).select("tableid", F.col("declared_count").alias("declared_columns")))
    targets = first.select("refid", "tableid").join(declared, "tableid", "left").select("refid", "declared_columns")
    same = F.coalesce(F.col("control_columns") == F.col("declared_columns"), F.lit(False))
    return matched.join(targets, "refid", "left").select(
        "refid", "control_columns", "declared_columns", F.when(same, SUCCESS).otherwise(FAILURE).alias("status"))


def check_table_location(context: DataFrame, status: DataFrame, measurements: DataFrame) -> DataFrame:
    """Expected staging location from the landing path and DI Started date, against the actual."""
    di = status.where(F.col("refid").isNotNull() & (F.trim("status") == "DI Started")).groupBy("refid").agg(
        F.max("rec_insert_date").alias("di_ts")
    )
    ctx = context.select("refid", "landing_path", "dataset_id", "request_table_name").dropDuplicates(["refid"])
    ctx = ctx.where(F.col("landing_path").isNotNull()).join(di, "refid", "inner")
    path = F.regexp_replace("landing_path", r"^s3a:", "s3:")
    parts = F.split(path, "/", -1)
    bucket = F.replace(F.element_at(parts, 3), F.lit("-landing-"), F.lit("-raw-"))
    zone = F.array_position(parts, "Zone")
    security = F.when(zone > 0, F.try_element_at(parts, (zone + 1).cast("int")))
    expected = F.concat_ws(
        "/",
        F.element_at(parts, 1),
        F.lit(""),
        bucket,
        F.lit("Raw"),
        security,
        F.col("dataset_id"),
        F.date_format("di_ts", "yyyyMMdd"),
        norm("request_table_name"),
    )
    expected = F.when(security.isNotNull() & bucket.isNotNull(), expected)
    actual = latest_measurement(measurements.where(F.col("chk_type") == "EXTERNALTABLOC")).select(
        "refid", F.col("chk_value").alias("actual")
    )
    out = ctx.select("refid", expected.alias("expected")).join(actual, "refid", "left")
    ok = F.col("expected").isNotNull() & (F.col("expected") == F.col("actual"))
    return out.select("refid", "expected", "actual", F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"))


def check_types(first: DataFrame, rows_long: DataFrame, columns: DataFrame, fails: F.Column) -> DataFrame:
    """Per request and column: non-blank raw values whose typed value is NULL (``fails``).

    Every data row counts. Counts are partial aggregates, so only (request, column) totals
    cross the shuffle. Columns without bad values report 0.
    """
    bad = rows_long.where(~is_oracle_id("name")).groupBy("refid", "column_id").agg(
        F.count_if((F.trim("raw") != "") & fails).alias("bad_count")
    )
    bound = bound_columns(columns).where(
        ~is_oracle_id("name") & F.col("datatype").isNotNull() & (F.col("datatype") != "")
    )
    grid = first.select("refid", "tableid").join(catalog(bound.select("tableid", "column_id", "name")), "tableid")
    out = grid.join(bad, ["refid", "column_id"], "left").select(
        "refid", "column_id", F.col("name").alias("column_name"), F.coalesce("bad_count", F.lit(0)).alias("bad_count")
    )
    w = Window.partitionBy("refid")
    status = F.when(F.max("bad_count").over(w) == 0, F.lit(SUCCESS)).otherwise(F.lit(FAILURE))
    return out.withColumn("status", status)


def landing_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per directory: files, empty files, bytes, lines and the range of arrival times."""
    lst = listing(files)
    per_file_lines = lines.groupBy("dir_path", "file_name").agg(F.count("*").alias("n"))
    joined = lst.join(per_file_lines, ["dir_path", "file_name"], "left")
    return joined.groupBy("dir_path").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("bytes"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
        F.min("modified_ts").alias("first_ts"),
        F.max("modified_ts").alias("last_ts"),
    )


def feed_delivery_summary(requests: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per raw feed: requests, and the files, bytes and lines in their directories."""
    feeds = requests.groupBy(norm("table_name").alias("feed")).agg(F.count("*").alias("requests"))
    feed_dirs = requests.select(norm("table_name").alias("feed"), F.col("destination_path").alias("dir_path")).distinct()
    per_file_lines = lines.groupBy("dir_path", "file_name").agg(F.count("*").alias("n"))
    per_dir = listing(files).join(per_file_lines, ["dir_path", "file_name"], "left").groupBy("dir_path").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines")
    )
    volume = feed_dirs.join(per_dir, "dir_path", "inner").groupBy("feed").agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.sum("lines").alias("lines")
    )
    return feeds.join(volume, "feed", "left").select(
        "feed",
        "requests",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


# Reference SQL (DuckDB, tables as views) for the listing and control-file queries above.
LANDING_INVENTORY_SQL = """
WITH f AS (SELECT DISTINCT dir_path, file_name, size_bytes, modified_ts FROM landed_files),
l AS (SELECT dir_path, file_name, count(*) AS n FROM landed_lines GROUP BY dir_path, file_name)
SELECT f.dir_path, count(*) AS files, count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       sum(size_bytes) AS bytes, coalesce(sum(l.n), 0) AS lines, min(modified_ts) AS first_ts,
       max(modified_ts) AS last_ts
FROM f LEFT JOIN l USING (dir_path, file_name) GROUP BY f.dir_path
"""

CHECK_EMPTY_FILES_SQL = """
SELECT r.unique_id AS refid, f.file_name, f.modified_ts
FROM ingest_requests r JOIN (SELECT DISTINCT dir_path, file_name, size_bytes, modified_ts FROM landed_files) f
  ON f.dir_path = r.destination_path
WHERE f.size_bytes = 0
"""

CONTROL_TOTALS_SQL = """
SELECT dir_path, line_no, upper(trim(split_part(line, ',', 1))) AS "table",
       CASE WHEN regexp_matches(trim(split_part(line, ',', 2)), '^[+-]?[0-9]+$')
            THEN CAST(trim(split_part(line, ',', 2)) AS BIGINT) END AS "rows",
       CASE WHEN regexp_replace(split_part(line, ',', 3), '[^0-9]', '', 'g') <> ''
            THEN CAST(regexp_replace(split_part(line, ',', 3), '[^0-9]', '', 'g') AS INTEGER) - 2 END AS "columns"
FROM landed_lines WHERE file_name = 'control_totals.csv'
"""

FEED_DELIVERY_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT dir_path, file_name, size_bytes FROM landed_files),
l AS (SELECT dir_path, file_name, count(*) AS n FROM landed_lines GROUP BY dir_path, file_name),
per_dir AS (
  SELECT f.dir_path, count(*) AS files, sum(size_bytes) AS bytes, coalesce(sum(l.n), 0) AS lines
  FROM f LEFT JOIN l USING (dir_path, file_name) GROUP BY f.dir_path),
feeds AS (SELECT upper(trim(table_name)) AS feed, count(*) AS requests FROM ingest_requests GROUP BY 1),
dirs AS (SELECT DISTINCT upper(trim(table_name)) AS feed, destination_path AS dir_path FROM ingest_requests),
vol AS (SELECT feed, sum(files) AS files, sum(bytes) AS bytes, sum(lines) AS lines
        FROM dirs JOIN per_dir USING (dir_path) GROUP BY feed)
SELECT feed, requests, CAST(coalesce(files, 0) AS BIGINT) AS files, CAST(coalesce(bytes, 0) AS BIGINT) AS bytes,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines
FROM feeds LEFT JOIN vol USING (feed)
"""

FILE_RECORD_COUNT_SQL = "WITH " + LOAD_SPECS_CTE + """,
first AS (SELECT * FROM specs QUALIFY row_number() OVER (PARTITION BY refid ORDER BY tableid) = 1),
f AS (SELECT DISTINCT dir_path, file_name FROM landed_files),
l AS (SELECT dir_path, file_name, count(*) AS n FROM landed_lines GROUP BY dir_path, file_name),
per AS (
  SELECT first.refid, f.file_name, coalesce(l.n, 0) AS line_count,
         greatest(0, coalesce(l.n, 0) - first.header_count - first.footer_count) AS record_count
  FROM first JOIN f ON f.dir_path = first.destination_path
  LEFT JOIN l ON l.dir_path = f.dir_path AND l.file_name = f.file_name)
SELECT refid, file_name, line_count, record_count, sum(record_count) OVER (PARTITION BY refid) AS request_total
FROM per
"""
