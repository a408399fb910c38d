"""The measurement ledger: newest values, recent pairs, drift, reconciliation and verdicts.

Measurements are append-only rows ``(refid, chk_type, chk_value, rec_insert_date)``. Current
values are derived by aggregation, never by updating rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.requests import ts_lit

FILE_RECORD_COUNT = "FILERECORDCOUNT"
TABLE_RECORD_COUNT = "IMPALARECCOUNT"
FILE_COLUMN_COUNT = "FILECOLUMNCOUNT"
TABLE_COLUMN_COUNT = "IMPALACOLUMNCOUNT"
CONTROL_RECORD_COUNT = "SASRECORDCOUNT"
CONTROL_COLUMN_COUNT = "SASCOLUMNCOUNT"
TABLE_LOCATION = "EXTERNALTABLOC"
TYPE_CHECK = "DATATOSCHEMACHECK"
FINAL_RESULT = "FINALRESULT"
SUCCESS = "Success"
FAILURE = "Failure"

# File-side and table-side measurements that must agree.
RECONCILED_PAIRS = (
    (FILE_RECORD_COUNT, TABLE_RECORD_COUNT),
    (FILE_COLUMN_COUNT, TABLE_COLUMN_COUNT),
)

MEASUREMENT_COLUMNS = ("refid", "dataset_id", "location", "cnttblfilename", "chk_type", "chk_value", "rec_insert_date")
CHECK_RESULT_COLUMNS = ("refid", "check_name", "source_value", "target_value", "status", "rec_insert_date")

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def latest_measurement(measurements: DataFrame) -> DataFrame:
    """Newest value per (refid, chk_type); among ties the largest text, NULLs ignored."""
    newest = F.max(F.struct("rec_insert_date", "chk_value"))
    return (
        measurements.where(F.col("refid").isNotNull() & F.col("chk_type").isNotNull())
        .groupBy("refid", "chk_type")
        .agg(newest.alias("_n"))
        .select("refid", "chk_type", F.col("_n.chk_value").alias("chk_value"),
                F.col("_n.rec_insert_date").alias("measured_at"))
    )


def recent_measurements(measurements: DataFrame, depth: int = 2) -> DataFrame:
    """The ``depth`` newest rows per (refid, chk_type); ties by value, NULL last."""
    w = Window.partitionBy("refid", "chk_type").orderBy(
        F.col("rec_insert_date").desc(), F.col("chk_value").desc_nulls_last()
    )
    return (
        measurements.where(F.col("refid").isNotNull() & F.col("chk_type").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= depth)
        .select("refid", "chk_type", "rank", "chk_value", "rec_insert_date")
    )


def latest_values(measurements: DataFrame, chk_types) -> DataFrame:
    """Wide table of trimmed newest values: one row per refid, one column per check type."""
    latest = latest_measurement(measurements.where(F.col("chk_type").isin(*chk_types)))
    return latest.groupBy("refid").pivot("chk_type", list(chk_types)).agg(F.first(F.trim("chk_value")))


def reconcile_counts(requests: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per request and file/table pair: both newest values present and equal as text."""
    types = [t for pair in RECONCILED_PAIRS for t in pair]
    values = latest_values(measurements, types)
    pairs = F.array(
        *[
            F.struct(F.lit(f"{src}-{tgt}").alias("check_name"), F.col(src).alias("source_value"),
                     F.col(tgt).alias("target_value"))
            for src, tgt in RECONCILED_PAIRS
        ]
    )
    out = (
        requests.select(F.col("unique_id").alias("refid"))
        .join(values, "refid", "left")
        .select("refid", F.inline(pairs))
    )
    ok = F.col("source_value").isNotNull() & F.col("target_value").isNotNull() & (
        F.col("source_value") == F.col("target_value")
    )
    return out.withColumn("status", F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILURE)))


def final_verdict(checks: DataFrame) -> DataFrame:
    """PASS when a request has at least one check and none failed; no checks is FAIL."""
    failed = F.upper(F.trim("status")) == FAILURE.upper()
    return (
        checks.groupBy("refid")
        .agg(F.count("*").alias("_n"), F.count_if(failed).alias("failures"))
        .select("refid", "failures",
                F.when((F.col("_n") > 0) & (F.col("failures") == 0), "PASS").otherwise("FAIL").alias("verdict"))
    )


def count_drift(measurements: DataFrame) -> DataFrame:
    """Change between the two newest control record counts of each request.

    ``a`` is the older and ``b`` the newer value. ``pct_legacy`` keeps the historic formula
    (a - b) / (a + b / 2) * 100; ``pct_symmetric`` divides by the mean of the two.
    """
    counts = measurements.where(
        (F.col("chk_type") == CONTROL_RECORD_COUNT) & F.col("refid").isNotNull() & F.trim("chk_value").rlike(INTEGER_TEXT)
    ).select("refid", "rec_insert_date", F.trim("chk_value").try_cast("bigint").alias("v"))
    counts = counts.where(F.col("v").isNotNull())
    w = Window.partitionBy("refid").orderBy(F.col("rec_insert_date").desc(), F.col("v").desc())
    top = counts.withColumn("_rk", F.row_number().over(w)).where("_rk <= 2")
    pair = top.groupBy("refid").agg(
        F.max(F.when(F.col("_rk") == 2, F.col("v"))).alias("a"),
        F.max(F.when(F.col("_rk") == 1, F.col("v"))).alias("b"),
        F.count("*").alias("_n"),
    ).where("_n = 2")
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    legacy = F.try_divide(a - b, a + b / 2) * 100
    symmetric = F.try_divide(a - b, (a + b) / 2) * 100
    return pair.select(
        "refid",
        "a",
        "b",
        F.round(legacy, 2).alias("pct_legacy"),
        F.round(symmetric, 2).alias("pct_symmetric"),
        F.when(F.col("a") == F.col("b"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"),
    )


def measurement_rows(values: DataFrame, chk_type: str, value_col: str, at: datetime,
                     location_col: str | None = None) -> DataFrame:
    """Ledger rows for one check type from a per-request result (needs ``refid``, ``dataset_id``)."""
    return values.select(
        F.col("refid").cast("bigint").alias("refid"),
        F.col("dataset_id").cast("string").alias("dataset_id"),
        (F.col(location_col) if location_col else F.lit(None)).cast("string").alias("location"),
        F.lit(None).cast("string").alias("cnttblfilename"),
        F.lit(chk_type).alias("chk_type"),
        F.col(value_col).cast("string").alias("chk_value"),
        ts_lit(at).alias("rec_insert_date"),
    )


def check_result_rows(checks: DataFrame, at: datetime) -> DataFrame:
    """Ledger rows for check outcomes (``refid``, ``check_name``, values, ``status``)."""
    return checks.select(
        F.col("refid").cast("bigint").alias("refid"),
        "check_name",
        F.col("source_value").cast("string").alias("source_value"),
        F.col("target_value").cast("string").alias("target_value"),
        "status",
        ts_lit(at).alias("rec_insert_date"),
    )


# Reference SQL (DuckDB, tables as views) for the measurement queries above.
LATEST_MEASUREMENT_SQL = """
WITH m AS (SELECT * FROM measurements WHERE refid IS NOT NULL AND chk_type IS NOT NULL),
top AS (SELECT refid, chk_type, max(rec_insert_date) AS measured_at FROM m GROUP BY refid, chk_type)
SELECT top.refid, top.chk_type, max(m.chk_value) AS chk_value, top.measured_at
FROM top JOIN m ON m.refid = top.refid AND m.chk_type = top.chk_type AND m.rec_insert_date = top.measured_at
GROUP BY top.refid, top.chk_type, top.measured_at
"""

RECENT_MEASUREMENTS_SQL = """
SELECT refid, chk_type, rank, chk_value, rec_insert_date FROM (
  SELECT *, row_number() OVER (PARTITION BY refid, chk_type
                               ORDER BY rec_insert_date DESC, chk_value DESC NULLS LAST) AS rank
  FROM measurements WHERE refid IS NOT NULL AND chk_type IS NOT NULL)
WHERE rank <= 2
"""

COUNT_DRIFT_SQL = """
WITH v AS (
  SELECT refid, rec_insert_date, CAST(trim(chk_value) AS BIGINT) AS v FROM measurements
  WHERE chk_type = 'SASRECORDCOUNT' AND refid IS NOT NULL AND regexp_matches(trim(chk_value), '^[+-]?[0-9]+$')),
r AS (SELECT *, row_number() OVER (PARTITION BY refid ORDER BY rec_insert_date DESC, v DESC) AS rk FROM v),
p AS (
  SELECT refid, max(v) FILTER (WHERE rk = 2) AS a, max(v) FILTER (WHERE rk = 1) AS b
  FROM r WHERE rk <= 2 GROUP BY refid HAVING count(*) = 2)
SELECT refid, a, b,
       round(CASE WHEN a + b / 2 = 0 THEN NULL ELSE (a - b) / (a + b / 2) * 100 END, 2) AS pct_legacy,
       round(CASE WHEN (a + b) / 2 = 0 THEN NULL ELSE (a - b) / ((a + b) / 2) * 100 END, 2) AS pct_symmetric,
       CASE WHEN a = b THEN 'Success' ELSE 'Failure' END AS status
FROM p
"""

RECONCILE_COUNTS_SQL = """
WITH m AS (SELECT * FROM measurements WHERE refid IS NOT NULL AND chk_type IS NOT NULL),
top AS (SELECT refid, chk_type, max(rec_insert_date) AS ts FROM m GROUP BY refid, chk_type),
latest AS (
  SELECT top.refid, top.chk_type, trim(max(m.chk_value)) AS v
  FROM top JOIN m ON m.refid = top.refid AND m.chk_type = top.chk_type AND m.rec_insert_date = top.ts
  GROUP BY top.refid, top.chk_type),
pairs AS (SELECT * FROM (VALUES ('FILERECORDCOUNT', 'IMPALARECCOUNT'), ('FILECOLUMNCOUNT', 'IMPALACOLUMNCOUNT'))
          AS t(src, tgt))
SELECT r.unique_id AS refid, pairs.src || '-' || pairs.tgt AS check_name, s.v AS source_value, t.v AS target_value,
       CASE WHEN s.v IS NOT NULL AND t.v IS NOT NULL AND s.v = t.v THEN 'Success' ELSE 'Failure' END AS status
FROM ingest_requests r CROSS JOIN pairs
LEFT JOIN latest s ON s.refid = r.unique_id AND s.chk_type = pairs.src
LEFT JOIN latest t ON t.refid = r.unique_id AND t.chk_type = pairs.tgt
"""

FINAL_VERDICT_SQL = """
WITH checks AS (""" + RECONCILE_COUNTS_SQL + """)
SELECT refid, count(*) FILTER (WHERE upper(trim(status)) = 'FAILURE') AS failures,
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE upper(trim(status)) = 'FAILURE') = 0
            THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM checks GROUP BY refid
"""
