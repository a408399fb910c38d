"""Append-only audit ledgers: request status, measurements and check results.

A ledger is a Parquet folder written only in append mode; current state is always derived by
aggregation (see ``operators.requests`` and ``operators.measures``). Each run appends one batch
per ledger with the clock value the caller passes in.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.requests import ts_lit
from landfall.session import is_missing_path

STATUS = "request_status"
MEASUREMENTS = "measurements"
CHECK_RESULTS = "check_results"
PLANNED_LOADS = "planned_loads"

SCHEMAS = {
    STATUS: "refid bigint, status string, rec_insert_date timestamp_ntz, dataset_id string, table_name string",
    MEASUREMENTS: "refid bigint, dataset_id string, location string, cnttblfilename string, chk_type string, "
                  "chk_value string, rec_insert_date timestamp_ntz",
    CHECK_RESULTS: "refid bigint, check_name string, source_value string, target_value string, status string, "
                   "rec_insert_date timestamp_ntz",
    PLANNED_LOADS: "refid bigint, tableid int, rec_insert_date timestamp_ntz",
}


class Ledgers:
    """The ledgers under one folder: status, measurements, check results, and the loads that were begun."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, name: str, rows: DataFrame) -> None:
        cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        rows.select(*cols).write.mode("append").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], SCHEMAS[name])

    def seed(self, name: str, rows: DataFrame) -> None:
        """Start a ledger from existing rows (once, when a run begins from a snapshot)."""
        self.append(name, rows)


def final_result_rows(verdicts: DataFrame, clock: datetime) -> DataFrame:
    """FINALRESULT check-result rows from (refid, verdict)."""
    return verdicts.select(
        F.col("refid").cast("bigint"),
        F.lit("FINALRESULT").alias("check_name"),
        F.lit(None).cast("string").alias("source_value"),
        F.lit(None).cast("string").alias("target_value"),
        F.col("verdict").alias("status"),
        ts_lit(clock).alias("rec_insert_date"),
    )
