"""Delivery requests and their append-only status ledger.

Every operator is set-based: it handles all requests at once with semi and anti joins, so a
repeated ``Received`` event never duplicates a request and a NULL refid never empties a result.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import norm

RECEIVED = "Received"
STARTED = "Started"
DI_STARTED = "DI Started"
COMPLETED = "Completed"
FAILED = "Failed"
FAILED_METADATA = "Failed - Technical Metadata is not available"
FAILED_PRIORITY = "Failed - invalid priorityflag"

# Priorities that run at once; OFF-PEAK runs only inside the off-peak window.
RUN_NOW = ("IMMEDIATE", "PEAK")
OFF_PEAK = "OFF-PEAK"
# The off-peak window, exclusive at both ends, wrapping midnight.
OFF_PEAK_STARTS = time(17, 0, 0)
OFF_PEAK_ENDS = time(5, 0, 0)

STATUS_COLUMNS = ("refid", "status", "rec_insert_date", "dataset_id", "table_name")


def ts_lit(value: datetime) -> Column:
    """A wall-clock timestamp literal, the type the ledgers store (no time zone)."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def _status_is(c: str, value: str) -> Column:
    return F.trim(c) == value


def received_matches(requests: DataFrame, status: DataFrame) -> Column:
    """Join condition: a Received event for this request's id, dataset and upper-cased table."""
    return (
        (status["refid"] == requests["unique_id"])
        & (F.trim(status["status"]) == RECEIVED)
        & (F.trim(status["dataset_id"]) == F.trim(requests["dataset_id"]))
        & (F.trim(status["table_name"]) == norm(requests["table_name"]))
    )


def new_requests(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Requests without a matching Received event."""
    return requests.join(status.where(F.col("refid").isNotNull()), received_matches(requests, status), "left_anti")


def pending_requests(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Acknowledged requests with no event other than Received."""
    known = status.where(F.col("refid").isNotNull())
    acknowledged = requests.join(known, received_matches(requests, known), "left_semi")
    moved_on = known.where(F.trim("status") != RECEIVED).select(F.col("refid").alias("_moved"))
    return acknowledged.join(moved_on, acknowledged["unique_id"] == moved_on["_moved"], "left_anti")


def acknowledge_requests(requests: DataFrame, status: DataFrame, as_of: datetime) -> DataFrame:
    """One Received event per new request, stamped ``as_of``, ready to append to the ledger."""
    return new_requests(requests, status).select(
        F.col("unique_id").alias("refid"),
        F.lit(RECEIVED).alias("status"),
        ts_lit(as_of).alias("rec_insert_date"),
        "dataset_id",
        norm("table_name").alias("table_name"),
    )


def in_off_peak_window(as_of: datetime) -> bool:
    t = as_of.time()
    return t > OFF_PEAK_STARTS or t < OFF_PEAK_ENDS


def priority_action(priority: Column, as_of: datetime) -> Column:
    off_peak = F.lit("run" if in_off_peak_window(as_of) else "defer")
    return F.when(priority.isin(*RUN_NOW), F.lit("run")).when(priority == OFF_PEAK, off_peak).otherwise("reject")


def triage_requests(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Label every request run, defer or reject by its priority at ``as_of``."""
    priority = norm("processing_priority")
    return requests.select(
        F.col("unique_id").alias("refid"), priority.alias("priority"), priority_action(priority, as_of).alias("action")
    )


def dispatchable(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Requests with a Received event on their id and no event of another status."""
    known = status.where(F.col("refid").isNotNull())
    received = known.where(F.trim("status") == RECEIVED).select(F.col("refid").alias("_r"))
    moved_on = known.where(F.trim("status") != RECEIVED).select(F.col("refid").alias("_m"))
    return requests.join(received, requests["unique_id"] == received["_r"], "left_semi").join(
        moved_on, requests["unique_id"] == moved_on["_m"], "left_anti"
    )


def dispatch_requests(requests: DataFrame, status: DataFrame, as_of: datetime) -> DataFrame:
    """Triage of the pending requests only."""
    return triage_requests(dispatchable(requests, status), as_of)


def rejection_events(dispatch: DataFrame, requests: DataFrame, as_of: datetime) -> DataFrame:
    """Ledger rows for rejected requests."""
    rejected = dispatch.where(F.col("action") == "reject").select("refid")
    return rejected.join(requests, rejected["refid"] == requests["unique_id"]).select(
        "refid",
        F.lit(FAILED_PRIORITY).alias("status"),
        ts_lit(as_of).alias("rec_insert_date"),
        "dataset_id",
        norm("table_name").alias("table_name"),
    )


def current_request_state(status: DataFrame) -> DataFrame:
    """Each request's newest status (ties: largest text) and event counts."""
    latest = F.max(F.struct("rec_insert_date", "status"))
    return (
        status.where(F.col("refid").isNotNull())
        .groupBy("refid")
        .agg(
            latest.alias("_l"),
            F.count("*").alias("event_count"),
            F.count_if(_status_is("status", RECEIVED)).alias("received_count"),
        )
        .select("refid", F.col("_l.status").alias("status"), F.col("_l.rec_insert_date").alias("status_ts"),
                "event_count", "received_count")
    )


def is_finished(status: Column) -> Column:
    s = F.trim(status)
    return (s == COMPLETED) | s.startswith(FAILED)


def request_turnaround(status: DataFrame) -> DataFrame:
    """Time from first Received to the last Completed or Failed event, in whole seconds."""
    finished = F.max(F.when(is_finished(F.col("status")), F.struct("rec_insert_date", "status")))
    out = (
        status.where(F.col("refid").isNotNull())
        .groupBy("refid")
        .agg(
            F.min(F.when(_status_is("status", RECEIVED), F.col("rec_insert_date"))).alias("received_ts"),
            finished.alias("_f"),
        )
        .select(
            "refid",
            "received_ts",
            F.col("_f.rec_insert_date").alias("finished_ts"),
            F.col("_f.status").alias("outcome"),
        )
    )
    seconds = F.unix_seconds(F.col("finished_ts").cast("timestamp")) - F.unix_seconds(
        F.col("received_ts").cast("timestamp")
    )
    return out.select("refid", "received_ts", "finished_ts", seconds.alias("turnaround_seconds"), "outcome")


def status_events(refids: DataFrame, status: str, at: datetime) -> DataFrame:
    """Ledger rows of one status for (refid, dataset_id, table_name) rows."""
    return refids.select(
        "refid", F.lit(status).alias("status"), ts_lit(at).alias("rec_insert_date"), "dataset_id", "table_name"
    )


# Reference SQL (DuckDB, tables as views) for the ledger queries above.
NEW_REQUESTS_SQL = """
SELECT r.* FROM ingest_requests r
WHERE NOT EXISTS (
  SELECT 1 FROM request_status s
  WHERE s.refid = r.unique_id AND trim(s.status) = 'Received'
    AND trim(s.dataset_id) = trim(r.dataset_id) AND trim(s.table_name) = upper(trim(r.table_name)))
"""

PENDING_REQUESTS_SQL = """
SELECT r.* FROM ingest_requests r
WHERE EXISTS (
  SELECT 1 FROM request_status s
  WHERE s.refid = r.unique_id AND trim(s.status) = 'Received'
    AND trim(s.dataset_id) = trim(r.dataset_id) AND trim(s.table_name) = upper(trim(r.table_name)))
  AND NOT EXISTS (
  SELECT 1 FROM request_status s WHERE s.refid = r.unique_id AND trim(s.status) <> 'Received')
"""

CURRENT_REQUEST_STATE_SQL = """
WITH s AS (SELECT * FROM request_status WHERE refid IS NOT NULL),
ranked AS (
  SELECT refid, status, rec_insert_date,
         row_number() OVER (PARTITION BY refid ORDER BY rec_insert_date DESC, status DESC) AS rn
  FROM s),
counts AS (
  SELECT refid, count(*) AS event_count, count(*) FILTER (WHERE trim(status) = 'Received') AS received_count
  FROM s GROUP BY refid)
SELECT ranked.refid, status, rec_insert_date AS status_ts, event_count, received_count
FROM ranked JOIN counts USING (refid) WHERE rn = 1
"""

REQUEST_TURNAROUND_SQL = """
WITH s AS (SELECT * FROM request_status WHERE refid IS NOT NULL),
fin AS (
  SELECT refid, status, rec_insert_date,
         row_number() OVER (PARTITION BY refid ORDER BY rec_insert_date DESC, status DESC) AS rn
  FROM s WHERE trim(status) = 'Completed' OR starts_with(trim(status), 'Failed')),
rec AS (SELECT refid, min(rec_insert_date) AS received_ts FROM s WHERE trim(status) = 'Received' GROUP BY refid),
ids AS (SELECT DISTINCT refid FROM s)
SELECT ids.refid, rec.received_ts, fin.rec_insert_date AS finished_ts,
       epoch(date_trunc('second', fin.rec_insert_date))::BIGINT - epoch(date_trunc('second', rec.received_ts))::BIGINT
         AS turnaround_seconds,
       fin.status AS outcome
FROM ids LEFT JOIN rec USING (refid) LEFT JOIN fin ON fin.refid = ids.refid AND fin.rn = 1
"""

# Triage at the snapshot clock (the newest status event), the default the jobs use.
TRIAGE_REQUESTS_SQL = """
WITH clock AS (SELECT max(rec_insert_date) AS as_of FROM request_status)
SELECT unique_id AS refid, upper(trim(processing_priority)) AS priority,
  CASE WHEN upper(trim(processing_priority)) IN ('IMMEDIATE', 'PEAK') THEN 'run'
       WHEN upper(trim(processing_priority)) = 'OFF-PEAK' THEN
         CASE WHEN CAST(as_of AS TIME) > TIME '17:00:00' OR CAST(as_of AS TIME) < TIME '05:00:00'
              THEN 'run' ELSE 'defer' END
       ELSE 'reject' END AS action
FROM ingest_requests, clock
"""
