"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import inspect
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from landfall import jobs
from landfall.operators import catalog, checks, deliveries, measures, requests
from landfall.sources import files
from landfall.sources.landing import TABLE_NAMES

CASES = {
    "new_requests": requests.NEW_REQUESTS_SQL,
    "pending_requests": requests.PENDING_REQUESTS_SQL,
    "current_request_state": requests.CURRENT_REQUEST_STATE_SQL,
    "request_turnaround": requests.REQUEST_TURNAROUND_SQL,
    "latest_measurement": measures.LATEST_MEASUREMENT_SQL,
    "recent_measurements": measures.RECENT_MEASUREMENTS_SQL,
    "count_drift": measures.COUNT_DRIFT_SQL,
    "reconcile_counts": measures.RECONCILE_COUNTS_SQL,
    "final_verdict": measures.FINAL_VERDICT_SQL,
    "landing_inventory": checks.LANDING_INVENTORY_SQL,
    "check_empty_files": checks.CHECK_EMPTY_FILES_SQL,
    "control_totals": checks.CONTROL_TOTALS_SQL,
    "feed_delivery_summary": checks.FEED_DELIVERY_SUMMARY_SQL,
    "declared_column_count": catalog.DECLARED_COLUMN_COUNT_SQL,
    "metadata_readiness": catalog.METADATA_READINESS_SQL,
    "latest_delivery": deliveries.LATEST_DELIVERY_SQL,
    "file_head": files.FILE_HEAD_SQL,
    "resolve_load_specs": catalog.RESOLVE_LOAD_SPECS_SQL,
    "stamp_partition": catalog.STAMP_PARTITION_SQL,
    "file_record_count": checks.FILE_RECORD_COUNT_SQL,
    "triage_requests": requests.TRIAGE_REQUESTS_SQL,
    "run_log": deliveries.RUN_LOG_SQL,
}


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def duck(root, sql):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("snapshot", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, snapshot, name):
    root = os.path.join(data_dir, snapshot)
    job = getattr(jobs, name)
    # Jobs that also append to ledgers are compared without recording.
    df = job(spark, root, record=False) if "record" in inspect.signature(job).parameters else job(spark, root)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    assert Counter(got) == Counter(duck(root, CASES[name]))
