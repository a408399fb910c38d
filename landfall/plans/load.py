"""End-to-end jobs: load pending requests, validate the loads, and run a whole cycle.

``load_requests``: pending requests with a valid priority are checked for catalog readiness;
ready ones are read, trimmed, typed and written to their curated tables, the others are marked
failed. Status events ``Started``, ``DI Started`` and ``Completed`` (or a failure) are appended
to the status ledger. A table that cannot be written fails its own requests only. Every load is noted
before it begins, so the next run takes up what an aborted one left without an outcome; loading that again
gives the same tables.

``validate_loads``: per loaded request and target, file and table row counts and column counts
are measured and reconciled; measurements, check outcomes and a ``FINALRESULT`` per request are
appended to the ledgers. Zero-byte files and header mismatches are reported on the side and do
not change the verdict.

``ingestion_cycle``: acknowledge new requests, dispatch, load what runs now, then validate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import FIXED, field_count, fixed_width_count, norm, position_start
from landfall.operators import catalog as cat
from landfall.operators import checks
from landfall.operators import measures as ms
from landfall.operators import requests as req
from landfall.operators.joins import catalog
from landfall.plans.curated import Warehouse, create_curated_tables, load_curated, target_table_defs
from landfall.plans.ledgers import CHECK_RESULTS, MEASUREMENTS, PLANNED_LOADS, STATUS, Ledgers, final_result_rows
from landfall.sources.files import data_rows, delivery_files
from landfall.session import materialize
from landfall.sources.landing import Landing

EXPORT_HEADER = "EXPORTHEADER"
VALID_PRIORITIES = ("IMMEDIATE", "PEAK", "OFF-PEAK")
LOAD_SUMMARY = ("refid bigint, tableid int, target_table string, data_year int, data_source string, "
                "load_mode string, rows_loaded bigint, status string")


@dataclass
class LoadResult:
    summary: DataFrame          # one row per (request, target), or per failed request
    specs: DataFrame            # load specs of the loaded (ready) requests
    written: DataFrame          # (tableid, refid, data_year, data_source, load_mode, rows_written)
    defs: list
    facts: DataFrame            # (refid, tableid, rows, file_column_count) of the delivered files
    files: DataFrame            # listing and lines of the deliveries
    lines: DataFrame


def data_row_counts(specs: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data rows per (request, target) under each target's own header and footer counts."""
    d = delivery_files(specs, files, lines)
    return data_rows(d, lines, extra=("tableid",)).groupBy("refid", "tableid").agg(F.count("*").alias("rows"))


def load_requests(spark: SparkSession, wh: Warehouse, t: Landing, status: DataFrame, ledgers: Ledgers,
                  clock: datetime, requests: DataFrame | None = None) -> LoadResult:
    """Load ``requests``, by default those of valid priority that are pending or were left by an aborted run."""
    if requests is None:
        waiting = req.pending_requests(t.ingest_requests, status).unionByName(
            interrupted_requests(t.ingest_requests, status, ledgers))
        requests = waiting.where(norm("processing_priority").isin(*VALID_PRIORITIES))
    ready = cat.metadata_readiness(requests, t.catalog_tables, t.catalog_columns)
    who = requests.select(F.col("unique_id").alias("refid"), "dataset_id", norm("table_name").alias("table_name"))
    who = materialize(who.join(ready, "refid"))
    ledgers.append(STATUS, req.status_events(who, req.STARTED, clock))
    ledgers.append(STATUS, req.status_events(who.where(~F.col("ready")), req.FAILED_METADATA, clock))
    ready_ids = who.where("ready").select("refid")
    specs = cat.resolve_load_specs(requests, t.catalog_tables, t.catalog_datasets).join(ready_ids, "refid", "left_semi")
    specs = materialize(specs)
    ledgers.append(STATUS, req.status_events(who.where("ready"), req.DI_STARTED, clock))
    needed = specs.select("tableid").distinct()
    defs = target_table_defs(t.catalog_tables.join(needed, "tableid", "left_semi"), t.catalog_columns,
                             t.catalog_datasets)
    ledgers.append(PLANNED_LOADS, specs.select("refid", "tableid", req.ts_lit(clock).alias("rec_insert_date")))
    failures: dict[int, str] = {}
    create_curated_tables(spark, wh, defs)
    sent = specs.select("destination_path").union(specs.select(checks.export_header_dir(F.col("destination_path"))))
    files, lines = t.delivered(sent.toDF("dir_path").distinct())
    written = materialize(load_curated(spark, wh, specs, files, lines, t.catalog_columns, defs, failures))
    # One table that cannot be written fails its own requests, not those of other tables.
    broken = specs.where(F.col("tableid").isin(list(failures))).select("refid").distinct()
    ready = who.where("ready").join(broken.withColumn("broken", F.lit(True)), "refid", "left")
    outcome = materialize(ready.withColumn("outcome", F.when(F.col("broken"), req.FAILED).otherwise(req.COMPLETED)))
    for status_text in (req.COMPLETED, req.FAILED):
        ledgers.append(STATUS, req.status_events(outcome.where(F.col("outcome") == status_text), status_text, clock))
    specs = specs.join(outcome.select("refid", "outcome"), "refid")
    good = materialize(specs.where(F.col("outcome") == req.COMPLETED).drop("outcome"))
    written = written.join(good.select("refid", "tableid"), ["refid", "tableid"], "left_semi")
    located = written.join(good.select("refid", "tableid", "dataset_id", "target_table"), ["refid", "tableid"])
    ledgers.append(MEASUREMENTS, ms.measurement_rows(located, ms.TABLE_LOCATION, "staged_at", clock, "target_table"))
    facts = materialize(delivery_facts(good, files, lines, t.catalog_columns))
    loaded = specs.join(facts.select("refid", "tableid", "rows"), ["refid", "tableid"], "left").select(
        "refid",
        "tableid",
        "target_table",
        "data_year",
        norm("table_dataset").alias("data_source"),
        F.when(cat.is_incremental(F.col("load_type")), "incremental").otherwise("full").alias("load_mode"),
        F.coalesce("rows", F.lit(0)).alias("rows_loaded"),
        F.col("outcome").alias("status"),
    )
    failed = who.where(~F.col("ready")).select(
        "refid",
        F.lit(None).cast("int").alias("tableid"),
        F.lit(None).cast("string").alias("target_table"),
        F.lit(None).cast("int").alias("data_year"),
        norm("dataset_id").alias("data_source"),
        F.lit(None).cast("string").alias("load_mode"),
        F.lit(0).cast("bigint").alias("rows_loaded"),
        F.lit(req.FAILED_METADATA).alias("status"),
    )
    return LoadResult(materialize(loaded.unionByName(failed)), good, written, defs, facts, files, lines)


def table_counts(spark: SparkSession, wh: Warehouse, result: LoadResult) -> DataFrame:
    """Rows stored per written partition, read with partition filters (pruned scans)."""
    by_id = {d["tableid"]: d for d in result.defs}
    parts = result.written.select("tableid", "data_year", "data_source").distinct().collect()
    out = []
    seen = set()
    for p in parts:
        d = by_id[p["tableid"]]
        key = (d["final_db"], d["table_name"].lower(), p["data_year"], p["data_source"])
        if key in seen:
            continue
        seen.add(key)
        df = spark.table(wh.table(d["final_db"] or "default", d["table_name"]))
        year = F.col("data_year").isNull() if p["data_year"] is None else F.col("data_year") == p["data_year"]
        pruned = df.where(year & (F.col("data_source") == p["data_source"]))
        out.append(pruned.groupBy("ingest_refid").count().select(
            F.lit(d["table_name"]).alias("target_table"), F.lit(p["data_year"]).cast("int").alias("data_year"),
            F.lit(p["data_source"]).alias("data_source"), F.col("ingest_refid").alias("refid"),
            F.col("count").alias("rows")))
    if not out:
        return spark.createDataFrame([], "target_table string, data_year int, data_source string, refid bigint, "
                                         "rows bigint")
    union = out[0]
    for o in out[1:]:
        union = union.unionByName(o)
    return union


def delivery_facts(specs: DataFrame, files: DataFrame, lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Per (request, target), in one pass over the lines: data rows, and the largest (over files)
    field count of a file's first data row (declared count or 0 for fixed width)."""
    facts = catalog(columns.groupBy("tableid").agg(
        F.max("column_id").alias("declared"),
        position_start(F.max_by("column_position", "column_id")).alias("last_start")))
    s = specs.join(facts, "tableid", "left")
    d = delivery_files(s, files, lines)
    rows = data_rows(d, lines, extra=("tableid", "separator", "declared", "last_start"))
    n = F.when(F.col("separator") == FIXED, fixed_width_count(F.col("line"), F.col("declared"), F.col("last_start"))) \
        .otherwise(field_count(F.col("line"), F.col("separator")))
    per_file = rows.groupBy("refid", "tableid", "file_name").agg(
        F.count("*").alias("rows"), F.min_by(n, F.col("line_no")).alias("n"))
    return per_file.groupBy("refid", "tableid").agg(
        F.sum("rows").alias("rows"), F.max("n").cast("int").alias("file_column_count"))


def stopped_by_export_header(t: Landing, result: LoadResult, ledgers: Ledgers, clock: datetime) -> DataFrame:
    """Loaded requests (``refid``) whose export header differs from the declared export names; recorded as failures."""
    found = materialize(checks.check_export_header(cat.first_targets(result.specs), result.lines, t.catalog_columns))
    rows = found.select("refid", F.lit(EXPORT_HEADER).alias("check_name"), F.col("found_count").cast("string").alias("source_value"),
                        F.col("expected_count").cast("string").alias("target_value"),
                        F.when(F.col("matches"), ms.SUCCESS).otherwise(ms.FAILURE).alias("status"))
    ledgers.append(CHECK_RESULTS, ms.check_result_rows(rows, clock))
    return found.where(~F.col("matches")).select("refid").distinct()


def validate_loads(spark: SparkSession, wh: Warehouse, t: Landing, result: LoadResult, ledgers: Ledgers,
                   clock: datetime, stop_at_export_header: bool = False) -> DataFrame:
    """Reconcile each loaded (request, target) and record measurements, outcomes and verdicts.

    With ``stop_at_export_header``, requests whose export header does not match are not validated: they get no
    measurements and no verdict until the sender corrects it.
    """
    specs = result.specs
    loaded = result.summary.where(F.col("tableid").isNotNull() & (F.col("status") == req.COMPLETED))
    if stop_at_export_header:
        stopped = stopped_by_export_header(t, result, ledgers, clock)
        specs, loaded = (df.join(stopped, "refid", "left_anti") for df in (specs, loaded))
    facts = result.facts
    file_rows = facts.select("refid", "tableid", F.col("rows").alias("file_record_count"))
    stored = table_counts(spark, wh, result).select("refid", "data_year", "data_source", "target_table",
                                                   F.col("rows").alias("stored"))
    written = result.written.select("refid", "tableid", "rows_written")
    table_rows = loaded.join(stored, ["refid", "data_year", "data_source", "target_table"], "left").join(
        written, ["refid", "tableid"], "left")
    # A request whose partition a newer request replaced in the same run keeps the count its own
    # write produced; every other count is read back from the table.
    table_rows = table_rows.select("refid", "tableid", F.coalesce("stored", "rows_written", F.lit(0)).alias(
        "table_record_count"))
    file_cols = facts.select("refid", "tableid", "file_column_count")
    declared = catalog(cat.declared_column_count(t.catalog_columns)).select(
        "tableid", F.col("declared_count").alias("declared_column_count"))
    out = (
        loaded.select("refid", "tableid")
        .join(file_rows, ["refid", "tableid"], "left")
        .join(table_rows, ["refid", "tableid"], "left")
        .join(file_cols, ["refid", "tableid"], "left")
        .join(declared, "tableid", "left")
    )
    rows_ok = F.col("file_record_count").isNotNull() & (F.col("file_record_count") == F.col("table_record_count"))
    cols_ok = F.col("file_column_count").isNotNull() & (F.col("file_column_count") == F.col("declared_column_count"))
    out = out.select(
        "refid", "tableid",
        F.coalesce("file_record_count", F.lit(0)).cast("bigint").alias("file_record_count"),
        F.col("table_record_count").cast("bigint"),
        "file_column_count",
        "declared_column_count",
        F.when(rows_ok & cols_ok, "PASS").otherwise("FAIL").alias("verdict"),
    )
    out = materialize(out)
    _record_validation(t, specs, out, ledgers, clock)
    empty, header = side_reports(t, specs, result.files, result.lines)
    empty.write.mode("append").parquet(f"{ledgers.root}/alerts/empty_files")
    header.write.mode("append").parquet(f"{ledgers.root}/alerts/header_checks")
    return out


def _record_validation(t: Landing, specs: DataFrame, out: DataFrame, ledgers: Ledgers, clock: datetime) -> None:
    ctx = out.join(specs.select("refid", "tableid", "dataset_id", "destination_path", "final_db", "target_table"),
                   ["refid", "tableid"])
    table_loc = F.concat_ws(".", F.col("final_db"), F.lower("target_table"))
    batch = None
    for chk, col, loc in (
        (ms.FILE_RECORD_COUNT, "file_record_count", "destination_path"),
        (ms.TABLE_RECORD_COUNT, "table_record_count", None),
        (ms.FILE_COLUMN_COUNT, "file_column_count", "destination_path"),
        (ms.TABLE_COLUMN_COUNT, "declared_column_count", None),
    ):
        rows = ms.measurement_rows(ctx.withColumn("_loc", table_loc), chk, col, clock, loc or "_loc")
        batch = rows if batch is None else batch.unionByName(rows)
    ledgers.append(MEASUREMENTS, batch)
    checks_rows = None
    for src, tgt, a, b in (
        (ms.FILE_RECORD_COUNT, ms.TABLE_RECORD_COUNT, "file_record_count", "table_record_count"),
        (ms.FILE_COLUMN_COUNT, ms.TABLE_COLUMN_COUNT, "file_column_count", "declared_column_count"),
    ):
        ok = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) == F.col(b))
        rows = out.select("refid", F.lit(f"{src}-{tgt}").alias("check_name"), F.col(a).cast("string").alias(
            "source_value"), F.col(b).cast("string").alias("target_value"),
            F.when(ok, ms.SUCCESS).otherwise(ms.FAILURE).alias("status"))
        checks_rows = rows if checks_rows is None else checks_rows.unionByName(rows)
    ledgers.append(CHECK_RESULTS, ms.check_result_rows(checks_rows, clock))
    verdicts = out.groupBy("refid").agg(F.when(F.count_if(F.col("verdict") == "FAIL") == 0, "PASS").otherwise(
        "FAIL").alias("verdict"))
    ledgers.append(CHECK_RESULTS, final_result_rows(verdicts, clock))


def side_reports(t: Landing, specs: DataFrame, files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zero-byte files and header matches of the loaded requests (alerts, not verdicts)."""
    loaded_ids = specs.select(F.col("refid").alias("unique_id")).distinct()
    reqs = t.ingest_requests.join(loaded_ids, "unique_id", "left_semi")
    empty = checks.check_empty_files(reqs, files)
    first = cat.first_targets(specs)
    header = checks.check_header(first, files, lines, t.catalog_columns)
    return empty, header


def runnable_requests(requests: DataFrame, dispatch: DataFrame) -> DataFrame:
    """The requests that the dispatcher lets run now."""
    run = dispatch.where(F.col("action") == "run").select(F.col("refid").alias("unique_id"))
    return requests.join(run, "unique_id", "left_semi")


def interrupted_requests(requests: DataFrame, status: DataFrame, ledgers: Ledgers) -> DataFrame:
    """Requests whose load was begun but has no outcome: the run was aborted."""
    begun = ledgers.read(PLANNED_LOADS).select(F.col("refid").alias("unique_id")).distinct()
    ended = status.where(req.is_finished(F.col("status"))).select(F.col("refid").alias("unique_id"))
    return requests.join(begun, "unique_id", "left_semi").join(ended, "unique_id", "left_anti")


def ingestion_cycle(spark: SparkSession, wh: Warehouse, t: Landing, ledgers: Ledgers, clock: datetime,
                    status: DataFrame | None = None) -> DataFrame:
    """Acknowledge, dispatch, load what runs now and validate it; one summary row per request.

    ``status`` holds all status events known so far, by default the snapshot's. A request whose export header does
    not match has no verdict.
    """
    status = t.request_status if status is None else status
    resumed = materialize(interrupted_requests(t.ingest_requests, status, ledgers))
    ack = materialize(req.acknowledge_requests(t.ingest_requests, status, clock))
    ledgers.append(STATUS, ack)
    status = status.unionByName(ack)
    dispatch = materialize(req.dispatch_requests(t.ingest_requests, status, clock))
    rejected = req.rejection_events(dispatch, t.ingest_requests, clock)
    ledgers.append(STATUS, rejected)
    runnable = runnable_requests(t.ingest_requests, dispatch).unionByName(resumed)
    result = load_requests(spark, wh, t, status, ledgers, clock, requests=runnable)
    verdicts = validate_loads(spark, wh, t, result, ledgers, clock, stop_at_export_header=True)
    per_request = verdicts.groupBy("refid").agg(
        F.when(F.count_if(F.col("verdict") == "FAIL") == 0, "PASS").otherwise("FAIL").alias("verdict"))
    loads = result.summary.groupBy("refid").agg(F.max("status").alias("load_status"), F.sum("rows_loaded").alias("rows_loaded"))
    return (
        t.ingest_requests.select(F.col("unique_id").alias("refid"))
        .join(ack.select("refid", F.lit(True).alias("acknowledged")), "refid", "left")
        .join(dispatch.select("refid", "action"), "refid", "left")
        .join(loads, "refid", "left")
        .join(per_request, "refid", "left")
        .select("refid", F.coalesce("acknowledged", F.lit(False)).alias("acknowledged"), "action", "load_status",
                "rows_loaded", "verdict")
    )


def catch_up(spark: SparkSession, wh: Warehouse, t: Landing, ledgers: Ledgers, clocks: list[datetime]) -> DataFrame:
    """Run one cycle at each of ``clocks`` on the same ledgers and warehouse, until nothing is left to do.

    Returns the requests that ended in one of them: ``refid``, ``cycle`` (from 1), ``status``, its last event, and
    ``rows_loaded``, 0 if it failed. The status ledger must already hold the earlier events.
    """
    ended = []
    for number, clock in enumerate(clocks, 1):
        before = materialize(ledgers.read(STATUS))
        cycle = materialize(ingestion_cycle(spark, wh, t, ledgers, clock, before))
        rejected = cycle.where("action = 'reject'").select("refid", F.lit(req.FAILED_PRIORITY).alias("status"), F.lit(0).alias("rows_loaded"))
        loaded = cycle.where("load_status is not null").select("refid", F.col("load_status").alias("status"), "rows_loaded")
        ended.append(loaded.unionByName(rejected).withColumn("cycle", F.lit(number)))
        if cycle.where("action = 'defer'").isEmpty():
            break
    return reduce(DataFrame.unionByName, ended).select(
        "refid", "cycle", "status", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))
