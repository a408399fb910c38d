"""Jobs over one landing-zone snapshot directory.

Every function here takes ``(spark, root)`` (``root`` holds the snapshot's Parquet tables, see
``landfall.sources.landing``) and returns a DataFrame. Jobs that write (loads, validation,
streaming) put their tables in a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import catalog as cat
from landfall.operators import checks, measures, records, requests as req
from landfall.sources import xml as xmlsrc
from landfall.sources.files import file_head as _file_head
from landfall.sources.landing import Landing


def snapshot_clock(spark: SparkSession, root: str) -> datetime:
    """The snapshot's "now": its newest status event (a fixed point, so reruns agree)."""
    t = Landing(spark, root).request_status.agg(F.max("rec_insert_date")).first()[0]
    return t or datetime(2017, 12, 31, 23, 59, 59)


def specs(spark: SparkSession, root: str) -> DataFrame:
    """Every (request, catalog target) pair with its load settings resolved."""
    t = Landing(spark, root)
    return cat.resolve_load_specs(t.ingest_requests, t.catalog_tables, t.catalog_datasets)


def first_specs(spark: SparkSession, root: str) -> DataFrame:
    """Each request's first target (smallest tableid), whose layout governs the file checks."""
    return cat.first_targets(specs(spark, root))


def _run_ledgers(spark: SparkSession, label: str):
    """Ledgers in a fresh run folder under the shared folder."""
    from landfall.plans.ledgers import Ledgers
    from landfall.session import new_run_dir

    return Ledgers(spark, f"{new_run_dir(spark, label)}/ledgers")


def _per_request_measurement(spark: SparkSession, root: str, values: DataFrame, chk_type: str, value_col: str,
                             label: str) -> None:
    """Append one measurement per request (``refid``, ``value_col``) to a run ledger."""
    from landfall.plans.ledgers import MEASUREMENTS

    reqs = Landing(spark, root).ingest_requests.select(F.col("unique_id").alias("refid"), "dataset_id",
                                                        "destination_path")
    rows = measures.measurement_rows(values.join(reqs, "refid"), chk_type, value_col, snapshot_clock(spark, root),
                                     "destination_path")
    _run_ledgers(spark, label).append(MEASUREMENTS, rows)


# Catalog resolution -------------------------------------------------------------------------

def resolve_load_specs(spark: SparkSession, root: str) -> DataFrame:
    """Targets of each request with year, databases, load type, header/footer counts and separator."""
    return specs(spark, root).select(
        "refid", "tableid", "target_table", "data_year", "stage_db", "final_db", "load_type",
        "header_count", "footer_count", "separator",
    )


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog table's ordered column layout and number of column rows."""
    t = Landing(spark, root)
    return cat.resolve_columns(t.catalog_tables, t.catalog_columns)


def metadata_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each request's catalog entries are complete enough to load (targets found, all typed)."""
    t = Landing(spark, root)
    return cat.metadata_readiness(t.ingest_requests, t.catalog_tables, t.catalog_columns)


def declared_column_count(spark: SparkSession, root: str) -> DataFrame:
    """Declared columns per catalog table (ORACLE_ID excluded) and the last column's position."""
    return cat.declared_column_count(Landing(spark, root).catalog_columns)


def stamp_partition(spark: SparkSession, root: str) -> DataFrame:
    """Partition values each (request, target) is written under: catalog year and upper-cased dataset."""
    return cat.stamp_partition(specs(spark, root))


def validation_context(spark: SparkSession, root: str) -> DataFrame:
    """Everything the checks need per (request, target): paths, separator, source, database, columns."""
    t = Landing(spark, root)
    ctx = cat.validation_context(t.ingest_requests, t.source_defs, t.catalog_tables, t.catalog_columns,
                                 t.catalog_datasets)
    return ctx.select(
        "refid", "tableid", "destination_path", "separator", "header_count", "footer_count", "landing_path",
        "security_classification", "final_db", "declared_column_count", "last_position",
    )


def validation_context_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Requests without a context, retried on the raw table name exactly or as a ``name_`` prefix."""
    t = Landing(spark, root)
    return cat.validation_context_fallback(t.ingest_requests, t.source_defs, t.catalog_tables, t.catalog_columns,
                                           t.catalog_datasets)


# Requests and the status ledger ---------------------------------------------------------------

def new_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that have not been acknowledged with a Received event yet."""
    t = Landing(spark, root)
    return req.new_requests(t.ingest_requests, t.request_status)


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledged requests that have no status event other than Received."""
    t = Landing(spark, root)
    return req.pending_requests(t.ingest_requests, t.request_status)


def acknowledge_requests(spark: SparkSession, root: str, as_of: datetime | None = None,
                         record: bool = True) -> DataFrame:
    """Received events for new requests; with ``record`` they are appended to a status ledger."""
    from landfall.plans.ledgers import STATUS

    t = Landing(spark, root)
    out = req.acknowledge_requests(t.ingest_requests, t.request_status, as_of or snapshot_clock(spark, root))
    if record:
        _run_ledgers(spark, "ack").append(STATUS, out)
    return out


def triage_requests(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Run, defer or reject for every request by priority and the off-peak window at ``as_of``."""
    return req.triage_requests(Landing(spark, root).ingest_requests, as_of or snapshot_clock(spark, root))


def dispatch_requests(spark: SparkSession, root: str, as_of: datetime | None = None, warehouse=None) -> DataFrame:
    """Run, defer or reject per pending request. Rejections are appended to the status ledger, and
    the requests that may run are loaded."""
    from landfall.plans.ledgers import STATUS
    from landfall.plans.load import load_requests, runnable_requests
    from landfall.session import materialize

    t = Landing(spark, root)
    clock = as_of or snapshot_clock(spark, root)
    wh, ledgers, status = _workspace(spark, t, "dispatch", warehouse)
    out = materialize(req.dispatch_requests(t.ingest_requests, status, clock))
    ledgers.append(STATUS, req.rejection_events(out, t.ingest_requests, clock))
    load_requests(spark, wh, t, status, ledgers, clock, requests=runnable_requests(t.ingest_requests, out))
    return out


def current_request_state(spark: SparkSession, root: str) -> DataFrame:
    """Each request's newest status from the append-only status ledger, with event counts."""
    return req.current_request_state(Landing(spark, root).request_status)


def request_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from first acknowledgement to the last completion or failure, per request."""
    return req.request_turnaround(Landing(spark, root).request_status)


# Measurement ledger ---------------------------------------------------------------------------

def latest_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Newest measured value per request and check type (ties: largest text)."""
    return measures.latest_measurement(Landing(spark, root).measurements)


def recent_measurements(spark: SparkSession, root: str) -> DataFrame:
    """The two newest measurements per request and check type."""
    return measures.recent_measurements(Landing(spark, root).measurements)


def reconcile_counts(spark: SparkSession, root: str, record: bool = True) -> DataFrame:
    """File against table counts per request; outcomes are appended to a check-results ledger."""
    from landfall.plans.ledgers import CHECK_RESULTS

    t = Landing(spark, root)
    out = measures.reconcile_counts(t.ingest_requests, t.measurements)
    if record:
        _run_ledgers(spark, "reconcile").append(CHECK_RESULTS,
                                                measures.check_result_rows(out, snapshot_clock(spark, root)))
    return out


def final_verdict(spark: SparkSession, root: str, record: bool = True) -> DataFrame:
    """PASS or FAIL per request; a FINALRESULT row per request is appended to the ledger."""
    from landfall.plans.ledgers import CHECK_RESULTS, final_result_rows

    t = Landing(spark, root)
    out = measures.final_verdict(measures.reconcile_counts(t.ingest_requests, t.measurements))
    if record:
        _run_ledgers(spark, "verdict").append(CHECK_RESULTS, final_result_rows(out, snapshot_clock(spark, root)))
    return out


def count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change between the two newest control record counts of each request, in percent."""
    return measures.count_drift(Landing(spark, root).measurements)


# Landed files ---------------------------------------------------------------------------------

def file_head(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The first ``k`` lines of every landed file."""
    return _file_head(Landing(spark, root).landed_lines, k)


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, empty files, bytes, lines and arrival range per landing directory."""
    t = Landing(spark, root)
    return checks.landing_inventory(t.landed_files, t.landed_lines)


def feed_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests, files, bytes and lines delivered per raw feed."""
    t = Landing(spark, root)
    return checks.feed_delivery_summary(t.ingest_requests, t.landed_files, t.landed_lines)


def check_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Zero-byte files in each request's delivery directory (an alert only)."""
    t = Landing(spark, root)
    return checks.check_empty_files(t.ingest_requests, t.landed_files)


def trim_header_footer(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of every delivery: header, footer and blank lines dropped, line numbers kept."""
    t = Landing(spark, root)
    return records.trim_header_footer(first_specs(spark, root), t.landed_files, t.landed_lines)


def file_record_count(spark: SparkSession, root: str, record: bool = True) -> DataFrame:
    """Lines and data records per delivered file; FILERECORDCOUNT per request to the ledger."""
    t = Landing(spark, root)
    out = checks.file_record_count(first_specs(spark, root), t.landed_files, t.landed_lines)
    if record:
        totals = out.select("refid", "request_total").distinct()
        _per_request_measurement(spark, root, totals, measures.FILE_RECORD_COUNT, "request_total", "filecount")
    return out


def file_column_count(spark: SparkSession, root: str, record: bool = True) -> DataFrame:
    """Field counts per delimited file; FILECOLUMNCOUNT per request to the ledger."""
    t = Landing(spark, root)
    out = checks.file_column_count(first_specs(spark, root), t.landed_files, t.landed_lines)
    if record:
        per_request = out.groupBy("refid").agg(F.max("data_first_count").alias("n"))
        _per_request_measurement(spark, root, per_request, measures.FILE_COLUMN_COUNT, "n", "filecolumns")
    return out


def fixed_width_column_count(spark: SparkSession, root: str) -> DataFrame:
    """Per fixed-width file: the declared column count if all rows reach the last column, else 0."""
    t = Landing(spark, root)
    return checks.fixed_width_column_count(first_specs(spark, root), t.landed_files, t.landed_lines,
                                           t.catalog_columns)


def check_header(spark: SparkSession, root: str) -> DataFrame:
    """Whether each delimited file's header line names the declared columns in order."""
    t = Landing(spark, root)
    first = first_specs(spark, root)
    return checks.check_header(first, t.landed_files, t.landed_lines, t.catalog_columns)


def check_export_header(spark: SparkSession, root: str) -> DataFrame:
    """Whether each export header file lists the declared export names in order (case-sensitive)."""
    t = Landing(spark, root)
    return checks.check_export_header(first_specs(spark, root), t.landed_lines, t.catalog_columns)


def control_totals(spark: SparkSession, root: str, index_fix: int = 0, record: bool = True) -> DataFrame:
    """Control-file rows; SASRECORDCOUNT and SASCOLUMNCOUNT go to the ledger per matching request."""
    t = Landing(spark, root)
    out = checks.control_totals(t.landed_lines, index_fix)
    if record:
        matched = checks.control_matches(t.ingest_requests, out)
        _per_request_measurement(spark, root, matched, measures.CONTROL_RECORD_COUNT, "rows", "control")
        _per_request_measurement(spark, root, matched, measures.CONTROL_COLUMN_COUNT, "columns", "control")
    return out


def reconcile_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each request's file records against the control total delivered for its table and day."""
    t = Landing(spark, root)
    counts = checks.file_record_count(first_specs(spark, root), t.landed_files, t.landed_lines)
    return checks.reconcile_control_totals(t.ingest_requests, checks.control_totals(t.landed_lines), counts)


def reconcile_control_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns announced by each request's control file against the declared ones; outcomes are
    appended to a check-results ledger."""
    from landfall.plans.ledgers import CHECK_RESULTS

    t = Landing(spark, root)
    out = checks.reconcile_control_columns(first_specs(spark, root), t.ingest_requests, checks.control_totals(t.landed_lines),
                                           t.catalog_columns)
    rows = out.select("refid", F.lit("CONTROLCOLUMNS").alias("check_name"), F.col("control_columns").alias("source_value"),
                      F.col("declared_columns").alias("target_value"), "status")
    _run_ledgers(spark, "controlcolumns").append(CHECK_RESULTS, measures.check_result_rows(rows, snapshot_clock(spark, root)))
    return out


def check_table_location(spark: SparkSession, root: str) -> DataFrame:
    """Each request's staging location against the one derived from its landing path and date."""
    t = Landing(spark, root)
    ctx = cat.validation_context(t.ingest_requests, t.source_defs, t.catalog_tables, t.catalog_columns,
                                 t.catalog_datasets)
    return checks.check_table_location(ctx, t.request_status, t.measurements)


# Data rows, fields and types ------------------------------------------------------------------

def _fielded(spark: SparkSession, root: str, first_only: bool) -> DataFrame:
    t = Landing(spark, root)
    s = first_specs(spark, root) if first_only else specs(spark, root)
    return records.fielded_rows(s, t.landed_files, t.landed_lines, t.catalog_columns)


def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of delimited deliveries as positional string fields, one per declared column."""
    rows = _fielded(spark, root, first_only=True)
    return rows.where(F.col("separator") != "FIXED").select("refid", "file_name", "line_no", "fields")


def read_fixed_width(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of fixed-width deliveries cut at their declared positions."""
    rows = _fielded(spark, root, first_only=True)
    return rows.where(F.col("separator") == "FIXED").select("refid", "file_name", "line_no", "fields")


def fixed_width_to_delimited(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fixed-width rows as ``|``-joined lines, also written as text files, one folder per request
    (under ``out_dir``, or a fresh run folder)."""
    rows = read_fixed_width(spark, root)
    text = F.array_join(F.transform("fields", lambda x: F.coalesce(x, F.lit(""))), "|")
    out = rows.select("refid", "file_name", "line_no", text.alias("text"))
    target = out_dir or f"{_warehouse(spark, 'fixed-export').root}/text"
    out.select("refid", "text").write.mode("overwrite").partitionBy("refid").text(target)
    return out


def _long(spark: SparkSession, root: str, first_only: bool = False, skip_oracle_id: bool = False) -> DataFrame:
    t = Landing(spark, root)
    return records.long_fields(_fielded(spark, root, first_only), t.catalog_columns, skip_oracle_id)


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw and typed text of every field of every data row, per target."""
    formats = records.catalog_date_formats(Landing(spark, root).catalog_columns)
    return records.cast_columns(_long(spark, root), formats)


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """TIMESTAMP fields parsed by their own date formats, to whole seconds."""
    formats = records.catalog_date_formats(Landing(spark, root).catalog_columns)
    return records.parse_timestamps(_long(spark, root), formats)


def parse_two_digit_year(spark: SparkSession, root: str) -> DataFrame:
    """``yyMMdd`` fields parsed with the fixed century rule (00-37 are 2000s)."""
    formats = records.catalog_date_formats(Landing(spark, root).catalog_columns)
    return records.parse_timestamps(_long(spark, root), formats, only_format="yyMMdd")


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank values failing their declared type, per request and column; DATATOSCHEMACHECK recorded."""
    from landfall.functions.casts import fails_type

    t = Landing(spark, root)
    formats = records.catalog_date_formats(t.catalog_columns)
    rows = _long(spark, root, first_only=True, skip_oracle_id=True)
    typed = fails_type(F.col("raw"), F.col("datatype"), F.col("date_format"), formats)
    first = first_specs(spark, root)
    text_feeds = first.where(cat.is_delimited(F.col("separator"), F.col("table_data_file_format"))
                             | (F.col("separator") == "FIXED"))
    out = checks.check_types(text_feeds, rows, t.catalog_columns, typed)
    from landfall.session import materialize

    out = materialize(out)
    per_request = out.select("refid", "status").distinct()
    _per_request_measurement(spark, root, per_request, measures.TYPE_CHECK, "status", "types")
    return out


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of loadable text deliveries that do not fit the catalog; clean rows are written apart from them."""
    from landfall.operators import quarantine
    from landfall.session import new_run_dir

    t = Landing(spark, root)
    ready = cat.metadata_readiness(t.ingest_requests, t.catalog_tables, t.catalog_columns).where("ready").select("refid")
    first = first_specs(spark, root).join(ready, "refid", "left_semi")
    judged = quarantine.judged_rows(first, t.landed_files, t.landed_lines, t.catalog_columns)
    return quarantine.split_rows(judged, f"{new_run_dir(spark, 'quarantine')}/rows")[1]


def propose_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of every delimited feed as its deliveries suggest them, also written in the shape of ``catalog_columns``."""
    from landfall.operators import proposals
    from landfall.session import materialize, new_run_dir

    t = Landing(spark, root)
    first = first_specs(spark, root)
    proposed = materialize(proposals.propose_columns(first, t.landed_files, t.landed_lines))
    proposals.as_catalog_columns(proposed, first).write.parquet(f"{new_run_dir(spark, 'proposals')}/catalog_columns")
    return proposed


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each delivery of a feed adds and drops against the delivery before it."""
    from landfall.operators import changes

    t = Landing(spark, root)
    first = first_specs(spark, root)
    rows = records.trim_header_footer(first, t.landed_files, t.landed_lines)
    return changes.delivery_changes(changes.delivery_chain(t.ingest_requests.join(first.select(F.col("refid").alias("unique_id")), "unique_id", "left_semi")), rows)


def xml_lines(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """The lines of the XML feeds' files, with their request, and the declared children of a row element."""
    t = Landing(spark, root)
    s = specs(spark, root).where(cat.is_xml(F.col("table_data_file_format")))
    names_rows = (
        cat.bound_columns(t.catalog_columns)
        .join(F.broadcast(s.select("tableid").distinct()), "tableid")
        .groupBy("name")
        .agg(F.min(F.struct("tableid", "column_id")).alias("o"))
        .orderBy("o")
        .collect()
    )
    fields = [r["name"] for r in names_rows]
    from landfall.sources.files import delivery_files, delivery_lines

    d = delivery_files(s, t.landed_files, t.landed_lines)
    lines = delivery_lines(d, t.landed_lines)
    return lines.select("refid", "file_name", "line_no", "line"), fields


def read_xml(spark: SparkSession, root: str, row_tag: str = "rate") -> DataFrame:
    """Row elements of the XML feeds' files, one string column per declared child."""
    lines, fields = xml_lines(spark, root)
    return xmlsrc.xml_rows(lines, row_tag, fields, ["refid", "file_name"])


# Mainframe records ----------------------------------------------------------------------------

def _mainframe(spark: SparkSession, root: str, copybook: str | None = None):
    from landfall.sources import mainframe as mf

    t = Landing(spark, root)
    layout = mf.copybook_layout(t.copybooks)
    files = t.mainframe_files
    if copybook is not None:
        files = files.where(F.col("copybook_name") == copybook)
    return mf, layout, files


def mainframe_table(spark: SparkSession, root: str) -> DataFrame:
    """The column layout of every copybook; each copybook's records become a named view."""
    mf, layout, files = _mainframe(spark, root)
    recs = mf.records(files, layout, on_partial="drop")
    for name in [r[0] for r in layout.select("copybook_name").distinct().collect()]:
        mf.text_records(recs.where(F.col("copybook_name") == name), mf.layout_of(layout, name)) \
            .createOrReplaceTempView(name.lower())
    return layout.select("copybook_name", "position", "column_name", "offset", "length", "encoding",
                         "record_length")


def _decode_long(spark: SparkSession, root: str, encoding: str, value) -> DataFrame:
    mf, layout, files = _mainframe(spark, root)
    fields = mf.long_fields(mf.records(files, layout, on_partial="drop"), layout).where(F.col("encoding") == encoding)
    return fields.select("file_path", "record_offset", "position", value.alias("value"))


def decode_ebcdic(spark: SparkSession, root: str) -> DataFrame:
    """Every character field of every complete mainframe record, decoded from code page 037."""
    from landfall.functions import ebcdic

    return _decode_long(spark, root, "char", ebcdic.decode_char(F.col("bytes")))


def decode_zoned(spark: SparkSession, root: str) -> DataFrame:
    """Every zoned-decimal field of every complete record, with its implied decimals."""
    from landfall.functions import ebcdic

    text = ebcdic.zoned_text(F.col("bytes"), F.col("scale"), F.col("signed"))
    return _decode_long(spark, root, "zoned", text.try_cast("decimal(18,2)"))


def decode_packed(spark: SparkSession, root: str) -> DataFrame:
    """Every packed-decimal field of every complete record, with its implied decimals."""
    from landfall.functions import ebcdic

    return _decode_long(spark, root, "packed", ebcdic.packed_text(F.col("bytes"), F.col("scale")).try_cast(
        "decimal(18,2)"))


def decode_binary(spark: SparkSession, root: str) -> DataFrame:
    """Every binary field of every complete record as a big-endian integer."""
    from landfall.functions import ebcdic

    return _decode_long(spark, root, "binary", ebcdic.binary_value(F.col("bytes"), F.col("signed")))


def mainframe_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Per file: length against record length, records, trailing bytes, undecodable fields."""
    from landfall.functions import ebcdic

    mf, layout, files = _mainframe(spark, root)
    shapes = mf.file_shapes(files, layout)
    fields = mf.long_fields(mf.records(files, layout, on_partial="drop"), layout).where(F.col("encoding") != "char")
    value = (
        F.when(F.col("encoding") == "zoned", ebcdic.zoned_text(F.col("bytes"), F.col("scale"), F.col("signed")))
        .when(F.col("encoding") == "packed", ebcdic.packed_text(F.col("bytes"), F.col("scale")))
        .otherwise(ebcdic.binary_value(F.col("bytes"), F.col("signed")).cast("string"))
    )
    bad = fields.groupBy("file_path").agg(F.count_if(value.isNull()).alias("bad_fields"))
    return shapes.join(bad, "file_path", "left").select(
        "file_path", "bytes", "records", "trailing_bytes",
        F.coalesce("bad_fields", F.lit(0)).alias("bad_fields"),
        F.when(F.col("trailing_bytes") == 0, "OK").otherwise("PARTIAL").alias("status"),
    )


def read_mainframe(spark: SparkSession, root: str, copybook: str = "ACCTBAL") -> DataFrame:
    """A copybook's files decoded into typed records with byte offsets."""
    mf, layout, files = _mainframe(spark, root, copybook)
    return mf.decode_records(mf.records(files, layout, on_partial="drop"), mf.layout_of(layout, copybook))


def filter_mainframe(spark: SparkSession, root: str, threshold: str = "570", copybook: str = "CUSTREC",
                     field: str = "CUST_ID") -> DataFrame:
    """Records whose field, compared as text, sorts after ``threshold``."""
    mf, layout, files = _mainframe(spark, root, copybook)
    text = mf.text_records(mf.records(files, layout, on_partial="drop"), mf.layout_of(layout, copybook))
    return text.where(F.col(field) > F.lit(threshold)).select("file_path", "record_offset", field)


def mainframe_to_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every record as one ``|``-terminated line of its decoded fields, also written as text files
    (under ``out_dir``, or a fresh run folder)."""
    mf, layout, files = _mainframe(spark, root)
    recs = mf.records(files, layout, on_partial="drop")
    out = None
    for name in sorted(r[0] for r in layout.select("copybook_name").distinct().collect()):
        part = mf.delimited_text(recs.where(F.col("copybook_name") == name), mf.layout_of(layout, name))
        out = part if out is None else out.unionByName(part)
    target = out_dir or f"{_warehouse(spark, 'mainframe-text').root}/text"
    out.select("text").write.mode("overwrite").text(target)
    return out


def write_mainframe(spark: SparkSession, root: str, copybook: str = "ACCTBAL") -> DataFrame:
    """Decoded records with no NULL field encoded back to fixed-length records.

    The records are also written as fixed-length binary files (one per task) in a run folder.
    """
    mf, layout, files = _mainframe(spark, root, copybook)
    fields = mf.layout_of(layout, copybook)
    rows = mf.decode_records(mf.records(files, layout, on_partial="drop"), fields)
    complete = rows.dropna(how="any")
    encoded = mf.encode_records(complete, fields)
    out = _warehouse(spark, "records").root
    mf.write_record_files(encoded, f"{out}/{copybook.lower()}")
    return encoded


# Loads and validation -------------------------------------------------------------------------

def _warehouse(spark: SparkSession, label: str):
    """A fresh warehouse folder and database suffix for one run."""
    from landfall.plans.curated import Warehouse
    from landfall.session import new_run_dir

    path = new_run_dir(spark, label)
    return Warehouse(spark, path, suffix="_" + path.rsplit("-", 1)[-1])


def _ledgers(spark: SparkSession, wh):
    from landfall.plans.ledgers import Ledgers

    return Ledgers(spark, f"{wh.root}/ledgers")


def _workspace(spark: SparkSession, t: Landing, label: str, warehouse=None):
    """The warehouse of a run, its ledgers, and every status event known so far.

    A lasting ``warehouse`` remembers earlier runs: what they loaded is not pending any more.
    Without one the run gets a fresh folder.
    """
    from landfall.plans.ledgers import STATUS
    from landfall.session import materialize

    wh = warehouse or _warehouse(spark, label)
    ledgers = _ledgers(spark, wh)
    earlier = ledgers.read(STATUS)
    if earlier.isEmpty():
        ledgers.seed(STATUS, t.request_status)
        return wh, ledgers, t.request_status
    return wh, ledgers, materialize(t.request_status.unionByName(earlier).distinct())


def create_curated_table(spark: SparkSession, root: str, warehouse=None) -> DataFrame:
    """Create the staging and curated databases and every target table that ``warehouse`` (by default
    a fresh one) lacks."""
    from landfall.plans.curated import create_curated_tables, target_table_defs

    t = Landing(spark, root)
    wh = warehouse or _warehouse(spark, "curated")
    defs = target_table_defs(t.catalog_tables, t.catalog_columns, t.catalog_datasets)
    return create_curated_tables(spark, wh, defs)


def _load_by_mode(spark: SparkSession, root: str, incremental: bool) -> DataFrame:
    from landfall.plans.curated import create_curated_tables, load_curated, table_contents, target_table_defs

    t = Landing(spark, root)
    s = specs(spark, root)
    s = s.where(cat.is_incremental(F.col("load_type")) if incremental else ~cat.is_incremental(F.col("load_type")))
    wh = _warehouse(spark, "incremental" if incremental else "full")
    needed = [r[0] for r in s.select("tableid").distinct().collect()]
    defs = target_table_defs(t.catalog_tables.where(F.col("tableid").isin(needed)), t.catalog_columns,
                             t.catalog_datasets)
    create_curated_tables(spark, wh, defs)
    load_curated(spark, wh, s, t.landed_files, t.landed_lines, t.catalog_columns, defs)
    contents = table_contents(spark, wh, defs)
    if contents is None:
        return spark.createDataFrame([], "refid bigint, tableid int, file_name string, line_no bigint, "
                                         "data_year int, data_source string")
    return contents.select(F.col("ingest_refid").alias("refid"), F.col("ingest_tableid").alias("tableid"),
                           F.col("ingest_file").alias("file_name"), F.col("ingest_line").alias("line_no"),
                           "data_year", "data_source")


def load_full(spark: SparkSession, root: str) -> DataFrame:
    """Full loads of every non-incremental target; the tables' final contents (lineage)."""
    return _load_by_mode(spark, root, incremental=False)


def load_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Partition-replacing loads of every incremental target; the tables' final contents."""
    return _load_by_mode(spark, root, incremental=True)


def load_multi_source(spark: SparkSession, root: str) -> DataFrame:
    """Targets fed by several raw tables, written once per partition from their union."""
    from landfall.plans.curated import create_curated_tables, load_curated, table_contents, target_table_defs

    t = Landing(spark, root)
    multi = (t.catalog_tables.groupBy(norm_col("table_name").alias("_n"))
             .agg(F.countDistinct(norm_col("raw_table_name")).alias("_raws")).where("_raws > 1"))
    ids = t.catalog_tables.join(multi, norm_col("table_name") == F.col("_n"), "left_semi").select("tableid")
    s = specs(spark, root).join(ids, "tableid", "left_semi")
    wh = _warehouse(spark, "multi")
    needed = [r[0] for r in s.select("tableid").distinct().collect()]
    defs = target_table_defs(t.catalog_tables.where(F.col("tableid").isin(needed)), t.catalog_columns,
                             t.catalog_datasets)
    create_curated_tables(spark, wh, defs)
    load_curated(spark, wh, s, t.landed_files, t.landed_lines, t.catalog_columns, defs)
    contents = table_contents(spark, wh, defs)
    raw = F.broadcast(t.catalog_tables.select(F.col("tableid").alias("ingest_tableid"), "raw_table_name"))
    return contents.join(raw, "ingest_tableid").select(
        "target_table", "raw_table_name", F.col("ingest_refid").alias("refid"), F.col("ingest_file").alias("file_name"),
        F.col("ingest_line").alias("line_no"))


def norm_col(name: str):
    """A column trimmed and upper-cased."""
    from landfall.functions.text import norm

    return norm(name)


def load_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose raw table feeds several targets: rows and columns written per target."""
    from landfall.plans.curated import create_curated_tables, load_curated, target_table_defs

    t = Landing(spark, root)
    s = specs(spark, root)
    fan = s.groupBy("refid").agg(F.countDistinct("tableid").alias("_n")).where("_n > 1").select("refid")
    s = s.join(fan, "refid", "left_semi").persist()
    wh = _warehouse(spark, "fanout")
    needed = [r[0] for r in s.select("tableid").distinct().collect()]
    defs = target_table_defs(t.catalog_tables.where(F.col("tableid").isin(needed)), t.catalog_columns,
                             t.catalog_datasets)
    create_curated_tables(spark, wh, defs)
    counts = load_curated(spark, wh, s, t.landed_files, t.landed_lines, t.catalog_columns, defs).select(
        "refid", "tableid", F.col("rows_written").alias("rows"))
    ncols = cat.bound_columns(t.catalog_columns).groupBy("tableid").agg(F.count("*").cast("int").alias("column_count"))
    return s.select("refid", "tableid").join(counts, ["refid", "tableid"], "left").join(
        F.broadcast(ncols), "tableid", "left").select(
        "refid", "tableid", F.coalesce("rows", F.lit(0)).alias("rows_written"),
        F.coalesce("column_count", F.lit(0)).alias("column_count"))


def _load_run(spark: SparkSession, root: str, label: str, warehouse=None, text_root: str | None = None):
    from landfall.plans.load import load_requests

    t = Landing(spark, root, text_root)
    wh, ledgers, status = _workspace(spark, t, label, warehouse)
    clock = snapshot_clock(spark, root)
    result = load_requests(spark, wh, t, status, ledgers, clock)
    return t, wh, ledgers, clock, result


def load_request(spark: SparkSession, root: str, warehouse=None, text_root: str | None = None) -> DataFrame:
    """Load every pending request with a valid priority; one row per (request, target).

    With ``text_root`` the deliveries are read from text files in the directories below it.
    """
    return _load_run(spark, root, "load", warehouse, text_root)[4].summary


def table_record_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored in each partition the load wrote, read with partition filters."""
    from landfall.plans.load import table_counts

    from landfall.plans.ledgers import MEASUREMENTS
    from landfall.session import materialize

    t, wh, ledgers, clock, result = _load_run(spark, root, "tablecount")
    stored = materialize(table_counts(spark, wh, result))
    reqs = t.ingest_requests.select(F.col("unique_id").alias("refid"), "dataset_id")
    # One measurement per request, also for those whose partition a newer request has filled since.
    targets = result.specs.select("refid", "tableid", "target_table")
    wrote = result.written.join(targets, ["refid", "tableid"]).groupBy("refid", "target_table").agg(F.sum("rows_written").alias("wrote"))
    kept = stored.groupBy("refid", "target_table").agg(F.sum("rows").alias("kept"))
    per_request = wrote.join(kept, ["refid", "target_table"], "left").withColumn("rows", F.coalesce("kept", "wrote")).join(reqs, "refid")
    ledgers.append(MEASUREMENTS, measures.measurement_rows(per_request, measures.TABLE_RECORD_COUNT, "rows", clock,
                                                           "target_table"))
    return stored.groupBy("target_table", "data_year", "data_source").agg(F.sum("rows").alias("row_count"))


def validate_request(spark: SparkSession, root: str, warehouse=None, text_root: str | None = None) -> DataFrame:
    """Load the pending requests, then reconcile and record a verdict per (request, target)."""
    from landfall.plans.load import validate_loads

    t, wh, ledgers, clock, result = _load_run(spark, root, "validate", warehouse, text_root)
    return validate_loads(spark, wh, t, result, ledgers, clock)


def ingestion_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledge, dispatch, load and validate in one fresh warehouse; one summary row per request."""
    from landfall.plans.ledgers import STATUS
    from landfall.plans.load import ingestion_cycle as cycle

    t = Landing(spark, root)
    wh = _warehouse(spark, "cycle")
    ledgers = _ledgers(spark, wh)
    ledgers.seed(STATUS, t.request_status)
    return cycle(spark, wh, t, ledgers, snapshot_clock(spark, root))


def catch_up_backlog(spark: SparkSession, root: str, warehouse=None) -> DataFrame:
    """Work off all waiting requests: a cycle at noon, then one at night for those that wait for off-peak hours.

    One row per request that ended: ``refid``, ``cycle``, ``status``, ``rows_loaded``. On a lasting ``warehouse`` a further
    run finds nothing to do, and takes up what an aborted one left.
    """
    from datetime import time

    from landfall.plans.load import catch_up

    t = Landing(spark, root)
    wh, ledgers, _ = _workspace(spark, t, "backlog", warehouse)
    day = snapshot_clock(spark, root).date()
    return catch_up(spark, wh, t, ledgers, [datetime.combine(day, time(hour)) for hour in (12, 22)])


def repair_catalog_and_load(spark: SparkSession, root: str, warehouse=None) -> DataFrame:
    """Fill missing catalog metadata from the deliveries and load the requests that waited for it."""
    from landfall.plans.repair import repair_and_load

    t = Landing(spark, root)
    wh, ledgers, status = _workspace(spark, t, "repair", warehouse)
    return repair_and_load(spark, wh, t, status, ledgers, snapshot_clock(spark, root))


# Deliveries and audit -------------------------------------------------------------------------

def _delivery_stats(spark: SparkSession, root: str, approx_rsd: float | None) -> DataFrame:
    from landfall.operators import deliveries
    from landfall.plans.load import VALID_PRIORITIES, data_row_counts

    t = Landing(spark, root)
    s = specs(spark, root)
    links = deliveries.entity_sources(s, t.source_defs, t.catalog_columns).persist()
    linked = s.join(links.select("refid", "tableid").distinct(), ["refid", "tableid"], "left_semi")
    data_counts = data_row_counts(linked, t.landed_files, t.landed_lines).withColumnRenamed("rows", "dq_row_cnt")
    # Rows the load writes: requests a load picks up (pending, valid priority, catalog ready).
    pending = req.pending_requests(t.ingest_requests, t.request_status).where(
        norm_col("processing_priority").isin(*VALID_PRIORITIES))
    ready = cat.metadata_readiness(pending, t.catalog_tables, t.catalog_columns).where("ready").select("refid")
    loaded_counts = data_counts.join(ready, "refid", "left_semi").withColumnRenamed("dq_row_cnt", "ingestion_row_cnt")
    rows = records.fielded_rows(linked, t.landed_files, t.landed_lines, t.catalog_columns)
    formats = records.catalog_date_formats(t.catalog_columns)
    return deliveries.delivery_stats(links, data_counts, loaded_counts, rows, formats, approx_rsd)


def delivery_stats(spark: SparkSession, root: str, record: bool = True) -> DataFrame:
    """Rows checked, rows loaded and distinct entities per (request, source).

    With ``record`` one row per (request, source) is appended to a deliveries table, stamped
    with the snapshot clock.
    """
    from landfall.operators.requests import ts_lit
    from landfall.session import materialize, new_run_dir

    out = materialize(_delivery_stats(spark, root, None))
    if record:
        at = ts_lit(snapshot_clock(spark, root))
        out.select("sourceid", at.alias("delivery_ts"), at.alias("dqc_ts"), "dq_row_cnt", at.alias("ingestion_ts"),
                   "ingestion_row_cnt", F.col("entity_cnt").alias("patient_cnt")) \
            .write.mode("append").parquet(f"{new_run_dir(spark, 'deliveries')}/deliveries")
    return out


def approx_delivery_entity_count(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """As ``delivery_stats`` with an approximate entity count (HyperLogLog++)."""
    out = _delivery_stats(spark, root, rsd)
    return out.select("refid", "sourceid", F.col("entity_cnt").alias("entity_cnt_approx"))


def latest_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Each source with its newest deliveries by ingestion time, ties kept."""
    from landfall.operators import deliveries

    t = Landing(spark, root)
    return deliveries.latest_delivery(t.source_defs, t.deliveries)


def late_deliveries(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Deliveries that came, or are still due, later than their source's update frequency allows."""
    from landfall.operators import deliveries

    t = Landing(spark, root)
    return deliveries.late_deliveries(t.source_defs, t.deliveries, as_of)


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per started load, derived from the status and measurement ledgers."""
    from landfall.operators import deliveries

    t = Landing(spark, root)
    return deliveries.run_log(t.ingest_requests, t.request_status, t.measurements)


def append_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Append this run's acknowledgements to a copy of the status ledger, in append mode."""
    from landfall.plans.ledgers import STATUS

    t = Landing(spark, root)
    wh = _warehouse(spark, "ledger")
    ledgers = _ledgers(spark, wh)
    ledgers.seed(STATUS, t.request_status)
    clock = snapshot_clock(spark, root)
    ledgers.append(STATUS, req.acknowledge_requests(t.ingest_requests, t.request_status, clock))
    return ledgers.read(STATUS)


def land_mainframe_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Land the customer records. Transfers of these files break off now and then; the complete
    records are wanted all the same, so trailing bytes are dropped."""
    return land_records(spark, root, "CUSTREC", on_partial="drop")


def land_records(spark: SparkSession, root: str, copybook: str, on_partial: str = "error") -> DataFrame:
    """Decode a copybook's files into a typed Parquet table registered by name; returns it.

    ``on_partial="error"`` refuses files that end in a partial record; ``"drop"`` skips the
    trailing bytes.
    """
    mf, layout, files = _mainframe(spark, root, copybook)
    fields = mf.layout_of(layout, copybook)
    decoded = mf.decode_records(mf.records(files, layout, on_partial=on_partial), fields)
    wh = _warehouse(spark, "mainframe")
    wh.ensure_db("mainframe")
    name = f"`{wh.db('mainframe')}`.`{copybook.lower()}`"
    decoded.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)
