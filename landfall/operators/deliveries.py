"""Per-delivery statistics, newest deliveries per source, and the derived run log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.casts import typed_key
from landfall.functions.text import norm
from landfall.operators.catalog import bound_columns
from landfall.operators.joins import broadcast_if_small, catalog
from landfall.operators.measures import TABLE_COLUMN_COUNT, TABLE_RECORD_COUNT, latest_measurement
from landfall.operators.requests import COMPLETED, STARTED

INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Calendar months and days from one delivery to the next, by agreed update frequency.
UPDATE_INTERVALS = {"DAILY": (0, 1), "WEEKLY": (0, 7), "MONTHLY": (1, 0), "QUARTERLY": (3, 0), "YEARLY": (12, 0)}


def entity_sources(specs: DataFrame, sources: DataFrame, columns: DataFrame) -> DataFrame:
    """(request, target, source): sources of the request's dataset that count entities in one
    of its targets, with the position and type of the entity field in that target."""
    src = catalog(sources.select("sourceid", "dataset", "patient_info_table", "patient_field"))
    matched = specs.join(
        src,
        (norm(specs["dataset_id"]) == norm(src["dataset"])) & (norm(src["patient_info_table"]) == norm(specs["target_table"])),
        "inner",
    )
    cols = catalog(bound_columns(columns).select("tableid", "column_id", "name", "datatype", "date_format"))
    return matched.join(
        cols, (matched["tableid"] == cols["tableid"]) & (norm(cols["name"]) == norm(matched["patient_field"])), "left"
    ).select(matched["refid"], matched["tableid"], "sourceid", "column_id", "datatype", "date_format")


def delivery_stats(links: DataFrame, data_counts: DataFrame, loaded_counts: DataFrame, rows: DataFrame,
                   formats: list[str], approx_rsd: float | None = None) -> DataFrame:
    """Rows checked, rows loaded and distinct entities per (request, source).

    ``rows`` are fielded data rows (``refid``, ``tableid``, ``fields``). Entities are the distinct
    trimmed values of the source's entity field; the count is exact, or approximate with
    relative standard error ``approx_rsd`` (HyperLogLog++, exact for 0 and 1).
    """
    picked = rows.join(broadcast_if_small(links.where(F.col("column_id").isNotNull())), ["refid", "tableid"])
    raw = F.try_element_at("fields", F.col("column_id"))
    value = F.trim(typed_key(raw, F.col("datatype"), F.col("date_format"), formats))
    if approx_rsd is None:
        counted = F.countDistinct(value)
    else:
        counted = F.approx_count_distinct(value, approx_rsd)
    entities = picked.groupBy("refid", "sourceid").agg(counted.alias("entity_cnt"))
    base = links.select("refid", "tableid", "sourceid").dropDuplicates(["refid", "sourceid"])
    return (
        base.join(data_counts, ["refid", "tableid"], "left")
        .join(loaded_counts, ["refid", "tableid"], "left")
        .join(entities, ["refid", "sourceid"], "left")
        .select(
            "refid",
            "sourceid",
            F.coalesce("dq_row_cnt", F.lit(0)).alias("dq_row_cnt"),
            F.coalesce("ingestion_row_cnt", F.lit(0)).alias("ingestion_row_cnt"),
            F.coalesce("entity_cnt", F.lit(0)).alias("entity_cnt"),
        )
    )


def latest_delivery(sources: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each source with its newest deliveries by ingestion time; ties all kept.

    Deliveries are first restricted to known sources, so the per-source maximum has at most one
    row per catalog source and is broadcast back.
    """
    known = catalog(sources.select("sourceid").distinct())
    d = deliveries.where(F.col("ingestion_ts").isNotNull()).join(known, "sourceid", "left_semi")
    newest = d.groupBy("sourceid").agg(F.max("ingestion_ts").alias("ingestion_ts"))
    top = d.join(F.broadcast(newest), ["sourceid", "ingestion_ts"], "inner")
    return top.join(catalog(sources), "sourceid", "inner").select(
        "dataset", "sourceid", "source_name", "delivery_ts", "ingestion_ts", "ingestion_row_cnt", "patient_cnt"
    )


def late_deliveries(sources: DataFrame, deliveries: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Deliveries that came, or are still due, later than the source's update frequency allows.

    A delivery is due one interval after the one before it; the last one is measured against
    ``as_of`` (by default the newest delivery of all). A source that never delivered gives one row
    with its id alone. Sources without a known frequency are left out.
    """
    months, days = (F.create_map(*[F.lit(x) for name, step in UPDATE_INTERVALS.items() for x in (name, step[at])]) for at in (0, 1))
    frequency = norm("update_frequency")
    agreed = sources.where(frequency.isin(*UPDATE_INTERVALS)).groupBy("sourceid").agg(
        F.min(F.struct(months[frequency].alias("months"), days[frequency].alias("days"))).alias("step"))
    now = F.lit(as_of or deliveries.agg(F.max("delivery_ts")).first()[0]).cast("timestamp_ntz")
    times = deliveries.where(F.col("delivery_ts") <= now).select("sourceid", "delivery_ts", F.to_date("delivery_ts").alias("day")).distinct()
    # The next delivery is looked up within a day, or is the first of the next day that has any: a
    # source with very many deliveries is spread over its days.
    later = times.groupBy("sourceid", "day").agg(F.min("delivery_ts").alias("first")).select(
        "sourceid", "day", F.lead("first").over(Window.partitionBy("sourceid").orderBy("day")).alias("later"))
    following = F.lead("delivery_ts").over(Window.partitionBy("sourceid", "day").orderBy("delivery_ts"))
    times = times.withColumn("following", following).join(later, ["sourceid", "day"]).withColumn(
        "next_ts", F.coalesce("following", "later"))
    due = F.col("delivery_ts") + F.make_interval(months=F.col("step.months"), days=F.col("step.days"))
    judged = catalog(agreed).join(times, "sourceid", "right").where("step IS NOT NULL").withColumn("due_ts", due)
    late = F.coalesce("next_ts", now) - F.col("due_ts")
    found = judged.select("sourceid", "delivery_ts", "due_ts", "next_ts", late.cast("interval second").cast("bigint").alias("late_seconds"),
                          (F.coalesce("next_ts", now) > F.col("due_ts")).alias("is_late")).where("is_late").drop("is_late")
    silent = agreed.join(times.select("sourceid").distinct(), "sourceid", "left_anti").select("sourceid")
    return found.unionByName(silent, allowMissingColumns=True)


def run_log(requests: DataFrame, status: DataFrame, measurements: DataFrame) -> DataFrame:
    """One audit row per started load, derived from the ledgers."""
    s = status.where(F.col("refid").isNotNull())
    st = F.trim("status")
    finished = (st == COMPLETED) | st.startswith("Failed")
    per = s.groupBy("refid").agg(
        F.min(F.when(st == STARTED, F.col("rec_insert_date"))).alias("start_ts"),
        F.max(F.when(finished, F.struct("rec_insert_date", "status"))).alias("_end"),
    ).where(F.col("start_ts").isNotNull())
    latest = latest_measurement(measurements.where(F.col("chk_type").isin(TABLE_RECORD_COUNT, TABLE_COLUMN_COUNT)))
    as_int = F.when(F.trim("chk_value").rlike(INTEGER_TEXT), F.trim("chk_value").try_cast("bigint"))
    counts = latest.groupBy("refid").agg(
        F.max(F.when(F.col("chk_type") == TABLE_RECORD_COUNT, as_int)).alias("record_count"),
        F.max(F.when(F.col("chk_type") == TABLE_COLUMN_COUNT, as_int)).alias("column_count"),
    )
    r = requests.select(
        F.col("unique_id").alias("aud_job_id"),
        F.col("dataset_id").alias("aud_data_set"),
        norm("table_name").alias("aud_table"),
        F.col("destination_path").alias("source_location"),
    )
    return (
        r.join(per, r["aud_job_id"] == per["refid"], "inner")
        .join(counts, "refid", "left")
        .select(
            "aud_job_id",
            "aud_data_set",
            "aud_table",
            "source_location",
            "start_ts",
            F.col("_end.rec_insert_date").alias("end_ts"),
            F.coalesce(F.col("_end.status"), F.lit("Running")).alias("run_status"),
            "record_count",
            "column_count",
        )
    )


# Reference SQL (DuckDB, tables as views) for the newest-delivery query above.
LATEST_DELIVERY_SQL = """
WITH d AS (SELECT * FROM deliveries WHERE ingestion_ts IS NOT NULL AND sourceid IN (SELECT sourceid FROM source_defs)),
top AS (SELECT sourceid, max(ingestion_ts) AS ingestion_ts FROM d GROUP BY sourceid)
SELECT s.dataset, s.sourceid, s.source_name, d.delivery_ts, d.ingestion_ts, d.ingestion_row_cnt, d.patient_cnt
FROM d JOIN top USING (sourceid, ingestion_ts) JOIN source_defs s ON s.sourceid = d.sourceid
"""

RUN_LOG_SQL = """
WITH s AS (SELECT * FROM request_status WHERE refid IS NOT NULL),
st AS (SELECT refid, min(rec_insert_date) AS start_ts FROM s WHERE trim(status) = 'Started' GROUP BY refid),
fin AS (
  SELECT refid, status, rec_insert_date,
         row_number() OVER (PARTITION BY refid ORDER BY rec_insert_date DESC, status DESC) AS rn
  FROM s WHERE trim(status) = 'Completed' OR starts_with(trim(status), 'Failed')),
m AS (SELECT * FROM measurements WHERE refid IS NOT NULL AND chk_type IN ('IMPALARECCOUNT', 'IMPALACOLUMNCOUNT')),
top AS (SELECT refid, chk_type, max(rec_insert_date) AS ts FROM m GROUP BY refid, chk_type),
latest AS (
  SELECT top.refid, top.chk_type, max(m.chk_value) AS v
  FROM top JOIN m ON m.refid = top.refid AND m.chk_type = top.chk_type AND m.rec_insert_date = top.ts
  GROUP BY top.refid, top.chk_type),
c AS (
  SELECT refid,
    max(CASE WHEN chk_type = 'IMPALARECCOUNT' AND regexp_matches(trim(v), '^[+-]?[0-9]+$')
             THEN CAST(trim(v) AS BIGINT) END) AS record_count,
    max(CASE WHEN chk_type = 'IMPALACOLUMNCOUNT' AND regexp_matches(trim(v), '^[+-]?[0-9]+$')
             THEN CAST(trim(v) AS BIGINT) END) AS column_count
  FROM latest GROUP BY refid)
SELECT r.unique_id AS aud_job_id, r.dataset_id AS aud_data_set, upper(trim(r.table_name)) AS aud_table,
       r.destination_path AS source_location, st.start_ts, fin.rec_insert_date AS end_ts,
       coalesce(fin.status, 'Running') AS run_status, c.record_count, c.column_count
FROM ingest_requests r JOIN st ON st.refid = r.unique_id
LEFT JOIN fin ON fin.refid = r.unique_id AND fin.rn = 1
LEFT JOIN c ON c.refid = r.unique_id
"""
