"""Catalog resolution: which curated targets a request loads, with what layout and defaults.

All catalog tables are small and fixed in size (they describe feeds, not data), so they are
broadcast into joins with requests and data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.casts import LOADABLE_TYPES
from landfall.functions.text import FIXED, is_blank, is_oracle_id, norm, position_start, resolve_separator
from landfall.operators.joins import catalog

DEFAULT_LOAD_TYPE = "TRUNCATE_LOAD"
DEFAULT_HEADER_COUNT = 1
DEFAULT_FOOTER_COUNT = 0
INCREMENTAL = "INCREMENTAL"


def request_targets(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """(request, catalog table) pairs: equal raw table name and dataset, trimmed, case ignored."""
    r = requests.select(
        F.col("unique_id").alias("refid"),
        "dataset_id",
        "destination_path",
        "processing_priority",
        F.col("table_name").alias("request_table_name"),
        F.col("delimiter").alias("request_delimiter"),
    )
    t = catalog(tables).select(
        "tableid",
        F.col("table_name").alias("target_table"),
        "table_dataset",
        "table_delimiter",
        "table_data_file_format",
        "header_count",
        "footer_count",
        "load_type",
        "raw_table_name",
    )
    cond = (norm(r["request_table_name"]) == norm(t["raw_table_name"])) & (
        norm(r["dataset_id"]) == norm(t["table_dataset"])
    )
    return r.join(t, cond, "inner")


def dataset_settings(datasets: DataFrame) -> DataFrame:
    """Per (dataset, table_name): largest year, smallest non-null databases."""
    return datasets.groupBy(norm("dataset").alias("ds_key"), norm("table_name").alias("tn_key")).agg(
        F.max("data_year").alias("data_year"),
        F.min("stage_db").alias("stage_db"),
        F.min("final_db").alias("final_db"),
    )


def resolve_load_specs(requests: DataFrame, tables: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per (request, target) with defaults filled in.

    A target also needs a dataset row. Load type blank gives ``TRUNCATE_LOAD``; header count
    NULL gives 1, footer NULL gives 0; the separator is the request's, else the catalog's.
    """
    rt = request_targets(requests, tables)
    ds = catalog(dataset_settings(datasets))
    joined = rt.join(
        ds, (norm(rt["table_dataset"]) == ds["ds_key"]) & (norm(rt["target_table"]) == ds["tn_key"]), "inner"
    )
    load_type = F.trim("load_type")
    return joined.select(
        "refid",
        "tableid",
        "target_table",
        "data_year",
        "stage_db",
        "final_db",
        F.when(is_blank(load_type), F.lit(DEFAULT_LOAD_TYPE)).otherwise(load_type).alias("load_type"),
        F.coalesce("header_count", F.lit(DEFAULT_HEADER_COUNT)).alias("header_count"),
        F.coalesce("footer_count", F.lit(DEFAULT_FOOTER_COUNT)).alias("footer_count"),
        resolve_separator(F.col("request_delimiter"), F.col("table_delimiter")).alias("separator"),
        "dataset_id",
        "destination_path",
        "processing_priority",
        "request_table_name",
        "table_dataset",
        "table_data_file_format",
        "raw_table_name",
    )


def first_targets(specs: DataFrame) -> DataFrame:
    """Each request's first target (smallest tableid), whose layout governs file checks."""
    w = Window.partitionBy("refid").orderBy("tableid")
    return specs.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def is_incremental(load_type) -> "F.Column":
    return norm(load_type) == INCREMENTAL


def is_xml(fmt) -> "F.Column":
    return F.lower(F.trim(fmt)) == "xml"


def is_delimited(separator, fmt) -> "F.Column":
    """A text feed with a separator: not fixed width, not XML, not blank."""
    return (separator != FIXED) & ~is_blank(separator) & ~F.coalesce(is_xml(fmt), F.lit(False))


def bound_columns(columns: DataFrame) -> DataFrame:
    """One row per (tableid, column_id); repeated catalog rows collapse to one.

    Fields bind to columns by position, so a position can carry one column only.
    """
    first = F.min(
        F.struct(
            F.trim("column_name").alias("name"),
            norm("column_datatype").alias("datatype"),
            F.col("column_position").alias("position"),
            F.trim("date_format").alias("date_format"),
            F.col("column_description").alias("description"),
            F.col("sas_column_name").alias("sas_name"),
        )
    )
    return columns.groupBy("tableid", "column_id").agg(first.alias("c")).select("tableid", "column_id", "c.*")


def resolve_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Each catalog table's ordered column layout and its number of column rows."""
    item = F.struct(
        F.col("column_id"),
        F.trim("column_name").alias("name"),
        norm("column_datatype").alias("datatype"),
        F.col("column_position").alias("position"),
        F.col("date_format"),
    )
    per_table = columns.groupBy("tableid").agg(
        F.sort_array(F.collect_list(item)).alias("columns"), F.count("*").cast("int").alias("column_count")
    )
    empty = F.array().cast(per_table.schema["columns"].dataType)
    return (
        tables.select("tableid")
        .distinct()
        .join(per_table, "tableid", "left")
        .select(
            "tableid",
            F.coalesce("columns", empty).alias("columns"),
            F.coalesce("column_count", F.lit(0)).alias("column_count"),
        )
    )


def metadata_readiness(requests: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Per request: targets found, targets fully typed, and whether it can be loaded."""
    typed = columns.groupBy("tableid").agg(
        ((F.count("*") > 0) & (F.count_if(norm("column_datatype").isin(*LOADABLE_TYPES)) == F.count("*"))).alias(
            "typed"
        )
    )
    rt = request_targets(requests, tables).join(catalog(typed), "tableid", "left")
    per_request = rt.groupBy("refid").agg(
        F.countDistinct("tableid").alias("target_count"),
        F.countDistinct(F.when(F.col("typed"), F.col("tableid"))).alias("typed_target_count"),
    )
    return (
        requests.select(F.col("unique_id").alias("refid"))
        .join(per_request, "refid", "left")
        .select(
            "refid",
            F.coalesce("target_count", F.lit(0)).alias("target_count"),
            F.coalesce("typed_target_count", F.lit(0)).alias("typed_target_count"),
        )
        .withColumn("ready", (F.col("target_count") > 0) & (F.col("typed_target_count") == F.col("target_count")))
    )


def declared_column_count(columns: DataFrame) -> DataFrame:
    """Declared columns per table, ``ORACLE_ID`` excluded, with the last column's position."""
    return (
        columns.where(~is_oracle_id("column_name"))
        .groupBy("tableid")
        .agg(
            F.max("column_id").alias("declared_count"),
            F.max_by("column_position", "column_id").alias("last_position"),
        )
    )


def layout_facts(columns: DataFrame) -> DataFrame:
    """Per tableid: column width (largest column_id) and the start of the last column."""
    return columns.groupBy("tableid").agg(
        F.max("column_id").alias("width"),
        position_start(F.max_by("column_position", "column_id")).alias("last_start"),
    )


def stamp_partition(specs: DataFrame) -> DataFrame:
    """Partition values of each (request, target): the catalog year and upper-cased dataset."""
    return specs.select("refid", "tableid", "data_year", norm("table_dataset").alias("data_source"))


def request_sources(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Each request's source: the source row of its dataset with the smallest sourceid."""
    w = Window.partitionBy(norm("dataset")).orderBy("sourceid")
    first = sources.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")
    return requests.join(catalog(first), norm(requests["dataset_id"]) == norm(first["dataset"]), "left").select(
        F.col("unique_id").alias("refid"), *[first[c] for c in first.columns]
    )


def validation_context(
    requests: DataFrame, sources: DataFrame, tables: DataFrame, columns: DataFrame, datasets: DataFrame
) -> DataFrame:
    """The values the checks need per (request, target)."""
    rt = request_targets(requests, tables)
    ds = catalog(dataset_settings(datasets))
    rt = rt.join(ds, (norm(rt["table_dataset"]) == ds["ds_key"]) & (norm(rt["target_table"]) == ds["tn_key"]), "left")
    src = request_sources(requests, sources).select(
        "refid", "landing_path", "security_classification", F.col("sourceid")
    )
    declared = catalog(declared_column_count(columns))
    return (
        rt.join(src, "refid", "left")
        .join(declared, "tableid", "left")
        .select(
            "refid",
            "tableid",
            "destination_path",
            resolve_separator(F.col("request_delimiter"), F.col("table_delimiter")).alias("separator"),
            F.coalesce("header_count", F.lit(DEFAULT_HEADER_COUNT)).alias("header_count"),
            F.coalesce("footer_count", F.lit(DEFAULT_FOOTER_COUNT)).alias("footer_count"),
            "landing_path",
            "security_classification",
            "final_db",
            F.col("declared_count").alias("declared_column_count"),
            "last_position",
            "sourceid",
            "dataset_id",
            "request_table_name",
        )
    )


def validation_context_fallback(
    requests: DataFrame, sources: DataFrame, tables: DataFrame, columns: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Retry requests without a context on the raw table name alone.

    A catalog row matches when its raw name equals the request's or is a prefix of it followed
    by a literal underscore. Prefixes are generated per request and equi-joined, so the catalog
    is never paired with every request.
    """
    ctx = validation_context(requests, sources, tables, columns, datasets).select("refid").distinct()
    missing = requests.join(ctx, requests["unique_id"] == ctx["refid"], "left_anti").select(
        F.col("unique_id").alias("refid"), norm("table_name").alias("name")
    )
    parts = F.split("name", "_", -1)
    prefixes = F.when(
        F.size(parts) > 1,
        F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "_")),
    ).otherwise(F.array().cast("array<string>"))
    candidates = missing.select(
        "refid",
        F.explode(
            F.array_union(
                F.array(F.struct(F.col("name").alias("key"), F.lit("exact").alias("matched_by"))),
                F.transform(prefixes, lambda p: F.struct(p.alias("key"), F.lit("prefix").alias("matched_by"))),
            )
        ).alias("cand"),
    ).select("refid", "cand.key", "cand.matched_by")
    cat = catalog(tables.select("tableid", norm("raw_table_name").alias("key")))
    declared = catalog(declared_column_count(columns))
    matched = candidates.join(cat, "key", "inner").join(declared, "tableid", "left")
    # A table matched both exactly and by prefix counts as exact ("exact" < "prefix").
    matched = matched.groupBy("refid", "tableid").agg(
        F.min("matched_by").alias("matched_by"), F.max("declared_count").alias("declared_column_count")
    )
    unmatched = missing.join(matched, "refid", "left_anti").select(
        "refid",
        F.lit(None).cast("int").alias("tableid"),
        F.lit("none").alias("matched_by"),
        F.lit(None).cast("int").alias("declared_column_count"),
    )
    return matched.unionByName(unmatched)


# Reference SQL (DuckDB, tables as views) for the catalog queries above.
DECLARED_COLUMN_COUNT_SQL = """
SELECT tableid, max(column_id) AS declared_count, arg_max(column_position, column_id) AS last_position
FROM catalog_columns WHERE upper(trim(column_name)) <> 'ORACLE_ID' GROUP BY tableid
"""

METADATA_READINESS_SQL = """
WITH typed AS (
  SELECT tableid, count(*) > 0 AND count(*) FILTER (WHERE upper(trim(column_datatype)) IN
         ('STRING', 'INT', 'BIGINT', 'DOUBLE', 'TIMESTAMP', 'DECIMAL', 'DATE', 'BOOLEAN')) = count(*) AS typed
  FROM catalog_columns GROUP BY tableid),
rt AS (
  SELECT r.unique_id AS refid, t.tableid, coalesce(ty.typed, false) AS typed
  FROM ingest_requests r JOIN catalog_tables t
    ON upper(trim(r.table_name)) = upper(trim(t.raw_table_name))
   AND upper(trim(r.dataset_id)) = upper(trim(t.table_dataset))
  LEFT JOIN typed ty ON ty.tableid = t.tableid),
per AS (SELECT refid, count(DISTINCT tableid) AS target_count,
               count(DISTINCT tableid) FILTER (WHERE typed) AS typed_target_count FROM rt GROUP BY refid)
SELECT r.unique_id AS refid, coalesce(target_count, 0) AS target_count,
       coalesce(typed_target_count, 0) AS typed_target_count,
       coalesce(target_count, 0) > 0 AND coalesce(typed_target_count, 0) = coalesce(target_count, 0) AS ready
FROM ingest_requests r LEFT JOIN per ON per.refid = r.unique_id
"""

# Requests joined to their catalog targets and dataset settings, defaults filled in.
LOAD_SPECS_CTE = """
ds AS (
  SELECT upper(trim(dataset)) AS d, upper(trim(table_name)) AS t, max(data_year) AS data_year,
         min(stage_db) AS stage_db, min(final_db) AS final_db
  FROM catalog_datasets GROUP BY 1, 2),
picked AS (
  SELECT r.unique_id AS refid, r.destination_path, c.*,
         CASE WHEN r.delimiter IS NOT NULL AND trim(r.delimiter) <> '' THEN r.delimiter ELSE c.table_delimiter END AS raw_sep
  FROM ingest_requests r JOIN catalog_tables c
    ON upper(trim(r.table_name)) = upper(trim(c.raw_table_name))
   AND upper(trim(r.dataset_id)) = upper(trim(c.table_dataset))),
specs AS (
  SELECT p.refid, p.tableid, p.table_name AS target_table, ds.data_year, ds.stage_db, ds.final_db,
         CASE WHEN p.load_type IS NULL OR trim(p.load_type) = '' THEN 'TRUNCATE_LOAD' ELSE trim(p.load_type) END
           AS load_type,
         coalesce(p.header_count, 1) AS header_count, coalesce(p.footer_count, 0) AS footer_count,
         CASE upper(trim(p.raw_sep))
           WHEN 'NO DELIMITER' THEN 'FIXED' WHEN 'NO DEMILITER' THEN 'FIXED' WHEN 'PIPE' THEN '|'
           WHEN 'COMMA' THEN ',' WHEN 'TAB' THEN chr(9) WHEN 'SPACE' THEN ' ' WHEN 'SEMICOLON' THEN ';'
           ELSE p.raw_sep END AS separator,
         p.destination_path, p.table_dataset
  FROM picked p JOIN ds ON ds.d = upper(trim(p.table_dataset)) AND ds.t = upper(trim(p.table_name)))
"""

RESOLVE_LOAD_SPECS_SQL = "WITH " + LOAD_SPECS_CTE + """
SELECT refid, tableid, target_table, data_year, stage_db, final_db, load_type, header_count, footer_count, separator
FROM specs
"""

STAMP_PARTITION_SQL = "WITH " + LOAD_SPECS_CTE + """
SELECT refid, tableid, data_year, upper(trim(table_dataset)) AS data_source FROM specs
"""
