"""Curated tables: creation from the catalog, typed rows per target, full and incremental loads.

A curated table is Parquet, partitioned by ``(data_year, data_source)``, with one typed column
per catalog column (comments from the catalog), three lineage columns (request id, source file,
line number) and the two partition columns last.

* Full loads replace the whole table. The typed rows are first written to a staging folder, so
  a failing read leaves the old table intact; only then is the table dropped and rewritten.
* Incremental loads replace exactly one ``(data_year, data_source)`` partition with a static
  partition overwrite: the partition is emptied even when the new delivery has no rows, and
  other partitions stay.
* Several raw feeds mapped to one table name share the table: a load replaces the rows of its own
  feeds and keeps those of the others, whether both are loaded in one run or in different ones. Per catalog
  target the newest request (largest id) of a run is the one that counts.

Writes are plain Spark SQL / DataFrame writes; the plan for each target is built from its
catalog rows (tens of columns), collected to the driver.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.casts import spark_type, typed_value
from landfall.functions.text import norm
from landfall.operators.catalog import bound_columns, is_incremental, is_xml
from landfall.operators.joins import broadcast_if_small
from landfall.operators.records import fielded_rows
from landfall.operators.requests import COMPLETED
from landfall.sources.files import delivery_files, delivery_lines
from landfall.sources.xml import xml_rows

log = logging.getLogger(__name__)

LINEAGE = (("ingest_refid", "bigint"), ("ingest_tableid", "int"), ("ingest_file", "string"), ("ingest_line", "bigint"))
PARTITIONS = (("data_year", "int"), ("data_source", "string"))
# A table being filled to replace the one of the same name.
NEW_SUFFIX = "__new"
KNOWN_LOAD_TYPES = ("INCREMENTAL", "FULL", "FULL-LOAD", "FULL_LOAD", "TRUNCATE_LOAD", "TRUNCATE-LOAD")


@dataclass
class Warehouse:
    """Where curated and staging databases live.

    ``suffix`` is appended to every database name, so one catalog can be loaded into an
    isolated set of databases (for example a trial run next to production).
    """

    spark: SparkSession
    root: str
    suffix: str = ""
    created_dbs: set = field(default_factory=set)

    def db(self, name: str) -> str:
        return f"{name.strip().lower()}{self.suffix}"

    def table(self, db: str, name: str) -> str:
        return f"`{self.db(db)}`.`{name.strip().lower()}`"

    def ensure_db(self, name: str) -> None:
        physical = self.db(name)
        if physical in self.created_dbs:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{physical}` LOCATION '{self.root}/{physical}.db'")
        self.created_dbs.add(physical)

    def staging_path(self, label: str) -> str:
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(s: str | None) -> str:
    return "'" + (s or "").replace("\\", "\\\\").replace("'", "\\'") + "'"


def target_table_defs(tables: DataFrame, columns: DataFrame, datasets: DataFrame) -> list[dict]:
    """Catalog targets with columns: tableid, names, databases and ordered column definitions."""
    ds = datasets.groupBy(norm("dataset").alias("_d"), norm("table_name").alias("_t")).agg(
        F.min("final_db").alias("final_db"), F.min("stage_db").alias("stage_db"))
    t = tables.join(F.broadcast(ds), (norm(tables["table_dataset"]) == ds["_d"]) & (norm(tables["table_name"]) == ds["_t"]),
                    "left")
    cols = bound_columns(columns).groupBy("tableid").agg(
        F.sort_array(F.collect_list(F.struct("column_id", "name", "datatype", "date_format", "description")))
        .alias("cols"))
    rows = t.join(cols, "tableid", "inner").orderBy("tableid").collect()
    out = []
    for r in rows:
        out.append({
            "tableid": r["tableid"],
            "table_name": r["table_name"].strip(),
            "final_db": r["final_db"],
            "stage_db": r["stage_db"],
            "columns": [c.asDict() for c in r["cols"]],
        })
    return out


def table_ddl(qualified: str, cols: list[dict]) -> str:
    parts = []
    for c in cols:
        typ = spark_type(c["datatype"]) or "string"
        parts.append(f"{_quote(c['name'])} {typ.upper()} COMMENT {_sql_str(c['description'])}")
    parts += [f"{n} {t.upper()}" for n, t in LINEAGE]
    parts += [f"{n} {t.upper()}" for n, t in PARTITIONS]
    return (f"CREATE TABLE IF NOT EXISTS {qualified} ({', '.join(parts)}) USING parquet "
            f"PARTITIONED BY ({', '.join(n for n, _ in PARTITIONS)})")


def table_exists(spark: SparkSession, wh: Warehouse, db: str, name: str) -> bool:
    return spark.catalog.tableExists(f"`{wh.db(db)}`.`{name.strip().lower()}`")


def finish_swap(spark: SparkSession, wh: Warehouse, db: str, name: str) -> None:
    """Put the new table in place if a run broke off after it had dropped the old one.

    The old table is dropped only once the new one is full, so a new table without an old one is complete.
    """
    if not table_exists(spark, wh, db, name) and table_exists(spark, wh, db, f"{name.strip()}{NEW_SUFFIX}"):
        spark.sql(f"ALTER TABLE {wh.table(db, f'{name.strip()}{NEW_SUFFIX}')} RENAME TO {wh.table(db, name)}")


def create_curated_tables(spark: SparkSession, wh: Warehouse, defs: list[dict]) -> DataFrame:
    """Create stage and curated databases and each target's table when absent.

    Returns one row per target: tableid, final_db, table_name, column_count, created.
    """
    out = []
    for d in defs:
        finish_swap(spark, wh, d["final_db"] or "default", d["table_name"])
    # Looked up before anything is created: several targets may share one table.
    present = {(d["final_db"] or "default", d["table_name"].lower()): table_exists(spark, wh, d["final_db"] or "default", d["table_name"])
               for d in defs}
    for d in defs:
        if d["stage_db"]:
            wh.ensure_db(d["stage_db"])
        final_db = d["final_db"] or "default"
        wh.ensure_db(final_db)
        existed = present[final_db, d["table_name"].lower()]
        if not existed:
            spark.sql(table_ddl(wh.table(final_db, d["table_name"]), d["columns"]))
        out.append((d["tableid"], d["final_db"], d["table_name"], len(d["columns"]), not existed))
    schema = "tableid int, final_db string, table_name string, column_count int, created boolean"
    return spark.createDataFrame(out, schema)


def xml_fielded_rows(specs: DataFrame, files: DataFrame, lines: DataFrame, columns: DataFrame,
                     row_tag: str = "rate") -> DataFrame:
    """XML feed rows shaped like text rows: ``fields`` in column_id order, line of the element."""
    xspecs = specs.where(is_xml(F.col("table_data_file_format")))
    bound = bound_columns(columns)
    names = [r["name"] for r in bound.join(F.broadcast(xspecs.select("tableid").distinct()), "tableid")
             .groupBy("name").agg(F.min(F.struct("tableid", "column_id")).alias("o")).orderBy("o").collect()]
    if not names:
        return None
    d = delivery_files(xspecs, files, lines)
    tagged = delivery_lines(d, lines, extra=("tableid",))
    parsed = xml_rows(tagged.select("refid", "tableid", "file_name", "line_no", "line"), row_tag, names,
                      ["refid", "tableid", "file_name"], keep_line=True)
    order = bound.groupBy("tableid").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("column_id", "name"))), lambda x: x["name"]).alias("_names"))
    by_name = F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))])
    return parsed.join(F.broadcast(order), "tableid").select(
        "refid", "tableid", "file_name", "line_no", F.transform("_names", lambda n: F.try_element_at(by_name, n))
        .alias("fields"))


def typed_rows(rows: DataFrame, table_def: dict) -> DataFrame:
    """Fielded rows of one target typed by its columns, with lineage and partition columns."""
    cols: list[Column] = []
    for c in table_def["columns"]:
        raw = F.try_element_at(F.col("fields"), F.lit(c["column_id"]))
        typ = spark_type(c["datatype"])
        value = typed_value(raw, c["datatype"], c["date_format"]) if typ else raw
        cols.append(value.cast(typ or "string").alias(c["name"]))
    return rows.select(
        *cols,
        F.col("refid").cast("bigint").alias("ingest_refid"),
        F.col("tableid").cast("int").alias("ingest_tableid"),
        F.col("file_name").alias("ingest_file"),
        F.col("line_no").cast("bigint").alias("ingest_line"),
        F.col("data_year").cast("int").alias("data_year"),
        F.col("data_source").alias("data_source"),
    )


def load_rows(specs: DataFrame, files: DataFrame, lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Fielded data rows of every (request, target) in ``specs``, text and XML feeds alike."""
    text = fielded_rows(specs, files, lines, columns).select("refid", "tableid", "file_name", "line_no", "fields")
    xml = xml_fielded_rows(specs, files, lines, columns)
    return text if xml is None else text.unionByName(xml)


def ranked_requests(specs: DataFrame) -> DataFrame:
    """Add ``lands``: per catalog target and partition, the newest request (largest id) is the one whose
    rows stay in the table."""
    s = specs.withColumn("data_source", norm("table_dataset"))
    w = Window.partitionBy("tableid", "data_year", "data_source").orderBy(F.col("refid").desc())
    return s.withColumn("lands", F.row_number().over(w) == 1)


def other_rows(parts: list) -> tuple[Column, Column]:
    """For the loads ``parts`` into one table: which stored rows they replace, and which lie in partitions they write."""
    replaced, written = F.lit(False), F.lit(False)
    for p in parts:
        here = F.col("data_year").eqNullSafe(F.lit(p["data_year"])) & F.col("data_source").eqNullSafe(F.lit(p["data_source"]))
        own = F.col("ingest_tableid") == p["tableid"]
        replaced = replaced | F.coalesce(own if p["load_mode"] == "full" else own & here, F.lit(False))
        written = written | here
    return replaced, written


def write_target(spark: SparkSession, wh: Warehouse, db: str, name: str, parts: list, by_id: dict, staged: DataFrame) -> None:
    """Write the staged rows of all targets that share one table, together with the rows of the table's other targets.

    A table with a full load among its ``parts`` is filled anew beside the old one, which it then replaces; otherwise
    only the partitions of ``parts`` are overwritten.
    """
    qualified = wh.table(db, name)
    wh.ensure_db(db)
    full = any(p["load_mode"] == "full" for p in parts)
    tail = [n for n, _ in LINEAGE] + [n for n, _ in PARTITIONS]
    first_def = by_id[min(p["tableid"] for p in parts)]
    layout = [(c["name"], spark_type(c["datatype"]) or "string") for c in first_def["columns"]]
    kept = None
    if table_exists(spark, wh, db, name):
        stored = spark.table(qualified)
        replaced, written = other_rows(parts)
        others = stored.where(~replaced if full else ~replaced & written)
        if not others.isEmpty():
            # A table cannot be overwritten while it is read, so the other targets' rows are set aside first.
            path = wh.staging_path("kept")
            others.write.parquet(path)
            kept = spark.read.schema(others.schema).parquet(path)
        if kept is not None or not full:
            layout = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields if f.name not in tail]
    pieces = [] if kept is None else [kept.select(*[_quote(n) for n, _ in layout], *tail)]
    for tid in sorted({p["tableid"] for p in parts}):
        typed = typed_rows(staged.where(F.col("tableid") == tid), by_id[tid])
        # Targets sharing a table bind by position; values take the table's column types.
        own = [c["name"] for c in by_id[tid]["columns"]]
        cols = [(F.col(_quote(own[i])).try_cast(kind) if i < len(own) else F.lit(None).cast(kind)).alias(column)
                for i, (column, kind) in enumerate(layout)]
        pieces.append(typed.select(*cols, *tail))
    reduce(DataFrame.unionByName, pieces).createOrReplaceTempView("_landfall_staged")
    if full:
        # Fill a new table first: if that fails, the old one is still there.
        fresh = wh.table(db, f"{name}{NEW_SUFFIX}")
        spark.sql(f"DROP TABLE IF EXISTS {fresh}")
        spark.sql(table_ddl(fresh, first_def["columns"]) if kept is None else f"CREATE TABLE {fresh} LIKE {qualified} USING parquet")
        spark.sql(f"INSERT INTO {fresh} SELECT * FROM _landfall_staged")
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {qualified}")
        return
    spark.sql(table_ddl(qualified, first_def["columns"]))
    cols = ", ".join(_quote(c) for c, _ in [*layout, *LINEAGE])
    for year, source in sorted({(p["data_year"], p["data_source"]) for p in parts}, key=str):
        y = "NULL" if year is None else int(year)
        spark.sql(
            f"INSERT OVERWRITE TABLE {qualified} PARTITION (data_year={y}, data_source={_sql_str(source)}) "
            f"SELECT {cols} FROM _landfall_staged WHERE data_year <=> {y} AND data_source = {_sql_str(source)}"
        )


def load_curated(spark: SparkSession, wh: Warehouse, specs: DataFrame, files: DataFrame, lines: DataFrame,
                 columns: DataFrame, defs: list[dict], failures: dict[int, str] | None = None) -> DataFrame:
    """Load every (request, target) of ``specs`` into its curated table.

    Rows that other catalog targets hold in a shared table stay. A table that cannot be written keeps its old
    rows and raises; with ``failures``, the error is noted there by tableid and the other tables are still loaded.

    Every request is read and its rows are staged and counted; where several requests fill the same
    partition, the newest one's rows are kept in the table. Returns for all of them
    (tableid, refid, data_year, data_source, load_mode, rows_written, staged_at), the last being the
    folder that holds the staged rows.
    """
    by_id = {d["tableid"]: d for d in defs}
    ranked = ranked_requests(specs).withColumn(
        "load_mode", F.when(is_incremental(F.col("load_type")), "incremental").otherwise("full"))
    plan = ranked.where("lands").select("refid", "tableid", "target_table", "final_db", "data_year", "data_source", "load_type",
                          "load_mode").collect()
    for p in plan:
        if (p["load_type"] or "").strip().upper() not in KNOWN_LOAD_TYPES:
            log.warning("unknown load type %r for table %s: loading in full", p["load_type"], p["target_table"])
    if not plan:
        return spark.createDataFrame([], "tableid int, refid bigint, data_year int, data_source string, "
                                         "load_mode string, rows_written bigint, staged_at string")
    win = ranked.select("refid", "tableid", "data_year", "data_source", "load_mode", "lands")
    # One scan of the landed lines for every target of the run: the fielded rows are staged,
    # partitioned by target, and each table reads only its own partition. The staged copy is
    # also the input check that happens before any table is dropped.
    stage_root = wh.staging_path("load")
    rows = load_rows(ranked.drop("lands"), files, lines, columns).join(broadcast_if_small(win), ["refid", "tableid"])
    rows.write.mode("overwrite").partitionBy("tableid").parquet(f"{stage_root}/fielded")
    staged_rows = spark.read.schema(rows.schema).parquet(f"{stage_root}/fielded")
    # Group the targets by physical table: several catalog targets may share one table name.
    tables: dict[tuple, list] = {}
    for p in plan:
        d = by_id.get(p["tableid"])
        if d is None:
            continue
        key = ((d["final_db"] or "default").lower(), d["table_name"].lower())
        tables.setdefault(key, []).append(p)
    for (db, name), parts in tables.items():
        try:
            write_target(spark, wh, db, name, parts, by_id, staged_rows.where("lands"))
        except Exception as error:
            if failures is None:
                raise
            log.exception("loading %s.%s failed; its rows are as they were", db, name)
            failures.update({p["tableid"]: str(error) for p in parts})
    counts = staged_rows.groupBy("tableid", "refid", "data_year", "data_source", "load_mode").agg(
        F.count("*").alias("rows_written"))
    return win.join(counts, ["refid", "tableid", "data_year", "data_source", "load_mode"], "left").select(
        "tableid", "refid", "data_year", "data_source", "load_mode",
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.concat(F.lit(f"{stage_root}/fielded/tableid="), F.col("tableid").cast("string")).alias("staged_at"))


def load_history(spark: SparkSession, wh: Warehouse, defs: list[dict], status: DataFrame) -> DataFrame:
    """Which request's rows each catalog target holds now, how many, and when they were written.

    ``status`` is the ledger of the loads into ``wh``. Targets without rows are left out.
    """
    names = spark.createDataFrame([(d["tableid"], d["table_name"]) for d in defs], "tableid int, target_table string")
    contents = table_contents(spark, wh, defs)
    if contents is None:
        return names.limit(0).selectExpr("*", "int(null) data_year", "string(null) data_source", "bigint(null) refid",
                                         "bigint(null) row_count", "timestamp_ntz(null) written_ts")
    held = contents.groupBy(F.col("ingest_tableid").alias("tableid"), "data_year", "data_source", F.col("ingest_refid").alias("refid")).agg(
        F.count("*").alias("row_count"))
    written = status.where(F.trim("status") == COMPLETED).groupBy("refid").agg(F.max("rec_insert_date").alias("written_ts"))
    return held.join(F.broadcast(names), "tableid").join(written, "refid", "left").select(
        "tableid", "target_table", "data_year", "data_source", "refid", "row_count", "written_ts")


def table_contents(spark: SparkSession, wh: Warehouse, defs: list[dict], tableids=None) -> DataFrame:
    """Lineage and partition columns of the curated tables (one row per stored row)."""
    out = None
    seen = set()
    for d in defs:
        if tableids is not None and d["tableid"] not in tableids:
            continue
        key = ((d["final_db"] or "default").lower(), d["table_name"].lower())
        if key in seen or not table_exists(spark, wh, key[0], key[1]):
            continue
        seen.add(key)
        part = spark.table(wh.table(*key)).select(
            F.lit(d["table_name"]).alias("target_table"), "ingest_refid", "ingest_tableid", "ingest_file",
            "ingest_line", "data_year", "data_source")
        out = part if out is None else out.unionByName(part)
    return out
