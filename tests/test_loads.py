from datetime import datetime

import pytest
from pyspark.sql import functions as F

from landfall.operators import catalog as cat
from landfall.plans.curated import Warehouse, create_curated_tables, load_curated, target_table_defs
from landfall.session import new_run_dir

TABLES = ("tableid int, table_name string, table_description string, table_dataset string, table_delimiter string, "
          "table_data_file_format string, header_count int, footer_count int, load_type string, "
          "raw_table_name string")
COLUMNS = ("tableid int, column_id int, column_name string, column_description string, column_datatype string, "
           "column_position string, date_format string, sas_column_name string")
DATASETS = ("dataset string, table_name string, datafile_location string, data_year int, stage_db string, "
            "final_db string, sas_dataset string")
REQUESTS = ("unique_id bigint, dataset_id string, destination_path string, processing_priority string, "
            "table_name string, delimiter string")
LINES = "dir_path string, file_name string, line_no bigint, line string"
FILES = "dir_path string, file_name string, size_bytes bigint, modified_ts timestamp_ntz, owner string"


@pytest.fixture()
def world(spark):
    tables = spark.createDataFrame([
        (1, "T_INC", "", "DS", "|", "csv", 1, 1, " incremental ", "RAW_INC"),
        (2, "T_FULL", "", "DS", "|", "csv", 1, 0, None, "RAW_FULL"),
    ], TABLES)
    columns = spark.createDataFrame([
        (1, 1, " ID ", "the id", "INT", "", "", "ID"), (1, 2, "WHEN", "a date", "TIMESTAMP", "", "yyyy-MM-dd", "W"),
        (2, 1, "K", "key", "STRING", "", "", "K"), (2, 2, "V", "value", "DOUBLE", "", "", "V"),
    ], COLUMNS)
    datasets = spark.createDataFrame([("DS", "T_INC", None, 2017, "s", "c", "DS"),
                                      ("DS", "T_FULL", None, 2017, "s", "c", "DS")], DATASETS)
    return tables, columns, datasets


def run_load(spark, wh, world, reqs, lines):
    tables, columns, datasets = world
    requests = spark.createDataFrame(reqs, REQUESTS)
    lines_df = spark.createDataFrame(lines, LINES)
    files = lines_df.select("dir_path", "file_name").distinct().select(
        "dir_path", "file_name", F.lit(1).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("timestamp_ntz").alias("modified_ts"), F.lit(None).cast("string").alias("owner"))
    specs = cat.resolve_load_specs(requests, tables, datasets)
    defs = target_table_defs(tables, columns, datasets)
    create_curated_tables(spark, wh, defs)
    return load_curated(spark, wh, specs, files, lines_df, columns, defs)


def test_create_twice(spark, world):
    wh = Warehouse(spark, new_run_dir(spark, "t-create"), suffix="_tc")
    defs = target_table_defs(*world)
    first = {r["tableid"]: r["created"] for r in create_curated_tables(spark, wh, defs).collect()}
    second = {r["tableid"]: r["created"] for r in create_curated_tables(spark, wh, defs).collect()}
    assert first == {1: True, 2: True} and second == {1: False, 2: False}
    fields = {f.name: f for f in spark.table(wh.table("c", "T_INC")).schema.fields}
    assert fields["ID"].metadata.get("comment") == "the id"
    assert list(fields)[-2:] == ["data_year", "data_source"]


def test_incremental_replaces_only_its_partition(spark, world):
    wh = Warehouse(spark, new_run_dir(spark, "t-inc"), suffix="_ti")
    table = wh.table("c", "T_INC")
    run_load(spark, wh, world, [(1, "DS", "/a/", "PEAK", "RAW_INC", None)],
             [("/a/", "f", 1, "ID|WHEN"), ("/a/", "f", 2, "12.7|2017-01-05"), ("/a/", "f", 3, "x|2017-02-30"),
              ("/a/", "f", 4, "T|2")])
    rows = sorted((tuple(r)[:2] for r in spark.table(table).collect()), key=str)
    assert rows == [(12, datetime(2017, 1, 5)), (None, None)]
    # A partition of another year is kept when the load replaces its own.
    spark.sql(f"INSERT INTO {table} PARTITION (data_year=2016, data_source='DS') "
              "SELECT 1, NULL, 0, 1, 'old', 1")
    run_load(spark, wh, world, [(2, "DS", "/b/", "PEAK", "RAW_INC", None)],
             [("/b/", "g", 1, "ID|WHEN"), ("/b/", "g", 2, "T|0")])
    left = sorted((r["data_year"], r["ingest_file"]) for r in spark.table(table).collect())
    assert left == [(2016, "old")]


def test_full_load_replaces_table(spark, world):
    wh = Warehouse(spark, new_run_dir(spark, "t-full"), suffix="_tf")
    table = wh.table("c", "T_FULL")
    run_load(spark, wh, world, [(1, "DS", "/a/", "PEAK", "RAW_FULL", None)],
             [("/a/", "f", 1, "K|V"), ("/a/", "f", 2, "a|1e3"), ("/a/", "f", 3, "b|N/A")])
    run_load(spark, wh, world, [(2, "DS", "/b/", "PEAK", "RAW_FULL", None), (3, "DS", "/c/", "PEAK", "RAW_FULL", None)],
             [("/b/", "g", 1, "K|V"), ("/b/", "g", 2, "c|2"), ("/c/", "h", 1, "K|V"), ("/c/", "h", 2, "d|3.5")])
    rows = sorted((r["K"], r["V"], r["ingest_refid"]) for r in spark.table(table).collect())
    assert rows == [("d", 3.5, 3)]


def test_every_request_is_counted_and_the_newest_stays(spark, world):
    wh = Warehouse(spark, new_run_dir(spark, "t-two"), suffix="_two")
    reqs = [(1, "DS", "/d/1/", "PEAK", "RAW_FULL", "|"), (2, "DS", "/d/2/", "PEAK", "RAW_FULL", "|")]
    lines = [("/d/1/", "a", 1, "K|V"), ("/d/1/", "a", 2, "x|1"), ("/d/1/", "a", 3, "y|2"),
             ("/d/2/", "b", 1, "K|V"), ("/d/2/", "b", 2, "z|3")]
    wrote = {r["refid"]: r["rows_written"] for r in run_load(spark, wh, world, reqs, lines).collect()}
    assert wrote == {1: 2, 2: 1}
    assert [(r["K"], r["V"]) for r in spark.table(wh.table("c", "T_FULL")).collect()] == [("z", 3.0)]
