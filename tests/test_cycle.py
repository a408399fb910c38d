from datetime import datetime

from pyspark.sql import functions as F

from landfall.plans.curated import Warehouse
from landfall.plans.ledgers import CHECK_RESULTS, MEASUREMENTS, STATUS, Ledgers
from landfall.plans.load import ingestion_cycle
from landfall.session import new_run_dir
from landfall.sources.landing import Landing

SCHEMAS = {
    "catalog_tables": "tableid int, table_name string, table_description string, table_dataset string, "
                      "table_delimiter string, table_data_file_format string, header_count int, footer_count int, "
                      "load_type string, raw_table_name string",
    "catalog_columns": "tableid int, column_id int, column_name string, column_description string, "
                       "column_datatype string, column_position string, date_format string, sas_column_name string",
    "catalog_datasets": "dataset string, table_name string, datafile_location string, data_year int, stage_db string, "
                        "final_db string, sas_dataset string",
    "ingest_requests": "unique_id bigint, dataset_id string, destination_path string, processing_priority string, "
                       "table_name string, delimiter string",
    "request_status": "refid bigint, status string, rec_insert_date timestamp_ntz, dataset_id string, table_name string",
    "landed_files": "dir_path string, file_name string, size_bytes bigint, modified_ts timestamp_ntz, owner string",
    "landed_lines": "dir_path string, file_name string, line_no bigint, line string",
}


def snapshot(spark):
    t0 = datetime(2017, 3, 1, 9)
    # A made-up landing zone: one feed, three requests, one delivered file.
    rows = {
        "catalog_tables": [(1, "T_A", "feed a", "DS", "|", "csv", 1, 1, "full", "RAW_A")],
        "catalog_columns": [(1, 1, "ID", "id", "INT", "", "", "ID"), (1, 2, "NAME", "name", "STRING", "", "", "NAME")],
        "catalog_datasets": [("DS", "T_A", "/l/", 2017, "ds_stage", "ds_curated", "DS")],
        "ingest_requests": [(1, "DS", "/l/1/", "PEAK", "RAW_A", "|"), (2, "DS", "/l/2/", "LOW", "RAW_A", "|"),
                            (3, "DS", "/l/3/", "PEAK", "RAW_A", None)],
        "request_status": [(3, "Received", t0, "DS", "RAW_A"), (3, "Completed", t0, "DS", "RAW_A")],
        "landed_files": [("/l/1/", "a.dat", 30, t0, None), ("/l/1/", "z.dat", 0, t0, None)],
        "landed_lines": [("/l/1/", "a.dat", 1, "ID|NAME"), ("/l/1/", "a.dat", 2, "7|x"), ("/l/1/", "a.dat", 3, "8.9|y"),
                         ("/l/1/", "a.dat", 4, "TRAILER|2")],
    }
    root = new_run_dir(spark, "t-snapshot")
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_cycle_acknowledges_dispatches_loads_and_validates(spark):
    root = snapshot(spark)
    run = new_run_dir(spark, "t-cycle")
    wh = Warehouse(spark, run, suffix="_cyc")
    ledgers = Ledgers(spark, f"{run}/ledgers")
    clock = datetime(2017, 3, 2, 10)
    out = {r["refid"]: tuple(r)[1:] for r in ingestion_cycle(spark, wh, Landing(spark, root), ledgers, clock).collect()}
    assert out[1] == (True, "run", "Completed", 2, "PASS")
    assert out[2] == (True, "reject", None, None, None)
    assert out[3] == (False, None, None, None, None)

    status = sorted((r["refid"], r["status"]) for r in ledgers.read(STATUS).collect())
    assert status == [(1, "Completed"), (1, "DI Started"), (1, "Received"), (1, "Started"),
                      (2, "Failed - invalid priorityflag"), (2, "Received")]
    measured = {r["chk_type"]: r["chk_value"] for r in ledgers.read(MEASUREMENTS).where(F.col("refid") == 1).collect()}
    assert spark.read.parquet(measured.pop("EXTERNALTABLOC")).count() == 2
    assert measured == {"FILERECORDCOUNT": "2", "IMPALARECCOUNT": "2", "FILECOLUMNCOUNT": "2", "IMPALACOLUMNCOUNT": "2"}
    final = [r["status"] for r in ledgers.read(CHECK_RESULTS).where(F.col("check_name") == "FINALRESULT").collect()]
    assert final == ["PASS"]
    stored = sorted((r["ID"], r["NAME"]) for r in spark.table(wh.table("ds_curated", "T_A")).collect())
    assert stored == [(7, "x"), (8, "y")]
