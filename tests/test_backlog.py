"""Loads that build on earlier ones: shared tables, aborted and failing runs, and days of cycles on one warehouse."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from landfall import jobs
from landfall.operators import catalog as cat
from landfall.plans import curated, load, repair
from landfall.plans.curated import Warehouse, create_curated_tables, load_curated, target_table_defs
from landfall.plans.ledgers import CHECK_RESULTS, STATUS, Ledgers
from landfall.session import new_run_dir
from landfall.sources.landing import Landing

from test_cycle import SCHEMAS

T0 = datetime(2017, 3, 1, 9)


def write_snapshot(spark, load_type="full", text_root=None):
    """A made-up landing zone: feeds A and B share table T_AB, feed C has a table of its own."""
    feeds = [(1, "RAW_A", "T_AB"), (2, "RAW_B", "t_ab "), (3, "RAW_C", "T_C")]
    requests = [(1, "RAW_A", "PEAK"), (2, "RAW_B", "OFF-PEAK"), (3, "RAW_C", "PEAK"), (4, "RAW_C", "LOW"), (5, "RAW_X", "PEAK")]
    contents = {1: ["ID|NAME", "1|a", "2|b"], 2: ["ID|NAME", "3|c"], 3: ["ID|NAME", "4|d", "", "5|e"], 4: ["ID|NAME"], 5: ["ID|NAME"]}
    rows = {
        "catalog_tables": [(i, name, "", "DS", "|", "csv", 1, 0, load_type, raw) for i, raw, name in feeds],
        "catalog_columns": [(i, place, column, "", kind, "", "", column) for i, _, _ in feeds
                            for place, (column, kind) in enumerate([("ID", "INT"), ("NAME", "STRING")], 1)],
        "catalog_datasets": [("DS", name.strip(), None, 2017, "s", "c", "DS") for _, _, name in feeds],
        "ingest_requests": [(i, "DS", f"/landing/ds/{i}/", priority, raw, None) for i, raw, priority in requests],
        "request_status": [(3, "Received", T0, "DS", "RAW_C"), (3, "Received", T0, "DS", "RAW_C")],
        "landed_files": [(f"/landing/ds/{i}/", "f.dat", 9, T0, None) for i in contents],
        "landed_lines": [(f"/landing/ds/{i}/", "f.dat", n, line) for i, lines in contents.items() for n, line in enumerate(lines, 1)],
    }
    rows["landed_lines"] += [("/export/ds/3/", "sas_header.txt", 1, "'ID','WRONG'"), ("/export/ds/1/", "sas_header.txt", 1, "'ID','NAME'")]
    root = new_run_dir(spark, "t-snapshot")
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def warehouse(spark, name):
    return Warehouse(spark, new_run_dir(spark, f"t-{name}"), suffix=f"_{name}")


def stored(spark, wh, table="T_AB"):
    return sorted((r["ID"], r["NAME"], r["ingest_refid"]) for r in spark.table(wh.table("c", table)).collect())


@pytest.mark.parametrize("load_type", ["full", "incremental"])
def test_feeds_that_share_a_table_keep_each_others_rows(spark, load_type):
    t = Landing(spark, write_snapshot(spark, load_type))
    wh = warehouse(spark, f"share_{load_type}")

    def run(*refids):
        requests = t.ingest_requests.where(F.col("unique_id").isin(*refids)).withColumn(
            "table_name", F.when(F.col("unique_id") == 3, "RAW_A").otherwise(F.col("table_name")))
        specs = cat.resolve_load_specs(requests, t.catalog_tables, t.catalog_datasets)
        defs = target_table_defs(t.catalog_tables, t.catalog_columns, t.catalog_datasets)
        create_curated_tables(spark, wh, defs)
        load_curated(spark, wh, specs, t.landed_files, t.landed_lines, t.catalog_columns, defs)

    run(1, 2)
    assert stored(spark, wh) == [(1, "a", 1), (2, "b", 1), (3, "c", 2)]
    run(3)  # a later delivery of feed A alone
    assert stored(spark, wh) == [(3, "c", 2), (4, "d", 3), (5, "e", 3)]
    run(2)
    run(2)
    assert stored(spark, wh) == [(3, "c", 2), (4, "d", 3), (5, "e", 3)]


def test_a_backlog_is_worked_off_by_day_and_by_night(spark):
    root, wh = write_snapshot(spark), warehouse(spark, "backlog")
    ended = {tuple(row) for row in jobs.catch_up_backlog(spark, root, wh).collect()}
    assert ended == {(1, 1, "Completed", 2), (2, 2, "Completed", 1), (3, 1, "Completed", 2),
                     (4, 1, "Failed - invalid priorityflag", 0), (5, 1, "Failed - Technical Metadata is not available", 0)}
    assert stored(spark, wh) == [(1, "a", 1), (2, "b", 1), (3, "c", 2)]
    assert jobs.catch_up_backlog(spark, root, wh).count() == 0
    results = Ledgers(spark, f"{wh.root}/ledgers").read(CHECK_RESULTS)
    # The export header of request 3 names other columns, so its validation stopped there.
    assert {tuple(row) for row in results.where("check_name in ('FINALRESULT', 'EXPORTHEADER')").select("refid", "check_name", "status").collect()} == {
        (1, "EXPORTHEADER", "Success"), (3, "EXPORTHEADER", "Failure"), (1, "FINALRESULT", "PASS"), (2, "FINALRESULT", "PASS")}


def test_the_next_run_takes_up_what_an_aborted_one_left(spark, monkeypatch):
    root, wh = write_snapshot(spark), warehouse(spark, "abort")

    def lost(*args):
        raise ConnectionError("lost the storage")

    with monkeypatch.context() as broken:
        broken.setattr(load, "load_curated", lost)
        with pytest.raises(ConnectionError):
            jobs.catch_up_backlog(spark, root, wh)
    ended = {(row["refid"], row["status"]) for row in jobs.catch_up_backlog(spark, root, wh).collect()}
    assert {(1, "Completed"), (2, "Completed"), (3, "Completed")} <= ended
    assert stored(spark, wh) == [(1, "a", 1), (2, "b", 1), (3, "c", 2)] and len(stored(spark, wh, "T_C")) == 2


def test_a_table_that_cannot_be_written_fails_its_own_requests_only(spark, monkeypatch):
    root, wh = write_snapshot(spark), warehouse(spark, "broken")
    write = curated.write_target

    def write_some(spark, wh, db, name, *rest):
        if name == "t_c":
            raise OSError("no space left")
        write(spark, wh, db, name, *rest)

    monkeypatch.setattr(curated, "write_target", write_some)
    ended = {(row["refid"], row["status"], row["rows_loaded"]) for row in jobs.catch_up_backlog(spark, root, wh).collect()}
    assert {(1, "Completed", 2), (2, "Completed", 1), (3, "Failed", 0)} <= ended
    status = Ledgers(spark, f"{wh.root}/ledgers").read(STATUS)
    assert [row["refid"] for row in status.where("status = 'Failed'").collect()] == [3]


def test_a_swap_that_broke_off_is_finished(spark):
    wh = warehouse(spark, "swap")
    t = Landing(spark, write_snapshot(spark))
    defs = target_table_defs(t.catalog_tables.where("tableid = 3"), t.catalog_columns, t.catalog_datasets)
    create_curated_tables(spark, wh, defs)
    table = wh.table("c", "T_C")
    spark.sql(f"INSERT INTO {table} SELECT 1, 'x', 9, 3, 'f', 1, 2017, 'DS'")
    spark.sql(f"ALTER TABLE {table} RENAME TO {wh.table('c', 'T_C__new')}")
    create_curated_tables(spark, wh, defs)
    assert stored(spark, wh, "T_C") == [(1, "x", 9)]


def test_deliveries_load_from_text_files(spark, tmp_path):
    root = write_snapshot(spark)
    for row in Landing(spark, root).landed_lines.orderBy("dir_path", "line_no").collect():
        path = tmp_path / row["dir_path"].strip("/")
        path.mkdir(parents=True, exist_ok=True)
        with (path / row["file_name"]).open("a") as file:
            file.write(row["line"] + "\n")
    summaries = []
    for text_root in (None, str(tmp_path)):
        wh = warehouse(spark, "text" if text_root else "rows")
        jobs.create_curated_table(spark, root, wh)
        summaries.append((sorted(map(tuple, jobs.load_request(spark, root, wh, text_root).collect())), stored(spark, wh, "T_C")))
    assert summaries[0] == summaries[1] and summaries[0][1] == [(4, "d", 3), (5, "e", 3)]


def test_missing_metadata_is_filled_from_the_deliveries(spark):
    root, wh = write_snapshot(spark), warehouse(spark, "repair")
    columns = spark.read.parquet(f"{root}/catalog_columns.parquet")
    blank = F.when((F.col("tableid") == 1) & (F.col("column_id") == 1), " ").otherwise(F.col("column_datatype"))
    columns.where("tableid != 3").withColumn("column_datatype", blank).write.parquet(f"{root}/less")
    t = Landing(spark, root)
    t.catalog_columns = spark.read.parquet(f"{root}/less")
    ledgers = Ledgers(spark, f"{wh.root}/ledgers")
    loaded = repair.repair_and_load(spark, wh, t, t.request_status, ledgers, T0)
    assert {tuple(row) for row in loaded.collect()} == {
        (1, 1, 1, 2, "Completed"), (3, 3, 2, 2, "Completed"), (4, 3, 2, 0, "Completed")}
    assert stored(spark, wh) == [(1, "a", 1), (2, "b", 1)]
