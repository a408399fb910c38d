"""Runs that share a lasting warehouse, and the checks of deliveries against what was agreed."""

import os
from datetime import datetime

from landfall import jobs
from landfall.operators import checks, deliveries
from landfall.plans.curated import Warehouse
from landfall.plans.ledgers import MEASUREMENTS, Ledgers
from landfall.session import new_run_dir


def test_a_second_run_finds_nothing_to_do(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    wh = Warehouse(spark, new_run_dir(spark, "t-lasting"), suffix="_lasting")
    assert any(r["created"] for r in jobs.create_curated_table(spark, root, wh).collect())
    assert not any(r["created"] for r in jobs.create_curated_table(spark, root, wh).collect())
    loaded = jobs.load_request(spark, root, wh).where("tableid IS NOT NULL").count()
    assert loaded > 0
    assert jobs.load_request(spark, root, wh).count() == 0
    places = Ledgers(spark, f"{wh.root}/ledgers").read(MEASUREMENTS).where("chk_type = 'EXTERNALTABLOC'")
    assert places.count() == loaded and places.where("chk_value IS NULL").count() == 0


def test_late_deliveries(spark):
    sources = spark.createDataFrame([("a", " daily "), ("a", "Weekly"), ("m", "MONTHLY"), ("none", "yearly"), ("x", "ad hoc")],
                                    "sourceid string, update_frequency string")
    sent = spark.createDataFrame([
        ("a", datetime(2017, 1, 1, 8)), ("a", datetime(2017, 1, 1, 8)), ("a", datetime(2017, 1, 1, 9)),
        ("a", datetime(2017, 1, 3, 9, 0, 1, 500000)), ("m", datetime(2017, 1, 31)), ("m", datetime(2017, 2, 28)),
        ("x", datetime(2016, 1, 1)), ("unknown", datetime(2016, 1, 1))], "sourceid string, delivery_ts timestamp_ntz")
    rows = {tuple(r) for r in deliveries.late_deliveries(sources, sent, datetime(2017, 3, 28)).collect()}
    assert rows == {
        ("a", datetime(2017, 1, 1, 9), datetime(2017, 1, 2, 9), datetime(2017, 1, 3, 9, 0, 1, 500000), 86401),
        ("a", datetime(2017, 1, 3, 9, 0, 1, 500000), datetime(2017, 1, 4, 9, 0, 1, 500000), None, 83 * 86400 - 9 * 3600 - 2),
        ("none", None, None, None, None)}


def test_control_columns(spark):
    requests = spark.createDataFrame([(1, "DS", "/landing/ds/20170101/a/", " t_a "), (2, "DS", "/landing/ds/20170101/b/", "T_B"),
                                      (3, "DS", "/landing/ds/20170102/a/", "T_A")],
                                     "unique_id bigint, dataset_id string, destination_path string, table_name string")
    controls = spark.createDataFrame([("/landing/ds/control/20170101/", "T_A", 5, 1), ("/landing/ds/control/20170101/", "T_A", 5, None),
                                      ("/landing/ds/control/20170101/", "T_B", 5, 4)],
                                     "dir_path string, table string, rows bigint, columns int")
    columns = spark.createDataFrame([(1, 1, "K", "", "STRING", "", "", "K"), (1, 2, "oracle_id", "", "INT", "", "", "O")],
                                    "tableid int, column_id int, column_name string, column_description string, column_datatype string, "
                                    "column_position string, date_format string, sas_column_name string")
    first = spark.createDataFrame([(1, 1), (3, 1)], "refid bigint, tableid int")
    rows = {tuple(r) for r in checks.reconcile_control_columns(first, requests, controls, columns).collect()}
    assert rows == {(1, 1, 1, "Success"), (2, 4, None, "Failure")}
