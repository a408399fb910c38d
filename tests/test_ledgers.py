from datetime import datetime


from landfall.operators import measures, requests as req

REQ_SCHEMA = ("unique_id bigint, dataset_id string, destination_path string, processing_priority string, "
              "table_name string, delimiter string")
STATUS_SCHEMA = "refid bigint, status string, rec_insert_date timestamp_ntz, dataset_id string, table_name string"


def reqs(spark):
    rows = [(1, "RETAIL", "/l/1/", "PEAK", "t_a ", "|"), (2, "retail", "/l/2/", "off-peak", "T_A", None),
            (3, "CARDS", "/l/3/", "LOW", "T_B", None), (4, "CARDS", "/l/4/", None, "T_B", None),
            (5, "CARDS", "/l/5/", " Immediate ", "T_B", None)]
    return spark.createDataFrame(rows, REQ_SCHEMA)


def ledger(spark):
    t = datetime(2017, 1, 1, 10)
    rows = [(1, "Received", t, "RETAIL", "T_A"), (1, "Received", t, "RETAIL", "t_a"),
            (2, "Received", t, "RETAIL", "T_A"),  # dataset differs in case from the request
            (3, "Received", t, "CARDS", "T_B"), (3, "Started", t, "CARDS", "T_B"),
            (None, "Received", t, "CARDS", "T_B"), (5, "Received", t, "CARDS", "T_B")]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def ids(df, col="unique_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_new_and_pending(spark):
    r, s = reqs(spark), ledger(spark)
    assert ids(req.new_requests(r, s)) == [2, 4]
    assert ids(req.pending_requests(r, s)) == [1, 5]


def test_acknowledge_is_idempotent(spark):
    r, s = reqs(spark), ledger(spark)
    clock = datetime(2017, 1, 2, 3, 4, 5)
    ack = req.acknowledge_requests(r, s, clock)
    assert ids(ack, "refid") == [2, 4]
    assert {x["table_name"] for x in ack.collect()} == {"T_A", "T_B"}
    assert req.acknowledge_requests(r, s.unionByName(ack), clock).count() == 0


def test_triage_window_bounds(spark):
    r = reqs(spark)
    expect = {datetime(2017, 1, 1, 17, 0, 0): "defer", datetime(2017, 1, 1, 17, 0, 1): "run",
              datetime(2017, 1, 1, 4, 59, 59): "run", datetime(2017, 1, 1, 5, 0, 0): "defer",
              datetime(2017, 1, 1, 12, 0, 0): "defer", datetime(2017, 1, 1, 23, 59, 0): "run"}
    for at, action in expect.items():
        got = {x["refid"]: x["action"] for x in req.triage_requests(r, at).collect()}
        assert got == {1: "run", 2: action, 3: "reject", 4: "reject", 5: "run"}, at


def test_state_and_turnaround(spark):
    t0 = datetime(2017, 1, 1, 10)
    rows = [(7, "Received", t0, "D", "T"), (7, "Received", datetime(2017, 1, 1, 9), "D", "T"),
            (7, "Completed", datetime(2017, 1, 1, 8), "D", "T"), (7, "Failed", datetime(2017, 1, 1, 8), "D", "T"),
            (8, "Started", t0, "D", "T")]
    s = spark.createDataFrame(rows, STATUS_SCHEMA)
    state = {r["refid"]: tuple(r)[1:] for r in req.current_request_state(s).collect()}
    assert state[7] == ("Received", t0, 4, 2)
    turn = {r["refid"]: tuple(r)[1:] for r in req.request_turnaround(s).collect()}
    assert turn[7] == (datetime(2017, 1, 1, 9), datetime(2017, 1, 1, 8), -3600, "Failed")
    assert turn[8] == (None, None, None, None)


MEAS_SCHEMA = ("refid bigint, dataset_id string, location string, cnttblfilename string, chk_type string, "
               "chk_value string, rec_insert_date timestamp_ntz")


def meas(spark, rows):
    return spark.createDataFrame([(r, "D", None, None, c, v, t) for r, c, v, t in rows], MEAS_SCHEMA)


def test_latest_and_recent(spark):
    t1, t2 = datetime(2017, 1, 1), datetime(2017, 1, 2)
    m = meas(spark, [(1, "X", "9", t2), (1, "X", "10", t2), (1, "X", "99", t1), (1, "Y", None, t2),
                     (1, "Y", "5", t1), (None, "X", "1", t2)])
    latest = {(r["refid"], r["chk_type"]): r["chk_value"] for r in measures.latest_measurement(m).collect()}
    assert latest == {(1, "X"): "9", (1, "Y"): None}
    recent = {(r["chk_type"], r["rank"]): r["chk_value"] for r in measures.recent_measurements(m).collect()}
    assert recent == {("X", 1): "9", ("X", 2): "10", ("Y", 1): None, ("Y", 2): "5"}


def test_count_drift(spark):
    t = [datetime(2017, 1, d) for d in (1, 2, 3)]
    m = meas(spark, [(1, "SASRECORDCOUNT", "50", t[0]), (1, "SASRECORDCOUNT", " 100 ", t[1]),
                     (1, "SASRECORDCOUNT", "110", t[2]), (2, "SASRECORDCOUNT", "7", t[0]),
                     (2, "SASRECORDCOUNT", "x", t[1]), (3, "SASRECORDCOUNT", "0", t[0]),
                     (3, "SASRECORDCOUNT", "0", t[1])])
    got = {r["refid"]: tuple(r)[1:] for r in measures.count_drift(m).collect()}
    assert got[1] == (100, 110, -6.45, -9.52, "Failure")
    assert 2 not in got
    assert got[3] == (0, 0, None, None, "Success")


def test_reconcile_and_verdict(spark):
    t = datetime(2017, 1, 1)
    r = reqs(spark)
    m = meas(spark, [(1, "FILERECORDCOUNT", " 5", t), (1, "IMPALARECCOUNT", "5 ", t), (1, "FILECOLUMNCOUNT", "3", t),
                     (1, "IMPALACOLUMNCOUNT", "3", t), (2, "FILERECORDCOUNT", "5", t)])
    checks = measures.reconcile_counts(r, m)
    assert checks.count() == 10
    status = {(x["refid"], x["check_name"]): x["status"] for x in checks.collect()}
    assert status[(1, "FILERECORDCOUNT-IMPALARECCOUNT")] == "Success"
    assert status[(2, "FILERECORDCOUNT-IMPALARECCOUNT")] == "Failure"
    verdict = {x["refid"]: (x["failures"], x["verdict"]) for x in measures.final_verdict(checks).collect()}
    assert verdict[1] == (0, "PASS") and verdict[2] == (2, "FAIL")
    empty = spark.createDataFrame([], "refid bigint, status string")
    assert measures.final_verdict(empty.unionByName(spark.createDataFrame([(9, " failure ")], "refid bigint, status string"))).first()["verdict"] == "FAIL"


def test_validation_context_fallback(spark):
    from landfall.operators import catalog as cat

    tables = spark.createDataFrame(
        [(1, "T_A", "", "DS", "|", "csv", 1, 1, "full", "RAW_A"), (2, "T_B", "", "DS", "|", "csv", 1, 1, "full", "RAW"),
         (3, "T_C", "", "OTHER", "|", "csv", 1, 1, "full", "R.W")],
        "tableid int, table_name string, table_description string, table_dataset string, table_delimiter string, "
        "table_data_file_format string, header_count int, footer_count int, load_type string, raw_table_name string")
    columns = spark.createDataFrame([(1, 1, "X", "", "STRING", "", "", "X"), (1, 2, "ORACLE_ID", "", "BIGINT", "", "", "O"),
                                     (2, 3, "Y", "", "STRING", "", "", "Y")],
                                    "tableid int, column_id int, column_name string, column_description string, "
                                    "column_datatype string, column_position string, date_format string, "
                                    "sas_column_name string")
    datasets = spark.createDataFrame([], "dataset string, table_name string, datafile_location string, data_year int, "
                                         "stage_db string, final_db string, sas_dataset string")
    sources = spark.createDataFrame([], "dataset string, sourceid string, source_name string, landing_path string, "
                                        "update_frequency string, refresh_type string, security_classification string, "
                                        "region string, country string, data_dictionary_path string, "
                                        "data_transformation_rules string, exploration string, "
                                        "patient_info_table string, patient_field string")
    # Made-up requests: exact raw name in another dataset, a literal name_ prefix, an underscore
    # that must not act as a wildcard, and no match at all.
    r = spark.createDataFrame([(1, "ELSE", "/a/", "PEAK", "raw_a ", None), (2, "ELSE", "/b/", "PEAK", "RAW_EXTRA", None),
                               (3, "ELSE", "/c/", "PEAK", "RXW_1", None), (4, "DS", "/d/", "PEAK", "RAW_A", None)],
                              REQ_SCHEMA)
    got = sorted((x["refid"], x["tableid"], x["matched_by"], x["declared_column_count"])
                 for x in cat.validation_context_fallback(r, sources, tables, columns, datasets).collect())
    # RAW_A also starts with the raw name RAW followed by "_", so it matches table 2 by prefix.
    assert got == [(1, 1, "exact", 1), (1, 2, "prefix", 3), (2, 2, "prefix", 3), (3, None, "none", None)]
