from collections import Counter

import pandas as pd
from landfall.operators import catalog as cat
from landfall.operators import changes, checks, records
from landfall.sources.landing import Landing

LINES = "dir_path string, file_name string, line_no bigint, line string"
FILES = "dir_path string, file_name string, size_bytes bigint, modified_ts timestamp_ntz, owner string"


def small_delivery(spark):
    # Made-up delivery: header, data with a blank and a CR-terminated line, trailer; an empty file.
    lines = [("/d/1/", "a.dat", 1, "H1|H2"), ("/d/1/", "a.dat", 2, "x|1"), ("/d/1/", "a.dat", 3, "   \r"),
             ("/d/1/", "a.dat", 4, "y|2\r"), ("/d/1/", "a.dat", 5, "x|1"), ("/d/1/", "a.dat", 6, "TRAILER|3"),
             ("/d/1/", "b.dat", 1, "H1|H2"), ("/d/1/", "b.dat", 2, "TRAILER|0")]
    files = [("/d/1/", "a.dat", 40, None, None), ("/d/1/", "b.dat", 20, None, None),
             ("/d/1/", "z.dat", 0, None, None)]
    specs = spark.createDataFrame([(1, 0, "/d/1/", 1, 1, "|", "csv")],
                                  "refid bigint, tableid int, destination_path string, header_count int, "
                                  "footer_count int, separator string, table_data_file_format string")
    return specs, spark.createDataFrame(files, FILES), spark.createDataFrame(lines, LINES)


def test_trim_header_footer_is_split_invariant(spark):
    specs, files, lines = small_delivery(spark)
    want = [(1, "a.dat", 2, "x|1"), (1, "a.dat", 4, "y|2\r"), (1, "a.dat", 5, "x|1")]
    for parts in (1, 3, 8):
        got = records.trim_header_footer(specs, files, lines.repartition(parts))
        assert sorted(tuple(r) for r in got.collect()) == want


def test_file_record_count_includes_empty_files(spark):
    specs, files, lines = small_delivery(spark)
    got = {r["file_name"]: tuple(r)[2:] for r in checks.file_record_count(specs, files, lines).collect()}
    assert got == {"a.dat": (6, 4, 4), "b.dat": (2, 0, 4), "z.dat": (0, 0, 4)}


def test_file_record_count_matches_brute_force(spark, odd):
    t = Landing(spark, odd)
    first = cat.first_targets(cat.resolve_load_specs(t.ingest_requests, t.catalog_tables, t.catalog_datasets))
    got = {(r["refid"], r["file_name"]): (r["line_count"], r["record_count"])
           for r in checks.file_record_count(first, t.landed_files, t.landed_lines).collect()}
    fs = pd.read_parquet(f"{odd}/landed_files.parquet").drop_duplicates(["dir_path", "file_name"])
    ls = pd.read_parquet(f"{odd}/landed_lines.parquet")
    hf = {r["refid"]: (r["header_count"], r["footer_count"], r["destination_path"]) for r in first.collect()}
    want = {}
    for refid, (h, f, dest) in hf.items():
        for name in fs[fs.dir_path == dest].file_name:
            n = int(((ls.dir_path == dest) & (ls.file_name == name)).sum())
            want[(refid, name)] = (n, max(0, n - h - f))
    assert got == want


def test_changes_add_up_to_each_delivery(spark):
    # Made-up deliveries of two feeds; the third of feed x is empty, and names differ in case and spaces.
    requests = spark.createDataFrame([(1, "d", "x"), (4, "D", "X "), (5, "d", "x"), (9, "d", "x"), (2, "d", "y")],
                                     "unique_id bigint, dataset_id string, table_name string")
    held = {1: ["a", "a", "b"], 4: ["a", "b\r", "C", "c"], 5: [], 9: ["a "], 2: ["b"]}
    rows = spark.createDataFrame([(refid, line) for refid, lines in held.items() for line in lines], "refid bigint, line string")
    got = changes.delivery_changes(changes.delivery_chain(requests), rows.repartition(3)).collect()
    assert {row["refid"]: row["previous_refid"] for row in got} == {1: None, 4: 1, 5: 4, 9: 5, 2: None}
    assert sorted((row["line"], row["change"]) for row in got if row["refid"] == 4) == [("C", 1), ("a", -1), ("c", 1)]
    total = Counter()
    for refid in (1, 4, 5, 9):
        total.update({row["line"]: row["change"] for row in got if row["refid"] == refid})
        assert +total == Counter(line.removesuffix("\r") for line in held[refid]) and min(total.values()) >= 0
