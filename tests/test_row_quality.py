"""Rows set apart by the catalog, and columns proposed from rows. All deliveries are made up for the tests."""

from pyspark.sql import functions as F

from landfall.operators import proposals, quarantine
from landfall.session import new_run_dir

from test_cycle import SCHEMAS

FIRST = ("refid bigint, tableid int, destination_path string, header_count int, footer_count int, separator string, "
         "table_data_file_format string, dataset_id string, request_table_name string")


def deliver(spark, texts):
    """Specs, listing and lines of one delivery per separator: texts of its files."""
    first = [(n, n, f"/d/{n}/", 1, 0, separator, "csv", " ds", f"feed{n} ") for n, (separator, _) in enumerate(texts, 1)]
    files = [(f"/d/{n}/", f"{m}.dat", 1, None, None) for n, (_, every) in enumerate(texts, 1) for m, _ in enumerate(every)]
    lines = [(f"/d/{n}/", f"{m}.dat", k, line) for n, (_, every) in enumerate(texts, 1) for m, text in enumerate(every)
             for k, line in enumerate(text, 1)]
    return (spark.createDataFrame(first, FIRST), spark.createDataFrame(files, SCHEMAS["landed_files"]),
            spark.createDataFrame(lines, SCHEMAS["landed_lines"]))


def test_rows_that_do_not_fit_are_set_apart(spark):
    columns = spark.createDataFrame([
        (1, 1, "ID", "", "INT", "", "", ""), (1, 2, "WHEN", "", "TIMESTAMP", "", "yyyy-MM-dd", ""), (1, 3, "oracle_id ", "", "INT", "", "", ""),
        (2, 1, "CODE", "", "STRING", "1-3", "", ""), (2, 2, "N", "", "BIGINT", "4-6", "", "")], SCHEMAS["catalog_columns"])
    delimited = ["ID|WHEN|ORACLE_ID", "1|2017-01-05|9", "1.9|2017-01-05|x\r", "x|2017-02-30|1", " | |", "1|2017-01-05", "1|2017-01-05||",
                 '"1"|"2017-01-05"|"a|b"', "x|2017-01-05|9", "x|2017-01-05|9", " "]
    fixed = ["header", "abc 12", "abcxyz", "abc", "abc1"]
    judged = quarantine.judged_rows(*deliver(spark, [("|", [delimited]), ("FIXED", [fixed])]), columns)
    clean, bad = quarantine.split_rows(judged, f"{new_run_dir(spark, 't-quarantine')}/rows")
    assert {tuple(row) for row in bad.drop("line", "file_name").withColumn("bad_columns", F.concat_ws(",", F.col("bad_columns").cast("array<string>"))).collect()} == {
        (1, 4, True, "1,2"), (1, 6, False, ""), (1, 7, False, ""), (1, 9, True, "1"), (1, 10, True, "1"), (2, 3, True, "2"), (2, 4, False, "")}
    assert {row["line"] for row in bad.where("line_no = 7").collect()} == {"1|2017-01-05||"}
    assert sorted((row["refid"], row["line_no"]) for row in clean.collect()) == [(1, 2), (1, 3), (1, 5), (1, 8), (2, 2), (2, 5)]


def test_columns_are_proposed_by_what_most_values_fit(spark):
    rows = [["id", " when", "small", "big", "ratio", "code", "us", "day", ""]]
    rows += [[f"k{n}", f"2017-01-{n:02d}", str(n - 9), str(10**12 + n), f"{n}.5e3", f"00{n}", f"1/{n}/2017", f"1701{n:02d}", ""] for n in range(1, 20)]
    rows += [["k", "unknown", " ", "x", "1", "5", "", "170101", ""], ["short", "2017-01-01"]]
    second = [["id", "when", "small", "big", "ratio", "code", "us", "day", ""], ["k", "2017-13-01", "3", "1", ".5", "0", "12/31/2017", "170101", ""]]
    wide = [["A", "B"], ["1", "2"], ["1", "2", "3"]]
    texts = [(";", [[";".join(row) for row in part] for part in (rows, second)]), ("|", [["|".join(row) for row in wide]]), ("|", [["only a header"]])]
    proposed = proposals.propose_columns(*deliver(spark, texts)).orderBy("feed", "column_id").collect()
    assert [tuple(row)[2:] for row in proposed if row["feed"] == "FEED1"] == [
        (1, "ID", "STRING", None, 22), (2, "WHEN", "TIMESTAMP", "yyyy-MM-dd", 22), (3, "SMALL", "INT", None, 20), (4, "BIG", "BIGINT", None, 21),
        (5, "RATIO", "DOUBLE", None, 21), (6, "CODE", "STRING", None, 21), (7, "US", "TIMESTAMP", "M/d/yyyy", 20),
        (8, "DAY", "TIMESTAMP", "yyMMdd", 21), (9, None, "STRING", None, 0)]
    # Equally many rows have two and three fields: the larger number counts.
    assert [tuple(row) for row in proposed if row["feed"] != "FEED1"] == [
        ("DS", "FEED2", 1, "A", "INT", None, 2), ("DS", "FEED2", 2, "B", "INT", None, 2), ("DS", "FEED2", 3, None, "INT", None, 1)]


def test_proposals_complete_the_catalog(spark):
    first, files, lines = deliver(spark, [("|", [["A|", "1|x"]])])
    shaped = proposals.as_catalog_columns(proposals.propose_columns(first, files, lines), first)
    assert shaped.columns == [part.split()[0] for part in SCHEMAS["catalog_columns"].split(", ")]
    assert [(row["tableid"], row["column_name"], row["column_datatype"]) for row in shaped.orderBy("column_id").collect()] == [
        (1, "A", "INT"), (1, "COLUMN_2", "STRING")]


def test_each_line_is_cut_once_for_the_votes(spark, capsys):
    rows = spark.range(9).select(F.lit("A").alias("dataset"), F.lit("B").alias("feed"), F.col("id").cast("string").alias("line"), F.substring(F.col("id").cast("string"), 1, 1).alias("separator"))
    proposals._votes(rows, proposals.candidates()).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
