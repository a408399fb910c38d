from pyspark.sql import functions as F

from landfall.functions.text import field_count, resolve_separator
from landfall.sources.delimited import split_fields


def test_separator_resolution(spark):
    rows = [("PIPE", ","), (None, "comma"), ("  ", "TAB"), ("no demiliter", "|"), ("¦", None), (None, "SEMICOLON"),
            ("Space", None), ("#", "|")]
    df = spark.createDataFrame(rows, "r string, t string")
    got = [x[0] for x in df.select(resolve_separator(F.col("r"), F.col("t"))).collect()]
    assert got == ["|", ",", "\t", "FIXED", "¦", ";", " ", "#"]


def test_field_count_ignores_quoted_separators(spark):
    rows = [('a|"b|c"|d', "|"), ("a|b|\r", "|"), ("x", "|"), ("a¦b", "¦"), ("", "|")]
    df = spark.createDataFrame(rows, "line string, sep string")
    got = [x[0] for x in df.select(field_count(F.col("line"), F.col("sep"))).collect()]
    assert got == [3, 3, 1, 2, 1]


def test_split_fields_csv_rules(spark):
    # Made-up delivery lines covering quotes, escapes, empty, missing and extra fields.
    rows = [
        ('a|"b|c"|"x\\"y"||""|  z ', "|", 7),
        ("1|2", "|", 4),
        ("1|2|3|4|5", "|", 3),
        ("p¦q\r", "¦", 2),
        ("k,v", ",", 2),
    ]
    df = spark.createDataFrame(rows, "line string, sep string, n int")
    fields = split_fields(F.col("line"), F.col("sep"), F.col("n"))
    got = [r[0] for r in df.select(fields).collect()]
    assert got[0] == ["a", "b|c", 'x"y', None, None, "  z ", None]
    assert got[1] == ["1", "2", None, None]
    assert got[2] == ["1", "2", "3"]
    assert got[3] == ["p", "q"]
    assert got[4] == ["k", "v"]


def test_split_fields_matches_python_csv_on_delivered_lines(spark, odd):
    """Every quoted delimited line of the odd snapshot, against Python's CSV reader."""
    import csv

    from landfall.operators import catalog as cat
    from landfall.sources.landing import Landing

    t = Landing(spark, odd)
    specs = cat.first_targets(cat.resolve_load_specs(t.ingest_requests, t.catalog_tables, t.catalog_datasets))
    seps = specs.where(cat.is_delimited(F.col("separator"), F.col("table_data_file_format"))).select(
        F.col("destination_path").alias("dir_path"), "separator").distinct()
    quoted = t.landed_lines.join(seps, "dir_path").where(F.instr("line", '"') > 0).select("line", "separator")
    got = quoted.select("line", "separator", split_fields(F.col("line"), F.col("separator"), F.lit(300))
                        .alias("f")).collect()
    assert got
    for row in got:
        text = row["line"][:-1] if row["line"].endswith("\r") else row["line"]
        want = next(csv.reader([text], delimiter=row["separator"], quotechar='"', escapechar="\\", doublequote=False))
        want = [w if w != "" else None for w in want] + [None] * (300 - len(want))
        assert row["f"] == want[:300], row["line"]


def test_split_fields_with_many_and_unclosed_quotes(spark):
    long = "|".join(['"a|b"'] * 20_000)
    df = spark.createDataFrame([(long, 20_000), ('a|"bc|d', 3), ("x|y", 0)], "line string, n int")
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.lit("|"), F.col("n"))).collect()]
    assert got[0] == ["a|b"] * 20_000
    assert got[1] == ["a", '"bc', "d"]
    assert got[2] == []
