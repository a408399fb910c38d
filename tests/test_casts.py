from datetime import datetime

from pyspark.sql import functions as F

from landfall.functions.casts import date_shape, parse_timestamp, render_double, to_double, to_integral, typed_text


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()["x"]


def test_integer_rules(spark):
    cases = {"12.7": 12, "-12.7": -12, " 12 ": 12, "": None, "1e3": None, "1,000": None, "3000000000": None,
             "+5": 5, "N/A": None, None: None}
    for raw, want in cases.items():
        assert one(spark, lambda c: to_integral(c, "int"), raw) == want, raw
    assert one(spark, lambda c: to_integral(c, "bigint"), "3000000000") == 3000000000


def test_double_rules(spark):
    assert one(spark, to_double, "1e3") == 1000.0
    assert one(spark, to_double, " -2.5 ") == -2.5
    assert one(spark, to_double, "1,000") is None
    assert one(spark, to_double, "abc") is None
    nan = one(spark, to_double, "NaN")
    assert nan != nan


def test_timestamp_formats(spark):
    def fmt(f):
        return lambda c: parse_timestamp(c, f).cast("timestamp_ntz")

    assert one(spark, fmt("yyyy-MM-dd"), "2017-01-05") == datetime(2017, 1, 5)
    for bad in ("2017-1-5", "2017-02-30", "2017-01-05 10:00:00"):
        assert one(spark, fmt("yyyy-MM-dd"), bad) is None, bad
    assert one(spark, fmt("M/d/yyyy"), "1/5/1980") == datetime(1980, 1, 5)
    assert one(spark, fmt("yyyy-MM-dd HH:mm:ss"), "2017-03-01 10:11:12") == datetime(2017, 3, 1, 10, 11, 12)


def test_two_digit_year(spark):
    def fmt(c):
        return parse_timestamp(c, "yyMMdd").cast("timestamp_ntz")

    assert one(spark, fmt, "380101") == datetime(1938, 1, 1)
    assert one(spark, fmt, "371231") == datetime(2037, 12, 31)
    assert one(spark, fmt, "000229") == datetime(2000, 2, 29)
    assert one(spark, fmt, "xx0101") is None
    assert one(spark, fmt, "9912319") == datetime(1999, 12, 31)


def test_render_double_shortest(spark):
    want = {1e7: "10000000.0", 12345678.9: "12345678.9", 1e16: "1e+16", 0.0001: "0.0001", 1e-5: "1e-05",
            8380.94: "8380.94", -1.5e20: "-1.5e+20", 100.0: "100.0"}
    df = spark.createDataFrame([(k,) for k in want], "x double")
    got = {r["x"]: r["s"] for r in df.select("x", render_double(F.col("x")).alias("s")).collect()}
    for k, v in want.items():
        assert got[k] == v, k


def test_typed_text_per_row_types(spark):
    rows = [("12.9", "INT", None), ("x", "STRING", None), ("2017-02-30", "TIMESTAMP", "yyyy-MM-dd"),
            ("170102", "TIMESTAMP", "yyMMdd"), ("1e3", "DOUBLE", None)]
    df = spark.createDataFrame(rows, "raw string, dt string, fmt string")
    out = [r[0] for r in df.select(typed_text(F.col("raw"), F.col("dt"), F.col("fmt"),
                                              ["yyyy-MM-dd", "yyMMdd"])).collect()]
    assert out == ["12", "x", None, "2017-01-02 00:00:00", "1000.0"]


def test_typed_text_stays_small_enough_to_compile(spark):
    text = F.col("id").cast("string")
    rows = spark.range(9).select(text.alias("raw"), text.alias("datatype"), text.alias("date_format"))
    typed = rows.select(typed_text(F.col("raw"), F.col("datatype"), F.col("date_format"), ["yyyy-MM-dd", "M/d/yyyy", "yyMMdd"]))
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(typed._jdf.queryExecution().executedPlan())
    # Java never compiles a method of more than 8,000 bytes.
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) <= 8000


def test_a_look_at_the_shape_loses_no_date(spark):
    texts = ["2017-01-05", "2017-1-5", "+12017-01-05", "-2017-01-05", "-0001-01-01", "0000-01-01", "2017-13-05", "2017-00-10", "2017-02-30", "2017-12-31 23:59:59",
             "2017-12-31 24:00:00", "2017-12-31 23:59:60", "2017-12-31 23:59", "1/5/1980", "01/05/1980", "001/0005/1980", "12/31/1980", "13/1/1980", "-1/5/1980", "+1/5/1980",
             "1/0/1980", "1/5/80", "20170105", "20171305", "+120170105", "120170105", "2017-01-05\n", " 2017-01-05", "", "x", "31.12.2017", "2017-01-05T10:11:12", "2017-01-05t10:11:12", "5 Jan 2017",
             "\u0662\u0660\u0661\u0667-01-05", None]
    rows = spark.createDataFrame([(one,) for one in texts], "v string")
    for form in ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "yyyyMMdd", "dd.MM.yyyy", "yyyy-MM-dd'T'HH:mm:ss", "d MMM yyyy", "yyyy-MM-dd[ HH:mm]"):
        want = F.date_trunc("second", F.try_to_timestamp(F.trim("v"), F.lit(form)))
        wrong = rows.where(~parse_timestamp(F.col("v"), form).eqNullSafe(want))
        assert wrong.count() == 0, (form, wrong.collect())
    assert date_shape("yyyy-MM-dd") and not date_shape("d MMM yyyy")
