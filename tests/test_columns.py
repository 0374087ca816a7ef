from pyspark.sql import functions as F

from formcast.functions.columns import link_kickoff, name_key, ratio_to_percent, weekday_code


def _values(spark, rows, expr, schema):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_ratio_to_percent_rules(spark):
    texts = ["3/4", " 3 / 4 ", "+2/-4", "0/0", "5/-1", "7/3", "W", "1/2/3", "3-4", "", None, "1.5/3", "99999999999/2"]
    got = _values(spark, texts, ratio_to_percent(F.col("r")), "r string")
    assert got == [75.0, 75.0, 0.0, 0.0, 0.0, 700.0 / 3.0, -1.0, -1.0, -1.0, -1.0, -1.0, -1.0, -1.0]


def test_weekday_code_is_exact(spark):
    days = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "sun", "Sunday", "TBD", "", None]
    got = _values(spark, days, weekday_code(F.col("d")), "d string")
    assert got == [0, 1, 2, 3, 4, 5, 6, None, None, None, None, None]


def test_name_key_folds_case_and_spaces(spark):
    got = _values(spark, ["  Big   Bowl ", "BIG BOWL", None], name_key(F.col("s")), "s string")
    assert got == ["big bowl", "big bowl", None]


def test_link_kickoff(spark):
    got = _values(spark, ["/games/20231008/abc.htm", "/boxscores/x.htm"], link_kickoff(F.col("l")), "l string")
    assert str(got[0]) == "2023-10-08 13:00:00"
    assert got[1] is None
