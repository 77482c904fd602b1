import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions import expressions as X


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_clean_text_trims_spaces_only(spark):
    assert one(spark, X.clean_text("x"), "  Solar ") == "Solar"
    assert one(spark, X.clean_text("x"), "   ") is None
    assert one(spark, X.clean_text("x"), "\tSolar") == "\tSolar"
    assert one(spark, X.clean_text("x"), None) is None


def test_renewable_flag(spark):
    assert one(spark, X.renewable_flag("x"), "Renovable") is True
    assert one(spark, X.renewable_flag("x"), "RENOVABLE") is True
    assert one(spark, X.renewable_flag("x"), "No-Renovable") is False
    assert one(spark, X.renewable_flag("x"), None) is False


def test_try_integer_rounds_half_up_and_rejects_text(spark):
    cases = {"3102": 3102, "3102.0": 3102, " 3102 ": 3102, "3102.5": 3103, "1e3": 1000,
             "abc": None, "": None, None: None, "n/a": None}
    for text, expected in cases.items():
        assert one(spark, X.try_integer("x"), text) == expected, text


def test_json_flag_is_exact(spark):
    assert one(spark, X.json_flag("x"), "true") is True
    assert one(spark, X.json_flag("x"), "false") is False
    assert one(spark, X.json_flag("x"), "TRUE") is None
    assert one(spark, X.json_flag("x"), "1") is None


def test_wall_clock_ignores_offset_in_any_session_zone(spark):
    text = "2024-02-01T00:00:00.000+01:00"
    for zone in ("UTC", "Europe/Madrid", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            value = one(spark, X.try_wall_clock("x"), text)
            key = one(spark, X.surrogate_key(X.timestamp_key_text(X.try_wall_clock("x"))), text)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert value == dt.datetime(2024, 2, 1, 0, 0)
        assert key == one(spark, X.surrogate_key(F.lit("2024-02-01 00:00:00")), text)
    assert one(spark, X.try_wall_clock("x"), "garbage") is None


def test_surrogate_key_null_placeholder_and_order(spark):
    df = spark.createDataFrame([("a", None)], "a string, b string")
    got = df.select(X.surrogate_key("a", "b").alias("k")).first()["k"]
    import hashlib
    assert got == hashlib.md5(b"a-<null>").hexdigest()
    swapped = df.select(X.surrogate_key("b", "a").alias("k")).first()["k"]
    assert swapped == hashlib.md5(b"<null>-a").hexdigest()


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (3.0, None), (3.0, 2.0), (0.0, 0.0)],
                               "a double, b double")
    got = [r["r"] for r in df.select(X.safe_divide("a", "b").alias("r")).collect()]
    assert got == [0.0, None, None, 1.5, 0.0]


def test_to_percentage_rounds_on_shortest_text(spark):
    df = spark.createDataFrame([(0.00275,), (0.14345,), (0.125,), (-0.125,), (None,)], "x double")
    got = [r["r"] for r in df.select(X.to_percentage("x").alias("r")).collect()]
    # 0.00275 * 100 is 0.27499999999999997 as a double, so it rounds down.
    assert got == [0.27, 14.34, 12.5, -12.5, None]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 3),)], "d date")
    row = df.select(*X.calendar_attributes("d")).first().asDict()
    assert row == {"date_id": dt.date(2024, 3, 3), "year": 2024, "quarter": 1,
                   "month_start_date": dt.date(2024, 3, 1), "month_number": 3,
                   "month_name": "Mar", "year_month": 202403, "year_month_label": "2024-03",
                   "day_of_month": 3, "day_of_week": 0, "day_name": "Sun"}


def test_successful_load_predicate(spark):
    rows = [(200, None, "{}"), (199, None, "{}"), (300, None, "{}"), (None, None, "{}"),
            (200, "boom", "{}"), (200, None, None), (204, None, "{}")]
    df = spark.createDataFrame(rows, "http_status_code int, error_message string, raw_json string")
    got = [r["ok"] for r in df.select(F.coalesce(X.is_successful_load(), F.lit(False))
                                      .alias("ok")).collect()]
    assert got == [True, False, False, False, False, False, True]


def test_numbers_keep_out_what_only_the_cast_takes(spark):
    cases = {"12.5": 12.5, "-3": -3.0, "+.5": 0.5, "7.": 7.0, " 12 ": 12.0, "1e3": 1000.0, "1E-3": 0.001, "12d": None, "12F": None,
             "0x1p3": None, "0X1P3": None, "\x0112": None, "12\x01": None, "NaN": None, "Infinity": None, "1e999": None, "": None, None: None, "1-2": None}
    for text, expected in cases.items():
        assert one(spark, X.try_double("x"), text) == expected, text


def test_time_parts_are_equal_exactly_where_key_texts_are(spark):
    times = ["2024-03-31 02:30:00", "2024-03-31 02:30:00.25", "2024-03-31 02:30:00.75", "2024-03-31 02:30:01", "9999-12-31 23:59:59.5",
             "+10000-01-01 00:00:01", "+10000-01-01 00:00:02", "+10000-01-01 00:01:00", None]
    time = F.col("x").cast("timestamp_ntz")
    first, second = X.timestamp_key_parts(time)
    rows = spark.createDataFrame([(t,) for t in times], "x string").select(
        X.timestamp_key_text(time).alias("text"), F.to_json(F.struct(first.alias("a"), second.alias("b"))).alias("parts")).collect()
    for left in rows:
        for right in rows:
            assert (left.parts == right.parts) == (left.text == right.text), (left, right)
