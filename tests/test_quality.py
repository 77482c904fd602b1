"""Every check finds a planted violation and passes clean data.  Rows are made up."""

import datetime as dt

from gridlens.plans import quality
from gridlens.sources import schemas

from helpers import log_row

T = dt.datetime(2024, 1, 1)


def test_bronze_not_null_and_unique_request_id(spark):
    rows = [log_row("market_response", "a", T, '{"included": []}'),
            log_row("market_response", "a", T, '{"included": []}'),
            log_row("market_response", "b", T, None),                  # 200 without a body
            log_row("market_response", "c", T, None, status=503, error="busy")]
    log = spark.createDataFrame(rows, schemas.nullable(schemas.MARKET_RESPONSE))
    missing = quality.check_bronze_not_null({"market_response": log}).collect()
    assert [(r.request_id, r.column_name) for r in missing] == [("b", "raw_json")]
    dupes = quality.check_request_id_unique({"market_response": log}).collect()
    assert [(r.request_id, r.records) for r in dupes] == [("a", 2)]


def test_freshness_pass_warn_error(spark):
    as_of = dt.datetime(2024, 1, 3, 12)
    logs = {}
    for name, hours in (("a", 1), ("b", 30), ("c", 50), ("d", -5)):
        loaded = as_of - dt.timedelta(hours=hours)
        logs[name] = spark.createDataFrame([(loaded,)], "loaded_at timestamp_ntz")
    got = {r.source_name: (r.age_hours, r.status)
           for r in quality.check_source_freshness(logs, as_of).collect()}
    assert got == {"a": (1.0, "pass"), "b": (30.0, "warn"), "c": (50.0, "error"),
                   "d": (-5.0, "pass")}


def test_accepted_values_are_exact(spark):
    stg_b = spark.createDataFrame(
        [("Renovable", "month"), ("renovable", "month"), (None, "week")],
        "energy_group string, time_trunc string")
    stg_g = spark.createDataFrame([("Generación total", "month")],
                                  "energy_group string, time_trunc string")
    stg_m = spark.createDataFrame([("Mercados", "hour")], "group_name string, time_trunc string")
    got = sorted(tuple(r) for r in quality.check_accepted_values(stg_b, stg_g, stg_m).collect())
    assert got == [("stg_balance", "energy_group", "renovable", 1),
                   ("stg_balance", "time_trunc", "week", 1)]


def test_referential_integrity_reports_null_keys(spark):
    gen = spark.createDataFrame([("t1",), ("t9",), (None,)], "technology_id string")
    bal = spark.createDataFrame([("t1", 1), ("t1", 99)], "technology_id string, region_id long")
    mkt = spark.createDataFrame([("c1",)], "component_id string")
    tech = spark.createDataFrame([("t1",)], "technology_id string")
    regions = spark.createDataFrame([(1,)], "region_id long")
    comps = spark.createDataFrame([("c1",)], "component_id string")
    got = sorted(map(str, quality.check_referential_integrity(
        gen, bal, mkt, tech, regions, comps).collect()))
    assert len(got) == 3
    assert any("None" in g for g in got) and any("t9" in g for g in got)
    assert any("99" in g for g in got)


def test_share_between_bounds_inclusive(spark):
    cols = "balance_id string, balance_share double, balance_share_pct double"
    bal = spark.createDataFrame([("ok", 1.0, 100.0), ("neg", -0.1, -10.0), ("n", None, None)],
                                cols)
    gen = spark.createDataFrame([("g", 0.0, 0.0)],
                                "generation_id string, generation_share double, "
                                "generation_share_pct double")
    mkt = spark.createDataFrame([("m", 1.5, 150.0)],
                                "market_id string, market_share double, market_share_pct double")
    got = sorted(r.record_id for r in quality.check_share_between(bal, gen, mkt).collect())
    assert got == ["m", "neg"]


def test_quality_report_statuses(spark):
    bad = spark.createDataFrame([(1,)], "x int")
    good = spark.createDataFrame([], "x int")
    report = {r.check_name: (r.failures, r.status) for r in quality.quality_report(spark, [
        ("a", "m", "error", bad), ("b", "m", "warn", bad), ("c", "m", "error", good)]).collect()}
    assert report == {"a": (1, "error"), "b": (1, "warn"), "c": (0, "pass")}


def test_row_checks_share_one_pass(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "a"), (5, None), (None, "b")], "x int, y string")
    checks = [("x_between", "t", "warn", quality.outside("x", 0, 3)),
              ("y_not_null", "t", "error", F.col("y").isNull()),
              ("y_accepted", "t", "warn", quality.not_in("y", ["a"]))]
    counted = quality.row_check_counts(df, checks)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1
    report = {r.check_name: (r.failures, r.status)
              for r in quality.quality_report(spark, [], [(df, checks)]).collect()}
    assert report == {"x_between": (1, "warn"), "y_not_null": (1, "error"),
                      "y_accepted": (1, "warn")}
