"""The regional mart worked out by hand, and the region seed as a CSV file."""

import datetime as dt

from gridlens import jobs
from gridlens.plans.marts import monthly_balance_region
from gridlens.sources.bronze import seed_load


def test_shares_are_taken_within_month_and_region(spark):
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    at = dt.datetime(2024, 3, 1)
    rows = [(january, 1, "wind", "month", 30.0), (january, 1, "demand", "month", -10.0), (january, 1, "total", "month", 500.0),
            (january, 1, "wind", "hour", 7.0), (january, 2, "wind", "month", 5.0), (february, 1, "wind", "month", 0.0),
            (february, 2, "unknown", "month", 9.0), (february, 2, "odd", "month", 9.0)]
    fact = spark.createDataFrame([(*r, at) for r in rows],
                                 "month_start_date date, region_id long, technology_id string, time_trunc string, balance_mwh double, loaded_at timestamp_ntz")
    technologies = spark.createDataFrame([("wind", False, True), ("demand", False, False), ("total", True, False), ("odd", None, False)],
                                         "technology_id string, is_composite boolean, is_renewable boolean")
    found = {(r.month_start_date, r.region_id, r.technology_id): (r.balance_mwh, r.total_region_balance_mwh, r.region_balance_share, r.region_balance_share_pct)
             for r in monthly_balance_region(fact, technologies).collect()}
    assert found == {(january, 1, "wind"): (30.0, 20.0, 1.5, 150.0), (january, 1, "demand"): (-10.0, 20.0, -0.5, -50.0),
                     (january, 2, "wind"): (5.0, 5.0, 1.0, 100.0), (february, 1, "wind"): (0.0, 0.0, 0.0, 0.0)}


def test_seed_from_csv(spark, tmp_path):
    (tmp_path / "regions.csv").write_text('geo_id,geo_name,geo_type\n4,Andalucía ,ccaa\n8741,"Melilla, ciudad",melilla\n', encoding="utf-8")
    found = seed_load(spark, str(tmp_path / "regions.csv"))
    assert found.dtypes == [("geo_id", "bigint"), ("geo_name", "string"), ("geo_type", "string")]
    assert sorted(map(tuple, found.collect())) == [(4, "Andalucía ", "ccaa"), (8741, "Melilla, ciudad", "melilla")]


def test_failures_of_written_tables_are_stored(spark, sf_small):
    build = jobs._build(spark, sf_small, "failed_checks")
    build.ref_technology()
    found = {(r.model_name, r.column_name, r.rule) for r in build.failed_checks().collect()}
    # One technology arrives with both composite flags, so its key repeats.
    assert ("ref_technology", "technology_id", "unique") in found
