import datetime as dt
import itertools
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.plans.levels import level_runs, series_level_shifts
from gridlens.plans.overlaps import overlapping_request_windows, window_points
from gridlens.plans.totals import energy_totals_cube


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=4, max_size=11))
def test_cuts_are_the_best_of_all(values):
    n, price = len(values), math.log(len(values)) * np.mean(np.diff(values) ** 2)

    def cost(starts):
        runs = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(sum((v - np.mean(r)) ** 2 for v in r) for r in runs) + price * (len(starts) - 1)

    every = [(0, *cuts) for k in range(n) for cuts in itertools.combinations(range(1, n), k)
             if min(np.diff([0, *cuts, n])) >= 2]
    least = min(map(cost, every))
    wanted = min((len(s), s) for s in every if cost(s) <= least + 1e-9)[1]
    assert tuple(level_runs(np.array(values, float), least_values=4, least_run=2)) == wanted


def test_series_of_all_feeds(spark):
    month = lambda i: dt.datetime(2018 + i // 12, i % 12 + 1, 1)
    step = [("w", "month", month(i), 10.0 + 90 * (i >= 20) + i % 2) for i in range(40)] + [("w", "hour", month(0), 1e9), ("w", "month", None, 1.0)]
    generation = spark.createDataFrame(step, "technology_id string, time_trunc string, measured_at timestamp_ntz, value_mwh double")
    balance = generation.limit(0).withColumn("region_id", F.lit(8)).unionByName(
        spark.createDataFrame([("w", "month", month(i), 1.0, 8) for i in range(5)], "technology_id string, time_trunc string, "
                              "measured_at timestamp_ntz, value_mwh double, region_id int"))
    market = generation.limit(0).withColumnsRenamed({"technology_id": "component_id", "value_mwh": "value_eur_mwh"})
    found = sorted(map(tuple, series_level_shifts(generation, balance, market).collect()))
    assert found == [("balance", "w", 8, dt.date(2018, 1, 1), dt.date(2018, 5, 1), 5, 1.0),
                     ("generation", "w", None, dt.date(2018, 1, 1), dt.date(2019, 8, 1), 20, 10.5),
                     ("generation", "w", None, dt.date(2019, 9, 1), dt.date(2021, 4, 1), 20, 100.5)]


def test_totals_of_every_level(spark):
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = [(m, region, tech, value) for m in months for region, tech, value in
            [(1, "wind", 5.0), (1, "coal", 2.0), (2, "wind", 1.0), (3, "wind", 100.0), (1, "demand", 50.0), (2, "coal", None)]]
    monthly = spark.createDataFrame(rows, "month_start_date date, region_id long, technology_id string, balance_mwh double")
    regions = spark.createDataFrame([(1, "peninsular"), (2, "canarias"), (3, "ccaa")], "region_id long, region_type string")
    technologies = spark.createDataFrame([("wind", "Renovable"), ("wind", "Renovable"), ("coal", "No-Renovable"), ("demand", "Demanda")],
                                         "technology_id string, energy_category_name string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in energy_totals_cube(monthly, regions, technologies).collect()}
    kept = [(m, r, {"wind": "Renovable", "coal": "No-Renovable"}[t], v) for m, r, t, v in rows if r != 3 and t != "demand" and v is not None]
    wanted = {}
    for use in itertools.product((True, False), repeat=3):
        level = "+".join(n for n, u in zip(("month", "system", "category"), use) if u) or "all"
        for row in kept:
            key = (level, *(v if u else None for v, u in zip(row, use)))
            wanted.setdefault(key, []).append(row)
    assert found == {k: (sum(r[3] for r in v), len({r[0] for r in v}), len({r[1] for r in v})) for k, v in wanted.items()}
    assert energy_totals_cube(monthly.limit(0), regions, technologies).count() == 0


def test_windows_that_disagree(spark):
    at = lambda m: dt.datetime(2024, m, 1)
    log = spark.createDataFrame([("a", "2024-01", "2024-02"), ("a", "2024-01", "2024-02"), ("b", "2024-02", "2024-03"), ("c", "2024-02", "2024-03"),
                                 ("d", "2024-01", "2024-12")], "request_id string, start_date string, end_date string")
    rows = [("a", 1, at(1), 1.0), ("a", 1, at(2), 2.0), ("b", 1, at(2), 9.0), ("c", 2, at(2), 2.5), ("b", 1, at(3), 3.0),
            ("d", 3, at(1), 1.0), ("d", 3, at(3), None), ("d", 3, None, 7.0)]
    staged = spark.createDataFrame([(r, at(load), "month", None, "wind", t, v) for r, load, t, v in rows],
                                   "request_id string, loaded_at timestamp_ntz, time_trunc string, energy_group string, technology_name string, "
                                   "measured_at timestamp_ntz, value_mwh double")
    found = sorted(map(tuple, overlapping_request_windows(window_points(staged, log, "generation")).collect()))
    head = ("generation", None, "month")
    assert found == [(*head, "2024-01", "2024-02", "2024-02", "2024-03", 1, 1, 0.5), (*head, "2024-01", "2024-12", "2024-02", "2024-03", 1, 1, None)]


def test_points_of_windows_are_read_and_sorted_once(spark):
    at = dt.datetime(2024, 1, 1)
    columns = ("feed string, geo_id long, time_trunc string, group_name string, series_name string, measured_at timestamp_ntz, "
               "start_date string, end_date string, value double, loaded_at timestamp_ntz, request_id string")
    point = lambda start, end, value, request, name="wind": ("balance", None, "month", None, name, at, start, end, value, at, request)
    rows = [point(None, "2024-02", 1.0, "a"), point("2024-01", None, 1.0, "b"), point("2024-01", "2024-02", 4.0, "c"), point("2024-01", "2024-02", 3.0, "c"),
            point("2024-01", "2024-02", 9.0, "c", None), point("2024-01", None, None, "b", None)]
    pairs = overlapping_request_windows(spark.createDataFrame(rows + rows[:3], columns))
    head = ("balance", None, "month")
    # Windows without a date come first; of a response's two values for one point the greater counts.
    assert sorted(map(tuple, pairs.collect()), key=str) == sorted([
        (*head, None, "2024-02", "2024-01", "2024-02", 1, 1, 3.0), (*head, "2024-01", None, "2024-01", "2024-02", 2, 2, 3.0)], key=str)
    plan = pairs._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[2]
    assert plan.count("Scan ExistingRDD") == 1 and plan.count("Sort [") <= 1 and "Join" not in plan
    assert overlapping_request_windows(spark.createDataFrame([], columns)).count() == 0
