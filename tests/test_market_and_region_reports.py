"""Reports and checks on small hand-worked rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from gridlens.functions.expressions import surrogate_key
from gridlens.plans import analytics, compaction, declared_checks, marts, quality

from helpers import log_row, write_log

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
AT = dt.datetime(2024, 1, 1)


def test_renewable_ranking_compares_regions_of_one_kind(spark):
    mart = spark.createDataFrame(
        [(JAN, 1, "wind", 30.0), (JAN, 1, "coal", 70.0), (JAN, 2, "wind", 30.0), (JAN, 2, "coal", 70.0),
         (JAN, 3, "coal", 10.0), (JAN, 3, "demand", 99.0), (JAN, 9, "wind", 1.0), (FEB, 1, "wind", 0.0), (FEB, 2, "wind", None)],
        "month_start_date date, region_id long, technology_id string, balance_mwh double")
    # Wind is held twice, as a technology known with and without its composite flag.
    technologies = spark.createDataFrame(
        [("wind", "Renovable"), ("wind", "Renovable"), ("coal", "No-Renovable"), ("demand", "Demanda")],
        "technology_id string, energy_category_name string")
    regions = spark.createDataFrame([(1, "A", "ccaa"), (2, "B", "ccaa"), (3, "C", "ccaa"), (9, "System", "peninsular")],
                                    "region_id long, region_name string, region_type string")
    found = analytics.regional_renewable_ranking(mart, technologies, regions).collect()
    assert sorted(map(tuple, found)) == [
        (JAN, 1, "A", 30.0, 100.0, 0.3, 1), (JAN, 2, "B", 30.0, 100.0, 0.3, 1), (JAN, 3, "C", 0.0, 10.0, 0.0, 3),
        (JAN, 9, "System", 1.0, 1.0, 1.0, 1), (FEB, 1, "A", 0.0, 0.0, 0.0, 1)]


def test_facts_meet_the_version_valid_when_measured(spark):
    history = spark.createDataFrame(
        [(1, "Wind", "Renovable", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
         (2, "Wind", "Renovable", dt.datetime(2024, 2, 1), None), (3, "Wind", "Renovable", dt.datetime(2024, 3, 1), None)],
        "version_id long, technology_name string, energy_group string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    ).withColumns({"source_technology_id": F.col("version_id"), "is_composite": F.lit(False)})
    times = [dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 5), dt.datetime(2031, 1, 1)]
    facts = spark.createDataFrame([(str(i), t, 0.125) for i, t in enumerate(times)],
                                  "generation_id string, measured_at timestamp_ntz, source_percentage double").select(
        "generation_id", surrogate_key(F.lit("Wind"), surrogate_key(F.lit("Renovable"))).alias("technology_id"),
        F.lit("month").alias("time_trunc"), "measured_at", F.lit(1.0).alias("value_mwh"), "source_percentage",
        F.lit("r").alias("request_id"), F.col("measured_at").alias("loaded_at"))
    found = analytics.fct_generation_as_of_version(facts, history).collect()
    assert sorted((r.generation_id, r.version_id or 0) for r in found) == [("0", 0), ("1", 1), ("2", 2), ("3", 2), ("3", 3)]
    assert {r.generation_share_pct for r in found} == {12.5}


def test_totals_are_compared_with_their_own_parts(spark):
    rows = [("r", 1, "G", "total", True, AT, 10.0), ("r", 1, "G", "a", False, AT, 4.0), ("r", 1, "G", "a", False, AT, 5.0),
            ("r", 1, "H", "b", False, AT, 7.0), ("r", 1, "H", "odd", None, AT, 9.0), ("r", 1, "H", "sum", True, None, 1.0),
            ("s", 2, "G", "total", True, AT, None)]
    columns = "request_id string, geo_id long, energy_group string, technology_name string, is_composite boolean, " \
              "measured_at timestamp_ntz, value_mwh double"
    balance = spark.createDataFrame(rows, columns).withColumn("time_trunc", F.lit("month"))
    generation = balance.drop("geo_id")
    market = generation.limit(0).withColumnsRenamed(
        {"energy_group": "group_name", "technology_name": "component_name", "value_mwh": "value_eur_mwh"})
    found = analytics.source_total_reconciliation(generation, balance, market).collect()
    assert {(r.feed, r.request_id, r.series_name): (r.total_value, r.parts_value) for r in found} == {
        ("balance", "r", "total"): (10.0, 9.0), ("balance", "r", "sum"): (1.0, None), ("balance", "s", "total"): (None, None),
        ("generation", "r", "total"): (10.0, 16.0), ("generation", "r", "sum"): (1.0, None),
        ("generation", "s", "total"): (None, None)}


def test_compaction_drops_only_replayed_copies(spark, tmp_path):
    jan, feb = dt.datetime(2024, 1, 20), dt.datetime(2024, 2, 3)
    rows = [log_row("market_response", "a", jan, "{}"), log_row("market_response", "a", jan, "{}"),
            log_row("market_response", "b", jan, "{}"), log_row("market_response", "c", feb, None, status=503, error="é")]
    log = spark.read.parquet(write_log(spark, tmp_path, "market_response", rows))
    report = compaction.compact_log(log, "market_response", f"{tmp_path}/new.parquet").collect()
    assert sorted(map(tuple, report)) == [("market_response", JAN, 3, 2, 4), ("market_response", FEB, 1, 1, 0)]
    written = spark.read.parquet(f"{tmp_path}/new.parquet").select(*log.columns)
    assert sorted(map(str, written.collect())) == sorted(map(str, log.distinct().collect()))
    again = compaction.compact_log(written, "market_response", f"{tmp_path}/again.parquet").collect()
    assert all(r.stored_rows == r.kept_rows for r in again)


def test_price_breakdown_counts_each_point_once(spark):
    # The catalog holds component a twice, so the fact repeats its point.
    facts = spark.createDataFrame([("m1", JAN, "a", "month", 20.0)] * 2 + [("m2", JAN, "t", "month", 80.0)],
                                  "market_id string, month_start_date date, component_id string, time_trunc string, "
                                  "market_component_eur_mwh double")
    catalog = spark.createDataFrame([("a", "A", "Mercados", False), ("a", "A", "Mercados", False), ("t", "T", "Precio total", True)],
                                    "component_id string, component_name string, group_name string, is_composite boolean")
    row, = analytics.monthly_price_breakdown(facts, catalog).collect()
    assert (row.points, row.price_eur_mwh, row.final_price_eur_mwh, row.share_of_final_pct) == (1, 20.0, 80.0, 25.0)


def test_model_checks_find_planted_violations(spark):
    region = "region_id long, region_name string, region_type string"
    tables = {"ref_regions": spark.createDataFrame([(1, "A", "ccaa"), (1, None, "moon"), (None, "C", None)], region)}
    assert sorted(map(tuple, declared_checks.check_model_not_null(tables).collect())) == [
        ("ref_regions", "region_id", 1), ("ref_regions", "region_name", 1), ("ref_regions", "region_type", 1)]
    empty = {name: spark.createDataFrame([], f"{name}_id string, {column} string")
             for name, column, _, _ in declared_checks.ACCEPTED_VALUES}
    empty["ref_energy_category"] = spark.createDataFrame([("x", "Renovable"), ("y", "Renovable")], "id string, energy_category_name string")
    found = declared_checks.check_model_keys_and_values(empty | tables).collect()
    assert sorted(map(tuple, found)) == [
        ("ref_energy_category", "energy_category_name", "unique", "Renovable", 2, "error"),
        ("ref_regions", "region_id", "unique", "1", 2, "error"), ("ref_regions", "region_type", "accepted_values", "moon", 1, "error")]


def test_grain_and_relationship_checks_find_planted_violations(spark):
    point = "technology_id string, region_id long, component_id string, time_trunc string, measured_at timestamp_ntz"
    rows = spark.createDataFrame([("t", 1, "c", "day", AT), ("t", 1, "c", "day", AT), ("t", 2, "d", "day", AT)], point)
    found = {(r.model_name, r.series_id, r.region_id, r.records) for r in quality.check_unique_grain(rows, rows, rows).collect()}
    assert found == {("generation_measurements", "t", None, 3), ("balance_measurements", "t", 1, 2), ("market_measurements", "c", None, 2)}

    facts = rows.withColumn("date_id", F.to_date("measured_at"))
    only = lambda column, value, kind: spark.createDataFrame([(value,)], f"{column} {kind}")
    broken = quality.check_fact_relationships(facts, facts, facts, only("technology_id", "t", "string"), only("region_id", 1, "long"),
                                              only("component_id", "c", "string"), only("date_id", FEB, "date")).collect()
    assert {(r.model_name, r.column_name, r.key_value, r.records) for r in broken} == {
        ("fct_balance", "region_id", "2", 1), ("fct_market", "component_id", "d", 1),
        *((f"fct_{f}", "date_id", "2024-01-01", 3) for f in ("generation", "balance", "market"))}


def test_estimates_stay_within_their_stated_error(spark):
    rng = random.Random(9)
    staged = spark.range(60_000).select(
        (F.col("id") % 20_000).alias("source_technology_id"), F.lit("hour").alias("time_trunc"), F.lit(AT).cast("timestamp_ntz").alias("measured_at"))
    other = staged.limit(0).withColumns({"balance_item_id": F.lit(""), "geo_id": F.lit(1), "source_component_id": F.lit("")})
    row, = analytics.approx_distinct_points_by_month(other, staged, other).collect()
    assert row.rows == 60_000
    assert abs(row.distinct_points - 20_000) <= 3 * analytics.DISTINCT_RSD * 20_000

    prices = [round(rng.gauss(60, 25), 2) for _ in range(3000)]
    measured = spark.createDataFrame([("c", "hour", AT, p) for p in prices],
                                     "component_id string, time_trunc string, measured_at timestamp_ntz, value_eur_mwh double")
    catalog = spark.createDataFrame([("c", marts.DAILY_MARKET_COMPONENT)], "component_id string, component_name string")
    row, = analytics.approx_price_quantiles_by_month(measured, catalog).collect()
    ranks = sorted(prices)
    for share, found in ((0.5, row.price_p50), (0.9, row.price_p90), (0.99, row.price_p99)):
        low, high = (ranks[min(2999, max(0, round(share * 3000) + d))] for d in (-2, 2))
        assert low <= found <= high
