"""Flattening edge cases.  All bodies here are made up for the tests."""

import datetime as dt

from gridlens.plans import staging
from gridlens.sources import schemas

from helpers import log_row

T0 = dt.datetime(2024, 4, 15, 6, 0, 0)


def log_df(spark, log, rows):
    return spark.createDataFrame(rows, schemas.nullable(schemas.RESPONSE_LOGS[log]))


def series(id_, title, group, values, composite=False):
    return {"id": id_, "attributes": {"title": title, "type": group, "composite": composite,
                                      "values": values}}


def test_generation_flatten_and_parse(spark):
    good = {"included": [series("3102.0", "  Eólica ", "Renovable", [
        {"datetime": "2024-02-01T00:00:00.000+01:00", "value": 12.5, "percentage": "0.25"},
        {"datetime": "2024-03-01T00:00:00.000+01:00", "value": "n/a", "percentage": None},
    ], composite="false")]}
    rows = [
        log_row("generation_response", "r1", T0, good),
        log_row("generation_response", "r2", T0, {"included": []}),
        log_row("generation_response", "r3", T0, {"included": {"id": "1"}}),
        log_row("generation_response", "r4", T0, "not json"),
        log_row("generation_response", "r5", T0, {"errors": {"code": 1}}),
        log_row("generation_response", "r6", T0, good, status=503, error="Service Unavailable"),
        log_row("generation_response", "r7", T0, good, status=200, error="late error"),
        log_row("generation_response", "r8", T0, None),
        log_row("generation_response", "r9", T0, {"included": [series("7", "  ", "X", None)]}),
    ]
    out = staging.stg_generation(log_df(spark, "generation_response", rows)).collect()
    assert [r.request_id for r in out] == ["r1", "r1"]
    first, second = sorted(out, key=lambda r: r.measured_at)
    assert first.source_technology_id == 3102
    assert first.technology_name == "Eólica"
    assert first.energy_group == "Renovable"
    assert first.is_composite is False
    assert first.measured_at == dt.datetime(2024, 2, 1)
    assert (first.value_mwh, first.source_percentage) == (12.5, 0.25)
    assert second.value_mwh is None and second.source_percentage is None


def test_balance_three_levels_and_strict_region(spark):
    body = {"included": [
        {"attributes": {"title": "Renovable", "content": [
            {"id": "wind", "attributes": {"title": "Eólica", "description": " 1 ",
                                          "composite": True, "values": [
                                              {"datetime": "2024-01-01T00:00:00.000+01:00",
                                               "value": "7", "percentage": 0.5}]}},
            {"id": "solar", "attributes": {"title": "Solar", "description": None,
                                           "composite": "x", "values": []}}]}},
        {"attributes": {"title": "Demanda"}}]}
    rows = [log_row("balance_response", "b1", T0, body, geo_id="8741")]
    out = staging.stg_balance(log_df(spark, "balance_response", rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.geo_id, r.balance_item_id, r.source_technology_id) == (8741, "wind", 1)
    assert (r.energy_group, r.technology_name, r.is_composite) == ("Renovable", "Eólica", True)
    assert r.value_mwh == 7.0


def test_balance_non_numeric_region_fails(spark):
    import pytest
    body = {"included": [{"attributes": {"title": "Renovable", "content": [
        {"id": "wind", "attributes": {"title": "Eólica", "description": "1", "values": [
            {"datetime": "2024-01-01T00:00:00.000+01:00", "value": 1}]}}]}}]}
    rows = [log_row("balance_response", "b1", T0, body, geo_id="north")]
    with pytest.raises(Exception):
        staging.stg_balance(log_df(spark, "balance_response", rows)).collect()


def test_market_keeps_component_id_text(spark):
    body = {"included": [{"attributes": {"title": " Mercados ", "content": [
        {"id": " c1 ", "attributes": {"title": "Mercado diario", "composite": False,
                                      "values": [{"datetime": "2024-01-01T00:00:00.000+01:00",
                                                  "value": -3.5, "percentage": 1}]}}]}}]}
    rows = [log_row("market_response", "m1", T0, body)]
    r = staging.stg_market(log_df(spark, "market_response", rows)).first()
    assert (r.source_component_id, r.component_name, r.group_name) == (" c1 ", "Mercado diario",
                                                                      "Mercados")
    assert (r.value_eur_mwh, r.source_percentage) == (-3.5, 1.0)


def _series(number, values):
    return {"id": str(number), "attributes": {"title": f"T{number}", "type": "Renovable", "composite": False, "values": values}}


def test_a_bad_element_leaves_its_neighbours_in_place(spark, tmp_path):
    import datetime as dt

    from helpers import log_row, write_log

    from gridlens.plans import staging

    point = lambda value: {"datetime": "2024-01-01T00:00:00.000+01:00", "value": value, "percentage": None}
    bad = ["text", 7, None, [1]]
    generation = {"included": [_series(1, [point(1), *bad, point("2.5")]), *bad, _series(2, [point("12d"), point("NaN"), point("1e999")])]}
    grouped = {"included": [*bad, {"attributes": {"title": "G", "content": [*bad, _series(1, [*bad, point(4)]), _series(2, "none")]}}]}
    at = dt.datetime(2024, 2, 1)
    read = lambda log, body: spark.read.parquet(write_log(spark, tmp_path, log, [log_row(log, "r", at, body)]))
    found = staging.stg_generation(read("generation_response", generation)).collect()
    # Every element of a series is a row, also one that is no point and has neither time nor value.
    points = lambda rows, value: sorted((r[value] or 0, r.measured_at is None) for r in rows)
    assert [(r.source_technology_id, r.value_mwh) for r in found if r.value_mwh] == [(1, 1.0), (1, 2.5)]
    assert points(found, "value_mwh") == [(0, False)] * 3 + [(0, True)] * 4 + [(1.0, False), (2.5, False)]
    one = [(0, True)] * 4 + [(4.0, False)]
    assert points(staging.stg_balance(read("balance_response", grouped)).collect(), "value_mwh") == one
    assert points(staging.stg_market(read("market_response", grouped)).collect(), "value_eur_mwh") == one


def test_a_later_file_with_another_type_is_refused(spark, tmp_path):
    import datetime as dt

    import pytest
    from pyspark.sql import functions as F

    from helpers import log_row, write_log

    from gridlens.sources.bronze import EnvelopeError, read_response_log

    log = spark.read.parquet(write_log(spark, tmp_path, "market_response", [log_row("market_response", "r", dt.datetime(2024, 2, 1), "{}")]))
    log.write.parquet(f"{tmp_path}/log/a")
    assert read_response_log(spark, f"{tmp_path}/log/*", "market_response").count() == 1
    log.withColumn("http_status_code", F.lit("200")).write.parquet(f"{tmp_path}/log/b")
    with pytest.raises(EnvelopeError):
        read_response_log(spark, f"{tmp_path}/log/*", "market_response")


def test_a_file_without_a_column_is_refused(spark, tmp_path):
    import datetime as dt

    import pytest

    from helpers import log_row, write_log

    from gridlens.sources.bronze import EnvelopeError, read_response_log

    log = spark.read.parquet(write_log(spark, tmp_path, "market_response", [log_row("market_response", "r", dt.datetime(2024, 2, 1), "{}")]))
    log.write.parquet(f"{tmp_path}/log")
    log.drop("start_date").write.mode("append").parquet(f"{tmp_path}/log")
    with pytest.raises(EnvelopeError, match="start_date"):
        read_response_log(spark, f"{tmp_path}/log", "market_response")


def test_each_body_is_parsed_once(spark):
    logs = {"generation_response": staging.stg_generation, "balance_response": staging.stg_balance, "market_response": staging.stg_market}
    for log, flatten in logs.items():
        plan = flatten(log_df(spark, log, []))._jdf.queryExecution().analyzed().toString()
        assert plan.count("from_json(") == 1
