"""A hand-worked run: three months of generation and prices (made-up values)."""

import datetime as dt

import pytest

from gridlens.plans.build import WarehouseBuild
from gridlens.sources.bronze import Sources

from helpers import log_row, month_points, write_log, write_regions


def gen_series(id_, title, group, values, composite=False):
    return {"id": id_, "attributes": {"title": title, "type": group, "composite": composite,
                                      "values": month_points(values)}}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    g1 = {"included": [
        gen_series("1", "Eólica", "Renovable", {"2024-01-01": 30, "2024-02-01": 50, "2024-03-01": 60}),
        gen_series("2", "Nuclear", "No-Renovable",
                   {"2024-01-01": 60, "2024-02-01": 50, "2024-03-01": 40}),
        gen_series("9", "Total", "Generación total",
                   {"2024-01-01": 90, "2024-02-01": 100, "2024-03-01": 100}, composite=True)]}
    g2 = {"included": [gen_series("1", "Eólica", "Renovable", {"2024-01-01": 40})]}
    write_log(spark, folder, "generation_response", [
        log_row("generation_response", "g1", dt.datetime(2024, 4, 15), g1),
        log_row("generation_response", "g2", dt.datetime(2024, 4, 16), g2),
        log_row("generation_response", "g3", dt.datetime(2024, 4, 17), None, status=503,
                error="Service Unavailable")])
    m1 = {"included": [{"attributes": {"title": "Mercados", "content": [
        {"id": "c1", "attributes": {"title": "Mercado diario", "composite": False,
                                    "values": month_points({"2024-01-01": 80, "2024-03-01": 60})}}]}}]}
    write_log(spark, folder, "market_response",
              [log_row("market_response", "m1", dt.datetime(2024, 4, 15), m1)])
    write_log(spark, folder, "balance_response", [])
    write_regions(spark, folder, [(8741, "Peninsular", "peninsular")])
    work = str(tmp_path_factory.mktemp("golden-out"))
    return WarehouseBuild(spark, Sources.in_folder(folder), work, as_of=dt.datetime(2024, 5, 1))


def test_row_counts(golden):
    assert golden.stg_generation().count() == 10
    assert golden.generation_measurements().count() == 9
    assert golden.monthly_generation_mix().count() == 6


def test_generation_mix_shares(golden):
    rows = golden.monthly_generation_mix().collect()
    totals = {r.month_start_date: r.total_generation_mwh for r in rows}
    assert set(totals.values()) == {100.0}
    names = {r.technology_id: r for r in golden.dim_technology().collect()}
    wind = sorted((r.month_start_date, r.generation_share_pct) for r in rows
                  if names[r.technology_id].technology_name == "Eólica")
    assert wind == [(dt.date(2024, 1, 1), 40.0), (dt.date(2024, 2, 1), 50.0),
                    (dt.date(2024, 3, 1), 60.0)]


def test_renewable_vs_price_compares_with_previous_available_month(golden):
    rows = sorted(golden.monthly_renewable_vs_price().collect(), key=lambda r: r.month_start_date)
    assert [r.month_start_date for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    jan, mar = rows
    assert (jan.renewable_share_pct, jan.market_price_eur_mwh) == (40.0, 80.0)
    assert jan.renewable_share_pct_mom_change is None and jan.market_price_mom_change is None
    assert (mar.renewable_share_pct, mar.market_price_eur_mwh) == (60.0, 60.0)
    assert mar.renewable_share_pct_mom_change == 20.0
    assert mar.market_price_eur_mwh_mom_change == -20.0
    assert mar.market_price_mom_change == -0.25
    assert mar.market_price_mom_change_pct == -25.0


def test_rerun_on_same_folder_reuses_published_tables(golden, spark):
    again = WarehouseBuild(spark, golden.sources, golden.target, as_of=golden.as_of)
    assert sorted(again.monthly_generation_mix().collect()) == \
        sorted(golden.monthly_generation_mix().collect())
    assert again.technology_snapshot().count() == golden.technology_snapshot().count()


def test_contract_blocks_a_write_with_nulls_in_required_columns(spark, tmp_path):
    from gridlens.plans.quality import ContractError
    from gridlens.sources import schemas, storage

    build = WarehouseBuild(spark, Sources.in_folder(str(tmp_path)), str(tmp_path / "out"))
    bad = spark.createDataFrame([(None, "n", "peninsular")], schemas.nullable(schemas.REF_REGIONS))
    with pytest.raises(ContractError):
        build.publish("ref_regions", lambda: bad)
    assert not storage.is_complete_table(spark, build.path("ref_regions"))
