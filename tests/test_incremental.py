"""Later runs on one warehouse: new loads are merged, histories continue, repeated runs change nothing."""

import datetime as dt

import pytest

from gridlens.operators.merge import SchemaDriftError, merge_upsert
from gridlens.plans.build import WarehouseBuild
from gridlens.plans.incremental import merge_new_loads
from gridlens.sources.bronze import Sources

from helpers import log_row, write_log, write_regions

EMPTY, MIDDLE, LAST = dt.datetime(2000, 1, 1), dt.datetime(2022, 1, 1), dt.datetime(2040, 1, 1)


def rows(df):
    return sorted(map(str, df.collect()))


def run(spark, source_dir, target, as_of):
    return WarehouseBuild(spark, Sources.in_folder(str(source_dir)), str(target), as_of=as_of, loaded_before=as_of)


@pytest.mark.parametrize("table", ["generation_measurements", "market_measurements"])
def test_merging_into_an_empty_table_equals_a_full_build(spark, sf_small, tmp_path, table):
    assert getattr(run(spark, sf_small, tmp_path / "a", EMPTY), table)().count() == 0
    merged = rows(getattr(run(spark, sf_small, tmp_path / "a", LAST), table)())
    assert merged == rows(getattr(run(spark, sf_small, tmp_path / "b", LAST), table)())
    assert merged == rows(getattr(run(spark, sf_small, tmp_path / "a", LAST + dt.timedelta(1)), table)())


def test_partial_refresh_keeps_old_keys(spark, sf_small, tmp_path):
    target = run(spark, sf_small, tmp_path, MIDDLE).generation_measurements()
    merged = run(spark, sf_small, tmp_path, LAST).generation_measurements()
    old_ids = {r.generation_id for r in target.select("generation_id").collect()}
    new_ids = {r.generation_id for r in merged.select("generation_id").collect()}
    assert old_ids < new_ids
    assert merged.count() == merged.select("generation_id").distinct().count()


def _generation(spark, folder, loads):
    """A generation log; each load is (request, loaded at, technology, {month: value})."""
    from helpers import month_points

    return write_log(spark, folder, "generation_response", [
        log_row("generation_response", request, loaded_at, {"included": [{"id": "1", "attributes": {
            "title": name, "type": "Renovable", "composite": False, "values": month_points(values)}}]})
        for request, loaded_at, name, values in loads])


def test_second_run_merges_new_loads_and_continues_the_history(spark, tmp_path):
    # The warehouse lies under a folder whose name starts with a dot.
    warehouse, first_at, second_at = tmp_path / ".warehouse", dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    first_load = ("r1", dt.datetime(2024, 1, 20), "Solar", {"2024-01-01": 5.0, "2023-12-01": 3.0})
    new_loads = [("r2", dt.datetime(2024, 2, 20), "Solar", {"2024-01-01": 6.0}),
                 ("r3", dt.datetime(2024, 2, 21), "Wind", {"2024-01-01": 9.0}),
                 # Stored late with a load time before the first run: the refresh doesn't read it.
                 ("r0", dt.datetime(2024, 1, 1), "Solar", {"2023-11-01": 1.0})]
    for name, loads in (("one", [first_load]), ("two", [first_load, *new_loads])):
        _generation(spark, tmp_path / name, loads)
        write_log(spark, tmp_path / name, "balance_response", [])
        write_log(spark, tmp_path / name, "market_response", [])
        write_regions(spark, tmp_path / name, [(1, "Here", "peninsular")])
    first = run(spark, tmp_path / "one", warehouse, first_at)
    first.build_silver()
    assert [r.value_mwh for r in first.generation_measurements().orderBy("measured_at").collect()] == [3.0, 5.0]

    second = run(spark, tmp_path / "two", warehouse, second_at)
    second.build_silver()
    second.build_gold()
    assert sorted(r.value_mwh for r in second.generation_measurements().collect()) == [3.0, 6.0, 9.0]
    history = {(r.technology_name, r.valid_from, r.valid_to) for r in second.technology_snapshot().collect()}
    assert history == {("Solar", first_at, None), ("Wind", second_at, None)}
    assert second.dim_technology().count() == 2

    again = run(spark, tmp_path / "one", warehouse, second_at)
    assert rows(again.monthly_generation_mix()) == rows(second.monthly_generation_mix())
    third = run(spark, tmp_path / "two", warehouse, dt.datetime(2024, 4, 1))
    assert rows(third.generation_measurements()) == rows(second.generation_measurements())
    assert rows(third.technology_snapshot()) == rows(second.technology_snapshot())


def test_refresh_refuses_a_drifted_batch(spark):
    target = spark.createDataFrame([("k", 1.0, dt.datetime(2024, 1, 1))], "id string, value double, loaded_at timestamp_ntz")
    for drifted in (target.withColumn("note", target.id), target.drop("value"), target.withColumn("value", target.id)):
        with pytest.raises(SchemaDriftError):
            merge_new_loads(target, target, lambda staged, d=drifted: d, "id", lambda updates: updates)


def test_merge_refuses_a_drifted_batch(spark):
    target = spark.createDataFrame([("k", 1.0)], "generation_id string, value_mwh double")
    with pytest.raises(SchemaDriftError):
        merge_upsert(target, target.withColumnRenamed("value_mwh", "value"), ["generation_id"])
