"""Physical plans: lookups broadcast, latest-row and mart aggregates combine map-side,
marts prune to month partitions, and no Python runs outside the fetch step."""

import re

import pytest

from gridlens.plans import marts, measurements, staging
from gridlens.plans.build import WarehouseBuild


@pytest.fixture(scope="module")
def build(spark, sf_small, tmp_path_factory):
    b = WarehouseBuild.in_new_folder(spark, sf_small, label="plans")
    b.build_silver()
    b.build_gold()
    return b


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measurement_build_broadcasts_and_combines_map_side(build):
    plan = plan_of(measurements.balance_measurements(
        build.stg_balance(), build.ref_technology(), build.ref_regions()))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan
    assert "partial_max" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mart_reads_only_month_partition(build):
    df = marts.monthly_generation_mix(build.fct_generation(), build.dim_technology())
    df.collect()
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(time_trunc" in plan and "= month)" in plan
    assert "partial_sum" in plan


def test_staging_scan_reads_only_needed_columns(build):
    from gridlens.plans import staging

    df = staging.stg_generation(build.response_log("generation_response"))
    plan = plan_of(df)
    assert "source_url" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan


def test_point_keys_are_hashed_after_the_latest_rows_are_chosen(build):
    plan = measurements.balance_measurements(build.stg_balance(), build.ref_technology(), build.ref_regions())
    grouped = re.findall(r"SortAggregate\(key=\[([^]]*)\]", plan_of(plan))
    assert grouped and not any("balance_id" in keys for keys in grouped)


def test_items_are_staged_without_copies_of_their_group(build):
    assert plan_of(staging.stg_balance(build.response_log("balance_response"))).count("Generate explode") == 2
