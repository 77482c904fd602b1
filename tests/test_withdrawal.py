"""Withdrawn loads leave the tables that a build without them gives."""

import datetime as dt
import functools

from gridlens import jobs
from gridlens.plans import withdrawal
from gridlens.plans.build import WarehouseBuild
from gridlens.sources import schemas, storage
from gridlens.sources.bronze import LOG_NAMES
from gridlens.sources.monthly import MonthlyTable

START, END = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)


def test_repaired_tables_equal_a_build_without_the_loads(spark, sf_small, tmp_path):
    build = WarehouseBuild.in_new_folder(spark, sf_small)
    for log in LOG_NAMES:
        build.response_log(log).filter(~withdrawal.loaded_between(START, END)).write.parquet(f"{tmp_path}/{log}.parquet")
    spark.read.parquet(f"{sf_small}/geo_regions.parquet").write.parquet(f"{tmp_path}/geo_regions.parquet")
    without = WarehouseBuild.in_new_folder(spark, str(tmp_path))
    changed = 0
    for feed in jobs.measurement_feeds(build, START, END):
        name = f"{feed.name}_measurements"
        table = MonthlyTable(spark, f"{tmp_path}/{name}", schemas.TABLE_SCHEMAS[name])
        before, after = (sorted(map(tuple, getattr(b, name)().collect()), key=str) for b in (build, without))
        table.replace_months(getattr(build, name)())
        withdraw = functools.partial(withdrawal.withdraw_loads, feed, table, START, END)
        changes = withdraw(storage.new_work_dir(spark, "first")).collect()
        assert sorted(map(tuple, table.read().collect()), key=str) == after
        old, new = {r[0]: r for r in before}, {r[0]: r for r in after}
        kinds = {k: "removed" if k not in new else "added" if k not in old else "restored" for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
        assert {r.measurement_id: r.change for r in changes} == kinds
        # Months without a changed row keep their first version; a second withdrawal writes nothing.
        touched = {f"{r.measured_at:%Y-%m}" if r.measured_at else "none" for r in changes}
        assert {month for month, version in table.months().items() if version > 0} <= touched
        versions = table.versions()
        assert withdraw(storage.new_work_dir(spark, "second")).count() == 0 and table.versions() == versions
        changed += len(changes)
    assert changed > 0


def test_remaining_catalogs_are_derived_from_staged_rows_once(spark, sf_small):
    feeds = jobs.measurement_feeds(WarehouseBuild.in_new_folder(spark, sf_small), START, END)
    assert not [file for feed in feeds for file in feed.entities.inputFiles() if "/stg_" in file]
