"""The warehouse and its streams read what ingestion runs have stored."""

import datetime as dt
import json

import pytest

from gridlens import jobs
from helpers import log_row, month_points, write_log, write_regions


def _body(value):
    series = {"id": "1", "attributes": {"title": "Wind", "type": "Renovable", "composite": False, "values": month_points({"2024-03-01": value})}}
    return {"included": [series]}


def _ingest(spark, folder):
    point = json.dumps(_body(5.0))

    def answer(request):
        # Made-up API: one generation point, nothing else.
        return 200, point if "generacion" in request["url"] else '{"included": []}'

    run = jobs.run_ingestion(spark, folder, "https://api.example.test", "custom", start="2024-03-01T00:00", end="2024-03-31T23:59",
                             transport=answer)
    assert run.failed == 0
    return run


@pytest.mark.parametrize("older", [True, False])
def test_builds_and_streams_see_appended_loads(spark, tmp_path, older):
    folder = str(tmp_path)
    write_regions(spark, folder, [(6601, "Peninsular", "peninsular")])
    if older:
        for log in ("balance_response", "generation_response", "market_response"):
            body = _body(4.0) if log == "generation_response" else {"included": []}
            write_log(spark, folder, log, [log_row(log, "old", dt.datetime(2024, 4, 1), body, start="2024-02-01T00:00")])
    assert _ingest(spark, folder).pending == 3
    assert _ingest(spark, folder).pending == 0
    values = sorted(r.value_mwh for r in jobs.stg_generation(spark, folder).collect())
    assert values == ([4.0, 5.0] if older else [5.0])
    assert [r.generation_mwh for r in jobs.monthly_generation_mix(spark, folder).collect()] == [5.0]
    assert [r.value_mwh for r in jobs.stream_generation_measurements(spark, folder).collect()] == [5.0]
    assert jobs.bronze_scan(spark, folder).count() == 3 + 3 * older
