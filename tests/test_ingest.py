"""Planning, fetching with retries, appending and summarising.  Transports are made up."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.plans import ingest
from gridlens.sources import schemas

from helpers import log_row


def regions(spark):
    rows = [(6601 + i, f"Region {i}", "ccaa") for i in range(19)]
    return spark.createDataFrame(rows, schemas.nullable(schemas.GEO_REGIONS))


def scripted(outcomes):
    """A transport that plays back a list of outcomes: (status, text) or an exception."""
    it = iter(outcomes)

    def send(_request):
        out = next(it)
        if isinstance(out, Exception):
            raise out
        return out

    return send


def test_previous_month_window():
    assert ingest.previous_month_window(dt.date(2026, 1, 15)) == ("2025-12-01T00:00",
                                                                  "2025-12-31T23:59")
    assert ingest.previous_month_window(dt.date(2024, 3, 1)) == ("2024-02-01T00:00",
                                                                 "2024-02-29T23:59")


def test_backfill_plan_has_84_requests(spark):
    plan = ingest.request_plan(regions(spark), ingest.run_windows("backfill"))
    assert plan.count() == 84
    national = plan.filter(F.col("geo_id").isNull())
    assert national.count() == 8
    assert plan.select("time_trunc").distinct().collect()[0][0] == "month"


def test_custom_run_needs_both_ends():
    import pytest
    with pytest.raises(ValueError):
        ingest.run_windows("custom", start="2024-01-01T00:00")


def test_retries_then_success_and_final_errors():
    waits = []
    policy = ingest.RetryPolicy()
    status, error, body, calls = ingest.fetch_one(
        {}, scripted([(503, "busy"), (503, "busy"), (200, '{"included": []}')]), policy,
        waits.append)
    assert (status, error, calls) == (200, None, 3)
    assert body == '{"included": []}'
    assert waits == [5.0, 10.0, 2.5]
    status, error, body, calls = ingest.fetch_one({}, scripted([(404, "missing")]), policy,
                                                  waits.append)
    assert (status, body, calls) == (404, None, 1) and "404" in error
    timeout = ingest.TransportTimeout("slow")
    status, error, body, calls = ingest.fetch_one({}, scripted([timeout] * 3), policy,
                                                  lambda s: None)
    assert (status, body, calls) == (None, None, 3) and error.startswith("timeout")
    status, error, _, calls = ingest.fetch_one(
        {}, scripted([ingest.TransportConnectionError("reset")]), policy, lambda s: None)
    assert (status, calls) == (None, 1) and error.startswith("connection")


def test_pending_keeps_failed_and_overlapping_windows(spark):
    t = dt.datetime(2024, 1, 1)
    plan = ingest.request_plan(regions(spark).limit(1), [("2024-01-01T00:00", "2024-01-31T23:59")])
    logs = {
        "balance_response": spark.createDataFrame([
            log_row("balance_response", "a", t, {"included": []}, start="2024-01-01T00:00",
                    end="2024-01-31T23:59", geo_id="6601"),
        ], schemas.nullable(schemas.BALANCE_RESPONSE)),
        "generation_response": spark.createDataFrame([
            log_row("generation_response", "b", t, None, status=503, error="busy",
                    start="2024-01-01T00:00", end="2024-01-31T23:59"),
        ], schemas.nullable(schemas.GENERATION_RESPONSE)),
        "market_response": spark.createDataFrame([
            log_row("market_response", "c", t, {"included": []}, start="2024-01-01T00:00",
                    end="2024-02-29T23:59"),
        ], schemas.nullable(schemas.MARKET_RESPONSE)),
    }
    pending = {r.endpoint_name for r in ingest.pending_requests(plan, logs).collect()}
    assert pending == {"estructura_generacion", "componentes_precio_cierre"}


def test_second_run_fetches_only_failures(spark, tmp_path):
    windows = [("2024-01-01T00:00", "2024-01-31T23:59")]
    regs = regions(spark).limit(2)
    empty = {n: spark.createDataFrame([], schemas.nullable(schemas.RESPONSE_LOGS[n]))
             for n in schemas.RESPONSE_LOGS}

    def flaky(request):
        # Made-up API: the market endpoint is down, everything else answers.
        if "mercados" in request["url"]:
            return 500, "down"
        return 200, '{"included": []}'

    root = str(tmp_path / "logs")
    first = ingest.ingest(spark, regs, empty, root, str(tmp_path), windows, flaky,
                          "https://api.example.test", dt.datetime(2024, 2, 15, 6),
                          sleep=lambda s: None)
    assert (first.pending, first.succeeded, first.failed) == (4, 3, 1)
    logs = ingest.read_logs(spark, [root])
    second = ingest.ingest(spark, regs, logs, root, str(tmp_path), windows, flaky,
                           "https://api.example.test", dt.datetime(2024, 2, 16, 6),
                           sleep=lambda s: None)
    assert (second.pending, second.failed) == (1, 1)
    stored = ingest.read_logs(spark, [root])
    market = stored["market_response"].collect()
    assert len(market) == 2 and all(r.raw_json is None for r in market)
    assert all(r.source_url == "https://api.example.test/mercados/componentes-precio-cierre"
               for r in market)
    assert len({r.request_id for r in market}) == 2


def test_ingest_summary_counts_bytes(spark):
    t = dt.datetime(2024, 1, 1, 10)
    rows = [log_row("market_response", "a", t, '{"included": []}'),
            log_row("market_response", "a", t, '{"included": []}'),
            log_row("market_response", "b", t, None, status=None, error="timeout")]
    df = spark.createDataFrame(rows, schemas.nullable(schemas.MARKET_RESPONSE)).withColumn(
        "source_name", F.lit("market_response"))
    r = ingest.ingest_summary(df).first()
    assert (r.requests, r.succeeded, r.failed, r.payload_bytes) == (3, 2, 1, 32)


def test_first_run_has_everything_pending(spark):
    plan = ingest.request_plan(regions(spark), ingest.run_windows("backfill"))
    assert ingest.pending_requests(plan, {}).count() == 84


def test_dropped_connections_become_connection_errors(monkeypatch):
    import http.client

    import pytest

    def failing(error):
        def urlopen(*_args, **_kwargs):
            raise error
        return urlopen

    request = {"url": "https://api.example.test", "params": {}}
    for error, kind in ((http.client.RemoteDisconnected("gone"), ingest.TransportConnectionError),
                        (ConnectionResetError("reset"), ingest.TransportConnectionError),
                        (http.client.IncompleteRead(b"{"), ingest.TransportConnectionError),
                        (ingest.urllib.error.URLError(TimeoutError("late")), ingest.TransportTimeout),
                        (TimeoutError("late"), ingest.TransportTimeout)):
        monkeypatch.setattr(ingest.urllib.request, "urlopen", failing(error))
        with pytest.raises(kind):
            ingest.http_transport()(request)
    status, error, body, calls = ingest.fetch_one(request, ingest.http_transport(), ingest.RetryPolicy(attempts=1))
    assert (status, body, calls) == (None, None, 1) and error.startswith("timeout")


def test_ready_job_fetches_only_what_is_missing(spark, tmp_path):
    from gridlens import jobs

    from helpers import write_regions

    write_regions(spark, tmp_path, [(6601, "Here", "peninsular")])
    run = lambda end: jobs.run_ingestion(spark, str(tmp_path), "https://api.example.test", "custom", start="2024-01-01T00:00",
                                         end=end, transport=lambda request: (200, '{"included": []}'))
    first, again, later = run("2024-01-31T23:59"), run("2024-01-31T23:59"), run("2024-02-29T23:59")
    assert [(r.planned, r.pending, r.succeeded) for r in (first, again, later)] == [(3, 3, 3), (3, 0, 0), (3, 3, 3)]
