"""Ingestion as Spark jobs over a table of requests.

A run plans its requests as a DataFrame (endpoint x window x region), drops
those already loaded with one anti join against the response logs, fetches
the rest from executors (``mapInPandas``; the number of partitions bounds the
number of concurrent calls), writes the outcomes once, and appends them to the
response logs.  Failures are stored too, with a null body, so a later run
fetches them again.
"""

from __future__ import annotations

import calendar
import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.expressions import is_successful_load, utf8_bytes
from gridlens.operators.joins import lookup_semi
from gridlens.sources import schemas, storage
from gridlens.sources.runtime import ship_package


@dataclass(frozen=True)
class Endpoint:
    name: str
    path: str
    log_name: str
    regional: bool


# The three feeds: endpoint name as stored in the logs, URL path, log table, and
# whether a request is made per region.
ENDPOINTS = (
    Endpoint("balance_electrico", "balance/balance-electrico", "balance_response", True),
    Endpoint("estructura_generacion", "generacion/estructura-generacion",
             "generation_response", False),
    Endpoint("componentes_precio_cierre", "mercados/componentes-precio-cierre",
             "market_response", False),
)

# Backfill windows: two calendar years each, as start and end text.
BACKFILL_WINDOWS = (
    ("2018-01-01T00:00", "2019-12-31T23:59"),
    ("2020-01-01T00:00", "2021-12-31T23:59"),
    ("2022-01-01T00:00", "2023-12-31T23:59"),
    ("2024-01-01T00:00", "2025-12-31T23:59"),
)

TIME_GRAIN = "month"

APPEND_ROW_GROUP_BYTES = 16 << 20

PLAN_SCHEMA = T.StructType([
    T.StructField("endpoint_name", T.StringType()),
    T.StructField("geo_id", T.StringType()),
    T.StructField("geo_limit", T.StringType()),
    T.StructField("time_trunc", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])


def previous_month_window(as_of: dt.date) -> tuple[str, str]:
    """The calendar month before ``as_of``'s as a request window, from midnight to 23:59."""
    # Months counted from year 0; ``month`` is 0 for January.
    year, month = divmod(12 * as_of.year + as_of.month - 2, 12)
    days = calendar.monthrange(year, month + 1)[1]
    return f"{year}-{month + 1:02}-01T00:00", f"{year}-{month + 1:02}-{days}T23:59"


def run_windows(mode: str, as_of: dt.date | None = None, start: str | None = None,
                end: str | None = None) -> list[tuple[str, str]]:
    """The windows of a run: the backfill list, last month, or a given pair."""
    if mode == "backfill":
        return list(BACKFILL_WINDOWS)
    if mode == "monthly":
        return [previous_month_window(as_of or dt.date.today())]
    if mode == "custom":
        if not start or not end:
            raise ValueError("a custom run needs both a start and an end")
        return [(start, end)]
    raise ValueError(f"unknown mode {mode!r}")


def request_plan(regions: DataFrame, windows: Sequence[tuple[str, str]],
                 endpoints: Sequence[Endpoint] = ENDPOINTS,
                 time_trunc: str = TIME_GRAIN) -> DataFrame:
    """One request per endpoint, window and region; national endpoints get one with no region.

    Windows are a short list of literals, so each region row explodes them
    in place; no join is needed.
    """
    spark = regions.sparkSession
    window_array = F.array(*[F.struct(F.lit(s).alias("start_date"), F.lit(e).alias("end_date"))
                             for s, e in windows])
    frames = []
    for ep in endpoints:
        if ep.regional:
            base = regions.select(F.col("geo_id").cast("string").alias("geo_id"),
                                  F.col("geo_type").alias("geo_limit"))
        else:
            base = spark.range(1).select(F.lit(None).cast("string").alias("geo_id"),
                                         F.lit(None).cast("string").alias("geo_limit"))
        frames.append(base.select(
            F.lit(ep.name).alias("endpoint_name"), "geo_id", "geo_limit",
            F.lit(time_trunc).alias("time_trunc"),
            F.inline(window_array)))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.select(*PLAN_SCHEMA.fieldNames())


WINDOW = ["endpoint_name", "time_trunc", "start_date", "end_date"]


def pending_requests(plan: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Planned requests without a successful load of the same window, grain and region.

    Text compares exactly and a null region matches a null region.  Failed,
    empty-bodied and missing loads leave a request pending, and an
    overlapping but different window does not count.  Without any log yet,
    everything is pending.

    The plan is small and the logs grow, so each log is first reduced to the
    windows that the plan asks for.
    """
    pending = plan
    for log in logs.values():
        geo = F.col("geo_id") if "geo_id" in log.columns else F.lit(None).cast("string")
        loads = log.filter(is_successful_load()).select(*WINDOW, geo.alias("geo_id"))
        asked_for = lookup_semi(loads, plan, equal=WINDOW, null_safe=["geo_id"])
        pending = lookup_semi(pending, asked_for, equal=WINDOW, null_safe=["geo_id"], how="left_anti")
    return pending


# -- fetching -----------------------------------------------------------------------

@dataclass(frozen=True)
class RetryPolicy:
    """How a request is retried: statuses, attempts, waits and the pause after a success."""

    timeout_s: float = 30.0
    attempts: int = 3
    backoff_base_s: float = 5.0
    throttle_s: float = 2.5
    retry_statuses: frozenset = field(default_factory=lambda: frozenset({429, 500, 502, 503, 504}))

    def wait_before_retry(self, attempt: int) -> float:
        """Wait after failed attempt ``attempt`` (1-based): 5 s, then 10 s."""
        return self.backoff_base_s * (2 ** (attempt - 1))


class TransportTimeout(Exception):
    """The server did not answer in time."""


class TransportConnectionError(Exception):
    """No answer at all: refused or dropped connection."""


Transport = Callable[[dict], tuple[int, str]]
"""Sends one request (a dict with ``url`` and ``params``) and returns (status, body text).

Raises ``TransportTimeout`` or ``TransportConnectionError`` when nothing answered."""


def http_transport(timeout_s: float = 30.0) -> Transport:
    """A plain HTTPS GET transport from the standard library."""

    def send(request: dict) -> tuple[int, str]:
        query = urllib.parse.urlencode(request["params"])
        try:
            try:
                with urllib.request.urlopen(f"{request['url']}?{query}", timeout=timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException) as err:
            # Refused, reset and dropped connections, cut bodies and bad status lines.
            reason = getattr(err, "reason", err)
            kind = TransportTimeout if isinstance(reason, TimeoutError) else TransportConnectionError
            raise kind(f"{type(reason).__name__}: {reason}") from err

    return send


def fetch_one(request: dict, transport: Transport, policy: RetryPolicy,
              sleep: Callable[[float], None] = time.sleep) -> tuple[int | None, str | None, str | None, int]:
    """(status, error, body, calls) for one request, retrying as the policy says."""
    status: int | None = None
    error: str | None = None
    for attempt in range(1, policy.attempts + 1):
        try:
            status, text = transport(request)
        except TransportTimeout as err:
            status, error = None, f"timeout: {err}"
            if attempt < policy.attempts:
                sleep(policy.wait_before_retry(attempt))
                continue
            return status, error, None, attempt
        except TransportConnectionError as err:
            return None, f"connection error: {err}", None, attempt
        if 200 <= status <= 299:
            sleep(policy.throttle_s)
            try:
                body = json.dumps(json.loads(text), ensure_ascii=False)
            except ValueError:
                return status, "response is not JSON", None, attempt
            return status, None, body, attempt
        error = f"HTTP {status}: {text}"
        if status in policy.retry_statuses and attempt < policy.attempts:
            sleep(policy.wait_before_retry(attempt))
            continue
        return status, error, None, attempt
    return status, error, None, policy.attempts


FETCHED_SCHEMA = T.StructType([
    *PLAN_SCHEMA.fields,
    T.StructField("source_url", T.StringType()),
    T.StructField("http_status_code", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("calls", T.IntegerType()),
])


def fetch_responses(requests: DataFrame, transport: Transport, base_url: str,
                    policy: RetryPolicy = RetryPolicy(), concurrency: int = 4,
                    endpoints: Sequence[Endpoint] = ENDPOINTS,
                    sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every request and return its body, status and error.

    Requests are spread over ``concurrency`` partitions; each partition sends
    its requests one after another, so at most ``concurrency`` calls are in
    flight.  Extra request columns are passed to the transport unchanged.
    """
    ship_package(requests.sparkSession)
    paths = {ep.name: ep.path for ep in endpoints}
    base = base_url.rstrip("/")
    extra = [c for c in requests.columns if c not in PLAN_SCHEMA.fieldNames()]

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                params = {"start_date": rec["start_date"], "end_date": rec["end_date"],
                          "time_trunc": rec["time_trunc"]}
                if rec.get("geo_id") is not None:
                    params["geo_ids"] = rec["geo_id"]
                    params["geo_limit"] = rec["geo_limit"]
                url = f"{base}/{paths[rec['endpoint_name']]}"
                status, error, body, calls = fetch_one(
                    {"url": url, "params": params, **{c: rec.get(c) for c in extra}},
                    transport, policy, sleep)
                rows.append({**{c: rec[c] for c in PLAN_SCHEMA.fieldNames()},
                             "source_url": url, "http_status_code": status,
                             "error_message": error, "raw_json": body, "calls": calls})
            out = pd.DataFrame(rows, columns=FETCHED_SCHEMA.fieldNames())
            out["http_status_code"] = out["http_status_code"].astype("Int32")
            out["calls"] = out["calls"].astype("Int32")
            yield out

    return requests.repartition(concurrency).mapInPandas(fetch_batches, FETCHED_SCHEMA)


def bronze_rows(fetched: DataFrame, loaded_at: dt.datetime, log_name: str) -> DataFrame:
    """Fetched outcomes in a response log's envelope, each with a fresh UUID request id."""
    loaded = F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    df = fetched.select(
        F.expr("uuid()").alias("request_id"), loaded.alias("loaded_at"),
        F.split("source_url", r"\?").getItem(0).alias("source_url"),
        "endpoint_name", "geo_id", "time_trunc", "start_date", "end_date",
        "http_status_code", "error_message", "raw_json")
    return df.select(*schemas.RESPONSE_LOGS[log_name].fieldNames())


def bronze_append(fetched: DataFrame, log_root: str, loaded_at: dt.datetime,
                  endpoints: Sequence[Endpoint] = ENDPOINTS) -> dict[str, str]:
    """Append every outcome to its endpoint's log, one new folder per log and load.

    Each append is written in one committed step to a folder of its own
    (``<log_root>/<log>/load_date=<day>/batch=<id>``), so a retried task or a
    restarted run never leaves half an append behind.
    """
    written = {}
    batch = uuid.uuid4().hex[:12]
    for ep in endpoints:
        rows = bronze_rows(fetched.filter(F.col("endpoint_name") == ep.name), loaded_at,
                           ep.log_name)
        path = (f"{log_root.rstrip('/')}/{ep.log_name}/load_date={loaded_at:%Y-%m-%d}/"
                f"batch={batch}")
        # Small row groups let one large append be parsed by many tasks.
        storage.write_table(rows, path, options={"parquet.block.size": APPEND_ROW_GROUP_BYTES})
        written[ep.log_name] = path
    return written


def ingest_summary(bronze: DataFrame) -> DataFrame:
    """Requests stored, successes, failures and payload bytes per log and load date."""
    ok = F.coalesce(is_successful_load(), F.lit(False))
    return (bronze.groupBy("source_name", F.to_date("loaded_at").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(ok).alias("succeeded"),
                 F.count_if(~ok).alias("failed"),
                 F.sum(utf8_bytes("raw_json")).cast("bigint").alias("payload_bytes")))


@dataclass
class IngestionRun:
    """What one ingestion run did: where it wrote and how many requests it sent."""

    planned: int
    pending: int
    succeeded: int
    failed: int
    written: dict[str, str]


def ingest(spark: SparkSession, regions: DataFrame, logs: dict[str, DataFrame],
           log_root: str, work_dir: str, windows: Sequence[tuple[str, str]],
           transport: Transport, base_url: str, loaded_at: dt.datetime,
           policy: RetryPolicy = RetryPolicy(), concurrency: int = 4,
           sleep: Callable[[float], None] = time.sleep,
           prepare: Callable[[DataFrame], DataFrame] | None = None) -> IngestionRun:
    """Plan, skip what is loaded, fetch once, write the outcomes, append them to the logs.

    Fetch results are written before anything else reads them, so a
    recomputed plan never calls the API twice.  ``prepare`` may add columns to
    the pending requests that the transport reads.
    """
    plan = request_plan(regions, windows)
    todo = pending_requests(plan, logs)
    if prepare is not None:
        todo = prepare(todo)
    fetched_path = f"{work_dir.rstrip('/')}/fetched-{uuid.uuid4().hex[:12]}"
    storage.write_table(fetch_responses(todo, transport, base_url, policy, concurrency,
                                        sleep=sleep), fetched_path)
    fetched = spark.read.parquet(fetched_path)
    written = bronze_append(fetched, log_root, loaded_at)
    counts = fetched.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.coalesce(is_successful_load(), F.lit(False))).alias("ok")).first()
    return IngestionRun(planned=plan.count(), pending=counts["pending"], succeeded=counts["ok"],
                        failed=counts["pending"] - counts["ok"], written=written)


def read_logs(spark: SparkSession, roots: Sequence[str],
              names: Sequence[str] = ("balance_response", "generation_response",
                                      "market_response")) -> dict[str, DataFrame]:
    """Each response log as the union of its rows under several folders; logs stored nowhere are left out."""
    from gridlens.sources.bronze import Sources, read_stored_log

    logs: dict[str, DataFrame] = {}
    for name in names:
        for root in roots:
            try:
                stored = read_stored_log(spark, Sources.in_folder(root), name)
            except FileNotFoundError:
                continue
            logs[name] = logs[name].unionByName(stored) if name in logs else stored
    return logs


def ingest_until_complete(spark: SparkSession, regions: DataFrame,
                          log_roots: Sequence[str], log_root: str, work_dir: str,
                          windows: Sequence[tuple[str, str]], transport: Transport,
                          base_url: str, clock: Callable[[], dt.datetime],
                          max_rounds: int = 5, policy: RetryPolicy = RetryPolicy(),
                          concurrency: int = 4, sleep: Callable[[float], None] = time.sleep,
                          prepare: Callable[[DataFrame], DataFrame] | None = None
                          ) -> list[IngestionRun]:
    """Plan and fetch again until nothing is pending or ``max_rounds`` runs have happened.

    Every round re-reads the logs, appends to ``log_root`` included, so a
    request loaded in one round is skipped in the next.
    """
    runs: list[IngestionRun] = []
    for _ in range(max_rounds):
        logs = read_logs(spark, [*log_roots, log_root])
        run = ingest(spark, regions, logs, log_root, work_dir, windows, transport, base_url,
                     clock(), policy, concurrency, sleep, prepare)
        runs.append(run)
        if run.pending == 0 or run.failed == 0:
            break
    return runs
