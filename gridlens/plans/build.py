"""One warehouse build: every layer written in dependency order.

Each table is computed once per build, checked against its contract, written
to the build's folder and read back from there, so the JSON bodies are
parsed once however many tables read staging, and each later step starts
from a short plan over Parquet instead of the whole lineage.

A warehouse folder holds one folder per run, named for the run's ``as_of``.
Writes are published with a rename after Spark commits them.  A run that is
started again keeps every table that it already published and recomputes only
the rest; partial attempts are never read.  A later run starts from what the
earlier ones left: it stages new loads only, merges them into the measurement
tables, and continues the snapshot histories.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.history import ntz_literal
from gridlens.plans import (
    analytics, catalogs, declared_checks, dimensions, facts, incremental, marts, measurements, quality, snapshots, staging,
)
from gridlens.sources import schemas, storage
from gridlens.sources.bronze import Sources, read_stored_log, seed_load

DEFAULT_AS_OF = dt.datetime(2026, 2, 1)
"""Snapshot time used when a caller gives none: the first run after the bundled history."""

# Measurement and fact tables are partitioned by grain, so the marts, which
# read month rows only, skip the far larger day and hour rows at the scan.
_PARTITION = {
    "generation_measurements": ["time_trunc"],
    "balance_measurements": ["time_trunc"],
    "market_measurements": ["time_trunc"],
    "fct_generation": ["time_trunc"],
    "fct_balance": ["time_trunc"],
    "fct_market": ["time_trunc"],
}


def _as_of_tag(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%dT%H-%M-%S")


def _parse_tag(tag: str) -> dt.datetime:
    return dt.datetime.strptime(tag, "%Y-%m-%dT%H-%M-%S")


class WarehouseBuild:
    """One run of the warehouse in the folder ``target``.

    ``as_of`` identifies the run: the same moment resumes it, a later one
    continues from the runs before.  With ``loaded_before`` the run sees only
    responses stored before that moment; scheduled runs give their ``as_of``.
    """

    def __init__(self, spark: SparkSession, sources: Sources, target: str,
                 as_of: dt.datetime = DEFAULT_AS_OF,
                 calendar: tuple[dt.date, dt.date] = (dimensions.CALENDAR_START,
                                                      dimensions.CALENDAR_END),
                 enforce_contracts: bool = True,
                 loaded_before: dt.datetime | None = None):
        self.spark = spark
        self.loaded_before = loaded_before
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}
        self.sources = sources
        self.target = target.rstrip("/")
        self.as_of = as_of
        # Runs that see only loads up to their own moment let later runs stage the rest.
        kind = "run" if loaded_before == as_of else "full"
        self.run_folder = f"{self.target}/{kind}={_as_of_tag(as_of)}"
        self.calendar = calendar
        self.enforce_contracts = enforce_contracts
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def in_new_folder(cls, spark: SparkSession, source_dir: str, label: str = "build",
                      **kwargs) -> "WarehouseBuild":
        """A build over the inputs in ``source_dir``, writing to a fresh shared folder."""
        return cls(spark, Sources.in_folder(source_dir), storage.new_work_dir(spark, label),
                   **kwargs)

    # -- plumbing -------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.run_folder}/{name}"

    def earlier(self, name: str, kinds: Sequence[str] = ("run", "full")) -> list[tuple[str, str]]:
        """(run moment, path) of the table in each earlier run that finished it, oldest first."""
        found = []
        for folder in storage.list_children(self.spark, self.target):
            kind, _, tag = folder.rstrip("/").rsplit("/", 1)[-1].partition("=")
            if kind in kinds and tag < _as_of_tag(self.as_of) and storage.is_complete_table(
                    self.spark, f"{folder}/{name}"):
                found.append((tag, f"{folder}/{name}"))
        return sorted(found)

    def _lock(self, key: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault(key, threading.Lock())

    def run_steps(self, steps: Sequence[Callable[[], DataFrame]], threads: int = 4) -> None:
        """Run independent steps side by side; each table is still built only once.

        Spark runs jobs submitted from several threads at the same time, so
        small tables overlap instead of queueing.  A step waits for a table
        another step is building (tables depend on each other without cycles,
        so waiting always ends).
        """
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for future in [pool.submit(step) for step in steps]:
                future.result()

    def _inputs(self, *steps: Callable[[], DataFrame]) -> None:
        """Make sure the input tables of a step exist, building missing ones side by side."""
        missing = [s for s in steps if s.__name__ not in self._tables]
        if len(missing) > 1:
            self.run_steps(missing)

    def publish(self, name: str, compute: Callable[[], DataFrame],
                parts: Sequence[str] = ()) -> DataFrame:
        """Write ``compute()`` as table ``name`` unless already published; read it back.

        The table must have its declared columns, order and types as it comes;
        not-null columns are counted while it is written.  ``parts`` are paths
        of earlier runs whose rows belong to the table too.
        """
        with self._lock(name):
            if name in self._tables:
                return self._tables[name]
            schema = schemas.TABLE_SCHEMAS[name]
            path = self.path(name)
            if not storage.is_complete_table(self.spark, path):
                df = compute()
                if self.enforce_contracts:
                    quality.check_schema(df, schema, name)
                    storage.write_table(
                        df, path, partition_by=_PARTITION.get(name),
                        observe=quality.contract_observations(schema),
                        check_observed=lambda seen: quality.check_observed_contract(
                            seen, schema, name))
                else:
                    storage.write_table(df, path, partition_by=_PARTITION.get(name))
            self._tables[name] = self.spark.read.schema(schemas.nullable(schema)).parquet(
                *parts, path).select(*schema.fieldNames())
            return self._tables[name]

    def response_log(self, log_name: str) -> DataFrame:
        """A response log; with ``loaded_before`` only the rows stored before that moment."""
        log = read_stored_log(self.spark, self.sources, log_name)
        if self.loaded_before is not None:
            log = log.filter(F.col("loaded_at") < ntz_literal(self.loaded_before))
        return log

    # -- silver: staging and catalogs -----------------------------------
    def _staged(self, name: str, log_name: str, flatten: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """A staging table; loads that an earlier run staged are read from there, not parsed again."""
        earlier = self.earlier(name, kinds=("run",))

        def new_loads() -> DataFrame:
            log = self.response_log(log_name)
            if earlier:
                log = log.filter(F.col("loaded_at") >= ntz_literal(_parse_tag(earlier[-1][0])))
            return flatten(log)

        return self.publish(name, new_loads, parts=[path for _, path in earlier])

    def stg_generation(self) -> DataFrame:
        return self._staged("stg_generation", "generation_response", staging.stg_generation)

    def stg_balance(self) -> DataFrame:
        return self._staged("stg_balance", "balance_response", staging.stg_balance)

    def stg_market(self) -> DataFrame:
        return self._staged("stg_market", "market_response", staging.stg_market)

    def ref_energy_category(self) -> DataFrame:
        self._inputs(self.stg_balance, self.stg_generation)
        return self.publish("ref_energy_category", lambda: catalogs.ref_energy_category(
            self.stg_balance(), self.stg_generation()))

    def ref_technology(self) -> DataFrame:
        return self.publish("ref_technology", lambda: catalogs.ref_technology(
            self.stg_balance(), self.stg_generation(), self.ref_energy_category()))

    def ref_price_component(self) -> DataFrame:
        return self.publish("ref_price_component",
                            lambda: catalogs.ref_price_component(self.stg_market()))

    def ref_regions(self) -> DataFrame:
        return self.publish("ref_regions", lambda: catalogs.ref_regions(
            seed_load(self.spark, self.sources.regions)))

    # -- silver: measurements --------------------------------------------
    def _measured(self, name: str, key: str, staged: DataFrame,
                  measure: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """A measurement table: the last run's with new loads merged in, or all loads on the first run."""
        earlier = self.earlier(name)

        def compute() -> DataFrame:
            if not earlier:
                return measure(staged)
            schema = schemas.TABLE_SCHEMAS[name]
            target = storage.read_table(self.spark, earlier[-1][1], schemas.nullable(schema))

            def written(updates: DataFrame) -> DataFrame:
                path = storage.write_table(updates, self.path(f"updates/{name}"), reuse_complete=True)
                return storage.read_table(self.spark, path, schemas.nullable(schema))

            return incremental.merge_new_loads(target.select(*schema.fieldNames()), staged, measure,
                                               key, written).select(*schema.fieldNames())

        return self.publish(name, compute)

    def generation_measurements(self) -> DataFrame:
        self._inputs(self.stg_generation, self.ref_technology)
        return self._measured("generation_measurements", "generation_id", self.stg_generation(),
                              lambda staged: measurements.generation_measurements(
                                  staged, self.ref_technology()))

    def balance_measurements(self) -> DataFrame:
        self._inputs(self.ref_technology, self.ref_regions)
        return self._measured("balance_measurements", "balance_id", self.stg_balance(),
                              lambda staged: measurements.balance_measurements(
                                  staged, self.ref_technology(), self.ref_regions()))

    def market_measurements(self) -> DataFrame:
        return self._measured("market_measurements", "market_id", self.stg_market(),
                              lambda staged: measurements.market_measurements(
                                  staged, self.ref_price_component()))

    # -- silver: snapshot histories --------------------------------------
    def _snapshot(self, name: str, run: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """The history after this run's snapshot: a complete version per run, made once."""
        def compute() -> DataFrame:
            earlier = self.earlier(name)
            return run(storage.read_table(self.spark, earlier[-1][1], schemas.nullable(
                schemas.TABLE_SCHEMAS[name])) if earlier else None)

        return self.publish(name, compute)

    def technology_snapshot(self) -> DataFrame:
        return self._snapshot("technology_snapshot", lambda history: snapshots.technology_snapshot(
            self.ref_technology(), self.as_of, history))

    def price_component_snapshot(self) -> DataFrame:
        return self._snapshot(
            "price_component_snapshot", lambda history: snapshots.price_component_snapshot(
                self.ref_price_component(), self.as_of, history))

    # -- gold: dimensions ------------------------------------------------
    def dim_date(self) -> DataFrame:
        return self.publish("dim_date", lambda: dimensions.dim_date(self.spark, *self.calendar))

    def dim_region(self) -> DataFrame:
        return self.publish("dim_region", lambda: dimensions.dim_region(self.ref_regions()))

    def dim_technology(self) -> DataFrame:
        self._inputs(self.technology_snapshot, self.ref_energy_category)
        return self.publish("dim_technology", lambda: dimensions.dim_technology(
            self.technology_snapshot(), self.ref_energy_category()))

    def dim_price_component(self) -> DataFrame:
        return self.publish("dim_price_component", lambda: dimensions.dim_price_component(
            self.price_component_snapshot()))

    # -- gold: facts -----------------------------------------------------
    def fct_generation(self) -> DataFrame:
        self._inputs(self.generation_measurements, self.dim_technology)
        return self.publish("fct_generation", lambda: facts.fct_generation(
            self.generation_measurements(), self.dim_technology(), *self.calendar))

    def fct_balance(self) -> DataFrame:
        self._inputs(self.balance_measurements, self.dim_region, self.dim_technology)
        return self.publish("fct_balance", lambda: facts.fct_balance(
            self.balance_measurements(), self.dim_region(), self.dim_technology(),
            *self.calendar))

    def fct_market(self) -> DataFrame:
        self._inputs(self.market_measurements, self.dim_price_component)
        return self.publish("fct_market", lambda: facts.fct_market(
            self.market_measurements(), self.dim_price_component(), *self.calendar))

    # -- gold: marts -----------------------------------------------------
    def monthly_generation_mix(self) -> DataFrame:
        return self.publish("monthly_generation_mix", lambda: marts.monthly_generation_mix(
            self.fct_generation(), self.dim_technology()))

    def monthly_balance_region(self) -> DataFrame:
        return self.publish("monthly_balance_region", lambda: marts.monthly_balance_region(
            self.fct_balance(), self.dim_technology()))

    def monthly_renewable_vs_price(self) -> DataFrame:
        self._inputs(self.fct_generation, self.fct_market)
        return self.publish("monthly_renewable_vs_price",
                            lambda: marts.monthly_renewable_vs_price(
                                self.fct_generation(), self.fct_market(),
                                self.dim_technology(), self.dim_price_component()))

    # -- whole runs ------------------------------------------------------
    def build_silver(self) -> None:
        """Staging, catalogs, snapshot runs and the three measurement tables."""
        self.run_steps([self.stg_generation, self.stg_balance, self.stg_market,
                        self.ref_regions])
        self.run_steps([self.ref_technology, self.ref_price_component])
        self.run_steps([self.technology_snapshot, self.price_component_snapshot,
                        self.generation_measurements, self.balance_measurements,
                        self.market_measurements])

    def build_gold(self) -> None:
        """Dimensions, facts and marts, after the silver layer."""
        self.run_steps([self.dim_date, self.dim_region, self.dim_technology,
                        self.dim_price_component])
        self.run_steps([self.fct_generation, self.fct_balance, self.fct_market])
        self.run_steps([self.monthly_generation_mix, self.monthly_balance_region,
                        self.monthly_renewable_vs_price])

    def register_views(self) -> list[str]:
        """Expose every table published so far as a temporary view of the same name."""
        names = sorted(self._tables)
        for name in names:
            self._tables[name].createOrReplaceTempView(name)
        return names

    def failed_checks(self) -> DataFrame:
        """Run the declared checks on the tables published so far; failures are written beside them."""
        tables = {name: table for name, table in self._tables.items() if name in declared_checks.MODELS}
        path = storage.write_table(declared_checks.failed_checks(tables), self.path("failed_checks"), reuse_complete=True)
        return self.spark.read.parquet(path)

    def stored_table(self, name: str) -> DataFrame:
        """A table of this run with the columns and types that its files have, whatever its contract says."""
        stored, parts = self.spark.read.parquet(self.path(name)), _PARTITION.get(name, [])
        columns = [c for c in stored.columns if c not in parts]
        for part in parts:  # kept in folder names, and so read last
            columns.insert(schemas.TABLE_SCHEMAS[name].fieldNames().index(part), part)
        return stored.select(*columns)

    # -- reports ---------------------------------------------------------
    def logs(self) -> dict[str, DataFrame]:
        """The three response logs by table name."""
        return {name: self.response_log(name)
                for name in ("balance_response", "generation_response", "market_response")}

    def measurement_rejects(self) -> DataFrame:
        """Staged rows the measurement builds drop, written beside the measurements."""
        return self.publish("measurement_rejects", lambda: analytics.measurement_rejects(
            self.stg_generation(), self.stg_balance(), self.stg_market(), self.ref_technology(),
            self.ref_regions(), self.ref_price_component()))

    def quality_checks(self) -> tuple[list[tuple[str, str, str, DataFrame]],
                                      list[tuple[DataFrame, list[quality.RowCheck]]]]:
        """Every declared check over the published tables.

        Returns checks that need grouping or joins, as (name, model, severity,
        violating rows), and per table its row-level checks, which are counted
        together in one pass over that table.
        """
        from gridlens.operators import checks as c

        q = quality
        grains = q.TIME_GRAINS
        as_of = ntz_literal(self.as_of)
        keyed: list[tuple[str, str, str, DataFrame]] = []
        rows: list[tuple[DataFrame, list[q.RowCheck]]] = []

        logs = self.logs()
        for name, log in logs.items():
            required = q.ENVELOPE_REQUIRED + (["geo_id"] if "geo_id" in log.columns else [])
            body_missing = (F.col("error_message").isNull()
                            & F.col("http_status_code").between(200, 299)
                            & F.col("raw_json").isNull())
            rows.append((log, [(f"{name}.not_null.{col}", name, "error", F.col(col).isNull())
                               for col in required]
                         + [(f"{name}.not_null.raw_json", name, "error", body_missing),
                            (f"{name}.time_trunc_accepted", name, "warn",
                             q.not_in("time_trunc", grains))]))
            keyed.append((f"{name}.request_id_unique", name, "error",
                          c.check_unique(log, "request_id")))
        freshness = q.check_source_freshness(logs, self.as_of)
        keyed.append(("sources.freshness_error", "bronze", "error",
                      freshness.filter(F.col("status") == "error")))
        keyed.append(("sources.freshness_warn", "bronze", "warn",
                      freshness.filter(F.col("status") == "warn")))

        stg = {"stg_balance": (self.stg_balance(), "energy_group", q.BALANCE_GROUPS),
               "stg_generation": (self.stg_generation(), "energy_group", q.GENERATION_GROUPS),
               "stg_market": (self.stg_market(), "group_name", q.MARKET_GROUPS)}
        for name, (df, group_col, groups) in stg.items():
            rows.append((df, [
                (f"{name}.{group_col}_accepted", name, "warn", q.not_in(group_col, groups)),
                (f"{name}.time_trunc_accepted", name, "warn", q.not_in("time_trunc", grains)),
                (f"{name}.share_between", name, "warn", q.outside("source_percentage", 0, 1)),
            ]))
        keyed.append(("staging.grain_unique", "staging", "warn",
                      q.check_staging_grain_unique(*[v[0] for v in stg.values()])))

        keyed.append(("ref_regions.region_id_unique", "ref_regions", "error",
                      c.check_unique(self.ref_regions(), "region_id")))
        keyed.append(("ref_energy_category.id_unique", "ref_energy_category", "error",
                      c.check_unique(self.ref_energy_category(), "energy_category_id")))
        keyed.append(("ref_technology.id_unique", "ref_technology", "error",
                      c.check_unique(self.ref_technology(), "technology_id")))
        keyed.append(("ref_technology.category_relationship", "ref_technology", "error",
                      c.check_relationships(self.ref_technology(), "energy_category_id",
                                            self.ref_energy_category(), "energy_category_id")))

        meas = (self.generation_measurements(), self.balance_measurements(),
                self.market_measurements())
        for name, df, id_col in zip(
                ("generation_measurements", "balance_measurements", "market_measurements"),
                meas, ("generation_id", "balance_id", "market_id")):
            rows.append((df, [
                (f"{name}.time_trunc_accepted", name, "error", q.not_in("time_trunc", grains)),
                (f"{name}.no_future_dates", name, "error",
                 (F.col("measured_at") > as_of) | (F.col("loaded_at") > as_of)),
            ]))
            keyed.append((f"{name}.id_unique", name, "error", c.check_unique(df, id_col)))
        keyed.append(("measurements.unique_grain", "measurements", "error",
                      q.check_unique_grain(*meas)))
        keyed.append(("measurements.referential_integrity", "measurements", "error",
                      q.check_referential_integrity(
                          *meas, self.ref_technology(), self.ref_regions(),
                          self.ref_price_component())))
        keyed.append(("technology_snapshot.one_open_version", "technology_snapshot", "error",
                      q.open_version_conflicts(self.technology_snapshot(), "technology_id")))

        for name, df, share in (("fct_generation", self.fct_generation(), "generation_share"),
                                ("fct_balance", self.fct_balance(), "balance_share"),
                                ("fct_market", self.fct_market(), "market_share")):
            rows.append((df, [
                (f"{name}.share_between", name, "warn",
                 q.outside(share, 0, 1) | q.outside(f"{share}_pct", 0, 100)),
            ]))
        keyed.append(("facts.relationships", "facts", "error",
                      q.check_fact_relationships(
                          self.fct_generation(), self.fct_balance(), self.fct_market(),
                          self.dim_technology(), self.dim_region(), self.dim_price_component(),
                          self.dim_date())))
        for name, df, key in (
                ("dim_date", self.dim_date(), ["date_id"]),
                ("dim_region", self.dim_region(), ["region_id"]),
                ("dim_technology", self.dim_technology(), ["technology_id", "is_composite"]),
                ("monthly_generation_mix", self.monthly_generation_mix(),
                 ["month_start_date", "technology_id"]),
                ("monthly_balance_region", self.monthly_balance_region(),
                 ["month_start_date", "region_id", "technology_id"]),
                ("monthly_renewable_vs_price", self.monthly_renewable_vs_price(),
                 ["month_start_date"])):
            keyed.append((f"{name}.key_unique", name, "error",
                          c.check_unique_combination(df, key)))
        for name in declared_checks.MODELS:
            df = getattr(self, name)()
            rows.append((df, [(f"{name}.not_null.{col}", name, "error", F.col(col).isNull())
                              for col in declared_checks.required_columns(name, df.columns)]))
        for name, col, values, severity in declared_checks.ACCEPTED_VALUES:
            if col != "time_trunc" or name.startswith("fct_"):
                rows.append((getattr(self, name)(), [
                    (f"{name}.{col}_accepted", name, severity, q.not_in(col, values))]))
        # All row-level checks of a table are counted in one pass.
        together: dict[int, tuple[DataFrame, list[q.RowCheck]]] = {}
        for df, declared in rows:
            together.setdefault(id(df), (df, []))[1].extend(declared)
        return keyed, list(together.values())
