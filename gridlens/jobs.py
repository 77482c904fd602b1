"""Ready-to-run jobs over a folder of raw inputs.

Every function here takes a ``SparkSession`` and the folder holding the
response logs and the region seed (``<folder>/<table>.parquet``), runs one
job end to end and returns its result as a DataFrame.  Jobs that build
warehouse tables write them under a fresh folder inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans import (
    aliases, analytics, catalogs, compaction, declared_checks, ingest, levels, measurements, outlook, overlaps, prices, quality, snapshots, staging, totals,
    withdrawal,
)
from gridlens.plans.build import DEFAULT_AS_OF, WarehouseBuild
from gridlens.plans.marts import DAILY_MARKET_COMPONENT
from gridlens.sources import schemas, storage
from gridlens.sources.bronze import Sources, read_stored_log, seed_load
from gridlens.sources.bronze import bronze_scan as read_bronze
from gridlens.sources.monthly import MonthlyTable


def _build(spark: SparkSession, source_dir: str, label: str, **kwargs) -> WarehouseBuild:
    return WarehouseBuild.in_new_folder(spark, source_dir, label=label, **kwargs)


# -- silver -------------------------------------------------------------------

def stg_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation responses flattened to one typed row per technology series point."""
    return _build(spark, source_dir, "stg_generation").stg_generation()


def stg_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional balance responses flattened to one row per group, item and point."""
    return _build(spark, source_dir, "stg_balance").stg_balance()


def stg_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price-component responses flattened to one row per group, component and point."""
    return _build(spark, source_dir, "stg_market").stg_market()


def ref_energy_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy groups of the balance and generation feeds, keyed, with a renewable flag."""
    return _build(spark, source_dir, "ref_energy_category").ref_energy_category()


def ref_technology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technologies: one row per name, group and composite flag with the smallest source id."""
    return _build(spark, source_dir, "ref_technology").ref_technology()


def ref_price_component(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct price components keyed on name and group."""
    return _build(spark, source_dir, "ref_price_component").ref_price_component()


def ref_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region catalog from the seed."""
    return _build(spark, source_dir, "ref_regions").ref_regions()


def generation_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest value of each generation series point, rebuilt in full."""
    return _build(spark, source_dir, "generation_measurements").generation_measurements()


def balance_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest value of each regional balance point, rebuilt in full."""
    return _build(spark, source_dir, "balance_measurements").balance_measurements()


def market_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest price of each component point, rebuilt in full."""
    return _build(spark, source_dir, "market_measurements").market_measurements()


def technology_snapshot(spark: SparkSession, source_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One snapshot run of the technology catalog onto an empty history."""
    return _build(spark, source_dir, "technology_snapshot", as_of=as_of).technology_snapshot()


def price_component_snapshot(spark: SparkSession, source_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One snapshot run of the price-component catalog onto an empty history."""
    return _build(spark, source_dir, "price_component_snapshot",
                  as_of=as_of).price_component_snapshot()


# -- gold ---------------------------------------------------------------------

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily calendar dimension."""
    return _build(spark, source_dir, "dim_date").dim_date()


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension."""
    return _build(spark, source_dir, "dim_region").dim_region()


def dim_technology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open technology versions with category name and renewable flag."""
    return _build(spark, source_dir, "dim_technology").dim_technology()


def dim_price_component(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open price-component versions."""
    return _build(spark, source_dir, "dim_price_component").dim_price_component()


def fct_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation fact with date keys and the source's share."""
    return _build(spark, source_dir, "fct_generation").fct_generation()


def fct_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional balance fact with date keys and the source's share."""
    return _build(spark, source_dir, "fct_balance").fct_balance()


def fct_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market price fact with date keys and the source's share."""
    return _build(spark, source_dir, "fct_market").fct_market()


def monthly_generation_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy per month and technology with the month's total and each share."""
    return _build(spark, source_dir, "monthly_generation_mix").monthly_generation_mix()


def monthly_balance_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance per month, region and technology with shares within month and region."""
    return _build(spark, source_dir, "monthly_balance_region").monthly_balance_region()


def monthly_renewable_vs_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly renewable share beside the mean daily-market price, with changes."""
    return _build(spark, source_dir, "monthly_renewable_vs_price").monthly_renewable_vs_price()


def build_generation_mix_from_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the raw logs, build, write and check every table the generation mix needs; return the mart."""
    build = _build(spark, source_dir, "generation_mix_run")
    build.run_steps([build.stg_generation, build.stg_balance, build.dim_date])
    build.run_steps([build.technology_snapshot, build.generation_measurements])
    build.run_steps([build.dim_technology, build.fct_generation])
    mart = build.monthly_generation_mix()
    build.failed_checks()
    return mart


def build_balance_region_from_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the raw logs and the seed, build the regional balance chain; return its mart."""
    build = _build(spark, source_dir, "balance_region_run")
    build.run_steps([build.stg_balance, build.stg_generation, build.ref_regions,
                     build.dim_date])
    build.run_steps([build.technology_snapshot, build.balance_measurements,
                     build.dim_region])
    build.run_steps([build.dim_technology, build.fct_balance])
    return build.monthly_balance_region()


def build_renewable_vs_price_from_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """From all three logs, build both fact chains; return the renewables-versus-price mart."""
    build = _build(spark, source_dir, "renewable_vs_price_run")
    build.run_steps([build.stg_market, build.stg_generation, build.stg_balance,
                     build.dim_date])
    build.run_steps([build.price_component_snapshot, build.market_measurements,
                     build.technology_snapshot, build.generation_measurements])
    build.run_steps([build.dim_price_component, build.dim_technology])
    build.run_steps([build.fct_market, build.fct_generation])
    return build.monthly_renewable_vs_price()



# -- reports --------------------------------------------------------------------

def measurement_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows dropped by the measurement builds, with the lookup that failed."""
    build = _build(spark, source_dir, "measurement_rejects")
    build.run_steps([build.stg_generation, build.stg_balance, build.stg_market,
                     build.ref_regions])
    return build.measurement_rejects()


def technology_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technology keys held by several catalog rows (one name and group, several flags)."""
    return analytics.technology_key_conflicts(
        _build(spark, source_dir, "technology_key_conflicts").ref_technology())


def component_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source component ids seen under more than one name or group."""
    return analytics.component_renames(
        _build(spark, source_dir, "component_renames").ref_price_component())


def value_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation points whose value differs between loads."""
    return analytics.value_revisions(_build(spark, source_dir, "value_revisions").stg_generation())


def region_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions and months of the backfill span with no month-grain balance measurement."""
    build = _build(spark, source_dir, "region_coverage_gaps")
    return analytics.region_coverage_gaps(build.balance_measurements(), build.ref_regions())


def generation_balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """National monthly generation against the balance summed over whole systems."""
    build = _build(spark, source_dir, "reconciliation")
    return analytics.generation_balance_reconciliation(
        build.monthly_generation_mix(), build.monthly_balance_region(), build.ref_regions())


def failed_request_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request windows that never loaded successfully, with attempts and the latest failure."""
    return analytics.failed_request_report(_build(spark, source_dir, "failed_requests").logs())


def approx_distinct_points_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct staged points per feed and measured month."""
    build = _build(spark, source_dir, "distinct_points")
    return analytics.approx_distinct_points_by_month(
        build.stg_balance(), build.stg_generation(), build.stg_market())


def approx_price_quantiles_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of the hourly daily-market price per month."""
    build = _build(spark, source_dir, "price_quantiles")
    # Component and grain are part of a price's key, so other prices can be left out before the latest ones are found.
    hourly = build.stg_market().filter(
        (F.col("time_trunc") == "hour") & (F.lower("component_name") == DAILY_MARKET_COMPONENT))
    return analytics.approx_price_quantiles_by_month(
        measurements.market_measurements(hourly, build.ref_price_component()), build.ref_price_component())


def renewable_price_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line fit of the monthly daily-market price on the renewable share."""
    return analytics.renewable_price_fit(
        _build(spark, source_dir, "price_fit").monthly_renewable_vs_price())


def technology_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 technology history as if a snapshot had run after every load month."""
    build = _build(spark, source_dir, "technology_history")
    return snapshots.technology_history_replay(build.stg_balance(), build.stg_generation())


def price_component_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 price-component history as if a snapshot had run after every load month."""
    build = _build(spark, source_dir, "component_history")
    return snapshots.price_component_history_replay(build.stg_market())


def regional_renewable_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions ranked each month by the renewable share of their own generation."""
    build = _build(spark, source_dir, "renewable_ranking")
    return analytics.regional_renewable_ranking(build.monthly_balance_region(), build.dim_technology(), build.dim_region())


def fct_generation_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation facts with the stored technology version that was valid when they were measured."""
    build = _build(spark, source_dir, "as_of_version")
    return analytics.fct_generation_as_of_version(
        build.generation_measurements(), spark.read.parquet(f"{source_dir}/technology_history.parquet"))


def source_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals reported by the source beside the sum of their parts, response by response."""
    logs = {name: compaction.without_replayed_copies(log)
            for name, log in _build(spark, source_dir, "source_totals").logs().items()}
    return analytics.source_total_reconciliation(
        staging.stg_generation(logs["generation_response"]), staging.stg_balance(logs["balance_response"]),
        staging.stg_market(logs["market_response"]))


def late_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points whose kept value arrived over a year late and differs from the first value."""
    build = _build(spark, source_dir, "late_corrections")
    build.run_steps([build.stg_generation, build.stg_balance, build.stg_market,
                     build.ref_regions])
    return analytics.late_corrections(
        build.stg_generation(), build.stg_balance(), build.stg_market(), build.ref_technology(),
        build.ref_regions(), build.ref_price_component())



def late_correction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late corrections per feed and month of loading, with the median delay in days."""
    return analytics.late_correction_summary(late_corrections(spark, source_dir))


def generation_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly generation per technology beside the same month of the previous year."""
    mix = _build(spark, source_dir, "generation_yoy").monthly_generation_mix()
    return analytics.generation_year_over_year(mix)

def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average hourly demand per whole electrical system, demand item and month."""
    build = _build(spark, source_dir, "demand_profile")
    build.run_steps([build.fct_balance, build.dim_region])
    return analytics.hourly_demand_profile(build.fct_balance(), build.dim_technology(),
                                           build.dim_region())


def monthly_price_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly price per component beside the month's final price and its share."""
    build = _build(spark, source_dir, "price_breakdown")
    return analytics.monthly_price_breakdown(build.fct_market(), build.dim_price_component())


# -- bronze ---------------------------------------------------------------------

def bronze_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three response logs read with their declared envelope as one table."""
    return read_bronze(spark, Sources.in_folder(source_dir))


def ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests stored, successes, failures and payload bytes per log and load date."""
    return ingest.ingest_summary(read_bronze(spark, Sources.in_folder(source_dir)))


def technology_alias_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technology names and source ids that denote one technology, following shared names and ids."""
    build = _build(spark, source_dir, "technology_aliases")
    build.run_steps([build.stg_balance, build.stg_generation])
    return aliases.technology_alias_groups(build.stg_balance(), build.stg_generation())


def price_at_measurement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional balance points valued at the latest daily-market price at or before their time."""
    build = _build(spark, source_dir, "price_at_measurement")
    build.run_steps([build.balance_measurements, build.market_measurements])
    return prices.price_at_measurement(build.balance_measurements(), build.market_measurements(), build.ref_price_component())


def technology_capture_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price each technology earned on the daily market, per year and time grain."""
    build = _build(spark, source_dir, "capture_price")
    build.run_steps([build.generation_measurements, build.market_measurements, build.dim_technology])
    return prices.technology_capture_price(build.generation_measurements(), build.dim_technology(), build.market_measurements(),
                                           build.ref_price_component())


def price_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary of the hourly daily-market prices per month; quantiles of longer periods come from the summaries."""
    build = _build(spark, source_dir, "price_sketches")
    hourly = analytics.daily_market_prices(build.market_measurements(), build.ref_price_component(), "hour")
    summaries = prices.PriceSummaries(spark, f"{build.target}/price_summaries")
    summaries.refresh(hourly)
    return summaries.quantiles()


def overlapping_request_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored request windows that overlap and disagree about shared points, to decide what to fetch again."""
    build = _build(spark, source_dir, "overlapping_windows")
    build.run_steps([build.stg_balance, build.stg_generation, build.stg_market])
    logs = build.logs()
    points = [overlaps.window_points(staged, logs[f"{feed}_response"], feed) for feed, staged in
              (("balance", build.stg_balance()), ("generation", build.stg_generation()), ("market", build.stg_market()))]
    return overlaps.overlapping_request_windows(reduce(DataFrame.unionByName, points))


def energy_totals_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation totals at every level of month, electrical system and energy category."""
    build = _build(spark, source_dir, "energy_totals")
    return totals.energy_totals_cube(build.monthly_balance_region(), build.dim_region(), build.dim_technology())


def series_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of constant level in every monthly energy and price series."""
    build = _build(spark, source_dir, "level_shifts")
    build.run_steps([build.generation_measurements, build.balance_measurements, build.market_measurements])
    return levels.series_level_shifts(build.generation_measurements(), build.balance_measurements(), build.market_measurements())


def renewable_share_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the published renewable share of each month moved as later loads corrected it."""
    build = _build(spark, source_dir, "share_vintages")
    return outlook.renewable_share_vintages(build.stg_generation(), build.ref_technology(), build.dim_technology())


def monthly_generation_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next twelve months of each technology's generation, and the same forecast for the last known year."""
    return outlook.monthly_generation_forecast(_build(spark, source_dir, "generation_forecast").monthly_generation_mix())


# -- checks -----------------------------------------------------------------------

def check_source_freshness(spark: SparkSession, source_dir: str,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of each response log's newest load against the 24 h and 48 h limits."""
    return quality.check_source_freshness(_build(spark, source_dir, "freshness").logs(), as_of)


def check_bronze_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Response-log rows missing a required envelope value or a body on a 2xx answer."""
    return quality.check_bronze_not_null(_build(spark, source_dir, "bronze_not_null").logs())


def check_request_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request ids stored more than once in a response log."""
    return quality.check_request_id_unique(_build(spark, source_dir, "request_ids").logs())


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged groups and grains outside their accepted lists."""
    build = _build(spark, source_dir, "accepted_values")
    return quality.check_accepted_values(build.stg_balance(), build.stg_generation(),
                                         build.stg_market())


def check_staging_grain_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points repeated within one response."""
    build = _build(spark, source_dir, "staging_grain")
    return quality.check_staging_grain_unique(build.stg_balance(), build.stg_generation(),
                                              build.stg_market())


def check_unique_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated grains in the three measurement tables."""
    build = _build(spark, source_dir, "unique_grain")
    return quality.check_unique_grain(build.generation_measurements(),
                                      build.balance_measurements(), build.market_measurements())


def check_no_future_dates(spark: SparkSession, source_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Measurement rows measured or loaded after the given moment."""
    build = _build(spark, source_dir, "future_dates")
    return quality.check_no_future_dates(build.generation_measurements(),
                                         build.balance_measurements(),
                                         build.market_measurements(), as_of)


def check_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurement rows whose catalog key is missing, null keys included."""
    build = _build(spark, source_dir, "referential_integrity")
    return quality.check_referential_integrity(
        build.generation_measurements(), build.balance_measurements(),
        build.market_measurements(), build.ref_technology(), build.ref_regions(),
        build.ref_price_component())


def check_fact_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys with no dimension row."""
    build = _build(spark, source_dir, "fact_relationships")
    return quality.check_fact_relationships(
        build.fct_generation(), build.fct_balance(), build.fct_market(), build.dim_technology(),
        build.dim_region(), build.dim_price_component(), build.dim_date())


def check_share_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose share lies outside 0-1 or whose percent lies outside 0-100."""
    build = _build(spark, source_dir, "share_between")
    return quality.check_share_between(build.fct_balance(), build.fct_generation(),
                                       build.fct_market())


def check_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published table against its contract: one row per broken rule (none on a clean build)."""
    build = _build(spark, source_dir, "contracts", enforce_contracts=False)
    build.build_silver()
    build.build_gold()
    names = [n for n in schemas.TABLE_SCHEMAS if n != "measurement_rejects"]
    return quality.contract_report(spark, {n: build.stored_table(n) for n in names},
                                   schemas.TABLE_SCHEMAS)


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check with its failure count and pass, warn or error status."""
    build = _build(spark, source_dir, "quality")
    build.build_silver()
    build.build_gold()
    return quality.quality_report(spark, *build.quality_checks())


def build_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed, staging, catalogs, snapshots, measurements, dimensions, facts, marts, then checks."""
    build = _build(spark, source_dir, "all_layers")
    build.build_silver()
    build.measurement_rejects()
    build.build_gold()
    return quality.quality_report(spark, *build.quality_checks())


def _all_models(build: WarehouseBuild) -> dict[str, DataFrame]:
    build.build_silver()
    build.build_gold()
    return {name: getattr(build, name)() for name in declared_checks.MODELS}


def check_model_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in every required column of every published table, clean columns included."""
    return declared_checks.check_model_not_null(
        _all_models(_build(spark, source_dir, "model_nulls", enforce_contracts=False)))


def check_model_keys_and_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys and unlisted values in catalogs, histories, dimensions, facts and marts."""
    build = _build(spark, source_dir, "model_keys")
    return declared_checks.check_model_keys_and_values(_all_models(build) | {
        "technology_history_replay": snapshots.technology_history_replay(build.stg_balance(), build.stg_generation()),
        "price_component_history_replay": snapshots.price_component_history_replay(build.stg_market())})


# -- log maintenance ----------------------------------------------------------------

WITHDRAWN = (dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1))
"""Loads stored from the first up to the second moment are withdrawn unless a caller names others."""


def measurement_feeds(build: WarehouseBuild, start: dt.datetime, end: dt.datetime) -> list[withdrawal.Feed]:
    """The three measurement tables of a build, with the catalogs that remain without the loads of a period."""
    build.run_steps([build.stg_balance, build.stg_generation, build.stg_market, build.ref_regions])
    build.run_steps([build.ref_technology, build.ref_price_component])
    left = ~withdrawal.loaded_between(start, end)
    balance, generation, market = (df.filter(left) for df in (build.stg_balance(), build.stg_generation(), build.stg_market()))
    folder = storage.new_work_dir(build.spark, "remaining_catalogs")

    def stored(name: str, catalog: DataFrame) -> DataFrame:
        """``catalog`` as a table: several steps read it, and each would derive it from all staged rows again."""
        return storage.read_table(build.spark, storage.write_table(catalog, f"{folder}/{name}"), catalog.schema)

    technologies = stored("technologies", catalogs.ref_technology(balance, generation, stored(
        "categories", catalogs.ref_energy_category(balance, generation))))
    components = stored("components", catalogs.ref_price_component(market))
    other_technologies = stored("other_technologies", withdrawal.changed_entries(build.ref_technology(), technologies, "technology_id"))
    other_components = stored("other_components", withdrawal.changed_entries(build.ref_price_component(), components, "component_id"))
    return [
        withdrawal.Feed("generation", "generation_id", "value_mwh", "technology_id", build.stg_generation(),
                        lambda rows: measurements.generation_measurements(rows, technologies),
                        lambda rows: measurements.generation_candidates(rows, technologies), other_technologies),
        withdrawal.Feed("balance", "balance_id", "value_mwh", "technology_id", build.stg_balance(),
                        lambda rows: measurements.balance_measurements(rows, technologies, build.ref_regions()),
                        lambda rows: measurements.balance_candidates(rows, technologies, build.ref_regions()), other_technologies),
        withdrawal.Feed("market", "market_id", "value_eur_mwh", "component_id", build.stg_market(),
                        lambda rows: measurements.market_measurements(rows, components),
                        lambda rows: measurements.market_candidates(rows, components), other_components),
    ]


def withdraw_loads(spark: SparkSession, source_dir: str, start: dt.datetime = WITHDRAWN[0], end: dt.datetime = WITHDRAWN[1]) -> DataFrame:
    """Take the loads of a period back from the three measurement tables; returns every row that changed."""
    build = _build(spark, source_dir, "withdraw_loads")
    feeds = measurement_feeds(build, start, end)
    build.run_steps([build.generation_measurements, build.balance_measurements, build.market_measurements])
    changes = []
    for feed in feeds:
        name = f"{feed.name}_measurements"
        table = MonthlyTable(spark, f"{build.target}/repaired/{name}", schemas.TABLE_SCHEMAS[name])
        table.replace_months(getattr(build, name)())
        changes.append(withdrawal.withdraw_loads(feed, table, start, end, f"{build.target}/withdrawal"))
    return reduce(DataFrame.unionByName, changes)


def compact_response_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the response logs into few files per load month without replayed copies; report both sizes."""
    target = storage.new_work_dir(spark, "compacted_logs")
    reports = [compaction.compact_log(log, name, f"{target}/{name}.parquet")
               for name, log in _build(spark, source_dir, "compaction").logs().items()]
    return reduce(DataFrame.unionByName, reports)


# -- ingestion planning -------------------------------------------------------------

def request_plan(spark: SparkSession, source_dir: str, mode: str = "backfill",
                 as_of: dt.date | None = None, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Requests an ingestion run makes: one per endpoint, window and region."""
    sources = Sources.in_folder(source_dir)
    return ingest.request_plan(seed_load(spark, sources.regions),
                               ingest.run_windows(mode, as_of, start, end))


def pending_requests(spark: SparkSession, source_dir: str, mode: str = "backfill",
                     as_of: dt.date | None = None, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Planned requests that still need fetching: no successful load of the same window."""
    sources = Sources.in_folder(source_dir)
    plan = ingest.request_plan(seed_load(spark, sources.regions),
                               ingest.run_windows(mode, as_of, start, end))
    logs = {name: read_stored_log(spark, sources, name)
            for name in ("balance_response", "generation_response", "market_response")}
    return ingest.pending_requests(plan, logs)


def run_ingestion(spark: SparkSession, source_dir: str, base_url: str, mode: str = "backfill",
                  as_of: dt.date | None = None, start: str | None = None, end: str | None = None,
                  transport: ingest.Transport | None = None) -> ingest.IngestionRun:
    """Fetch what a run of ``mode`` still misses and append every outcome to the logs in ``source_dir``.

    ``mode`` is ``backfill``, ``monthly`` (the month before ``as_of``) or
    ``custom`` (``start`` and ``end`` as text).  The folder needs the region
    seed; logs may not exist yet.  Requests go over HTTPS unless another
    transport is given.
    """
    regions = seed_load(spark, Sources.in_folder(source_dir).regions)
    return ingest.ingest(spark, regions, ingest.read_logs(spark, [source_dir]), source_dir,
                         storage.new_work_dir(spark, f"ingest_{mode}"), ingest.run_windows(mode, as_of, start, end),
                         transport or ingest.http_transport(), base_url, dt.datetime.now())


# -- incremental refresh ---------------------------------------------------------

DEFAULT_CUTOFF = dt.datetime(2025, 1, 1)
"""Load time that splits the first (full) run from the second (incremental) one."""


def _two_runs(spark: SparkSession, source_dir: str, label: str, cutoff: dt.datetime) -> WarehouseBuild:
    """The second of two runs on one new warehouse; the first saw only loads before ``cutoff``.

    Tables are built on demand, so the first run builds ``label`` only.
    """
    target = storage.new_work_dir(spark, label)
    sources = Sources.in_folder(source_dir)
    getattr(WarehouseBuild(spark, sources, target, as_of=cutoff, loaded_before=cutoff), label)()
    return WarehouseBuild(spark, sources, target)


def incremental_generation_refresh(spark: SparkSession, source_dir: str,
                                   cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Full build from loads before ``cutoff``, then merge everything loaded since its mark."""
    return _two_runs(spark, source_dir, "generation_measurements", cutoff).generation_measurements()


def incremental_balance_refresh(spark: SparkSession, source_dir: str,
                                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """As the generation refresh, for the regional balance table."""
    return _two_runs(spark, source_dir, "balance_measurements", cutoff).balance_measurements()


def incremental_market_refresh(spark: SparkSession, source_dir: str,
                               cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """As the generation refresh, for the price table."""
    return _two_runs(spark, source_dir, "market_measurements", cutoff).market_measurements()


def scheduled_warehouse_runs(spark: SparkSession, source_dir: str,
                             runs: tuple[dt.datetime, ...] = (DEFAULT_CUTOFF, DEFAULT_AS_OF)) -> DataFrame:
    """The scheduled job at each of ``runs`` on one warehouse; returns the last renewables-versus-price mart.

    Every run sees the loads stored before its own moment, merges the new ones,
    continues the snapshots and rebuilds dimensions, facts and marts.
    """
    target = storage.new_work_dir(spark, "scheduled_runs")
    for as_of in runs:
        run = WarehouseBuild(spark, Sources.in_folder(source_dir), target, as_of=as_of, loaded_before=as_of)
        run.build_silver()
        run.build_gold()
    return run.monthly_renewable_vs_price()


# -- streams ------------------------------------------------------------------------

def _stream_measurements(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    from gridlens.streaming.measurements import MeasurementStream, start_measurement_stream

    sources = Sources.in_folder(source_dir)
    root = storage.new_work_dir(spark, f"stream_{feed}")
    regions = None
    if feed == "balance":
        from gridlens.plans.catalogs import ref_regions
        regions = ref_regions(seed_load(spark, sources.regions))
    paths = {n: sources.stream_path(n) for n in
             ("balance_response", "generation_response", "market_response")}
    start_measurement_stream(spark, feed, paths, root, f"{root}/_checkpoint",
                             regions=regions).awaitTermination()
    return MeasurementStream(spark, feed, root, regions).current()


def stream_generation_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation measurements kept current from the streamed response logs."""
    return _stream_measurements(spark, source_dir, "generation")


def stream_balance_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional balance measurements kept current from the streamed response logs."""
    return _stream_measurements(spark, source_dir, "balance")


def stream_market_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price measurements kept current from the streamed market log."""
    return _stream_measurements(spark, source_dir, "market")


def stream_bronze_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable response rows of all three logs, routed to a quarantine table as they arrive."""
    from gridlens.streaming.monitoring import start_quarantine_stream

    sources = Sources.in_folder(source_dir)
    root = storage.new_work_dir(spark, "quarantine")
    paths = {n: sources.stream_path(n) for n in
             ("balance_response", "generation_response", "market_response")}
    start_quarantine_stream(spark, paths, f"{root}/table", f"{root}/_checkpoint"
                            ).awaitTermination()
    return spark.read.schema(
        "source_name string, request_id string, loaded_at timestamp_ntz, "
        "http_status_code int, error_message string, reason string").parquet(f"{root}/table")


def stream_load_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, failures and payload bytes per log and hour of loading, kept current."""
    from gridlens.streaming.measurements import latest_version
    from gridlens.streaming.monitoring import start_load_monitor
    from pyspark.sql import types as T

    sources = Sources.in_folder(source_dir)
    root = storage.new_work_dir(spark, "load_monitor")
    paths = {n: sources.stream_path(n) for n in
             ("balance_response", "generation_response", "market_response")}
    start_load_monitor(spark, paths, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    schema = T.StructType([T.StructField("source_name", T.StringType()),
                           T.StructField("window_start", T.TimestampNTZType()),
                           T.StructField("requests", T.LongType()),
                           T.StructField("failed", T.LongType()),
                           T.StructField("payload_bytes", T.LongType())])
    return latest_version(spark, f"{root}/table", schema)


def stream_missing_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of each series that had not arrived by the scheduled run, reported as responses stream in."""
    from gridlens.streaming.measurements import latest_version
    from gridlens.streaming.missing import REPORT, start_missing_points_stream

    sources = Sources.in_folder(source_dir)
    root = storage.new_work_dir(spark, "missing_points")
    paths = {n: sources.stream_path(n) for n in schemas.RESPONSE_LOGS}
    start_missing_points_stream(spark, paths, f"{root}/report", f"{root}/_checkpoint").awaitTermination()
    return latest_version(spark, f"{root}/report", REPORT)


def event_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each user's events, kept current while events stream in, late ones included."""
    from gridlens.streaming.sessions import EventSessions

    stored = f"{source_dir.rstrip('/')}/events.parquet"
    # A stream wants a folder or a glob; this one matches the table alone.
    events = spark.readStream.schema(spark.read.parquet(stored).schema).parquet(f"{stored[:-1]}[{stored[-1]}]")
    root = storage.new_work_dir(spark, "event_sessions")
    sessions = EventSessions(spark, root)
    sessions.start(events, f"{root}/_checkpoint").awaitTermination()
    return sessions.current()
