"""Data checks over every layer, and the contract guard on every table write.

Each ``check_*`` returns the violating rows as a DataFrame (no rows is a
pass).  ``run_quality_checks`` runs them all and reduces them to one small
report: only the counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators import checks
from gridlens.operators.history import ntz_literal
from gridlens.operators.joins import lookup_semi


class ContractError(ValueError):
    """A table about to be published breaks its declared contract."""


def contract_violations(df: DataFrame, schema: T.StructType) -> list[tuple[str, str]]:
    """(column, problem) pairs: wrong names, order or types, or nulls in required columns."""
    problems: list[tuple[str, str]] = []
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    declared = [(f.name, f.dataType) for f in schema.fields]
    if [n for n, _ in actual] != [n for n, _ in declared]:
        problems.append(("*", f"columns {[n for n, _ in actual]} differ from "
                              f"{[n for n, _ in declared]}"))
    types = dict(actual)
    for name, dtype in declared:
        if name in types and types[name] != dtype:
            problems.append((name, f"type {types[name].simpleString()} is not "
                                   f"{dtype.simpleString()}"))
    required = [f.name for f in schema.fields if not f.nullable and f.name in types]
    if required:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        for c in required:
            if counts[c]:
                problems.append((c, f"{counts[c]} null values in a not-null column"))
    return problems


def contract_observations(schema: T.StructType) -> dict[str, "F.Column"]:
    """Null counts of the contract's not-null columns, computed while a table is written."""
    return {f"nulls_{f.name}": F.count_if(F.col(f.name).isNull())
            for f in schema.fields if not f.nullable}


def check_observed_contract(observed: dict, schema: T.StructType, name: str = "table") -> None:
    """Raise when the observed write saw nulls in a not-null column."""
    problems = [(k[len("nulls_"):], f"{v} null values in a not-null column")
                for k, v in observed.items() if k.startswith("nulls_") and v]
    if problems:
        raise ContractError(f"{name} breaks its contract: {problems}")


def check_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> None:
    """Raise unless ``df`` has the contract's column names, order and types."""
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    declared = [(f.name, f.dataType) for f in schema.fields]
    if actual != declared:
        raise ContractError(f"{name} breaks its contract: columns {actual} are not {declared}")


def check_contract(df: DataFrame, schema: T.StructType, name: str = "table") -> None:
    """Raise unless ``df`` has the contract's column names, order, types and not-nulls."""
    problems = contract_violations(df, schema)
    if problems:
        raise ContractError(f"{name} breaks its contract: {problems}")


CONTRACT_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("problem", T.StringType()),
])


def contract_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                    contracts: Mapping[str, T.StructType]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        for col, problem in contract_violations(df, contracts[name]):
            rows.append((name, col, problem))
    return spark.createDataFrame(rows, CONTRACT_REPORT)


# -- response logs ----------------------------------------------------------

ENVELOPE_REQUIRED = ["request_id", "loaded_at", "source_url", "endpoint_name", "time_trunc",
                     "start_date", "end_date"]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def check_source_freshness(logs: Mapping[str, DataFrame], as_of: dt.datetime | str,
                           warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age in hours of each log's newest load (failed loads count) and its status."""
    frames = [df.agg(F.max("loaded_at").alias("max_loaded_at"))
              .withColumn("source_name", F.lit(name)) for name, df in logs.items()]
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ntz_literal(as_of)) / 3.6e9
    return _union_all(frames).select(
        "source_name", "max_loaded_at", age.cast("double").alias("age_hours")).withColumn(
        "status",
        F.when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))


def check_bronze_not_null(logs: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stored row and missing required column.

    A body is required only on an error-free 2xx answer.  Each log is read
    once: the missing columns of a row are gathered into an array and exploded.
    """
    frames = []
    for name, df in logs.items():
        required = ENVELOPE_REQUIRED + (["geo_id"] if "geo_id" in df.columns else [])
        missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
        body_needed = (F.col("error_message").isNull()
                       & F.col("http_status_code").between(200, 299)
                       & F.col("raw_json").isNull())
        missing.append(F.when(F.coalesce(body_needed, F.lit(False)), F.lit("raw_json")))
        frames.append(df.select(
            F.lit(name).alias("table_name"), "request_id",
            F.explode(F.filter(F.array(*missing), lambda x: x.isNotNull())).alias("column_name")))
    return _union_all(frames)


def check_request_id_unique(logs: Mapping[str, DataFrame]) -> DataFrame:
    frames = [checks.check_unique(df, "request_id").select(
        F.lit(name).alias("table_name"), "request_id", "records") for name, df in logs.items()]
    return _union_all(frames)


# -- staging ----------------------------------------------------------------

# Accepted values of staged columns, as the source publishes them.
BALANCE_GROUPS = ["Renovable", "No-Renovable", "Demanda", "Almacenamiento"]
GENERATION_GROUPS = ["Renovable", "No-Renovable", "Generación total"]
MARKET_GROUPS = ["Servicios-ajuste", "Precio total", "Energia", "Mercados", "Servicios-pagos"]
TIME_GRAINS = ["hour", "day", "month", "year"]


def _value_counts(df: DataFrame, model: str, col: str, values: list[str]) -> DataFrame:
    return (checks.check_accepted_values(df, col, values)
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(model).alias("model_name"), F.lit(col).alias("column_name"),
                    "value", "records"))


def check_accepted_values(stg_balance: DataFrame, stg_generation: DataFrame,
                          stg_market: DataFrame) -> DataFrame:
    """Staged values outside their lists (exact text; nulls pass), with row counts."""
    return _union_all([
        _value_counts(stg_balance, "stg_balance", "energy_group", BALANCE_GROUPS),
        _value_counts(stg_balance, "stg_balance", "time_trunc", TIME_GRAINS),
        _value_counts(stg_generation, "stg_generation", "energy_group", GENERATION_GROUPS),
        _value_counts(stg_generation, "stg_generation", "time_trunc", TIME_GRAINS),
        _value_counts(stg_market, "stg_market", "group_name", MARKET_GROUPS),
        _value_counts(stg_market, "stg_market", "time_trunc", TIME_GRAINS),
    ])


def check_staging_grain_unique(stg_balance: DataFrame, stg_generation: DataFrame,
                               stg_market: DataFrame) -> DataFrame:
    """Points repeated within one response (same series, region, grain and time)."""
    out_cols = ["model_name", "request_id", "series_id", "geo_id", "time_trunc",
                "measured_at", "records"]
    bal = checks.check_unique_combination(
        stg_balance.select("request_id", F.col("balance_item_id").alias("series_id"),
                           "geo_id", "time_trunc", "measured_at"),
        ["request_id", "series_id", "geo_id", "time_trunc", "measured_at"])
    gen = checks.check_unique_combination(
        stg_generation.select("request_id",
                              F.col("source_technology_id").cast("string").alias("series_id"),
                              "time_trunc", "measured_at"),
        ["request_id", "series_id", "time_trunc", "measured_at"])
    mkt = checks.check_unique_combination(
        stg_market.select("request_id", F.col("source_component_id").alias("series_id"),
                          "time_trunc", "measured_at"),
        ["request_id", "series_id", "time_trunc", "measured_at"])
    return _union_all([
        bal.withColumn("model_name", F.lit("stg_balance")).select(*out_cols),
        gen.withColumn("model_name", F.lit("stg_generation"))
        .withColumn("geo_id", F.lit(None).cast("bigint")).select(*out_cols),
        mkt.withColumn("model_name", F.lit("stg_market"))
        .withColumn("geo_id", F.lit(None).cast("bigint")).select(*out_cols),
    ])


# -- measurements -----------------------------------------------------------

def check_unique_grain(generation: DataFrame, balance: DataFrame,
                       market: DataFrame) -> DataFrame:
    """Grains held by more than one measurement row, with how many rows share each."""
    cols = ["model_name", "series_id", "region_id", "time_trunc", "measured_at", "records"]
    bal = checks.check_unique_combination(
        balance.select(F.col("technology_id").alias("series_id"), "region_id", "time_trunc",
                       "measured_at"), ["series_id", "region_id", "time_trunc", "measured_at"])
    gen = checks.check_unique_combination(
        generation.select(F.col("technology_id").alias("series_id"), "time_trunc",
                          "measured_at"), ["series_id", "time_trunc", "measured_at"])
    mkt = checks.check_unique_combination(
        market.select(F.col("component_id").alias("series_id"), "time_trunc", "measured_at"),
        ["series_id", "time_trunc", "measured_at"])
    none = F.lit(None).cast("bigint")
    return _union_all([
        bal.withColumn("model_name", F.lit("balance_measurements")).select(*cols),
        gen.withColumn("model_name", F.lit("generation_measurements"))
        .withColumn("region_id", none).select(*cols),
        mkt.withColumn("model_name", F.lit("market_measurements"))
        .withColumn("region_id", none).select(*cols),
    ])


def check_no_future_dates(generation: DataFrame, balance: DataFrame, market: DataFrame,
                          as_of: dt.datetime | str) -> DataFrame:
    """Measurement rows measured or loaded after ``as_of``."""
    moment = ntz_literal(as_of)
    frames = []
    for name, df, id_col in (("balance_measurements", balance, "balance_id"),
                             ("generation_measurements", generation, "generation_id"),
                             ("market_measurements", market, "market_id")):
        frames.append(df.filter((F.col("measured_at") > moment) | (F.col("loaded_at") > moment))
                      .select(F.lit(name).alias("model_name"), F.col(id_col).alias("record_id"),
                              "measured_at", "loaded_at"))
    return _union_all(frames)


def check_referential_integrity(generation: DataFrame, balance: DataFrame, market: DataFrame,
                                ref_technology: DataFrame, ref_regions: DataFrame,
                                ref_price_component: DataFrame) -> DataFrame:
    """Measurement rows whose catalog key is missing; a null key always fails."""
    links = [
        ("generation_measurements", generation, "technology_id", ref_technology, "technology_id"),
        ("balance_measurements", balance, "technology_id", ref_technology, "technology_id"),
        ("balance_measurements", balance, "region_id", ref_regions, "region_id"),
        ("market_measurements", market, "component_id", ref_price_component, "component_id"),
    ]
    frames = []
    for model, child, col, parent, field in links:
        keys = parent.select(F.col(field).alias(col))
        orphans = lookup_semi(child, keys, equal=[col], how="left_anti")
        frames.append(orphans.select(F.lit(model).alias("model_name"),
                                     F.lit(col).alias("invalid_key"),
                                     F.col(col).cast("string").alias("key_value")))
    return _union_all(frames)


# -- facts ------------------------------------------------------------------

def check_fact_relationships(fct_generation: DataFrame, fct_balance: DataFrame,
                             fct_market: DataFrame, dim_technology: DataFrame,
                             dim_region: DataFrame, dim_price_component: DataFrame,
                             dim_date: DataFrame) -> DataFrame:
    """Fact keys (non-null) with no dimension row, with how many fact rows hold each."""
    links = [
        ("fct_generation", fct_generation, "technology_id", dim_technology),
        ("fct_balance", fct_balance, "technology_id", dim_technology),
        ("fct_balance", fct_balance, "region_id", dim_region),
        ("fct_market", fct_market, "component_id", dim_price_component),
        ("fct_generation", fct_generation, "date_id", dim_date),
        ("fct_balance", fct_balance, "date_id", dim_date),
        ("fct_market", fct_market, "date_id", dim_date),
    ]
    frames = []
    for model, fact, col, dim in links:
        # Count per key first, so the anti join sees one row per key value.
        per_key = fact.filter(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("records"))
        orphans = lookup_semi(per_key, dim.select(col), equal=[col], how="left_anti")
        frames.append(orphans.select(F.lit(model).alias("model_name"),
                                     F.lit(col).alias("column_name"),
                                     F.col(col).cast("string").alias("key_value"), "records"))
    return _union_all(frames)


def check_share_between(fct_balance: DataFrame, fct_generation: DataFrame,
                        fct_market: DataFrame) -> DataFrame:
    """Fact rows whose share is outside [0, 1] or percent outside [0, 100]; nulls pass."""
    frames = []
    for model, df, id_col, share in (("fct_balance", fct_balance, "balance_id", "balance_share"),
                                     ("fct_generation", fct_generation, "generation_id",
                                      "generation_share"),
                                     ("fct_market", fct_market, "market_id", "market_share")):
        pct = f"{share}_pct"
        bad = ((F.col(share).isNotNull() & ~F.col(share).between(0, 1))
               | (F.col(pct).isNotNull() & ~F.col(pct).between(0, 100)))
        frames.append(df.filter(bad).select(F.lit(model).alias("model_name"),
                                            F.col(id_col).alias("record_id"),
                                            F.col(share).alias("share"),
                                            F.col(pct).alias("share_pct")))
    return _union_all(frames)



# -- the report ---------------------------------------------------------------

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("severity", T.StringType()),
])


RowCheck = tuple[str, str, str, "F.Column"]
"""(check name, model, severity, condition that is true on a failing row)."""


def row_check_counts(df: DataFrame, row_checks: list[RowCheck]) -> DataFrame:
    """Failures of several row-level checks on one table, counted in a single pass.

    Every condition becomes one ``count_if`` of the same aggregate, so a
    table is scanned once however many row checks it has.
    """
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                      for i, (_, _, _, cond) in enumerate(row_checks)])
    pairs = F.array(*[F.struct(F.lit(name).alias("check_name"),
                               F.col(f"c{i}").alias("failures"))
                      for i, (name, _, _, _) in enumerate(row_checks)])
    return counts.select(F.inline(pairs))


def quality_report(spark: SparkSession,
                   named_checks: list[tuple[str, str, str, DataFrame]],
                   row_checks: list[tuple[DataFrame, list[RowCheck]]] = ()) -> DataFrame:
    """Failure count and pass, warn or error status for every check.

    ``named_checks`` holds (check name, model, severity, violating rows) for
    checks that need grouping or joins; ``row_checks`` pairs a table with its
    row-level checks, which are counted in one pass per table.  Everything is
    counted in one job, so only a small table of counts comes back.
    """
    tagged = [df.select(F.lit(name).alias("check_name")) for name, _, _, df in named_checks]
    if tagged:
        counts = _union_all(tagged).groupBy("check_name").agg(
            F.count(F.lit(1)).alias("failures"))
    else:
        counts = spark.createDataFrame([], "check_name string, failures bigint")
    for table, checks_ in row_checks:
        counts = counts.unionByName(row_check_counts(table, checks_))
    declared_rows = [(n, m, s) for n, m, s, _ in named_checks]
    declared_rows += [(n, m, s) for _, checks_ in row_checks for n, m, s, _ in checks_]
    declared = spark.createDataFrame(declared_rows, REPORT_SCHEMA)
    report = declared.join(counts, "check_name", "left").withColumn(
        "failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint"))
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    ).select("check_name", "model_name", "severity", "failures", "status")


def not_in(col: str, values: list[str]) -> "F.Column":
    """True when a non-null value is outside the list."""
    return F.col(col).isNotNull() & ~F.col(col).isin(values)


def outside(col: str, lo, hi) -> "F.Column":
    """True when a non-null value is outside [lo, hi]."""
    return F.col(col).isNotNull() & ~F.col(col).between(lo, hi)


def open_version_conflicts(history: DataFrame, key: str) -> DataFrame:
    """Keys with more than one open version, beyond the rows that differ only in flags."""
    return checks.check_unique_combination(
        history.filter(F.col("valid_to").isNull()).select(key, "is_composite"),
        [key, "is_composite"])
