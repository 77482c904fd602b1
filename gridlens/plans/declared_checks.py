"""What every published table declares about itself: required columns, keys and value lists."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODELS = (
    "stg_generation", "stg_balance", "stg_market",
    "ref_energy_category", "ref_technology", "ref_price_component", "ref_regions",
    "technology_snapshot", "price_component_snapshot",
    "generation_measurements", "balance_measurements", "market_measurements",
    "dim_region", "dim_technology", "dim_price_component",
    "fct_generation", "fct_balance", "fct_market",
    "monthly_generation_mix", "monthly_balance_region", "monthly_renewable_vs_price",
)

REGION_TYPES = ["peninsular", "canarias", "baleares", "ceuta", "melilla", "ccaa"]
TIME_GRAINS = ["hour", "day", "month", "year"]
ENERGY_CATEGORIES = ["Renovable", "No-Renovable", "Demanda", "Almacenamiento", "Generación total"]
PRICE_GROUPS = ["Servicios-ajuste", "Precio total", "Energia", "Mercados", "Servicios-pagos"]

#: (table, column, listed values, severity of others)
ACCEPTED_VALUES = (
    ("ref_regions", "region_type", REGION_TYPES, "error"),
    ("dim_region", "region_type", REGION_TYPES, "error"),
    *((table, "time_trunc", TIME_GRAINS, "error") for table in (
        "fct_generation", "fct_balance", "fct_market",
        "generation_measurements", "balance_measurements", "market_measurements")),
    ("dim_technology", "energy_category_name", ENERGY_CATEGORIES, "warn"),
    ("dim_price_component", "group_name", PRICE_GROUPS, "warn"),
)


def required_columns(model: str, columns: list[str]) -> list[str]:
    """The columns that may not be null: all but a few that are open or unknown by nature."""
    optional = {"endpoint_name", "valid_to"} | ({"source_technology_id"} if model != "stg_generation" else set())
    return [c for c in columns if c not in optional and "_mom_change" not in c]


def unique_columns(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    """(table, column) pairs whose values may not repeat."""
    first = [(name, df.columns[0]) for name, df in tables.items()
             if name.startswith(("ref_", "dim_", "fct_", "monthly_")) or name.endswith("_measurements")]
    more = [("ref_energy_category", "energy_category_name")] if "ref_energy_category" in tables else []
    return first + more + [(name, "scd_id") for name in tables if name.endswith("_history_replay")]


def check_model_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in every required column, with one pass over each table."""
    counts = []
    for name, df in tables.items():
        failures = F.array(*(F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("failures"))
                             for c in required_columns(name, df.columns)))
        counts.append(df.agg(failures.alias("found")).select(F.lit(name).alias("model_name"), F.inline("found")))
    return reduce(DataFrame.unionByName, counts)


def check_model_keys_and_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated keys and unlisted values, with the number of rows that hold each; nulls pass."""
    def failing(model: str, column: str, rule: str, severity: str, values: DataFrame) -> DataFrame:
        return values.select(F.lit(model).alias("model_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                             F.col(column).cast("string").alias("value"), "records", F.lit(severity).alias("severity"))

    def counted(model: str, column: str, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("records"))

    found = [failing(m, c, "unique", "error", counted(m, c, tables[m]).filter("records > 1")) for m, c in unique_columns(tables)]
    found += [failing(m, c, "accepted_values", severity, counted(m, c, tables[m].filter(~F.col(c).isin(listed))))
              for m, c, listed, severity in ACCEPTED_VALUES if m in tables]
    return reduce(DataFrame.unionByName, found)


def failed_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Declared checks that fail on some of the published tables: table, column, rule, number of rows and severity."""
    columns = ["model_name", "column_name", "rule", "records", "severity"]
    nulls = check_model_not_null(tables).filter("failures > 0").select(
        "model_name", "column_name", F.lit("not_null").alias("rule"), F.col("failures").alias("records"), F.lit("error").alias("severity"))
    values = check_model_keys_and_values(tables).groupBy("model_name", "column_name", "rule", "severity").agg(F.sum("records").alias("records"))
    return nulls.select(*columns).unionByName(values.select(*columns))
