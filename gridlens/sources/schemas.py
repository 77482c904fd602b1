"""Declared schemas of every table, so nothing is ever inferred.

Each table has a column list in output order.  Columns marked with a
trailing ``!`` are declared not null; ``check_contract`` enforces that on
the data, since Parquet reads every column back as nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        required = type_name.endswith("!")
        dtype = _TYPES[type_name.rstrip("!")]
        fields.append(T.StructField(name, dtype, nullable=not required))
    return T.StructType(fields)


_ENVELOPE_HEAD = ("request_id string!, loaded_at timestamp_ntz!, source_url string!, "
                  "endpoint_name string!")
_ENVELOPE_TAIL = ("time_trunc string!, start_date string!, end_date string!, "
                  "http_status_code int, error_message string, raw_json string")

# Response logs (bronze).  Only the balance log carries the requested region.
BALANCE_RESPONSE = _struct(f"{_ENVELOPE_HEAD}, geo_id string!, {_ENVELOPE_TAIL}")
GENERATION_RESPONSE = _struct(f"{_ENVELOPE_HEAD}, {_ENVELOPE_TAIL}")
MARKET_RESPONSE = _struct(f"{_ENVELOPE_HEAD}, {_ENVELOPE_TAIL}")

RESPONSE_LOGS = {
    "balance_response": BALANCE_RESPONSE,
    "generation_response": GENERATION_RESPONSE,
    "market_response": MARKET_RESPONSE,
}

BRONZE_SCAN = _struct(
    "source_name string!, request_id string!, loaded_at timestamp_ntz!, source_url string!, "
    "endpoint_name string!, geo_id string, time_trunc string!, start_date string!, "
    "end_date string!, http_status_code int, error_message string, raw_json string")

GEO_REGIONS = _struct("geo_id bigint!, geo_name string!, geo_type string!")

# Silver: staging.
STG_GENERATION = _struct(
    "request_id string!, loaded_at timestamp_ntz!, endpoint_name string!, time_trunc string!, "
    "source_technology_id bigint, technology_name string, energy_group string, "
    "is_composite boolean, measured_at timestamp_ntz, value_mwh double, source_percentage double")
STG_BALANCE = _struct(
    "request_id string!, loaded_at timestamp_ntz!, endpoint_name string!, geo_id bigint!, "
    "time_trunc string!, balance_item_id string, source_technology_id bigint, "
    "technology_name string, energy_group string, is_composite boolean, "
    "measured_at timestamp_ntz, value_mwh double, source_percentage double")
STG_MARKET = _struct(
    "request_id string!, loaded_at timestamp_ntz!, endpoint_name string!, time_trunc string!, "
    "source_component_id string, component_name string, group_name string, "
    "is_composite boolean, measured_at timestamp_ntz, value_eur_mwh double, "
    "source_percentage double")

# Silver: catalogs.
REF_ENERGY_CATEGORY = _struct(
    "energy_category_id string!, energy_category_name string, is_renewable boolean!")
REF_TECHNOLOGY = _struct(
    "technology_id string!, source_technology_id bigint, technology_name string, "
    "energy_category_id string!, is_composite boolean")
REF_PRICE_COMPONENT = _struct(
    "component_id string!, source_component_id string, component_name string, "
    "group_name string, is_composite boolean")
REF_REGIONS = _struct("region_id bigint!, region_name string!, region_type string!")

# Silver: measurements (latest value per series point).
GENERATION_MEASUREMENTS = _struct(
    "generation_id string!, technology_id string!, time_trunc string!, "
    "measured_at timestamp_ntz, value_mwh double, source_percentage double, "
    "request_id string!, loaded_at timestamp_ntz!")
BALANCE_MEASUREMENTS = _struct(
    "balance_id string!, technology_id string!, region_id bigint!, time_trunc string!, "
    "measured_at timestamp_ntz, value_mwh double, source_percentage double, "
    "request_id string!, loaded_at timestamp_ntz!")
MARKET_MEASUREMENTS = _struct(
    "market_id string!, component_id string!, time_trunc string!, "
    "measured_at timestamp_ntz, value_eur_mwh double, source_percentage double, "
    "request_id string!, loaded_at timestamp_ntz!")

# Silver: type-2 histories of the catalogs.
_SCD_TAIL = ("scd_id string!, updated_at timestamp_ntz!, valid_from timestamp_ntz!, "
             "valid_to timestamp_ntz")
TECHNOLOGY_SNAPSHOT = _struct(
    "technology_id string!, source_technology_id bigint, technology_name string, "
    f"energy_category_id string!, is_composite boolean, {_SCD_TAIL}")
PRICE_COMPONENT_SNAPSHOT = _struct(
    "component_id string!, source_component_id string, component_name string, "
    f"group_name string, is_composite boolean, {_SCD_TAIL}")

# Gold: dimensions.
DIM_REGION = _struct("region_id bigint!, region_name string!, region_type string!")
DIM_DATE = _struct(
    "date_id date!, year int!, quarter int!, month_start_date date!, month_number int!, "
    "month_name string!, year_month int!, year_month_label string!, day_of_month int!, "
    "day_of_week int!, day_name string!")
DIM_TECHNOLOGY = _struct(
    "technology_id string!, technology_name string, source_technology_id bigint, "
    "energy_category_name string, is_renewable boolean!, is_composite boolean")
DIM_PRICE_COMPONENT = _struct(
    "component_id string!, source_component_id string, component_name string, "
    "group_name string, is_composite boolean")

# Gold: facts.
FCT_GENERATION = _struct(
    "generation_id string!, date_id date!, month_start_date date!, technology_id string!, "
    "time_trunc string!, measured_at timestamp_ntz!, generation_mwh double, "
    "generation_share double, generation_share_pct double, request_id string!, "
    "loaded_at timestamp_ntz!")
FCT_BALANCE = _struct(
    "balance_id string!, date_id date!, month_start_date date!, region_id bigint!, "
    "technology_id string!, time_trunc string!, measured_at timestamp_ntz!, "
    "balance_mwh double, balance_share double, balance_share_pct double, "
    "request_id string!, loaded_at timestamp_ntz!")
FCT_MARKET = _struct(
    "market_id string!, date_id date!, month_start_date date!, component_id string!, "
    "time_trunc string!, measured_at timestamp_ntz!, market_component_eur_mwh double, "
    "market_share double, market_share_pct double, request_id string!, "
    "loaded_at timestamp_ntz!")

# Gold: marts.
MONTHLY_GENERATION_MIX = _struct(
    "monthly_generation_mix_id string!, month_start_date date!, technology_id string!, "
    "generation_mwh double, total_generation_mwh double, generation_share double, "
    "generation_share_pct double, loaded_at timestamp_ntz")
MONTHLY_BALANCE_REGION = _struct(
    "monthly_balance_region_id string!, month_start_date date!, region_id bigint!, "
    "technology_id string!, balance_mwh double, total_region_balance_mwh double, "
    "region_balance_share double, region_balance_share_pct double, "
    "loaded_at timestamp_ntz")
MONTHLY_RENEWABLE_VS_PRICE = _struct(
    "monthly_renewable_vs_price_id string!, month_start_date date!, renewable_mwh double, "
    "total_generation_mwh double, renewable_share double, renewable_share_pct double, "
    "market_price_eur_mwh double, renewable_share_pct_mom_change double, "
    "market_price_eur_mwh_mom_change double, market_price_mom_change double, "
    "market_price_mom_change_pct double, generation_loaded_at timestamp_ntz, "
    "market_loaded_at timestamp_ntz")

# Staged rows the measurement builds drop, with the failed lookup.
MEASUREMENT_REJECTS = _struct(
    "feed string!, request_id string!, loaded_at timestamp_ntz!, series_id string, "
    "name string, group_name string, geo_id bigint, time_trunc string!, "
    "measured_at timestamp_ntz, value double, reason string!")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "stg_generation": STG_GENERATION,
    "stg_balance": STG_BALANCE,
    "stg_market": STG_MARKET,
    "ref_energy_category": REF_ENERGY_CATEGORY,
    "ref_technology": REF_TECHNOLOGY,
    "ref_price_component": REF_PRICE_COMPONENT,
    "ref_regions": REF_REGIONS,
    "generation_measurements": GENERATION_MEASUREMENTS,
    "balance_measurements": BALANCE_MEASUREMENTS,
    "market_measurements": MARKET_MEASUREMENTS,
    "technology_snapshot": TECHNOLOGY_SNAPSHOT,
    "price_component_snapshot": PRICE_COMPONENT_SNAPSHOT,
    "dim_region": DIM_REGION,
    "dim_date": DIM_DATE,
    "dim_technology": DIM_TECHNOLOGY,
    "dim_price_component": DIM_PRICE_COMPONENT,
    "fct_generation": FCT_GENERATION,
    "fct_balance": FCT_BALANCE,
    "fct_market": FCT_MARKET,
    "monthly_generation_mix": MONTHLY_GENERATION_MIX,
    "monthly_balance_region": MONTHLY_BALANCE_REGION,
    "monthly_renewable_vs_price": MONTHLY_RENEWABLE_VS_PRICE,
    "measurement_rejects": MEASUREMENT_REJECTS,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same columns with every not-null flag dropped, as Parquet reads them back."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def conform(df, schema: T.StructType):
    """Select the schema's columns in order, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
