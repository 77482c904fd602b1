"""Silver measurements: the latest value of every series point, mapped to the catalogs.

A staged row is mapped when the catalog knows its entity; the lookups are
semi joins against catalogs whose size is checked before broadcasting.  The
measurement's own key is a hash of values already on the staged row, so the
catalog contributes no columns and a catalog key held twice cannot multiply
rows.  Each key then keeps one row: latest load, greatest request id,
greatest value, greatest share, with a null value or share ranking first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.expressions import NULL_KEY_PART, surrogate_key, timestamp_key_parts, timestamp_key_text
from gridlens.operators.dedup import deduplicate_latest
from gridlens.operators.joins import lookup_semi

_TECH_MATCH = dict(equal=["technology_name", "energy_category_id"],
                   null_safe=["source_technology_id"])


def with_technology_key(stg: DataFrame) -> DataFrame:
    """Adds the category and technology keys a staged row would map to."""
    cat = surrogate_key("energy_group")
    return stg.withColumn("energy_category_id", cat).withColumn(
        "technology_id", surrogate_key(F.col("technology_name"), cat))


def technology_mapped(stg: DataFrame, ref_technology: DataFrame, how: str = "left_semi") -> DataFrame:
    """Staged rows whose name, category and source id (null equal to null) are in the catalog."""
    return lookup_semi(with_technology_key(stg), ref_technology, how=how, **_TECH_MATCH)


def region_mapped(stg_balance: DataFrame, ref_regions: DataFrame, how: str = "left_semi") -> DataFrame:
    regions = ref_regions.select(F.col("region_id").alias("geo_id"))
    return lookup_semi(stg_balance, regions, equal=["geo_id"], how=how)


def component_mapped(stg_market: DataFrame, ref_price_component: DataFrame,
                     how: str = "left_semi") -> DataFrame:
    """Staged prices whose name and group (a null never matches) are in the catalog."""
    keyed = stg_market.withColumn("component_id",
                                  surrogate_key("component_name", "group_name"))
    return lookup_semi(keyed, ref_price_component, equal=["component_name", "group_name"], how=how)


def _latest(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return deduplicate_latest(
        df, keys,
        order=["loaded_at", "request_id", value, "source_percentage"],
        nulls_rank_high=[value, "source_percentage"])


def _latest_points(mapped: DataFrame, entity: list[str], value: str) -> DataFrame:
    """The latest mapped row of every series point, before its key is hashed.

    Loads repeat each other's points, and hashing a key costs more than comparing
    its parts.  ``entity`` columns are never null and tell entities apart as their
    key does; grain and time are compared as the key's text has them.
    """
    time, odd_time = timestamp_key_parts("measured_at")
    parts = {"__time": time, "__odd_time": odd_time, "__grain": F.coalesce("time_trunc", F.lit(NULL_KEY_PART))}
    rows = mapped.select(*entity, "time_trunc", "measured_at", value, "source_percentage", "request_id", "loaded_at",
                         *[part.alias(name) for name, part in parts.items()])
    return _latest(rows, [*parts, *entity], value).drop(*parts)


def _latest_of_technologies(mapped: DataFrame, *entity: str) -> DataFrame:
    group = F.coalesce("energy_group", F.lit(NULL_KEY_PART))
    return with_technology_key(_latest_points(mapped.withColumn("energy_group", group), ["technology_name", "energy_group", *entity], "value_mwh"))


def generation_candidates(stg_generation: DataFrame, ref_technology: DataFrame) -> DataFrame:
    """Mapped generation rows in measurement shape, before the per-key reduction."""
    return _generation_rows(technology_mapped(stg_generation, ref_technology))


def _generation_rows(mapped: DataFrame) -> DataFrame:
    return mapped.select(
        surrogate_key(F.col("technology_id"), F.col("time_trunc"),
                      timestamp_key_text("measured_at")).alias("generation_id"),
        "technology_id", "time_trunc", "measured_at", "value_mwh", "source_percentage",
        "request_id", "loaded_at")


def generation_measurements(stg_generation: DataFrame, ref_technology: DataFrame) -> DataFrame:
    """Latest value per technology, grain and time, keyed by ``generation_id``."""
    return _generation_rows(_latest_of_technologies(technology_mapped(stg_generation, ref_technology)))


def reduce_generation(candidates: DataFrame) -> DataFrame:
    return _latest(candidates, ["generation_id"], "value_mwh")


def balance_candidates(stg_balance: DataFrame, ref_technology: DataFrame,
                       ref_regions: DataFrame) -> DataFrame:
    return _balance_rows(technology_mapped(region_mapped(stg_balance, ref_regions), ref_technology))


def _balance_rows(mapped: DataFrame) -> DataFrame:
    return mapped.select(
        surrogate_key(F.col("technology_id"), F.col("geo_id"), F.col("time_trunc"),
                      timestamp_key_text("measured_at")).alias("balance_id"),
        "technology_id", F.col("geo_id").alias("region_id"), "time_trunc", "measured_at",
        "value_mwh", "source_percentage", "request_id", "loaded_at")


def balance_measurements(stg_balance: DataFrame, ref_technology: DataFrame,
                         ref_regions: DataFrame) -> DataFrame:
    """Latest value per technology, region, grain and time, keyed by ``balance_id``."""
    return _balance_rows(_latest_of_technologies(
        technology_mapped(region_mapped(stg_balance, ref_regions), ref_technology), "geo_id"))


def reduce_balance(candidates: DataFrame) -> DataFrame:
    return _latest(candidates, ["balance_id"], "value_mwh")


def market_candidates(stg_market: DataFrame, ref_price_component: DataFrame) -> DataFrame:
    return _market_rows(component_mapped(stg_market, ref_price_component))


def _market_rows(mapped: DataFrame) -> DataFrame:
    return mapped.select(
        surrogate_key(F.col("component_id"), F.col("time_trunc"),
                      timestamp_key_text("measured_at")).alias("market_id"),
        "component_id", "time_trunc", "measured_at", "value_eur_mwh", "source_percentage",
        "request_id", "loaded_at")


def market_measurements(stg_market: DataFrame, ref_price_component: DataFrame) -> DataFrame:
    """Latest price per component, grain and time, keyed by ``market_id``."""
    return _market_rows(_latest_points(component_mapped(stg_market, ref_price_component), ["component_id"], "value_eur_mwh"))


def reduce_market(candidates: DataFrame) -> DataFrame:
    return _latest(candidates, ["market_id"], "value_eur_mwh")
