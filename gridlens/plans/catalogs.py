"""Silver catalogs: distinct entities found in the staged history.

Catalogs are small aggregates of large inputs.  ``distinct`` and ``min`` are
combined map-side, so building one shuffles at most one row per entity and
input partition, however skewed the entities are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.expressions import renewable_flag, surrogate_key


def _groups(stg_balance: DataFrame, stg_generation: DataFrame) -> DataFrame:
    cols = ["technology_name", "energy_group", "is_composite", "source_technology_id"]
    return stg_balance.select(*cols).unionByName(stg_generation.select(*cols))


def ref_energy_category(stg_balance: DataFrame, stg_generation: DataFrame) -> DataFrame:
    """Distinct energy groups of both feeds (null is one row), keyed, with a renewable flag."""
    groups = (stg_balance.select("energy_group")
              .unionByName(stg_generation.select("energy_group"))
              .distinct())
    return groups.select(
        surrogate_key("energy_group").alias("energy_category_id"),
        F.col("energy_group").alias("energy_category_name"),
        renewable_flag("energy_group").alias("is_renewable"),
    )


def technology_groups(stg_balance: DataFrame, stg_generation: DataFrame) -> DataFrame:
    """One row per technology name, energy group and composite flag, with the smallest id."""
    return (_groups(stg_balance, stg_generation)
            .groupBy("technology_name", "energy_group", "is_composite")
            .agg(F.min("source_technology_id").alias("source_technology_id")))


def technology_catalog(groups: DataFrame, categories: DataFrame) -> DataFrame:
    """Keyed technologies whose group is a known energy category (a null group drops)."""
    cats = categories.select(F.col("energy_category_name").alias("energy_group"),
                             "energy_category_id")
    joined = groups.join(cats, "energy_group", "inner")
    return joined.select(
        surrogate_key("technology_name", "energy_category_id").alias("technology_id"),
        "source_technology_id",
        "technology_name",
        "energy_category_id",
        "is_composite",
    )


def ref_technology(stg_balance: DataFrame, stg_generation: DataFrame,
                   categories: DataFrame | None = None) -> DataFrame:
    """Technologies of both feeds keyed on name and category.

    One row per name, group and composite flag with the smallest non-null
    source id.  The key leaves the flag out, so a name and group seen with
    both flags holds its key twice.
    """
    if categories is None:
        categories = ref_energy_category(stg_balance, stg_generation)
    return technology_catalog(technology_groups(stg_balance, stg_generation), categories)


def ref_price_component(stg_market: DataFrame) -> DataFrame:
    """Distinct price components, keyed on name and group.

    A component renamed under one source id keeps a row per name, and the key
    repeats when one name and group arrive with several source ids or flags.
    """
    distinct = (stg_market
                .select("source_component_id", "component_name", "group_name", "is_composite")
                .distinct())
    return distinct.select(
        surrogate_key("component_name", "group_name").alias("component_id"),
        "source_component_id", "component_name", "group_name", "is_composite",
    )


def ref_regions(seed: DataFrame) -> DataFrame:
    """The region seed renamed: id, name without surrounding spaces, type."""
    return seed.select(
        F.col("geo_id").cast("bigint").alias("region_id"),
        F.trim("geo_name").alias("region_name"),
        F.col("geo_type").alias("region_type"),
    )
