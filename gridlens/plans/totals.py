"""Generation totals at every level of month, electrical system and energy category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.joins import lookup_semi

GENERATING_CATEGORIES = ("Renovable", "No-Renovable")
COMMUNITY = "ccaa"
"""Type of the regions that lie inside electrical systems; counting both would count energy twice."""


def energy_totals_cube(monthly_balance_region: DataFrame, dim_region: DataFrame, dim_technology: DataFrame) -> DataFrame:
    """Energy per combination of each subset of month, system and category, named by ``level``.

    Rows are summed per month, system and category first, so only those sums are
    repeated for the eight levels.  Demand and storage are no generation and stay out.
    """
    systems = dim_region.filter(F.col("region_type") != COMMUNITY)
    categories = dim_technology.filter(F.col("energy_category_name").isin(*GENERATING_CATEGORIES)).select(
        "technology_id", "energy_category_name").distinct()
    rows = lookup_semi(monthly_balance_region.filter("balance_mwh is not null"), systems, equal=["region_id"]).join(categories, "technology_id")
    members = {"month": "month_start_date", "system": "region_id", "category": "energy_category_name"}
    sums = (rows.groupBy(*members.values()).agg(F.sum("balance_mwh").alias("mwh"))
            .withColumn("in_month", F.col("month_start_date")).withColumn("in_system", F.col("region_id")))
    named: list[Column] = [F.when(F.grouping(column) == 0, F.lit(name)) for name, column in members.items()]
    level = F.concat_ws("+", *named)
    every = reduce(Column.__and__, [F.grouping(column) == 1 for column in members.values()])
    return sums.cube(*members.values()).agg(
        F.when(every, "all").otherwise(level).alias("level"), F.sum("mwh").alias("energy_mwh"),
        F.count_distinct("in_month").alias("months"), F.count_distinct("in_system").alias("systems")).select(
        "level", *members.values(), "energy_mwh", "months", "systems")
