"""Gold dimensions: calendar, regions, technologies and price components."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.expressions import calendar_attributes

CALENDAR_START = dt.date(2013, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
"""Default calendar bounds; the end date itself is not part of the calendar."""


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    days = (end - start).days
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Daily calendar: year, quarter, month, names, YYYYMM and weekday (Sunday is 0)."""
    return date_spine(spark, start, end).select(*calendar_attributes("day"))


def dim_region(ref_regions: DataFrame) -> DataFrame:
    """Regions as they are; whole systems and communities side by side."""
    return ref_regions.select("region_id", "region_name", "region_type")


def current_versions(history: DataFrame) -> DataFrame:
    """Versions still open: no end of validity."""
    return history.filter(F.col("valid_to").isNull())


def dim_technology(technology_history: DataFrame, ref_energy_category: DataFrame) -> DataFrame:
    """Open technology versions with their category name and renewable flag."""
    cats = ref_energy_category.select("energy_category_id", "energy_category_name", "is_renewable")
    return current_versions(technology_history).join(cats, "energy_category_id", "inner").select(
        "technology_id", "technology_name", "source_technology_id", "energy_category_name",
        "is_renewable", "is_composite")


def dim_price_component(component_history: DataFrame) -> DataFrame:
    """Open versions of the price-component history."""
    return current_versions(component_history).select(
        "component_id", "source_component_id", "component_name", "group_name", "is_composite")
