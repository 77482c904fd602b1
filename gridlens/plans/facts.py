"""Gold facts: measurements with date keys, limited to known dimension members.

The calendar is a gap-free run of days, so "the measurement's date is a
calendar date" is a range predicate on ``measured_at``; it needs no join and
Catalyst can push it into the scan.  Dimension keys are paired with a join
that keeps SQL's semantics: a key held twice by a dimension repeats the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.expressions import date_keys, to_percentage
from gridlens.operators.joins import pair_join
from gridlens.plans.dimensions import CALENDAR_END, CALENDAR_START


def in_calendar(ts: str, start: dt.date, end: dt.date) -> Column:
    start_ts = F.lit(start.strftime("%Y-%m-%d 00:00:00")).cast("timestamp_ntz")
    end_ts = F.lit(end.strftime("%Y-%m-%d 00:00:00")).cast("timestamp_ntz")
    return (F.col(ts) >= start_ts) & (F.col(ts) < end_ts)


def _fact(measurements: DataFrame, id_col: str, dims: list[tuple[DataFrame, str]],
          value: str, value_name: str, share_name: str, head: list[str], tail: list[str],
          start: dt.date, end: dt.date) -> DataFrame:
    rows = measurements.filter(in_calendar("measured_at", start, end))
    for dim, key in dims:
        rows = pair_join(rows, dim.select(key), key)
    day, month = date_keys("measured_at")
    return rows.select(
        id_col, day.alias("date_id"), month.alias("month_start_date"), *head,
        "time_trunc", "measured_at",
        F.col(value).alias(value_name),
        F.col("source_percentage").alias(share_name),
        to_percentage("source_percentage").alias(f"{share_name}_pct"),
        *tail)


def fct_generation(generation_measurements: DataFrame, dim_technology: DataFrame,
                   start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Generation by date and technology, every grain and composite kept."""
    return _fact(generation_measurements, "generation_id",
                 [(dim_technology, "technology_id")], "value_mwh", "generation_mwh",
                 "generation_share", ["technology_id"], ["request_id", "loaded_at"], start, end)


def fct_balance(balance_measurements: DataFrame, dim_region: DataFrame,
                dim_technology: DataFrame, start: dt.date = CALENDAR_START,
                end: dt.date = CALENDAR_END) -> DataFrame:
    """Regional balance by date, region and technology."""
    return _fact(balance_measurements, "balance_id",
                 [(dim_region, "region_id"), (dim_technology, "technology_id")],
                 "value_mwh", "balance_mwh", "balance_share",
                 ["region_id", "technology_id"], ["request_id", "loaded_at"], start, end)


def fct_market(market_measurements: DataFrame, dim_price_component: DataFrame,
               start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Component prices by date and component."""
    return _fact(market_measurements, "market_id",
                 [(dim_price_component, "component_id")], "value_eur_mwh",
                 "market_component_eur_mwh", "market_share", ["component_id"],
                 ["request_id", "loaded_at"], start, end)
