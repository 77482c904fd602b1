"""Gold marts: monthly generation mix, regional balance and renewables against price.

Marts read month-grain rows of non-composite technologies only, so subtotals
are never counted twice and day or hour rows never roll up into months.
Each aggregate is a ``groupBy`` (combined map-side before its shuffle); the
group totals are then a window over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.expressions import safe_divide, surrogate_key, to_percentage
from gridlens.operators.joins import pair_join
from gridlens.operators.windows import group_total, period_change, period_relative_change


def monthly_leaf_rows(fact: DataFrame, dim_technology: DataFrame) -> DataFrame:
    """Month-grain fact rows paired with non-composite technologies (a null flag drops)."""
    techs = dim_technology.select("technology_id", "is_composite", "is_renewable")
    paired = pair_join(fact.filter(F.col("time_trunc") == "month"), techs, "technology_id")
    return paired.filter(F.col("is_composite") == F.lit(False))


def monthly_generation_mix(fct_generation: DataFrame, dim_technology: DataFrame) -> DataFrame:
    """Energy per month and technology, the month's total and each technology's share."""
    monthly = (monthly_leaf_rows(fct_generation, dim_technology)
               .groupBy("month_start_date", "technology_id")
               .agg(F.sum("generation_mwh").alias("generation_mwh"),
                    F.max("loaded_at").alias("loaded_at")))
    with_total = monthly.withColumn("total_generation_mwh",
                                    group_total("generation_mwh", ["month_start_date"]))
    share = safe_divide("generation_mwh", "total_generation_mwh")
    return with_total.select(
        surrogate_key("month_start_date", "technology_id").alias("monthly_generation_mix_id"),
        "month_start_date", "technology_id", "generation_mwh", "total_generation_mwh",
        share.alias("generation_share"),
        to_percentage(share).alias("generation_share_pct"),
        "loaded_at")


def monthly_balance_region(fct_balance: DataFrame, dim_technology: DataFrame) -> DataFrame:
    """Balance per month, region and technology, with shares within month and region.

    Every group counts with its sign, demand and storage included; regions
    are never summed together, since systems and communities overlap.
    """
    monthly = (monthly_leaf_rows(fct_balance, dim_technology)
               .groupBy("month_start_date", "region_id", "technology_id")
               .agg(F.sum("balance_mwh").alias("balance_mwh"),
                    F.max("loaded_at").alias("loaded_at")))
    with_total = monthly.withColumn(
        "total_region_balance_mwh", group_total("balance_mwh", ["month_start_date", "region_id"]))
    share = safe_divide("balance_mwh", "total_region_balance_mwh")
    return with_total.select(
        surrogate_key("month_start_date", "region_id", "technology_id")
        .alias("monthly_balance_region_id"),
        "month_start_date", "region_id", "technology_id", "balance_mwh",
        "total_region_balance_mwh",
        share.alias("region_balance_share"),
        to_percentage(share).alias("region_balance_share_pct"),
        "loaded_at")


DAILY_MARKET_COMPONENT = "mercado diario"
"""Name, in lower case, of the price component that is the daily-market price."""


def daily_market_rows(fct_market: DataFrame, dim_price_component: DataFrame) -> DataFrame:
    """Month-grain prices paired with components named the daily market, in any case."""
    comps = dim_price_component.filter(
        F.lower("component_name") == F.lit(DAILY_MARKET_COMPONENT)).select("component_id")
    return pair_join(fct_market.filter(F.col("time_trunc") == "month"), comps, "component_id")


def monthly_renewable_vs_price(fct_generation: DataFrame, fct_market: DataFrame,
                               dim_technology: DataFrame,
                               dim_price_component: DataFrame) -> DataFrame:
    """Renewable share of generation beside the mean daily-market price, per month.

    Only months present on both sides remain, and each change compares with
    the previous month that remains, not the calendar's previous month.
    """
    gen = (monthly_leaf_rows(fct_generation, dim_technology)
           .groupBy("month_start_date")
           .agg(F.sum(F.when(F.col("is_renewable"), F.col("generation_mwh"))
                      .otherwise(F.lit(0.0))).alias("renewable_mwh"),
                F.sum("generation_mwh").alias("total_generation_mwh"),
                F.max("loaded_at").alias("generation_loaded_at")))
    price = (daily_market_rows(fct_market, dim_price_component)
             .groupBy("month_start_date")
             .agg(F.avg("market_component_eur_mwh").alias("market_price_eur_mwh"),
                  F.max("loaded_at").alias("market_loaded_at")))
    share = safe_divide("renewable_mwh", "total_generation_mwh")
    both = (gen.join(price, "month_start_date", "inner")
            .withColumn("renewable_share", share)
            .withColumn("renewable_share_pct", to_percentage("renewable_share")))
    order = "month_start_date"
    relative = period_relative_change("market_price_eur_mwh", order)
    return both.select(
        surrogate_key("month_start_date").alias("monthly_renewable_vs_price_id"),
        "month_start_date", "renewable_mwh", "total_generation_mwh", "renewable_share",
        "renewable_share_pct", "market_price_eur_mwh",
        period_change("renewable_share_pct", order).alias("renewable_share_pct_mom_change"),
        period_change("market_price_eur_mwh", order).alias("market_price_eur_mwh_mom_change"),
        relative.alias("market_price_mom_change"),
        to_percentage(relative).alias("market_price_mom_change_pct"),
        "generation_loaded_at", "market_loaded_at")
