"""What energy was worth on the daily market, and summaries of its hourly prices.

The daily market is the price component that carries this name in any letter case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.expressions import month_start, safe_divide
from gridlens.operators.asof import as_of_join
from gridlens.operators.dedup import deduplicate_latest
from gridlens.operators.joins import lookup_semi
from gridlens.plans.marts import DAILY_MARKET_COMPONENT
from gridlens.sources import storage

SKETCH_K = 1000
"""Size of a price summary: ranks are off by less than half a percent, and it never holds more than some thousand prices."""


def daily_market_price_series(market_measurements: DataFrame, ref_price_component: DataFrame) -> DataFrame:
    """One price per grain and time: ``time_trunc``, ``measured_at``, ``price_eur_mwh``.

    Components of several groups may carry the daily market's name; of their
    prices for one time the latest load counts, then the greatest request id and value.
    """
    named = ref_price_component.filter(F.lower("component_name") == DAILY_MARKET_COMPONENT)
    prices = lookup_semi(market_measurements.dropna(subset=["value_eur_mwh", "measured_at"]), named, equal=["component_id"])
    latest = deduplicate_latest(prices.select("time_trunc", "measured_at", "value_eur_mwh", "loaded_at", "request_id"),
                                ["time_trunc", "measured_at"], order=["loaded_at", "request_id", "value_eur_mwh"])
    return latest.select("time_trunc", "measured_at", F.col("value_eur_mwh").alias("price_eur_mwh"))


def price_at_measurement(balance_measurements: DataFrame, market_measurements: DataFrame, ref_price_component: DataFrame) -> DataFrame:
    """Each regional balance point valued at the latest price of its own grain at or before its time."""
    prices = daily_market_price_series(market_measurements, ref_price_component).withColumn("price_measured_at", F.col("measured_at"))
    points = balance_measurements.select("balance_id", "technology_id", "region_id", "time_trunc", "measured_at", "value_mwh")
    priced = as_of_join(points, prices, ["time_trunc"], "measured_at", ["price_measured_at", "price_eur_mwh"])
    return priced.withColumn("energy_value_eur", F.col("value_mwh") * F.col("price_eur_mwh"))


def technology_capture_price(generation_measurements: DataFrame, dim_technology: DataFrame, market_measurements: DataFrame,
                             ref_price_component: DataFrame) -> DataFrame:
    """The price each technology earned per grain and year, weighted by its energy, beside the plain mean.

    ``value_factor`` above 1 means that a technology produced when prices were
    high.  Totals of several technologies are left out, and so is energy at times without a price.
    """
    names = dim_technology.filter("is_composite = false").groupBy("technology_id").agg(F.min("technology_name").alias("technology_name"))
    energy = generation_measurements.dropna(subset=["value_mwh", "measured_at"]).join(names, "technology_id")
    priced = energy.join(daily_market_price_series(market_measurements, ref_price_component), ["time_trunc", "measured_at"])
    sums = priced.groupBy("time_trunc", F.year("measured_at").alias("year"), "technology_id", "technology_name").agg(
        F.count(F.lit(1)).alias("points"), F.sum("value_mwh").alias("energy_mwh"),
        F.sum(F.col("value_mwh") * F.col("price_eur_mwh")).alias("earned"), F.avg("price_eur_mwh").alias("mean_price_eur_mwh"))
    with_price = sums.withColumn("capture_price_eur_mwh", safe_divide("earned", "energy_mwh"))
    return with_price.select("time_trunc", "year", "technology_id", "technology_name", "points", "energy_mwh", "capture_price_eur_mwh",
                             "mean_price_eur_mwh", safe_divide("capture_price_eur_mwh", "mean_price_eur_mwh").alias("value_factor"))


class PriceSummaries:
    """A stored summary of the prices of each month, a few kilobytes whatever their number.

    Every refresh writes the months that new loads touch to a folder of its own;
    the newest summary of a month counts.  Summaries of several months merge, so
    questions about longer periods don't read prices again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> list[str]:
        return [p for p in storage.list_children(self.spark, self.root) if storage.is_complete_table(self.spark, p)]

    def read(self) -> DataFrame | None:
        """The current summaries: ``month``, ``version``, ``points``, lowest and highest price, ``newest_load``, ``sketch``."""
        versions = self._versions()
        if not versions:
            return None
        return deduplicate_latest(self.spark.read.parquet(*versions), ["month"], ["version"])

    def refresh(self, prices: DataFrame) -> int:
        """Summarise the months with a price loaded since the last refresh; returns how many months were written.

        ``prices`` are all current ones: ``measured_at``, ``value_eur_mwh`` and ``loaded_at``.
        """
        known, version = self.read(), len(self._versions())
        months = prices.dropna(subset=["value_eur_mwh", "measured_at"]).withColumn("month", month_start("measured_at"))
        if known is not None:
            seen = known.select("month", F.col("newest_load").alias("seen"), F.col("points").alias("counted"))
            now = months.groupBy("month").agg(F.max("loaded_at").alias("newest"), F.count(F.lit(1)).alias("now"))
            touched = now.join(seen, "month", "left").filter("seen is null or newest > seen or now <> counted")
            months = lookup_semi(months, touched, equal=["month"])
        summaries = months.groupBy("month").agg(
            F.lit(version).alias("version"), F.count(F.lit(1)).alias("points"), F.min("value_eur_mwh").alias("min_price"),
            F.max("value_eur_mwh").alias("max_price"), F.max("loaded_at").alias("newest_load"),
            F.kll_sketch_agg_double("value_eur_mwh", SKETCH_K).alias("sketch"))
        path = storage.write_table(summaries, f"{self.root}/version={version:06d}")
        return self.spark.read.parquet(path).count()

    def quantiles(self, quantiles: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
        """Count, range and quantiles per quarter, per year and over all months."""
        stored = self.read()
        periods: dict[str, Column] = {"quarter": F.trunc("month", "quarter"), "year": F.trunc("month", "year"),
                                      "all": F.lit(None).cast("date")}
        rows = stored.select("*", F.explode(F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start"))
                                                      for name, start in periods.items()))).alias("of"))
        merged = rows.groupBy("of.period", "of.period_start").agg(
            F.sum("points").alias("points"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
            F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
        found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"price_p{round(q * 100)}") for q in quantiles]
        return merged.select("period", "period_start", "points", "min_price", "max_price", *found)
