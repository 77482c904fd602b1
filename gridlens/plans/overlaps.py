"""Stored request windows that overlap and disagree about the points they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.dedup import deduplicate_latest

_WINDOW = ["start_date", "end_date"]
_SERIES = ["feed", "geo_id", "time_trunc", "group_name", "series_name", "measured_at"]


def window_points(staged: DataFrame, log: DataFrame, feed: str) -> DataFrame:
    """The points of every response of a feed, with the window that was requested; a window may be loaded several times."""
    group, name, value = (("group_name", "component_name", "value_eur_mwh") if feed == "market"
                          else ("energy_group", "technology_name", "value_mwh"))
    geo = F.col("geo_id") if "geo_id" in staged.columns else F.lit(None)
    # Copies of a response share its id and its window.  One row per response is hashed, so its many points needn't be sorted to meet it.
    windows = log.groupBy("request_id").agg(*(F.min(c).alias(c) for c in _WINDOW)).hint("shuffle_hash")
    return staged.filter("measured_at is not null").join(windows, "request_id").select(
        F.lit(feed).alias("feed"), geo.cast("long").alias("geo_id"), "time_trunc", F.col(group).alias("group_name"),
        F.col(name).alias("series_name"), "measured_at", *_WINDOW, F.col(value).alias("value"), "loaded_at", "request_id")


def overlapping_request_windows(points: DataFrame) -> DataFrame:
    """Pairs of windows of one feed, region and grain that share a point with different values.

    Each window holds its latest value of a point.  Windows meet on the points
    they share, by equality, so no time ranges are compared.  Rows are dealt out
    by point and sorted once, which serves both steps: a point has one row per
    response over it, and after the first step one per window, a handful however
    large the logs are.
    """
    latest = deduplicate_latest(points.repartition(*_SERIES), [*_SERIES, *_WINDOW], order=["loaded_at", "request_id", "value"],
                                nulls_rank_high=["value"])
    later = Window.partitionBy(*_SERIES).orderBy(*_WINDOW).rowsBetween(1, Window.unboundedFollowing)
    pairs = latest.withColumn("later", F.collect_list(F.struct(*_WINDOW, "value")).over(later)).withColumn("second", F.explode("later"))
    differs = ~F.col("value").eqNullSafe(F.col("second.value"))
    return pairs.groupBy(
        "feed", "geo_id", "time_trunc", F.col("start_date").alias("first_start_date"), F.col("end_date").alias("first_end_date"),
        F.col("second.start_date").alias("second_start_date"), F.col("second.end_date").alias("second_end_date")).agg(
        F.count(F.lit(1)).alias("shared_points"), F.count_if(differs).alias("differing_points"),
        F.max(F.when(differs, F.abs(F.col("value") - F.col("second.value")))).alias("max_difference")).filter("differing_points > 0")
