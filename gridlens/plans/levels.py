"""When the level of a monthly series changed, and its mean between changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources.runtime import ship_package

LEAST_VALUES = 24
"""A shorter series is never cut."""
LEAST_RUN = 12
"""Values between two cuts, at least: a year, so that seasons don't look like changes."""
_SCHEMA = "feed string, series_id string, region_id bigint, start_date date, end_date date, points bigint, mean_value double"


def level_runs(values: np.ndarray, least_values: int = LEAST_VALUES, least_run: int = LEAST_RUN) -> list[int]:
    """Where the runs of constant level start, the first at 0.

    The cuts make the squared distances from each run's mean, plus a price per
    cut, as small as possible; the price grows with the noise between neighbours.
    Of equally good cuts the fewest count, then the earliest.  The best cuts of
    every beginning of the series are found from those of shorter ones, so the
    work grows with the square of its length: some ten thousand steps for a century of months.
    """
    n = len(values)
    if n < least_values:
        return [0]
    centred = values - values.mean()
    price = np.log(n) * np.mean(np.diff(centred) ** 2)
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred ** 2)])
    same = 1e-9 * squares[-1]  # sums that differ by less are equal but for rounding
    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    for end in range(least_run, n + 1):
        for start in [0, *range(least_run, end - least_run + 1)]:
            before = best[start] if start else (0.0, [])
            distance = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            found = before[0] + max(distance, 0.0) + price * (start > 0), [*before[1], start]
            now = best[end]
            if (now is None or found[0] < now[0] - same
                    or found[0] <= now[0] + same and (len(found[1]), found[1]) < (len(now[1]), now[1])):
                best[end] = found
    return best[n][1]


def _runs_of_series(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("measured_at", ignore_index=True)
    starts = level_runs(series["value"].to_numpy())
    rows = []
    for start, end in zip(starts, [*starts[1:], len(series)]):
        run = series.iloc[start:end]
        rows.append((*run.iloc[0][["feed", "series_id", "region_id"]], run["measured_at"].iloc[0].date(), run["measured_at"].iloc[-1].date(),
                     end - start, run["value"].mean()))
    found = pd.DataFrame(rows, columns=["feed", "series_id", "region_id", "start_date", "end_date", "points", "mean_value"])
    return found.astype({"region_id": "Int64"})


def series_level_shifts(generation: DataFrame, balance: DataFrame, market: DataFrame) -> DataFrame:
    """Runs of constant level in every month-grain series of the three measurement tables.

    A series has one value a month, so one task holds it whole.  Absent months
    are not filled, and totals of other series count as series too.
    """
    ship_package(generation.sparkSession)
    series = None
    for feed, table, key, region, value in (("generation", generation, "technology_id", F.lit(None), "value_mwh"),
                                            ("balance", balance, "technology_id", F.col("region_id"), "value_mwh"),
                                            ("market", market, "component_id", F.lit(None), "value_eur_mwh")):
        rows = table.filter("time_trunc = 'month'").select(
            F.lit(feed).alias("feed"), F.col(key).alias("series_id"), region.cast("long").alias("region_id"), "measured_at",
            F.col(value).alias("value")).dropna(subset=["measured_at", "value"])
        series = rows if series is None else series.unionByName(rows)
    return series.groupBy("feed", "series_id", "region_id").applyInPandas(_runs_of_series, _SCHEMA)
