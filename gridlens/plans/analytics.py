"""Reports over the warehouse: data problems worth a look and a few dashboard figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.expressions import (
    date_keys, is_successful_load, month_start, safe_divide, surrogate_key, to_percentage,
)
from gridlens.operators.joins import lookup_semi, pair_join
from gridlens.plans.marts import DAILY_MARKET_COMPONENT
from gridlens.plans import measurements
from gridlens.plans.dimensions import CALENDAR_END, CALENDAR_START
from gridlens.plans.facts import in_calendar
from gridlens.plans.measurements import component_mapped, region_mapped, technology_mapped

REJECT_COLUMNS = ["feed", "request_id", "loaded_at", "series_id", "name", "group_name",
                  "geo_id", "time_trunc", "measured_at", "value", "reason"]


def measurement_rejects(stg_generation: DataFrame, stg_balance: DataFrame,
                        stg_market: DataFrame, ref_technology: DataFrame,
                        ref_regions: DataFrame, ref_price_component: DataFrame) -> DataFrame:
    """Staged rows the measurement builds drop, one per row, with the failed lookup.

    A balance row outside the region catalog is a 'region' reject; otherwise
    a balance or generation row the technology catalog does not know is a
    'technology' reject; a price whose name and group are unknown is a
    'component' reject.
    """
    def shape(df: DataFrame, feed: str, series, name: str, group: str, geo, value: str,
              reason: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "request_id", "loaded_at",
                         series.alias("series_id"), F.col(name).alias("name"),
                         F.col(group).alias("group_name"), geo.alias("geo_id"), "time_trunc",
                         "measured_at", F.col(value).alias("value"), F.lit(reason).alias("reason"))

    tech_id = F.col("source_technology_id").cast("string")
    no_geo = F.lit(None).cast("bigint")
    bal_region = region_mapped(stg_balance, ref_regions, how="left_anti")
    bal_known = region_mapped(stg_balance, ref_regions)
    bal_tech = technology_mapped(bal_known, ref_technology, how="left_anti")
    gen_tech = technology_mapped(stg_generation, ref_technology, how="left_anti")
    mkt = component_mapped(stg_market, ref_price_component, how="left_anti")
    frames = [
        shape(bal_region, "balance", tech_id, "technology_name", "energy_group",
              F.col("geo_id"), "value_mwh", "region"),
        shape(bal_tech, "balance", tech_id, "technology_name", "energy_group",
              F.col("geo_id"), "value_mwh", "technology"),
        shape(gen_tech, "generation", tech_id, "technology_name", "energy_group", no_geo,
              "value_mwh", "technology"),
        shape(mkt, "market", F.col("source_component_id"), "component_name", "group_name",
              no_geo, "value_eur_mwh", "component"),
    ]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def technology_key_conflicts(ref_technology: DataFrame) -> DataFrame:
    """Technology keys held by several catalog rows because of differing composite flags."""
    flag_text = F.coalesce(F.col("is_composite").cast("string"), F.lit("null"))
    return (ref_technology.groupBy("technology_id")
            .agg(F.first("technology_name").alias("technology_name"),
                 F.first("energy_category_id").alias("energy_category_id"),
                 F.count(F.lit(1)).alias("records"),
                 F.array_sort(F.collect_set(flag_text)).alias("flags"))
            .filter(F.col("records") > 1))


def component_renames(ref_price_component: DataFrame) -> DataFrame:
    """Source component ids seen under more than one (name, group) pair.

    The pair count treats nulls as values.  The name and key lists are the
    distinct values per id, which a catalog keeps small.
    """
    pairs = (ref_price_component
             .select("source_component_id", "component_name", "group_name", "component_id")
             .distinct())
    return (pairs.groupBy("source_component_id")
            .agg(F.count_distinct(F.struct("component_name", "group_name")).alias("pairs"),
                 F.array_sort(F.collect_set("component_name")).alias("component_names"),
                 F.array_sort(F.collect_set("component_id")).alias("component_ids"))
            .filter(F.col("pairs") > 1))


def value_revisions(stg_generation: DataFrame) -> DataFrame:
    """Generation points whose value differs between loads, with the value range and load span."""
    point = ["source_technology_id", "technology_name", "time_trunc", "measured_at"]
    return (stg_generation.filter(F.col("measured_at").isNotNull())
            .groupBy(*point)
            .agg(F.count_distinct("request_id").alias("loads"),
                 F.count_distinct("value_mwh").alias("values"),
                 F.min("value_mwh").alias("min_value"),
                 F.max("value_mwh").alias("max_value"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .filter(F.col("values") >= 2))


BACKFILL_FIRST_MONTH = dt.date(2018, 1, 1)
BACKFILL_LAST_MONTH = dt.date(2025, 12, 1)


def region_coverage_gaps(balance_measurements: DataFrame, ref_regions: DataFrame,
                         first_month: dt.date = BACKFILL_FIRST_MONTH,
                         last_month: dt.date = BACKFILL_LAST_MONTH) -> DataFrame:
    """(region, month) pairs of the backfill span with no month-grain balance row.

    The grid is generated per region with ``sequence`` (no join), then the
    months that have data are removed with an anti join.
    """
    grid = ref_regions.select(
        "region_id",
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start_date"))
    covered = (balance_measurements.filter(F.col("time_trunc") == "month")
               .select("region_id", month_start("measured_at").alias("month_start_date"))
               .distinct())
    return grid.join(covered, ["region_id", "month_start_date"], "left_anti")


def generation_balance_reconciliation(monthly_generation_mix: DataFrame,
                                      monthly_balance_region: DataFrame,
                                      ref_regions: DataFrame) -> DataFrame:
    """National monthly generation per technology against the sum over whole systems.

    Communities overlap the systems, so only regions whose type is not
    'ccaa' are summed.
    """
    systems = ref_regions.filter(F.col("region_type") != "ccaa").select("region_id")
    system_sum = (lookup_semi(monthly_balance_region, systems, equal=["region_id"])
                  .groupBy("month_start_date", "technology_id")
                  .agg(F.sum("balance_mwh").alias("system_balance_mwh")))
    gen = monthly_generation_mix.select("month_start_date", "technology_id", "generation_mwh")
    joined = gen.join(system_sum, ["month_start_date", "technology_id"], "full_outer")
    return joined.select(
        "month_start_date", "technology_id", "generation_mwh", "system_balance_mwh",
        (F.col("generation_mwh") - F.col("system_balance_mwh")).alias("difference_mwh"))


def failed_request_report(logs: dict[str, DataFrame]) -> DataFrame:
    """Request windows that never loaded successfully, with attempts and the latest failure.

    Windows compare as exact text; a null region matches a null region.  The
    aggregate keeps one running maximum per window, so a window retried
    thousands of times is still reduced map-side.
    """
    window = ["endpoint_name", "geo_id", "time_trunc", "start_date", "end_date"]
    frames = []
    for name, log in logs.items():
        if "geo_id" not in log.columns:
            log = log.withColumn("geo_id", F.lit(None).cast("string"))
        frames.append(log.select(F.lit(name).alias("source_name"), *window, "request_id",
                                 "loaded_at", "http_status_code", "error_message",
                                 F.coalesce(is_successful_load(), F.lit(False)).alias("ok")))
    rows = frames[0]
    for df in frames[1:]:
        rows = rows.unionByName(df)
    latest = F.max(F.struct("loaded_at", "request_id", "http_status_code", "error_message"))
    per_window = (rows.groupBy("source_name", *window)
                  .agg(F.max("ok").alias("ever_ok"),
                       F.count_distinct("request_id").alias("attempts"),
                       latest.alias("last")))
    return per_window.filter(~F.col("ever_ok")).select(
        "source_name", *window, "attempts",
        F.col("last.http_status_code").alias("last_status"),
        F.col("last.error_message").alias("last_error"),
        F.col("last.loaded_at").alias("last_loaded_at"))


DISTINCT_RSD = 0.01
"""Relative standard deviation asked of the distinct-count sketch (errors above 5% are
five standard deviations out)."""


def approx_distinct_points_by_month(stg_balance: DataFrame, stg_generation: DataFrame,
                                    stg_market: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct series points per feed and measured month, beside the exact row count.

    A HyperLogLog++ sketch per group is merged map-side, so the estimate
    never needs the points of a month gathered in one place.
    """
    def points(df: DataFrame, feed: str, series, geo) -> DataFrame:
        return df.filter(F.col("measured_at").isNotNull()).select(
            F.lit(feed).alias("feed"), series.alias("series"), geo.alias("geo_id"),
            "time_trunc", "measured_at")

    no_geo = F.lit(None).cast("bigint")
    rows = (points(stg_balance, "balance", F.col("balance_item_id"), F.col("geo_id"))
            .unionByName(points(stg_generation, "generation",
                                F.col("source_technology_id").cast("string"), no_geo))
            .unionByName(points(stg_market, "market", F.col("source_component_id"), no_geo)))
    point = F.struct("series", "geo_id", "time_trunc", "measured_at")
    return (rows.groupBy("feed", month_start("measured_at").alias("month_start_date"))
            .agg(F.approx_count_distinct(point, rsd).alias("distinct_points"),
                 F.count(F.lit(1)).alias("rows")))


QUANTILE_ACCURACY = 10_000
"""Sketch accuracy for price quantiles: rank error at most 1/10,000 of the points."""


def daily_market_prices(market_measurements: DataFrame, ref_price_component: DataFrame,
                        grain: str) -> DataFrame:
    """Daily-market prices of one grain with a value."""
    daily = ref_price_component.filter(
        F.lower("component_name") == F.lit(DAILY_MARKET_COMPONENT)).select("component_id")
    rows = market_measurements.filter((F.col("time_trunc") == grain)
                                      & F.col("value_eur_mwh").isNotNull())
    return lookup_semi(rows, daily, equal=["component_id"])


def approx_price_quantiles_by_month(market_measurements: DataFrame,
                                    ref_price_component: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the hourly daily-market price per month."""
    prices = daily_market_prices(market_measurements, ref_price_component, "hour")
    q = F.percentile_approx("value_eur_mwh", [0.5, 0.9, 0.99], accuracy)
    return (prices.groupBy(month_start("measured_at").alias("month_start_date"))
            .agg(F.count(F.lit(1)).alias("points"), q.alias("q"))
            .select("month_start_date", "points",
                    F.col("q")[0].alias("price_p50"), F.col("q")[1].alias("price_p90"),
                    F.col("q")[2].alias("price_p99")))


def renewable_price_fit(monthly_renewable_vs_price: DataFrame) -> DataFrame:
    """Least-squares line of the monthly daily-market price on the renewable share.

    One row: months used, slope, intercept and R squared; all three are null
    with fewer than two months or when every share is equal.
    """
    rows = monthly_renewable_vs_price.filter(
        F.col("renewable_share").isNotNull() & F.col("market_price_eur_mwh").isNotNull())
    y, x = F.col("market_price_eur_mwh"), F.col("renewable_share")
    fit = rows.agg(F.count(F.lit(1)).alias("months"),
                   F.regr_slope(y, x).alias("slope"),
                   F.regr_intercept(y, x).alias("intercept"),
                   F.regr_r2(y, x).alias("r_squared"),
                   F.var_pop(x).alias("x_var"))
    defined = (F.col("months") >= 2) & (F.col("x_var") > 0)
    return fit.select(
        "months",
        F.when(defined, F.col("slope")).alias("slope"),
        F.when(defined, F.col("intercept")).alias("intercept"),
        F.when(defined, F.col("r_squared")).alias("r_squared"))



LATE_AFTER_DAYS = 365
"""A correction counts as late when its load is this many days after the measured time."""


def late_corrections(stg_generation: DataFrame, stg_balance: DataFrame, stg_market: DataFrame,
                     ref_technology: DataFrame, ref_regions: DataFrame,
                     ref_price_component: DataFrame,
                     late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Measurement points whose kept value came late and differs from the first value loaded.

    Per measurement key, the first load (earliest load time, then smallest
    request id) and the kept row (the one the measurement tables keep) are
    both found with one aggregate, combined map-side.  A point is reported
    when the kept row was loaded more than ``late_after_days`` after the
    measured time and its value differs from the first one (nulls compare as
    values).
    """
    feeds = [
        ("generation", measurements.generation_candidates(stg_generation, ref_technology),
         "generation_id", "technology_id", "value_mwh"),
        ("balance", measurements.balance_candidates(stg_balance, ref_technology, ref_regions),
         "balance_id", "technology_id", "value_mwh"),
        ("market", measurements.market_candidates(stg_market, ref_price_component),
         "market_id", "component_id", "value_eur_mwh"),
    ]
    frames = []
    for feed, rows, key, series, value in feeds:
        # Earliest load, then smallest request id; a repeated point in that
        # load gives its null value first, else its smallest value.
        first = F.min(F.struct("loaded_at", "request_id", F.col(value).isNotNull().alias("s"),
                               F.col(value).alias("v")))
        kept = F.max(F.struct("loaded_at", "request_id", F.col(value).isNull().alias("n"),
                              F.col(value).alias("v"), F.col("source_percentage").isNull(),
                              "source_percentage"))
        per_key = rows.groupBy(key, series, "time_trunc", "measured_at").agg(
            first.alias("first"), kept.alias("kept"))
        late = F.col("kept.loaded_at") > F.timestamp_add(
            "DAY", F.lit(late_after_days), F.col("measured_at"))
        frames.append(per_key.filter(
            late & ~F.col("kept.v").eqNullSafe(F.col("first.v"))).select(
            F.lit(feed).alias("feed"), F.col(key).alias("record_id"),
            F.col(series).alias("series_id"), "time_trunc", "measured_at",
            F.col("first.loaded_at").alias("first_loaded_at"),
            F.col("first.v").alias("first_value"),
            F.col("kept.loaded_at").alias("kept_loaded_at"),
            F.col("kept.v").alias("kept_value"),
            F.datediff(F.to_date("kept.loaded_at"), F.to_date("measured_at"))
            .alias("days_after")))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out



def late_correction_summary(late: DataFrame) -> DataFrame:
    """Per feed and month of loading: how many kept values were late corrections, and how late.

    ``late`` is the output of :func:`late_corrections`.  The month is that of
    the load that brought the kept value.  The median delay is exact: Spark's
    ``median`` keeps a count per distinct value and merges partial counts
    map-side, and a delay in whole days has few distinct values, so a month
    holding most corrections still aggregates in bounded memory.
    """
    return (late.groupBy("feed", F.trunc(F.to_date("kept_loaded_at"), "month")
                         .alias("load_month"))
            .agg(F.count(F.lit(1)).alias("corrections"),
                 F.count_distinct("series_id").alias("series"),
                 F.median("days_after").cast("double").alias("median_days_after"),
                 F.max("days_after").alias("max_days_after")))


def generation_year_over_year(monthly_generation_mix: DataFrame) -> DataFrame:
    """Each technology's monthly generation beside the same month one year earlier.

    One window, partitioned by technology and calendar month and ordered by
    month, finds the previous year's row without a self-join; a partition
    holds one row per year, so it stays small however large the raw data is.
    The previous row counts only when it is exactly twelve months earlier, so
    a missing year gives nulls instead of a comparison with an older year.
    The relative change is 0 when last year's value is 0.
    """
    same_month = Window.partitionBy("technology_id", F.month("month_start_date")).orderBy(
        "month_start_date")
    prev_month = F.lag("month_start_date").over(same_month)
    one_year_back = prev_month == F.add_months("month_start_date", -12)

    def last_year(c: str) -> Column:
        return F.when(one_year_back, F.lag(c).over(same_month))

    rows = monthly_generation_mix.select(
        "month_start_date", "technology_id", "generation_mwh",
        last_year("generation_mwh").alias("previous_year_mwh"),
        F.col("generation_share_pct").alias("share_pct"),
        last_year("generation_share_pct").alias("previous_year_share_pct"))
    change = F.col("generation_mwh") - F.col("previous_year_mwh")
    return rows.select(
        "month_start_date", "technology_id", "generation_mwh", "previous_year_mwh",
        change.alias("change_mwh"),
        to_percentage(safe_divide(change, F.col("previous_year_mwh"))).alias("change_pct"),
        "share_pct", "previous_year_share_pct")

DEMAND_GROUP = "Demanda"
"""Energy group of the balance items that measure demand."""


def hourly_demand_profile(fct_balance: DataFrame, dim_technology: DataFrame,
                          dim_region: DataFrame) -> DataFrame:
    """Average demand per whole electrical system, demand item, month and hour of the day.

    Reads hour-grain balance facts of non-composite items in the demand group,
    for regions that are whole systems (communities overlap them).  Items stay
    apart: some are consumption, others signed exchange balances.
    """
    demand = dim_technology.filter(
        (F.col("energy_category_name") == DEMAND_GROUP)
        & (F.col("is_composite") == F.lit(False))).select("technology_id")
    systems = dim_region.filter(F.col("region_type") != "ccaa").select("region_id")
    rows = lookup_semi(lookup_semi(fct_balance.filter(F.col("time_trunc") == "hour"),
                                   demand, equal=["technology_id"]),
                       systems, equal=["region_id"])
    return (rows.groupBy("region_id", "technology_id", "month_start_date",
                         F.hour("measured_at").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.avg("balance_mwh").alias("avg_mwh"),
                 F.min("balance_mwh").alias("min_mwh"),
                 F.max("balance_mwh").alias("max_mwh")))


FINAL_PRICE_GROUP = "Precio total"
"""Group of the composite price component that is the final price."""


def monthly_price_breakdown(fct_market: DataFrame, dim_price_component: DataFrame) -> DataFrame:
    """Mean monthly price of each price component beside the month's final price.

    The final price is the mean of the composite components of the final-price
    group; each non-composite component gets its mean price and its share of
    that final price.  The catalog may hold a component several times, and the
    fact then repeats its points, so both are reduced to one row per component
    and per point first.
    """
    comps = (dim_price_component.groupBy("component_id")
             .agg(F.min("component_name").alias("component_name"), F.min("group_name").alias("group_name"),
                  F.min("is_composite").alias("is_composite")))
    prices = fct_market.filter(F.col("time_trunc") == "month").dropDuplicates(["market_id"])
    rows = pair_join(prices, comps, "component_id")
    final = (rows.filter((F.col("group_name") == FINAL_PRICE_GROUP)
                         & (F.col("is_composite") == F.lit(True)))
             .groupBy("month_start_date")
             .agg(F.avg("market_component_eur_mwh").alias("final_price_eur_mwh")))
    parts = (rows.filter(F.col("is_composite") == F.lit(False))
             .groupBy("month_start_date", "component_id")
             .agg(F.first("component_name").alias("component_name"),
                  F.first("group_name").alias("group_name"),
                  F.count(F.lit(1)).alias("points"),
                  F.avg("market_component_eur_mwh").alias("price_eur_mwh")))
    share = safe_divide("price_eur_mwh", "final_price_eur_mwh")
    return parts.join(final, "month_start_date", "left").select(
        "month_start_date", "component_id", "component_name", "group_name", "points",
        "price_eur_mwh", "final_price_eur_mwh", share.alias("share_of_final"),
        to_percentage(share).alias("share_of_final_pct"))


def regional_renewable_ranking(monthly_balance_region: DataFrame, dim_technology: DataFrame,
                               dim_region: DataFrame) -> DataFrame:
    """Regions ranked each month by the renewable share of their own generation.

    Communities are ranked among themselves and so are whole systems, since
    the two overlap in area.  Demand and storage are no generation.  Equal
    shares have equal ranks.
    """
    def of_category(name: str) -> DataFrame:
        known = dim_technology.filter(F.col("energy_category_name") == name).select("technology_id")
        return lookup_semi(monthly_balance_region.filter(F.col("balance_mwh").isNotNull()), known, equal=["technology_id"])

    renewable = of_category("Renovable").withColumn("renewable", F.col("balance_mwh"))
    rows = renewable.unionByName(of_category("No-Renovable").withColumn("renewable", F.lit(0.0)))
    shares = (rows.groupBy("month_start_date", "region_id")
              .agg(F.sum("renewable").alias("renewable_mwh"), F.sum("balance_mwh").alias("generation_mwh"))
              .join(dim_region, "region_id")
              .withColumn("renewable_share", safe_divide("renewable_mwh", "generation_mwh")))
    peers = Window.partitionBy("month_start_date", F.col("region_type") == "ccaa").orderBy(F.desc("renewable_share"))
    return shares.select("month_start_date", "region_id", "region_name", "renewable_mwh", "generation_mwh",
                         "renewable_share", F.rank().over(peers).cast("bigint").alias("renewable_rank"))


def fct_generation_as_of_version(generation_measurements: DataFrame, technology_history: DataFrame,
                                 start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Generation facts beside the stored technology version that was valid when they were measured.

    Two versions valid at once give two rows; a fact without one stays, with
    nulls.  Versions are few, so each fact meets only those of its technology.
    """
    history = technology_history.select(
        surrogate_key(F.col("technology_name"), surrogate_key("energy_group")).alias("version_of"),
        "version_id", "source_technology_id", "is_composite", "valid_from", "valid_to")
    valid = ((F.col("technology_id") == F.col("version_of")) & (F.col("valid_from") <= F.col("measured_at"))
             & (F.col("valid_to").isNull() | (F.col("measured_at") < F.col("valid_to"))))
    day, month = date_keys("measured_at")
    facts = generation_measurements.filter(in_calendar("measured_at", start, end))
    return facts.join(history, valid, "left").select(
        "generation_id", day.alias("date_id"), month.alias("month_start_date"), "technology_id",
        "time_trunc", "measured_at", F.col("value_mwh").alias("generation_mwh"),
        F.col("source_percentage").alias("generation_share"), to_percentage("source_percentage").alias("generation_share_pct"),
        "request_id", "loaded_at", "version_id", "source_technology_id", "is_composite", "valid_from", "valid_to")


def source_total_reconciliation(stg_generation: DataFrame, stg_balance: DataFrame, stg_market: DataFrame) -> DataFrame:
    """Every total that the source reports beside the sum of its parts in the same response.

    The staging tables must hold each response once, also where a replayed
    append stored it twice (see ``compaction.without_replayed_copies``).  Totals of the balance are compared within their energy group, the others
    with all parts of the response.
    """
    def feed(name: str, staged: DataFrame, group: str, series: str, value: str, within_group: bool) -> DataFrame:
        geo = F.col("geo_id") if "geo_id" in staged.columns else F.lit(None).cast("bigint")
        rows = staged.filter(F.col("is_composite").isNotNull()).select(
            F.lit(name).alias("feed"), "request_id", geo.alias("geo_id"), F.col(group).alias("group_name"),
            F.col(series).alias("series_name"), "time_trunc", "measured_at", "is_composite", F.col(value).alias("value"))
        point = ["feed", "request_id", "measured_at", *(["group_name"] if within_group else [])]
        totals = (rows.filter("is_composite")
                  .groupBy("feed", "request_id", "geo_id", "group_name", "series_name", "time_trunc", "measured_at")
                  .agg(F.sum("value").alias("total_value")))
        parts = rows.filter("not is_composite").groupBy(*point).agg(F.sum("value").alias("parts_value"))
        renamed = parts.select(*(F.col(c).alias(f"part_{c}") for c in point), "parts_value")
        same = [F.col(c).eqNullSafe(F.col(f"part_{c}")) for c in point]
        return totals.join(renamed, same, "left").select(*totals.columns, "parts_value")

    return (feed("generation", stg_generation, "energy_group", "technology_name", "value_mwh", False)
            .unionByName(feed("balance", stg_balance, "energy_group", "technology_name", "value_mwh", True))
            .unionByName(feed("market", stg_market, "group_name", "component_name", "value_eur_mwh", False))
            .select("feed", "request_id", "geo_id", "group_name", "series_name", "time_trunc", "measured_at",
                    "total_value", "parts_value"))
