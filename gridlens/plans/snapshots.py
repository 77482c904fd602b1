"""Type-2 histories of the technology and price-component catalogs.

``technology_snapshot`` and ``price_component_snapshot`` are single snapshot
runs onto a stored history.  The ``*_history_replay`` functions rebuild the
whole history as if one run had happened after every load month; instead of
looping over months they compute it in one pass, because a catalog built from
everything loaded before a moment only ever grows: a technology's smallest
source id can only fall, and a component tuple, once seen, stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.expressions import surrogate_key, timestamp_key_text
from gridlens.operators.history import scd2_snapshot

TECHNOLOGY_COLUMNS = ["technology_id", "source_technology_id", "technology_name",
                      "energy_category_id", "is_composite"]
COMPONENT_COLUMNS = ["component_id", "source_component_id", "component_name", "group_name",
                     "is_composite"]


def technology_snapshot(ref_technology: DataFrame, as_of: dt.datetime | str,
                        history: DataFrame | None = None) -> DataFrame:
    """One snapshot run of the technology catalog, keyed on ``technology_id``."""
    return scd2_snapshot(history, ref_technology.select(*TECHNOLOGY_COLUMNS),
                         key=["technology_id"], check_cols=TECHNOLOGY_COLUMNS, as_of=as_of)


def price_component_snapshot(ref_price_component: DataFrame, as_of: dt.datetime | str,
                             history: DataFrame | None = None) -> DataFrame:
    """One snapshot run of the component catalog, keyed on the source component id."""
    return scd2_snapshot(history, ref_price_component.select(*COMPONENT_COLUMNS),
                         key=["source_component_id"], check_cols=COMPONENT_COLUMNS,
                         as_of=as_of)


def _run_after_load(loaded_at: str = "loaded_at"):
    """The snapshot run that first sees a load: the first day of the following month."""
    return F.add_months(F.trunc(F.to_date(loaded_at), "month"), 1).cast("timestamp_ntz")


def technology_history_replay(stg_balance: DataFrame, stg_generation: DataFrame) -> DataFrame:
    """The technology history after one snapshot run per load month.

    A run at the start of each month sees everything loaded before it.  A
    technology group (name, energy group, composite flag) enters the catalog
    with the first run after its first load, and its row changes whenever the
    running minimum of its source id falls.  Each change closes the previous
    version and opens a new one at that run.  Rows with a null energy group
    never enter the catalog.
    """
    group = ["technology_name", "energy_group", "is_composite"]
    cols = [*group, "source_technology_id", "loaded_at"]
    rows = (stg_balance.select(*cols).unionByName(stg_generation.select(*cols))
            .filter(F.col("energy_group").isNotNull()))
    # Pre-aggregate to one row per group and run, so a window partition holds
    # at most one row per month of history.
    per_run = rows.groupBy(*group, _run_after_load().alias("run_at")).agg(
        F.min("source_technology_id").alias("run_min"))
    by_run = Window.partitionBy(*group).orderBy("run_at")
    running = per_run.withColumn(
        "source_technology_id",
        F.min("run_min").over(by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    changes = (running
               .withColumn("previous", F.lag("source_technology_id").over(by_run))
               .withColumn("first", F.row_number().over(by_run) == 1)
               .filter(F.col("first")
                       | ~F.col("source_technology_id").eqNullSafe(F.col("previous"))))
    versions = changes.withColumn("valid_to", F.lead("run_at").over(by_run))
    category = surrogate_key("energy_group")
    tech_id = surrogate_key(F.col("technology_name"), category)
    return versions.select(
        tech_id.alias("technology_id"),
        "source_technology_id",
        "technology_name",
        category.alias("energy_category_id"),
        "is_composite",
        surrogate_key(tech_id, timestamp_key_text("run_at")).alias("scd_id"),
        F.col("run_at").alias("updated_at"),
        F.col("run_at").alias("valid_from"),
        F.col("valid_to"),
    )


def price_component_history_replay(stg_market: DataFrame) -> DataFrame:
    """The component history after one snapshot run per load month.

    Every distinct component tuple opens one version at the first run after
    its first load and stays open: the catalog keeps all history, so a rename
    adds a version beside the old one instead of closing it.
    """
    first_run = (stg_market
                 .groupBy("source_component_id", "component_name", "group_name", "is_composite")
                 .agg(F.min(_run_after_load()).alias("run_at")))
    return first_run.select(
        surrogate_key("component_name", "group_name").alias("component_id"),
        "source_component_id", "component_name", "group_name", "is_composite",
        surrogate_key(F.col("source_component_id"), timestamp_key_text("run_at")).alias("scd_id"),
        F.col("run_at").alias("updated_at"),
        F.col("run_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
