"""Which technology names and source ids denote one technology.

The source renames technologies and gives one name several ids.  A name and an
id that were ever staged together belong together, and so does everything that
such pairs connect.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.components import connected_components
from gridlens.sources.runtime import ship_package


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Text in canonical composition: a letter and its accent as one character.  Spark has no function for it."""
    return names.map(lambda name: None if name is None else unicodedata.normalize("NFC", name))


def same_name(name: Column) -> Column:
    """Names are the same when this is equal: composed and in lower case; accents and inner spaces matter."""
    return F.lower(composed(name))


def technology_alias_groups(stg_balance: DataFrame, stg_generation: DataFrame) -> DataFrame:
    """One row per staged pair of name and source id, with its alias group's smallest id and its numbers of names and ids.

    A pair with one null links nothing and forms a group with what else has its
    name or its id; a pair of two nulls is left out.
    """
    ship_package(stg_balance.sparkSession)
    pair = ["technology_name", "source_technology_id"]
    staged = stg_balance.select(*pair).unionByName(stg_generation.select(*pair))
    # Few pairs are left after this, so names are composed once each and not once per point.
    counted = staged.groupBy(*pair).agg(F.count(F.lit(1)).alias("points")).filter("technology_name is not null or source_technology_id is not null")
    name = F.concat(F.lit("name "), same_name(F.col("technology_name")))
    source_id = F.concat(F.lit("id "), F.col("source_technology_id").cast("string"))
    known = counted.select("*", F.coalesce(name, source_id).alias("node"), F.coalesce(source_id, name).alias("other"))
    members = connected_components(known, "node", "other")
    grouped = known.join(members, "node")
    groups = grouped.groupBy("component").agg(
        F.min("source_technology_id").alias("canonical_source_id"),
        F.count_distinct(F.when(F.col("technology_name").isNotNull(), F.col("node"))).alias("group_names"),
        F.count_distinct("source_technology_id").alias("group_ids"))
    return grouped.join(groups, "component").select(*pair, "points", "canonical_source_id", "group_names", "group_ids")
