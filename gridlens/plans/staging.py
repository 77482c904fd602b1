"""Silver staging: flatten successful responses into one typed row per series point.

Bodies are parsed with ``from_json`` against a schema that declares every leaf
as text.  Numbers, booleans and numeric text then all arrive as text and are
parsed afterwards with ``try_cast``, so a bad leaf becomes a null instead of
voiding the whole body.  An array element that is no object would still void its
array; a body with such a gap is read again as a variant, element by element.
Levels that are missing, empty or not arrays give no rows, because ``explode``
of a null or empty array yields nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.expressions import (
    clean_text, is_successful_load, json_flag, strict_long, try_double, try_integer,
    try_wall_clock,
)

_POINTS = "array<struct<datetime:string, value:string, percentage:string>>"

GENERATION_BODY = (
    "struct<included:array<struct<id:string, attributes:struct<title:string, type:string, "
    f"composite:string, values:{_POINTS}>>>>")

BALANCE_BODY = (
    "struct<included:array<struct<attributes:struct<title:string, content:array<struct<"
    "id:string, attributes:struct<title:string, description:string, composite:string, "
    f"values:{_POINTS}>>>>>>>")

MARKET_BODY = (
    "struct<included:array<struct<attributes:struct<title:string, content:array<struct<"
    f"id:string, attributes:struct<title:string, composite:string, values:{_POINTS}>>>>>>>")


def _leaves(element: Column, **paths: str) -> list[Column]:
    return [F.try_variant_get(element, path, "string").alias(name) for name, path in paths.items()]


def _each(element: Column, path: str, read: Callable[[Column], Column]) -> Column:
    """``read`` applied to every element of the array at ``path``, whatever the elements are."""
    return F.transform(F.try_variant_get(element, path, "array<variant>"), read)


def _points(element: Column) -> Column:
    return _each(element, "$.attributes.values", lambda p: F.struct(
        *_leaves(p, datetime="$.datetime", value="$.value", percentage="$.percentage"))).alias("values")


def _generation_series(element: Column) -> Column:
    return F.struct(*_leaves(element, id="$.id"), F.struct(
        *_leaves(element, title="$.attributes.title", type="$.attributes.type",
                 composite="$.attributes.composite"), _points(element)).alias("attributes"))


def _group_of(**item_leaves: str) -> Callable[[Column], Column]:
    def item(element: Column) -> Column:
        return F.struct(*_leaves(element, id="$.id"), F.struct(
            *_leaves(element, **item_leaves), _points(element)).alias("attributes"))

    return lambda group: F.struct(F.struct(
        *_leaves(group, title="$.attributes.title"),
        _each(group, "$.attributes.content", item).alias("content")).alias("attributes"))


def _included(loads: DataFrame, columns: list[str], body_schema: str, has_gap: Callable[[Column], Column],
              read: Callable[[Column], Column], series: Callable[[Column], Column] = lambda included: included) -> DataFrame:
    """One row per series of each body, as ``e``; where a body has a gap, its elements are read one by one.

    ``series`` makes the series of the ``included`` elements.  A body is parsed in a
    step of its own: inside ``explode`` each mention would parse it again.
    """
    parsed = F.col("parsed")
    careful = _each(F.try_parse_json("raw_json"), "$.included", read)
    included = F.when(parsed.isNull() | F.exists(parsed, has_gap), careful).otherwise(parsed)
    return loads.withColumn("parsed", F.from_json("raw_json", body_schema).getField("included")).select(
        *columns, F.explode(series(included)).alias("e"))


def _items(groups: Column) -> Column:
    """The items of all groups, each with its group's title: rows of whole groups would be copied for every item."""
    items = F.transform(groups, lambda group: F.transform(group.attributes.content, lambda item: F.struct(
        group.attributes.title.alias("group_title"), item.alias("i"))))
    return F.flatten(F.filter(items, lambda found: found.isNotNull()))


def _points_of(series: DataFrame, columns: list[str | Column]) -> DataFrame:
    """One row per point in ``points``; everything else in a row is worked out once per series."""
    return series.select("*", F.explode("points").alias("p")).select(*columns)


def successful_loads(log: DataFrame) -> DataFrame:
    """Rows with no error, a 2xx status and a body; a null status is dropped."""
    return log.filter(is_successful_load())


def spread_bodies(loads: DataFrame) -> DataFrame:
    """Deal bodies out by request, into ``spark.sql.shuffle.partitions`` parts at most.

    Parsing costs far more than moving a body, and a stored file may have all
    its bodies in one row group, which a single task would read and parse.
    """
    return loads.repartition("request_id")


def stg_generation(log: DataFrame) -> DataFrame:
    """One row per technology series point of every successful generation load.

    The source technology id is the series ``id``; the energy group is the
    series' ``attributes.type``.  There is no region.
    """
    loads = spread_bodies(successful_loads(log).select(
        "request_id", "loaded_at", "endpoint_name", "time_trunc", "raw_json"))
    envelope = ["request_id", "loaded_at", "endpoint_name", "time_trunc"]
    series = _included(loads, envelope, GENERATION_BODY, lambda s: s.attributes["values"].isNull(), _generation_series)
    return _points_of(series.select(
        *envelope,
        try_integer("e.id").alias("source_technology_id"),
        clean_text("e.attributes.title").alias("technology_name"),
        clean_text("e.attributes.type").alias("energy_group"),
        json_flag("e.attributes.composite").alias("is_composite"),
        F.col("e.attributes.values").alias("points"),
    ), [*envelope, "source_technology_id", "technology_name", "energy_group", "is_composite", *_measured("value_mwh")])


def _measured(value: str) -> list[Column]:
    return [try_wall_clock("p.datetime").alias("measured_at"), try_double("p.value").alias(value),
            try_double("p.percentage").alias("source_percentage")]


def _grouped_series(log: DataFrame, body_schema: str, extra: list[str], **item_leaves: str) -> DataFrame:
    loads = spread_bodies(successful_loads(log).select(
        "request_id", "loaded_at", "endpoint_name", *extra, "time_trunc", "raw_json"))

    def has_gap(group: Column) -> Column:
        content = group.attributes.content
        return content.isNull() | F.exists(content, lambda i: i.attributes["values"].isNull())

    envelope = ["request_id", "loaded_at", "endpoint_name", *extra, "time_trunc"]
    return _included(loads, envelope, body_schema, has_gap, _group_of(**item_leaves), _items).select(*envelope, "e.group_title", "e.i")


def stg_balance(log: DataFrame) -> DataFrame:
    """One row per group, item and point of every successful regional balance load.

    The group title is the energy group, the item ``id`` the balance item and
    the item's ``attributes.description`` the source technology id.  A region
    id that is not a whole number fails the job.
    """
    series = _grouped_series(
        log, BALANCE_BODY, ["geo_id"], title="$.attributes.title",
        description="$.attributes.description", composite="$.attributes.composite")
    return _points_of(series.select(
        "request_id", "loaded_at", "endpoint_name",
        strict_long("geo_id", "geo_id").alias("geo_id"),
        "time_trunc",
        F.col("i.id").alias("balance_item_id"),
        try_integer("i.attributes.description").alias("source_technology_id"),
        clean_text("i.attributes.title").alias("technology_name"),
        clean_text("group_title").alias("energy_group"),
        json_flag("i.attributes.composite").alias("is_composite"),
        F.col("i.attributes.values").alias("points"),
    ), ["request_id", "loaded_at", "endpoint_name", "geo_id", "time_trunc", "balance_item_id", "source_technology_id",
        "technology_name", "energy_group", "is_composite", *_measured("value_mwh")])


def stg_market(log: DataFrame) -> DataFrame:
    """One row per group, price component and point of every successful market load.

    Prices are EUR/MWh.  The component id is the source's text, spaces kept.
    """
    series = _grouped_series(log, MARKET_BODY, [], title="$.attributes.title",
                             composite="$.attributes.composite")
    return _points_of(series.select(
        "request_id", "loaded_at", "endpoint_name", "time_trunc",
        F.col("i.id").alias("source_component_id"),
        clean_text("i.attributes.title").alias("component_name"),
        clean_text("group_title").alias("group_name"),
        json_flag("i.attributes.composite").alias("is_composite"),
        F.col("i.attributes.values").alias("points"),
    ), ["request_id", "loaded_at", "endpoint_name", "time_trunc", "source_component_id", "component_name", "group_name",
        "is_composite", *_measured("value_eur_mwh")])
