"""Monthly series whose next month has not arrived by the scheduled run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions.expressions import month_start
from gridlens.sources import storage
from gridlens.streaming.measurements import LOG_STAGING, read_log_stream, union_streams

RUN_DAY = 15
"""Day of the following month on which a month's values are fetched; they are due by its end."""

_SERIES = ["feed", "geo_id", "series_id"]
REPORT = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("geo_id", T.LongType()), T.StructField("series_id", T.StringType()),
    T.StructField("month_start_date", T.DateType()), T.StructField("first_loaded_at", T.TimestampNTZType())])


def first_loads(staged: dict[str, DataFrame]) -> DataFrame:
    """When each month of each series first arrived, from staged rows by feed.  Rows without a series id or time don't count."""
    ids: dict[str, Column] = {"generation": F.col("source_technology_id").cast("string"), "balance": F.col("balance_item_id"),
                              "market": F.trim("source_component_id")}
    frames = [rows.filter("time_trunc = 'month' and measured_at is not null").select(
        F.lit(feed).alias("feed"), (F.col("geo_id") if "geo_id" in rows.columns else F.lit(None)).cast("long").alias("geo_id"),
        ids[feed].alias("series_id"), month_start("measured_at").alias("month_start_date"), "loaded_at") for feed, rows in staged.items()]
    known = union_streams(frames).filter("series_id <> ''")
    return known.groupBy(*_SERIES, "month_start_date").agg(F.min("loaded_at").alias("first_loaded_at"))


def missing_months(loads: DataFrame) -> DataFrame:
    """Months that had not arrived when they were due although the series had begun, with the time they came at last.

    Every month from a series' first to its feed's latest is looked at, so a
    series that fell silent is reported as soon as others of its feed go on.
    """
    latest = loads.groupBy("feed").agg(F.max("month_start_date").alias("latest"))
    spans = loads.groupBy(*_SERIES).agg(F.min("month_start_date").alias("begun")).join(latest, "feed")
    wanted = spans.select(*_SERIES, F.explode(F.sequence("begun", "latest", F.expr("interval 1 month"))).alias("month_start_date"))
    arrived = loads.select(*(F.col(c).alias(f"of_{c}") for c in [*_SERIES, "month_start_date"]), "first_loaded_at")
    same = F.lit(True)
    for column in [*_SERIES, "month_start_date"]:
        same = same & F.col(column).eqNullSafe(F.col(f"of_{column}"))
    before = Window.partitionBy(*_SERIES).orderBy("month_start_date").rowsBetween(Window.unboundedPreceding, -1)
    months = wanted.join(arrived, same, "left").withColumn("begun_at", F.min("first_loaded_at").over(before))
    due = F.date_add(F.add_months("month_start_date", 1), RUN_DAY).cast("timestamp_ntz")
    late = F.col("first_loaded_at").isNull() | (F.col("first_loaded_at") >= due)
    return months.filter(late & (F.col("begun_at") < due)).select(*_SERIES, "month_start_date", "first_loaded_at")


def start_missing_points_stream(spark: SparkSession, log_paths: dict[str, str], root: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish the report anew after each batch of response files, as a version under ``root``.

    The stream's state is one time per series and month, without a watermark: a
    row that comes years late still completes or withdraws its report.
    """
    staged = {log.removesuffix("_response"): stage(read_log_stream(spark, log_paths[log], log, max_files_per_trigger))
              for log, (_, stage) in LOG_STAGING.items()}

    def publish(loads: DataFrame, batch_id: int) -> None:
        storage.write_table(missing_months(loads), f"{root.rstrip('/')}/batch={batch_id:012d}", reuse_complete=True)

    writer = (first_loads(staged).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
