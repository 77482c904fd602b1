"""Response logs rewritten into few files per month, without replayed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.expressions import utf8_bytes
from gridlens.sources import storage


def without_replayed_copies(log: DataFrame) -> DataFrame:
    """One row per ``request_id``; copies come from appends that were replayed after a stop.

    Only the few repeated requests are gathered.  All other rows, bodies
    included, pass without a shuffle.
    """
    repeated = log.groupBy("request_id").agg(F.count("*").alias("copies")).filter("copies > 1").select("request_id")
    once = log.join(repeated, "request_id", "left_anti")
    return once.unionByName(log.join(repeated, "request_id", "left_semi").dropDuplicates(["request_id"]))


def compact_log(log: DataFrame, name: str, path: str) -> DataFrame:
    """Write the compacted log to the new folder ``path`` and report its rows by month of loading.

    The folder appears in one step when everything is written, so readers see
    either the old log or the new one.  Spark sizes the files: a month has one,
    or several when it is large.
    """
    month = F.trunc(F.to_date("loaded_at"), "month")
    before = log.groupBy(month.alias("load_month")).agg(F.count("*").alias("stored_rows"))
    dealt = without_replayed_copies(log).withColumn("load_month", month).hint("rebalance", "load_month")
    storage.write_table(dealt, path, partition_by=["load_month"])
    written = log.sparkSession.read.schema(dealt.schema).parquet(path)
    after = written.groupBy("load_month").agg(F.count("*").alias("kept_rows"), F.sum(utf8_bytes("raw_json")).alias("payload_bytes"))
    return before.join(after, "load_month").select(
        F.lit(name).alias("log_name"), "load_month", "stored_rows", "kept_rows", "payload_bytes")
