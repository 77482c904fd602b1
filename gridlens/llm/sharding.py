"""Shards of nearly equal size, by sampled splitters and range partitioning.

Records are ordered by a key.  A sample, weighted by size, gives the quantiles
that cut the key's range into pieces; pieces that turn out too full are cut
again by a sample of their own.  Running sums inside the pieces, and over the
pieces' totals, then tell where in the whole order each record lies, so shards
end exactly where their share of the bytes does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.stages import Stage

SHARDS = 24
#: Ranges that the first sample cuts for each shard.
RANGES_PER_SHARD = 4
#: Sampled keys for each range that is to be cut out.
SAMPLES_PER_RANGE = 64
#: A range with more records than this is cut again.
MOST_ROWS = 2_000_000
#: So is a range with more than this many times its share of all bytes.
OVERFULL = 2


def _cuts_up_to(key: Column, cuts: Column, most: int) -> Column:
    """How many of the sorted ``cuts`` are not above ``key``; there are at most ``most``, and halving finds the place."""
    steps = [F.lit(1 << bit) for bit in reversed(range(most.bit_length()))]
    # A place beyond the last cut is null, which is no reason to go on.
    return F.aggregate(F.array(*steps), F.lit(0), lambda at, step: at + F.when(F.get(cuts, at + step - 1) <= key, step).otherwise(0))


def _cut(records: DataFrame, plan: DataFrame, into: str) -> DataFrame:
    """Number the parts of each range that ``plan`` (``range``, ``parts``, ``bytes``) wants cut.

    A record is sampled with a probability in proportion to its size, decided
    by a hash, so a repeated task draws the same ones.  The plan and the
    boundaries have a row per range, and are small enough for every executor.
    """
    drawn = F.pmod(F.xxhash64("row", F.lit(into)), F.lit(1 << 40)) / (1 << 40)
    samples = (records.join(F.broadcast(plan), "range")
               .filter(drawn < F.col("size") * F.col("parts") * SAMPLES_PER_RANGE / F.col("bytes")))
    boundaries = (samples.groupBy("range", "parts").agg(F.sort_array(F.collect_list("key")).alias("keys"))
                  .select("range", F.transform(F.sequence(F.lit(1), F.col("parts") - 1), lambda i: F.element_at(
                      "keys", F.greatest(F.lit(1), (i * F.size("keys") / F.col("parts")).cast("int")))).alias("cuts")))
    most = plan.agg(F.max("parts")).first()[0] or 1
    below = _cuts_up_to(F.col("key"), F.col("cuts"), most)
    return records.join(F.broadcast(boundaries), "range", "left").withColumn(
        into, F.when(F.col("cuts").isNull(), 0).otherwise(below)).drop("cuts")


def assign_shards(records: DataFrame, order: list[Column], size: Column, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (its place in the shard, from 0 without gaps).

    ``order`` are integer columns; records that agree in all of them, repeated rows
    included, may still go to different shards when there are too many for one.
    ``size`` must be positive.  Shards differ by little more than the largest
    record.  An empty table stays empty; with fewer records than shards some
    shards stay empty.
    """
    stage = Stage("sharding")
    columns = records.columns
    numbered = stage.keep(records.select(F.struct(*columns).alias("record"), size.cast("long").alias("size"),
                                         *(c.alias(f"k{i}") for i, c in enumerate(order)))
                          .withColumn("row", F.monotonically_increasing_id()))
    keyed = numbered.select("record", "size", "row", F.lit(0).alias("range"),
                            F.struct(*(f"k{i}" for i in range(len(order))), "row").alias("key"))
    whole = keyed.groupBy("range").agg(F.sum("size").alias("bytes")).withColumn("parts", F.lit(shards * RANGES_PER_SHARD))
    ranged = stage.keep(_cut(keyed, whole, "first").drop("range").withColumnRenamed("first", "range"))

    fullness = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    share = F.sum("bytes").over(Window.partitionBy()) / (shards * RANGES_PER_SHARD)
    parts = F.greatest(F.ceil(F.col("rows") / MOST_ROWS), F.when(F.col("bytes") > OVERFULL * share, F.ceil(F.col("bytes") / share)))
    overfull = fullness.withColumn("parts", parts.cast("int")).filter("parts > 1").select("range", "parts", "bytes")
    pieces = stage.keep(_cut(ranged, overfull, "part"))

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (pieces.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(Window.partitionBy()).alias("all_bytes")))
    inside = Window.partitionBy("range", "part").orderBy("key")
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = stage.keep(
        pieces.join(F.broadcast(totals), ["range", "part"])
        .select("record", (F.col("rows_before") + F.row_number().over(inside)).alias("place"),
                F.floor(middle * shards / F.col("all_bytes")).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        *(F.col("record")[c].alias(c) for c in columns), "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put every document into one of 24 shards with nearly equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    described = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = assign_shards(described, [F.col("text_hash"), F.col("doc_id")], F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
