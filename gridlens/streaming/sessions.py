"""Sessions of each user's events, corrected by late events instead of closed by a watermark.

Every micro-batch stores its events and works out anew the sessions of the users
that it mentions, from all their stored events; the newest sessions of a user
count.  A batch that is replayed after a restart finds its results complete and
is skipped, so no event is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.sources import storage

SESSION_GAP = dt.timedelta(minutes=30)
"""An event later than this after the one before it starts a new session."""
_EVENT = "user_id bigint, ts timestamp_ntz, event_id bigint"


def sessions_of(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end`` and the number of different event ids of each session.

    Events of one user in one stretch of the gap's length are always in one
    session, so only the first and last time of such stretches are put in order:
    a user has few of them, even one that causes most events.
    """
    width = int(gap.total_seconds() * 1_000_000)
    # From the parts of the wall-clock time, so that no time zone's clock change widens or closes a gap.
    seconds = F.unix_date(F.to_date("ts")) * 86_400 + F.hour("ts") * 3600 + F.minute("ts") * 60
    micros = seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), "ts") * 1_000_000).cast("long")
    placed = events.dropna(subset=["user_id", "ts"]).withColumn("stretch", F.floor(micros / width))
    stretches = placed.groupBy("user_id", "stretch").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.min(micros).alias("from"), F.max(micros).alias("to"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    opens = F.coalesce(F.col("from") - F.lag("to").over(in_order) > width, F.lit(True))
    numbered = (stretches.withColumn("opens", opens.cast("int"))
                .withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    bounds = numbered.groupBy("user_id", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"))
    # Ids are told apart per session and id first, so a long session is counted by many tasks.
    ids = placed.join(numbered.select("user_id", "stretch", "session"), ["user_id", "stretch"]).select("user_id", "session", "event_id").distinct()
    counts = ids.groupBy("user_id", "session").agg(F.count("event_id").alias("events"))
    return bounds.join(counts, ["user_id", "session"]).select("user_id", "session_start", "session_end", "events")


class EventSessions:
    """The sessions under ``root``, kept current by a stream of events."""

    def __init__(self, spark: SparkSession, root: str, gap: dt.timedelta = SESSION_GAP):
        self.spark, self.root, self.gap = spark, root.rstrip("/"), gap

    def _batches(self, name: str) -> list[str]:
        return [p for p in storage.list_children(self.spark, f"{self.root}/{name}") if storage.is_complete_table(self.spark, p)]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.select("user_id", "ts", "event_id").dropna(subset=["user_id", "ts"]).distinct()
        new = storage.write_table(events, f"{self.root}/events/{batch_id:012d}", reuse_complete=True)
        sessions = f"{self.root}/sessions/{batch_id:012d}"
        if storage.is_complete_table(self.spark, sessions):
            return
        stored = self.spark.read.schema(_EVENT).parquet(*self._batches("events"))
        touched = self.spark.read.schema(_EVENT).parquet(new).select("user_id").distinct()
        found = sessions_of(stored.join(touched, "user_id", "left_semi"), self.gap)
        storage.write_table(found.withColumn("batch_id", F.lit(batch_id)), sessions)

    def current(self) -> DataFrame:
        """All sessions, as the newest finished batch left them."""
        batches = self._batches("sessions")
        if not batches:
            return sessions_of(self.spark.createDataFrame([], _EVENT), self.gap)
        written = self.spark.read.parquet(*batches)
        newest = written.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
        return written.join(newest, ["user_id", "batch_id"], "left_semi").drop("batch_id")

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = events.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
