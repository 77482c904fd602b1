import datetime as dt
import random
from gridlens.streaming.missing import missing_months
from gridlens.streaming.sessions import EventSessions

START = dt.datetime(2024, 3, 31)
EVENTS = "event_id long, ts timestamp_ntz, user_id long"


def _sessions(events):
    found = []
    for user in {u for _, at, u in events if u is not None}:
        run = []
        for at, event in sorted((at, e) for e, at, u in events if u == user and at is not None) + [(dt.datetime.max, None)]:
            if run and at - run[-1][0] > dt.timedelta(minutes=30):
                found.append((user, run[0][0], run[-1][0], len({e for _, e in run})))
                run = []
            run.append((at, event))
    return sorted(found)


def test_late_events_correct_sessions(spark, tmp_path):
    rng = random.Random(8)
    # Made-up events: gaps of exactly thirty minutes, repeated ids and rows, and missing values.
    events = [(rng.randrange(300), START + dt.timedelta(minutes=10 * rng.randrange(400)), rng.choice([1, 2, 2, 2, None])) for _ in range(400)]
    events += events[:40] + [(5, None, 1), (6, START + dt.timedelta(hours=2, microseconds=1), 1)]
    rng.shuffle(events)
    landing, root = f"{tmp_path}/events", f"{tmp_path}/out"
    sessions = EventSessions(spark, root)
    assert sessions.current().count() == 0
    for part in range(3):
        spark.createDataFrame(events[part::3], EVENTS).coalesce(1).write.mode("append").parquet(landing)
        # Each wave is a run of its own, which takes up the checkpoint of the last.
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(landing)
        sessions.start(stream, f"{root}/_checkpoint").awaitTermination()
        seen = [e for k in range(part + 1) for e in events[k::3]]
        assert sorted(map(tuple, sessions.current().collect())) == _sessions(seen)


def test_missing_months_by_hand(spark):
    month, at = (lambda m: dt.date(2024, m, 1)), (lambda m, d: dt.datetime(2024, m, d))
    loads = spark.createDataFrame(
        [("generation", None, "a", month(1), at(2, 15)), ("generation", None, "a", month(2), at(3, 16)), ("generation", None, "a", month(3), at(4, 15)),
         ("generation", None, "b", month(1), at(2, 15)), ("generation", None, "c", month(2), at(9, 1)), ("balance", 8, "a", month(1), at(2, 1))],
        "feed string, geo_id long, series_id string, month_start_date date, first_loaded_at timestamp_ntz")
    assert sorted(map(tuple, missing_months(loads).collect()), key=str) == [
        ("generation", None, "a", month(2), at(3, 16)), ("generation", None, "b", month(2), None), ("generation", None, "b", month(3), None)]
