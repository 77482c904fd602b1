import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridlens.operators.dedup import deduplicate_latest
from gridlens.operators.history import scd2_snapshot
from gridlens.operators.merge import SchemaDriftError, merge_upsert, schema_drift


def brute_latest(rows):
    """Reference ranking: latest load, greatest request, null value first, then greatest."""
    best = {}
    for r in rows:
        k = r[0]
        rank = (r[1], r[2], r[3] is None, r[3] if r[3] is not None else 0.0,
                r[4] is None, r[4] if r[4] is not None else 0.0)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return sorted((v[1] for v in best.values()), key=str)


def test_deduplicate_latest_matches_brute_force(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(400):
        rows.append((rnd.choice(["a", "b", "c", None]),
                     t0 + dt.timedelta(hours=rnd.randint(0, 3)),
                     rnd.choice(["r1", "r2", "r3"]),
                     rnd.choice([None, 1.0, 2.0, 3.0]),
                     rnd.choice([None, 0.1, 0.2])))
    # One key holding most rows, as a hot key would.
    rows += [("hot", t0, "r1", float(i % 5), None) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, loaded_at timestamp_ntz, request_id string, "
                                     "v double, p double")
    out = deduplicate_latest(df, ["k"], ["loaded_at", "request_id", "v", "p"],
                             nulls_rank_high=["v", "p"])
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert [str(r) for r in got] == [str(r) for r in brute_latest(rows)]


def test_deduplicate_plan_combines_before_shuffle(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    plan = deduplicate_latest(df, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_deduplicate_moves_each_column_once(spark):
    df = spark.createDataFrame([], "k string, v double, loaded_at string")
    plan = deduplicate_latest(df, ["k"], ["loaded_at", "v"])._jdf.queryExecution().analyzed().toString()
    best = plan.split("max(")[1].split(" AS __best")[0]
    assert (best.count("loaded_at#"), best.count("v#")) == (1, 1)


def test_merge_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("k1", 1.0), ("k2", 2.0)], "id string, v double")
    updates = spark.createDataFrame([("k2", 20.0), ("k3", 30.0)], "id string, v double")
    got = sorted(tuple(r) for r in merge_upsert(target, updates, ["id"]).collect())
    assert got == [("k1", 1.0), ("k2", 20.0), ("k3", 30.0)]
    again = sorted(tuple(r) for r in merge_upsert(
        spark.createDataFrame(got, "id string, v double"), updates, ["id"]).collect())
    assert again == got



def test_month_scoped_merge_matches_plain_merge(spark):
    schema = "id string, measured_at timestamp_ntz, v double"
    t = dt.datetime
    target = spark.createDataFrame([
        ("a", t(2024, 1, 5), 1.0), ("b", t(2024, 1, 20), 2.0),   # January: touched
        ("c", t(2024, 2, 1), 3.0),                                 # February: untouched
        ("n", None, 4.0), ("m", None, 5.0),                        # no measured time
    ], schema)
    updates = spark.createDataFrame([
        ("a", t(2024, 1, 5), 10.0),   # replaces a
        ("d", t(2024, 1, 9), 40.0),   # new key in a touched month
        ("e", t(2024, 3, 1), 50.0),   # new key in a month the target lacks
        ("n", None, 44.0),            # replaces n; m stays
    ], schema)
    plain = sorted(tuple(r) for r in merge_upsert(target, updates, ["id"]).collect())
    scoped = sorted(tuple(r) for r in merge_upsert(
        target, updates, ["id"], month_of="measured_at").collect())
    assert scoped == plain
    assert [r[0] for r in scoped] == ["a", "b", "c", "d", "e", "m", "n"]
    assert dict((r[0], r[2]) for r in scoped)["n"] == 44.0


def test_month_split_is_a_broadcast_join(spark):
    target = spark.range(1000).select(
        F.col("id").cast("string").alias("id"),
        F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("measured_at"))
    updates = target.filter(F.col("id") < "2")
    plan = merge_upsert(target, updates, ["id"], month_of="measured_at") \
        ._jdf.queryExecution().executedPlan().toString()
    month_joins = [line for line in plan.splitlines()
                   if "BroadcastHashJoin" in line and "trunc(" in line]
    assert any("LeftAnti, BuildRight" in line for line in month_joins)
    assert any("LeftSemi, BuildRight" in line for line in month_joins)

def test_schema_drift_refuses(spark):
    target = spark.createDataFrame([("k1", 1.0)], "id string, v double")
    assert schema_drift(target.schema, target.schema) == []
    drifted = target.withColumn("v", F.col("v").cast("string")).withColumn("extra", F.lit(1))
    diffs = sorted(schema_drift(target.schema, drifted.schema))
    assert diffs == [("extra", "added", None, "int"), ("v", "retyped", "double", "string")]
    assert schema_drift(target.schema, target.drop("v").schema) == [("v", "removed", "double", None)]
    with pytest.raises(SchemaDriftError):
        merge_upsert(target, drifted, ["id"])


def test_scd2_add_same_change_remove_return(spark):
    cols = "key string, attr string"

    def catalog(rows):
        return spark.createDataFrame(rows, cols)

    runs = [
        (dt.datetime(2024, 1, 1), [("a", "x")]),               # add
        (dt.datetime(2024, 2, 1), [("a", "x")]),               # same
        (dt.datetime(2024, 3, 1), [("a", "y")]),               # change
        (dt.datetime(2024, 4, 1), []),                          # remove
        (dt.datetime(2024, 5, 1), [("a", "y")]),               # return
    ]
    history = None
    for as_of, rows in runs:
        history = scd2_snapshot(history, catalog(rows), ["key"], ["key", "attr"], as_of)
        history = spark.createDataFrame(history.collect(), history.schema)
    got = sorted((r.attr, r.valid_from, r.valid_to) for r in history.collect())
    assert got == [("x", dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),
                   ("y", dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)),
                   ("y", dt.datetime(2024, 5, 1), None)]
    assert sum(1 for r in history.collect() if r.valid_to is None) == 1


def test_lookups_broadcast_by_size_alone(spark):
    from gridlens.operators.joins import lookup_semi, pair_join

    big = spark.range(10).withColumnRenamed("id", "k")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(lookup_semi(big, big, equal=["k"]))
    assert "BroadcastHashJoin" in plan(pair_join(big, big, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_semi(big, big, equal=["k"])
        assert joined.count() == 10
        assert "BroadcastHashJoin" not in plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
