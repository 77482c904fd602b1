"""The one-pass history replays against an actual snapshot run per load month."""

import datetime as dt
import random

from pyspark.sql import functions as F

from gridlens.plans import catalogs, snapshots
from gridlens.sources import schemas


def staged_generation(spark, rows):
    full = [(f"r{i}", loaded, "estructura_generacion", "month", sid, name, group, flag,
             dt.datetime(2024, 1, 1), 1.0, None) for i, (loaded, sid, name, group, flag)
            in enumerate(rows)]
    return spark.createDataFrame(full, schemas.nullable(schemas.STG_GENERATION))


def iterate(spark, stg_bal, stg_gen, key_cols):
    loads = stg_gen.select("loaded_at").union(stg_bal.select("loaded_at")).collect()
    months = sorted({dt.date(r.loaded_at.year, r.loaded_at.month, 1) for r in loads})
    history = None
    for m in months:
        nxt = dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
        before = F.col("loaded_at") < F.lit(nxt.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        cat = catalogs.ref_technology(stg_bal.filter(before), stg_gen.filter(before))
        history = snapshots.technology_snapshot(cat, nxt, history)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def test_technology_replay_equals_monthly_runs(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(120):
        loaded = dt.datetime(2020, rnd.randint(1, 12), rnd.randint(1, 28), rnd.randint(0, 23))
        rows.append((loaded, rnd.choice([None, 5, 7, 9, 11]),
                     rnd.choice(["Eólica", "Solar", None]),
                     rnd.choice(["Renovable", "No-Renovable", None]),
                     rnd.choice([True, False, None])))
    stg_gen = staged_generation(spark, rows)
    stg_bal = spark.createDataFrame([], schemas.nullable(schemas.STG_BALANCE))
    want = iterate(spark, stg_bal, stg_gen, None)
    got = snapshots.technology_history_replay(stg_bal, stg_gen)
    cols = want.columns
    assert sorted(map(str, got.select(*cols).collect())) == sorted(map(str, want.collect()))


def test_price_component_replay_keeps_renamed_versions_open(spark):
    t = dt.datetime
    rows = [("r1", t(2023, 1, 5), "componentes_precio_cierre", "month", "c1", "Old", "G", False,
             t(2023, 1, 1), 1.0, None),
            ("r2", t(2023, 3, 5), "componentes_precio_cierre", "month", "c1", "New", "G", False,
             t(2023, 3, 1), 1.0, None)]
    stg = spark.createDataFrame(rows, schemas.nullable(schemas.STG_MARKET))
    got = sorted((r.component_name, r.valid_from, r.valid_to)
                 for r in snapshots.price_component_history_replay(stg).collect())
    assert got == [("New", t(2023, 4, 1), None), ("Old", t(2023, 2, 1), None)]
