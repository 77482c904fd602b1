import random

import pytest
from pyspark.sql import functions as F

from gridlens.llm import sharding


@pytest.mark.parametrize("most_rows", [2_000_000, 5])
def test_shards_are_even_and_slots_have_no_gaps(spark, monkeypatch, most_rows):
    monkeypatch.setattr(sharding, "MOST_ROWS", most_rows)
    rng = random.Random(2)
    # A third of the rows share one key; some rows are repeated as a whole.
    rows = [(7, 50, "hot") for _ in range(400)] + [(rng.randrange(10**9), rng.randint(1, 90), "x") for _ in range(800)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "key long, bytes long, range string"), [F.col("key")], F.col("bytes"), 6)
    found = out.collect()
    assert out.columns == ["key", "bytes", "range", "shard", "slot"]
    assert sorted((r.key, r.bytes, r.range) for r in found) == sorted(rows)
    sizes = [sum(r.bytes for r in found if r.shard == s) for s in range(6)]
    assert max(sizes) - min(sizes) <= 2 * 90
    for shard in range(6):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 100])
def test_place_among_cuts(spark, n):
    cuts = sorted(random.Random(n).choices(range(60), k=n))
    found = spark.range(-1, 62).select("id", sharding._cuts_up_to(F.col("id"), F.array(*map(F.lit, cuts)).cast("array<long>"), max(1, n)).alias("below"))
    assert all(r.below == sum(c <= r.id for c in cuts) for r in found.collect())


def test_documents_with_missing_texts_and_ids(spark, tmp_path):
    rows = [(None, None), (None, None), (1, ""), (2, "é" * 9)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    assert sorted(r["size"] for r in found) == [8, 8, 8, 26]
    assert all(0 <= r.shard < 24 for r in found)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "key long, bytes long")
    assert sharding.assign_shards(empty, [F.col("key")], F.col("bytes")).count() == 0
