"""Each job against its DuckDB reference SQL, on the smallest bundled data set."""

import math

import duckdb
import pytest

from gridlens import jobs
from gridlens.plans import reference_sql

INPUTS = ["balance_response", "generation_response", "market_response", "geo_regions"]


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    for t in INPUTS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_small}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=str)


CASES = sorted({**reference_sql.TABLES, **reference_sql.REPORTS}.items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf_small, duck, name, sql):
    got = getattr(jobs, name)(spark, sf_small)
    want = duck.sql(sql)
    assert got.columns == want.columns
    assert _rows(got.collect()) == _rows(want.fetchall())
