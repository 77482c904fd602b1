"""Property tests of the parsing and rounding rules against plain-Python statements of them."""

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.functions import expressions as X
from gridlens.operators.merge import merge_upsert


def py_pct(x):
    if x is None:
        return None
    # The shortest decimal text of x * 100, rounded half away from zero.
    return float(Decimal(repr(x * 100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def py_try_integer(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except ArithmeticError:
        return None
    if not d.is_finite():
        return None
    n = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return n if -(2 ** 63) <= n < 2 ** 63 else None


ratios = st.one_of(st.none(), st.floats(min_value=-10, max_value=10, allow_nan=False),
                   st.integers(0, 100_000).map(lambda i: i / 100_000))


@settings(max_examples=40, deadline=None)
@given(st.lists(ratios, min_size=1, max_size=50))
def test_percentage_matches_decimal_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(X.to_percentage("x")).collect()]
    assert got == [py_pct(v) for v in values]


id_texts = st.one_of(
    st.none(),
    st.integers(-10 ** 6, 10 ** 6).map(str),
    st.integers(0, 10 ** 6).map(lambda i: f"{i}.0"),
    st.integers(0, 10 ** 6).map(lambda i: f" {i / 2} "),
    st.sampled_from(["", "n/a", "abc", "1e3", "12.5", "-2.5", "3102.49"]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(id_texts, min_size=1, max_size=50))
def test_try_integer_matches_decimal_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(X.try_integer("x")).collect()]
    assert got == [py_try_integer(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=8)),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=20))
def test_surrogate_key_matches_md5_rule(spark, rows):
    df = spark.createDataFrame(rows, "a string, b bigint")
    got = [r[0] for r in df.select(X.surrogate_key("a", "b")).collect()]
    want = [hashlib.md5("-".join("<null>" if v is None else str(v) for v in row)
                        .encode("utf-8")).hexdigest() for row in rows]
    assert got == want


def py_upsert(target, updates):
    merged = {r[0]: r for r in target}
    merged.update({r[0]: r for r in updates})
    return sorted(merged.values(), key=str)


# A key names one point in time, as a measurement key does; times fall in a few
# months (and sometimes nowhere) so batches touch some months and miss others.
point_times = st.one_of(st.none(), st.sampled_from(
    [dt.datetime(2024, m, d, h) for m in (1, 2, 3) for d in (1, 28) for h in (0, 23)]))
points = st.dictionaries(st.integers(0, 30).map(str), st.tuples(point_times, st.floats(-5, 5)),
                         max_size=20)


@settings(max_examples=25, deadline=None)
@given(points, points)
def test_month_scoped_merge_is_an_upsert(spark, target_points, update_points):
    times = {}
    for k, (t, _) in list(target_points.items()) + list(update_points.items()):
        times.setdefault(k, t)
    target = [(k, times[k], v) for k, (_, v) in target_points.items()]
    updates = [(k, times[k], v) for k, (_, v) in update_points.items()]
    schema = "id string, measured_at timestamp_ntz, v double"
    got = merge_upsert(spark.createDataFrame(target, schema), spark.createDataFrame(updates, schema),
                       ["id"], month_of="measured_at").collect()
    assert sorted((tuple(r) for r in got), key=str) == py_upsert(target, updates)
