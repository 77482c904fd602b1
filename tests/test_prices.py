import datetime as dt
import random
from bisect import bisect_left, bisect_right

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlens.operators.asof import as_of_join
from gridlens.plans.prices import PriceSummaries, daily_market_price_series, price_at_measurement, technology_capture_price

START = dt.datetime(2024, 1, 1)
MARKET = "component_id string, time_trunc string, measured_at timestamp_ntz, value_eur_mwh double, loaded_at timestamp_ntz, request_id string"
COMPONENTS = "component_id string, component_name string"


def _at(day):
    return None if day is None else START + dt.timedelta(days=day)


days = st.none() | st.integers(0, 120)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), days), max_size=20),
       states=st.lists(st.tuples(st.sampled_from(["a", "b", None]), days, st.integers(0, 9)), max_size=12))
def test_as_of_join_equals_a_plain_search(spark, rows, states):
    left = spark.createDataFrame([(k, _at(d)) for k, d in rows], "k string, t timestamp_ntz")
    right = spark.createDataFrame([(k, _at(d), v) for k, d, v in states], "k string, t timestamp_ntz, v int")
    wanted = [(k, _at(d), max(((sd, v) for sk, sd, v in states if sk == k and None not in (d, sd) and sd <= d), default=(0, None))[1])
              for k, d in rows]
    assert sorted(map(tuple, as_of_join(left, right, ["k"], "t", ["v"]).collect()), key=str) == sorted(wanted, key=str)


def _market(spark, rows):
    return spark.createDataFrame([(c, g, _at(d), v, _at(load), r) for c, g, d, v, load, r in rows], MARKET)


def test_points_take_the_latest_price_of_their_grain(spark):
    market = _market(spark, [("m", "month", 0, 10.0, 50, "a"), ("n", "month", 0, 20.0, 50, "b"), ("m", "month", 60, 30.0, 60, "a"),
                             ("m", "day", 70, 99.0, 80, "a"), ("x", "month", 75, 7.0, 80, "a"), ("m", "month", 80, None, 80, "a")])
    components = spark.createDataFrame([("m", "Mercado diario"), ("n", "MERCADO DIARIO"), ("x", "Other")], COMPONENTS)
    points = spark.createDataFrame(
        [("1", "t", 1, "month", _at(59), 2.0), ("2", "t", 1, "month", _at(90), -1.0), ("3", "t", 1, "day", _at(69), 1.0),
         ("4", "t", 1, "month", None, 1.0), ("5", "t", 1, "month", _at(60), None)],
        "balance_id string, technology_id string, region_id long, time_trunc string, measured_at timestamp_ntz, value_mwh double")
    found = {r.balance_id: (r.price_measured_at, r.price_eur_mwh, r.energy_value_eur)
             for r in price_at_measurement(points, market, components).collect()}
    assert found == {"1": (_at(0), 20.0, 40.0), "2": (_at(60), 30.0, -30.0), "3": (None, None, None), "4": (None, None, None),
                     "5": (_at(60), 30.0, None)}
    assert daily_market_price_series(market, components).count() == 3


def test_capture_price_by_hand(spark):
    market = _market(spark, [("m", "hour", 0, 10.0, 50, "a"), ("m", "hour", 1, 40.0, 50, "a"), ("m", "month", 0, 999.0, 50, "a")])
    components = spark.createDataFrame([("m", "mercado diario")], COMPONENTS)
    energy = spark.createDataFrame([("sun", "hour", _at(0), 3.0), ("sun", "hour", _at(1), 1.0), ("sun", "hour", _at(2), 5.0),
                                    ("all", "hour", _at(0), 9.0)],
                                   "technology_id string, time_trunc string, measured_at timestamp_ntz, value_mwh double")
    technologies = spark.createDataFrame([("sun", "Sun", False), ("sun", "Sun", False), ("all", "Total", True)],
                                         "technology_id string, technology_name string, is_composite boolean")
    assert [tuple(r) for r in technology_capture_price(energy, technologies, market, components).collect()] == [
        ("hour", 2024, "sun", "Sun", 2, 4.0, 17.5, 25.0, 0.7)]


def test_summaries_answer_periods_and_refresh_touched_months_only(spark, tmp_path):
    rng = random.Random(5)
    schema = "measured_at timestamp_ntz, value_eur_mwh double, loaded_at timestamp_ntz"
    rows = [(_at(d) + dt.timedelta(hours=h), round(rng.gauss(60, 30), 1), _at(200)) for d in range(150) for h in range(24)]
    store = PriceSummaries(spark, f"{tmp_path}/sketches")
    assert store.refresh(spark.createDataFrame(rows, schema)) == 5
    assert store.refresh(spark.createDataFrame(rows, schema)) == 0
    rows[0] = (_at(0), 5000.0, _at(201))
    assert store.refresh(spark.createDataFrame(rows, schema)) == 1
    found = {(r.period, r.period_start): r for r in store.quantiles().collect()}
    assert len(found) == 4
    for (period, start), row in found.items():
        until = {"quarter": 3, "year": 12}.get(period)
        prices = sorted(v for at, v, _ in rows if until is None or start.month <= at.month < start.month + until)
        assert (row.points, row.min_price, row.max_price) == (len(prices), prices[0], prices[-1])
        for q in (0.1, 0.5, 0.9):
            price = row[f"price_p{round(q * 100)}"]
            near = 0.01 * len(prices)
            assert bisect_left(prices, price) - near <= q * len(prices) <= bisect_right(prices, price) + near and price in prices
