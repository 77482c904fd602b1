"""Reports on small hand-built rows, against a brute-force answer."""

import datetime as dt

from gridlens.plans.analytics import generation_year_over_year, late_correction_summary

MIX_COLUMNS = "month_start_date date, technology_id string, generation_mwh double, " \
              "generation_share_pct double"


def _month(y, m):
    return dt.date(y, m, 1)


def brute_year_over_year(rows):
    by_key = {(r[1], r[0]): r for r in rows}
    out = []
    for month, tech, mwh, share in rows:
        prev = by_key.get((tech, _month(month.year - 1, month.month)))
        prev_mwh = prev[2] if prev else None
        prev_share = prev[3] if prev else None
        change = mwh - prev_mwh if mwh is not None and prev_mwh is not None else None
        if change is None:
            pct = None
        elif prev_mwh == 0:
            pct = 0.0
        else:
            pct = round(change / prev_mwh * 100, 2)
        out.append((month, tech, mwh, prev_mwh, change, pct, share, prev_share))
    return sorted(out, key=str)


def test_year_over_year_matches_brute_force(spark):
    rows = [
        # a plain series over three years
        (_month(2020, 1), "wind", 100.0, 10.0),
        (_month(2021, 1), "wind", 150.0, 12.0),
        (_month(2022, 1), "wind", 120.0, 11.0),
        (_month(2021, 2), "wind", 90.0, 9.0),
        # 2022 is missing: 2023 must not compare with 2021
        (_month(2021, 3), "solar", 40.0, 4.0),
        (_month(2023, 3), "solar", 60.0, 6.0),
        # a zero last year gives a 0 relative change
        (_month(2020, 5), "coal", 0.0, 0.0),
        (_month(2021, 5), "coal", 30.0, 3.0),
        # a null value this year or last year gives null changes
        (_month(2020, 6), "hydro", None, None),
        (_month(2021, 6), "hydro", 70.0, 7.0),
        (_month(2022, 6), "hydro", None, None),
    ]
    mix = spark.createDataFrame(rows, MIX_COLUMNS)
    got = sorted((tuple(r) for r in generation_year_over_year(mix).collect()), key=str)
    assert got == brute_year_over_year(rows)


def test_late_correction_summary_counts_and_median(spark):
    late = spark.createDataFrame(
        [("balance", "s1", dt.datetime(2025, 1, 3), 400),
         ("balance", "s1", dt.datetime(2025, 1, 9), 402),
         ("balance", "s2", dt.datetime(2025, 1, 20), 410),
         ("balance", "s2", dt.datetime(2025, 1, 31), 500),
         ("balance", "s3", dt.datetime(2025, 2, 1), 700),
         ("market", "m1", dt.datetime(2025, 1, 5), 366)],
        "feed string, series_id string, kept_loaded_at timestamp_ntz, days_after int")
    got = {(r.feed, r.load_month): r for r in late_correction_summary(late).collect()}
    assert set(got) == {("balance", dt.date(2025, 1, 1)), ("balance", dt.date(2025, 2, 1)),
                        ("market", dt.date(2025, 1, 1))}
    jan = got[("balance", dt.date(2025, 1, 1))]
    # an even count: the median is the mean of the two middle delays
    assert (jan.corrections, jan.series, jan.median_days_after, jan.max_days_after) == \
        (4, 2, 406.0, 500)
    assert got[("balance", dt.date(2025, 2, 1))].median_days_after == 700.0
    assert got[("market", dt.date(2025, 1, 1))].corrections == 1
