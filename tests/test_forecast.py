"""The housing forecast on invented monthly counts and on the delivered dwellings."""

import datetime
import os
from collections import Counter

import pytest

from zonal.plans.forecast import forecast, housing_need_forecast


def month(k):
    return datetime.date(2020 + k // 12, k % 12 + 1, 1)


def predicted(spark, counts):
    zones = spark.createDataFrame([("1",), ("2",), ("3",)], "coddistrit string")
    table = spark.createDataFrame(counts, "coddistrit string, month date, n long")
    return {(r.coddistrit, r.month): r.predicted for r in forecast(zones, table, "2023-01-01").collect()}


def test_forecast_keeps_the_level_and_follows_the_season(spark):
    even = [("1", month(k), 3000 if month(k).month == 6 else 1000) for k in range(36)] + [("2", month(5), 4)]
    got = predicted(spark, even)
    assert len(got) == 36 and {m for _, m in got} == {month(k) for k in range(36, 48)}
    assert got["1", datetime.date(2023, 6, 1)] == pytest.approx(3000, rel=0.1)
    assert got["1", datetime.date(2023, 3, 1)] == pytest.approx(1000, rel=0.1)
    assert all(0 < v < 1 for (z, _), v in got.items() if z == "2") and got["3", month(36)] == 0
    assert predicted(spark, even + [("1", month(36), 10 ** 6), ("3", month(40), 5)]) == got
    assert set(predicted(spark, [("1", month(40), 5)]).values()) == {0.0}


def test_forecast_is_no_worse_than_repeating_last_year(spark, data_root):
    rows = housing_need_forecast(spark, os.path.join(data_root, "sf0.001")).collect()
    year_before = housing_need_forecast(spark, os.path.join(data_root, "sf0.001"), "2022-07-01").collect()
    before = Counter({(r.coddistrit, r.month.replace(year=r.month.year + 1)): r.actual for r in year_before})
    assert len(rows) == 12 * len({r.coddistrit for r in rows})
    assert sum((r.predicted - r.actual) ** 2 for r in rows) <= sum((before[r.coddistrit, r.month] - r.actual) ** 2 for r in rows)
