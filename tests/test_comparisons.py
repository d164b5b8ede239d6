"""Comparisons between zones and years, against plain computations."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from zonal.operators.reports import inequality
from zonal.plans.comparisons import housing_change_by_year, service_inequality
from zonal.plans.gold import LAYER_SHORT, zone_indicators_all_layers
from zonal.plans.common import city


def plain_gini(zones):
    total = sum(n for n, _ in zones) * sum(p for _, p in zones)
    return sum(abs(a * q - b * p) for a, p in zones for b, q in zones) / (2 * total) if total else None


def test_inequality_on_small_rows(spark):
    layers = {"uneven": [("a", 0, 100), ("b", 5, 50), ("c", 2, 300), ("d", 9, 0)],
              "even": [("b", 2, 20), ("a", 1, 10), ("c", 30, 300)],
              "none": [("b", 0, 20), ("a", 0, 10)], "empty": [("a", 3, 0)]}
    rows = [(layer, *r) for layer, zones in layers.items() for r in zones]
    got = {r.layer: r for r in inequality(spark.createDataFrame(rows, "layer string, z string, n long, p long"), "z").collect()}
    assert set(got) == {"uneven", "even", "none"}
    assert got["uneven"].gini == pytest.approx(plain_gini([(0, 100), (5, 50), (2, 300)]))
    assert tuple(got["uneven"])[3:] == ("a", 0.0, "b", 1000.0) and got["uneven"].n_zones == 3
    assert tuple(got["even"])[1:] == (3, 0.0, "a", 1000.0, "a", 1000.0)
    assert tuple(got["none"])[1:] == (2, None, "a", 0.0, "a", 0.0)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)


def test_service_inequality_follows_the_indicator_table(spark, tables):
    zones = [r for r in zone_indicators_all_layers(spark, tables).collect() if r.Poblacion_2024 > 0]
    got = {r.layer: r for r in service_inequality(spark, tables).collect()}
    assert set(got) == set(LAYER_SHORT)
    for layer, short in LAYER_SHORT.items():
        assert got[layer].n_zones == len(zones)
        assert got[layer].gini == pytest.approx(plain_gini([(r[f"n_{short}"], r.Poblacion_2024) for r in zones]))
        assert got[layer].highest_por_10k == max((r[f"r_{short}"] for r in zones), default=None)
        assert got[layer].lowest_por_10k == min((r[f"r_{short}"] for r in zones), default=None)


def test_housing_change_counts_dwellings_qualified_before_each_census(spark, tables):
    dated = city(spark, tables).assigned("housing_units", ["fecha_calif"]) \
        .select("coddistrit", F.unix_micros("fecha_calif").alias("at")).collect()
    got = housing_change_by_year(spark, tables).collect()
    people = {r.coddistrit: r.Poblacion_2024 for r in zone_indicators_all_layers(spark, tables).collect()}
    assert {r.coddistrit: r.Poblacion_2024 for r in got} == people
    for r in got:
        for year in (2023, 2024):
            census = datetime.datetime(year, 1, 1, tzinfo=datetime.timezone.utc).timestamp() * 1e6
            n = sum(d.coddistrit == r.coddistrit and d.at is not None and d.at < census for d in dated)
            assert r[f"viviendas_{year}"] == n
            inhabitants = r[f"Poblacion_{year}"]
            assert r[f"por_10k_{year}"] == (n / (inhabitants / 10000) if inhabitants else 0)
        both = r.Poblacion_2023 and r.Poblacion_2024
        assert r.cambio == (r.por_10k_2024 - r.por_10k_2023 if both else None)
