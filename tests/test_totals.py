"""Totals at every level against plain counts, for one delivery and for two."""

import os
from collections import Counter, defaultdict

import pytest

from zonal.functions.text import fold_category_compact
from zonal.plans.common import city
from zonal.plans.totals import CATEGORIES, service_totals, totals_at_every_level


def test_totals_of_one_delivery_and_two(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    n, sites = Counter(), defaultdict(set)
    for layer, column in CATEGORIES.items():
        rows = city(spark, tables).assigned(layer, [column] if column else None)
        for r in (rows.withColumn("folded", fold_category_compact(rows[column])) if column else rows).collect():
            if r.coddistrit:
                path = (r.coddistrit, layer, r.folded if column else None)
                for k in range(4):
                    group = (k, *path[:k], *[None] * (3 - k))
                    n[group] += 1
                    sites[group] |= {(p.x, p.y) for p in r.pos}
    for delivery in (1, 2):
        got = {tuple(r)[:4]: r for r in service_totals(spark, tables, f"{tmp_path}/counted").collect()}
        assert {k: r.n for k, r in got.items()} == {k: v * delivery for k, v in n.items()}
        for k, r in got.items():  # the same sites again are no new ones
            assert r.n_sites == pytest.approx(len(sites[k]), rel=0.08, abs=1)


def test_totals_without_facilities(spark):
    none = spark.createDataFrame([], "coddistrit string, layer string, category string, n long, sites binary")
    assert [tuple(r) for r in totals_at_every_level(none).collect()] == [(0, None, None, None, 0, 0)]
