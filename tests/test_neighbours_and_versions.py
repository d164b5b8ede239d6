"""Neighbouring zones, and rows joined to versions by time, against plain computations."""

import datetime
import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from zonal.operators.neighbours import against_neighbours, linked_groups, sharing_a_line
from zonal.operators.temporal import as_of
from zonal.plans.comparisons import housing_with_census, underserved_clusters


def test_zones_side_by_side(spark):
    boxes = {"a": (0, 0, 2, 2), "b": (2, 1, 4, 5), "c": (4, 5, 6, 7), "d": (2, 0, 3, 1), "e": (7, 7, 8, 8)}
    rows = [(k, *map(float, p), *map(float, q)) for k, (x, y, u, v) in boxes.items()
            for p, q in zip([(x, y), (u, y), (u, v), (x, v)], [(u, y), (u, v), (x, v), (x, y)])]
    pairs = sharing_a_line(spark.createDataFrame(rows, "z string, x1 double, y1 double, x2 double, y2 double"), "z", 1.5, 1e-9)
    # b and c touch at a corner only
    assert sorted(map(tuple, pairs.collect())) == [("a", "b"), ("a", "d"), ("b", "a"), ("b", "d"), ("d", "a"), ("d", "b")]

    values = {"a": 1.0, "b": 5.0, "c": 2.0, "d": 0.0, "e": 2.0}
    table = spark.createDataFrame([("g", k, v) for k, v in values.items()] + [("h", "a", 3.0)], "g string, z string, value double")
    got = {(r.g, r.z): r for r in against_neighbours(table, pairs, "g", "z").collect()}
    near = {"a": "bd", "b": "ad", "d": "ab"}
    for k in values:
        row = got["g", k]
        assert row.n_neighbours == len(near.get(k, ""))
        if k in near:
            mean = sum(values[n] for n in near[k]) / len(near[k])
            deals = [sum(d) / len(d) for d in combinations([v for o, v in values.items() if o != k], len(near[k]))]
            assert row.neighbour_mean == mean
            assert row.p_value == pytest.approx(sum(d <= mean for d in deals) / len(deals), abs=0.01)
        else:
            assert row.neighbour_mean is None and row.p_value is None
    assert got["h", "a"].n_neighbours == 0
    members = table.filter("z in ('b', 'd', 'e')").select("g", "z")
    assert sorted(map(tuple, linked_groups(members, pairs, "g", "z").collect())) == [("g", "b", "b"), ("g", "d", "b"), ("g", "e", "e")]


def test_versions_by_time(spark):
    r = random.Random(9)
    start = datetime.datetime(2020, 1, 1)
    day = lambda: start + datetime.timedelta(days=r.randrange(700))
    versions = [(r.choice("ab"), day(), k) for k in range(12)] + [("a", None, 99)]
    rows = [(r.choice(["a", "b", "c", None]), r.choice([day(), None, versions[k % 12][1]]), k) for k in range(300)]
    rows += rows[:5]
    got = as_of(spark.createDataFrame(rows, "k string, t timestamp, n int"), "t",
                spark.createDataFrame(versions, "k string, since timestamp, v int"), "since", by=["k"])
    want = []
    for key, at, n in rows:
        valid = [(since, v) for k, since, v in versions if k == key and at and since and since <= at]
        want.append((n, max(valid)[1] if valid else None))
    assert sorted(((g.n, g.version and g.version.v) for g in got.collect()), key=repr) == sorted(want, key=repr)


def test_dwellings_and_clusters_of_a_city(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    homes = housing_with_census(spark, tables)
    source = spark.read.parquet(f"{tables}/housing_units.parquet")
    assert homes.count() == source.count()
    year = F.year("fecha_calif")
    odd = homes.filter(((year < 2023) & F.col("census_date").isNotNull()) | ((year >= 2023) & F.col("census_date").isNull())
                       | (F.col("poblacion").isNull() != (F.col("census_date").isNull() | F.col("coddistrit").isNull())))
    assert odd.filter("fecha_calif not between '2022-12-31' and '2023-01-02'").isEmpty()
    clusters = underserved_clusters(spark, tables).collect()
    assert all(0 < c.p_value <= 1 for c in clusters if c.n_neighbours)
    assert {c.cluster for c in clusters} - {None} <= {c.coddistrit for c in clusters}
