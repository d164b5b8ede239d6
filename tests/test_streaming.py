"""Streams of files, on a made-up zone and made-up changes."""

import itertools
import json


from zonal.operators.spatial import assign, build_index
from zonal.streaming import live_counts
from zonal.streaming.ingest import run_silver_ingest, run_zone_counts, read_silver, read_zone_counts
from zonal.streaming.live_counts import CHANGES, read_live_counts, run_live_counts


def zones(spark):
    corners = {"a": [(0, 0), (2, 0), (2, 2), (0, 2)], "b": [(2, 0), (4, 0), (4, 2), (2, 2)]}
    rows = [(z, *map(float, p), *map(float, q)) for z, c in corners.items() for p, q in zip(c, c[1:] + c[:1])]
    return build_index(spark.createDataFrame(rows, "z string, x1 double, y1 double, x2 double, y2 double"), "z")


def at(x):
    return json.dumps({"type": "Point", "coordinates": [x, 1.0]})


def test_changes_count_in_any_order(spark, tmp_path):
    index = zones(spark)
    steps = [[("s", 1, 1, False, at(1.0)), ("s", 2, 1, False, at(1.0)), ("t", 1, 1, False, at(3.0))],
             [("s", 1, 2, False, at(3.0)), ("s", 2, 2, True, None), ("t", 1, 1, False, at(3.0)), ("s", None, 1, False, at(1.0))],
             [("s", 2, 3, False, at(1.5)), ("s", 3, 1, False, None), ("s", 4, 1, False, at(9.0)), ("t", 1, 2, True, None)]]
    for k, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 0, 2)]):
        root, seen = f"{tmp_path}/{k}", []
        for step in order:
            spark.createDataFrame(steps[step], CHANGES).coalesce(1).write.mode("append").parquet(f"{root}/inbox")
            paths = run_live_counts(spark, f"{root}/inbox", index, f"{root}/job", "z")
            seen += steps[step]
            latest = {c[:2]: c for c in sorted((c for c in seen if c[1]), key=lambda c: c[2])}
            places = [(c[0], "a" if "[1" in c[4] else "b") for c in latest.values() if c[4] and "[9" not in c[4]]
            want = {key: len([*same]) for key, same in itertools.groupby(sorted(places))}
            assert {(r.layer, r.z): r.n for r in read_live_counts(spark, paths, "z").collect()} == want


def test_only_newest_changes_are_looked_up(spark, tmp_path, monkeypatch):
    looked_up = []

    def counted(points, *args):
        looked_up.append(points.count())
        return assign(points, *args)

    monkeypatch.setattr(live_counts, "assign", counted)
    changes = [("s", k, v, False, at(1.0 if v < 5 else 3.0)) for k in (1, 2) for v in range(1, 6)]
    spark.createDataFrame(changes, CHANGES).write.parquet(f"{tmp_path}/inbox")
    paths = run_live_counts(spark, f"{tmp_path}/inbox", zones(spark), f"{tmp_path}/job", "z")
    assert [tuple(r) for r in read_live_counts(spark, paths, "z").collect()] == [("s", "b", 2)]
    assert looked_up == [2]


def test_folders_with_a_space(spark, tmp_path):
    inbox = f"{tmp_path}/new files"
    rows = spark.createDataFrame([(1, at(1.0)), (2, at(3.0)), (3, at(3.5))], "id long, geometry string")
    rows.write.parquet(inbox)
    assert read_silver(spark, run_silver_ingest(spark, inbox, rows.schema, f"{tmp_path}/the silver")).count() == 3
    counts = read_zone_counts(spark, run_zone_counts(spark, inbox, rows.schema, zones(spark), f"{tmp_path}/the counts", "z"), "z")
    assert {r.z: r.num_viviendas for r in counts.collect()} == {"a": 1, "b": 2}
