"""Readers and writers: WKB, GeoJSON text and files, GeoParquet, CRS."""

import glob
import json
import os
import struct
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.functions.crs import transform
from zonal.functions.geometry import (describe, encode_wkb, geometry_to_wkb, wkb_to_geometry,
                                      with_positions)


def test_wkb_round_trip_and_description(spark):
    poly = [[(0.0, 0.0), (4.0, 0.0), (4.0, 3.0), (0.0, 3.0), (0.0, 0.0)],
            [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)]]
    multi = encode_wkb("MultiPolygon", [poly, [[(10.0, 10.0), (11.0, 10.0), (11.0, 11.0), (10.0, 10.0)]]])
    big_endian_point = struct.pack(">BIdd", 0, 1, -0.5, 39.25)
    rows = [(1, bytearray(encode_wkb("Polygon", [poly]))), (2, bytearray(multi)),
            (3, bytearray(big_endian_point)), (4, None), (5, bytearray(b"\x01\x09"))]
    df = spark.createDataFrame(rows, "id int, wkb binary").withColumn("g", wkb_to_geometry(F.col("wkb")))
    d = describe(F.col("g"))
    out = {r.id: r for r in df.select("id", "g", *[v.alias(k) for k, v in d.items()]).collect()}
    assert out[1].geom_type == "Polygon" and out[1].n_rings == 2 and out[1].n_vertices == 10
    assert out[1].area == pytest.approx(11.0)
    assert out[2].n_polygons == 2 and out[2].area == pytest.approx(11.5)
    assert (out[2].xmin, out[2].ymax) == (0.0, 11.0)
    assert out[3].geom_type == "Point" and out[3].g.coords[0][0][0].y == 39.25
    assert out[4].g is None and out[5].g is None
    back = df.select("id", geometry_to_wkb(F.col("g")).alias("w")).collect()
    assert bytes(back[0].w) == encode_wkb("Polygon", [poly])
    assert bytes(back[1].w) == multi


def test_points_of_every_form_keep_their_bytes(spark):
    nan = float("nan")
    plain, empty = (struct.pack("<BIdd", 1, 1, *p) for p in ((1.5, -0.0), (nan, nan)))
    big_endian, with_height = struct.pack(">BIdd", 0, 1, 1.5, -0.0), struct.pack("<BIddd", 1, 1001, 1.5, -0.0, 7.0)
    several = encode_wkb("MultiPoint", [[[(1.0, 2.0)]], [[(3.0, 4.0)]]])
    cases = [(plain, plain), (several, several), (None, None), (empty, empty), (big_endian, plain), (plain[:-1], None),
             (with_height, plain), (several, several), (plain, plain)]
    df = spark.createDataFrame([(k, w and bytearray(w)) for k, (w, _) in enumerate(cases)], "k int, w binary").coalesce(1)
    back = df.select("k", geometry_to_wkb(wkb_to_geometry(F.col("w"))).alias("w")).orderBy("k").collect()
    assert [r.w and bytes(r.w) for r in back] == [want for _, want in cases]


def test_geojson_positions_are_the_written_doubles(spark):
    texts = ['{"type": "Point", "coordinates": [-0.3916446, 39.4736197]}',
             '{"type":"MultiPoint","coordinates":[[-0.1, 38.000000000000007], [1e-3, 2]]}',
             '{"type": "Point", "coordinates": [1]}', '{"type": "MultiPoint", "coordinates": []}',
             '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}',
             "", "{not json", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, geometry string")
    rows = {r.i: r for r in with_positions(df).collect()}
    assert [(p.x, p.y) for p in rows[0].pos] == [(-0.3916446, 39.4736197)]
    assert [(p.x, p.y) for p in rows[1].pos] == [(-0.1, 38.000000000000007), (0.001, 2.0)]
    assert rows[0].geom_type == "Point" and rows[1].geom_type == "MultiPoint"
    assert all(rows[i].pos is None for i in range(2, 8))


# EPSG:25830 -> 4326 control points (x, y, lon, lat).
CONTROL = [(724363.6, 4372584.7, -0.391644605195593, 39.47361976452811),
           (733056.4, 4354382.2, -0.29702281684957, 39.30747501847723),
           (723088.5, 4379876.9, -0.404011170861778, 39.53959057893769)]


def test_utm_control_points_and_round_trip(spark):
    df = spark.createDataFrame(CONTROL, "x double, y double, lon double, lat double")
    lon, lat = transform(F.col("x"), F.col("y"), 25830, 4326)
    x2, y2 = transform(lon, lat, 4326, 25830)
    for r in df.select(lon.alias("a"), lat.alias("b"), x2.alias("c"), y2.alias("d"), "x", "y", "lon", "lat").collect():
        assert abs(r.a - r.lon) < 1e-9 and abs(r.b - r.lat) < 1e-9
        assert abs(r.c - r.x) < 1e-4 and abs(r.d - r.y) < 1e-4
    same_x, same_y = transform(F.col("lon"), F.col("lat"), 4258, 4326)
    assert df.select(same_x.alias("a")).first().a == CONTROL[0][2]
    merc_x, merc_y = transform(F.col("lon"), F.col("lat"), 4326, 3857)
    back_lon, back_lat = transform(merc_x, merc_y, 3857, 4326)
    r = df.select(back_lon.alias("a"), back_lat.alias("b"), "lon", "lat").first()
    assert abs(r.a - r.lon) < 1e-12 and abs(r.b - r.lat) < 1e-12
    with pytest.raises(ValueError):
        transform(F.col("x"), F.col("y"), 2062, 4326)
