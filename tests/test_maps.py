"""Map tiles against a plain count, on made-up points."""

import math
import random

import pytest

from zonal.plans.maps import ZOOMS, tile_pyramid


def test_markers_of_every_zoom_level(spark):
    r = random.Random(3)
    points = [(r.choice("ab"), r.gauss(-0.37, 0.05), r.gauss(39.47, 0.05)) for _ in range(300)]
    points += [points[0], ("a", 170.0, -60.0), ("a", 0.1, 89.9), ("a", 180.0, 0.1), ("b", None, None)]
    want = {}
    for layer, lon, lat in points:
        for z in ZOOMS if lon is not None else ():
            x = math.floor((math.radians(lon) + math.pi) / (2 * math.pi) * 2**z)
            y = math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * 2**z)
            if 0 <= x < 2**z and 0 <= y < 2**z:
                want.setdefault((layer, z, x, y), []).append((lon, lat))
    got = tile_pyramid(spark.createDataFrame(points, "layer string, lon double, lat double")).collect()
    assert {(g.layer, g.zoom, g.tile_x, g.tile_y): g.n for g in got} == {k: len(v) for k, v in want.items()}
    for g in got:
        inside = want[g.layer, g.zoom, g.tile_x, g.tile_y]
        assert (g.lon, g.lat) == pytest.approx([sum(v) / len(inside) for v in zip(*inside)])
