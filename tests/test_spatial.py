"""Dissolve and containment on hand-built zones, checked against an exact
brute-force model of the union of the pieces."""

import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from zonal.functions.crs import transform
from zonal.functions.geometry import encode_wkb, with_positions
from zonal.operators.dissolve import assemble, dissolve
from zonal.operators.spatial import _cross, assign, build_index


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


# (piece_id, zone, name, rings): outline first, holes after.
PIECES = [
    (1, "A", None, [square(0, 0, 2, 2)]),
    (2, "A", " Alpha ", [[(2, 0), (2, 2), (4, 2), (4, 0), (2, 0)]]),   # shares the seam x = 2; clockwise
    (3, "A", "Alpha bis", [square(5, 5, 6, 6)]),                        # island
    (4, "B", "Beta", [square(0, 3, 4, 7), square(1, 4, 2, 5)[::-1]]),   # with a hole
    (5, "C", "Gamma", [square(1, 4, 2, 5)]),                            # fills B's hole
    (6, "D", "Delta", [[(6, 0), (9, 0), (6, 3), (6, 0)]]),              # triangle
    (7, "E", "Eps", [square(7, 0, 10, 2)]),                             # overlaps D
    (1, "A", None, [square(0, 0, 2, 2)]),                               # repeated row
    (8, None, "no key", [square(20, 20, 21, 21)]),
    (9, "F", "Phi", [square(20, 0, 24, 2)]),
    (10, "F", "Phi", [square(21, 2, 22, 3)]),                           # meets F mid-edge
]


def pieces_df(spark):
    rows = [(pid, z, name, bytearray(encode_wkb("Polygon", [rings])), i)
            for i, (pid, z, name, rings) in enumerate(PIECES)]
    return spark.createDataFrame(rows, "piece_id long, coddistrit string, nombre string, "
                                       "geometry binary, pos int")


# ---------------------------------------------------------------- brute force

def _ring_status(p, ring):
    """2 inside, 1 on the ring, 0 outside (exact)."""
    x, y = map(Fraction, p)
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        ax, ay, bx, by = map(Fraction, (ax, ay, bx, by))
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return 1
        if (ay > y) != (by > y) and (cross > 0) == (by > ay):
            inside = not inside
    return 2 if inside else 0


def _piece_status(p, rings):
    s = _ring_status(p, rings[0])
    if s != 2:
        return s
    for hole in rings[1:]:
        h = _ring_status(p, hole)
        if h == 1:
            return 1
        if h == 2:
            return 0
    return 2


def zone_status(p, zone):
    """Interior / boundary / outside of the union of the zone's pieces."""
    rings = [r for _, z, _, r in PIECES if z == zone]
    st = [_piece_status(p, r) for r in rings]
    if 2 in st:
        return 2
    if 1 not in st:
        return 0
    eps = 1e-4
    for k in range(16):
        a = 2 * math.pi * k / 16 + 0.1234
        q = (p[0] + eps * math.cos(a), p[1] + eps * math.sin(a))
        if not any(_piece_status(q, r) == 2 for r in rings):
            return 1
    return 2


ZONES = sorted({z for _, z, _, _ in PIECES if z})


def expected(geom):
    """Zones of one point row by the strict 'within' rule."""
    if geom is None:
        return [None]
    pts = geom
    hits = []
    for z in ZONES:
        st = [zone_status(p, z) for p in pts]
        if all(s >= 1 for s in st) and any(s == 2 for s in st):
            hits.append(z)
    return hits or [None]


# ---------------------------------------------------------------------- tests

def test_dissolve_merges_seams_islands_and_repeats(spark):
    z = dissolve(pieces_df(spark), order=F.col("pos"), attributes=["nombre"])
    rows = {r.coddistrit: r for r in z.table.collect()}
    assert sorted(rows) == ["A", "B", "C", "D", "E", "F"]
    f = rows["F"]
    assert (f.n_polygons, f.n_holes) == (1, 0) and f.area == pytest.approx(9.0)
    a = rows["A"]
    assert a.nombre == " Alpha "          # first non-NULL in row order, not cleaned
    assert (a.n_polygons, a.n_holes) == (2, 0)
    assert a.area == pytest.approx(9.0)
    b = rows["B"]
    assert (b.n_polygons, b.n_holes) == (1, 1)
    assert b.area == pytest.approx(15.0)
    # The seam and the repeated piece leave only the outline: 4 + 4 island edges
    # (after merging the collinear pieces, 6 edges on the rectangle).
    edges_a = z.edges.filter("coddistrit = 'A'").count()
    assert edges_a == 6 + 4


def test_assemble_touching_squares_stay_separate():
    import pandas as pd
    ring1, ring2 = square(0, 0, 1, 1), square(1, 1, 2, 2)
    edges = [(a, b) for r in (ring1, ring2) for a, b in zip(r, r[1:])]
    pdf = pd.DataFrame({"x1": [a[0] for a, _ in edges], "y1": [a[1] for a, _ in edges],
                        "x2": [b[0] for _, b in edges], "y2": [b[1] for _, b in edges]})
    _, n_poly, n_holes, area = assemble(pdf)
    assert (n_poly, n_holes, area) == (2, 0, 2.0)


CASES = [
    ("interior", [(1, 1)]),
    ("seam", [(2, 1)]),
    ("seam end on outline", [(2, 0)]),
    ("outline", [(0, 1)]),
    ("vertex", [(4, 2)]),
    ("island", [(5.5, 5.5)]),
    ("hole of B, inside C", [(1.5, 4.5)]),
    ("hole edge", [(1, 4.5)]),
    ("hole corner", [(1, 4)]),
    ("in B", [(3, 6)]),
    ("overlap of D and E", [(7.5, 1)]),
    ("on D's slanted edge inside E", [(8, 1)]),
    ("outside", [(11, 11)]),
    ("ray through vertex", [(3, 2)]),
    ("multi inside", [(1, 1), (3, 1)]),
    ("multi inside and edge", [(1, 1), (0, 1)]),
    ("multi all on edge", [(0, 1), (0, 0.5)]),
    ("multi split between zones", [(1, 1), (3, 6)]),
    ("multi one outside", [(1, 1), (11, 11)]),
    ("multi across the seam", [(1, 1), (2, 1), (3, 1)]),
    ("T-junction seam", [(21.5, 2)]),
    ("T-junction outline", [(23, 2)]),
    ("T-junction corner", [(21, 2)]),
    ("T-junction upper piece", [(21.5, 2.5)]),
]


def points_df(spark, cases):
    rows = []
    for i, (_, pts) in enumerate(cases):
        if pts is None:
            rows.append((i, None))
        elif len(pts) == 1:
            rows.append((i, json.dumps({"type": "Point", "coordinates": list(pts[0])})))
        else:
            rows.append((i, json.dumps({"type": "MultiPoint", "coordinates": [list(p) for p in pts]})))
    rows += [(100, None), (101, '{"type": "MultiPoint", "coordinates": []}'), (102, "not json"),
             (103, '{"type": "LineString", "coordinates": [[0, 0], [1, 1]]}')]
    df = spark.createDataFrame(rows, "id long, geometry string")
    return with_positions(df, "geometry", drop=True)


@pytest.mark.parametrize("cell", [None, 0.37, 1.9])
def test_assign_matches_brute_force(spark, cell):
    z = dissolve(pieces_df(spark), order=F.col("pos"), attributes=["nombre"])
    idx = build_index(z.edges, "coddistrit", cell_size=cell)
    got = sorted((r.id, r.coddistrit) for r in assign(points_df(spark, CASES), idx).collect())
    want = []
    for i, (_, pts) in enumerate(CASES):
        want += [(i, zname) for zname in expected(pts)]
    want += [(100, None), (101, None), (102, None), (103, None)]
    def key(t):
        return (t[0], t[1] or "")
    assert sorted(got, key=key) == sorted(want, key=key)


def test_random_points_and_repeated_rows(spark):
    rnd = random.Random(7)
    cases = [("r", [(round(rnd.uniform(-1, 11), 1), round(rnd.uniform(-1, 8), 1))]) for _ in range(300)]
    cases += cases[:20]  # repeated rows stay repeated
    z = dissolve(pieces_df(spark), order=F.col("pos"), attributes=["nombre"])
    idx = build_index(z.edges, "coddistrit", cell_size=0.5)
    got = sorted(((r.id, r.coddistrit or "") for r in assign(points_df(spark, cases), idx).collect()))
    want = sorted((i, zname or "") for i, (_, pts) in enumerate(cases) for zname in expected(pts))
    want += [(100, ""), (101, ""), (102, ""), (103, "")]
    assert got == sorted(want)


def test_points_rounded_onto_slanted_edges_get_exact_signs(spark):
    r = random.Random(4)
    rows = []
    for k in range(10_000):
        x1, y1, x2, y2 = (c + r.uniform(-0.05, 0.05) for c in (-0.37, 39.47, -0.37, 39.47))
        t = r.random()
        rows.append((x1, y1, x2, y2, x1 + t * (x2 - x1), y1 + t * (y2 - y1)) if k % 10 else (x1, y1, x2, y2, x2, y2))

    def sign(x1, y1, x2, y2, px, py):
        x1, y1, x2, y2, px, py = map(Fraction, (x1, y1, x2, y2, px, py))
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        return (cross > 0) - (cross < 0)

    edges = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double, px double, py double")
    got = edges.select("*", F.signum(_cross(F.struct("x1", "y1", "x2", "y2"), F.col("px"), F.col("py"))).alias("s")).collect()
    assert [g.s for g in got] == [sign(*tuple(g)[:6]) for g in got]
    rounded = [(x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) for x1, y1, x2, y2, px, py in rows]
    assert any((c > 0) - (c < 0) != sign(*row) for c, row in zip(rounded, rows))  # plain doubles don't suffice


def test_latitude_series_is_added_up_once(spark):
    x, y = transform(F.col("x"), F.col("y"), 25830, 4326)
    assert str(y).upper().count("ASIN(") == 1
    row = spark.createDataFrame([(500000.0, 0.0)], "x double, y double").select(x.alias("lon"), y.alias("lat")).first()
    assert (row.lon, row.lat) == pytest.approx((-3.0, 0.0), abs=1e-9)
