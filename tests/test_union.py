"""Unions of overlapping pieces, against counting on a fine grid."""

import random

import pytest

from zonal.functions.geometry import encode_wkb
from zonal.operators.dissolve import assemble_polygons, boundary_edges, polygon_rings

SIZE = 12


def box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def diamond(x, y, r):
    return [(x, y - r), (x + r, y), (x, y + r), (x - r, y), (x, y - r)]


def inside(ring, x, y):
    found = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            found = not found
    return found


def covered(polygons):
    """Quarters of unit squares (cut by both diagonals) that a polygon covers."""
    quarters = {(x, y, k): (x + 0.5 + dx, y + 0.5 + dy) for x in range(-1, SIZE + 1) for y in range(-1, SIZE + 1)
                for k, (dx, dy) in enumerate([(0, -0.3), (0.3, 0), (0, 0.3), (-0.3, 0)])}
    return {q for q, (x, y) in quarters.items()
            if any(sum(inside(r, x, y) for r in rings) % 2 for rings in polygons)}, set(quarters)


def areas(quarters):
    """Connected groups of quarters; those that meet in a point only are apart."""
    left, found = set(quarters), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            x, y, k = q = todo.pop()
            group.add(q)
            across = [(x, y - 1, 2), (x + 1, y, 3), (x, y + 1, 0), (x - 1, y, 1)][k]
            for n in ((x, y, (k + 1) % 4), (x, y, (k + 3) % 4), across):
                if n in left:
                    left.remove(n)
                    todo.append(n)
        found.append(group)
    return found


def expected(polygons):
    inner, every = covered(polygons)
    parts = areas(inner)
    holes = sum(len(areas(every - part)) - 1 for part in parts)
    return len(inner) / 4, len(parts), holes


def random_piece(r):
    kind = r.random()
    if kind < 0.4:
        return [box(r.randint(0, 7), r.randint(0, 7), r.randint(1, 5), r.randint(1, 5))]
    if kind < 0.7:
        return [diamond(r.randint(3, 9), r.randint(3, 9), r.randint(1, 3))]
    x, y = r.randint(0, 5), r.randint(0, 5)  # a hole, which may touch the outline in one point
    return [box(x, y, 6, 6), diamond(x + 3, y + 3, r.randint(1, 2)) if r.random() < 0.5 else diamond(x + 2, y + 3, 2)]


NAMED = {
    "crossing": [[box(0, 0, 2, 2)], [box(1, 1, 2, 2)]],
    "one inside the other": [[box(0, 0, 6, 6)], [box(1, 1, 2, 2)]],
    "hole on the outline": [[box(0, 0, 6, 6), diamond(2, 3, 2)]],
    "part of a hole filled": [[box(0, 0, 6, 6), box(1, 1, 4, 4)], [box(1, 1, 2, 4)]],
    "corner to corner": [[box(0, 0, 2, 2)], [box(2, 2, 2, 2)]],
    "ring of four": [[box(0, 0, 6, 2)], [box(0, 4, 6, 2)], [box(0, 0, 2, 6)], [box(4, 0, 2, 6)]],
}


def test_unions_match_the_grid(spark):
    r = random.Random(5)
    zones = {**NAMED, **{f"random {k}": [random_piece(r) for _ in range(r.randint(1, 7))] for k in range(150)}}
    rows = [(name, encode_wkb("Polygon", [[ring[::r.choice((1, -1))] for ring in piece]]))
            for name, pieces in zones.items() for piece in pieces + r.sample(pieces, r.randint(0, 1))]
    r.shuffle(rows)
    edges = boundary_edges(spark.createDataFrame(rows, "zone string, geometry binary"), "zone")
    got = {row.zone: row for row in assemble_polygons(edges, "zone").collect()}
    assert set(got) == set(zones)
    for name, pieces in zones.items():
        area, parts, holes = expected(pieces)
        assert got[name].area == pytest.approx(area), name
        assert (got[name].n_polygons, got[name].n_holes) == (parts, holes), name
        assert covered(polygon_rings(bytes(got[name].geometry)))[0] == covered(pieces)[0], name


def test_crossings_between_grid_points(spark):
    """Three long triangles around one centre: their outlines cross at fractions."""
    import numpy as np

    pieces = [[(700000, 4300000), (700100, 4300003), (700100, 4300010), (700000, 4300000)],
              [(700000, 4300010), (700100, 4300000), (700100, 4300007), (700000, 4300010)],
              [(700040, 4299990), (700047, 4299990), (700050, 4300020), (700040, 4299990)]]
    rows = [("a", encode_wkb("Polygon", [[p]])) for p in pieces]
    got = assemble_polygons(boundary_edges(spark.createDataFrame(rows, "zone string, geometry binary"), "zone"), "zone").first()
    x, y = np.meshgrid(np.arange(0, 100, 0.05) + 700000.025, np.arange(-10, 20, 0.05) + 4300000.025)
    hit = np.zeros(x.shape, bool)
    for p in pieces:
        sides = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0 for (ax, ay), (bx, by) in zip(p, p[1:])]
        hit |= np.logical_and.reduce(sides) | ~np.logical_or.reduce(sides)
    assert got.area == pytest.approx(hit.sum() * 0.05 ** 2, rel=1e-3)


def test_small_outlines_reach_python_together(spark):
    corners = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    rows = [(k, *a, *b) for k in range(300) for a, b in zip(corners, [*corners[1:], corners[0]])]
    found = assemble_polygons(spark.createDataFrame(rows, "k long, x1 double, y1 double, x2 double, y2 double"), "k")
    assert "FlatMapGroups" not in found._jdf.queryExecution().toString()  # a call for each zone
    assert {(r.n_polygons, r.n_holes, r.area) for r in found.collect()} == {(1, 0, 1.0)} and found.count() == 300
