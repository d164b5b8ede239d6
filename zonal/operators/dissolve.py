"""Merging zone pieces into one zone per key (dissolve).

A zone may arrive as several rows: adjacent pieces sharing a seam, islands,
pieces that cross, cover or repeat each other, or fill another piece's hole.
Their union is built from edges, in Spark:

1. every ring is oriented so the zone lies on its left (outlines
   counter-clockwise, holes clockwise) and cut into directed edges;
2. equal edges are merged: opposite directions cancel out (a seam);
3. edges are cut where another edge ends on them or crosses them;
4. the number of pieces on each side of an edge follows from the edges to its
   right; an edge belongs to the outline if one of its sides has none.

The remaining directed edges are the union's outline.  They drive the
spatial join directly.  A zone of one piece needs only the first step.  Two
small helpers run inside tasks: cutting each piece's WKB into oriented edges
(numpy, per row) and the final polygon assembly per zone (stitching edges into
rings and writing WKB).
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from zonal.functions.geometry import encode_wkb
from zonal.session import cut_lineage

def row_order(df: DataFrame) -> Column:
    """Position of each row in the table's file order (file, then row)."""
    return F.struct(F.col("_metadata.file_path").alias("f"),
                    F.col("_metadata.row_index").alias("r"))


def first_non_null(cols: list[str], order: Column) -> list[Column]:
    """Per column, the value of the earliest row where it is not NULL."""
    return [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in cols]


def polygon_rings(buf: bytes) -> list[list]:
    """Rings of a WKB Polygon or MultiPolygon as (n, 2) arrays, per polygon.

    Coordinates are read straight from the buffer; extra dimensions (Z, M)
    are skipped.  Other geometry types give no rings.
    """
    import numpy as np
    out = []
    pos = 0

    def geom():
        nonlocal pos
        order = "<" if buf[pos] == 1 else ">"
        (code,) = struct.unpack_from(order + "I", buf, pos + 1)
        pos += 5
        dims = 2 + bool(code & 0x80000000) + bool(code & 0x40000000)
        if code & 0x20000000:
            pos += 4
        code &= 0x0FFFFFFF
        if code >= 1000:
            dims = 2 + (code // 1000 in (1, 2)) + (code // 1000 == 3) * 2
            code %= 1000
        if code == 3:
            (n_rings,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            rings = []
            for _ in range(n_rings):
                (n,) = struct.unpack_from(order + "I", buf, pos)
                pos += 4
                arr = np.frombuffer(buf, dtype=order + "f8", count=n * dims, offset=pos)
                rings.append(arr.reshape(n, dims)[:, :2])
                pos += 8 * n * dims
            out.append(rings)
        elif code == 6:
            (n_parts,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            for _ in range(n_parts):
                geom()
        else:
            raise ValueError(f"not a polygonal WKB geometry (type {code})")

    geom()
    return out


def _edge_batches(key: str, geometry: str):
    """mapInPandas body: WKB polygons -> directed edges, zone on the left."""
    import numpy as np

    def run(batches):
        for pdf in batches:
            keys, alone, cols = [], [], [[], [], [], []]
            for k, wkb, only in zip(pdf[key], pdf[geometry], pdf["alone"]):
                if k is None or wkb is None:
                    continue
                try:
                    polys = polygon_rings(bytes(wkb))
                except (ValueError, struct.error) as e:
                    raise ValueError(f"a piece of zone {k!r} is no readable polygon: {e}") from e
                for rings in polys:
                    for ri, ring in enumerate(rings):
                        if len(ring) == 0:
                            continue
                        if not np.array_equal(ring[0], ring[-1]):
                            ring = np.vstack([ring, ring[:1]])
                        if len(ring) < 4:
                            continue
                        x, y = ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1]
                        area = float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))
                        if (ri == 0 and area < 0) or (ri > 0 and area > 0):
                            ring = ring[::-1]
                        a, b = ring[:-1], ring[1:]
                        keep = (a[:, 0] != b[:, 0]) | (a[:, 1] != b[:, 1])
                        a, b = a[keep], b[keep]
                        keys.extend([k] * len(a))
                        alone.extend([only] * len(a))
                        for c, v in zip(cols, (a[:, 0], a[:, 1], b[:, 0], b[:, 1])):
                            c.append(v)
            cat = [np.concatenate(c) if c else np.empty(0) for c in cols]
            yield pd.DataFrame({key: pd.Series(keys, dtype=object), "alone": pd.Series(alone, dtype=bool),
                                "ax": cat[0], "ay": cat[1], "bx": cat[2], "by": cat[3]})
    return run


ENDS = ["ax", "ay", "bx", "by"]


def _end(name: str, side: str = "") -> tuple[Column, Column]:
    return F.col(f"{side}{name}x"), F.col(f"{side}{name}y")


def _cross(o: tuple, p: tuple, q: tuple) -> Column:
    """Positive if ``q`` lies left of the line from ``o`` to ``p``."""
    return (p[0] - o[0]) * (q[1] - o[1]) - (p[1] - o[1]) * (q[0] - o[0])


def _merged(edges: DataFrame, key: str) -> DataFrame:
    """Each edge once, from its lower (or left) end, with ``m``: pieces to its left less those to its right."""
    up = (F.col("by") > F.col("ay")) | ((F.col("by") == F.col("ay")) & (F.col("bx") > F.col("ax")))
    ends = (F.when(up, F.col(c)).otherwise(F.col(o)).alias(c) for c, o in zip(ENDS, ["bx", "by", "ax", "ay"]))
    return edges.select(key, *ends, F.when(up, F.col("m")).otherwise(-F.col("m")).alias("m")) \
        .groupBy(key, *ENDS).agg(F.sum("m").alias("m")).filter("m <> 0")


def _by_cell(edges: DataFrame, size: float) -> DataFrame:
    """Every edge once for each grid cell it passes: ``row`` and ``cell``."""
    (ax, ay), (bx, by) = _end("a"), _end("b")
    slope = (bx - ax) / F.nullif(by - ay, F.lit(0.0))

    def x_at(y: Column) -> Column:
        return ax + (y - ay) * slope

    rows = edges.withColumn("row", F.explode(F.sequence(F.floor(ay / size), F.floor(by / size))))
    enters, leaves = x_at(F.greatest(ay, F.col("row") * size)), x_at(F.least(by, (F.col("row") + 1) * size))
    room = size / 1000  # for rounding
    first = F.greatest(F.least(enters, leaves) - room, F.least(ax, bx))  # a level edge has neither
    last = F.least(F.greatest(enters, leaves) + room, F.greatest(ax, bx))
    return rows.withColumn("cell", F.explode(F.sequence(F.floor(first / size), F.floor(F.greatest(first, last) / size))))


def _cut(edges: DataFrame, key: str, marks: DataFrame) -> DataFrame:
    """Cut edges at ``marks``: points (vx, vy), each with the ends of the edge it lies on."""
    (ax, ay), (bx, by) = _end("a"), _end("b")
    along = (F.col("vx") - ax) * (bx - ax) + (F.col("vy") - ay) * (by - ay)
    marks = marks.groupBy(key, *ENDS).agg(F.array_sort(F.collect_set(F.struct(along.alias("t"), "vx", "vy"))).alias("marks"))

    def point(x: Column, y: Column) -> Column:
        return F.array(F.struct(F.lit(0.0).alias("t"), x.alias("vx"), y.alias("vy")))

    line = F.concat(point(ax, ay), F.coalesce("marks", F.array()), point(bx, by))
    steps = F.arrays_zip(F.slice("line", 1, F.size("line") - 1).alias("p"), F.slice("line", 2, F.size("line") - 1).alias("q"))
    cut = edges.join(marks, [key, *ENDS], "left").select(key, "m", line.alias("line")).select(key, "m", F.explode(steps).alias("e"))
    return _merged(cut.select(key, "m", F.col("e.p.vx").alias("ax"), F.col("e.p.vy").alias("ay"),
                              F.col("e.q.vx").alias("bx"), F.col("e.q.vy").alias("by"))
                   .filter("ax <> bx or ay <> by"), key)


def cut_at_ends(edges: DataFrame, key: str, size: float) -> DataFrame:
    """Cut edges where another edge of the zone ends on them, so that shared parts become equal edges."""
    ends = edges.select(key, F.explode(F.array(F.struct(F.col("ax").alias("vx"), F.col("ay").alias("vy")),
                                               F.struct(F.col("bx").alias("vx"), F.col("by").alias("vy")))).alias("v")) \
        .select(key, "v.*").distinct() \
        .withColumns({"row": F.floor(F.col("vy") / size), "cell": F.floor(F.col("vx") / size)})
    a, b, v = _end("a"), _end("b"), _end("v")
    inside = ((_cross(a, b, v) == 0) & v[0].between(F.least(a[0], b[0]), F.greatest(a[0], b[0])) & v[1].between(a[1], b[1])
              & ~((v[0] == a[0]) & (v[1] == a[1])) & ~((v[0] == b[0]) & (v[1] == b[1])))
    return _cut(edges, key, _by_cell(edges, size).join(ends, [key, "row", "cell"]).filter(inside).select(key, *ENDS, "vx", "vy"))


def cut_at_crossings(edges: DataFrame, key: str, size: float) -> DataFrame:
    """Cut edges where they cross.  The crossing is rounded to 40 binary digits, so that
    edges which cross in one place get the same point."""
    cells = _by_cell(edges.drop("m"), size)
    other = cells.select(key, "row", "cell", *(F.col(c).alias(f"o{c}") for c in ENDS))
    a, b, c, d = _end("a"), _end("b"), _end("a", "o"), _end("b", "o")
    apart = (F.signum(_cross(a, b, c)) * F.signum(_cross(a, b, d)) < 0) & (F.signum(_cross(c, d, a)) * F.signum(_cross(c, d, b)) < 0)
    share = _cross(c, d, a) / (_cross(c, d, a) - _cross(c, d, b))

    def rounded(x: Column) -> Column:
        unit = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(F.abs(x), F.lit(1e-30)))) - 40)
        return F.round(x / unit) * unit

    pairs = cells.join(other, [key, "row", "cell"]) \
        .filter((F.struct(*ENDS) < F.struct(*(f"o{e}" for e in ENDS))) & apart) \
        .select(key, *ENDS, *(f"o{e}" for e in ENDS), rounded(a[0] + share * (b[0] - a[0])).alias("vx"),
                rounded(a[1] + share * (b[1] - a[1])).alias("vy"))
    both = F.array(F.struct(*ENDS), F.struct(*(F.col(f"o{e}").alias(e) for e in ENDS)))
    return _cut(edges, key, pairs.select(key, "vx", "vy", F.explode(both).alias("e")).select(key, "e.*", "vx", "vy"))


def outline(edges: DataFrame, key: str, size: float) -> DataFrame:
    """Edges with pieces on one side only, directed so that these lie on the left.

    A line from the middle of an edge to the right passes other edges; their
    ``m`` add up to the number of pieces just right of the edge, or just above
    a level one.  Edges meet by rows of the grid.
    """
    (ax, ay), (bx, by) = _end("a"), _end("b")
    middle = (ax + bx) / 2, (ay + by) / 2
    level = ay == by
    rows = edges.filter(~level).select(key, F.explode(F.sequence(F.floor(ay / size), F.floor(by / size))).alias("row"),
                                       *(F.col(c).alias(f"o{c}") for c in ENDS), F.col("m").alias("om"))
    c, d = _end("a", "o"), _end("b", "o")
    same = (ax == c[0]) & (ay == c[1]) & (bx == d[0]) & (by == d[1])
    passed = (c[1] <= middle[1]) & (middle[1] < d[1]) & (_cross(c, d, middle) > 0) & ~same
    beside = edges.withColumn("row", F.floor(middle[1] / size)).join(rows, [key, "row"], "left") \
        .groupBy(key, *ENDS, "m").agg(F.sum(F.when(passed, F.col("om")).otherwise(0)).alias("n"))
    left = F.when(level, F.col("n")).otherwise(F.col("n") + F.col("m")) != 0
    right = F.when(level, F.col("n") - F.col("m")).otherwise(F.col("n")) != 0
    return beside.filter(left != right).select(
        key, *(F.when(left, F.col(c)).otherwise(F.col(o)).alias(name)
               for c, o, name in zip(ENDS, ["bx", "by", "ax", "ay"], ["x1", "y1", "x2", "y2"])))


def boundary_edges(polygons: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """Directed outline edges of the union of each key's polygons.

    ``polygons`` holds one WKB polygon or multipolygon per row; rows with a
    NULL key are ignored.  Returns ``(key, x1, y1, x2, y2)`` with the zone
    on the left of each edge.
    """
    src = polygons.filter(F.col(key).isNotNull() & F.col(geometry).isNotNull()).select(key, geometry)
    shape = F.xxhash64(geometry)
    pieces = src.distinct().join(src.groupBy(key).agg((F.min(shape) == F.max(shape)).alias("alone")), key)
    key_type = src.schema[key].dataType.simpleString()
    # The decoded edges feed several branches below: decode them once.
    edges = cut_lineage(pieces.mapInPandas(_edge_batches(key, geometry), f"{key} {key_type}, alone boolean, "
                                           "ax double, ay double, bx double, by double"))
    ready = edges.filter("alone").select(key, *(F.col(c).alias(n) for c, n in zip(ENDS, ["x1", "y1", "x2", "y2"])))
    several = edges.filter("not alone")
    length = F.greatest(F.abs(F.col("bx") - F.col("ax")), F.abs(F.col("by") - F.col("ay")))
    usual = several.agg(F.percentile_approx(length, 0.5)).first()[0]
    if not usual:
        return ready
    size = 4.0 * usual
    cut = cut_at_ends(_merged(several.withColumn("m", F.lit(1)), key), key, size)
    return ready.unionByName(outline(cut_lineage(cut_at_crossings(cut_lineage(cut), key, size)), key, size))


# --------------------------------------------------------------------------
# Polygon assembly per zone (small helper on the already-merged outline)
# --------------------------------------------------------------------------

def _stitch(edges: dict[str, list[float]]):
    """Chain directed edges into closed rings, taking the leftmost turn."""
    outgoing: dict[tuple, list[int]] = {}
    starts = list(zip(edges["x1"], edges["y1"]))
    ends = list(zip(edges["x2"], edges["y2"]))
    for i, s in enumerate(starts):
        outgoing.setdefault(s, []).append(i)
    used = [False] * len(starts)
    rings = []
    for first in range(len(starts)):
        if used[first]:
            continue
        used[first] = True
        ring = [starts[first], ends[first]]
        cur = first
        while ring[-1] != ring[0]:
            here = ends[cur]
            cands = [j for j in outgoing.get(here, []) if not used[j]]
            if not cands:
                raise ValueError(f"the outline through {here} does not close")
            if len(cands) > 1:
                px, py = starts[cur]
                din = math.atan2(here[1] - py, here[0] - px)

                def turn(j):
                    ex, ey = ends[j]
                    t = math.atan2(ey - here[1], ex - here[0]) - din
                    while t <= -math.pi:
                        t += 2 * math.pi
                    while t > math.pi:
                        t -= 2 * math.pi
                    return t
                cands.sort(key=turn, reverse=True)
            cur = cands[0]
            used[cur] = True
            ring.append(ends[cur])
        rings += _simple_rings(ring)
    return rings


def _simple_rings(ring: list) -> list[list]:
    """Split a closed ring that touches itself at vertices: a gap that touches the outline is a hole."""
    out, path, at = [], [], {}
    for v in ring:
        if v in at:
            loop = path[at[v]:]
            for w in loop:
                del at[w]
            del path[-len(loop):]
            if len(loop) >= 3:
                out.append([*loop, v])
        at[v] = len(path)
        path.append(v)
    return out


def _signed_area(ring) -> float:
    x0, y0 = ring[0]
    return sum((ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
               for (ax, ay), (bx, by) in zip(ring, ring[1:])) / 2.0


def _inside_ring(pt, ring) -> bool:
    x, y = pt
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y):
            cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if (cross > 0) == (by > ay):
                inside = not inside
    return inside


def assemble(edges: dict[str, list[float]]) -> tuple[bytes | None, int, int, float]:
    """(WKB, polygons, holes, area) of the outline given as directed edges."""
    rings = _stitch(edges)
    outers = [r for r in rings if _signed_area(r) > 0]
    holes = [r for r in rings if _signed_area(r) < 0]
    polys = [[o] for o in outers]
    for h in holes:
        best, best_area = None, None
        for k, o in enumerate(outers):
            middle = (h[0][0] + h[1][0]) / 2, (h[0][1] + h[1][1]) / 2  # never on the outline
            if _inside_ring(middle, o):
                a = _signed_area(o)
                if best is None or a < best_area:
                    best, best_area = k, a
        if best is not None:
            polys[best].append(h)
    area = sum(_signed_area(r) for r in outers) + sum(_signed_area(r) for r in holes)
    if not polys:
        return None, 0, 0, 0.0
    wkb = encode_wkb("Polygon", polys) if len(polys) == 1 else encode_wkb("MultiPolygon", polys)
    return wkb, len(polys), len(holes), area


OUTLINE = T.StructType([T.StructField("n_polygons", T.IntegerType()), T.StructField("n_holes", T.IntegerType()),
                        T.StructField("area", T.DoubleType()), T.StructField("geometry", T.BinaryType())])


@F.arrow_udf(OUTLINE)
def _assembled(outlines: pa.Array) -> pa.Array:
    ends = outlines.offsets.to_pylist()
    edges = {c: outlines.values.field(c).to_numpy(zero_copy_only=False) for c in ("x1", "y1", "x2", "y2")}
    found = []
    for first, end in zip(ends, ends[1:]):
        wkb, n_poly, n_hole, area = assemble({c: v[first:end].tolist() for c, v in edges.items()})
        found.append({"n_polygons": n_poly, "n_holes": n_hole, "area": area, "geometry": wkb})
    return pa.array(found, to_arrow_type(OUTLINE))


def assemble_polygons(edges: DataFrame, key: str) -> DataFrame:
    """Per key, stitch outline edges into a polygon or multipolygon (WKB).

    One zone's outline is one output value, so it is assembled in one task;
    the work per zone is linear in its number of outline edges.  Zones reach
    Python many at a time, since a call for each costs more than a small outline.
    """
    outlines = edges.groupBy(key).agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("outline"))
    return outlines.select(key, _assembled("outline").alias("a")).select(key, "a.*")


@dataclass
class Zones:
    """Dissolved zones: one row per key, plus the outline edges of each."""

    table: DataFrame
    edges: DataFrame
    key: str


def dissolve(pieces: DataFrame, by: str = "coddistrit", geometry: str = "geometry",
             order: Column | None = None, attributes: list[str] | None = None,
             materialize: bool = False) -> Zones:
    """One row per non-NULL key: the union of its polygons and, per column,
    the first non-NULL value in row order.

    ``order`` defaults to the table's file order, so ``pieces`` must then be
    a direct file scan.  Output columns: key, attributes, ``n_polygons``,
    ``n_holes``, ``area`` (planar, in squared CRS units) and ``geometry``
    (WKB of the union).  With ``materialize`` the outline edges and the
    zone table are written to the checkpoint folder, so both are computed
    once however often they are used.
    """
    if attributes is None:
        attributes = [c for c in pieces.columns if c not in (by, geometry)]
    order = row_order(pieces) if order is None else order
    attrs = (pieces.filter(F.col(by).isNotNull()).groupBy(by)
             .agg(*first_non_null(attributes, order)))
    edges = boundary_edges(pieces, by, geometry)
    if materialize:
        edges = cut_lineage(edges)
    shapes = assemble_polygons(edges, by)
    table = attrs.join(shapes, by, "left").select(
        by, *attributes,
        F.coalesce("n_polygons", F.lit(0)).alias("n_polygons"),
        F.coalesce("n_holes", F.lit(0)).alias("n_holes"),
        F.coalesce("area", F.lit(0.0)).alias("area"), "geometry")
    if materialize:
        table = cut_lineage(table)
    return Zones(table=table, edges=edges, key=by)

