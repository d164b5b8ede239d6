"""Geometry values as Spark columns.

A geometry is ``struct<type: string, coords: array<array<array<struct<x, y>>>>>``:
parts, then rings, then vertices.  A point is one part holding one ring of
one vertex, a MultiPoint one such part per member, a polygon one part whose
first ring is the outline and the others its holes.  ``x`` is longitude or
easting.  WKB only appears where tables are read or written; GeoJSON text
is decoded with Spark's JSON reader.
"""

from __future__ import annotations

import math
import struct
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coords", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
])

# WKB geometry type codes (ISO/OGC simple features).
WKB_TYPES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint",
             5: "MultiLineString", 6: "MultiPolygon"}
WKB_CODES = {v: k for k, v in WKB_TYPES.items()}
# The usual point, little-endian and with two coordinates, is read and written without the general code.
PLAIN_POINT = struct.pack("<BI", 1, WKB_CODES["Point"])
POINT_BYTES = np.dtype([("head", "S5"), ("x", "<f8"), ("y", "<f8")])


# --------------------------------------------------------------------------
# WKB <-> geometry (Arrow-batched helpers; Spark runs them per partition)
# --------------------------------------------------------------------------

def _read_wkb(buf: bytes):
    """Decode one WKB value into (type name, parts) with plain tuples."""
    pos = 0

    def geom():
        nonlocal pos
        order = "<" if buf[pos] == 1 else ">"
        (code,) = struct.unpack_from(order + "I", buf, pos + 1)
        pos += 5
        has_srid = bool(code & 0x20000000)
        dims = 2 + bool(code & 0x80000000) + bool(code & 0x40000000)
        code &= 0x0FFFFFFF
        if code >= 1000:  # ISO Z / M / ZM variants
            dims = 2 + (code // 1000 in (1, 2)) + (code // 1000 == 3) * 2
            code %= 1000
        if has_srid:
            pos += 4

        def points(n):
            nonlocal pos
            vals = struct.unpack_from(order + "%dd" % (n * dims), buf, pos)
            pos += 8 * n * dims
            return [(vals[i], vals[i + 1]) for i in range(0, n * dims, dims)]

        def count():
            nonlocal pos
            (n,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            return n

        name = WKB_TYPES.get(code)
        if name == "Point":
            pt = points(1)[0]
            empty = pt[0] != pt[0] and pt[1] != pt[1]
            return name, [] if empty else [[[pt]]]
        if name == "LineString":
            return name, [[points(count())]]
        if name == "Polygon":
            return name, [[points(count()) for _ in range(count())]]
        if name in ("MultiPoint", "MultiLineString", "MultiPolygon"):
            parts = []
            for _ in range(count()):
                parts.extend(geom()[1])
            return name, parts
        raise ValueError(f"unsupported WKB geometry type {code}")

    return geom()


@F.arrow_udf(GEOMETRY)
def _decode_wkb(wkb: pa.Array) -> pa.Array:
    # Flat coordinates and the ends of each ring, part and geometry: no object per vertex.
    kinds, xy, rings, parts, shapes = [], array("d"), [0], [0], [0]
    for buf in wkb.to_pylist():
        if buf is not None and len(buf) == POINT_BYTES.itemsize and buf.startswith(PLAIN_POINT):
            x, y = struct.unpack_from("<dd", buf, len(PLAIN_POINT))
            if x == x or y == y:
                kinds.append("Point")
                xy.append(x)
                xy.append(y)
                rings.append(len(xy) // 2)
                parts.append(len(rings) - 1)
                shapes.append(len(parts) - 1)
                continue
        try:
            kind, found = (None, []) if buf is None else _read_wkb(buf)
        except (ValueError, struct.error, IndexError):
            kind, found = None, []
        kinds.append(kind)
        for part in found:
            for ring in part:
                xy.extend(chain.from_iterable(ring))
                rings.append(len(xy) // 2)
            parts.append(len(rings) - 1)
        shapes.append(len(parts) - 1)
    flat = np.frombuffer(xy, np.float64) if xy else np.empty(0)
    coords = pa.StructArray.from_arrays([pa.array(flat[0::2]), pa.array(flat[1::2])], ["x", "y"])
    for ends in (rings, parts, shapes):
        coords = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), coords)
    return pa.StructArray.from_arrays([pa.array(kinds, pa.string()), coords], ["type", "coords"])


def wkb_to_geometry(wkb: Column) -> Column:
    """WKB binary -> geometry struct; NULL or undecodable input gives NULL."""
    g = _decode_wkb(wkb)
    return F.when(g["type"].isNotNull(), g)


def encode_wkb(name: str, parts) -> bytes:
    """Little-endian WKB for (type name, parts of rings of (x, y))."""
    out = bytearray()

    def ring(pts):
        out.extend(struct.pack(f"<I{2 * len(pts)}d", len(pts), *chain.from_iterable(pts)))

    def single(kind, part):
        out.extend(struct.pack("<BI", 1, WKB_CODES[kind]))
        if kind == "Point":
            out.extend(struct.pack("<dd", *part[0][0]))
        elif kind == "LineString":
            ring(part[0])
        else:
            out.extend(struct.pack("<I", len(part)))
            for r in part:
                ring(r)

    if name in ("Point", "LineString", "Polygon"):
        single(name, parts[0])
    else:
        inner = {"MultiPoint": "Point", "MultiLineString": "LineString",
                 "MultiPolygon": "Polygon"}[name]
        out.extend(struct.pack("<BII", 1, WKB_CODES[name], len(parts)))
        for part in parts:
            single(inner, part)
    return bytes(out)


@F.arrow_udf(T.BinaryType())
def _encode_flat(flat: pa.Array) -> pa.Array:
    kinds, *lists = flat.flatten()
    # Sizes and coordinates of all rows lie in one array each; ``ends`` says where a row's begin and end.
    (parts, part_ends), (rings, ring_ends), (xs, ends), (ys, _) = map(_values_and_ends, lists)
    points = np.empty(len(xs), POINT_BYTES)
    points["head"], points["x"], points["y"] = PLAIN_POINT, xs, ys
    points, size, out = points.tobytes(), POINT_BYTES.itemsize, []
    for i, (kind, known) in enumerate(zip(kinds.to_pylist(), lists[0].is_valid().to_pylist())):
        v = ends[i]
        if kind is None or not known:
            out.append(None)
        elif kind == "Point":
            out.append(points[v * size:(v + 1) * size] if ends[i + 1] > v else PLAIN_POINT + struct.pack("<dd", math.nan, math.nan))
        else:
            shape, r = [], ring_ends[i]
            for n_rings in parts[part_ends[i]:part_ends[i + 1]]:
                shape.append([])
                for n in rings[r:r + n_rings]:
                    shape[-1].append(list(zip(xs[v:v + n].tolist(), ys[v:v + n].tolist())))
                    v += n
                r += n_rings
            out.append(encode_wkb(kind, shape))
    return pa.array(out, pa.binary())


def _values_and_ends(lists: pa.ListArray) -> tuple[np.ndarray, list[int]]:
    """All values of a list column, and where each row's begin, with the end of the last."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), [0, *np.cumsum(sizes).tolist()]


def geometry_to_wkb(geom: Column) -> Column:
    """Geometry struct -> little-endian WKB; NULL stays NULL.

    The struct is handed to the encoder as flat arrays (sizes and
    coordinates), which cross the Arrow boundary without per-ring objects.
    """
    def flat(g: Column) -> Column:
        rings = F.flatten(g["coords"])
        verts = F.flatten(rings)
        return F.struct(g["type"].alias("kind"),
                        F.transform(g["coords"], lambda p: F.size(p)).alias("parts"),
                        F.transform(rings, lambda r: F.size(r)).alias("rings"),
                        F.transform(verts, lambda v: v["x"]).alias("xs"),
                        F.transform(verts, lambda v: v["y"]).alias("ys"))

    # The lambda's argument is the finished geometry, so it is computed once.
    return _encode_flat(F.get(F.transform(F.array(geom), flat), 0))


# --------------------------------------------------------------------------
# GeoJSON geometry text -> geometry (JVM-side)
# --------------------------------------------------------------------------

# How deep the positions of each type are nested in ``coordinates``.
GEOJSON_DEPTH = {"Point": 0, "MultiPoint": 1, "LineString": 1, "MultiLineString": 2, "Polygon": 2, "MultiPolygon": 3}


def geojson_geometry(text: Column) -> Column:
    """Decode GeoJSON text of any type but collections into a geometry struct.

    NULL, empty or unparsable text and positions without two numbers give NULL.
    """
    def ring(positions: Column) -> Column:
        return F.transform(positions, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y")))

    def lines(rings: Column) -> Column:
        return F.transform(rings, ring)

    def geometry(j: Column) -> Column:
        def numbers(depth: int) -> Column:
            return F.from_json(j["coordinates"], "array<" * (depth + 1) + "double" + ">" * (depth + 1))

        parts = {"Point": F.array(F.array(ring(F.array(numbers(0))))),
                 "MultiPoint": F.transform(numbers(1), lambda v: F.array(ring(F.array(v)))),
                 "LineString": F.array(F.array(ring(numbers(1)))),
                 "MultiLineString": F.transform(numbers(2), lambda r: F.array(ring(r))),
                 "Polygon": F.array(lines(numbers(2))),
                 "MultiPolygon": F.transform(numbers(3), lines)}
        coords = F.coalesce(*(F.when(j["type"] == kind, c) for kind, c in parts.items()))
        return F.struct(j["type"].alias("type"), coords.alias("coords"))

    def usable(g: Column) -> Column:
        positions = F.flatten(F.flatten(g["coords"]))
        return (F.size(positions) > 0) & F.forall(positions, lambda v: v["x"].isNotNull() & v["y"].isNotNull())

    # A lambda's argument is the decoded value, so text and numbers are decoded once.
    read = F.array(F.from_json(text, "type string, coordinates string"))
    return F.get(F.filter(F.transform(read, geometry), usable), 0)


def geojson_text(geom: Column) -> Column:
    """GeoJSON text of a geometry struct; numbers are written so that they read back unchanged."""
    lines = F.transform(geom["coords"], lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"]))))
    shapes = {"Point": lines[0][0][0], "MultiPoint": F.transform(lines, lambda p: p[0][0]),
              "LineString": lines[0][0], "MultiLineString": F.transform(lines, lambda p: p[0]),
              "Polygon": lines[0], "MultiPolygon": lines}
    return F.coalesce(*(F.when(geom["type"] == kind, F.to_json(F.struct(geom["type"].alias("type"), c.alias("coordinates"))))
                        for kind, c in shapes.items()))


def with_positions(df: DataFrame, text: str = "geometry", type_col: str = "geom_type",
                   pos_col: str = "pos", drop: bool = False) -> DataFrame:
    """Add ``type_col`` and ``pos_col`` decoded from GeoJSON text column ``text``.

    Positions are those of a Point or MultiPoint; other types, MultiPoints
    with a broken member, and NULL, empty or unparsable text have none.
    Computed in stages (parse, numbers, positions, validity) so each step is
    evaluated once per row; on large layers this is several times cheaper than
    one nested expression.
    """
    keep = [c for c in df.columns if not (drop and c == text)]
    j = df.select(*keep, F.from_json(F.col(text), "type string, coordinates array<string>").alias("_j"))
    s = j.select(*keep, F.col("_j.type").alias("_k"), F.col("_j.coordinates").alias("_cs"),
                 F.get(F.col("_j.coordinates"), 0).try_cast("double").alias("_c0"),
                 F.get(F.col("_j.coordinates"), 1).try_cast("double").alias("_c1"))

    def member(e):
        parts = F.split(F.regexp_replace(e, r"^\s*\[|\]\s*$", ""), ",")
        return F.struct(F.trim(F.get(parts, 0)).try_cast("double").alias("x"),
                        F.trim(F.get(parts, 1)).try_cast("double").alias("y"))
    m = s.select(*keep, "_k", F.when(
        (F.col("_k") == "Point") & F.col("_c0").isNotNull() & F.col("_c1").isNotNull(),
        F.array(F.struct(F.col("_c0").alias("x"), F.col("_c1").alias("y"))))
        .when(F.col("_k") == "MultiPoint", F.transform("_cs", member)).alias("_m"))
    ok = (F.col("_k") == "Point") | (
        (F.size("_m") > 0) & ~F.exists("_m", lambda v: v["x"].isNull() | v["y"].isNull()))
    return m.select(*keep, F.col("_k").alias(type_col), F.when(ok, F.col("_m")).alias(pos_col))


def points_geometry(kind: Column, positions: Column) -> Column:
    """Geometry struct of a point layer row from its type and positions."""
    return F.when(positions.isNotNull(), F.struct(
        kind.alias("type"),
        F.transform(positions, lambda v: F.array(F.array(v))).alias("coords")))


def members(geom: Column) -> Column:
    """Array of the vertices of a point geometry (one per member)."""
    return F.transform(geom["coords"], lambda p: p[0][0])


def single_point(geom: Column) -> Column:
    """The position of a Point or a one-member MultiPoint, else NULL."""
    return F.when(F.size(geom["coords"]) == 1, geom["coords"][0][0][0])


def single_position(positions: Column) -> Column:
    """The only position of a positions array, else NULL."""
    return F.when(F.size(positions) == 1, positions[0])


# --------------------------------------------------------------------------
# Descriptions (JVM-side)
# --------------------------------------------------------------------------

def _ring_area(ring: Column) -> Column:
    """Signed shoelace area of a closed ring, taken about its first vertex."""
    n = F.size(ring)
    x0, y0 = ring[0]["x"], ring[0]["y"]
    return F.aggregate(
        F.sequence(F.lit(0), n - 2),
        F.lit(0.0).cast("double"),
        lambda acc, i: acc + ((ring[i]["x"] - x0) * (ring[i + 1]["y"] - y0)
                              - (ring[i + 1]["x"] - x0) * (ring[i]["y"] - y0))) / 2.0


def ring_area(ring: Column) -> Column:
    return F.when(F.size(ring) >= 4, _ring_area(ring)).otherwise(F.lit(0.0))


def polygon_area(geom: Column) -> Column:
    """Planar area, holes subtracted, whatever the ring orientation."""
    per_part = F.transform(geom["coords"], lambda p: F.aggregate(
        F.transform(p, lambda r, i: F.when(i == 0, F.abs(ring_area(r))).otherwise(-F.abs(ring_area(r)))),
        F.lit(0.0).cast("double"), lambda a, b: a + b))
    return F.aggregate(per_part, F.lit(0.0).cast("double"), lambda a, b: a + b)


def describe(geom: Column) -> dict[str, Column]:
    """Counts and bounding box of a geometry, NULL for a NULL geometry."""
    rings = F.flatten(geom["coords"])
    verts = F.flatten(rings)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return {
        "geom_type": geom["type"],
        "n_polygons": F.size(geom["coords"]).cast("int"),
        "n_rings": F.size(rings).cast("int"),
        "n_vertices": F.size(verts).cast("int"),
        "xmin": F.array_min(xs), "ymin": F.array_min(ys),
        "xmax": F.array_max(xs), "ymax": F.array_max(ys),
        "area": polygon_area(geom),
    }
