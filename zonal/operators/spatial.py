"""Assigning points to the zones that contain them (spatial join).

Spark has no spatial predicate, so containment is an equi-join on grid
cells followed by an exact test:

* The plane is cut into square cells of side ``cell_size``.  A zone's
  *boundary cells* are the cells its outline edges pass through; its
  *interior cells* are the other cells of its bounding box whose centre is
  inside it (found with one scan line per cell row).  Cells outside the
  zone are not stored at all.
* A point's cell is ``(floor(y / s), floor(x / s))``.  A point in an
  interior cell is inside without further work.  A point in a boundary cell
  is tested against the zone edges of its cell row on one side of the cell
  (right or left, whichever holds fewer): it lies on the outline if it is
  on one of them, otherwise it is inside when the winding number of a ray
  towards that side is positive.  Both tests use the sign of a cross
  product, never a division; it is exact for the stored coordinates.

The index (one row per zone and cell) is small compared with the points.
It is broadcast when its measured size is below a bound, so points are
joined where they are read, without a shuffle; beyond the bound it is a
shuffled equi-join on the cell, where adaptive execution splits hot cells.

Containment follows the strict "within" rule: a point on an outline, in a
hole or on a hole's edge is in no zone; a point on a seam between two
pieces of one zone is inside (the seam is not an outline edge).  A
MultiPoint is in a zone when none of its members is outside the zone's
closure and at least one is in its interior.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.session import DEFAULT_BROADCAST_LIMIT, cut_lineage, estimated_bytes

ZONE = "_zone"
CELL_BYTES = 64  # estimate for one cell without edges


def _upto(lo: Column, hi: Column) -> Column:
    """Integers lo..hi, empty when lo > hi (``sequence`` would count down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


@dataclass
class ZoneIndex:
    """Grid cells of every zone, ready to be joined with points."""

    cells: DataFrame  # (_zone, _r, _c, edges, side, inside)
    cell_size: float
    broadcast: bool

    def side(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcast else self.cells


def choose_cell_size(edges: DataFrame, max_cells: float) -> float:
    """About four typical outline edges per cell, with a bound on cell count."""
    row = edges.agg(
        F.percentile_approx(F.greatest(F.abs(F.col("x2") - F.col("x1")),
                                       F.abs(F.col("y2") - F.col("y1"))), 0.5).alias("len"),
        F.min(F.least("x1", "x2")).alias("x0"), F.max(F.greatest("x1", "x2")).alias("x1"),
        F.min(F.least("y1", "y2")).alias("y0"), F.max(F.greatest("y1", "y2")).alias("y1"),
    ).first()
    if row["len"] is None:
        return 1.0
    size = 4.0 * row["len"]
    extent = max((row["x1"] - row["x0"]) * (row["y1"] - row["y0"]), 0.0)
    if extent > 0:
        size = max(size, (extent / max_cells) ** 0.5)
    return size if size > 0 else 1.0


def build_index(edges: DataFrame, key: str, cell_size: float | None = None,
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> ZoneIndex:
    """Grid index over zone outline edges ``(key, x1, y1, x2, y2)``."""
    # Interior cells take at most half of what may be broadcast.
    s = float(cell_size or choose_cell_size(edges, broadcast_limit / (2 * CELL_BYTES)))
    eps = s * 1e-6
    e = edges.select(F.col(key).alias(ZONE), "x1", "y1", "x2", "y2")
    e = e.withColumns({"xmin": F.least("x1", "x2"), "xmax": F.greatest("x1", "x2"),
                       "ymin": F.least("y1", "y2"), "ymax": F.greatest("y1", "y2")})
    # Every cell row (band) an edge meets.
    bands = e.withColumn("_r", F.explode(_upto(
        F.floor(F.col("ymin") / s), F.floor(F.col("ymax") / s))))

    # Boundary cells: the edge's x-range inside each band, widened by eps.
    dy = F.col("y2") - F.col("y1")
    lo_y = F.greatest(F.col("ymin"), F.col("_r") * s)
    hi_y = F.least(F.col("ymax"), (F.col("_r") + 1) * s)
    xa = F.col("x1") + (lo_y - F.col("y1")) * (F.col("x2") - F.col("x1")) / dy
    xb = F.col("x1") + (hi_y - F.col("y1")) * (F.col("x2") - F.col("x1")) / dy
    span_lo = F.when(dy == 0, F.col("xmin")).otherwise(F.least(xa, xb))
    span_hi = F.when(dy == 0, F.col("xmax")).otherwise(F.greatest(xa, xb))
    c_lo = F.greatest(F.floor((span_lo - eps) / s), F.floor((F.col("xmin") - eps) / s))
    c_hi = F.least(F.floor((span_hi + eps) / s), F.floor((F.col("xmax") + eps) / s))
    boundary = (bands.select(ZONE, "_r", F.explode(_upto(c_lo, c_hi)).alias("_c"))
                .distinct())

    # Edges of the band a ray from a point of the cell can meet, on the side
    # (right or left) holding fewer of them; both sides include every edge
    # touching the cell itself, so the outline test is complete either way.
    edge = F.struct("x1", "y1", "x2", "y2")
    band_edges = bands.select(ZONE, "_r", "xmin", "xmax", edge.alias("e"))
    sided = (boundary.join(band_edges, [ZONE, "_r"])
             .groupBy(ZONE, "_r", "_c").agg(
                 F.collect_list(F.when(F.col("xmax") >= F.col("_c") * s - eps, F.col("e")))
                 .alias("right"),
                 F.collect_list(F.when(F.col("xmin") <= (F.col("_c") + 1) * s + eps, F.col("e")))
                 .alias("left")))
    to_right = F.size("right") <= F.size("left")
    boundary_cells = sided.select(
        ZONE, "_r", "_c", F.when(to_right, F.col("right")).otherwise(F.col("left")).alias("edges"),
        F.when(to_right, 1).otherwise(-1).cast("byte").alias("side"),
        F.lit(False).alias("inside"))

    # Interior cells: scan line through the centres of each cell row.
    yc = (F.col("_r") + 0.5) * s
    crossings = (bands.filter((F.col("y1") > yc) != (F.col("y2") > yc))
                 .select(ZONE, "_r",
                         (F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1")) / dy)
                         .alias("xi"),
                         F.when(dy > 0, 1).otherwise(-1).alias("w")))
    w = Window.partitionBy(ZONE, "_r").orderBy(F.col("xi").desc())
    runs = crossings.select(
        ZONE, "_r", F.col("xi").alias("hi"),
        F.lead("xi").over(w).alias("lo"),
        F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("wind"))
    runs = runs.filter((F.col("wind") != 0) & F.col("lo").isNotNull())
    interior = (runs.select(ZONE, "_r", F.explode(_upto(
        F.ceil(F.col("lo") / s - 0.5), F.floor(F.col("hi") / s - 0.5))).alias("_c"))
        .join(boundary, [ZONE, "_r", "_c"], "left_anti")
        .select(ZONE, "_r", "_c", F.lit(None).cast(boundary_cells.schema["edges"].dataType)
                .alias("edges"), F.lit(None).cast("byte").alias("side"), F.lit(True).alias("inside")))

    cells = boundary_cells.select(ZONE, "_r", "_c", "edges", "side", "inside").unionByName(interior)
    cells = cut_lineage(cells)
    size = estimated_bytes(cells, "edges")
    return ZoneIndex(cells=cells, cell_size=s, broadcast=size <= broadcast_limit)


# --------------------------------------------------------------------------
# Exact tests on the edges of a boundary cell
# --------------------------------------------------------------------------

def _sum(a: Column, b: Column) -> tuple[Column, Column]:
    """Rounded sum and its rounding error, both exact."""
    s = a + b
    t = s - a
    return s, (a - (s - t)) + (b - t)


def _product(a: Column, b: Column) -> Column:
    """Rounded product and its rounding error as an array; their sum is exact."""
    def halves(x: Column) -> tuple[Column, Column]:
        big = x * 134217729.0  # 2^27 + 1 splits 53 binary digits into two halves
        high = big - (big - x)
        return high, x - high

    p, (a1, a2), (b1, b2) = a * b, halves(a), halves(b)
    return F.array(((a1 * b1 - p) + a1 * b2 + a2 * b1) + a2 * b2, p)


def _exact_sign(terms: Column) -> Column:
    """Sign of the exact sum of an array of doubles.

    Terms are added to a list of parts that don't overlap, the largest last.
    """
    def added(parts: Column, term: Column) -> Column:
        def step(state: Column, part: Column) -> Column:
            s, error = _sum(state["sum"], part)
            return F.struct(s.alias("sum"), F.concat(state["rest"], F.array(error)).alias("rest"))
        start = F.struct(term.alias("sum"), F.array().cast("array<double>").alias("rest"))
        return F.aggregate(parts, start, step, lambda end: F.filter(F.concat(end["rest"], F.array(end["sum"])), lambda x: x != 0))
    return F.aggregate(terms, F.array().cast("array<double>"), added,
                       lambda parts: F.coalesce(F.signum(F.get(parts, F.size(parts) - 1)), F.lit(0.0)))


def _cross(e: Column, px: Column, py: Column) -> Column:
    """Positive if the point is left of the edge, negative if right of it, 0 on its line.

    The sign is exact for the stored doubles: where rounding could change it, it
    comes from exact sums.
    """
    x1, y1, x2, y2 = (e[c] for c in ("x1", "y1", "x2", "y2"))
    a, b = (x2 - x1) * (py - y1), (y2 - y1) * (px - x1)
    # The rounding error is at most (3 + 16 u) u (|a| + |b|), with u = 2^-53.
    certain = F.abs(a - b) > (F.abs(a) + F.abs(b)) * 3.4e-16
    factors = F.arrays_zip(F.array(x2, -x2, -x1, -y2, y2, y1).alias("a"), F.array(py, y1, py, px, x1, px).alias("b"))
    exact = _exact_sign(F.flatten(F.transform(factors, lambda f: _product(f["a"], f["b"]))))
    return F.when(certain, a - b).otherwise(exact)


def on_outline(edges: Column, px: Column, py: Column) -> Column:
    """The point lies on one of the edges (exact: zero cross product, in the box)."""
    return F.exists(edges, lambda e: (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
                    & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                    & (_cross(e, px, py) == 0))


def winding(edges: Column, side: Column, px: Column, py: Column) -> Column:
    """Winding number from the signed crossings of a ray to the right
    (``side`` = 1) or to the left (``side`` = -1) of the point.

    An edge going up counts +1 when the point is on its left for a right
    ray; a left ray sees the same crossings with the opposite sign.  Only
    edges that span the ray's height need a cross product.
    """
    def step(acc, e):
        up = e["y1"] <= py
        k = F.when(up, side).otherwise(-side)
        return acc + F.when((up != (e["y2"] <= py)) & (k * _cross(e, px, py) > 0), k).otherwise(0)
    return F.aggregate(edges, F.lit(0), step)


def status(inside: Column, edges: Column, side: Column, px: Column, py: Column) -> Column:
    """2 = interior, 1 = on the outline, 0 = outside (for a candidate cell)."""
    return (F.when(inside, 2)
            .when(on_outline(edges, px, py), 1)
            .when(winding(edges, side, px, py) > 0, 2)
            .otherwise(0))


def interior(inside: Column, edges: Column, side: Column, px: Column, py: Column) -> Column:
    """Zones lie left of their edges, so inside means a positive winding."""
    return inside | (~on_outline(edges, px, py) & (winding(edges, side, px, py) > 0))


# --------------------------------------------------------------------------
# The join
# --------------------------------------------------------------------------

def assign(points: DataFrame, index: ZoneIndex, pos: str = "pos",
           zone_col: str = "coddistrit") -> DataFrame:
    """Left spatial join of point rows to the zones containing them.

    ``points[pos]`` holds a row's positions, ``array<struct<x, y>>`` (one
    for a Point, one per member for a MultiPoint, NULL when unusable).  Each
    input row yields one row per containing zone, or one row with a NULL
    ``zone_col`` when it lies in no zone or has no usable geometry.
    Repeated input rows give repeated output rows.
    """
    if zone_col in points.columns:
        raise ValueError(f"points already have a column {zone_col!r}; rename it first")
    s = index.cell_size
    cells = index.side()
    cols = [c for c in points.columns]
    # Positions are taken from the geometry once; the row id (not
    # deterministic) keeps the optimizer from re-deriving them per use.
    marked = points.withColumns({"_rid": F.monotonically_increasing_id(),
                                 "_pos": F.col(pos)})
    marked = marked.withColumn("_n", F.coalesce(F.size("_pos"), F.lit(0)))

    # Rows with at most one position: one left join, no shuffle when the
    # index is broadcast.
    single = marked.filter(F.col("_n") <= 1)
    pt = F.get(F.col("_pos"), 0)
    single = single.withColumns({"_px": pt["x"], "_py": pt["y"]}).withColumns(
        {"_pr": F.floor(F.col("_py") / s), "_pc": F.floor(F.col("_px") / s)})
    cond = ((F.col("_pr") == cells["_r"]) & (F.col("_pc") == cells["_c"])
            & interior(cells["inside"], cells["edges"], cells["side"], F.col("_px"), F.col("_py")))
    one = single.join(cells, cond, "left").select(*cols, F.col(ZONE).alias(zone_col))

    # MultiPoints: classify every member, then decide per row from its own
    # members (bounded by the row's size).
    multi = marked.filter(F.col("_n") > 1)
    mem = multi.select("_rid", "_n", *cols, F.posexplode("_pos").alias("_k", "_v"))
    mem = mem.withColumns({"_px": F.col("_v.x"), "_py": F.col("_v.y")}).withColumns(
        {"_pr": F.floor(F.col("_py") / s), "_pc": F.floor(F.col("_px") / s)})
    cand = mem.join(cells, (F.col("_pr") == cells["_r"]) & (F.col("_pc") == cells["_c"]), "left")
    cand = cand.select("_rid", "_n", *cols, "_k", F.col(ZONE).alias("_z"),
                       F.when(F.col(ZONE).isNull(), 0).otherwise(
                           status(cells["inside"], cells["edges"], cells["side"], F.col("_px"), F.col("_py")))
                       .alias("_st"))
    per_row = cand.groupBy("_rid").agg(
        *[F.first(c).alias(c) for c in cols], F.first("_n").alias("_n"),
        F.collect_list(F.struct(F.col("_z").alias("z"), F.col("_k").alias("k"),
                                F.col("_st").alias("st"))).alias("_sts"))
    zones = F.array_distinct(F.transform(
        F.filter("_sts", lambda t: (t["st"] == 2) & t["z"].isNotNull()), lambda t: t["z"]))
    ok = F.filter(zones, lambda z: F.size(F.array_distinct(F.transform(
        F.filter("_sts", lambda t: (t["z"] == z) & (t["st"] >= 1)), lambda t: t["k"]))) == F.col("_n"))
    many = per_row.select(*cols, F.explode_outer(ok).alias(zone_col))
    return one.unionByName(many)
