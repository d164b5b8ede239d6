"""Coordinate reference systems as closed-form column arithmetic.

Supported: geographic EPSG:4326 and EPSG:4258 (ETRS89 and WGS 84 are taken
as one datum), Web Mercator EPSG:3857, and transverse Mercator grids of
the UTM families EPSG:258xx (ETRS89, GRS80), EPSG:326xx and EPSG:327xx
(WGS 84, north and south).  Transverse Mercator uses Krüger's series in the
third flattening to fourth order (Karney 2011, "Transverse Mercator with
an accuracy of a few nanometers"), far below a millimetre near the zone.
All of it stays in JVM expressions; no per-row Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOGRAPHIC = (4326, 4258)
WEB_MERCATOR = 3857

# Ellipsoids: semi-major axis (m) and inverse flattening.
GRS80 = (6378137.0, 298.257222101)
WGS84 = (6378137.0, 298.257223563)

UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


@dataclass(frozen=True)
class TransverseMercator:
    a: float
    inv_f: float
    lon0: float
    k0: float = UTM_SCALE
    fe: float = UTM_FALSE_EASTING
    fn: float = 0.0

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(f * (2.0 - f))

    @property
    def big_a(self) -> float:
        n = self.n
        return self.a / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0)

    def alpha(self):
        n = self.n
        return [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
                13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
                61 * n ** 3 / 240 - 103 * n ** 4 / 140,
                49561 * n ** 4 / 161280]

    def beta(self):
        n = self.n
        return [n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
                n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
                17 * n ** 3 / 480 - 37 * n ** 4 / 840,
                4397 * n ** 4 / 161280]

    def delta(self):
        n = self.n
        return [2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
                7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
                56 * n ** 3 / 15 - 136 * n ** 4 / 35,
                4279 * n ** 4 / 630]

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        phi = F.radians(lat)
        lam = F.radians(lon - F.lit(self.lon0))
        e = self.e
        sin_phi = F.sin(phi)
        t = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
        xi_p = F.atan2(t, F.cos(lam))
        eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
        xi, eta = xi_p, eta_p
        for j, a in enumerate(self.alpha(), start=1):
            xi = xi + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
            eta = eta + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
        k = self.k0 * self.big_a
        return F.lit(self.fe) + F.lit(k) * eta, F.lit(self.fn) + F.lit(k) * xi

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        k = self.k0 * self.big_a
        xi = (y - F.lit(self.fn)) / F.lit(k)
        eta = (x - F.lit(self.fe)) / F.lit(k)
        xi_p, eta_p = xi, eta
        for j, b in enumerate(self.beta(), start=1):
            xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))

        def latitude(chi: Column) -> Column:
            phi = chi
            for j, d in enumerate(self.delta(), start=1):
                phi = phi + F.lit(d) * F.sin(2 * j * chi)
            return phi

        # The lambda's argument is a value, so the long series behind it is added up once.
        phi = F.get(F.transform(F.array(chi), latitude), 0)
        lon = F.lit(self.lon0) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
        return lon, F.degrees(phi)


def projection(srid: int) -> TransverseMercator | None:
    """The transverse Mercator grid of an EPSG code, None for geographic."""
    if srid in GEOGRAPHIC:
        return None
    if 25828 <= srid <= 25838:
        return TransverseMercator(*GRS80, lon0=-183.0 + 6.0 * (srid - 25800))
    if 32601 <= srid <= 32660:
        return TransverseMercator(*WGS84, lon0=-183.0 + 6.0 * (srid - 32600))
    if 32701 <= srid <= 32760:
        return TransverseMercator(*WGS84, lon0=-183.0 + 6.0 * (srid - 32700),
                                  fn=UTM_FALSE_NORTHING_SOUTH)
    raise ValueError(f"unsupported CRS EPSG:{srid}")


def supported(srid: int) -> bool:
    try:
        return srid == WEB_MERCATOR or projection(srid) is not None or srid in GEOGRAPHIC
    except ValueError:
        return False


def _to_lonlat(x: Column, y: Column, srid: int) -> tuple[Column, Column]:
    if srid in GEOGRAPHIC:
        return x, y
    if srid == WEB_MERCATOR:
        r = WGS84[0]
        return F.degrees(x / F.lit(r)), F.degrees(2 * F.atan(F.exp(y / F.lit(r))) - F.lit(math.pi / 2))
    return projection(srid).inverse(x, y)


def _from_lonlat(lon: Column, lat: Column, srid: int) -> tuple[Column, Column]:
    if srid in GEOGRAPHIC:
        return lon, lat
    if srid == WEB_MERCATOR:
        r = WGS84[0]
        return (F.lit(r) * F.radians(lon),
                F.lit(r) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)))
    return projection(srid).forward(lon, lat)


def _same(from_srid: int, to_srid: int) -> bool:
    """Both CRSs supported, and converting between them changes nothing."""
    for s in (from_srid, to_srid):
        if not supported(s):
            raise ValueError(f"unsupported CRS EPSG:{s}")
    return from_srid == to_srid or (from_srid in GEOGRAPHIC and to_srid in GEOGRAPHIC)


def transform(x: Column, y: Column, from_srid: int, to_srid: int) -> tuple[Column, Column]:
    """Column expressions for (x, y) converted between two supported CRSs.

    Equal CRSs (or the two geographic ones) leave the columns untouched, so
    the values stay bit-identical.
    """
    if _same(from_srid, to_srid):
        return x, y
    lon, lat = _to_lonlat(x, y, from_srid)
    return _from_lonlat(lon, lat, to_srid)


def transform_geometry(geom: Column, from_srid: int, to_srid: int) -> Column:
    """A geometry struct with every vertex converted; a no-op for equal CRSs."""
    if _same(from_srid, to_srid):
        return geom

    def vertex(v):
        nx, ny = transform(v["x"], v["y"], from_srid, to_srid)
        return F.struct(nx.alias("x"), ny.alias("y"))
    coords = F.transform(geom["coords"], lambda p: F.transform(
        p, lambda r: F.transform(r, vertex)))
    return F.when(geom.isNotNull(), F.struct(geom["type"].alias("type"), coords.alias("coords")))


def transform_positions(positions: Column, from_srid: int, to_srid: int) -> Column:
    """An ``array<struct<x, y>>`` of positions converted between CRSs; the
    column itself when nothing changes (values stay bit-identical)."""
    if _same(from_srid, to_srid):
        return positions

    def vertex(v):
        nx, ny = transform(v["x"], v["y"], from_srid, to_srid)
        return F.struct(nx.alias("x"), ny.alias("y"))
    return F.transform(positions, vertex)
