"""Ellipsoidal Lambert conformal conic (two standard parallels) as column arithmetic.

EPSG:6362 is the working plane for every join and area.
The formulas are Snyder, *Map Projections: A Working Manual* (USGS Professional
Paper 1395, 1987), chapter 15; the inverse uses the conformal-latitude series
(Snyder eq. 3-5) rather than an unrolled iteration, which would bloat the
expression tree.  Constants are computed once on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .geometry import _v


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


@dataclass(frozen=True)
class LambertConic:
    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    @property
    def constants(self):
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1 ** n)
        rho0 = self.a * big_f * t0 ** n
        return n, big_f, rho0


# EPSG:6362 parameters: GRS80 ellipsoid (a = 6378137, 1/f = 298.257222101),
# standard parallels 17.5 and 29.5, latitude of origin 12, central meridian
# -102, false easting 2,500,000, false northing 0.
EPSG_6362 = LambertConic(6378137.0, 298.257222101, 17.5, 29.5, 12.0, -102.0, 2500000.0, 0.0)


def to_plane(lon, lat, proj: LambertConic = EPSG_6362) -> Column:
    """Longitude/latitude in degrees to ``struct<x,y>`` metres; NULL if either is NULL."""
    lon, lat = _c(lon), _c(lat)
    n, big_f, rho0 = proj.constants
    e = proj.e
    phi = F.radians(lat)
    esin = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - esin) / (1 + esin), F.lit(e / 2))
    rho = F.lit(proj.a * big_f) * F.pow(t, F.lit(n))
    theta = F.lit(n) * F.radians(lon - F.lit(proj.lon0))
    x = F.lit(proj.false_easting) + rho * F.sin(theta)
    y = F.lit(proj.false_northing + rho0) - rho * F.cos(theta)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def to_degrees(x, y, proj: LambertConic = EPSG_6362) -> Column:
    """Inverse of :func:`to_plane`: ``struct<lon,lat>`` in degrees."""
    x, y = _c(x), _c(y)
    n, big_f, rho0 = proj.constants
    e = proj.e
    sign = 1.0 if n > 0 else -1.0
    dx = x - F.lit(proj.false_easting)
    dy = F.lit(rho0) - (y - F.lit(proj.false_northing))
    rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
    t = F.pow(rho / F.lit(proj.a * big_f), F.lit(1.0 / n))
    theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
    lon = F.degrees(theta / F.lit(n)) + F.lit(proj.lon0)
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    e2, e4, e6, e8 = e ** 2, e ** 4, e ** 6, e ** 8
    # Snyder eq. 3-5: latitude from conformal latitude
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    phi = (
        chi
        + F.lit(c2) * F.sin(2 * chi)
        + F.lit(c4) * F.sin(4 * chi)
        + F.lit(c6) * F.sin(6 * chi)
        + F.lit(c8) * F.sin(8 * chi)
    )
    lat = F.degrees(phi)
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def to_plane_sql(lon: str, lat: str, proj: LambertConic = EPSG_6362) -> str:
    """SQL text of :func:`to_plane` for use inside array lambdas."""
    n, big_f, rho0 = proj.constants
    e = proj.e
    phi = f"radians({lat})"
    esin = f"({e!r}D * sin({phi}))"
    t = f"(tan({math.pi / 4!r}D - {phi} / 2D) / pow((1D - {esin}) / (1D + {esin}), {e / 2!r}D))"
    rho = f"({proj.a * big_f!r}D * pow({t}, {n!r}D))"
    theta = f"({n!r}D * radians({lon} - ({proj.lon0!r}D)))"
    return (f"CASE WHEN {lon} IS NULL OR {lat} IS NULL THEN NULL ELSE named_struct("
            f"'x', {proj.false_easting!r}D + {rho} * sin({theta}), "
            f"'y', {proj.false_northing + rho0!r}D - {rho} * cos({theta})) END")


def project_geometry(geom: str, proj: LambertConic = EPSG_6362) -> Column:
    """Project every vertex of a multipolygon in degrees to the plane, keeping order."""
    p, r, q = _v("p"), _v("r"), _v("q")
    inner = to_plane_sql(f"{q}.x", f"{q}.y", proj)
    return F.expr(f"transform(`{geom}`, {p} -> transform({p}, {r} -> transform({r}, {q} -> {inner})))")
