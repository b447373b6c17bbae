"""Distance on the WGS-84 ellipsoid, for arrays and for Spark columns.

Lengths come from Vincenty's inverse method (Survey Review 23(176), 1975).  It
does not settle for points that lie almost opposite each other.  Their shortest
line crosses any closed curve between them, so it is found as the shortest way
over a point of such a curve, which is far from opposite to both.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

# Largest by smallest radius of curvature (a / (1 - f) by b * (1 - f)), rounded
# up.  A length on the ellipsoid lies between these radii times the angle between
# the two points' verticals, so a point whose angle exceeds the smallest angle by
# more than this factor is never the nearest.
CURVATURE_RATIO = 1.0102

ROUNDS = 20
SETTLED = 1e-14  # radians of longitude on the auxiliary sphere
FAR_AT_ONCE = 1_000


def _vincenty(lat1, lon1, lat2, lon2) -> tuple[np.ndarray, np.ndarray]:
    """Lengths in km, and which of them have settled."""
    f = WGS84_F
    u1, u2 = (np.arctan((1 - f) * np.tan(np.radians(lat))) for lat in (lat1, lat2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    turn = np.asarray(lon2 - lon1)
    turn = np.radians(turn - 360 * np.round(turn / 360))
    lam = turn
    for _ in range(ROUNDS):
        across, along = cu2 * np.sin(lam), cu1 * su2 - su1 * cu2 * np.cos(lam)
        ss, cs = np.hypot(across, along), su1 * su2 + cu1 * cu2 * np.cos(lam)
        sigma = np.arctan2(ss, cs)
        sa = np.divide(cu1 * across, ss, out=np.zeros_like(ss), where=ss > 0)
        c2a = 1 - sa * sa
        level = c2a < 1e-15  # both points on the equator
        c2m = np.where(level, 0.0, cs - 2 * su1 * su2 / np.where(level, 1.0, c2a))
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        after = turn + (1 - c) * f * sa * (sigma + c * ss * (c2m + c * cs * (2 * c2m * c2m - 1)))
        settled = np.abs(after - lam) <= SETTLED
        # Settled points stay, so their lengths don't depend on the others.
        lam = np.where(settled, lam, after)
        if settled.all():
            break
    u = c2a * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    change = b * ss * (c2m + b / 4 * (cs * (2 * c2m * c2m - 1)
                                      - b / 6 * c2m * (4 * ss * ss - 3) * (4 * c2m * c2m - 3)))
    return WGS84_B / 1000 * a * (sigma - change), settled & (np.abs(lam) <= math.pi)


def unit_vectors(lat, lon) -> np.ndarray:
    """Verticals at the points, as rows x, y, z."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _over_a_point_between(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Lengths in km between points almost opposite each other: the least sum of
    two lengths over a point of the circle a quarter turn from the first."""
    start = unit_vectors(lat1, lon1)
    side = unit_vectors(np.zeros_like(lon1), lon1 + 90)
    up = np.cross(start, side, axis=0)

    def way(turns: np.ndarray) -> np.ndarray:
        x, y, z = side[..., None] * np.cos(turns) + up[..., None] * np.sin(turns)
        lat, lon = np.degrees(np.arcsin(np.clip(z, -1, 1))), np.degrees(np.arctan2(y, x))
        return _vincenty(lat1[:, None], lon1[:, None], lat, lon)[0] + _vincenty(lat, lon, lat2[:, None], lon2[:, None])[0]

    best, width = np.full(len(lat1), math.pi), math.pi
    steps = np.linspace(-1, 1, 65)
    while width > 1e-8:
        turns = best[:, None] + width * steps
        found = way(turns)
        best = turns[np.arange(len(best)), found.argmin(axis=1)]
        width *= 4 / len(steps)
    return found.min(axis=1)


def geodesic_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Lengths in km between points in degrees, to the micrometre.

    Rounding makes equal distances equal numbers, so ties can be told by
    comparing them.  NaN where a coordinate is missing or out of range."""
    points = [np.asarray(x, np.float64) for x in np.broadcast_arrays(lat1, lon1, lat2, lon2)]
    usable = np.logical_and.reduce([np.abs(x) <= most for x, most in zip(points, (90, 180, 90, 180))])
    points = [x[usable] for x in points]
    km, settled = _vincenty(*points)
    far = np.flatnonzero(~settled)
    for i in range(0, len(far), FAR_AT_ONCE):
        part = far[i:i + FAR_AT_ONCE]
        km[part] = _over_a_point_between(*(x[part] for x in points))
    out = np.full(usable.shape, np.nan)
    out[usable] = np.round(km, 9)
    return out


def distance_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """:func:`geodesic_km` of four columns; NULL instead of NaN."""
    @F.pandas_udf("double")
    def distance(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series(geodesic_km(a, b, c, d))

    return distance(lat1, lon1, lat2, lon2)


def in_range(lat: str, lon: str) -> Column:
    """Whether a point has a distance to others.  Unlike a test of the distance
    itself, this filter reaches the scan."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def surface_point(lat: str, lon: str) -> Column:
    """A point of the ellipsoid's surface as x, y and z in km from its centre.

    The straight line between two such points is never longer than the way over
    the surface, so it rules out pairs that are too far apart."""
    a, e2 = WGS84_A / 1000, WGS84_F * (2 - WGS84_F)
    phi, lam = F.radians(lat), F.radians(lon)
    n = a / F.sqrt(1 - e2 * F.sin(phi) * F.sin(phi))
    return F.array(n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam), n * (1 - e2) * F.sin(phi))


def straight_km(a: Column, b: Column) -> Column:
    """Length of the straight line between two surface points."""
    return F.sqrt(sum(((a[i] - b[i]) * (a[i] - b[i]) for i in range(3)), F.lit(0.0)))
