"""Predicates on incident codes and locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.geodesy import in_range

# Weapon codes whose decimal text starts with this are firearms (100-199,
# and also 1, 15 or 1000 should they occur).
FIREARM_PREFIX = "1"


def is_firearm(weapon_code: str | Column) -> Column:
    c = F.col(weapon_code) if isinstance(weapon_code, str) else weapon_code
    return F.coalesce(c.cast("string").startswith(FIREARM_PREFIX), F.lit(False))


def is_located(lat: str | Column = "lat") -> Column:
    """A usable position: latitude present and not the (0, 0) placeholder.

    Only the latitude is tested, so a point with longitude 0 stays."""
    c = F.col(lat) if isinstance(lat, str) else lat
    return c.isNotNull() & (c != 0)


def has_known_point(lat: str | Column = "lat", lon: str | Column = "lon") -> Column:
    """Both coordinates present and non-zero."""
    a = F.col(lat) if isinstance(lat, str) else lat
    b = F.col(lon) if isinstance(lon, str) else lon
    return a.isNotNull() & b.isNotNull() & (a != 0) & (b != 0)


def is_mapped(lat: str = "lat", lon: str = "lon") -> Column:
    """A point that can be measured from: both coordinates known and in range."""
    return has_known_point(lat, lon) & in_range(lat, lon)
