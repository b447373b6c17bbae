"""Nearest sites by ellipsoidal distance, without a join or a shuffle.

Sites are a small lookup, such as police stations, that travels to the tasks
with the function.  Each batch of rows is compared with the sites chunk by chunk:
the angle between two points rules out most sites, and exact lengths are computed
for those that may still be nearest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geodesy import CURVATURE_RATIO, WGS84_B, WGS84_F, geodesic_km, in_range, unit_vectors

SITES_AT_ONCE = 256
# Smallest radius of curvature in km.
LEAST_RADIUS_KM = WGS84_B * (1 - WGS84_F) / 1000


@dataclass(frozen=True)
class Sites:
    """Sites in the order of their ids, which is the order of ties."""
    ids: np.ndarray
    lat: np.ndarray
    lon: np.ndarray


def collect_sites(sites: DataFrame, site_id: str = "station_id", site_lat: str = "station_lat",
                  site_lon: str = "station_lon") -> Sites:
    """Fetch a lookup of sites; those without an id or a valid point are left out."""
    rows = (sites.where(F.col(site_id).isNotNull() & in_range(site_lat, site_lon))
            .select(F.col(site_id).cast("int"), F.col(site_lat).cast("double"), F.col(site_lon).cast("double"))
            .toPandas().sort_values(site_id, kind="stable"))
    return Sites(*(rows[c].to_numpy() for c in (site_id, site_lat, site_lon)))


def _chords(points: np.ndarray, sites: Sites, part: slice) -> np.ndarray:
    """Straight distances on the unit sphere, one row a point."""
    other = unit_vectors(sites.lat[part], sites.lon[part])
    return np.sqrt(sum((p[:, None] - s) ** 2 for p, s in zip(points, other)))


def _chord(angle):
    return 2 * np.sin(np.minimum(angle, np.pi) / 2)


def _parts(sites: Sites) -> list[slice]:
    return [slice(i, i + SITES_AT_ONCE) for i in range(0, len(sites.ids), SITES_AT_ONCE)]


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> list[np.ndarray]:
    """Values by row, for rows in ascending order."""
    return np.split(values, np.searchsorted(rows, np.arange(1, n))) if n else []


def nearest_of(lat: np.ndarray, lon: np.ndarray, sites: Sites) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each point its distance in km to the nearest site (NaN without one)
    and the ids of all sites at that distance."""
    points, least = unit_vectors(lat, lon), np.full(len(lat), 2.0)
    pairs = [(np.zeros(0, np.int64),) * 2]
    for part in _parts(sites):
        chords = _chords(points, sites, part)
        least = np.fmin(least, chords.min(axis=1))
        most = _chord(2 * np.arcsin(np.minimum(least / 2, 1)) * CURVATURE_RATIO) + 1e-12
        row, site = np.nonzero(chords <= most[:, None])
        pairs.append((row, site + part.start))
    row, site = (np.concatenate(x) for x in zip(*pairs))
    order = np.lexsort((site, row))
    row, site = row[order], site[order]
    km = geodesic_km(lat[row], lon[row], sites.lat[site], sites.lon[site])
    best = np.full(len(lat), np.nan)
    np.fmin.at(best, row, km)
    tied = km == best[row]
    return best, _lists(row[tied], sites.ids[site[tied]], len(lat))


def with_nearest_site(df: DataFrame, sites: Sites, lat: str = "lat", lon: str = "lon", out_km: str = "nearest_km",
                      out_id: str = "nearest_site_id", out_ids: str | None = None) -> DataFrame:
    """Add the distance to the nearest site and its id, ties to the lowest.

    ``out_ids`` (optional) lists every site at that distance.  Distance and id
    are NULL without sites and for points that are missing or out of range."""
    @F.pandas_udf("km double, ids array<int>")
    def nearest(lats: pd.Series, lons: pd.Series) -> pd.DataFrame:
        km, ids = nearest_of(lats.to_numpy(np.float64), lons.to_numpy(np.float64), sites)
        return pd.DataFrame({"km": km, "ids": ids})

    found = df.withColumn("_nearest", nearest(F.col(lat).cast("double"), F.col(lon).cast("double")))
    added = {out_km: F.col("_nearest.km"), out_id: F.get("_nearest.ids", F.lit(0))}
    if out_ids:
        added[out_ids] = F.col("_nearest.ids")
    return found.withColumns(added).drop("_nearest")


def sites_within(lat: str, lon: str, sites: Sites, radius_km: float) -> Column:
    """The ids of all sites at most ``radius_km`` from a point."""
    @F.pandas_udf("array<int>")
    def within(lats: pd.Series, lons: pd.Series) -> pd.Series:
        a, b = lats.to_numpy(np.float64), lons.to_numpy(np.float64)
        points, most = unit_vectors(a, b), _chord(radius_km / LEAST_RADIUS_KM) + 1e-12
        pairs = [(np.zeros(0, np.int64),) * 2]
        for part in _parts(sites):
            row, site = np.nonzero(_chords(points, sites, part) <= most)
            pairs.append((row, site + part.start))
        row, site = (np.concatenate(x) for x in zip(*pairs))
        near = geodesic_km(a[row], b[row], sites.lat[site], sites.lon[site]) <= radius_km
        row, site = row[near], site[near]
        order = np.argsort(row, kind="stable")
        return pd.Series(_lists(row[order], sites.ids[site[order]], len(a)), dtype=object)

    return within(F.col(lat).cast("double"), F.col(lon).cast("double"))
