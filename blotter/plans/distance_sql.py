"""What the distance reports return, as DuckDB statements over the same tables.

Distances are written out in SQL by Vincenty's inverse method (Survey Review
23(176), 1975) with five rounds, which settles every line of up to a few thousand
kilometres."""

from __future__ import annotations

import math
import re

from blotter.functions.geodesy import WGS84_A, WGS84_B, WGS84_F
from blotter.plans.common import DUCKDB_FIREARM, DUCKDB_OCCURRED

ROUNDS = 5
_RAD = math.pi / 180.0


def _d(x: float) -> str:
    """A double literal in SQL text."""
    return f"{float(x)!r}D"


_F = _d(WGS84_F)
_RADS = _d(_RAD)
_E2 = _d((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)

# The method as SQL text, in steps.  A step binds new values; it reads the
# points (lat1, lon1, lat2, lon2) and values bound by earlier steps, so no
# subexpression is written twice.  Spark SQL double literals carry a D.
_INIT_STEPS = (
    {"t1": f"{_d(1 - WGS84_F)} * tan({{lat1}} * {_RADS})",
     "t2": f"{_d(1 - WGS84_F)} * tan({{lat2}} * {_RADS})",
     "L": f"({{lon2}} - {{lon1}}) * {_RADS}",
     "ok": "{lat1} BETWEEN -90D AND 90D AND {lon1} BETWEEN -180D AND 180D"
           " AND {lat2} BETWEEN -90D AND 90D AND {lon2} BETWEEN -180D AND 180D"},
    {"cu1": "1D / sqrt(1D + {t1} * {t1})", "cu2": "1D / sqrt(1D + {t2} * {t2})"},
    {"su1": "{t1} * {cu1}", "su2": "{t2} * {cu2}", "lam": "{L}", "prev": "{L}",
     "ss": "0D", "cs": "0D", "sig": "0D", "c2a": "0D", "c2m": "0D"},
)
# One iteration of Vincenty's inverse method on the auxiliary sphere.
_ROUND_STEPS = (
    {"sl": "sin({lam})", "cl": "cos({lam})"},
    {"ss": "sqrt(({cu2} * {sl}) * ({cu2} * {sl}) + ({cu1} * {su2} - {su1} * {cu2} * {cl})"
           " * ({cu1} * {su2} - {su1} * {cu2} * {cl}))",
     "cs": "{su1} * {su2} + {cu1} * {cu2} * {cl}"},
    {"sig": "atan2({ss}, {cs})",
     "sa": "CASE WHEN {ss} = 0D THEN 0D ELSE {cu1} * {cu2} * {sl} / {ss} END"},
    {"c2a": "1D - {sa} * {sa}"},
    {"c2m": "CASE WHEN {c2a} < 1e-15D THEN 0D ELSE {cs} - 2D * {su1} * {su2} / {c2a} END",
     "C": f"{_d(WGS84_F / 16)} * {{c2a}} * (4D + {_F} * (4D - 3D * {{c2a}}))"},
    {"prev": "{lam}",
     "lam": f"{{L}} + (1D - {{C}}) * {_F} * {{sa}} * ({{sig}} + {{C}} * {{ss}} * ("
            "{c2m} + {C} * {cs} * (-1D + 2D * {c2m} * {c2m})))"},
)
_FINAL_STEPS = (
    {"u2": f"{{c2a}} * {_E2}"},
    {"A": "1D + {u2} / 16384D * (4096D + {u2} * (-768D + {u2} * (320D - 175D * {u2})))",
     "B": "{u2} / 1024D * (256D + {u2} * (-128D + {u2} * (74D - 47D * {u2})))"},
    {"dsig": "{B} * {ss} * ({c2m} + {B} / 4D * ({cs} * (-1D + 2D * {c2m} * {c2m})"
             " - {B} / 6D * {c2m} * (-3D + 4D * {ss} * {ss}) * (-3D + 4D * {c2m} * {c2m})))"},
)
_RESULT = (f"CASE WHEN {{ok}} AND abs({{lam}} - {{prev}}) <= {_d(1e-9)}"
           f" THEN {_d(WGS84_B / 1000.0)} * {{A}} * ({{sig}} - {{dsig}}) END")


def geodesic_km_duckdb(source_sql: str, lat1: str, lon1: str, lat2: str,
                       lon2: str, out: str, rounds: int = ROUNDS) -> str:
    """DuckDB text adding column ``out`` (same steps) to the rows of
    ``source_sql``, one nested SELECT per step, for checking reports."""
    def duck(t: str) -> str:
        return re.sub(r"(?<![\w.])(-?[0-9][0-9.e+-]*)D\b", r"CAST(\1 AS DOUBLE)", t)

    scope = {"lat1": lat1, "lon1": lon1, "lat2": lat2, "lon2": lon2}
    sql = source_sql
    for i, step in enumerate([*_INIT_STEPS, *(_ROUND_STEPS * rounds), *_FINAL_STEPS]):
        exprs = {k: duck(v).format(**scope) for k, v in step.items()}
        cols = ", ".join(f"{e} AS g{i}_{k}" for k, e in exprs.items())
        sql = f"SELECT *, {cols} FROM ({sql})"
        scope.update({k: f"g{i}_{k}" for k in exprs})
    return f"SELECT *, {duck(_RESULT).format(**scope)} AS {out} FROM ({sql})"


_STATIONS_DUCK = ("SELECT station_id, division, area_id, station_lat, station_lon "
                  "FROM stations")


def _assigned_duck(weapon_sql: str) -> str:
    src = (f"SELECT i.dr_no, i.area, CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year, "
           f"i.lat, i.lon, s.station_id, s.division, s.station_lat, s.station_lon "
           f"FROM incidents i JOIN ({_STATIONS_DUCK}) s ON s.area_id = i.area "
           f"WHERE i.lat IS NOT NULL AND i.lat <> 0 AND {weapon_sql}")
    return geodesic_km_duckdb(src, "lat", "lon", "station_lat", "station_lon",
                              "distance_km")


# DuckDB oracles: assigned-station distances.
ASSIGNED_STATION_DISTANCE_SQL = (
    f"SELECT dr_no, area, station_id, division, distance_km FROM ({_assigned_duck('TRUE')})")
ASSIGNED_DISTANCE_BY_YEAR_SQL = f"""
SELECT year, AVG(distance_km) AS avg_distance_km, COUNT(*) AS incident_count
FROM ({_assigned_duck(DUCKDB_FIREARM)})
WHERE year IS NOT NULL AND distance_km IS NOT NULL GROUP BY year ORDER BY year
"""
ASSIGNED_DISTANCE_BY_DIVISION_SQL = f"""
SELECT division, AVG(distance_km) AS avg_distance_km, COUNT(*) AS incident_count
FROM ({_assigned_duck('weapon_used_cd IS NOT NULL')})
WHERE division IS NOT NULL AND distance_km IS NOT NULL GROUP BY division ORDER BY 3 DESC
"""
ASSIGNED_DISTANCE_HINTED_SQL = f"""
SELECT 'year' AS grouping, CAST(year AS VARCHAR) AS group_value, avg_distance_km, incident_count
FROM ({ASSIGNED_DISTANCE_BY_YEAR_SQL})
UNION ALL
SELECT 'division', division, avg_distance_km, incident_count FROM ({ASSIGNED_DISTANCE_BY_DIVISION_SQL})
"""


def _nearest_duck(weapon_sql: str) -> str:
    """DuckDB: every (located row, station) pair with its distance."""
    src = (f"SELECT r.*, s.station_id, s.division, s.station_lat, s.station_lon FROM "
           f"(SELECT row_number() OVER () AS rid, dr_no, area, lat, lon, "
           f"CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year FROM incidents "
           f"WHERE lat IS NOT NULL AND lat <> 0 AND {weapon_sql}) r, ({_STATIONS_DUCK}) s")
    return geodesic_km_duckdb(src, "lat", "lon", "station_lat", "station_lon", "d")


# DuckDB oracles: nearest-station distances (all pairs).
NEAREST_DISTANCE_BY_YEAR_SQL = f"""
WITH p AS ({_nearest_duck(DUCKDB_FIREARM)}),
m AS (SELECT dr_no, MIN(d) AS m FROM p GROUP BY dr_no),
r AS (SELECT DISTINCT rid, dr_no, year FROM p)
SELECT year, AVG(m) AS avg_distance_km, COUNT(*) AS incident_count
FROM r JOIN m USING (dr_no) WHERE year IS NOT NULL AND m IS NOT NULL GROUP BY year ORDER BY year
"""
NEAREST_DISTANCE_BY_DIVISION_SQL = f"""
WITH p AS ({_nearest_duck('weapon_used_cd IS NOT NULL')}),
m AS (SELECT dr_no, MIN(d) AS m FROM p GROUP BY dr_no)
SELECT division, AVG(m) AS avg_distance_km, COUNT(*) AS incident_count
FROM p JOIN m USING (dr_no) WHERE d = m GROUP BY division ORDER BY 3 DESC
"""
NEAREST_DISTANCE_HINTED_SQL = f"""
SELECT 'year' AS grouping, CAST(year AS VARCHAR) AS group_value, avg_distance_km, incident_count
FROM ({NEAREST_DISTANCE_BY_YEAR_SQL})
UNION ALL
SELECT 'division', division, avg_distance_km, incident_count FROM ({NEAREST_DISTANCE_BY_DIVISION_SQL})
"""
NEAREST_STATION_PER_INCIDENT_SQL = f"""
WITH p AS ({_nearest_duck('TRUE')})
SELECT dr_no, station_id, division, d AS distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, station_id) AS k
  FROM p WHERE d IS NOT NULL) WHERE k = 1
"""
STATION_COVERAGE_GAPS_SQL = f"""
WITH p AS ({_nearest_duck('lon BETWEEN -180 AND 180 AND lon <> 0')}),
r AS (SELECT rid, year, area, MIN(d) AS km FROM p WHERE d IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
SELECT year, area, COUNT(*) AS incident_count, AVG(km) AS avg_nearest_km
FROM r GROUP BY ALL HAVING AVG(km) > 6
"""
