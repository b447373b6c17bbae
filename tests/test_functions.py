"""Column expressions on small tables built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.clock import day_part, hour_of, valid_hhmm
from blotter.functions.codes import has_known_point, is_firearm, is_located
from blotter.functions.dates import parse_report_date, require_report_dates
from blotter.functions.geodesy import distance_km, geodesic_km
from blotter.functions.money import parse_currency
from conftest import python_geodesic_km


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_report_dates(spark):
    got = one_col(spark, ["03/01/2015 12:00:00 AM", "03/01/2015 01:30:00 PM",
                          "02/30/2015 12:00:00 AM", "3/1/2015 12:00:00 AM",
                          "2015-03-01", None, "02/29/2016 12:00:00 AM",
                          "03/01/2015 12:00:00 AM\n"], "string", parse_report_date)
    assert got == [dt.date(2015, 3, 1), None, None, None, None, None,
                   dt.date(2016, 2, 29), None]


def test_strict_dates_fail_on_bad_text(spark):
    df = spark.createDataFrame([("03/01/2015 12:00:00 AM",), (None,), ("3/1/2015 12:00:00 AM",)], "x string")
    assert require_report_dates(df.where("x IS NULL OR x LIKE '03%'"), ["x"]).count() == 2
    with pytest.raises(Exception, match="unparseable"):
        require_report_dates(df, ["x"]).count()


def test_day_parts(spark):
    times = [500, 1159, 1200, 1659, 1700, 2059, 0, 459, 1160, 1660, 2100, 2359,
             2400, -1, 575, None]
    got = one_col(spark, times, "int", day_part)
    assert got == ["morning", "morning", "afternoon", "afternoon", "evening", "evening",
                   "night", "night", "night", "night", "night", "night", "night", "night",
                   "morning", None]


def test_clock_validity_and_hour(spark):
    got = one_col(spark, [0, 1, 2359, 2400, 1175, 1660, -1, None], "int", valid_hhmm)
    assert got == [True, True, True, False, False, False, False, False]
    assert one_col(spark, [1530, 1, 2359], "int", hour_of) == [15, 0, 23]


def test_currency(spark):
    # Made-up income texts, including malformed ones.
    got = one_col(spark, ["$52,806", "$950", "$1,250,000", " $61,240", "---", "N/A",
                          "$250,000+", "$48,3OO", None, "$1,000.50"], "string",
                  parse_currency)
    assert got == [Decimal("52806.00"), Decimal("950.00"), Decimal("1250000.00"),
                   Decimal("61240.00"), None, None, None, None, None, Decimal("1000.50")]


def test_firearm_and_location(spark):
    assert one_col(spark, [1, 15, 102, 1000, 200, None, -1], "int", is_firearm) == \
        [True, True, True, True, False, False, False]
    df = spark.createDataFrame([(0.0, 0.0), (0.0, -118.0), (34.0, 0.0), (None, -118.0),
                                (34.0, -118.0)], "lat double, lon double")
    assert [r[0] for r in df.select(is_located("lat")).collect()] == \
        [False, False, True, False, True]
    assert [r[0] for r in df.select(has_known_point()).collect()] == \
        [False, False, False, False, True]


KNOWN_LENGTHS = [
    ((34, -118), (34, -118), 0.0),
    ((0, 0), (0, 1), 111.319491),
    ((0, 0), (90, 0), 10001.965729),
    ((34, -118.25), (34.1, -118.25), 11.092329),
    ((34, -118.25), (34, -118.35), 9.238478),
    ((33.75, -118.3), (34.25, -118.5), 58.457992),
    # Points opposite each other, or almost.
    ((0, 0), (0, 180), 20003.931459),
    ((90, 0), (-90, 50), 20003.931459),
    ((0, 0), (0.5, 179.5), 19936.288579),
]


def test_known_wgs84_lengths(spark):
    rows = [(*map(float, a), *map(float, b)) for a, b, _ in KNOWN_LENGTHS]
    odd = [(None, 1.0, 2.0, 3.0), (91.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 181.0)]
    df = spark.createDataFrame(rows + odd, "a double, b double, c double, d double")
    out = [r[0] for r in df.select(distance_km("a", "b", "c", "d")).collect()]
    for km, (_, _, known) in zip(out, KNOWN_LENGTHS):
        assert abs(km - known) < 5e-7
    assert out[len(rows):] == [None] * len(odd)


coords = st.tuples(st.floats(-60, 60), st.floats(-179, 179))


@settings(max_examples=200, deadline=None)
@given(coords, coords)
def test_symmetric_and_close_to_plain_solver(a, b):
    there, back = float(geodesic_km(*a, *b)), float(geodesic_km(*b, *a))
    assert math.isclose(there, back, abs_tol=1e-8)
    known = python_geodesic_km(*a, *b)
    if known is not None and known < 19_000:
        assert math.isclose(there, known, rel_tol=1e-11, abs_tol=2e-9)
