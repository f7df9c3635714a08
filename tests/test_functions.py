import math

import pytest
from pyspark.sql import functions as F

from trackstream.functions.geo import EARTH_RADIUS_KM, haversine_km
from trackstream.functions.labels import hemisphere_ew, hemisphere_ns
from trackstream.functions.rounding import exact_mean, exact_stddev_samp


def _distance(spark, a, b):
    df = spark.createDataFrame([(*a, *b)], "lat1 double, lon1 double, lat2 double, lon2 double")
    return df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("d")).first().d


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ((0.0, 0.0), (0.0, 1.0), 111.1949),
        ((0.0, 179.9), (0.0, -179.9), 22.2390),
        ((2.5, 0.0), (-2.5, 180.0), 20015.0868),
    ],
)
def test_known_distances(spark, a, b, expected):
    assert round(_distance(spark, a, b), 4) == expected


def test_distance_laws(spark):
    rows = [(float(a), float(o), float(b), float(p))
            for a, o, b, p in [(10, 20, -30, 170), (89.9, 0, -89.9, 180), (0, -180, 0, 179.9999), (45, 45, 45, 45)]]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = df.select(
        haversine_km("lat1", "lon1", "lat2", "lon2").alias("ab"),
        haversine_km("lat2", "lon2", "lat1", "lon1").alias("ba"),
        haversine_km("lat1", "lon1", "lat1", "lon1").alias("aa"),
    ).collect()
    for r in got:
        assert r.ab == pytest.approx(r.ba, abs=1e-9)
        assert r.aa == 0.0
        assert 0.0 <= r.ab <= math.pi * EARTH_RADIUS_KM + 1e-9
        assert not math.isnan(r.ab)


def test_antipodes_never_nan(spark):
    rows = [(float(lat), float(lon), -float(lat), float(lon) + 180.0 if lon <= 0 else float(lon) - 180.0)
            for lat in range(-90, 91, 6) for lon in range(-180, 180, 12)]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    d = df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("d"))
    assert d.where(F.isnan("d") | F.col("d").isNull()).count() == 0
    assert d.agg(F.max("d")).first()[0] <= math.pi * EARTH_RADIUS_KM + 1e-9


def test_null_coordinate_gives_null_distance(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "lat1 double, lon1 double, lat2 double, lon2 double")
    assert df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).first()[0] is None


def test_hemisphere_labels_use_unrounded_values_nulls_and_nan(spark):
    values = [0.0, -0.0, -0.00001, None, float("nan"), 12.5, -3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [tuple(r) for r in df.select(hemisphere_ns("x"), hemisphere_ew("x")).collect()]
    assert [g[0] for g in got] == ["North", "North", "South", "South", "North", "North", "South"]
    assert [g[1] for g in got] == ["East", "East", "West", "West", "East", "East", "West"]


def test_rounding_on_decimal_text(spark):
    df = spark.createDataFrame([(2.67445,), (-0.00005,), (2.675,)], "x double")
    got = df.select(F.round("x", 4).alias("a"), F.bround("x", 2).alias("b")).collect()
    assert [r.a for r in got] == [2.6745, -0.0001, 2.675]
    assert got[2].b == 2.68


def test_exact_mean_rounds_ties_half_away(spark):
    # Unit sums whose mean lies exactly halfway between two whole units.
    rows = [(1541030, 4), (1389890, 4), (-5, 2), (5, 2), (0, 0), (1, 3)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(exact_mean("s", "n")).collect()]
    assert got == [38.5258, 34.7473, -0.0003, 0.0003, None, 0.0]


def test_exact_stddev_null_below_two_values(spark):
    df = spark.createDataFrame([(5, 25, 1), (3, 5, 2)], "s long, q long, n long")
    got = [r[0] for r in df.select(exact_stddev_samp("s", "q", "n")).collect()]
    assert got[0] is None
    assert got[1] == round(math.sqrt((2 * 5 - 9) / 2) / 1e4, 4)
