import random

from trackstream.operators.landmarks import landmark_closest_approach, nearest_landmark, nearest_landmark_by_grid
from tests.conftest import positions_df


def _landmarks(spark, places):
    return spark.createDataFrame([(i, f"mark {i}", lat, lon) for i, (lat, lon) in enumerate(places)],
                                 "landmark_id long, name string, latitude double, longitude double")


def test_nearest_landmark_everywhere_on_the_map(spark):
    draw = random.Random(3)
    marks = _landmarks(spark, [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(40)])
    places = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(400)]
    places += [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (89.99, -179.99), (None, 1.0)]
    fixes = positions_df(spark, [(1, n, n, *place) for n, place in enumerate(places)])
    found = nearest_landmark(fixes, marks)
    assert "_marks" in found._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, nearest_landmark_by_grid(fixes, marks).collect()))


def test_closest_approach_takes_the_first_of_equal_distances_over_all_blocks(spark):
    rows = [(1, 70_000, 3, 10.0, 10.0), (1, 9, 2, 10.0, 10.0), (1, 5, 1, 20.0, 10.0), (1, 12, 4, 10.0, 10.0), (2, 1, 7, None, 1.0)]
    found = landmark_closest_approach(positions_df(spark, rows), _landmarks(spark, [(10.0, 10.0), (20.0, 10.0)]))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0.0, 2, 9), (1, 1, 0.0, 1, 5)]
