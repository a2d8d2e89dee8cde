"""Tests for the as-of join and for matching sensors to gauges that measure the same variable."""

import random
from datetime import datetime, timedelta

from stillwell.analytics.gauge_checks import match_sensors_to_gauges
from stillwell.operators.as_of import join_as_of
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df

SERIES_LOCATION_SCHEMA = "series_id string, variable_name string, variable_units_abbreviation string, latitude double, longitude double"


def test_as_of_join_matches_brute_force(spark_as_if_huge):
    rng = random.Random(4)
    tolerance = timedelta(minutes=60)

    def make_random_rows(count, keys):
        timestamps = (
            datetime(2024, 3, 10) + timedelta(minutes=rng.randrange(1_500))
            for _ in range(count)
        )
        return [(rng.choice(keys), ts, number) for number, ts in enumerate(timestamps)]

    left_rows, right_rows = make_random_rows(3_000, "aaaabc"), make_random_rows(
        30, "aab"
    )
    right_rows += [(key, ts, number + 100) for key, ts, number in right_rows[:5]]

    def find_latest_match(key, ts, _):
        candidates = [
            right_row
            for right_row in right_rows
            if right_row[0] == key and ts - tolerance <= right_row[1] <= ts
        ]
        return max(candidates)[2] if candidates else None

    dfs = [
        make_df(spark_as_if_huge, rows, "key string, time timestamp_ntz, number long")
        for rows in (left_rows, right_rows)
    ]
    joined_df = join_as_of(*dfs, ["key"], "time", tolerance).select(
        "key", "time", "number", "match.number"
    )
    assert_same_rows(joined_df, [(*row, find_latest_match(*row)) for row in left_rows])


def test_sensor_matching_ignores_nearer_gauges_of_other_variables(spark):
    sensors = [
        ("s", "Stage", "m", 40.0, -111.0),
        ("s", "Stage", "m", 41.0, -111.0),
        ("t", "Stage", None, 40.0, -111.0),
    ]
    gauges = [(f"feet {i}", "Stage", "ft", 40 + i / 1e5, -111.0) for i in range(100)]
    gauges += [(f"far {i}", "Stage", "m", 40.2 + i / 1e5, -111.0) for i in range(100)]
    gauges += [
        ("b", "Stage", "m", 41.1, -111.0),
        ("a", "Stage", "m", 41.1, -111.0),
        ("c", "Stage", None, 40.0, -111.0),
    ]
    assert_same_rows(
        match_sensors_to_gauges(
            make_df(spark, sensors, SERIES_LOCATION_SCHEMA),
            make_df(spark, gauges, SERIES_LOCATION_SCHEMA),
            25_000,
        ),
        [("s", "a")],
    )
