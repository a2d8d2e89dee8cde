"""Accuracy tests for models and approximate aggregates, using held-out data or known ground truth."""

import bisect
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from stillwell.analytics import queries as analytics
from stillwell.analytics.clipping import compute_sigma_clipped_ranges
from stillwell.analytics.estimates import count_reporting_series
from stillwell.models import queries as models
from stillwell.models.daily_shapes import cluster_profiles, compute_daily_profiles
from stillwell.models.drift import propose_drift_corrections
from stillwell.models.forecasts import backtest_last_day
from stillwell.models.rating_curves import rating_curves
from stillwell.models.rejections import predict_rejection_scores
from stillwell.schemas import (
    ODM1_SERIES_KEY,
    ODM1_VALUES_SCHEMA,
    ODM_SITES_SCHEMA,
    ODM_VARIABLES_SCHEMA,
    POINTS_SCHEMA,
    conform_to_schema,
)
from stillwell.sources.tables import Sources
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, run_sql, read_table_rows, to_tuples
from tests.support.frames import make_df

START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)


def test_rating_curve_is_recovered_unless_stage_or_discharge_is_constant(spark):
    curves_by_site = {
        1: lambda n: (n, 2.5 * n**1.6),
        2: lambda n: (0.1, n),
        3: lambda n: (n, 0.1),
    }
    rows = [
        (0, "db", site, variable, 1, 1, 0, float(value), START + step * HOUR, 0.0)
        for site, curve in curves_by_site.items()
        for step in range(1, 31)
        for variable, value in enumerate(curve(step))
    ]
    variables_df = make_df(
        spark,
        [(0, "db", "H", "Stage"), (1, "db", "Q", "Discharge")],
        ODM_VARIABLES_SCHEMA,
    )
    assert_same_rows(
        rating_curves(make_df(spark, rows, ODM1_VALUES_SCHEMA), variables_df),
        [("db", 1, 30, 2.5, 1.6, 1.0)],
    )


@pytest.mark.parametrize("query", [models.learn_review_rejections])
def test_rejected_readings_score_higher(query, folder, result):
    expected = [
        (*key, raw, None if reviewed is None else int(reviewed == -9999))
        for *key, raw, reviewed in slow.fetch_sql_rows("paired_readings", folder)
        if raw not in (None, -9999) and key[3] >= datetime(2024, 2, 1)
    ]
    assert_same_rows(result.drop_columns("score"), expected)
    scores = result.to_pandas()
    assert scores.score.between(0, 1).all()

    labelled = scores.dropna(subset="label")
    num_rejected = (labelled.label == 1).sum()
    num_accepted = (labelled.label == 0).sum()
    if min(num_rejected, num_accepted) >= 20:
        roc_auc = (
            labelled.score.rank()[labelled.label == 1].mean() - (num_rejected + 1) / 2
        ) / num_accepted
        assert roc_auc >= 0.85


def test_reviews_after_training_cutoff_do_not_leak_into_scores(spark):
    def compute_scores(post_cutoff_review):
        raw = [
            (START + step * HOUR, 50.0 if step % 9 == 0 else math.sin(step))
            for step in range(200)
        ]
        reviews = [(-9999.0 if value == 50 else value) for _, value in raw[:120]] + [
            post_cutoff_review
        ] * 80
        rows = [
            ("db", 1, 1, ts, -7.0, value, review)
            for (ts, value), review in zip(raw, reviews, strict=True)
        ]
        key_schema = "source_name string, site_id long, variable_id long, local_date_time timestamp_ntz, utc_offset double"
        pairs_df = make_df(spark, rows, f"{key_schema}, raw double, reviewed double")
        return predict_rejection_scores(
            pairs_df, learn_before=START + 120 * HOUR
        ).select("local_date_time", "data_value", "score")

    unreviewed_scores = to_tuples(compute_scores(None))
    assert all((score > 0.5) == (value == 50) for _, value, score in unreviewed_scores)
    assert_same_rows(compute_scores(-9999.0), unreviewed_scores)


@pytest.mark.parametrize("query", [models.forecast_series])
def test_forecasts_outperform_mean_baseline(query, folder, result):
    hourly_by_series = defaultdict(lambda: defaultdict(list))
    for key, ts, value in slow.fetch_sql_rows("measured_points", folder):
        hourly_by_series[key][ts.replace(minute=0, second=0, microsecond=0)].append(
            value
        )
    expected = []
    for key, hourly in hourly_by_series.items():
        holdout_start = max(hourly) - 23 * HOUR
        training = [
            np.mean(values) for hour, values in hourly.items() if hour < holdout_start
        ]
        if len(training) >= 72:
            expected += [
                (key, h, np.mean(values), np.mean(training))
                for h, values in hourly.items()
                if h >= holdout_start
            ]
    assert_same_rows(result.drop_columns("forecast"), expected)

    pdf = result.drop_columns("hour_ts").to_pandas()
    assert np.isfinite(pdf.forecast).all()
    mae_improvement = (
        ((pdf.baseline - pdf.actual).abs() - (pdf.forecast - pdf.actual).abs())
        .groupby(pdf.series_id)
        .mean()
    )
    assert len(mae_improvement) < 50 or (mae_improvement > 0).mean() >= 0.75


def test_forecast_learns_daily_cycle_without_holdout_leakage(spark):
    def run_backtest(last_day_error):
        cycle = [10 + math.sin(step * math.pi / 12) for step in range(240)]
        rows = [
            ("s", START + step * HOUR, value + last_day_error * (step >= 216))
            for step, value in enumerate(cycle)
        ]
        return backtest_last_day(make_df(spark, rows, POINTS_SCHEMA))

    assert all(
        abs(row.forecast - row.actual) < 0.15 for row in run_backtest(0).collect()
    )
    assert_same_rows(run_backtest(500).drop("actual"), run_backtest(0).drop("actual"))


@pytest.mark.parametrize("query", [models.cluster_daily_shapes])
def test_clusters_explain_daily_profile_variance(query, folder, result):
    hourly_by_series = defaultdict(lambda: defaultdict(list))
    for key, ts, value in slow.fetch_sql_rows("measured_points", folder):
        hourly_by_series[key][ts.hour].append(value)
    profiles = {
        key: np.array([np.mean(hourly[h]) for h in range(24)])
        for key, hourly in hourly_by_series.items()
        if len(hourly) == 24
    }
    standardized = {
        key: (profile - profile.mean()) / profile.std()
        for key, profile in profiles.items()
        if profile.std() > 1e-9
    }

    labels = {row["series_id"]: row["cluster"] for row in result.to_pylist()}
    assert set(labels) == set(standardized) and set(labels.values()) <= set(range(6))
    centroids = {
        n: np.mean(
            [standardized[key] for key in standardized if labels[key] == n], axis=0
        )
        for n in set(labels.values())
    }
    distances = {
        key: np.linalg.norm(profile - centroids[labels[key]])
        for key, profile in standardized.items()
    }
    assert_same_rows(
        result,
        [
            (key, np.ptp(profiles[key]), labels[key], distances[key])
            for key in standardized
        ],
    )
    assert all(
        distances[key] <= np.linalg.norm(standardized[key] - centroid) + 1e-6
        for key in standardized
        for centroid in centroids.values()
    )
    total_sum_of_squares = np.var(list(standardized.values()), axis=0).sum() * len(
        standardized
    )
    assert (
        sum(distance**2 for distance in distances.values())
        <= 0.5 * total_sum_of_squares
    )


@pytest.mark.parametrize("series", [0, 1])
def test_clustering_handles_too_few_profiles(spark, series):
    points_df = make_df(
        spark,
        [("s", START + hour * HOUR, float(hour)) for hour in range(24 * series)],
        POINTS_SCHEMA,
    )
    assert_same_rows(
        cluster_profiles(compute_daily_profiles(points_df)),
        [("s", 23.0, 0, 0.0)] * series,
    )


def test_injected_faults_are_distinguished_from_weather_and_corrected(spark):
    rng = random.Random(3)
    num_sites = 12
    num_days = 60
    weather = np.cumsum(
        [rng.gauss(0, 0.5) + 6 * (day == 20) for day in range(num_days)]
    )
    faults = {1: lambda day: 3.0 * (day >= 35), 2: lambda day: 0.15 * max(day - 30, 0)}
    ground_truth, rows = {}, []
    for site in range(num_sites):
        for step in range(num_days * 8):
            ts, day = START + 3 * step * HOUR, step // 8
            ground_truth[site, ts] = site + weather[day] + rng.gauss(0, 0.3)
            error = faults[site](day) if site in faults else 0
            rows.append(
                (
                    len(rows),
                    "db",
                    site,
                    1,
                    1,
                    1,
                    0,
                    ground_truth[site, ts] + error,
                    ts,
                    0.0,
                )
            )
    site_rows = [
        (site, "db", "code", None, 40 + site / 100, -111.0) for site in range(num_sites)
    ]
    values_df = make_df(spark, rows, ODM1_VALUES_SCHEMA)
    variables_df = make_df(spark, [(1, "db", "T", "Heat")], ODM_VARIABLES_SCHEMA)

    corrected_rows = propose_drift_corrections(
        values_df, variables_df, make_df(spark, site_rows, ODM_SITES_SCHEMA)
    ).collect()
    findings = {
        row.site_id: (row.finding, row.onset) for row in corrected_rows if row.finding
    }
    assert len(corrected_rows) == len(rows) and set(findings) == {1, 2}
    assert findings[1] == ("shift", date(2024, 2, 5))
    assert findings[2][0] == "drift" and abs(
        findings[2][1] - date(2024, 1, 31)
    ) <= timedelta(days=4)
    assert (
        max(
            abs(row.corrected_value - ground_truth[row.site_id, row.local_date_time])
            for row in corrected_rows
        )
        < 0.7
    )


def inject_level_shifts(rows, sizes):
    """Add a level shift, in place, to every other series with at least 30 days of data.

    Each shift starts on the series' middle day and is a multiple of its day-to-day variation.
    """
    daily_rows_by_series = defaultdict(lambda: defaultdict(list))
    injected = {}
    for row in rows:
        if (
            row["local_date_time"]
            and row["data_value"] is not None
            and abs(row["data_value"]) < 9999
        ):
            daily_rows_by_series[*map(row.get, ODM1_SERIES_KEY)][
                row["local_date_time"].date()
            ].append(row)
    for i, key in enumerate(
        sorted(key for key, days in daily_rows_by_series.items() if len(days) >= 30)[
            ::2
        ]
    ):
        days, size = sorted(daily_rows_by_series[key].items()), sizes[i % len(sizes)]
        variation = np.std(
            np.diff(
                [
                    np.median([row["data_value"] for row in readings])
                    for _, readings in days
                ]
            )
        )
        injected[key] = size, days[len(days) // 2][0]
        for _, readings in days[len(days) // 2 :]:
            for row in readings:
                row["data_value"] += size * variation
    return injected


def evaluate_shift_detection(spark, folder, sizes):
    """Return, by size, whether each injected shift was detected at its onset, and the number of false positive series."""
    rows = read_table_rows(folder, "odm1_values")
    sources = Sources.from_folder(spark, folder)
    injected = inject_level_shifts(rows, sizes)
    corrected_df = propose_drift_corrections(
        make_df(spark, rows, ODM1_VALUES_SCHEMA),
        sources["odm_variables"],
        sources["odm_sites"],
    )
    flagged_df = (
        corrected_df.where("finding IS NOT NULL")
        .select(*ODM1_SERIES_KEY, "onset")
        .distinct()
    )
    onsets = {tuple(key): onset for *key, onset in to_tuples(flagged_df)}
    hits = defaultdict(list)
    for key, (size, day) in injected.items():
        hits[size].append(onsets.get(key) == day)
    return hits, len(onsets.keys() - injected.keys())


def test_detects_shifts_injected_into_sample_series(spark, sample_folder):
    hits, false_positives = evaluate_shift_detection(
        spark, sample_folder, sizes=(5, 20, 80)
    )
    assert len(hits[80]) >= 5 and np.mean(hits[80]) >= 0.8 and np.mean(hits[20]) >= 0.5
    assert false_positives <= 2


@pytest.mark.parametrize("query", [models.detect_sensor_drift])
def test_only_faulty_series_are_corrected(query, folder, result):
    rows = result.to_pylist()
    assert rows and all(math.isfinite(row["corrected_value"]) for row in rows)
    healthy_rows = [
        row
        for row in rows
        if row["finding"] is None or row["local_date_time"].date() < row["onset"]
    ]
    assert len(healthy_rows) > 0.8 * len(rows) and all(
        row["corrected_value"] == row["data_value"] for row in healthy_rows
    )


@pytest.mark.parametrize("query", [models.detect_sensor_drift])
def test_corrections_do_not_increase_error_against_reviewed_values(
    query, folder, result
):
    pairs = slow.fetch_sql_rows("paired_readings", folder)
    reviews = {
        tuple(key): reviewed
        for *key, _, reviewed in pairs
        if reviewed not in (None, -9999)
    }
    error_increase = defaultdict(float)
    key_columns = [
        "source_name",
        "site_id",
        "variable_id",
        "local_date_time",
        "utc_offset",
    ]
    for *key, qc_level, raw, corrected in to_tuples(
        result.select(
            [*key_columns, "quality_control_level_id", "data_value", "corrected_value"]
        )
    ):
        if (reviewed := reviews.get(tuple(key))) is not None:
            error_increase[*key[:3], qc_level] += abs(corrected - reviewed) - abs(
                raw - reviewed
            )
    assert error_increase and max(error_increase.values()) <= 0


def test_isolated_sensor_is_flagged_for_level_shift_but_not_seasonal_trend(spark):
    rng = random.Random(4)
    signals = [
        lambda day: 0.2 * day,
        lambda day: 8 * math.tanh((day - 45) / 12),
        lambda day: 0.3 * max(day - 50, 0),
        lambda day: 0.2 * day + 5 * (day >= 40),
    ]
    rows = [
        (
            day,
            "db",
            site,
            1,
            1,
            1,
            0,
            signal(day) + rng.gauss(0, 0.2),
            START + 24 * day * HOUR,
            0.0,
        )
        for site, signal in enumerate(signals)
        for day in range(90)
    ]
    sites_df = make_df(
        spark,
        [(site, "db", "code", None, 10.0 * site, 0.0) for site in range(4)],
        ODM_SITES_SCHEMA,
    )
    values_df = make_df(spark, rows, ODM1_VALUES_SCHEMA)
    variables_df = make_df(spark, [(1, "db", "T", "Heat")], ODM_VARIABLES_SCHEMA)
    corrected_df = propose_drift_corrections(values_df, variables_df, sites_df).where(
        "correction != 0"
    )
    ((site, finding, correction),) = to_tuples(
        corrected_df.select("site_id", "finding", "correction").distinct()
    )
    assert (site, finding, correction) == (3, "shift", pytest.approx(-5, abs=0.3))


@pytest.mark.parametrize("short_series", [0, 10_000])
def test_sigma_clipping_matches_reference_for_long_and_short_series(
    spark, short_series
):
    slow_converging = [1.0, 2.0] * 20 + [10.0**power for power in range(2, 15)]
    groups = {"endless": slow_converging, "once": [0.0] * 20 + [9.0], "flat": [0.1] * 3}
    rows = [(key, START, value) for key, values in groups.items() for value in values]
    assert_same_rows(
        compute_sigma_clipped_ranges(
            make_df(spark, rows, POINTS_SCHEMA), short_series=short_series
        ),
        slow.reference_sigma_clip(rows),
    )


@pytest.mark.parametrize("query", [analytics.approx_variable_percentiles])
def test_approx_percentiles_are_within_rank_tolerance(query, folder, result):
    sql = """
        SELECT variable_name, list(data_value ORDER BY data_value)
        FROM odm1_values JOIN odm_variables USING (source_name, variable_id)
        WHERE isfinite(data_value) AND data_value IS DISTINCT FROM no_data_value GROUP BY ALL
    """
    values = dict(to_tuples(run_sql(sql, folder)))
    assert result.num_rows == 7 * len(values)
    for name, percentile, num_readings, estimate in to_tuples(result):
        lower_rank = bisect.bisect_left(values[name], estimate)
        upper_rank = bisect.bisect_right(values[name], estimate)
        assert num_readings == len(values[name]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.001) * num_readings + 1
            and upper_rank >= (percentile / 100 - 0.001) * num_readings - 1
        )


@pytest.mark.parametrize("query", [analytics.approx_reporting_series])
def test_reporting_series_count_is_exact_at_low_cardinality(query, folder, result):
    series_by_day = defaultdict(list)
    for row in read_table_rows(folder, "odm1_values"):
        if row["local_date_time"]:
            series_by_day[row["source_name"], row["local_date_time"].date()].append(
                tuple(row.values())[2:7]
            )
    expected = []
    for (source, day), series_keys in series_by_day.items():
        rolling_keys = {
            key
            for lag in range(30)
            for key in series_by_day.get((source, day - timedelta(lag)), [])
        }
        expected.append(
            (source, day, len(series_keys), len(set(series_keys)), len(rolling_keys))
        )
    assert_same_rows(result, expected)


def test_high_cardinality_series_estimate_is_accurate_and_ignores_duplicates(spark):
    ts_col = expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id % 2)").alias(
        "local_date_time"
    )
    values_df = conform_to_schema(
        spark.range(200_000).select(col("id").alias("site_id"), ts_col),
        ODM1_VALUES_SCHEMA,
    )
    estimates = to_tuples(count_reporting_series(values_df).drop("readings"))
    for _, day, daily_count, rolling_count in estimates:
        assert (daily_count, rolling_count) == pytest.approx(
            (100_000, 100_000 * day.day), rel=0.03
        )
    assert_same_rows(
        count_reporting_series(values_df.union(values_df.repartition(3))).drop(
            "readings"
        ),
        estimates,
    )
