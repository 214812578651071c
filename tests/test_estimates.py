"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from lightyard.functions.times import timestamp_ntz_literal
from lightyard.jobs import monitors, predictions, shapers, upkeep
from lightyard.jobs.sql import prepend_shared_ctes
from lightyard.models import baselines, classifiers, forecast, peer_groups
from lightyard.operators import quality
from lightyard.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, at, get_data_dir, run_sql

LABELED_SPECTRA_SQL = """
    SELECT DISTINCT device_id, polled_at, faulty FROM clean_spectra
    LEFT JOIN (SELECT device_id, polled_at, arg_max(faulty, label_id) AS faulty
               FROM spectrum_labels GROUP BY ALL) USING (device_id, polled_at)"""


@pytest.fixture(scope="module")
def fleet():
    return get_data_dir("sf0.01")


@pytest.fixture(params=["fleet", "odd_fleet"])
def any_fleet(request):
    return request.getfixturevalue(request.param)


def area_under_roc(df):
    labels, scores = np.array([row for row in df.collect() if row[0] is not None]).T
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    rank_sum = pd.Series(scores).rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def test_approx_quantiles_are_within_rank_tolerance(spark, any_fleet):
    exact_sql = """SELECT polled_at::DATE, floor(frequency * 2) * 500,
            list(attenuation ORDER BY attenuation)
        FROM wss_profile
        WHERE polled_at IS NOT NULL AND isfinite(attenuation) AND frequency BETWEEN 0 AND 1000
        GROUP BY ALL"""
    groups = {
        (day, band): values for day, band, values in run_sql(any_fleet, exact_sql)[1]
    }
    result_df = shapers.approx_attenuation_quantiles(spark, any_fleet)
    for day, band, n, *estimates in result_df.collect():
        values = groups.pop((day, band))
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * n + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * n - 1
    assert not groups


def test_distinct_connections_are_estimated_from_stored_sketches(
    spark, any_fleet, folder
):
    connections_sql = """SELECT polled_at::DATE, device_id, port1, port2 FROM ofs_profile
        WHERE polled_at IS NOT NULL AND device_id <> 0"""
    rows = run_sql(any_fleet, connections_sql)[1]

    def approx_count(start, end):
        return pytest.approx(
            len({row[1:] for row in rows if start <= row[0] <= end}), rel=0.05
        )

    days = sorted(
        upkeep.approx_distinct_connections(spark, any_fleet, folder).collect()
    )
    assert sum(day.n_rows for day in days) == len(rows)
    for day in days:
        assert day.connections_on_day == approx_count(day.poll_date, day.poll_date)
        assert day.connections_so_far == approx_count(date.min, day.poll_date)
    date_range = days[1].poll_date, days[-2].poll_date
    sketches_df = spark.read.parquet(f"{folder}/connection_sketches")
    assert quality.connections_between(
        sketches_df, *date_range
    ).first().connections == approx_count(*date_range)


def test_anomaly_scores_separate_faulty_from_healthy_spectra(spark, fleet, folder):
    scores_df = predictions.spectrum_anomaly_scores(spark, fleet, folder)
    assert area_under_roc(scores_df.select("faulty", "score")) >= 0.9
    assert not spark.read.parquet(f"{folder}/baselines").isEmpty()


def test_edge_case_snapshots_get_finite_scores(spark, odd_fleet):
    scores_df = predictions.spectrum_anomaly_scores(spark, odd_fleet)
    assert_matches_sql(
        scores_df.drop("score"), odd_fleet, prepend_shared_ctes(LABELED_SPECTRA_SQL)
    )
    assert all(0 <= row.score < float("inf") for row in scores_df.collect())


def test_fault_classifier_generalizes_to_later_polls(spark, fleet):
    scored_df = predictions.spectrum_fault_classifier(spark, fleet)
    holdout_sql = f"""{LABELED_SPECTRA_SQL} WHERE faulty IS NOT NULL
        AND polled_at > (SELECT max(polled_at) FROM spectrum_labels) - INTERVAL 48 HOUR"""
    assert_matches_sql(
        scored_df.drop("probability"), fleet, prepend_shared_ctes(holdout_sql)
    )
    assert area_under_roc(scored_df.select("faulty", "probability")) >= 0.85


@pytest.mark.parametrize(
    "job", [predictions.spectrum_fault_classifier, predictions.poll_failure_prediction]
)
def test_edge_case_rows_get_valid_probabilities(spark, odd_fleet, job):
    scored_rows = job(spark, odd_fleet).collect()
    assert scored_rows
    assert all(0 <= row.probability <= 1 for row in scored_rows)


@pytest.mark.parametrize("training", [[], [0, 0], [1, 1], [0, 1, 0, 1]])
def test_holdout_labels_do_not_leak_into_training(spark, folder, training):
    def predict_probability(holdout_label):
        rows = [(at(n), label, [float(n)]) for n, label in enumerate(training)]
        examples_df = spark.createDataFrame(
            [*rows, (at(99), holdout_label, [1.0])],
            "polled_at timestamp_ntz, label int, features array<double>",
        )
        path = f"{folder}/{holdout_label}"
        scored_df = classifiers.train_and_predict(
            examples_df, "label", timestamp_ntz_literal(at(50)), path
        )
        return scored_df.first().probability

    assert 0 <= predict_probability(0) == predict_probability(1) <= 1


def test_poll_failure_model_beats_constant_baseline(spark, fleet):
    scored_df = predictions.poll_failure_prediction(spark, fleet)
    holdout_sql = """SELECT response_id, device_id, polled_at, (failure IS NOT NULL)::INTEGER AS failed
        FROM distinct_polls QUALIFY polled_at > max(polled_at) OVER () - INTERVAL 24 HOUR"""
    assert_matches_sql(
        scored_df.drop("probability"), fleet, prepend_shared_ctes(holdout_sql)
    )
    assert area_under_roc(scored_df.select("failed", "probability")) >= 0.7
    assert scored_df.selectExpr(
        "avg(pow(failed - probability, 2)) < var_pop(failed)"
    ).first()[0]


def test_poll_features_use_strictly_earlier_polls_only(spark, odd_fleet):
    responses_df = read_table(spark, odd_fleet, "poll_responses")
    cutoff = timestamp_ntz_literal(at(60))
    masked_status = when(col("polled_at") < cutoff, col("http_status"))
    original_df, masked_df = (
        classifiers.poll_examples(df).where(col("polled_at") <= cutoff).drop("failed")
        for df in (responses_df, responses_df.withColumn("http_status", masked_status))
    )
    assert_rows(original_df, masked_df)


def test_slots_with_enough_history_get_finite_forecasts(spark, any_fleet):
    result_df = predictions.attenuation_forecast(spark, any_fleet)
    means_sql = """
        WITH days AS (
            SELECT device_id, slot, polled_at::DATE AS d, avg(loss) AS mean,
                   max(d) OVER () AS target
            FROM clean_spectra WHERE loss IS NOT NULL GROUP BY 1, 2, 3
        )
        SELECT device_id, slot, target AS target_date,
               arg_max(mean, d) FILTER (d < target) AS last_mean,
               max(mean) FILTER (d = target) AS actual_mean
        FROM days GROUP BY ALL HAVING count(*) FILTER (d < target) >= 3"""
    assert_matches_sql(
        result_df.drop("forecast"), any_fleet, prepend_shared_ctes(means_sql)
    )
    assert np.isfinite([row.forecast for row in result_df.collect()]).all()


def test_forecast_beats_naive_baseline_without_target_leakage(spark, fleet):
    result_df = predictions.attenuation_forecast(spark, fleet)
    target_date = result_df.first().target_date
    levels_df = forecast.daily_levels(read_table(spark, fleet, "wss_profile"))
    for df in (
        result_df,
        forecast.forecast(levels_df, target_date - timedelta(days=1)),
    ):
        mae_exprs = (
            avg(F.abs(col(c) - col("actual_mean"))) for c in ("forecast", "last_mean")
        )
        forecast_mae, naive_mae = df.agg(*mae_exprs).first()
        assert forecast_mae < naive_mae

    masked_columns = {
        c: when(col("poll_date") < target_date, col(c)).otherwise(99.0)
        for c in ("mean", "median")
    }
    masked_result_df = forecast.forecast(
        levels_df.withColumns(masked_columns), target_date
    )
    assert_rows(masked_result_df.drop("actual_mean"), result_df.drop("actual_mean"))


def compute_inertia(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def compute_best_inertia(points, n_init=300):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centers = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(25):
            labels = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", None])
def test_cluster_inertia_is_near_optimal(spark, odd_fleet, scale):
    data_dir = get_data_dir(scale) if scale else odd_fleet
    clustered_df = predictions.cluster_wave_shapers(spark, data_dir)
    features_sql = """SELECT device_id, avg(loss) AS mean_attenuation,
            max(loss) - min(loss) AS attenuation_range,
            count(*) / count(DISTINCT polled_at) AS readings_per_poll,
            count(DISTINCT port_number) AS n_ports
        FROM clean_spectra WHERE loss IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        clustered_df.drop("cluster_id"), data_dir, prepend_shared_ctes(features_sql)
    )
    rows = np.array(sorted(clustered_df.collect()))
    points, labels = rows[:, 1:5], rows[:, 5]
    points = (points - points.mean(axis=0)) / np.maximum(points.std(axis=0), 1e-9)
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert compute_inertia(points, labels) <= 1.1 * compute_best_inertia(points)


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ([], []),
        ([5], [0]),
        ([7, 3, 7], [0, 1, 0]),
        ([900, 0, 1, 10, 20, 900, 900], [0, 1, 1, 2, 3, 0, 0]),
    ],
)
def test_clustering_handles_few_distinct_devices(spark, levels, expected):
    rows = [
        (device_id, float(level), 1.0, 1.0, 1.0)
        for device_id, level in enumerate(levels)
    ]
    schema = ", ".join(
        ["device_id bigint", *(f"{name} double" for name in peer_groups.FEATURES)]
    )
    clustered_df = peer_groups.with_clusters(spark.createDataFrame(rows, schema))
    assert_rows(clustered_df.select("device_id", "cluster_id"), enumerate(expected))


def test_streaming_anomaly_scores_detect_unseen_faults(spark, fleet):
    labels_df = baselines.latest_labels(
        spark.read.parquet(f"{fleet}/live_spectrum_labels.parquet")
    )
    max_created_at = (
        read_table(spark, fleet, "wss_profile").agg(F.max("created_at")).first()[0]
    )
    holdout_df = labels_df.where(
        col("polled_at") > timestamp_ntz_literal(max_created_at)
    )
    scores_df = monitors.stream_spectrum_anomalies(spark, fleet).join(
        holdout_df, ["device_id", "polled_at"]
    )
    assert area_under_roc(scores_df.select("faulty", "score")) > 0.85
