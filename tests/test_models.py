"""Tests for model accuracy on held-out data and for data leakage."""

import bisect
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col

from chronomart.models.exits import predict_exit_probabilities
from chronomart.models.matches import MatchAttributes, predict_match_scores
from chronomart.models.volumes import detect_volume_anomalies
from chronomart.plans.estimates.queries import employee_exit_model, run_volume_anomalies
from chronomart.plans.matching.queries import supplier_match_model
from chronomart.sources.local import local_rows
from tests.helpers import connect_duckdb, day, collect_sorted


def area_under_roc(positives, negatives):
    negatives = sorted(negatives)
    twice_u_statistic = sum(
        bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score)
        for score in positives
    )
    return twice_u_statistic / 2 / len(positives) / len(negatives)


def test_exit_model_auc_and_calibration_on_holdout(spark, data_root, mart):
    data_dir = data_root / "sf0.1"
    runs = connect_duckdb(data_dir).execute(
        "SELECT list(employee_id) FROM employee_extracts GROUP BY run_ts ORDER BY run_ts"
    )
    *_, previous_ids, latest_ids = (set(ids) - {None} for (ids,) in runs.fetchall())

    predictions_df = employee_exit_model(spark, str(data_dir), mart.warehouse.root)
    scores = dict(collect_sorted(predictions_df, "employee_id", "exit_probability"))

    auc = area_under_roc(
        [scores[key] for key in previous_ids - latest_ids],
        [scores[key] for key in previous_ids & latest_ids],
    )
    assert scores.keys() == previous_ids
    assert auc >= 0.65
    assert 0.5 <= sum(scores.values()) / len(previous_ids - latest_ids) <= 2
    assert mart.audit_table("model_quality").read().first()[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_exit_model_ignores_latest_run_and_handles_empty_training_set(spark, warehouse):
    def predict_scores(*runs):
        rows = [
            (run * 100 + key, day(run), key, key % 2 or None)
            for run, ids in enumerate(runs)
            for key in ids
        ]
        extracts_df = local_rows(
            spark, rows, "row_id bigint, run_ts timestamp_ntz, id int, odd int"
        )
        predictions_df = predict_exit_probabilities(
            extracts_df,
            ["id"],
            {"odd": col("odd")},
            warehouse.path("m"),
            warehouse.table("q"),
        )
        return dict(collect_sorted(predictions_df, "id", "exit_probability"))

    training_runs = range(20), [0, 1, *range(2, 20, 2)]
    assert predict_scores(*training_runs, [0]) == pytest.approx(
        predict_scores(*training_runs, range(1, 50))
    )
    assert predict_scores([1, 2], [2]) == pytest.approx({1: 0.5, 2: 0.5})
    assert predict_scores([1, 2]) == {}


def test_match_model_auc_on_holdout(spark, data_root, mart):
    data_dir = data_root / "sf0.1"
    holdout_query = "SELECT review_id, is_same FROM supplier_match_labels WHERE reviewed_at >= '2024-06-22'"
    labels = dict(connect_duckdb(data_dir).execute(holdout_query).fetchall())

    rows = supplier_match_model(spark, str(data_dir), mart.warehouse.root).collect()

    auc = area_under_roc(
        *(
            [row.score for row in rows if labels[row.review_id] is label]
            for label in (True, False)
        )
    )
    assert sorted(row.review_id for row in rows) == sorted(labels)
    assert all(
        0 <= row.score <= 1 and row.predicted_same == (row.score >= 0.5) for row in rows
    )
    assert auc >= 0.88
    assert mart.audit_table("model_quality").read().first()[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_match_scores_are_symmetric_and_ignore_holdout_labels(spark, warehouse):
    names = ["north star", "north stars", "blue river", "blue rivers", "x", None]
    extracts_df = local_rows(spark, enumerate(names), "id int, name string").withColumn(
        "row_id", col("id")
    )
    attributes = MatchAttributes(exact={}, fuzzy={"name": col("name")})

    def predict_scores(label):
        reviews = [
            (0, 1, True),
            (0, 2, False),
            (1, 3, None),
            (2, 3, label),
            (3, 2, label),
            (5, 99, label),
        ]
        pairs_df = local_rows(spark, reviews, "id_a int, id_b int, label boolean")
        is_holdout = col("id_a") > 1
        predictions_df = predict_match_scores(
            pairs_df,
            extracts_df,
            "id",
            attributes,
            is_holdout,
            warehouse.path("m"),
            warehouse.table("q"),
        )
        return [score for _, score in collect_sorted(predictions_df, "id_a", "score")]

    forward_score, reverse_score, unknown_score = predict_scores(True)
    assert forward_score == reverse_score > 0.5 and 0 < unknown_score < 1
    assert predict_scores(False) == pytest.approx(
        [forward_score, reverse_score, unknown_score]
    )


def test_volume_model_flags_bulk_updates_and_predicts_normal_runs(spark, data_root):
    runs = (
        run_volume_anomalies(spark, str(data_root / "sf0.1"))
        .filter("entity = 'employee'")
        .collect()
    )
    median = statistics.median(run.opened for run in runs)
    bulk_runs = [run for run in runs if run.opened > 8 * median]
    assert len(runs) == 365
    assert all(0 <= run.expected <= run.upper_limit for run in runs)
    assert bulk_runs and all(run.is_anomaly for run in bulk_runs)
    assert sum(run.is_anomaly for run in runs) <= 0.05 * len(runs)
    assert (
        statistics.median(abs(run.opened - run.expected) for run in runs)
        <= 0.3 * median
    )


def test_volume_forecast_uses_only_earlier_runs(spark):
    def score_runs(*start_days):
        history = local_rows(
            spark, [(day(start),) for start in start_days], "valid_from timestamp_ntz"
        )
        result_df = detect_volume_anomalies(history, date(2024, 3, 1), date(2024, 3, 3))
        return collect_sorted(
            result_df, "run_date", "expected", "upper_limit", "opened", "is_anomaly"
        )

    baseline_days = [
        run_day for run_day in range(1, 63) for _ in range(10 + run_day % 3)
    ]
    baseline = score_runs(*baseline_days)
    with_spike = score_runs(*baseline_days, *[63] * 500, *[64] * 500)
    assert [run[:3] for run in baseline] == [run[:3] for run in with_spike]
    assert (baseline[-1][3:], with_spike[-1][3:]) == ((0, False), (500, True))
    assert [run[1] for run in score_runs()] == [0, 0, 0]
