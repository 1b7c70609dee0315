"""Model tests: holdout accuracy, data leakage checks and parity with NumPy."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from roadtally.functions.clock import ALL_TIME
from roadtally.models.anomalies import vehicle_day_anomalies
from roadtally.models.calibration import minimise_on_simplex, score_weight_calibration
from roadtally.models.collision_risk import collision_risk_model
from roadtally.models.driving_styles import (
    driver_segments,
    segment_drivers,
    similar_drivers,
)
from roadtally.models.forecast import score_forecast
from roadtally.models.linear import (
    LinearModel,
    fit_linear_regression,
    fit_logistic_regression,
)
from roadtally.models.oil_temperature import (
    fit_oil_model,
    oil_temp_imputation,
    rescore_with_imputed_oil_temp,
)
from roadtally.models.warning_risk import warning_risk_model
from roadtally.plans.scoring.scores import COMPONENT_NAMES
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import (
    COLLISIONS,
    ENGINE,
    HABIT_COLUMNS,
    HABITS,
    METRIC_COLUMNS,
    PERIODIC,
    SCORES,
    WARNINGS,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    create_feed_dfs,
    create_df,
    to_local_date,
    read_data_dir,
    telemetry_row,
    utc,
    write_data_dir,
)

CUTOFF = date(2024, 2, 15)
NEW_YEAR = date(2024, 1, 1)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def read_finite_rows(data_dir, table, columns) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table.name}.parquet").set_index(list(table.key))
    values = pdf[list(columns)].astype(float)
    return values[np.isfinite(values).all(axis=1)]


def standardise(values: pd.DataFrame) -> pd.DataFrame:
    return ((values - values.mean()) / values.std(ddof=0)).fillna(0)


def vehicle_days(data_dir, feed) -> set[tuple[str, date]]:
    pdf = pd.read_parquet(f"{data_dir}/{feed.name}.parquet")[
        ["vehicle_id", "timestamp"]
    ].dropna()
    return {(vehicle, to_local_date(ts)) for vehicle, ts in pdf.itertuples(index=False)}


def get_active_vehicles(data_dir, feed, start_date: date, days: int) -> set[str]:
    active_days = vehicle_days(data_dir, feed)
    return {
        vehicle for vehicle, day in active_days if 0 <= (day - start_date).days < days
    }


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_warning_risk_holdout_auc(spark, large_dir):
    result = warning_risk_model(spark, large_dir).toPandas()
    assert roc_auc(result.warned, result.risk) > 0.75


def test_collision_risk_holdout_auc(spark, large_dir):
    result = collision_risk_model(spark, large_dir).toPandas()
    assert roc_auc(result.collided, result.risk) > 0.7


def test_forecast_beats_naive_baseline(spark, large_dir):
    result = score_forecast(spark, large_dir).toPandas()
    errors = result[["predicted_score", "previous_score"]].sub(
        result.final_score, axis=0
    )
    model_rmse, naive_rmse = np.sqrt((errors**2).mean())
    assert model_rmse < 0.97 * naive_rmse


def test_oil_temp_imputation_beats_median_baseline(spark, large_dir):
    result = (
        oil_temp_imputation(spark, large_dir)
        .where("observed_temp IS NOT NULL")
        .toPandas()
    )
    observed = result.observed_temp
    baseline_mae = (observed - observed.median()).abs().mean()
    assert (result.predicted_temp - observed).abs().mean() < 0.5 * baseline_mae


def test_warning_risk_has_correct_labels_and_no_future_leakage(
    spark, odd_dir, tmp_path
):
    result = warning_risk_model(spark, odd_dir).collect()
    warnings = vehicle_days(odd_dir, WARNINGS)
    assert sorted(row[:3] for row in result) == sorted(
        (
            vehicle,
            day,
            any(
                (vehicle, day + timedelta(offset)) in warnings for offset in range(1, 8)
            ),
        )
        for vehicle, day in vehicle_days(odd_dir, ENGINE)
        if CUTOFF <= day <= date(2024, 2, 26)
    )
    assert all(0 <= row.risk <= 1 for row in result)
    cutoff_risks = [
        (row.vehicle_id, row.risk) for row in result if row.local_date == CUTOFF
    ]
    truncated_df = warning_risk_model(
        spark, write_data_before(CUTOFF + timedelta(1), odd_dir, tmp_path)
    )
    assert cutoff_risks
    assert_same_rows(truncated_df.select("vehicle_id", "risk"), cutoff_risks)


def test_collision_risk_has_correct_labels_and_no_future_leakage(
    spark, any_dir, tmp_path
):
    result = collision_risk_model(spark, any_dir).collect()
    collided_ids = get_active_vehicles(any_dir, COLLISIONS, CUTOFF, 14)
    active_ids = get_active_vehicles(any_dir, ENGINE, date(2024, 2, 1), 14)
    assert sorted(row[:2] for row in result) == sorted(
        (v, v in collided_ids) for v in active_ids
    )
    assert all(0 <= row.risk <= 1 for row in result)
    truncated_df = collision_risk_model(
        spark, write_data_before(CUTOFF, any_dir, tmp_path)
    )
    assert_same_rows(
        truncated_df.drop("collided"), [(row.vehicle_id, row.risk) for row in result]
    )


def write_data_before(cutoff: date, data_dir: str, output_dir) -> str:
    tables = {
        table: [
            r
            for r in rows
            if not r.get("timestamp") or to_local_date(r["timestamp"]) < cutoff
        ]
        for table, rows in read_data_dir(data_dir).items()
    }
    return write_data_dir(output_dir, tables)


def test_predictions_have_no_target_leakage(spark, odd_dir, tmp_path):
    tables = read_data_dir(odd_dir)
    for row in tables[SCORES]:
        if row["analysis_date"] >= NEW_YEAR and row["final_score"] is not None:
            row.update(
                dict.fromkeys(COMPONENT_NAMES, 1.0), final_score=row["final_score"] / 2
            )
    for row in tables[PERIODIC]:
        if row["timestamp"] and to_local_date(row["timestamp"]) >= CUTOFF:
            row["transmission_oil_temp"] = 1.0
    data_dirs = (odd_dir, write_data_dir(tmp_path, tables))
    is_first_day = f"analysis_date = DATE '{NEW_YEAR}'"
    forecasts = [
        score_forecast(spark, d).where(is_first_day).drop("final_score").collect()
        for d in data_dirs
    ]
    estimates = [
        oil_temp_imputation(spark, d).drop("observed_temp").collect() for d in data_dirs
    ]
    assert_same_rows(*forecasts)
    assert_same_rows(*estimates)
    assert forecasts[0] and all(0 <= row.predicted_score <= 100 for row in forecasts[0])
    assert estimates[0] and all(np.isfinite(row.predicted_temp) for row in estimates[0])


def test_model_save_load_round_trip(spark, warehouse, odd_dir):
    model = fit_oil_model(read_table(spark, odd_dir, PERIODIC), ALL_TIME)
    with pytest.raises(LookupError):
        LinearModel.load(warehouse, "oil")
    model.save(warehouse, "oil")
    assert model.terms and LinearModel.load(warehouse, "oil") == model


def test_single_class_labels_give_smoothed_base_rate(spark):
    train_df = spark.range(8).selectExpr("id AS feature", "false AS label")
    model = fit_logistic_regression(train_df, ["feature"], "label", prior_weight=10)
    assert train_df.select(model.probability()).first()[0] == pytest.approx(0.1)


def test_rescores_only_days_with_missing_oil_temp(spark):
    noon = utc("2024-01-20 12:00")
    rows = {
        ENGINE: [
            telemetry_row(name, noon)
            for name in ("no sensor", "sensor", "no periodic rows")
        ],
        PERIODIC: [
            telemetry_row("no sensor", noon),
            telemetry_row("sensor", noon, transmission_oil_temp=60.0),
        ],
    }
    rescored_df = rescore_with_imputed_oil_temp(
        create_feed_dfs(spark, rows), LinearModel(intercept=80.0)
    )
    assert rescored_df.collect() == [("no sensor", date(2024, 1, 20), 80.0, 78.5, 86.6)]


def test_similar_drivers_match_brute_force_knn(spark, any_dir):
    expected = []
    for month, habits in read_finite_rows(any_dir, HABITS, HABIT_COLUMNS).groupby(
        "analysis_month"
    ):
        features = standardise(habits).droplevel("analysis_month").sort_index()
        for vehicle, vector in features.iterrows():
            distances = np.sqrt(
                ((features.drop(vehicle) - vector) ** 2).sum(axis=1)
            ).nsmallest(5)
            expected += [
                (vehicle, month, rank, *peer)
                for rank, peer in enumerate(distances.items(), 1)
            ]
    assert_same_rows(similar_drivers(spark, any_dir), expected)


def test_segments_are_compact_and_independent_of_partitioning(
    spark, warehouse, sample_dir
):
    segments_df = driver_segments(spark, sample_dir)
    features = standardise(read_finite_rows(sample_dir, HABITS, HABIT_COLUMNS))
    result = segments_df.toPandas().set_index(list(HABITS.key)).loc[features.index]
    centroids = features.groupby(result.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3] and segments_df.count() == len(
        features
    )
    assert np.allclose(
        distances[np.arange(len(features)), result.segment], result.centre_distance
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (result.centre_distance**2).sum() < 0.4 * features.size
    repartitioned_df = read_table(spark, sample_dir, HABITS).repartition(5, "avg_speed")
    assert_same_rows(segment_drivers(repartitioned_df, warehouse), segments_df)


def test_identical_habits_form_one_segment(spark, warehouse):
    habits = dict.fromkeys(HABIT_COLUMNS, 3)
    habits.update(night_drive_ratio=0.1, analysis_month=NEW_YEAR)
    df = create_df(spark, HABITS, [{**habits, "vehicle_id": name} for name in "abc"])
    assert segment_drivers(df, warehouse).drop(*HABITS.key).collect() == [(0, 0.0)] * 3


def test_anomaly_scores_are_mahalanobis_distances(spark, any_dir):
    metrics = read_finite_rows(any_dir, SCORES, METRIC_COLUMNS)
    is_train = metrics.index.get_level_values("analysis_date") < NEW_YEAR
    centred = metrics[~is_train] - metrics[is_train].mean()
    sq_distances = (
        centred * np.linalg.solve(metrics[is_train].cov(), centred.T).T
    ).sum(axis=1)
    expected = [
        (*key, np.sqrt(sq_distance)) for key, sq_distance in sq_distances.items()
    ]
    assert_same_rows(vehicle_day_anomalies(spark, any_dir), expected)


@pytest.mark.parametrize(
    ("ambient", "is_scored"),
    [(lambda row: 0.1, True), (lambda row: (row["dtc_count"] or 0) * 0.1 + 3, False)],
    ids=["constant", "dependent"],
)
def test_constant_metric_is_excluded_and_collinear_metric_gives_null_scores(
    spark, odd_dir, tmp_path, ambient, is_scored
):
    score_rows = read_data_dir(odd_dir)[SCORES]
    rows = [{**row, "temperature_ambient_avg": ambient(row)} for row in score_rows]
    result = vehicle_day_anomalies(
        spark, write_data_dir(tmp_path, {SCORES: rows})
    ).collect()
    assert {row.anomaly_score is not None for row in result} == {is_scored}


def assert_optimal(weights: np.ndarray, errors: np.ndarray) -> None:
    """Assert that the weights minimise the mean squared error on the simplex.

    The loss is convex, so it is minimal where there is no descent direction towards any vertex.
    """
    gradient = errors.T @ (errors @ weights) / len(errors)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert gradient.min() >= weights @ gradient - 1e-6


def test_calibrated_weights_are_optimal(spark, any_dir):
    components = read_finite_rows(any_dir, SCORES, COMPONENT_NAMES)
    is_train = components.index.get_level_values("analysis_date") < date(2024, 1, 15)
    means = components[is_train].groupby("vehicle_id").mean()
    has_warning = means.index.isin(
        get_active_vehicles(any_dir, WARNINGS, date(2024, 1, 15), 30)
    )
    errors = means.to_numpy() - np.where(has_warning, 0, 100)[:, None]
    result = score_weight_calibration(spark, any_dir).toPandas().set_index("component")
    weights = result.fitted_weight[list(COMPONENT_NAMES)].to_numpy()
    assert_optimal(weights, errors)
    assert np.allclose(result.mean_squared_error, ((errors @ weights) ** 2).mean())
    assert set(result.vehicles) == {len(means)}


@pytest.mark.parametrize("examples", [1, 2, 5, 50])
def test_simplex_solver_handles_few_samples_and_duplicate_components(examples):
    errors = np.random.default_rng(examples).normal(3, 10, (examples, 6))
    errors[:, 1] = errors[:, 0]
    for case in (errors, errors * 0):
        assert_optimal(minimise_on_simplex(case.T @ case / examples), case)


def test_linear_regression_handles_empty_and_small_training_sets(spark):
    train_df = spark.createDataFrame(
        [(0, 1, 5, 10), (2, 3, 5, 30)], "a int, b int, c int, y int"
    )
    for count, expected in (0, [7, 7]), (1, [10, 10]), (2, [10, 30]):
        model = fit_linear_regression(
            train_df.orderBy("y").limit(count), "abc", "y", prior=7
        )
        predictions = [
            value for (value,) in train_df.orderBy("y").select(model.value()).collect()
        ]
        assert predictions == pytest.approx(expected, abs=0.01)
