"""Tests for the forecasting models: holdout accuracy, look-ahead leakage and fallbacks for insufficient training data."""

from datetime import date

import numpy as np
import pytest

from comove.catalog import get_equivalent_sql
from comove.errors import SetupError
from comove.models.direction import (
    FEATURES,
    run_direction_classifier,
    score_directions,
    train_direction_model,
)
from comove.models.linear import LinearModel
from comove.models.nowcast import run_nowcast
from comove.models.ranges import run_range_forecast
from comove.sources import schemas
from comove.sources.landing import LandingZone
from tests.awkward_tables import awkward_tables
from tests.support import (
    assert_same_rows,
    frame,
    month,
    run_sql,
    collect_sorted_rows,
    write_landing,
)

PERTURBATION_DATE = date(2024, 6, 1)
MIN_DATE = "1900-01-01"


def get_predictions_until_perturbation(evaluation, key_col, prediction_col):
    rows = collect_sorted_rows(
        evaluation.predictions, key_col, "period", prediction_col
    )
    return [pytest.approx(row) for row in rows if row[1] <= str(PERTURBATION_DATE)]


def test_model_save_round_trips_and_overwrites_previous_model(spark, tmp_path):
    with pytest.raises(SetupError, match="No model"):
        LinearModel.load(spark, str(tmp_path))
    for model in (LinearModel(0.1, {"b": 1 / 3, "a": -2e-17}), LinearModel(None)):
        model.save(spark, str(tmp_path))
        assert LinearModel.load(spark, str(tmp_path)) == model


def test_nowcast_beats_no_change_baseline(spark, sample_dir, tmp_path):
    predictions, loss, baseline_loss = run_nowcast(
        LandingZone(spark, sample_dir), str(tmp_path)
    )
    holdout_sql = f"""
        SELECT pair_id, period, greatest(least(x, 25), -25) AS actual_change_pct
        FROM ({get_equivalent_sql("complete_swings")}) WHERE period >= DATE '2024-01-01'
    """
    assert_same_rows(
        predictions.drop("predicted_change_pct"), run_sql(sample_dir, holdout_sql)
    )
    actual, predicted = np.array(
        collect_sorted_rows(predictions, "actual_change_pct", "predicted_change_pct")
    ).T
    assert (loss, baseline_loss) == pytest.approx(
        (np.mean((actual - predicted) ** 2), np.mean(actual**2))
    )
    assert loss < 0.95 * baseline_loss


def test_nowcast_does_not_leak_current_indicator_or_future_prices(
    spark, awkward, tmp_path
):
    tables = awkward_tables()
    perturbed = write_landing(
        spark,
        tmp_path / "landing",
        series_pairs=tables["series_pairs"],
        prices=[row for row in tables["prices"] if row[1] < date(2024, 7, 1)],
        indicators=[
            (
                series_id,
                day,
                3 * value if value and day >= PERTURBATION_DATE else value,
                fetched_at,
            )
            for series_id, day, value, fetched_at in tables["indicators"]
        ],
    )
    before, after = (
        run_nowcast(landing, f"{tmp_path}/model") for landing in (awkward, perturbed)
    )
    assert before.loss < 0.7 * before.baseline_loss
    assert collect_sorted_rows(
        after.predictions, "pair_id", "period", "predicted_change_pct"
    ) == get_predictions_until_perturbation(before, "pair_id", "predicted_change_pct")


def test_range_forecast_beats_previous_range_baseline(spark, sample_dir, tmp_path):
    forecasts, loss, baseline_loss = run_range_forecast(
        LandingZone(spark, sample_dir), str(tmp_path)
    )
    holdout_sql = f"""
        SELECT
            symbol, period, px_range_pct AS actual_range_pct,
            lag(px_range_pct) OVER (PARTITION BY symbol ORDER BY period) AS previous_range_pct
        FROM ({get_equivalent_sql("monthly_bars")})
        QUALIFY actual_range_pct > 0 AND previous_range_pct > 0 AND period >= DATE '2024-01-01'
    """
    assert_same_rows(
        forecasts.drop("predicted_range_pct"), run_sql(sample_dir, holdout_sql)
    )
    actual, *predictions = np.log(
        collect_sorted_rows(
            forecasts, "actual_range_pct", "predicted_range_pct", "previous_range_pct"
        )
    ).T
    assert [loss, baseline_loss] == pytest.approx(
        [np.abs(actual - predicted).mean() for predicted in predictions]
    )
    assert loss < 0.9 * baseline_loss


def test_range_forecast_does_not_leak_target_month(spark, awkward, tmp_path):
    rows = [row for row in awkward_tables()["prices"] if row[1] < date(2024, 7, 1)]
    widened = [
        (
            *row[:3],
            row[3] and row[3] * (1.2 if row[1] >= PERTURBATION_DATE else 1),
            *row[4:],
        )
        for row in rows
    ]
    perturbed = write_landing(spark, tmp_path / "landing", prices=widened)
    before, after = (
        run_range_forecast(landing, f"{tmp_path}/model")
        for landing in (awkward, perturbed)
    )
    assert collect_sorted_rows(
        after.predictions, "symbol", "period", "predicted_range_pct"
    ) == get_predictions_until_perturbation(before, "symbol", "predicted_range_pct")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_classifier_matches_l2_regularised_logistic_regression(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    examples_sql = f"SELECT * FROM ({get_equivalent_sql('aligned_with_next_return')}) ORDER BY pair_id, period"
    examples = run_sql(data_dir, examples_sql).to_pandas().dropna(subset=FEATURES)
    features = np.column_stack(
        [np.ones(len(examples)), examples[list(FEATURES)].clip(-50, 50) / 10]
    )
    went_up = examples.next_return_pct.to_numpy() > 0
    is_train = examples.period.to_numpy() < date(2023, 12, 1)
    x = features[is_train]
    y = went_up[is_train]
    weights = np.zeros(4)
    penalty = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(20):
        p_up = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p_up * (1 - p_up)) @ x / len(x) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (p_up - y) / len(x) + penalty @ weights
        )
    expected = 1 / (1 + np.exp(-features[~is_train] @ weights))

    scored, loss, baseline_loss = run_direction_classifier(
        LandingZone(spark, data_dir), str(tmp_path)
    )
    _, _, labels, probabilities = zip(*collect_sorted_rows(scored), strict=True)
    assert list(labels) == went_up[~is_train].tolist()
    assert list(probabilities) == pytest.approx(expected, abs=1e-7)
    losses = [
        -np.log(np.where(labels, p_up, 1 - p_up)).mean()
        for p_up in (expected, y.mean())
    ]
    assert [loss, baseline_loss] == pytest.approx(losses)


def test_single_class_training_data_gives_null_probability(spark, tmp_path):
    schema = f"pair_id bigint, period date, went_up boolean, {schemas.double_columns_ddl(FEATURES)}"
    examples = frame(spark, schema, [(1, month(i), True, i, 1, 2) for i in range(5)])
    assert train_direction_model(examples, str(tmp_path)) == 1
    assert set(
        collect_sorted_rows(score_directions(examples, str(tmp_path)), "up_probability")
    ) == {(None,)}


def test_models_fall_back_to_baselines_without_training_data(awkward, tmp_path):
    nowcast = run_nowcast(awkward, f"{tmp_path}/nowcast", hold_out_from=MIN_DATE)
    assert set(collect_sorted_rows(nowcast.predictions, "predicted_change_pct")) == {
        (0,)
    }
    forecasts = run_range_forecast(
        awkward, f"{tmp_path}/ranges", hold_out_from=MIN_DATE
    ).predictions
    assert set(
        collect_sorted_rows(
            forecasts.selectExpr("predicted_range_pct = previous_range_pct")
        )
    ) == {(True,)}


def test_range_forecast_beats_baseline_across_volatility_levels(spark, tmp_path):
    median_ranges = np.geomspace(0.1, 10, 30)
    ranges = median_ranges[:, None] * np.random.default_rng(0).lognormal(
        0, 0.4, (30, 76)
    )
    prices = [
        (str(symbol), month(i), 100, 100 + pct, 100, 100, 1, MIN_DATE)
        for (symbol, i), pct in np.ndenumerate(ranges)
    ]
    landing = write_landing(spark, tmp_path / "landing", prices=prices)
    forecasts, loss, baseline_loss = run_range_forecast(landing, f"{tmp_path}/model")
    assert forecasts.count() == 840
    assert loss < 0.8 * baseline_loss
