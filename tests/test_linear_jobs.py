"""Compare the linear regression jobs with a per-ticker NumPy reference fit."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.errors import PythonException

from closecast.models import robust
from closecast.operators.series import BLOCK_ROWS_SETTING
from closecast.plans import drilldown, linear, steps
from closecast.plans.updates_sql import MERGED_PANEL
from tests import brute_force as plain
from tests import market
from tests.support import assert_same_rows, records, session_settings

TOLERANCE = 1e-7


def fit_reference_models(
    data_dir: str, min_rows: int = 50, table: str = "daily_prices"
) -> list[tuple[plain.Ticker, plain.Line]]:
    return [
        (ticker, plain.least_squares(ticker.train))
        for ticker in plain.get_eligible_tickers(data_dir, min_rows, table)
    ]


def reference_predictions(data_dir: str, min_rows: int = 50) -> list[dict]:
    return [
        dict(
            row_id=row["row_id"],
            name=row["name"],
            date=row["date"],
            actual_next_close=row["label"],
            pred_lr=prediction,
        )
        for ticker, model in fit_reference_models(data_dir, min_rows)
        for row, prediction in zip(ticker.test, model(ticker.test).tolist())
    ]


def absolute_error(row: dict) -> float:
    return abs(row["pred_lr"] - row["actual_next_close"])


def test_collinear_features_get_equal_slopes_and_constant_features_get_zero(
    spark, awkward_dir
):
    models = {
        row["name"]: row for row in records(linear.linear_fit(spark, awkward_dir))
    }
    collinear_slopes = [
        models["UP"][f"slope_{feature}"]
        for feature in ("open", "high", "low", "close", "sma20")
    ]
    assert collinear_slopes == pytest.approx([0.2] * 5)
    assert (
        models["UP"]["slope_volume"]
        == models["UP"]["slope_rsi14"]
        == models["PENNY"]["slope_volume"]
        == 0
    )


def test_individual_steps_match_reference(spark, awkward_dir):
    models = fit_reference_models(awkward_dir)
    coefficients = [
        dict(name=t.name, intercept=model.intercept, slopes=model.slopes.tolist())
        for t, model in models
    ]
    assert_same_rows(steps.ols_fit(spark, awkward_dir), coefficients, TOLERANCE)

    scored_df = steps.ols_predict(spark, awkward_dir)
    assert scored_df.count() == sum(len(ticker.usable) for ticker, _ in models)
    assert_same_rows(
        scored_df.where("NOT is_train").drop("is_train"),
        reference_predictions(awkward_dir),
        TOLERANCE,
    )

    metrics = {
        "lr_mae": [model.mae(ticker.test) for ticker, model in models],
        "lr_rmse": [model.rmse(ticker.test) for ticker, model in models],
        "lr_sqrt_rmse": [
            math.sqrt(model.rmse(ticker.test)) for ticker, model in models
        ],
    }
    for job, (column, values) in zip(
        (steps.mae, steps.rmse, steps.sqrt_rmse), metrics.items()
    ):
        expected = [
            {"name": ticker.name, column: value}
            for (ticker, _), value in zip(models, values)
        ]
        assert_same_rows(job(spark, awkward_dir), expected, TOLERANCE)

    expected_union = [
        dict(
            name=ticker.name,
            rows_used=len(ticker.usable),
            **dict(zip(metrics, values)),
            engine=engine,
        )
        for engine in ("strict", "zero_fill")
        for (ticker, _), *values in zip(models, *metrics.values())
    ]
    assert_same_rows(steps.union_results(spark, awkward_dir), expected_union, TOLERANCE)

    means = {column: np.mean(values) for column, values in metrics.items()}
    expected_summary = [
        dict(engine=engine, tickers=len(models)) | means
        for engine in ("strict", "zero_fill")
    ]
    assert_same_rows(
        steps.metric_summary(spark, awkward_dir), expected_summary, TOLERANCE
    )


def replay_requests(data_dir: str) -> list[dict]:
    """Compute each request's expected forecast by rebuilding its ticker's full history as of the request time."""
    models = {
        ticker.name: model for ticker, model in fit_reference_models(data_dir, 60)
    }
    base_bars = {
        ticker.name: {row["date"]: row for row in ticker.series}
        for ticker in plain.all_tickers(data_dir)
    }
    updates = defaultdict(list)
    for row in sorted(
        plain.read(data_dir, "bar_updates"),
        key=lambda row: (row["sent_at"], row["update_id"]),
    ):
        updates[row["name"]] += [row] * (row["kind"] in ("upsert", "delete"))
    forecasts = []
    for request in plain.read(data_dir, "drill_requests"):
        name, requested_at = request["name"], request["requested_at"]
        bars = base_bars.get(name, {}) | {
            row["date"]: row for row in updates[name] if row["sent_at"] <= requested_at
        }
        active_bars = [bar for bar in bars.values() if bar.get("kind") != "delete"]
        (snapshot,) = plain.group_by_ticker(active_bars, ("date",)) or [
            plain.Ticker(name, [])
        ]
        latest = (
            snapshot.complete[-1] if snapshot.complete else {"features": [None] * 7}
        )
        forecasts.append(
            dict(
                request_id=request["request_id"],
                name=name,
                requested_at=requested_at,
                known_bars=len(snapshot.series),
            )
            | dict(as_of_date=latest.get("date"), close=latest.get("close"))
            | dict(sma20=latest["features"][5], rsi14=latest["features"][6])
            | dict(
                forecast_lr=(
                    float(models[name]([latest])[0])
                    if snapshot.complete and name in models
                    else None
                )
            )
        )
    return forecasts


def test_point_in_time_forecasts_match_reference_at_every_feed_hour(
    spark, awkward_tables, tmp_path
):
    request_params = product(
        ["ZUVO", "NA", "", "DAMAGED", "NEW", "N70", "N1", "UP", None], range(-1, 41)
    )
    requests = [
        dict(
            request_id=request_id,
            name=name,
            requested_at=market.NOON + timedelta(hours=hours),
        )
        for request_id, (name, hours) in enumerate(request_params)
    ]
    data_dir = market.write_market(
        tmp_path, awkward_tables | {"drill_requests": requests}
    )
    assert_same_rows(
        drilldown.point_in_time_forecasts(spark, data_dir),
        replay_requests(data_dir),
        TOLERANCE,
    )


@pytest.mark.parametrize(
    ("block_rows", "error"),
    [(50_000, PythonException), (150, robust.NotConvergedError)],
)
def test_robust_fit_raises_when_not_converged(
    spark, awkward_dir, monkeypatch, block_rows, error
):
    monkeypatch.setattr(robust, "MAX_STEPS", 1)
    with session_settings(spark, {BLOCK_ROWS_SETTING: block_rows}), pytest.raises(
        error, match="short of its bound"
    ):
        linear.robust_linear_fit(spark, awkward_dir).collect()


def test_model_lookup_by_name(spark, awkward_dir):
    series = steps.select_model_series(spark, awkward_dir).withColumnRenamed(
        "prediction", "pred_lr"
    )
    assert_same_rows(series, reference_predictions(awkward_dir, 60), TOLERANCE)
    forecasts = [
        dict(
            name=ticker.name,
            as_of_date=ticker.complete[-1]["date"],
            forecast=model(ticker.complete)[-1],
        )
        for ticker, model in fit_reference_models(awkward_dir, 60)
    ]
    assert_same_rows(
        steps.lookup_model_forecast(spark, awkward_dir), forecasts, TOLERANCE
    )
    with pytest.raises(ValueError, match="model must be"):
        steps.lookup_model_forecast(spark, awkward_dir, "randomforest")
