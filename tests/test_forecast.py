"""Forecast jobs: feature leakage, fit determinism and hold-out accuracy laws.

The fit uses the library's real parameters (500 trees), so this module takes
several minutes.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import forecast
from fleetgauge.plans import forecasting


def test_lags_see_only_earlier_rows(spark):
    days = [dt.date(2022, 12, 20) + dt.timedelta(days=i) for i in range(30) if i != 5]  # one missing date
    daily = spark.createDataFrame([(d, 100 + i, None, None, None, None, None, None, None, None, False)
                                   for i, d in enumerate(days)],
                                  "trip_date date, total_trips bigint, temperature_max double, "
                                  "temperature_min double, temperature_mean double, precipitation_mm double, "
                                  "snowfall_cm double, wind_speed_kmh double, is_raining boolean, "
                                  "is_snowing boolean, is_holiday boolean")
    feats = forecast.forecast_dataset(daily).orderBy("trip_date").collect()
    assert len(feats) == len(days) - 7
    for r in feats:
        i = r.total_trips - 100
        assert r.lag_1 == 100 + i - 1 and r.lag_7 == 100 + i - 7
        assert r.rolling_7d == pytest.approx(sum(100 + j for j in range(i - 7, i)) / 7)
        assert r.is_raining is None and r.is_holiday == 0


FEW_TREES = {**forecasting.MODEL_PARAMS, "num_trees": 3}


def test_same_seed_same_predictions_and_new_days_are_scored(spark, query_dir):
    features = forecasting.forecast_features(spark, query_dir)
    first = forecasting.predict_holdout(features, FEW_TREES, refit=True)
    again = forecasting.predict_holdout(features, FEW_TREES, refit=True)
    assert first.count() > 0 and first.exceptAll(again).count() == 0
    last = features.agg(F.max("trip_date")).first()[0]
    fewer = forecasting.predict_holdout(features.where(F.col("trip_date") < last), FEW_TREES)
    assert fewer.count() == first.count() - 1


def test_no_predictions_without_training_rows(spark, query_dir):
    holdout = forecasting.forecast_scoring_set(spark, query_dir)
    assert forecasting.predict_holdout(holdout, FEW_TREES).count() == 0


@pytest.fixture(scope="module")
def fitted(spark, query_dir):
    summary = forecasting.train_demand_forecaster(spark, query_dir).first()
    scored = forecasting.score_demand_forecast(spark, query_dir)
    return summary, scored


def test_fit_beats_naive_lag(spark, query_dir, fitted):
    summary, _ = fitted
    train = forecasting.forecast_training_set(spark, query_dir)
    naive = train.agg(F.avg(F.abs(F.col("total_trips") - F.col("lag_7")))).first()[0]
    assert summary.training_rows == train.count()
    assert summary.train_mae < naive


def test_holdout_beats_naive_lag_and_is_repeatable(spark, query_dir, fitted):
    _, scored = fitted
    mae = scored.agg(F.avg(F.abs(F.col("total_trips") - F.col("predicted_total_trips")))).first()[0]
    naive = scored.agg(F.avg(F.abs(F.col("total_trips") - F.col("lag_7")))).first()[0]
    assert mae < naive
    assert dict(scored.dtypes)["trip_date"] == "string"
    again = forecasting.score_demand_forecast(spark, query_dir)
    assert scored.exceptAll(again).count() == 0
    metrics = forecasting.evaluate_forecast(spark, query_dir).first()
    assert metrics.n == scored.count() and metrics.mae == pytest.approx(mae)
    report = forecasting.build_forecast_report(spark, query_dir)
    with_pred = report.where(F.col("predicted_total_trips").isNotNull())
    assert with_pred.count() == scored.count()
    assert with_pred.where(F.year("trip_date") != forecasting.HOLDOUT_YEAR).count() == 0
