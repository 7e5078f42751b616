"""Jobs of the demand forecast: features, fit, scoring, evaluation, report.

Fitted models live under the session's checkpoint folder, keyed by a fingerprint
of the training rows and the model parameters, so scoring loads exactly the
model fitted on the same features.  Predictions are made anew in every run.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.operators import area_forecast, forecast
from fleetgauge.plans import trips
from fleetgauge.session import checkpoint_root, materialize, scratch_dir
from fleetgauge.sources import sinks, store

HOLDOUT_YEAR = 2023
MODEL_PARAMS = dict(num_trees=500, max_depth=6, learning_rate=0.05, row_sampling=0.8,
                    feature_sampling=0.8, seed=42)


def forecast_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily forecast features of every year (lags computed before any split)."""
    return forecast.forecast_dataset(trips.build_daily_demand(spark, source_dir))


def forecast_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of the years before the hold-out year."""
    return forecast.training_rows(forecast_features(spark, source_dir), HOLDOUT_YEAR)


def forecast_scoring_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of the hold-out year (lags may reach into the year before)."""
    return forecast.scoring_rows(forecast_features(spark, source_dir), HOLDOUT_YEAR)


def _store_root(spark: SparkSession, train: DataFrame, params: dict) -> str:
    key = hashlib.sha256(repr(sorted(params.items())).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/fleetgauge/forecast/{forecast.data_fingerprint(train)}-{key}"


def fit_and_save(train: DataFrame, params: dict = MODEL_PARAMS) -> PipelineModel:
    """Fit the forecaster and save it for scoring runs on the same training rows."""
    spark = train.sparkSession
    model = forecast.fit_forecaster(train, **params)
    path = f"{_store_root(spark, train, params)}/models/demand_forecaster/v={store.new_version_id()}"
    model.write().save(path)
    spark.createDataFrame([(path,)], "path string").write.mode("errorifexists").json(f"{path}-ready")
    return model


def saved_model(train: DataFrame, params: dict = MODEL_PARAMS) -> PipelineModel | None:
    """The newest model fitted on exactly these rows with these parameters."""
    spark = train.sparkSession
    ready = store.latest_marked(spark, f"{_store_root(spark, train, params)}/models/demand_forecaster", "-ready")
    return None if ready is None else PipelineModel.load(ready)


def train_demand_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the forecaster on the training set, save it, and describe the fit."""
    train = materialize(forecast_training_set(spark, source_dir), "forecast-training")
    return forecast.fit_summary(fit_and_save(train), train)


def predict_holdout(features: DataFrame, params: dict = MODEL_PARAMS, refit: bool = False) -> DataFrame:
    """Predicted trips of every hold-out day of ``features``, through a CSV file.

    The saved model of the same training rows is used unless there is none or
    ``refit`` asks for a new one;
    the hold-out days are scored each time, so days that arrived since the last
    run are always among them.  Without training rows there are no predictions.
    """
    spark = features.sparkSession
    features = materialize(features, "forecast-features")
    train, holdout = forecast.training_rows(features, HOLDOUT_YEAR), forecast.scoring_rows(features, HOLDOUT_YEAR)
    if train.isEmpty():
        return spark.createDataFrame([], schemas.PREDICTIONS)
    model = (None if refit else saved_model(train, params)) or fit_and_save(train, params)
    return sinks.predictions_csv_roundtrip(forecast.score(model, holdout), scratch_dir(spark, "predictions-csv"))


def _publish(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Publish a forecast table in a store of this run and read it back, its schema checked."""
    root = scratch_dir(df.sparkSession, "forecast-tables")
    store.publish_table(df, root, layer, name)
    return store.read_published(df.sparkSession, root, layer, name, df.schema)


def score_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the hold-out year with the saved model, round-trip the scored
    rows through CSV under the declared schema, publish and return them."""
    return _publish(predict_holdout(forecast_features(spark, source_dir)), "ml", "model_predictions")


def evaluate_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out MAE, RMSE, MAPE and R² of the current predictions."""
    return forecast.forecast_metrics(score_demand_forecast(spark, source_dir))


def build_forecast_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand with weekend flag and the forecaster's predicted trips, published."""
    daily = materialize(trips.build_daily_demand(spark, source_dir), "daily-demand")
    predictions = _publish(predict_holdout(forecast.forecast_dataset(daily)), "ml", "model_predictions")
    return _publish(forecast.forecast_report(daily, predictions), "gold", "forecast_dashboard")


def forecast_area_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips of every area in the hold-out year as predicted by a saved model of the
    years before, published."""
    days = area_forecast.area_days(trips.unlabelled_fact(spark, source_dir), trips.build_area_dimension(spark, source_dir), HOLDOUT_YEAR)
    features = materialize(area_forecast.area_features(days, trips.build_weather_dimension(spark, source_dir),
                                                       trips.build_holiday_dimension(spark, source_dir)), "area-features")
    model = area_forecast.fit_area_model(features, HOLDOUT_YEAR)
    if model:
        path = scratch_dir(spark, "area-model")
        model.write().save(path)
        model = PipelineModel.load(path)
    return _publish(area_forecast.predict_areas(features, model, HOLDOUT_YEAR), "ml", "area_predictions")


# Reference SQL (DuckDB dialect) over the input tables; see plans/trips.py.

_FEATURES = """
SELECT trip_date, temperature_max, temperature_min, temperature_mean, precipitation_mm, snowfall_cm, wind_speed_kmh,
       is_raining::BIGINT AS is_raining, is_snowing::BIGINT AS is_snowing, is_holiday::BIGINT AS is_holiday,
       (dayofweek(trip_date) IN (0, 6))::BIGINT AS is_weekend, (dayofweek(trip_date) + 1)::BIGINT AS day_of_week,
       month(trip_date)::BIGINT AS month, quarter(trip_date)::BIGINT AS quarter, dayofyear(trip_date)::BIGINT AS day_of_year,
       lag_1, lag_7, rolling_7d, total_trips
FROM (
  SELECT *, lag(total_trips, 1) OVER w AS lag_1, lag(total_trips, 7) OVER w AS lag_7,
         avg(total_trips) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d
  FROM daily_demand WINDOW w AS (ORDER BY trip_date))
WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_7d IS NOT NULL"""

_DAILY = (trips.SILVER_TRIPS_CTE, trips.WEATHER_CTE, trips.HOLIDAY_CTE, trips.DAILY_DEMAND_CTE)
FORECAST_TRAINING_SET_SQL = trips.with_ctes(*_DAILY, select=f"SELECT * FROM ({_FEATURES}) WHERE year(trip_date) < 2023")
FORECAST_SCORING_SET_SQL = trips.with_ctes(*_DAILY, select=f"SELECT * FROM ({_FEATURES}) WHERE year(trip_date) = 2023")
