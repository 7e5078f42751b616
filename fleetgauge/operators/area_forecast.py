"""Daily trips per community area, forecast from earlier days by a linear model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge.functions import timecols
from fleetgauge.operators import dimensions

# Days of history that the longest average but one needs.
HISTORY_DAYS = 28
FEATURES = ["lag_1", "lag_7", "mean_7", "mean_28", "mean_364", "same_weekday", "weekend_28", "holiday_28", "rain_28", "snow_28"]


def area_days(fact: DataFrame, areas: DataFrame, last_year: int) -> DataFrame:
    """Trips per listed area and date, from the fact's first date to its last one up to
    the end of ``last_year``, days without trips included."""
    counts = fact.where(F.year("trip_date") <= last_year).groupBy("pickup_community_area", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"))
    first, last = (counts.select(f("trip_date")).scalar() for f in (F.min, F.max))
    days = areas.select("community_area_id", "community_area_name", F.explode(F.sequence(first, last)).alias("trip_date"))
    return days.join(counts.withColumnRenamed("pickup_community_area", "community_area_id"), ["community_area_id", "trip_date"], "left").select(
        "trip_date", "community_area_id", "community_area_name", F.coalesce("trips", F.lit(0)).alias("actual_trips"))


def area_features(days: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Demand of earlier dates, and the date's own weather, calendar and holidays.

    Areas differ a hundredfold in size, so weekend, holiday, rain and snow act on
    the area's mean demand: each feature is that mean on such days, else 0.
    A missing history counts as no trips.
    """
    w = Window.partitionBy("community_area_id").orderBy("trip_date")
    lag = lambda n: F.coalesce(F.lag("actual_trips", n).over(w), F.lit(0)).cast("double")
    mean = lambda n: F.coalesce(F.avg("actual_trips").over(w.rowsBetween(-n, -1)), F.lit(0.0))
    known = days.withColumns({
        "lag_1": lag(1), "lag_7": lag(7), "mean_7": mean(7), "mean_28": mean(28), "mean_364": mean(364),
        "same_weekday": (lag(7) + lag(14) + lag(21) + lag(28)) / 4, "day_number": F.row_number().over(w)})
    by_date = dimensions.holidays_by_date(holidays).select(F.col("holiday_date").alias("trip_date"), "is_holiday")
    sky = weather.select(F.col("weather_date").alias("trip_date"), "is_raining", "is_snowing")
    joined = known.join(by_date, "trip_date", "left").join(sky, "trip_date", "left")
    on = lambda condition: F.when(condition, F.col("mean_28")).otherwise(0.0)
    return joined.select(*days.columns, "day_number", *FEATURES[:6], on(timecols.is_weekend("trip_date")).alias("weekend_28"),
                         on(F.col("is_holiday")).alias("holiday_28"), on(F.col("is_raining")).alias("rain_28"), on(F.col("is_snowing")).alias("snow_28"))


def fit_area_model(features: DataFrame, holdout_year: int) -> PipelineModel | None:
    """Fit on the years before ``holdout_year``, without the first days, which lack a history.
    None if there are no such rows."""
    train = features.where((F.year("trip_date") < holdout_year) & (F.col("day_number") > HISTORY_DAYS))
    if train.isEmpty():
        return None
    line = LinearRegression(featuresCol="features", labelCol="actual_trips", regParam=1e-3, solver="normal")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), line]).fit(train)


def predict_areas(features: DataFrame, model: PipelineModel | None, holdout_year: int) -> DataFrame:
    """Predicted trips of each area and date of ``holdout_year``, never below 0.
    Without a model, the mean of the last 28 days is the prediction."""
    rows = features.where(F.year("trip_date") == holdout_year)
    scored = model.transform(rows) if model else rows.withColumn("prediction", F.col("mean_28"))
    return scored.select("trip_date", "community_area_id", "community_area_name", "actual_trips",
                         F.greatest("prediction", F.lit(0.0)).alias("predicted_trips"))
