"""Daily demand forecasting with MLlib gradient-boosted trees.

The feature table has one row per date (a few thousand rows for a decade), so
its windows run unpartitioned by default; pass ``keys`` to forecast several
series (per area, per company) with one window partition each.  Lags are by
row position, as the model was designed: a missing date shifts them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge import schemas
from fleetgauge.functions import timecols
from fleetgauge.session import checkpoint_root

TARGET = "total_trips"
PREDICTION = "predicted_total_trips"


def _flag(c: str):
    return F.col(c).cast("bigint")


def forecast_dataset(daily: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Weather, calendar, holiday and lagged-demand features with the target.

    ``lag_1``/``lag_7`` are the target 1 and 7 rows earlier and
    ``rolling_7d`` the mean of up to 7 preceding rows; rows without a full
    history (the first 7) are dropped.  Lags are computed over all rows before
    any split, so the first hold-out days see the end of the training years.
    """
    w = Window.partitionBy(*keys).orderBy("trip_date") if keys else Window.orderBy("trip_date")
    d = F.col("trip_date")
    feats = daily.select(
        *keys, "trip_date",
        "temperature_max", "temperature_min", "temperature_mean",
        "precipitation_mm", "snowfall_cm", "wind_speed_kmh",
        _flag("is_raining").alias("is_raining"), _flag("is_snowing").alias("is_snowing"),
        _flag("is_holiday").alias("is_holiday"),
        timecols.is_weekend(d).cast("bigint").alias("is_weekend"),
        timecols.weekday_number(d).alias("day_of_week"),
        F.month(d).cast("bigint").alias("month"), F.quarter(d).cast("bigint").alias("quarter"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
        F.lag(TARGET, 1).over(w).cast("bigint").alias("lag_1"),
        F.lag(TARGET, 7).over(w).cast("bigint").alias("lag_7"),
        F.avg(TARGET).over(w.rowsBetween(-7, -1)).alias("rolling_7d"),
        F.col(TARGET).cast("bigint").alias(TARGET),
    )
    return feats.where(F.col("lag_1").isNotNull() & F.col("lag_7").isNotNull() & F.col("rolling_7d").isNotNull())


def training_rows(features: DataFrame, holdout_year: int = 2023) -> DataFrame:
    """Rows of the years before the hold-out year."""
    return features.where(F.year("trip_date") < holdout_year)


def scoring_rows(features: DataFrame, holdout_year: int = 2023) -> DataFrame:
    """Rows of the hold-out year."""
    return features.where(F.year("trip_date") == holdout_year)


def forecaster(num_trees: int = 500, max_depth: int = 6, learning_rate: float = 0.05,
               row_sampling: float = 0.8, feature_sampling: float = 0.8, seed: int = 42,
               checkpoint_interval: int = 10, features: list[str] = schemas.FEATURE_COLUMNS) -> Pipeline:
    """Mean-impute missing features, assemble them, fit boosted trees
    (squared error).  The imputer keeps NULL weather from failing the fit."""
    doubles = [f"_{c}_d" for c in features]
    imputer = Imputer(inputCols=doubles, outputCols=[f"{c}_i" for c in doubles], strategy="mean")
    assembler = VectorAssembler(inputCols=imputer.getOutputCols(), outputCol="_features")
    gbt = GBTRegressor(
        featuresCol="_features", labelCol="_label", predictionCol=PREDICTION, lossType="squared",
        maxIter=num_trees, maxDepth=max_depth, stepSize=learning_rate, subsamplingRate=row_sampling,
        featureSubsetStrategy=str(feature_sampling), seed=seed, checkpointInterval=checkpoint_interval)
    return Pipeline(stages=[imputer, assembler, gbt])


def model_inputs(features: DataFrame) -> DataFrame:
    """Features cast to double under private names, plus the label."""
    return features.withColumns(
        {f"_{c}_d": F.col(c).cast("double") for c in schemas.FEATURE_COLUMNS}
        | {"_label": F.col(TARGET).cast("double")})


def fit_forecaster(train: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline.  Boosting runs hundreds of small jobs, so tree
    lineage is cut every ``checkpoint_interval`` iterations into the
    session's checkpoint folder.  A feature that no training row has, such as
    weather that was never fetched, is left out of the model."""
    checkpoint_root(train.sparkSession)
    present = train.agg(*[F.count(c).alias(c) for c in schemas.FEATURE_COLUMNS]).first()
    features = [c for c in schemas.FEATURE_COLUMNS if present[c]]
    return forecaster(**params, features=features).fit(model_inputs(train))


def data_fingerprint(df: DataFrame) -> str:
    """Content hash of a (small) table: row count and an order-independent
    sum of row hashes, computed as one aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (1 << 64):016x}"


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's ``predicted_total_trips`` appended."""
    scored = model.transform(model_inputs(rows))
    return scored.select(*rows.columns, F.col(PREDICTION).cast("double").alias(PREDICTION))


def fit_summary(model: PipelineModel, train: DataFrame) -> DataFrame:
    """Rows, date range and in-sample mean absolute error of a fit."""
    scored = score(model, train)
    return scored.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.min("trip_date").alias("first_date"), F.max("trip_date").alias("last_date"),
        F.avg(F.abs(F.col(TARGET) - F.col(PREDICTION))).alias("train_mae"),
    )


def forecast_metrics(predictions: DataFrame, actual: str = TARGET, predicted: str = PREDICTION) -> DataFrame:
    """MAE, RMSE, MAPE (percent, over non-zero actuals) and R² in one pass."""
    a, p = F.col(actual).cast("double"), F.col(predicted)
    err = a - p
    sums = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(a != 0, F.abs(err) / a)) * 100.0).alias("mape"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(a) * F.count(a)).alias("_sst"),
    )
    return sums.select("n", "mae", "rmse", "mape",
                       F.when(F.col("_sst") != 0, 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"))


def forecast_report(daily: DataFrame, predictions: DataFrame) -> DataFrame:
    """Daily demand with weekend flag and the prediction for that date, if any."""
    pred = predictions.select(F.to_date("trip_date").alias("_pred_date"), F.col(PREDICTION))
    joined = daily.join(pred, F.col("trip_date") == F.col("_pred_date"), "left")
    return joined.select(*daily.columns, timecols.is_weekend("trip_date").alias("is_weekend"), PREDICTION)
