"""Models of bias in quarterly operating earnings forecasts, trained on past forecast errors.

Analysts have an optimistic or pessimistic bias that varies by index and grows with the forecast horizon. They
also overreact: a forecast that deviates from earlier ones tends to overshoot. Both models capture these two
effects with point-in-time features, which use only data available when a forecast was made: earlier forecasts,
and the earnings of quarters before its vintage.
"""

import json
import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    signum,
    try_divide,
    zeroifnull,
)

from yieldgap.functions.periods import quarter_label_to_ordinal
from yieldgap.operators import forecasts
from yieldgap.schemas import QUARTER_KEY, VINTAGE_KEY
from yieldgap.sources import files
from yieldgap.sources.scratch import materialize

log = logging.getLogger(__name__)

LAST_TRAINING_QUARTER = "2022-Q4"
# Default cap on the relative error per quarter of horizon, since relative errors blow up near zero earnings.
MAX_ERROR = 0.1
# Weight of the prior (the bias across all indices), expressed as a number of an index's own forecasts.
PRIOR_FORECASTS = 4
FEATURES = ("habit", "novelty", "pullback", "vintage_pullback")


@dataclass(frozen=True)
class ScoringResult:
    """Predictions and evaluation metrics for the forecasts made after the training period."""

    rows: DataFrame
    metrics: dict[str, float | None]


def build_forecast_features(
    estimates: DataFrame, actuals: DataFrame, largest_error: float = MAX_ERROR
) -> DataFrame:
    """Return every forward-looking forecast with its actual value and :data:`FEATURES`.

    ``surprise`` is actual minus forecast, relative to the forecast and per quarter of horizon. It and the features
    are winsorized at ``largest_error`` to keep the fit robust; pass infinity to disable this.
    """
    surprise = _normalize_per_quarter(expr("actual - forecast"), largest_error)
    return (
        forecasts.with_outcomes(
            estimates.filter("op_eps IS NOT NULL AND yr_qtr >= vintage"), actuals
        )
        .withColumn("horizon", forecasts.horizon())
        .selectExpr(
            *VINTAGE_KEY,
            "yr_qtr",
            "horizon",
            "op_eps AS forecast",
            "op_actual AS actual",
        )
        .withColumns({"missed": expr("actual < forecast"), "surprise": surprise})
        .transform(_with_historical_bias)
        .transform(_with_mean_reversion, largest_error)
    )


def correct_forecasts(
    estimates: DataFrame,
    actuals: DataFrame,
    model_folder: str,
    trained_until: str = LAST_TRAINING_QUARTER,
    largest_error: float = MAX_ERROR,
) -> ScoringResult:
    """Regress surprises on the features and add a bias-corrected ``predicted`` value to each held-out forecast.

    Forecasts are left unchanged if there is too little training data.
    """
    train_df, test_df = _split_train_test(
        build_forecast_features(estimates, actuals, largest_error),
        "surprise",
        trained_until,
    )
    model = _fit_and_save_model(
        LinearRegression(solver="normal", regParam=1e-6), train_df, model_folder
    )
    scored = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", lit(0.0))
    )
    predicted_sql = "forecast + abs(forecast) * prediction * (horizon + 1) AS predicted"
    predictions = scored.selectExpr(
        *VINTAGE_KEY, "yr_qtr", "horizon", "forecast", "actual", predicted_sql
    )
    metrics_df = predictions.selectExpr(
        "count(actual) AS outcomes",
        "avg(abs(forecast - actual)) AS forecast_mean_abs_error",
        "avg(abs(predicted - actual)) AS model_mean_abs_error",
    )
    return _report_results(predictions, metrics_df.first().asDict(), model_folder)


def predict_misses(
    estimates: DataFrame,
    actuals: DataFrame,
    model_folder: str,
    trained_until: str = LAST_TRAINING_QUARTER,
    largest_error: float = MAX_ERROR,
) -> ScoringResult:
    """Predict the ``miss_probability`` that earnings fall short of each held-out same-quarter forecast.

    The probability defaults to 0.5 unless the training data contains both classes.
    """
    cases = build_forecast_features(estimates, actuals, largest_error).filter(
        "horizon = 0"
    )
    train_df, test_df = _split_train_test(cases, "missed", trained_until)
    model = _fit_and_save_model(
        LogisticRegression(regParam=0.01, tol=1e-4), train_df, model_folder
    )
    probability = vector_to_array("probability")[1] if model else lit(0.5)
    scored = (model.transform(test_df) if model else test_df).withColumn(
        "miss_probability", probability
    )

    metrics = (
        scored.selectExpr("count(missed) AS outcomes", "count_if(missed) AS misses")
        .first()
        .asDict()
    )
    if 0 < metrics["misses"] < metrics["outcomes"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="miss_probability")
        metrics["area_under_roc"] = evaluator.evaluate(
            scored.filter("label IS NOT NULL")
        )
    return _report_results(
        scored.select(*QUARTER_KEY, "forecast", "missed", "miss_probability"),
        metrics,
        model_folder,
    )


def _normalize_per_quarter(difference: Column, largest_error: float) -> Column:
    """Normalize an earnings difference by the forecast and the quarters it spans, clipping at ``largest_error``."""
    relative = try_divide(difference, expr("abs(forecast) * (horizon + 1)"))
    return signum(relative) * least(F.abs(relative), lit(largest_error))


def _with_historical_bias(cases: DataFrame) -> DataFrame:
    """Add ``habit``, the smoothed mean of the index's past surprises, and ``novelty``, the weight of the prior.

    With no past surprises, ``habit`` is 0 and ``novelty`` is 1.
    """
    # Emit two events per forecast: one when it is made, and one after its target quarter ends.
    event_times = array(
        quarter_label_to_ordinal("vintage"), quarter_label_to_ordinal("yr_qtr") + 1
    )
    window = Window.partitionBy("index_id").orderBy("moment")
    observed = expr("if(passed = 1, surprise, NULL)")
    weight = count(observed).over(window) + PRIOR_FORECASTS
    return (
        cases.select("*", posexplode(event_times).alias("passed", "moment"))
        .withColumns(
            {
                "habit": zeroifnull(F.sum(observed).over(window)) / weight,
                "novelty": PRIOR_FORECASTS / weight,
            }
        )
        .filter("passed = 0")
        .drop("passed", "moment")
    )


def _with_mean_reversion(cases: DataFrame, largest_error: float) -> DataFrame:
    """Add ``pullback``, the bias-adjusted gap from a forecast to the mean of earlier forecasts for its target.

    Errors within a vintage are correlated, so the vintage mean is also added as ``vintage_pullback``.
    """
    prior_vintages = (
        Window.partitionBy(*QUARTER_KEY)
        .orderBy("vintage")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def gap_to_prior_mean(value: Column) -> Column:
        return avg(value).over(prior_vintages) - value

    gap = gap_to_prior_mean(col("forecast")) + col("habit") * gap_to_prior_mean(
        expr("abs(forecast) * (horizon + 1)")
    )
    with_pullback = cases.withColumn(
        "pullback", zeroifnull(_normalize_per_quarter(gap, largest_error))
    )
    return with_pullback.withColumn(
        "vintage_pullback", avg("pullback").over(Window.partitionBy(*VINTAGE_KEY))
    )


def _split_train_test(
    cases: DataFrame, label_col: str, trained_until: str
) -> tuple[DataFrame, DataFrame]:
    """Split by time: train on outcomes known through ``trained_until``, and test on forecasts made after it."""
    features = array_to_vector(array(*FEATURES))
    examples = materialize(cases).withColumns(
        {"features": features, "label": col(label_col).cast("double")}
    )
    train_df = examples.filter(isnotnull(label_col) & (col("yr_qtr") <= trained_until))
    return train_df, examples.filter(col("vintage") > trained_until)


def _fit_and_save_model(
    estimator: Estimator, train_df: DataFrame, model_folder: str
) -> Model | None:
    """Fit, save and reload a model. Return None if there are fewer than two distinct labels."""
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        log.warning("there is too little history to fit a model")
        return None
    model = estimator.fit(train_df)
    model.save(f"{model_folder}/model")
    return type(model).load(f"{model_folder}/model")


def _report_results(
    predictions: DataFrame, metrics: dict[str, float | None], model_folder: str
) -> ScoringResult:
    log.info("held-out results: %s", metrics)
    files.write_if_absent(
        f"{files.qualify_path(predictions.sparkSession, model_folder)}/metrics.json",
        json.dumps(metrics).encode(),
    )
    return ScoringResult(predictions, metrics)
