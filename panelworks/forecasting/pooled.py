"""Pooled models, trained across all countries and evaluated on held-out years."""

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.forecasting.cases import (
    SIGNALS,
    build_forecast_cases,
    from_log_scale,
    with_feature_vector,
)
from panelworks.forecasting.registry import save_model
from panelworks.functions.numbers import total
from panelworks.operators.ordered import compute_exact_quantiles
from panelworks.operators.skew import lookup_join
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake

_IRLS_ITERATIONS = 4
# The loss is quadratic for log-scale errors up to this size, and linear beyond it.
_HUBER_DELTA = 0.05
# Singular values below this fraction of the largest are treated as rounding noise.
_COLLINEARITY_TOLERANCE = 1e-10

# A zero rate never falls, so without regularisation the `at_zero` coefficient would diverge.
_CLASSIFIER_L2_PENALTY = 1e-3

# Error quantiles are computed within this many rate buckets, or fewer if a bucket would have too few cases.
_BANDS, _CASES_PER_BAND = 20, 200


def fit_change_model(training: DataFrame) -> dict[str, float]:
    """Fit a linear model of the change in log rate and return its coefficients. Features without data get 0.

    Each iteration computes the normal equations in one aggregation. Iteratively reweighted least squares with a
    Huber loss downweights large errors, since unit errors would otherwise dominate the fit.
    """
    columns = [F.col(name) for name in (*SIGNALS, "change")]
    equations = F.array(
        *(
            F.array(*(F.sum(F.col("say") * row * column) for column in columns))
            for row in columns[:-1]
        )
    )
    sample_weight = F.lit(1.0)
    for _ in range(_IRLS_ITERATIONS):
        sums = np.nan_to_num(
            np.array(
                training.withColumn("say", sample_weight).agg(equations).first()[0],
                dtype=float,
            )
        )
        coefficients = np.linalg.lstsq(
            sums[:, :-1], sums[:, -1], rcond=_COLLINEARITY_TOLERANCE
        )[0]
        model = dict(zip(SIGNALS, coefficients.tolist(), strict=True))
        sample_weight = _HUBER_DELTA / F.greatest(
            F.abs(F.col("change") - predict_change(model)), F.lit(_HUBER_DELTA)
        )
    return model


def predict_change(model: Mapping[str, float]) -> Column:
    return total(F.col(feature) * coefficient for feature, coefficient in model.items())


def death_rate_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the last three years' death rates one year ahead, using one model trained on all earlier years.

    The saved model records its error alongside that of a naive baseline that repeats the previous year's rate.
    """
    cases = build_forecast_cases(Inputs(spark, input_dir))
    model = fit_change_model(cases.training)
    predicted = from_log_scale(F.col("previous_log") + predict_change(model))
    forecasts = cases.held_out.select(
        "country", "year", "actual", "previous_rate", predicted.alias("predicted")
    )
    metrics = forecasts.agg(
        F.count("*").alias("held_out_cases"),
        F.avg(F.abs(F.log1p("predicted") - F.log1p("actual"))).alias(
            "held_out_log_mae"
        ),
        F.avg(F.abs(F.log1p("previous_rate") - F.log1p("actual"))).alias(
            "last_value_log_mae"
        ),
    )
    parameters = {
        "first_held_out_year": cases.first_held_out_year,
        "huber_limit": _HUBER_DELTA,
    }
    save_model(
        Lake.at(spark, output_dir),
        "death_rate",
        parameters,
        metrics.first().asDict(),
        coefficients=model,
    )
    return forecasts


def forecast_intervals(
    spark: SparkSession, input_dir: str, coverage: float = 0.8
) -> DataFrame:
    """Compute a prediction interval with the target `coverage` for each held-out forecast.

    Bounds are quantiles of the training errors among cases with a similar previous-year rate, since the errors of
    high and low rates differ by orders of magnitude. The forecast is bias-corrected by the median of the same errors.
    """
    cases = build_forecast_cases(Inputs(spark, input_dir))
    change = predict_change(fit_change_model(cases.training))
    bucket = _rate_bucket(cases.training)
    errors = cases.training.select(
        bucket.alias("band"), (F.col("change") - change).alias("error")
    )
    levels = {
        "lower_bound": (1 - coverage) / 2,
        "predicted": 0.5,
        "upper_bound": (1 + coverage) / 2,
    }
    quantiles = compute_exact_quantiles(errors, ["band"], "error", **levels)
    log_forecast = F.col("previous_log") + change
    return lookup_join(
        cases.held_out.withColumn("band", bucket), quantiles, ["band"], "left"
    ).select(
        "country",
        "year",
        "actual",
        *(
            from_log_scale(log_forecast + F.coalesce(name, F.lit(0.0))).alias(name)
            for name in levels
        )
    )


def _rate_bucket(training: DataFrame) -> Column:
    """Return the bucket index of `previous_rate`. Zero rates get their own bucket; the rest are about equal in size."""
    rate = F.col("previous_rate")
    positive = training.filter(rate > 0)
    positive_count, min_rate, max_rate = training.agg(
        F.count_if(rate > 0), F.min(rate), F.max(rate)
    ).first()
    buckets = min(_BANDS, positive_count // _CASES_PER_BAND)
    edges = (
        positive.approxQuantile(
            "previous_rate", [i / buckets for i in range(1, buckets)], 0.001
        )
        if buckets > 1
        else []
    )
    edges = {
        edge for edge in [*edges, *([0.0] if min_rate == 0 else [])] if edge < max_rate
    }
    return F.size(
        F.filter(F.lit(sorted(edges)).cast("array<double>"), lambda edge: rate > edge)
    )


def improving_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that a country's death rate falls in each held-out year, using only earlier years."""
    cases = build_forecast_cases(Inputs(spark, input_dir))
    features = (*SIGNALS, "at_zero")
    derived_columns = {
        "improving": (F.col("actual") < F.col("previous_rate")).cast("long"),
        "at_zero": (F.col("previous_rate") == 0).cast("double"),
    }
    training = with_feature_vector(
        cases.training.withColumns(derived_columns), features
    )
    held_out = with_feature_vector(
        cases.held_out.withColumns(derived_columns), features
    )
    base_rate = training.agg(F.avg("improving")).first()[0]
    lake = Lake.at(spark, output_dir)
    parameters = {
        "first_held_out_year": cases.first_held_out_year,
        "ridge": _CLASSIFIER_L2_PENALTY,
    }
    if base_rate in (None, 0, 1):
        # The training set is empty or has a single class, so fall back to a constant probability.
        probability = 0.5 if base_rate is None else base_rate
        metrics = {"held_out_roc_area": None if held_out.isEmpty() else 0.5}
        save_model(
            lake,
            "improving",
            parameters,
            metrics,
            coefficients={"constant_probability": probability},
        )
        return held_out.select(
            "country", "year", "improving", F.lit(probability).alias("probability")
        )

    model = LogisticRegression(
        labelCol="improving", regParam=_CLASSIFIER_L2_PENALTY
    ).fit(training)
    scored = model.transform(held_out)
    auc = (
        None
        if scored.isEmpty()
        else BinaryClassificationEvaluator(labelCol="improving", numBins=0).evaluate(
            scored
        )
    )
    coefficients = dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True),
        intercept=model.intercept,
    )
    save_model(
        lake, "improving", parameters, {"held_out_roc_area": auc}, coefficients, model
    )
    return scored.select(
        "country",
        "year",
        "improving",
        vector_to_array("probability")[1].alias("probability"),
    )
