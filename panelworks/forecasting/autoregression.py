"""Pooled least-squares autoregressive models of the log death rate.

A single aggregation computes the means and covariances of all cases, from which the normal equations are solved.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.forecasting.registry import load_model, save_model
from panelworks.operators.figures import build_recent_trajectories, with_calendar_lags
from panelworks.operators.ordered import lag_column_names
from panelworks.presets import DEATH_RATE
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize

logger = logging.getLogger(__name__)

MAX_LAGS = 3
TEST_YEARS = 3
HORIZON = 3

_MODEL_NAME = "autoregression"
_LAG_COLUMNS = lag_column_names("log_rate", MAX_LAGS)

# Lags are treated as numerically collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11

MODEL_CANDIDATES = TableSpec(
    "models/autoregression_candidates",
    """lag_count int, test_year bigint, train_cases bigint, test_cases bigint,
    rmse double, mean_rmse double, chosen boolean, coefficients array<double>""",
)

FORECASTS = TableSpec(
    "gold/forecasts",
    "country string, forecast_year bigint, forecast double, training_cases bigint",
)


@dataclass(frozen=True)
class Moments:
    """The count, means and covariances of the log rate (index 0) and its lags over a set of cases."""

    cases: int
    means: np.ndarray
    covariances: np.ndarray

    def solve(self, lag_count: int) -> list[float] | None:
        """Return the intercept and the weights of the first `lag_count` lags, or None if the fit is not unique."""
        lag_slice = slice(1, lag_count + 1)
        lag_covariances = self.covariances[lag_slice, lag_slice]
        std_devs = np.sqrt(np.diag(lag_covariances))
        if self.cases <= lag_count or not np.all(
            std_devs > _COLLINEARITY_TOLERANCE * np.abs(self.means[lag_slice])
        ):
            return None
        if (
            np.linalg.eigvalsh(lag_covariances / np.outer(std_devs, std_devs))[0]
            < _COLLINEARITY_TOLERANCE
        ):
            return None
        weights = np.linalg.solve(lag_covariances, self.covariances[lag_slice, 0])
        return [
            float(self.means[0] - weights @ self.means[lag_slice]),
            *weights.tolist(),
        ]


def compute_moments(cases: DataFrame) -> Moments:
    column_names = ["log_rate", *_LAG_COLUMNS]
    covariances = F.array(
        *(
            F.array(*(F.covar_pop(left, right) for right in column_names))
            for left in column_names
        )
    )
    count, means, covariance_matrix = cases.agg(
        F.count("*"), F.array(*map(F.avg, column_names)), covariances
    ).first()
    return Moments(
        count, np.array(means, dtype=float), np.array(covariance_matrix, dtype=float)
    )


def build_lagged_cases(inputs: Inputs) -> DataFrame:
    """Return `year`, `log_rate` and its lags for every country-year where none of them is missing."""
    log_rates = inputs.figures(DEATH_RATE).withColumn("log_rate", F.log1p("value"))
    return (
        with_calendar_lags(log_rates, ["log_rate"], MAX_LAGS)
        .select("year", "log_rate", *_LAG_COLUMNS)
        .dropna()
    )


def _predict(coefficients: list[float], lags: list[Column]) -> Column:
    intercept, *weights = coefficients
    return sum(
        (weight * lag for weight, lag in zip(weights, lags, strict=False)),
        F.lit(intercept),
    )


def _evaluate_candidate(
    train_moments: Moments, lag_count: int, test_year: int
) -> Column:
    """Build an aggregate expression over all cases with one candidate's coefficients and its RMSE in `test_year`."""
    coefficients = train_moments.solve(lag_count)
    prediction = (
        _predict(coefficients, [F.col(name) for name in _LAG_COLUMNS])
        if coefficients
        else F.lit(None)
    )
    is_test_year = F.col("year") == test_year
    return F.struct(
        F.lit(lag_count).alias("lag_count"),
        F.lit(test_year).cast("long").alias("test_year"),
        F.lit(train_moments.cases).cast("long").alias("train_cases"),
        F.count_if(is_test_year).alias("test_cases"),
        F.sqrt(
            F.avg(F.when(is_test_year, (F.col("log_rate") - prediction) ** 2))
        ).alias("rmse"),
        F.lit(coefficients).cast("array<double>").alias("coefficients"),
    )


def forecast_model_selection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare pooled models with one, two and three lags using walk-forward validation on the last three years.

    Each model is fitted on the years before its test year. The lag count with the lowest mean RMSE is marked `chosen`.
    """
    cases = materialize(build_lagged_cases(Inputs(spark, input_dir)))
    trials = []
    for (test_year,) in (
        cases.select("year").distinct().orderBy(F.desc("year")).take(TEST_YEARS)
    ):
        train_moments = compute_moments(cases.filter(F.col("year") < test_year))
        trials += [
            _evaluate_candidate(train_moments, lag_count, test_year)
            for lag_count in range(1, MAX_LAGS + 1)
        ]

    table = Lake.at(spark, output_dir).table(MODEL_CANDIDATES)
    if not trials:
        return table.replace(table.no_rows()).drop("coefficients")
    scores = materialize(
        cases.agg(F.array(*trials).alias("trials"))
        .select(F.inline("trials"))
        .withColumn("mean_rmse", F.avg("rmse").over(Window.partitionBy("lag_count")))
    )
    best_lag_count = (
        scores.dropna(subset="mean_rmse")
        .agg(F.min_by("lag_count", F.struct("mean_rmse", "lag_count")))
        .scalar()
    )
    return table.replace(
        scores.withColumn("chosen", F.col("lag_count").eqNullSafe(best_lag_count))
    ).drop("coefficients")


def train_autoregression(inputs: Inputs, lake: Lake) -> bool:
    """Fit the model with all lags and save a new version. Return False without saving if the fit is not unique."""
    train_moments = compute_moments(build_lagged_cases(inputs))
    coefficients = train_moments.solve(MAX_LAGS)
    if coefficients is None:
        logger.warning("The %d cases do not determine a model", train_moments.cases)
        return False
    residual_variance = (
        train_moments.covariances[0, 0]
        - train_moments.covariances[0, 1:] @ coefficients[1:]
    )
    save_model(
        lake,
        _MODEL_NAME,
        parameters={"lag_count": MAX_LAGS, "training_cases": train_moments.cases},
        metrics={"training_rmse": math.sqrt(max(residual_variance, 0.0))},
        coefficients=dict(zip(["intercept", *_LAG_COLUMNS], coefficients, strict=True)),
    )
    return True


def score_autoregression(inputs: Inputs, lake: Lake) -> DataFrame:
    """Forecast with the latest saved model for every country that has observations for the last three years."""
    model = load_model(lake, _MODEL_NAME)
    coefficients = [model.coefficients[name] for name in ("intercept", *_LAG_COLUMNS)]
    log_rates_desc = [F.col("trajectory")[index] for index in reversed(range(MAX_LAGS))]
    for _ in range(HORIZON):
        log_rates_desc.insert(
            0, F.greatest(_predict(coefficients, log_rates_desc), F.lit(0.0))
        )
    log_forecasts = F.array(*reversed(log_rates_desc[:HORIZON]))
    return (
        build_recent_trajectories(inputs.series(DEATH_RATE), MAX_LAGS)
        .select(
            "country",
            "last_year",
            F.posexplode(log_forecasts).alias("index", "log_rate"),
        )
        .select(
            "country",
            (F.col("last_year") + F.col("index") + 1).alias("forecast_year"),
            F.expm1("log_rate").alias("forecast"),
            F.lit(int(model.parameters["training_cases"]))
            .cast("long")
            .alias("training_cases"),
        )
    )


def forecast_batch_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a new version of the pooled autoregressive model, then publish its three-year forecasts.

    Forecasts are recursive: each year is an input to the next. If there is no unique fit, the table is left empty.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake.at(spark, output_dir)
    table = lake.table(FORECASTS)
    is_trained = train_autoregression(inputs, lake)
    return table.replace(
        score_autoregression(inputs, lake) if is_trained else table.no_rows()
    )
