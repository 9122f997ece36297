"""Per-country piecewise linear trends, with prediction intervals calibrated on a backtest pooled over all countries."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.forecasting.cases import from_log_scale
from panelworks.operators.columns import evaluate_once
from panelworks.operators.figures import collect_histories
from panelworks.operators.skew import lookup_join, repartition_by_keys
from panelworks.presets import DEATH_RATE
from panelworks.sources.tables import Inputs
from panelworks.storage.scratch import materialize

_MIN_SEGMENT_LENGTH = 5

# An oscillating trend only scores better once several changepoints are added, so search this many past the best fit.
_LOOK_AHEAD = 8

# BIC penalty per changepoint: one parameter for its slope, and two for its estimated location.
_PARAMS_PER_CHANGEPOINT = 3

# Both on the log scale: the distance from both neighbours that marks a unit error, and the noise floor of a fit.
_UNIT_ERROR_THRESHOLD = 1.5
_MIN_NOISE = 0.01

# Prior scale of a slope change. The noisier a series is relative to this, the more its slope changes are shrunk,
# since a short final segment would otherwise extrapolate noise.
_TYPICAL_SLOPE_CHANGE = 0.025

# AR(1) coefficient: the fraction of a year's residual that carries over to the next year.
_PERSISTENCE = 0.6

_TREND_SCHEMA = "struct<bend_years: array<bigint>, slopes: array<double>, level: double, offset: double, noise: double>"


def _changepoint_gains(
    time: np.ndarray,
    design: np.ndarray,
    residuals: np.ndarray,
    is_candidate: np.ndarray,
) -> np.ndarray:
    """Return the reduction in the residual sum of squares from adding a changepoint at each candidate.

    A changepoint at t adds the hinge column max(time - t, 0). Suffix sums give that column's dot
    products with the design matrix and the residuals, for all candidates in one pass.
    """
    columns = np.column_stack([design, residuals])
    suffix_sums, weighted_sums = (
        np.cumsum(terms[::-1], axis=0)[::-1]
        for terms in (columns, columns * time[:, None])
    )
    products = (weighted_sums - time[:, None] * suffix_sums)[is_candidate]
    dot_design = products[:, :-1]
    dot_residuals = products[:, -1]
    hinge_sq_norm = dot_design[:, 1] - time[is_candidate] * dot_design[:, 0]
    projection_sq_norm = (
        dot_design * np.linalg.solve(design.T @ design, dot_design.T).T
    ).sum(axis=1)
    return dot_residuals**2 / (hinge_sq_norm - projection_sq_norm)


def _fit_least_squares(
    time: np.ndarray, log_values: np.ndarray, changepoints: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and residuals of a piecewise linear fit with the given changepoint indices."""
    design = np.column_stack(
        [np.ones(len(time)), time, np.maximum(time[:, None] - time[changepoints], 0)]
    )
    return design, log_values - design @ np.linalg.solve(
        design.T @ design, design.T @ log_values
    )


def _find_changepoints(time: np.ndarray, log_values: np.ndarray) -> list[int]:
    """Select changepoint indices by the Bayesian information criterion (BIC).

    Forward selection greedily adds one knot (changepoint) at a time and relocates the earlier ones after each step.
    Backward elimination then drops a knot if BIC improves without it, once its neighbours have been relocated.
    """
    count = len(time)

    def bic(knots: list[int]) -> float:
        _, residuals = _fit_least_squares(time, log_values, knots)
        rss = residuals @ residuals + count * _MIN_NOISE**2
        return count * math.log(rss) + _PARAMS_PER_CHANGEPOINT * len(knots) * math.log(
            count
        )

    def add_best_knot(knots: list[int]) -> list[int] | None:
        is_candidate = (np.arange(count) >= _MIN_SEGMENT_LENGTH) & (
            np.arange(count) < count - _MIN_SEGMENT_LENGTH
        )
        for knot in knots:
            is_candidate[
                knot - _MIN_SEGMENT_LENGTH + 1 : knot + _MIN_SEGMENT_LENGTH
            ] = False
        if not is_candidate.any():
            return None
        gains = _changepoint_gains(
            time, *_fit_least_squares(time, log_values, knots), is_candidate
        )
        return sorted([*knots, int(np.flatnonzero(is_candidate)[gains.argmax()])])

    def remove_knot(knots: list[int], removed: int) -> list[int]:
        return [knot for knot in knots if knot != removed]

    def relocate_knots(knots: list[int], movable: list[int]) -> list[int]:
        for knot in movable:
            knots = add_best_knot(remove_knot(knots, knot))
        return knots

    def prune_knot(knots: list[int], i: int) -> list[int]:
        return relocate_knots(
            remove_knot(knots, knots[i]),
            remove_knot(knots[max(i - 1, 0) : i + 2], knots[i]),
        )

    best = knots = []
    while len(knots) < len(best) + _LOOK_AHEAD and (extended := add_best_knot(knots)):
        knots = relocate_knots(extended, knots)
        best = min(best, knots, key=bic)
    while (
        best
        and (
            pruned := min(
                best, *(prune_knot(best, i) for i in range(len(best))), key=bic
            )
        )
        != best
    ):
        best = pruned
    return best


def fit_piecewise_linear(years: np.ndarray, log_values: np.ndarray) -> dict:
    """Fit a continuous piecewise linear trend and return its changepoints, slopes, last-year `level` and `noise`.

    Unit errors are excluded as outliers, and `offset` is the residual of the last remaining observation. One or two
    observations cannot separate a slope from noise, so they get a flat trend.
    """
    last_year = years[-1]
    if len(log_values) > 2:
        rolling_median = np.pad(
            np.median([log_values[:-2], log_values[1:-1], log_values[2:]], axis=0),
            1,
            mode="edge",
        )
        if (
            is_inlier := np.abs(log_values - rolling_median) < _UNIT_ERROR_THRESHOLD
        ).any():
            years = years[is_inlier]
            log_values = log_values[is_inlier]
    count = len(years)
    time = (years - last_year).astype(float)
    if count <= 2:
        slopes = np.zeros(1)
        level = log_values.mean()
        noise = math.hypot(np.ptp(log_values) / math.sqrt(2), _MIN_NOISE)
        return {
            "bend_years": years[:0],
            "slopes": slopes,
            "level": level,
            "offset": log_values[-1] - level,
            "noise": noise,
        }
    changepoints = _find_changepoints(time, log_values)
    design, residuals = _fit_least_squares(time, log_values, changepoints)
    ridge = np.diag(
        [0, 0, *(residuals.var() / _TYPICAL_SLOPE_CHANGE**2 for _ in changepoints)]
    )
    coefficients = np.linalg.solve(design.T @ design + ridge, design.T @ log_values)
    residuals = log_values - design @ coefficients
    return {
        "bend_years": years[changepoints],
        "slopes": np.cumsum(coefficients[1:]),
        "level": coefficients[0] - time[changepoints] @ coefficients[2:],
        "offset": residuals[-1],
        "noise": math.sqrt(
            residuals @ residuals / (count - len(coefficients)) + _MIN_NOISE**2
        ),
    }


def _fit_trends(years: pd.Series, values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [
            fit_piecewise_linear(x, np.log1p(y))
            for x, y in zip(years, values, strict=True)
        ]
    )


def _fit_full_and_backtest(series: DataFrame, horizon: int) -> DataFrame:
    """Return each series' `trend` and `last_year` twice: for all years, and with the last `horizon` years held out."""
    holdout_years = F.when(F.col("is_trial"), horizon).otherwise(0)
    splits = series.withColumn("end", F.array_max("history.year")).withColumn(
        "is_trial", F.explode(F.lit([False, True]))
    )
    return (
        evaluate_once(
            splits,
            known=F.filter(
                "history", lambda point: point["year"] <= F.col("end") - holdout_years
            ),
        )
        .where(F.size("known") > 0)
        .withColumn(
            "trend",
            F.pandas_udf(_fit_trends, _TREND_SCHEMA)("known.year", "known.value"),
        )
        .select(
            "country",
            "history",
            "is_trial",
            "trend",
            F.array_max("known.year").alias("last_year"),
        )
    )


def changepoint_forecast(
    spark: SparkSession, input_dir: str, horizon: int = 3, coverage: float = 0.8
) -> DataFrame:
    """Forecast each country's death rate, with a prediction interval, from a piecewise linear trend.

    `yearly_factors` holds the annual growth factor of each segment delimited by `bend_years`. Intervals are calibrated
    by backtesting every series on its last years: the `coverage` quantile of the pooled errors, in units of each fit's
    noise, sets the width. Without backtest data the bounds are null. A single observation is enough for a forecast.
    """
    series = collect_histories(
        repartition_by_keys(Inputs(spark, input_dir).figures(DEATH_RATE), "country")
    )
    fits = materialize(_fit_full_and_backtest(series, horizon))

    log_trend = F.col("trend.level") + F.element_at("trend.slopes", -1) * F.col(
        "years_ahead"
    )
    log_forecast = log_trend + F.col("trend.offset") * F.pow(
        _PERSISTENCE, "years_ahead"
    )
    scaled_error = F.abs(
        F.log1p("value") - F.greatest(log_forecast, F.lit(0.0))
    ) / F.col("trend.noise")
    widths = (
        fits.where("is_trial")
        .select("trend", "last_year", F.inline("history"))
        .withColumn("years_ahead", F.col("year") - F.col("last_year"))
        .where(F.col("years_ahead").between(1, horizon))
        .groupBy("years_ahead")
        .agg(F.percentile_approx(scaled_error, coverage).alias("width"))
    )
    forecasts = fits.where(~F.col("is_trial")).withColumn(
        "years_ahead", F.explode(F.lit(list(range(1, horizon + 1))))
    )
    margin = F.col("width") * F.col("trend.noise")
    return lookup_join(forecasts, widths, ["years_ahead"], "left").select(
        "country",
        (F.col("last_year") + F.col("years_ahead")).alias("forecast_year"),
        "trend.bend_years",
        F.transform("trend.slopes", lambda slope: F.exp(slope)).alias("yearly_factors"),
        from_log_scale(log_forecast - margin).alias("lower_bound"),
        from_log_scale(log_forecast).alias("forecast"),
        from_log_scale(log_forecast + margin).alias("upper_bound"),
    )
