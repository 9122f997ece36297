"""Univariate baseline forecasts, used as benchmarks for the other models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.forecasting.cases import from_log_scale
from panelworks.operators.features import trailing_mean
from panelworks.operators.figures import collect_histories, with_calendar_lags
from panelworks.operators.lookups import with_region_unskewed
from panelworks.presets import DEATH_RATE, MALARIA
from panelworks.sources.tables import Inputs

_MIN_TREND_OBSERVATIONS = 3

# Holt's smoothing parameters: alpha weights the forecast error in the level, and beta the level change in the trend.
_LEVEL_SMOOTHING = 0.5
_TREND_SMOOTHING = 0.2

# Appending to an array copies it, so long series are smoothed in chunks of this many years.
_CHUNK_SIZE = 512


def baseline_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the last-value and trailing-mean death rate forecasts by region and year.

    `wape` is the sum of absolute errors divided by the sum of actual rates.
    """
    inputs = Inputs(spark, input_dir)
    methods = {
        "last_value": F.col("value_lag1"),
        "trailing_mean": trailing_mean("value", MALARIA.depth),
    }
    cases = with_calendar_lags(
        inputs.figures(DEATH_RATE), ["value"], MALARIA.depth
    ).dropna(subset="value_lag1")
    error = F.col("predicted") - F.col("value")
    return (
        with_region_unskewed(cases, inputs.table("places"))
        .withColumns(methods)
        .unpivot(["who_region", "year", "value"], list(methods), "method", "predicted")
        .groupBy("method", "who_region", "year")
        .agg(
            F.count("*").alias("cases"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.try_divide(F.sum(F.abs(error)), F.sum("value")).alias("wape"),
        )
    )


def linear_trend_forecast(
    spark: SparkSession, input_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast each series `horizon` years ahead with a linear trend fitted to ln(1 + value).

    `yearly_factor` is the trend's annual growth factor. A series needs at least three observations.
    """
    trend_fits = (
        Inputs(spark, input_dir)
        .figures()
        .withColumn("log_value", F.log1p("value"))
        .groupBy("measure", "country")
        .agg(
            F.count("*").alias("figures"),
            F.max("year").alias("last_year"),
            F.avg("year").alias("mean_year"),
            F.avg("log_value").alias("mean_log"),
            F.regr_slope("log_value", "year").alias("slope"),
        )
        .filter(F.col("figures") >= _MIN_TREND_OBSERVATIONS)
    )
    log_forecast = F.col("mean_log") + F.col("slope") * (
        F.col("forecast_year") - F.col("mean_year")
    )
    forecast_years = F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)
    return trend_fits.withColumn("forecast_year", F.explode(forecast_years)).select(
        "measure",
        "country",
        "forecast_year",
        "figures",
        F.exp("slope").alias("yearly_factor"),
        from_log_scale(log_forecast).alias("forecast"),
    )


def smoothed_trend_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply Holt's exponential smoothing to each country's death rate, forecasting one year ahead at every step."""

    def append_state(states: Column, observation: Column) -> Column:
        previous = F.try_element_at(states, F.lit(-1))
        year_gap = observation["year"] - previous["year"]
        level = _LEVEL_SMOOTHING * observation["value"] + (1 - _LEVEL_SMOOTHING) * (
            previous["level"] + year_gap * previous["trend"]
        )
        trend = (
            _TREND_SMOOTHING * (level - previous["level"]) / year_gap
            + (1 - _TREND_SMOOTHING) * previous["trend"]
        )
        state = F.struct(
            observation["year"].alias("year"),
            observation["value"].alias("rate"),
            F.coalesce(level, observation["value"]).alias("level"),
            F.coalesce(trend, F.lit(0.0)).alias("trend"),
        )
        return F.concat(states, F.array(state))

    def smooth_chunk(states: Column, start: Column) -> Column:
        initial_states = F.array(F.try_element_at(states, F.lit(-1)))
        chunk_states = F.aggregate(
            F.slice("history", start, _CHUNK_SIZE), initial_states, append_state
        )
        return F.concat(states, F.slice(chunk_states, 2, _CHUNK_SIZE))

    chunk_starts = F.sequence(F.lit(1), F.size("history"), F.lit(_CHUNK_SIZE))
    empty_states = F.array().cast(
        "array<struct<year: bigint, rate: double, level: double, trend: double>>"
    )
    return (
        collect_histories(Inputs(spark, input_dir).figures(DEATH_RATE))
        .select(
            "country", F.inline(F.aggregate(chunk_starts, empty_states, smooth_chunk))
        )
        .withColumn(
            "next_year_rate", F.greatest(F.col("level") + F.col("trend"), F.lit(0.0))
        )
    )
