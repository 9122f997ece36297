"""Indicator statistics by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.numbers import is_finite
from panelworks.operators.figures import pivot_yearly_values, with_calendar_lags
from panelworks.operators.lookups import with_region, with_region_unskewed
from panelworks.operators.ordered import lag_column_names
from panelworks.presets import DEATH_RATE, MALARIA
from panelworks.sources.tables import Inputs

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_rate_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the approximate 10th, 50th, 90th and 99th percentiles of each measure by region and year."""
    inputs = Inputs(spark, input_dir)
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_region(inputs.series().filter(is_finite("value")), inputs.table("places"))
        .groupBy("measure", "who_region", "year")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def lag_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate the death rate with each measure lagged by one to three years, to identify informative lags.

    Correlations are computed per region on log1p-transformed values, so that a few large places do not dominate.
    """
    inputs = Inputs(spark, input_dir)
    log_values = pivot_yearly_values(inputs.series(), MALARIA.measures).withColumns(
        {m: F.log1p(m) for m in MALARIA.measures}
    )
    lag_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(lag_years).alias("lag_years"),
            F.col(name).alias("earlier"),
        )
        for measure in MALARIA.measures
        for lag_years, name in enumerate(
            lag_column_names(measure, MALARIA.depth), start=1
        )
    )
    observations = (
        with_calendar_lags(log_values, MALARIA.measures, MALARIA.depth)
        .select(
            "country",
            F.col(DEATH_RATE).alias("rate"),
            F.array(*lag_structs).alias("lags"),
        )
        .dropna(subset="rate")
    )
    both_have_variance = (F.min("rate") < F.max("rate")) & (
        F.min("earlier") < F.max("earlier")
    )
    # Spark's `corr` raises an error on a constant column.
    correlation = F.try_divide(
        F.covar_pop("rate", "earlier"), F.stddev_pop("rate") * F.stddev_pop("earlier")
    )
    return (
        with_region_unskewed(observations, inputs.table("places"))
        .select("who_region", "rate", F.inline("lags"))
        .dropna(subset="earlier")
        .groupBy("who_region", "measure", "lag_years")
        .agg(
            F.count("*").alias("pairs"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
    )
