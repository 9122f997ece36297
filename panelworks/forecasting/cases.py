"""Training and test sets for models that forecast the death rate one year ahead."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.operators.figures import (
    filter_usable_values,
    pivot_yearly_values,
    with_calendar_lags,
)
from panelworks.presets import DEATH_RATE, DEATHS, INCIDENCE, MALARIA
from panelworks.sources.tables import Inputs
from panelworks.storage.scratch import materialize

HOLDOUT_YEARS = 3

# Input features for the linear models. All are 0 after a year with no deaths, so a zero rate forecasts zero.
SIGNALS = (
    "level",
    "slip",
    "rate_step1",
    "rate_step2",
    "incidence_step1",
    "incidence_step2",
    "deaths_step1",
)

# A year-over-year change this large on the log scale is treated as a reporting error rather than a trend.
_OUTLIER_STEP_THRESHOLD = 1.0
# A log rate this far above the preceding ones is treated as a unit error, expected to revert the next year.
_UNIT_ERROR_THRESHOLD = 2.0


@dataclass(frozen=True)
class TrainTestSplit:
    """Country-years with both a current rate (`actual`) and a prior-year rate (`previous_rate`), split by year.

    `change` is the difference between the two on the log scale. All other columns are derived from earlier years.
    """

    training: DataFrame
    held_out: DataFrame
    first_held_out_year: int | None


def build_forecast_cases(inputs: Inputs) -> TrainTestSplit:
    """Build the train/test split from the archived series, holding out the last three calendar years."""

    def lagged_log(measure: str, lag: int) -> Column:
        return F.log1p(f"{measure}_lag{lag}")

    previous_log = lagged_log(DEATH_RATE, 1)
    # Sensitivity of ln(1 + rate) to a proportional change in the rate: 0 at zero, approaching 1 at high rates.
    level = -F.expm1(-previous_log)
    excess = previous_log - F.least(
        lagged_log(DEATH_RATE, 2), lagged_log(DEATH_RATE, 3)
    )

    def scaled_log_diff(measure: str, lag: int) -> Column:
        log_diff = lagged_log(measure, lag) - lagged_log(measure, lag + 1)
        return F.when(
            F.abs(log_diff) < _OUTLIER_STEP_THRESHOLD, level * log_diff
        ).otherwise(0.0)

    cases = materialize(
        with_calendar_lags(
            pivot_yearly_values(inputs.series(), MALARIA.measures),
            MALARIA.measures,
            depth=3,
        )
        .withColumn("previous_rate", F.col(f"{DEATH_RATE}_lag1"))
        .dropna(subset=[DEATH_RATE, "previous_rate"])
        .select(
            "country",
            "year",
            F.col(DEATH_RATE).alias("actual"),
            "previous_rate",
            previous_log.alias("previous_log"),
            (F.log1p(DEATH_RATE) - previous_log).alias("change"),
            level.alias("level"),
            F.when(excess > _UNIT_ERROR_THRESHOLD, excess).otherwise(0.0).alias("slip"),
            scaled_log_diff(DEATH_RATE, 1).alias("rate_step1"),
            scaled_log_diff(DEATH_RATE, 2).alias("rate_step2"),
            scaled_log_diff(INCIDENCE, 1).alias("incidence_step1"),
            scaled_log_diff(INCIDENCE, 2).alias("incidence_step2"),
            scaled_log_diff(DEATHS, 1).alias("deaths_step1"),
        )
    )
    cutoff_year = (
        filter_usable_values(inputs.series(DEATH_RATE))
        .agg(F.max("year") - HOLDOUT_YEARS + 1)
        .first()[0]
    )
    return TrainTestSplit(
        cases.filter(F.col("year") < F.lit(cutoff_year)),
        cases.filter(F.col("year") >= F.lit(cutoff_year)),
        cutoff_year,
    )


def with_feature_vector(
    cases: DataFrame, feature_columns: tuple[str, ...]
) -> DataFrame:
    """Assemble `feature_columns` into the `features` vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(cases)


def from_log_scale(log_value: Column) -> Column:
    """Convert a forecast from ln(1 + value) back to the original scale, clipping negative values to zero."""
    return F.when(log_value < 0, 0.0).otherwise(F.expm1(log_value))
