"""Features with calendar-year offsets, which gaps and duplicate keys cannot misalign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.features import trend_columns
from panelworks.operators.figures import SERIES_KEY, year_window, with_calendar_lags
from panelworks.presets import MALARIA
from panelworks.sources.tables import Inputs

# Fill gaps in buckets of this many years so that an outlier year cannot produce a huge array.
_YEARS_PER_BUCKET = 10_000


def calendar_lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add lags, a trailing mean and a percent change using offsets of one to three calendar years.

    A lag is null if that year has no observation.
    """
    lagged = with_calendar_lags(
        Inputs(spark, input_dir).figures(), ["value"], MALARIA.depth, SERIES_KEY
    )
    return lagged.withColumns(trend_columns("value", MALARIA.depth))


def gap_interpolation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill the missing years within each series, for models that need one value per year.

    `carried_value` is forward-filled, and `interpolated_value` is linearly interpolated between observations.
    """
    value = F.col("value")
    years_elapsed = F.col("years_since_report")
    span = F.col("span")
    bucket_start = F.col("stretch")
    interpolated = value + (F.col("next_value") - value) * years_elapsed / span
    return (
        Inputs(spark, input_dir)
        .figures()
        .withColumns(
            {
                "span": F.coalesce(
                    F.lead("year").over(year_window(SERIES_KEY)) - F.col("year"),
                    F.lit(1),
                ),
                "next_value": F.lead("value").over(year_window(SERIES_KEY)),
            }
        )
        .withColumn(
            "stretch",
            F.explode(F.sequence(F.lit(0), span - 1, F.lit(_YEARS_PER_BUCKET))),
        )
        .withColumn(
            "years_since_report",
            F.explode(
                F.sequence(
                    bucket_start, F.least(bucket_start + _YEARS_PER_BUCKET, span) - 1
                )
            ),
        )
        .select(
            "measure",
            "country",
            (F.col("year") + years_elapsed).alias("year"),
            years_elapsed,
            value.alias("carried_value"),
            F.when(years_elapsed == 0, value)
            .otherwise(interpolated)
            .alias("interpolated_value"),
        )
    )
