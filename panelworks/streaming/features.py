"""Incremental feature updates from a stream of typed observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.features import with_trends
from panelworks.operators.ordered import with_window_lags
from panelworks.presets import DEATH_RATE, MALARIA
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    merge_with_stored,
    run_stream,
)

RATE_FEATURES = TableSpec(
    "live/rate_features",
    """country string, year bigint, rate double, rate_lag1 double, rate_lag2 double, rate_lag3 double,
    rate_rolling3 double, rate_yoy_pct double, improving bigint""",
    key=("country",),
    published=True,
    sort_by=("country", "year"),
)


def stream_rate_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain death rate features from observations that may arrive out of order.

    A late or restated year affects subsequent rows, so each batch recomputes the features of its countries.
    """
    lake = Lake.at(spark, output_dir)
    table = lake.table(RATE_FEATURES)

    def get_max_rates(rates: DataFrame) -> DataFrame:
        return rates.groupBy("country", "year").agg(F.max("rate").alias("rate"))

    def recompute_features(batch: DataFrame, _: int) -> None:
        rates = merge_with_stored(batch, table, get_max_rates)
        lagged = with_window_lags(rates, ["country"], ["year"], ["rate"], MALARIA.depth)
        table.upsert(with_trends(lagged, ["rate"], "rate", MALARIA.depth))

    series = Inputs(spark, input_dir).stream("death_rate_series", pace.files_per_batch)
    non_null_rates = series.withColumnRenamed(DEATH_RATE, "rate").dropna(subset="rate")
    run_stream(
        non_null_rates, "append", recompute_features, lake, "rate_features", pace
    )
    return table.read()
