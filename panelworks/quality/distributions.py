"""Feature distribution profiling and drift detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.numbers import is_finite
from panelworks.operators.features import get_feature_types, build_panel_features
from panelworks.operators.figures import filter_usable_values
from panelworks.operators.ordered import with_running_totals
from panelworks.operators.skew import lookup_join
from panelworks.sources.tables import Inputs

_NUM_BINS = 10
_RECENT_YEARS = 3


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per numeric column with null, infinite and finite counts and statistics of its finite values."""

    def profile_column(name: str) -> Column:
        finite_value = F.when(is_finite(name), F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_count"),
            (F.count(name) - F.count(finite_value)).alias("infinite_count"),
            F.count(finite_value).alias("finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            F.stddev_samp(finite_value).alias("stddev_value"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def gold_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the null, infinite and finite counts, range, mean and standard deviation of each numeric feature."""
    double_columns = [
        name for name, dtype in get_feature_types().items() if dtype == "double"
    ]
    return profile_columns(
        build_panel_features(Inputs(spark, input_dir).series()), double_columns
    )


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each measure's last three years against the exact deciles of its earlier (reference) years.

    A measure's `stability_term` values sum to its population stability index (PSI). A high PSI indicates data
    drift that may affect a model trained on the reference years.
    """
    inputs = Inputs(spark, input_dir)
    last_years = (
        filter_usable_values(inputs.series())
        .groupBy("measure")
        .agg(F.max("year").alias("last_year"))
    )
    is_recent = F.col("year") > F.col("last_year") - _RECENT_YEARS
    value_counts = (
        lookup_join(inputs.figures(), last_years, ["measure"])
        .groupBy("measure", "value")
        .agg(
            F.count_if(~is_recent).alias("earlier"),
            F.count_if(is_recent).alias("recent"),
        )
    )
    # A value exceeds decile k iff it exceeds at least k/10 of the reference values, so rank alone determines its bin.
    deciles_below = F.least(
        F.expr(f"{_NUM_BINS} * earlier_before div earlier_total"), F.lit(_NUM_BINS - 1)
    )
    populated_bins = (
        with_running_totals(value_counts, ["measure"], ["value"], ["earlier"])
        .filter(F.col("earlier_total") > 0)
        .groupBy("measure", (deciles_below + 1).cast("int").alias("filled_bin"))
        .agg(
            F.max(F.when(F.col("earlier") > 0, F.col("value"))).alias("top"),
            F.sum("earlier").alias("earlier"),
            F.sum("recent").alias("recent"),
        )
    )

    # Ties can leave any bin but the first empty. Generate rows for empty bins from the preceding populated bin.
    measure_window = Window.partitionBy("measure")
    bin_window = measure_window.orderBy("filled_bin")
    reference_share, recent_share = (
        F.try_divide(name, F.sum(name).over(measure_window))
        for name in ("earlier", "recent")
    )
    is_populated = F.col("bin") == F.col("filled_bin")
    return (
        populated_bins.withColumns(
            {
                "last_bin": F.lead("filled_bin", default=_NUM_BINS + 1).over(bin_window)
                - 1,
                "edge": F.max("top").over(bin_window),
                "term": (recent_share - reference_share)
                * F.ln(F.try_divide(recent_share, reference_share)),
            }
        )
        .withColumn("bin", F.explode(F.sequence("filled_bin", "last_bin")))
        .select(
            "measure",
            "bin",
            F.when(F.col("bin") < _NUM_BINS, F.col("edge")).alias("upper_edge"),
            F.when(is_populated, F.col("earlier"))
            .otherwise(0)
            .alias("reference_count"),
            F.when(is_populated, F.col("recent")).otherwise(0).alias("recent_count"),
            F.when(is_populated, F.col("term")).alias("stability_term"),
        )
    )
