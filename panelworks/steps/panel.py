"""Steps that build the feature table from the three series tables. Spark prunes features that a step does not select."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.operators.features import build_panel_features, with_normalized
from panelworks.operators.lookups import with_region
from panelworks.operators.ordered import lag_column_names
from panelworks.operators.panel import outer_join_measures
from panelworks.presets import MALARIA
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec

_KEY = ["country", "year"]

PANEL = TableSpec(
    "gold/panel",
    ", ".join(
        [
            "country string, year bigint",
            *(f"{measure} double" for measure in MALARIA.measures),
        ]
    ),
    published=True,
)


def panel_outer_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full outer join the three series tables on country and year. Duplicate keys fan out, and NaN becomes null."""
    return outer_join_measures(
        Inputs(spark, input_dir).series(), _KEY, MALARIA.measures
    )


def sort_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort the joined panel in the order used to compute lags: by country, year and then the measures."""
    return panel_outer_join(spark, input_dir).orderBy(*_KEY, *MALARIA.measures)


def parquet_overwrite_sink(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the panel table with the sorted panel, without features, and read it back."""
    return Lake.at(spark, output_dir).table(PANEL).replace(sort_panel(spark, input_dir))


def region_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the region to each series row, defaulting to 'OTHER' for unknown names."""
    inputs = Inputs(spark, input_dir)
    return with_region(inputs.series(), inputs.table("places")).select(
        "measure", *_KEY, "value", "who_region"
    )


def minmax_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Min-max scale each row's year to [0, 1], using the year range across all series tables."""
    series = Inputs(spark, input_dir).series()
    return with_normalized(series, "year", series)


def _select_features(
    spark: SparkSession, input_dir: str, feature_names: list[str]
) -> DataFrame:
    return build_panel_features(Inputs(spark, input_dir).series()).select(
        *_KEY, *MALARIA.measures, *feature_names
    )


def lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the measures lagged by one, two and three rows to the panel."""
    return _select_features(
        spark,
        input_dir,
        [name for m in MALARIA.lagged for name in lag_column_names(m, MALARIA.depth)],
    )


def trailing_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the rolling means of death rate and deaths over the three preceding rows to the panel."""
    return _select_features(
        spark,
        input_dir,
        [f"{measure}_rolling{MALARIA.depth}" for measure in MALARIA.trended],
    )


def pct_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the percent change in death rate and deaths relative to the previous panel row."""
    return _select_features(
        spark, input_dir, [f"{measure}_yoy_pct" for measure in MALARIA.trended]
    )


def improving_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag panel rows whose death rate is lower than in the previous row."""
    return _select_features(spark, input_dir, ["improving"])
