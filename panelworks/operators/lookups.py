"""Look up place attributes by exact name match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.skew import lookup_join
from panelworks.presets import OTHER_REGION


def with_region(
    df: DataFrame,
    places_df: DataFrame,
    entity_col: str = "country",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add `who_region`, defaulting to 'OTHER' for places that are unknown or have no region."""
    joined_df = lookup_join(
        df, places_df.select(entity_col, "who_region"), [entity_col], "left", sized_by
    )
    return joined_df.fillna({"who_region": OTHER_REGION})


def with_region_unskewed(
    df: DataFrame, places_df: DataFrame, entity_col: str = "country"
) -> DataFrame:
    """Like `with_region`, for data without hot keys, such as yearly values. Reuses partitioning by `entity_col`."""
    return df.join(
        places_df.select(entity_col, "who_region"), entity_col, "left"
    ).fillna({"who_region": OTHER_REGION})


def flag_aggregates(
    df: DataFrame, aggregate_names_df: DataFrame, entity_col: str = "country"
) -> DataFrame:
    """Add `is_aggregate_region`, true for names such as World that represent a group of countries."""
    flags_df = aggregate_names_df.select(
        entity_col, F.lit(True).alias("is_aggregate_region")
    )
    return lookup_join(df, flags_df, [entity_col], "left").fillna(
        {"is_aggregate_region": False}
    )


def exclude_aggregates(df: DataFrame, aggregate_names_df: DataFrame) -> DataFrame:
    return lookup_join(df, aggregate_names_df, ["country"], "left_anti")


def get_reporting_places(
    places_df: DataFrame, aggregate_names_df: DataFrame
) -> DataFrame:
    """Return the non-aggregate places, filling null `admin_level` and `who_region` values with defaults."""
    attributes_df = places_df.select("country", "admin_level", "who_region")
    return exclude_aggregates(attributes_df, aggregate_names_df).fillna(
        {"admin_level": "unknown", "who_region": OTHER_REGION}
    )
