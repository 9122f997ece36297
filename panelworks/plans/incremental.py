"""Jobs that incrementally update stored tables from the latest snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.numbers import min_max_scale
from panelworks.operators.features import build_features
from panelworks.operators.lookups import flag_aggregates, with_region_unskewed
from panelworks.operators.pruning import selective_join
from panelworks.operators.skew import lookup_join
from panelworks.operators.snapshots import get_current_panel_records
from panelworks.plans.gold import FEATURES, publish_features
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, Table, TableSpec
from panelworks.storage.scratch import materialize

_SERIES_KEY = ["measure", "country", "year"]
_SERIES_SCHEMA = "measure string, country string, year bigint, value double"

# When changed countries account for more than this fraction of rows, a full rebuild is cheaper than a patch.
_FULL_REBUILD_THRESHOLD = 0.9

MERGED_SERIES = TableSpec(
    "silver/series", f"{_SERIES_SCHEMA}, previous_value double, action string"
)

# Fingerprints of the inputs last used to build each country's features, labelled with the feature table version.
COUNTRY_FINGERPRINTS = TableSpec(
    "gold/country_fingerprints",
    """country string, rows bigint, first_year bigint, last_year bigint, checksums array<decimal(38, 0)>,
    who_region string, is_aggregate_region boolean""",
)


def merge_series(table: Table, records: DataFrame) -> DataFrame:
    """Upsert the latest typed record for each key into the stored series and return the result."""
    latest_value = F.max_by(
        "value", F.struct("snapshot_id", "dataset_name", "record_no")
    )
    source = records.groupBy(*_SERIES_KEY).agg(latest_value.alias("new_value"))
    target = table.read().select(*_SERIES_KEY, F.col("value").alias("previous_value"))
    new = F.col("new_value")
    previous = F.col("previous_value")
    action = (
        F.when(previous.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new == previous, "unchanged")
        .otherwise("updated")
    )
    merged = target.join(source, _SERIES_KEY, "full").withColumns(
        {"value": F.coalesce(new, previous), "action": action}
    )
    return table.replace(merged)


def silver_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert current feed values into a long-format series, retaining years the feeds no longer publish.

    The first run seeds the series from the archives. `action` records the result of the latest merge for each key:
    'inserted', 'updated', 'unchanged', or 'kept' if the key is absent from every feed.
    """
    inputs = Inputs(spark, input_dir)
    table = Lake.at(spark, output_dir).table(MERGED_SERIES)
    if table.last_version() is None:
        archived_series = inputs.series().filter(
            F.isnotnull("value") & ~F.isnan("value")
        )
        seed = archived_series.groupBy(*_SERIES_KEY).agg(F.max("value").alias("value"))
        table.replace(
            seed.withColumns(
                {
                    "previous_value": F.lit(None).cast("double"),
                    "action": F.lit("inserted"),
                }
            )
        )
    return merge_series(
        table,
        get_current_panel_records(
            inputs.table("bronze_records"), inputs.table("feeds")
        ),
    )


def compute_country_fingerprints(series: DataFrame, inputs: Inputs) -> DataFrame:
    """Return one fingerprint per country to detect changes in its rows (including duplicates) or lookup entries."""
    # Summing makes the checksum independent of row order, and two seeds give 128 bits.
    hashes = (
        F.xxhash64(F.lit(seed), "measure", "year", "value").cast("decimal(28, 0)")
        for seed in (1, 2)
    )
    summaries = series.groupBy("country").agg(
        F.count("*").alias("rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.array(*map(F.sum, hashes)).alias("checksums"),
    )
    return flag_aggregates(
        with_region_unskewed(summaries, inputs.table("places")),
        inputs.table("aggregate_names"),
    )


def refresh_features(series: DataFrame, inputs: Inputs, lake: Lake) -> DataFrame:
    """Incrementally refresh the stored feature table from `series` and return the changed countries.

    Only those countries' rows are shuffled, and only the files containing them are rewritten. Falls back to a full
    rebuild if most of the table changed or the fingerprints are missing or stale: on the first run, after a failure
    between the two writes below, or after another job overwrote the table.
    """
    feature_table = lake.table(FEATURES)
    fingerprint_table = lake.table(COUNTRY_FINGERPRINTS)
    series = series.select(*_SERIES_KEY, "value")
    new_df = materialize(compute_country_fingerprints(series, inputs))
    old_df = (
        fingerprint_table.read()
        if _fingerprints_in_sync(lake)
        else fingerprint_table.no_rows()
    )
    old_state, new_state = (
        df.select("country", F.struct(*old_df.columns).alias(name))
        for df, name in ((old_df, "old"), (new_df, "new"))
    )
    is_changed = ~F.col("old").eqNullSafe(F.col("new"))
    comparison = materialize(old_state.join(new_state, "country", "full"))
    changed_countries = comparison.filter(is_changed).select("country")
    changed_fraction, old_year_range, new_year_range = comparison.agg(
        F.try_divide(
            F.sum(F.when(is_changed, F.col("new.rows")).otherwise(0)), F.sum("new.rows")
        ),
        *(
            F.array(F.min(f"{side}.first_year"), F.max(f"{side}.last_year"))
            for side in ("old", "new")
        ),
    ).first()

    if changed_fraction is None or changed_fraction > _FULL_REBUILD_THRESHOLD:
        publish_features(materialize(series), inputs, lake)
    else:
        changed_series = materialize(
            selective_join(series, changed_countries, ["country"], "left_semi")
        )
        recomputed = build_features(
            changed_series, inputs.table("places"), inputs.table("aggregate_names")
        )
        scaled_year = {
            "year_normalized": min_max_scale(
                F.col("year"), *(F.lit(year).cast("long") for year in new_year_range)
            )
        }
        if old_year_range == new_year_range:
            feature_table.patch(
                remove=changed_countries, add=recomputed.withColumns(scaled_year)
            )
        else:
            # A new year range changes `year_normalized` in every row but affects no other feature.
            unchanged = lookup_join(
                feature_table.read(), changed_countries, ["country"], "left_anti"
            )
            feature_table.replace(
                unchanged.unionByName(recomputed)
                .withColumns(scaled_year)
                .orderBy(*FEATURES.sort_by)
            )
    fingerprint_table.replace(new_df, label=str(feature_table.last_version().number))
    return changed_countries


def _fingerprints_in_sync(lake: Lake) -> bool:
    features = lake.table(FEATURES).last_version()
    fingerprints = lake.table(COUNTRY_FINGERPRINTS).last_version()
    return (
        features is not None
        and fingerprints is not None
        and fingerprints.label == str(features.number)
    )


def gold_incremental_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest run to the stored feature table, recomputing only the countries that changed.

    If there is no usable baseline table, one is first built from all earlier runs. `refreshed` flags the rows of
    countries changed by the latest run or by a new lookup entry.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake.at(spark, output_dir)
    records = inputs.table("bronze_records")
    feeds = inputs.table("feeds")
    if not _fingerprints_in_sync(lake):
        latest_run = records.agg(F.max("snapshot_id")).first()[0]
        refresh_features(
            get_current_panel_records(
                records.filter(F.col("snapshot_id") < F.lit(latest_run)), feeds
            ),
            inputs,
            lake,
        )
    changed_countries = refresh_features(
        get_current_panel_records(records, feeds), inputs, lake
    ).withColumn("refreshed", F.lit(True))
    return lookup_join(
        lake.table(FEATURES).read(), changed_countries, ["country"], "left"
    ).fillna({"refreshed": False})
