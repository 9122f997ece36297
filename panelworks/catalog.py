"""Registry of CLI jobs. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelworks.features import calendar_based, row_based
from panelworks.forecasting import (
    attribution,
    autoregression,
    baselines,
    changepoints,
    pooled,
    trajectories,
)
from panelworks.history import reclean, revisions, summaries, vintages
from panelworks.monitoring import documents, fetch_log, raw_store, volumes
from panelworks.plans import (
    backfill,
    consolidate,
    daily,
    export,
    file_import,
    gold,
    incremental,
    ingest,
    onboarding,
    publish,
    retention,
    silver,
)
from panelworks.quality import distributions, feeds, names, series
from panelworks.reports import burden, hierarchy, progress, regional
from panelworks.sources import envelopes, responses
from panelworks.steps import cleaning, panel, parsing
from panelworks.streaming import features, landing, records

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Ingestion": (
        file_import.daily_file_import,
        onboarding.import_files,
        onboarding.bronze_snapshot_sink,
        ingest.bronze_ingest,
        ingest.malformed_line_quarantine,
        export.envelope_export,
        backfill.bronze_backfill,
        consolidate.bronze_consolidate,
        retention.snapshot_retention,
        responses.csv_multi_source_scan,
        envelopes.json_envelope_scan,
    ),
    "Cleaning and features": (
        silver.silver_preflight,
        silver.silver_clean,
        gold.gold_features,
        gold.panel_summary,
        daily.transform_run,
        daily.transform_landed,
        daily.daily_refresh,
        publish.lake_publish,
        incremental.silver_upsert,
        incremental.gold_incremental_refresh,
        row_based.indicator_features,
        row_based.next_year_features,
        calendar_based.calendar_lag_features,
        calendar_based.gap_interpolation,
    ),
    "Monitoring": (
        fetch_log.feed_freshness,
        fetch_log.fetch_outages,
        fetch_log.schema_drift,
        raw_store.landing_audit,
        raw_store.ingest_run_summary,
        raw_store.latest_snapshot,
        raw_store.snapshot_visible_at_run,
        documents.envelope_validation,
        documents.header_mapping,
        volumes.cleaning_row_counts,
        volumes.snapshot_volume_alerts,
    ),
    "Snapshot history": (
        reclean.history_reclean,
        revisions.snapshot_diff,
        revisions.value_history,
        revisions.entity_revision_summary,
        vintages.gold_vintages,
        summaries.unchanged_snapshots,
        summaries.approx_history_summary,
        summaries.frequent_entities,
    ),
    "Data quality": (
        series.join_fanout_report,
        feeds.feed_overlaps,
        series.series_gaps,
        series.series_outliers,
        series.implied_population_breaks,
        names.entity_name_matching,
        names.entity_alias_groups,
        distributions.gold_column_profile,
        distributions.feature_drift,
    ),
    "Reports": (
        burden.region_year_rollup,
        burden.top_burden_places,
        burden.burden_concentration,
        progress.improvement_streaks,
        progress.baseline_progress,
        progress.incidence_band_transitions,
        progress.elimination_status,
        regional.approx_rate_quantiles,
        regional.lag_correlations,
        hierarchy.parent_child_reconciliation,
        hierarchy.hierarchy_rollup,
        hierarchy.top_down_allocation,
    ),
    "Forecasting": (
        baselines.baseline_backtest,
        baselines.linear_trend_forecast,
        baselines.smoothed_trend_forecast,
        changepoints.changepoint_forecast,
        autoregression.forecast_model_selection,
        autoregression.forecast_batch_scoring,
        pooled.death_rate_forecast,
        pooled.forecast_intervals,
        pooled.improving_classifier,
        attribution.forecast_attribution,
        trajectories.similar_trajectories,
        trajectories.trajectory_clusters,
    ),
    "Streams": (
        landing.stream_bronze_landing,
        landing.stream_latest_snapshot,
        landing.stream_landing_match,
        records.stream_silver_refresh,
        records.stream_daily_quality,
        records.stream_revised_values,
        features.stream_rate_features,
    ),
    "Single steps": (
        parsing.drop_malformed_rows,
        parsing.delimited_to_records,
        parsing.snapshot_manifest,
        parsing.normalize_column_names,
        parsing.rename_columns,
        parsing.project_configured,
        cleaning.coerce_period,
        cleaning.coerce_measure,
        cleaning.trim_entity,
        cleaning.drop_incomplete_rows,
        cleaning.flag_aggregate_entities,
        panel.panel_outer_join,
        panel.sort_panel,
        panel.parquet_overwrite_sink,
        panel.region_lookup,
        panel.minmax_normalize,
        panel.lag_features,
        panel.trailing_mean,
        panel.pct_change,
        panel.improving_flag,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
