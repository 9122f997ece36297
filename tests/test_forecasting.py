"""Forecasting tests: exact models are checked against brute-force references, the rest against held-out years."""

import math
from collections import defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from panelworks.forecasting.attribution import (
    FEATURES,
    Turn,
    forecast_attribution,
    compute_shapley_values,
)
from panelworks.forecasting.autoregression import (
    MODEL_CANDIDATES,
    forecast_batch_scoring,
    forecast_model_selection,
)
from panelworks.forecasting.baselines import smoothed_trend_forecast
from panelworks.forecasting.cases import build_forecast_cases, from_log_scale
from panelworks.forecasting.changepoints import (
    changepoint_forecast,
    fit_piecewise_linear,
)
from panelworks.forecasting.pooled import (
    death_rate_forecast,
    forecast_intervals,
    improving_classifier,
    predict_change,
)
from panelworks.forecasting.registry import load_model
from panelworks.forecasting.trajectories import (
    similar_trajectories,
    trajectory_clusters,
)
from panelworks.sources.tables import SERIES_TABLES, Inputs
from panelworks.sql_definitions import load_sql
from tests.awkward_tables import TABLES
from tests.support import assert_same_rows, sample_folder, run_duckdb_query


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir, sample):
    return awkward_dir if request.param == "awkward" else sample


def load_log_rates(input_dir) -> dict[tuple[str, int], float]:
    yearly_values = run_duckdb_query(load_sql("yearly_figures"), input_dir)[1]
    return {
        (country, year): math.log1p(rate)
        for measure, country, year, rate in yearly_values
        if measure == "death_rate_per_100k"
    }


def build_lagged_samples(log_rates) -> np.ndarray:
    """Return rows of (year, log rate, intercept term, lag 1, lag 2, lag 3)."""
    return np.array(
        [
            [year, value, 1, *(log_rates[country, year - lag] for lag in (1, 2, 3))]
            for (country, year), value in log_rates.items()
            if all((country, year - lag) in log_rates for lag in (1, 2, 3))
        ]
    )


def build_trajectories(log_rates, length) -> dict[str, np.ndarray]:
    years = range(
        max(year for _, year in log_rates) - length + 1,
        max(year for _, year in log_rates) + 1,
    )
    countries = {
        country
        for country, _ in log_rates
        if all((country, year) in log_rates for year in years)
    }
    return {
        country: np.array([log_rates[country, year] for year in years])
        for country in countries
    }


def assert_covers_held_out_years(result: pd.DataFrame, input_dir):
    log_rates = load_log_rates(input_dir)
    holdout_start = max(year for _, year in log_rates) - 2
    expected = [
        (country, year)
        for country, year in log_rates
        if year >= holdout_start and (country, year - 1) in log_rates
    ]
    assert sorted(zip(result.country, result.year, strict=True)) == sorted(expected)


def test_smoothing_handles_long_series(spark, inputs):
    rates = [(year, float(year * 37 % 11)) for year in range(1, 1500) if year % 7]
    (prev_year, level), trend = rates[0], 0.0
    expected = [(prev_year, level, trend)]
    for year, rate in rates[1:]:
        gap, prev_level = year - prev_year, level
        level = (rate + level + gap * trend) / 2
        trend = 0.2 * (level - prev_level) / gap + 0.8 * trend
        prev_year = year
        expected.append((year, level, trend))
    smoothed_df = smoothed_trend_forecast(
        spark, inputs(death_rate_series=[("Old", *point) for point in rates])
    )
    assert_same_rows(smoothed_df.select("year", "level", "trend"), expected)


def test_model_selection_matches_least_squares(spark, folder, lake):
    samples = build_lagged_samples(load_log_rates(folder))
    fold_results = defaultdict(list)
    expected_coefficients = []
    for lag_count in (1, 2, 3):
        for year in np.unique(samples[:, 0])[-3:].astype(int).tolist():
            train = samples[samples[:, 0] < year]
            test = samples[samples[:, 0] == year]
            coefficients = np.linalg.lstsq(train[:, 2 : 3 + lag_count], train[:, 1])[0]
            rmse = math.sqrt(
                np.mean((test[:, 2 : 3 + lag_count] @ coefficients - test[:, 1]) ** 2)
            )
            fold_results[lag_count].append(
                (lag_count, year, len(train), len(test), rmse)
            )
            expected_coefficients += [
                (lag_count, year, idx, weight)
                for idx, weight in enumerate(coefficients.tolist())
            ]
    mean_rmse = {
        lag_count: sum(row[-1] for row in rows) / 3
        for lag_count, rows in fold_results.items()
    }
    expected = [
        (*row, mean_rmse[lag_count], lag_count == min(mean_rmse, key=mean_rmse.get))
        for lag_count in fold_results
        for row in fold_results[lag_count]
    ]
    assert_same_rows(forecast_model_selection(spark, folder, lake.root), expected)
    coefficients_df = (
        lake.table(MODEL_CANDIDATES)
        .read()
        .selectExpr("lag_count", "test_year", "posexplode(coefficients)")
    )
    assert_same_rows(coefficients_df, expected_coefficients)


def test_batch_scoring_matches_least_squares(spark, folder):
    log_rates = load_log_rates(folder)
    samples = build_lagged_samples(log_rates)
    last_year = max(year for _, year in log_rates)
    coefficients = np.linalg.lstsq(samples[:, 2:], samples[:, 1])[0]
    expected = []
    for country, trajectory in build_trajectories(log_rates, 3).items():
        for horizon in (1, 2, 3):
            trajectory = [*trajectory, max(coefficients @ [1, *trajectory[:-4:-1]], 0)]
            expected.append(
                (country, last_year + horizon, math.expm1(trajectory[-1]), len(samples))
            )
    assert_same_rows(forecast_batch_scoring(spark, folder), expected)


def test_collinear_lags_produce_no_model(spark, inputs):
    constant_rates_dir = inputs(
        death_rate_series=[
            (f"c{n}", year, n / 3) for n in range(9) for year in range(2000, 2006)
        ]
    )
    rows = forecast_model_selection(spark, constant_rates_dir).collect()
    assert {(row.lag_count, row.test_year) for row in rows if row.rmse is not None} == {
        (1, 2004),
        (1, 2005),
    }
    assert {(row.lag_count, row.chosen) for row in rows} == {
        (1, True),
        (2, False),
        (3, False),
    }
    assert forecast_batch_scoring(spark, constant_rates_dir).isEmpty()


def test_retraining_preserves_previous_model_version(spark, awkward_dir, sample, lake):
    forecast_dfs = (
        forecast_batch_scoring(spark, input_dir, lake.root)
        for input_dir in (awkward_dir, sample)
    )
    counts = [df.first().training_cases for df in forecast_dfs]
    saved_models = [
        load_model(lake, "autoregression", version) for version in (1, 2, None)
    ]
    assert [int(model.parameters["training_cases"]) for model in saved_models] == [
        *counts,
        counts[-1],
    ]


def test_pooled_model_beats_naive_baseline_and_is_saved(spark, sample, lake):
    result = death_rate_forecast(spark, sample, lake.root).toPandas()
    assert_covers_held_out_years(result, sample)
    model_mae, naive_mae = (
        np.log1p(result[["predicted", "previous_rate"]])
        .sub(np.log1p(result.actual), axis=0)
        .abs()
        .mean()
    )
    assert model_mae < 0.9 * naive_mae
    saved_model = load_model(lake, "death_rate")
    assert saved_model.metrics["held_out_log_mae"] == pytest.approx(model_mae)
    prediction_col = from_log_scale(
        F.col("previous_log") + predict_change(saved_model.coefficients)
    )
    rescored_df = build_forecast_cases(Inputs(spark, sample)).held_out.select(
        "country", "year", prediction_col
    )
    assert_same_rows(
        rescored_df, result[["country", "year", "predicted"]].itertuples(index=False)
    )


def test_prediction_intervals_have_80_percent_coverage(spark, sample):
    result = forecast_intervals(spark, sample).toPandas()
    assert_covers_held_out_years(result, sample)
    assert result.predicted.between(result.lower_bound, result.upper_bound).all()
    assert (
        0.75
        < result.actual.between(result.lower_bound, result.upper_bound).mean()
        < 0.86
    )
    log_rates = load_log_rates(sample)
    changes = [
        abs(log_rates[row.country, row.year] - log_rates[row.country, row.year - 1])
        for row in result.itertuples()
    ]
    assert (
        np.log1p(result.upper_bound) - np.log1p(result.lower_bound)
    ).mean() < 3 * np.mean(changes)


def test_classifier_exceeds_auc_threshold_and_is_saved(spark, sample, lake):
    result = improving_classifier(spark, sample, lake.root).toPandas()
    assert_covers_held_out_years(result, sample)
    positive_scores, negative_scores = (
        result.probability[result.improving == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.75
    saved_model = load_model(lake, "improving")
    assert saved_model.metrics["held_out_roc_area"] == pytest.approx(auc, abs=1e-9)
    assert (
        LogisticRegressionModel.load(saved_model.artifact).intercept
        == saved_model.coefficients["intercept"]
    )


@pytest.mark.parametrize(
    "job, column",
    [
        (death_rate_forecast, "predicted"),
        (forecast_intervals, "upper_bound"),
        (improving_classifier, "probability"),
    ],
)
class TestHeldOutModels:
    def test_no_leakage_from_target_or_future_years(
        self, spark, inputs, awkward_dir, job, column
    ):
        def perturb(rows):
            return [
                (country, year, value * 7 if value and year >= 2018 else value)
                for country, year, value in rows
            ]

        perturbed_dir = inputs(
            **{name: perturb(TABLES[name]) for name in SERIES_TABLES.values()}
        )
        prediction_dfs = (
            job(spark, input_dir) for input_dir in (awkward_dir, perturbed_dir)
        )
        results = [
            df.where("year = 2018").select("country", column) for df in prediction_dfs
        ]
        assert all(0 <= value < math.inf for _, value in results[0].collect())
        assert_same_rows(*results)

    @pytest.mark.parametrize("years", [3, 8])
    def test_handles_insufficient_training_data(
        self, spark, inputs, job, column, years
    ):
        rates = [("Gone", year, 0.0) for year in range(2000, 2000 + years)]
        values = [
            row[column] for row in job(spark, inputs(death_rate_series=rates)).collect()
        ]
        assert len(values) == min(years - 1, 3)
        assert all(0 <= value <= 1 for value in values)


def test_shapley_values_match_mean_over_feature_permutations():
    below_threshold = Turn(0, 0.5, (), True, 0.4)
    above_threshold = Turn(0, 0.5, (), False, 0.6)
    in_categories = Turn(1, None, (0.0, 2.0), True, 0.3)
    not_in_categories = Turn(1, None, (0.0, 2.0), False, 0.7)
    leaves = [
        (1.0, (below_threshold,)),
        (-2.0, (above_threshold, in_categories, Turn(0, 1.5, (), True, 0.9))),
        (5.0, (above_threshold, in_categories, Turn(0, 1.5, (), False, 0.1))),
        (3.0, (above_threshold, not_in_categories, Turn(2, 0.5, (), True, 0.2))),
        (0.5, (above_threshold, not_in_categories, Turn(2, 0.5, (), False, 0.8))),
    ]
    rows = np.random.default_rng(0).integers(0, 3, size=(40, 4)).astype(float)

    def compute_expectation(known_features):
        return sum(
            value
            * math.prod(
                (
                    branch.is_taken(rows)
                    if branch.feature in known_features
                    else branch.share
                )
                for branch in path
            )
            for value, path in leaves
        )

    expected = np.zeros(rows.shape)
    for order in permutations(range(4)):
        for idx, feature in enumerate(order):
            expected[:, feature] += (
                compute_expectation(order[: idx + 1]) - compute_expectation(order[:idx])
            ) / math.factorial(4)
    assert compute_shapley_values(leaves, rows) == pytest.approx(expected)


def test_contributions_sum_to_forecast_that_beats_naive_baseline(spark, sample):
    result = forecast_attribution(spark, sample).toPandas()
    by_country_year = result.groupby(["country", "year"])
    forecasts = by_country_year.first()
    assert_covers_held_out_years(forecasts.reset_index(), sample)
    assert (by_country_year.size() == len(FEATURES)).all()
    assert np.allclose(
        forecasts.base_value + by_country_year.contribution.sum(),
        forecasts.log_forecast,
        atol=1e-9,
        rtol=0,
    )

    importances = result.contribution.abs().groupby(result.feature_rank).mean()
    assert importances.is_monotonic_decreasing
    assert np.allclose(
        importances, result.groupby("feature_rank").mean_abs_contribution.first()
    )
    log_rates = load_log_rates(sample)
    naive_mae = np.mean(
        [
            abs(log_rates[country, year] - log_rates[country, year - 1])
            for country, year in forecasts.index
        ]
    )
    assert (
        np.log1p(forecasts.forecast) - np.log1p(forecasts.actual)
    ).abs().mean() < 0.95 * naive_mae


def test_detects_changepoint_despite_unit_error_and_missing_year():
    years = np.array([year for year in range(1990, 2024) if year != 1997])
    log_rates = 3 + 0.02 * (years - 1990) - 0.1 * np.maximum(years - 2008, 0)
    fit = fit_piecewise_linear(
        years, np.where(years == 2015, log_rates + math.log(100), log_rates)
    )
    assert list(fit["bend_years"]) == [2008]
    assert fit["slopes"] == pytest.approx([0.02, -0.08])
    assert fit["level"] == pytest.approx(log_rates[-1])
    assert (
        list(fit_piecewise_linear(years, 0.02 * (years - 1990.0))["bend_years"]) == []
    )


def test_changepoint_forecast_beats_linear_trend_with_calibrated_intervals(
    spark, inputs, sample
):
    log_rates = load_log_rates(sample)
    training_rows = run_duckdb_query(
        "SELECT * FROM death_rate_series WHERE year <= 2020", sample
    )[1]
    result = changepoint_forecast(
        spark, inputs(death_rate_series=training_rows)
    ).toPandas()
    result["actual"] = [
        log_rates.get(key)
        for key in zip(result.country, result.forecast_year, strict=True)
    ]
    result = result.dropna(subset="actual")
    assert (
        0.72
        < result.actual.between(
            np.log1p(result.lower_bound), np.log1p(result.upper_bound)
        ).mean()
        < 0.88
    )

    def predict_linear_trend(row):
        years = [year for year in range(1990, 2021) if (row.country, year) in log_rates]
        return max(
            np.polyval(
                np.polyfit(years, [log_rates[row.country, year] for year in years], 1),
                row.forecast_year,
            ),
            0,
        )

    linear_forecasts = result.apply(predict_linear_trend, axis=1)
    assert (np.log1p(result.forecast) - result.actual).abs().mean() < (
        linear_forecasts - result.actual
    ).abs().mean()


def test_changepoint_bounds_are_ordered_and_finite_for_edge_cases(spark, awkward_dir):
    rows = changepoint_forecast(spark, awkward_dir).collect()
    assert rows and all(
        0 <= row.lower_bound <= row.forecast <= row.upper_bound < math.inf
        for row in rows
    )
    assert all(len(row.yearly_factors) == len(row.bend_years) + 1 for row in rows)


def test_nearest_neighbours_match_brute_force(spark, folder):
    vectors = build_trajectories(load_log_rates(folder), 10)
    expected = []
    for country, query_vector in vectors.items():
        neighbours = sorted(
            (math.dist(query_vector, vector), other)
            for other, vector in vectors.items()
            if other != country
        )
        expected += [
            (country, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours[:5], start=1)
        ]
    assert_same_rows(similar_trajectories(spark, folder), expected)


def test_clusters_are_compact_and_assigned_by_nearest_centroid(spark, sample):
    rows = trajectory_clusters(spark, sample).collect()
    centred_vectors = {
        country: vector - vector.mean()
        for country, vector in build_trajectories(load_log_rates(sample), 10).items()
    }
    centroids = {row.cluster_id: row.centre for row in rows}
    assert sorted(row.country for row in rows) == sorted(centred_vectors)
    assert sorted(centroids) == [0, 1, 2, 3, 4]
    for row in rows:
        assert row.shape == pytest.approx(centred_vectors[row.country], abs=1e-9)
        assert row.distance == pytest.approx(
            math.dist(row.shape, centroids[row.cluster_id]), abs=1e-9
        )
        assert (
            row.distance
            <= min(math.dist(row.shape, centroid) for centroid in centroids.values())
            + 1e-9
        )
    total_sum_of_squares = np.var(list(centred_vectors.values()), axis=0).sum() * len(
        centred_vectors
    )
    assert sum(row.distance**2 for row in rows) < 0.7 * total_sum_of_squares


def test_handles_fewer_distinct_trajectories_than_clusters(spark, inputs):
    rates = [(country, year, 0.0) for country in "ab" for year in range(2000, 2010)]
    clusters_df = trajectory_clusters(spark, inputs(death_rate_series=rates))
    assert_same_rows(
        clusters_df.select("country", "cluster_id", "distance"),
        [("a", 0, 0.0), ("b", 0, 0.0)],
    )


def test_prediction_intervals_stay_calibrated_and_narrow_on_volatile_low_rates(
    spark, inputs
):
    rates = np.random.default_rng(0).lognormal(-3, 2.5, size=(400, 20))
    rows = [
        (f"c{country_idx}", 2000 + year_offset, float(rate))
        for (country_idx, year_offset), rate in np.ndenumerate(rates)
    ]
    result = forecast_intervals(spark, inputs(death_rate_series=rows)).toPandas()
    assert (
        0.75
        < result.actual.between(result.lower_bound, result.upper_bound).mean()
        < 0.86
    )
    mean_change = np.abs(np.diff(np.log1p(rates))[:, -3:]).mean()
    assert (
        np.log1p(result.upper_bound) - np.log1p(result.lower_bound)
    ).mean() < 3 * mean_change


def test_single_class_training_data_saves_constant_model(spark, inputs, lake):
    rising_rates = [("Kenya", year, float(year)) for year in range(2000, 2010)]
    improving_classifier(spark, inputs(death_rate_series=rising_rates), lake.root)
    assert load_model(lake, "improving").coefficients == {"constant_probability": 0.0}


@pytest.mark.parametrize("stretch", [8, 10, 15])
def test_detects_all_five_changepoints(stretch):
    years = 1900 + np.arange(6 * stretch + 1)
    log_rates = np.interp(years, years[::stretch], [2, 3, 2, 3, 2, 3, 2])
    assert list(fit_piecewise_linear(years, log_rates)["bend_years"]) == list(
        years[stretch:-1:stretch]
    )


def test_short_series_use_constant_or_linear_trend(spark, inputs):
    series = {
        "one": [3.0],
        "two": [3.0, 3.0],
        "slipped": [3.0, 300.0, 3.0],
        "straight": [1.0, 3.0, 7.0],
    }
    rows = [
        (name, 2000 + idx, rate)
        for name, rates in series.items()
        for idx, rate in enumerate(rates)
    ]
    forecasts_df = changepoint_forecast(
        spark, inputs(death_rate_series=rows), horizon=1
    ).select("country", "forecast")
    assert_same_rows(
        forecasts_df, [("one", 3.0), ("two", 3.0), ("slipped", 3.0), ("straight", 15.0)]
    )
