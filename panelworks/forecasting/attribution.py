"""Gradient-boosted tree forecasts, explained with exact per-feature Shapley values."""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelworks.forecasting.cases import (
    SIGNALS,
    build_forecast_cases,
    from_log_scale,
    with_feature_vector,
)
from panelworks.forecasting.registry import save_model
from panelworks.operators.lookups import with_region_unskewed
from panelworks.operators.skew import repartition_by_row_count
from panelworks.presets import REGION_MEMBERS
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize

FEATURES = (
    "previous_log",
    *(signal for signal in SIGNALS if signal != "level"),
    "region",
)

_GBT_PARAMS = {
    "maxIter": 15,
    "maxDepth": 3,
    "stepSize": 0.4,
    "minInstancesPerNode": 10,
    "maxBins": 128,
    "seed": 1,
}

# Row weight for sizing partitions: boosting caches several objects per case and scans them all at every tree level.
_ROWS_PER_CASE = 4

ATTRIBUTIONS = TableSpec(
    "gold/attributions",
    """country string, year bigint, feature string, contribution double, base_value double, log_forecast double,
    forecast double, actual double, mean_abs_contribution double, feature_rank int""",
)


@dataclass(frozen=True)
class Turn:
    """One split on a root-to-leaf path. `share` is the fraction of the node's training cases that took this branch."""

    feature: int
    threshold: float | None
    left_categories: tuple[float, ...]
    goes_left: bool
    share: float

    def is_taken(self, features: np.ndarray) -> np.ndarray:
        values = features[:, self.feature]
        left_mask = (
            np.isin(values, self.left_categories)
            if self.threshold is None
            else values <= self.threshold
        )
        return left_mask == self.goes_left


Leaf = tuple[float, tuple[Turn, ...]]


def read_tree_leaves(
    spark: SparkSession, model: GBTRegressionModel, model_dir: str
) -> list[Leaf]:
    """Return each leaf's weighted value and path. Collects the saved model's nodes, a few hundred at most."""
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_dir}/data").collect()
    }

    def collect_leaves(
        tree_id: int, weight: float, node: Row, path: tuple[Turn, ...]
    ) -> list[Leaf]:
        if node.leftChild < 0:
            return [(weight * node.prediction, path)]
        split_values = tuple(node.split.leftCategoriesOrThreshold)
        split_rule = (
            (split_values[0], ())
            if node.split.numCategories < 0
            else (None, split_values)
        )
        leaves = []
        for child_id in (node.leftChild, node.rightChild):
            child = nodes[tree_id, child_id]
            branch = Turn(
                node.split.featureIndex,
                *split_rule,
                child_id == node.leftChild,
                child.rawCount / node.rawCount,
            )
            leaves += collect_leaves(tree_id, weight, child, (*path, branch))
        return leaves

    return [
        leaf
        for tree_id, weight in enumerate(model.treeWeights)
        for leaf in collect_leaves(tree_id, weight, nodes[tree_id, 0], ())
    ]


def compute_shapley_values(leaves: list[Leaf], features: np.ndarray) -> np.ndarray:
    """Compute each row's Shapley values, marginalizing absent features by the training fraction at each split.

    A leaf's expected value is a product with one factor per feature on its path. The Shapley values of
    a product are integrals of a low-degree polynomial (Owen, 1972), which Gaussian quadrature evaluates exactly.
    """
    points, weights = np.polynomial.legendre.leggauss(
        max(len(path) for _, path in leaves) // 2 + 1
    )
    contributions = np.zeros(features.shape)
    for leaf_value, path in leaves:
        coverage, on_path = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
        for branch in path:
            coverage[branch.feature] *= branch.share
            on_path[branch.feature] *= branch.is_taken(features)
        for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
            factors = {
                feature: fraction + point * (on_path[feature] - fraction)
                for feature, fraction in coverage.items()
            }
            weighted_product = weight * leaf_value * math.prod(factors.values())
            for feature, factor in factors.items():
                contributions[:, feature] += (
                    weighted_product / factor * (on_path[feature] - coverage[feature])
                )
    return contributions


def forecast_attribution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the held-out years with gradient-boosted trees and report each feature's contribution.

    A forecast's `base_value` and `contribution` values sum to its `log_forecast`. The trees predict the change
    from the previous year's log rate, so that feature's contribution also includes its deviation from the
    training mean. `feature_rank` ranks the features by mean absolute contribution.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake.at(spark, output_dir)
    table = lake.table(ATTRIBUTIONS)
    cases = build_forecast_cases(inputs)
    mean_log, train_count = cases.training.agg(
        F.avg("previous_log"), F.count("*")
    ).first()
    if mean_log is None or cases.held_out.isEmpty():
        return table.replace(table.no_rows())

    region_indexer = StringIndexerModel.from_labels(
        list(REGION_MEMBERS), "who_region", "region", handleInvalid="keep"
    )
    training, held_out = (
        region_indexer.transform(with_region_unskewed(subset, inputs.table("places")))
        for subset in (cases.training, cases.held_out)
    )
    model = GBTRegressor(labelCol="change", **_GBT_PARAMS).fit(
        with_feature_vector(_repartition_cases(training, train_count), FEATURES)
    )
    predictions = model.transform(with_feature_vector(held_out, FEATURES))
    mae = predictions.agg(F.avg(F.abs(F.col("prediction") - F.col("change")))).first()[
        0
    ]
    parameters = {
        **_GBT_PARAMS,
        "features": ", ".join(FEATURES),
        "first_held_out_year": cases.first_held_out_year,
    }
    model_dir = save_model(
        lake, "boosted_death_rate", parameters, {"held_out_log_mae": mae}, model=model
    )
    return table.replace(
        _rank_contributions(
            _add_contributions(
                predictions, read_tree_leaves(spark, model, model_dir), mean_log
            )
        )
    )


def _repartition_cases(cases: DataFrame, case_count: int) -> DataFrame:
    repartitioned = repartition_by_row_count(
        cases, case_count * _ROWS_PER_CASE, "country"
    )
    # Split thresholds come from a seeded sample, which is only reproducible if rows are sorted after a shuffle.
    return (
        cases
        if repartitioned is cases
        else repartitioned.sortWithinPartitions("country", "year")
    )


def _add_contributions(
    predictions: DataFrame, leaves: list[Leaf], mean_log: float
) -> DataFrame:
    @F.pandas_udf("array<double>")
    def contributions_udf(feature_rows: pd.Series) -> pd.Series:
        features = np.stack(feature_rows)
        shapley_values = compute_shapley_values(leaves, features)
        previous_log_index = FEATURES.index("previous_log")
        shapley_values[:, previous_log_index] += (
            features[:, previous_log_index] - mean_log
        )
        return pd.Series(list(shapley_values))

    mean_change = sum(
        leaf_value * math.prod(branch.share for branch in path)
        for leaf_value, path in leaves
    )
    log_forecast = F.col("previous_log") + F.col("prediction")
    return predictions.select(
        "country",
        "year",
        contributions_udf(F.array(*FEATURES)).alias("contributions"),
        F.lit(mean_log + mean_change).alias("base_value"),
        log_forecast.alias("log_forecast"),
        from_log_scale(log_forecast).alias("forecast"),
        "actual",
    )


def _rank_contributions(attributions: DataFrame) -> DataFrame:
    attributions = materialize(attributions)
    contributions = {
        name: F.col("contributions")[index] for index, name in enumerate(FEATURES)
    }
    importances = attributions.agg(
        *(F.avg(F.abs(column)).alias(name) for name, column in contributions.items())
    ).first()
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            contributions[name].alias("contribution"),
            F.lit(importances[name]).alias("mean_abs_contribution"),
            F.lit(rank).alias("feature_rank"),
        )
        for rank, name in enumerate(
            sorted(FEATURES, key=lambda name: -importances[name]), start=1
        )
    )
    return attributions.select("*", F.inline(F.array(*feature_structs)))
