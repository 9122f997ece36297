"""Reports on deaths across the place hierarchy, which may have arbitrary depth, unknown parents and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.graphs import find_ancestors, resolve_roots
from panelworks.operators.skew import lookup_join
from panelworks.presets import DEATHS
from panelworks.sources.tables import Inputs
from panelworks.storage.scratch import materialize

# Totals of integer death counts may differ by this much from rounding alone.
_TOLERANCE = 0.5


def _read_deaths(inputs: Inputs) -> DataFrame:
    return inputs.figures(DEATHS).select(
        "country", "year", F.col("value").alias("deaths")
    )


def _get_parent_links(places: DataFrame) -> DataFrame:
    """Return `country, parent` edges, excluding self-references and unknown parents."""
    children = places.select("country", "parent").filter(
        F.col("parent") != F.col("country")
    )
    return lookup_join(
        children,
        places.select(F.col("country").alias("parent")),
        ["parent"],
        "left_semi",
    )


def parent_child_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each parent's reported deaths against the sum of its direct children.

    `status` is 'no_own_figure', 'incomplete' (a child did not report), 'mismatch' or 'ok'.
    """
    inputs = Inputs(spark, input_dir)
    deaths = _read_deaths(inputs)
    edges = _get_parent_links(inputs.table("places"))
    parent = F.col("parent").alias("country")
    child_counts = edges.groupBy(parent).agg(F.count("*").alias("children"))
    child_totals = (
        deaths.join(edges, "country")
        .groupBy(parent, "year")
        .agg(
            F.count("*").alias("reporting_children"),
            F.sum("deaths").alias("children_deaths"),
        )
    )
    status = (
        F.when(F.isnull("own_deaths"), "no_own_figure")
        .when(F.col("reporting_children") < F.col("children"), "incomplete")
        .when(
            F.abs(F.col("own_deaths") - F.col("children_deaths")) > _TOLERANCE,
            "mismatch",
        )
        .otherwise("ok")
    )
    return (
        child_totals.join(
            deaths.withColumnRenamed("deaths", "own_deaths"),
            ["country", "year"],
            "left",
        )
        .join(child_counts, "country")
        .select(
            "country",
            "year",
            "children",
            "reporting_children",
            "children_deaths",
            "own_deaths",
        )
        .withColumn("status", status)
    )


def hierarchy_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up deaths from the leaves (places with no children) to all of their ancestors.

    Leaves are pre-aggregated by parent, so only the much smaller set of parents is joined to its ancestors.
    """
    inputs = Inputs(spark, input_dir)
    places = inputs.table("places")
    edges = materialize(_get_parent_links(places))
    parents = edges.select(F.col("parent").alias("country")).distinct()
    leaves = materialize(
        places.select("country")
        .join(parents, "country", "left_anti")
        .join(edges, "country", "left")
    )
    leaf_deaths = _read_deaths(inputs).join(leaves, "country")

    leaves_per_parent = (
        leaves.dropna(subset="parent").groupBy(F.col("parent").alias("node")).count()
    )
    ancestors = find_ancestors(
        leaves_per_parent, edges.withColumnRenamed("country", "node")
    ).withColumnRenamed("ancestor", "country")
    leaf_counts = (
        leaves_per_parent.join(ancestors, "node")
        .groupBy("country")
        .agg(F.sum("count").alias("leaves"))
    )
    ancestor_totals = (
        leaf_deaths.groupBy(F.col("parent").alias("node"), "year")
        .agg(F.count("*").alias("reporting"), F.sum("deaths").alias("deaths"))
        .join(ancestors, "node")
        .groupBy("country", "year")
        .agg(
            F.sum("reporting").alias("reporting_leaves"),
            F.sum("deaths").alias("leaf_deaths"),
        )
        .join(leaf_counts, "country")
    )
    one = F.lit(1).cast("long")
    leaf_rows = leaf_deaths.select(
        "country",
        "year",
        one.alias("leaves"),
        one.alias("reporting_leaves"),
        F.col("deaths").alias("leaf_deaths"),
    )
    return leaf_rows.unionByName(ancestor_totals)


def top_down_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each root's deaths to its descendants in proportion to their reported deaths.

    A place's adjusted value is its root's value multiplied by the sibling shares along the path from the root.
    Places below a missing value, an unknown parent or a cycle receive no allocation.
    """
    inputs = Inputs(spark, input_dir)
    deaths = materialize(
        _read_deaths(inputs).join(
            inputs.table("places").select("country", "parent"), "country"
        )
    )
    roots = deaths.filter(F.isnull("parent"))
    children = deaths.filter(F.isnotnull("parent"))
    sibling_totals = children.groupBy("parent", "year").agg(
        F.sum("deaths").alias("total"), F.count("*").alias("siblings")
    )
    share = F.coalesce(F.try_divide("deaths", "total"), 1 / F.col("siblings"))
    shares = lookup_join(children, sibling_totals, ["parent", "year"]).select(
        *deaths.columns, share.alias("weight")
    )
    nodes = (
        roots.withColumn("weight", F.col("deaths"))
        .unionByName(shares)
        .withColumnRenamed("country", "node")
    )
    return resolve_roots(nodes, scope="year").select(
        F.col("node").alias("country"),
        "year",
        F.col("root").alias("root_country"),
        "depth",
        F.col("deaths").alias("reported_deaths"),
        F.col("weight").alias("adjusted_deaths"),
    )
