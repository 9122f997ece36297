"""An exact Jaccard similarity join on word shingles, and the near-duplicate clusters it produces.

The join uses prefix filtering: two sets that meet the threshold must share an element of their prefixes,
the rarest few elements of each. Every such element is assigned to a bucket (`home`), keyed by the set with
the highest `commonness` whose prefix contains it. Sets are shuffled to the buckets of their prefix elements,
which for near duplicates are the same few, and are compared there using a prefix tree.

A bucket too large for one task is split into slices, each self-joined together with the bucket's key set.
This takes linear work and connects a large cluster of near duplicates. Cross-slice pairs are then compared
in tiles, but only for sets not yet in the bucket's largest component, so no connectivity is lost.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.prefix_tree import WeightedSets, find_similar_sets
from panelworks.llm.shingle_sets import build_shingle_sets
from panelworks.llm.tasks import CHUNK_BYTES, Columns, map_groups
from panelworks.operators.graphs import connected_components
from panelworks.operators.skew import lookup_join, repartition_by_keys, with_row_ids
from panelworks.storage.scratch import materialize

# When sizing slices, each set counts as one, plus one more for every `_ELEMENTS_PER_SET` elements it holds.
_ELEMENTS_PER_SET = 1024


class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than `width` words is a single
    shingle. A null text, or one without words, has an empty set and matches nothing. Every row is a separate
    document, even if its id is null or duplicated, and `doc_id` may be of any orderable type.
    `slice_sets` and `portion_bytes` bound per-task memory and never affect the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        slice_sets: int = 256,
        portion_bytes: int = CHUNK_BYTES,
    ):
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        if width < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._slice_sets = slice_sets
        self._documents = materialize(
            build_shingle_sets(documents, width, self._threshold, portion_bytes)
        )
        set_columns = ("size", "elements", "weights", "remaining", "commonness")
        by_digest = self._documents.filter(F.isnotnull("digest")).groupBy("digest")
        distinct_sets = by_digest.agg(
            F.min("doc_id").alias("first_id"),
            *(F.first(name).alias(name) for name in set_columns),
        )
        self._sets = with_row_ids(distinct_sets, "node")
        self._visits = materialize(self._route())

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its component.

        Null ids are ignored, so `component_id` is null only if every id in the connected component is null.
        """
        sets = self._sets.select("node", "digest", "first_id").join(
            self._groups(), "node", "left"
        )
        sets = materialize(
            sets.select(
                "digest", "first_id", F.coalesce("least", "node").alias("least")
            )
        )
        labels = sets.groupBy("least").agg(F.min("first_id").alias("label"))
        return self._labelled(
            lookup_join(sets, labels, ["least"]).select("digest", "label"),
            "component_id",
        )

    def membership(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `representative_id`, the smallest id with the same set."""
        return self._labelled(
            self._sets.select("digest", F.col("first_id").alias("label")),
            "representative_id",
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets as their representatives' `left_id`, `right_id` and `similarity`.

        Unlike `components`, the output is quadratic in the number of distinct near duplicates in a cluster.
        """
        tile_assignments = self._across_slices(
            self._visits.withColumn("is_open", F.lit(True))
        )
        pairs = self._meet(
            tile_assignments,
            _find_similar_pairs,
            "left long, right long, similarity double",
        ).distinct()
        for side in ("left", "right"):
            pairs = pairs.join(
                self._sets.select("node", "first_id").toDF(side, f"{side}_id"), side
            )
        ids = F.sort_array(F.array("left_id", "right_id"))
        return pairs.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def _route(self) -> DataFrame:
        """Assign sets to buckets, returning one row with the set's `node` and `load` per bucket (`home`)."""
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        size = F.col("size")
        prefix = F.arrays_zip(
            F.slice("elements", 1, F.size("remaining")).alias("element"), "remaining"
        )
        entries = self._sets.select(
            "node",
            size,
            "commonness",
            (F.size("elements") + _ELEMENTS_PER_SET).alias("load"),
            F.inline(prefix),
        )
        # Positional filter: at the first element two sets share, each set's remainder bounds the other's size.
        entries = entries.withColumn(
            "reach", F.col("remaining") * (numerator + denominator) - size * numerator
        )
        element_buckets = (
            entries.groupBy("element")
            .agg(
                F.max(F.struct("commonness", "node"))["node"].alias("home"),
                F.min(size).alias("smallest"),
                F.max("reach").alias("widest"),
                F.count("*").alias("holders"),
            )
            .filter(F.col("holders") > 1)
        )
        is_candidate = (F.col("reach") >= F.col("smallest") * numerator) & (
            F.col("widest") >= size * numerator
        )
        return (
            lookup_join(entries, element_buckets, ["element"])
            .filter(is_candidate)
            .select("home", "node", "load")
            .distinct()
        )

    def _groups(self) -> DataFrame:
        """Return each `node` connected to a smaller one, with the smallest node in its component as `least`."""
        buckets = self._visits.groupBy("home").agg(
            self._slices(F.col("load")).alias("slices")
        )
        large_buckets = materialize(buckets.filter(F.col("slices") > 1))
        components = connected_components(
            self._span(self._within_slices(large_buckets))
        )
        if large_buckets.isEmpty():
            return components

        members = lookup_join(self._visits, large_buckets, ["home"], "left_semi").join(
            components, "node", "left"
        )
        members = materialize(members.withColumn("least", F.coalesce("least", "node")))
        component_sizes = members.groupBy("home", "least").count()
        largest = component_sizes.groupBy("home").agg(
            F.max(F.struct("count", "least"))["least"].alias("largest")
        )
        members = lookup_join(members, largest, ["home"]).withColumn(
            "is_open", F.col("least") != F.col("largest")
        )
        cross_edges = materialize(self._span(self._across_slices(members)))
        return (
            components
            if cross_edges.isEmpty()
            else connected_components(components.unionByName(cross_edges))
        )

    def _within_slices(self, large_buckets: DataFrame) -> DataFrame:
        num_slices = F.coalesce("slices", F.lit(1))
        members = lookup_join(self._visits, large_buckets, ["home"], "left").select(
            "home", "node", _assigned_slice(num_slices).alias("row")
        )
        key_sets = large_buckets.select(
            "home",
            F.col("home").alias("node"),
            _explode_slices(num_slices).alias("row"),
        )
        self_join_cols = {
            "column": F.col("row"),
            "is_stored": F.lit(True),
            "is_walking": F.lit(True),
            "least": F.col("node"),
        }
        return members.unionByName(key_sets).withColumns(self_join_cols)

    def _across_slices(self, members: DataFrame) -> DataFrame:
        """Assign sets to a grid of tiles so that each `is_open` set is compared with every set in its bucket."""
        load = F.col("load")
        num_rows = F.col("rows")
        num_columns = F.col("columns")
        grids = members.groupBy("home").agg(
            self._slices(F.when(F.col("is_open"), load)).alias("rows"),
            self._slices(load).alias("columns"),
        )
        with_grid = lookup_join(members, grids.filter(num_rows > 0), ["home"])
        stored = (
            with_grid.filter("is_open")
            .withColumn("row", _assigned_slice(num_rows))
            .withColumn("column", _explode_slices(num_columns))
        )
        walking = with_grid.withColumn("row", _explode_slices(num_rows)).withColumn(
            "column", _assigned_slice(num_columns)
        )
        tile_assignments = stored.withColumn("is_stored", F.lit(True)).unionByName(
            walking.withColumn("is_stored", F.lit(False))
        )
        return tile_assignments.withColumn("is_walking", ~F.col("is_stored"))

    def _slices(self, load: Column) -> Column:
        return F.ceil(F.sum(load) / (self._slice_sets * _ELEMENTS_PER_SET))

    def _span(self, tile_assignments: DataFrame) -> DataFrame:
        return self._meet(
            tile_assignments, _spanning_forest_edges, "node long, least long"
        )

    def _meet(
        self,
        tile_assignments: DataFrame,
        join_tile: Callable[..., Columns],
        schema: str,
    ) -> DataFrame:
        threshold = self._threshold
        tile_keys = ["home", "row", "column"]
        tiled_sets = tile_assignments.join(
            self._sets.select("node", "size", "elements", "weights"), "node"
        )

        def join_group(group: pa.RecordBatch) -> Columns:
            return join_tile(
                group.filter(group["is_stored"]),
                group.filter(group["is_walking"]),
                threshold,
            )

        return map_groups(
            repartition_by_keys(tiled_sets, *tile_keys), tile_keys, join_group, schema
        )

    def _labelled(self, labels: DataFrame, output_col: str) -> DataFrame:
        documents = self._documents.select(
            "doc_id", F.col("size").alias("n_shingles"), "digest"
        )
        non_empty_docs = lookup_join(
            documents.filter(F.isnotnull("digest")), labels, ["digest"]
        )
        empty_docs = documents.filter(F.isnull("digest")).withColumn(
            "label", F.col("doc_id")
        )
        return non_empty_docs.unionByName(empty_docs).select(
            "doc_id", "n_shingles", F.col("label").alias(output_col)
        )


def _assigned_slice(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("home", "node"), num_slices)


def _explode_slices(num_slices: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_slices - 1))


def _to_weighted_sets(batch: pa.RecordBatch) -> WeightedSets:
    elements = batch["elements"]
    weights = batch["weights"]
    columns = (
        batch["size"],
        pc.list_value_length(elements),
        elements.flatten(),
        weights.flatten(),
    )
    return WeightedSets(*(column.to_numpy() for column in columns))


def _spanning_forest_edges(
    stored: pa.RecordBatch, walking: pa.RecordBatch, threshold: Fraction
) -> Columns:
    """Return a spanning forest over the tile's components, with the same connectivity as all its similar pairs."""
    labels, label_indices = np.unique(
        np.concatenate((stored["least"], walking["least"])), return_inverse=True
    )
    roots = labels.copy()
    for set_index, matches, _ in find_similar_sets(
        _to_weighted_sets(stored), _to_weighted_sets(walking), threshold
    ):
        matched_roots = roots[
            label_indices[np.append(matches + len(stored), set_index)]
        ]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return {"node": labels[roots < labels], "least": roots[roots < labels]}


def _find_similar_pairs(
    stored: pa.RecordBatch, walking: pa.RecordBatch, threshold: Fraction
) -> Columns:
    left_sets = _to_weighted_sets(stored)
    right_sets = _to_weighted_sets(walking)
    left_nodes = stored["node"].to_numpy()
    right_nodes = walking["node"].to_numpy()
    pairs = {"left": [], "right": [], "similarity": []}
    for set_index, matches, overlaps in find_similar_sets(
        left_sets, right_sets, threshold
    ):
        is_ordered = right_nodes[matches] > left_nodes[set_index]
        similarities = overlaps / (
            left_sets.sizes[set_index] + right_sets.sizes[matches] - overlaps
        )
        pairs["left"] += [left_nodes[set_index]] * int(is_ordered.sum())
        pairs["right"] += right_nodes[matches[is_ordered]].tolist()
        pairs["similarity"] += similarities[is_ordered].tolist()
    return pairs
