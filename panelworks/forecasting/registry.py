"""Model registry. Each training run adds a numbered version, and earlier versions are retained."""

import json
import uuid
from collections.abc import Mapping

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from panelworks.errors import MissingModelError
from panelworks.storage.lake import Lake, TableSpec

MODEL_VERSIONS = TableSpec(
    "models/versions",
    """name string, version int, trained_at timestamp, parameters map<string, string>,
    metrics map<string, double>, coefficients map<string, double>, artifact string""",
    key=("name", "version"),
)


def save_model(
    lake: Lake,
    name: str,
    parameters: Mapping[str, object],
    metrics: Mapping[str, float | None],
    coefficients: Mapping[str, float] | None = None,
    model: MLWritable | None = None,
) -> str | None:
    """Register a new version of the named model. If an MLlib `model` is given, save it first and return its path."""
    artifact_path = None
    if model is not None:
        artifact_path = lake.path(f"models/artifacts/{name}-{uuid.uuid4().hex}")
        model.save(artifact_path)
    table = lake.table(MODEL_VERSIONS)
    next_version = (
        table.read()
        .filter(F.col("name") == name)
        .agg((F.count("*") + 1).cast("int").alias("version"))
    )
    metadata = {
        "name": F.lit(name),
        "trained_at": F.current_timestamp(),
        "parameters": _map_literal(parameters, "string"),
        "metrics": _map_literal(metrics, "double"),
        "coefficients": _map_literal(coefficients or {}, "double"),
        "artifact": F.lit(artifact_path).cast("string"),
    }
    table.upsert(next_version.withColumns(metadata))
    return artifact_path


def load_model(lake: Lake, name: str, version: int | None = None) -> Row:
    """Return the registry record for a version of the named model, by default the latest."""
    versions = lake.table(MODEL_VERSIONS).read().filter(F.col("name") == name)
    matching = (
        versions if version is None else versions.filter(F.col("version") == version)
    )
    if record := matching.orderBy(F.desc("version")).first():
        return record
    raise MissingModelError(f"{lake.root} has no such version of the model {name}")


def _map_literal(entries: Mapping[str, object], value_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {value_type}>")
