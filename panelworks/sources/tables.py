"""The input tables and their declared schemas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelworks.operators.columns import require_columns
from panelworks.operators.figures import yearly_figures
from panelworks.presets import DEATH_RATE, DEATHS, INCIDENCE
from panelworks.storage import folders

SCHEMAS = {
    "feeds": "dataset_name string, source_url string, bronze_prefix string, measure_column string, measure string",
    "fetches": "fetch_id bigint, dataset_name string, snapshot_id string, fetched_at timestamp, http_status int",
    "feed_lines": "fetch_id bigint, line_no bigint, line string",
    "envelopes": "file_name string, last_modified timestamp, body string",
    "bronze_objects": "object_key string, last_modified timestamp, size_bytes bigint",
    "bronze_records": """dataset_name string, snapshot_id string, record_no bigint, fetched_at timestamp,
        entity string, code string, raw_year string, raw_value string""",
    "deaths_series": f"country string, year bigint, {DEATHS} double",
    "death_rate_series": f"country string, year bigint, {DEATH_RATE} double",
    "incidence_series": f"country string, year bigint, {INCIDENCE} double",
    "places": "country string, code string, admin_level string, parent string, who_region string",
    "aggregate_names": "country string",
}

SERIES_TABLES = {
    DEATHS: "deaths_series",
    DEATH_RATE: "death_rate_series",
    INCIDENCE: "incidence_series",
}

LOOKUP_TABLES = ("feeds", "places", "aggregate_names")


class Inputs:
    """Reader for input tables, each stored as a `<name>.parquet` file or directory under one root."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def has(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check(self, *names: str) -> None:
        """Raise if a stored table is missing a declared column, which would otherwise be read as nulls."""
        for name in names:
            require_columns(
                self.spark.read.parquet(self.path(name)),
                StructType.fromDDL(SCHEMAS[name]).names,
                name,
            )

    def series(self, *measures: str) -> DataFrame:
        """Read the series tables for the given measures (default: all) in long format: `measure, country, year, value`."""
        series_dfs = (
            self.table(SERIES_TABLES[measure]).select(
                F.lit(measure).alias("measure"),
                "country",
                "year",
                F.col(measure).alias("value"),
            )
            for measure in measures or SERIES_TABLES
        )
        return reduce(DataFrame.unionByName, series_dfs)

    def figures(self, *measures: str) -> DataFrame:
        """Return `series` aggregated to one valid value per measure, country and year."""
        return yearly_figures(self.series(*measures))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
