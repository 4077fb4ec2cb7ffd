"""Access to the input tables, each stored as a `<name>.parquet` file or directory under a common root."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.presets.scores import PUBLISHED_SCORE_TABLES
from wardline.sources.files import StoragePath, fingerprint
from wardline.sources.literals import literal_frame
from wardline.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from wardline.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

# Spark config key for using the weights in `presets.scores` instead of the input score tables.
BUILT_IN_WEIGHTS_KEY = "spark.wardline.builtInWeights"


def build_published_score_table(spark: SparkSession, name: str) -> DataFrame:
    """Build the named score table from the published code lists and weights."""
    return literal_frame(spark, PUBLISHED_SCORE_TABLES[name], SCHEMAS[name])


class Warehouse:
    """Loads input tables by name, validating each against its declared schema on first access.

    DataFrames passed as keyword arguments override the tables in the directory, so inputs can also come
    from a catalogue or a database.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self.built_in_weights = (
            spark.conf.get(BUILT_IN_WEIGHTS_KEY, "false").lower() == "true"
        )
        self._given = set(tables)
        self._tables = {
            name: conform_to_schema(df, name) for name, df in tables.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(self._read(name), name)
        return self._tables[name]

    def check(self, *names: str) -> dict[str, DataFrame]:
        """Validate and return the named tables, so a job fails fast on a bad schema before writing anything."""
        run_concurrently(
            self.spark,
            {
                name: partial(self.__getitem__, name)
                for name in names
                if name not in self._tables
            },
        )
        return {name: self[name] for name in names}

    def fingerprint(self, *names: str) -> str | None:
        """Hash the tables' file paths, sizes and modification times; return None if any was passed as a DataFrame."""
        if self._given.intersection(names):
            return None
        return fingerprint(
            self.spark,
            [self._path(name) for name in names if not self._is_built_in(name)],
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, conformed to its declared schema.

        The read schema is inferred from existing files, if any, and columns are cast as in a batch read.
        """
        path = self._path(name)
        storage_path = StoragePath(self.spark, path)
        has_files = any(
            not entry.startswith(("_", ".")) for entry in storage_path.names()
        )
        reader = self.spark.readStream.schema(
            self._read(name).schema if has_files else SCHEMAS[name]
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source requires a directory or a glob, so a single file is passed as a glob.
        return conform_to_schema(
            reader.parquet(
                f"{self.folder}/{{{name}.parquet}}" if storage_path.is_file() else path
            ),
            name,
        )

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"

    def _is_built_in(self, name: str) -> bool:
        return self.built_in_weights and name in PUBLISHED_SCORE_TABLES

    def _read(self, name: str) -> DataFrame:
        if self._is_built_in(name):
            log.info("using the built-in weights as %s", name)
            return build_published_score_table(self.spark, name)
        if (
            name in PUBLISHED_SCORE_TABLES
            and not StoragePath(self.spark, self._path(name)).exists()
        ):
            raise SchemaError(
                f"table {name} is missing; supply it, or set {BUILT_IN_WEIGHTS_KEY} to use the built-in one"
            )
        return self.spark.read.parquet(self._path(name))
