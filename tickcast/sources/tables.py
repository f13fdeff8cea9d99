"""Readers for the stored tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickcast.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Lazily read a stored table with its declared schema.

    ``fmt`` may be any Spark data source that carries the same columns
    (parquet, orc, json); filters and projections applied afterwards are
    pushed into the scan by Catalyst.
    """
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    path = table_path(base_dir, name) if fmt == "parquet" else os.path.join(base_dir, name)
    return spark.read.format(fmt).schema(TABLES[name]).load(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).security_prices``."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name, self.fmt)
        raise AttributeError(name)
