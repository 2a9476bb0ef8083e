"""Reading catalogue tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenmart.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_lake_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_lake_tables(spark: SparkSession, folder: str, names=TABLES) -> dict[str, DataFrame]:
    return {name: read_lake_table(spark, folder, name) for name in names}
