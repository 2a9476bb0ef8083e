"""Catalog tables and views over the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database if missing, with its folder at ``location``."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{where}")


def register_external(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Register a Parquet table over existing files without copying them.

    An existing table is left as it is; its file listing is refreshed so
    that files added since are read too.
    """
    name = f"{quoted(database)}.{quoted(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {_literal(path)}")
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def register_snapshots(spark: SparkSession, database: str, table: str, columns: str, path: str) -> str:
    """Register an empty table over snapshot folders under ``path``; each snapshot becomes a partition."""
    name = f"{quoted(database)}.{quoted(table)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, snapshot_date DATE) USING parquet "
        f"PARTITIONED BY (snapshot_date) LOCATION {_literal(path)}"
    )
    return name


def snapshot_dates(spark: SparkSession, database: str, table: str) -> list[str]:
    """Dates of a table's snapshots, one for each that is kept."""
    rows = spark.sql(f"SHOW PARTITIONS {quoted(database)}.{quoted(table)}").collect()
    return sorted(row.partition.split("=", 1)[1] for row in rows)


def add_snapshot(spark: SparkSession, database: str, table: str, date: str, path: str) -> None:
    spark.sql(
        f"ALTER TABLE {quoted(database)}.{quoted(table)} ADD IF NOT EXISTS "
        f"PARTITION (snapshot_date = {_literal(date)}) LOCATION {_literal(path)}"
    )


def drop_snapshot(spark: SparkSession, database: str, table: str, date: str) -> None:
    """Take a snapshot out of the table; its files stay where they are."""
    spark.sql(
        f"ALTER TABLE {quoted(database)}.{quoted(table)} DROP IF EXISTS PARTITION (snapshot_date = {_literal(date)})"
    )


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"{quoted(database)}.{quoted(name)}")


def publish_view(df: DataFrame, name: str) -> str:
    """Publish a relation as a view evaluated on every read (session-scoped)."""
    df.createOrReplaceTempView(name)
    return name


def store_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """Keep a query as a view of the database, for every session that sees its catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}")
    return f"{database}.{name}"


def publish_table(df: DataFrame, database: str, name: str, path: str) -> str:
    """Store a relation as a Parquet table at ``path``, replacing it in full."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(
        f"{quoted(database)}.{quoted(name)}"
    )
    spark = df.sparkSession
    spark.catalog.refreshTable(f"{database}.{name}")
    return f"{database}.{name}"
