"""Register the warehouse as a catalog database so it can be queried with SQL."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.rows import union_all
from martwright.runtime import quote_sql_string
from martwright.sources.files import Location
from martwright.warehouse.model import TABLES
from martwright.warehouse.store import FOREIGN_KEY, PRIMARY_KEY, Warehouse


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist. Raise ValueError if it exists at a different location."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a valid database name")
    uri = Location(spark, location).qualified()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote_sql_string(uri)}"
    )
    actual_uri = dict(spark.sql(f"DESCRIBE DATABASE `{database}`").collect())[
        "Location"
    ]
    if unquote(actual_uri) != uri:
        raise ValueError(f"database {database} already exists at {actual_uri}")


def create_tables(spark: SparkSession, database: str, location: str) -> Warehouse:
    """Create the database and its ten typed tables if they do not exist, preserving existing data."""
    create_database(spark, database, location)
    warehouse = Warehouse(spark, location, database)
    for table in TABLES:
        warehouse.declare(table)
    return warehouse


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per catalog column with its data type, primary and foreign key metadata, and non-null count."""
    return union_all(_describe_table(spark, database, table.name) for table in TABLES)


def _describe_table(spark: SparkSession, database: str, table_name: str) -> DataFrame:
    df = spark.table(f"`{database}`.{table_name}")
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES `{database}`.{table_name}").collect()
    )
    column_summaries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column.lower()).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(column == properties[PRIMARY_KEY]).alias("is_primary_key"),
            F.lit(properties.get(FOREIGN_KEY + column))
            .cast("string")
            .alias("parent_table"),
            F.count(column).alias("n_filled"),
        )
        for column, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_summaries).alias("columns")).select(
        F.inline("columns")
    )
