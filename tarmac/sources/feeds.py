"""Readers for the raw flight feeds and the monitoring tables.

Every reader declares its schema, so Spark never scans data to infer types, and
binds columns by name (Parquet) or by position (CSV with a header).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schemas import LEGACY_SCHEMA, TABLE_SCHEMAS, YEARLY_SCHEMA

# Name of the optional per-row key: a hash of the source file and the row's position in
# it. It identifies a row occurrence (repeated rows get different keys) and does not
# depend on how Spark splits the files, so keyed sampling is repeatable.
ROW_KEY = "_ROW_KEY"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, with_row_key: bool = False) -> DataFrame:
    """Reads a Parquet table under its declared schema when one is known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    if with_row_key:
        df = df.withColumn(ROW_KEY, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    return df


def read_legacy_feed(spark: SparkSession, tables_dir: str, with_row_key: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_feed", with_row_key)


def read_yearly_feed(spark: SparkSession, tables_dir: str, with_row_key: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "yearly_feed", with_row_key)


def csv_scan_legacy(spark: SparkSession, path: str) -> DataFrame:
    """Reads legacy-layout CSV files (a header and 29 columns) under the declared schema."""
    return spark.read.csv(path, schema=LEGACY_SCHEMA, header=True, sep=",", mode="PERMISSIVE")


def csv_scan_yearly(spark: SparkSession, path: str) -> DataFrame:
    """Reads yearly-layout CSV files; ``NA`` is null.

    The files carry an empty 28th field, so the schema declares it (``UNNAMED_27``):
    with a 27-column schema every row would count as malformed.
    """
    return spark.read.csv(
        path, schema=YEARLY_SCHEMA, header=True, sep=",", nullValue="NA", mode="PERMISSIVE"
    )


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads CSV with a header and inferred types (one extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True)
