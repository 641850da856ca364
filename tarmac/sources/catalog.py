"""Catalog tables and file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import path_exists


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_create_if_absent(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Writes ``df`` as a Parquet table at ``location`` only when ``name`` is free.

    An existing table is left untouched. A location that already holds a table (for
    example written by an earlier session whose catalog is gone) is registered as
    it is, not rewritten. Returns the table as stored.
    """
    if not table_exists(spark, name):
        if path_exists(spark, location + "/_SUCCESS"):
            spark.catalog.createTable(name, path=location, source="parquet")
        else:
            (
                df.write.format("parquet")
                .mode("ignore")
                .option("path", location)
                .saveAsTable(name)
            )
    return spark.table(name)


def table_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.table(name)
    return df.select(*columns) if columns else df


def catalog_list(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables of a database (the current one by default) as a DataFrame."""
    db = database or spark.catalog.currentDatabase()
    return spark.sql(f"SHOW TABLES IN `{db}`")


def table_describe(spark: SparkSession, name: str) -> DataFrame:
    """Column names, types and storage details of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}")


def schema_report(df: DataFrame) -> DataFrame:
    """Column name, type and nullability of a DataFrame, one row per column."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, nullable boolean")


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes CSV with a header to a new folder.

    ``single_file`` merges the output into one file; use it only for small results.
    """
    out = df.coalesce(1) if single_file else df
    out.write.csv(path, header=True)


def cached_scan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keeps only the columns later queries need and caches them; call ``unpersist`` after."""
    return df.select(*columns).persist()
