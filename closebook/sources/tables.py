"""Typed access to the ledger tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a ledger table with its declared schema.

    The scan is lazy: Catalyst prunes it to the columns a report uses and
    pushes the report's filters (snapshot date, submittal date, folder prefix)
    into the Parquet reader.  Partition columns that the schema does not name
    are left out.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match ``pattern``, by the file system that Spark itself uses.

    Whether something is stored is asked here and not learned from a failed read,
    which could as well be a lost connection or an unreadable file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath()) for f in found or []]
