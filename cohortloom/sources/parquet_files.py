"""Read Parquet tables using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.sources.files import HadoopFileSystem


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder, returning only the schema columns present in the data.

    Given the full schema, Spark would fill a missing column with nulls rather than fail. Checking
    one footer usually confirms that all columns are present, which avoids a schema inference job.
    """
    if not HadoopFileSystem(spark).parquet_has(path, schema.names):
        existing_cols = {name.lower() for name in spark.read.parquet(path).columns}
        schema = StructType([field for field in schema if field.name in existing_cols])
    return spark.read.schema(schema).parquet(path)
