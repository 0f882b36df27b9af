"""Read Parquet input tables, each stored as a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from postlens.errors import InputError
from postlens.schema import TABLE_SCHEMAS, conform_to_schema
from postlens.sources.filesystem import SharedPath


def table_location(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    location = table_location(folder, name)
    if not SharedPath(spark, location).exists():
        raise InputError(f"the input table {location} does not exist")
    return conform_to_schema(
        spark.read.parquet(location), TABLE_SCHEMAS[name], location
    )
