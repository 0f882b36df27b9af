"""Small helpers for building report rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def alias_columns(**values: Any) -> list[Column]:
    """Alias each value with its keyword name. Plain Python values become literals."""
    return [lit(value).alias(name) for name, value in values.items()]


def bigint(value: int) -> Column:
    """Return a literal cast to bigint, regardless of its magnitude."""
    return lit(value).cast("long")


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that explodes each input row into ``rows``, e.g. to unpivot a wide aggregate."""
    return inline(array(*(struct(*alias_columns(**row)) for row in rows)))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literal rows without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(explode_rows(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(tag_col: str, dfs_by_tag: Mapping[Any, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column named ``tag_col`` that holds each one's key."""
    return union_all(
        df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )
