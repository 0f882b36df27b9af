"""Skew-tolerant left joins against a lookup table with one row per join key."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from postlens.plans.staging import materialize, materialize_measured

BROADCAST_LIMIT_SETTING = "spark.postlens.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 128 << 20
_HASH_ENTRY_BYTES = 48


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def _estimate_row_bytes(table: DataFrame, n_columns: int) -> Column:
    field_sizes = [
        _variable_length_bytes(col(field.name), field.dataType)
        for field in table.schema
    ]
    return sum(field_sizes, lit(_HASH_ENTRY_BYTES + 8 * n_columns).cast("long"))


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size of a value in bytes, excluding its fixed 8-byte slot."""
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            8 + _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            lit(16),
            lambda acc, x: acc + 8 + _variable_length_bytes(x, data_type.elementType),
        )
        return coalesce(size, lit(0))
    return 0


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, unique on ``keys``, with its row count and estimated size."""

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    measures: dict[str, Any]

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], **measures: Column) -> "Lookup":
        """Materialize ``table``, estimating its size and computing the ``measures`` aggregates in the same pass."""
        size = F.sum(_estimate_row_bytes(table, len(table.columns)))
        materialized_df, metrics = materialize_measured(
            table, n_rows=count("*"), n_bytes=size, **measures
        )
        return cls(
            materialized_df,
            tuple(keys),
            metrics.pop("n_rows"),
            metrics.pop("n_bytes") or 0,
            metrics,
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the whole table is within the session's broadcast limit."""
        return self.n_bytes <= get_broadcast_limit(self.table.sparkSession)

    def select(self, *cols: Column | str) -> "Lookup":
        """Return a lookup with the same keys and the given numeric columns, without rescanning the data."""
        table = self.table.select(*self.keys, *cols)
        size_delta = 8 * self.n_rows * (len(table.columns) - len(self.table.columns))
        return Lookup(
            table, self.keys, self.n_rows, self.n_bytes + size_delta, self.measures
        )

    def attach(self, fact_df: DataFrame) -> DataFrame:
        """Left join ``fact_df`` to the lookup table. Unmatched rows get null lookup columns.

        A table within the broadcast limit is broadcast in full. Otherwise, only the hot keys of ``fact_df``
        are broadcast, and the remaining keys, which are too infrequent to cause skew, use a shuffle join.
        That path reads ``fact_df`` three times, the first time eagerly to count its keys.
        """
        keys = list(self.keys)
        if self.fits_broadcast:
            return fact_df.join(broadcast(self.table), keys, "left")
        table = self.table.hint("merge")
        hot_flag_col = f"_hot_{uuid.uuid4().hex}"
        hot_df = materialize(
            self._hot_keys(fact_df)
            .join(table, keys, "left")
            .withColumn(hot_flag_col, lit(True))
        )
        joined_df = fact_df.join(broadcast(hot_df), keys, "left")
        is_hot_or_null = greatest(
            col(hot_flag_col).isNotNull(), *(col(key).isNull() for key in keys)
        )
        cold_df = (
            joined_df.filter(~is_hot_or_null)
            .drop(*set(hot_df.columns).difference(keys))
            .join(table, keys, "left")
        )
        return joined_df.filter(is_hot_or_null).drop(hot_flag_col).union(cold_df)

    def _hot_keys(self, fact_df: DataFrame) -> DataFrame:
        """Return the keys whose fraction of ``fact_df`` rows is at least the fraction of the broadcast limit they use.

        The row fractions sum to one, so the selected keys together fit within the limit regardless of key length.
        """
        key_counts = fact_df.groupBy(*self.keys).agg(count("*").alias("_uses"))
        key_counts, metrics = materialize_measured(key_counts, total=F.sum("_uses"))
        budget_per_row = get_broadcast_limit(fact_df.sparkSession) / (
            metrics["total"] or 1
        )
        is_hot = col("_uses") * budget_per_row >= _estimate_row_bytes(
            key_counts, len(self.table.columns) + 1
        )
        return key_counts.filter(is_hot).select(*self.keys)
