"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.queries import sql
from postlens.schema import TABLE_SCHEMAS
from postlens.sources.filesystem import SharedPath


def create_df(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def build_input_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing fields with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def write_table(data_dir: Path, name: str, records: Iterable[Mapping]) -> None:
    """Write a corpus input table to Parquet."""
    pq.write_table(
        build_input_table(name, records),
        data_dir / f"{name}.parquet",
        row_group_size=100,
    )


def read_records(data_dir: str | Path, name: str) -> list[dict]:
    """Read a corpus input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def _non_float_sort_key(row: Sequence) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted in ascending order with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring order. Floats are compared within ``tolerance``, other values exactly."""
    actual = sorted(actual, key=_non_float_sort_key)
    expected = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and expected_value is not None:
                assert math.isclose(
                    actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)
    assert len(actual) == len(expected)


def list_checkpoints(spark: SparkSession) -> set[str]:
    """Return the names of the application's checkpoints on disk."""
    return set(SharedPath(spark, spark.sparkContext.getCheckpointDir()).names())


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str | Path, name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows as dicts."""
    return run_sql(data_dir, sql.load_statement(name)).to_pylist()


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, name: str) -> None:
    """Assert that column names, types and rows match the result of the named reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql.load_statement(name))
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values(), strict=True) for table in (actual, expected))
    )


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Inject a failure after data is written but before it is committed, and assert that the block raises."""
    with patch.object(
        SharedPath, "create", side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


def reference_feed_predictions(
    altered: Callable[..., str], data_dir: str, recipe: str
) -> list[tuple]:
    """Return ``(feed_id, post_id, score_fake, score_real, prediction)`` by scoring the feed as test posts in SQL."""
    messages = {
        message["feed_id"]: message for message in read_records(data_dir, "post_feed")
    }
    reference_dir = altered(
        test_posts=[
            {"row_id": feed_id, **message} for feed_id, message in messages.items()
        ]
    )
    return [
        (
            row["row_id"],
            messages[row["row_id"]]["post_id"],
            row["score_fake"],
            row["score_real"],
            row["prediction"],
        )
        for row in run_reference_sql(reference_dir, "trial_predictions")
        if (row["trial"], row["split"]) == (recipe, "test")
    ]
