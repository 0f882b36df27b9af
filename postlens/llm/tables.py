"""Helpers to read, validate, deduplicate and prepare the input tables of the corpus operators."""

import logging
import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    to_json,
    unhex,
    when,
)

from postlens.errors import InputError
from postlens.llm.batches import SLICE_BYTES
from postlens.plans.lookup import Lookup
from postlens.plans.staging import materialize, spread
from postlens.sources.filesystem import SharedPath
from postlens.sources.tables import table_location

logger = logging.getLogger(__name__)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with all its columns, and validate that the required ones are present."""
    location = table_location(folder, name)
    if not SharedPath(spark, location).exists():
        raise InputError(f"the input table {location} does not exist")
    df = spark.read.parquet(location)
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise InputError(f"{location} lacks the columns {', '.join(missing)}")
    return df


def prepare_text_scan(df: DataFrame) -> DataFrame:
    """Prepare a text scan for expensive processing: repartition small inputs and limit the Arrow batch size.

    Spark's default batch of 10,000 documents is held in several copies off-heap, so this sets a byte limit on the
    session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return spread(df)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


def working_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column. The struct is evaluated only once."""
    struct_col = working_name("fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, treating null as the empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def _find_duplicate_ids(df: DataFrame, id_column: str, count_col: str) -> Lookup:
    counts = (
        df.filter(col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(count("*").alias(count_col))
    )
    return Lookup.of(counts.filter(col(count_col) > 1), [id_column])


def deduplicate_by_id(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep the greatest row per id by ``order_by``, and warn about duplicates. Rows with a null id are all kept.

    Only the ids are shuffled to detect duplicates, and a table with unique ids is returned unchanged.
    """
    count_col = working_name("n_rows")
    row_col = working_name("row")
    duplicate_ids = _find_duplicate_ids(df, id_column, count_col)
    if not duplicate_ids.n_rows:
        return df
    logger.warning(
        "%d values of %s stand on several rows, of which one each is judged",
        duplicate_ids.n_rows,
        id_column,
    )
    flagged = duplicate_ids.attach(df.select(id_column, F.struct("*").alias(row_col)))
    sort_key = F.struct(
        *(col(row_col)[column] for column in order_by), to_json(row_col)
    )
    deduplicated = (
        flagged.filter(col(count_col).isNotNull())
        .groupBy(id_column)
        .agg(max_by(row_col, sort_key).alias(row_col))
    )
    return (
        flagged.filter(col(count_col).isNull())
        .select(row_col)
        .union(deduplicated.select(row_col))
        .select(f"{row_col}.*")
    )


def with_unambiguous_id(
    df: DataFrame, id_column: str, content_column: str, output_column: str
) -> DataFrame:
    """Deduplicate by id and ``content_column``, and add the id, cast to long, as ``output_column``.

    The new column is null where one id has conflicting contents. As in :func:`deduplicate_by_id`, full rows are
    shuffled only for duplicate ids.
    """
    long_id = col(id_column).cast("long")
    rows = df.select(long_id.alias("id"), F.struct("*").alias("row"))
    duplicate_ids = _find_duplicate_ids(rows, "id", "n_rows")
    if not duplicate_ids.n_rows:
        return df.withColumn(output_column, long_id)
    flagged = duplicate_ids.attach(rows)
    versions = flagged.filter("n_rows IS NOT NULL").groupBy(
        "id", sha2(col("row")[content_column], 256)
    )
    versions = materialize(
        versions.agg(max_by("row", to_json("row")).alias("row")).select("id", "row")
    )
    deduplicated = (
        _find_duplicate_ids(versions, "id", "n_rows")
        .attach(versions)
        .unionByName(flagged.filter("n_rows IS NULL"))
    )
    return deduplicated.select(
        "row.*", when(col("n_rows").isNull(), col("id")).alias(output_column)
    )
