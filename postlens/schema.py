"""Input table schemas, and the label and split constants shared by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, timestamp_add, unix_micros
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from postlens.errors import InputError

FAKE, REAL, HUMOR = "fake", "real", "humor"
LABELS = (FAKE, REAL)

TRAIN, TEST = "train", "test"
SPLITS = (TRAIN, TEST)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Schema of a post file record, with fields in file order.
POST_RECORD_SCHEMA = _schema(
    post_id=_ID,
    post_text=_TEXT,
    user_id=_ID,
    image_ids=_TEXT,
    username=_TEXT,
    posted_at=_TEXT,
    label=_TEXT,
)
POST_COLUMNS = tuple(POST_RECORD_SCHEMA.names)

# row_id is unique within a table and preserves the row order of the source file.
POSTS_SCHEMA = StructType([StructField("row_id", _ID), *POST_RECORD_SCHEMA])

TABLE_SCHEMAS = {
    "train_posts": POSTS_SCHEMA,
    "test_posts": POSTS_SCHEMA,
    "post_lines": _schema(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    "post_feed": _schema(
        feed_id=_ID,
        received_at=_TIME,
        post_id=_ID,
        post_text=_TEXT,
        user_id=_ID,
        image_ids=_TEXT,
        username=_TEXT,
        created_at=_TIME,
    ),
    "language_samples": _schema(sample_id=_ID, lang=_TEXT, sample_text=_TEXT),
    "stop_words": _schema(word=_TEXT, lang=_TEXT),
    "term_stop_words": _schema(word=_TEXT),
    "noun_lemmas": _schema(lemma=_TEXT),
    "noun_exceptions": _schema(form=_TEXT, lemma=_TEXT),
    "glossary": _schema(word=_TEXT, lang=_TEXT, sense_no=_ID, main_word=_TEXT),
}


def _to_utc_ntz(column: str) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(column), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, raising ``InputError`` on missing columns or type mismatches.

    TIMESTAMP columns are first converted to TIMESTAMP_NTZ in UTC.
    """
    for column in [column for column, dtype in df.dtypes if dtype == "timestamp"]:
        df = df.withColumn(column, _to_utc_ntz(column))
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise InputError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*schema.names)
