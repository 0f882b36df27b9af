"""Read and write post files: UTF-8 TSV with a header line and the fields of ``schema.POST_RECORD_SCHEMA``.

A field that starts with a double quote extends to the next quote not escaped by doubling, and may contain tabs and
newlines. Other quotes and backslashes are literal. Empty and missing fields are null, and
whitespace is not trimmed. Records end in LF or CRLF.

Fields are mapped by position, or optionally by the column names in each file's header.

For a record with an unclosed quote, only the first line is rejected, so subsequent records are still read. Malformed
files can be read with ``recover``, which adds three rules. A line that starts with ten or more digits and a tab always
starts a record, so an unmatched quote cannot be closed by one in a later post. Text after a closing quote is appended
to the unquoted field value. One trailing carriage return is stripped from every line, even inside quotes.

Files are identified by name only. A very large file may also be supplied as a ``file_name=<name>.parts`` folder
of part files, which are read in name order.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    col,
    concat,
    concat_ws,
    floor,
    get,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField

from postlens.errors import InputError
from postlens.functions.shapes import explode_rows, alias_columns
from postlens.plans.lookup import Lookup
from postlens.plans.numbering import with_running_sums
from postlens.plans.staging import (
    scratch_folder,
    get_shuffle_partitions,
    stage_as_parquet,
)
from postlens.schema import POST_COLUMNS, POST_RECORD_SCHEMA
from postlens.sources.records import (
    CHUNK_LINES,
    ENDS_IN_QUOTES,
    FIELD,
    QUOTED_BODY,
    assemble_records,
    strip_carriage_return,
)

# Maps header names to table column names, in file order.
HEADER_TO_COLUMN = {
    "tweetId": "post_id",
    "tweetText": "post_text",
    "userId": "user_id",
    "imageId(s)": "image_ids",
    "username": "username",
    "timestamp": "posted_at",
    "label": "label",
}

# Header columns that must be present to load a file by column name.
REQUIRED_COLUMNS = ("tweetId", "tweetText", "imageId(s)", "label")

EXPORT_FILE_BYTES = 256 << 20
# Spark pads part numbers to five digits, so part file names would sort incorrectly beyond this limit.
_MAX_ORDERED_PARTS = 100_000
_PARTS_PREFIX = "file_name="
_PARTS_SUFFIX = ".parts"
_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | Sequence[str]
) -> DataFrame:
    """Read the files under ``paths`` as a batch or stream of lines, each with its source file and block offset."""
    text_df = (
        reader.options(lineSep="\n", recursiveFileLookup=True)
        .schema("value string")
        .text(paths)
    )
    path = col("_metadata.file_path")
    parent = substring_index(substring_index(path, "/", -2), "/", 1)
    # A parts folder name is encoded three times: by restore_files, by Spark, and as part of the URI.
    encoded_name = substring(
        parent,
        len(_PARTS_PREFIX) + 1,
        length(parent) - len(_PARTS_PREFIX + _PARTS_SUFFIX),
    )
    multipart_name = url_decode(_percent_decode(_percent_decode(encoded_name)))
    is_multipart = parent.startswith(_PARTS_PREFIX) & parent.endswith(_PARTS_SUFFIX)
    base_name = _percent_decode(substring_index(path, "/", -1))
    return text_df.select(
        when(is_multipart, multipart_name).otherwise(base_name).alias("file_name"),
        path.alias("_path"),
        col("_metadata.file_block_start").alias("_block"),
        col("value").alias("line"),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def list_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map the name of each non-empty file under ``folder`` to its paths for :func:`read_records`, sorted by name."""
    paths_by_name = defaultdict(list)
    for uri in scan_lines(spark.read, folder).inputFiles():
        path = unquote(uri)
        parent, name = path.split("/")[-2:]
        if parent.startswith(_PARTS_PREFIX) and parent.endswith(_PARTS_SUFFIX):
            name = unquote_plus(
                unquote(parent.removeprefix(_PARTS_PREFIX).removesuffix(_PARTS_SUFFIX))
            )
        elif name in paths_by_name:
            raise InputError(f"{folder} holds more than one file named '{name}'")
        paths_by_name[name].append(_GLOB_CHARACTER.sub(r"\\\g<0>", path))
    return dict(sorted(paths_by_name.items()))


def parse_records(
    records: DataFrame, by_header: bool = False, recover: bool = False
) -> DataFrame:
    """Parse records into typed post columns. Invalid records get a ``reason``; they and headers keep their raw text.

    With ``by_header``, fields are mapped by exact header name. Unknown columns are ignored and missing ones are
    null, but a file missing any of ``REQUIRED_COLUMNS`` is rejected entirely, including its header. ``recover`` must
    match the value used to assemble the records.
    """
    record = col("record")
    if not recover:
        trimmed = when(col("oversized"), record).otherwise(
            strip_carriage_return(record)
        )
        records = records.withColumn("record", trimmed)
    positions, n_fields, has_missing_columns = (
        range(len(HEADER_TO_COLUMN)),
        len(HEADER_TO_COLUMN),
        lit(False),
    )
    if by_header:
        records = _build_header_layouts(records).attach(records)
        positions, n_fields, has_missing_columns = (
            col("_places"),
            col("_n_fields"),
            col("_incomplete"),
        )
    raw_values = {
        name: nullif(get("_fields", positions[i]), lit(""))
        for i, name in enumerate(POST_COLUMNS)
    }
    values = {
        field.name: _cast_field(raw_values[field.name], field)
        for field in POST_RECORD_SCHEMA
    }
    reason = (
        when(has_missing_columns, "missing_column")
        .when(col("record_no") == 0, None)
        .when(col("oversized"), "oversized_record")
        .when(record.contains('"') & record.rlike(ENDS_IN_QUOTES), "unclosed_quote")
        .when(size("_fields") > n_fields, "too_many_fields")
    )
    for field in POST_RECORD_SCHEMA:
        if field.dataType == LongType():
            reason = reason.when(
                raw_values[field.name].isNotNull() & values[field.name].isNull(),
                f"bad_{field.name}",
            )
    # A generator blocks predicate pushdown. With a projection, pushed filters would re-split the record for each field.
    split_df = records.select(
        "*", explode_rows([{"_fields": _split_fields(record, recover)}])
    )
    parsed_df = split_df.select(
        "file_name",
        "record_no",
        "piece_no",
        "record",
        *alias_columns(**values, reason=reason),
    )
    return parsed_df.withColumn("record", when(~is_accepted(), record))


def _parse_header_names(header: Column) -> Column:
    return _split_fields(regexp_replace(header, "\\A\ufeff", ""))


def _build_header_layouts(records: DataFrame) -> Lookup:
    names = col("_names")
    headers = records.filter("record_no = 0").select(
        "file_name", _parse_header_names(col("record")).alias("_names")
    )
    layout = alias_columns(
        _places=array(
            *(array_position(names, name).cast("int") - 1 for name in HEADER_TO_COLUMN)
        ),
        _n_fields=size(names),
        _incomplete=size(array_except(lit(list(REQUIRED_COLUMNS)), names)) > 0,
    )
    return Lookup.of(headers.select("file_name", *layout), ["file_name"])


def validate_header(header: Column) -> dict[str, Column]:
    """Return expressions listing the missing, unknown and out-of-order columns of a header line."""
    actual = _parse_header_names(header)
    expected = lit(list(HEADER_TO_COLUMN))
    actual_order = array_intersect(actual, expected)
    expected_order = array_intersect(expected, actual)
    return {
        "missing_columns": array_except(expected, actual),
        "unknown_columns": array_except(actual, expected),
        "misplaced_columns": F.filter(
            actual_order, lambda name, i: name != expected_order[i]
        ),
    }


def _split_fields(record: Column, recover: bool = False) -> Column:
    def unquote_field(field: Column) -> Column:
        if recover:
            body, suffix = (
                regexp_extract(field, rf'(?s)\A"({QUOTED_BODY})"(.*)', group)
                for group in (1, 2)
            )
            unquoted = concat(replace(body, lit('""'), lit('"')), suffix)
            return when(field.startswith('"'), unquoted).otherwise(field)
        body = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        # If text follows the closing quote, the quotes are part of the value.
        return when(field.rlike(rf'\A"{QUOTED_BODY}"\z'), body).otherwise(field)

    fields = regexp_extract_all(concat(record, lit("\t")), lit(rf"\G({FIELD})\t"), 1)
    return when(record.contains('"'), transform(fields, unquote_field)).otherwise(
        split(record, "\t")
    )


def _cast_field(text: Column, field: StructField) -> Column:
    if field.dataType == LongType():
        # A cast alone would also accept a plus sign and surrounding whitespace.
        return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))
    return text


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    by_header: bool = False,
    recover: bool = False,
) -> DataFrame:
    """Read all records and headers under ``paths``; see :func:`get_accepted_records` and :func:`get_rejected_records`."""
    return parse_records(
        assemble_records(scan_lines(spark.read, paths), recover=recover),
        by_header,
        recover,
    )


def is_accepted() -> Column:
    """Return a predicate matching valid parsed records, excluding headers."""
    return (col("record_no") > 0) & col("reason").isNull()


def is_rejected() -> Column:
    """Return a predicate matching parsed records that should be quarantined."""
    return col("reason").isNotNull()


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid typed records with their file name and record number."""
    return records.filter(is_accepted()).drop("piece_no", "record", "reason")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their position, rejection reason and full raw text."""
    return records.filter(is_rejected()).select(
        "file_name", "record_no", "piece_no", "reason", "record"
    )


def is_record_start() -> Column:
    """Return a predicate matching the first row of each record, excluding headers."""
    return (col("record_no") > 0) & (col("piece_no") == 0)


def summarize_rejections(quarantine_df: DataFrame) -> DataFrame:
    """Return one row per rejected record, with its position and rejection reason."""
    return quarantine_df.filter(is_record_start()).select(
        "file_name", "record_no", "reason"
    )


def number_in_file_order(records: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Return the accepted records as posts with sequential IDs from 0, ordered by file name and record number.

    Posts are staged once with per-chunk row numbers, so only the chunk counts need a global sort.
    """
    chunk_keys = ("file_name", "_stretch")
    row_number = F.row_number().over(
        Window.partitionBy(*chunk_keys).orderBy("record_no")
    )
    posts = get_accepted_records(records).withColumn(
        "_stretch", floor(col("record_no") / CHUNK_LINES)
    )
    staged_df = stage_as_parquet(posts.withColumn("_place", row_number), "posts")
    chunk_offsets = with_running_sums(
        staged_df.groupBy(*chunk_keys).count(), chunk_keys, _end=col("count")
    )
    row_id = col("_end") - col("count") + col("_place") - 1
    return (
        Lookup.of(chunk_offsets, chunk_keys)
        .attach(staged_df)
        .select(row_id.alias(id_column), *POST_COLUMNS)
    )


def _range_partition_and_sort(
    df: DataFrame, n_partitions: int, *sort_keys: str
) -> DataFrame:
    return df.repartitionByRange(
        min(n_partitions, _MAX_ORDERED_PARTS), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def write_posts(
    posts: DataFrame, folder: str, file_bytes: int = EXPORT_FILE_BYTES
) -> None:
    """Write posts to a new folder as post files of about ``file_bytes``, whose names sort in ``row_id`` order."""
    (n_bytes,) = posts.agg(
        F.sum(octet_length(concat_ws("\t", *POST_COLUMNS)) + 1)
    ).first()
    sorted_df = _range_partition_and_sort(
        posts, ceil((n_bytes or 1) / file_bytes), "row_id"
    )
    sorted_df.select(*HEADER_TO_COLUMN.values()).toDF(*HEADER_TO_COLUMN).write.csv(
        folder,
        header=True,
        sep="\t",
        lineSep="\n",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def restore_files(post_lines: DataFrame, folder: str) -> None:
    """Reconstruct the original files from an archive of ``(file_name, line_id, line_text)`` rows.

    Each file becomes a folder of part files, so large files can be written in parallel.
    Existing files in ``folder`` are preserved.
    """
    encoded_df = post_lines.withColumn(
        "file_name", concat(url_encode("file_name"), lit(_PARTS_SUFFIX))
    )
    lines = _range_partition_and_sort(
        encoded_df,
        get_shuffle_partitions(encoded_df.sparkSession),
        "file_name",
        "line_id",
    )
    lines.select("file_name", "line_text").write.mode("append").partitionBy(
        "file_name"
    ).text(folder, lineSep="\n")


def restore_inbox(post_lines: DataFrame) -> str:
    """Restore archived files to a new scratch folder and return its path."""
    inbox = scratch_folder(post_lines.sparkSession, "inbox")
    restore_files(post_lines, inbox)
    return inbox
