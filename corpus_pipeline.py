"""Turn raw documents into token ids: drop toxic texts, near duplicates and test data, mask secrets, and encode.

Each stage takes a session, the output of the previous stage, and the input table directory. Its result is
checkpointed to Parquet and read back, so losing an executor never recomputes more than part of one stage.

Each text is evaluated as a whole. A null or empty text matches nothing and produces no tokens, and nulls in other
columns pass through. The second stage removes duplicate rows, but keeps different texts that share an id. Extra
columns pass unchanged through all stages but the last, regardless of their names. Empty input yields empty output.
"""

import argparse
from collections.abc import Callable
from functools import wraps
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from postlens.errors import InputError
from postlens.llm import byte_bpe
from postlens.llm.decontamination import find_contamination
from postlens.llm.jaccard_join import drop_near_duplicates
from postlens.llm.queries import RANKS, round_trip_digests, toxicity_model
from postlens.llm.secrets import scan_secrets
from postlens.llm.tables import (
    prepare_text_scan,
    read_input,
    resolve_tokenizer_path,
    working_name,
)
from postlens.plans.staging import scratch_folder
from postlens.session import build_session
from postlens.sources.filesystem import SharedPath

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Marker files that record a run's input path and that a stage's output is complete.
_INPUT, _FINISHED = "_INPUT", "_FINISHED"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _preserve_input_columns(stage: Stage) -> Stage:
    """Alias extra columns to avoid name collisions inside ``stage``, and return only the input's columns."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in COLUMNS else working_name("further")
            for name in docs.columns
        ]
        return (
            stage(spark, prepare_text_scan(docs.toDF(*aliases)), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` for rows whose text changed."""
    n_chars = when(text != col("text"), length(text)).otherwise(col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars})


@_preserve_input_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop all documents predicted to be toxic."""
    return toxicity_model(docs, sf_dir).score(docs).filter("predicted = 0")


@_preserve_input_columns
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


@_preserve_input_columns
def drop_test_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from those below the contamination threshold."""
    flagged_df = find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    return _replace_text(flagged_df.filter("NOT contaminated"), col("clean_text"))


@_preserve_input_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every credential that is not a widely copied example."""
    return _replace_text(scan_secrets(docs, "doc_id", "source"), col("redacted_text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and of the decoded text."""
    encoded_df = byte_bpe.encode(
        prepare_text_scan(docs), resolve_tokenizer_path(RANKS), verify=True
    )
    return encoded_df.select(
        "doc_id", "n_tokens", *round_trip_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_test_data),
    ("secrets", mask_secrets),
    ("byte_bpe", encode),
]


def _resolve_stage_folder(output: SharedPath, name: str) -> SharedPath:
    """Return the stage's completed output folder, or the first unused attempt folder if there is none."""
    folders = (
        output / (f"{name}-retry-{attempt}" if attempt else name) for attempt in count()
    )
    return next(
        folder
        for folder in folders
        if (folder / _FINISHED).exists() or not folder.exists()
    )


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage writes to its own folder under ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
    All inputs are validated before the first stage starts. A rerun with the same input and ``output`` skips completed
    stages and retries an interrupted one in ``<name>-retry-<n>``.
    """
    docs, *_ = (
        read_input(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    )
    if missing := [column for column in COLUMNS if column not in docs.columns]:
        raise InputError(
            f"the documents in {sf_dir} lack the columns {', '.join(missing)}"
        )
    if not resolve_tokenizer_path(RANKS).exists():
        raise InputError(
            f"the vocabulary {resolve_tokenizer_path(RANKS)} does not exist"
        )
    root = SharedPath(spark, output or scratch_folder(spark, "corpus"))
    if not (root / _INPUT).exists():
        (root / _INPUT).create(sf_dir)
    if (recorded_input := (root / _INPUT).read_text()) != sf_dir:
        raise InputError(f"{root.uri} holds a run on the input {recorded_input}")
    for name, stage in STAGES:
        folder = _resolve_stage_folder(root, name)
        if not folder.exists():
            stage(spark, docs, sf_dir).write.parquet(folder.uri)
            (folder / _FINISHED).create("")
        docs = spark.read.parquet(folder.uri)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder in which each stage writes its table"
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
