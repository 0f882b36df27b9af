"""Predefined queries. Each applies one corpus operator to a full input table and reports on every row.

Large outputs, such as token ids or formatted text, are reported as digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    crc32,
    expr,
    flatten,
    format_string,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_sum,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from postlens.functions.shapes import bigint, alias_columns
from postlens.llm import byte_bpe
from postlens.llm.chat_windows import (
    build_chat_sections,
    extract_loss_targets,
    parse_turns,
)
from postlens.llm.conversation_repair import FAULTS
from postlens.llm.decontamination import find_contamination
from postlens.llm.edit_tables import DELETE
from postlens.llm.embedding_dedup import find_near_duplicate_vectors
from postlens.llm.jaccard_join import cluster_by_jaccard
from postlens.llm.license_templates import FAMILY_NAMES
from postlens.llm.licenses import scan_licenses
from postlens.llm.periodic_runs import find_periodic_runs
from postlens.llm.pivot_search import PivotTable
from postlens.llm.secrets import SECRET_KINDS, scan_secrets
from postlens.llm.tables import prepare_text_scan, read_input, resolve_tokenizer_path
from postlens.llm.token_counts import count_tokens
from postlens.llm.toxicity import ToxicityModel, fit_toxicity, join_toxicity_labels
from postlens.llm.url_reputation import UrlRule, classify_urls
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import materialize, spread

register_pickle_by_value(__name__)

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table and prepare it for text processing."""
    return prepare_text_scan(read_input(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at a cosine similarity of 0.93."""
    return find_near_duplicate_vectors(
        read_input(spark, folder, "embeddings"), within="label"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    return count_tokens(
        read_documents(spark, folder), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def chat_audit(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, then reconstruct each one's turns and loss targets from its windows alone.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_sha256`` hashes all
    text under the loss mask. Partial digests cannot be merged, so the sections of a long conversation are streamed
    through the hash in order.
    """

    def format_new_turns(window: Column) -> Column:
        turns = F.filter(
            parse_turns(window["text"]), lambda _, index: index >= window["n_repeated"]
        )
        return transform(
            turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        )

    targets = transform(
        "windows",
        lambda window: extract_loss_targets(window["text"], window["loss_spans"]),
    )
    reconstructed = build_chat_sections(
        conversations, resolve_tokenizer_path(TOKENIZER)
    ).withColumns(
        {
            "lines": flatten(transform("windows", format_new_turns)),
            "loss": array_join(flatten(targets), ""),
        }
    )
    audit_columns = alias_columns(
        n_turns=size("lines").cast("long"),
        turns_sha256=array_join("lines", ""),
        loss_chars=length("loss").cast("long"),
        loss_sha256=col("loss"),
        formatted_chars=length(array_join("windows.text", "")).cast("long"),
        n_windows=size("windows").cast("long"),
    )
    summaries = reconstructed.select("conv_id", "section", *audit_columns)
    digests = {name: sha2(name, 256) for name in ("turns_sha256", "loss_sha256")}
    unsplit = summaries.where("section IS NULL").withColumns(digests)
    sections = (
        summaries.where("section IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section")
    )
    return unsplit.drop("section").union(
        _aggregate_by_first_column(sections.drop("section"))
    )


def _aggregate_by_first_column(sorted_df: DataFrame) -> DataFrame:
    """Aggregate consecutive rows with the same key, summing numeric columns and hashing string columns."""
    key_column, *value_columns = sorted_df.columns
    string_columns = {name for name, dtype in sorted_df.dtypes[1:] if dtype == "string"}
    schema = to_arrow_schema(sorted_df.schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = []
        for key, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(key_column),
        ):
            digests, sums = {
                name: hashlib.sha256() for name in string_columns
            }, dict.fromkeys(set(value_columns) - string_columns, 0)
            for row in rows:
                for name, digest in digests.items():
                    digest.update(row[name].encode())
                sums = {name: total + row[name] for name, total in sums.items()}
            output_rows.append(
                {
                    key_column: key,
                    **sums,
                    **{name: digest.hexdigest() for name, digest in digests.items()},
                }
            )
            if len(output_rows) == 10_000:
                yield pa.RecordBatch.from_pylist(output_rows, schema)
                output_rows = []
        yield pa.RecordBatch.from_pylist(output_rows, schema)

    return sorted_df.mapInArrow(aggregate_partition, sorted_df.schema)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate a classifier."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` using the labels in ``folder``, excluding the holdout set."""
    labels = read_input(documents.sparkSession, folder, "labels")
    return fit_toxicity(
        join_toxicity_labels(documents, labels.where(~is_held_out(col("doc_id"))))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = read_documents(spark, folder)
    scored = toxicity_model(documents, folder).score(documents)
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )


def url_report(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule]
) -> DataFrame:
    """Classify each page by its matching rule, falling back to its host's reputation in the ``(url, bad)`` outcomes."""
    classified = classify_urls(pages, outcomes, rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def round_trip_digests() -> list[Column]:
    """Return digest columns for the token ids and decoded bytes of a verified encoding."""
    return alias_columns(
        ids_sha256=sha2("token_ids", 256), decoded_sha256=sha2("decoded", 256)
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = byte_bpe.encode(
        read_documents(spark, folder), resolve_tokenizer_path(RANKS), verify=True
    )
    return encoded.select("doc_id", "n_tokens", *round_trip_digests())


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences and the word positions where it mentions one of the three common families."""
    scanned = scan_licenses(read_documents(spark, folder))
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.select(
        "doc_id", "n_words", "labels", "score", base_matches.alias("base")
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and which benchmark items they match."""
    contamination = find_contamination(
        read_documents(spark, folder), read_input(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count. A link requires 80% Jaccard similarity on five-word shingles."""
    return cluster_by_jaccard(read_documents(spark, folder), count_links=True)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document, each with the span of its full match.

    Each source is treated as an owner, and each of its documents as a repository.
    """
    documents = read_documents(spark, folder).select("doc_id", "source", "text")
    scanned = scan_secrets(documents, "doc_id", "source", whole_matches=True)
    certain_kinds = [kind.name for kind in SECRET_KINDS if kind.certain]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *certain_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and digests of its runs and collapsed text.

    Ties for the most repeated run are broken by earliest start, then by shortest period.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    with_runs = find_periodic_runs(documents).withColumn(
        "top", aggregate("runs", get("runs", 0), pick_more_repetitive)
    )
    return with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        *alias_columns(
            runs_sha256=sha2(array_join(lines, ""), 256),
            collapsed_sha256=sha2("collapsed_text", 256),
        ),
    )


def repair_report(repairs: DataFrame, expected: DataFrame) -> DataFrame:
    """Summarise the output of ``plan_repairs`` per conversation: faults, cost, edits and a digest of the result.

    ``repaired_sha256`` hashes the ``role:text`` lines. A ``conv_id`` that is in ``expected`` but not in ``repairs`` is
    reported as an empty conversation. Partial digests cannot be merged, so the sections of a long conversation are
    streamed through the hash in order.
    """

    def sum_steps(get_value: Callable[[Column], Column]) -> Column:
        return aggregate(
            "steps",
            bigint(0),
            lambda acc, step: try_add(acc, get_value(step).cast("long")),
        )

    metrics = {
        "gaps": sum_steps(itemgetter("gap")),
        **{
            fault: sum_steps(lambda step, fault=fault: step["fault"].eqNullSafe(fault))
            for fault in FAULTS
        },
        "illegal": sum_steps(itemgetter("illegal")),
        "cost": sum_steps(itemgetter("cost")),
    }
    retained_steps = F.filter("steps", lambda step: step["edit"] != DELETE)
    lines = array_join(
        transform(
            retained_steps, lambda step: concat_ws(":", step["role"], step["text"])
        ),
        "\n",
    )
    summaries = repairs.select(
        "conv_id",
        "section",
        *alias_columns(**metrics, audit=array_join("steps.edit", ""), lines=lines),
    )
    is_unsplit = col("section").isNull()
    summaries = materialize(
        summaries.withColumn(
            "lines", when(is_unsplit, sha2("lines", 256)).otherwise(col("lines"))
        )
    )

    has_lines = col("lines") != ""
    sections = summaries.where(~is_unsplit).withColumn("key", struct("conv_id"))
    needs_separator = has_lines & (
        count_if(has_lines).over(Window.partitionBy("key").orderBy("section")) > 1
    )
    with_separators = sections.withColumn(
        "lines", concat(when(needs_separator, "\n").otherwise(""), "lines")
    )
    digests = _aggregate_by_first_column(
        with_separators.sortWithinPartitions("key", "section").select("key", "lines")
    )
    audit = array_join(
        sort_array(collect_list(struct("section", "audit")))["audit"], ""
    ).alias("audit")
    merged_sections = (
        sections.groupBy("key")
        .agg(*(try_sum(name).alias(name) for name in metrics), audit)
        .join(digests, "key")
    )

    present_keys = summaries.select(struct("conv_id").alias("key"))
    missing_keys = (
        expected.select(struct("conv_id").alias("key"))
        .distinct()
        .join(present_keys.distinct(), "key", "left_anti")
    )
    empty_reports = missing_keys.select(
        "key",
        *alias_columns(
            **dict.fromkeys(metrics, bigint(0)), audit="", lines=sha2(lit(""), 256)
        ),
    )
    split_or_missing = merged_sections.union(empty_reports).select(
        "key.conv_id", *metrics, "audit", "lines"
    )
    return (
        summaries.where(is_unsplit)
        .drop("section")
        .union(split_or_missing)
        .withColumnRenamed("lines", "repaired_sha256")
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each vector whose id is a multiple of 100."""
    vectors = spread(read_input(spark, folder, "embeddings"))
    return PivotTable.build(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)
