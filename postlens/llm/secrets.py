"""Detect credentials in text and distinguish leaks from examples by owner count. Runs entirely in the JVM.

A key from a tutorial appears in the repositories of many owners, whereas a leaked key is limited to a few.
Candidates are therefore hashed, and their distinct repositories and owners are counted across the whole corpus.
Only documents that contain a candidate are shuffled, and results identify a credential only by its hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from postlens.functions.shapes import alias_columns
from postlens.llm.tables import working_name
from postlens.plans.lookup import Lookup
from postlens.plans.staging import materialize

EXAMPLE, LIVE, WEAK = "example", "live", "weak"


@dataclass(frozen=True)
class SecretKind:
    """A detection rule for one kind of credential: a ``value`` of at least ``min_chars`` preceded by a ``context``.

    Both are regexes without capturing groups. Matches of a ``certain`` kind are always reported; other matches are
    reported unless they are examples or placeholders. ``clues`` are literal substrings used as a prefilter: if any
    are given, every match must contain one of them.
    """

    name: str
    value: str
    context: str = ""
    min_chars: int = 1
    certain: bool = False
    clues: tuple[str, ...] = ()

    def occurs_in(self, text: Column) -> Column:
        """Return whether ``text`` contains a match. The substring prefilter skips the slower regex for most texts."""
        passes_prefilter = (
            reduce(or_, map(text.contains, self.clues)) if self.clues else lit(True)
        )
        return passes_prefilter & text.rlike(f"{self.context}(?:{self.value})")


_TOKEN_CHAR = "[A-Za-z0-9_-]"
# Token prefixes of widely used services.
_VENDOR_PREFIXES = (
    *("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_"),
    "glpat-",
    *("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-"),
    *("sk_live_", "rk_live_"),
    "AIza",
)

# Rules for credential assignments and for documented key and token formats.
SECRET_KINDS = (
    SecretKind(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_chars=6,
        certain=True,
        clues=(":", "="),
    ),
    SecretKind("access", "AKIA[A-Z0-9]{16,}", certain=True, clues=("AKIA",)),
    SecretKind("hex", "[0-9a-f]{24,}", certain=True),
    SecretKind(
        "vendor",
        f"(?<!{_TOKEN_CHAR})(?:{'|'.join(_VENDOR_PREFIXES)}){_TOKEN_CHAR}{{16,}}",
        clues=_VENDOR_PREFIXES,
    ),
    SecretKind(
        "jwt",
        rf"(?<!{_TOKEN_CHAR})eyJ{_TOKEN_CHAR}{{8,}}+\.eyJ{_TOKEN_CHAR}{{8,}}+\.{_TOKEN_CHAR}{{16,}}",
        clues=(".eyJ",),
    ),
    SecretKind(
        "bearer", "[A-Za-z0-9+/_.=-]{20,}", context="Bearer ", clues=("Bearer ",)
    ),
    SecretKind("url", r"[^\s/@]{6,}+(?=@)", context=r"://[^\s/:@]++:", clues=("@",)),
    # Base64 body, allowing for the header lines of encrypted keys and for JSON-escaped line breaks.
    SecretKind(
        "private_key",
        r"(?:[A-Za-z0-9+/=\s\\:,]|-(?!----)){64,}+(?=-----END)",
        context="PRIVATE KEY-----",
        clues=("-----END",),
    ),
)

# Placeholder values: common dummy substrings or a variable reference.
_PLACEHOLDER_PATTERN = (
    r"(?i:example|sample|dummy|change_?me|placeholder|your|passw(?:or)?d|secret|x{4,}|\*{4,}|123456(?:78?9?)?|abcdef)"
    r"|\A(?:\$[A-Z_]++|\$?\{++[\w.]++\}++|<[\w.-]++>)\z"
)
_LIVE_CHARS, _LIVE_BITS = 8, 2.5
_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, verdict: string, "
    "n_repositories: long, n_owners: long, sha256: string>>"
)


def scan_secrets(
    documents: DataFrame,
    repository_column: str,
    owner_column: str,
    text_column: str = "text",
    kinds: Sequence[SecretKind] = SECRET_KINDS,
    min_example_repositories: int = 10,
    min_example_owners: int = 5,
    mask: str = "[REDACTED]",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array, sorted by start offset and then by ``kinds`` order, and a ``redacted_text`` column.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its value in code points, a ``sha256``,
    ``n_repositories``, ``n_owners`` and a ``verdict``. The verdict is ``example`` if the value occurs in at least
    ``min_example_repositories`` repositories across at least ``min_example_owners`` owners, otherwise ``live`` if it
    has high entropy and is not a placeholder, and otherwise ``weak``. Matches of the same kind are leftmost and
    non-overlapping. ``redacted_text`` replaces every non-example secret with ``mask``, including weak ones. A value
    is a placeholder only if substrings such as "example" or "your" make up most of it.

    If ``whole_matches`` is set, ``start`` refers to the full match, such as ``token = value``. The hash, verdict and
    mask still apply to the value only.

    All input rows are preserved, and duplicates within a repository are counted once. Null or empty texts have no
    secrets, and long texts are scanned without truncation. Null owners count as a single owner, and an owner's null
    repositories as a single repository. Input columns with the same name as an added column are overwritten.
    """
    row_id_column = working_name("row")
    findings_column = working_name("found")
    has_candidate = coalesce(
        reduce(or_, (kind.occurs_in(col(text_column)) for kind in kinds)), lit(False)
    )
    # Checkpoint so that the generated row ids stay stable if a task is retried or recomputed.
    candidate_docs = materialize(
        documents.filter(has_candidate).withColumn(
            row_id_column, monotonically_increasing_id()
        )
    )
    texts = candidate_docs.select(
        row_id_column, repository_column, owner_column, text_column
    ).toDF("row", "repository", "owner", "text")
    candidates = materialize(_extract_candidates(texts, kinds))

    is_example = (col("n_repositories") >= min_example_repositories) & (
        col("n_owners") >= min_example_owners
    )
    verdict = (
        when(is_example, EXAMPLE)
        .when(col("looks_random") & ~col("is_placeholder"), LIVE)
        .otherwise(WEAK)
    )
    classified = (
        Lookup.of(_count_repositories_and_owners(candidates), ["sha256"])
        .attach(candidates)
        .withColumn("verdict", verdict)
    )
    reported = classified.filter(col("certain") | ~(is_example | col("is_placeholder")))
    if whole_matches:
        reported = reported.withColumn("start", col("start") - col("context_chars"))
    findings = _group_secrets_by_row(reported).toDF(row_id_column, findings_column)

    empty_secrets = array().cast(_SECRETS_SCHEMA)
    redacted = _redact(col(text_column), col(findings_column)["cuts"], mask)
    scanned = candidate_docs.join(findings, row_id_column, "left").withColumns(
        {
            "secrets": coalesce(col(findings_column)["secrets"], empty_secrets),
            "redacted_text": coalesce(redacted, text_column),
        }
    )
    clean_docs = documents.filter(~has_candidate).withColumns(
        {"secrets": empty_secrets, "redacted_text": col(text_column)}
    )
    return clean_docs.union(scanned.drop(row_id_column, findings_column))


def _extract_candidates(texts: DataFrame, kinds: Sequence[SecretKind]) -> DataFrame:
    """Return one row per match. Offsets are cumulative sums of the lengths of the values and the gaps between them."""

    def extract_matches(kind_index: int, kind: SecretKind) -> Column:
        pattern = lit(rf"(?s)\G(.*?({kind.context}))({kind.value})")
        groups = {"gap": 1, "context": 2, "value": 3}

        def build_match_struct(match: Column) -> Column:
            gap, context, value = (match[name] for name in groups)
            return struct(
                *alias_columns(
                    kind_no=kind_index,
                    kind=kind.name,
                    certain=kind.certain,
                    valid=length(value) >= kind.min_chars,
                ),
                *alias_columns(
                    gap_chars=length(gap),
                    gap_bytes=octet_length(gap),
                    context_chars=length(context),
                ),
                *alias_columns(chars=length(value), bytes=octet_length(value)),
                *alias_columns(sha256=sha2(value, 256)),
                *alias_columns(
                    looks_random=_has_high_entropy(value),
                    is_placeholder=_is_placeholder(value),
                ),
            )

        captures = (
            regexp_extract_all("text", pattern, group).alias(name)
            for name, group in groups.items()
        )
        return transform(arrays_zip(*captures), build_match_struct)

    all_matches = concat(
        *(extract_matches(kind_index, kind) for kind_index, kind in enumerate(kinds))
    )
    exploded = texts.select(
        "row",
        "repository",
        "owner",
        posexplode_outer(all_matches).alias("place", "match"),
    )
    cumulative_window = Window.partitionBy("row", "kind_no").orderBy("place")
    end, end_byte = (
        F.sum(col(f"gap_{unit}") + col(unit)).over(cumulative_window)
        for unit in ("chars", "bytes")
    )
    return (
        exploded.select("row", "repository", "owner", "place", "match.*")
        .withColumns({"end": end, "end_byte": end_byte})
        .filter("valid")
        .withColumns(
            {
                "start": col("end") - col("chars"),
                "start_byte": col("end_byte") - col("bytes"),
            }
        )
        .drop("place", "valid", "gap_chars", "gap_bytes", "chars", "bytes")
    )


def _is_placeholder(value: Column) -> Column:
    return 2 * length(regexp_replace(value, _PLACEHOLDER_PATTERN, "")) < length(value)


def _has_high_entropy(value: Column) -> Column:
    """Return whether a value meets the minimum length and the minimum Shannon entropy per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)
    return (length(value) >= _LIVE_CHARS) & (entropy >= _LIVE_BITS)


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Return ``(sha256, n_repositories, n_owners)``, aggregating in steps that each allow a map-side combine."""
    occurrences = candidates.select("sha256", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("sha256", "owner").agg(
        count("*").alias("n_repositories")
    )
    return by_owner.groupBy("sha256").agg(
        *alias_columns(n_repositories=F.sum("n_repositories"), n_owners=count("*"))
    )


def _group_secrets_by_row(classified: DataFrame) -> DataFrame:
    """Collect each row's ``secrets`` and ``cuts``: the byte ranges to mask, each with the max end of earlier ranges."""
    should_mask = col("verdict") != EXAMPLE
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start_byte", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.max(when(should_mask, col("end_byte"))).over(preceding_window)
    secret = struct(
        "kind", "start", "end", "verdict", "n_repositories", "n_owners", "sha256"
    )
    aggregations = alias_columns(
        secrets=sort_array(
            collect_list(struct("start", "kind_no", secret.alias("secret")))
        )["secret"],
        cuts=sort_array(
            collect_list(when(should_mask, struct("start_byte", "end_byte", "reach")))
        ),
    )
    return (
        classified.withColumn("reach", prev_max_end)
        .groupBy("row")
        .agg(struct(*aggregations))
    )


def _redact(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent spans with one mask. Slicing by byte offset takes linear time."""

    def apply_mask(text_bytes: Column) -> Column:
        def get_text_before(span: Column) -> Column:
            prev_max_end = coalesce(span["reach"], lit(0))
            return substring(
                text_bytes, prev_max_end + 1, span["start_byte"] - prev_max_end
            ).cast("string")

        run_starts = F.filter(
            spans,
            lambda span: span["reach"].isNull() | (span["start_byte"] > span["reach"]),
        )
        suffix = substr(text_bytes, array_max(spans["end_byte"]) + 1).cast("string")
        return concat_ws(mask, transform(run_starts, get_text_before), suffix)

    # Wrap the text in a single-element array so that it is cast to binary once rather than once per span.
    return when(size(spans) > 0, transform(array(text.cast("binary")), apply_mask)[0])
