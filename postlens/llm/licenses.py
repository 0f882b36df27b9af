"""Detect license names and notices using a positional index of their rarest words. Runs entirely in the JVM.

A first pass computes the document frequency of each template word. The highest-IDF words of each template become
its *anchors*, and the index maps each anchor to its templates and positions. Each anchor found in a document is
looked up, and every posting votes for the implied start position of its template. A position with at least two votes
is a candidate. It matches if the key phrases are present and enough of the template's words, weighted by IDF, occur
near their expected positions.

The index is no larger than the templates and is embedded in the query plan, so the scan needs no shuffle.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from postlens.functions.shapes import alias_columns
from postlens.llm.columns import WORD, words
from postlens.llm.license_templates import TEMPLATES, LicenseTemplate
from postlens.llm.tables import working_name

# Position tolerance: a notice is allowed one position of drift per this many template words.
_WORDS_PER_DRIFT = 8
_TEMPLATE_SCHEMA = "struct<label: string, words: array<string>, weights: array<double>, phrases: array<string>, drift: int>"


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    n_anchors: int = 8,
    min_score: float = 0.75,
) -> DataFrame:
    """Add ``n_words``, the matched ``licenses``, their sorted distinct ``labels``, and the best ``score`` (0 if none).

    ``licenses`` lists every match as ``(template, word, label, score)``: the index into ``templates``, the zero-based
    start position, the license label, and the fraction of the template's IDF weight that matched.

    All rows are kept, including duplicates. A null or empty text has no words and no matches, and very long texts are
    not truncated. When selecting anchors, IDF ties go to the earlier word. Output columns overwrite input columns with
    the same name.
    """
    if (
        not templates
        or not all(_tokenize(template.text) for template in templates)
        or n_anchors < 2
    ):
        raise ValueError(
            "a scan needs templates that have words, and at least two anchors"
        )
    idf = _compute_idf(documents, text, templates)
    tokens_col, votes_col, matches_col = map(working_name, ("words", "votes", "found"))
    # Store each step in its own column, or the next step's lambdas would re-evaluate it for every element.
    scanned = documents.withColumn(tokens_col, words(text))
    scanned = scanned.withColumn(
        votes_col,
        _collect_votes(
            col(tokens_col), _postings(templates, idf, n_anchors), len(templates)
        ),
    )
    scanned = scanned.withColumn(
        matches_col,
        _verify_candidates(
            col(tokens_col),
            _filter_repeated_votes(col(votes_col)),
            templates,
            idf,
            min_score,
        ),
    )
    return scanned.withColumns(
        {
            "n_words": size(tokens_col).cast("long"),
            "licenses": _deduplicate_matches(col(matches_col)),
            "labels": sort_array(array_distinct(col(matches_col)["label"])),
            "score": coalesce(array_max(col(matches_col)["score"]), lit(0.0)),
        }
    ).drop(tokens_col, votes_col, matches_col)


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal as a single expression. The optimizer constant-folds the JSON parsing."""
    return from_json(lit(json.dumps(value)), schema)


def _compute_idf(
    documents: DataFrame, text: str, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the IDF of each template word over all documents plus the templates themselves."""
    doc_freqs = Counter(
        word for template in templates for word in set(_tokenize(template.text))
    )
    matched_words = array_intersect(
        words(text), _nested_literal(sorted(doc_freqs), "array<string>")
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    corpus_freqs = (
        documents.select(explode(array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    doc_freqs.update(dict(corpus_freqs.collect()))
    n_docs = doc_freqs.pop("", 0) + len(templates)
    return {word: math.log(1 + n_docs / count) for word, count in doc_freqs.items()}


def _postings(
    templates: Sequence[LicenseTemplate], idf: dict[str, float], n_anchors: int
) -> dict[str, list[int]]:
    """Map each anchor to the votes it would cast at position 0 of a document.

    A vote is encoded as ``start * len(templates) + template_idx``. A single-word template votes twice so that it
    reaches the two-vote threshold.
    """
    postings = defaultdict(list)
    for template_idx, template in enumerate(templates):
        tokens = _tokenize(template.text)
        anchors = sorted(
            range(len(tokens)), key=lambda position: -idf[tokens[position]]
        )[:n_anchors]
        for position in anchors * (2 if len(tokens) == 1 else 1):
            postings[tokens[position]].append(template_idx - position * len(templates))
    return postings


def _collect_votes(
    tokens: Column, postings: dict[str, list[int]], n_templates: int
) -> Column:
    index = _nested_literal(postings, "map<string, array<long>>")

    def lookup_votes(word: Column, position: Column) -> Column:
        offset = position.cast("long") * n_templates
        return when(
            word.isin(list(postings)),
            transform(index[word], lambda vote: vote + offset),
        )

    return sort_array(flatten(array_compact(transform(tokens, lookup_votes))))


def _filter_repeated_votes(votes: Column) -> Column:
    return array_distinct(F.filter(votes, lambda vote, i: vote == get(votes, i - 1)))


def _verify_candidates(
    tokens: Column,
    candidates: Column,
    templates: Sequence[LicenseTemplate],
    idf: dict[str, float],
    min_score: float,
) -> Column:
    """Return the candidates that contain their key phrases and reach ``min_score``, sorted by template and start."""
    entries = _nested_literal(
        [_build_template_entry(template, idf) for template in templates],
        f"array<{_TEMPLATE_SCHEMA}>",
    )

    def slice_tokens(first: Column, last: Column) -> Column:
        first = greatest(first, lit(0))
        return F.slice(tokens, first + 1, greatest(last - first + 1, lit(0)))

    def score_candidate(vote: Column) -> Column:
        template_idx = pmod(vote, len(templates)).cast("int")
        start = ((vote - template_idx) / len(templates)).cast("int")
        entry = entries[template_idx]
        drift = entry["drift"]
        expected_words = entry["words"]
        window_tokens = slice_tokens(
            start - drift, start + size(expected_words) - 1 + drift
        )
        passage = concat_ws(" ", lit(""), window_tokens, lit(""))
        has_phrases = forall(entry["phrases"], lambda phrase: passage.contains(phrase))

        def is_missing(_: Column, i: Column) -> Column:
            return ~array_contains(
                slice_tokens(start + i - drift, start + i + drift), expected_words[i]
            )

        missing_weights = F.filter(entry["weights"], is_missing)
        score = when(
            has_phrases,
            1 - aggregate(missing_weights, lit(0.0), lambda acc, weight: acc + weight),
        )
        first_word = greatest(start, lit(0)).cast("long")
        return struct(
            *alias_columns(
                template=template_idx,
                word=first_word,
                label=entry["label"],
                score=score,
                drift=drift,
            )
        )

    return sort_array(
        F.filter(
            transform(candidates, score_candidate),
            lambda match: match["score"] >= min_score,
        )
    )


def _build_template_entry(template: LicenseTemplate, idf: dict[str, float]) -> dict:
    tokens = _tokenize(template.text)
    total_idf = sum(idf[word] for word in tokens)
    return {
        "label": template.label,
        "words": tokens,
        "weights": [idf[word] / total_idf for word in tokens],
        "phrases": [
            f" {' '.join(_tokenize(phrase))} "
            for phrase in template.phrases or [template.text]
        ],
        "drift": len(tokens) // _WORDS_PER_DRIFT if template.phrases else 0,
    }


def _deduplicate_matches(matches: Column) -> Column:
    """Keep only the first match when inserted words make a notice match at several nearby start positions."""

    def is_distinct(match: Column, i: Column) -> Column:
        previous = get(matches, i - 1)
        return (
            (i == 0)
            | (match["template"] != previous["template"])
            | (match["word"] > previous["word"] + match["drift"])
        )

    return transform(
        F.filter(matches, is_distinct), lambda match: match.dropFields("drift")
    )
