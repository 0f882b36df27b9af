"""A linear toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

In labelled corpora, some identity terms appear mostly in abusive text, so a naive classifier learns to flag the terms
themselves. To mitigate this bias, every labelled sentence containing an identity term is paired with counterfactuals
that replace or remove the term, and the squared logit difference is added to the logistic loss.

Features are words and their stems, with BM25 term-frequency saturation, scaled by their naive Bayes log-count ratio
(Wang and Manning, 2012). The model is trained on a bounded sample of the labelled texts, taken before any text is
shuffled. Spark computes term counts over that sample, and every term that indicates toxicity in it gets a weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from postlens.functions.shapes import alias_columns
from postlens.llm.batches import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    make_list_array,
    releases_memory,
    iter_slices,
    make_struct_array,
)
from postlens.llm.paired_logistic import SparseMatrix, fit_paired_logistic, sigmoid
from postlens.plans.lookup import Lookup
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import materialize_measured

register_pickle_by_value(__name__)

# Identity terms, grouped so that terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "hispanic", "latino", "indigenous"),
    ("american", "chinese", "european", "indian", "mexican", "nigerian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (4, 6)
# The tokenizer splits only on ASCII separators, so these characters stay attached to words and must be trimmed.
_UNICODE_PUNCTUATION = "‘’‚“”„«»‹›–—…¡¿\xa0"
# Standard BM25 parameters (k1 and b), and the document length at which a single occurrence has weight 1.
_SATURATION = 1.2
_LENGTH_EFFECT = 0.75
_TYPICAL_WORDS = 300
_SENTENCE = r"[^.!?\n]+"
_LETTERS = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits.

    ``pairing`` weights one sentence's squared logit difference relative to one text's loss, and ``penalty`` is the L2
    regularization strength. Training uses at most roughly ``max_rows`` labelled rows, sampled by a hash of their text.
    If these rows and their counterfactuals have more than ``max_entries`` feature values, whole rows are subsampled
    to meet that limit. The vocabulary is never truncated.

    Toxic texts are the minority class, which biases their scores downward. ``balance`` controls class reweighting: 0
    weights all texts equally, and 1 weights both classes equally, which improves recall but adds false positives.
    """

    pairing: float = 2.0
    penalty: float = 0.5
    balance: float = 0.5
    max_rows: int = 20_000
    max_entries: int = 5_000_000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: terms, their weights and a bias. Stems are marked with a trailing hyphen."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(
        self, documents: DataFrame, text: str = "text", threshold: float = 0.7
    ) -> DataFrame:
        """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label, which is 1 if ``score >= threshold``.

        Preserves all rows and requires no shuffle. Null or empty texts are scored by the bias alone, and long texts
        are not truncated. Existing columns with the same names are overwritten.
        """

        @arrow_udf("double")
        @releases_memory
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in iter_slices(texts):
                    yield pa.array(
                        sigmoid(
                            _build_feature_matrix(texts[chunk], self.terms).times(
                                self.weights
                            )
                            + self.bias
                        )
                    )

        # Mark the UDF nondeterministic, or predicate pushdown of a filter on the score would evaluate it twice per row.
        scored_df = documents.withColumn(
            "score", score_toxicity.asNondeterministic()(text)
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the model as ``(term, weight)`` rows for inspection or storage. The bias row has a null term."""
        terms = pa.array([*self.terms.to_pylist(), None], pa.string())
        return spark.createDataFrame(
            pa.table({"term": terms, "weight": np.append(self.weights, self.bias)})
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> ToxicityModel:
        """Load a model from the output of :meth:`to_table`."""
        sorted_table = table.select("term", "weight").toArrow().sort_by("term")
        weights = sorted_table["weight"].to_numpy()
        return cls(
            sorted_table["term"][:-1].combine_chunks(), weights[:-1], float(weights[-1])
        )


def join_toxicity_labels(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(text, toxic)`` for labelled documents, using the maximum label when a document has several."""
    max_labels_df = (
        labels.groupBy(col(id_column).alias("id"))
        .agg(F.max("toxic").alias("toxic"))
        .dropna()
    )
    texts_df = documents.select(id_column, text).toDF("id", "text")
    return (
        Lookup.of(max_labels_df, ["id"])
        .attach(texts_df)
        .dropna(subset="toxic")
        .drop("id")
    )


def fit_toxicity(
    examples: DataFrame,
    text: str = "text",
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on texts labelled 0 or 1.

    Rows with any other label are ignored, null texts are treated as empty, and rows are deduplicated on text and label.
    With no toxic examples the vocabulary is empty, and with no examples at all the model always scores 0.5.
    """
    labelled_df = examples.select(
        *alias_columns(text=coalesce(text, lit("")), label=col(label).try_cast("int"))
    )
    labelled_df = labelled_df.filter("label IN (0, 1)")
    sampled_df = labelled_df.filter(
        pmod(xxhash64("label", "text"), max(labelled_df.count(), 1)) < training.max_rows
    )
    labelled_df, metrics = materialize_measured(
        sampled_df.distinct(), n=count("*"), toxic=F.sum("label")
    )
    n_toxic = metrics["toxic"] or 0
    terms, log_ratios = _select_indicative_terms(
        labelled_df, n_toxic, metrics["n"] - n_toxic
    )
    pairs_df = build_counterfactual_pairs(labelled_df, training.identity_terms)
    class_weight = _class_weight(n_toxic, metrics["n"] - n_toxic, training.balance)
    training_df = labelled_df.withColumn("weight", class_weight).unionByName(
        pairs_df, allowMissingColumns=True
    )
    sample = _sample_training_features(training_df, terms, training.max_entries)
    matrix = SparseMatrix.of(sample["columns"], sample["values"], len(terms)).scaled(
        log_ratios
    )
    labels = sample["label"].fill_null(-1).to_numpy()
    sample_weights = sample["weight"].to_numpy() * np.where(
        labels < 0, training.pairing, 1
    )
    coefficients, bias = fit_paired_logistic(
        matrix, labels, sample_weights, training.penalty
    )
    return ToxicityModel(terms, coefficients * log_ratios, bias)


def build_counterfactual_pairs(
    texts: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return ``(text, counterfactual, weight)`` for sentences containing an identity term, as lowercased words.

    The k-th counterfactual replaces each term with the one k positions later in its group, wrapping around. A final
    counterfactual removes the terms. The weights for each sentence sum to 1.
    """
    identity_terms = sorted({term for group in groups for term in group})
    substitutions = [
        {
            term: group[(index + shift) % len(group)]
            for group in groups
            for index, term in enumerate(group)
        }
        for shift in range(1, max(map(len, groups), default=1))
    ]
    substitutions.append(dict.fromkeys(identity_terms, ""))
    terms_array = lit(identity_terms).cast("array<string>")

    def tokenize(column_name: str) -> Column:
        return regexp_extract_all(lower(column_name), lit(_LETTERS), 0)

    def substitute_term(word: Column) -> Column:
        return coalesce(
            get("swap", (array_position(terms_array, word) - 1).cast("int")), word
        )

    sentences_df = (
        texts.filter(arrays_overlap(tokenize("text"), terms_array))
        .select(
            explode(regexp_extract_all("text", lit(_SENTENCE), 0)).alias("sentence")
        )
        .select(tokenize("sentence").alias("words"))
        .filter(arrays_overlap("words", terms_array))
    )
    replacements = array(
        *(
            split(lit(" ".join(mapping[term] for term in identity_terms)), " ")
            for mapping in substitutions
        )
    )
    return sentences_df.select("words", explode(replacements).alias("swap")).select(
        array_join("words", " ").alias("text"),
        array_join(transform("words", substitute_term), " ").alias("counterfactual"),
        lit(1 / len(substitutions)).alias("weight"),
    )


def _class_weight(n_toxic: int, n_clean: int, balance: float) -> Column:
    """Return each row's class weight, normalized to mean 1 so that ``balance`` does not affect penalty strength."""
    if not n_toxic or not n_clean:
        return lit(1.0)
    toxic_weight = (n_clean / n_toxic) ** balance
    return (
        when(col("label") == 1, toxic_weight).otherwise(1.0)
        * (n_toxic + n_clean)
        / (toxic_weight * n_toxic + n_clean)
    )


def _expand_term_forms(words: pa.Array) -> pa.Array:
    """Concatenate the lowercased words and their stems of each length. A stem is null unless its word is longer."""
    words = pc.utf8_trim(pc.utf8_lower(words), _UNICODE_PUNCTUATION)
    lengths = pc.utf8_length(words)
    stems = [
        pc.utf8_replace_slice(words, length, 1 << 31, "-") for length in _STEM_LENGTHS
    ]
    forms = zip((0, *_STEM_LENGTHS), (words, *stems), strict=True)
    return pa.concat_arrays(
        [pc.if_else(pc.greater(lengths, length), form, None) for length, form in forms]
    )


def _count_term_occurrences(
    tokens: TokenizedTexts, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ``(text index, term ID, count)`` arrays, given an ID or null for each expanded term form."""
    keys, text_indices = [], tokens.owners
    for form_ids in (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), len(tokens.distinct))
    ):
        token_term_ids = form_ids[tokens.codes]
        in_vocabulary = token_term_ids >= 0
        keys.append((text_indices[in_vocabulary] << 32) + token_term_ids[in_vocabulary])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _build_feature_matrix(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    tokens = TokenizedTexts.of(texts, NON_ALPHANUMERIC)
    rows, columns, counts = _count_term_occurrences(
        tokens, pc.index_in(_expand_term_forms(tokens.distinct), terms)
    )
    length_norm = _SATURATION * (
        1 - _LENGTH_EFFECT + _LENGTH_EFFECT * tokens.counts[rows] / _TYPICAL_WORDS
    )
    return SparseMatrix(
        rows,
        columns,
        counts * (_SATURATION + 1) / (counts + length_norm),
        (len(texts), len(terms)),
    )


def _select_indicative_terms(
    labelled_df: DataFrame, n_toxic: int, n_clean: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms overrepresented in toxic texts and found in at least two, with their log-count ratios."""

    @releases_memory
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                tokens = TokenizedTexts.of(batch["text"][chunk], NON_ALPHANUMERIC)
                encoded = _expand_term_forms(tokens.distinct).dictionary_encode()
                text_indices, term_ids, _ = _count_term_occurrences(
                    tokens, encoded.indices
                )
                term_label_keys = (
                    2 * term_ids + batch["label"][chunk].to_numpy()[text_indices]
                )
                counts = np.bincount(
                    term_label_keys, minlength=2 * len(encoded.dictionary)
                ).reshape(-1, 2)
                yield pa.record_batch(
                    [encoded.dictionary.cast(pa.string()), *counts.T],
                    ["term", "clean", "toxic"],
                )

    term_counts = labelled_df.mapInArrow(
        count_document_frequencies, "term string, clean long, toxic long"
    ).groupBy("term")
    term_counts = term_counts.agg(
        *alias_columns(clean=F.sum("clean"), toxic=F.sum("toxic"))
    )
    toxic = col("toxic")
    clean = col("clean")
    toxic_prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    # Smooth with one pseudo-count, split by the class prior, to keep the ratio finite.
    log_ratio = log((toxic + toxic_prior) / toxic_prior) - log(
        (clean + 1 - toxic_prior) / (1 - toxic_prior)
    )
    selected = (
        term_counts.filter((toxic > 1) & (log_ratio > 0))
        .select("term", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("term")
    )
    return selected["term"].combine_chunks(), selected["ratio"].to_numpy()


def _sample_training_features(
    training_df: DataFrame, terms: pa.Array, max_entries: int
) -> pa.Table:
    """Collect each text's features minus its counterfactual's, sampling rows to about ``max_entries`` values at most."""

    @arrow_udf("columns array<int>, values array<float>")
    @releases_memory
    def subtract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, counterfactuals in batches:
            for chunk in iter_slices(texts):
                diff = _build_feature_matrix(texts[chunk], terms).minus(
                    _build_feature_matrix(counterfactuals[chunk], terms)
                )
                offsets = np.searchsorted(diff.rows, np.arange(diff.shape[0] + 1))
                columns = diff.columns.astype(np.int32)
                values = diff.values.astype(np.float32)
                yield make_struct_array(
                    columns=make_list_array(offsets, columns),
                    values=make_list_array(offsets, values),
                )

    row_hash = shiftrightunsigned(xxhash64("text", "counterfactual", "label"), 1)
    features_df = training_df.select(
        row_hash.alias("draw"),
        "label",
        "weight",
        subtract_features("text", "counterfactual").alias("row"),
    )
    deduplicated_df = features_df.groupBy(
        "draw", "label", "row.columns", "row.values"
    ).agg(F.sum("weight").alias("weight"))
    deduplicated_df, metrics = materialize_measured(
        deduplicated_df, n_entries=F.sum(size("columns") + 1)
    )
    fraction = min(1.0, max_entries / (metrics["n_entries"] or 1))
    sampled_df = deduplicated_df.filter(col("draw") <= fraction * 2.0**63).withColumn(
        "weight", col("weight") / fraction
    )
    return sampled_df.toArrow().sort_by("draw")
