"""Naive Bayes implemented with DataFrame aggregations, using unsmoothed label priors.

MLlib's ``NaiveBayes`` smooths the priors and collects the whole model in one process, so it neither matches
this definition nor scales to a vocabulary that grows with the data.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ln, log1p

from postlens.functions.shapes import explode_rows, alias_columns
from postlens.models.linear import LinearModel
from postlens.operators.features import (
    TrainingSet,
    Weighting,
    raw_feature_value,
    term_rows_by_example,
    l2_normalize,
)
from postlens.plans.lookup import Lookup
from postlens.schema import LABELS


def smoothed_log_share(
    term_total: Column, label_total: float, n_terms: int, alpha: float = 1.0
) -> Column:
    """Return a term's smoothed multinomial log probability, given the feature totals for the term and its label."""
    return ln((term_total + alpha) / (label_total + alpha * n_terms))


def log_prior(label: str, label_sizes: dict[str, int]) -> float:
    """Return the log of the fraction of examples that have ``label``."""
    return log(label_sizes[label] / sum(label_sizes.values()))


def sum_tfidf_by_label(
    bags: DataFrame, terms: Lookup, training_filters: dict[str, Column]
) -> DataFrame:
    """Sum TF-IDF values by term and label, for one or more models at once.

    ``training_filters`` maps each model's column suffix to a predicate selecting its training examples. The suffix
    applies to the model's ``idf`` column in ``terms`` and to its ``fake`` and ``real`` totals in the result.
    """
    tfidf_df = term_rows_by_example(bags, terms, ["row_id"]).withColumns(
        {
            f"value{suffix}": l2_normalize(
                raw_feature_value(Weighting.TFIDF, f"idf{suffix}"), ["row_id"]
            )
            for suffix in training_filters
        }
    )
    aggregations = {
        label
        + suffix: F.sum(
            col(f"value{suffix}") * (predicate & (col("label") == label)).cast("int")
        )
        for suffix, predicate in training_filters.items()
        for label in LABELS
    }
    idf_cols = [f"idf{suffix}" for suffix in training_filters]
    return (
        tfidf_df.groupBy("term", *idf_cols)
        .agg(*alias_columns(**aggregations))
        .dropna(how="all", subset=idf_cols)
    )


def fit_multinomial(training: TrainingSet, alpha: float = 1.0) -> LinearModel:
    """Fit multinomial Naive Bayes on the features of ``training``, with additive smoothing ``alpha``."""
    training.check_trainable()
    weighting = training.kind.weighting
    if weighting is Weighting.TFIDF:
        totals_df = sum_tfidf_by_label(
            training.bags, training.terms.select("idf"), {"": lit(True)}
        )
    else:
        count_prefix = "n" if weighting is Weighting.COUNT else "df"
        totals_df = training.vocabulary.select(
            "term", "idf", *(col(f"{count_prefix}_{x}").alias(x) for x in LABELS)
        )
    term_totals = Lookup.of(
        totals_df, ["term"], **{label: F.sum(label) for label in LABELS}
    )
    weights = (
        smoothed_log_share(
            col(label), term_totals.measures[label], training.n_terms, alpha
        ).alias(f"score_{label}")
        for label in LABELS
    )
    biases = {
        f"score_{label}": log_prior(label, training.label_sizes) for label in LABELS
    }
    return LinearModel(
        term_totals.select("idf", *weights),
        biases,
        weighting,
        training.n_terms,
        training.n_examples,
    )


def multinomial_parameters(model: LinearModel) -> DataFrame:
    """Return ``(label, term, weight, bias)`` for each label and vocabulary term."""
    return model.vocabulary.select(
        explode_rows(
            {
                "label": x,
                "term": col("term"),
                "weight": col(f"score_{x}"),
                "bias": model.biases[f"score_{x}"],
            }
            for x in LABELS
        )
    )


def log_ratios(model: LinearModel) -> DataFrame:
    """Return ``(label, term, log_ratio)``: each term's weight for the label minus its weight for the other label."""
    fake_score = col("score_fake")
    real_score = col("score_real")
    ratios = zip(
        LABELS, (fake_score - real_score, real_score - fake_score), strict=True
    )
    return model.vocabulary.select(
        explode_rows(
            {"label": label, "term": col("term"), "log_ratio": ratio}
            for label, ratio in ratios
        )
    )


def _presence_probability(training: TrainingSet, label: str, alpha: float) -> Column:
    return (col(f"df_{label}") + alpha) / (training.label_sizes[label] + 2 * alpha)


def fit_bernoulli(training: TrainingSet, alpha: float = 1.0) -> LinearModel:
    """Fit Bernoulli Naive Bayes on term presence. The log-likelihood of absent terms is folded into the bias."""
    training.check_trainable()
    presence_probs = {
        label: _presence_probability(training, label, alpha) for label in LABELS
    }
    terms = Lookup.of(
        training.vocabulary.select("term", "idf", *alias_columns(**presence_probs)),
        ["term"],
        **{label: F.sum(log1p(-col(label))) for label in LABELS},
    )
    return LinearModel(
        terms.select(
            "idf", *(ln(col(x) / (1 - col(x))).alias(f"score_{x}") for x in LABELS)
        ),
        {
            f"score_{label}": log_prior(label, training.label_sizes)
            + terms.measures[label]
            for label in LABELS
        },
        Weighting.PRESENCE,
        training.n_terms,
        training.n_examples,
    )


def bernoulli_parameters(training: TrainingSet, alpha: float = 1.0) -> DataFrame:
    """Return ``(label, term, n_present, presence, bias)`` for each label and term of :func:`fit_bernoulli`."""
    biases = fit_bernoulli(training, alpha).biases
    return training.vocabulary.select(
        explode_rows(
            {
                "label": label,
                "term": col("term"),
                "n_present": col(f"df_{label}"),
                "presence": _presence_probability(training, label, alpha),
                "bias": biases[f"score_{label}"],
            }
            for label in LABELS
        )
    )
