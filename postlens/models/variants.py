"""Fit several multinomial TF-IDF models, each with its own vocabulary, in as many passes as a single model needs.

Each model only adds a few columns to the same joins and aggregations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from postlens.functions.shapes import bigint, alias_columns
from postlens.models.bayes import log_prior, smoothed_log_share, sum_tfidf_by_label
from postlens.models.linear import (
    higher_scoring_label,
    linear_score,
    aggregate_per_example,
)
from postlens.operators.bags import explode_bags
from postlens.operators.features import (
    Weighting,
    check_trainable,
    idf,
    remove_stop_terms,
)
from postlens.plans.lookup import Lookup
from postlens.schema import LABELS


@dataclass(frozen=True)
class ModelVariant:
    """A model's maximum document frequency and the predicate that selects its training examples."""

    max_df_percent: float
    learns_from: Column | bool = True


@dataclass(frozen=True)
class VariantStats:
    """The label counts and vocabulary size of one fitted variant. ``tag`` is the suffix of its column names."""

    tag: str
    label_sizes: dict[str, int]
    n_terms: int

    @property
    def n_examples(self) -> int:
        """The number of training examples."""
        return sum(self.label_sizes.values())

    @property
    def prediction(self) -> str:
        """The name of this variant's column in the output of :meth:`VariantModels.predict`."""
        return f"prediction{self.tag}"


@dataclass(frozen=True)
class VariantModels:
    """Fitted model variants, in input order."""

    fits: list[VariantStats]
    masses: Lookup

    @classmethod
    def fit(
        cls, bags: DataFrame, stop_terms: DataFrame, variants: Sequence[ModelVariant]
    ) -> "VariantModels":
        """Fit all ``variants`` on materialized ``bags``."""
        train_filters = {
            f"_{i}": lit(variant.learns_from) for i, variant in enumerate(variants)
        }
        count_exprs = {
            tag: struct(
                *(
                    count_if(predicate & (col("label") == label)).alias(label)
                    for label in LABELS
                )
            )
            for tag, predicate in train_filters.items()
        }
        label_sizes = (
            bags.agg(*alias_columns(**count_exprs)).first().asDict(recursive=True)
        )
        idf_exprs = {
            f"idf{tag}": idf(
                count_if(predicate),
                bigint(sum(label_sizes[tag].values())),
                variant.max_df_percent,
            )
            for (tag, predicate), variant in zip(
                train_filters.items(), variants, strict=True
            )
        }
        idf_table = (
            explode_bags(bags)
            .dropna(subset="term")
            .groupBy("term")
            .agg(*alias_columns(**idf_exprs))
        )
        terms = Lookup.of(
            remove_stop_terms(idf_table, stop_terms),
            ["term"],
            **{name: count(name) for name in idf_exprs},
        )
        variant_stats = [
            VariantStats(tag, label_sizes[tag], terms.measures[f"idf{tag}"])
            for tag in train_filters
        ]
        for stats in variant_stats:
            check_trainable(stats.label_sizes, stats.n_terms)
        totals = {
            label + tag: F.sum(label + tag) for tag in train_filters for label in LABELS
        }
        return cls(
            variant_stats,
            Lookup.of(
                sum_tfidf_by_label(bags, terms, train_filters), ["term"], **totals
            ),
        )

    def predict(self, bags: DataFrame) -> DataFrame:
        """Replace ``bag`` with one prediction per variant. The other columns must uniquely identify an example."""
        predictions = {
            stats.prediction: higher_scoring_label(
                *(self._score(stats, label) for label in LABELS)
            )
            for stats in self.fits
        }
        return aggregate_per_example(bags, self.masses, predictions)

    def _score(self, stats: VariantStats, label: str) -> Column:
        weight = smoothed_log_share(
            col(label + stats.tag),
            self.masses.measures[label + stats.tag],
            stats.n_terms,
        )
        return linear_score(
            weight,
            log_prior(label, stats.label_sizes),
            Weighting.TFIDF,
            f"idf{stats.tag}",
        )
