"""Bag-of-words features, vocabulary fitting, and feature values in long format.

Each example is stored as one row with a ``bag`` of its terms. The vocabulary is a DataFrame rather
than an in-memory dictionary because it keeps growing with the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    ln,
    sqrt,
    try_divide,
    when,
)

from postlens.errors import TrainingError
from postlens.functions import tokens
from postlens.functions.fields import is_fake, is_real
from postlens.functions.shapes import bigint, alias_columns
from postlens.operators.bags import explode_bags, with_bag
from postlens.plans.lookup import Lookup
from postlens.plans.numbering import with_row_number_known_size
from postlens.plans.staging import materialize, materialize_measured
from postlens.schema import FAKE, LABELS, REAL


class Weighting(StrEnum):
    """How a term's count in an example is converted to a feature value."""

    COUNT = "count"
    PRESENCE = "presence"
    TFIDF = "tfidf"


@dataclass(frozen=True)
class FeatureKind:
    """A feature configuration: the tokenizer, the weighting scheme, and whether stop terms are removed."""

    units: Callable[[Column | str], Column]
    weighting: Weighting
    uses_stop_terms: bool = True


TFIDF = FeatureKind(tokens.word_terms, Weighting.TFIDF)
WORDS = FeatureKind(tokens.word_terms, Weighting.COUNT)
BIGRAMS = FeatureKind(tokens.char_bigrams, Weighting.COUNT, uses_stop_terms=False)


def to_bags(examples: DataFrame, kind: FeatureKind = TFIDF) -> DataFrame:
    """Replace ``example_text`` with its ``bag``. Stop terms are left in because the vocabulary excludes them."""
    return with_bag(examples, kind.units("example_text")).drop("example_text")


def materialize_bags(
    examples: DataFrame, kind: FeatureKind
) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialized bags of the training examples and the number of examples per label."""
    count_exprs = {FAKE: count_if(is_fake()), REAL: count_if(is_real())}
    return materialize_measured(to_bags(examples, kind), **count_exprs)


def idf(doc_freq: Column, n_examples: Column, max_df_percent: float) -> Column:
    """Return the smoothed inverse document frequency, or null if a term is unseen or exceeds ``max_df_percent``."""
    in_vocab = (doc_freq > 0) & (doc_freq * 100 <= n_examples * max_df_percent)
    return when(in_vocab, ln((n_examples + 1) / (doc_freq + 1)) + 1)


def l2_normalize(value: Column, example: Sequence[str]) -> Column:
    """Divide ``value`` by the L2 norm of all values in its example."""
    return value / sqrt(F.sum(value * value).over(Window.partitionBy(*example)))


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training bags and the per-term statistics computed in one pass over them.

    ``terms`` has ``df`` and ``idf`` for every term not in the stop list, plus per-label document
    frequencies (``df_fake``, ``df_real``) and occurrence counts (``n_fake``, ``n_real``). Pruned terms
    have a null ``idf``; the rest form the vocabulary.
    """

    bags: DataFrame
    kind: FeatureKind
    label_sizes: dict[str, int]
    terms: Lookup

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        stop_terms: DataFrame | None,
        kind: FeatureKind = TFIDF,
        max_df_percent: float = 100,
    ) -> "TrainingSet":
        """Fit a vocabulary on ``examples``, keeping terms found in at most ``max_df_percent`` of them."""
        bags, label_sizes = materialize_bags(examples, kind)
        counts = term_label_counts(bags, stop_terms if kind.uses_stop_terms else None)
        doc_freq = col("df_fake") + col("df_real")
        terms = counts.withColumns(
            {
                "df": doc_freq,
                "idf": idf(doc_freq, bigint(sum(label_sizes.values())), max_df_percent),
            }
        )
        n_values = F.sum(when(col("idf").isNotNull(), col("df")))
        return cls(
            bags,
            kind,
            label_sizes,
            Lookup.of(terms, ["term"], n_terms=count("idf"), n_values=n_values),
        )

    @property
    def n_examples(self) -> int:
        """The number of examples, including those without terms."""
        return sum(self.label_sizes.values())

    @property
    def n_terms(self) -> int:
        """The size of the vocabulary."""
        return self.terms.measures["n_terms"]

    @property
    def n_values(self) -> int:
        """The number of non-zero feature values across all examples."""
        return self.terms.measures["n_values"] or 0

    @property
    def vocabulary(self) -> DataFrame:
        """The rows of ``terms`` that were not pruned."""
        return self.terms.table.filter(col("idf").isNotNull())

    def numbered_vocabulary(self) -> DataFrame:
        """Return ``(term, term_id, df, idf)``, with zero-based IDs assigned in code-point order of the terms."""
        numbered = with_row_number_known_size(
            self.vocabulary.select("term", "df", "idf"),
            self.n_terms,
            ["term"],
            "term_id",
        )
        return numbered.select("term", "term_id", "df", "idf")

    def numbered_terms(self) -> Lookup:
        """Return :meth:`numbered_vocabulary` as a lookup, reusing the size of ``terms`` as an upper bound."""
        return Lookup(
            self.numbered_vocabulary(), ("term",), self.n_terms, self.terms.n_bytes, {}
        )

    def pruned_terms(self) -> DataFrame:
        """Return the terms pruned as too frequent, with the fraction of examples that contain them."""
        df_share = try_divide("df", bigint(self.n_examples)).alias("df_share")
        return self.terms.table.filter(col("idf").isNull()).select(
            "term", "df", "df_fake", df_share
        )

    def check_trainable(self) -> None:
        """Raise ``TrainingError`` if either label has no examples or the vocabulary is empty."""
        check_trainable(self.label_sizes, self.n_terms)


def check_trainable(label_sizes: dict[str, int], n_terms: int) -> None:
    """Raise ``TrainingError`` if either label has no examples or the vocabulary is empty."""
    for label in LABELS:
        if not label_sizes[label]:
            raise TrainingError(
                f"there is no training example with the label '{label}'"
            )
    if not n_terms:
        raise TrainingError(
            "the vocabulary is empty: every term is a stop term or too common"
        )


def term_label_counts(bags: DataFrame, stop_terms: DataFrame | None) -> DataFrame:
    """Compute per-label document frequencies and occurrence counts for each term not in ``stop_terms``."""
    has_label = {FAKE: is_fake(), REAL: is_real()}
    counts = (
        explode_bags(bags)
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            *(count_if(has_label[label]).alias(f"df_{label}") for label in LABELS),
            *(
                F.sum(when(has_label[label], col("n")).otherwise(0)).alias(f"n_{label}")
                for label in LABELS
            ),
        )
    )
    return counts if stop_terms is None else remove_stop_terms(counts, stop_terms)


def remove_stop_terms(terms: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Remove stop terms from a per-term table with an anti join, which is cheaper than filtering every text."""
    return terms.join(stop_terms.select(col("word").alias("term")), "term", "left_anti")


def join_term_rows(bags: DataFrame, terms: Lookup) -> DataFrame:
    """Explode ``bags`` into term rows and join them with ``terms``."""
    if not terms.fits_broadcast and bags.inputFiles():
        # The non-broadcast join reads the bags three times; materialize to avoid recomputing them from raw text.
        bags = materialize(bags)
    return terms.attach(explode_bags(bags))


def term_rows_by_example(
    bags: DataFrame,
    terms: Lookup,
    example: Sequence[str],
    place: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return :func:`join_term_rows` partitioned by example, using ``place`` if given or else hash partitioning."""
    place = place or (lambda df: df.repartition(*example))
    if terms.fits_broadcast:
        # A broadcast join preserves partitioning, and whole bags are cheaper to shuffle than term rows.
        return join_term_rows(place(bags), terms)
    return place(join_term_rows(bags, terms))


def raw_feature_value(weighting: Weighting, idf_col: str = "idf") -> Column:
    """Return a term row's feature value before any L2 normalization, or null for an out-of-vocabulary term."""
    if weighting is Weighting.TFIDF:
        return col("n") * col(idf_col)
    return when(
        col(idf_col).isNotNull(),
        col("n").cast("double") if weighting is Weighting.COUNT else 1.0,
    )


def feature_values(
    bags: DataFrame,
    terms: Lookup,
    weighting: Weighting,
    example: Sequence[str] = ("row_id",),
    place: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return term rows joined with ``terms``, plus a ``value`` that is null for out-of-vocabulary terms.

    TF-IDF values are L2-normalized over each example's in-vocabulary terms.
    """
    value = raw_feature_value(weighting)
    term_rows = term_rows_by_example(bags, terms, example, place)
    return term_rows.withColumn(
        "value", l2_normalize(value, example) if weighting is Weighting.TFIDF else value
    )


def term_counts(bags: DataFrame, terms: Lookup) -> DataFrame:
    """Return one row per example and in-vocabulary term, with the occurrence count ``n``."""
    in_vocab_rows = (
        join_term_rows(bags, terms.select("idf")).dropna(subset="idf").drop("idf")
    )
    return in_vocab_rows.withColumn("n", col("n").cast("long"))


def vocabulary_coverage(
    bags: DataFrame, training: TrainingSet, stop_terms: DataFrame, group_col: str
) -> DataFrame:
    """Count in-vocabulary, pruned and unseen term occurrences for each value of ``group_col``."""
    training_terms = training.terms.table.select(
        "term", *alias_columns(known=col("idf").isNotNull(), stop=False)
    )
    stop_term_rows = stop_terms.select(
        *alias_columns(term=col("word"), known=False, stop=True)
    ).distinct()
    is_known, is_stop = col("known"), col("stop")
    conditions = {
        "n_known": is_known,
        "n_pruned": ~is_known & ~is_stop,
        "n_unseen": is_known.isNull(),
    }
    per_example = (
        join_term_rows(
            bags, Lookup.of(training_terms.unionByName(stop_term_rows), ["term"])
        )
        .groupBy(group_col, "row_id")
        .agg(
            *(
                coalesce(F.sum(when(condition, col("n"))), bigint(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return per_example.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in conditions),
        count_if(col("n_known") == 0).alias("n_blind_rows"),
    )
