"""Linear scoring shared by all classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, when

from postlens.functions.shapes import alias_columns
from postlens.operators.features import Weighting, join_term_rows, raw_feature_value
from postlens.plans.lookup import Lookup
from postlens.schema import FAKE, REAL

# Label scores within this tolerance are tied, so summation order cannot affect the result. Ties resolve to fake.
TIE_TOLERANCE = 1e-9


def linear_score(
    weight: Column, bias: float, weighting: Weighting, idf_col: str = "idf"
) -> Column:
    """Aggregate an example's term rows into its score, which equals the bias if it has no known terms."""
    value = raw_feature_value(weighting, idf_col)
    norm = sqrt(F.sum(value * value)) if weighting is Weighting.TFIDF else 1.0
    return bias + coalesce(F.sum(value * weight) / norm, lit(0.0))


def higher_scoring_label(score_fake: Column, score_real: Column) -> Column:
    """Return the predicted label for a model with one score per label."""
    return when(score_real - score_fake > TIE_TOLERANCE, REAL).otherwise(FAKE)


def aggregate_per_example(
    bags: DataFrame, terms: Lookup, aggregates: dict[str, Column]
) -> DataFrame:
    """Replace ``bag`` with aggregates over its term rows joined to ``terms``.

    When ``terms`` is broadcast, map-side aggregation completes the sums, so only one row per example is shuffled.
    """
    group_cols = [name for name in bags.columns if name != "bag"]
    return (
        join_term_rows(bags, terms)
        .groupBy(*group_cols)
        .agg(*alias_columns(**aggregates))
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose scores are a bias plus the dot product of feature values and weights.

    ``biases`` has one entry per score, and ``weights`` has a column of the same name alongside ``term`` and
    ``idf``. A model has either ``score_fake`` and ``score_real``, or a single ``score`` that is positive
    for real. The vocabulary consists of the ``n_terms`` terms with a non-null ``idf``. ``n_rounds`` is the
    number of passes over the examples made by an iterative fit.
    """

    weights: Lookup
    biases: dict[str, float]
    weighting: Weighting
    n_terms: int
    n_examples: int
    n_rounds: int | None = None

    @property
    def vocabulary(self) -> DataFrame:
        """The rows of ``weights`` used for scoring."""
        return self.weights.table.dropna(subset="idf")

    def score(self, bags: DataFrame) -> DataFrame:
        """Replace ``bag`` with the score columns. The remaining columns must uniquely identify an example."""
        scores = {
            name: linear_score(col(name), bias, self.weighting)
            for name, bias in self.biases.items()
        }
        return aggregate_per_example(bags, self.weights, scores)

    def predict(self, bags: DataFrame) -> DataFrame:
        """Replace ``bag`` with the score columns and a ``prediction`` column."""
        if "score" in self.biases:
            prediction = when(col("score") > 0, REAL).otherwise(FAKE)
        else:
            prediction = higher_scoring_label(col("score_fake"), col("score_real"))
        return self.score(bags).withColumn("prediction", prediction)

    def coefficients(self) -> DataFrame:
        """Return ``(term, idf, weight, intercept)`` for a single-score model."""
        intercept = lit(self.biases["score"]).alias("intercept")
        return self.vocabulary.select(
            "term", "idf", col("score").alias("weight"), intercept
        )
