"""Tests for the lower bound on the logistic objective against exact dense solutions."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from postlens.models import certificate as certificate_module
from postlens.models.certificate import certify_logistic
from postlens.models.linear import LinearModel
from postlens.operators.features import Weighting, to_bags
from postlens.plans.lookup import Lookup
from tests import dense
from tests.support import create_df

C = 2.0
TERMS = [f"t{i}" for i in range(30)]


@pytest.fixture(scope="module")
def examples():
    """Generate labeled texts and the equivalent dense matrix. Some texts have no in-vocabulary terms."""
    rng = np.random.default_rng(0)
    counts = rng.poisson(1 / np.arange(2, len(TERMS) + 2), (300, len(TERMS)))
    x = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    labels = np.where(
        x @ rng.normal(0, 2, len(TERMS)) + rng.logistic(size=len(x)) > 0, "real", "fake"
    )
    texts = [
        " ".join([*np.repeat(TERMS, row), *["unknown"] * (i % 2)])
        for i, row in enumerate(counts)
    ]
    return list(zip(texts, labels.tolist(), strict=True)), dense.DenseSplit(
        [], labels, x
    )


def compute_certificate(spark, texts, weights, intercept):
    term_rows = [
        (term, 1.0, float(weight)) for term, weight in zip(TERMS, weights, strict=True)
    ]
    term_lookup = Lookup.of(
        create_df(spark, "term string, idf double, score double", term_rows), ["term"]
    )
    model = LinearModel(
        term_lookup,
        {"score": float(intercept)},
        Weighting.TFIDF,
        len(TERMS),
        len(texts),
    )
    examples_df = create_df(
        spark,
        "row_id long, example_text string, label string",
        [(i, *e) for i, e in enumerate(texts)],
    )
    return certify_logistic(model, to_bags(examples_df), C).first()


def test_lower_bound_is_tight_at_optimum(spark, examples, either_join):
    texts, train = examples
    optimal_params = dense.fit_logistic(train, C)
    min_objective = dense.logistic_objective(train, *optimal_params, C)
    certificate = compute_certificate(
        spark, [*texts, ("t1 t2", None), ("t3", "unverified")], *optimal_params
    )
    assert tuple(certificate) == pytest.approx(
        (len(texts), min_objective, min_objective, 0), rel=1e-6, abs=1e-6
    )


@pytest.mark.parametrize("error", [0.05, 2000])
def test_optimum_is_between_lower_bound_and_perturbed_objective(spark, examples, error):
    texts, train = examples
    weights, intercept = dense.fit_logistic(train, C)
    certificate = compute_certificate(spark, texts, weights + error, intercept - error)
    assert certificate.objective == pytest.approx(
        dense.logistic_objective(train, weights + error, intercept - error, C)
    )
    assert (
        0
        <= certificate.lower_bound
        < dense.logistic_objective(train, weights, intercept, C)
        < certificate.objective
    )
    assert certificate.excess_share == pytest.approx(
        1 - certificate.lower_bound / certificate.objective
    )


@pytest.mark.parametrize(
    "texts", [[], [("t1", "real"), (None, "real")]], ids=["no examples", "one label"]
)
def test_lower_bound_is_zero_when_a_class_is_missing(spark, texts):
    certificate = compute_certificate(spark, texts, np.zeros(len(TERMS)), 0)
    assert tuple(certificate) == pytest.approx(
        (len(texts), C * len(texts) * np.log(2), 0, float(bool(texts)))
    )


def test_partition_count_scales_with_term_row_count(spark, examples, monkeypatch):
    (texts, train), partition_sizes, original_materialize = (
        examples,
        [],
        certificate_module.materialize_measured,
    )

    def record_partition_sizes(df, **metrics):
        materialized_df, observed_metrics = original_materialize(df, **metrics)
        partition_sizes.extend(
            size
            for _, size in materialized_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return materialized_df, observed_metrics

    monkeypatch.setattr(certificate_module, "TASK_CELLS", 20, raising=False)
    monkeypatch.setattr(
        certificate_module, "materialize_measured", record_partition_sizes
    )
    optimal_params = dense.fit_logistic(train, C)
    assert compute_certificate(
        spark, texts, *optimal_params
    ).objective == pytest.approx(dense.logistic_objective(train, *optimal_params, C))
    assert max(partition_sizes) < sum(partition_sizes) / 16
