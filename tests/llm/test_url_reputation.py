"""Tests for URL parsing, rule precedence, and hierarchical shrinkage of host reputation."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from postlens.llm.queries import url_report
from postlens.llm.url_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    beta_quantile,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.samples import (
    collect_sorted_by_id,
    plan_uses_python_worker,
    with_clashing_columns,
)
from tests.support import create_df, rows


def _create_pages_df(spark, urls):
    return create_df(spark, "page_id long, url string", enumerate(urls))


def _create_outcomes_df(spark, counts):
    pages = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return create_df(
        spark,
        "url string, bad boolean",
        [*pages, (None, True), ("no scheme", True), ("http://a.com/", None)],
    )


def test_url_parsing_and_rule_precedence(spark):
    rules = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "a.net", "/en/")]
    rules += [UrlRule(ALLOW, "b.org", "/x"), UrlRule(BLOCK, "org", "/xyz")]
    expected = {
        "HTTP://WWW.A.Net/en/Page?q=/#f": ("www.a.net", "/en/Page", "a.net/en/", ALLOW),
        "http://a.net/EN/": ("a.net", "/EN/", "net/", BLOCK),
        "http://banana.net/en/": ("banana.net", "/en/", "net/", BLOCK),
        "http://a.net?/en/": ("a.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://b.org/xyz": ("b.org", "/xyz", "org/xyz", BLOCK),
        "x://Ü.com:80/a\nb://c": ("Ü.com:80", "/a\nb://c", None, ALLOW),
        "a.net/en/": ("", "", None, ALLOW),
        "://" + "/p" * 50_000: ("", "/p" * 50_000, None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_clashing_columns(_create_pages_df(spark, expected))
    classified_df = classify_urls(
        pages_df.union(pages_df), _create_outcomes_df(spark, {}), rules
    )
    assert [
        (row.host, row.path, row.rule, row.verdict)
        for row in collect_sorted_by_id(classified_df)[::2]
    ] == list(expected.values())
    assert not plan_uses_python_worker(classified_df)


def test_hosts_with_few_observations_inherit_domain_reputation(spark, either_join):
    counts = {f"h{n}.good{d}.com": (n % 3, 20) for d in range(6) for n in range(5)}
    counts |= {f"h{n}.spam.co.uk": (19 - n % 3, 20) for n in range(20)} | {
        "h.fine.co.uk": (1, 40)
    }
    counts |= {f"h{n}.mixed{d}.org": (6 + n, 20) for d in range(20) for n in range(8)}
    counts |= {
        "unlucky.good0.com": (1, 1),
        "hacked.good1.com": (290, 300),
        "honest.spam.co.uk": (3, 300),
    }
    expected = {
        "new.spam.co.uk": BLOCK,
        "user@H0.spam.co.uk.:8080": BLOCK,
        "hacked.good1.com": BLOCK,
        "new.good1.com": ALLOW,
        "unlucky.good0.com": ALLOW,
        "honest.spam.co.uk": ALLOW,
        "new.fine.co.uk": ALLOW,
        "never.seen.example": ALLOW,
        "10.0.0.1": ALLOW,
    }
    classified_df = classify_urls(
        _create_pages_df(spark, [f"http://{host}/" for host in expected]),
        _create_outcomes_df(spark, counts),
    )
    assert (
        dict(
            zip(
                expected,
                (row.verdict for row in collect_sorted_by_id(classified_df)),
                strict=True,
            )
        )
        == expected
    )


def _reference_posteriors(counts_by_name, depth=3):
    """Compute the posterior ``(alpha, beta)`` from ``(bad, n)`` counts for domain names with ``depth`` labels."""
    if not depth:
        return {
            name: (bad + 0.5, n - bad + 0.5)
            for name, (bad, n) in counts_by_name.items()
        }
    counts_by_parent = defaultdict(list)
    excess_variance = 0
    max_excess_variance = 0
    for name, counts in counts_by_name.items():
        counts_by_parent[name.partition(".")[2]].append(counts)
    for child_counts in counts_by_parent.values():
        if observed := [counts for counts in child_counts if counts[1]]:
            bad, n = np.array(observed).T
            weights = n * 11 / (10 + n)
            mean = np.average(bad / n, weights=weights)
            adjusted_weights = weights * (1 - weights / weights.sum())
            excess_variance += weights @ (bad / n - mean) ** 2 - mean * (
                1 - mean
            ) * adjusted_weights @ (1 / n)
            max_excess_variance += mean * (1 - mean) * adjusted_weights @ (1 - 1 / n)
    prior_strength = (
        10
        if max_excess_variance < 1
        else (
            np.clip(max_excess_variance / excess_variance - 1, 1, 1000)
            if excess_variance > 0
            else 1000
        )
    )

    def to_effective_counts(counts):
        return (
            np.array(counts)
            * (prior_strength + 1)
            / (prior_strength + max(counts[1], 1))
        )

    parent_posteriors = _reference_posteriors(
        {
            name: sum(map(to_effective_counts, children))
            for name, children in counts_by_parent.items()
        },
        depth - 1,
    )
    posteriors = {}
    for name, (bad, n) in counts_by_name.items():
        (alpha, beta), (effective_bad, effective_n) = parent_posteriors[
            name.partition(".")[2]
        ], to_effective_counts((bad, n)) * (depth > 1)
        prior_mean = (alpha - effective_bad) / (alpha + beta - effective_n)
        posteriors[name] = (
            bad + prior_strength * prior_mean,
            n - bad + prior_strength * (1 - prior_mean),
        )
    return posteriors


def test_report_matches_reference_posteriors_and_blocks_by_lower_bound(spark):
    rng = np.random.default_rng(2)
    counts = {"h.unseen.com": (0, 0)}
    for suffix, mean in {"com": 0.2, "org": 0.4, "biz": 0.8}.items():
        for domain, rate in enumerate(rng.beta(5 * mean, 5 - 5 * mean, 8)):
            for host, n in enumerate(rng.integers(0, 30, 5).tolist()):
                counts[f"h{host}.d{domain}.{suffix}"] = (
                    int(rng.binomial(n, rng.beta(9 * rate, 9 - 9 * rate))),
                    n,
                )
    pages_df = _create_pages_df(spark, [f"http://{host}/" for host in counts])
    report = collect_sorted_by_id(
        url_report(
            pages_df,
            _create_outcomes_df(spark, counts),
            [UrlRule(ALLOW, "d0.biz", "/")],
        )
    )
    posteriors = _reference_posteriors(counts).values()
    assert [row.bad_rate for row in report] == pytest.approx(
        [alpha / (alpha + beta) for alpha, beta in posteriors]
    )
    for row, posterior in zip(report, posteriors, strict=True):
        lower_bound = np.quantile(rng.beta(*posterior, 20_000), 0.05)
        assert abs(lower_bound - 0.5) < 0.02 or row.verdict == (
            BLOCK if lower_bound > 0.5 and not row.rule else ALLOW
        )
    assert {row.verdict for row in report if not row.rule} == {ALLOW, BLOCK}


def test_prior_strength_is_recovered_and_shrinkage_reduces_mse(spark):
    rng = np.random.default_rng(0)
    rates = {
        f"h{n}.d{alpha}.com": rng.beta(alpha, 20 - alpha)
        for alpha in (2, 6, 12)
        for n in range(150)
    }
    counts = {host: (int(rng.binomial(15, rate)), 15) for host, rate in rates.items()}
    hosts = (
        compute_host_reputation(
            _create_pages_df(spark, []), _create_outcomes_df(spark, counts)
        )
        .filter("n > 0")
        .collect()
    )
    assert 14 < hosts[0].alpha + hosts[0].beta - hosts[0].n < 30
    true_rates, shrunk_rates, raw_rates = np.array(
        [(rates[row.site], row.bad_rate, row.bad / row.n) for row in hosts]
    ).T
    assert (
        np.square(shrunk_rates - true_rates).mean()
        < 0.6 * np.square(raw_rates - true_rates).mean()
    )


@pytest.mark.parametrize(
    ("alpha", "beta"), [(2, 2), (9, 3), (5, 40), (300, 100), (4.6, 0.5), (0.01, 9)]
)
def test_beta_quantile_approximates_empirical_quantile(spark, alpha, beta):
    expected = np.quantile(np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05)
    (bound,) = spark.range(1).select(beta_quantile(lit(alpha), lit(beta), 0.05)).first()
    assert bound == pytest.approx(expected, abs=0.025)


def test_beta_quantile_favors_allow_for_tiny_shape_parameter(spark):
    (bound,) = spark.range(1).select(beta_quantile(lit(9), lit(1e-9), 0.05)).first()
    assert 0.9 < bound < 1


def test_empty_tables(spark):
    assert (
        rows(
            classify_urls(
                _create_pages_df(spark, []), create_df(spark, "url string, bad int", [])
            )
        )
        == []
    )
