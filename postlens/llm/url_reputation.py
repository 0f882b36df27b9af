"""Filter URLs using explicit rules and empirical-Bayes host reputation. Runs entirely in the JVM.

The bad-page rate follows a three-level hierarchical beta-binomial model: each host is shrunk toward its registered
domain, each domain toward its public suffix, and each suffix toward the whole crawl. The prior strength at each level
is estimated from the data by the method of moments (Kleinman, 1973). A host with few or no labelled pages therefore
gets a rate close to that of related hosts, while a host with many is dominated by its own observations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from postlens.functions.shapes import alias_columns
from postlens.llm.columns import ascii_lower
from postlens.llm.tables import working_name
from postlens.plans.lookup import Lookup
from postlens.plans.staging import materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes, for which the registered domain has three labels.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx com.sg "
    "com.tr com.tw edu.au gov.uk ne.jp net.au or.jp org.au org.uk blogspot.com github.io wordpress.com"
).split()

_HIERARCHY_LEVELS = ("site", "domain", "suffix", "crawl")
_IP_ADDRESS_PATTERN = r"\A(\[.*\]|\d+(\.\d+){3})\z"
# Prior strength as a pseudo-count of pages: minimum, maximum, and the fallback when there is too little data.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0
# The cube-root normal approximation of a gamma fails below this shape. Clamping to it only widens a credible interval.
_MIN_BETA_SHAPE = 0.12


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``bad_rate`` and ``bad_rate_low``.

    ``outcomes`` has one ``(url, bad)`` row per labelled page. The longest matching rule takes precedence, with ties
    resolved in favour of blocking. If no rule matches, a URL is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` at the given ``confidence``.

    All rows are preserved, including duplicates. Null URLs and URLs without a host have no reputation and are allowed.
    Outcomes containing nulls are ignored, and duplicate outcomes are all counted. With no outcomes, only rules can
    block a URL. Long URLs are not truncated. Existing columns with the same names are overwritten.
    """
    join_key = working_name("site")
    reputation_col = working_name("reputation")
    reputation_df = compute_host_reputation(
        pages.select(col(url).alias("url")), outcomes, confidence, compound_suffixes
    )
    reputation_df = reputation_df.select(
        col("site").alias(join_key),
        struct("bad_rate", "bad_rate_low").alias(reputation_col),
    )
    parsed_df = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    joined_df = Lookup.of(reputation_df, [join_key]).attach(
        parsed_df.withColumn(join_key, _normalize_host(col("host")))
    )
    rule = _best_matching_rule(rules, col("host"), col("path"))
    reputation = col(reputation_col)
    reputation_verdict = when(
        reputation["bad_rate_low"] > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return joined_df.withColumns(
        {
            "rule": rule["name"],
            "verdict": coalesce(rule["verdict"], reputation_verdict),
            "bad_rate": reputation["bad_rate"],
            "bad_rate_low": reputation["bad_rate_low"],
        }
    ).drop(join_key, reputation_col)


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return one row per ``site`` (a host without user info or port) found in either input.

    Each row has the ``domain`` and ``suffix``, the labelled and bad page counts ``n`` and ``bad``, the posterior
    parameters ``alpha`` and ``beta``, the posterior mean ``bad_rate``, and its lower credible bound ``bad_rate_low``.
    """
    urls_df = outcomes.select("url", col("bad").cast("boolean")).unionByName(
        pages.select("url"), True
    )
    hosts_df = urls_df.groupBy(url_host("url").alias("host")).agg(
        *alias_columns(n=count("bad"), bad=count_if("bad"))
    )
    sites_df = hosts_df.groupBy(_normalize_host(col("host")).alias("site")).agg(
        *alias_columns(n=F.sum("n"), bad=F.sum("bad"))
    )
    sites_df = sites_df.filter("site != ''").withColumns(
        _host_hierarchy(col("site"), compound_suffixes)
    )
    alpha, beta = col("alpha"), col("beta")
    return _with_posteriors(sites_df, _HIERARCHY_LEVELS).select(
        *_HIERARCHY_LEVELS[:-1],
        *("n", "bad", "alpha", "beta"),
        *alias_columns(
            bad_rate=alpha / (alpha + beta),
            bad_rate_low=beta_quantile(alpha, beta, 1 - confidence),
        ),
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a beta quantile by Paulson's (1942) method, which treats cube roots of gamma variables as normal."""
    if probability > 0.5:
        return 1 - beta_quantile(beta, alpha, 1 - probability)
    z = NormalDist().inv_cdf(probability)
    alpha, beta = (greatest(shape, lit(_MIN_BETA_SHAPE)) for shape in (alpha, beta))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    quadratic_constant = greatest((1 - a) ** 2 - z * z * a, lit(0.0))
    odds = (
        alpha
        / beta
        * (
            quadratic_constant
            / ((1 - a) * (1 - b) - z * sqrt(a * (1 - b) ** 2 + b * quadratic_constant))
        )
        ** 3
    )
    return 1 - 1 / (1 + odds)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _host_hierarchy(
    site: Column, compound_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Derive the ``domain``, ``suffix`` and ``crawl`` columns. An IP address is its own domain, with an empty suffix."""
    domain = substring_index(site, ".", -2)
    suffix = substring_index(site, ".", -1)
    for depth in sorted({name.count(".") + 1 for name in compound_suffixes}):
        candidate_suffix = substring_index(site, ".", -depth)
        is_compound = candidate_suffix.isin(list(compound_suffixes))
        domain = when(is_compound, substring_index(site, ".", -depth - 1)).otherwise(
            domain
        )
        suffix = when(is_compound, candidate_suffix).otherwise(suffix)
    return {
        "domain": when(site.rlike(_IP_ADDRESS_PATTERN), site).otherwise(domain),
        "suffix": when(site.rlike(_IP_ADDRESS_PATTERN), "").otherwise(suffix),
        "crawl": lit(0),
    }


def _with_posteriors(nodes_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add posterior ``alpha`` and ``beta`` to the nodes at ``levels[0]``, given their counts ``n`` and ``bad``.

    Counts are aggregated up the hierarchy and priors are propagated down. The prior strength caps each node's
    contribution to its parent, so one very large host cannot dominate its domain. A node's own contribution is
    subtracted from its prior (leave-one-out) to avoid double counting.
    """
    n, bad = col("n"), col("bad")
    if len(levels) == 1:
        return nodes_df.withColumns({"alpha": bad + 0.5, "beta": n - bad + 0.5})
    nodes_df = materialize(nodes_df)
    parent_col = levels[1]
    prior_strength = _estimate_prior_strength(nodes_df, parent_col)
    weight = _evidence_weight(prior_strength)
    parents_df = nodes_df.groupBy(*levels[1:]).agg(
        *alias_columns(n=F.sum(weight * n), bad=F.sum(weight * bad))
    )
    parent_posteriors_df = _with_posteriors(parents_df, levels[1:]).select(
        parent_col, "alpha", "beta"
    )
    # Skip leave-one-out for suffixes: there are few, possibly only one, so each uses the crawl-wide rate directly.
    self_weight = weight if len(levels) > 2 else lit(0)
    prior = (col("alpha") - self_weight * bad) / (
        col("alpha") + col("beta") - self_weight * n
    )
    prior = least(greatest(prior, lit(1e-9)), lit(1 - 1e-9))
    with_prior_df = (
        Lookup.of(parent_posteriors_df, [parent_col])
        .attach(nodes_df)
        .withColumn("prior", prior)
    )
    return with_prior_df.withColumns(
        {
            "alpha": bad + prior_strength * col("prior"),
            "beta": n - bad + prior_strength * (1 - col("prior")),
        }
    )


def _evidence_weight(prior_strength: float) -> Column:
    """Return the weight of each of a node's ``n`` pages in its parent's counts, relative to an independent page."""
    return (prior_strength + 1) / (prior_strength + greatest("n", lit(1)))


def _estimate_prior_strength(nodes_df: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, from the overdispersion among sibling nodes."""
    n = col("n")
    weight = n * _evidence_weight(_DEFAULT_PRIOR)
    node_rate = col("bad") / n

    def expected_sum_squares(variance: Column | int) -> Column:
        return F.sum(weight * variance) - F.sum(weight * weight * variance) / F.sum(
            weight
        )

    mean_rate = F.sum(weight * node_rate) / F.sum(weight)
    sum_squares = (
        F.sum(weight * node_rate * node_rate) - F.sum(weight) * mean_rate * mean_rate
    )
    binomial_sum_squares = mean_rate * (1 - mean_rate) * expected_sum_squares(1 / n)
    excess = sum_squares - binomial_sum_squares
    max_excess = (
        mean_rate * (1 - mean_rate) * expected_sum_squares(1) - binomial_sum_squares
    )
    dispersion_df = (
        nodes_df.filter(n > 0)
        .groupBy(parent_col)
        .agg(*alias_columns(excess=excess, possible=max_excess))
    )
    excess, max_excess = dispersion_df.agg(F.sum("excess"), F.sum("possible")).first()
    if not max_excess or max_excess < 1:
        return _DEFAULT_PRIOR
    return (
        min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess > 0
        else _STRONGEST_PRIOR
    )


def _best_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    candidates = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(*alias_columns(name=rule.name, verdict=rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )
