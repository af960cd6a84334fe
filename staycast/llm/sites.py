"""Hierarchical empirical Bayes quality scoring, combining text evidence with a prior from the host and path.

The proportion of good documents is modelled as beta-distributed across hosts around the corpus mean, and across
paths around their host's mean. One grouped aggregation over all documents gives the expected number of good
documents per path. From those sums, the method of moments estimates each level's prior *strength* (its
pseudo-count, in documents). Sparse hosts shrink towards the corpus mean and sparse paths towards their host's mean.
A level has no effect if its sites vary no more than sampling noise.

Leave-one-out priors avoid double counting: a path's prior uses the other paths of its host, and a document's prior
combines that with the other documents in its path.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from staycast.functions.sql import exprs
from staycast.llm.hot_groups import look_up, unique_column_name
from staycast.llm.quality import QualityClassifier
from staycast.sources.scratch import stage

THRESHOLD = 0.5

# Prior strength bounds: the minimum matches a uniform prior, and the maximum represents no variance between sites.
_WEAKEST, _STRONGEST = 2.0, 1e15

# Clamp priors away from 0 and 1 so that strong text evidence can override even a homogeneous site.
_PROBABILITY_EPSILON = 1e-3


@dataclass(frozen=True)
class Site:
    """Column expressions for a document's host and path. Null is treated as a regular value in both."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url_col: str = "url") -> "Site":
        """Extract a URL's lowercase host, without ``www.``, and the first directory of its path."""
        pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(?i:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"
        return cls(
            lower(regexp_extract(url_col, pattern, 1)),
            regexp_extract(url_col, pattern, 2),
        )

    @property
    def key(self) -> Column:
        levels = {"host": self.host, "path": self.path}
        return struct(
            *(
                xxhash64(value, value.isNull()).alias(name)
                for name, value in levels.items()
            )
        )


@dataclass(frozen=True)
class SitePriors:
    """The fitted hierarchical model. ``paths`` is a materialized table of path and host aggregates per ``site``."""

    classifier: QualityClassifier
    paths: DataFrame
    corpus_share: float
    host_strength: float
    path_strength: float

    @classmethod
    def fit(cls, df: DataFrame, classifier: QualityClassifier) -> "SitePriors":
        """Fit the priors from every row's ``site`` key and classifier ``evidence``."""
        probs_df = df.select(
            "site", _sigmoid(col("evidence") + classifier.prior).alias("chance")
        )
        aggs = exprs(
            "count(chance) AS size",
            "sum(chance) AS good",
            "sum(chance * chance) AS squares",
        )
        paths_df = stage(
            probs_df.groupBy("site")
            .agg(*aggs)
            .filter("size > 0")
            .withColumn("host", col("site.host"))
        )
        aggs = exprs("sum(size) AS host_size", "sum(good) AS host_good")
        paths_df = stage(
            look_up(
                paths_df,
                stage(paths_df.groupBy("host").agg(*aggs)),
                ["host"],
                spread_by="site",
            )
        )
        return cls(classifier, paths_df, *_moment_estimates(paths_df))

    def with_posterior(
        self, df: DataFrame, site_key: Column, evidence: Column, output_col: str
    ) -> DataFrame:
        """Add a struct of ``host_share`` and ``path_share`` (posterior proportions good), ``prior`` and ``score``."""
        key_col = unique_column_name(df, "site")
        sums_col = unique_column_name(df, "sums")
        fields = ("size", "good", "host_size", "host_good")
        lookup_df = self.paths.select(
            col("site").alias(key_col), struct(*fields).alias(sums_col)
        )
        size, good, host_size, host_good = (
            coalesce(col(sums_col)[field], lit(0)) for field in fields
        )

        doc_prob = coalesce(_sigmoid(evidence + self.classifier.prior), lit(0.0))
        n_other_docs = greatest(size - evidence.isNotNull().cast("int"), lit(0))
        path_prior = _shrink_to_prior(
            host_good - good, host_size - size, self.corpus_share, self.host_strength
        )
        prior = _shrink_to_prior(
            greatest(good - doc_prob, lit(0.0)),
            n_other_docs,
            path_prior,
            self.path_strength,
        )
        prior = least(
            greatest(prior, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
        )
        posterior = struct(
            _shrink_to_prior(
                host_good, host_size, self.corpus_share, self.host_strength
            ).alias("host_share"),
            _shrink_to_prior(good, size, path_prior, self.path_strength).alias(
                "path_share"
            ),
            prior.alias("prior"),
            coalesce(_sigmoid(evidence - log(1 / prior - 1)), lit(0.0)).alias("score"),
        )
        joined_df = look_up(
            df.withColumn(key_col, site_key), lookup_df, [key_col], spread_by="doc_id"
        )
        return joined_df.withColumn(output_col, posterior).drop(key_col, sums_col)


def rate_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    site: Site,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``evidence``, ``host_share``, ``path_share``, ``prior``, ``score`` and ``kept``.

    ``score`` is the posterior probability that the document is good, and ``kept`` is true if it meets the threshold.
    Null and blank texts score 0 and do not affect site priors. Each row counts as a separate document, even if its
    id is null or duplicated. Columns that neither ``site`` nor the classifier reads are ignored.
    """
    df = stage(
        documents.select(
            "doc_id", site.key.alias("site"), classifier.evidence().alias("evidence")
        )
    )
    scored_df = SitePriors.fit(df, classifier).with_posterior(
        df, col("site"), col("evidence"), "posterior"
    )
    return scored_df.select("doc_id", "evidence", "posterior.*").withColumn(
        "kept", col("score") >= threshold
    )


def drop_low_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    site: Site,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter to the rows that ``rate_quality`` marks as ``kept``, preserving all columns.

    The texts are scanned twice, to fit the priors and to apply them, to avoid materializing or shuffling them.
    """
    evidence_col = unique_column_name(documents, "evidence")
    posterior_col = unique_column_name(documents, "posterior")
    df = documents.withColumn(evidence_col, classifier.evidence())
    priors = SitePriors.fit(
        df.select(site.key.alias("site"), col(evidence_col).alias("evidence")),
        classifier,
    )
    scored_df = priors.with_posterior(df, site.key, col(evidence_col), posterior_col)
    return scored_df.filter(col(posterior_col)["score"] >= threshold).drop(
        evidence_col, posterior_col
    )


def _moment_estimates(paths_df: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths with an unbalanced nested ANOVA."""
    sums = paths_df.selectExpr(
        "count(*) AS paths",
        "round(sum(size / host_size)) AS hosts",
        "sum(size) AS size",
        "sum(good) AS good",
        "sum(squares) AS document_squares",
        "sum(good * good / size) AS path_squares",
        "sum(good * host_good / host_size) AS host_squares",
        "sum(double(size) * size / host_size) AS paths_in_hosts",
        "sum(double(size) * size) / sum(size) AS paths_in_corpus",
        "sum(double(size) * host_size) / sum(size) AS hosts_in_corpus",
    ).first()
    if not sums.paths:
        return 0.5, _STRONGEST, _STRONGEST
    corpus_mean = sums.good / sums.size
    residual_var = _variance(
        sums.document_squares - sums.path_squares, sums.size - sums.paths
    )
    if sums.size == sums.paths:
        residual_var = _variance(
            sums.document_squares - sums.host_squares, sums.size - sums.hosts
        )
    excess_squares = (
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * residual_var
    )
    path_var = _variance(excess_squares, sums.size - sums.paths_in_hosts)
    excess_squares = (
        sums.host_squares - sums.good * corpus_mean - (sums.hosts - 1) * residual_var
    )
    path_contribution = (sums.paths_in_hosts - sums.paths_in_corpus) * path_var
    host_var = _variance(
        excess_squares - path_contribution, sums.size - sums.hosts_in_corpus
    )
    return (
        corpus_mean,
        _prior_strength(residual_var + path_var, host_var),
        _prior_strength(residual_var, path_var),
    )


def _variance(sum_of_squares: float, degrees_of_freedom: float) -> float:
    return (
        max(sum_of_squares, 0.0) / degrees_of_freedom
        if degrees_of_freedom > 0.5
        else 0.0
    )


def _prior_strength(within_var: float, between_var: float) -> float:
    return (
        min(max(within_var / between_var, _WEAKEST), _STRONGEST)
        if between_var > 1e-12
        else _STRONGEST
    )


def _shrink_to_prior(
    n_good: Column, n_docs: Column, prior: Column | float, strength: float
) -> Column:
    return (n_good + prior * strength) / (n_docs + strength)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
