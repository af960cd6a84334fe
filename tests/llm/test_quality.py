"""Quality filter tests. All texts are synthetic, and the low-quality ones are deliberately corrupted."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from staycast.llm.quality import QualityClassifier, fit_quality_classifier
from staycast.llm.sites import Site, SitePriors, drop_low_quality, rate_quality
from staycast.sources.small import create_local_df
from tests.llm.support import prose, table
from tests.support import column

SCHEMA = "doc_id long, text string, url string"
LABELS_SCHEMA = "doc_id long, quality int"
CORRUPTIONS = [
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
]


def document(number: int) -> tuple:
    text = prose(number, 30 + number * 13 % 900)
    return (
        number,
        text if number % 5 else CORRUPTIONS[number % 3](text.split()),
        f"https://{number % 7}.example.org/",
    )


def fit_site_posteriors(spark, rows: list[tuple]) -> tuple[SitePriors, list]:
    """Fit hierarchical priors to (host, path, evidence) rows and return them with each row's posterior."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    evidence_df = create_local_df(
        spark, rows_with_ids, "doc_id long, host string, path string, evidence double"
    )
    keyed_df = evidence_df.withColumn("site", Site(col("host"), col("path")).key)
    priors = SitePriors.fit(
        keyed_df, QualityClassifier(np.empty(0), np.empty(0), prior=0.0)
    )
    scored_df = priors.with_posterior(
        keyed_df, col("site"), col("evidence"), "posterior"
    )
    return priors, sorted(scored_df.select("doc_id", "posterior.*").collect())


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    documents_df = table(spark, [*map(document, range(400)), (900, None, None)], SCHEMA)
    labels = [
        *((doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)),
        (900, 1),
        (None, 0),
        (1, None),
    ]
    return fit_quality_classifier(documents_df, table(spark, labels, LABELS_SCHEMA))


def test_classifies_held_out_documents_and_scores_edge_cases(cramped, classifier):
    long_text = prose("long", 40_000)
    good_rows = [
        (600, long_text, None),
        (None, prose("no id", 80), "not an address"),
        document(401),
    ]
    bad_rows = [
        (601, long_text[:20_000] + " buy!!" * 40_000, None),
        (602, None, None),
        (603, " \n", "https://example.org"),
    ]
    documents_df = table(
        cramped, [*map(document, range(400, 550)), *good_rows, *bad_rows], SCHEMA
    )
    expected = sorted(
        [*(doc_id for doc_id in range(400, 550) if doc_id % 5), 600, None, 401], key=str
    )

    scored_rows = rate_quality(documents_df, classifier, Site.of_url()).collect()
    assert len(scored_rows) == 156 and all(0 <= row.score <= 1 for row in scored_rows)
    assert sorted((row.doc_id for row in scored_rows if row.kept), key=str) == expected
    filtered_df = drop_low_quality(documents_df, classifier, Site.of_url())
    assert filtered_df.columns == documents_df.columns
    assert sorted(column(filtered_df, "doc_id"), key=str) == expected


def test_ambiguous_text_uses_path_prior_and_sparse_site_shrinks_to_parent_prior(spark):
    def make_site_rows(
        host: str | None, path: str | None, num_good: int, num_bad: int
    ) -> list[tuple]:
        return [(host, path, 9.0)] * num_good + [(host, path, -9.0)] * num_bad

    query_sites = [
        ("fine", "a"),
        ("fine", "spam"),
        (None, "a"),
        ("fine", "new"),
        (None, None),
        ("new", ""),
        ("tiny", ""),
    ]
    rows = [*((*site, 0.0) for site in query_sites), (None, "a", 9.0)]
    rows += make_site_rows("fine", "spam", 10, 90) + make_site_rows("tiny", "", 0, 1)
    for path in "abcdefgh":
        rows += make_site_rows("fine", path, 95, 5) + make_site_rows(None, path, 5, 45)
    priors, (
        good,
        spam,
        bad,
        good_host_new_path,
        bad_host_new_path,
        new_host,
        sparse_host,
        outlier,
        *_,
    ) = fit_site_posteriors(spark, rows)
    assert good.score > 0.9 and spam.score < 0.2 and bad.score < 0.2
    assert bad_host_new_path.score < 0.2 < 0.8 < good_host_new_path.score
    assert new_host.score == pytest.approx(priors.corpus_share)
    assert bad.score + 0.2 < sparse_host.score < new_host.score
    assert outlier.score > 0.99


@pytest.mark.parametrize(
    ("host_strength", "path_strength"), [(5, 20), (math.inf, math.inf)]
)
def test_fit_recovers_prior_strengths(spark, host_strength, path_strength):
    rng = np.random.default_rng(9)

    def sample_rate(mean: float, strength: float) -> float:
        return (
            rng.beta(strength * mean, strength * (1 - mean))
            if strength < math.inf
            else mean
        )

    rows = []
    for host in range(300):
        host_rate = sample_rate(0.6, host_strength)
        for path in range(rng.integers(1, 7)):
            labels = rng.random(rng.integers(1, 40)) < sample_rate(
                host_rate, path_strength
            )
            rows += [
                (str(host), str(path), 30.0 if is_good else -30.0) for is_good in labels
            ]
    priors, _ = fit_site_posteriors(spark, rows)
    assert priors.corpus_share == pytest.approx(0.6, abs=0.04)
    for estimated, expected in [
        (priors.host_strength, host_strength),
        (priors.path_strength, path_strength),
    ]:
        assert 1 / estimated == pytest.approx(1 / expected, rel=0.3, abs=0.006)


def test_extracts_host_and_first_directory_from_url(spark):
    expected_by_url = {
        "https://user@WWW.Example.org:80/News/a/b?x=/y/": ("example.org", "News"),
        "//blog.example.org/page.html": ("blog.example.org", ""),
        "no address": ("", ""),
        None: (None, None),
    }
    site = Site.of_url()
    urls_df = create_local_df(spark, [(url,) for url in expected_by_url], "url string")
    assert urls_df.select(site.host, site.path).collect() == list(
        expected_by_url.values()
    )


def test_classifier_fitted_without_labels_keeps_all_documents(spark):
    documents_df = table(spark, map(document, range(9)), SCHEMA)
    untrained_classifier = fit_quality_classifier(
        documents_df, table(spark, [], LABELS_SCHEMA)
    )
    assert (
        drop_low_quality(documents_df, untrained_classifier, Site.of_url()).count() == 9
    )


def test_empty_input_returns_no_scores(spark, classifier):
    assert (
        rate_quality(table(spark, [], SCHEMA), classifier, Site.of_url()).collect()
        == []
    )
