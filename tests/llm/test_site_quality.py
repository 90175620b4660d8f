import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from casewatch.llm import queries
from casewatch.llm.site_quality import score_quality, url_host, url_section
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_df,
    generate_prose,
    with_conflicting_columns,
)

SITE_KEYS = "source", "lang"


def labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_score_depends_on_site_and_sparse_sites_shrink_to_parent_rate(spark):
    sites = [
        ("good", "a", 40, 1),
        ("spam", "a", 40, 0),
        ("mixed", "news", 30, 1),
        ("mixed", "ads", 30, 0),
        ("new", "a", 1, 0),
    ]
    samples = [
        (host, path, quality)
        for host, path, count, quality in sites
        for _ in range(count)
    ]
    texts = [
        generate_prose(i, 100).replace(" ", " " if quality else " | ")
        for i, (*_, quality) in enumerate(samples)
    ]
    eval_sites = [site[:2] for site in sites] + [
        ("good", "other"),
        ("lone", "a"),
        (None, "a"),
    ]
    hosts, paths = zip(*(site[:2] for site in samples + eval_sites))
    texts += [generate_prose(0, 100).replace(" ", " | ", 30)] * len(eval_sites)
    docs = documents_df(spark, list(enumerate(texts)), source=hosts, lang=paths)
    scored = score_quality(
        docs,
        labels_df(spark, [(i, row[2]) for i, row in enumerate(samples)][::2]),
        *SITE_KEYS
    )

    good, spam, news, ads, new, other, singleton, null_host = scored.orderBy(
        "doc_id"
    ).collect()[len(samples) :]
    assert spam.score < new.score < singleton.score < good.score
    assert ads.path_rate < 0.2 < ads.host_rate < 0.8 < news.path_rate
    assert other.path_rate == pytest.approx(other.host_rate)
    assert (
        singleton.path_rate
        == pytest.approx(null_host.path_rate)
        == pytest.approx(0.5, abs=0.03)
    )


def test_prior_strengths_rates_and_scores_match_reference(spark):
    rng, sites, labels = random.Random(0), [], []
    for host in [*"abcdefghijkl", None]:
        host_prob = rng.betavariate(3, 2)
        for path in ("news", "shop", "forum", None):
            path_prob, n_docs = rng.betavariate(
                9 * host_prob, 9 - 9 * host_prob
            ), rng.choice([1, 2, 30, 60])
            sites += [(host, path)] * n_docs
            labels += [int(rng.random() < path_prob) for _ in range(n_docs)]
    pipe_counts = [rng.randrange(12) + 10 * (1 - quality) for quality in labels]
    rows = [
        (i, generate_prose(i, 60).replace(" ", " | ", count))
        for i, count in enumerate(pipe_counts)
    ]
    docs = documents_df(
        spark,
        rows,
        source=[site[0] for site in sites],
        lang=[site[1] for site in sites],
    )
    scored = (
        score_quality(docs, labels_df(spark, list(enumerate(labels))[::2]), *SITE_KEYS)
        .orderBy("doc_id")
        .collect()
    )

    def posterior_mean(
        scores: list[float], excluded: list[float], prior: float, strength: float
    ) -> float:
        return (sum(scores) - sum(excluded) + strength * prior) / (
            len(scores) - len(excluded) + strength
        )

    def estimate_prior_strength(groups: list[tuple[list[float], float]]) -> float:
        stats = [
            (len(scores), sum(scores), mean)
            for scores, mean in groups
            if len(scores) > 1
        ]
        overdispersion = sum(
            (total - n * mean) ** 2 / (n * mean * (1 - mean)) - 1
            for n, total, mean in stats
        )
        return sum(n - 1 for n, *_ in stats) / overdispersion - 1

    host_scores = defaultdict(list)
    path_scores = defaultdict(list)
    for row in (row for row in scored if row.host):
        host_scores[row.host].append(row.text_score)
        if row.path:
            path_scores[row.host, row.path].append(row.text_score)
    global_rate = (sum(row.text_score for row in scored) + 1) / (len(scored) + 2)
    host_strength = estimate_prior_strength(
        [(scores, global_rate) for scores in host_scores.values()]
    )
    path_strength = estimate_prior_strength(
        [
            (
                scores,
                posterior_mean(host_scores[host], scores, global_rate, host_strength),
            )
            for (host, _), scores in path_scores.items()
        ]
    )
    assert 2 < host_strength < 100 and 2 < path_strength < 100

    label_odds = (labels[::2].count(1) + 1) / (labels[::2].count(0) + 1)
    for row in scored:
        excluded = [row.text_score]
        host_rate = posterior_mean(
            host_scores.get(row.host, excluded), excluded, global_rate, host_strength
        )
        path_rate = posterior_mean(
            path_scores.get((row.host, row.path), excluded),
            excluded,
            host_rate,
            path_strength,
        )
        odds = (
            row.text_score
            / (1 - row.text_score)
            / label_odds
            * path_rate
            / (1 - path_rate)
        )
        assert (row.host_rate, row.path_rate, row.score) == pytest.approx(
            (host_rate, path_rate, odds / (1 + odds))
        )
    combined_errors, text_errors = (
        np.array([row[name] for row in scored]) - labels
        for name in ("score", "text_score")
    )
    assert np.mean(combined_errors**2) < np.mean(text_errors**2)


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    site_values = [(None, "x")[i % 2] for i in range(len(EDGE_CASE_ROWS))]
    docs = with_conflicting_columns(
        documents_df(
            spark, EDGE_CASE_ROWS, source=site_values, lang=sorted(site_values, key=str)
        )
    )
    labels = labels_df(
        spark, [(1, 0), (2, None), (None, 1), (6, 1), (6, 1), (7, 0), (7, 1), (404, 0)]
    )
    scores = [
        row.score
        for row in score_quality(
            docs, with_conflicting_columns(labels), *SITE_KEYS
        ).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for score in scores)


def test_handles_empty_documents_and_labels(spark):
    assert (
        score_quality(
            documents_df(spark, []), labels_df(spark, [(1, 1)]), *SITE_KEYS
        ).collect()
        == []
    )
    unlabelled = score_quality(
        documents_df(spark, EDGE_CASE_ROWS[:5]), labels_df(spark, []), *SITE_KEYS
    )
    assert {row.score for row in unlabelled.collect()} == {0.5}


def test_extracts_host_and_section_from_url(spark):
    raw_urls = [
        "https://WWW.Example.org/news/1?a=b",
        "http://example.org/top",
        "no url",
    ]
    urls = spark.createDataFrame(zip(raw_urls), "url string")
    actual = urls.select(url_host(col("url")), url_section(col("url"))).collect()
    assert actual == [("example.org", "news"), ("example.org", ""), (None, None)]


def test_held_out_accuracy(spark, corpus_dir):
    scored = queries.quality_scores(spark, corpus_dir).join(
        queries.table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in scored.filter("held_out").collect()
            ]
        )
        > 0.97
    )
