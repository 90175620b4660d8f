"""Score document quality by combining a text classifier with site-level priors.

Each host's rate of high-quality documents has a beta prior centered on the global rate, and each path's rate has
one centered on its host's rate. Prior strength is estimated from the corpus (empirical Bayes), so a site with
few documents shrinks toward its parent level, and the site has no effect when rates do not vary between sites.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    tanh,
    try_divide,
    try_parse_url,
)

from casewatch.llm import quality_model
from casewatch.llm.labels import MAX_TRAINING_ROWS, sample_labels
from casewatch.workspace import broadcast_if_small, materialize

# Bounds on prior strength, as a document pseudo-count. The upper bound represents no variance between sites.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e12


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without a leading `www.` or `m.`, or null if it cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_section(url: Column) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]+)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return doc_id, host, path, text_score, host_rate, path_rate, score and kept (score >= 0.5) for each input row.

    The classifier is trained on at most `max_training_rows` of `labels` (doc_id, quality). Its `text_score`
    is then summed per site. host_rate and path_rate are leave-one-out posterior rates of high-quality
    documents, so a document's own score is not counted twice. `score` is the probability that the document
    is high quality, with path_rate as the prior and its text as the evidence.

    A null host or path contributes no site evidence at that level. Without usable labels, every score is 0.5.
    Null text is treated as empty, and long texts are not truncated. Duplicate rows are counted separately,
    empty input returns no rows, and other columns are ignored.
    """
    features = quality_model.extract_features(docs.sparkSession)
    doc_features = materialize(
        docs.select("doc_id", host, path, features).toDF(
            "doc_id", "host", "path", "features"
        )
    )
    evidence, log_odds = _fit_text_classifier(doc_features, labels, max_training_rows)
    predictions = doc_features.withColumns(
        {"evidence": evidence, "text_score": _sigmoid(evidence + log_odds)}
    ).drop("features")

    path_stats = materialize(
        predictions.groupBy("host", "path").agg(
            count("*").alias("n"), F.sum("text_score").alias("good")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
        )
    )
    n_docs, n_good = host_stats.agg(F.sum("host_n"), F.sum("host_good")).first()
    global_rate = lit(((n_good or 0) + 1) / ((n_docs or 0) + 2))
    host_stats = broadcast_if_small(host_stats.filter(col("host").isNotNull()))
    n, good, host_n, host_good, text_score = map(
        col, ["n", "good", "host_n", "host_good", "text_score"]
    )

    host_strength = _estimate_prior_strength(host_stats, host_n, host_good, global_rate)
    # Compare each path with the rest of its host, so that its own documents do not leak into the baseline.
    sibling_paths = path_stats.join(host_stats, "host").filter(
        col("path").isNotNull() & (n < host_n)
    )
    path_strength = _estimate_prior_strength(
        sibling_paths,
        n,
        good,
        _posterior_mean(host_n - n, host_good - good, global_rate, host_strength),
    )

    host_rate = _posterior_mean(
        host_n - 1, host_good - text_score, global_rate, host_strength
    )
    path_rate = _posterior_mean(
        n - 1, good - text_score, col("host_rate"), path_strength
    )
    with_rates = predictions.join(host_stats, "host", "left").join(
        broadcast_if_small(path_stats), ["host", "path"], "left"
    )
    with_rates = with_rates.withColumn("host_rate", host_rate).withColumn(
        "path_rate", path_rate
    )
    scored = with_rates.withColumn(
        "score", _sigmoid(col("evidence") + _log_odds(col("path_rate")))
    )
    columns = [
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_rate",
        "path_rate",
        "score",
    ]
    return scored.select(*columns, (col("score") >= 0.5).alias("kept"))


def _fit_text_classifier(
    doc_features: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[Column, float]:
    labelled = doc_features.join(sample_labels(labels, "quality", max_rows), "doc_id")
    sample = (
        labelled.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = np.array(sample["features"].to_pylist())
    return quality_model.fit_log_likelihood_ratio(
        feature_matrix, sample["label"].to_numpy(), col("features")
    )


def _estimate_prior_strength(
    groups: DataFrame, n: Column, successes: Column, expected_rate: Column
) -> float:
    """Estimate prior strength from the groups' overdispersion relative to a binomial (method of moments)."""
    overdispersion = (
        F.pow(successes - n * expected_rate, 2)
        / (n * expected_rate * (1 - expected_rate))
        - 1
    )
    correlation = (
        groups.filter(n > 1)
        .agg(try_divide(F.sum(overdispersion), F.sum(n - 1)))
        .first()[0]
    )
    return (
        min(max(1 / correlation - 1, MIN_STRENGTH), MAX_STRENGTH)
        if (correlation or 0) > 0
        else MAX_STRENGTH
    )


def _posterior_mean(
    n: Column, successes: Column, prior: Column, strength: float
) -> Column:
    """Return the beta posterior mean, clamped away from 0 and 1. Falls back to the prior when counts are missing."""
    mean = coalesce((successes + strength * prior) / (n + strength), prior)
    return least(greatest(mean, lit(1e-9)), lit(1 - 1e-9))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
