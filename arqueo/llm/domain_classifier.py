"""A naive Bayes classifier that predicts domain probabilities for each document, using only DataFrame functions.

The features are a text's distinct, unnormalized words and a measure of its repetitiveness. A feature
is selected only if it differs significantly between domains in the sample, since noise from hundreds
of uninformative words would outweigh the few informative ones.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    size,
    split,
    transform,
    xxhash64,
)

from arqueo.llm.frames import (
    create_literal_df,
    null_to_empty,
    row_key,
    sample_per_label,
)
from arqueo.operators.joins import lookup
from arqueo.operators.projection import evaluate_once
from arqueo.sources.scratch import stage, stage_with_metrics

# Constant feature present in every text. Its weights are the intercepts.
_BIAS_FEATURE = 0
# Minimum G statistic for feature selection: in total, and per text containing the feature.
_SIGNIFICANCE, _EFFECT = 14.0, 1.0
_SMOOTHING = 0.3
# Intercepts are fitted until each domain's predicted count is within this relative tolerance of its label count.
_CALIBRATION = 1e-3


@dataclass(frozen=True)
class DomainModel:
    """A fitted model. ``weights`` holds the log odds that each ``feature`` adds to each of the ``domains``."""

    domains: tuple[str, ...]
    weights: DataFrame


def fit_domain_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_domain: int = 4000,
    max_features: int = 100_000,
) -> DomainModel:
    """Fit a model to ``labels`` (``doc_id``, ``domain``), using at most ``examples_per_domain`` documents per domain.

    Intercepts are calibrated so that predicted domain frequencies match the full label distribution. The
    model keeps the ``max_features`` most significant features, which bounds its broadcast size. Labels with
    a null or without a matching document are ignored, and a document with two domains is an example of both.
    """
    labels = labels.select("doc_id", col("domain").cast("string").alias("label"))
    labels = stage(
        lookup(labels, documents.select("doc_id").distinct(), ["doc_id"], "inner")
    )
    sample = sample_per_label(
        documents.select("doc_id", "text"), labels, examples_per_domain
    )
    # Deduplicate, since copies of a text would make all of its words look significant.
    examples = _with_features(
        sample.select("label", xxhash64("text").alias("example"), "text").distinct()
    )
    features, metrics = stage_with_metrics(examples, domains=collect_set("label"))
    features = features.select("label", "example", explode("features").alias("feature"))
    domains = sorted(metrics["domains"])
    sample_counts = dict(
        features.filter(col("feature") == _BIAS_FEATURE)
        .groupBy("label")
        .count()
        .collect()
    )
    label_counts = dict(labels.dropna().groupBy("label").count().collect())

    def create_intercepts_df(intercepts: list[float]) -> DataFrame:
        return create_literal_df(
            documents.sparkSession,
            [(_BIAS_FEATURE, intercepts)],
            "feature bigint, weights array<double>",
        )

    zero_intercepts = create_intercepts_df([0.0] * len(domains))
    if len(domains) < 2:
        return DomainModel(tuple(domains), zero_intercepts)
    weights = stage(
        _select_top_features(
            features,
            {domain: sample_counts[domain] for domain in domains},
            max_features,
        )
    )
    log_odds = array(*(F.sum(col("weights")[i]) for i in range(len(domains)))).alias(
        "log_odds"
    )
    weighted_features = features.join(
        broadcast(weights.union(zero_intercepts)), "feature"
    )
    scored = weighted_features.groupBy("label", "example").agg(log_odds).collect()
    intercepts = _fit_intercepts(
        np.array([example.log_odds for example in scored]),
        np.array(
            [
                label_counts[example.label] / sample_counts[example.label]
                for example in scored
            ]
        ),
        np.array([label_counts[domain] for domain in domains]),
    )
    return DomainModel(
        tuple(domains), weights.union(create_intercepts_df(intercepts.tolist()))
    )


def predict_domain_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Predict domain probabilities for each distinct combination of ``doc_id``, ``source`` and ``text``.

    The result has ``key``, ``source``, ``n_rows``, ``n_tokens`` and ``posteriors``. Tokens are split on
    ASCII whitespace. A null or empty text has no tokens.
    """
    keyed = documents.select(row_key("text", "source").alias("key"), "source", "text")
    features = _with_features(keyed).select(
        "key", "source", "n_tokens", explode("features").alias("feature")
    )
    row_count = count_if(col("feature") == _BIAS_FEATURE)
    log_odds = array(
        *(F.sum(col("weights")[i]) / row_count for i in range(len(model.domains)))
    )
    scored = (
        features.join(broadcast(model.weights), "feature")
        .groupBy("key", "source", "n_tokens")
        .agg(
            row_count.alias("n_rows"), log_odds.cast("array<double>").alias("log_odds")
        )
    )
    odds = evaluate_once(
        scored,
        odds=expr("transform(log_odds, value -> exp(value - array_max(log_odds)))"),
    )
    posteriors = expr(
        "transform(odds, value -> value / aggregate(odds, 0D, (total, other) -> total + other))"
    )
    return odds.select(
        "key", "source", "n_rows", "n_tokens", posteriors.alias("posteriors")
    )


def _select_top_features(
    features: DataFrame, sample_counts: Mapping[str, int], max_features: int
) -> DataFrame:
    weights, g_statistic = [], lit(0.0)
    for domain, count in sample_counts.items():
        observed = count_if(col("label") == domain)
        prior = count / sum(sample_counts.values())
        weights.append(
            log((observed / prior + _SMOOTHING) / (F.count("*") + _SMOOTHING))
        )
        g_statistic += (
            2 * observed * log(greatest(observed, lit(1)) / (F.count("*") * prior))
        )
    aggregates = (
        array(*weights).alias("weights"),
        g_statistic.alias("g"),
        F.count("*").alias("texts"),
    )
    significant = (
        features.groupBy("feature")
        .agg(*aggregates)
        .filter(f"g >= {_SIGNIFICANCE} AND g >= {_EFFECT} * texts")
    )
    return (
        significant.orderBy(desc("g"), "feature")
        .limit(max_features)
        .select("feature", "weights")
    )


def _fit_intercepts(
    log_odds: np.ndarray, sample_weights: np.ndarray, label_counts: np.ndarray
) -> np.ndarray:
    """Fit intercepts by iterative scaling, weighting each example by the number of labelled documents it represents."""
    intercepts = np.log(label_counts / label_counts.sum())
    while True:
        odds = np.exp(
            log_odds + intercepts - (log_odds + intercepts).max(axis=1, keepdims=True)
        )
        errors = np.log(
            (label_counts + 1)
            / (sample_weights @ (odds / odds.sum(axis=1, keepdims=True)) + 1)
        )
        if np.abs(errors).max() <= _CALIBRATION:
            return intercepts
        intercepts += errors


def _with_features(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and hashed ``features``."""
    words = array_remove(split(null_to_empty("text"), r"\s+"), "")
    df = evaluate_once(df, words=transform(words, lambda word: xxhash64(word))).drop(
        "text"
    )
    df = evaluate_once(
        df, n_tokens=size("words").cast("bigint"), words=array_distinct("words")
    )
    repetitiveness = xxhash64(floor(log2((col("n_tokens") + 1) / (size("words") + 1))))
    return evaluate_once(
        df, features=concat("words", array(lit(_BIAS_FEATURE), repetitiveness))
    ).drop("words")
