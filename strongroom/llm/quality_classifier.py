"""Classify documents by their text and source site using hierarchical empirical Bayes.

A host's defect rate has a beta prior centered on the corpus rate, and a path's rate has a beta prior centered on
its host's rate. Prior strengths are estimated from the variance between sites. Sites with few documents are
therefore shrunk toward the parent rate, while estimates for large sites are dominated by their own data.
A document's prior is the leave-one-out posterior of its path, which is then updated with the text classifier's score.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.columns import Expression, all_of, to_column
from strongroom.llm.steps import (
    deduplicate_by_doc_id,
    join_groups,
    materialize_step,
    repartition_if_small,
    exclude_documents,
)
from strongroom.llm.text_classifier import classify, train_classifier

DEFECTS = {"low_quality": "quality = 0", "toxicity": "toxic = 1"}

_MIN_RATE = 1e-6
_STRENGTH_RANGE = (1.0, 1e6)


def parse_host_and_path(url: Expression) -> dict[str, Column]:
    """Extract `host` (the host name) and `path` (the first directory) from a URL. Both are null if it is malformed."""
    path = F.regexp_extract(
        F.try_parse_url(to_column(url), F.lit("PATH")), "^/([^/]*)/", 1
    )
    return {
        "host": F.lower(F.try_parse_url(to_column(url), F.lit("HOST"))),
        "path": path,
    }


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Expression] = DEFECTS,
    host: Expression = "source",
    path: Expression = "lang",
    max_probability: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return one row per `doc_id` with `host`, `path`, each defect's probability and prior, and a `kept` flag.

    The classifier is trained on at most `max_examples` labelled documents; site rates use all documents.
    A document is kept unless a defect's probability exceeds `max_probability`. Null text is treated as empty, and
    a null host or path is treated as a regular group. Without labels, every document is kept.
    """
    site_columns = to_column(host).alias("host"), to_column(path).alias("path")
    deduplicated_df = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), *site_columns, "text")
    )
    scores_df = materialize_step(
        classify(
            repartition_if_small(deduplicated_df),
            train_classifier(deduplicated_df, labels, defects, max_examples),
        )
    )
    posteriors_df = compute_site_posteriors(scores_df, list(defects))
    return posteriors_df.withColumn(
        "kept", all_of(F.col(defect) <= max_probability for defect in defects)
    )


def drop_rejected(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter out documents rejected by `classify_documents`, preserving all input columns."""
    return exclude_documents(
        docs, classify_documents(docs, labels, **options).where(~F.col("kept"))
    )


def compute_site_posteriors(scores_df: DataFrame, defects: Sequence[str]) -> DataFrame:
    """Convert each defect column from classifier log odds to a posterior probability, and add `<defect>_prior`.

    `scores_df` must have `host` and `path` columns. It is read several times and should be materialized.
    """
    path_sums = (
        F.sum(_sigmoid(F.col(defect))).alias(f"path_{defect}") for defect in defects
    )
    path_stats = materialize_step(
        scores_df.groupBy("host", "path").agg(
            F.count("*").alias("path_size"), *path_sums
        )
    )
    host_sums = (
        F.sum(f"path_{name}").alias(f"host_{name}") for name in ["size", *defects]
    )
    host_stats = materialize_step(path_stats.groupBy("host").agg(*host_sums))
    site_stats = materialize_step(
        join_groups(path_stats, host_stats, ["host"], "host_size")
    )

    rates = host_stats.agg(
        *(
            _clip_rate(F.sum(f"host_{defect}") / F.sum("host_size"))
            for defect in defects
        )
    ).first()
    corpus_rates = {
        defect: F.lit(rate) for defect, rate in zip(defects, rates, strict=True)
    }
    host_strength = _estimate_prior_strengths(host_stats, "host", corpus_rates)
    host_rates = {
        defect: _posterior_mean(
            "host", defect, corpus_rates[defect], host_strength[defect]
        )
        for defect in defects
    }
    path_strength = _estimate_prior_strengths(site_stats, "path", host_rates)

    output_columns = {}
    for defect in defects:
        doc_prob = _sigmoid(F.col(defect))
        host_rate = _posterior_mean(
            "host",
            defect,
            corpus_rates[defect],
            host_strength[defect],
            leaving_out=doc_prob,
        )
        output_columns[f"{defect}_prior"] = prior = _posterior_mean(
            "path", defect, host_rate, path_strength[defect], leaving_out=doc_prob
        )
        output_columns[defect] = _sigmoid(
            F.col(defect) - _logit(corpus_rates[defect]) + _logit(prior)
        )
    posteriors_df = join_groups(
        scores_df, site_stats, ["host", "path"], "path_size"
    ).withColumns(output_columns)
    return posteriors_df.select(
        *scores_df.columns, *(f"{defect}_prior" for defect in defects)
    )


def _estimate_prior_strengths(
    site_stats: DataFrame, level: str, prior_means: Mapping[str, Column]
) -> dict[str, float]:
    """Estimate each defect's prior strength (a document pseudo-count) by the beta-binomial method of moments."""
    size = F.col(f"{level}_size")

    def estimate_strength(defect: str, rate: Column) -> Column:
        overdispersion = F.sum(
            (F.col(f"{level}_{defect}") - size * rate) ** 2 / (size * rate * (1 - rate))
            - 1
        )
        estimate = F.when(overdispersion > 0, F.sum(size - 1) / overdispersion - 1)
        return F.greatest(
            F.least(estimate, F.lit(_STRENGTH_RANGE[1])), F.lit(_STRENGTH_RANGE[0])
        ).alias(defect)

    return (
        site_stats.agg(
            *(estimate_strength(defect, rate) for defect, rate in prior_means.items())
        )
        .first()
        .asDict()
    )


def _posterior_mean(
    level: str,
    defect: str,
    prior_mean: Column,
    strength: float,
    leaving_out: Column | None = None,
) -> Column:
    """Return the posterior mean of a site's defect rate, optionally excluding one document's probability."""
    total = F.col(f"{level}_{defect}")
    size = F.col(f"{level}_size")
    if leaving_out is not None:
        total, size = total - leaving_out, size - 1
    return _clip_rate((total + strength * prior_mean) / (size + strength))


def _clip_rate(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
