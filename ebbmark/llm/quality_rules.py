"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed *base rules* reject texts that are too short or too repetitive. Each remaining text is mapped to a feature
vector of transformed statistics. An outlier-resistant *profile* (mean and covariance, see ``robust_covariance``) is
fitted per language and source, and a text is rejected if its Mahalanobis distance from that profile is too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline_outer,
    lit,
    size,
    sqrt,
    to_json,
    try_divide,
    when,
    zip_with,
)

from ebbmark.llm.frames import (
    pack_columns,
    materialize,
    tidy,
    unpack_columns,
    sanitize_text,
)
from ebbmark.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
    whitening_matrix,
)
from ebbmark.llm.text_statistics import COUNTS, text_statistics

# Variance-stabilized features, each with a standard deviation floor: the variation tolerated even in a uniform source.
_STATISTICS = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.08,
    "sqrt(n_symbols / greatest(n_words, 1))": 0.05,
    "sqrt(n_punctuation / greatest(n_words, 1))": 0.08,
    "asin(sqrt(n_capitals / greatest(word_chars, 1)))": 0.06,
    "asin(sqrt(n_digits / greatest(word_chars, 1)))": 0.10,
    "asin(sqrt(n_stutters / greatest(n_words, 1)))": 0.05,
    "asin(sqrt(n_dup_lines / greatest(n_lines, 1)))": 0.18,
    "asin(sqrt(n_repeat_words / greatest(n_words, 1)))": 0.18,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the outlier test.

    ``coverage`` is the fraction of a group's texts used to fit its profile. The language profile is a prior with the
    weight of ``prior_texts`` texts, so small sources shrink toward it. ``significance`` is the false rejection rate
    for normally distributed features. Ratios are noisy in short texts, so the squared distance is scaled by
    ``words / (words + steady_words)``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    coverage: float = 0.6
    prior_texts: int = 100
    significance: float = 1e-4
    steady_words: int = 40


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, text statistics, ``base_failed``, ``distance`` and ``kept`` per row.

    Null text is treated as empty and fails the base rules. Long texts are not truncated. A null language or source
    forms its own group, and null ids pass through. Duplicate rows are preserved and get the same result, but feature
    vectors are deduplicated before fitting so that copies cannot bias a profile. A text exactly at a threshold is
    kept. Empty input returns no rows, and other columns are ignored.
    """
    stats_df = _with_text_statistics(
        docs.select("doc_id", "lang", "source", "text"), rules
    )
    stats_df = materialize(stats_df.drop("text"))
    evaluated_df = _apply_profiles(stats_df, _fit_profiles(stats_df, rules), rules)
    return evaluated_df.select(
        "doc_id", "lang", "source", *COUNTS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns.

    Statistics are recomputed when applying the profiles, which is cheaper than shuffling texts to join the results.
    """
    profiles = _fit_profiles(
        _with_text_statistics(docs.select("lang", "source", "text"), rules), rules
    )
    stats_df = _with_text_statistics(
        pack_columns(docs, "lang", "source", "text"), rules
    )
    return unpack_columns(_apply_profiles(stats_df, profiles, rules).where("kept"))


def _with_text_statistics(df: DataFrame, rules: QualityRules) -> DataFrame:
    # Exploding a single-element array stops Spark from recomputing the statistics for every filter that uses them.
    counts_df = df.select("*", inline_outer(array(text_statistics(sanitize_text()))))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return counts_df.select(
        "*",
        ((col("n_words") < rules.min_words) | is_repetitive).alias("base_failed"),
        array(*map(expr, _STATISTICS)).alias("point"),
    )


def _group_key(*columns: Column | str) -> Column:
    return to_json(array(*columns).cast("array<string>"))


@tidy
def _fit_profiles(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a ``mean`` and ``whitener`` for each (language, source) ``group``."""
    vectors = materialize(
        stats_df.where("NOT base_failed").select("lang", "source", "point").distinct()
    )
    by_source = vectors.select(_group_key("lang", "source").alias("group"), "point")
    by_language = vectors.select(_group_key("lang").alias("group"), "point").distinct()
    estimates = fit_robust_covariance(
        materialize(by_source.union(by_language)),
        list(_STATISTICS.values()),
        rules.coverage,
    )

    key_parts = from_json("group", "array<string>")
    source_estimates = estimates.where(size(key_parts) == 2).withColumn(
        "language", _group_key(key_parts[0])
    )
    priors = estimates.selectExpr(
        "group AS language", "mean AS prior_mean", "scatter AS prior_scatter"
    )
    source_weight = col("size") / (col("size") + rules.prior_texts)
    mean, scatter = (
        zip_with(
            name,
            f"prior_{name}",
            lambda value, prior: source_weight * value + (1 - source_weight) * prior,
        )
        for name in ("mean", "scatter")
    )
    whitener = whitening_matrix(scatter, len(_STATISTICS))
    return source_estimates.join(priors, "language").select(
        "group", mean.alias("mean"), whitener.alias("whitener")
    )


def _apply_profiles(
    stats_df: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    length_weight = try_divide("n_words", col("n_words") + rules.steady_words)
    max_distance = chi_square_quantile(1 - rules.significance, len(_STATISTICS)) ** 0.5
    return (
        stats_df.withColumn("group", _group_key("lang", "source"))
        .join(profiles, "group", "left")
        .withColumn(
            "distance",
            when(
                ~col("base_failed"),
                sqrt(squared_distance(len(_STATISTICS)) * length_weight),
            ),
        )
        .withColumn("kept", coalesce(col("distance") <= max_distance, lit(False)))
    )
