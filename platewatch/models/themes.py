"""Unsupervised discovery of recurring themes in comments.

Comments are short, so this uses a mixture model: each comment has one theme, and each theme makes
some words more likely than in the overall corpus. It is fitted by expectation-maximisation (EM).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.measures import top_by_count
from platewatch.functions.text import words
from platewatch.scratch import materialize

# Feature hashing bounds the size of the model, which is copied to every executor.
NUM_HASH_BUCKETS = 1 << 16
WORDS_PER_THEME = 8

# Theme ID for comments that have no tokens.
NO_THEME = -1

# Additive smoothing: a theme-neutral pseudocount that reduces the influence of rare words.
_PRIOR_COUNT = 2.0


@dataclass(frozen=True)
class Themes:
    """`descriptions` has each theme's `top_words`; `mixes` has each comment's theme `weights`."""

    descriptions: DataFrame
    mixes: DataFrame


def discover_themes(
    reports: DataFrame,
    themes: int = 8,
    max_share: float = 0.05,
    passes: int = 20,
    seed: int = 1,
) -> Themes:
    """Fit the mixture model and compute each comment's theme probabilities.

    Each of the `passes` scans all comments, without sampling. No words are dropped and no stop-word
    list is needed: words with a document frequency above `max_share` are down-weighted, more so
    the more frequent they are. Comments without tokens get all-zero weights.
    """
    comments = materialize(
        reports.where(F.col("comment_text") != "")
        .select(
            "id",
            "region_code",
            F.array_distinct(words(F.col("comment_text"))).alias("words"),
        )
        .withColumn("slots", F.transform("words", _hash_bucket))
    )
    bucket_counts, bucket_words = _collect_bucket_stats(comments)
    # In a small corpus every word is frequent, so floor the threshold at the median count.
    threshold = max(
        max_share * comments.count(),
        np.median(bucket_counts[bucket_counts > 0]) if bucket_words else 1,
    )
    damping = (threshold / np.maximum(bucket_counts, threshold))[:, None] ** 2

    log_lifts = np.random.default_rng(seed).normal(0, 0.5, (NUM_HASH_BUCKETS, themes))
    for _ in range(passes if bucket_words else 1):
        counts = _expected_counts(
            comments, _make_posterior_fn(damping * log_lifts), themes
        )
        theme_sizes = (damping * counts).sum(axis=0) + 1
        scaled_counts = counts * theme_sizes.sum() / theme_sizes
        log_lifts = np.log(
            (scaled_counts + _PRIOR_COUNT) / (bucket_counts[:, None] + _PRIOR_COUNT)
        )

    top_buckets = np.argsort(-damping * counts * log_lifts, axis=0, kind="stable")[
        :WORDS_PER_THEME
    ].T
    top_words = [
        " ".join(bucket_words[b] for b in buckets if b in bucket_words)
        for buckets in top_buckets
    ]
    descriptions = [(NO_THEME, ""), *enumerate(top_words)]
    posterior_fn = _make_posterior_fn(damping * log_lifts)

    @F.arrow_udf("array<double>")
    def predict_weights(buckets: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            themes * np.arange(len(buckets) + 1), posterior_fn(buckets).ravel()
        )

    return Themes(
        reports.sparkSession.createDataFrame(
            descriptions, "theme_id int, top_words string"
        ),
        materialize(
            comments.select(
                "id", "region_code", predict_weights("slots").alias("weights")
            )
        ),
    )


def region_theme_mix(themes: Themes) -> DataFrame:
    """Return each theme's share per region and the number of comments where it is dominant.

    `NO_THEME` gets its own row, so a region's rows account for all of its comments.
    """
    weight, position = F.col("weight"), F.col("place")
    no_theme_weight = (F.array_max("weights") == 0).cast("double")
    comment_weights = themes.mixes.withColumn(
        "weights", F.array_prepend("weights", no_theme_weight)
    )
    exploded = comment_weights.select(
        "*", F.posexplode("weights").alias("place", "weight")
    )
    is_dominant = position + 1 == F.array_position("weights", F.array_max("weights"))
    theme_window = Window.partitionBy("theme_id")
    return (
        exploded.groupBy("region_code", (position + NO_THEME).alias("theme_id"))
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_dominant).alias("leading_comments"),
            F.sum(weight).alias("weight"),
        )
        .join(F.broadcast(themes.descriptions), "theme_id")
        .select(
            "region_code",
            "theme_id",
            "top_words",
            "leading_comments",
            (weight / F.col("comments")).alias("share"),
            (
                F.sum(weight).over(theme_window) / F.sum("comments").over(theme_window)
            ).alias("national_share"),
        )
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), NUM_HASH_BUCKETS)


def _collect_bucket_stats(comments: DataFrame) -> tuple[np.ndarray, dict[int, str]]:
    """Collect the token count per hash bucket and each non-empty bucket's most frequent word."""
    vocabulary = (
        comments.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    bucket_stats = vocabulary.groupBy(_hash_bucket(F.col("word"))).agg(
        F.sum("count"), top_by_count("word", "count")
    )
    bucket_ids, counts, top_words = (
        column.to_numpy() for column in bucket_stats.toArrow().columns
    )
    return np.bincount(bucket_ids, counts, NUM_HASH_BUCKETS), dict(
        zip(bucket_ids.tolist(), top_words)
    )


def _make_posterior_fn(
    bucket_scores: np.ndarray,
) -> Callable[[pa.ListArray], np.ndarray]:
    """Build a function mapping comments' hash buckets to theme posteriors using `bucket_scores`."""

    def compute_posteriors(buckets: pa.ListArray) -> np.ndarray:
        lengths = buckets.value_lengths().to_numpy()
        token_scores = bucket_scores[buckets.flatten().to_numpy()]
        row_indices = np.repeat(np.arange(len(buckets)), lengths)
        logits = np.column_stack(
            [
                np.bincount(row_indices, scores, len(buckets))
                for scores in token_scores.T
            ]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) * (lengths > 0)[:, None]
        )

    return compute_posteriors


def _expected_counts(
    comments: DataFrame, posterior_fn: Callable, themes: int
) -> np.ndarray:
    """Run one E-step, returning the expected token count for each hash bucket and theme."""
    theme_cols = [f"theme_{theme_id}" for theme_id in range(themes)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((themes, NUM_HASH_BUCKETS))
        for buckets in (batch["slots"] for batch in batches):
            posteriors = np.repeat(
                posterior_fn(buckets), buckets.value_lengths().to_numpy(), axis=0
            )
            counts += [
                np.bincount(buckets.flatten(), weights, NUM_HASH_BUCKETS)
                for weights in posteriors.T
            ]
        used_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [used_buckets, *counts[:, used_buckets]], ["slot", *theme_cols]
        )

    schema = ", ".join(["slot long", *(f"{name} double" for name in theme_cols)])
    totals = (
        comments.select("slots")
        .mapInArrow(count_partition, schema)
        .groupBy("slot")
        .sum(*theme_cols)
    )
    bucket_ids, *theme_sums = (column.to_numpy() for column in totals.toArrow().columns)
    return np.column_stack(
        [np.bincount(bucket_ids, sums, NUM_HASH_BUCKETS) for sums in theme_sums]
    )
