"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for ordinary text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import Ragged, group_offsets
from platewatch.llm.frames import (
    Batches,
    Columns,
    annotate,
    broadcast_if_small,
    split_batches_by_bytes,
    map_batches,
    broadcast_model,
    text_bytes,
)
from platewatch.llm.kneser_ney import (
    DISCOUNT,
    SHARED_HASH_BUCKETS,
    ClassModels,
    ClassLookupTable,
    hash_bigrams,
)
from platewatch.scratch import materialize

# Broadcast limit for discriminative words or bigrams. Training fails rather than truncating.
MAX_EXPRESSIONS = 4_000_000

_CLASSES = ["ordinary", "toxic"]
_CALIBRATION_FOLDS = 5

# Without calibration data, the threshold is a 2% higher per-word likelihood under the toxic model.
_PRIOR_SLOPE, _PRIOR_INTERCEPT = 100.0, -2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration of their log-likelihood ratio."""

    classes: ClassModels
    slope: float = _PRIOR_SLOPE
    intercept: float = _PRIOR_INTERCEPT


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 500_000,
    min_evidence: float = 10.83,
    min_ratio: float = 4.0,
) -> ToxicityModel:
    """Train on the full `text` of documents that have a `toxic` label (1 or 0) in `labels`.

    At most `max_labels` labels are sampled by a hash of `doc_id`. Of these, 80% provide the bigram
    counts (once per document), and the rest calibrate the score. An n-gram is discriminative if it
    is at least `min_ratio` times as frequent in one class and its G statistic is at least
    `min_evidence`; the default corresponds to p = 0.001. It must also have diverse preceding words.

    Label rows with nulls are dropped, and conflicting labels for an ID resolve to toxic. If either
    class has no labels, the two models are identical and all texts with words get the same score.
    """
    toxic_label = (F.col("toxic").cast("int") > 0).cast("int")
    doc_hash = F.xxhash64("doc_id")
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = (
        labels.agg(F.max(toxic_label).alias("toxic"))
        .orderBy(doc_hash)
        .limit(max_labels)
    )
    labels = broadcast_if_small(materialize(labels))
    labelled_docs = docs.select("doc_id", text_bytes()).join(labels, "doc_id")

    in_calibration_fold = F.pmod(doc_hash, _CALIBRATION_FOLDS) == 0
    class_models = _fit_class_models(
        labelled_docs.where(~in_calibration_fold), min_evidence, min_ratio
    )
    scored = score_toxicity(
        labelled_docs.where(in_calibration_fold), ToxicityModel(class_models)
    )
    calibration_data = scored.groupBy("doc_id", "toxic").agg(
        F.max(_log_likelihood_ratio()).alias("margin")
    )
    calibration_data = calibration_data.toArrow().sort_by("doc_id")
    coefficients = _fit_calibration_curve(
        calibration_data["margin"].to_numpy(), calibration_data["toxic"].to_numpy()
    )
    return ToxicityModel(class_models, *coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` between 0 and 1 and the two per-word log-likelihoods it is derived from.

    Words are split on non-alphanumeric ASCII characters, and A-Z is lowercased. Text that is null or
    has no words gets 0 in all three columns. All rows and other columns are preserved, and no
    shuffle is required.
    """
    load_models = broadcast_model(docs.sparkSession, model.classes)

    def compute_log_likelihoods(batches: Iterator[Ragged]) -> Iterator[Columns]:
        return map(load_models().log_likelihoods, batches)

    with_likelihoods = annotate(
        docs,
        "ordinary_log_likelihood double, toxic_log_likelihood double",
        compute_log_likelihoods,
    )
    logit = model.slope * _log_likelihood_ratio() + model.intercept
    has_words = F.col("ordinary_log_likelihood") < 0
    return with_likelihoods.withColumn(
        "score", F.when(has_words, 1 / (1 + F.exp(-logit))).otherwise(0.0)
    )


def _log_likelihood_ratio() -> Column:
    return F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")


def _fit_class_models(
    labelled_docs: DataFrame, min_evidence: float, min_ratio: float
) -> ClassModels:
    key = F.col("key")
    class_sums = [F.sum(name).alias(name) for name in _CLASSES]
    schema = "key long, ordinary long, toxic long, before long"
    grouped_counts = map_batches(labelled_docs, schema, _count_bigrams).groupBy(key)
    bigrams = materialize(
        grouped_counts.agg(
            *class_sums, F.bit_count(F.bit_or("before")).alias("variety")
        )
    )
    # Exclude bigrams whose counts come from duplicated text; they always follow the same few words.
    diverse_bigrams = bigrams.where(
        2 * F.col("variety") >= F.least(sum(map(F.col, _CLASSES)), F.lit(64))
    )
    discriminative_bigrams = _collect_lookup_table(
        diverse_bigrams.where(
            _is_discriminative(_class_totals(diverse_bigrams), min_evidence, min_ratio)
        )
    )

    context_key = F.shiftright(key, 32).alias("key")
    required_contexts = pa.table({"key": np.unique(discriminative_bigrams.keys >> 32)})
    required_contexts = F.broadcast(
        labelled_docs.sparkSession.createDataFrame(required_contexts)
    )
    context_counts = (
        bigrams.select(context_key, *_CLASSES)
        .join(required_contexts, "key")
        .groupBy(key)
        .agg(*class_sums)
    )

    continuation_counts = (F.count_if(F.col(name) > 0).alias(name) for name in _CLASSES)
    words = materialize(
        bigrams.groupBy((key % (1 << 32)).alias("key")).agg(*continuation_counts)
    )
    totals = _class_totals(words)
    is_discriminative = _is_discriminative(totals, min_evidence, min_ratio)
    ordinary_mass, toxic_mass = (
        F.when(is_discriminative, F.least(name, F.lit(DISCOUNT))).otherwise(F.col(name))
        for name in _CLASSES
    )
    buckets = (
        words.groupBy(key % SHARED_HASH_BUCKETS)
        .agg(F.sum(ordinary_mass + toxic_mass))
        .toArrow()
    )
    shared_counts = np.bincount(
        *(column.to_numpy() for column in buckets.columns),
        minlength=SHARED_HASH_BUCKETS,
    )
    discriminative_words = _collect_lookup_table(words.where(is_discriminative))
    return ClassModels(
        discriminative_bigrams,
        _collect_lookup_table(context_counts),
        discriminative_words,
        totals,
        shared_counts,
    )


def _count_bigrams(batches: Batches) -> Iterator[Columns]:
    """Yield each batch's bigrams with per-class document counts and a bitmask of preceding words."""
    for batch in split_batches_by_bytes(batches, limit=4 << 20):
        bigrams = hash_bigrams(Ragged.from_binary(batch["text"]))
        prev_words = np.append(0, bigrams.values >> 32)
        prev_words[bigrams.offsets] = 0
        order = np.argsort(bigrams.values, kind="stable")
        keys = bigrams.values[order]
        row_idx = bigrams.rows()[order]

        first_in_doc = np.zeros(len(keys), np.int64)
        first_in_doc[group_offsets(keys, row_idx)[:-1]] = 1
        first_in_toxic_doc, starts = (
            first_in_doc * batch["toxic"].to_numpy()[row_idx],
            group_offsets(keys)[:-1],
        )
        doc_counts = (
            np.add.reduceat(flags, starts)
            for flags in (first_in_doc - first_in_toxic_doc, first_in_toxic_doc)
        )
        yield keys[starts], *doc_counts, np.bitwise_or.reduceat(
            1 << prev_words[order] % 64, starts
        )


def _class_totals(counts: DataFrame) -> np.ndarray:
    return np.array(
        [total or 0 for total in counts.agg(*map(F.sum, _CLASSES)).first()], float
    )


def _is_discriminative(
    totals: np.ndarray, min_evidence: float, min_ratio: float
) -> Column:
    if not totals.all():
        return F.lit(False)
    counts = [F.col(name) for name in _CLASSES]
    proportions = (totals / totals.sum()).tolist()
    rates = [count / proportion for count, proportion in zip(counts, proportions)]
    g_statistic = 2 * sum(
        F.when(count > 0, count * F.log(rate / sum(counts))).otherwise(0.0)
        for count, rate in zip(counts, rates)
    )
    # Run the cheap minimum-count check first so that most rows skip the logarithms.
    has_min_count = sum(counts) >= min_evidence / (-2 * float(np.log(min(proportions))))
    return (
        has_min_count
        & (F.greatest(*rates) >= min_ratio * F.least(*rates))
        & (g_statistic >= min_evidence)
    )


def _collect_lookup_table(counts: DataFrame) -> ClassLookupTable:
    table = (
        counts.select("key", *_CLASSES)
        .limit(MAX_EXPRESSIONS + 1)
        .toArrow()
        .sort_by("key")
    )
    if table.num_rows > MAX_EXPRESSIONS:
        raise ValueError(
            "too many telling expressions; lower max_labels or raise min_evidence"
        )
    keys, *values = (column.to_numpy() for column in table.columns)
    return ClassLookupTable(keys, np.column_stack(values))


def _fit_calibration_curve(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by damped Newton steps, weakly regularized towards the prior.

    Class weights are balanced, so the threshold doesn't depend on the proportion of toxic labels.
    """
    class_counts = np.bincount(labels, minlength=2)
    sample_weights = len(labels) / (2 * class_counts[labels])
    features = np.column_stack([_PRIOR_SLOPE * margins, np.ones(len(margins))])
    prior = np.array([1.0, _PRIOR_INTERCEPT])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (sample_weights * (probs - labels)) + (
            coefficients - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    # Keep the slope positive so a few noisy labels can't make more toxic evidence lower the score.
    return _PRIOR_SLOPE * max(float(coefficients[0]), 0.01), float(coefficients[1])
