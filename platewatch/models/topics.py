"""Classify the behaviour a comment describes, using hand-labelled reports as training data."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.measures import top_by_count
from platewatch.functions.text import words
from platewatch.functions.times import timestamp_ntz_literal
from platewatch.scratch import materialize

log = logging.getLogger(__name__)

# Feature hashing bounds the size of the model, which is copied to every executor.
NUM_HASH_BUCKETS = 1 << 16

# Additive smoothing: the pseudocount added to each hash bucket for each topic.
_SMOOTHING = 0.3


@dataclass(frozen=True)
class TopicResult:
    """Topic predictions, with the model and baseline accuracy on the held-out labels."""

    predictions: DataFrame
    model: PipelineModel | None
    accuracy: float | None
    baseline_accuracy: float | None


def classify_topics(
    reports: DataFrame, labels: DataFrame, test_from: datetime
) -> TopicResult:
    """Train on labelled reports before `test_from`, evaluate on the rest, and tag all reports.

    The model is bag-of-words naive Bayes, which trains in one pass and works well with few labels.
    Duplicate and conflicting labels are all counted. The baseline always predicts the majority
    class of the training set.
    """
    label_counts = (
        labels.dropna(subset="topic")
        .groupBy(F.col("report_id").alias("id"), "topic")
        .count()
    )
    is_held_out = (F.col("report_date") >= timestamp_ntz_literal(test_from)).alias(
        "held_out"
    )
    examples = materialize(
        reports.where(_has_comment())
        .select("id", "comment_text", is_held_out)
        .join(label_counts, "id")
    )
    train_df = examples.where(~F.col("held_out"))
    topic_counts = train_df.groupBy("topic").agg(F.sum("count").alias("labels"))
    majority_topic = topic_counts.agg(top_by_count("topic", "labels")).first()[0]
    if majority_topic is None:
        return TopicResult(tag_reports(reports, None), None, None, None)

    model = _build_pipeline().fit(_with_words(train_df))
    test_predictions = _with_prediction(examples.where("held_out"), model)
    accuracy, baseline = test_predictions.agg(
        _accuracy(F.col("guess")), _accuracy(F.lit(majority_topic))
    ).first()
    log.info("topic accuracy on held-out labels: %s, baseline: %s", accuracy, baseline)
    return TopicResult(tag_reports(reports, model), model, accuracy, baseline)


def tag_reports(reports: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict each report's topic and its probability; both are null without a comment or model."""
    return _with_prediction(reports, model).select(
        "id",
        _has_comment().alias("has_comment"),
        F.when(_has_comment(), F.col("guess")).cast("string").alias("predicted_topic"),
        F.when(_has_comment(), F.col("confidence")).cast("double").alias("confidence"),
    )


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="topic", outputCol="label"),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_HASH_BUCKETS,
                binary=True,
            ),
            NaiveBayes(weightCol="count", smoothing=_SMOOTHING),
        ]
    )


def _accuracy(prediction: Column) -> Column:
    return F.sum(
        F.when(F.col("topic") == prediction, F.col("count")).otherwise(0)
    ) / F.sum("count")


def _has_comment() -> Column:
    return F.coalesce(F.col("comment_text") != "", F.lit(False))


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", words(F.coalesce("comment_text", F.lit("")), min_length=1)
    )


def _with_prediction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return df.withColumns({"guess": F.lit(None), "confidence": F.lit(None)})
    indexer, *scoring_stages = model.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="guess", labels=indexer.labels
    )
    predictions = PipelineModel([*scoring_stages, label_decoder]).transform(
        _with_words(df)
    )
    return predictions.withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )
