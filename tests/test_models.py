"""Tests for the ML models: held-out accuracy, temporal data leakage and edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewatch import schemas
from platewatch.models import forecast, repeat_risk, rhythms, themes, topics
from platewatch.queries import estimates
from platewatch.sources.tables import read_table
from tests.helpers import (
    collect_multiset,
    make_df,
    report,
    make_reports_df,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)

TEST_FROM = datetime(2023, 10, 1)
NEW_YEAR = date(2024, 1, 1)
CUTOFF = date(2023, 10, 31)


def test_topic_classifier_beats_majority_baseline_without_label_leakage(
    spark, sample_dir
):
    reports = read_table(spark, sample_dir, "reports")
    labels = read_table(spark, sample_dir, "report_labels")
    result = topics.classify_topics(reports, labels, TEST_FROM)
    predictions = dict(collect_rows(result.predictions, "id", "predicted_topic"))
    held_out = fetch_sql_rows(
        sample_dir,
        f"""SELECT id, topic FROM reports JOIN report_labels ON id = report_id
        WHERE topic IS NOT NULL AND comment_text <> '' AND report_date >= '{TEST_FROM}'""",
    )
    is_correct = [predictions[id] == topic for id, topic in held_out]
    assert result.accuracy == pytest.approx(np.mean(is_correct))
    assert result.accuracy >= result.baseline_accuracy + 0.2

    train_labels = labels.where(~F.col("report_id").isin([id for id, _ in held_out]))
    train_only_result = topics.classify_topics(reports, train_labels, TEST_FROM)
    assert (
        dict(collect_rows(train_only_result.predictions, "id", "predicted_topic"))
        == predictions
    )


def test_topic_predictions_depend_only_on_comment_text(spark, awkward_dir):
    comments = {
        row["id"]: row["comment_text"]
        for row in read_table_rows(awkward_dir, "reports")
    }
    predictions = collect_rows(estimates.classify_report_topics(spark, awkward_dir))
    assert sorted(row[0] for row in predictions) == sorted(comments)
    assert len({(comments[id], *outputs) for id, *outputs in predictions}) == len(
        set(comments.values())
    )
    for id, has_comment, topic, confidence in predictions:
        assert has_comment == bool(comments[id]) == (topic in ("parking", "praise"))
        assert 0 <= confidence <= 1 if has_comment else confidence is None


@pytest.mark.parametrize(
    ("topic", "tags"), [("parking", ("parking", 1.0)), (None, (None, None))]
)
def test_topic_classifier_handles_single_tokenless_example_or_no_labels(
    spark, topic, tags
):
    reports = make_reports_df(
        spark, [report(comment="!!!", time=datetime(2020, 1, 1)), report()]
    )
    labels = make_df(spark, schemas.REPORT_LABELS_SCHEMA, [(1, topic)])
    predictions = topics.classify_topics(reports, labels, TEST_FROM).predictions
    assert collect_rows(predictions, "predicted_topic", "confidence") == [tags, tags]


def test_forecast_beats_prior_year_mean_baseline(spark, large_dir):
    result = forecast.forecast_regions(
        read_table(spark, large_dir, "reports"), NEW_YEAR
    )
    expected = fetch_sql_rows(
        large_dir,
        """WITH grid AS (
            SELECT region_code, count(*) FILTER (year(report_date) = 2023) / 365 AS baseline,
                   DATE '2024-01-01' + unnest(range(28))::INTEGER AS day
            FROM reports WHERE year(report_date) < 2024 GROUP BY 1 HAVING count(*) >= 10)
        SELECT grid.region_code, day, count(id), baseline FROM grid LEFT JOIN reports
            ON reports.region_code = grid.region_code AND report_date::DATE = day
        GROUP BY ALL ORDER BY 1, 2""",
    )
    predicted = sorted(collect_rows(result.predictions))
    assert [row[:3] for row in predicted] == [row[:3] for row in expected]
    error, baseline_error = (
        sum((row[2] - row[3]) ** 2 for row in rows) for rows in (predicted, expected)
    )
    assert (result.squared_error, result.baseline_squared_error) == pytest.approx(
        (error, baseline_error)
    )
    assert error < baseline_error


def test_forecast_ignores_reports_after_cutoff(spark, data_dir):
    reports = read_table(spark, data_dir, "reports")
    full_forecast, train_only_forecast = (
        [
            row[3]
            for row in sorted(
                collect_rows(forecast.forecast_regions(df, NEW_YEAR).predictions)
            )
        ]
        for df in (reports, reports.where(F.year("report_date") < 2024))
    )
    assert (
        full_forecast == pytest.approx(train_only_forecast) and min(full_forecast) >= 0
    )


def test_forecast_is_zero_for_long_inactive_region(spark):
    reports = make_reports_df(spark, [report(time=datetime(2019, 1, 1))] * 10)
    predictions = forecast.forecast_regions(reports, NEW_YEAR).predictions
    assert collect_multiset(predictions, "predicted_reports") == {(0.0,): 28}


def test_repeat_risk_ranks_plates_without_temporal_leakage(spark, sample_dir):
    reports = read_table(spark, sample_dir, "reports")
    result = repeat_risk.predict_repeats(reports, CUTOFF)
    rows = sorted(collect_rows(result.predictions))
    is_repeat, risk = (np.array([row[column] for row in rows]) for column in (2, 3))
    auc = (np.sign(risk[is_repeat][:, None] - risk[~is_repeat]).mean() + 1) / 2
    assert result.ordered_pairs == pytest.approx(auc) and auc >= 0.65

    train_only_result = repeat_risk.predict_repeats(
        reports.where(F.to_date("report_date") < CUTOFF), CUTOFF
    )
    assert [
        row[3] for row in sorted(collect_rows(train_only_result.predictions))
    ] == pytest.approx(risk, abs=1e-6)


def test_repeat_risk_covers_every_known_plate(spark, data_dir):
    predictions = estimates.predict_repeat_plates(spark, data_dir)
    expected_sql = """
        SELECT license_plate, count(*) FILTER (report_date < '2023-10-31') AS past,
               bool_or(report_date >= '2023-10-31' AND report_date < '2024-01-29')
        FROM reports GROUP BY 1 HAVING past > 0"""
    assert collect_multiset(predictions.drop("risk")) == Counter(
        fetch_sql_rows(data_dir, expected_sql)
    )
    assert all(0 <= risk <= 1 for risk, in collect_rows(predictions, "risk"))


def test_regions_are_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in read_table_rows(data_dir, "reports"):
        hourly_counts[row["region_code"]][row["report_date"].hour] += 1
    rows = collect_rows(estimates.cluster_regions_by_hour(spark, data_dir))
    totals = {
        region: counts.sum()
        for region, counts in hourly_counts.items()
        if counts.sum() >= 10
    }
    assert {row[0]: row[1] for row in rows} == totals

    profiles = np.array([hourly_counts[region] / total for region, total, *_ in rows])
    clusters, distances = (np.array([row[column] for row in rows]) for column in (2, 3))
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assigned_distances = np.linalg.norm(profiles - centroids[clusters], axis=1)
    nearest_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(
        axis=1
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-6)
    assert distances == pytest.approx(nearest_distances)


def test_fewer_distinct_profiles_than_k_get_one_cluster_each(spark):
    night = datetime(2023, 3, 26, 2, 30)
    rows = (
        [report(region="A")] * 10
        + [report(region="B")] * 30
        + [report(time=night)] * 10
    )
    clustered = sorted(
        collect_rows(rhythms.cluster_regions_by_hour(make_reports_df(spark, rows)))
    )
    assert [row[2:] for row in clustered] == [(0, 0.0), (0, 0.0), (1, 0.0)]


@pytest.mark.parametrize("comments_per_theme", [15, 300])
def test_recovers_synthetic_themes_per_region(spark, comments_per_theme):
    rng = random.Random(1)
    vocabularies = {
        stem: [stem + letter for letter in "abcdefghij"] for stem in ("park", "speed")
    }
    rows = [
        report(region=stem, comment="the " + " ".join(rng.sample(vocabulary, 4)))
        for stem, vocabulary in vocabularies.items()
        for _ in range(comments_per_theme)
    ]
    result = themes.discover_themes(make_reports_df(spark, rows), themes=2)
    dominant_themes = themes.region_theme_mix(result).where("share > 0.8")
    top_words = dict(collect_rows(dominant_themes, "region_code", "top_words"))
    assert top_words.keys() == vocabularies.keys()
    assert all(
        set(top_words[stem].split()) <= set(vocabularies[stem]) for stem in vocabularies
    )


def test_unsupervised_themes_align_with_manual_labels(spark, sample_dir):
    mixtures = themes.discover_themes(read_table(spark, sample_dir, "reports")).mixes
    dominant_themes = {
        id: np.argmax(weights)
        for id, weights in collect_rows(mixtures, "id", "weights")
    }
    counts_by_theme = defaultdict(Counter)
    for label in read_table_rows(sample_dir, "report_labels"):
        if label["report_id"] in dominant_themes:
            counts_by_theme[dominant_themes[label["report_id"]]][label["topic"]] += 1
    label_counts = sum(counts_by_theme.values(), Counter())
    purity = (
        sum(max(counts.values()) for counts in counts_by_theme.values())
        / label_counts.total()
    )
    assert purity >= max(label_counts.values()) / label_counts.total() + 0.15


@pytest.mark.parametrize("last_comment", ["solitary word", "42"])
def test_theme_mix_accounts_for_every_comment(spark, last_comment):
    comments = {"A": ["?!", "", None, "ok"], "B": [None], "C": ["!", last_comment]}
    rows = [
        report(region=region, comment=text)
        for region in comments
        for text in comments[region]
    ]
    mix = themes.region_theme_mix(
        themes.discover_themes(make_reports_df(spark, rows), passes=2)
    )
    totals = mix.groupBy("region_code").agg(
        F.sum("leading_comments"), F.round(F.sum("share"), 6)
    )
    assert sorted(collect_rows(totals)) == [("A", 2, 1.0), ("C", 2, 1.0)]
    no_theme_shares = dict(
        collect_rows(mix.where(mix.theme_id == themes.NO_THEME), "region_code", "share")
    )
    assert no_theme_shares == {"A": 1.0, "C": 1.0 if last_comment == "42" else 0.5}
