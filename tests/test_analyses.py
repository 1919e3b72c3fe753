"""Tests for analysis thresholds, ties and boundaries, using hand-computed expected values."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from platewatch import schemas
from platewatch.functions.measures import percentage, ratio
from platewatch.operators import (
    authors,
    comments,
    crawls,
    dashboard,
    history,
    plates,
    quality,
    regions,
    trends,
    vehicles,
)
from tests.helpers import NOON, make_df, report, make_reports_df, collect_rows

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def make_region_totals(spark, **counts):
    rows = [
        report(region=region) for region, count in counts.items() for _ in range(count)
    ]
    return regions.compute_region_totals(make_reports_df(spark, rows))


def test_ratios_are_exact_at_any_magnitude(spark):
    result = spark.range(1).select(
        ratio(F.lit(201), F.lit(200)),
        ratio(F.lit(201 * 10**16 - 1), F.lit(200 * 10**16)),
        percentage(F.lit(2**62), F.lit(2**63 - 1)),
        ratio(F.lit(1), F.col("id")),
    )
    assert collect_rows(result) == [(1.01, 1.0, 50.0, None)]


def test_each_share_metric_uses_its_own_denominator(spark):
    totals_df = make_region_totals(spark, A=6, B=5, C=4)
    share_col = "percentage_of_total"
    assert collect_rows(regions.region_share(totals_df), share_col) == [
        (40.0,),
        (33.33,),
        (26.67,),
    ]
    assert collect_rows(
        regions.compute_region_extended_stats(totals_df), share_col
    ) == [(54.55,), (45.45,)]
    assert collect_rows(regions.get_top_regions(totals_df, k=1), share_col) == [(40.0,)]
    assert collect_rows(regions.find_regions_above_average(totals_df)) == [
        ("A", 6, 5.0, 1.2)
    ]


def test_severity_thresholds_are_exclusive(spark):
    totals_df = make_region_totals(
        spark, A=1001, B=1000, C=501, D=500, E=201, F=200, G=51, H=50
    )
    levels = [
        row[-1].split()[0] for row in collect_rows(regions.get_top_regions(totals_df))
    ]
    assert levels == [
        "EXTREME",
        "HIGH",
        "HIGH",
        "MEDIUM",
        "MEDIUM",
        "LOW",
        "LOW",
        "SPORADIC",
    ]


def test_reporting_period_counts_whole_days_across_dst_transition(spark):
    times = [
        datetime(2023, 3, 24, 23),
        datetime(2023, 3, 26, 23),
        datetime(2023, 3, 27, 1),
    ]
    rows = [report(time=time, comment="x" * (49 + n)) for n, time in enumerate(times)]
    profile = regions.compute_region_profile(
        regions.compute_region_totals(make_reports_df(spark, rows)), 1
    )
    assert collect_rows(profile, "reporting_period_days", "detailed_reports") == [
        (2, 1)
    ]


def test_gini_matches_pairwise_difference_formula(spark):
    counts = [1, 1, 1, 2, 5, 5, 17]
    rows = [
        report(plate=f"QA {n}") for n, count in enumerate(counts) for _ in range(count)
    ]
    gini = sum(abs(a - b) for a in counts for b in counts) / (
        2 * len(counts) * sum(counts)
    )
    result = regions.compute_region_concentration(make_reports_df(spark, rows))
    assert collect_rows(result) == [("QA", 32, 7, 4, 53.13, round(gini, 4))]


def test_spike_threshold_is_exclusive(spark):
    # Fourteen days with 4 reports and fourteen with none: mean 2, stddev 2, threshold 8.
    def make_region_rows(name, today_count):
        baseline_rows = [
            report(region=name, time=NOON - timedelta(days=day)) for day in range(1, 15)
        ]
        return baseline_rows * 4 + [report(region=name)] * today_count

    spikes = trends.detect_region_spike_days(
        make_reports_df(spark, make_region_rows("A", 8) + make_region_rows("B", 9))
    )
    assert collect_rows(spikes) == [("B", NOON.date(), 9, 2.0, 2.0)]


def test_author_types(spark):
    # The names are synthetic.
    names = [
        "Anonim",
        "",
        "Ola",
        "Jan Testowy",
        "Jan Testowy\n",
        "Łucja Testowa",
        "anonymous",
    ]
    rows = [report(author=name) for name in [*names, None]]
    types = authors.author_types(make_reports_df(spark, rows))
    expected = [
        ("Other", 3),
        ("Short Name/Initials", 2),
        ("Anonymous", 1),
        ("Full Name", 1),
    ]
    assert collect_rows(types, "author_type", "report_count") == expected


def test_dashboard_breaks_ties_and_counts_future_reports(spark):
    window_start = NOON - timedelta(hours=24)
    times = [
        window_start - timedelta(microseconds=1),
        window_start,
        NOON,
        datetime(2030, 1, 1),
    ]
    rows = [report(region=region, time=time) for region, time in zip("BBAA", times)]
    assert collect_rows(dashboard.dashboard(make_reports_df(spark, rows), NOON))[
        3:
    ] == [
        ("Reports Last 24h", "3", "Last 24 hours"),
        ("Most Active Region", "A", "2 reports"),
    ]


def test_quality_checks_default_to_current_time_and_count_nulls(spark):
    rows = [
        report(plate=None, region=None, time=None),
        report(time=datetime(9000, 1, 1)),
        report(),
    ]
    counts = collect_rows(
        quality.run_quality_checks(make_reports_df(spark, rows)), "count"
    )
    assert counts == [(1,), (1,), (1,), (0,), (0,)]


def test_typo_candidates_have_edit_distance_one(spark):
    counts = {
        "QA 123": 5,
        "QA 124": 5,
        "QA12": 1,
        "XQA123": 1,
        "qa-129": 1,
        "QA 132": 1,
        "QA13": 2,
    }
    rows = [
        report(plate=plate) for plate, count in counts.items() for _ in range(count)
    ]
    candidates_df = vehicles.find_plate_typo_candidates(make_reports_df(spark, rows))
    expected = dict.fromkeys(["QA12", "XQA123", "QA129"], "QA123")
    assert dict(collect_rows(candidates_df, "vehicle", "likely_vehicle")) == expected


def test_monthly_trend_starts_at_midnight_one_year_ago(spark):
    start = datetime(2023, 1, 29)
    rows = (
        [report(time=start)] * 10
        + [report(time=start - TICK)] * 5
        + [report(region="XE")] * 9
    )
    trend = trends.compute_monthly_region_trend(make_reports_df(spark, rows), NOON)
    assert collect_rows(trend) == [(datetime(2023, 1, 1), "QA", 10)]


def test_daily_activity_starts_at_midnight_and_has_no_upper_bound(spark):
    start = datetime(2023, 12, 30)
    future = datetime(2030, 1, 1)
    rows = [report(time=time) for time in (start - TICK, start, start, future)]
    rows.append(report("XE 2", "QA", start + DAY - TICK))
    activity = trends.compute_daily_activity(make_reports_df(spark, rows), NOON)
    assert collect_rows(activity) == [(future.date(), 1, 1, 1), (start.date(), 3, 1, 2)]


def test_repeat_plates_rank_by_count_then_recency_then_plate(spark):
    day_offsets = {"A": [0, 0], "B": [-1, 1], "C": [0, 0], "D": [-9, -9, -9], "E": [5]}
    rows = [
        report(plate, time=NOON + days * DAY)
        for plate in day_offsets
        for days in day_offsets[plate]
    ]
    ranking = plates.repeat_plates(
        make_reports_df(spark, [*rows, report("E", "XE")]), k=3
    )
    columns = "license_plate", "report_count", "days_reported"
    assert collect_rows(ranking, *columns) == [("D", 3, 1), ("B", 2, 2), ("A", 2, 1)]


def test_hourly_distribution_omits_hours_without_reports(spark):
    midnight = datetime(2023, 3, 26)
    times = [
        midnight - TICK,
        midnight + timedelta(hours=2),
        midnight + timedelta(hours=3) - TICK,
    ]
    hourly_df = trends.compute_hourly_distribution(
        make_reports_df(spark, [report(time=time) for time in times])
    )
    assert collect_rows(hourly_df) == [(2, 2, 66.67), (23, 1, 33.33)]


def test_thirty_day_rolling_window_is_inclusive(spark):
    times = [NOON, NOON + 30 * DAY, NOON + 30 * DAY + TICK, NOON + 30 * DAY + TICK]
    result = history.plate_history(
        make_reports_df(spark, [report(time=time) for time in times])
    )
    actual = collect_rows(
        result, "id", "report_no", "seconds_since_previous", "reports_in_30_days"
    )
    assert sorted(actual) == [
        (1, 1, None, 1),
        (2, 2, 30 * 86400, 2),
        (3, 3, 0, 3),
        (4, 4, 0, 3),
    ]


def test_cohorts_count_calendar_months(spark):
    new_year = datetime(2024, 1, 1)
    rows = [report(plate, time=new_year - TICK) for plate in "ABC"]
    rows += [report(plate, time=new_year) for plate in "AAD"]
    assert sorted(collect_rows(plates.plate_cohorts(make_reports_df(spark, rows)))) == [
        (date(2023, 12, 1), 0, 3, 3, 100.0),
        (date(2023, 12, 1), 1, 1, 3, 33.33),
        (date(2024, 1, 1), 0, 1, 1, 100.0),
    ]


def test_load_lag_uses_lower_median_and_counts_future_reports_separately(spark):
    lags = [
        -TICK,
        timedelta(0),
        timedelta(seconds=7.9),
        DAY,
        DAY + timedelta(seconds=1),
    ]
    rows = [report(time=NOON - lag) for lag in lags] + [report(loaded=None)]
    lag = quality.compute_load_lag(make_reports_df(spark, rows))
    assert collect_rows(lag) == [(NOON.date(), 5, 1, 1, 7, 86401)]


def test_dashboard_history_forward_fills_totals_on_days_without_reports(spark):
    rows = [report("XE 1", "XE", NOON - 9 * DAY), report(), report(time=NOON + DAY)]
    start, end = date(2024, 1, 28), date(2024, 1, 29)
    daily_df = dashboard.dashboard_history(make_reports_df(spark, rows), start, end)
    assert sorted(collect_rows(daily_df)) == [
        (start, 0, 1, 1, 1, "XE", 1),
        (end, 1, 2, 2, 2, "QA", 1),
    ]


def test_author_activity_streak_and_top_region(spark):
    region_offsets = [("XE", 0), ("XE", 0), ("QA", 1), ("QA", 3), ("ZZ", 4), ("YY", 5)]
    rows = [
        report(f"{region} 1", region, NOON + days * DAY)
        for region, days in region_offsets
    ]
    rows += [report(author=name) for name in ("Anonim", "", None)]
    activity = authors.author_activity(make_reports_df(spark, rows))
    assert collect_rows(activity) == [
        ("someone", 6, 4, 5, 3, NOON, NOON + 5 * DAY, "QA")
    ]


def test_copied_comments_require_thirty_characters_and_three_plates(spark):
    spam = "ż" * 15 + " " + "x" * 14
    short = "ż" * 29
    variants = [("A", spam, "x"), ("B", spam.upper(), None), ("C", f" {spam}\n", "x")]
    rows = [
        report(plate, comment=text, author=name) for plate, text, name in variants * 2
    ]
    rows += [report(plate, comment=f"{short}  ") for plate in "ABC"]
    rows += [report(plate, comment=f"{spam}!") for plate in "AAB"]
    duplicates_df = comments.copied_comments(make_reports_df(spark, rows))
    assert collect_rows(duplicates_df) == [(spam, 6, 3, 1, NOON, NOON)]


def test_crawl_pace_counts_processed_pages_within_range(spark):
    runs = make_df(
        spark,
        schemas.CRAWL_RUNS_SCHEMA,
        [(1, "url", 1, 5, NOON), (2, "url", 1, 3, NOON)],
    )
    fetches = [(1, "", 3), (1, "", 4), (2, "", 5), (3, None, 7), (6, "", 99)]
    pages = [
        (offset, 1, page, "url", NOON + timedelta(seconds=offset), html)
        for page, html, offset in fetches
    ]
    pace = crawls.crawl_pace(make_df(spark, schemas.FEED_PAGES_SCHEMA, pages), runs)
    assert sorted(collect_rows(pace)) == [
        (1, 2, 3, 7, 3.5, 11.0),
        (2, 0, 3, 0, None, None),
    ]
