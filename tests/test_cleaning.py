"""Tests for cleaning and validation. The malformed values are synthetic."""

from datetime import datetime

import pytest

from platewatch.operators import cleaning
from tests.helpers import make_df, report, make_reports_df, collect_rows


def test_derives_region_code_from_plate(spark):
    cases = {
        "WA 1234": "WA",
        "WWL1234": "WWL",
        "\x1c\u00a0kr  55a ": "KR",
        "ABCD 12": "ABC",
        "W A12": "W",
        "WŁ 123": "W",
        "ßa 1": "SSA",
        "ıx 1": "IX",
        "1234": "UNK",
        "ŁD 123": "UNK",
        "\u200bQA 1": "UNK",
        "": "UNK",
        None: None,
    }
    plates_df = make_df(spark, "license_plate string", zip(cases))
    assert dict(collect_rows(cleaning.with_region_code(plates_df))) == cases


def test_parses_report_dates(spark):
    valid_dates = ["2024-03-05", "05.03.2024", "05-03-2024", "5/3/2024", "2024-3-5"]
    invalid_dates = [
        *[
            "2024-02-30",
            "0000-01-01",
            "2024-03-05 07:08:60",
            "2024-03-05 24:00:00",
            "00.03.2024",
        ],
        *[
            "2024-03-05T07:08:09",
            "2024-03-05 07:08",
            "2024/03/05",
            "05.03.24",
            "05.03/2024",
        ],
        *[
            "2024-03-05 07:08:09.5",
            "2024-03-05 07:08:09Z",
            "2024-03-05 today",
            "",
            None,
        ],
    ]
    cases = {
        **dict.fromkeys(valid_dates, datetime(2024, 3, 5)),
        **{
            f"\t{day}\u00a0 7:08:9\n": datetime(2024, 3, 5, 7, 8, 9)
            for day in valid_dates
        },
        **dict.fromkeys(invalid_dates),
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "10.10.1582": datetime(1582, 10, 10),
    }
    dates_df = make_df(spark, "date_text string", zip(cases))
    assert dict(collect_rows(cleaning.with_report_date(dates_df))) == cases


@pytest.mark.parametrize(
    ("mode", "cases"),
    [
        (
            "space",
            {" a  b\tc ": ("a", " b\tc"), "a\tb": ("a\tb", "a\tb"), "\u2003": ("", "")},
        ),
        (
            "words",
            {
                " a  b\tc ": ("a", "b c"),
                "a\x1d": ("a", ""),
                "\u2003": ("Anonymous", ""),
            },
        ),
    ],
)
def test_splits_author_and_comment(spark, mode, cases):
    cases |= {
        None: (None, None),
        f"{'😡' * 256} {'😡' * 1001}": ("😡" * 255, "😡" * 1000),
    }
    split_df = cleaning.with_author_comment(
        make_df(spark, "body string", zip(cases)), mode
    )
    assert {body: tuple(parts) for body, *parts in collect_rows(split_df)} == cases


def test_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="mode"):
        cleaning.with_author_comment(make_df(spark, "body string", []), "lines")


def test_rejection_reason_is_first_violated_constraint(spark):
    valid = [
        report("🚗" * 20, "🚗" * 10, author="🚗" * 255),
        report("", "", comment=None, author=None),
    ]
    invalid = {
        "null_license_plate": report(plate=None, region=None),
        "null_region_code": report(region=None, time=None),
        "null_report_date": report(time=None, plate="x" * 21),
        "long_license_plate": report(plate=" " * 21, region="x" * 11),
        "long_region_code": report(region="x" * 11, author="x" * 256),
        "long_author_name": report(author="x" * 256, comment="\0"),
        "nul_character": report(comment="a\0", author=None),
    }
    reports_df = make_reports_df(spark, [*valid, *invalid.values()])
    accepted_df, rejected_df = cleaning.validate_reports(reports_df)
    assert [row[1:] for row in sorted(collect_rows(accepted_df))] == valid
    assert {row[-1]: row[1:-1] for row in collect_rows(rejected_df)} == invalid


def test_unreadable_dates_sorts_unknown_formats_first(spark):
    texts = [
        "2023-02-30 10:00:00",
        "0000-01-01 10:00:00",
        "2023-02-03T10:00:00",
        " \u00a0",
    ]
    texts += ["1.2-2023", "2023-02-03 10:00:00", None]
    assert collect_rows(
        cleaning.unreadable_dates(make_df(spark, "date_text string", zip(texts)))
    ) == [
        ("unknown_format", "9.9-9999", 1, "1.2-2023"),
        ("unknown_format", "9999-99-99a99:99:99", 1, "2023-02-03T10:00:00"),
        ("impossible_value", "9999-99-99 99:99:99", 2, "0000-01-01 10:00:00"),
        ("blank", "", 1, " \u00a0"),
    ]
