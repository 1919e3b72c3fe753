"""A small edge-case dataset covering ties, boundary values, skewed keys and special characters.

All names, plates and deliberately malformed text are synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from platewatch.sources.tables import TABLE_SCHEMAS, get_table_path
from tests.helpers import NOON, make_arrow_table

PLATES = [
    *["QA 707XQJ"] * 8,
    *["QA707XQJ", "qa-707xqj", "QA 707XQ", "QA 7O7XQJ", "QA 7707XQJ", "AQ 707XQJ"],
    *[
        "XE 31",
        "XE 31",
        "XE 32",
        "JO 5",
        "JO 6",
        "ZZZ 1",
        "\u00a0xe 31\t",
        "ŁD 12",
        "",
        "--",
        "ß1",
    ],
]
REGIONS = [
    *["QA"] * 5,
    "XE",
    "XE",
    "JO",
    "JO",
    "qa",
    "QA ",
    "UNK",
    "",
    "ZZZ",
    "Ａ",
    "🚗",
]
AUTHORS = [
    *["patrol"] * 4,
    *[
        "Anonim",
        "Anonymous",
        "anonymous",
        "",
        None,
        "JK",
        "🚗🚗🚗",
        "Jan Testowy",
        "Jan Testowy\n",
    ],
    *["Łucja Testowa", "a" * 255],
]
COMMENTS = [
    None,
    "",
    " \n",
    "saw XE 31 and XE31, then JO\u00a05",
    "again QA 707XQJ with NEW 99",
    "ZZZ 1 JO 6 AB1CD2",
    "Buy cheap  winter tyres today, only here",
    "\u2003buy CHEAP winter\ttyres today, only here\x1c",
    "żółw zo\u0301łw ŻÓŁW ab abc 😡 " * 3,
    "x" * 50,
    "y" * 51,
]
TIMESTAMPS = [
    NOON,
    NOON - timedelta(hours=24),
    datetime(2023, 12, 30),
    datetime(2023, 1, 29),
    datetime(2023, 11, 1),
    datetime(2023, 12, 1),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 10, 29, 2, 30),
    datetime(2020, 1, 1),
    datetime(1970, 1, 1),
    datetime(2032, 2, 29, 23, 59, 59),
]
TIME_OFFSETS = [
    *[timedelta(0)] * 3,
    *(timedelta(microseconds=sign) for sign in (1, -1)),
    *(timedelta(days=days) for days in (-30, -2, -1, 1, 30)),
    timedelta(hours=7, milliseconds=500),
]
DATE_TEXTS = [
    *["2024-03-05 07:08:09", "5.3.2024", "05-03-2024\u00a0 7:8:9", "\x1f29/02/2024\n"],
    *["2023-03-26 02:30:00", "1582-10-10", "0001-01-01", "9999-12-31 23:59:59"],
    *[
        "29/02/2023",
        "0000-01-01",
        "2024-03-05 24:00:00",
        "2024-03-05 07:08:60",
        "5.3-2024",
    ],
    *["2024-03-05T07:08:09", "2024-03-05 07:08", "٢٠٢٤-03-05", "yesterday", "", None],
]
PAGE_FRAGMENTS = [
    *["QA 1", "XE31", "ABCDE 123456", "A 7Z", "JO\u00a05AB", "QA 1" + "X" * 20, "PL "],
    *[" · ", " &middot; ", "•", " ", " ", "\n", "\n", "\r\n", "\x1c", "\u2028"],
    *[
        "2024-03-05 07:08:09",
        "2023-03-26\n02:30:00",
        "2024-02-30 07:08:09",
        "05.03.2024",
    ],
    *[
        "QA 2 · 2024-03-05 07:08:09 ",
        "XE 3 • 31/12/2023 23:59:59 ",
        "2024-03-05 07:08:09 a JO 4",
    ],
    *[
        "Ola ",
        "bad  parking",
        "😡" * 90,
        "." * 170,
        "w" * 300,
        "nul\0",
        "&amp",
        "&lt;3",
        "1 < 2",
    ],
    *[
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "<SPAN title='>'>",
        "</span>",
        "<b>",
        "</b>",
        "<br>",
    ],
    *[
        "&lt;p&gt;",
        "&lt;/p&gt;",
        "<pre>",
        "</pre>",
        "<!-- XE 9 -->",
        "<script>'<p>'</script>",
    ],
    "<p>2024-03-05 07:08:09 Ola saw KR 55</p>",
    "&lt;div&gt;&lt;p&gt;2024-03-05 07:08:09 Ola saw KR 55&lt;/p&gt;&lt;/div&gt;",
]


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to Parquet, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice

    def make_timestamp() -> datetime:
        return choice(TIMESTAMPS) + choice(TIME_OFFSETS)

    def make_report_fields() -> tuple:
        return (
            choice(PLATES),
            choice(REGIONS),
            make_timestamp(),
            choice(COMMENTS),
            choice(AUTHORS),
        )

    def make_page_html() -> str | None:
        fragments = rng.choices(PAGE_FRAGMENTS, k=rng.randrange(14))
        return "".join(fragments) if rng.random() > 0.15 else None

    def make_staged_report(row_id: int) -> tuple:
        row = list(make_report_fields())
        for field_index, max_length in rng.sample(
            [(0, 20), (1, 10), (3, 9), (4, 255)], rng.randrange(3)
        ):
            row[field_index] = choice(
                [None, "🚗" * max_length, "x" * (max_length + 1), "a\0"]
            )
        row[2] = choice([*[row[2]] * 9, None])
        return row_id, *row, NOON - timedelta(hours=rng.randrange(72))

    hot_key_reports = [
        ("QA 707XQJ", "QA", datetime(2023, 11, 15), COMMENTS[6], "patrol")
    ] * 250
    repeat_author_reports = [
        ("VUL 1", "VUL", NOON - timedelta(days=day), None, "stalker")
        for day in range(4)
    ]
    reports = (
        [make_report_fields() for _ in range(500)]
        + hot_key_reports
        + repeat_author_reports
    )
    report_ids = rng.sample(range(-1000, 2**40), len(reports))
    staged_reports = [make_staged_report(row_id) for row_id in range(150)]
    page_ranges = [
        (1, 30),
        (1, 9000),
        (85510, None),
        (9, 3),
        (5, 5),
        (-2, 2),
        (40, 44),
        (1, 3),
    ]
    crawl_ids = [0, 0, 1, 1, 1, 2, 3, 4, 5, 7, 99]
    page_numbers = [
        *range(-1, 34),
        *range(4090, 4100),
        8192,
        9000,
        *range(85512, 85522),
    ]
    comment_bodies = [
        *COMMENTS,
        "one",
        " a\tb  c ",
        "n\0 x",
        "a" * 300 + " " + "😡" * 1200 + "\0",
    ]
    return {
        "reports": [
            (report_id, *row, choice([make_timestamp(), NOON, NOON, None]))
            for report_id, row in zip(report_ids, reports)
        ],
        "feed_pages": [
            (
                2**50 + n,
                choice(crawl_ids),
                choice(page_numbers),
                "u",
                make_timestamp(),
                make_page_html(),
            )
            for n in range(900)
        ],
        "crawl_runs": [
            (
                crawl_id,
                "https://feed.example/c",
                *page_range,
                NOON - timedelta(days=crawl_id % 3),
            )
            for crawl_id, page_range in enumerate(page_ranges)
        ],
        "raw_comments": [
            (
                n,
                choice([*PLATES, None, "Q" * 21, "Q\0"]),
                choice(DATE_TEXTS),
                choice(comment_bodies),
            )
            for n in range(300)
        ],
        "staged_reports": staged_reports
        + staged_reports[:10]
        + [staged_reports[0]] * 60,
        "report_labels": [
            (choice([*report_ids, 5]), choice(["parking", "praise", None]))
            for _ in range(200)
        ],
        "regional_statistics": [
            ("QA", 3, NOON),
            ("XE", None, None),
            ("VUL", 4, None),
            ("GONE", 0, NOON),
            ("NULL", None, None),
        ],
        "region_directory": [
            ("QA", "First", "North", 3000),
            ("XE", None, "North", 0),
            ("JO", "Third", None, None),
            ("VUL", "Fourth", "South", -5),
            ("AA", "Unused", "South", 10),
            ("BB", "Unused", "West", 20),
        ],
    }
