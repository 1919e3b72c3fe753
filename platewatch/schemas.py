"""Table schemas and constraints. Timestamps are wall-clock times without a time zone."""

REPORTS_SCHEMA = """
    id bigint, license_plate string, region_code string, report_date timestamp_ntz,
    comment_text string, author_name string, created_at timestamp_ntz
"""
FEED_PAGES_SCHEMA = """
    fetch_id bigint, crawl_id bigint, page_num bigint, url string, fetched_at timestamp_ntz,
    html string
"""
CRAWL_RUNS_SCHEMA = """
    crawl_id bigint, feed_url string, start_page bigint, end_page bigint, started_at timestamp_ntz
"""
RAW_COMMENTS_SCHEMA = (
    "record_id bigint, license_plate string, date_text string, body string"
)
STAGED_REPORTS_SCHEMA = """
    staged_id bigint, license_plate string, region_code string, report_date timestamp_ntz,
    comment_text string, author_name string, received_at timestamp_ntz
"""
REPORT_LABELS_SCHEMA = "report_id bigint, topic string"
REGIONAL_STATISTICS_SCHEMA = (
    "region_code string, report_count bigint, last_updated timestamp_ntz"
)
REGION_DIRECTORY_SCHEMA = """
    region_code string, district string, province string, registered_vehicles bigint
"""

# Columns supplied by a loader; the report table adds `id` and `created_at`.
REPORT_VALUE_COLUMNS = (
    "license_plate",
    "region_code",
    "report_date",
    "comment_text",
    "author_name",
)
REPORT_COLUMNS = ("id", *REPORT_VALUE_COLUMNS, "created_at")

# Deduplication key: rows that match on these columns are duplicates of the same report.
REPORT_KEY_COLUMNS = ("license_plate", "report_date", "author_name", "comment_text")

# Report table constraints. Lengths are in code points.
REQUIRED_COLUMNS = ("license_plate", "region_code", "report_date")
MAX_LENGTHS = {"license_plate": 20, "region_code": 10, "author_name": 255}

# The feed's page range. A crawl without an end page runs through `LAST_PAGE`.
FIRST_PAGE = 1
LAST_PAGE = 85519
