"""The columns of the stored tables."""

SNAPSHOT_KEY = ("manga_id", "load_date")
SNAPSHOT_VALUES = ("title", "status", "last_chapter", "year", "tags", "updated_at")
SNAPSHOT_COLUMNS = ("manga_id", *SNAPSHOT_VALUES, "load_date")

# Identifies a raw line. Within a load date, sorting by this key gives arrival order.
LINE_KEY = ("object_key", "line_no")
# Identifies an HTTP request. Request log rows with the same key are duplicates.
REQUEST_KEY = ("run_id", "endpoint", "page_offset", "attempt")

VERSION = (
    "manga_id string, title string, status string, last_chapter string, year int, tags string, "
    "updated_at timestamp_ntz"
)
SNAPSHOT = f"{VERSION}, load_date date"
SUMMARY = "load_date date, year int, status string, count_manga bigint"
DAILY_COUNTS = "load_date date, status string, count_manga bigint"
AVG_YEAR = "load_date date, status string, avg_year decimal(10,2)"
RAW_FILES = "object_key string, modified_at timestamp_ntz, content binary"
RAW_LINES = "object_key string, line_no bigint, load_date date, landed_at timestamp_ntz, line string"
QUARANTINE = (
    "object_key string, line_no bigint, load_date date, line string, reason string"
)
RUNS = (
    "run_id bigint, load_date date, started_at timestamp_ntz, page_size int, "
    "primary_url string, fallback_url string"
)
REQUEST_LOG = (
    "run_id bigint, endpoint string, page_offset bigint, attempt int, "
    "requested_at timestamp_ntz, elapsed_ms int, http_status int, body string"
)
