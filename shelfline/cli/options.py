"""Groups of argparse options shared by the subcommands."""

from shelfline.dates import parse_date
from shelfline.operators import marts
from shelfline.paths import qualified
from shelfline.sources.live_api import Fetcher
from shelfline.sources.paged_api import PagedApi
from shelfline.sources.paging import RetryPolicy


def folder(help_text: str, required: bool = True) -> dict:
    """Return the argparse settings for a directory option."""
    return {
        "type": qualified,
        "required": required,
        "metavar": "FOLDER",
        "help": help_text,
    }


def _date_option(help_text: str) -> dict:
    return {
        "type": parse_date,
        "required": True,
        "metavar": "YYYY-MM-DD",
        "help": help_text,
    }


def _numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default {default})",
    }


DATE_OPTIONS = {"--dates": _date_option("the logical dates") | {"nargs": "+"}}
DATE_RANGE_OPTIONS = {
    "--start": _date_option("the first date"),
    "--end": _date_option("the last date"),
}
BUCKET = {"--bucket": folder("root of the landing bucket")}
OUTPUT = {"--output": folder("where to write")}
WAREHOUSE = {
    "--warehouse": folder("root of the stored tables"),
    "--namespace": {"help": "catalog namespace, by default the root folder's name"},
    "--wait": {
        "type": float,
        "help": "most seconds to wait for another job; by default no limit",
    },
}
API_OPTIONS = {
    "--primary": {"metavar": "URL", "help": "the endpoint to ask first"},
    "--fallback": {
        "metavar": "URL",
        "help": "the endpoint to ask when the primary fails",
    },
    "--page-size": _numeric_option(PagedApi.page_size, "records per page"),
    "--retries": _numeric_option(
        RetryPolicy.retries, "further tries per page and endpoint"
    ),
    "--backoff": _numeric_option(
        RetryPolicy.backoff_factor, "factor of the waits between tries"
    ),
    "--timeout": _numeric_option(
        RetryPolicy.timeout_seconds, "seconds to wait for an answer"
    ),
    "--connections": _numeric_option(
        Fetcher.connections, "requests under way at a time"
    ),
    "--rate": _numeric_option(
        Fetcher.requests_per_second, "requests per second, in all"
    ),
    "--max-pages": {
        "type": int,
        "help": "fail if a run is longer; by default there is no limit",
    },
    "--log-to": folder(
        "data folder that keeps the runs and their requests", required=False
    ),
}
MART_OPTIONS = {
    "--marts": {
        "nargs": "+",
        "choices": list(marts.MARTS),
        "default": list(marts.MARTS),
    }
}
RUN_NAME_OPTIONS = {
    "--run-name": {"required": True, "help": "the same for every try of one run"}
}
TRIGGER_OPTIONS = {
    "--every": {"help": "such as '5 minutes'; by default catch up and stop"}
}
