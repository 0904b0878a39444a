"""CSV exports of the snapshot that round-trip without data loss."""

import uuid

from pyspark.sql import SparkSession

from shelfline import schemas
from shelfline.sources.dated_table import DatedTable

# RFC 4180 quoting. Nulls are written as unquoted empty fields and empty strings as "".
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def csv_table(spark: SparkSession, location: str) -> DatedTable:
    """Return a CSV table with the snapshot schema and header rows, partitioned by load date."""
    # Spark reads any field equal to ``nullValue`` as null, which by default includes "". A random
    # sentinel ensures that only unquoted empty fields are read as null.
    read_options = {**_DIALECT, "nullValue": uuid.uuid4().hex}
    return DatedTable(spark, location, schemas.SNAPSHOT, "csv", _DIALECT, read_options)
