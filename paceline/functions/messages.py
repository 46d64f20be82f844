"""Status and notification messages that jobs send to callers and subscribers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string

TOTAL_TEMPLATE = "Total records added: %s."
MILESTONE_TEMPLATE = "%s records have been loaded to the store."
LOAD_SUCCEEDED = "Data inserted successfully!"
LOAD_FAILED = "Error inserting data: "

STATUS_OK = 200
STATUS_FAILED = 500


def format_count_message(template: str, count: Column | str) -> Column:
    return format_string(template, count)
