"""Serialisation of classified readings as key-value store items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, struct, to_json

from paceline.functions.clock import iso_text
from paceline.schemas import MEASURES


def item_to_json(*extra_cols: Column | str) -> Column:
    """Serialise a reading as a JSON object, truncating the timestamp to milliseconds and omitting null fields."""
    item = struct(
        concat(iso_text("ts", fraction_digits=3), lit("Z")).alias("timestamp"),
        "device_id",
        *MEASURES,
        "cyclist",
        "threshold_speed",
        col("zone").alias("Zone"),
        *extra_cols,
    )
    return to_json(item, {"ignoreNullFields": "true"})
