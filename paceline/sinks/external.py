"""Incremental delivery from a store: messages to a notification service, items to a key-value store.

The caller's ``send`` runs in each task on an iterator of string payloads, so it opens one client per partition and no
data passes through the driver. The offset is committed only after all tasks succeed. Delivery is therefore
at-least-once: a failure or task retry can duplicate payloads but never loses any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from paceline.functions.clock import iso_text
from paceline.functions.items import item_to_json
from paceline.sinks.keyed import ZONE_ITEMS, get_extra_item_columns
from paceline.sinks.store import BATCH, DAY, Store

SendFunction = Callable[[Iterator[str]], None]


def _offset_key(table: str) -> str:
    return f"forwarded:{table}"


def _forward(
    source: Store,
    table: str,
    offset_store: Store,
    read_payloads: Callable[[range], DataFrame],
    send: SendFunction,
) -> None:
    """Send the payloads for the batches that ``source`` has committed since the saved offset."""
    with offset_store.next_batch() as output:
        batch_ids = range(
            output.counters.get(_offset_key(table), 0) + 1, source.last_batch() + 1
        )
        if batch_ids and source.has(table):
            read_payloads(batch_ids).foreachPartition(
                lambda rows: send(row[0] for row in rows)
            )
            output.counters[_offset_key(table)] = batch_ids[-1]


def initialise_offset(source: Store, table: str, offset_store: Store) -> None:
    """Mark the table's current contents as delivered, unless ``offset_store`` already has an offset for it."""
    with offset_store.next_batch() as output:
        output.counters.setdefault(_offset_key(table), source.last_batch())


def deliver_messages(
    source: Store, outbox: str, offset_store: Store, send: SendFunction
) -> None:
    """Send the messages appended to the ``outbox`` table since the offset saved in ``offset_store``."""

    def read_messages(batch_ids: range) -> DataFrame:
        return source.read_batches(outbox, "message string", numbers=batch_ids).select(
            "message"
        )

    _forward(source, outbox, offset_store, read_messages, send)


def forward_items(source: Store, offset_store: Store, send: SendFunction) -> None:
    """Send the current item, as JSON, for every key upserted since the offset saved in ``offset_store``.

    The current version is looked up before sending, so a late record that is superseded in the store cannot overwrite
    the target. Each item has a ``key`` with a microsecond timestamp and a ``version`` that increases with each call.
    A service that only overwrites lower versions is safe even from late writes by zombie tasks.
    """

    def read_changed_items(batch_ids: range) -> DataFrame:
        changed_keys = ZONE_ITEMS.versions(source, batch_ids).select(
            *ZONE_ITEMS.key, DAY
        )

        def filter_changed_keys_as_of_batch(versions: DataFrame) -> DataFrame:
            return versions.filter(col(BATCH) < batch_ids.stop).join(
                changed_keys, changed_keys.columns, "left_semi"
            )

        items = ZONE_ITEMS.read(source, only=filter_changed_keys_as_of_batch)
        key = concat_ws("@", col("device_id").cast("string"), iso_text("ts")).alias(
            "key"
        )
        return items.select(
            item_to_json(
                *get_extra_item_columns(items), key, lit(batch_ids[-1]).alias("version")
            )
        )

    _forward(source, ZONE_ITEMS.name, offset_store, read_changed_items, send)
