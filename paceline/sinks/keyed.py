"""Upserts into a stored table with one row per key, resolving conflicts by column values rather than arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paceline.functions.clock import to_date
from paceline.functions.measures import zone
from paceline.operators.ranking import get_top_row_per_key
from paceline.schemas import CLASSIFIED_SCHEMA, get_column_names
from paceline.sinks.store import BATCH, DAY, BatchOutput, Store

# Filters rows to a subset of keys.
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``rank`` per ``key``, breaking ties by latest batch.

    An upsert only appends its own rows, so its cost scales with the batch rather than the table. Reads deduplicate in
    one aggregation, and :meth:`compact` persists that result. If ``day_from`` names a time column determined by the
    key, the table is partitioned by day. An ``open`` table allows extra columns beyond the schema.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    rank: tuple[str, ...] = ()
    day_from: str | None = None
    open: bool = False

    def upsert(
        self, output: BatchOutput, df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert the schema columns and ``extra_columns`` of ``df``, and return the rows as written."""
        df = df.select(*get_column_names(self.schema), *extra_columns)
        if self.day_from:
            df = df.withColumn(DAY, to_date(self.day_from)).hint("rebalance", DAY)
        return output.append(self.name, df, by_day=bool(self.day_from))

    def versions(self, store: Store, batch_ids: range | None = None) -> DataFrame:
        """Return all row versions with their ``batch`` column, optionally restricted to ``batch_ids``."""
        schema = (
            self.schema
            if self.day_from in (None, DAY)
            else f"{self.schema}, {DAY} date"
        )
        return store.read_batches(self.name, schema, self.open, batch_ids)

    def read(self, store: Store, only: RowFilter | None = None) -> DataFrame:
        """Return the current row for each key. The optional ``only`` filter is applied before deduplication."""
        versions = self.versions(store)
        return self._winners(
            versions if only is None else only(versions).select(*versions.columns)
        ).drop(BATCH)

    def compact(self, store: Store) -> None:
        """Rewrite the table without superseded versions, sorted by key to enable data skipping on key lookups."""
        with store.next_batch() as output:
            output.rewrite(
                self.name,
                self._winners(self.versions(store)),
                order=self.key,
                by_day=bool(self.day_from),
            )

    def _winners(self, versions: DataFrame) -> DataFrame:
        key_cols = dict.fromkeys([*self.key, DAY] if self.day_from else self.key)
        return get_top_row_per_key(versions, list(key_cols), [*self.rank, BATCH])


def compact_table(store: Store, table: KeyedTable | str) -> None:
    """Compact a keyed table, or a plain table given by name, into a few large files."""
    if isinstance(table, KeyedTable):
        table.compact(store)
    elif store.has(table):
        store.compact(table)


# The table of classified readings. Items that did not come from a stream record have a null sequence number.
ZONE_ITEMS = KeyedTable(
    "items",
    f"sequence_number bigint, {CLASSIFIED_SCHEMA}",
    key=("device_id", "ts"),
    rank=("sequence_number",),
    day_from="ts",
    open=True,
)


def get_extra_item_columns(items: DataFrame) -> list[str]:
    """Return the extra columns that items inherit from a threshold table with more than the standard three."""
    return [
        name
        for name in items.columns
        if name not in (*get_column_names(ZONE_ITEMS.schema), DAY)
    ]


def seed_items(store: Store, items: DataFrame) -> None:
    """Seed the table of classified readings from an export without zones, unless the table already exists."""
    if not store.has(ZONE_ITEMS.name):
        with store.next_batch() as output:
            classified = items.withColumns(
                {"sequence_number": lit(None).cast("long"), "zone": zone()}
            )
            ZONE_ITEMS.upsert(output, classified)
