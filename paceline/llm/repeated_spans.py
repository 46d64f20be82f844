"""Exact substring deduplication: remove every byte of any long substring that occurs more than once in the corpus.

A corpus-wide suffix array does not fit in one task, so the corpus is partitioned to colocate equal substrings:

1. Each window of ``min_bytes`` bytes has an *anchor* (minimizer): its fixed-length substring with the smallest hash.
   Equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment whose anchor occurs only once cannot contain a repeat. The rest are deduplicated and counted by content,
   so each is shuffled once regardless of its number of copies, and are partitioned by anchor.
3. Each task packs whole anchor groups into shards and finds each shard's repeated windows by interval expansion on
   its Burrows-Wheeler transform (:mod:`paceline.llm.burrows_wheeler`).
4. Anchor groups that are too large for a shard are processed recursively with longer anchors. At the last level the
   anchor is the whole window, so no group is ever truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    lit,
    size,
    struct,
    when,
)

from paceline.llm.batches import CHUNK_BYTES, chunk_by_size
from paceline.llm.burrows_wheeler import MAX_SYMBOLS, find_repeat_starts
from paceline.llm.rows import KEY_COLUMNS, keyed, unpack_documents, to_utf8_bytes
from paceline.llm.words import rolling_hashes
from paceline.operators.skew import lookup_join, lookup_join_with_counts
from paceline.session import materialise, materialise_and_clean_up

# Periodic text keeps the same anchor indefinitely, so segments are capped at about this many windows.
_SEGMENT_WINDOWS = 512
_SHARD_BYTES = 1 << 17
_POSITION_MASK = np.uint64(0xFFFFFFFF)

_SEGMENTS_SCHEMA = "id_hash long, text_hash long, start long, length int, anchor long, content long, copies long, anchors long"
_BODIES_SCHEMA = "anchor long, content long, copies long, body binary"
_RANGES_SCHEMA = "anchor long, content long, low long, high long"


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    anchor_lengths: tuple[int, ...]
    anchor_bytes: int

    def with_longer_anchors(self) -> _SearchConfig:
        return _SearchConfig(self.window, self.anchor_lengths[1:], self.anchor_bytes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_into_segments(
    texts: list[bytes], window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Group the windows of ``texts`` into segments. Each text must be at least ``window`` bytes long.

    Returns each segment's text index, start and length in bytes, anchor, and number of positions at which that anchor
    is selected. A segment can contain an internal repeat only if it has two or more such positions.
    """
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = rolling_hashes(np.frombuffer(b"".join(texts), np.uint8), anchor_length)
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(sort_keys, window - anchor_length + 1)
    is_new_minimizer = np.append(True, minimizers[1:] != minimizers[:-1])
    is_new_minimizer[bounds[:-1]] = True
    starts = np.flatnonzero(is_new_minimizer)
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + window <= bounds[text_idx + 1]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = hashes[minimizers[starts] & _POSITION_MASK]

    is_run_start = np.append(
        True, (anchors[1:] != anchors[:-1]) | (text_idx[1:] != text_idx[:-1])
    )
    block_idx = (
        starts - starts[is_run_start][np.cumsum(is_run_start) - 1]
    ) // _SEGMENT_WINDOWS
    first_idx = np.flatnonzero(
        is_run_start | np.append(True, block_idx[1:] != block_idx[:-1])
    )
    anchor_counts = np.diff(first_idx, append=len(starts))
    starts = starts[first_idx]
    text_idx = text_idx[first_idx]
    ends = np.minimum(
        np.append(starts[1:], bounds[-1]) + window - 1, bounds[text_idx + 1]
    )
    return (
        text_idx,
        starts - bounds[text_idx],
        ends - starts,
        anchors[first_idx].view(np.int64),
        anchor_counts,
    )


def _iter_segments(
    search: _SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = (
            (i, offset, body[offset : offset + CHUNK_BYTES + search.window - 1])
            for i, body in enumerate(value.as_py() for value in batch["body"])
            for offset in range(0, len(body) - search.window + 1, CHUNK_BYTES)
        )
        for group in chunk_by_size(chunks, lambda chunk: len(chunk[2])):
            row_idx, offsets, texts = zip(*group)
            text_idx, starts, lengths, anchors, anchor_counts = split_into_segments(
                list(texts), search.window, search.anchor_lengths[0]
            )
            spans = zip(text_idx.tolist(), starts.tolist(), (starts + lengths).tolist())
            content_hashes = [
                xxhash.xxh3_64_intdigest(texts[i][start:end]) for i, start, end in spans
            ]
            row_idx = np.array(row_idx)[text_idx]
            copies = batch["copies"].to_numpy()[row_idx]
            yield pa.record_batch(
                {
                    **{name: batch[name].to_numpy()[row_idx] for name in KEY_COLUMNS},
                    "start": starts + np.array(offsets)[text_idx],
                    "length": lengths.astype(np.int32),
                    "anchor": anchors,
                    "content": np.array(content_hashes, np.uint64).view(np.int64),
                    "copies": copies,
                    "anchors": copies * anchor_counts,
                }
            )


def _iter_segment_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = batch["wanted"].flatten()
        texts = batch["body"].to_pylist()
        text_idx = np.repeat(
            np.arange(len(texts)), batch["wanted"].value_lengths().to_numpy()
        )
        starts, lengths = (
            segments.field(name).to_numpy().tolist() for name in ("start", "length")
        )
        bodies = [
            texts[i][start : start + length]
            for i, start, length in zip(text_idx.tolist(), starts, lengths)
        ]
        passthrough = {
            name: segments.field(name) for name in ("anchor", "content", "copies")
        }
        yield pa.record_batch({**passthrough, "body": pa.array(bodies, pa.binary())})


def _iter_repeated_ranges(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated byte ranges within each segment. The input must be sorted by anchor."""
    segments = (
        segment
        for batch in batches
        for segment in zip(*(column.to_pylist() for column in batch.columns))
    )
    anchor_groups = (list(group) for _, group in groupby(segments, itemgetter(0)))
    for shard in chunk_by_size(
        anchor_groups,
        lambda group: sum(len(segment[3]) for segment in group),
        _SHARD_BYTES,
    ):
        anchors, content_hashes, copies, bodies = zip(
            *(segment for group in shard for segment in group)
        )
        lengths = np.array([len(body) for body in bodies])
        ends = np.cumsum(lengths)
        in_bounds = np.arange(ends[-1]) + window <= np.repeat(ends, lengths)
        weights = np.repeat(np.minimum(copies, 2).astype(np.uint8), lengths) * in_bounds
        is_repeat_start = find_repeat_starts(
            np.frombuffer(b"".join(bodies), np.uint8), weights, window
        )
        run_bounds = np.flatnonzero(
            np.diff(is_repeat_start, prepend=False, append=False)
        )
        segment_idx = np.searchsorted(ends, run_bounds[::2], "right")
        segment_offsets = (ends - lengths)[segment_idx]
        yield pa.record_batch(
            {
                "anchor": np.array(anchors)[segment_idx],
                "content": np.array(content_hashes)[segment_idx],
                "low": run_bounds[::2] - segment_offsets,
                "high": run_bounds[1::2] - segment_offsets + window - 1,
            }
        )


def _find_candidate_segments(texts_df: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    segments_df = materialise(
        texts_df.mapInArrow(partial(_iter_segments, search), _SEGMENTS_SCHEMA)
    )
    repeated_anchors_df = materialise(
        segments_df.groupBy("anchor")
        .agg(F.sum("anchors").alias("count"))
        .filter(col("count") > 1)
    )
    return lookup_join_with_counts(
        segments_df.drop("anchors"), repeated_anchors_df, "anchor", "count"
    ).drop("count")


def _find_segment_ranges(
    candidates_df: DataFrame, texts_df: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return the repeated ranges of each distinct segment, omitting segments without repeats."""
    # Any copy of a segment can supply its bytes, and the aggregation takes all four values from the same row.
    location_aggs = [
        first(name).alias(name) for name in (*KEY_COLUMNS, "start", "length")
    ]
    distinct_df = candidates_df.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    segments_agg = collect_list(
        struct("start", "length", "anchor", "content", "copies")
    ).alias("wanted")
    sources_df = (
        texts_df.dropDuplicates(KEY_COLUMNS)
        .join(distinct_df.groupBy(*KEY_COLUMNS).agg(segments_agg), KEY_COLUMNS)
        .select("body", "wanted")
    )
    bodies_df = materialise(sources_df.mapInArrow(_iter_segment_bodies, _BODIES_SCHEMA))

    def find_ranges_by_anchor(segments_df: DataFrame) -> DataFrame:
        sorted_df = (
            segments_df.select(bodies_df.columns)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        return sorted_df.mapInArrow(
            partial(_iter_repeated_ranges, search.window), _RANGES_SCHEMA
        )

    sizes_df = bodies_df.groupBy("anchor").agg(
        F.sum(F.length("body")).alias("bytes"), count("*").alias("count")
    )
    oversized_df = (
        materialise(sizes_df.filter(col("bytes") > search.anchor_bytes))
        if search.anchor_lengths[1:]
        else None
    )
    if oversized_df is None or oversized_df.isEmpty():
        ranges_df = find_ranges_by_anchor(bodies_df)
    else:
        flagged_df = lookup_join_with_counts(
            bodies_df, oversized_df, "anchor", "count", "left"
        )
        to_split_df = (
            flagged_df.filter(col("bytes").isNotNull())
            .select(bodies_df.columns)
            .toDF(*KEY_COLUMNS, "copies", "body")
        )
        recursive_ranges_df = _find_repeated_ranges(
            materialise(to_split_df), search.with_longer_anchors()
        )
        ranges_df = find_ranges_by_anchor(
            flagged_df.filter(col("bytes").isNull())
        ).union(recursive_ranges_df)
    return ranges_df.groupBy("anchor", "content").agg(
        collect_set(struct("low", "high")).alias("ranges")
    )


def _find_repeated_ranges(texts_df: DataFrame, search: _SearchConfig) -> DataFrame:
    """Map ``(*KEY_COLUMNS, copies, body)`` to overlapping ``(*KEY_COLUMNS, low, high)`` ranges covering all repeats."""
    spark = texts_df.sparkSession
    candidates_df = materialise_and_clean_up(
        spark, lambda: _find_candidate_segments(texts_df, search)
    )
    ranges_df = materialise_and_clean_up(
        spark, lambda: _find_segment_ranges(candidates_df, texts_df, search)
    )
    matched_df = lookup_join(
        candidates_df, ranges_df.withColumnRenamed("anchor", "found_anchor"), "content"
    )
    matched_df = matched_df.filter(col("anchor") == col("found_anchor")).select(
        *KEY_COLUMNS, "start", inline("ranges")
    )
    return matched_df.select(
        *KEY_COLUMNS,
        *[(col("start") + col(bound)).alias(bound) for bound in ("low", "high")],
    )


def remove_byte_ranges(
    body: bytes, starts: np.ndarray, ends: np.ndarray, whole_characters: bool
) -> tuple[bytes, list[tuple]]:
    """Remove the given ranges from ``body`` and return the remaining bytes and the merged ranges that were removed."""
    covered = (
        np.cumsum(
            np.bincount(starts, minlength=len(body) + 1)
            - np.bincount(ends, minlength=len(body) + 1)
        )
        > 0
    )
    data = np.frombuffer(body, np.uint8)
    covered = covered[:-1]
    if whole_characters:
        char_idx = np.cumsum(data & 0xC0 != 0x80)
        covered = np.bincount(char_idx, covered)[char_idx] > 0
    run_bounds = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
    return data[~covered].tobytes(), list(zip(run_bounds[::2], run_bounds[1::2]))


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    anchor_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``spans`` (the removed ``[start, end)`` byte ranges) and ``kept`` (the remaining bytes) to ``documents``.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position,
    in the same document or another. All occurrences are removed, and matches never cross document boundaries. With
    ``whole_characters``, partially covered characters are removed entirely. ``anchor_bytes`` limits how many bytes one
    anchor contributes to a shard and does not affect the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is kept. Each row is a separate document, even
    with a null or duplicate id, so duplicate rows count as repeats of each other. Text length is unlimited. Extra
    columns are preserved, but output columns overwrite those of the same name. Empty input produces empty output.
    """
    if not 2 <= min_bytes <= 2000 or anchor_bytes + 2 * _SHARD_BYTES > MAX_SYMBOLS:
        raise ValueError(
            "min_bytes must be from 2 to 2000, and anchor_bytes must leave room in a shard."
        )
    anchor_lengths = tuple(
        sorted({max(min_bytes // 4, 1), min_bytes * 7 // 8, min_bytes})
    )
    keyed_df = keyed(documents).withColumn("body", to_utf8_bytes("row.text"))
    texts_df = keyed_df.select(
        *KEY_COLUMNS, lit(1).cast("long").alias("copies"), "body"
    )

    def collect_ranges_by_text() -> DataFrame:
        ranges_df = _find_repeated_ranges(
            texts_df, _SearchConfig(min_bytes, anchor_lengths, anchor_bytes)
        )
        return ranges_df.groupBy(*KEY_COLUMNS).agg(
            collect_set(struct("low", "high")).alias("ranges")
        )

    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct([("kept", pa.binary()), ("spans", pa.list_(span_type))])

    @arrow_udf("kept binary, spans array<struct<start: long, end: long>>")
    def remove_ranges_udf(
        bodies: pa.Array, start_lists: pa.Array, end_lists: pa.Array
    ) -> pa.Array:
        results = [
            (
                remove_byte_ranges(
                    body,
                    starts.values.to_numpy(),
                    ends.values.to_numpy(),
                    whole_characters,
                )
                if body
                else (None, [])
            )
            for body, starts, ends in zip(bodies.to_pylist(), start_lists, end_lists)
        ]
        return pa.array(results, result_type)

    joined_df = keyed_df.drop("body").join(
        materialise_and_clean_up(documents.sparkSession, collect_ranges_by_text),
        KEY_COLUMNS,
        "left",
    )
    body_with_repeats = when(col("ranges").isNotNull(), to_utf8_bytes("row.text"))
    result_df = joined_df.select(
        "row",
        remove_ranges_udf.asNondeterministic()(
            body_with_repeats, "ranges.low", "ranges.high"
        ).alias("cut"),
    )
    return unpack_documents(
        result_df,
        {
            "spans": col("cut.spans"),
            "kept": coalesce("cut.kept", to_utf8_bytes("row.text")),
        },
    )


def remove_repeated_spans(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, respecting character boundaries.

    Documents reduced to only whitespace are dropped. Documents without repeats are unchanged, including null text.
    """
    spans_df = find_repeated_spans(
        documents.select("doc_id", "text", struct("*").alias("row")), min_bytes, True
    )
    is_unchanged = size("spans") == 0
    remaining_text = col("kept").cast("string")
    text = when(is_unchanged, col("text")).otherwise(remaining_text)
    return unpack_documents(
        spans_df.filter(is_unchanged | remaining_text.rlike(r"\S")), {"text": text}
    )
