"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, VLDB 2018).

The 64 bits of a fingerprint form a ring of ``max_distance + 1`` segments. If two fingerprints differ in at most
``max_distance`` bits, there is a starting segment from which every chain of consecutive segments stays within its
proportional distance budget: no differing bits in the first segment, at most one in the first two, and so on.

The first segment of the chain is the blocking key that Spark uses to group candidates into buckets. A bucket that is
too large for one task is split along the chain: if a chain prefix allows ``k`` differing bits and its bits that vary
within the bucket are divided into ``k + 1`` parts, at least one part must match exactly. Within a task, the chain
budgets prune candidates before the full Hamming distance check.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    xxhash64,
)

from paceline.llm.rows import KEY_COLUMNS, keyed, unpack_documents, to_utf8_bytes
from paceline.operators.components import connected_components
from paceline.operators.skew import lookup_join, lookup_join_with_counts
from paceline.session import materialise, materialise_and_clean_up

FINGERPRINT_BITS = 64
HASH_SEED = 42


def compute_simhash(body: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text's word shingles, or 0 if it has no words. Lowercases ASCII only."""
    words = body.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int64)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    @arrow_udf("long")
    def simhash_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(body.as_py(), shingle_words) for body in bodies],
            pa.int64(),
        )

    return simhash_udf(to_utf8_bytes(text))


def _split_mask(mask: int, num_parts: int) -> list[int]:
    """Split the set bits of ``mask`` into ``num_parts`` masks with nearly equal bit counts."""
    bits = [1 << bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
    return [
        sum(bits[part * len(bits) // num_parts : (part + 1) * len(bits) // num_parts])
        for part in range(num_parts)
    ]


def _to_signed(mask: int) -> int:
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


@dataclass(frozen=True)
class PigeonholeRing:
    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments from ``start``, capped at the whole ring."""
        masks = _split_mask((1 << FINGERPRINT_BITS) - 1, self.segments)
        return sum(
            masks[(start + offset) % self.segments]
            for offset in range(min(length, self.segments))
        )

    def budget(self, length: int) -> int:
        return min(length, self.segments) * self.max_distance // self.segments

    def splits(self, start: int, varying_bits: int) -> list[int]:
        """Return masks over ``varying_bits`` such that any pair within the chain budgets from ``start`` matches on one.

        Each mask replicates the bucket, so the chain length is chosen to maximise bits per mask relative to that cost.
        """

        def split_chain(length: int) -> list[int]:
            return _split_mask(
                self.chain(start, length) & varying_bits, self.budget(length) + 1
            )

        def score_split(masks: list[int]) -> float:
            return min(mask.bit_count() for mask in masks) / (
                math.log2(len(masks)) + 1e-9
            )

        return max(map(split_chain, range(1, self.segments + 1)), key=score_split)


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place, so ``roots`` holds the smallest index in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        roots[np.maximum(roots[left], roots[right])] = np.minimum(
            roots[left], roots[right]
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def link_buckets(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, ring: PigeonholeRing, start: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's component. Buckets are stored contiguously in ``fingerprints``."""
    chains = [
        (np.uint64(ring.chain(start, length)), ring.budget(length))
        for length in range(2, ring.segments)
    ]
    roots = np.arange(len(fingerprints))
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    active_idx = roots.copy()
    for offset in range(1, bucket_sizes.max(initial=0)):
        active_idx = active_idx[active_idx + offset < bucket_ends[active_idx]]
        left = active_idx
        diff_bits = fingerprints[active_idx] ^ fingerprints[active_idx + offset]
        for mask, budget in chains:
            within_budget = np.bitwise_count(diff_bits & mask) <= budget
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        _union_components(roots, left, left + offset)
    return roots


def _iter_spanning_links(
    ring: PigeonholeRing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch["start"].to_numpy()
        for start in np.unique(starts).tolist():
            buckets = batch["members"].filter(pa.array(starts == start))
            fingerprints = buckets.flatten().to_numpy()
            roots = link_buckets(
                fingerprints.view(np.uint64),
                buckets.value_lengths().to_numpy(),
                ring,
                start,
            )
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )


def find_links(
    fingerprints_df: DataFrame, max_distance: int = 4, bucket_rows: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``max_distance``.

    The ``fingerprint`` values must be distinct. Pairwise comparison is limited to buckets of at most ``bucket_rows``
    fingerprints, and each bucket emits fewer edges than that.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or bucket_rows < 1 << max_distance:
        raise ValueError(
            "bucket_rows must be at least 2 ** max_distance, and max_distance from 0 to 63."
        )
    ring, edge_dfs = PigeonholeRing(max_distance), []

    @arrow_udf("array<long>")
    def split_masks_udf(starts: pa.Array, varying_bits: pa.Array) -> pa.Array:
        mask_lists = map(ring.splits, starts.to_pylist(), varying_bits.to_pylist())
        return pa.array(
            [list(map(_to_signed, masks)) for masks in mask_lists], pa.list_(pa.int64())
        )

    def assign_buckets(df: DataFrame, *parent_cols: str) -> DataFrame:
        bucket = xxhash64(
            *parent_cols, "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        return df.select("fingerprint", "start", bucket.alias("bucket"))

    segment_masks = array(
        *[
            lit(_to_signed(ring.chain(start, 1))).cast("long")
            for start in range(ring.segments)
        ]
    )
    members_df = assign_buckets(
        fingerprints_df.select(
            "fingerprint", posexplode(segment_masks).alias("start", "mask")
        )
    )
    while True:
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        sizes_df = members_df.groupBy("bucket").agg(
            count("*").alias("count"), F.min("start").alias("first"), varying_bits
        )
        oversized_df = materialise(sizes_df.filter(col("count") > bucket_rows))
        small_buckets = lookup_join_with_counts(
            members_df, oversized_df, "bucket", "count", "left_anti"
        ).groupBy("bucket", "start")
        buckets_df = small_buckets.agg(
            collect_list("fingerprint").alias("members")
        ).filter(size("members") > 1)
        edge_dfs.append(
            buckets_df.mapInArrow(partial(_iter_spanning_links, ring), "a long, b long")
        )
        if oversized_df.isEmpty():
            break
        oversized_df = materialise(
            oversized_df.withColumn("masks", split_masks_udf("first", "varying"))
        )
        replicated_df = lookup_join_with_counts(
            members_df, oversized_df, "bucket", "count"
        ).withColumn("mask", explode("masks"))
        members_df = materialise(assign_buckets(replicated_df, "bucket"))
    return reduce(DataFrame.union, edge_dfs)


def _compute_components(
    fingerprints_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct fingerprint's row count (``rows``) and its component's ``root`` and smallest document id."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("rows")
    )
    distinct_df = materialise(distinct_df)
    roots_df = connected_components(
        find_links(distinct_df, max_distance, bucket_rows)
    ).toDF("fingerprint", "root")
    assigned_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    assigned_df = materialise(assigned_df)
    component_ids_df = assigned_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(assigned_df.drop("doc_id"), component_ids_df, "root")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    simhash = fingerprint("row.text", shingle_words).alias("fingerprint")
    fingerprints_df = materialise(
        keyed(documents).select(*KEY_COLUMNS, "row.doc_id", simhash)
    )
    components_df = materialise_and_clean_up(
        documents.sparkSession,
        lambda: _compute_components(fingerprints_df, max_distance, bucket_rows),
    )
    return lookup_join_with_counts(
        fingerprints_df, components_df, "fingerprint", "rows"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest id in
    the connected component. A text with fewer than ``shingle_words`` words forms a single shingle. Null and empty texts
    have fingerprint 0, which is linked like any other. Duplicate rows are preserved, ``component_id`` is null only if
    all ids in the component are null, and extra columns are ignored. Text length is unlimited, and empty input
    produces empty output.
    """
    return _assign_components(
        documents, shingle_words, max_distance, bucket_rows
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`find_near_duplicate_groups`.

    Exactly one row per group is kept, even if that id is null or duplicated. Ties are broken by the text hash.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, bucket_rows
    )
    min_id_df = components_df.filter(col("doc_id").eqNullSafe(col("component_id")))
    representatives_df = min_id_df.groupBy("root").agg(
        F.min("id_hash").alias("id_hash"), F.min("text_hash").alias("text_hash")
    )
    return unpack_documents(
        keyed(documents)
        .join(representatives_df, KEY_COLUMNS, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
    )
