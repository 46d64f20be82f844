"""BM25 search with integer scores, over an inverted index stratified by document length.

BM25 depends on document length only through the length norm ``m``. The index groups documents with equal ``m`` into a
*stratum* and, within it, groups each term's postings into *runs* of equal term frequency. The impact score then depends
only on the frequency and is computed once per value. A term's first run bounds its contribution in that stratum.

Each stratum is split into *segments* of bounded size, so common document lengths do not cause task skew. Queries are
sent to the segments in blocks. For each query, a task scans its segments in descending order of score upper bound and
stops at the first that cannot reach the current top-k threshold. Results are identical to exhaustive scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    call_function,
    ceil,
    col,
    desc,
    explode,
    floor,
    inline,
    length,
    lit,
    log,
    md5,
    pmod,
    row_number,
    size,
    xxhash64,
)

from paceline.llm.batches import chunk_by_size
from paceline.llm.rows import to_utf8_bytes
from paceline.llm.words import concat_ranges, sum_segments
from paceline.operators.skew import lookup_join, lookup_join_with_counts
from paceline.session import (
    materialise,
    new_scratch_path,
    scratch_scope,
    materialise_and_clean_up,
)

# BM25 parameters as integers: k1 in tenths and b in percent.
SATURATION, LENGTH_SHARE = 8, 75

# Per term: document frequency and run count. Per run, by descending ``tf``: size. Postings are indices into ``doc_ids``.
_SEGMENT_SCHEMA = (
    "m long, doc_ids array<long>, terms array<binary>, dfs array<int>, runs array<int>, tfs array<int>, "
    "sizes array<int>, postings array<int>"
)
_HITS_SCHEMA = "query string, doc_id long, score long"

# Each segment is one large row, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
# Limit on the postings and score bounds that a task buffers in memory.
_MAX_BUFFERED_VALUES = 1 << 23

# Keeps digits, letters and non-ASCII bytes, lowercases A-Z, and maps all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def terms_of(body: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into sequences of digits, ASCII letters and non-ASCII characters, lowercasing A-Z."""
    return body.translate(_NORMALIZATION_TABLE).split()


def _find_term_boundaries(
    bodies: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised bytes of all ``bodies``, alternating term start/end offsets, and term counts per body."""
    data = np.frombuffer(
        b" ".join([b"", *bodies, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    is_term_byte = data != 32
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]) + 1
    return (
        data,
        boundaries,
        np.diff(
            np.searchsorted(
                boundaries[::2], np.cumsum([1, *(len(body) + 1 for body in bodies)])
            )
        ),
    )


def _count_terms(body: Column) -> Column:
    @arrow_udf("long")
    def count_terms_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                n
                for chunk in chunk_by_size(bodies.to_pylist())
                for n in _find_term_boundaries(chunk)[2]
            ],
            pa.int64(),
        )

    return count_terms_udf.asNondeterministic()(body)


def _build_segment(
    length_norm: int, doc_ids: list[int | None], bodies: list[bytes]
) -> pa.RecordBatch:
    data, boundaries, doc_lengths = _find_term_boundaries(bodies)
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2])).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[data != 32])]
    encoded_terms = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    num_docs = len(doc_ids)
    term_doc_keys = encoded_terms.indices.to_numpy().astype(
        np.int64
    ) * num_docs + np.repeat(np.arange(num_docs), doc_lengths)
    term_doc_keys, tfs = np.unique(term_doc_keys, return_counts=True)
    term_ids, doc_indices = np.divmod(term_doc_keys, num_docs)
    max_tf = int(tfs.max())
    sort_keys = term_ids * max_tf + (max_tf - tfs)
    run_keys, run_sizes = np.unique(sort_keys, return_counts=True)
    int_arrays = {
        "dfs": np.bincount(term_ids),
        "runs": np.bincount(run_keys // max_tf),
        "tfs": max_tf - run_keys % max_tf,
        "sizes": run_sizes,
        "postings": doc_indices[np.argsort(sort_keys, kind="stable")],
    }
    arrays = {
        "doc_ids": pa.array(doc_ids, pa.int64()),
        "terms": encoded_terms.dictionary,
    }
    arrays |= {
        name: pa.array(values, pa.int32()) for name, values in int_arrays.items()
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.record_batch({"m": [length_norm], **list_columns})


def _segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build index segments from ``(m, doc_id, body)`` rows, which must be sorted by ``m``."""
    documents = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for length_norm, stratum in groupby(documents, itemgetter(0)):
        for chunk in chunk_by_size(
            stratum, lambda document: len(document[2]), segment_bytes
        ):
            yield _build_segment(
                length_norm,
                [doc_id for _, doc_id, _ in chunk],
                [body for *_, body in chunk],
            )


def build_index(
    documents: DataFrame, folder: str, segment_bytes: int = 1 << 21
) -> None:
    """Index every term in ``documents`` (``doc_id``, ``text``) and write the index as Parquet to a new ``folder``.

    Each segment covers about ``segment_bytes`` of text, or one whole document if that is larger; segment size does not
    affect search results. Null and empty texts have no terms and are excluded from all statistics. Each row is a
    separate document, even if its id is duplicated. Rows with a null id count towards the statistics but are never
    returned. Other columns are ignored, and empty input produces an empty index.
    """
    docs_df = documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("body")
    )
    docs_df = docs_df.withColumn("n", _count_terms(col("body"))).filter(col("n") > 0)
    with scratch_scope(documents.sparkSession):
        size_aggs = [
            F.count("*").alias("documents"),
            F.sum(length("body")).alias("bytes"),
        ]
        length_stats_df = materialise(docs_df.groupBy("n").agg(*size_aggs))
        num_docs, total_terms = length_stats_df.agg(
            F.sum("documents"), F.sum(col("n") * col("documents"))
        ).first()
        scaled_length = col("n").cast("decimal(18)") * (LENGTH_SHARE * (num_docs or 0))
        length_norm = (
            100
            - LENGTH_SHARE
            + call_function("div", scaled_length, lit(total_terms or 1))
        ).alias("m")
        num_buckets = ceil(F.sum("bytes") / segment_bytes).alias("parts")
        strata_df = materialise(
            length_stats_df.groupBy(length_norm).agg(
                F.sum("documents").alias("documents"), num_buckets
            )
        )
        joined_df = lookup_join_with_counts(
            docs_df.select(length_norm, "doc_id", "body"), strata_df, "m", "documents"
        )
        partitioned_df = joined_df.repartition(
            "m", pmod(xxhash64("doc_id", "body"), "parts")
        ).sortWithinPartitions("m")
        segments_df = partitioned_df.select("m", "doc_id", "body").mapInArrow(
            partial(_segments, segment_bytes), _SEGMENT_SCHEMA
        )
        segments_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index segments written by :func:`build_index`."""
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(folder)


@dataclass(frozen=True)
class QueryBlock:
    """Queries in CSR layout: ``bounds[q]:bounds[q + 1]`` slices the term ids (``numbers``) and weights of query ``q``."""

    keys: list[str]
    terms: pa.Array
    bounds: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, query_terms: pa.Table) -> QueryBlock:
        query_terms = query_terms.sort_by("query")
        queries, terms = (
            query_terms[name].combine_chunks().dictionary_encode()
            for name in ("query", "term")
        )
        offsets = np.append(0, np.cumsum(np.bincount(queries.indices.to_numpy())))
        term_ids = terms.indices.to_numpy()
        weights = query_terms["weight"].to_numpy()
        return cls(
            queries.dictionary.to_pylist(), terms.dictionary, offsets, term_ids, weights
        )


class SegmentReader:
    """A segment's postings for the terms in a query block, with per-run impacts and per-query score upper bounds."""

    def __init__(self, segment: pa.RecordBatch, block: QueryBlock):
        run_counts, tfs, run_sizes = (
            segment[name].flatten().to_numpy() for name in ("runs", "tfs", "sizes")
        )
        postings = segment["postings"].flatten().to_numpy()
        block_term_ids = (
            pc.index_in(segment["terms"].flatten(), block.terms)
            .fill_null(-1)
            .to_numpy()
        )
        matched_terms = np.flatnonzero(block_term_ids >= 0)
        matched_terms = matched_terms[np.argsort(block_term_ids[matched_terms])]
        matched_runs = concat_ranges(
            (np.cumsum(run_counts) - run_counts)[matched_terms],
            run_counts[matched_terms],
        )
        self.runs = np.zeros(len(block.terms), np.int32)
        self.runs[block_term_ids[matched_terms]] = run_counts[matched_terms]
        self.first_run = np.cumsum(self.runs, dtype=np.int32) - self.runs
        self.sizes = run_sizes[matched_runs]
        self.first_posting = np.cumsum(self.sizes) - self.sizes
        self.postings = postings[
            concat_ranges((np.cumsum(run_sizes) - run_sizes)[matched_runs], self.sizes)
        ]

        tfs, tf_indices = np.unique(
            tfs[matched_runs].astype(np.int64), return_inverse=True
        )
        self.impacts = (
            1_000_000_000 * tfs // (1000 * tfs + SATURATION * segment["m"][0].as_py())
        )[tf_indices]
        max_impacts = np.where(
            self.runs > 0, np.append(self.impacts, 0)[self.first_run], 0
        )
        self.bounds = sum_segments(
            block.weights * max_impacts[block.numbers], block.bounds
        )

        doc_ids = segment["doc_ids"].flatten()
        self.doc_ids = doc_ids.fill_null(0).to_numpy().copy()
        self.has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)

    def __len__(self) -> int:
        return sum(
            map(
                len, (self.postings, self.impacts, self.runs, self.bounds, self.doc_ids)
            )
        )

    def hits(
        self, term_ids: np.ndarray, weights: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of documents that score at least ``min_score``."""
        run_counts = self.runs[term_ids]
        run_indices = concat_ranges(self.first_run[term_ids], run_counts)
        run_sizes = self.sizes[run_indices]
        scores = np.zeros(len(self.doc_ids), np.int64)
        contributions = np.repeat(
            self.impacts[run_indices] * np.repeat(weights, run_counts), run_sizes
        )
        np.add.at(
            scores,
            self.postings[concat_ranges(self.first_posting[run_indices], run_sizes)],
            contributions,
        )
        hit_indices = np.flatnonzero((scores >= min_score) & self.has_id)
        return self.doc_ids[hit_indices], scores[hit_indices]


def best_hits(
    block: QueryBlock, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` hits per query. Segments whose bound ties are still scanned, as a smaller id may win."""
    top_hits = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(block.keys)
    readers = (
        SegmentReader(batch.slice(row, 1), block)
        for batch in batches
        for row in range(len(batch))
    )
    for segments in chunk_by_size(readers, limit=_MAX_BUFFERED_VALUES):
        for query_index, upper_bounds in enumerate(
            np.stack([segment.bounds for segment in segments], axis=1)
        ):
            term_slice, (doc_ids, scores) = (
                slice(*block.bounds[query_index : query_index + 2]),
                top_hits[query_index],
            )
            for segment_index in np.argsort(-upper_bounds):
                min_score = scores[-1] if len(scores) == count else 1
                if upper_bounds[segment_index] < min_score:
                    break
                new_ids, new_scores = segments[segment_index].hits(
                    block.numbers[term_slice], block.weights[term_slice], min_score
                )
                if len(new_ids):
                    doc_ids = np.append(doc_ids, new_ids)
                    scores = np.append(scores, new_scores)
                    order = np.lexsort((doc_ids, -scores))[:count]
                    doc_ids, scores = top_hits[query_index] = (
                        doc_ids[order],
                        scores[order],
                    )
    doc_ids, scores = zip(*top_hits)
    queries = pa.array(np.repeat(block.keys, list(map(len, scores))), pa.string())
    yield pa.record_batch(
        {
            "query": queries,
            "doc_id": np.concatenate(doc_ids),
            "score": np.concatenate(scores),
        }
    )


def _weight_query_terms(index_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Return ``(query, term, weight)`` for terms that can affect a score. Weight is IDF times query term frequency."""

    @arrow_udf("array<binary>")
    def tokenize_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(map(terms_of, bodies.to_pylist()), pa.list_(pa.binary()))

    query_terms_df = queries_df.select(
        "query", explode(tokenize_udf.asNondeterministic()("body")).alias("term")
    )
    query_terms_df = materialise(query_terms_df.groupBy("query", "term").count())
    # A term has at most one row per segment, which is too few to cause skew.
    index_terms_df = index_df.select(inline(arrays_zip("terms", "dfs"))).toDF(
        "term", "df"
    )
    doc_freqs_df = (
        index_terms_df.join(
            query_terms_df.select("term").distinct(), "term", "left_semi"
        )
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    num_docs = index_df.agg(F.sum(size("doc_ids"))).first()[0] or 0
    weight = col("count") * floor(1000 * log((2 * num_docs + 2) / (2 * col("df") + 1)))
    return (
        lookup_join(query_terms_df, materialise(doc_freqs_df), "term")
        .select("query", "term", weight.alias("weight"))
        .filter("weight > 0")
    )


def search(
    index_df: DataFrame,
    items_df: DataFrame,
    count: int = 10,
    block_terms: int = 200_000,
) -> DataFrame:
    """Return the top ``count`` documents for each item ``(item_id, text)`` as ``(item_id, rank, doc_id, score)``.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has weight
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``. A document of ``n`` terms has ``m = 25 + 75 n N div L``. Every term in
    the item, including repeats, contributes its weight times ``10^9 tf div (1000 tf + 8 m)``. Only positive scores are
    returned, and ties are broken by ascending ``doc_id``.

    The index is scanned once per query block of about ``block_terms`` terms. Null and empty texts return no hits, null
    item ids are preserved, and duplicate items are deduplicated. Other columns are ignored.
    """
    if count < 1:
        raise ValueError("At least one document must be asked for.")
    spark = index_df.sparkSession
    items_df = items_df.select(
        "item_id", to_utf8_bytes("text").alias("body")
    ).withColumn("query", md5("body"))

    def compute_ranked_hits() -> DataFrame:
        query_terms_df = materialise(
            _weight_query_terms(index_df, items_df.select("query", "body").distinct())
        )
        num_blocks = math.ceil(query_terms_df.count() / block_terms)
        hits_path = new_scratch_path(spark, "hits")
        spark.createDataFrame([], _HITS_SCHEMA).limit(0).write.parquet(hits_path)
        for block_id in range(num_blocks):
            block = query_terms_df.filter(
                pmod(xxhash64("query"), lit(num_blocks)) == block_id
            ).toArrow()
            if len(block):
                index_df.mapInArrow(
                    partial(best_hits, QueryBlock.of(block), count), _HITS_SCHEMA
                ).write.parquet(hits_path, "append")
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        )
        return (
            spark.read.schema(_HITS_SCHEMA)
            .parquet(hits_path)
            .withColumn("rank", rank)
            .filter(col("rank") <= count)
        )

    item_hits_df = lookup_join(
        items_df.select("item_id", "query").distinct(),
        materialise_and_clean_up(spark, compute_ranked_hits),
        "query",
    )
    return item_hits_df.select("item_id", "rank", "doc_id", "score")
