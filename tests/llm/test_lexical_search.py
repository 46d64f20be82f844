"""Tests for ranked lexical search against a brute-force reference that scores every document."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import islice

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from paceline.llm import queries
from paceline.llm.lexical_search import (
    SegmentReader,
    QueryBlock,
    best_hits,
    build_index,
    read_index,
    search,
)
from tests.building import frame, rows_of
from tests.comparing import assert_matches_sql
from tests.llm.corpus import documents, make_edge_case_documents, prose

ITEM_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_search(
    docs: list[tuple], items: list[tuple], top_k: int = 10
) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := Counter(reference_tokenize(text)))
    ]
    total_tokens = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def score(term_freqs: Counter, query_terms: list[bytes]) -> int:
        length_norm = 25 + 75 * term_freqs.total() * len(doc_term_freqs) // total_tokens
        idf_weights = [
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        ]
        return sum(
            idf
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for idf, term in zip(idf_weights, query_terms)
        )

    results = []
    for item_id, text in set(items):
        scores = sorted(
            (-score(term_freqs, reference_tokenize(text)), doc_id)
            for doc_id, term_freqs in doc_term_freqs
            if doc_id is not None
        )
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:top_k], 1)
            if neg_score
        ]
    return sorted(results, key=str)


@pytest.fixture
def index_of(spark, tmp_path_factory):
    def build_and_read_index(df, **options):
        index_dir = str(tmp_path_factory.mktemp("search") / "index")
        build_index(df, index_dir, **options)
        return read_index(spark, index_dir)

    return build_and_read_index


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_results_do_not_depend_on_segment_or_block_size(spark, index_of, at_scale):
    texts = [prose(n, 5 + n % 40 * 3) for n in range(300)] + [prose("copy", 30)] * 150
    texts += [
        "Ärger ÄRGER ärger_x",
        "äRGER, 42nd; X",
        "\N{GRINNING FACE}\N{NO-BREAK SPACE}x",
    ]
    items = [(n, prose(f"item {n}", 12)) for n in range(20)] + [
        (20, prose("copy", 30)),
        (21, "ärger ärger X 42ND"),
    ]
    results_df = search(
        index_of(documents(spark, texts), segment_bytes=2000),
        frame(spark, items, ITEM_SCHEMA),
        7,
        block_terms=90,
    )
    assert collect_sorted(results_df) == reference_search(
        list(enumerate(texts)), items, 7
    )
    assert rows_of(results_df.filter("item_id = 20"), "rank", "doc_id") == [
        (n, 299 + n) for n in range(1, 8)
    ], "ties by id"


def test_segment_has_one_length_norm_and_postings_in_descending_term_frequency(
    spark, index_of
):
    short_segment, long_segment = sorted(
        index_of(
            documents(spark, ["a a b", "b a c", "a a a", "a " * 15, None])
        ).collect()
    )
    assert (
        short_segment.m,
        long_segment.m,
        sorted(short_segment.doc_ids),
        long_segment.doc_ids,
    ) == (25 + 37, 25 + 187, [0, 1, 2], [3])
    doc_ids = (short_segment.doc_ids[posting] for posting in short_segment.postings)
    runs = (
        (tf, set(islice(doc_ids, size)))
        for tf, size in zip(short_segment.tfs, short_segment.sizes)
    )
    posting_lists = {
        bytes(term): list(islice(runs, count))
        for term, count in zip(short_segment.terms, short_segment.runs)
    }
    assert posting_lists == {
        b"a": [(3, {2}), (2, {0}), (1, {1})],
        b"b": [(1, {0, 1})],
        b"c": [(1, {1})],
    }


def test_prunes_segments_that_cannot_reach_top_k(spark, index_of, monkeypatch):
    segments = index_of(
        documents(spark, ["needle " + "hay " * 5 * n for n in range(60)])
    ).toArrow()
    original_hits, calls = SegmentReader.hits, []
    monkeypatch.setattr(
        SegmentReader, "hits", lambda *args: calls.append(1) or original_hits(*args)
    )
    block = QueryBlock.of(
        pa.table({"query": ["q"], "term": [b"needle"], "weight": [1]})
    )
    assert next(best_hits(block, 3, segments.to_batches()))["doc_id"].to_pylist() == [
        0,
        1,
        2,
    ]
    assert (len(calls), len(segments)) == (3, 60)


def test_handles_edge_case_documents_and_queries(spark, index_of):
    edge_case_df = make_edge_case_documents(spark).withColumns(
        {name: lit("clash") for name in ("m", "n", "parts")}
    )
    items = [
        (1, prose("twice", 9)),
        (1, prose("twice", 9)),
        (None, prose("no id", 20)),
        (2, None),
        (3, ""),
        (4, "?"),
    ]
    items += [(5, "unheardof"), (6, prose("long", 20_000))]
    index_df = index_of(edge_case_df)
    queries_df = frame(spark, items, ITEM_SCHEMA).withColumn("query", lit("clash"))
    assert collect_sorted(search(index_df, queries_df)) == reference_search(
        rows_of(edge_case_df, "doc_id", "text"), items
    )
    assert (
        search(index_df, queries_df.limit(0)).isEmpty()
        and search(index_of(edge_case_df.limit(0)), queries_df).isEmpty()
    )


def test_best_documents_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.best_documents(spark, data_dir),
        "best_documents",
        data_dir,
        allow_empty=False,
    )
