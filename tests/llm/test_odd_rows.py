"""Edge cases for operators and stages: nulls, empty and long texts, duplicates, column conflicts, and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from paceline.llm import (
    decontamination,
    language_id,
    mixing,
    pseudo_likelihood,
    quality,
    simhash,
    toxicity,
)
from paceline.llm.repeated_spans import find_repeated_spans
from tests.building import frame, rows_of
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_documents, prose

NUM_ROWS = 40


def _score_toxicity(documents):
    labels_df = documents.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    return toxicity.score_toxicity(
        documents, toxicity.learn_lexicon(documents, labels_df)
    )


# Operators that add columns, each with its expected output for a null text.
ANNOTATORS = {
    "spans": (find_repeated_spans, {"spans": [], "kept": b""}),
    "language": (
        lambda df: language_id.identify_languages(
            df, language_id.train_language_model(df)
        ),
        {"lang_pred": "und", "score": 0.0, "mixture": {}},
    ),
    "mix": (
        lambda df: mixing.plan_mix(df, mixing.round_robin_weights([2, 1])),
        {"size": 0},
    ),
    "toxicity": (_score_toxicity, {"terms": []}),
    "quality": (
        quality.assess_quality,
        {"n_words": 0, "n_dup_lines": 0, "base_failed": True, "kept": False},
    ),
    "likelihood": (
        lambda df: pseudo_likelihood.score_documents(
            df, pseudo_likelihood.train_masked_model(df)
        ),
        {"n_tokens": 0, "log_likelihood": 0.0, "perplexity": None},
    ),
}

# IDs of the edge-case documents that each filtering stage should drop.
EXPECTED_DROPPED_IDS = {
    "language_id": [30, 31, 32, 35],
    "simhash_near_dedup": [31, 32, 34],
    "suffix_array_dedup": [34, 34],
    "decontamination": [7],
}


@pytest.fixture(scope="module")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = [(1, prose(7, 120)), (2, None), (None, ""), (1, prose(7, 120))]
    frame(spark, items, "item_id bigint, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotators_preserve_input_rows_and_columns(odd, name):
    operator, expected_for_null = ANNOTATORS[name]
    rows = operator(
        odd.withColumn(next(iter(expected_for_null)).upper(), lit("replaced"))
    ).collect()
    assert sorted((row.doc_id or -1, row.text or "") for row in rows) == sorted(
        (doc_id or -1, text or "") for doc_id, text in rows_of(odd, "doc_id", "text")
    )
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    null_text_row = {
        key.lower(): value
        for key, value in next(row for row in rows if row.doc_id == 30).asDict().items()
    }
    assert {key: null_text_row[key] for key in expected_for_null} == expected_for_null
    duplicates = [row for row in rows if row.text == prose("twice", 90)]
    assert len(duplicates) == 2 and duplicates[0] == duplicates[1]


@pytest.mark.parametrize("name", ANNOTATORS)
def test_empty_input_returns_no_rows(odd, name):
    assert ANNOTATORS[name][0](odd.filter("doc_id < -1")).collect() == []


def test_near_duplicate_and_leak_detection_handle_edge_cases(spark, odd, folder):
    groups = rows_of(simhash.find_near_duplicate_groups(odd), "doc_id", "component_id")
    assert len(groups) == NUM_ROWS and [
        pair for pair in groups if pair[0] != pair[1]
    ] == [(31, 30), (32, 30)]
    benchmark_df = spark.read.parquet(f"{folder}/benchmark.parquet").withColumn(
        "item", lit("clash")
    )
    assert rows_of(
        decontamination.find_leaks(odd, benchmark_df), "doc_id", "item_id", "score"
    ) == [(7, 1, 1.0)]
    assert decontamination.find_leaks(odd, benchmark_df.limit(0)).isEmpty()
    assert decontamination.find_leaks(odd.limit(0), benchmark_df).isEmpty()
    assert simhash.find_near_duplicate_groups(odd.limit(0)).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_columns_and_drop_only_expected_rows(
    spark, odd, folder, name, stage
):
    result_df = stage(spark, odd, folder)
    assert result_df.dtypes[: len(odd.dtypes)] == odd.dtypes
    rows = result_df.collect()
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    if name in EXPECTED_DROPPED_IDS:
        assert result_df.dtypes == odd.dtypes
        assert [
            row[0]
            for row in rows_of(
                odd.select("doc_id").exceptAll(result_df.select("doc_id"))
            )
        ] == EXPECTED_DROPPED_IDS[name]
    assert stage(spark, odd.filter("doc_id < -1"), folder).collect() == []
