"""Build a training mix from raw documents: language filtering, two deduplication passes, decontamination and mixing.

Every stage takes a session, the previous stage's output, and the directory of the corpus tables. All stages except
the last preserve the input columns. Handling of nulls, duplicate rows and extra columns is defined by each stage's
operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from paceline.llm import decontamination, language_id, mixing, repeated_spans, simhash
from paceline.llm.batches import limit_arrow_batch_size
from paceline.llm.queries import MIX_PARAMS, read_table
from paceline.session import materialise_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, using a model trained on those with a ``lang`` label.

    If no document is labelled, all documents that contain letters are kept.
    """
    limit_arrow_batch_size(spark)
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash fingerprints linked by Hamming distance <= 4."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes, and drop documents that end up empty."""
    limit_arrow_batch_size(spark)
    deduped_df = repeated_spans.remove_repeated_spans(docs, min_bytes=200)
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, numbering each document's copies in ``copy``."""
    return mixing.mix_sources(docs, **MIX_PARAMS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_spans),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is materialised in the shared directory and deleted once the next stage has consumed it.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialise_and_clean_up(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
