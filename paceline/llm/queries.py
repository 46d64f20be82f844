"""Queries that run each operator on a folder of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    monotonically_increasing_id,
    sha2,
    size,
    substring,
)

from paceline.filesystem import HadoopPath
from paceline.llm import (
    decontamination,
    language_id,
    mixing,
    pseudo_likelihood,
    quality,
    simhash,
    toxicity,
    warc,
)
from paceline.llm.batches import limit_arrow_batch_size
from paceline.llm.embedding_dedup import cluster_embeddings
from paceline.llm.extraction import MAX_TRAINING_PAGES, extract_text, train_extractor
from paceline.llm.layouts import generate_labelled_pages
from paceline.llm.lexical_search import build_index, read_index, search
from paceline.llm.repeated_spans import find_repeated_spans
from paceline.llm.rows import to_utf8_bytes
from paceline.operators.skew import repartition_if_small
from paceline.session import materialise, new_scratch_path
from paceline.sources.tables import Tables, read_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

# Sources are weighted 5, 2, 1, 5, ... in name order, and the target mix is 1.5 times the corpus size.
MIX_PARAMS = {
    "weigh": mixing.round_robin_weights([5, 2, 1]),
    "share": 1.5,
    "max_rate": 2.0,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning ``documents`` and ``pages`` across cores if too small for Spark to split."""
    limit_arrow_batch_size(spark)
    df = read_parquet(spark, Tables(spark, folder).location(name), TABLE_SCHEMAS[name])
    return (
        repartition_if_small(df, df.columns[0])
        if name in ("documents", "pages")
        else df
    )


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given holdout fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page using a model trained on labelled layouts."""
    model = train_extractor(generate_labelled_pages(spark, MAX_TRAINING_PAGES))
    extracted_df = extract_text(read_table(spark, folder, "pages"), model)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    )
    return groups_df.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus and report per-document statistics."""
    spans_df = find_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    return spans_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and return the readable records.

    Any corruption is logged to a ``gaps`` table next to the archives.
    """
    scratch_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), f"{scratch_path}/archives")
    HadoopPath(spark, f"{scratch_path}/archives").remove_at_exit()

    def parse_page_id(record_id_col: str) -> Column:
        return substring(record_id_col, len(warc.RECORD_ID_PREFIX) + 1, 20).try_cast(
            "long"
        )

    return warc.salvage_archives(
        spark, f"{scratch_path}/archives", f"{scratch_path}/gaps", with_payloads=False
    ).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents containing a verbatim or edited benchmark item, along with the item and matching passage."""
    return decontamination.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language identification model on 80% of the documents and predict the language of every document."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", is_in_fold(5, 0)
    )
    model = language_id.train_language_model(documents.filter(~col("held_out")))
    predictions_df = language_id.identify_languages(documents, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", size("mixture").alias("n_languages")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the sources to their target weights and report the number of words sampled from each document."""
    sizes_df = read_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    sizes_df = materialise(sizes_df.withColumn("place", monotonically_increasing_id()))
    plan_df = mixing.plan_mix(sizes_df, size=col("size"), **MIX_PARAMS)
    sampled_sizes_df = (
        mixing.explode_copies(plan_df)
        .groupBy("place")
        .agg(F.sum("size").alias("taken"))
    )
    report_df = plan_df.join(sampled_sizes_df, "place", "left").fillna(0, "taken")
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a lexicon from 75% of the labels and score every document for toxicity."""
    documents = read_table(spark, folder, "documents")
    is_held_out = is_in_fold(4, 2)
    lexicon = toxicity.learn_lexicon(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the base quality rules and the reference distributions for its language."""
    return quality.build_quality_report(read_table(spark, folder, "documents"))


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a masked language model on all documents and score each by its pseudo-likelihood."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudo_likelihood.score_documents(
        documents, pseudo_likelihood.train_masked_model(documents)
    ).drop("text")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and keep one representative per cluster."""
    limit_arrow_batch_size(spark)
    return cluster_embeddings(
        spark.read.parquet(Tables(spark, folder).location("embeddings")), threshold=0.9
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents and return the top 10 matches for each benchmark item."""
    index_path = new_scratch_path(spark, "index")
    build_index(read_table(spark, folder, "documents"), index_path)
    HadoopPath(spark, index_path).remove_at_exit()
    return search(
        read_index(spark, index_path), read_table(spark, folder, "benchmark"), count=10
    )
