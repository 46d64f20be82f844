"""Quality filtering based on per-language character and word distributions, using only built-in Spark functions.

Each document's character-class and common-word histograms are compared with the reference histograms for its language
by Jensen-Shannon distance. Short texts can be far from any reference by chance, so each comparison requires a minimum
length and adjusts its threshold for the sampling noise at the document's length.

Higher-order array functions re-evaluate the expressions in their lambdas for every element, so each step below
computes its intermediate arrays in a separate projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    percentile_approx,
    pmod,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from paceline.llm.rows import unpack_documents
from paceline.operators.skew import lookup_join
from paceline.session import materialise, materialise_and_clean_up

WHITESPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

# The histogram has three more bins: lowercase or caseless letters, whitespace, and all other characters.
_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\x22()\-‐-‟、。", "!?", SYMBOLS)
_NUM_BINS = len(_CHAR_CLASSES) + 3
_WINDOW_WORDS = 5
_SHORT_WORD_BYTES, _POOLS = 6, 4096
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "characters",
    "classes",
    "word_distance",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distances, before adjusting for sampling noise, and the minimum text lengths at which they apply.

    A language gets a reference only if it has at least ``min_reference_words`` words in the corpus.
    """

    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    min_characters: int = 50
    min_words: int = 50
    common_words: int = 12
    min_reference_words: int = 2000


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two arrays of probabilities."""

    def kl_term(prob: Column, mean: Column) -> Column:
        return when(prob > 0, prob * log2(prob / mean)).otherwise(0.0)

    terms = zip_with(
        distribution,
        reference,
        lambda p, q: kl_term(p, (p + q) / 2) + kl_term(q, (p + q) / 2),
    )
    return sqrt(greatest(_array_sum(terms) / 2, lit(0.0)))


def _split_on_whitespace(text: Column) -> Column:
    """Split on each whitespace character. Splitting on a literal character is much faster than on a regex."""
    has_other_whitespace = reduce(or_, [text.contains(char) for char in "\t\v\f\r"])
    normalized = when(has_other_whitespace, regexp_replace(text, r"[\x09-\x0D]", " "))
    return split(normalized.otherwise(array_join(split(text, "\n"), " ")), " ")


def _with_words(df: DataFrame) -> DataFrame:
    df = df.withColumn("text", coalesce("text", lit("")))
    return df.withColumn("pieces", _split_on_whitespace(col("text"))).withColumn(
        "words", array_remove("pieces", "")
    )


def _count(char_class: str, text: Column) -> Column:
    return (length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))).cast(
        "long"
    )


def _with_char_class_counts(df: DataFrame) -> DataFrame:
    """Add character counts: ``characters`` (total), ``word_chars`` (non-whitespace) and ``classes`` (per class).

    A cheap regex strips the most common characters first, so the expensive patterns only scan the remainder.
    """
    remainder = regexp_replace(
        regexp_replace("text", "[a-z ]+", ""), r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
    )
    df = df.withColumns({"unusual": remainder, "characters": length("text")})
    df = df.withColumn(
        "counted",
        array(
            *[
                _count(char_class, col("unusual"))
                for char_class in (*_CHAR_CLASSES, WHITESPACE)
            ]
        ),
    )
    *class_counts, n_other_whitespace = [
        col("counted")[i] for i in range(len(_CHAR_CLASSES) + 1)
    ]
    n_whitespace = size("pieces").cast("long") - 1
    n_lowercase = (
        col("characters") - (n_whitespace - n_other_whitespace) - length("unusual")
    )
    histogram = array(
        *class_counts,
        n_lowercase,
        n_whitespace,
        length("unusual") - sum(class_counts) - n_other_whitespace,
    )
    return df.withColumns(
        {"word_chars": col("characters") - n_whitespace, "classes": histogram}
    )


def _normalize_counts(counts: Column, total: Column) -> Column:
    return transform(counts, lambda count: try_divide(count, total))


def _most_common_words(tokenized_df: DataFrame, top_k: int) -> DataFrame:
    """Return the total word count (``words``) and the ``top_k`` words with their counts (``common``) per ``lang``.

    Long words are nearly all rare but make up most of the vocabulary, so they are first counted in hash buckets. A
    bucket's count is an upper bound for its words, so they are counted individually only if a bucket is in the top k.
    """
    words_df = tokenized_df.filter(col("lang").isNotNull()).select(
        "lang", explode("words").alias("word")
    )

    def compute_top_words(is_bucketed: Column) -> DataFrame:
        bucket = when(is_bucketed, pmod(F.hash("word"), _POOLS)).alias("pool")
        counts_df = materialise(
            words_df.groupBy(
                "lang", when(~is_bucketed, col("word")).alias("word"), bucket
            ).count()
        )
        # Spark applies the rank limit within each task before shuffling by language.
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), asc_nulls_first("word"))
        )
        top_by_lang = (
            counts_df.withColumn("rank", rank)
            .filter(col("rank") <= top_k)
            .groupBy("lang")
        )
        common_df = top_by_lang.agg(
            sort_array(collect_list(struct("rank", "word", "count"))).alias("common")
        )
        return materialise(
            common_df.join(
                counts_df.groupBy("lang").agg(F.sum("count").alias("words")), "lang"
            )
        )

    top_words_df = compute_top_words(
        is_bucketed=octet_length("word") > _SHORT_WORD_BYTES
    )
    has_bucket = exists("common", lambda entry: entry["word"].isNull())
    return (
        top_words_df
        if top_words_df.filter(has_bucket).isEmpty()
        else compute_top_words(is_bucketed=lit(False))
    )


def _build_word_references(
    documents: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    top_words_df = _most_common_words(
        _with_words(documents.select("lang", "text")), thresholds.common_words
    )
    return top_words_df.filter(col("words") >= thresholds.min_reference_words).select(
        "lang",
        col("common.word").alias("common_words"),
        array_max(transform("common.word", lambda word: octet_length(word))).alias(
            "longest_common"
        ),
        _normalize_counts(col("common.count"), col("words")).alias("word_shares"),
    )


def _build_char_class_references(df: DataFrame) -> DataFrame:
    """Build each language's character-class distribution from medians over documents, which are robust to outliers."""
    frequencies = [
        F.round(try_divide(col("classes")[i], col("characters")), 3)
        for i in range(_NUM_BINS)
    ]
    medians = array(
        *[percentile_approx(frequency, 0.5) for frequency in frequencies]
    ).alias("medians")
    medians_df = df.filter(col("lang").isNotNull()).groupBy("lang").agg(medians)
    return medians_df.select(
        "lang",
        _normalize_counts(col("medians"), _array_sum(col("medians"))).alias(
            "class_shares"
        ),
    )


def build_language_references(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the ``common_words``, their relative frequencies and the character-class distribution per ``lang``."""
    class_refs_df = _build_char_class_references(
        _with_char_class_counts(_with_words(documents.select("lang", "text")))
    )
    return _build_word_references(documents, thresholds).join(class_refs_df, "lang")


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. The n-grams are sorted to locate duplicates only if the text has any."""
    n_ngrams = greatest(size("words") - (_WINDOW_WORDS - 1), lit(0))
    ngram_hashes = transform(
        F.slice("words", 1, n_ngrams),
        lambda word, i: xxhash64(
            word, *[col("words")[i + offset] for offset in range(1, _WINDOW_WORDS)]
        ),
    )
    df = df.withColumn("windows", ngram_hashes)
    indexed_ngrams = transform(
        "windows", lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("at"))
    )
    has_repeats = size(array_distinct("windows")) < size("windows")
    df = df.withColumn("ordered", when(has_repeats, sort_array(indexed_ngrams)))

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["hash"].isin(
            get("ordered", i - 1)["hash"], get("ordered", i + 1)["hash"]
        )

    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get("starts", i - 1), lit(_WINDOW_WORDS))

    df = df.withColumn("starts", sort_array(F.filter("ordered", is_duplicate)["at"]))
    newly_covered = transform("starts", count_newly_covered)
    n_covered = aggregate(newly_covered, lit(0).cast("long"), lambda acc, x: acc + x)
    return df.withColumn("n_repeat_words", coalesce(n_covered, lit(0).cast("long")))


def _with_word_distance(df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    def append_other_bin(frequencies: Column) -> Column:
        return array_append(
            frequencies, greatest(1 - _array_sum(frequencies), lit(0.0))
        )

    def is_common(word: Column) -> Column:
        return (octet_length(word) <= col("longest_common")) & array_contains(
            "common_words", word
        )

    df = df.withColumn("common", F.filter("words", is_common))
    counts = transform(
        "common_words", lambda word: size("common") - size(array_remove("common", word))
    )
    df = df.withColumn("own_shares", _normalize_counts(counts, size("words")))
    distance = jensen_shannon_distance(
        append_other_bin(col("own_shares")), append_other_bin(col("word_shares"))
    )
    is_comparable = col("word_shares").isNotNull() & (
        size("words") >= thresholds.min_words
    )
    return df.withColumn("word_distance", when(is_comparable, distance))


def _compute_text_metrics(
    documents: DataFrame,
    passthrough: Column,
    references: DataFrame,
    thresholds: QualityThresholds,
) -> DataFrame:
    """Compute all metrics that require the text: counts, the character-class histogram and the word distance."""
    df = documents.select(passthrough.alias("row"), "lang", "text")
    df = _with_char_class_counts(
        _with_words(lookup_join(df, references, "lang", "left", profile=documents))
    )
    df = df.withColumn(
        "lines",
        F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")),
    )
    return _with_word_distance(_with_repeat_word_count(df), thresholds).withColumns(
        {
            "n_words": size("words").cast("long"),
            "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
        }
    )


def _is_within_threshold(
    distance_col: str, threshold: float, num_bins: int, sample_size: Column
) -> Column:
    """Check a distance against ``threshold``, allowing for sampling noise. A null distance passes.

    A sample of size ``n`` from the reference itself has an expected squared distance of ``(num_bins - 1) / (8 n ln 2)``.
    """
    noise = try_divide(lit(3 * (num_bins - 1) / (8 * math.log(2))), sample_size)
    return coalesce(col(distance_col) <= sqrt(threshold**2 + noise), lit(True))


def _apply_quality_rules(df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    distance = jensen_shannon_distance(
        _normalize_counts(col("classes"), col("characters")), col("class_shares")
    )
    is_comparable = col("class_shares").isNotNull() & (
        col("characters") >= thresholds.min_characters
    )
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    passes_word_check = _is_within_threshold(
        "word_distance",
        thresholds.max_word_distance,
        thresholds.common_words + 1,
        col("n_words"),
    )
    passes_char_check = _is_within_threshold(
        "character_distance",
        thresholds.max_character_distance,
        _NUM_BINS,
        col("characters"),
    )
    return unpack_documents(
        df.withColumn("character_distance", when(is_comparable, distance)),
        {
            "n_words": col("n_words"),
            "word_chars": col("word_chars"),
            "n_symbols": col("classes")[_CHAR_CLASSES.index(SYMBOLS)],
            "n_dup_lines": col("n_dup_lines"),
            "n_repeat_words": col("n_repeat_words"),
            "base_failed": base_failed,
            "kept": ~base_failed & passes_word_check & passes_char_check,
            "character_distance": col("character_distance"),
            "word_distance": col("word_distance"),
        },
    )


def assess_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Add text counts, character and word distances, and the ``base_failed`` and ``kept`` flags to ``documents``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram). A text fails the base rules if it has
    fewer than ten words or more than 20% repeated words. Otherwise it is kept unless a distance exceeds its threshold.

    ``references`` is the output of :func:`build_language_references` and is built from ``documents`` by default. A
    distance is null, and passes its check, if the text is too short or its ``lang`` is null or has no reference. Null
    text is treated as empty, and text length is unlimited. Duplicate rows and extra columns are preserved, but output
    columns overwrite existing columns of the same name. Empty input produces empty output.
    """
    if references is None:
        references = materialise_and_clean_up(
            documents.sparkSession,
            lambda: build_language_references(documents, thresholds),
        )
    else:
        references = materialise(references)
    return _apply_quality_rules(
        _compute_text_metrics(documents, struct("*"), references, thresholds),
        thresholds,
    )


def build_quality_report(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``doc_id`` and the columns added by :func:`assess_quality` for each row.

    Without the text, the metrics are small enough to materialise. The character-class references are built from them,
    saving one of the three corpus scans. Null and duplicate ids are preserved, and extra columns are ignored.
    """
    word_refs_df = materialise_and_clean_up(
        documents.sparkSession, lambda: _build_word_references(documents, thresholds)
    )
    metrics_df = materialise(
        _compute_text_metrics(
            documents, struct("doc_id"), word_refs_df, thresholds
        ).select("row", "lang", *_METRIC_COLUMNS)
    )
    class_refs_df = materialise(
        _build_char_class_references(metrics_df).join(word_refs_df, "lang", "left_semi")
    )
    return _apply_quality_rules(
        lookup_join(metrics_df, class_refs_df, "lang", "left"), thresholds
    )
