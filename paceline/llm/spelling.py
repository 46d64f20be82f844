"""Group spelling variants by finding words at edit distance 1 with finite-state composition.

An acceptor for a full crawl's vocabulary is too large for one task, so the composition is partitioned by initial
state. A *partition* covers the pairs whose shorter word has a given ``length`` and whose first difference falls in the
span from ``low`` up to ``high``. Such words share the prefix and suffix around that span, so those form the partition
key, and the partition's initial states accept the span itself. Oversized partitions are split in half until they fit;
each pair belongs to exactly one partition.

Each task builds one minimised acceptor for many partitions, composes it with the one-edit transducer and itself
(:mod:`paceline.llm.automata`), and pre-aggregates each word's neighbors before the next shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    is_valid_utf8,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from paceline.llm.automata import find_one_edit_pairs
from paceline.llm.rows import unpack_documents
from paceline.operators.skew import lookup_join, lookup_join_with_counts
from paceline.session import materialise, materialise_and_clean_up

# Body of a regex character class that matches ASCII letters and U+00C0 to U+00FF.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 5

_END_MARKER = "\0"
# Composition takes one step per character, so very long words are reduced to the span in which they differ.
_MAX_SPAN_LENGTH = 1024

_NEIGHBORS_SCHEMA = "word string, n_near long, best string, best_n long"
_UPPERCASE_TABLE = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def _extract_letter_runs(text: Column | str, letters: str, min_length: int) -> Column:
    return regexp_extract_all(text, lit(f"[{letters}]{{{min_length},}}"), 0)


def _normalize_word(token: Column) -> Column:
    lowercased = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    return when(lower(token) == token, token).otherwise(lowercased).alias("word")


def extract_word_occurrences(
    documents: DataFrame, letters: str = LATIN_LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Texts are not truncated, and null texts yield no words. Null ids and duplicate rows are processed like any other.
    """
    tokens_df = documents.select(
        "doc_id",
        explode(_extract_letter_runs("text", letters, min_length)).alias("run"),
    )
    return tokens_df.select("doc_id", _normalize_word(col("run")))


def _with_partition_key(entries_df: DataFrame) -> DataFrame:
    """Add each word's ``partition`` key and the span (``stretch``) in which words of that partition may differ."""
    terminated_word = concat("word", lit(_END_MARKER))
    low = col("low")
    extra_length = length("word") - col("length")
    shared_affixes = concat(
        left(terminated_word, low),
        substr(terminated_word, col("high") + extra_length + 1),
    )
    return entries_df.withColumns(
        {
            "partition": concat_ws(":", "length", "low", "high", shared_affixes),
            "is_longer": extra_length > 0,
            "stretch": substr(
                terminated_word, low + 1, col("high") + extra_length - low
            ),
        }
    )


def _partition_vocabulary(vocabulary_df: DataFrame, partition_words: int) -> DataFrame:
    """Assign each word to the partitions for its length and its length minus one, splitting oversized partitions."""

    def make_span(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    low = col("low")
    high = col("high")
    size = col("count")
    midpoint = shiftright(low + high, 1)
    entries_df = vocabulary_df.withColumn(
        "length", explode(array(length("word"), length("word") - 1))
    )
    entries_df = entries_df.withColumns({"low": lit(0), "high": col("length") + 1})
    completed_dfs = []
    while True:
        keyed_df = _with_partition_key(entries_df)
        sizes_df = (
            keyed_df.groupBy("partition", "low", "high")
            .count()
            .filter((high - low > 1) & (size > 1))
        )
        oversized_df = materialise(
            sizes_df.filter(
                (size > partition_words) | (high - low > _MAX_SPAN_LENGTH)
            ).drop("low", "high")
        )
        if oversized_df.isEmpty():
            return reduce(lambda acc, df: acc.unionByName(df), completed_dfs, keyed_df)
        joined_df = lookup_join_with_counts(
            keyed_df, oversized_df, "partition", "count", "left"
        )
        completed_dfs.append(joined_df.filter(size.isNull()).drop("count"))
        half_spans = inline(array(make_span(low, midpoint), make_span(midpoint, high)))
        entries_df = materialise(
            joined_df.filter(size.isNotNull()).select("word", "n", "length", half_spans)
        )


def _boundary_mask(values: pa.ChunkedArray) -> np.ndarray:
    return np.append(True, pc.not_equal(values[1:], values[:-1]).to_numpy()).astype(
        bool
    )


def _rebatch_by_partition(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of roughly ``rows`` rows without splitting a partition."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > rows:
            table = pa.Table.from_batches(buffered)
            if last_boundary := int(
                np.flatnonzero(_boundary_mask(table["partition"]))[-1]
            ):
                yield table[:last_boundary]
                buffered = table[last_boundary:].to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _iter_near_pairs(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each table of entries with the row indices of its pairs at edit distance 1."""
    for table in _rebatch_by_partition(batches, rows):
        partition_ids = np.cumsum(_boundary_mask(table["partition"]))
        table = table.filter(
            np.bincount(partition_ids)[partition_ids] > 1
        ).combine_chunks()
        if len(table):
            is_partition_start = _boundary_mask(table["partition"])
            is_set_start = is_partition_start | _boundary_mask(table["is_longer"])
            shorter_sets = np.flatnonzero(~table["is_longer"].to_numpy()[is_set_start])
            longer_sets = np.flatnonzero(~is_partition_start[is_set_start])
            set_pairs = np.stack(
                [
                    np.append(shorter_sets, longer_sets),
                    np.append(shorter_sets, longer_sets - 1),
                ],
                axis=1,
            )
            yield table, find_one_edit_pairs(
                table["stretch"].to_pylist(), is_set_start, set_pairs
            )


def _listed_pairs(
    rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, pairs in _iter_near_pairs(batches, rows):
        yield from pa.table(
            [table["word"].take(indices) for indices in pairs.T], ["word", "near"]
        ).to_batches(rows)


def _partners(rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbor count and the most frequent neighbor of each entry that has neighbors."""
    for table, pairs in _iter_near_pairs(batches, rows):
        sort_order = pc.sort_indices(
            table, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        counts = np.bincount(pairs.ravel(), minlength=len(table))
        best_ranks = np.full(len(table), len(table))
        np.minimum.at(
            best_ranks, pairs.ravel(), np.argsort(sort_order)[pairs[:, ::-1].ravel()]
        )
        matched_indices = np.flatnonzero(counts)
        best_neighbors = table.select(["word", "n"]).take(
            sort_order[best_ranks[matched_indices]]
        )
        columns = [
            table["word"].take(matched_indices),
            counts[matched_indices],
            *best_neighbors.columns,
        ]
        yield from pa.table(columns, ["word", "n_near", "best", "best_n"]).to_batches()


def _map_sorted_partitions(
    vocabulary_df: DataFrame, partition_words: int, map_func, schema: str
) -> DataFrame:
    entries_df = _partition_vocabulary(vocabulary_df, partition_words).select(
        "partition", "is_longer", "stretch", "word", "n"
    )
    sorted_df = entries_df.repartition("partition").sortWithinPartitions(
        "partition", "is_longer", "stretch"
    )
    return sorted_df.mapInArrow(partial(map_func, max(partition_words, 1000)), schema)


def _count_words(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    word = col("word")
    counts_df = occurrences.groupBy("word").agg(
        count("*").alias("n"), F.min(length(word)).alias("length")
    )
    meets_thresholds = (col("n") >= min_count) & (col("length") >= max(min_length, 1))
    return materialise(
        counts_df.filter(
            when(meets_thresholds, is_valid_utf8(word) & ~word.contains(_END_MARKER))
        ).drop("length")
    )


def find_near_pairs(words: DataFrame, partition_words: int = 20_000) -> DataFrame:
    """Return one ``(word, near)`` row for each pair of distinct ``word`` values at edit distance 1.

    Values that are null, empty, invalid UTF-8 or contain U+0000 are ignored.
    """
    return materialise_and_clean_up(
        words.sparkSession,
        lambda: _map_sorted_partitions(
            _count_words(words, 1, 1),
            partition_words,
            _listed_pairs,
            "word string, near string",
        ),
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word with a ``form``. Pointer jumping doubles the hops on each iteration."""
    pending_df = forms_df.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    resolved_dfs = []
    while True:
        pointers_df = reduce(
            lambda acc, df: acc.union(df), resolved_dfs, pending_df
        ).toDF("root", "further")
        joined_df = materialise(lookup_join(pending_df, pointers_df, "root", "left"))
        resolved_dfs.append(
            joined_df.filter(col("further").isNull()).select("word", "root")
        )
        pending_df = joined_df.filter(col("further").isNotNull()).select(
            "word", col("further").alias("root")
        )
        if pending_df.isEmpty():
            return reduce(lambda acc, df: acc.union(df), resolved_dfs)


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 3,
    min_ratio: float = 2,
    partition_words: int = 20_000,
) -> DataFrame:
    """Return one row per ``word`` of at least ``min_length`` code points that occurs ``n >= min_count`` times.

    ``n_near`` counts the word's neighbors: words that differ by one inserted, deleted or substituted code point.
    ``form`` is the most frequent neighbor, with ties broken by code-point order, provided its count ``form_n`` is at
    least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of forms.
    ``partition_words`` limits how many words a task composes at a time and does not affect the result.

    Each input row counts as one occurrence, and there is no maximum word length. Values that are null, empty, invalid
    UTF-8 or contain U+0000 are ignored, as are other columns. Empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle.")
    spark = occurrences.sparkSession

    def compute_forms() -> DataFrame:
        vocabulary_df = _count_words(occurrences, min_length, min_count)
        neighbors_df = _map_sorted_partitions(
            vocabulary_df, partition_words, _partners, _NEIGHBORS_SCHEMA
        )
        candidate = when(
            col("best").isNotNull(),
            struct((-col("best_n")).alias("rarity"), "best", "best_n"),
        )
        words_df = (
            vocabulary_df.unionByName(neighbors_df, allowMissingColumns=True)
            .groupBy("word")
            .agg(
                F.max("n").alias("n"),
                coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
                F.min(candidate).alias("choice"),
            )
        )
        form = when(col("choice.best_n") >= min_ratio * col("n"), col("choice"))
        return words_df.select(
            "word",
            form["best"].alias("form"),
            "n",
            "n_near",
            form["best_n"].alias("form_n"),
        )

    forms_df = materialise_and_clean_up(spark, compute_forms)
    with_roots_df = forms_df.join(
        materialise_and_clean_up(spark, lambda: _resolve_roots(forms_df)),
        "word",
        "left",
    )
    return with_roots_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _match_case(original: str, replacement: str) -> str:
    num_uppercase = (
        len(replacement) if original.isupper() else int(original[0].isupper())
    )
    return (
        replacement[:num_uppercase].translate(_UPPERCASE_TABLE)
        + replacement[num_uppercase:]
    )


def _apply_corrections(
    body: bytes, corrections: list[dict[str, str]], letters: str
) -> dict:
    replacements = {
        entry["run"]: _match_case(entry["run"], entry["root"]) for entry in corrections
    }
    tokens = re.split(f"([{letters}]+)", body.decode(errors="surrogateescape"))
    text = "".join(replacements.get(token, token) for token in tokens)
    return {
        "body": text.encode(errors="surrogateescape"),
        "n": sum(token in replacements for token in tokens),
    }


def correct_spelling(
    documents: DataFrame, variants: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace each ``word`` of ``variants`` with its ``root`` in ``documents``, counting replacements in ``n_respelt``.

    A rare word is not always a misspelling of a more frequent neighbor, so pass only trusted rows from
    :func:`group_variants`, such as those produced with a high ``min_ratio``. If a word has several roots, the first in
    code-point order is used; null roots are ignored. Initial capitals and all-caps are preserved for A-Z.

    Texts are not truncated, and all other bytes are preserved, including invalid UTF-8. Null and empty texts are
    unchanged. Each input row produces exactly one output row regardless of its id, and empty input produces empty
    output. Other columns pass through, but an existing ``n_respelt`` column is overwritten.
    """

    @arrow_udf("struct<body: binary, n: long>")
    def apply_corrections_udf(bodies: pa.Array, corrections: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), corrections.to_pylist())
        results = [
            row_corrections and _apply_corrections(body, row_corrections, letters)
            for body, row_corrections in pairs
        ]
        return pa.array(results, pa.struct({"body": pa.binary(), "n": pa.int64()}))

    # Hash collisions are harmless: corrections are valid for any text, so colliding texts only get unused extras.
    packed_df = documents.select(
        xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    text = col("row.text")
    has_corrections = col("corrections").isNotNull()

    def build_corrections_by_text() -> DataFrame:
        roots_df = materialise(
            variants.groupBy("word")
            .agg(F.min("root").alias("root"))
            .filter("word <> root")
        )
        min_length = roots_df.agg(F.min(length("word"))).first()[0] or 1
        tokens_df = packed_df.select(
            "text_hash",
            explode(
                array_distinct(_extract_letter_runs(text, letters, min_length))
            ).alias("run"),
        )
        matched_df = lookup_join(
            tokens_df.select("*", _normalize_word(col("run"))), roots_df, "word"
        )
        return matched_df.groupBy("text_hash").agg(
            collect_set(struct("run", "root")).alias("corrections")
        )

    joined_df = lookup_join(
        packed_df,
        materialise_and_clean_up(documents.sparkSession, build_corrections_by_text),
        "text_hash",
        "left",
    )
    joined_df = joined_df.withColumn(
        "result",
        apply_corrections_udf(
            when(has_corrections, text.cast("binary")), "corrections"
        ),
    )
    corrected_text = when(has_corrections, col("result.body").cast("string")).otherwise(
        text
    )
    return unpack_documents(
        joined_df,
        {
            "text": corrected_text,
            "n_respelt": when(has_corrections, col("result.n")).otherwise(0),
        },
    )
