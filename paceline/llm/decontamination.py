"""Detect training documents that contain a benchmark item, even in edited form.

Rare word n-grams of the items serve as *seeds*. Joining on them pairs passages with items, and word-level
Smith-Waterman alignment then scores each pair. The corpus is never shuffled: the join uses seed hashes, and only the
texts of confirmed candidate pairs move on to alignment.

An n-gram is rare if it is unlikely to occur by chance, given the corpus's unigram frequencies. The n-gram's own
frequency is not a useful signal: an item that has leaked a million times has only frequent n-grams. The number of
items containing it does not matter either. Seeds of a passage shared by several items are joined to the corpus once,
and the matched positions are then fanned out to each item, whose other words may extend the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from paceline.llm.batches import (
    decode_texts,
    per_text,
    sum_partition_vectors,
    iter_text_chunks,
)
from paceline.llm.bloom import BloomFilter
from paceline.llm.rows import KEY_COLUMNS, keyed, unpack_documents, to_utf8_bytes
from paceline.llm.words import (
    TokenizedTexts,
    normalize_alphanumeric,
    rolling_hashes,
    mix_hash,
)
from paceline.operators.skew import lookup_join
from paceline.session import materialise, materialise_and_clean_up

MATCH, MISMATCH, GAP = 2, -1, -1

# Word frequencies are sent to tasks as a fixed-size table, bucketed by word hash.
_FREQUENCY_BITS = 16

_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("item", pa.int64()),
            ("score", pa.float64()),
            ("points", pa.int64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)


@dataclass(frozen=True)
class Rules:
    """Thresholds for selecting seeds and for classifying an alignment as a leak.

    The seed at each offset of an item is the shortest n-gram starting there with at least ``seed_words`` words and a
    probability of at most ``max_chance``, capped at ``min_words`` words. A document is aligned with an item if the
    matched seeds cover words with a joint probability of at most ``max_joint_chance``, or cover ``min_words`` words.
    A verbatim leak is therefore never missed, however common its words are.

    An alignment is a leak if it scores ``min_share`` of a verbatim copy and at least as much as ``min_words`` matching
    words. The score of ``enough_words`` matching words suffices for any item. An item shorter than ``min_words`` must
    match in full.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    max_joint_chance: float = 1e-11
    min_share: float = 0.4
    min_words: int = 8
    enough_words: int = 12

    def points_needed(self, item_length: int) -> float:
        return MATCH * min(
            max(self.min_share * item_length, self.min_words),
            self.enough_words,
            item_length,
        )


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the raw score of the best local alignment and its end positions in the item and the passage."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH),
            np.maximum(row[1:] + GAP, 0),
        )
        # With a linear gap penalty, the best gap ending in each cell is a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Locally align two word sequences and return the best raw score and its passage word span ``[start, end)``."""
    raw_score, item_end, passage_end = _find_best_alignment_end(item, passage)
    return (
        raw_score,
        passage_end
        - _find_best_alignment_end(item[:item_end][::-1], passage[:passage_end][::-1])[
            2
        ],
        passage_end,
    )


def _candidate_passages(diagonals: list[int], item_length: int) -> Iterator[slice]:
    """Yield the word windows that could contain an item starting at one of ``diagonals``.

    The padding is bounded because gap penalties would cancel the entire score of a longer alignment.
    """
    padding = item_length * MATCH // -GAP
    starts = np.sort(diagonals)
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > item_length + 2 * padding) + 1
    ):
        yield slice(
            max(int(cluster[0]) - padding, 0), int(cluster[-1]) + item_length + padding
        )


def _leaks_in(text: str, candidates: list[dict], rules: Rules) -> list[tuple]:
    tokens = TokenizedTexts.of([text], normalize_alphanumeric)
    hashes, leaks = tokens.hashes().view(np.int64), []
    for candidate in candidates:
        item = np.array(candidate["words"])
        min_raw_score = rules.points_needed(len(item))
        best = (0, 0, 0)
        for window in _candidate_passages(candidate["diagonals"], len(item)):
            if MATCH * np.isin(item, hashes[window]).sum() >= min_raw_score:
                raw_score, start, end = smith_waterman(item, hashes[window])
                best = max(
                    best,
                    (raw_score, window.start + start, window.start + end),
                    key=lambda alignment: alignment[0],
                )
        if best[0] >= min_raw_score:
            char_span = (
                int(tokens.starts[best[1]]) - 1,
                int(tokens.ends[best[2] - 1]) - 1,
            )
            leaks.append(
                (candidate["item"], best[0] / (MATCH * len(item)), best[0], *char_span)
            )
    return sorted(leaks, key=lambda leak: (-leak[1], leak[0]))


def _frequency_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.intp)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(1 << _FREQUENCY_BITS, np.int64)
    for texts in iter_text_chunks(batches):
        counts += np.bincount(
            _frequency_buckets(
                TokenizedTexts.of(texts, normalize_alphanumeric).hashes()
            ),
            minlength=len(counts),
        )
    return counts


def _extend_ngram_hashes(
    ngram_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    return mix_hash(mix_hash(ngram_hashes) + next_word_hashes)


def _seeds_of(
    hashes: np.ndarray, surprisals: np.ndarray, rules: Rules
) -> tuple[list[tuple], np.ndarray]:
    """Return an item's seeds as ``(hash, offset, length)`` tuples, along with its Bloom filter keys.

    The keys are the hashes of the seeds and their prefixes, plus the bitwise complement of each complete seed's hash.
    """
    cumulative_surprisal = np.cumsum(np.append(0, surprisals))
    max_length = max(min(rules.min_words, len(hashes)), rules.seed_words)
    ngram_hashes, seeds, keys = rolling_hashes(hashes, rules.seed_words), [], []
    offsets = np.arange(len(ngram_hashes))
    for length in range(rules.seed_words, max_length + 1):
        is_seed = (
            np.exp(
                cumulative_surprisal[offsets] - cumulative_surprisal[offsets + length]
            )
            <= rules.max_chance
        ) | (length == max_length)
        seeds += [
            (*seed, length)
            for seed in zip(
                ngram_hashes[is_seed].view(np.int64).tolist(), offsets[is_seed].tolist()
            )
        ]
        keys += [ngram_hashes, ~ngram_hashes[is_seed]]
        should_extend = ~is_seed & (offsets + length < len(hashes))
        offsets = offsets[should_extend]
        ngram_hashes = _extend_ngram_hashes(
            ngram_hashes[should_extend], hashes[offsets + length]
        )
    return seeds, np.concatenate(keys).view(np.int64)


def _analyze_items(
    items_df: DataFrame, word_counts: np.ndarray, rules: Rules
) -> DataFrame:
    """Return each distinct ``item`` with its ``words``, ``surprises`` (surprisal in nats), ``seeds`` and ``keys``."""
    surprisal_by_bucket = np.log(
        (word_counts.sum() + len(word_counts)) / (word_counts + 1)
    )

    def analyze_texts(texts: list[str]) -> Iterator[tuple]:
        for text in texts:
            hashes = TokenizedTexts.of([text], normalize_alphanumeric).hashes()
            surprisals = surprisal_by_bucket[_frequency_buckets(hashes)]
            yield hashes.view(np.int64), surprisals, *_seeds_of(
                hashes, surprisals, rules
            )

    seeds_ddl = "seeds array<struct<seed: long, offset: long, length: int>>"
    analysis_col = per_text(
        "text",
        analyze_texts,
        f"words array<long>, surprises array<double>, {seeds_ddl}, keys array<long>",
    )
    return (
        items_df.select("item", "text")
        .distinct()
        .select("item", analysis_col.alias("found"))
        .select("item", "found.*")
    )


def _group_seeds_by_passage(seeds_df: DataFrame) -> DataFrame:
    """Return one row per ``seed``, listing the items that contain it in ``holders``.

    ``offset`` is the seed's position in the first item, and each ``shift`` is relative to that offset. Seeds with the
    same relative positions in the same items have identical ``holders``, and ``passage`` is the hash of that array.
    """
    sorted_occurrences = sort_array(collect_list(struct("item", "offset")))
    occurrences_df = seeds_df.groupBy("seed", "length").agg(
        sorted_occurrences.alias("places")
    )
    first_offset = col("places")[0]["offset"]

    def to_relative_offset(occurrence: Column) -> Column:
        return struct(
            occurrence["item"].alias("item"),
            (occurrence["offset"] - first_offset).alias("shift"),
        )

    grouped_df = occurrences_df.select(
        "seed",
        "length",
        first_offset.alias("offset"),
        transform("places", to_relative_offset).alias("holders"),
    )
    return grouped_df.withColumn("passage", xxhash64("holders"))


def _possible_seeds(
    texts: list[str], keys: BloomFilter, seed_words: int
) -> list[list[tuple[int, int]]]:
    """For each text, return the hash and word position of every n-gram that the Bloom filter matches as a seed.

    An n-gram is extended only while it may be the prefix of a seed.
    """
    tokens = TokenizedTexts.of(texts, normalize_alphanumeric)
    hits = [[] for _ in texts]
    hashes, length = tokens.hashes(), seed_words
    ngram_hashes = rolling_hashes(hashes, length)
    starts = keys.passing(ngram_hashes)
    ngram_hashes = ngram_hashes[starts]
    while len(starts):
        text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
        remaining_words = tokens.bounds[text_indices + 1] - starts
        seed_indices = keys.passing(~ngram_hashes)
        seed_indices = seed_indices[remaining_words[seed_indices] >= length]
        positions = (starts - tokens.bounds[text_indices])[seed_indices]
        for text_index, *hit in zip(
            text_indices[seed_indices].tolist(),
            ngram_hashes[seed_indices].view(np.int64).tolist(),
            positions.tolist(),
        ):
            hits[text_index].append(tuple(hit))
        starts = starts[remaining_words > length]
        ngram_hashes = ngram_hashes[remaining_words > length]
        ngram_hashes = _extend_ngram_hashes(ngram_hashes, hashes[starts + length])
        length = length + 1
        prefix_indices = keys.passing(ngram_hashes)
        starts = starts[prefix_indices]
        ngram_hashes = ngram_hashes[prefix_indices]
    return hits


def _find_candidates(
    documents_df: DataFrame, items_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return ``(*KEY_COLUMNS, candidates)``: the items to align each document with, and at which positions."""
    word_counts = sum_partition_vectors(
        documents_df.select(to_utf8_bytes("text").alias("body")),
        _word_counts,
        1 << _FREQUENCY_BITS,
    )
    analyzed_df = materialise(_analyze_items(items_df, word_counts, rules))
    seeds_df = materialise(
        _group_seeds_by_passage(analyzed_df.select("item", inline("seeds")))
    )
    seed_filter = BloomFilter.of(analyzed_df.select(explode("keys")))
    find_seed_hits = partial(
        _possible_seeds, keys=seed_filter, seed_words=rules.seed_words
    )
    hits_col = per_text(
        "row.text", find_seed_hits, "array<struct<seed: long, position: long>>"
    ).alias("hits")
    hits_df = materialise(
        keyed(documents_df)
        .select(*KEY_COLUMNS, hits_col)
        .select(*KEY_COLUMNS, inline("hits"))
    )

    # A diagonal is the word position at which the item would start if the seed were part of a verbatim copy.
    offset, shift = col("offset"), col("shift")
    passage_hits_df = (
        lookup_join(hits_df, seeds_df.drop("holders"), "seed")
        .groupBy(*KEY_COLUMNS, "passage")
        .agg(
            collect_set(col("position") - offset).alias("diagonals"),
            array_distinct(
                flatten(collect_set(sequence(offset, offset + col("length") - 1)))
            ).alias("covered"),
        )
    )
    passage_items_df = seeds_df.dropDuplicates(["passage"]).select(
        "passage", inline("holders")
    )
    item_hits_df = lookup_join(
        materialise(passage_hits_df), materialise(passage_items_df), "passage"
    )
    shifted_cols = {
        "diagonals": transform("diagonals", lambda diagonal: diagonal - shift),
        "covered": transform("covered", lambda position: position + shift),
    }
    agg_exprs = [
        array_distinct(flatten(collect_list(positions))).alias(name)
        for name, positions in shifted_cols.items()
    ]
    per_item_df = item_hits_df.groupBy(*KEY_COLUMNS, "item").agg(*agg_exprs)
    pairs_df = lookup_join(
        per_item_df,
        analyzed_df.select("item", "words", "surprises"),
        "item",
        profile=item_hits_df,
    )
    total_surprisal = aggregate(
        "covered",
        lit(0.0),
        lambda acc, position: acc + get("surprises", position.cast("int")),
    )
    has_min_coverage = size("covered") >= least(size("words"), lit(rules.min_words))
    confirmed_df = pairs_df.filter(
        has_min_coverage | (exp(-total_surprisal) <= rules.max_joint_chance)
    )
    return confirmed_df.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("item", "words", "diagonals")).alias("candidates")
    )


def _find_document_leaks(
    documents_df: DataFrame, items_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return ``(*KEY_COLUMNS, doc_id, leaks)`` for the documents with at least one leak."""
    candidates_df = materialise_and_clean_up(
        documents_df.sparkSession,
        lambda: _find_candidates(documents_df, items_df, rules),
    )
    candidate_filter = BloomFilter.of(candidates_df.select("text_hash"))

    @arrow_udf("boolean")
    def might_be_candidate(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(
                candidate_filter.passing(hashes.to_numpy()), minlength=len(hashes)
            )
            > 0
        )

    texts_df = keyed(documents_df).select(*KEY_COLUMNS, "row.doc_id", "row.text")
    prefiltered_df = texts_df.filter(
        might_be_candidate.asNondeterministic()("text_hash")
    )

    @arrow_udf(
        "array<struct<item: long, score: double, points: long, start: long, end: long>>"
    )
    def align_candidates(
        encoded_texts: pa.Array, candidate_lists: pa.Array
    ) -> pa.Array:
        return pa.array(
            [
                _leaks_in(text, candidates.as_py(), rules)
                for text, candidates in zip(
                    decode_texts(encoded_texts), candidate_lists
                )
            ],
            _MATCHES_TYPE,
        )

    leaks_col = align_candidates.asNondeterministic()(
        to_utf8_bytes("text"), "candidates"
    ).alias("leaks")
    return (
        prefiltered_df.join(candidates_df, KEY_COLUMNS)
        .select(*KEY_COLUMNS, "doc_id", leaks_col)
        .filter(size("leaks") > 0)
    )


def _add_item_hash(benchmark_df: DataFrame) -> DataFrame:
    """Key each item by the hash of its text, so that duplicate items are aligned only once."""
    return benchmark_df.select("item_id", "text", xxhash64("text").alias("item"))


def find_leaks(
    documents_df: DataFrame, benchmark_df: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return one row per document and ``benchmark_df`` item ``(item_id, text)`` that has leaked into it.

    ``points`` is the raw alignment score, and ``score`` is that value as a fraction of a verbatim copy's.
    ``[start, end)`` is the aligned passage in code points; ties go to the first passage. Matching ignores case and
    punctuation.

    Null and empty texts never match, nor do items with fewer words than a seed. Null ids are preserved, duplicate
    documents produce duplicate rows, and duplicate items count once. Texts are never truncated.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    items_df = _add_item_hash(benchmark_df)
    leaks_df = materialise_and_clean_up(
        documents_df.sparkSession,
        lambda: _find_document_leaks(documents_df, items_df, rules),
    ).select("doc_id", inline("leaks"))
    leaks_with_ids_df = lookup_join(
        leaks_df, materialise(items_df.select("item", "item_id").distinct()), "item"
    )
    return leaks_with_ids_df.select(
        "doc_id", "item_id", "score", "points", "start", "end"
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return the rows of ``documents_df``, unchanged, for which :func:`find_leaks` reports no leak."""
    contaminated_keys_df = materialise_and_clean_up(
        documents_df.sparkSession,
        lambda: _find_document_leaks(
            documents_df, _add_item_hash(benchmark_df), rules
        ).select(*KEY_COLUMNS),
    )
    return unpack_documents(
        keyed(documents_df).join(contaminated_keys_df, KEY_COLUMNS, "left_anti")
    )
