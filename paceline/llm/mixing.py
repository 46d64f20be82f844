"""Mixing sources to target weights by repeating and thinning their documents. Only built-in functions are used."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from paceline.llm.rows import unpack_documents
from paceline.operators.skew import lookup_join_with_counts
from paceline.session import materialise, materialise_and_clean_up

# Adds a ``weight`` to a table that has one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# The low bits of monotonically_increasing_id count the rows of a partition, and the high bits name the partition.
_ROW_BITS = 33
_DRAW_BITS = 53


def word_count(text: Column | str = "text") -> Column:
    """The number of runs of characters other than ASCII white space. Null has none."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def weights_by_name(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightFunction:
    """Weigh sources by name. Those not named, and the null source, weigh ``others``."""
    by_name = create_map(
        *[
            lit(value)
            for name, weight in weights.items()
            for value in (name, float(weight))
        ]
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(by_name[col("source")], lit(float(others)))
    )


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Deal the weights of ``cycle`` round and round to the sources in order of code points, with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(asc_nulls_last("source")).withColumn(
            "place", monotonically_increasing_id()
        )
        ordered = materialise(ordered).withColumn(
            "part", shiftright("place", _ROW_BITS)
        )
        offsets, before = [], 0
        for part, count in sorted(ordered.groupBy("part").count().collect()):
            offsets += [lit(part).cast("long"), lit(before).cast("long")]
            before += count
        offset = create_map(*offsets)[col("part")] if offsets else lit(0)
        rank = offset + col("place").bitwiseAND((1 << _ROW_BITS) - 1)
        weight = lit([float(weight) for weight in cycle])[
            (rank % len(cycle)).cast("int")
        ]
        return ordered.select(*sources.columns, weight.alias("weight"))

    return weigh


def _allocate_targets(sources: DataFrame, share: float, max_rate: float) -> DataFrame:
    """Share out ``share`` times all sizes by weight, and pass on what exceeds a source's limit until none does."""
    limit = col("source_size") * float(max_rate)
    weight = col("weight")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full_before = 0.0, -1
    while True:
        full = limit <= weight * per_weight
        full_count, spent, open_weight = sources.agg(
            count_if(full),
            F.sum(when(full, limit).otherwise(0.0)),
            F.sum(when(~full, weight)),
        ).first()
        if full_count == full_before or not open_weight:
            return sources.withColumn("target", least(limit, weight * per_weight))
        per_weight = max(per_weight, (budget - spent) / open_weight)
        full_before = full_count


def plan_mix(
    documents: DataFrame,
    weigh: WeightFunction,
    share: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with their ``size``, their source's ``source_size`` and ``target``, and their number of ``copies``.

    The mix has ``share`` times the size of the corpus, divided by weight, but no source is taken more than
    ``max_rate`` times over. A document gets the whole part of its source's rate, target over size, and one more copy
    with the probability of the fraction. That draw is a hash of ``doc_id`` and ``seed``, so reruns agree, and so do
    repeated rows. For a null id the text is hashed, if there is one.

    Size is in words unless ``size`` is given, and null is 0. Null is a source like any other. A source of size 0 or
    weight 0 has target 0 and no copies. A text may have any length. Other columns pass through, but one with the name
    of a result is replaced. No rows give no rows.
    """
    size = coalesce(
        (word_count() if size is None else size).cast("long"), lit(0).cast("long")
    )
    identity = col("doc_id").cast("string")
    if "text" in documents.columns:
        identity = coalesce(identity, col("text"))
    draw = shiftrightunsigned(xxhash64(identity, lit(seed)), 64 - _DRAW_BITS) / float(
        1 << _DRAW_BITS
    )
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))

    def sources() -> DataFrame:
        totals = documents.groupBy("source").agg(
            F.sum(size).alias("source_size"), F.count("*").alias("documents")
        )
        weighed = materialise(weigh(materialise(totals)))
        targets = _allocate_targets(weighed, share, max_rate)
        return targets.select(
            source_key.alias("source_key"), "source_size", "target", "documents"
        )

    rows = documents.select(
        struct("*").alias("row"),
        source_key.alias("source_key"),
        size.alias("size"),
        draw.alias("draw"),
    )
    rows = lookup_join_with_counts(
        rows,
        materialise_and_clean_up(documents.sparkSession, sources),
        "source_key",
        "documents",
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    return unpack_documents(
        rows,
        {
            **{name: col(name) for name in ("size", "source_size", "target")},
            "copies": copies,
        },
    )


def explode_copies(planned: DataFrame) -> DataFrame:
    """Each row of a :func:`plan_mix` as often as its ``copies`` say, numbered from 0 in ``copy``."""
    numbers = explode(when(col("copies") > 0, sequence(lit(0), col("copies") - 1)))
    return unpack_documents(
        planned.select(struct("*").alias("row"), numbers.alias("copy")),
        {"copy": col("copy")},
    )


def mix_sources(
    documents: DataFrame,
    weigh: WeightFunction,
    share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, repeated as :func:`plan_mix` says, each with its ``copy`` number."""
    slim = documents.select("doc_id", "text", "source", struct("*").alias("document"))
    copies = explode_copies(plan_mix(slim, weigh, share, max_rate, seed=seed))
    return unpack_documents(
        copies.select(col("document").alias("row"), "copy"), {"copy": col("copy")}
    )
