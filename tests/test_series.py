"""Tests that skew handling preserves results and distributes skewed keys across partitions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
)

from paceline.operators.components import connected_components
from paceline.operators.series import (
    LATEST,
    MAX,
    SUM,
    Neighbours,
    after,
    before,
    apply_ordered_by_key,
    with_running_total,
)
from paceline.operators.skew import (
    DEFAULT_SKEW_THRESHOLD,
    find_skewed_keys,
    lookup_join,
    lookup_join_distinct,
)
from paceline.operators.slices import sample_slice_boundaries
from paceline.session import temporary_settings
from tests.building import frame, rows_of

TIME_DISTRIBUTIONS = {
    "steady": lambda rng: rng.randrange(10**9),
    "one burst": lambda rng: rng.choice(
        [rng.randrange(10**15), 5 * 10**14 + rng.randrange(3000)]
    ),
    "coarse clock": lambda rng: rng.randrange(200),
    "stuck clock": lambda rng: rng.choice([rng.randrange(10**9), 42]),
}


def make_sample_df(spark, shape: str, num_rows: int, keys: list):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(keys),
            TIME_DISTRIBUTIONS[shape](rng),
            n,
            rng.choice([None, rng.randrange(99)]),
        )
        for n in range(num_rows)
    ]
    return frame(
        spark, rows + rows[:200], "key bigint, time bigint, id bigint, value int"
    )


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_sliced_series_matches_window_functions(spark, at_scale, shape):
    df = make_sample_df(
        spark, shape, 30_000, [1] * 300 + [2**60, 2**60 + 1] * 100 + list(range(2, 200))
    )
    value = col("value")

    def transform(df, series):
        df = series.running(
            df, total=(SUM, value), highest=(MAX, value), latest=(LATEST, value)
        )
        return df.select(
            "id", before("id"), after("value"), "total", "highest", "latest"
        )

    window = Window.partitionBy("key").orderBy("time", "id")
    window_exprs = [
        lag("id", 3),
        lead(value, 3),
        F.sum(value),
        F.max(value),
        last(value, True),
    ]
    expected_df = df.distinct().select(
        "id", *[expr.over(window) for expr in window_exprs]
    )
    actual_df = apply_ordered_by_key(
        df,
        transform,
        Neighbours(back=["id"], ahead=["value"], distance=3),
        "key",
        ["time", "id"],
    )
    assert rows_of(actual_df) == rows_of(expected_df)


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_slices_are_balanced_for_any_time_distribution(spark, shape):
    df = make_sample_df(spark, shape, 60_000, [1])
    boundaries = sample_slice_boundaries(df, [col("time"), col("id")], 60_000)
    sizes = [
        size
        for _, size in boundaries.assign_with_overlap(df, "slice", "borrowed")
        .groupBy("slice")
        .count()
        .collect()
    ]
    assert max(sizes) < 60_000 / 40
    assert sum(sizes) < 60_000 * 1.1


def test_running_total_matches_global_window(spark):
    df = make_sample_df(spark, "stuck clock", 3000, [1]).distinct()
    expected_df = df.select("id", F.sum("value").over(Window.orderBy("time", "id")))
    actual_df = with_running_total(df, ["time", "id"], col("value"), "total", 3000)
    assert rows_of(actual_df, "id", "total") == rows_of(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, how):
    df = make_sample_df(
        spark, "steady", 1500, [1, 1, 1, 2, 2, 2, None, None, *range(3, 20)]
    )
    lookup_df = frame(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (5, "c"), (None, "d")],
        "key bigint, name string",
    )
    assert set(find_skewed_keys(df, "key")) == {1, 2}
    assert rows_of(lookup_join(df, lookup_df, "key", how)) == rows_of(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_skewed_key(spark, at_scale):
    df = make_sample_df(spark, "steady", 4000, [1])
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            df, frame(spark, [(1, "a")], "key bigint, name string"), "key"
        )
        partition_sizes = Counter(
            partition
            for (partition,) in joined_df.select(spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 4200 / 4


@pytest.mark.parametrize(
    "other",
    ["map('n', id)", "struct(array(map('n', id)))", "parse_json(string(id))", "id"],
)
def test_salted_lookup_distributes_rows_for_any_column_type_or_name(
    spark, at_scale, other
):
    df = spark.range(4000).selectExpr("1L AS key", f"{other} AS `odd.name`")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            df, frame(spark, [(1, "a")], "key bigint, name string"), "key"
        )
        partition_sizes = Counter(
            partition
            for (partition,) in joined_df.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 4000 / 4


def test_large_key_is_skewed_only_if_it_exceeds_average_partition_size(spark):
    rows_per_key = DEFAULT_SKEW_THRESHOLD + 1
    uniform_df = spark.range(20 * rows_per_key).select((col("id") % 20).alias("key"))
    assert find_skewed_keys(uniform_df, "key") == {}
    assert find_skewed_keys(
        uniform_df.select(greatest("key", lit(6)).alias("key")), "key"
    ) == {6: 7 * rows_per_key}


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle_join(spark, at_scale):
    df = frame(
        spark,
        [(1, 0)] * 3000 + [(n % 3, n) for n in range(1, 100)],
        "key bigint, id bigint",
    )
    lookup_df = frame(spark, [(1, "a"), (2, "b")], "key bigint, name string")
    joined_df = lookup_join_distinct(df, lookup_df, "key")
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key").distinct())
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(100), 100)
    star_edges = [(999, node) for node in range(200, 400)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (500, 501),
        (501, 500),
        (7, 7),
        (600, 600),
    ]
    actual = dict(
        rows_of(connected_components(frame(spark, edges, "a bigint, b bigint")))
    )
    assert actual == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(201, 400), 999], 200),
        501: 500,
    }
