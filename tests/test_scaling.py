"""Check that skew-resistant operations match reference results and distribute hot keys."""

import time
from collections import defaultdict
from itertools import accumulate
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tests.brute_force import find_connected_components
from tests.builders import to_sorted_tuples
from tillroll import settings
from tillroll.scaling.components import with_components
from tillroll.scaling.concurrency import concurrently
from tillroll.scaling.joins import Lookup, salted_join, unseen
from tillroll.scaling.medians import banded_lower_medians, lower_medians


def make_skewed_df(spark, count: int):
    """Return a DataFrame in which half the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 51 != 0, col("id") % 1000)
    return spark.range(count, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, either_way, how):
    df = make_skewed_df(spark, 600)
    lookup_df = spark.range(0, 1000, 3).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert to_sorted_tuples(Lookup(lookup_df, "key").join(df, how)) == to_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_identical_rows(spark, no_shortcuts, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    duplicates_df = make_skewed_df(spark, 32_000).drop("id")
    joined_df = salted_join(
        duplicates_df, spark.range(1000).toDF("key"), ["key"], "left"
    )
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 32_000 and max(sizes) < 4000


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, no_shortcuts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    key = when(col("id") < 8000, 0).otherwise(col("id") % 1000)
    df = spark.range(32_000, numPartitions=4).withColumns(
        {"key": key, "_salt": lit("mine")}
    )
    joined_df = salted_join(df, spark.range(1000).toDF("key"), ["key"], "left")
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 32_000 and max(sizes) < 4000
    assert joined_df.first()["_salt"] == "mine"


def test_large_lookup_computes_expensive_input_once(spark, no_shortcuts):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = make_skewed_df(spark, 600).mapInArrow(count_rows, "id bigint, key bigint")
    assert (
        Lookup(spark.range(1000).toDF("key"), "key").join(df, costly=True).count()
        == 600
    )
    assert rows_computed.value == 600


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.BROADCAST_BYTES.key, 5000)

    def is_broadcast(text_length: int) -> bool:
        lookup_df = spark.range(10).withColumn("text", lit("x" * text_length))
        plan = (
            Lookup(lookup_df, "id")
            .join(spark.range(10))
            ._jdf.queryExecution()
            .executedPlan()
        )
        return "Broadcast" in plan.toString()

    assert is_broadcast(10) and not is_broadcast(1000)


@pytest.mark.parametrize("known", [0, 2, 8, 10])
def test_unseen_excludes_known_keys(spark, known):
    result_df = unseen(spark.range(10), spark.range(known), "id")
    assert to_sorted_tuples(result_df) == [(number,) for number in range(known, 10)]


def test_lower_medians_match_median_low(spark):
    rng = Random(3)
    rows = [(key, rng.randrange(-30, 30)) for key in range(1, 25) for _ in range(key)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)
    expected = [(key, median_low(values)) for key, values in values_by_key.items()]

    df = spark.createDataFrame([*rows, (1, None), (99, None)], "key int, value int")
    assert (
        to_sorted_tuples(lower_medians(df, ["key"], "value"), "key", "value")
        == expected
    )
    band = floor(col("value") / 7)
    assert (
        to_sorted_tuples(banded_lower_medians(df, ["key"], "value", band)) == expected
    )


def test_connected_components_of_chains_stars_and_isolated_nodes(spark, either_way):
    rng = Random(4)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((300, leaf) for leaf in range(300, 350))]
    edges += [(rng.randrange(350, 450), rng.randrange(350, 450)) for _ in range(60)]

    edges_df = spark.createDataFrame(edges, "node bigint, other bigint")
    components_df = with_components(spark.range(460).toDF("node"), edges_df)
    groups = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in groups) == find_connected_components(
        range(460), edges
    )


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert concurrently(spark, spark.range(3).count, lambda: "quick") == [3, "quick"]
    with pytest.raises(ZeroDivisionError):
        concurrently(spark, spark.range(3).count, lambda: 1 / 0)
