"""Shopping trip segmentation using k-means on each ticket's category mix.

Tickets are first grouped by mix, so the model is fitted on distinct mixes weighted by count. A
single k-means run often converges to a poor local optimum, so several run concurrently and the
best is kept.
"""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    broadcast,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    sqrt,
    transform,
    zip_with,
)

from tillroll.functions.categories import is_category
from tillroll.functions.evaluation import evaluate_once
from tillroll.operators.tickets import parse_messages
from tillroll.scaling.concurrency import concurrently
from tillroll.scaling.reuse import materialize
from tillroll.schemas import CATEGORIES

_RUNS = 6
_MIXES_PER_TASK = 20_000
_MAX_TASKS = 4096


def category_mixes(messages: DataFrame) -> DataFrame:
    """Return each message's count of validly categorised lines and each category's share of them.

    Messages with no such lines are dropped.
    """
    labels = evaluate_once(F.filter("items.category", is_category))
    n_lines = array_size("labels")
    mix = transform(
        lit(list(CATEGORIES)),
        lambda category: (n_lines - array_size(array_remove("labels", category)))
        / n_lines,
    )
    return (
        parse_messages(messages, "items.category")
        .withColumn("labels", labels)
        .filter(n_lines > 0)
        .select("msg_offset", n_lines.alias("labelled_lines"), mix.alias("mix"))
    )


def segment_tickets(
    mixes: DataFrame, num_segments: int = 6, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster tickets and return their assignments and the segment profiles.

    Assignments hold each ticket's ``segment`` and ``distance`` to the segment mean. Profiles hold
    each segment's ticket count and mean mix.
    """
    weighted_mixes = materialize(mixes.groupBy("mix").agg(count("*").alias("tickets")))
    model = _fit_best_model(weighted_mixes, num_segments, seed)

    def with_segment(df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumn("segment", lit(0))
        return model.transform(_with_features(df))

    # The model's centroids lag its assignments by one iteration, so recompute the means.
    shares = (get("mix", index) for index in range(len(CATEGORIES)))
    mean = array(
        *(F.sum(share * col("tickets")) / F.sum("tickets") for share in shares)
    )
    profiles = materialize(
        with_segment(weighted_mixes)
        .groupBy("segment")
        .agg(F.sum("tickets").alias("tickets"), mean.alias("mean_mix"))
    )
    squared_diffs = zip_with("mix", "mean_mix", lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Profiles are safe to broadcast: there is only one row per segment.
    assignments = with_segment(mixes).join(broadcast(profiles), "segment")
    return (
        assignments.select(
            "msg_offset", "labelled_lines", "segment", distance.alias("distance")
        ),
        profiles.withColumn(
            "mean_mix", map_from_arrays(lit(list(CATEGORIES)), "mean_mix")
        ),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("mix")))


def _fit_best_model(
    weighted_mixes: DataFrame, num_segments: int, seed: int
) -> KMeansModel | None:
    """Return the lowest-cost model (the first on ties), or ``None`` for fewer than two mixes."""
    num_mixes = weighted_mixes.count()
    if num_mixes < 2:
        return None
    # The initial centroids depend on partitioning and row order, so make both deterministic.
    num_partitions = min(num_mixes // _MIXES_PER_TASK + 1, _MAX_TASKS)
    partitioned = weighted_mixes.repartition(
        num_partitions, "mix"
    ).sortWithinPartitions("mix")
    train_df = materialize(_with_features(partitioned).drop("mix"))
    runs = (
        KMeans(
            k=num_segments,
            seed=seed + run,
            weightCol="tickets",
            predictionCol="segment",
        )
        for run in range(_RUNS)
    )
    models = concurrently(
        weighted_mixes.sparkSession, *(partial(r.fit, train_df) for r in runs)
    )
    costs = [model.summary.trainingCost for model in models]
    return next(
        model for model, cost in zip(models, costs) if cost <= min(costs) * (1 + 1e-9)
    )
