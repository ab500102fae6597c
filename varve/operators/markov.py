"""Markov chains over period-to-period entity state transitions."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS, Layout
from varve.operators.backfill import snapshot_window
from varve.sources.scratch import materialize


def count_transitions(
    states: DataFrame, last_period: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Count transitions from `source` to `target` in snapshots that have a `state` struct.

    The target is null when the following period has no row. `n_rows` counts all snapshots, and
    `n_latest` counts those in `last_period`.
    """
    period = F.col(layout.as_of)
    window = snapshot_window(layout)
    target = F.when(
        F.lead(period).over(window) == period + 1, F.lead("state").over(window)
    )
    return materialize(
        states.select(period, F.col("state").alias("source"), target.alias("target"))
        .groupBy("source", "target")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(period == last_period).alias("n_latest"),
        )
    )


def compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Return edges whose `factor` is their share of all observed transitions from their source."""
    factor = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source"))
    return transitions.dropna(subset="target").select(
        "source", "target", factor.alias("factor")
    )


def propagate_weights(edges: DataFrame, initial: DataFrame, steps: int) -> DataFrame:
    """Propagate weights along the edges `steps` times, returning `step`, `state` and `weight`.

    `initial` has one row of `state` and `weight` for every state. In each step, an edge contributes
    `factor` times the weight of its `source` to its `target`.
    """
    edges = materialize(edges)
    weights = initial
    results = []
    for step in range(1, steps + 1):
        weights = _sum_weights(
            _propagate_step(weights, edges), weights.withColumn("weight", F.lit(0.0))
        )
        results.append(weights.select(F.lit(step).alias("step"), "state", "weight"))
    return reduce(DataFrame.unionByName, results)


def accumulate_weights(
    edges: DataFrame, initial: DataFrame, doublings: int
) -> DataFrame:
    """Sum `weight` per `state` over the first `2 ** doublings` steps of `propagate_weights`.

    Uses repeated squaring: the n-step transition matrix maps the sum of the first n steps to the
    sum of the next n, and its square is the 2n-step matrix. A long horizon therefore needs few
    joins, though each may include an edge for every reachable pair of states.
    """
    edges = materialize(edges)
    total = _sum_weights(
        _propagate_step(initial, edges), initial.withColumn("weight", F.lit(0.0))
    )
    for iteration in range(doublings):
        edges = _square_transition_matrix(edges) if iteration else edges
        total = _sum_weights(total, _propagate_step(total, edges))
    return total


def _propagate_step(weights: DataFrame, edges: DataFrame) -> DataFrame:
    joined = edges.join(weights, F.col("source") == F.col("state"))
    return joined.select("target", F.col("weight") * F.col("factor")).toDF(
        "state", "weight"
    )


def _sum_weights(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right)
    return materialize(combined.groupBy("state").agg(F.sum("weight").alias("weight")))


def _square_transition_matrix(edges: DataFrame) -> DataFrame:
    first_hop = edges.withColumnsRenamed({"target": "via", "factor": "factor_there"})
    paths = first_hop.join(edges.withColumnRenamed("source", "via"), "via")
    factor = F.sum(F.col("factor_there") * F.col("factor")).alias("factor")
    return materialize(paths.groupBy("source", "target").agg(factor))
