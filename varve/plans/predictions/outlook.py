"""Multi-year forecasts that assume historical state transition probabilities stay constant."""

from math import ceil, log, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.change import indicator
from varve.layout import CUSTOMERS
from varve.operators.cumulative import snapshots_through
from varve.operators.markov import (
    accumulate_weights,
    compute_transition_probabilities,
    count_transitions,
    propagate_weights,
)
from varve.operators.skew import salted_join
from varve.plans.years import NEW_YEAR
from varve.sources.tables import SNAPSHOTS

# Future years with a discount factor below this are negligible at double precision.
CONVERGENCE_TOLERANCE = 1e-16


def state_mix_projection(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR, horizon: int = 10
) -> DataFrame:
    """Project the number of current customers in each band and activity state in future years.

    A state with no observed outgoing transitions is treated as absorbing.
    """
    states = (
        snapshots_through(SNAPSHOTS.read(spark, data_dir), year)
        .dropna(subset=CUSTOMERS.tracked)
        .withColumn("state", F.struct(*CUSTOMERS.tracked))
    )
    transitions = count_transitions(states, year)
    current_counts = transitions.groupBy(F.col("source").alias("state")).agg(
        F.sum("n_latest").cast("double").alias("weight"),
        F.count("target").alias("n_ways_on"),
    )
    self_loops = current_counts.filter(F.col("n_ways_on") == 0).select(
        F.col("state").alias("source"),
        F.col("state").alias("target"),
        F.lit(1.0).alias("factor"),
    )
    edges = compute_transition_probabilities(transitions).unionByName(self_loops)
    return propagate_weights(
        edges, current_counts.select("state", "weight"), horizon
    ).select(
        (F.col("step") + year).alias("fiscal_year"),
        "state.*",
        F.col("weight").alias("expected_customers"),
    )


def expected_active_years(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = NEW_YEAR,
    discount: float = 0.9,
    max_idle_years: int = 5,
) -> DataFrame:
    """Estimate each customer's discounted future active years from their band and recency.

    Propagating a weight of 1 backward from the active states for k steps gives each state's
    discounted probability of being active in k years. A state's value is the sum over all k.
    """
    recency = F.col(CUSTOMERS.recency)
    idle_years = F.least(recency, F.lit(max_idle_years)).alias("idle_years")
    states = (
        snapshots_through(SNAPSHOTS.read(spark, data_dir), year)
        .filter(F.isnotnull(CUSTOMERS.band) & (recency >= 0))
        .withColumn("state", F.struct(CUSTOMERS.band, idle_years))
    )
    transitions = count_transitions(states, year)
    reversed_edges = compute_transition_probabilities(transitions).select(
        F.col("target").alias("source"),
        F.col("source").alias("target"),
        (F.col("factor") * discount).alias("factor"),
    )
    is_active = indicator(F.col("source.idle_years") == 0).cast("double")
    rewards = transitions.select(
        F.col("source").alias("state"), is_active.alias("weight")
    ).distinct()
    state_values = accumulate_weights(
        reversed_edges,
        rewards,
        doublings=ceil(log2(log(CONVERGENCE_TOLERANCE, discount))),
    )
    current_states = states.filter(F.col(CUSTOMERS.as_of) == year)
    customer_values = salted_join(
        current_states, state_values, ["state"], spread_by=F.col("customer_id")
    )
    return customer_values.select(
        "customer_id", "state.*", F.col("weight").alias("expected_years")
    )
