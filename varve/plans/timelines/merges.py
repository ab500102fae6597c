"""Consolidate the history of merged customers under their surviving ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS, Periods
from varve.operators.chains import resolve_chains
from varve.operators.facts import get_valid_facts
from varve.operators.versions import versions_from_facts
from varve.plans.years import SERIES
from varve.sources.tables import FACTS, MERGES


def surviving_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired ID to the final ID in its merge chain, with the number of `hops`.

    The latest merge record for each ID is used. `resolved` is false if the chain enters a cycle.
    """
    edges = (
        MERGES.read(spark, data_dir)
        .filter(F.col("customer_id") != F.col("merged_into"))
        .groupBy(F.col("customer_id").alias("source"))
        .agg(F.max_by("merged_into", "merge_id").alias("target"))
    )
    return resolve_chains(edges).select(
        F.col("source").alias("customer_id"),
        F.col("target").alias("surviving_id"),
        F.col("hops").cast("int"),
        F.col("ended").alias("resolved"),
    )


def merged_customer_history(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Build band versions from facts aggregated by surviving customer ID.

    If several merged IDs were active in the same year, the maximum score determines the band.
    """
    surviving_id = F.coalesce("surviving_id", "customer_id").alias("customer_id")
    merged_facts = (
        get_valid_facts(FACTS.read(spark, data_dir), [CUSTOMERS.score])
        .filter(years.contain(F.col(CUSTOMERS.period)))
        .join(surviving_customer_ids(spark, data_dir), "customer_id", "left")
        .groupBy(surviving_id, CUSTOMERS.period)
        .agg(F.max(CUSTOMERS.score).alias(CUSTOMERS.score))
    )
    return versions_from_facts(merged_facts, years)
