"""Read-only views of the yearly facts."""

from pyspark.sql import DataFrame, SparkSession

from varve.layout import CUSTOMERS, Periods
from varve.operators.facts import facts_from_histories, fill_gaps, get_valid_facts
from varve.operators.ordering import with_global_rank, sort_nulls_last
from varve.plans.years import SERIES
from varve.sources.tables import FACTS, SNAPSHOTS

FORWARD_FILL_ATTRIBUTES = ("dimension_1", "country_of_origin")


def fact_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts as stored, after validating the files against the declared schema."""
    return FACTS.read(spark, data_dir, verify=True)


def facts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts sorted by customer and year, with nulls last."""
    return sort_nulls_last(FACTS.read(spark, data_dir), CUSTOMERS.fact_key)


def facts_sorted_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts sorted by customer and year, with a global rank."""
    return with_global_rank(
        FACTS.read(spark, data_dir), CUSTOMERS.fact_key, "sort_rank"
    )


def facts_gap_fill(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Build a dense customer-year panel, forward-filling values into inactive years.

    No row depends on a later fact, so models can be trained on the panel without data leakage.
    """
    facts = get_valid_facts(
        FACTS.read(spark, data_dir), [*CUSTOMERS.metrics, *FORWARD_FILL_ATTRIBUTES]
    )
    return fill_gaps(facts, years, carried=[CUSTOMERS.score, *FORWARD_FILL_ATTRIBUTES])


def history_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct flat yearly facts from the nested histories in the cumulative table.

    `n_variants` above 1 marks a year that was restated between snapshots.
    """
    facts = facts_from_histories(SNAPSHOTS.read(spark, data_dir))
    return facts.withColumnRenamed("first_seen", "first_seen_year")
