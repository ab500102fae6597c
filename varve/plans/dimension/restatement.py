"""Restate history for late-arriving, updated or deleted facts without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS, Periods
from varve.operators.change_log import apply_changes, validate_changes
from varve.operators.facts import get_valid_facts
from varve.operators.versions import diff_states, versions_from_facts
from varve.plans.gates import VERSION_KEY_CHECK
from varve.plans.years import SERIES
from varve.sources.generations import (
    GENERATION_COL,
    publish_generation,
    require_generation,
)
from varve.sources.scratch import materialize
from varve.sources.tables import FACT_CHANGES, FACTS
from varve.sources.warehouse import Warehouse


def late_fact_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = SERIES,
    update_dimension: bool = False,
) -> DataFrame:
    """Restate the customers in the change log and return the customer-years whose state changed.

    Writes `restated_customers` and their `replacement_versions`; a customer whose facts were all
    deleted gets no replacements. With `update_dimension`, the `years.last` generation is
    republished with the affected customers' versions replaced.
    """
    warehouse = Warehouse(spark, output_dir)
    changes = validate_changes(FACT_CHANGES.read(spark, data_dir, verify=True)).accepted
    affected_customers = warehouse.table("restated_customers").replace(
        changes.select("customer_id").distinct()
    )
    scores = get_valid_facts(
        FACTS.read(spark, data_dir, verify=True), [CUSTOMERS.score]
    )
    original_facts = materialize(
        scores.join(affected_customers, "customer_id", "left_semi")
    )
    replacements = warehouse.table("replacement_versions").replace(
        versions_from_facts(apply_changes(original_facts, changes), years)
    )

    if update_dimension:
        existing_versions = require_generation(spark, data_dir, years.last).drop(
            GENERATION_COL
        )
        versions = existing_versions.join(
            affected_customers, "customer_id", "left_anti"
        ).unionByName(replacements)
        publish_generation(warehouse, versions, years.last, checks=[VERSION_KEY_CHECK])

    return diff_states(
        versions_from_facts(original_facts, years), replacements, years
    ).select(
        "customer_id",
        F.col(CUSTOMERS.period).alias("fiscal_year"),
        F.col("old.performance_category").alias("old_category"),
        F.col("old.is_currently_active").alias("old_active"),
        F.col("new.performance_category").alias("new_category"),
        F.col("new.is_currently_active").alias("new_active"),
    )
