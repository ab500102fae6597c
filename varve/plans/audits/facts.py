"""Pre-load audits of the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS
from varve.operators.checks import classify_key_violations
from varve.sources.tables import FACTS


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate fact keys, classified as 'null_key', 'conflict' or 'repeat'."""
    return classify_key_violations(FACTS.read(spark, data_dir), CUSTOMERS.fact_key)


def static_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report static attributes that have more than one value for a customer.

    The cumulative table keeps the maximum; `differs` is true when that is not the latest value.
    """
    attribute_values = (
        FACTS.read(spark, data_dir)
        .dropna(subset=CUSTOMERS.fact_key)
        # Attributes rarely vary per customer, so deduplicate before unpivoting each row into six.
        .groupBy("customer_id", *CUSTOMERS.attributes)
        .agg(F.max("fiscal_period").alias("last_seen"))
        .unpivot(
            ["customer_id", "last_seen"], CUSTOMERS.attributes, "attribute", "value"
        )
        .dropna(subset="value")
        .groupBy("customer_id", "attribute", "value")
        .agg(F.max("last_seen").alias("last_seen"))
    )
    return (
        attribute_values.groupBy("customer_id", "attribute")
        .agg(
            F.count("*").alias("n_values"),
            F.max("value").alias("greatest_value"),
            F.max(F.struct("last_seen", "value"))["value"].alias("latest_value"),
        )
        .filter(F.col("n_values") > 1)
        .withColumn("differs", F.col("greatest_value") != F.col("latest_value"))
    )
