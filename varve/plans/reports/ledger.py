"""Reports on the raw ledger."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.operators.ledger import deduplicate_postings, exact_sum
from varve.sources.tables import POSTINGS


def posting_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report postings that arrive after year-end and force a restatement, per source and year.

    The p99 delay is exact. It is computed from a histogram of delays in days, which avoids sorting
    individual postings when the data is skewed toward one source.
    """
    group_keys = ["source_system", "fiscal_year"]
    postings = (
        POSTINGS.read(spark, data_dir)
        .dropna(subset="posted_at")
        .withColumn("fiscal_year", F.year("posted_at"))
    )
    delay = F.datediff(F.to_date("received_at"), F.to_date("posted_at")).alias("delay")
    window = Window.partitionBy(*group_keys)
    running_count = F.sum("count").over(window.orderBy("delay"))
    total_count = F.sum("count").over(window)
    delay_histogram = (
        deduplicate_postings(postings, *group_keys, delay)
        .groupBy(*group_keys, "delay")
        .count()
        .withColumn("reaches_p99", running_count * 100 >= total_count * 99)
    )
    late_postings = postings.filter(F.year("received_at") > F.col("fiscal_year"))
    late_totals_by_customer = (
        deduplicate_postings(late_postings, *group_keys, "customer_id", "amount")
        .groupBy(*group_keys, "customer_id")
        .agg(F.count("*").alias("n_late"), exact_sum("amount").alias("amount"))
    )
    return (
        delay_histogram.unionByName(late_totals_by_customer, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_postings"),
            F.coalesce(F.sum("n_late"), F.lit(0)).alias("n_late"),
            F.count("customer_id").alias("n_late_customers"),
            exact_sum("amount").alias("late_amount"),
            F.min(F.when(F.col("reaches_p99"), F.col("delay"))).alias("p99_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )
