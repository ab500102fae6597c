"""Audits of incoming snapshots, to run before an incremental load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.bands import is_unknown_band
from varve.functions.change import has_changed, previous_column_name
from varve.layout import CUSTOMERS, Periods
from varve.operators.checks import any_null
from varve.operators.increment import join_open_versions, get_open_versions
from varve.plans.years import INCOMING_YEARS, NEW_YEAR
from varve.sources.generations import read_generation, read_new_states
from varve.sources.tables import INCOMING_SNAPSHOTS

YEAR = CUSTOMERS.as_of


def scd2_increment_losses(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR
) -> DataFrame:
    """Report stored versions that an incremental load with plain SQL semantics would silently drop.

    `reason` is 'bad_end' for a version that is neither closed nor open, 'missing_customer' for an
    open version without a snapshot, and 'undecided' when the state comparison evaluates to null.
    """
    generation = read_generation(spark, data_dir, year - 1)
    end = F.col(CUSTOMERS.end)
    invalid_versions = generation.filter(end.isNull() | (end >= year)).withColumn(
        "reason", F.lit("bad_end")
    )

    snapshot = read_new_states(spark, data_dir, year)
    reason = F.when(F.isnull("delivered"), "missing_customer").when(
        has_changed(CUSTOMERS.tracked, null_safe=False).isNull(), "undecided"
    )
    dropped_open_versions = (
        join_open_versions(
            generation, snapshot.withColumn("delivered", F.lit(True)), year, how="right"
        )
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .withColumns(
            {name: F.col(previous_column_name(name)) for name in CUSTOMERS.tracked}
        )
    )
    columns = [*CUSTOMERS.version_columns, "reason"]
    return invalid_versions.select(*columns).unionByName(
        dropped_open_versions.select(*columns)
    )


def snapshot_delivery_report(
    spark: SparkSession, data_dir: str, *, years: Periods = INCOMING_YEARS
) -> DataFrame:
    """Report completeness and data quality metrics for each pending year's snapshot.

    `n_missing` counts the customers who had a state the year before but have no row, and `n_new`
    the reverse. `n_out_of_order` counts rows delivered before the same customer's prior-year row.
    """
    year = F.col(YEAR)
    base_year = years.first - 1
    open_versions = get_open_versions(
        read_generation(spark, data_dir, base_year), base_year
    )
    delivered = INCOMING_SNAPSHOTS.read(spark, data_dir).filter(years.contain(year))
    expected = (
        open_versions.select(*CUSTOMERS.snapshot_key)
        .distinct()
        .unionByName(delivered.filter(year < years.last), allowMissingColumns=True)
        .select(
            "customer_id",
            (year + 1).alias(YEAR),
            F.struct("delivered_at").alias("before"),
        )
    )
    is_delivered = F.isnotnull("arrived")
    is_expected = F.isnotnull("before")
    is_out_of_order = F.col("delivered_at") < F.col("before.delivered_at")
    return (
        delivered.withColumn("arrived", F.lit(True))
        .join(expected, CUSTOMERS.snapshot_key, "full")
        .groupBy(year.alias("fiscal_year"))
        .agg(
            F.count_if(is_delivered).alias("n_rows"),
            F.count_if(~is_expected).alias("n_new"),
            F.count_if(~is_delivered).alias("n_missing"),
            F.count_if(is_delivered & any_null(CUSTOMERS.tracked)).alias(
                "n_null_states"
            ),
            F.count_if(is_unknown_band(F.col(CUSTOMERS.band))).alias("n_unknown_bands"),
            F.count_if(is_out_of_order).alias("n_out_of_order"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
