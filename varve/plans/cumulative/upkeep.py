"""Maintenance jobs that repair the stored cumulative table and archive dormant customers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.functions.history import derived_state, or_empty
from varve.functions.periods import periods_between
from varve.layout import CUSTOMERS, Periods
from varve.operators.checks import ConstraintError, unique_key_and_band_check
from varve.plans.years import SERIES
from varve.sources.published import Check
from varve.sources.scratch import materialize
from varve.sources.tables import FACTS, SNAPSHOTS
from varve.sources.warehouse import Warehouse

YEAR = CUSTOMERS.as_of
HISTORY = CUSTOMERS.history
FACT_YEAR = CUSTOMERS.history_period


def cumulative_snapshot_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = SERIES,
) -> DataFrame:
    """Rebuild a corrupted cumulative table from its own history arrays.

    Each year's fact comes from the latest snapshot containing it, with ties going to the last array
    element. Attributes come from the latest snapshot. `action` marks each row as 'kept',
    'rewritten' or 'restored'. The source table is not modified: to use the repaired table, list the
    output's `repaired` directory first among a job's inputs.
    """
    snapshots = SNAPSHOTS.read(spark, data_dir, verify=True).filter(
        years.contain(F.col(YEAR))
    )
    value_columns = [
        name
        for name in CUSTOMERS.snapshot_columns
        if name not in CUSTOMERS.snapshot_key
    ]
    # A customer has at most one row per year in `years`, so the collected array stays small.
    rows, facts = F.col("_rows"), F.col("_facts")
    grouped = snapshots.groupBy(*CUSTOMERS.keys).agg(
        F.sort_array(F.collect_list(F.struct(YEAR, *value_columns))).alias("_rows")
    )
    first_year = F.least(rows[0][YEAR], F.get(facts, 0)[FACT_YEAR])
    history_to_date = F.filter(facts, lambda fact: fact[FACT_YEAR] <= F.col(YEAR))
    original_row = F.get(F.filter(rows, lambda row: row[YEAR] == F.col(YEAR)), 0)
    action = (
        F.when(F.isnull("_before"), "restored")
        .when(F.col("_before") == F.struct(YEAR, *value_columns), "kept")
        .otherwise("rewritten")
    )
    repaired = (
        grouped.withColumn(
            "_told", F.reverse(F.flatten(F.transform(rows[HISTORY], or_empty)))
        )
        .withColumn("_years", F.col("_told")[FACT_YEAR])
        .withColumn(
            "_facts", _first_element_per_year(F.col("_told"), F.col("_years"), years)
        )
        .withColumns(
            {name: F.element_at(rows, -1)[name] for name in CUSTOMERS.attributes}
        )
        .withColumn(
            YEAR, F.explode(periods_between(first_year, F.lit(years.last), years))
        )
        .withColumns({HISTORY: history_to_date, "_before": original_row})
        .withColumns(derived_state(F.col(YEAR)))
        .select(*CUSTOMERS.snapshot_columns, action.alias("action"))
    )
    table = Warehouse(spark, output_dir).table(f"repaired/{SNAPSHOTS.name}")
    checks = [unique_key_and_band_check(CUSTOMERS.snapshot_key)]
    return table.replace(repaired, partition_by=YEAR, interleaved=True, checks=checks)


def _first_element_per_year(
    elements: Column, element_years: Column, years: Periods
) -> Column:
    distinct_years = F.sort_array(
        F.filter(F.array_distinct(element_years), years.contain)
    )
    return F.transform(
        distinct_years, lambda year: elements[F.array_position(element_years, year) - 1]
    )


def dormant_customer_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = SERIES.last,
    idle_years: int = 10,
) -> DataFrame:
    """Split the cumulative table into an archive of dormant customers and a live table.

    Inactivity is measured from `last_active_year`, the latest year in any of a customer's
    histories, falling back to their first snapshot. Customers with a fact in the following year
    stay live. The tables are written to the output's `archive` and `live` directories, and the
    source table is not modified. The live table is published last, and only if the row counts
    reconcile. Returns the rows of both tables with their `destination`.
    """
    warehouse = Warehouse(spark, output_dir)
    snapshots = SNAPSHOTS.read(spark, data_dir, verify=True)
    if any(f"{warehouse.path}/live/" in file for file in snapshots.inputFiles()):
        raise ValueError(
            "Archive a reduced table into a new folder, or the first archive is lost"
        )
    facts = FACTS.read(spark, data_dir, verify=True).filter(
        F.col(CUSTOMERS.period) == year + 1
    )
    returning_customers = facts.select(
        *CUSTOMERS.keys, F.lit(True).alias("_returning")
    ).distinct()

    customer_window = Window.partitionBy(*CUSTOMERS.keys)
    last_active = F.max(F.array_max(F.col(HISTORY)[FACT_YEAR])).over(customer_window)
    is_dormant = (
        F.coalesce(last_active, F.min(YEAR).over(customer_window)) <= year - idle_years
    )
    destination = F.when(is_dormant & F.isnull("_returning"), "archive").otherwise(
        "live"
    )
    routed = materialize(
        snapshots.join(returning_customers, list(CUSTOMERS.keys), "left").select(
            *snapshots.columns,
            last_active.alias("last_active_year"),
            destination.alias("destination"),
        )
    )

    def publish(name: str, *checks: Check) -> DataFrame:
        df = routed.filter(F.col("destination") == name)
        table = warehouse.table(f"{name}/{SNAPSHOTS.name}")
        return table.replace(df, partition_by=YEAR, interleaved=True, checks=checks)

    def check_row_counts(live: DataFrame) -> None:
        if missing_count := snapshots.count() - archive.count() - live.count():
            raise ConstraintError(
                f"The archive and the live table together lack {missing_count} rows"
            )

    archive = publish("archive")
    return archive.unionByName(publish("live", check_row_counts))
