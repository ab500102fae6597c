"""Output directory layout for a job's tables, quarantines, reports and checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.change import fingerprint
from varve.sources.published import Table
from varve.sources.scratch import new_scratch_path, materialize


class Warehouse:
    """A job's output directory. Defaults to a new scratch path if `path` is not given."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark)

    def table(self, name: str) -> Table:
        """Return an output table. Downstream jobs can read it if `name` matches an input table."""
        return Table(self.spark, f"{self.path}/{name}")

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table, which holds rejected input rows with a `reason` column."""
        return self.table(f"quarantine/{name}")

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Append rows that are not yet quarantined, deduplicated with a count in `n_copies`.

        The quarantine is append-only because it holds the only copy of rejected rows after a load
        cleans its input in place. Only the hashes and counts of existing rows are read.
        """
        table = self.quarantine(name)
        n_copies = F.col("n_copies")
        counts_df = rejected_df.groupBy(*rejected_df.columns).agg(
            F.count("*").alias("n_copies")
        )
        new_df = counts_df.withColumn("row_hash", fingerprint(rejected_df.columns))
        if table.exists():
            new_df = materialize(new_df)
            existing_df = table.read().join(new_df, "row_hash", "left_semi")
            existing_counts_df = existing_df.groupBy("row_hash").agg(
                F.sum(n_copies).alias("_held")
            )
            count_diff_df = new_df.join(
                existing_counts_df, "row_hash", "left"
            ).withColumn("n_copies", n_copies - F.coalesce("_held", F.lit(0)))
            new_df = count_diff_df.filter(n_copies > 0).select(*new_df.columns)
        table.append(new_df)

    def report(self, name: str) -> Table:
        """Return a report table for diagnostics such as unknown labels or model quality metrics."""
        return self.table(f"reports/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint path for a stream's offsets and state, next to its tables."""
        return f"{self.path}/checkpoints/{name}"
