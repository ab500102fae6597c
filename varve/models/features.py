"""Describing each customer year by its past, and labelling it with the year after."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.change import indicator
from varve.layout import CUSTOMERS, STANDARD_BANDS

# A score below zero or this far beyond the best band is taken for a recording error.
GREATEST_PLAUSIBLE_SCORE = 3 * STANDARD_BANDS.bounds["star"]
# Stands in when a customer has never had a plausible score.
NEUTRAL_SCORE = STANDARD_BANDS.bounds["good"]
RECENT_FACTS = 5


def null_if_implausible(score: Column) -> Column:
    """The score as a double, or null if it cannot be right."""
    return F.when(score.between(0, GREATEST_PLAUSIBLE_SCORE), score.cast("double"))


def build_yearly_features(facts: DataFrame, through: int) -> DataFrame:
    """A row per valid fact up to the year `through`. Later facts are not looked at.

    `description` is an array of numbers drawn from that fact and the customer's earlier ones.
    `stayed` and `next_score` tell what the following year brought, which for `through` is unknown.
    """
    year = F.col(CUSTOMERS.period)
    score = F.col("score")
    in_time = Window.partitionBy(*CUSTOMERS.keys).orderBy(year)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = in_time.rowsBetween(1 - RECENT_FACTS, Window.currentRow)
    stayed = F.lead(year).over(in_time).eqNullSafe(year + 1)
    context = (
        facts.filter(year <= through)
        .withColumn("score", null_if_implausible(F.col(CUSTOMERS.score)))
        .withColumns(
            {
                "usual_score": F.coalesce(
                    F.avg(score).over(so_far), F.lit(NEUTRAL_SCORE)
                ),
                "recent_score": F.avg(score).over(recent),
                "previous_score": F.lag(score).over(in_time),
                "n_facts": F.row_number().over(in_time),
                "n_years": year.cast("long") - F.min(year).over(so_far) + 1,
                "was_idle": F.lag(year).over(in_time) + 1 < year,
                "stayed": F.when(year < through, stayed),
                "next_score": F.when(stayed, F.lead(CUSTOMERS.score).over(in_time)),
            }
        )
    )
    level = F.coalesce(score, "recent_score", "usual_score")
    description = F.array(
        level,
        F.sqrt(level),
        F.coalesce("previous_score", level),
        F.coalesce("recent_score", level),
        F.col("usual_score"),
        indicator(score.isNull()),
        F.log1p(F.greatest("total_count", F.lit(0))),
        indicator(F.isnull("total_count")),
        # The fewer facts there are, the less the latest score is to be trusted.
        1 / F.col("n_facts"),
        level / F.col("n_facts"),
        F.col("n_facts") / F.col("n_years"),
        indicator(F.col("was_idle")),
    )
    return context.select(
        *CUSTOMERS.fact_key,
        CUSTOMERS.score,
        description.alias("description"),
        "stayed",
        "next_score",
    )


def with_feature_vector(described: DataFrame) -> DataFrame:
    """Add the `description` as the vector `features` that estimators take."""
    return described.withColumn("features", array_to_vector(F.col("description")))
