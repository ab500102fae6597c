"""Model evaluation metrics. Each function returns one row, with nulls if data is insufficient."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.change import indicator

# Number of probability bins used for ranking, which limits the number of rows to sort.
PROBABILITY_STEPS = 10_000


def evaluate_classifier(
    df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the ROC AUC, mean predicted probability and observed positive rate."""
    bins = df.groupBy(
        F.floor(F.col(probability_col) * PROBABILITY_STEPS).alias("step")
    ).agg(
        F.count_if(F.col(label_col)).cast("double").alias("n_true"),
        F.count_if(~F.col(label_col)).cast("double").alias("n_false"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("n_false").over(Window.orderBy("step")) - F.col("n_false") / 2
    )
    n_true = F.sum("n_true")
    n_false = F.sum("n_false")
    return bins.withColumn("outranked", negatives_below).agg(
        (n_true + n_false).cast("long").alias("n_rows"),
        F.try_divide(
            F.sum(F.col("n_true") * F.col("outranked")), n_true * n_false
        ).alias("auc"),
        (F.sum("expected") / (n_true + n_false)).alias("mean_probability"),
        (n_true / (n_true + n_false)).alias("actual_share"),
    )


def brier_score(
    df: DataFrame, label_col: str, probability_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the multiclass Brier score of the predictions and of a class-frequency baseline."""
    one_hot = {
        label: indicator(F.col(label_col) == label) for label in probability_cols
    }
    squared_error = sum(
        (F.col(name) - one_hot[label]) ** 2 for label, name in probability_cols.items()
    )
    return df.dropna(subset=label_col).agg(
        F.count("*").alias("n_rows"),
        F.avg(squared_error).alias("brier_score"),
        (1 - sum(F.avg(flag) ** 2 for flag in one_hot.values())).alias(
            "baseline_brier_score"
        ),
    )


def evaluate_forecast(
    df: DataFrame, label_col: str, forecast_col: str, baseline: str
) -> DataFrame:
    """Compute the mean absolute error of a forecast and of a baseline."""

    def compute_mae(name: str) -> Column:
        return F.avg(F.abs(F.col(name).cast("double") - F.col(label_col)))

    return df.dropna(subset=label_col).agg(
        F.count("*").alias("n_rows"),
        compute_mae(forecast_col).alias("mean_absolute_error"),
        compute_mae(baseline).alias("baseline_mean_absolute_error"),
    )
