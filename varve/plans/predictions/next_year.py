"""Models that predict next-year customer outcomes.

Each job trains on the facts through `year`, saves its model under `models/`, and scores the
customers active in `year`. The following year is held out for evaluation only; the metrics and
model path are written to a report named after the job. Pass that path as `model_path` to score
with a saved model instead of training one.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.bands import score_to_band, band_rank
from varve.layout import CUSTOMERS, STANDARD_BANDS
from varve.models.features import (
    build_yearly_features,
    null_if_implausible,
    with_feature_vector,
)
from varve.models.quality import evaluate_forecast, brier_score, evaluate_classifier
from varve.operators.facts import get_valid_facts
from varve.plans.years import STORED_YEAR
from varve.sources.scratch import materialize
from varve.sources.tables import FACTS
from varve.sources.warehouse import Warehouse

# A small L2 penalty keeps the solution unique despite strongly correlated features.
L2_REG_PARAM = 1e-3
MAX_ITERATIONS = 25


def lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = STORED_YEAR,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each active customer's next-year churn probability, alongside the actual outcome."""
    pipeline = _PredictionPipeline(
        "lapse_prediction", Warehouse(spark, output_dir), data_dir, year, model_path
    )
    scored = pipeline.score(
        LogisticRegression(
            regParam=L2_REG_PARAM, maxIter=MAX_ITERATIONS, family="binomial"
        ),
        LogisticRegressionModel,
        label=~F.col("stayed"),
    )
    predictions = pipeline.publish(
        scored.select(
            "customer_id",
            F.isnull("outcome").alias("lapsed"),
            vector_to_array(F.col("probability"))[1].alias("lapse_probability"),
        )
    )
    pipeline.report(evaluate_classifier(predictions, "lapsed", "lapse_probability"))
    return predictions


def next_band_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = STORED_YEAR,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each active customer's next-year band probabilities, given that they stay active."""
    pipeline = _PredictionPipeline(
        "next_band_prediction", Warehouse(spark, output_dir), data_dir, year, model_path
    )
    scored = pipeline.score(
        LogisticRegression(
            regParam=L2_REG_PARAM, maxIter=MAX_ITERATIONS, family="multinomial"
        ),
        LogisticRegressionModel,
        label=F.when(
            F.col("stayed"), band_rank(score_to_band(F.col("next_score"))) - 1
        ),
    )
    actual_band = F.when(F.isnotnull("outcome"), score_to_band(F.col("outcome.score")))
    label_to_column = {label: f"p_{label}" for label in STANDARD_BANDS.labels}
    # The probability vector omits the worst bands if they were absent from the training data.
    probabilities = [
        F.coalesce(
            F.get(vector_to_array(F.col("probability")), class_index), F.lit(0.0)
        ).alias(name)
        for class_index, name in enumerate(label_to_column.values())
    ]
    predictions = pipeline.publish(
        scored.select(
            "customer_id", actual_band.alias("actual_category"), *probabilities
        )
    )
    pipeline.report(brier_score(predictions, "actual_category", label_to_column))
    return predictions


def measure_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = STORED_YEAR,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast next year's score for customers with a score. Training skips implausible scores."""
    pipeline = _PredictionPipeline(
        "measure_forecast", Warehouse(spark, output_dir), data_dir, year, model_path
    )
    scored = pipeline.score(
        LinearRegression(regParam=L2_REG_PARAM, solver="normal"),
        LinearRegressionModel,
        label=null_if_implausible(F.col("next_score")),
    )
    predictions = pipeline.publish(
        scored.dropna(subset=CUSTOMERS.score).select(
            "customer_id",
            F.col(CUSTOMERS.score).alias("last_measure"),
            F.col("outcome.score").alias("actual_measure"),
            F.col("prediction").alias("forecast"),
        )
    )
    pipeline.report(
        evaluate_forecast(
            predictions, "actual_measure", "forecast", baseline="last_measure"
        )
    )
    return predictions


@dataclass
class _PredictionPipeline:
    """Training, scoring, publishing and reporting steps shared by the prediction jobs."""

    name: str
    warehouse: Warehouse
    data_dir: str
    year: int
    model_path: str | None

    def score(
        self, estimator: Estimator, model_class: type[Model], label: Column
    ) -> DataFrame:
        """Train or load a model, score the year's customers, and join actuals as `outcome`.

        Actuals come from the following year's facts. Customer-years with a null `label` are
        excluded from training.
        """
        period = F.col(CUSTOMERS.period)
        raw_facts = FACTS.read(self.warehouse.spark, self.data_dir, verify=True)
        facts = get_valid_facts(raw_facts, ["total_count", CUSTOMERS.score])
        features = with_feature_vector(
            materialize(build_yearly_features(facts, self.year))
        )
        if self.model_path:
            model = model_class.load(self.model_path)
        else:
            training_data = features.withColumn("label", label.cast("double")).dropna(
                subset="label"
            )
            model = self._train(estimator, training_data)
        outcomes = facts.filter(period == self.year + 1).select(
            "customer_id",
            F.struct(F.col(CUSTOMERS.score).alias("score")).alias("outcome"),
        )
        scored = model.transform(features.filter(period == self.year))
        return scored.join(outcomes, "customer_id", "left")

    def publish(self, predictions: DataFrame) -> DataFrame:
        return self.warehouse.table(self.name).replace(predictions)

    def report(self, metrics: DataFrame) -> None:
        metadata_columns = {
            "fiscal_year": F.lit(self.year + 1),
            "model_path": F.lit(self.model_path),
        }
        self.warehouse.report(self.name).replace(metrics.withColumns(metadata_columns))

    def _train(self, estimator: Estimator, training_data: DataFrame) -> Model:
        if training_data.isEmpty():
            raise ValueError(f"The facts before {self.year} hold nothing to learn from")
        model = estimator.fit(training_data)
        self.model_path = f"{self.warehouse.path}/models/{self.name}/{uuid4()}"
        model.save(self.model_path)
        return model
