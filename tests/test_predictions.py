"""Tests that evaluate models on holdout years and injected errors."""

from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import fact, make_snapshot, write_tables
from tests.comparison import assert_rows
from varve.layout import STANDARD_BANDS
from varve.operators.facts import get_valid_facts
from varve.operators.markov import propagate_weights
from varve.plans.predictions.next_year import (
    lapse_prediction,
    measure_forecast,
    next_band_prediction,
)
from varve.plans.predictions.outlook import expected_active_years, state_mix_projection
from varve.plans.predictions.patterns import fact_anomaly_scores, trajectory_segments
from varve.sources.tables import FACTS, SNAPSHOTS

PROBABILITY_COLUMNS = [f"p_{label}" for label in STANDARD_BANDS.labels]
PREDICTION_COLUMNS = {
    lapse_prediction: ["lapse_probability"],
    next_band_prediction: PROBABILITY_COLUMNS,
    measure_forecast: ["forecast"],
}


def read_facts(data_dir):
    return pq.read_table(Path(data_dir) / f"{FACTS.name}.parquet").to_pylist()


def test_lapse_prediction_meets_auc_and_calibration_thresholds(
    spark, medium_dir, warehouse
):
    pdf = lapse_prediction(spark, medium_dir, output_dir=warehouse.path).toPandas()
    lapsed, retained = (
        pdf.lapse_probability[pdf.lapsed == flag].to_numpy() for flag in (1, 0)
    )
    auc = (np.sign(lapsed[:, None] - retained).mean() + 1) / 2
    assert len(pdf) >= 400 and auc >= 0.62
    assert abs(pdf.lapse_probability.mean() - pdf.lapsed.mean()) <= 0.06
    assert warehouse.report("lapse_prediction").read().first().auc == pytest.approx(
        auc, abs=1e-3
    )


def test_band_probabilities_beat_class_frequency_baseline(spark, medium_dir, warehouse):
    pdf = next_band_prediction(spark, medium_dir, output_dir=warehouse.path).toPandas()
    assert np.allclose(pdf[PROBABILITY_COLUMNS].sum(axis=1), 1, rtol=0, atol=1e-6)
    pdf = pdf.dropna()
    outcomes = np.array(
        [pdf.actual_category == label for label in STANDARD_BANDS.labels]
    ).T
    brier_score = ((pdf[PROBABILITY_COLUMNS].to_numpy() - outcomes) ** 2).sum() / len(
        pdf
    )
    baseline = ((outcomes.mean(axis=0) - outcomes) ** 2).sum() / len(pdf)
    assert len(pdf) >= 400 and brier_score <= 0.8 * baseline
    report = warehouse.report("next_band_prediction").read().first()
    assert (report.brier_score, report.baseline_brier_score) == pytest.approx(
        (brier_score, baseline)
    )


def test_forecast_beats_last_value_baseline(spark, medium_dir, warehouse):
    forecasts_df = measure_forecast(spark, medium_dir, output_dir=warehouse.path)
    pdf = forecasts_df.drop("customer_id").dropna().toPandas().astype(float)
    mae = (pdf.forecast - pdf.actual_measure).abs().mean()
    assert (
        len(pdf) >= 400 and mae < (pdf.last_measure - pdf.actual_measure).abs().mean()
    )
    report = warehouse.report("measure_forecast").read().first()
    assert report.mean_absolute_error == pytest.approx(mae)


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_predictions_have_no_temporal_leakage_and_are_reproducible_from_saved_model(
    spark, awkward_dir, tmp_path, warehouse, job
):
    def predict(data_dir, **options):
        df = (
            job(spark, data_dir, **options)
            .orderBy("customer_id")
            .select(PREDICTION_COLUMNS[job])
        )
        return np.array(df.collect(), dtype=float)

    predictions = predict(awkward_dir, output_dir=warehouse.path)
    assert predictions.size and np.isfinite(predictions).all()

    past_facts = [
        row for row in read_facts(awkward_dir) if (row["fiscal_period"] or 0) <= 2021
    ]
    assert np.allclose(
        predict(write_tables(tmp_path / "past", {FACTS: past_facts})), predictions
    )

    model_path = warehouse.report(job.__name__).read().first().model_path
    assert np.array_equal(predict(awkward_dir, model_path=model_path), predictions)


def test_forecast_raises_on_empty_training_set(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing to learn from"):
        measure_forecast(spark, write_tables(tmp_path, {FACTS: [fact("a", 2021, 5)]}))


def test_segment_clusters_are_compact_and_converged(spark, medium_dir):
    pdf = trajectory_segments(spark, medium_dir).toPandas()
    points = pdf.filter(like="_share").to_numpy()
    segments = pdf.segment.to_numpy()
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum() <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    rows = [
        make_snapshot("a", 2020, "star", True),
        make_snapshot("b", 2021, "star", True),
    ]
    data_dir = write_tables(
        tmp_path, {SNAPSHOTS: [*rows, make_snapshot("c", 2020, None, None)]}
    )
    segments_df = trajectory_segments(spark, data_dir).select(
        "customer_id", "active_share", "segment"
    )
    assert_rows(segments_df, [("a", 1.0, 0), ("b", 1.0, 0), ("c", 0.0, 1)])


def test_detects_injected_unit_errors_with_few_false_positives(
    spark, medium_dir, tmp_path
):
    # Inject synthetic unit errors by multiplying a sample of normal scores by 100.
    facts = read_facts(medium_dir)
    normal_facts = [row for row in facts if 5 < (row["measure_1"] or 0) < 15]
    corrupted_facts = Random(0).sample(normal_facts, 60)
    for row in corrupted_facts:
        row["measure_1"] *= Decimal(100)
    corrupted_keys = {
        (row["customer_id"], row["fiscal_period"]) for row in corrupted_facts
    }

    scored_rows = fact_anomaly_scores(
        spark, write_tables(tmp_path, {FACTS: facts})
    ).collect()
    errors = [row for row in scored_rows if row[:2] in corrupted_keys]
    assert (
        np.mean(
            [row.is_suspect and row.suspect_metric == "measure_1" for row in errors]
        )
        >= 0.95
    )
    assert np.mean([row.distorts_band for row in errors]) >= 0.9
    assert (
        np.mean(
            [row.is_suspect for row in scored_rows if row[:2] not in corrupted_keys]
        )
        <= 0.02
    )


def test_every_valid_edge_case_fact_has_finite_anomaly_score(spark, awkward_dir):
    scores_df = fact_anomaly_scores(spark, awkward_dir)
    facts_df = FACTS.read(spark, awkward_dir)
    assert_rows(
        scores_df.select("customer_id", "fiscal_period"),
        get_valid_facts(facts_df, values=[]),
    )
    assert np.isfinite(scores_df.toPandas().anomaly_score).all()


def test_weights_propagate_along_edges(spark):
    def to_state_struct(name):
        return F.struct(F.col(name).alias("label")).alias(name)

    edges = [("a", "a", 0.5), ("a", "b", 0.5), ("b", "a", 1.0), ("c", "b", 1.0)]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, factor double"
    )
    initial_weights = [("a", 8.0), ("b", 0.0), ("c", 2.0)]
    initial_df = spark.createDataFrame(initial_weights, "state string, weight double")
    weights_df = propagate_weights(
        edges_df.select(to_state_struct("source"), to_state_struct("target"), "factor"),
        initial_df.select(to_state_struct("state"), "weight"),
        steps=2,
    )
    assert_rows(
        weights_df.select("step", "state.label", "weight"),
        [
            (1, "a", 4.0),
            (1, "b", 6.0),
            (1, "c", 0.0),
            (2, "a", 8.0),
            (2, "b", 2.0),
            (2, "c", 0.0),
        ],
    )


def make_state_transitions(transitions):
    """Build 2021 and 2022 snapshots, with one customer per pair of (band, idle years) states."""
    return [
        make_snapshot(
            str(n), year, band, idle_years == 0, years_since_last_activity=idle_years
        )
        for n, transition in enumerate(transitions)
        for year, (band, idle_years) in enumerate(transition, 2021)
    ]


def test_markov_projection_matches_analytical_solution(spark, tmp_path):
    active, idle = ("good", 0), ("good", 1)
    snapshots = make_state_transitions([(active, active), (active, idle)])
    data_dir = write_tables(tmp_path, {SNAPSHOTS: snapshots})
    assert_rows(
        state_mix_projection(spark, data_dir, horizon=2).drop("performance_category"),
        [
            (2023, True, 0.5),
            (2023, False, 1.5),
            (2024, True, 0.25),
            (2024, False, 1.75),
        ],
    )
    # V = 0.9 * (1 + V) / 2
    expected = [("0", "good", 0, 9 / 11), ("1", "good", 1, 0.0)]
    assert_rows(expected_active_years(spark, data_dir), expected)


def test_markov_projection_with_2500_uniform_transitions(spark, tmp_path):
    states = [(f"label {n}", idle_years) for n in range(25) for idle_years in (0, 1)]
    data_dir = write_tables(
        tmp_path, {SNAPSHOTS: make_state_transitions(product(states, states))}
    )
    projection_df = state_mix_projection(spark, data_dir, horizon=2)
    assert_rows(projection_df.select("expected_customers"), [(50.0,)] * 100)
    # Half of all years are active: 0.5 * 0.9 / (1 - 0.9).
    assert_rows(
        expected_active_years(spark, data_dir).select("expected_years"),
        [(4.5,)] * 2_500,
    )


def test_anomaly_scores_vary_smoothly_with_peer_group_size(spark, tmp_path):
    sizes = (10, 24, 25, 49, 50, 200)
    facts = [
        fact(f"usual {n}", 2020, 10, dimension_1="usual") for n in range(2_000)
    ] + [
        fact(f"{size} {n}", 2020, 30, dimension_1=str(size))
        for size in sizes
        for n in range(size)
    ]
    scores_df = fact_anomaly_scores(
        spark, write_tables(tmp_path, {FACTS: facts}), prior_peers=25
    )
    scores = dict(scores_df.select("customer_id", "anomaly_score").collect())
    # Shrinkage scales a group's distance from the global baseline by the weight of the prior.
    distances = [scores[f"{size} 0"] * (size + 25) / 25 for size in sizes]
    assert distances == pytest.approx([distances[0]] * len(sizes), rel=0.06)
