"""Unsupervised customer segmentation and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.bands import score_to_band
from varve.layout import CUSTOMERS, STANDARD_BANDS
from varve.models.anomalies import PRIOR_PEERS, anomaly_scores
from varve.models.segments import assign_segments
from varve.operators.facts import get_valid_facts
from varve.sources.scratch import materialize
from varve.sources.tables import FACTS, SNAPSHOTS

# The third measure is excluded: it is small and signed, so a ratio to its baseline is meaningless.
SCORED_METRICS = ("total_count", "measure_1", "measure_2")
SEGMENT_COL = "dimension_1"


def trajectory_segments(
    spark: SparkSession, data_dir: str, *, n_segments: int = 6
) -> DataFrame:
    """Cluster customers by their share of years in each band and their share of active years.

    Segment 0 has the highest share of star years.
    """
    conditions = {
        f"{label}_share": F.col(CUSTOMERS.band) == label
        for label in STANDARD_BANDS.labels
    }
    conditions["active_share"] = F.col(CUSTOMERS.active)
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    profiles = materialize(
        SNAPSHOTS.read(spark, data_dir).groupBy("customer_id").agg(*shares)
    )
    return assign_segments(profiles, list(conditions), n_segments)


def fact_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 5.0,
    prior_peers: int = PRIOR_PEERS,
) -> DataFrame:
    """Score each valid fact for anomalies against the customer's other years and peer group.

    `is_suspect` is true when the anomaly score is at least `threshold` robust standard deviations.
    `distorts_band` also requires that the suspect metric is the banding score and that its expected
    value falls in a different band, so loading the fact would open a spurious version.

    Peers are customers in the same segment and year. Their baseline is shrunk toward the global
    baseline, which carries the weight of `prior_peers` peers.
    """
    facts = get_valid_facts(FACTS.read(spark, data_dir), [SEGMENT_COL, *SCORED_METRICS])
    is_suspect = F.col("anomaly_score") >= threshold
    band_differs = score_to_band(F.col("observed")) != score_to_band(F.col("expected"))
    distorts_band = (
        is_suspect & F.col("suspect_metric").eqNullSafe(CUSTOMERS.score) & band_differs
    )
    peer_keys = [SEGMENT_COL, CUSTOMERS.period]
    return anomaly_scores(
        facts, SCORED_METRICS, peer_keys, prior_peers=prior_peers
    ).select(
        *CUSTOMERS.fact_key,
        "anomaly_score",
        "suspect_metric",
        "observed",
        "expected",
        is_suspect.alias("is_suspect"),
        distorts_band.alias("distorts_band"),
    )
