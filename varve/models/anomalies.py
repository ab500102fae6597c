"""Anomaly scoring for facts, using statistics that are robust to outliers.

Values are compared by their level: the inverse hyperbolic sine (asinh) of the value divided by a
fraction of the metric's typical magnitude. Like a log transform, this turns a unit error into a
constant offset. It is linear near zero, so it also handles zeros and negative values and does not
amplify noise in small values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS, Layout
from varve.operators.skew import salted_join
from varve.sources.scratch import materialize

# Each fact is compared with the same entity's facts at these row offsets.
NEIGHBOUR_OFFSETS = (-3, -2, -1, 1, 2, 3)
# The transform goes from linear to logarithmic at this fraction of a metric's typical magnitude.
KNEE = 0.4
# Peer group size at which the group and global baselines have equal weight.
PRIOR_PEERS = 25
# Floor on the spread, so differences of a few percent never score high even among uniform peers.
MIN_SPREAD = 0.05
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUARTILES = [0.25, 0.5, 0.75]
# Histogram bin width for computing quartiles, about 1% of a value.
RESOLUTION = 0.01


def anomaly_scores(
    facts: DataFrame,
    metric_cols: Sequence[str],
    peer_cols: Sequence[str],
    layout: Layout = CUSTOMERS,
    *,
    prior_peers: int = PRIOR_PEERS,
) -> DataFrame:
    """Return each valid fact's key, `anomaly_score`, `suspect_metric`, `observed` and `expected`.

    Each metric in `metric_cols` gets two robust z-scores: one against the median of the entity's
    neighbouring facts, and one against the median of facts with the same `peer_cols` values. The
    metric's score is their geometric mean, so it must be an outlier on both. This avoids flagging
    consistently large customers or correct facts next to an error. A fact's score is the maximum
    over its metrics.

    Small peer groups give noisy estimates, so their median and spread are shrunk towards the global
    baseline. A group of n facts has weight n / (n + `prior_peers`).
    """
    enriched = materialize(
        _with_neighbour_medians(facts, metric_cols, layout).withColumn(
            "peers", F.struct(*peer_cols)
        )
    )
    magnitudes = enriched.agg(
        *[F.exp(F.avg(F.log(F.abs(name)))) for name in metric_cols]
    ).first()
    scales = {
        name: KNEE * (magnitude or 1.0)
        for name, magnitude in zip(metric_cols, magnitudes, strict=True)
    }
    features = {}
    for name, scale in scales.items():
        features[f"{name}_level"] = _level(name, scale)
        features[f"{name}_departure"] = _level(name, scale) - _level(
            f"{name}_usual", scale
        )
    enriched = enriched.withColumns(features)

    peer_baselines = materialize(_compute_peer_baselines(enriched, list(features)))
    global_baselines = peer_baselines.filter(F.isnull("peers")).select("norms").scalar()
    weight = F.col("n_peers") / (F.col("n_peers") + prior_peers)
    blended_baselines = {
        f"{name}_norm": _blend_baselines(
            F.col("norms")[name], F.col("overall")[name], weight
        )
        for name in features
    }
    metric_scores = [_score_metric(name, scale) for name, scale in scales.items()]
    return (
        salted_join(
            enriched, peer_baselines, ["peers"], spread_by=F.struct(*layout.fact_key)
        )
        .withColumn("overall", global_baselines)
        .withColumns(blended_baselines)
        .withColumn("worst", F.array_max(F.array(*metric_scores)))
        .select(*layout.fact_key, "worst.*")
        .fillna(0.0, subset="anomaly_score")
    )


def _level(column: str, scale: float) -> Column:
    # Spark's asinh loses all precision on large negative numbers, so apply the sign separately.
    return F.signum(column) * F.asinh(F.abs(column) / scale)


def _with_neighbour_medians(
    facts: DataFrame, metric_cols: Sequence[str], layout: Layout
) -> DataFrame:
    """Cast the metrics to double and add `<name>_usual`, the median of the neighbouring facts."""
    entity_window = Window.partitionBy(*layout.keys).orderBy(layout.period)
    neighbours = {
        f"{name}_usual": F.array(
            *[F.lag(name, offset).over(entity_window) for offset in NEIGHBOUR_OFFSETS]
        )
        for name in metric_cols
    }

    def median(sorted_values: Column) -> Column:
        n_values = sum(
            F.isnotnull(sorted_values[n]).cast("int")
            for n in range(len(NEIGHBOUR_OFFSETS))
        )
        return (
            sum(
                F.get(sorted_values, F.shiftright(n_values - offset, 1))
                for offset in (0, 1)
            )
            / 2
        )

    # Sorting in descending order puts nulls last, which `median` requires.
    return (
        facts.withColumns({name: F.col(name).cast("double") for name in metric_cols})
        .withColumns(
            {
                name: F.sort_array(values, asc=False)
                for name, values in neighbours.items()
            }
        )
        .withColumns({name: median(F.col(name)) for name in neighbours})
    )


def _compute_peer_baselines(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's median and spread per peer group, in a `norms` struct.

    The row with null `peers` holds the global baselines.
    """
    bins = F.array(
        *[F.rint(F.col(name) / RESOLUTION) * RESOLUTION for name in feature_cols]
    )
    quartiles = (
        df.select("peers", F.posexplode(bins).alias("figure", "step"))
        .groupBy("peers", "figure", "step")
        .count()
        .groupingSets([["figure", "peers"], ["figure"]], "figure", "peers")
        .agg(
            F.sum("count").alias("n_peers"),
            F.percentile("step", QUARTILES, F.col("count")).alias("quartiles"),
        )
    )
    lower, median, upper = (F.col("quartiles")[position] for position in range(3))
    spread = F.greatest((upper - lower) / NORMAL_IQR, F.lit(MIN_SPREAD))
    baseline = F.struct(median.alias("median"), spread.alias("spread"))
    feature_baselines = [
        F.max(F.when(F.col("figure") == position, baseline)).alias(name)
        for position, name in enumerate(feature_cols)
    ]
    return quartiles.groupBy("peers").agg(
        F.max("n_peers").alias("n_peers"), F.struct(*feature_baselines).alias("norms")
    )


def _blend_baselines(
    peer_stats: Column, global_stats: Column, weight: Column
) -> Column:
    """Interpolate from the global to the peer baseline by `weight`, falling back to the global."""
    blended = {
        stat: global_stats[stat]
        + F.coalesce(weight * (peer_stats[stat] - global_stats[stat]), F.lit(0.0))
        for stat in ("median", "spread")
    }
    return F.struct(*(value.alias(stat) for stat, value in blended.items()))


def _score_metric(name: str, scale: float) -> Column:
    level_baseline = F.col(f"{name}_level_norm")
    deviation_baseline = F.col(f"{name}_departure_norm")
    peer_z = (
        F.abs(F.col(f"{name}_level") - level_baseline.median) / level_baseline.spread
    )
    neighbour_z = F.abs(f"{name}_departure") / deviation_baseline.spread
    result = F.struct(
        F.coalesce(F.sqrt(neighbour_z * peer_z), peer_z).alias("anomaly_score"),
        F.lit(name).alias("suspect_metric"),
        F.col(name).alias("observed"),
        F.coalesce(f"{name}_usual", F.sinh(level_baseline.median) * scale).alias(
            "expected"
        ),
    )
    return F.when(F.isnotnull(name), result)
