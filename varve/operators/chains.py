"""Resolve chains of directed edges, such as customer merges, to their terminal IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.skew import salted_join
from varve.sources.scratch import materialize

# Three pointer jumps quadruple the path length in each pass.
JUMPS_PER_PASS = 3


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `source` to its terminal ID. Each must have exactly one edge to a `target`.

    Returns `source`, `target`, `hops` and `ended`. If the chain leads into a cycle, `ended` is
    false and `target` and `hops` are null.
    """
    initial_cols = [F.lit(1).cast("long").alias("hops"), F.lit(False).alias("ended")]
    paths = materialize(edges.select("source", "target", *initial_cols))
    # Most IDs have no incoming edge, so they skip the iteration and are resolved in one final join.
    # That join is salted because many of them point to the same few IDs.
    targets = paths.select(F.col("target").alias("source")).distinct()
    internal_paths = _resolve_paths(
        materialize(paths.join(targets, "source", "left_semi"))
    )
    resolved = _extend_paths(
        salted_join(
            paths,
            _build_onward_lookup(internal_paths),
            ["target"],
            spread_by=F.col("source"),
        )
    )
    return resolved.withColumns(
        {name: F.when(F.col("ended"), F.col(name)) for name in ("target", "hops")}
    )


def _resolve_paths(paths: DataFrame) -> DataFrame:
    """Extend paths by pointer jumping until each terminates or is known to lead into a cycle.

    Each jump appends the target's path from the previous pass, so the number of passes is
    logarithmic in the longest chain. A chain contains paths of every shorter length, so once a pass
    resolves no new paths, all remaining ones lead into cycles. When many paths converge on one ID,
    adaptive query execution splits the skewed join, which requires `paths` to be a plain scan.
    """
    n_resolved = 0
    while True:
        pending = paths.filter(~F.col("ended"))
        lookup = _build_onward_lookup(paths)
        for _ in range(JUMPS_PER_PASS):
            pending = _extend_paths(pending.join(lookup, "target", "left"))
        paths = materialize(paths.filter("ended").unionByName(pending))
        previous_n_resolved = n_resolved
        n_resolved = paths.filter("ended").count()
        if n_resolved == previous_n_resolved:
            return paths


def _build_onward_lookup(paths: DataFrame) -> DataFrame:
    """Build a lookup from each ID (join key `target`) to its outgoing path (`onward`)."""
    onward = F.struct("target", "hops", "ended").alias("onward")
    return paths.select(F.col("source").alias("target"), onward)


def _extend_paths(joined: DataFrame) -> DataFrame:
    """Append the target's `onward` path to each path, or mark it as ended if there is none."""
    return joined.select(
        "source",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )
