"""Hot key detection and salted joins for skewed data.

Classifying a key as hot only affects how its rows are processed. It never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key and default for the minimum row count of a hot key.
HOT_KEY_THRESHOLD_SETTING = "spark.varve.heavyKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 200_000
# Caps the number of hot keys. A key excluded by the cap has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
SALT_COL = "_salt"


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Count rows per key and return a non-null predicate that is true for hot keys.

    Only 8-byte hashes are shuffled and collected. At worst, a collision marks a regular key as hot.
    """
    threshold = int(
        df.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)
        )
    )
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") >= threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return (
        key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else F.lit(False)
    )


def add_join_salt(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COL` to both sides of a lookup join, for use as an additional join key.

    Hot key rows are distributed across all partitions by the hash of `spread_by`, and only the few
    lookup rows for those keys are replicated per salt value. `spread_by` must be deterministic
    across task retries.
    """
    is_hot_key = build_hot_key_predicate(df, keys)
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(
        is_hot_key, F.pmod(F.xxhash64(spread_by), n_salts).cast("int")
    ).otherwise(0)
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    return df.withColumn(SALT_COL, salt), lookup.withColumn(
        SALT_COL, F.explode(lookup_salts)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Column
) -> DataFrame:
    """Left-join `df` to a lookup table, salting hot keys to mitigate skew."""
    df, lookup = add_join_salt(df, lookup, keys, spread_by)
    return df.join(lookup, [*keys, SALT_COL], "left").drop(SALT_COL)
