"""Column expressions for change detection and row comparison."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def previous_column_name(name: str) -> str:
    """Return the name of the column that holds the previous value of column `name`."""
    return f"previous_{name}"


def has_changed(columns: Sequence[str], null_safe: bool = True) -> Column:
    """Return whether any column differs from its corresponding `previous_<name>` column.

    With `null_safe`, nulls are compared like any other value and the result is never null.
    Otherwise the comparison follows SQL's `<>`: true if any pair of non-null values differs,
    false if all pairs are non-null and equal, and null (unknown) in all other cases.
    """
    pairs = [(F.col(name), F.col(previous_column_name(name))) for name in columns]
    return reduce(
        or_, [~new.eqNullSafe(old) if null_safe else new != old for new, old in pairs]
    )


def indicator(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, so wide rows can be compared without shuffling them.

    Spark's hash functions skip nulls, which would make (null, 'a') collide with ('a', null), so
    each column's null flag is hashed too.
    """
    return F.xxhash64(*columns, *map(F.isnull, columns))
