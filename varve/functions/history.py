"""Nested histories: arrays with one struct of metrics per active period, oldest first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.functions.bands import score_to_band
from varve.layout import CUSTOMERS, Layout


def pack_metrics(is_active: Column, layout: Layout = CUSTOMERS) -> Column:
    """Pack a fact row into a history struct if `is_active` is true, otherwise return null.

    The period is the first field, so the structs sort chronologically.
    """
    period = F.col(layout.period).alias(layout.history_period)
    return F.when(is_active, F.struct(period, *layout.metrics))


def or_empty(history: Column) -> Column:
    """Replace a null history with an empty array."""
    return F.coalesce(history, F.array())


def compact_history(history: Column) -> Column:
    """Remove null elements from the history. Structs with null fields are kept."""
    return F.array_compact(history)


def history_length(history: Column) -> Column:
    """Return the number of elements, or null if the history is null."""
    return F.array_size(history)


def latest_metrics(history: Column) -> Column:
    """Return the last element, or null if the history is null or empty."""
    return F.try_element_at(history, F.lit(-1))


def has_history_prefix(history: Column, prefix: Column) -> Column:
    """Check whether the history equals or starts with `prefix`, using null-safe equality."""
    prefix = or_empty(prefix)
    return F.slice(or_empty(history), 1, history_length(prefix)).eqNullSafe(prefix)


def latest_band(history: Column, layout: Layout = CUSTOMERS) -> Column:
    """Return the band of the latest score, which carries forward through inactive periods."""
    return score_to_band(latest_metrics(history)[layout.score], layout.bands)


def periods_since_activity(
    history: Column, period: Column, layout: Layout = CUSTOMERS
) -> Column:
    """Return the periods elapsed from the last element to `period`, or null if there is none."""
    return F.try_subtract(period, latest_metrics(history)[layout.history_period])


def activity_flag(
    history: Column, period: Column, layout: Layout = CUSTOMERS
) -> Column:
    """Return whether the last element belongs to `period`, or null if there is none."""
    return latest_metrics(history)[layout.history_period] == period


def derived_state(period: Column, layout: Layout = CUSTOMERS) -> dict[str, Column]:
    """Derive band, recency and active flag as of `period` from the history, keyed by column name."""
    history = F.col(layout.history)
    return {
        layout.band: latest_band(history, layout),
        layout.recency: periods_since_activity(history, period, layout),
        layout.active: activity_flag(history, period, layout),
    }
