"""Definitions shared by all operators: periods, band schemes and column layouts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class Periods:
    """An inclusive range of integer periods, such as years or month numbers."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A series cannot start in {self.first} and end in {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}:{self.last}"

    def contain(self, period: Column) -> Column:
        """Check whether `period` is within the range."""
        return period.between(self.first, self.last)


def periods_through(last: int) -> range:
    """Return every period that an integer column can hold, up to and including `last`."""
    return range(-(2**31), last + 1)


@dataclass(frozen=True)
class BandScheme:
    """Score bands ordered from best to worst, each with an exclusive lower bound."""

    bounds: Mapping[str, float | Column]
    fallback: str = "bad"

    @property
    def labels(self) -> tuple[str, ...]:
        return (*self.bounds, self.fallback)


# The customer bands and their exclusive lower bounds on the yearly score.
STANDARD_BANDS = BandScheme({"star": 20, "good": 15, "average": 10}, fallback="bad")


@dataclass(frozen=True)
class Layout:
    """Column names for an entity type's fact, snapshot and version tables.

    * Facts are sparse: `keys`, `period`, `metrics` and `attributes`, for active periods only.
    * Snapshots are dense: one row per entity and `as_of` period, with the cumulative `history` and
      the `band`, `recency` and `active` flag derived from it.
    * Versions (SCD Type 2) hold the `tracked` columns from `start` to `end`, both inclusive. In
      this table `as_of` is the load period, and a version is open when it ends in that period.

    The defaults describe customers by fiscal year; override them as needed for other entities.
    """

    keys: tuple[str, ...] = ("customer_id",)
    period: str = "fiscal_period"
    metrics: tuple[str, ...] = ("total_count", "measure_1", "measure_2", "measure_3")
    attributes: tuple[str, ...] = (
        "dimension_1",
        "source_system",
        "country_of_origin",
        "registration_year",
        "registration_round",
        "registration_number",
    )
    score: str = "measure_1"
    bands: BandScheme = STANDARD_BANDS

    as_of: str = "current_fiscal_year"
    history: str = "fiscal_data"
    history_period: str = "fiscal_year"
    band: str = "performance_category"
    recency: str = "years_since_last_activity"
    active: str = "is_currently_active"

    tracked: tuple[str, ...] = ("performance_category", "is_currently_active")
    start: str = "start_fiscal_year"
    end: str = "end_fiscal_year"

    @property
    def fact_key(self) -> list[str]:
        return [*self.keys, self.period]

    @property
    def snapshot_key(self) -> list[str]:
        return [*self.keys, self.as_of]

    @property
    def version_key(self) -> list[str]:
        return [*self.keys, self.start]

    @property
    def first_period(self) -> str:
        return f"first_{self.period}"

    @property
    def snapshot_columns(self) -> list[str]:
        derived = [self.history, self.band, self.recency, self.as_of, self.active]
        return [*self.keys, *self.attributes, *derived]

    @property
    def version_columns(self) -> list[str]:
        return [*self.keys, *self.tracked, self.start, self.end]


CUSTOMERS = Layout()
