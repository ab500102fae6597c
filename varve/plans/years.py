"""Default year ranges for jobs."""

from varve.layout import Periods

# Fiscal years covered by the cumulative table.
SERIES = Periods(1996, 2022)
# Years covered by the stored dimension, which is one load behind the cumulative table.
STORED_YEARS = Periods(1996, 2021)
# Years whose snapshots have not yet been applied to the stored dimension.
INCOMING_YEARS = Periods(2022, 2025)

STORED_YEAR = STORED_YEARS.last
NEW_YEAR = SERIES.last
