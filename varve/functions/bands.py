"""Column expressions to derive, rank and validate performance band labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.layout import STANDARD_BANDS, BandScheme


def score_to_band(score: Column, scheme: BandScheme = STANDARD_BANDS) -> Column:
    """Return the highest band whose threshold `score` exceeds.

    All other scores, including null, map to the fallback band.
    """
    band_cases = [
        F.when(score > threshold, label) for label, threshold in scheme.bounds.items()
    ]
    return F.coalesce(*band_cases, F.lit(scheme.fallback))


def band_rank(label: Column, scheme: BandScheme = STANDARD_BANDS) -> Column:
    """Return the band's rank (1 is best), or null if the label is null or unknown."""
    return F.nullif(F.array_position(F.lit(list(scheme.labels)), label), F.lit(0))


def is_unknown_band(label: Column, scheme: BandScheme = STANDARD_BANDS) -> Column:
    """Return whether `label` is non-null and not defined in the scheme."""
    return label.isNotNull() & ~label.isin(*scheme.labels)
