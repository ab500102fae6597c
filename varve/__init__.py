"""Cumulative snapshots and type 2 slowly changing dimensions (SCD2) on Apache Spark."""

from varve.layout import CUSTOMERS, STANDARD_BANDS, BandScheme, Layout, Periods

__all__ = ["CUSTOMERS", "STANDARD_BANDS", "BandScheme", "Layout", "Periods"]
