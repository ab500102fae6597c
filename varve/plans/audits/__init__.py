"""Data quality audits for stored tables."""
