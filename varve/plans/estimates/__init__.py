"""Approximate reports built from mergeable, bounded-size sketches."""
