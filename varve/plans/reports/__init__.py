"""Exact reports on customer band transitions and activity changes."""
