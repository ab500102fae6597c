"""Jobs that build, extend, query, import and export the cumulative table."""
