"""Jobs that query, load and update the yearly facts."""
