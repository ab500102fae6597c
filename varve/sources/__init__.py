"""Read declared tables and publish results atomically."""
