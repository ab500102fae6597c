"""Structured Streaming jobs that update tables incrementally.

Each run processes, in micro-batches, all data that has arrived since the last run with the same
`output_dir`, then returns the table. No watermarks are used: data in this domain can arrive years
late and must still be processed.
"""
