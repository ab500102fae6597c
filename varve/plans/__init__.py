"""Batch jobs on the customer tables.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame; any
other parameters are keyword arguments with defaults. Jobs that write tables take `output_dir`. Most
jobs have a `.sql` file of the same name alongside, a reference query the tests compare them against.
"""
