"""Test data and single-machine reference implementations that compute expected results for the Spark jobs."""
