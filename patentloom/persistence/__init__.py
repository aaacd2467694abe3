"""Persist DataFrames as Parquet on shared storage, for intermediate results and atomically committed outputs."""
