"""Batch jobs that update warehouse tables from DataFrames."""
