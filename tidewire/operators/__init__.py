"""Relational building blocks from DataFrames to DataFrames."""
