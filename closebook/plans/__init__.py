"""The close jobs as functions of DataFrames, each with a DuckDB statement of its result."""
