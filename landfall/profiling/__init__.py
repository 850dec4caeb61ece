"""Data profiling for the raw sources: missing values, distributions and type inference."""
