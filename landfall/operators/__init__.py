"""Reusable DataFrame transformations for the jobs, independent of storage paths."""
