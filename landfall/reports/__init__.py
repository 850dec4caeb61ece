"""Analytical reports.

Arrivals are aggregated before joining, so joins and windows process one row per code, port or day
regardless of arrival volume. Duplicate records are included in the counts. Reports that read
through ``inputs`` accept a persisted star schema in place of the raw source directory.
"""
