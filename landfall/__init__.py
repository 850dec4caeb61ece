"""Landfall: a Spark warehouse of travel arrivals, home climates and destination demographics.

Jobs take a ``SparkSession`` and the source data directory, and return a DataFrame.
They live in ``plans``, ``profiling``, ``quality``, ``reports``, ``models`` and ``streaming``,
and are built from ``sources``, ``functions`` and ``operators``. The optional ``llm`` package
prepares text corpora for training language models.
"""

__version__ = "0.2.0"
