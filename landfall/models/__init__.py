"""Estimation and prediction models, each fitted on its full dataset using Spark aggregations."""
