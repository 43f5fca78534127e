"""Small models that impute missing values in the catalogue.

Spark aggregates the training rows into exact integer sums, and the models are fitted to those sums in
Python. Training is therefore deterministic regardless of row order, partitioning or task retries.
"""
