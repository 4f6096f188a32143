"""Batch jobs: each takes DataFrames, chains operators and models, and stores its results in a workspace."""
